"""Column expressions shared by every job.

Raw exports hold every value as text. These helpers turn that text into typed
values with one rule set, so the facts, audits, checks and streams agree on what
"blank", "parseable" and "rounded" mean. Every helper is a built-in Spark
expression, so it stays inside whole-stage code generation and never throws
under ANSI mode: text that does not parse becomes NULL.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Characters removed from both ends of a raw value before it is judged.
WHITESPACE = " \t\n\r\f\v"

# Day-month-year hour:minute with one- or two-digit day, month and hour and
# two-digit year and minute, e.g. '05-02-18 08:05' or '5-2-18 8:05'.
TIMESTAMP_PATTERN = r"^([0-9]{1,2})-([0-9]{1,2})-([0-9]{2}) ([0-9]{1,2}):([0-9]{2})$"

# Two-digit years below this pivot are 20yy, the others 19yy.
CENTURY_PIVOT = 70

# A plain dot decimal such as '1234.50' or '-3'; comma decimals do not match.
MONEY_PATTERN = r"^-?[0-9]+(\.[0-9]+)?$"

# A whole number such as '40' or '-2'.
WHOLE_PATTERN = r"^[+-]?[0-9]+$"

# A decimal coordinate such as '-23.5450381' or '.5'.
COORDINATE_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

MONEY = DecimalType(10, 2)
MONEY_SUM = DecimalType(20, 2)
LATITUDE = DecimalType(10, 8)
LONGITUDE = DecimalType(11, 8)


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean(c: Column | str) -> Column:
    """The value with surrounding white space removed; NULL when blank."""
    return F.nullif(F.btrim(col(c), F.lit(WHITESPACE)), F.lit(""))


def is_blank(c: Column | str) -> Column:
    """True for NULL, empty and all-white-space values."""
    return clean(c).isNull()


def parse_timestamp(c: Column | str) -> Column:
    """Parse 'd-m-yy H:mm' text to a zone-less timestamp; NULL if impossible.

    The pattern is checked first and the parts are assembled with
    try_make_timestamp_ntz, so '31-02-18 10:00' or '25:00' give NULL and no
    session time zone is involved. Text that does not match is NULL from the start:
    parts taken inside a condition would be cut out of the text once per use.
    """
    trimmed = F.btrim(col(c), F.lit(WHITESPACE))
    text = F.when(trimmed.rlike(TIMESTAMP_PATTERN), trimmed)
    day_part, time_part = F.substring_index(text, " ", 1), F.substring_index(text, " ", -1)
    pieces = (
        F.substring_index(day_part, "-", 1),
        F.substring_index(F.substring_index(day_part, "-", 2), "-", -1),
        F.substring_index(day_part, "-", -1),
        F.substring_index(time_part, ":", 1),
        F.substring_index(time_part, ":", -1),
    )
    day, month, yy, hour, minute = (p.try_cast("int") for p in pieces)
    year = yy + F.when(yy < CENTURY_PIVOT, 2000).otherwise(1900)
    return F.try_make_timestamp_ntz(year, month, day, hour, minute, F.lit(0))


def parse_date(c: Column | str) -> Column:
    """The calendar day of a lifecycle timestamp."""
    return F.to_date(parse_timestamp(c))


def date_key(day: Column | str) -> Column:
    """A date as the integer yyyymmdd."""
    d = col(day)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def key_to_date(key: Column | str) -> Column:
    """Inverse of date_key; NULL for NULL or impossible keys."""
    k = col(key)
    return F.try_make_timestamp_ntz(
        (k / 10000).cast("int"), ((k / 100) % 100).cast("int"), (k % 100).cast("int"),
        F.lit(0), F.lit(0), F.lit(0),
    ).cast("date")


def parse_money(c: Column | str) -> Column:
    """A plain dot decimal as decimal(10,2); NULL when blank or not plain."""
    text = clean(c)
    return F.when(text.rlike(MONEY_PATTERN), text.try_cast(MONEY))


def parse_whole(c: Column | str, non_negative: bool = False) -> Column:
    """A whole number as int; NULL when blank, not whole or out of range.

    With non_negative, negative values become NULL as well.
    """
    text = clean(c)
    value = F.when(text.rlike(WHOLE_PATTERN), text.try_cast("int"))
    return F.when(value >= 0, value) if non_negative else value


def parse_coordinate(c: Column | str, scale: int = 8) -> Column:
    """A decimal coordinate rounded half away from zero to `scale` places."""
    text = clean(c)
    return F.when(text.rlike(COORDINATE_PATTERN), text.try_cast(DecimalType(30, scale)))


def _units(c: Column, scale: int) -> Column:
    """A decimal with at most `scale` places as an exact integer count of 10**-scale."""
    widened = c.cast(DecimalType(28, scale))
    return (widened * F.lit(10**scale).cast(DecimalType(scale + 1, 0))).cast(DecimalType(38, 0))


def ratio(
    num: Column | str,
    den: Column | str,
    factor: int = 1,
    digits: int = 2,
    num_scale: int = 2,
    den_scale: int = 0,
) -> Column:
    """factor * num / den rounded half away from zero to `digits` places; NULL when den is 0.

    The quotient is never formed as a rounded decimal: both sides become exact
    integers and the rounded result is one integer division,
    sign * ((2|x| + |y|) div 2|y|), so the digits equal exact rational
    arithmetic at any data size. num may carry up to num_scale places (2 for
    money, 8 for coordinates, 0 for counts), den up to den_scale.
    """
    x = _units(col(num), num_scale)
    y = _units(col(den), den_scale)
    shift = digits + den_scale - num_scale
    mult = factor * 10 ** max(shift, 0)
    if mult != 1:
        x = (x * F.lit(mult).cast(DecimalType(len(str(mult)), 0))).cast(DecimalType(38, 0))
    if shift < 0:
        y = (y * F.lit(10 ** -shift).cast(DecimalType(1 - shift, 0))).cast(DecimalType(38, 0))
    ax, ay = F.abs(x), F.abs(y)
    q = F.call_function("div", ax + ax + ay, ay + ay).cast(DecimalType(28, 0))
    signed = F.when(y != 0, F.when((x < 0) != (y < 0), -q).otherwise(q))
    unit = F.lit(Decimal(1).scaleb(-digits)).cast(DecimalType(max(digits, 1), digits))
    return (signed * unit).cast(DecimalType(20, digits))


def pct(num: Column | str, den: Column | str, scale: int = 0) -> Column:
    """100 * num / den rounded to two places; both carry `scale` places (0 for counts)."""
    return ratio(num, den, factor=100, num_scale=scale, den_scale=scale)


def exact_sum(c: Column | str) -> Column:
    """Sum of money kept exact as decimal(20,2)."""
    return F.sum(col(c)).cast(MONEY_SUM)

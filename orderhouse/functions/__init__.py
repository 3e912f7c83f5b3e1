"""Shared column expressions: parsing raw text, exact rounding, business definitions."""

from orderhouse.functions.columns import (
    clean,
    date_key,
    exact_sum,
    is_blank,
    key_to_date,
    parse_coordinate,
    parse_date,
    parse_money,
    parse_timestamp,
    parse_whole,
    pct,
    ratio,
)
from orderhouse.functions.measures import band, live, revenue

__all__ = [
    "band", "clean", "date_key", "exact_sum", "is_blank", "key_to_date", "live",
    "parse_coordinate", "parse_date", "parse_money", "parse_timestamp", "parse_whole",
    "pct", "ratio", "revenue",
]

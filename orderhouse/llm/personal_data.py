"""Personal data: formats that can be checked, and identifiers found by their context.

Email addresses, IP addresses, card and phone numbers are matched by format. They
are the seeds of a bootstrapped extraction: the word before a whole seed and the
word after it are patterns, and any word that stands in a pattern is a candidate,
as are a few words between two patterns. Patterns score by the part of their
fillers that is known, and count if that is half or more; candidates score by the
patterns they stand in. Those with a high score are personal data that no format
describes, such as an account number, and their contexts are patterns in turn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderhouse.llm.outliers import let
from orderhouse.llm.tables import stored

# Formats, in the order in which spans at one place are listed. Runs are taken
# whole, and only their first character can begin a match, which keeps the search
# linear in very long runs.
FORMATS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9]++(?:[\x20-][0-9]++)*+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = (*FORMATS, "context")

# A token with a digit, from its first character to the next white space.
TOKEN = r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D0-9]*+[0-9][^\x20\x09-\x0D]*+"

GAP = r"[\x20\x09-\x0D]+"

SPAN = "struct<start:int,rank:int,end:int,match:string>"

# Spans found by format are written in private characters, space included: each
# becomes one word, in its place, that no pattern takes for ordinary text.
PLAIN = "".join(map(chr, range(0x20, 0x7F)))
PRIVATE = "".join(chr(0xF0000 + ord(c)) for c in PLAIN)
IS_PRIVATE = r"[\x{F0020}-\x{F007E}]"

# Context words are looked up by hash in a table of this many bits, whatever their number.
SLOTS = 1 << 20


def _digits(x: Column) -> Column:
    return F.regexp_replace(x, "[^0-9]+", "")


def _luhn(digits: Column) -> Column:
    """Whether the check digit fits: from the right, every second digit doubled, digit sums added."""
    def worth(i: Column) -> Column:
        digit = F.substring(digits, F.length(digits) - i, F.lit(1)).cast("int")
        return F.when(i % 2 == 0, digit).otherwise(2 * digit - F.when(digit > 4, 9).otherwise(0))

    places = F.transform(F.sequence(F.lit(0), F.length(digits) - 1), worth)
    return F.aggregate(places, F.lit(0), lambda total, x: total + x) % 10 == 0


def _valid(kind: str, match: Column) -> Column:
    if kind == "ip":
        part = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})"
        return match.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "card":
        return let(_digits(match), lambda d: F.when(F.length(d).between(14, 19), _luhn(d)).otherwise(False))
    if kind == "phone":
        return F.length(_digits(match)).between(10, 15)
    if kind == "context":
        return (F.length(match) >= 8) & (F.length(_digits(match)) >= 4)
    return F.lit(True)


def _spans(text: Column, kind: str, pattern: str) -> Column:
    """The valid matches of a pattern with their code-point places."""
    def placed(found: Column) -> Column:
        steps = F.zip_with(F.transform(F.split(text, pattern), F.length), found, lambda gap, m: F.struct(gap.alias("gap"), m.alias("match")))

        def step(state: Column, x: Column) -> Column:
            start = state["at"] + x["gap"]
            span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("rank"), (start + F.length(x["match"])).alias("end"),
                            x["match"].alias("match"))
            return F.struct(
                (start + F.coalesce(F.length(x["match"]), F.lit(0))).alias("at"),
                F.when(x["match"].isNotNull() & _valid(kind, x["match"]), F.concat(state["spans"], F.array(span)))
                .otherwise(state["spans"]).alias("spans"),
            )

        start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))
        return F.aggregate(steps, start, step, lambda state: state["spans"])

    nothing = F.array().cast(f"array<{SPAN}>")
    return let(F.regexp_extract_all(text, F.lit(pattern), 0), lambda found: F.when(F.size(found) == 0, nothing).otherwise(placed(found)))


def _listed(spans: Column) -> Column:
    """kind:start:end of each span, comma-joined."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["rank"] + 1), s["start"], s["end"])), ",")


def _context(word: Column) -> Column:
    """A context word without case and outer punctuation; empty for a span found by format."""
    return F.lower(F.regexp_replace(word, r"^[^\p{L}\p{N}=:#]++|(?<=[\p{L}\p{N}=:#])[^\p{L}\p{N}=:#]++$", ""))


def _sealed(text: Column, spans: Column) -> Column:
    """The text with its spans in private characters; every character keeps its place."""
    def step(state: Column, s: Column) -> Column:
        start = F.greatest(state["at"], s["start"])
        piece = F.concat(text.substr(state["at"] + 1, start - state["at"]),
                         F.translate(text.substr(start + 1, s["end"] - start), PLAIN, PRIVATE))
        fresh = s["end"] > state["at"]
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"),
                        F.when(fresh, F.concat(state["pieces"], F.array(piece))).otherwise(state["pieces"]).alias("pieces"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("pieces"))
    sealed = F.aggregate(spans, start, step, lambda s: F.concat(F.array_join(s["pieces"], ""), text.substr(s["at"] + 1, F.length(text))))
    return F.when(F.size(spans) == 0, text).otherwise(sealed)


def _in_words(sealed: Column) -> Column:
    """The words of a sealed text that matter, each with the words around it.

    `seeds` are those that hold spans found by format, `tokens` those with enough
    digits to be marked wherever they stand; tokens have their places too.
    """
    def around(words: Column, wanted) -> Column:
        row = lambda i: F.struct(F.get(words, i).alias("token"), _context(F.coalesce(F.get(words, i - 1), F.lit(""))).alias("before"),
                                 _context(F.coalesce(F.get(words, i + 1), F.lit(""))).alias("after"))
        return F.transform(F.array_compact(F.transform(words, lambda w, i: F.when(wanted(w), i))), row)

    def both(words: Column) -> Column:
        seeds = F.transform(around(words, lambda w: w.rlike(IS_PRIVATE)), lambda s: s.withField("token", F.regexp_replace(s["token"], f"[^{IS_PRIVATE[1:]}+", "")))
        # The same words in the same order as the places.
        tokens = F.zip_with(_spans(sealed, "context", TOKEN), around(words, lambda w: _valid("context", w)),
                            lambda place, t: t.withField("start", place["start"]).withField("end", place["end"]))
        return F.struct(seeds.alias("seeds"), tokens.alias("tokens"))

    return let(F.split(sealed, GAP), both)


def _sides(rows: DataFrame, *columns: str) -> DataFrame:
    """A row for each side of a candidate that has a context word: (side, word)."""
    return rows.select(*columns, F.explode(F.array(
        *[F.struct(F.lit(c).alias("side"), F.col(c).alias("word")) for c in ("before", "after")])).alias("s")
    ).select(*columns, "s.*").where("word <> ''")


def _slot(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(SLOTS)).cast("int")


def _slots_taken(patterns: DataFrame) -> dict[str, Column]:
    """Per side, a bit for each slot that a pattern's word falls into, in a fixed number of integers."""
    bits = {"before": [0] * (SLOTS // 64), "after": [0] * (SLOTS // 64)}
    slots = patterns.select("side", _slot(F.col("word")).alias("slot"))
    for r in slots.groupBy("side", F.expr("slot div 64").alias("at")).agg(F.expr("bit_or(shiftleft(1L, slot % 64))").alias("bits")).collect():
        bits[r["side"]][r["at"]] = r["bits"]
    return {side: F.split(F.lit(",".join(map(str, b))), ",").cast("array<bigint>") for side, b in bits.items()}


def _fillers(texts: DataFrame, patterns: DataFrame, longest: int) -> DataFrame:
    """What stands in the patterns and was not found by format.

    (text_key, place, n, token, before, after): `n` words from word `place` on and
    the words around them. More than one word needs a pattern on both sides. A few
    rows stand beside words that only share a slot with a pattern; joins with the
    patterns leave them out.
    """
    taken = _slots_taken(patterns)

    def standing(w: Column, c: Column) -> Column:
        fits = lambda x, side: (x != "") & let(_slot(x), lambda s: F.getbit(F.get(taken[side], F.shiftright(s, 6)), s % 64) == 1)
        places = lambda side, step: F.array_compact(F.transform(c, lambda x, i: F.when(fits(x, side), i + step)))
        row = lambda i, n: F.struct(
            i.alias("place"), n.alias("n"), F.array_join(F.slice(w, i + 1, n), " ").alias("token"),
            F.coalesce(F.get(c, i - 1), F.lit("")).alias("before"), F.coalesce(F.get(c, i + n), F.lit("")).alias("after"))
        inside = lambda i: (i >= 0) & (i < F.size(w))
        more = lambda i: F.transform(F.filter(F.sequence(F.lit(1), F.lit(longest)), lambda n: (n > 1) & fits(F.get(c, i + n), "after")), lambda n: row(i, n))
        return let(places("before", 1), lambda lead: F.concat(
            F.transform(F.filter(F.array_union(lead, places("after", -1)), inside), lambda i: row(i, F.lit(1))),
            F.flatten(F.transform(F.filter(lead, inside), more))))

    found = let(F.split("sealed", GAP), lambda w: let(F.transform(w, _context), lambda c: standing(w, c)))
    return texts.select("text_key", F.explode(found).alias("f")).select("text_key", "f.*").where(
        (F.col("token") != "") & ~F.col("token").rlike(IS_PRIVATE))


def _placed(fillers: DataFrame, texts: DataFrame) -> DataFrame:
    """The code-point places of fillers: (text_key, start, end)."""
    rest = F.element_at(F.split("sealed", GAP, F.col("place") + 1), -1)
    parts = F.split("rest", GAP, F.col("n") + 1)
    beyond = F.when(F.size(parts) > F.col("n"), F.length(F.element_at(parts, -1))).otherwise(0)
    own = F.regexp_replace(F.col("rest").substr(F.lit(1), F.length("rest") - beyond), GAP + "$", "")
    return (
        fillers.select("text_key", "place", "n").distinct().join(texts.select("text_key", "sealed"), "text_key")
        .select("text_key", "n", F.length("sealed").alias("size"), rest.alias("rest"))
        .select("text_key", (F.col("size") - F.length("rest")).alias("start"), F.length(own).alias("length"))
        .select("text_key", "start", (F.col("start") + F.col("length")).alias("end"))
    )


def _discovered(matched: DataFrame, rounds: int, confidence: float, support: int, longest: int) -> DataFrame:
    """Places of what its contexts give away: (text_key, start, end)."""
    spans = lambda column: matched.select("text_key", F.explode(column).alias("t")).select("text_key", "t.*")
    pattern = ["side", "word"]
    known = stored(_sides(spans("seeds"), "token").distinct(), "known-contexts")
    places = matched.select("text_key", F.lit(0).alias("start"), F.lit(0).alias("end")).limit(0)

    def others(fillers: DataFrame) -> DataFrame:
        """How many distinct words in each pattern are not known."""
        return (_sides(fillers.where("n = 1"), "token").distinct().join(known, [*pattern, "token"], "left_anti")
                .groupBy(*pattern).agg(F.count(F.lit(1)).alias("others")))

    for _ in range(rounds):
        patterns = stored(known.groupBy(*pattern).agg(F.count(F.lit(1)).alias("known")).where(F.col("known") >= support), "patterns")
        # A pattern with too many unknown fillers in some of the texts has too many in all.
        few = others(_fillers(matched.where("pmod(text_key.h, 64) = 0"), patterns, longest))
        patterns = stored(patterns.join(few, pattern, "left").where(F.coalesce("others", F.lit(0)) < F.col("known")).drop("others"), "patterns")
        if patterns.isEmpty():
            break
        fillers = stored(_fillers(matched, patterns, longest), "fillers")
        trusts = stored(
            patterns.join(others(fillers), pattern, "left").where(F.coalesce("others", F.lit(0)) < F.col("known"))
            .select(*pattern, (F.col("known") / (F.col("known") + F.coalesce("others", F.lit(0)) + 1)).alias("trust")), "pattern-trusts",
        )
        side = lambda name: trusts.where(F.col("side") == name).select(F.col("word").alias(name), F.col("trust").alias(f"{name}_trust"))
        trusted = stored(
            fillers.join(side("before"), "before", "left").join(side("after"), "after", "left")
            .where("before_trust is not null and after_trust is not null or n = 1 and coalesce(before_trust, after_trust) is not null"), "trusted-fillers",
        )
        scores = trusted.select("token", F.explode(F.array(*[
            F.struct(F.lit(c).alias("side"), F.col(c).alias("word"), F.col(f"{c}_trust").alias("trust")) for c in ("before", "after")])).alias("p")
        ).where("p.trust is not null").distinct().groupBy("token").agg((1 - F.exp(F.sum(F.log(1 - F.col("p.trust"))))).alias("score"))
        found = stored(scores.where(F.col("score") >= confidence).select("token"), "found")
        here = trusted.join(found, "token", "left_semi")
        elsewhere = stored(spans("tokens").join(found, "token", "left_semi"), "found-elsewhere")
        places = stored(places.unionByName(_placed(here, matched)).unionByName(elsewhere.select("text_key", "start", "end")).distinct(), "found-places")
        known = stored(known.unionByName(_sides(here, "token")).unionByName(_sides(elsewhere, "token")).distinct(), "known-contexts")
    return places


def personal_data(
    docs: DataFrame, text_column: str = "text", *, rounds: int = 2, confidence: float = 0.9, support: int = 3, longest: int = 6,
) -> DataFrame:
    """`docs` with the column pii: every span of personal data, sorted by place.

    A span has start, end (code points, end exclusive) and rank, its kind's place
    in KINDS; spans of different kinds may overlap. `rounds` is how often patterns
    and tokens score each other, `confidence` the score a discovered token needs,
    `support` the known tokens a pattern needs, `longest` how many words one discovered
    identifier may have. A discovered token of 8 characters
    with 4 digits is marked wherever it stands, a shorter one or one of several
    words in its patterns only. Null texts have no spans; repeated rows get the
    same ones. Other columns stay, except one already named pii.
    """
    docs = docs.drop("pii")
    text = F.coalesce(F.col(text_column), F.lit(""))
    row = F.struct(F.length(text), F.xxhash64(text), F.xxhash64(F.lit(1), text)).cast("struct<n:int,h:bigint,g:bigint>")
    formats = F.sort_array(F.concat(*[_spans(text, k, p) for k, p in FORMATS.items()]))
    sealed = let(formats, lambda base: F.struct(base.alias("base"), _sealed(text, base).alias("sealed")))
    matched = stored(
        docs.where(F.length(text) > 0).select(row.alias("text_key"), sealed.alias("s")).select("text_key", "s.*", let(F.col("s.sealed"), _in_words).alias("t")).select("text_key", "base", "sealed", "t.*"), "personal-data",
    )
    found = _discovered(matched, rounds, confidence, support, longest).groupBy("text_key").agg(F.collect_set(F.struct(
        "start", F.lit(KINDS.index("context")).alias("rank"), "end")).alias("new"))
    short = F.transform("base", lambda s: F.struct(s["start"].alias("start"), s["rank"].alias("rank"), s["end"].alias("end")))
    spans = matched.where("size(base) > 0").select("text_key", short.alias("base")).dropDuplicates(["text_key"]).join(found, "text_key", "full")
    nothing = F.array().cast("array<struct<start:int,rank:int,end:int>>")
    return (
        docs.withColumn("text_key", row).join(
            spans.select("text_key", F.sort_array(F.concat(F.coalesce("base", nothing), F.coalesce("new", nothing))).alias("pii")),
            "text_key", "left",
        ).select(*[F.col(c) for c in docs.columns], F.coalesce("pii", nothing).alias("pii"))
    )


def span_report(marked: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Counts per format, all spans as text, and a digest of the spans found by format."""
    by_format = F.filter("pii", lambda s: s["rank"] < len(FORMATS))
    count = lambda i: F.size(F.filter("pii", lambda s: s["rank"] == i)).cast("long")
    return marked.select(
        id_column, *[count(i).alias(f"n_{k}") for i, k in enumerate(FORMATS)],
        F.sha2(_listed(by_format), 256).alias("base_sha256"), _listed(F.col("pii")).alias("spans"),
    )


def masked(marked: DataFrame, text_column: str = "text") -> DataFrame:
    """The rows with each span replaced by its kind in brackets, and without pii.

    Overlapping spans become one replacement, named for the first.
    """
    names = F.array(*[F.lit(f"[{k.upper()}]") for k in KINDS])
    text = F.col(text_column)

    def step(state: Column, s: Column) -> Column:
        fresh = s["start"] >= state["at"]
        piece = F.concat(text.substr(state["at"] + 1, s["start"] - state["at"]), F.element_at(names, s["rank"] + 1))
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"),
                        F.when(fresh, F.concat(state["pieces"], F.array(piece))).otherwise(state["pieces"]).alias("pieces"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("pieces"))
    cleaned = F.aggregate("pii", start, step, lambda s: F.concat(F.array_join(s["pieces"], ""), text.substr(s["at"] + 1, F.length(text))))
    return marked.withColumn(text_column, F.when(F.size("pii") == 0, text).otherwise(cleaned)).drop("pii")

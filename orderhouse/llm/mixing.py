"""Mix sources to target weights by temperature.

Each source's share of the tokens is raised to an exponent between 0 (all sources
alike) and 1 (as found) and normalised. The exponent is the largest that reaches
a target entropy, or the smallest that repeats no source too often. The weights
are realised as permutations of blocks of documents: a source is read through in
a new block order each time, and its last, partial reading takes blocks up to its
token budget.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from orderhouse.llm.tables import stored

BLOCKS = 1024


def _unit(*columns: Column) -> Column:
    """A fixed pseudo-random number in [0, 1) for the values."""
    return F.pmod(F.xxhash64(*columns), F.lit(1 << 30)) / float(1 << 30)


def temperature(shares: DataFrame, *, entropy: float | None = None, repeats: float | None = None) -> float:
    """The exponent for `shares` (one row per source, column share, summing to 1).

    `entropy` is a target as a part of the greatest possible; `repeats` limits how
    often any source is read when the largest is read once. Both measures fall or
    rise steadily with the exponent, so each pass over the small table cuts the
    interval into 16 parts and keeps one.
    """
    low, high = 0.0, 1.0
    for _ in range(5):
        step = (high - low) / 16
        tried = shares.select("share", F.explode(F.sequence(F.lit(0), F.lit(16))).alias("k")).withColumn(
            "raised", F.pow("share", F.lit(low) + F.col("k") * step)
        )
        measured = tried.groupBy("k").agg(
            (F.log(F.sum("raised")) - F.sum(F.col("raised") * F.log("raised")) / F.sum("raised")).alias("h"),
            F.max(F.col("raised") / F.col("share")).alias("most"), F.min(F.col("raised") / F.col("share")).alias("least"),
            F.count(F.lit(1)).alias("n"),
        )
        if entropy is not None:
            fits = measured.where(F.col("h") >= entropy * F.log("n") - 1e-12).agg(F.max("k")).first()[0]
            k = 0 if fits is None else min(fits, 15)
        else:
            fits = measured.where(F.col("most") <= (repeats or 1.0) * F.col("least") + 1e-12).agg(F.min("k")).first()[0]
            k = 15 if fits is None else max(fits - 1, 0)
        low, high = low + k * step, low + (k + 1) * step
    return low if entropy is not None else high


def mix_sources(
    docs: DataFrame, text_column: str = "text", source_column: str = "source", id_column: str = "doc_id", *,
    entropy: float | None = None, repeats: float | None = 1.5, budget: int | None = None, seed: int = 0,
) -> DataFrame:
    """The rows of `docs` as often as the mixture reads them, with `reading` and `place`.

    Tokens are words separated by white space. `budget` is the number of tokens to
    deal out over all sources; without it, it is the least that reads every
    document at least once. reading counts a document's repetitions from 0; place
    in [0, 1) orders the mixture, so that every stretch of it has the target
    weights. Documents without words weigh one token. Null sources form one
    source; repeated rows are documents of their own; other columns stay.
    """
    source = F.coalesce(F.concat(F.lit("="), F.col(source_column).cast("string")), F.lit(""))
    words = F.greatest(F.size(F.split(F.trim(F.translate(F.col(text_column), "\t\n\x0b\x0c\r", "     ")), " +")), F.lit(1))
    marked = docs.withColumns({
        "_source": source, "_block": F.pmod(F.xxhash64(F.lit(seed), F.col(id_column)), F.lit(BLOCKS)),
    })
    blocks = stored(
        marked.select("_source", "_block", F.coalesce(words, F.lit(1)).alias("_tokens"))
        .groupBy("_source", "_block").agg(F.sum("_tokens").alias("tokens")), "blocks",
    )
    sizes = blocks.groupBy("_source").agg(F.sum("tokens").alias("size"))
    total = sizes.agg(F.sum("size")).first()[0]
    if not total:
        return docs.withColumns({"reading": F.lit(0), "place": F.lit(0.0)}).limit(0)
    shares = sizes.withColumn("share", F.col("size") / total)
    exponent = temperature(shares, entropy=entropy, repeats=repeats)
    raised = shares.withColumn("raised", F.pow("share", F.lit(exponent)))
    norm, least = raised.agg(F.sum("raised"), F.min(F.col("raised") / F.col("size"))).first()
    tokens = budget if budget is not None else norm / least
    plan = raised.select("_source", "size", (F.col("raised") / norm * tokens / F.col("size")).alias("times"))
    whole = F.floor(F.col("times") + 1e-9)
    order = lambda reading: _unit(F.lit(seed), F.col("_source"), F.col("_block"), reading)
    # Blocks of the last, partial reading: those that come first in its order, up to the budget.
    ranked = blocks.join(plan, "_source").withColumn("rank", order(whole))
    before = F.sum("tokens").over(Window.partitionBy("_source").orderBy("rank", "_block")) - F.col("tokens") / 2
    cuts = ranked.withColumn("before", before).groupBy("_source").agg(
        F.first("times").alias("times"),
        F.max(F.when(F.col("before") <= (F.col("times") - F.floor(F.col("times") + 1e-9)) * F.col("size"), F.col("rank"))).alias("cut"),
    )
    cuts = stored(cuts, "mixture")
    last = F.when(order(whole) <= F.col("cut"), 1).otherwise(0)
    return (
        marked.join(cuts, "_source")
        .withColumn("_count", (whole + last).cast("int")).where("_count > 0")
        .withColumn("reading", F.explode(F.sequence(F.lit(0), F.col("_count") - 1)))
        .withColumn("place", F.least(F.lit(1 - 1e-9), (
            F.col("reading") + order(F.col("reading")) + _unit(F.col(id_column), F.col("reading")) / BLOCKS) / F.col("times")))
        .select(*[F.col(c) for c in docs.columns], "reading", "place")
    )

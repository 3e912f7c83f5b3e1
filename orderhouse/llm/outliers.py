"""Robust multivariate outliers among document statistics.

Each document is a vector of transformed text statistics. For each language and
source a minimum-covariance-determinant estimate is fitted by concentration:
starting at medians and absolute deviations, the three quarters of the documents
nearest to the centre give the next mean and covariance. Documents whose
Mahalanobis distance to that core is beyond the cutoff are rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from orderhouse.llm.tables import stored

# Character classes, in regular expressions.
WHITE_SPACE = r"\x20\x09-\x0D"
SYMBOLS = r"#*$%&|<>"
CAPITALS = "A-Z"

# Least standard deviation of each statistic, on its transformed scale. It keeps
# a corpus in which nearly every document has, say, no repeated line from
# rejecting the first document that has one.
FEATURES = {"word_length": 0.10, "symbols": 0.05, "capitals": 0.10, "dup_lines": 0.20, "repeats": 0.15}

# Median of the squared distance of a normal vector with five components.
MEDIAN_SQUARE = 4.351


def let(value: Column, body) -> Column:
    """body(value) with the value computed once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _count(text: Column, characters: str) -> Column:
    """How many of the text's characters are in the class."""
    return F.length(F.regexp_replace(text, f"[^{characters}]+", "")).cast("long")


def _repeated_words(words: Column) -> Column:
    """Words inside three-word windows that occur at least twice in the text."""
    def count(hashes: Column) -> Column:
        pairs = F.zip_with(hashes, F.slice(hashes, 2, F.greatest(F.size(hashes), F.lit(1))), lambda x, y: F.xxhash64(x, y))
        runs = F.zip_with(pairs, F.slice(hashes, 3, F.greatest(F.size(hashes), F.lit(1))), lambda x, y: F.xxhash64(x, y))
        return let(F.slice(runs, 1, F.size(hashes) - 2), lambda r: F.when(F.size(F.array_distinct(r)) == F.size(r), 0).otherwise(covered(r)))

    def covered(runs: Column) -> Column:
        placed = F.sort_array(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        again = let(placed, lambda s: F.flatten(F.filter(
            F.zip_with(s, F.slice(s, 2, F.size(s)), lambda x, y: F.when(x.h == y.h, F.array(x.i, y.i))),
            lambda x: x.isNotNull(),
        )))
        return F.size(F.array_distinct(F.flatten(F.transform(F.array_distinct(again), lambda i: F.array(i, i + 1, i + 2)))))

    return F.when(F.size(words) < 4, 0).otherwise(let(F.transform(words, lambda w: F.xxhash64(w)), count))


def text_statistics(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Each row's text replaced by its counts (see `outlier_verdicts`); other columns stay."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    words = F.array_remove(F.split(text, f"[{WHITE_SPACE}]+"), "")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(f"[^{WHITE_SPACE}]"))
    return docs.select(
        *[F.col(c) for c in docs.columns if c != text_column],
        let(words, lambda w: F.struct(F.size(w).alias("n_words"), _repeated_words(w).alias("n_repeat_words"))).alias("_words"),
        (F.length(text) - _count(text, WHITE_SPACE)).cast("long").alias("word_chars"),
        _count(text, SYMBOLS).alias("n_symbols"),
        let(lines, lambda x: F.struct(F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).alias("again"))).alias("_lines"),
        _count(text, CAPITALS).alias("n_capitals"),
    ).withColumns({
        "n_words": F.col("_words.n_words").cast("long"),
        "n_repeat_words": F.col("_words.n_repeat_words").cast("long"),
        "n_lines": F.col("_lines.n").cast("long"),
        "n_dup_lines": F.col("_lines.again").cast("long"),
    }).drop("_words", "_lines")


def _vector() -> list[Column]:
    """The transformed statistics, in the order of FEATURES."""
    share = lambda part, whole: F.sqrt(F.col(part) / F.greatest(F.col(whole), F.lit(1)))
    return [
        F.log(F.greatest(F.col("word_chars"), F.lit(1)) / F.greatest(F.col("n_words"), F.lit(1))),
        share("n_symbols", "word_chars"), share("n_capitals", "word_chars"),
        share("n_dup_lines", "n_lines"), share("n_repeat_words", "n_words"),
    ]


def _factored(estimates: DataFrame) -> DataFrame:
    """The Cholesky factor of each group's covariance, as columns l_i_j."""
    for i, least in enumerate(FEATURES.values()):
        for j in range(i + 1):
            rest = F.col(f"c_{j}_{i}") - sum((F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}") for k in range(j)), F.lit(0.0))
            factor = F.sqrt(F.greatest(rest, F.lit(0.0)) + least**2) if i == j else rest / F.col(f"l_{j}_{j}")
            estimates = estimates.withColumn(f"l_{i}_{j}", factor)
    return estimates.select("group", "scale", *[f"m_{i}" for i in range(len(FEATURES))],
                            *[f"l_{i}_{j}" for i in range(len(FEATURES)) for j in range(i + 1)])


def _square_distance(rows: DataFrame) -> DataFrame:
    """Adds d2, the squared Mahalanobis distance under the joined estimates."""
    for i in range(len(FEATURES)):
        rest = F.col(f"x_{i}") - F.col(f"m_{i}") - sum((F.col(f"l_{i}_{k}") * F.col(f"z_{k}") for k in range(i)), F.lit(0.0))
        rows = rows.withColumn(f"z_{i}", rest / F.col(f"l_{i}_{i}"))
    return rows.withColumn("d2", sum((F.col(f"z_{i}") ** 2 for i in range(len(FEATURES))), F.lit(0.0)) / F.col("scale"))


def robust_estimates(vectors: DataFrame, core: float = 0.75, steps: int = 3) -> DataFrame:
    """A robust centre and covariance factor per group of `vectors` (group, x_0, x_1, ...)."""
    span = range(len(FEATURES))
    quarter = lambda i: F.percentile_approx(f"x_{i}", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), 1000)
    start = vectors.groupBy("group").agg(*[quarter(i).alias(f"q_{i}") for i in span]).select(
        "group", F.lit(1.0).alias("scale"), *[F.col(f"q_{i}")[1].alias(f"m_{i}") for i in span],
        *[(((F.col(f"q_{i}")[2] - F.col(f"q_{i}")[0]) / 1.349) ** 2 if i == j else F.lit(0.0)).alias(f"c_{j}_{i}")
          for i in span for j in range(i + 1)],
    )
    estimates = stored(_factored(start), "robust-estimates")
    for _ in range(steps):
        near = _square_distance(vectors.join(estimates, "group")).select("group", "d2", *[f"x_{i}" for i in span])
        cut = near.groupBy("group").agg(F.percentile_approx("d2", core, 1000).alias("cut"))
        sums = near.join(cut, "group").where("d2 <= cut").groupBy("group").agg(
            F.lit(1.0).alias("scale"), *[F.avg(f"x_{i}").alias(f"m_{i}") for i in span],
            *[F.covar_pop(f"x_{j}", f"x_{i}").alias(f"c_{j}_{i}") for i in span for j in range(i + 1)],
        )
        estimates = stored(_factored(sums), "robust-estimates")
    middle = _square_distance(vectors.join(estimates, "group")).groupBy("group").agg(
        F.greatest(F.percentile_approx("d2", 0.5, 1000) / MEDIAN_SQUARE, F.lit(1.0)).alias("spread")
    )
    return estimates.join(middle, "group").withColumn("scale", F.col("spread")).drop("spread")


def outlier_verdicts(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
    group_columns: tuple[str, ...] = ("lang", "source"), *, cutoff: float = 5.0, least_group: int = 100,
) -> DataFrame:
    """One row per document: its counts, whether simple limits fail it, its distance and `kept`.

    word_chars counts characters in words, n_symbols those of `#*$%&|<>`,
    n_dup_lines non-blank lines equal to an earlier line, n_repeat_words words in
    three-word windows that occur twice or more. base_failed: under 50 words, or
    over half of the words repeat. kept: not base_failed, and within `cutoff`
    robust deviations of the documents of its group.

    Groups under `least_group` documents are judged together: per first group
    column, and if that is too small, in one group; if even that is too small, its
    documents are judged by the estimate of the whole corpus. Null texts count as empty, null group values are
    a group of their own, repeated rows are judged alike, further columns ignored.
    """
    key = lambda columns: F.xxhash64(F.lit(len(columns)), *[x for c in columns for x in (F.col(c).isNull(), F.col(c))])
    counted = stored(
        text_statistics(docs.select(
            F.col(id_column).alias("id"), F.col(text_column).alias("text"), key(group_columns).alias("fine"),
            key(group_columns[:1]).alias("coarse"),
        )).withColumn("base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))),
        "text-statistics",
    )
    passing = counted.where("not base_failed").select("id", "fine", "coarse", *[x.alias(f"x_{i}") for i, x in enumerate(_vector())])
    sizes = passing.groupBy("fine", "coarse").agg(F.count(F.lit(1)).alias("n"))
    small = F.col("n") < least_group
    rest = F.sum(F.when(small, F.col("n"))).over(Window.partitionBy("coarse"))
    groups = stored(sizes.select("fine", F.when(~small, F.col("fine")).when(rest >= least_group, F.col("coarse"))
                                 .otherwise(0).alias("group")), "groups")
    vectors = passing.join(groups, "fine")
    counts = stored(vectors.groupBy("group").agg(F.count(F.lit(1)).alias("n")), "group-sizes")
    samples = vectors.join(counts.where(F.col("n") >= least_group).select("group"), "group")
    leftover = counts.where(F.col("n") < least_group).select("group")
    if not leftover.isEmpty():  # one group at most
        samples = samples.unionByName(vectors.drop("group").crossJoin(F.broadcast(leftover)))
    estimates = stored(robust_estimates(samples), "robust-estimates")
    judged = (
        counted.withColumns({f"x_{i}": x for i, x in enumerate(_vector())})
        .join(groups, "fine", "left").join(estimates, "group", "left")
    )
    distance = F.sqrt("d2")
    return _square_distance(judged).select(
        F.col("id").alias(id_column), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & F.coalesce(distance <= cutoff, F.lit(True))).alias("kept"),
        F.when(~F.col("base_failed"), distance).alias("distance"),
    )

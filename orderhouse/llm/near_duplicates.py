"""Near-duplicate documents by bottom-k sketches.

One hash function orders all shingles; a document keeps its k smallest hashes.
Inverted lists of the kept values yield the pairs that overlap, the bottom-k of
a pair's joint sketch estimates its similarity, and full shingle sets confirm it.

Crowded lists (a passage that very many documents share, or a large family of
near copies) never produce all their pairs. Documents that could meet a partner
only in such lists are compared on their full sets instead: first with the most
central document of each list, which joins most of a family in one step, and
then, across the groups that remain, on their rarest shingles. Two sets that
similar always share one of those, so no link between groups is missed.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from orderhouse.llm.components import components
from orderhouse.llm.tables import stored
from orderhouse.llm.words import shingle_sets

SKETCH = 32
CROWD = 64


def _least_overlap(kept: int, similarity: float) -> int:
    """Kept values that two similar documents share, five deviations below the mean."""
    return max(1, math.floor(kept * similarity - 5 * math.sqrt(kept * similarity * (1 - similarity))))


def _sketches(width: int, kept: int):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, least = [], [], []
            for hashes in shingle_sets(batch.column(1), width):
                sizes.append(len(hashes))
                digests.append(hashlib.blake2b(hashes.tobytes(), digest_size=16).digest())
                least.append(hashes[:kept].view(np.int64))
            ends = np.cumsum([0, *map(len, least)]).astype(np.int32)
            values = pa.array(np.concatenate(least) if least else np.zeros(0, np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.ListArray.from_arrays(pa.array(ends), values)],
                names=["id", "size", "digest", "sketch"],
            )
    return read


def _full_sets(width: int):
    """The shingles of the rows whose set has the digest that was sketched for their id."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, hashes in enumerate(shingle_sets(batch.column(1), width)):
                if hashlib.blake2b(hashes.tobytes(), digest_size=16).digest() != batch.column(2)[row].as_py():
                    continue
                values = pa.array(hashes.view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, 1), pa.ListArray.from_arrays(pa.array([0, len(hashes)], pa.int32()), values)],
                    names=["id", "shingles"],
                )
    return read


def _confirm(width: int, percent: int):
    """Keep the pairs of texts whose full shingle sets are similar enough."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, left = None, None
        for batch in batches:
            keep = []
            for row, right in enumerate(shingle_sets(batch.column(3), width)):
                if batch.column(0)[row] != last:
                    last, left = batch.column(0)[row], next(shingle_sets(batch.column(2).slice(row, 1), width))
                both = len(np.intersect1d(left, right, assume_unique=True))
                keep.append(100 * both >= percent * (len(left) + len(right) - both))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))
    return read


def _alike(size_a: F.Column, size_b: F.Column, percent: int) -> F.Column:
    """Sizes that allow the similarity at all."""
    return (100 * F.least(size_a, size_b)) >= percent * F.greatest(size_a, size_b)


def _crowded_links(texts: DataFrame, ids: DataFrame, width: int, percent: int, crowd: int) -> DataFrame:
    """Links among documents whose shared values all lie in crowded lists (see module text)."""
    sets = stored(
        texts.join(ids, "id").select("id", "text", "digest")
        .mapInArrow(_full_sets(width), "id long, shingles array<long>").dropDuplicates(["id"]), "crowded-sets",
    )
    each = sets.select("id", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle"))
    known = stored(
        each.join(each.groupBy("shingle").agg(F.count(F.lit(1)).alias("seen")), "shingle"), "crowded-shingles"
    )
    central = known.groupBy("id").agg(F.avg("seen").alias("central"))
    hubs = (
        known.where(F.col("seen") > crowd).join(central, "id").groupBy("shingle")
        .agg(F.max_by("id", F.struct("central", -F.col("id"))).alias("hub"))
    )
    stars = (
        known.where(F.col("seen") > crowd).join(hubs, "shingle").where("id <> hub")
        .select(F.col("hub").alias("a"), F.col("id").alias("b")).distinct()
    )

    def confirmed(pairs: DataFrame) -> DataFrame:
        both = F.size(F.array_intersect("left", "right"))
        return (
            pairs.join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("right")), "b")
            .join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("left")), "a")
            .where(100 * both >= percent * (F.size("left") + F.size("right") - both)).select("a", "b")
        )

    near = stored(confirmed(stars), "crowded-links")
    groups = components(near)
    # The rarest shingles first; a partner of similar size must share one of the first few.
    rank = F.row_number().over(Window.partitionBy("id").orderBy("seen", "shingle"))
    most = lambda share: F.col("size") - F.ceil(F.col("size") * F.lit(share)) + 1
    probe = (
        known.withColumn("place", rank).where((F.col("seen") > 1) & (F.col("place") <= most(percent / 100)))
        .join(groups.withColumnRenamed("node", "id"), "id", "left")
        .withColumn("component", F.coalesce("component", "id"))
    )
    mixed = probe.groupBy("shingle").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x < y")
    probe = stored(probe.join(mixed.select("shingle"), "shingle", "left_semi"), "crowded-probes")
    index = probe.where(F.col("place") <= most(2 * percent / (100 + percent)))
    a, b = probe.alias("a"), index.alias("b")
    order = (F.col("a.size") > F.col("b.size")) | ((F.col("a.size") == F.col("b.size")) & (F.col("a.id") > F.col("b.id")))
    room = 1 + F.least(F.col("a.size") - F.col("a.place"), F.col("b.size") - F.col("b.place"))
    others = (
        a.join(b, (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.component") != F.col("b.component")) & order
               & _alike(F.col("a.size"), F.col("b.size"), percent)
               & ((100 + percent) * room >= percent * (F.col("a.size") + F.col("b.size"))))
        .select(F.col("a.id").alias("a"), F.col("b.id").alias("b")).distinct()
    )
    return near.unionByName(confirmed(others))


def near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", *,
    width: int = 5, percent: int = 80, kept: int = SKETCH, crowd: int = CROWD,
) -> DataFrame:
    """(id, n_shingles, component_id, kept): every document with its group of near copies.

    Documents link when their sets of `width`-word shingles (words lower-cased in
    A-Z, split at white space) reach `percent` hundredths in Jaccard similarity.
    component_id is the smallest id a document reaches over links; kept marks that
    document. A text shorter than `width` words is one shingle; null, empty and
    blank texts have none, link with nothing and are kept. Repeated rows of one id
    give one row each; rows with a null id are returned with themselves as group.
    Other columns of `docs` are ignored, whatever their names.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    similarity = percent / 100
    marks = stored(
        texts.mapInArrow(_sketches(width, kept), "id long, size long, digest binary, sketch array<long>"), "sketches"
    )
    full = marks.where("size > 0 and id is not null")
    classes = stored(full.groupBy("digest").agg(F.min("id").alias("id")), "classes")
    members = stored(full.join(classes.select("id"), "id", "left_semi").dropDuplicates(["id"]), "members")
    values = members.select("id", "size", F.explode("sketch").alias("value"))
    counts = values.groupBy("value").agg(F.count(F.lit(1)).alias("seen")).where("seen > 1")
    listed = stored(values.join(counts, "value"), "inverted-lists")

    need = F.when(F.col("size") < kept, F.least(F.ceil(F.col("size") * similarity), F.lit(_least_overlap(kept, similarity)))
                  ).otherwise(_least_overlap(kept, similarity))
    a, b = listed.where(F.col("seen") <= crowd).alias("a"), listed.where(F.col("seen") <= crowd).alias("b")
    pairs = (
        a.join(b, (F.col("a.value") == F.col("b.value")) & (F.col("a.id") < F.col("b.id"))
               & _alike(F.col("a.size"), F.col("b.size"), percent))
        .select(F.col("a.id").alias("a"), F.col("b.id").alias("b")).distinct()
    )
    union = F.slice(F.array_sort(F.array_union("left", "right")), 1, kept)
    shared = F.size(F.array_intersect(union, F.array_intersect("left", "right")))
    side = lambda name, to: members.select(F.col("id").alias(name), F.col("sketch").alias(to))
    likely = (
        pairs.join(side("a", "left"), "a").join(side("b", "right"), "b")
        .where(shared >= F.floor(F.size(union) * similarity - 5 * F.sqrt(F.size(union) * similarity * (1 - similarity))))
        .select("a", "b")
    )
    links = (
        likely.join(texts.select(F.col("id").alias("b"), F.col("text").alias("right")), "b")
        .join(texts.select(F.col("id").alias("a"), F.col("text").alias("left")), "a")
        .select("a", "b", "left", "right").mapInArrow(_confirm(width, percent), "a long, b long")
    )
    crowded = stored(
        listed.where(F.col("seen") > crowd).groupBy("id").agg(F.count(F.lit(1)).alias("busy"), F.first("size").alias("size"))
        .where(F.col("busy") >= need).select("id").join(members.select("id", "digest"), "id"), "crowded",
    )
    if not crowded.isEmpty():
        links = links.unionByName(_crowded_links(texts, crowded, width, percent, crowd))
    groups = components(links)
    grouped = classes.join(groups.withColumnRenamed("node", "id"), "id", "left").select(
        "digest", F.coalesce("component", "id").alias("component_id")
    )
    return (
        marks.select("id", "size", F.when(F.col("size") > 0, F.col("digest")).alias("digest"))
        .join(grouped, "digest", "left")
        .select(
            F.col("id").alias(id_column), F.col("size").alias("n_shingles"),
            F.coalesce("component_id", "id").alias("component_id"),
            F.coalesce(F.coalesce("component_id", "id") == F.col("id"), F.lit(True)).alias("kept"),
        )
    )

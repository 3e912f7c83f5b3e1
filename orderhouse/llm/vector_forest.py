"""Near-duplicate vectors by a forest of random projection trees.

In every tree a cell of vectors is cut at the medians of a few random projections;
vectors close to a cut go to both sides. Cells that are still too large are cut
again. Vectors are compared inside the leaves, where each leaf reports only the
links that hold its groups together. The links of all trees give the components,
and the number of links of a vector is then counted inside its component.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderhouse.llm.components import components
from orderhouse.llm.tables import stored

BLOCK = 1024


def _units(vectors: list) -> np.ndarray:
    """Vectors of one length as rows of length one, in double precision."""
    x = np.array([np.asarray(v, float) for v in vectors])
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A digest for each usable vector: not null, not zero, all components finite."""
    for batch in batches:
        digests = []
        for v in batch.column(1):
            x = np.array(v.as_py() or [0.0], float)  # a null component becomes nan
            usable = np.isfinite(x).all() and x.any()
            digests.append(hashlib.blake2b((x + 0.0).tobytes(), digest_size=16).digest() if usable else None)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(digests, pa.binary())], names=["id", "vector", "digest"])


def _projections(cuts: int, seed: int):
    """Each vector's projections on the random directions of its cell."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            table = batch.to_pandas()
            values = np.empty((len(table), cuts))
            for (tree, cell, width), rows in table.groupby(["tree", "cell", table["vector"].str.len()]).indices.items():
                directions = np.random.default_rng([seed, tree, cell & 0x7FFFFFFF, width]).standard_normal((width, cuts))
                values[rows] = _units(table["vector"].iloc[rows].tolist()) @ directions
            lists = pa.FixedSizeListArray.from_arrays(pa.array(values.ravel()), cuts).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], names=[*batch.schema.names, "p"])
    return read


def _branches(sides: Column):
    """From a path to the paths one cut further."""
    return lambda path: F.transform(sides, lambda side: 2 * path + side)


def _leaves(rows: DataFrame, leaf: int, spill: float) -> DataFrame:
    """`rows` (tree, cell, id, vector) with cells cut until none has more than `leaf` vectors."""
    done, largest = [], None
    for level in range(64):
        sizes = rows.groupBy("tree", "cell").agg(F.count(F.lit(1)).alias("n"))
        most = sizes.agg(F.max("n")).first()[0] or 0
        if most <= leaf or largest is not None and most > 0.9 * largest:
            done.append(rows)
            break
        largest, cuts = most, min(6, math.ceil(math.log2(most / leaf)) + 1)
        large = sizes.where(F.col("n") > leaf).select("tree", "cell")
        if level:
            done.append(rows.join(large, ["tree", "cell"], "left_anti"))
            rows = rows.join(large, ["tree", "cell"], "left_semi")
        placed = stored(rows.mapInArrow(_projections(cuts, level), "tree int, cell long, id long, vector array<float>, p array<double>"), "projections")
        edges = placed.groupBy("tree", "cell").agg(*[
            F.percentile_approx(F.col("p")[i], F.array(F.lit(0.5 - spill), F.lit(0.5 + spill)), 1000).alias(f"e_{i}") for i in range(cuts)])
        both = placed.join(edges, ["tree", "cell"])
        path = F.array(F.lit(0).cast("long"))
        for i in range(cuts):
            here = F.col("p")[i]
            sides = F.filter(F.array(F.when(here <= F.col(f"e_{i}")[1], 0), F.when(here >= F.col(f"e_{i}")[0], 1)), lambda s: s.isNotNull())
            path = F.flatten(F.transform(path, _branches(sides)))
        rows = stored(both.withColumn("side", F.explode(path)).select("tree", F.xxhash64("cell", "side").alias("cell"), "id", "vector"), "cells")
    out = done[0]
    for more in done[1:]:
        out = out.unionByName(more)
    return out


def _joining_links(least: float):
    """The links that hold a leaf's groups together: a spanning forest of its similar pairs."""
    def compare(leaf: pd.DataFrame) -> pd.DataFrame:
        links = []
        for _, rows in leaf.groupby(leaf["vector"].str.len()):
            ids, x = rows["id"].to_numpy(), _units(rows["vector"].tolist())
            group = np.arange(len(x))
            for at in range(0, len(x), BLOCK):
                left, right = np.nonzero(x[at : at + BLOCK] @ x.T >= least)
                for a, b in zip((left + at).tolist(), right.tolist()):
                    if a < b and group[a] != group[b]:
                        group[group == group[b]] = group[a]
                        links.append((ids[a], ids[b]))
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")
    return compare


def _link_counts(least: float):
    """How many vectors of the other block, or of one's own, each vector is similar to."""
    def count(part: pd.DataFrame) -> pd.DataFrame:
        totals = np.zeros(len(part), "int64")
        i, j = part["i"].iloc[0], part["j"].iloc[0]
        component, copies, block = (part[c].to_numpy() for c in ("component", "copies", "block"))
        for _, at in part.groupby(part["vector"].str.len()).indices.items():
            x = _units(part["vector"].iloc[at].tolist())
            for lo in range(0, len(at), BLOCK):
                rows = at[lo : lo + BLOCK]
                near = (x[lo : lo + BLOCK] @ x.T >= least) & (component[rows, None] == component[at]) & (rows[:, None] != at)
                if i != j:
                    near &= block[rows, None] != block[at]
                totals[rows] += near @ copies[at]
        return pd.DataFrame({"id": part["id"], "links": totals})
    return count


def near_vectors(
    vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", *,
    least: float = 0.95, trees: int = 5, leaf: int = 2048, spill: float = 0.05,
) -> DataFrame:
    """(id, n_links, component_id, kept): every vector with its group of near copies.

    Vectors link at a cosine of `least` or more, in double precision. component_id is
    the smallest id reached over links. `trees`, `leaf` (vectors per leaf) and `spill`
    (the part of a cell on each side of a cut that goes both ways) trade work for
    recall; a pair is missed only if every tree separates it. Vectors that are null,
    empty, zero or hold null or non-finite components link with nothing, nor do
    vectors of different lengths. Equal vectors and repeated rows link with each other.
    """
    given = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<float>").alias("vector"))
    keyed = stored(given.mapInArrow(_keys, "id long, vector array<float>, digest binary"), "vectors")
    usable = keyed.where("digest is not null and id is not null")
    classes = stored(usable.groupBy("digest").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")), "vector-classes")
    distinct = usable.join(classes.select("digest", "id"), ["digest", "id"], "left_semi").dropDuplicates(["id"]).select("id", "vector")
    roots = distinct.select(F.explode(F.sequence(F.lit(0), F.lit(trees - 1))).alias("tree"), F.lit(0).cast("long").alias("cell"), "id", "vector")
    links = _leaves(roots, leaf, spill).groupBy("tree", "cell").applyInPandas(_joining_links(least), "a long, b long")
    groups = stored(components(links).withColumnRenamed("node", "id"), "vector-groups")

    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("n"))
    packs = max(1, groups.count() // BLOCK)
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    members = (
        distinct.join(groups, "id").join(classes.select("id", "copies"), "id").join(sizes, "component")
        .withColumn("block", F.pmod(F.xxhash64("id"), blocks).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .select("id", "vector", "component", "copies", "block", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"),
                F.when(blocks > 1, -1 - F.col("component")).otherwise(F.pmod(F.xxhash64("component"), F.lit(packs))).alias("pack"))
    )
    counts = (
        members.groupBy("pack", "i", "j").applyInPandas(_link_counts(least), "id long, links long")
        .groupBy("id").agg(F.sum("links").alias("links"))
    )
    by_class = classes.join(groups, "id", "left").join(counts, "id", "left").select(
        "digest", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    return keyed.select("id", F.when(F.col("id").isNotNull(), F.col("digest")).alias("digest")).join(by_class, "digest", "left").select(
        F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
        F.coalesce(F.coalesce("component_id", "id") == F.col("id"), F.lit(True)).alias("kept"),
    )

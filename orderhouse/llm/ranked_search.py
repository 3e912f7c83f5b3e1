"""Ranked search over all documents without random access: NRA.

The documents are cut into blocks. Every block has, for each term of the queries, a
list of its documents sorted by impact. A query reads its lists in step, a stretch at
a time. What a document has shown so far is the lower end of its score; the next
impacts of the lists it has not been seen in bound the rest. Reading stops when the
best k of the block, their ties and their final scores can no longer change. The best
of all blocks are then ranked together, so memory follows a block, never the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderhouse.llm.tables import stored
from orderhouse.llm.words import NOT_ALPHANUMERIC, text_slices, word_hashes

BLOCK_DOCUMENTS = 1 << 14
QUERIES_AT_ONCE = 1000
STRETCH = 64


class Best(NamedTuple):
    """The best documents of a block by number, their scores, and how many list entries were read."""

    documents: np.ndarray
    scores: np.ndarray
    read: int


def best_documents(lists: list[tuple[np.ndarray, np.ndarray]], documents: int, k: int, stretch: int = STRETCH) -> Best:
    """The k best documents of a block for lists of (documents, impacts), greatest impact first.

    A document's score is the sum of its impacts. Documents are numbered in the order
    that decides ties. A list given twice counts twice.
    """
    lists = [entry for entry in lists if len(entry[0])]
    low, seen = np.zeros(documents, np.int64), np.zeros((len(lists), documents), bool)
    at, step = 0, stretch
    longest = max((len(d) for d, _ in lists), default=0)
    while at < longest:
        for row, (members, impacts) in enumerate(lists):
            part = members[at : at + step]
            low[part] += impacts[at : at + step]
            seen[row, part] = True
        at += step
        ahead = np.array([impacts[at] if at < len(impacts) else 0 for _, impacts in lists], np.int64)
        met = np.flatnonzero(low)
        if at < longest and len(met) >= k:
            # Only documents that could still enter need their upper end computed.
            bar = np.partition(low[met], len(met) - k)[len(met) - k]
            near = met[low[met] + ahead.sum() >= bar]
            high = low[near] + ahead @ ~seen[:, near]
            order = np.lexsort((near, -low[near]))
            top, last = order[:k], near[order[k - 1]]
            final = (high[top] == low[near[top]]).all()
            rest = order[k:]
            beaten = (high[rest] < bar) | ((high[rest] == bar) & (near[rest] > last))
            if final and beaten.all() and ahead.sum() < bar:
                break
        step *= 2
    met = np.flatnonzero(low)
    top = met[np.lexsort((met, -low[met]))[:k]]
    return Best(top, low[top], sum(min(at, len(d)) for d, _ in lists))


def _occurrences(terms: np.ndarray):
    """Per document: its number of terms, and which of the sorted `terms` it holds how often."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_slices(batch.column(1)):
                words, bounds = word_hashes(data, offsets, NOT_ALPHANUMERIC)
                place = np.minimum(np.searchsorted(terms, words), max(len(terms) - 1, 0))
                found = np.flatnonzero(terms[place] == words) if len(terms) else np.zeros(0, int)
                rows = np.searchsorted(bounds, found, "right") - 1
                keys, times = np.unique(rows * (len(terms) + 1) + place[found], return_counts=True)
                ends = np.searchsorted(keys, np.arange(len(bounds)) * (len(terms) + 1)).astype(np.int32)
                numbers = pa.array((keys % (len(terms) + 1)).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(bounds) - 1), pa.array(np.diff(bounds).astype(np.int64)),
                     pa.ListArray.from_arrays(pa.array(ends), numbers),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(times.astype(np.int32)))],
                    names=["id", "n", "terms", "times"],
                )
    return read


def _block_winners(queries: list[tuple[int, np.ndarray]], weights: np.ndarray, documents: int, total: int, k: int, block: int):
    """For each block of documents and each query, its k best documents."""
    def winners(ids: np.ndarray, n: np.ndarray, owners: np.ndarray, terms: np.ndarray, times: np.ndarray):
        m = 25 + (75 * n * documents) // total
        impacts = weights[terms] * ((1_000_000_000 * times) // (1000 * times + 8 * m[owners]))
        order = np.lexsort((owners, -impacts, terms))
        terms, owners, impacts = terms[order], owners[order], impacts[order]
        bounds = np.searchsorted(terms, np.arange(len(weights) + 1))
        for number, wanted in queries:
            lists = [(owners[bounds[t] : bounds[t + 1]], impacts[bounds[t] : bounds[t + 1]]) for t in wanted]
            best = best_documents(lists, len(ids), k)
            for document, score in zip(best.documents, best.scores):
                yield number, int(ids[document]), int(score)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []

        def judged() -> pa.RecordBatch:
            table = pa.Table.from_batches(waiting).combine_chunks().sort_by("id")
            waiting.clear()
            sizes = np.diff(table["terms"].combine_chunks().offsets.to_numpy())
            flat = lambda c: table[c].combine_chunks().flatten().to_numpy().astype(np.int64)
            rows = list(winners(table["id"].to_numpy(), table["n"].to_numpy(), np.repeat(np.arange(len(sizes)), sizes),
                                flat("terms"), flat("times")))
            columns = zip(*rows) if rows else ([], [], [])
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["query", "id", "score"])

        for batch in batches:
            for at in range(0, batch.num_rows, block):
                waiting.append(batch.slice(at, block))
                if sum(b.num_rows for b in waiting) >= block:
                    yield judged()
        if waiting:
            yield judged()
    return read


def _ranked(docs: DataFrame, questions: list[tuple], k: int, block: int) -> DataFrame:
    """The best documents for a bounded list of (number, text)."""
    column = pa.array([text for _, text in questions], pa.large_string())
    hashes = [
        words[lo:hi] for _, data, offsets in text_slices(column)
        for words, bounds in [word_hashes(data, offsets, NOT_ALPHANUMERIC)] for lo, hi in zip(bounds[:-1], bounds[1:])
    ]
    terms = np.unique(np.concatenate(hashes))
    queries = [(number, np.searchsorted(terms, h)) for (number, _), h in zip(questions, hashes)]
    spark = docs.sparkSession
    held = stored(docs.mapInArrow(_occurrences(terms), "id long, n long, terms array<int>, times array<int>"), "occurrences")
    documents, total = held.where("n > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    counts = np.zeros(len(terms))
    # One row per term of the bounded list of questions.
    for term, seen in held.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        counts[term] = seen
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * c + 1))) for c in counts], np.int64)
    return held.where("id is not null and size(terms) > 0").mapInArrow(
        _block_winners(queries, weights, documents, max(total, 1), k, block), "query long, id long, score long"
    ) if documents else spark.createDataFrame([], "query long, id long, score long")


def ranked_search(
    docs: DataFrame, questions: DataFrame, *, id_column: str = "doc_id", text_column: str = "text",
    question_column: str = "item_id", question_text_column: str = "text", k: int = 10,
    block: int = BLOCK_DOCUMENTS, questions_at_once: int = QUERIES_AT_ONCE,
) -> DataFrame:
    """(question, rank, id, score): the k best documents for each question.

    Terms are runs of ASCII digits and letters and of all characters beyond ASCII;
    A-Z is lower-cased. Rare terms weigh more, and further occurrences in a document,
    or occurrences in a long one, add less. All is integer arithmetic but the
    logarithm of a term's weight, so scores are the same on every machine. Documents
    without a common term don't appear; equal scores rank by ascending id.

    Questions are read `questions_at_once` at a time; each group passes over the
    documents once. A null or blank question finds nothing; of several texts with one
    number the least is asked. Documents with a null id count in the statistics
    but are never found; a document whose row is repeated can appear once per row.
    Terms are told apart by 64-bit hashes.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    asked = questions.groupBy(F.col(question_column).cast("long").alias("query")).agg(
        F.min(question_text_column).alias("text")
    ).where("query is not null and text is not null")
    groups = math.ceil(asked.count() / questions_at_once)
    found = docs.sparkSession.createDataFrame([], "query long, id long, score long")
    for group in range(groups):
        part = [tuple(r) for r in asked.where(F.pmod(F.xxhash64("query"), F.lit(groups)) == group).toLocalIterator()]
        if part:
            found = found.unionByName(_ranked(texts, part, k, block))
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return stored(found, "block-winners").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        F.col("query").alias(question_column), "rank", F.col("id").alias(id_column), "score"
    )

"""Remove passages that an earlier document already holds, by super-k-mers.

A window is a number of consecutive words. Its minimiser is the smallest hash among
its short word runs, so equal windows have equal minimisers. Consecutive windows that
share one form a stretch, which travels as a whole: about three words are moved for
every word of text instead of fifty.

1. Every stretch is described by its minimiser and a digest. Equal stretches hold the
   same windows, so all but those of the first document are repeats as a whole.
2. Minimisers that only one document has are settled. Of the others, the stretches of
   the first documents are sent, as one string each, to the bucket of their minimiser.
   There the windows are sorted as text and the first document of each is known.
3. A bucket with very many different stretches (the edges of a passage that a large
   share of all documents quote) is dealt anew by whole windows, each as a 128-bit
   digest, so that no task has to hold the bucket.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderhouse.llm.tables import looked_up, stored
from orderhouse.llm.words import AS_WRITTEN, WHITE_SPACE, mixed, text_slices, word_hashes

WIDTH = 50
RUN = 8
LONGEST = 64
CROWD = 512

_STEP = np.uint64(0x9FB21C651E98DF25)
_BACK = np.uint64(pow(0x9FB21C651E98DF25, -1, 1 << 64))


def _combined(values: np.ndarray, width: int, join) -> np.ndarray:
    """`join` over every `width` consecutive values, from runs of doubled length."""
    out, done, run, length = None, 0, values, 1
    while width:
        if width & 1:
            part = run[done:]
            out = part if out is None else join(out[: len(part)], part)
            done += length
        width >>= 1
        if width:
            run, length = join(run[: max(len(run) - length, 0)], run[length:]), 2 * length
    return out


def _chained(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return mixed(left * _STEP + right)


def stretches(column: pa.Array, width: int, run: int) -> Iterator[tuple[np.ndarray, ...]]:
    """(row, first word, windows, minimiser, digest) of each stretch, for parts of a text column."""
    for row, data, offsets in text_slices(column):
        words, bounds = word_hashes(data, offsets, WHITE_SPACE, AS_WRITTEN)
        starts = len(words) - width + 1
        if starts < 1:
            continue
        runs = _combined(words, run, _chained)
        least = _combined(runs, width - run + 1, np.minimum)[:starts]
        owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        inside = owner[:starts] == owner[width - 1 :]
        cut = np.ones(starts + 1, bool)
        cut[1:-1] = (least[1:] != least[:-1]) | (owner[1:starts] != owner[: starts - 1]) | (inside[1:] != inside[:-1])
        # A text that repeats itself can keep one minimiser for long; its stretch is cut to parts.
        place = np.arange(starts + 1)
        cut |= (place - np.maximum.accumulate(np.where(cut, place, 0))) % LONGEST == 0
        edges = np.flatnonzero(cut)
        first, end = edges[:-1][inside[edges[:-1]]], edges[1:][inside[edges[:-1]]]
        # Prefix sums give the digest of any span of runs in one step; the shift makes it free of position.
        with np.errstate(over="ignore"):
            power = np.cumprod(np.full(len(runs) + 1, _STEP, np.uint64))
            shift = np.cumprod(np.full(len(runs) + 1, _BACK, np.uint64))
            sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mixed(runs + _STEP) * power[:-1], dtype=np.uint64)))
            digest = mixed((sums[end + width - run] - sums[first]) * shift[first])
        yield row + owner[first], first - bounds[owner[first]], end - first, least[first], digest


def _described(width: int, run: int):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, first, windows, least, digest in stretches(batch.column(2), width, run):
                own = batch.select([0, 1]).take(pa.array(row))
                yield pa.RecordBatch.from_arrays(
                    [*own.columns, pa.array(first.astype(np.int32)), pa.array(windows.astype(np.int32)),
                     pa.array(least.view(np.int64)), pa.array(digest.view(np.int64))],
                    names=["id", "mark", "start", "windows", "least", "digest"],
                )
    return read


def _packed(width: int):
    """Each wanted stretch as its words joined by spaces."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 256):
                batch = whole.slice(at, 256)
                rows = []
                for number, mark, text, wanted in zip(*(batch.column(k).to_pylist() for k in range(4))):
                    words = text.encode().split()
                    rows += [
                        (number, mark, s["start"], s["least"], s["crowded"], b" ".join(words[s["start"] : s["start"] + s["windows"] + width - 1]))
                        for s in wanted
                    ]
                kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.bool_(), pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names=["id", "mark", "start", "least", "crowded", "words"]
                )
    return read


def _windows(words: bytes, width: int) -> Iterator[bytes]:
    """Every window of a packed stretch, as a part of its bytes."""
    spaces = [-1, *np.flatnonzero(np.frombuffer(words, np.uint8) == 32).tolist(), len(words)]
    for k in range(len(spaces) - width):
        yield words[spaces[k] + 1 : spaces[k + width]]


def _bucket_repeats(width: int):
    """Windows that a smaller document has too; rows arrive sorted by bucket."""
    def rows(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            yield from zip(*(batch.column(k).to_pylist() for k in range(5)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple] = []
        for _, bucket in groupby(rows(batches), key=lambda r: r[0]):
            windows = sorted(
                (window, number, mark, start + k) for _, number, mark, start, words in bucket for k, window in enumerate(_windows(words, width))
            )
            last = first = None
            for window, number, mark, at in windows:
                if window != last:
                    last, first = window, number
                elif number > first:
                    found.append((number, mark, at, at + width))
            if len(found) > 100_000:
                yield _spans(found)
                found = []
        if found:
            yield _spans(found)
    return read


def _spans(found: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32())
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), kinds)], names=["id", "mark", "start", "stop"])


def _digests(width: int):
    """Each window of a packed stretch as a 128-bit digest in two halves."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 1024):
                batch = whole.slice(at, 1024)
                halves, sizes = [], []
                for words in batch.column(3).to_pylist():
                    parts = [hashlib.blake2b(w, digest_size=16).digest() for w in _windows(words, width)]
                    halves += parts
                    sizes.append(len(parts))
                own = batch.select([0, 1, 2]).take(pa.array(np.repeat(np.arange(len(sizes)), sizes)))
                within = np.arange(sum(sizes)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                pair = np.frombuffer(b"".join(halves), np.int64).reshape(-1, 2)
                start = pa.array((own.column(2).to_numpy() + within).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [own.column(0), own.column(1), start, pa.array(pair[:, 0].copy()), pa.array(pair[:, 1].copy())],
                    names=["id", "mark", "start", "high", "low"],
                )
    return read


def _without_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of each text that no span covers."""
    for whole in batches:
        for at in range(0, whole.num_rows, 256):
            batch = whole.slice(at, 256)
            totals, removed, texts = [], [], []
            for text, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                words = (text or "").encode().split()
                totals.append(len(words))
                if spans:
                    gone = np.zeros(len(words) + 1, np.int32)
                    edges = np.array([(s["start"], s["stop"]) for s in spans])
                    np.add.at(gone, edges[:, 0], 1)
                    np.add.at(gone, edges[:, 1], -1)
                    words = [words[k] for k in np.flatnonzero(np.cumsum(gone[:-1]) == 0).tolist()]
                removed.append(totals[-1] - len(words))
                texts.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(totals, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.string())],
                names=["id", "n_words", "n_removed", "text"],
            )


def repeated_spans(texts: DataFrame, width: int = WIDTH, run: int = RUN, crowd: int = CROWD) -> DataFrame:
    """(id, mark, start, stop): word spans of (id, mark, text) rows that repeat a smaller id's windows."""
    key = ["least", "digest", "windows"]
    cuts = stored(texts.where("id is not null and text is not null").mapInArrow(
        _described(width, run), "id long, mark long, start int, windows int, least long, digest long"
    ), "stretches")
    kinds = stored(cuts.groupBy(*key).agg(F.min("id").alias("first"), F.max("id").alias("last"), F.count(F.lit(1)).alias("n")), "kinds")
    buckets = kinds.groupBy("least").agg(F.min("first").alias("lo"), F.max("last").alias("hi"), F.count(F.lit(1)).alias("n")).where("lo < hi")
    shared = looked_up(kinds.withColumnRenamed("n", "times"), buckets, ["least"]).select(
        *key, "first", (F.col("n") > 1).alias("open"), (F.col("n") > crowd).alias("crowded"), F.col("times").alias("n")
    )
    members = stored(looked_up(cuts, stored(shared, "shared-kinds"), key), "members")
    whole = members.where("id > first").select("id", "mark", "start", (F.col("start") + F.col("windows") + width - 1).alias("stop"))
    wanted = members.where("id = first and open").groupBy("id", "mark").agg(
        F.collect_list(F.struct("start", "windows", "least", "crowded")).alias("wanted")
    )
    packed = stored(texts.join(wanted, ["id", "mark"]).select("id", "mark", "text", "wanted").mapInArrow(
        _packed(width), "id long, mark long, start int, least long, crowded boolean, words binary"
    ), "packed-stretches")
    sorted_buckets = packed.where("not crowded").select("least", "id", "mark", "start", "words").repartition("least").sortWithinPartitions("least")
    spans = whole.unionByName(sorted_buckets.mapInArrow(_bucket_repeats(width), "id long, mark long, start int, stop int"))
    crowded = packed.where("crowded")
    if not crowded.isEmpty():
        single = stored(crowded.select("id", "mark", "start", "words").mapInArrow(
            _digests(width), "id long, mark long, start int, high long, low long"
        ), "single-windows")
        seen = single.groupBy("high", "low").agg(F.min("id").alias("first"), F.max("id").alias("last"), F.count(F.lit(1)).alias("n"))
        again = looked_up(single, stored(seen.where("first < last"), "repeated-windows"), ["high", "low"])
        spans = spans.unionByName(again.where("id > first").select("id", "mark", "start", (F.col("start") + width).alias("stop")))
    return spans


def without_repeats(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", *,
    width: int = WIDTH, run: int = RUN, crowd: int = CROWD,
) -> DataFrame:
    """(id, n_words, n_removed, text): every document without the passages that an earlier one holds.

    Words are separated by ASCII white space and compared as written. A word goes if
    any window of `width` words over it also stands in a document with a smaller id.
    All documents are judged as they came in. The text that is left has single spaces.
    Null, empty and blank texts have no words; a document shorter than a window keeps
    all. Rows with a null id are returned whole and take nothing from others. Repeated
    rows of one id give one row each and never remove each other's words. Other
    columns of `docs` are ignored, whatever their names.
    """
    texts = docs.select(
        F.col(id_column).cast("long").alias("id"), F.xxhash64(text_column).alias("mark"), F.col(text_column).alias("text")
    )
    spans = repeated_spans(texts, width, run, crowd).distinct().groupBy("id", "mark").agg(
        F.collect_list(F.struct("start", "stop")).alias("spans")
    )
    return texts.join(spans, ["id", "mark"], "left").select("id", "text", "spans").mapInArrow(
        _without_spans, "id long, n_words long, n_removed long, text string"
    ).withColumnRenamed("id", id_column)

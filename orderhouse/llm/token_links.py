"""Align the tokens of two tokenizers and count which of their ids go together.

Both encode the same bytes, so a token of one meets a token of the other where their
byte ranges overlap, and places where tokens of both end cut a text into groups. A
space between two visible characters is such a place in every text, so each distinct
word is encoded and aligned once for a few megabytes of text.

How many documents hold a pair of ids is counted in dense vectors: the distinct pairs
get the numbers of a minimal perfect hash, every task adds up its documents under them,
and a tree of sums joins the vectors. A second pass aligns the documents again and looks
the counts up; the key stored under a number confirms each lookup. Pairs beyond
what one vector may hold are split by their first id, with one more pass for each part.
"""

from __future__ import annotations

import json
import pickle
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderhouse.llm.perfect_hash import PerfectHash
from orderhouse.llm.tables import stored

PAIRS_AT_ONCE = 1 << 22
SLICE_CHARACTERS = 1 << 24
WORDS_AT_ONCE = 1 << 13
CHUNK = 1 << 13
FAN_IN = 32

# How byte-level vocabularies of this family split text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")


def _byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies: visible ones for
    themselves, the others for those from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)}


@dataclass
class Words:
    """Distinct words with their tokens; the links of word w are pairs[links[w]:links[w + 1]]."""

    valid: np.ndarray
    counts: np.ndarray
    links: np.ndarray
    pairs: np.ndarray
    groups: list[bytes]


class Aligner:
    """Encodes with a byte-level BPE vocabulary (first) and a SentencePiece model (second)."""

    def __init__(self, byte_file: bytes, piece_file: bytes):
        import sentencepiece
        import tiktoken

        described = json.loads(byte_file)
        special, alphabet = {t["id"] for t in described.get("added_tokens", [])}, _byte_alphabet()
        ranks = {
            bytes(alphabet[c] for c in piece): number
            for piece, number in described["model"]["vocab"].items() if number not in special
        }
        self.first = tiktoken.Encoding("byte-level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.second = sentencepiece.SentencePieceProcessor(model_proto=piece_file)
        size = self.second.get_piece_size()
        by_id = {number: piece for piece, number in ranks.items()}
        first = [by_id.get(k, b"") for k in range(max(by_id) + 1)]
        second = [
            bytes([int(p[3:5], 16)]) if self.second.is_byte(k) else p.replace("▁", " ").encode()
            for k, p in enumerate(self.second.id_to_piece(list(range(size))))
        ]
        self.width, self.pieces = size, (first, second)
        self.lengths = tuple(np.array([len(p) for p in side], np.int64) for side in self.pieces)
        # Written forms of a token inside its side of a group and at its end.
        self.written = [b"%d%s" % (k, end) for side, last in ((first, b"|"), (second, b";")) for end in (b",", last) for k in range(len(side))]

    def words(self, words: list[str], written: bool) -> Words:
        """Align distinct words, each read as if a space stood before it; groups only if `written`."""
        # White space at the end of a word would join the next word's space, so a part ends there.
        cuts = [k + 1 for k, word in enumerate(words) if word[-1].isspace() or k % WORDS_AT_ONCE == WORDS_AT_ONCE - 1]
        edges = sorted({0, *cuts, len(words)})
        parts = [p for lo, hi in zip(edges, edges[1:]) for p in self._parts(words[lo:hi], written)]
        links = np.cumsum(np.concatenate([[0], *[np.diff(p.links) for p in parts]]))
        return Words(
            np.concatenate([p.valid for p in parts]), np.concatenate([p.counts for p in parts]), links,
            np.concatenate([p.pairs for p in parts]), [g for p in parts for g in p.groups],
        )

    def _parts(self, words: list[str], written: bool) -> Iterator[Words]:
        """Words that both vocabularies give back unchanged together, others on their own."""
        text = " " + " ".join(words)
        data = text.encode()
        tokens = [np.array(ids, np.int64) for ids in (self.first.encode_ordinary(text), self.second.encode(text[1:]))]
        if all(b"".join(map(side.__getitem__, ids.tolist())) == data for side, ids in zip(self.pieces, tokens)):
            yield self._aligned(words, *tokens, written)
        elif len(words) > 1:
            yield from self._parts(words[: len(words) // 2], written)
            yield from self._parts(words[len(words) // 2 :], written)
        else:
            yield Words(np.zeros(1, bool), np.zeros((1, 3), np.int64), np.zeros(2, np.int64), np.zeros(0, np.int64), [b""])

    def _aligned(self, words: list[str], first: np.ndarray, second: np.ndarray, written: bool) -> Words:
        ends = [np.cumsum(size[ids]) for size, ids in zip(self.lengths, (first, second))]
        bounds = np.cumsum([0, *[len(w.encode()) + 1 for w in words]])
        both = np.union1d(*ends)
        pairs = first[np.searchsorted(ends[0], both)] * self.width + second[np.searchsorted(ends[1], both)]
        shared = np.intersect1d(*ends, assume_unique=True)
        upto = lambda places: np.searchsorted(places, bounds, "right")
        counts = np.stack([np.diff(upto(x)) for x in (ends[0], ends[1], shared)], axis=1)
        groups = self._groups(first, second, ends, shared, counts) if written else []
        return Words(np.ones(len(words), bool), counts, upto(both), pairs, groups)

    def _groups(self, first: np.ndarray, second: np.ndarray, ends: list[np.ndarray], shared: np.ndarray, counts: np.ndarray) -> list[bytes]:
        """The ids of each word as text. `shared` are the places where both sides end a token."""
        # Each group lists its tokens of the first side, then those of the second.
        last = [np.searchsorted(e, shared) for e in ends]
        before = [np.searchsorted(shared, e) for e in ends]
        order = np.zeros(len(first) + len(second), np.int64)
        at_first = np.arange(len(first)) + np.concatenate(([0], last[1] + 1))[before[0]]
        at_second = np.arange(len(second)) + (last[0] + 1)[before[1]]
        closing = [np.isin(np.arange(len(e)), p) for e, p in zip(ends, last)]
        a, b = (len(side) for side in self.pieces)
        order[at_first] = first + a * closing[0]
        order[at_second] = 2 * a + second + b * closing[1]
        written = list(map(self.written.__getitem__, order.tolist()))
        cut = np.cumsum(np.concatenate(([0], counts[:, 0] + counts[:, 1]))).tolist()
        return [b"".join(written[lo:hi])[:-1] for lo, hi in zip(cut, cut[1:])]


@lru_cache(maxsize=2)
def _aligner(byte_file: bytes, piece_file: bytes) -> Aligner:
    return Aligner(byte_file, piece_file)


@dataclass
class Slice:
    """Some consecutive texts: the aligned words, and which of them each usable text consists of."""

    rows: np.ndarray
    words: Words
    flat: np.ndarray
    bounds: np.ndarray

    def summed(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values[self.flat], self.bounds[:-1], axis=0)


def _slices(texts: pa.Array, aligner: Aligner, written: bool = False) -> Iterator[tuple[int, int, Slice | None]]:
    """(first row, end row, alignment) for parts of a text column; None where no text is usable."""
    start = size = 0
    lengths = [0 if n is None else n for n in pc.utf8_length(texts).to_pylist()]
    for row, length in enumerate([*lengths, 0]):
        if row == len(lengths) or size and size + length > SLICE_CHARACTERS:
            known: defaultdict[str, int] = defaultdict()
            known.default_factory = known.__len__  # a new word gets the next number
            rows, codes = [], []
            for k, text in enumerate(texts.slice(start, row - start).to_pylist()):
                if text:
                    rows.append(k)
                    codes.append(np.array(list(map(known.__getitem__, BETWEEN_WORDS.split(text)))))
            found = None
            if rows:
                words = aligner.words(list(known), written)
                usable = [k for k, c in enumerate(codes) if words.valid[c].all()]
                if usable:
                    codes = [codes[k] for k in usable]
                    found = Slice(np.array(rows)[usable], words, np.concatenate(codes), np.cumsum([0, *map(len, codes)]))
            yield start, row, found
            start, size = row, 0
        size += length


def _merged(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    distinct, place = np.unique(keys, return_inverse=True)
    return distinct, np.bincount(place, counts, len(distinct)).astype(np.int64)


def _pair_counts(files, limit: int):
    """Distinct pairs of a partition with the number of its documents that hold them."""
    def batch_of(keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(keys), pa.array(counts)], names=["pair", "documents"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*files.value)
        keys = counts = np.zeros(0, np.int64)
        for batch in batches:
            for _, _, part in _slices(batch.column(0), aligner):
                if part is None:
                    continue
                words, n = part.words, len(part.words.valid)
                pairs, codes = np.unique(words.pairs, return_inverse=True)
                held = np.unique(np.repeat(np.arange(len(part.rows)), np.diff(part.bounds)) * n + part.flat)
                sizes = np.diff(words.links)[held % n]
                at = np.arange(sizes.sum()) + np.repeat(words.links[held % n] - np.cumsum(sizes) + sizes, sizes)
                once = np.unique(np.repeat(held // n, sizes) * len(pairs) + codes[at])
                seen = np.bincount(once % len(pairs), minlength=len(pairs))
                keys, counts = _merged(np.concatenate((keys, pairs[seen > 0])), np.concatenate((counts, seen[seen > 0])))
                if len(keys) > limit:
                    yield batch_of(keys, counts)
                    keys = counts = np.zeros(0, np.int64)
        if len(keys):
            yield batch_of(keys, counts)
    return read


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row: a perfect hash over all keys, and the keys in the order of their numbers."""
    keys = np.concatenate([np.zeros(0, np.int64), *[b.column(0).to_numpy() for b in batches]])
    if len(keys):
        function = PerfectHash.over(keys)
        ordered = np.empty_like(keys)
        ordered[function.numbers(keys)] = keys
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps((function, ordered))], pa.binary())], names=["function"])


def _vectors(function):
    """The counts of a partition as one dense vector, in chunks."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, keys = function.value
        total = np.zeros(-(-len(keys) // CHUNK) * CHUNK, np.int64)
        for batch in batches:
            pairs = batch.column(0).to_numpy()
            at = numbers.numbers(pairs)
            if not (keys[at] == pairs).all():
                raise ValueError("a pair is missing from its hash function")
            np.add.at(total, at, batch.column(1).to_numpy())
        chunks = total.reshape(-1, CHUNK)
        used = np.flatnonzero(chunks.any(axis=1))
        branch = TaskContext.get().partitionId()
        yield pa.RecordBatch.from_arrays(
            [pa.array(used.astype(np.int32)), pa.array([branch] * len(used), pa.int32()), pa.array([chunks[k].tobytes() for k in used], pa.binary())],
            names=["chunk", "branch", "counts"],
        )
    return read


def _summed(rows: pa.Table) -> pa.Table:
    total = np.zeros(CHUNK, np.int64)
    for counts in rows["counts"]:
        total += np.frombuffer(counts.as_py(), np.int64)
    return rows.slice(0, 1).set_column(2, "counts", pa.array([total.tobytes()], pa.binary()))


def _tree_sum(vectors: DataFrame) -> DataFrame:
    """One row per chunk; every group adds at most FAN_IN vectors."""
    branches = vectors.agg(F.max("branch")).first()[0] or 0
    while True:
        branches //= FAN_IN
        vectors = vectors.withColumn("branch", F.floor(F.col("branch") / FAN_IN).cast("int")).groupBy("chunk", "branch").applyInArrow(
            _summed, "chunk int, branch int, counts binary"
        )
        if not branches:
            return vectors


LINK_COLUMNS = "id long, mark long, n_first long, n_second long, n_groups long, n_links long, n_best long, count_sum long, groups string"


def _looked_up(files, table, width: int, written: bool):
    """Each document aligned again, with the counts of its links."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, (function, keys, counts, best) = _aligner(*files.value), table.value
        for batch in batches:
            for start, end, part in _slices(batch.column(2), aligner, written):
                figures, groups = np.zeros((end - start, 6), np.int64), [""] * (end - start)
                if part is not None:
                    words = part.words
                    pairs, codes = np.unique(words.pairs, return_inverse=True)
                    at = function.numbers(pairs)
                    known = keys[at] == pairs
                    sums = np.stack((known & best[at], np.where(known, counts[at], 0)), axis=1).astype(np.int64)
                    links = np.diff(words.links)
                    per_word = np.zeros((len(links), 2), np.int64)
                    some = np.flatnonzero(links)
                    per_word[some] = np.add.reduceat(sums[codes], words.links[:-1][some], axis=0)
                    figures[part.rows] = part.summed(np.concatenate((words.counts, links[:, None], per_word), axis=1))
                    if written:
                        flat = part.flat.tolist()
                        for row, lo, hi in zip(part.rows.tolist(), part.bounds.tolist(), part.bounds[1:].tolist()):
                            groups[row] = b";".join([words.groups[w] for w in flat[lo:hi]]).decode()
                for at in range(0, end - start, 512):
                    own = batch.slice(start + at, min(512, end - start - at))
                    yield pa.RecordBatch.from_arrays(
                        [own.column(0), own.column(1), *[pa.array(c) for c in figures[at : at + 512].T.copy()], pa.array(groups[at : at + 512], pa.string())],
                        names=[c.split()[0] for c in LINK_COLUMNS.split(", ")],
                    )
    return read


def token_links(
    docs: DataFrame, byte_vocabulary: str, piece_model: str, id_column: str = "doc_id", text_column: str = "text", *,
    pairs_at_once: int = PAIRS_AT_ONCE,
) -> DataFrame:
    """Every document with its tokens under two vocabularies and how they meet.

    `byte_vocabulary` is a byte-level BPE vocabulary in JSON whose ids follow the order
    of its merges, `piece_model` a SentencePiece model that puts a space first; the text
    of the first gets that space too. Columns: the id; n_first, n_second: tokens;
    n_groups: stretches between places where both sides end a token; n_links: pairs of
    tokens that overlap; count_sum: over the links, how many documents hold the pair of
    ids; n_best: links whose pair is the most frequent one of its first id; groups: ids
    as `a1,a2|b1;a3|b2,b3`.

    A null or empty text, and one that a vocabulary doesn't give back unchanged, has no
    tokens: zeros and an empty string. Special tokens written in a text are plain text.
    Repeated rows give one row each and count as documents. Other columns of `docs` are
    ignored, whatever their names.
    """
    sc = docs.sparkSession.sparkContext
    content = []
    for path in (byte_vocabulary, piece_model):
        with open(path, "rb") as file:
            content.append(file.read())
    files, width = sc.broadcast(tuple(content)), _aligner(*content).width
    texts = docs.select(
        F.col(id_column).cast("long").alias("id"), F.xxhash64(text_column).alias("mark"), F.col(text_column).alias("text")
    )
    found = stored(texts.select("text").mapInArrow(_pair_counts(files, pairs_at_once), "pair long, documents long"), "pair-counts")
    distinct = stored(found.select("pair").distinct(), "pairs")
    parts = max(1, -(-distinct.count() // pairs_at_once))
    passes = []
    for part in range(parts):
        own = F.floor(F.col("pair") / width) % parts == part
        # At most about `pairs_at_once` keys meet in this one task.
        row = distinct.where(own).coalesce(1).mapInArrow(_hashed, "function binary").first()
        function, keys = pickle.loads(row[0]) if row else (PerfectHash.over(np.array([-1])), np.array([-1]))
        counts = np.zeros(-(-len(keys) // CHUNK) * CHUNK, np.int64)
        vectors = stored(found.where(own).mapInArrow(_vectors(sc.broadcast((function, keys))), "chunk int, branch int, counts binary"), "count-vectors")
        for chunk, _, values in _tree_sum(vectors).toLocalIterator():
            counts[chunk * CHUNK : (chunk + 1) * CHUNK] = np.frombuffer(values, np.int64)
        counts = counts[: len(keys)]
        highest = np.zeros(keys.max() // width + 2, np.int64)
        np.maximum.at(highest, keys // width, counts)
        table = sc.broadcast((function, keys, counts, counts == highest[keys // width]))
        passes.append(texts.mapInArrow(_looked_up(files, table, width, part == 0), LINK_COLUMNS))
    result = passes[0]
    if parts > 1:
        more = passes[1].withColumn("part", F.lit(1))
        for part in range(2, parts):
            more = more.unionByName(passes[part].withColumn("part", F.lit(part)))
        more = more.groupBy("part", F.col("id").alias("_id"), F.col("mark").alias("_mark")).agg(
            F.first("n_best").alias("b"), F.first("count_sum").alias("c")
        ).groupBy("_id", "_mark").agg(F.sum("b").alias("b"), F.sum("c").alias("c"))
        same = F.col("id").eqNullSafe(F.col("_id")) & (F.col("mark") == F.col("_mark"))
        result = result.join(more, same).withColumns({"n_best": F.col("n_best") + F.col("b"), "count_sum": F.col("count_sum") + F.col("c")}).drop("_id", "_mark", "b", "c")
    return result.drop("mark").withColumnRenamed("id", id_column)

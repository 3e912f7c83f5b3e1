"""Encode text as vocabulary pieces and decode it again.

A text is cut into the pieces with the greatest sum of log scores, found by a
Viterbi search over a double-array trie of the vocabulary. Spaces are part of
pieces, written as a marker; characters without a piece become their UTF-8 bytes.
Decoding returns the very text.
"""

from __future__ import annotations

import math
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARKER = "▁".encode()
REMEMBERED = 400_000


@dataclass
class Vocabulary:
    """Pieces by id, their scores, and the trie: state `base[s] + byte` follows s if `check` names s."""

    pieces: list[bytes]
    byte_ids: list[int]
    scores: np.ndarray
    base: np.ndarray
    check: np.ndarray
    value: np.ndarray
    unknown: float


def double_array(keys: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(base, check, value) of a trie over byte strings; value is the key's id or -1."""
    tree: list[dict[int, int]] = [{}]
    ends = {}
    for key, number in keys.items():
        node = 0
        for byte in key:
            if byte not in tree[node]:
                tree.append({})
                tree[node][byte] = len(tree) - 1
            node = tree[node][byte]
        ends[node] = number
    size = 2 * len(tree) + 1024
    base, check, value = np.zeros(size, np.int32), np.full(size, -1, np.int32), np.full(size, -1, np.int32)
    taken = np.zeros(size, bool)
    taken[:256] = True
    free, waiting = 256, [(0, 0)]
    while waiting:
        node, state = waiting.pop()
        value[state] = ends.get(node, -1)
        if not tree[node]:
            continue
        steps, at, window = np.fromiter(tree[node], np.int64), -1, free
        while at < 0:
            if window + 4608 > len(taken):
                base, check, value, taken = (
                    np.concatenate([x, np.full(len(x), fill, x.dtype)])
                    for x, fill in ((base, 0), (check, -1), (value, -1), (taken, False))
                )
            starts = np.flatnonzero(~taken[window : window + 4096]) + window - steps[0]
            fits = starts[~taken[starts[:, None] + steps].any(axis=1)]
            at, window = (int(fits[0]) if len(fits) else -1), window + 4096
        base[state] = at
        taken[at + steps] = True
        check[at + steps] = state
        while taken[free]:
            free += 1
        waiting += [(child, at + byte) for byte, child in tree[node].items()]
    return base, check, value


@lru_cache(maxsize=4)
def load_vocabulary(model_file: str, merge_ranks: bool = True) -> Vocabulary:
    """Read a SentencePiece model file with byte pieces.

    Scores of merge-based vocabularies are ranks, not log probabilities; with
    `merge_ranks` they are turned into those of Zipf's law. Vocabularies with log
    scores of their own are read with merge_ranks=False. Control pieces are never produced, nor are
    pieces with a marker after another character, so no piece spans two words.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    n = model.get_piece_size()
    pieces, byte_ids, keys = [], [0] * 256, {}
    scores = np.array([model.get_score(i) for i in range(n)])
    if merge_ranks:
        scores = -np.log(1 - scores) - math.log(math.log(n + 1))
    for i in range(n):
        piece = model.id_to_piece(i).encode()
        if model.is_byte(i):
            piece = bytes([int(piece[3:5], 16)])
            byte_ids[piece[0]] = i
        elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
            piece = b""
        elif not re.search(b"[^\xe2\x96\x81]\xe2\x96\x81|.\n|\n.", piece, re.S):
            keys[piece] = i
        pieces.append(piece.replace(MARKER, b" "))
    return Vocabulary(pieces, byte_ids, scores, *double_array(keys), float(scores.min()) - 10)


class Encoder:
    """Encodes words, remembering the most recent ones."""

    def __init__(self, vocabulary: Vocabulary):
        self.v, self.known = vocabulary, {}
        self.base, self.check, self.value = (x.tolist() for x in (vocabulary.base, vocabulary.check, vocabulary.value))
        self.scores = vocabulary.scores.tolist()
        # In the trie a space takes the three bytes of its marker.
        self.longest = 3 * max(map(len, vocabulary.pieces))

    def word(self, word: str) -> bytes:
        """The ids of a word with its leading spaces, as 32-bit integers."""
        data = word.encode().replace(MARKER, b"\xff").replace(b" ", MARKER)
        base, check, value, scores = self.base, self.check, self.value, self.scores
        n, low, longest = len(data), -1e30, self.longest
        best, back = [0.0] + [low] * n, [(0, ())] * (n + 1)
        for i in range(n):
            if best[i] == low:
                continue
            here, state, j = best[i], 0, i
            for byte in data[i : i + longest]:
                follow = base[state] + byte
                if check[follow] != state or not follow:
                    break
                state, j = follow, j + 1
                piece = value[state]
                if piece >= 0 and here + scores[piece] > best[j]:
                    best[j], back[j] = here + scores[piece], (i, (piece,))
            width = 1 if data[i] < 0x80 or data[i] == 0xFF else 2 if data[i] < 0xE0 else 3 if data[i] < 0xF0 else 4
            if here + self.v.unknown > best[i + width]:
                raw = MARKER if data[i] == 0xFF else data[i : i + width].replace(MARKER, b" ")
                best[i + width], back[i + width] = here + self.v.unknown, (i, tuple(self.v.byte_ids[b] for b in raw))
        ids: list[int] = []
        while n:
            n, found = back[n]
            ids += found[::-1]
        return array("i", ids[::-1]).tobytes()

    def text(self, text: str) -> bytes:
        """The ids of a whole text; it is read as if a space stood before it."""
        known, out = self.known, []
        for word in re.findall(r" *[^ \n]+| +|\n", " " + text):
            ids = known.get(word)
            if ids is None:
                if len(known) >= REMEMBERED:
                    known.clear()
                ids = self.word(word)
                if len(word) < 64:
                    known[word] = ids
            out.append(ids)
        return b"".join(out)


def encode(docs: DataFrame, vocabulary: Vocabulary, text_column: str = "text", check: bool = False) -> DataFrame:
    """`docs` with the text replaced by token_ids and n_tokens.

    With `check`, the ids are decoded again and round_trip tells whether they gave
    the same text. A null text has null ids and no tokens; an empty text is the one
    leading space. Other columns stay, except those with the new names.
    """
    others = [c for c in docs.columns if c not in (text_column, "token_ids", "n_tokens", "round_trip")]
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(shared.value)
        for whole in batches:
            for at in range(0, whole.num_rows, 256):
                batch = whole.slice(at, 256)
                texts = batch.column(0).to_pylist()
                ids = [None if t is None else encoder.text(t) for t in texts]
                ends = np.cumsum([0, *[len(x or b"") // 4 for x in ids]]).astype(np.int32)
                values = pa.array(np.frombuffer(b"".join(x or b"" for x in ids), np.int32))
                lists = pa.ListArray.from_arrays(pa.array(ends), values, mask=pa.array([x is None for x in ids], pa.bool_()))
                columns = [*batch.columns[1:], lists, pa.array(np.diff(ends).astype(np.int64))]
                if check:
                    columns.append(pa.array([t is None or decoded(np.frombuffer(x, np.int32), shared.value) == t for t, x in zip(texts, ids)], pa.bool_()))
                yield pa.RecordBatch.from_arrays(columns, names=names)

    names = [f"_{i}" for i in range(len(others))] + ["token_ids", "n_tokens"] + ["round_trip"] * check
    chosen = docs.select(F.col(text_column).alias("_text"), *[F.col(c).alias(f"_{i}") for i, c in enumerate(others)])
    schema = ", ".join([f"_{i} {docs.schema[c].dataType.simpleString()}" for i, c in enumerate(others)]
                       + ["token_ids array<int>", "n_tokens long"] + ["round_trip boolean"] * check)
    return chosen.mapInArrow(read, schema).toDF(*others, *names[len(others):])


def decoded(ids: np.ndarray, vocabulary: Vocabulary) -> str:
    """The text of a list of ids."""
    return b"".join(map(vocabulary.pieces.__getitem__, ids.tolist())).decode("utf-8", "replace")[1:]


def decode(encoded: DataFrame, vocabulary: Vocabulary, ids_column: str = "token_ids") -> DataFrame:
    """`encoded` with its ids replaced by the column text; null ids give null."""
    others = [c for c in encoded.columns if c not in (ids_column, "text")]
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [x.as_py() and decoded(np.array(x.as_py()), shared.value) for x in batch.column(0)]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(texts, pa.string())], names=names)

    names = [f"_{i}" for i in range(len(others))] + ["text"]
    chosen = encoded.select(F.col(ids_column).alias("_ids"), *[F.col(c).alias(f"_{i}") for i, c in enumerate(others)])
    schema = ", ".join([f"_{i} {encoded.schema[c].dataType.simpleString()}" for i, c in enumerate(others)] + ["text string"])
    return chosen.mapInArrow(read, schema).toDF(*others, "text")

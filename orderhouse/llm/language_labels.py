"""Languages of texts by a linear-chain conditional random field over words.

Each word gets a language by forward-backward, from its own features (affixes,
character n-grams, membership in lexicons) and from its neighbours through learned
transitions, so a text may switch languages. The language of a text is the one
with the greatest mean probability over its words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"[^\W\d_]+")
UNDETERMINED = "und"
WIDTH = 1 << 16
CHAIN = 64  # Words per chain; a longer text is several chains, joined by their ends.
LEXICON = 3000
WORDS_AT_ONCE = 200_000


@dataclass
class Field:
    """A trained model: feature weights, transition and start scores per language, lexicon hashes."""

    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray
    start: np.ndarray
    lexicons: list[np.ndarray]


def word_features(words: pa.Array, lexicons: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """(feature numbers, where each word's begin): affixes of 1 to 4 bytes, trigrams, lexicons."""
    ends = np.frombuffer(words.buffers()[1], np.int32)[words.offset : words.offset + len(words) + 1].astype(np.int64)
    data = np.frombuffer(words.buffers()[2], np.uint8).astype(np.uint64) + np.uint64(1)
    first, length = ends[:-1], np.diff(ends)
    numbers, owners = [], []

    def add(owner: np.ndarray, value: np.ndarray, kind: int) -> None:
        scrambled = (value * np.uint64(0x9E3779B97F4A7C15) + np.uint64(kind)) * np.uint64(0xBF58476D1CE4E5B9)
        numbers.append((scrambled >> np.uint64(48)).astype(np.int64))
        owners.append(owner)

    everyone, head, tail = np.arange(len(words)), np.zeros(len(words), np.uint64), np.zeros(len(words), np.uint64)
    for k in range(4):
        long = length > k
        head = np.where(long, head * np.uint64(263) + data[np.minimum(first + k, ends[1:] - 1)], head)
        tail = np.where(long, tail * np.uint64(263) + data[np.maximum(ends[1:] - 1 - k, first)], tail)
        add(everyone[long], head[long], 2 * k + 1)
        add(everyone[long], tail[long], 2 * k + 2)
    count = np.maximum(length - 2, 0)
    owner = np.repeat(everyone, count)
    at = first[owner] + np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    add(owner, (data[at] * np.uint64(263) + data[at + 1]) * np.uint64(263) + data[at + 2], 9)
    whole = word_hashes(data, first, length)
    for i, lexicon in enumerate(lexicons):
        if len(lexicon):
            member = everyone[lexicon[np.minimum(np.searchsorted(lexicon, whole), len(lexicon) - 1)] == whole]
            numbers.append(np.full(len(member), WIDTH + i))
            owners.append(member)
    owners, numbers = np.concatenate(owners), np.concatenate(numbers)
    order = np.argsort(owners, kind="stable")
    return numbers[order], np.searchsorted(owners[order], everyone)


def word_hashes(data: np.ndarray, first: np.ndarray, length: np.ndarray) -> np.ndarray:
    """A hash of each whole word."""
    place = np.arange(int(length.sum())) - np.repeat(np.cumsum(length) - length, length)
    powers = np.cumprod(np.full(int(length.max(initial=1)), 0x9E3779B97F4A7C15, np.uint64))
    terms = data[np.repeat(first, length) + place] * powers[place]
    return np.add.reduceat(terms, np.cumsum(length) - length) if len(length) else np.zeros(0, np.uint64)


def words_of(text: str) -> list[str]:
    """Lower-case words; runs of other numeric signs such as fractions are none."""
    return [w for w in WORD.findall(text.lower()) if w.isalpha() or any(map(str.isalpha, w))]


def chain_ends(emissions: np.ndarray, used: np.ndarray, field: Field, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What enters each chain from the chain before it, and what follows from the chain after it.

    `first` marks the chains that begin a text. Each chain is summed up as one matrix
    from the language before it to the language at its end, so long texts are read as a
    whole while all chains are still computed side by side.
    """
    chains, width, n = emissions.shape
    local = np.exp(emissions - emissions.max(-1, keepdims=True))
    step = np.exp(field.transitions - field.transitions.max())
    through = np.broadcast_to(np.eye(n), (chains, n, n)).copy()
    for t in range(width):
        through = np.where(used[:, t, None, None], (through @ step) * local[:, t, None, :], through)
        through /= through.sum((1, 2), keepdims=True)
    entering, leaving = np.tile(np.exp(field.start), (chains, 1)), np.ones((chains, n))
    for c in np.flatnonzero(~first):
        # The first chain of a text has no step before its first word.
        before = entering[c - 1] @ (np.linalg.solve(step, through[c - 1]) if first[c - 1] else through[c - 1])
        entering[c] = before / before.sum()
    for c in np.flatnonzero(~first)[::-1]:
        after = through[c] @ leaving[c]
        leaving[c - 1] = after / after.sum()
    entering[~first] = entering[~first] @ step
    return entering, leaving


def marginals(
    emissions: np.ndarray, used: np.ndarray, field: Field, entering: np.ndarray | None = None, leaving: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Forward-backward over padded chains: (word probabilities, forward, scaled backward).

    `emissions` is chains x words x languages, `used` marks the words that exist.
    `entering` and `leaving` carry over what the words before and after a chain say.
    """
    chains, width, _ = emissions.shape
    local = np.where(used[..., None], np.exp(emissions - emissions.max(-1, keepdims=True)), 1.0)
    step = np.exp(field.transitions - field.transitions.max())
    forward, backward = np.empty_like(local), np.ones_like(local)
    forward[:, 0] = local[:, 0] * (np.exp(field.start) if entering is None else entering)
    if leaving is not None:
        backward[:, -1] = leaving
    for t in range(width):
        if t:
            forward[:, t] = np.where(used[:, t, None], (forward[:, t - 1] @ step) * local[:, t], forward[:, t - 1])
        forward[:, t] /= forward[:, t].sum(-1, keepdims=True)
    for t in range(width - 2, -1, -1):
        after = (backward[:, t + 1] * local[:, t + 1]) @ step.T
        after /= after.sum(-1, keepdims=True)
        backward[:, t] = np.where(used[:, t + 1, None], after, 1.0)
    both = forward * backward
    return both / both.sum(-1, keepdims=True), forward, backward * local


def _switched(texts: dict[str, list[list[str]]], chains: int, seed: int) -> tuple[list[str], np.ndarray]:
    """Words and labels of training chains: runs of words from one text, then from another."""
    rng, languages = np.random.default_rng(seed), sorted(texts)
    words, labels = [], []
    while len(words) < chains * CHAIN:
        language = int(rng.integers(len(languages)))
        own = texts[languages[language]]
        text = own[int(rng.integers(len(own)))]
        at, n = int(rng.integers(len(text))), int(rng.integers(4, 2 * CHAIN))
        words += text[at : at + n]
        labels += [language] * len(text[at : at + n])
    return words[: chains * CHAIN], np.array(labels[: chains * CHAIN]).reshape(chains, CHAIN)


def train(rows: list[tuple[str, str]], chains: int = 1500, passes: int = 30, seed: int = 0) -> Field:
    """Fit the field to labelled texts by gradient ascent on the likelihood of code-switched chains."""
    texts: dict[str, list[list[str]]] = {}
    for text, language in rows:
        if found := words_of(text):
            texts.setdefault(language, []).append(found)
    if not texts:
        return Field([], np.zeros((WIDTH, 0)), np.zeros((0, 0)), np.zeros(0), [])
    languages = sorted(texts)
    lexicons = []
    for language in languages:
        words, seen = np.unique([w for text in texts[language] for w in text], return_counts=True)
        column = pa.array(words[np.argsort(-seen, kind="stable")[:LEXICON]].tolist(), pa.string())
        ends = np.frombuffer(column.buffers()[1], np.int32)[: len(column) + 1].astype(np.int64)
        lexicons.append(np.sort(word_hashes(np.frombuffer(column.buffers()[2], np.uint8).astype(np.uint64) + np.uint64(1), ends[:-1], np.diff(ends))))
    words, labels = _switched(texts, chains, seed)
    coded = pa.array(words, pa.string()).dictionary_encode()
    numbers, begins = word_features(coded.dictionary, lexicons)
    word_at = coded.indices.to_numpy().reshape(chains, CHAIN)
    n, count = len(languages), len(coded.dictionary)
    owner = np.repeat(np.arange(count), np.diff(np.append(begins, len(numbers))))
    field = Field(languages, np.zeros((WIDTH + n, n)), np.zeros((n, n)), np.zeros(n), lexicons)
    used, truth = np.ones((chains, CHAIN), bool), np.eye(n)[labels]
    moments = [[np.zeros_like(x), np.zeros_like(x)] for x in (field.weights, field.transitions, field.start)]
    for turn in range(1, passes + 1):
        scores = np.add.reduceat(field.weights[numbers], begins)
        likely, forward, backward = marginals(scores[word_at], used, field)
        miss = np.stack([np.bincount(word_at.ravel(), (truth - likely)[..., k].ravel(), count) for k in range(n)], 1)
        slope = np.stack([np.bincount(numbers, miss[owner, k], WIDTH + n) for k in range(n)], 1)
        joint = forward[:, :-1, :, None] * np.exp(field.transitions) * backward[:, 1:, None, :]
        joint /= joint.sum((2, 3), keepdims=True)
        moved = np.einsum("cti,ctj->ij", truth[:, :-1], truth[:, 1:]) - joint.sum((0, 1))
        begun = (truth[:, 0] - likely[:, 0]).sum(0)
        learned = (field.weights, field.transitions, field.start)
        for values, gradient, (mean, square) in zip(learned, (slope - 0.1 * field.weights, moved, begun), moments):
            mean += 0.1 * (gradient - mean)
            square += 0.01 * (gradient**2 - square)
            values += 0.15 * (mean / (1 - 0.9**turn)) / (np.sqrt(square / (1 - 0.99**turn)) + 1e-8)
    return field


def _judged(texts: list[str | None], field: Field) -> Iterator[tuple[str, float, int]]:
    """(language, its mean probability, languages present) of each text."""
    found = [words_of(t) if t else [] for t in texts]
    sizes = np.array([len(x) for x in found])
    if not sizes.sum() or not field.languages:
        yield from [(UNDETERMINED, 0.0, 0)] * len(texts)
        return
    coded = pa.array([w for x in found for w in x], pa.string()).dictionary_encode()
    scores = np.add.reduceat(field.weights[(f := word_features(coded.dictionary, field.lexicons))[0]], f[1])
    parts = -(-sizes // CHAIN)
    owner = np.repeat(np.arange(len(texts)), sizes)
    within = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    place = (np.cumsum(parts) - parts)[owner] * CHAIN + within
    n = len(field.languages)
    emissions, used = np.zeros((int(parts.sum()) * CHAIN, n)), np.zeros(int(parts.sum()) * CHAIN, bool)
    emissions[place], used[place] = scores[coded.indices.to_numpy()], True
    emissions, used = emissions.reshape(-1, CHAIN, n), used.reshape(-1, CHAIN)
    first = np.zeros(len(used), bool)
    first[(np.cumsum(parts) - parts)[parts > 0]] = True
    likely = marginals(emissions, used, field, *chain_ends(emissions, used, field, first))[0].reshape(-1, n)[place]
    means = np.stack([np.bincount(owner, likely[:, k], len(texts)) for k in range(n)], 1) / np.maximum(sizes, 1)[:, None]
    for size, mean in zip(sizes, means):
        yield (field.languages[int(mean.argmax())], float(min(mean.max(), 1.0)), int((mean >= 0.05).sum())) if size else (UNDETERMINED, 0.0, 0)


def labelled_sample(docs: DataFrame, text_column: str, label_column: str, order: str, per_language: int = 150) -> list[tuple[str, str]]:
    """About `per_language` labelled texts of each language, chosen by a hash of `order`."""
    known = docs.where(F.col(label_column).isNotNull() & F.col(text_column).isNotNull())
    sizes = {r[0]: r[1] for r in known.groupBy(label_column).count().collect()}
    part = F.coalesce(*[F.when(F.col(label_column) == k, F.lit(per_language / n)) for k, n in sizes.items()], F.lit(0.0))
    picked = known.where(F.pmod(F.xxhash64(order), F.lit(1 << 30)) / float(1 << 30) < part)
    return [tuple(r) for r in picked.orderBy(order).select(text_column, label_column).limit(2 * per_language * max(len(sizes), 1)).collect()]


def label_languages(docs: DataFrame, field: Field, text_column: str = "text") -> DataFrame:
    """`docs` with the text replaced by lang_pred, score and n_languages.

    lang_pred is `und`, with score 0, for texts that are null or have no letter.
    n_languages counts those that hold a twentieth of the text or more. Other
    columns stay, except those with the new names.
    """
    new = ("lang_pred", "score", "n_languages")
    others = [c for c in docs.columns if c not in (text_column, *new)]
    shared = docs.sparkSession.sparkContext.broadcast(field)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, waiting, size = [], [], 0
            for text in batch.column(0):
                waiting.append(text.as_py())
                size += len(waiting[-1] or "") // 6
                if size >= WORDS_AT_ONCE:
                    rows += _judged(waiting, shared.value)
                    waiting, size = [], 0
            rows += _judged(waiting, shared.value)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[1:], *[pa.array([r[i] for r in rows], kind) for i, kind in enumerate((pa.string(), pa.float64(), pa.int64()))]], names=names)

    names = [f"_{i}" for i in range(len(others))] + list(new)
    chosen = docs.select(F.col(text_column).alias("_text"), *[F.col(c).alias(f"_{i}") for i, c in enumerate(others)])
    schema = ", ".join([f"_{i} {docs.schema[c].dataType.simpleString()}" for i, c in enumerate(others)] + ["lang_pred string", "score double", "n_languages long"])
    return chosen.mapInArrow(read, schema).toDF(*others, *new)

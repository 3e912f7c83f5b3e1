"""Passage removal and ranked search against plain versions of the same rules."""

import collections
import math
import random
import re

import numpy as np
import pytest

from orderhouse.llm.ranked_search import best_documents, ranked_search
from orderhouse.llm.repeated_passages import without_repeats

TERM = "[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+"


def words_of(text):
    return (text or "").encode().split()


def left_by_plain_rule(rows, width):
    """Each text without the words of any window that a smaller id also holds."""
    first = {}
    for number, text in rows:
        words = words_of(text)
        for k in range(len(words) - width + 1):
            window = tuple(words[k : k + width])
            if number is not None:
                first[window] = min(first.get(window, number), number)
    out = collections.Counter()
    for number, text in rows:
        words = words_of(text)
        gone = {
            k + j for k in range(len(words) - width + 1) for j in range(width)
            if number is not None and first[tuple(words[k : k + width])] < number
        }
        kept = b" ".join(w for k, w in enumerate(words) if k not in gone).decode()
        out[number, len(words), len(gone), kept] += 1
    return out


@pytest.mark.parametrize("crowd", [1, 4, 512])
def test_passages_equal_the_plain_rule(spark, documents, crowd):
    rng = random.Random(2)
    quote = " ".join(f"q{k}" for k in range(30))
    rows = [(r.doc_id, r.text) for r in documents.collect()]
    rows += [(1000 + k, f"{rng.random()} {k} " + quote[: rng.randint(40, 110)] + f" tail {k} " + quote) for k in range(60)]
    rows += [(2000, "l m n " * 300), (2001, "l m n " * 200 + "o"), (2002, "n l m " * 90), (1003, rows[5][1])]
    found = without_repeats(spark.createDataFrame(rows, "doc_id long, text string"), width=12, run=3, crowd=crowd)
    assert collections.Counter(map(tuple, found.collect())) == left_by_plain_rule(rows, 12)


def test_passages_of_an_empty_table(spark):
    assert without_repeats(spark.createDataFrame([], "doc_id long, text string, id int, n int")).count() == 0


def ranks_by_plain_rule(rows, questions, k):
    terms = lambda t: re.findall(TERM, re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    held = [(number, collections.Counter(terms(text))) for number, text in rows]
    count = sum(1 for _, c in held if c)
    total = sum(sum(c.values()) for _, c in held)
    seen = collections.Counter(t for _, c in held for t in c)
    out = []
    for item, text in questions:
        scores = []
        for number, c in held:
            m = 25 + 75 * sum(c.values()) * count // total if total else 0
            score = sum(
                math.floor(1000 * math.log((2 * count + 2) / (2 * seen[t] + 1))) * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * m))
                for t in terms(text) if c[t]
            )
            if score > 0 and number is not None:
                scores.append((-score, number))
        out += [(item, place + 1, number, -s) for place, (s, number) in enumerate(sorted(scores)[:k])]
    return sorted(out)


@pytest.mark.parametrize("block, at_once", [(7, 2), (1 << 14, 1000)])
def test_search_equals_scoring_every_document(spark, documents, block, at_once):
    rows = [(r.doc_id, r.text) for r in documents.collect()]
    questions = [(1, rows[0][1]), (2, rows[7][1] + " " + rows[7][1]), (3, "ONE two"), (4, None), (5, " . "), (6, "unseen"), (7, "b"), (None, "a")]
    asked = spark.createDataFrame(questions, "item_id long, text string")
    found = ranked_search(documents, asked, block=block, questions_at_once=at_once)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == ranks_by_plain_rule(rows, [q for q in questions if q[0]], 10)


def test_search_over_empty_tables(spark, documents):
    nothing = spark.createDataFrame([], "doc_id long, text string, item_id long")
    asked = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert ranked_search(nothing, asked).count() == 0
    assert ranked_search(documents, nothing).count() == 0


def test_reading_stops_once_the_best_are_settled():
    rng = np.random.default_rng(4)
    quality = rng.pareto(1.2, 20_000) * 1000 + 1
    lists, scores = [], np.zeros(20_000, np.int64)
    for _ in range(12):
        impacts = (quality * rng.uniform(0.5, 1.5, 20_000)).astype(np.int64) + 1
        order = np.argsort(-impacts)
        lists.append((order, impacts[order]))
        scores += impacts
    best = best_documents(lists, 20_000, 10)
    expected = np.lexsort((np.arange(20_000), -scores))[:10]
    assert best.documents.tolist() == expected.tolist() and best.scores.tolist() == scores[expected].tolist()
    assert best.read < 12 * 20_000 / 10

"""Small corpora that the tests build; all texts and identifiers in them are made up."""

import random

import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Texts with exact and near copies, odd rows, a null id and a clashing column name."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 6))) for _ in range(400)]
    base = [[rng.choice(vocabulary) for _ in range(rng.randint(20, 90))] for _ in range(60)]
    texts = [" ".join(w) for w in base]
    for k in range(90):  # copies of a few texts with one to six words changed
        words = list(base[k % 4 if k < 60 else k % 30])
        for _ in range(rng.randint(1, 6)):
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
        texts.append(" ".join(words))
    texts += [texts[0], texts[0].upper(), None, "", " \n ", "one", "one two", "One Two", "one two three", "x" * 30_000, "a b " * 5_000]
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 2}", 1) for i, t in enumerate(texts)] + [(3, texts[3], "en", "s1", 1), (None, texts[3], "en", None, 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, id int")

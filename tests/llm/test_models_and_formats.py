"""Encoding, languages, pages, archives and vectors."""

import gzip
import hashlib
import os
import random
import tempfile

import numpy as np
from pyspark.sql import functions as F

from orderhouse.llm import language_labels
from orderhouse.llm.language_labels import Field, chain_ends, label_languages, marginals, train
from orderhouse.llm.main_text import block_tree, main_text
from orderhouse.llm.unigram import Encoder, decode, decoded, encode, load_vocabulary
from orderhouse.llm.vector_forest import near_vectors
from orderhouse.llm.warc import archive_pages, register


def test_encoding_round_trip_and_best_score(spark, documents):
    vocabulary = load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    odd = ["  two  spaces ", "tab\tand\n\nlines", "é漢字🙂", "▁marker▁", "\x00", " "]
    docs = documents.select("doc_id", "text").unionByName(spark.createDataFrame([(900 + i, t) for i, t in enumerate(odd)], "doc_id long, text string"))
    encoded = encode(docs, vocabulary, check=True)
    assert encoded.where("not round_trip").count() == 0
    back = decode(encoded, vocabulary).select("doc_id", "text")
    assert back.exceptAll(docs).count() == 0 and docs.exceptAll(back).count() == 0
    pieces = {p: i for i, p in enumerate(vocabulary.pieces) if p and i not in vocabulary.byte_ids}

    def best(word):  # over every way to cut the word
        scores = {0: 0.0}
        for end in range(1, len(word) + 1):
            scores[end] = max([scores[i] + vocabulary.scores[pieces[word[i:end]]] for i in range(end) if i in scores and word[i:end] in pieces], default=-1e9)
        return scores[len(word)]

    for word in (" house", " internationally", " thereafter"):
        ids = np.frombuffer(Encoder(vocabulary).word(word), np.int32)
        assert abs(vocabulary.scores[ids].sum() - best(word.encode())) < 1e-9


def test_languages_of_held_out_and_switched_texts(spark):
    # Two made-up languages that differ in their syllables.
    rng = random.Random(1)
    word = lambda parts: "".join(rng.choice(parts) for _ in range(rng.randint(1, 4)))
    text = lambda parts, n=40: " ".join(word(parts) for _ in range(n))
    one, two = ["ka", "mi", "to", "re"], ["sch", "end", "über", "ing"]
    field = train([(text(p), name) for p, name in ((one, "aa"), (two, "bb")) for _ in range(60)], chains=300, passes=15)
    rows = [(i, text(one if i % 2 else two)) for i in range(60)] + [(100, None), (101, "12 34 ! ½ ² ③"), (102, ""), (103, text(one, 60) + " " + text(two, 30))]
    found = {r.doc_id: r for r in label_languages(spark.createDataFrame(rows, "doc_id long, text string"), field).collect()}
    assert sum(found[i].lang_pred == ("aa" if i % 2 else "bb") for i in range(60)) >= 58
    assert [found[i].lang_pred for i in (100, 101, 102)] == ["und"] * 3
    assert found[103].lang_pred == "aa" and found[103].n_languages == 2 and 0.5 < found[103].score < 0.85


def test_chains_of_a_long_text_equal_one_chain():
    rng = np.random.default_rng(7)
    field = Field(["a", "b", "c"], np.zeros((1, 3)), rng.normal(0, 1.5, (3, 3)), rng.normal(0, 1, 3), [])
    words = rng.normal(0, 0.7, (37, 3))
    whole = marginals(words[None], np.ones((1, 37), bool), field)[0][0]
    padded, used = np.zeros((6, 8, 3)), np.zeros((6, 8), bool)
    padded.reshape(-1, 3)[:37], used.reshape(-1)[:37] = words, True
    padded[5, :3], used[5, :3] = words[:3], True  # a second, short text
    first = np.array([True, False, False, False, False, True])
    parts = marginals(padded, used, field, *chain_ends(padded, used, field, first))[0]
    assert np.allclose(parts.reshape(-1, 3)[:37], whole)
    assert np.allclose(parts[5, :3], marginals(words[None, :3], np.ones((1, 3), bool), field)[0][0])


def test_a_very_long_word_is_encoded():
    vocabulary = load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    word = "xyz" * 300_000
    assert language_labels.words_of(word) == [word]
    assert decoded(np.frombuffer(Encoder(vocabulary).text(word), np.int32), vocabulary) == word


def test_main_text_in_forms_and_named_regions():
    article = "<article><h1>Title</h1><p>First words of the text.<p>Yes.</article>"
    whole = "Title First words of the text. Yes."
    for page in (f"<form>{article}</form>", f'<div class="content with-sidebar">{article}</div>', f'<div class="post no-sidebar">{article}</div>'):
        assert main_text(page, block_tree()) == whole, page
    assert main_text(f'<form><p>Your name and address, please</form>{article}<div class="left-sidebar"><p>{"words " * 40}</div>', block_tree()) == whole


def test_words_and_neighbours_decide():
    text, link = "<p>" + "word " * 60, "<p><a href=x>one two three four</a>"
    inside = lambda *parts: main_text("<article>" + "".join(parts) + "</article>", block_tree())
    assert "one" not in inside(text, text, link, link, link, link)  # a list of links
    assert "one" in inside(text, link, text)  # a link between two paragraphs
    assert "Short" not in main_text(f"{link}<p>Short{link}{link}", block_tree())
    assert "Short" in main_text(f"{text}<p>Short{text}{text}", block_tree())


def test_main_text():
    page = """<html><head><title>T</title><script>if (a<b) x("</p>")</script></head><body><nav><a href=/a>Menu</a></nav>
    <div class="cookie-notice">We use cookies on this made-up page.</div><article><h1>A &amp; B</h1><p>First <b>bold</b> words<br>go
    on &lt;here&gt;.<p>Yes.</article><div id="comments"><p>A reader writes a long comment about nothing at all.</p></div><footer>&copy; X</footer>"""
    assert main_text(page, block_tree()) == "A & B First bold words go on <here>. Yes."
    assert main_text("", block_tree()) == "" and main_text("<p", block_tree()) == ""


def test_main_text_after_elements_without_end_tag():
    article = "<article><h1>Title</h1><p>First words of the text.<p>Yes.</article>"
    whole = "Title First words of the text. Yes."
    for before in ("<head><title>T</title><meta charset=x><body>", '<svg class="i"/>', "<math />", "<button>", "<select>", "<svg>", "<svg><text>no</text></svg>"):
        assert main_text(f"<html>{before}{article}", block_tree()).endswith(whole), before
    assert main_text(f"<svg/>{article}<svg><text>no</text></svg>", block_tree()) == whole
    assert main_text(f"<script>{article}", block_tree()) == ""


def test_archives_round_trip_and_skip(spark):
    pages = [(5, "u5", "x" * 200), (2, "u2", "x" * 200), (3, "u3", "short"), (4, "u4", "short"), (6, None, None), (7, "u7", "é" * 60_000)]
    path = tempfile.mkdtemp(prefix="archives-")
    archive_pages(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    rows = {r.record_id: r for r in spark.read.format("warc").load(path).collect()}
    assert len(rows) == 6
    for number, url, page in pages:
        r, payload = rows[f"<urn:page:{number}>"], (page or "").encode()
        assert (r.target_uri, r.payload_length, r.payload_digest) == (url, len(payload), "sha256:" + hashlib.sha256(payload).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", "<urn:page:2>") if number == 5 else ("response", None))
        assert r.payload is None if number == 5 else bytes(r.payload) == payload
    light = spark.read.format("warc").option("payload", "false").load(path)
    assert "payload" not in light.columns and light.where("record_type = 'revisit'").count() == 1
    assert light.where("record_type <> 'revisit'").count() == 5 and light.where("not (target_uri = 'u5' or record_id is null)").count() == 4
    assert light.where(F.col("target_uri").startswith("u") & F.col("record_type").isin("response", "x")).count() == 4


def test_records_that_hold_no_http_keep_their_whole_block(spark):
    path = tempfile.mkdtemp(prefix="archives-")
    block = b"First paragraph.\r\n\r\nSecond paragraph."
    head = f"WARC/1.1\r\nWARC-Type: conversion\r\nContent-Type: text/plain\r\nContent-Length: {len(block)}\r\n\r\n".encode()
    with open(f"{path}/a.warc.gz", "wb") as file:
        file.write(gzip.compress(head + block + b"\r\n\r\n") * 2)
    register(spark)
    for row in spark.read.format("warc").load(path).collect():
        assert (row.record_type, row.payload_length, bytes(row.payload)) == ("conversion", len(block), block)


def test_near_vectors_equal_all_pairs(spark):
    rng = np.random.default_rng(3)
    x = rng.standard_normal((600, 16))
    x[100:300] = x[:1] + 0.12 * rng.standard_normal((200, 16))
    x[300:320] = x[7]
    rows = [(i, v.astype("float32").tolist()) for i, v in enumerate(x)]
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] + [1.0] * 15), (904, []), (905, [1.0, 2.0])]
    found = {r.vec_id: r for r in near_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>"), leaf=100, trees=8).collect()}
    u = np.array([v for _, v in rows], "float64")
    u /= np.linalg.norm(u, axis=1, keepdims=True)
    near = u @ u.T >= 0.95
    group = np.arange(600)
    for _ in range(20):
        group = np.array([group[row].min() for row in near])
    right = sum(found[i].n_links == near[i].sum() - 1 and found[i].component_id == group[i] for i in range(600))
    assert right >= 595
    assert all(found[i].n_links == 0 and found[i].kept for i, _ in odd)

"""Alignment of two vocabularies against a plain version that encodes every text whole."""

import collections
import os

import numpy as np
import pytest

from orderhouse.llm.perfect_hash import PerfectHash
from orderhouse.llm.token_links import Aligner, _byte_alphabet, token_links

FOLDER = os.environ["TOKENIZER_DIR"]
FILES = [os.path.join(FOLDER, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def test_perfect_hash_numbers_every_key_once():
    keys = np.unique(np.random.default_rng(1).integers(0, 1 << 40, 50_000))
    function = PerfectHash.over(keys)
    assert np.array_equal(np.sort(function.numbers(keys)), np.arange(len(keys)))
    assert PerfectHash.over(keys[:0]).numbers(keys[:3]).tolist() == [-1, -1, -1]


def plain_tokens(text):
    """Both token lists as (id, bytes), from the vocabularies' own libraries."""
    import sentencepiece
    import tokenizers

    first = tokenizers.Tokenizer.from_file(FILES[0])
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    alphabet = _byte_alphabet()
    a = [(i, bytes(alphabet[c] for c in first.id_to_token(i))) for i in first.encode(" " + text, add_special_tokens=False).ids]
    b = [
        (i, bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode())
        for i in second.encode(text)
    ]
    return a, b


def links_by_plain_rule(rows):
    aligned = []
    for number, text in rows:
        a, b = plain_tokens(text) if text else ([], [])
        if not text or any(b"".join(x for _, x in side) != (" " + text).encode() for side in (a, b)):
            aligned.append((number, [], [], [], ""))
            continue
        spans = []
        for side in (a, b):
            ends = np.cumsum([len(x) for _, x in side]).tolist()
            spans.append(list(zip([0, *ends], ends, [i for i, _ in side])))
        links = [(i, j) for lo, hi, i in spans[0] for s, e, j in spans[1] if s < hi and lo < e]
        common = sorted({e for _, e, _ in spans[0]} & {e for _, e, _ in spans[1]})
        groups = []
        for lo, hi in zip([0, *common], common):
            sides = [",".join(str(i) for s, e, i in side if lo <= s and e <= hi) for side in spans]
            groups.append("|".join(sides))
        aligned.append((number, a, b, links, ";".join(groups)))
    count = collections.Counter(pair for _, _, _, links, _ in aligned for pair in set(links))
    best = collections.defaultdict(int)
    for (i, _), n in count.items():
        best[i] = max(best[i], n)
    return collections.Counter(
        (number, len(a), len(b), groups.count(";") + bool(groups), len(links), sum(count[p] == best[p[0]] for p in links), sum(count[p] for p in links), groups)
        for number, a, b, links, groups in aligned
    )


ODD = [
    None, "", " ", "  two  spaces ", "tab\t and\n lines \n\n end", "a▁b mark", "café 中文字符 \U0001f642\U0001f642!", "<s> <|endoftext|> <0x41>",
    "it's we'll 12345 67.8%", "zero\x00byte \x1c sep\x1c arated", " hard space x y", "x" * 5000, "end ",
]


@pytest.mark.parametrize("at_once", [400, 1 << 22])
def test_links_equal_the_plain_rule(spark, documents, at_once):
    rows = [(r.doc_id, r.text) for r in documents.limit(40).collect()] + list(enumerate(ODD, 900)) + [(900, ODD[3]), (None, ODD[8])]
    found = token_links(spark.createDataFrame(rows, "doc_id long, text string"), *FILES, pairs_at_once=at_once)
    assert collections.Counter(map(tuple, found.collect())) == links_by_plain_rule(rows)


def test_links_of_an_empty_table(spark):
    assert token_links(spark.createDataFrame([], "doc_id long, text string, id int, mark int"), *FILES).count() == 0

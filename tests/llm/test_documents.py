"""Document operators against plain versions of the same rules."""

import collections
import re

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES
from orderhouse.llm.licenses import license_scan
from orderhouse.llm.mixing import mix_sources
from orderhouse.llm.near_duplicates import near_duplicates
from orderhouse.llm.outliers import outlier_verdicts
from orderhouse.llm.personal_data import masked, personal_data, span_report

WORD = r"[^\x20\x09-\x0D]+"


def shingles(text, width):
    words = re.findall(WORD, re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return set(zip(*[words[k:] for k in range(width)])) or ({tuple(words)} if words else set())


@pytest.mark.parametrize("crowd", [2, 64])
def test_near_duplicates_equal_all_pairs(documents, crowd):
    rows = [r for r in documents.collect() if r.doc_id is not None]
    sets = {r.doc_id: shingles(r.text, 3) for r in rows}
    group = {i: i for i in sets}
    for _ in sets:
        before = dict(group)
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
        if group == before:
            break
    found = near_duplicates(documents, width=3, percent=85, crowd=crowd).collect()
    assert len(found) == documents.count()
    for r in found:
        if r.doc_id is not None:
            assert (r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), group[r.doc_id], group[r.doc_id] == r.doc_id)


def test_repeated_rows_lose_no_links(spark):
    # Two copies of six passages in another order; each passage also stands alone, in three near copies.
    passages = [" ".join(f"p{p}w{k}" for k in range(60)) for p in range(6)]
    rows = [(10 * p + 10 + j, text + " end" * (j > 0) + str(j) * (j > 0)) for p, text in enumerate(passages) for j in range(3)]
    rows += [(0, " ".join(passages)), (1, " ".join(reversed(passages)))]
    docs = spark.createDataFrame(rows * 10, "doc_id long, text string")
    found = near_duplicates(docs, width=3, percent=85, crowd=2).distinct().collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i // 10 * 10 for i, _ in rows}


def test_outlier_counts_and_verdicts(spark, documents):
    plain = {r.doc_id: r.text or "" for r in documents.collect()}
    for r in outlier_verdicts(documents).where("doc_id is not null").collect():
        text = plain[r.doc_id]
        words = re.findall(WORD, text)
        runs = list(zip(words, words[1:], words[2:]))
        seen = collections.Counter(runs)
        repeated = {k + j for k, run in enumerate(runs) if seen[run] > 1 for j in range(3)}
        lines = [x for x in text.split("\n") if re.search(WORD, x)]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert (r.n_symbols, r.n_dup_lines) == (len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)))
        assert r.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (r.base_failed and r.kept)


def test_outliers_are_rejected_and_the_core_is_kept(spark):
    rows = [(i, " ".join(f"word{(i * 7 + k * k) % 997}" for k in range(80)), "en", "web") for i in range(300)]
    rows += [(1000 + i, " | ".join(f"W{i}X{k}" for k in range(80)), "en", "web") for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    kept = {r.doc_id: r.kept for r in outlier_verdicts(docs).collect()}
    assert all(kept[i] for i in range(300)) and not any(kept[1000 + i] for i in range(20))
    assert outlier_verdicts(docs.limit(0)).count() == 0


def test_leftover_documents_are_judged_by_the_whole_corpus(spark):
    rows = [(i, " ".join(f"word{(i * 7 + k * k) % 997}" for k in range(80)), "en", "web") for i in range(300)]
    rows += [(400, rows[0][1], "de", "web"), (401, " | ".join(f"W{k}X{k}" for k in range(80)), "de", "web")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    kept = {r.doc_id: r.kept for r in outlier_verdicts(docs).collect()}
    assert kept[400] and not kept[401] and all(kept[i] for i in range(300))


def test_personal_data_spans(spark):
    # Made-up addresses and numbers.
    text = "Mail a.b@mail.example.com or é x@y.z.w! at 10.0.0.255, not 1.2.3.256; card 4111 1111 1111 1111, phone +1 (555) 555-0100."
    rows = [(1, text), (2, None), (3, ""), (4, "a" * 50_000), (5, "1 " * 20_000), (1, text)]
    luhn = lambda n: sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(n))) % 10 == 0
    cards = [n for n in map(str, range(4000000000000000, 4000000000001000)) if luhn(n)]
    rows += [(100 + i, f"the account no: {n} belongs to someone") for i, n in enumerate(cards[:40])]
    rows += [(40, "the account no: 99887766554433 belongs to someone")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    marked = personal_data(docs)
    found = {r.doc_id: r for r in span_report(marked).collect()}
    assert marked.count() == len(rows)
    kinds = [x.split(":") for x in found[1].spans.split(",")]
    assert [text[int(a) : int(b)] for k, a, b in kinds if k != "context"] == [
        "a.b@mail.example.com", "x@y.z.w", "10.0.0.255", "4111 1111 1111 1111", "+1 (555) 555-0100"]
    assert found[2].spans == found[3].spans == found[4].spans == ""
    assert found[40].n_card == 0 and found[40].spans == "context:16:30"
    cleaned = {r.doc_id: r.text for r in masked(marked).collect()}
    assert cleaned[40] == "the account no: [CONTEXT] belongs to someone" and "[EMAIL] or é [EMAIL]! at [IP], not 1.2.3.256" in cleaned[1]
    assert cleaned[2] is None and cleaned[3] == ""


def test_contexts_of_whole_spans_give_identifiers_away(spark):
    # Made-up addresses, numbers and identifiers.
    rows = [(i, f"word{i} write to contact: {chr(97 + i % 26)}{'x' * (i // 26)}@mail.example.com today{i}, please") for i in range(40)]
    rows += [(100 + i, f"call{i} my line: +1 (555) 555-{1000 + i} anytime or later{i}") for i in range(40)]
    new = {200: ("one writes to contact: ", "QX-7", " now and then"), 201: ("so my line: ", "12 34 ab", " anytime you like"),
           202: ("a contact: ", "99887766554433", " is known")}
    rows += [(i, "".join(parts)) for i, parts in new.items()] + [(300, "QX-7 and 99887766554433 elsewhere")]
    found = {r.doc_id: r.spans for r in span_report(personal_data(spark.createDataFrame(rows, "doc_id long, text string"))).collect()}
    for i, (before, token, _) in new.items():
        assert f"context:{len(before)}:{len(before) + len(token)}" in found[i].split(",")
    assert found[300] == "context:9:23"


def test_long_context_words_and_long_identifiers(spark):
    # Made-up addresses and identifiers; the word before them is longer than any usual one.
    label = "reference-" * 40 + "number:"
    rows = [(i, f"w{i} {label}{' ' * 300}n{i}@mail.example.com t{i}") for i in range(40)]
    rows += [(50 + i, f"v{i} n{i}@mail.example.com {'=' * 5_000}thanks{'!' * 5_000} u{i}") for i in range(20)]
    rows += [(90, f"a {label} QX-7 b"), (91, f"{label} a1 b2 c3 d4 e5 f6 g7 h8 {'=' * 5_000}thanks c"), (92, "!" * 200_000 + "a" + "!" * 200_000 + "a b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r.spans.split(",") for r in span_report(personal_data(docs, longest=8)).collect()}
    start = len(label) + 1
    assert f"context:{start + 2}:{start + 6}" in found[90]
    assert f"context:{start}:{start + 23}" in found[91] and found[92] == [""]
    shorter = {r.doc_id: r.spans.split(",") for r in span_report(personal_data(docs, longest=7)).collect()}
    assert f"context:{start}:{start + 23}" not in shorter[91]


def test_mixture_reads_every_document_and_limits_repeats(spark):
    rows = [(i, "a b c d", "big" if i < 3000 else None if i < 3600 else "small") for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mix_sources(docs, repeats=2.0).toPandas()
    counts = mixed.groupby("doc_id").size()
    assert len(counts) == 4000 and counts.max() == 2
    by_source = mixed.groupby("source", dropna=False).size()
    assert by_source["big"] == 3000 and abs(by_source["small"] - 800) <= 8
    assert mixed.place.between(0, 1).all()
    even = mix_sources(docs, entropy=1.0, repeats=None, budget=3000 * 4).toPandas().groupby("source", dropna=False).size()
    assert max(abs(even - 1000)) <= 15
    assert mix_sources(docs.limit(0)).count() == 0


def test_licences(spark):
    texts = [
        "Released under the MIT License.", "x. Licensed under CC BY-NC 4.0.", "All rights\nreserved; all Rights reserved", None, "",
        "released under the old mit license", "Licensed under the terms of the Apache License, Version 2.0", "acc by", "the licence of mit",
    ]
    found = license_scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.labels for r in found] == ["mit", "cc-by,cc-by-nc", "reserved", "", "", "", "apache-2.0", "", ""]
    assert (found[1].n_words, found[1].n_base, found[1].first_word) == (8, 1, 3)
    assert (found[2].n_base, found[2].first_word, found[2].last_word, found[2].base_labels) == (2, 0, 3, "reserved")
    assert found[3].first_word is None and found[3].n_words == 0


def test_versions_and_kinds_of_licences(spark):
    expected = {
        "GNU General Public License version 2": "gpl,gpl-2.0",
        "redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software "
        "Foundation, either version 3 of the License, or (at your option) any later version.": "gpl,gpl-3.0",
        "GNU Lesser General Public License version 3": "gpl",
        "licensed under CC BY-NC-SA 4.0": "cc-by,cc-by-nc-sa",
        "licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 license": "cc-by-nc-nd",
        "dedicated to the public domain by its author": "public-domain",
        "dedicated to the public domain under CC0 1.0": "cc0,public-domain",
    }
    rows = spark.createDataFrame(list(enumerate(expected)), "doc_id long, text string")
    assert {list(expected)[r.doc_id]: r.labels for r in license_scan(rows).collect()} == expected


def test_licences_hold_to_their_end(spark):
    mit = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights
        to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to
        whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission
        notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT
        WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A
        PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES
        OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE
        SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
    bsd = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following
        conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the
        following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and
        the following disclaimer in the documentation and/or other materials provided with the distribution. 3. Neither the name of the
        copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without
        specific prior written permission. THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
        IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE
        ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL,
        EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
        DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY,
        OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY
        OF SUCH DAMAGE."""
    isc = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided
        that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR
        DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT
        SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS
        OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH
        THE USE OR PERFORMANCE OF THIS SOFTWARE."""
    changed = [
        mit.replace("THE SOFTWARE IS PROVIDED", "The Software shall be used for Good, not Evil. THE SOFTWARE IS PROVIDED"),
        bsd.replace("3. Neither", "3. All advertising materials must display an acknowledgement. 4. Neither"), isc[:300],
    ]
    two_clauses = bsd[: bsd.index("3. Neither")] + bsd[bsd.index("THIS SOFTWARE IS") :]
    texts = [mit, bsd, two_clauses, isc, *changed]
    found = license_scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.labels for r in found] == ["mit", "bsd", "bsd", "isc", "", "", ""]


def test_privacy_stage_masks_and_keeps_the_rest(spark):
    # Made-up addresses.
    rows = [(1, "write to a@mail.example.com now", "en", "web", 31), (2, None, None, None, None), (3, "nothing here", "en", "web", 12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int")
    out = dict(STAGES)["privacy"](spark, docs, "")
    assert out.schema.names == docs.schema.names
    assert {tuple(r) for r in out.collect()} == {(1, "write to [EMAIL] now", "en", "web", 20), *rows[1:]}

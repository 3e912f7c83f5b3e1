"""Licence notices, found by matching texts against templates with markup.

A template is mandatory wording with two kinds of markup: `[words]` may be left
out, and `{2-8}` stands for two to eight words of any kind (names, years). `a|b`
allows either word. Templates are compiled into automata over words; a text holds
a licence where an automaton runs from its first word to its end, so all of the
mandatory wording is there, word for word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderhouse.llm.words import NOT_ALPHANUMERIC, text_slices, word_starts

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
ASCII_LOWER = {c: c + 32 for c in range(65, 91)}

# Phrases that name a licence family wherever they stand.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Licence notices in the markup above; several templates may share a label.
TEMPLATES = [
    ("mit", "released|licensed|distributed|available under the [terms of the] mit license"),
    ("mit", """permission is hereby granted free of charge to any person obtaining a copy of this {1-12} to deal in
        the software without restriction including without limitation [on] the rights to use copy modify merge publish
        distribute sublicense and or sell copies of the software and to permit persons to whom the software is
        furnished to do so subject to the following conditions
        the above copyright notice and this permission notice [including the next paragraph] shall be included in all
        copies or substantial portions of the software
        the software is provided as|“as is|is” without warranty of any kind express or implied including but not limited
        to the warranties of merchantability fitness for a particular purpose and noninfringement|non [infringement]
        in no event shall {1-16} be liable for any claim damages or other liability whether in an action of contract
        tort or otherwise arising from out of or in connection with the software or the use or other dealings in the
        software"""),
    ("isc", """permission to use copy modify and [or] distribute this software for any purpose with or without fee is
        hereby granted provided that the above copyright notice and this permission notice appear in all copies
        the software is provided as|“as is|is” and {1-12} disclaims|disclaim all warranties with regard to this software
        including all implied warranties of merchantability and fitness in no event shall {1-16} be liable for any
        special direct indirect or consequential damages or any damages whatsoever resulting from loss of use data or
        profits whether in an action of contract negligence or other tortious action arising out of or in connection
        with the use or performance of this software"""),
    ("bsd", """redistribution and use in source and binary forms with or without modification are permitted provided
        that the following conditions are met
        [1|a] redistributions of source code must retain the above copyright notice this list of conditions and the
        following disclaimer
        [2|b] redistributions in binary form must reproduce the above copyright notice this list of conditions and the
        following disclaimer in the documentation and or other materials provided with the distribution
        [[3|c] neither the name of {1-12} nor the names of [its|their|other] contributors may be used to endorse
        or promote products derived from this software without specific prior written permission]
        this software is provided by {1-16} as|“as is|is” and any express or implied warranties including but not
        limited to the implied warranties of merchantability and fitness for a particular purpose are disclaimed
        in no event shall {1-16} be liable for any direct indirect incidental special exemplary or consequential damages
        including but not limited to procurement of substitute goods or services loss of use data or profits or business
        interruption however caused and on any theory of liability whether in contract strict liability or tort
        including negligence or otherwise arising in any way out of the use of this software even if advised of the
        possibility of such damage"""),
    ("apache-2.0", "licensed|released under the [terms of the] apache license [version] 2 0"),
    ("mpl-2.0", "subject to the terms of the mozilla public license v|version 2 0"),
    *[(f"gpl-{n}.0", f"{start} general public license [as published by the free software foundation] [either] {end}")
      for n in (2, 3) for start in ("gnu", "licensed|released|distributed under the [terms of the]") for end in (f"version|v {n}", f"v{n}")],
    ("cc-by-nc", "licensed|released under [a|the] cc by nc 4|3|2 0|5"),
    ("cc-by-nc-sa", "licensed|released under [a|the] cc by nc sa 4|3|2 0|5"),
    ("cc-by-nc-nd", "licensed|released under [a|the] cc by nc nd 4|3|2 0|5"),
    ("cc-by-sa", "licensed|released under [a|the] cc by sa 4|3|2 0|5"),
    ("cc-by-nc", "licensed|released under [a|the] creative commons attribution noncommercial 4|3|2|international|license [0|5]"),
    ("cc-by-nc-sa", "licensed|released under [a|the] creative commons attribution noncommercial sharealike"),
    ("cc-by-nc-nd", "licensed|released under [a|the] creative commons attribution noncommercial noderivatives|noderivs"),
    ("cc0", "dedicated to the public domain under|by [the] cc0"),
    ("cc0", "dedicated to the public domain under|by [the] creative commons zero"),
    ("public-domain", "dedicated to the public domain"),
]


class Automaton:
    """A template as states, each with the words that leave it and where they lead."""

    def __init__(self, template: str):
        self.words: list[frozenset[str] | None] = []  # None: any word
        self.skips: dict[int, list[int]] = {}  # from a state to those reached without a word
        open_at: list[int] = []
        for part in re.findall(r"\[|\]|\{\d+-\d+\}|[^\s\[\]{}]+", template):
            if part == "[":
                open_at.append(len(self.words))
            elif part == "]":
                self.skips.setdefault(open_at.pop(), []).append(len(self.words))
            elif part[0] == "{":
                least, most = map(int, part[1:-1].split("-"))
                self.words += [None] * most
                for k in range(len(self.words) - most + least, len(self.words)):
                    self.skips.setdefault(k, []).append(len(self.words))
            else:
                self.words.append(frozenset(part.split("|")))
        depth, mandatory = 0, []
        for part in re.findall(r"\[|\]|[^\s\[\]]+", template):
            depth += (part == "[") - (part == "]")
            if not depth and part not in "]" and part[0] != "{" and "|" not in part:
                mandatory.append(part)
        self.needle = max(mandatory, key=len)

    def _reach(self, states: set[int]) -> set[int]:
        """The states and all that follow without a word."""
        waiting = list(states)
        while waiting:
            for follow in self.skips.get(waiting.pop(), ()):
                if follow not in states:
                    states.add(follow)
                    waiting.append(follow)
        return states

    def end(self, words: list[str], start: int) -> int | None:
        """Where the longest match that begins at a word ends."""
        states, found = self._reach({0}), None
        for at in range(start, len(words) + 1):
            if len(self.words) in states:
                found = at
            if at == len(words) or not states:
                break
            states = self._reach({
                s + 1 for s in states if s < len(self.words) and (self.words[s] is None or words[at] in self.words[s])
            })
        return found


def _scan(templates: list[tuple[str, str]], phrases: dict[str, str]):
    automata = [(label, Automaton(t)) for label, t in templates]
    named = [(label, phrase.split()) for phrase, label in phrases.items()]
    needles = "(?i)" + "|".join([*sorted({a.needle for _, a in automata}), *[GAP.join(words) for _, words in named]])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).fill_null("")
            counts = np.concatenate([np.zeros(0, np.int64), *[
                np.diff(np.concatenate(([0], np.cumsum(word_starts(data, at, NOT_ALPHANUMERIC)[1])))[at]) for _, data, at in text_slices(texts)]])
            rows = [[0, None, None, "", "", 0.0] for _ in range(batch.num_rows)]
            for row in np.flatnonzero(pc.match_substring_regex(texts, needles).to_numpy(zero_copy_only=False)).tolist():
                words = WORD.findall(texts[row].as_py().translate(ASCII_LOWER))
                places: dict[str, list[int]] = {}
                for at, word in enumerate(words):
                    places.setdefault(word, []).append(at)
                base = [(at, at + len(p), label) for label, p in named for at in places.get(p[0], ()) if words[at : at + len(p)] == p]
                more = {label for label, a in automata for word in a.words[0] for at in places.get(word, ()) if a.end(words, at)}
                labels = {label for _, _, label in base}
                rows[row] = [
                    len(base), min((b[0] for b in base), default=None), max((b[0] for b in base), default=None),
                    ",".join(sorted(labels)), ",".join(sorted(labels | more)), 1.0 if more else 0.5 if base else 0.0,
                ]
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.float64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts), *[pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)]], names=NAMES)
    return read


NAMES = ["id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]


def license_scan(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
    templates: list[tuple[str, str]] | None = None, phrases: dict[str, str] | None = None,
) -> DataFrame:
    """One row per document with the licences that its text names.

    n_base counts the places of the phrases; first_word and last_word are the
    smallest and largest word at which one begins (null without any); base_labels
    are their labels, labels those and the templates'. score is 1 where a template
    matched, 0.5 where only phrases did, else 0. Null texts count as empty.
    """
    return (
        docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
        .mapInArrow(_scan(TEMPLATES if templates is None else templates, PHRASES if phrases is None else phrases),
                    "id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double")
        .withColumnRenamed("id", id_column)
    )

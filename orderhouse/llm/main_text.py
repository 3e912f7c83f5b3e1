"""The main text of web pages, by classifying flat blocks of text.

A page is cut into blocks at its block-level tags. A decision tree judges each
block by its words, the part of them inside links, the same two figures of the
blocks before and after, and the kind of region it lies in. The tree is grown from
the small labelled table below.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Labelled blocks of made-up pages, in page order; a line per page. Each block is
# region (a article, o other, x menu, header, footer, sidebar, form, notice,
# advert or comments), words, words in links, and + if it is main text.
LABELLED = """
x5,5 x9,0 a9,0+ a60,2+ a1,0+ a120,5+ a4,0+ x8,0
x12,12 a6,0+ a2,0+ a35,0+ a90,12+ x3,3 x40,2
x4,0 x30,0 a8,0+ a250,0+ a1,0+ x15,15 x12,1
x20,20 x1,1 x2,2 a12,0+ a15,3+ a9,9+ a70,1+ x60,0 x45,0
x1,1 x1,1 x1,1 a1,0+ x9,4
x7,7 a3,0+ a3,0+ a200,30+ x150,10 x90,0
o4,4 o6,6 o3,3 o7,0+ o80,3+ o45,0+ o120,9+ o5,5 o9,2
o10,10 o2,2 o12,0+ o150,4+ o60,0+ o8,8 o7,7
o3,3 o3,3 o5,1 o4,4 o6,6
o15,12 o5,0+ o40,0+ o33,2+ o70,0+ o6,5 o14,14
o8,8 o9,0+ o25,1+ o18,0+ o28,0+ o4,4 o3,3 o11,3
x6,6 o11,0+ o95,2+ o20,0+ o130,0+ x10,2
x14,14 x22,0 o10,0+ o55,0+ o75,6+ x80,0 x6,3
x8,8 a9,0+ a80,2+ a60,0+ a5,5 a6,6 a4,4 a7,7 x9,0
a10,0+ a120,4+ a8,8+ a90,0+ a7,7+ a50,1+ a4,4 a3,3 a5,5
a7,0+ a4,4 a6,6 a5,5 a3,3 a70,0+ a9,9+ a40,0+ x12,2
o3,3 o2,0 o4,4 o3,3 o9,0+ o80,0+ o2,0+ o60,1+ o3,3 o2,0 o5,5
o6,6 o1,0 o7,7 o12,0+ o95,3+ o3,0+ o70,0+ o8,8 o2,0 o4,4
a3,0+ a6,0+ a1,0+ a2,0+ a1,0+ a4,0+ x7,7
x5,5 a1,0+ a5,0+ a1,0+ x6,6
x4,4 a2,0+ a40,0+ a4,4+ a60,0+ a1,1+ a6,0+ a5,5+ a80,0+ a2,0+ x9,9
a12,0+ a3,3+ a30,0+ a20,20+ a6,0+ a2,0+ a12,12 a3,3 a20,20 a2,2 a1,0+
x3,3 a1,0+ a2,2 a3,3 a1,1 a90,0+ a4,0+ a15,15 a18,18 a30,0+
a20,0+ a1,1+ a20,0+ a4,4+ a8,0+ a10,10+ a5,0+ a25,25+ a60,0+ a2,2+ a3,0+
a8,0+ a1,1 a4,4 a10,10 a25,25 a12,12 a2,2
a60,0+ a25,25 a10,10 a4,4 a1,1 a20,0+ a30,0+
a3,0+ a25,25+ a3,0+ a10,10+ a60,0+ a1,1+ a100,0+ a40,40+ a9,0+
a5,0+ a40,40 a30,30 a1,1 a2,2 a5,5 x4,4
"""

# Elements whose content is never markup; without an end tag they run to the end of the page.
RAW = "script|style|title|textarea|iframe"
# Elements left out with their content if they have an end tag. Buttons and lists
# of choices can't be nested, so the next one also ends them.
SKIPPED = {tag: re.compile(rf"</{tag}\s*>", re.I) for tag in ("noscript", "template", "svg", "object", "math")} | {
    tag: re.compile(rf"</?{tag}\b[^>]*>", re.I) for tag in ("select", "button")}
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
REGIONS = {tag: "x" for tag in ("nav", "footer", "aside", "form", "menu", "dialog")} | {"article": "a", "main": "a"}
PAIRED = frozenset("div section ul ol table td th header blockquote dl p li h1 h2 h3 h4 h5 h6".split()) | set(REGIONS)
# Names in a class, id or role that mark a region outside the main text.
# A name that says what a region goes with or lacks, like with-sidebar, marks none.
OUTSIDE = re.compile(
    r"(?i)(?:^|[\s_-])(?<!\bwith[_-])(?<!\bhas[_-])(?<!\bno[_-])(?<!\bwithout[_-])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|cookies?|consent|notices?|popup|modal|newsletter|subscribe|"
    r"comments?|disqus|replies|sidebar|side|menu|nav\w*|breadcrumbs?|footer|header|masthead|share|social|related|login|search|form)(?:$|[\s_-])"
)
PART = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({RAW})\b[^>]*>.*?(?:</\1\s*>|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)",
    re.S | re.I,
)
FORM_END = re.compile(r"</form\s*>", re.I)
PAGE_PART = re.compile(r"<(?:article|main|h1|nav|header|footer)\b", re.I)
NAMED = re.compile(r"(?i)\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))")


def blocks(page: str) -> list[tuple[str, str, int, int]]:
    """(text, region, words, words in links) of each block that has text, in page order."""
    out: list[tuple[str, str, int, int]] = []
    pieces: list[tuple[str, bool]] = []
    opened: list[tuple[str, str]] = []
    in_link, at, region = False, 0, "o"
    unended: set[str] = set()

    def close() -> None:
        if pieces:
            text = " ".join(html.unescape("".join(p for p, _ in pieces)).split())
            if text:
                out.append((text, region, text.count(" ") + 1, sum(len(p.split()) for p, linked in pieces if linked)))
            pieces.clear()

    while tag := PART.search(page, at):
        if tag.start() > at:
            pieces.append((page[at : tag.start()], in_link))
        at = tag.end()
        name = (tag[3] or "").lower()
        if name in SKIPPED:
            empty = name in ("svg", "math") and tag[4].endswith("/")
            if not tag[2] and not empty and name not in unended:
                end = SKIPPED[name].search(page, at)
                if end is None:
                    unended.add(name)
                elif end[0][1] == "/":
                    at = end.end()
            continue
        if not name or name in INLINE:
            in_link = in_link if name != "a" else not tag[2]
            continue
        close()
        if name not in PAIRED:
            continue
        if tag[2]:
            place = next((i for i in range(len(opened) - 1, -1, -1) if opened[i][0] == name), None)
            if place is not None:
                del opened[place:]
        else:
            if name in ("p", "li") or name[0] == "h" and name[1:].isdigit():
                if opened and opened[-1][0] == name:
                    opened.pop()
            own = REGIONS.get(name, region)
            if name == "form":
                end = FORM_END.search(page, at)
                if PAGE_PART.search(page, at, end.start() if end else len(page)):
                    own = region  # a form around a whole page
            if region == "x" or name == "header" and region != "a" or tag[4] and any(OUTSIDE.search(" ".join(filter(None, m))) for m in NAMED.findall(tag[4])):
                own = "x"
            opened.append((name, own))
            in_link = False
        region = opened[-1][1] if opened else "o"
    if at < len(page):
        pieces.append((page[at:], in_link))
    close()
    return out


def features(regions: list[str], words: np.ndarray, linked: np.ndarray) -> np.ndarray:
    """One row per block: region flags, words and link density of it and its neighbours.

    A neighbour in another region says nothing about links around a block, so its
    density counts as 0. The greater density of both neighbours is a figure of its own:
    it tells a list of links from a single one.
    """
    density, kinds = linked / np.maximum(words, 1), np.array(regions, "U1")
    same = np.concatenate(([False], kinds[1:] == kinds[:-1], [False]))
    before, after = (lambda x: np.concatenate(([0], x[:-1]))), (lambda x: np.concatenate((x[1:], [0])))
    around = before(density) * same[:-1], after(density) * same[1:]
    return np.column_stack([kinds == "a", kinds == "x", np.maximum(*around), density, words, before(words), around[0], after(words), around[1]]).astype(float)


def grown(x: np.ndarray, y: np.ndarray, depth: int = 6) -> tuple | bool:
    """A decision tree by least Gini impurity: (feature, threshold, at most, above) or a verdict."""
    if depth == 0 or y.all() or not y.any():
        return bool(2 * y.sum() >= len(y))
    best = (np.inf, 0, 0.0)
    for feature in range(x.shape[1]):
        values = np.unique(x[:, feature])
        for threshold in (values[1:] + values[:-1]) / 2:
            left = x[:, feature] <= threshold
            impurity = sum(2 * side.sum() * (1 - side.mean()) for side in (y[left], y[~left]))
            best = min(best, (impurity, feature, float(threshold)))
    if best[0] == np.inf:
        return bool(2 * y.sum() >= len(y))
    left = x[:, best[1]] <= best[2]
    return best[1], best[2], grown(x[left], y[left], depth - 1), grown(x[~left], y[~left], depth - 1)


@lru_cache(maxsize=1)
def block_tree() -> tuple:
    """The tree for the labelled table."""
    rows, labels = [], []
    for line in LABELLED.split("\n"):
        if line:
            page = [(b[0], *map(int, b[1:].rstrip("+").split(",")), b[-1] == "+") for b in line.split()]
            rows.append(features([b[0] for b in page], np.array([b[1] for b in page]), np.array([b[2] for b in page])))
            labels += [b[3] for b in page]
    return grown(np.concatenate(rows), np.array(labels, float))


def main_text(page: str, tree: tuple) -> str:
    """The blocks that the tree accepts, joined by one space."""
    found = blocks(page)
    if not found:
        return ""
    rows = features([b[1] for b in found], np.array([b[2] for b in found]), np.array([b[3] for b in found])).tolist()
    kept = []
    for block, row in zip(found, rows):
        node = tree
        while not isinstance(node, bool):
            node = node[2] if row[node[0]] <= node[1] else node[3]
        if node:
            kept.append(block[0])
    return " ".join(kept)


def extract_main_text(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """`pages` with the page source replaced by text and n_chars, its code points.

    Pages without main text, empty and null ones give an empty text. Other columns
    stay, except those with the new names.
    """
    others = [c for c in pages.columns if c not in (html_column, "text", "n_chars")]
    tree = block_tree()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py() or "", tree) for page in batch.column(0)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[1:], pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())], names=names)

    names = [f"_{i}" for i in range(len(others))] + ["text", "n_chars"]
    chosen = pages.select(F.col(html_column).alias("_html"), *[F.col(c).alias(f"_{i}") for i, c in enumerate(others)])
    schema = ", ".join([f"_{i} {pages.schema[c].dataType.simpleString()}" for i, c in enumerate(others)] + ["text string", "n_chars long"])
    return chosen.mapInArrow(read, schema).toDF(*others, "text", "n_chars")

"""Main text of web pages: the best-scoring run of words and tags.

Words score positive and tags negative, with weights learned from pages that
mark their article, so tags that stand around articles cost more than those
within. A linear scan finds the run with the highest sum. What the markup names
as something else (a menu, an advert, a form) adds nothing and is left out.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|template|noscript|iframe|textarea|svg|title)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>(?:[^<>\"']++|\"[^\"<]*+\"|'[^'<]*+')*+)>"
    r"|</?[a-z!?][^>]*+>",
    re.S | re.I,
)
LABELS = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|\S+)", re.I)
#: Elements, and words in an element's class, id or role, that mark what isn't the article.
OTHER_ELEMENTS = frozenset("nav header footer aside form button select dialog menu".split())
OTHER_LABELS = frozenset(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments cookie cookies disclaimer footer menu modal"
    " nav navbar navigation newsletter notice popup promo related share sharing sidebar social sponsored subscribe".split()
)
#: What may as well wrap the article, like a form around the whole page: it only counts with less than half of the page's words.
UNSURE_ELEMENTS = frozenset(["form"])
WHOLE = frozenset("html body main article".split())  # these hold the article, whatever their class is
INLINE = frozenset("a abbr b bdi bdo big br cite code data dfn em font i img ins del kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
MILD = 0.1  # the least that a word adds and a tag costs
WORD = "word"


def _marked(attributes: str) -> str:
    """How a tag's labels mark its element as something else than the article: surely, unsurely or not ("").

    A class name from the list is sure, and so is one that begins with comment.
    One that only contains a listed word is not: both ``site-footer`` and
    ``with-sidebar`` occur.
    """
    names = {w for x in LABELS.findall(attributes) for w in x.lower().strip("\"'").split()}
    if not names.isdisjoint(OTHER_LABELS) or any(x.startswith("comment") for x in names):
        return "surely"
    return "" if OTHER_LABELS.isdisjoint(w for x in names for w in re.split(r"[^a-z]+", x)) else "unsurely"


@dataclass
class Piece:
    kind: str  # WORD, or the element's name, with a star if its labels mark it as something else
    text: str = ""
    other: bool = False  # within a menu, advert, ...
    article: bool = False  # within an article element


def pieces(html: str) -> list[Piece]:
    """The texts and tags of a page, in order."""
    out: list[Piece] = []
    opened: dict[str, list[int]] = {}
    spans: list[tuple[int, int, bool]] = []
    unsure: set[int] = set()
    at = 0
    for m in TOKEN.finditer(html):
        if m.start() > at:
            out.append(Piece(WORD, unescape(html[at : m.start()])))
        at = m.end()
        name = (m["name"] or "").lower()
        if not name:
            continue
        if m["close"]:
            if opened.get(name):
                start = opened[name].pop()
                spans.append((start, len(out) + 1, name == "article"))
                out.append(Piece(out[start].kind))
            else:
                out.append(Piece(name))
            continue
        marked = _marked(m["attributes"]) if m["attributes"] and name not in WHOLE else ""
        if marked != "surely" and (marked or name in UNSURE_ELEMENTS):
            unsure.add(len(out))
        opened.setdefault(name, []).append(len(out))
        out.append(Piece(name + "*" * bool(marked)))
    if at < len(html):
        out.append(Piece(WORD, unescape(html[at:])))
    if unsure:
        sure = np.zeros(len(out) + 1, np.int64)
        for start, end, _ in spans:
            if start not in unsure and (out[start].kind in OTHER_ELEMENTS or out[start].kind.endswith("*")):
                sure[start] += 1
                sure[end] -= 1
        counts = [len(x.text.split()) if x.kind == WORD and not other else 0 for x, other in zip(out, np.cumsum(sure), strict=False)]
        words = np.cumsum([0, *counts])
        for start, end, _ in spans:
            if start in unsure and 2 * (words[end] - words[start]) >= words[-1] > 0:
                out[start].kind = out[end - 1].kind = "div"  # it holds the article: an ordinary box
    spans += [(start, len(out), True) for start in opened.get("article", [])]
    ends = {True: 0, False: 0}
    begins = {start: (end, article) for start, end, article in spans if article or out[start].kind in OTHER_ELEMENTS or out[start].kind.endswith("*")}
    for i, piece in enumerate(out):
        if i in begins:
            end, article = begins[i]
            ends[article] = max(ends[article], end)
        piece.other, piece.article = i < ends[False], i < ends[True] and piece.kind != "article"
    return out


def fit_weights(pages: DataFrame, sample: int = 2_000) -> dict[str, float]:
    """Weights of words and tags, from at most ``sample`` pages with an article element, drawn by a hash.

    Each is the logarithm of how much more often it occurs in articles than
    elsewhere, kept positive for words and negative for tags.
    """
    marked = pages.where(F.lower("html").contains("<article")).select(F.xxhash64("html").alias("draw"))
    drawn = marked.distinct().orderBy("draw").limit(sample)
    chosen = pages.select("html", F.xxhash64("html").alias("draw")).join(F.broadcast(drawn), "draw").select("html")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[tuple[str, bool]] = Counter()
        for batch in batches:
            for html in batch.column(0):
                for piece in pieces(html.as_py() or ""):
                    seen[piece.kind, piece.article and not piece.other] += len(piece.text.split()) if piece.kind == WORD else 1
        rows = [(k, inside, n) for (k, inside), n in seen.items()]
        yield pa.RecordBatch.from_pydict({"kind": [r[0] for r in rows], "inside": [r[1] for r in rows], "n": [r[2] for r in rows]}, pa.schema({"kind": pa.string(), "inside": pa.bool_(), "n": pa.int64()}))

    rows = chosen.mapInArrow(count, "kind string, inside boolean, n long").groupBy("kind", "inside").agg(F.sum("n").alias("n")).collect()
    found = {(r.kind, r.inside): r.n for r in rows}
    total = {side: sum(n for (_, inside), n in found.items() if inside == side) + 1 for side in (True, False)}
    out = {WORD: MILD}
    for kind in {k for k, _ in found}:
        odds = float(np.log((found.get((kind, True), 0) + 0.5) / total[True] * total[False] / (found.get((kind, False), 0) + 0.5)))
        out[kind] = max(odds, MILD) if kind == WORD else min(odds, -MILD)
    return out


def main_text(html: str, weights: dict[str, float]) -> str:
    """Text of the best-scoring run: a line for each block, with single spaces; empty if the page has no word."""
    found = pieces(html)
    best, start, total, region = 0.0, 0, 0.0, (0, 0)
    for i, piece in enumerate(found):
        if piece.other:
            continue
        if total <= 0:
            total, start = 0.0, i
        total += weights[WORD] * len(piece.text.split()) if piece.kind == WORD else weights.get(piece.kind, -MILD)
        if total > best:
            best, region = total, (start, i + 1)
    blocks, block = [], []
    for piece in found[slice(*region)]:
        if piece.kind == WORD:
            if not piece.other:
                block.append(piece.text)
        elif piece.kind.rstrip("*") not in INLINE:
            blocks.append(block)
            block = []
        elif piece.kind == "br":
            block.append(" ")
    lines = (" ".join("".join(x).split()) for x in [*blocks, block])
    return "\n".join(x for x in lines if x)


def extract_text(pages: DataFrame, weights: dict[str, float]) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` (code points) for every row of ``pages``.

    A page that is null, empty or without words has an empty text. Pages that
    end within a tag or leave elements open are read as far as they go.
    Repeated rows stay, and other columns are ignored.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                texts = pa.array([main_text(x.as_py() or "", weights) for x in part.column(2)], pa.string())
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), texts], ["page_id", "url", "text"])

    pages = pages.select("page_id", "url", "html")
    schema = f"page_id {pages.schema['page_id'].dataType.simpleString()}, url string, text string"
    return pages.mapInArrow(extract, schema).withColumn("n_chars", F.char_length("text").cast("long"))

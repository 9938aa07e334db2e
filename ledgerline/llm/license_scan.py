"""Finds license texts in documents by MinHash over overlapping windows.

Every run of shingles that a template could fill lies within some window. The
minima of several hash functions over a window are its bands; a template shares
one of them with near certainty wherever its text is. The exact share of the
template's shingles that the place has then decides.

Window sizes double, and the minima of a size come from those of the one below.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, log
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerline.llm import words as W

SHINGLE = 5  # words
BLOCKS = 5  # of half a window size each, so that a template of up to twice the size fits at any place


def bands_for(containment: float, chance: float) -> int:
    """Minima needed so that a window shares one with its template with the given chance.

    At worst the template has one shingle in 2.5 of the window's, less what is missing.
    """
    similarity = containment / (BLOCKS / 2 + 1 - containment)
    return ceil(log(1 - chance) / log(1 - similarity))


def read_templates(path: str | Path = Path(__file__).with_name("licenses.txt")) -> list[tuple[str, str]]:
    """License and text of each template in a file like ``licenses.txt``."""
    lines = [x for x in Path(path).read_text(encoding="utf-8").splitlines() if x and not x.startswith("#")]
    return [(name.strip("[]"), text) for name, text in zip(lines[::2], lines[1::2], strict=True)]


def _shingles(part: W.Slice) -> tuple[np.ndarray, np.ndarray]:
    return W.shingles(W.words(part, W.FOLDED, W.NOT_ALPHANUMERIC), SHINGLE)


def _factor(band: int) -> np.uint64:
    return W.mix(np.array([band + 1], np.uint64))[0] | np.uint64(1)


@dataclass
class Match:
    """A template's shingles at one place of a text."""

    name: str
    share: float  # of the template's distinct shingles
    shared: int
    begin: int
    end: int


def clearest(matches: list[Match]) -> list[Match]:
    """Matches without those at the place of another license that has more of the text there, or as much of it and a higher share.

    Licenses quote each other and differ by a clause or a version, so that one place can match several.
    """
    out: list[Match] = []
    for x in sorted(matches, key=lambda x: (-x.shared, -x.share, x.begin)):
        if not any(x.name != y.name and 2 * (min(x.end, y.end) - max(x.begin, y.begin)) > min(x.end - x.begin, y.end - y.begin) for y in out):
            out.append(x)
    return out


@dataclass
class Templates:
    names: list[str]
    shingles: list[np.ndarray]  # distinct and sorted
    sizes: list[int]  # shingles, repeats included
    levels: list[int]  # each has from 2^level to 2^(level+1) - 1 shingles
    minima: np.ndarray  # by band and template

    @classmethod
    def of(cls, texts: list[tuple[str, str]], bands: int) -> Templates:
        found = [_shingles(next(W.slices(pa.array([text]))))[0] for _, text in texts]
        sizes = [len(x) for x in found]
        minima = np.array([[(x * factor).min() for x in found] for factor in map(_factor, range(bands))])
        return cls([name for name, _ in texts], [np.unique(x) for x in found], sizes, [x.bit_length() - 1 for x in sizes], minima)

    def candidates(self, shingles: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Template, and the first and last shingle of a window that shares a band with it."""
        hits: set[tuple[int, int, int]] = set()
        for band, wanted in enumerate(self.minima):
            minima = shingles * _factor(band)
            size = 1  # shingles in each of the minima
            for level in range(max(self.levels) + 1):
                if level > 1:
                    minima = np.minimum(minima[::2], np.append(minima[1::2], minima[-1:])[: len(minima[::2])])
                    size *= 2
                for template in (i for i, x in enumerate(self.levels) if x == level):
                    # A window has the template's value as its minimum only if one of its blocks has.
                    for at in np.flatnonzero(minima == wanted[template]).tolist():
                        blocks = BLOCKS if level else 1
                        for first in range(max(0, at - blocks + 1), at + 1):
                            if minima[first : first + blocks].min() == wanted[template]:
                                hits.add((template, first * size, (first + blocks) * size))
        return iter(sorted(hits))

    def match(self, template: int, here: np.ndarray, first: int) -> Match:
        """How much of a template some shingles have, and the run of its size that has most; ``first`` is where they begin."""
        inside = np.isin(here, self.shingles[template])
        shared = len(np.unique(here[inside]))
        sums = np.concatenate([[0], np.cumsum(inside)])
        size = min(self.sizes[template], len(here))
        start = int(np.argmax(sums[size:] - sums[: len(sums) - size]))
        places = np.flatnonzero(inside[start : start + size]) + start + first
        begin, end = (int(places[0]), int(places[-1]) + 1) if len(places) else (first, first)
        return Match(self.names[template], shared / len(self.shingles[template]), shared, begin, end)


def scan_licenses(docs: DataFrame, templates: list[tuple[str, str]], containment: float = 0.8, chance: float = 0.9999) -> DataFrame:
    """``doc_id``, ``license``, ``contained`` and ``first_word``, one row for each license that a row of ``docs`` has.

    ``contained`` is the highest share of a template's five-word shingles found
    at one place, ``first_word`` where that begins, counted from 0. Where several
    licenses match one place, the one that fits best counts. Case and
    punctuation don't count. Templates need five words. Null and empty texts have
    no license; columns other than doc_id and text are ignored.
    """
    if not templates:
        return docs.sparkSession.createDataFrame([], f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, license string, contained double, first_word long")
    known = Templates.of(templates, bands_for(containment, chance))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in W.slices(batch.column(1)):
                shingles, bounds = _shingles(part)
                matches: dict[int, list[Match]] = {}
                for template, first, last in known.candidates(shingles) if len(shingles) else ():
                    for text in range(np.searchsorted(bounds, first, "right") - 1, np.searchsorted(bounds[:-1], last, "left")):
                        low = max(first, bounds[text])
                        found = known.match(template, shingles[low : min(last, bounds[text + 1])], int(low - bounds[text]))
                        if found.share >= containment:
                            matches.setdefault(text, []).append(found)
                best: dict[tuple[int, str], tuple[float, int]] = {}  # by text and license: share, negative for the order, and place
                for text, some in matches.items():
                    for x in clearest(some):
                        best[text, x.name] = min(best.get((text, x.name), (0.0, 0)), (-x.share, x.begin))
                columns = [
                    pa.array([name for _, name in best], pa.string()),
                    pa.array([-share for share, _ in best.values()], pa.float64()),
                    pa.array([place for _, place in best.values()], pa.int64()),
                ]
                doc_id = batch.column(0).take(pa.array([part.first + text for text, _ in best], pa.int64()))
                yield pa.RecordBatch.from_arrays([doc_id, *columns], ["doc_id", "license", "contained", "first_word"])

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, license string, contained double, first_word long"
    return docs.select("doc_id", "text").mapInArrow(scan, schema)

"""Finds benchmark items in documents, also where they are reworded.

Benchmark items are cut into passages of some words. A randomised singular value
decomposition of their TF-IDF matrix gives a small latent space, in which every
window of every document looks up similar passages by cosine. The longest common
subsequence with the whole item then decides, and for a reworded item also
whether its answer (its last sentence) is there.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from ledgerline.llm import words as W
from ledgerline.llm.frequency import CELL_BITS, cell, frequency_classes

BLOCK = 5  # words; a window begins with every block
WINDOW = 3 * BLOCK  # less for shorter items
OFTEN = 300  # a word that is more than one in so many tells little
LEAST = 0.1  # weight of such words, so that items made of them are found too
PRODUCTS = 1 << 19  # cosines held at a time
HITS = 1 << 18  # windows near a passage that are gathered before their words are compared
PLACES = 1 << 16  # words compared at a time
QUERIES = 20_000  # benchmark items looked up in one pass over the documents


def _words(part: W.Slice) -> W.Words:
    return W.words(part, W.FOLDED, W.NOT_ALPHANUMERIC)


def term_weights(docs: DataFrame) -> np.ndarray:
    """Inverse frequency of each hashed word over all documents; ``LEAST`` for words that are everywhere."""
    counts = np.exp2(frequency_classes(docs, lambda part: _words(part).hashes) / 2)
    return np.maximum(np.log(counts[counts > 1].sum() + 1) - np.log(OFTEN * counts), LEAST).astype(np.float32)


@dataclass
class Passages:
    """Benchmark items as word hashes, and where their passages lie."""

    ids: list
    hashes: list[np.ndarray]
    answers: list[int]  # first word of each item's last sentence
    item: list[int]  # of each passage
    start: list[int]

    def rows(self) -> Iterator[np.ndarray]:
        for item, start in zip(self.item, self.start, strict=True):
            yield self.hashes[item][start : start + WINDOW]


def cut_items(rows: list[tuple]) -> Passages:
    """Items (id, text) as passages that overlap by half; items without words are left out."""
    out = Passages([], [], [], [], [])
    for item_id, text in rows:
        for part in W.slices(pa.array([text], pa.string())):
            found = _words(part)
            if not len(found.hashes):
                continue
            stops = np.flatnonzero(np.isin(part.data[: found.starts[-1]], np.frombuffer(b".?!\n", np.uint8)))
            last = max(0, len(found.hashes) - WINDOW)
            starts = sorted({*range(0, last, WINDOW // 2), last})
            out.item += [len(out.ids)] * len(starts)
            out.start += starts
            out.ids.append(item_id)
            out.hashes.append(found.hashes)
            out.answers.append(int(np.searchsorted(found.starts, stops[-1])) if len(stops) else 0)
    return out


@dataclass
class Space:
    """A direction for each word that the benchmark has."""

    terms: np.ndarray  # sorted cells
    vectors: np.ndarray  # times the word's weight


def latent_space(benchmark: DataFrame, weights: np.ndarray, rank: int, passes: int = 3) -> Space:
    """Right singular vectors of the passages' TF-IDF matrix, by randomised subspace iteration.

    Each task multiplies the transpose of its rows with their sketch, and the
    sums are made orthonormal before the next pass.
    """
    send = benchmark.sparkSession.sparkContext.broadcast
    shared, terms, basis = send(weights), np.zeros(0, np.int64), np.zeros((0, rank), np.float32)

    def add(table: pa.Table) -> pa.Table:
        total = np.sum([np.frombuffer(x, np.float32) for x in table["sum"].to_pylist()], axis=0)
        return pa.table({"term": table["term"][:1], "sum": pa.array([total.astype(np.float32).tobytes()], pa.binary())})

    for nth in range(passes):
        sketch = send((terms, basis))

        def directions(of: np.ndarray, nth: int = nth, sketch=sketch) -> np.ndarray:
            if nth:
                known, rows = sketch.value
                return rows[np.searchsorted(known, of)]
            signs = W.mix(of[:, None].astype(np.uint64) * np.uint64(rank) + np.arange(rank, dtype=np.uint64))
            return np.where(signs >> np.uint64(63), 1, -1).astype(np.float32)

        def multiply(batches: Iterator[pa.RecordBatch], directions=directions) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                sums: dict[int, np.ndarray] = {}
                for passage in cut_items([(None, x) for x in batch.column(0).to_pylist()]).rows():
                    of = cell(passage)
                    row = shared.value[of] / np.linalg.norm(shared.value[of])
                    product = row @ directions(of)
                    for term, weight in zip(of.tolist(), row.tolist(), strict=True):
                        sums[term] = sums.get(term, 0) + weight * product
                out = [x.astype(np.float32).tobytes() for x in sums.values()]
                yield pa.RecordBatch.from_pydict({"term": pa.array(list(sums), pa.int32()), "sum": pa.array(out, pa.binary())})

        table = benchmark.select("text").mapInArrow(multiply, "term int, sum binary").groupBy("term").applyInArrow(add, "term int, sum binary").toArrow()
        if not len(table):
            break
        found = table["term"].to_numpy()
        order = np.argsort(found)
        sums = np.stack([np.frombuffer(x, np.float32) for x in table["sum"].to_pylist()])[order]
        terms, basis = found[order].astype(np.int64), np.linalg.qr(sums.astype(float))[0].astype(np.float32)
    return Space(terms, weights[terms][:, None] * basis)


def common_words(masks: dict[int, int], size: int, text: list[int]) -> int:
    """Length of the longest common subsequence; ``masks`` has a bit for each place of a word in an item of ``size`` words."""
    full = (1 << size) - 1
    rest = full
    for word in text:
        if mask := masks.get(word):
            met = rest & mask
            rest = ((rest + met) | (rest - met)) & full
    return size - rest.bit_count()


class Finder:
    """Looks up some benchmark items in slices of texts."""

    def __init__(self, passages: Passages, space: Space, cosine: float, exact: float, reworded: float, answer: float):
        self.passages = passages
        self.cosine, self.exact, self.reworded, self.answer = cosine, exact, reworded, answer
        self.item, self.start = np.array(passages.item, int), np.array(passages.start, int)
        self.vectors = np.zeros((len(self.item), space.vectors.shape[1]), np.float32)
        for i, passage in enumerate(passages.rows()):
            of = cell(passage)
            self.vectors[i] = space.vectors[np.searchsorted(space.terms, of)].sum(0)
        self.vectors /= np.maximum(np.linalg.norm(self.vectors, axis=1, keepdims=True), 1e-9)
        self.row_of = np.full(1 << CELL_BITS, -1, np.min_scalar_type(-len(space.terms) - 1))
        self.row_of[space.terms] = np.arange(len(space.terms))
        self.directions = np.concatenate([space.vectors, np.zeros((1, space.vectors.shape[1]), np.float32)])  # the last is for other words
        self.sizes = np.array([len(x) for x in passages.hashes], int)
        blocks = -(-np.minimum(self.sizes[self.item], WINDOW) // BLOCK)
        self.of_blocks = [np.flatnonzero(blocks == i + 1) for i in range(WINDOW // BLOCK)]  # short items have shorter windows
        self.salts = W.mix(np.arange(1, len(self.sizes) + 1))
        pairs = np.concatenate([np.zeros(0, np.uint64), *(x ^ salt for x, salt in zip(passages.hashes, self.salts, strict=True))])
        self.pairs, self.times = np.unique(pairs, return_counts=True)  # words of each item, and how often it has them
        self.holds = np.zeros(1 << (16 * len(pairs)).bit_length(), bool)  # whether an item may have a word
        self.holds[pairs & np.uint64(len(self.holds) - 1)] = True
        self.masks: dict[int, dict[int, int]] = {}

    def candidates(self, found: W.Words) -> np.ndarray:
        """Text, item and the word where the item would begin, for each window near a passage; rows without repeats."""
        terms = self.row_of[cell(found.hashes)]
        if not len(terms) or not len(self.item):
            return np.zeros((0, 3), int)
        rows = np.append(terms, np.full(-len(terms) % BLOCK + WINDOW - BLOCK, -1)).reshape(-1, BLOCK)
        more, step = WINDOW // BLOCK - 1, max(1, PRODUCTS // len(self.item))
        before = self.start.max() // WINDOW + 1  # an item may begin before the text
        shape = len(self.sizes), len(found.bounds), len(terms) // WINDOW + before + 1
        out, hits = [], []
        for first in range(0, len(rows) - more, step):
            blocks = sum(self.directions[x] for x in rows[first : first + step + more].T)
            windows = np.zeros((len(blocks) - more, blocks.shape[1]), np.float32)
            at = np.arange(first, first + len(windows)) * BLOCK
            for i, passages in enumerate(self.of_blocks):
                windows += blocks[i : i + len(windows)]
                if not len(passages):
                    continue
                lengths = np.maximum(np.linalg.norm(windows, axis=1, keepdims=True), 1e-9)
                near = np.flatnonzero(windows / lengths @ self.vectors[passages].T >= self.cosine)
                which, nth = np.divmod(near, len(passages))
                text = np.searchsorted(found.bounds, np.minimum(at + (i + 1) * BLOCK // 2, len(terms) - 1), "right") - 1
                passage = passages[nth]
                hits.append(np.ravel_multi_index((self.item[passage], text[which], (at[which] - self.start[passage]) // WINDOW + before), shape))
            if first + step >= len(rows) - more or sum(map(len, hits)) > HITS:
                item, text, begin = np.unravel_index(np.unique(np.concatenate(hits)), shape)
                out.append(self.possible(found, text, item, (begin - before) * WINDOW))
                hits = []
        return np.unique(np.concatenate(out), axis=0)

    def near(self, found: W.Words, text: np.ndarray, item: np.ndarray, begin: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The words among which an item that begins about there is looked for: first and end."""
        size = self.sizes[item]
        margin, low, high = WINDOW + size // 4, found.bounds[text], found.bounds[text + 1]
        first = np.maximum(low, begin - margin)
        return first, np.maximum(first, np.minimum(high, begin + size + margin))

    def possible(self, found: W.Words, text: np.ndarray, item: np.ndarray, begin: np.ndarray) -> np.ndarray:
        """Candidates near which enough of the item's words are, in any order: no common subsequence is longer than their number."""
        first, end = self.near(found, text, item, begin)
        bounds = np.concatenate([[0], np.cumsum(end - first)])
        keep = np.zeros(len(text), bool)
        for some in np.split(np.arange(len(text)), np.searchsorted(bounds, np.arange(PLACES, bounds[-1], PLACES))):
            length, size = (end - first)[some], self.sizes[item[some]]
            at = np.arange(length.sum()) + np.repeat(first[some] - np.cumsum(length) + length, length)
            pairs = found.hashes[at] ^ np.repeat(self.salts[item[some]], length)
            inside = np.flatnonzero(self.holds[pairs & np.uint64(len(self.holds) - 1)])
            of = np.repeat(np.arange(len(some)), length)[inside]
            likely = (np.bincount(of, minlength=len(some)) / size >= self.reworded)[of]
            of, pairs = of[likely], pairs[inside[likely]]
            nth = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
            real = self.pairs[nth] == pairs
            there, times = np.unique(of[real] * len(self.pairs) + nth[real], return_counts=True)
            of, nth = np.divmod(there, len(self.pairs))  # a word counts as often as both have it
            keep[some] = np.bincount(of, np.minimum(times, self.times[nth]), len(some)) / size >= self.reworded
        return np.stack([text, item, begin], 1)[keep]

    def find(self, found: W.Words) -> dict[tuple[int, int], float]:
        """The part of an item that a text has, by text and item, where it is enough."""
        out: dict[tuple[int, int], float] = {}
        hits = self.candidates(found)
        for text, item, first, end in zip(*hits[:, :2].T.tolist(), *(x.tolist() for x in self.near(found, *hits.T)), strict=True):
            words, near = self.passages.hashes[item], found.hashes[first:end].tolist()
            if item not in self.masks:
                masks: dict[int, int] = {}
                for i, word in enumerate(words.tolist()):
                    masks[word] = masks.get(word, 0) | 1 << i
                self.masks[item] = masks
            share = common_words(self.masks[item], len(words), near) / len(words)
            if share < self.reworded or share <= out.get((text, item), 0.0):
                continue
            answer = words[self.passages.answers[item] :].tolist()
            if share >= self.exact or sum(map(set(near).__contains__, answer)) >= self.answer * len(answer):
                out[text, item] = share
        return out


def find_items(
    docs: DataFrame, benchmark: DataFrame, rank: int = 64, cosine: float = 0.6, exact: float = 0.8, reworded: float = 0.6, answer: float = 0.8
) -> DataFrame:
    """``doc_id``, ``item_id`` and ``shared``: a row for each item that a row of ``docs`` holds.

    ``shared`` is the part of the item's words that the document has in the same
    order at one place. It is ``exact`` or more; or ``reworded`` or more, if
    ``answer`` of the words of the item's last sentence are there too. Case and
    punctuation don't count. Null and empty texts hold nothing, and neither
    table's other columns matter. A benchmark of many items is looked up in
    blocks, so what a task gets is bounded.
    """
    docs, benchmark = docs.select("doc_id", F.lower("text").alias("text")), benchmark.select("item_id", F.lower("text").alias("text"))
    ids = benchmark.schema["item_id"].dataType
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, item_id {ids.simpleString()}, shared double"
    weights = term_weights(docs)
    space = latent_space(benchmark, weights, rank)
    send, kind = docs.sparkSession.sparkContext.broadcast, to_arrow_type(ids)
    rows = benchmark.toLocalIterator()
    found = docs.sparkSession.createDataFrame([], schema)
    while block := list(islice(rows, QUERIES)):
        shared = send((cut_items(block), space))  # without the weights of all words, which each worker would hold

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            finder = Finder(*shared.value, cosine, exact, reworded, answer)
            for batch in batches:
                for part in W.slices(batch.column(1)):
                    hits = finder.find(_words(part))
                    doc_id = batch.column(0).take(pa.array([part.first + text for text, _ in hits], pa.int64()))
                    items = pa.array([finder.passages.ids[item] for _, item in hits], kind)
                    yield pa.RecordBatch.from_arrays([doc_id, items, pa.array(list(hits.values()), pa.float64())], ["doc_id", "item_id", "shared"])

        found = found.unionByName(docs.mapInArrow(search, schema))
    return found

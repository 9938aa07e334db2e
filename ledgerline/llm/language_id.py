"""Language identification by cross-parsing against labelled text.

A suffix automaton of some text of each language knows all its substrings. A
document is cut, from left to right, into the longest phrases that occur in a
language's text; the fewer phrases a language needs, the closer it is. Phrase
counts per character estimate the cross entropy, and the lowest wins.

The automata become one transition table, and many pieces of text walk through
it at once, a step of all pieces being a few array operations.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm import words as W

UNKNOWN = "und"
PARTS = 64  # of a language's texts that are drawn from separately
PIECE = 256  # bytes parsed in one walk; a phrase ends with its piece
LOWER_ASCII = np.zeros(256, np.uint8)
LOWER_ASCII[:] = ord(" ")
for _c in range(ord("a"), ord("z") + 1):
    LOWER_ASCII[[_c, _c - 32]] = _c
LOWER_ASCII[128:] = np.arange(128, 256)


def normalised(text: bytes) -> np.ndarray:
    """Letters in lower case, any run of other ASCII characters as one space."""
    data = LOWER_ASCII[np.frombuffer(text, np.uint8)]
    keep = np.ones(len(data), bool)
    keep[1:] = (data[1:] != 32) | (data[:-1] != 32)
    return data[keep]


def suffix_automaton(text: list[int]) -> list[dict[int, int]]:
    """The transitions of each state of the smallest automaton that accepts all substrings."""
    arcs: list[dict[int, int]] = [{}]
    link, longest, last = [-1], [0], 0
    for symbol in text:
        new = len(arcs)
        arcs.append({})
        longest.append(longest[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and symbol not in arcs[at]:
            arcs[at][symbol] = new
            at = link[at]
        if at >= 0:
            target = arcs[at][symbol]
            if longest[target] == longest[at] + 1:
                link[new] = target
            else:
                copy = len(arcs)
                arcs.append(dict(arcs[target]))
                longest.append(longest[at] + 1)
                link.append(link[target])
                link[target] = link[new] = copy
                while at >= 0 and arcs[at].get(symbol) == target:
                    arcs[at][symbol] = copy
                    at = link[at]
        last = new
    return arcs


@dataclass
class CrossParser:
    languages: list[str]
    symbols: np.ndarray  # symbol of each byte; 0: in no training text
    roots: np.ndarray
    table: np.ndarray  # by state and symbol: twice the next state, plus 1 where a phrase ended

    @classmethod
    def fit(cls, texts: dict[str, bytes]) -> CrossParser:
        if not texts:
            return cls([], np.zeros(256, np.int64), np.zeros(0, np.int64), np.zeros((0, 1), np.int32))
        data = {k: normalised(v) for k, v in sorted(texts.items())}
        used = np.unique(np.concatenate([*data.values(), np.array([32], np.uint8)]))
        symbols = np.zeros(256, np.int64)
        symbols[used] = np.arange(1, len(used) + 1)
        width, tables, roots, base = len(used) + 1, [], [], 0
        for text in data.values():
            arcs = suffix_automaton(symbols[text].tolist())
            table = np.full((len(arcs), width), -1, np.int64)
            for state, out in enumerate(arcs):
                table[state, list(out)] = list(out.values())
            start = np.where(table[0] < 0, 0, table[0])  # a phrase that can't go on ends; the symbol begins the next
            table = np.where(table < 0, 2 * (start + base) + 1, 2 * (table + base))
            tables.append(table.astype(np.int32))
            roots.append(base)
            base += len(arcs)
        return cls(list(data), symbols, np.array(roots), np.concatenate(tables))

    def phrases(self, part: W.Slice) -> tuple[np.ndarray, np.ndarray]:
        """Phrases that each text needs in each language, and its length in symbols."""
        data = LOWER_ASCII[part.data]
        keep = np.ones(len(data), bool)
        keep[1:] = (data[1:] != 32) | (data[:-1] != 32)
        begins = part.bounds[:-1]
        keep[begins[begins < len(data)]] = True
        kept = np.concatenate([[0], np.cumsum(keep)])[part.bounds]
        codes, lengths = self.symbols[data[keep]], np.diff(kept)
        pieces = -(-lengths // PIECE)
        owner = np.repeat(np.arange(len(lengths)), pieces)
        nth = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        start = kept[:-1][owner] + nth * PIECE
        size = np.minimum(kept[1:][owner] - start, PIECE)
        order = np.argsort(-size, kind="stable")
        owner, start, size = owner[order], start[order], size[order]
        states = np.repeat(self.roots[:, None], len(owner), 1)
        counts = np.zeros(states.shape, np.int64)
        flat, width = self.table.reshape(-1), self.table.shape[1]
        active = np.searchsorted(-size, -np.arange(PIECE), "left")  # pieces longer than each step
        for step in range(int(size[0]) if len(size) else 0):
            n = active[step]
            found = flat[states[:, :n] * width + codes[start[:n] + step]]
            counts[:, :n] += found & 1
            states[:, :n] = found >> 1
        out = np.stack([np.bincount(owner, x + 1, len(lengths)) for x in counts], 1)
        return out, lengths


def fit_languages(docs: DataFrame, documents: int = 100, length: int = 30_000) -> CrossParser:
    """Learn from ``text`` and ``lang`` of labelled rows.

    The model needs little text, so it takes ``documents`` per language, drawn
    by a hash from those that differ, and ``length`` bytes of them, an equal share of each.
    They are drawn within parts of a language first, so a language with most of
    the rows is many tasks' work. Without labelled rows the model knows no language.
    """

    def drawn(rows: DataFrame, *groups: str) -> DataFrame:
        place = F.row_number().over(Window.partitionBy(*groups).orderBy("hash", "text"))
        return rows.withColumn("n", place).where(F.col("n") <= documents)

    labelled = docs.where("lang IS NOT NULL AND text IS NOT NULL").select("lang", "text")
    share = max(1, length // documents)
    some = labelled.select("lang", F.expr(f"substring(text, 1 + pmod(xxhash64(text), greatest(1, length(text) - {share})), {share})").alias("text"))
    some = some.distinct().withColumn("hash", F.xxhash64("text")).withColumn("part", F.pmod(F.xxhash64("hash"), F.lit(PARTS)))
    rows = drawn(drawn(some, "lang", "part"), "lang").collect()
    texts: dict[str, bytes] = {}
    for row in sorted(rows, key=lambda r: (r.lang, r.n)):
        texts[row.lang] = texts.get(row.lang, b"") + b" " + row.text.encode()
    return CrossParser.fit({k: v[: 2 * length] for k, v in texts.items()})


def identify_languages(docs: DataFrame, model: CrossParser) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` for every row, from its whole text.

    ``score`` is 0 to 1: how much fewer phrases the best language needs than the
    second, 1 if the model has one language only. Texts that are null or have no
    letter are ``und`` with score 0, as are all if the model knows no language.
    Ties go to the first language by name.
    """
    if not model.languages:
        return docs.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = pa.array(shared.value.languages)
        for batch in batches:
            for part in W.slices(batch.column(1)):
                counts, _ = shared.value.phrases(part)
                best = counts.argmin(1)
                two = np.partition(counts, 1, axis=1) if counts.shape[1] > 1 else np.stack([counts[:, 0], np.full(len(counts), np.inf)], 1)
                score = 1 - two[:, 0] / np.maximum(two[:, 1], 1)
                columns = [batch.column(0), batch.column(2)]
                doc_id, letter = (x.slice(part.first, len(part)) for x in columns)
                yield pa.RecordBatch.from_arrays([doc_id, letter, names.take(pa.array(best)), pa.array(score)], ["doc_id", "letter", "lang_pred", "score"])

    letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letter")
    found = docs.select("doc_id", "text", letter).mapInArrow(predict, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, letter boolean, lang_pred string, score double")
    return found.select(
        "doc_id",
        F.when(F.col("letter"), F.col("lang_pred")).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(F.col("letter"), F.col("score")).otherwise(0.0).alias("score"),
    )

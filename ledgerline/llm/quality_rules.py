"""Document quality from text statistics, judged by gradient-boosted trees."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm import words as W
from ledgerline.llm.boosting import Trees, fit

SYMBOLS = "#*$%&|<>"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: What the trees see, and whether a higher value may only raise (1) or only lower (-1) the quality.
FEATURES = {
    "words": 0,
    "letters_per_word": 0,
    "symbols_per_word": -1,
    "share_of_repeated_lines": -1,
    "share_of_repeated_words": -1,
    "distinct_words": 0,
    "capitals": 0,
    "digits": 0,
    "punctuation": 0,
    "words_per_line": 0,
}
KINDS = np.zeros((4, 256), np.int64)  # symbols, capitals, digits, punctuation
for _row, _chars in zip(KINDS, (SYMBOLS, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", ".,;:!?"), strict=True):
    _row[[ord(c) for c in _chars]] = 1


def _repeats(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each hash, whether its text has it more than once, and whether it had it before."""
    text = np.repeat(np.arange(len(bounds) - 1, dtype=np.uint64), np.diff(bounds))
    keys = (text << np.uint64(52)) | (hashes >> np.uint64(12))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    often, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:]] = same
    often[order[1:]] = same
    often[order[:-1]] |= same
    return often, later


def statistics(part: W.Slice) -> tuple[np.ndarray, np.ndarray]:
    """COUNTS and FEATURES of each text, one row per text."""
    found = W.words(part)
    n_words = np.diff(found.bounds)
    before = lambda marks: np.concatenate([[0], np.cumsum(marks)])
    per_text = lambda marks: np.diff(before(marks)[part.bounds])
    symbols, capitals, digits, points = (per_text(kind[part.data]) for kind in KINDS)
    starts_char = (part.data & 0xC0) != 0x80
    word_chars = per_text(starts_char & ~W.SPACE[part.data])

    breaks = np.flatnonzero(part.data == ord("\n"))
    line_starts = np.sort(np.concatenate([part.bounds[:-1], breaks + 1]))
    line_ends = np.sort(np.concatenate([part.bounds[1:], breaks]))
    with_word = np.searchsorted(found.starts, line_ends) > np.searchsorted(found.starts, line_starts)
    line_starts, line_ends = line_starts[with_word], line_ends[with_word]
    lines = np.searchsorted(line_starts, part.bounds)
    _, dup_lines = _repeats(W.span_hashes(part.data, line_starts, line_ends), lines)
    n_lines, n_dup_lines = np.diff(lines), np.diff(before(dup_lines)[lines])

    _, again = _repeats(found.hashes, found.bounds)
    distinct = n_words - np.diff(before(again)[found.bounds])
    shingles, bounds = W.shingles(found, 3)
    often, _ = _repeats(shingles, bounds)
    at = np.flatnonzero(often)
    text = np.searchsorted(bounds, at, "right") - 1
    first_word = found.bounds[text] + at - bounds[text]
    covered = np.zeros(len(found.hashes) + 2, bool)
    for k in range(3):
        covered[first_word + k] = True
    repeat_words = np.diff(before(covered[: len(found.hashes)])[found.bounds])

    counts = np.stack([n_words, word_chars, symbols, n_dup_lines, repeat_words], 1)
    words, chars, rows = (np.maximum(x, 1) for x in (n_words, word_chars, n_lines))
    features = [n_words, word_chars / words, symbols / words, n_dup_lines / rows, repeat_words / words, distinct / words, capitals / chars, digits / chars, points / words, words / rows]
    return counts, np.stack(features, 1).astype(float)


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = 20_000) -> Trees:
    """Learn ``labels.quality`` (1: good) from the statistics of at most ``sample`` labelled documents, drawn by a hash.

    Without labels of both kinds the model gives every document the same score.
    """
    drawn = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    drawn = drawn.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in W.slices(batch.column(1)):
                features = [pa.array(x) for x in statistics(part)[1].T]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(part.first, len(part)), *features], ["quality", *FEATURES])

    rows = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select(F.col("quality").cast("double"), "text")
    table = rows.mapInArrow(measure, ", ".join(f"{c} double" for c in ["quality", *FEATURES])).toArrow()
    columns = [c.to_numpy() for c in table.columns]
    order = np.lexsort(columns)  # so that the order in which rows arrive doesn't matter
    return fit(np.stack(columns[1:], 1)[order], columns[0][order], np.array(list(FEATURES.values())))


def judge_quality(docs: DataFrame, model: Trees, threshold: float = 0.5, min_words: int = 50, max_repeated: int = 50) -> DataFrame:
    """Counts and verdict for every row, from its whole text.

    ``base_failed``: fewer than ``min_words`` words, or more than ``max_repeated``
    percent of them in three-word runs that the text has twice or more.
    ``quality`` is the trees' probability that the document is good, and ``kept``
    is true where it reaches ``threshold`` and the base rules hold. A null text
    counts as empty. Other columns than doc_id and text are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in W.slices(batch.column(1)):
                counts, features = statistics(part)
                columns = [*(pa.array(x.astype(np.int64)) for x in counts.T), pa.array(shared.value.probability(features))]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(part.first, len(part)), *columns], ["doc_id", *COUNTS, "quality"])

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, " + ", ".join(f"{c} long" for c in COUNTS) + ", quality double"
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    judged = docs.select("doc_id", "text").mapInArrow(judge, schema).withColumn("base_failed", failed)
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= threshold))

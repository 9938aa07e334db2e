"""Periodic runs of words, found with a dictionary of basic factors.

For each power of two the dictionary gives equal names to equal stretches of so
many words; a name joins those of the two halves. Within a run, a stretch at
least as long as the period recurs after exactly one period. Its occurrences
thus form an arithmetic progression whose step proposes the period, and the run
reaches as far as the step stays the same. Each period is read at one length,
the first power of two that isn't shorter, so no run is found twice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm import words as W

LEAST_COPIES = 3  # with fewer, a stretch of the next power of two needn't recur within the run


def _successors(keys: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For keys at ascending positions: the distance to the next equal key, 0 if none, and names.

    Keys that occur once are named -1: no longer stretch with them recurs.
    """
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    left, right = order[:-1][same], order[1:][same]
    step = np.zeros(len(keys), np.int64)
    step[left] = at[right] - at[left]
    names = np.full(len(keys), -1, np.int64)
    group = np.cumsum(~same)[same]
    names[left] = names[right] = group
    return step, names


def find_runs(hashes: np.ndarray, bounds: np.ndarray, copies: int, least: int) -> np.ndarray:
    """Rows (first word, number of words, period) of all runs, by first word and period.

    ``hashes`` are the words of several texts and ``bounds`` where each text begins;
    first words are numbers within ``hashes``.
    """
    gap = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))  # one free place after each text
    at = np.arange(len(hashes)) + gap
    step, found = _successors(hashes, at)
    names = np.full(len(hashes) + len(bounds), -1, np.int64)
    names[at] = found
    runs, size = [], 1
    while len(at):
        chosen = np.flatnonzero((step <= size) & (2 * step > size))
        if len(chosen):
            first, period = at[chosen], step[chosen]
            new = np.ones(len(chosen), bool)
            new[1:] = (np.diff(first) != 1) | (np.diff(period) != 0)
            begins = np.flatnonzero(new)
            last = first[np.append(begins[1:], len(first)) - 1]
            first, period = first[begins], period[begins]
            length = last + period + size - first
            long = length >= np.maximum(least, copies * period)
            runs.append(np.stack([first, length, period], 1)[long])
        # Double the stretches: both halves must recur somewhere.
        at = at[(names[at] >= 0) & (at + size < len(names))]
        at = at[names[at + size] >= 0]
        step, found = _successors(names[at] * len(names) + names[at + size], at)
        names = np.full(len(names), -1, np.int64)
        names[at] = found
        size *= 2
    out = np.concatenate(runs) if runs else np.zeros((0, 3), np.int64)
    out = out[np.lexsort((out[:, 2], out[:, 0]))]
    text_begins = bounds[:-1] + np.arange(len(bounds) - 1)
    out[:, 0] -= np.searchsorted(text_begins, out[:, 0], "right") - 1
    return out


def _joined(part: W.Slice, found: W.Words, kept: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by one space."""
    chosen, text = np.flatnonzero(kept), found.text_of[kept]
    size = found.ends[chosen] - found.starts[chosen]
    space = np.zeros(len(chosen), np.int64)
    space[:-1] = text[1:] == text[:-1]
    ends = np.cumsum(size + space)
    out = np.full(ends[-1] if len(ends) else 0, ord(" "), np.uint8)
    inside = np.ones(len(out), bool)
    inside[(ends - 1)[space == 1]] = False
    marks = np.zeros(len(part.data) + 1, np.int8)
    marks[found.starts[chosen]] += 1
    np.subtract.at(marks, found.ends[chosen], 1)
    out[inside] = part.data[np.cumsum(marks[:-1], dtype=np.int8).astype(bool)]
    offsets = np.append(0, ends)[np.searchsorted(text, np.arange(len(part) + 1))].astype(np.int64)
    return pa.LargeStringArray.from_buffers(len(part), pa.py_buffer(offsets), pa.py_buffer(out)).cast(pa.string())


def collapse_runs(docs: DataFrame, copies: int = 4, least: int = 6) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_words, runs, text.

    Words are split at ASCII white space and compared exactly. A run is a
    stretch of at least ``least`` words and ``copies`` periods (three or more)
    in which words one period apart are equal, with the smallest such period,
    as long as it gets. ``runs`` lists start (number of its first word, from 0),
    length and period, by start and period; it is empty for texts without runs,
    and null, empty and blank texts have no words. Runs may overlap. ``text``
    keeps the first period of each run: a word stays unless some run holds it
    later than that. The words that stay are joined by one space.

    Rows are independent of each other: repeated rows and ids give repeated
    results, and other columns of ``docs`` are ignored.
    """
    if copies < LEAST_COPIES:
        raise ValueError(f"a run needs {LEAST_COPIES} periods or more")

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in W.slices(batch.column(1)):
                found = W.words(part)
                runs = find_runs(found.hashes, found.bounds, copies, least)
                start, length, period = runs.T
                later = np.zeros(len(found.hashes) + 1, np.int64)
                np.add.at(later, start + period, 1)
                np.subtract.at(later, start + length, 1)
                text = np.searchsorted(found.bounds, start, "right") - 1
                fields = [pa.array(x) for x in (start - found.bounds[text], length, period)]
                offsets = pa.array(np.searchsorted(text, np.arange(len(part) + 1)), pa.int32())
                columns = {
                    "doc_id": batch.column(0).slice(part.first, len(part)),
                    "n_words": pa.array(np.diff(found.bounds), pa.int64()),
                    "runs": pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(fields, ["start", "length", "period"])),
                    "text": _joined(part, found, np.cumsum(later[:-1]) == 0),
                }
                yield pa.RecordBatch.from_pydict(columns)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(collapse, f"doc_id {kind}, n_words long, runs array<struct<start: long, length: long, period: long>>, text string")


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the longest one, and digests of all runs and of the collapsed text.

    Of runs of equal length the first is taken, then that of the smallest
    period; its columns are null for a document without runs.
    """
    longest = F.array_min(F.transform("runs", lambda x: F.struct(-x["length"], x["start"], x["period"])))
    line = F.transform("runs", lambda x: F.concat(F.concat_ws(",", x["start"], x["length"], x["period"]), F.lit("\n")))
    return collapse_runs(docs).withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        F.col("longest.start"),
        (-F.col("longest.col1")).alias("length"),
        F.col("longest.period"),
        F.floor(-1000 * F.col("longest.col1") / F.col("longest.period")).alias("exponent_milli"),
        F.sha2(F.array_join(line, ""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )

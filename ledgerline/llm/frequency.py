"""Approximate frequencies of hashed words or shingles over a whole corpus, in a table of fixed size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerline.llm import words as W

CELL_BITS = 22  # 4 million cells, of a byte each once they are classes
BLOCK = 4096


def cell(hashes: np.ndarray) -> np.ndarray:
    """Place of each hash in the table."""
    return (W.mix(hashes) >> np.uint64(64 - CELL_BITS)).astype(np.int64)


def frequency_classes(docs: DataFrame, hashes_of: Callable[[W.Slice], np.ndarray]) -> np.ndarray:
    """For each cell, twice the logarithm to base 2 of how many hashes of all texts fall into it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(1 << CELL_BITS, np.int64)
        for batch in batches:
            for part in W.slices(batch.column(0)):
                np.add.at(cells, cell(hashes_of(part)), 1)
        rows = [(i, x.astype(np.min_scalar_type(int(x.max())))) for i, x in enumerate(cells.reshape(-1, BLOCK)) if x.any()]
        yield pa.RecordBatch.from_pydict({"block": pa.array([i for i, _ in rows], pa.int32()), "counts": pa.array([x.tobytes() for _, x in rows], pa.binary())})

    def add(table: pa.Table) -> pa.Table:
        total = np.zeros(BLOCK, np.int64)
        for x in table["counts"].to_pylist():
            total += np.frombuffer(x, f"u{len(x) // BLOCK}")
        classes = (2 * np.log2(np.maximum(total, 1))).astype(np.uint8)
        return pa.table({"block": table["block"][:1], "counts": pa.array([classes.tobytes()], pa.binary())})

    schema = "block int, counts binary"
    out = np.zeros(((1 << CELL_BITS) // BLOCK, BLOCK), np.uint8)
    for row in docs.select("text").mapInArrow(count, schema).groupBy("block").applyInArrow(add, schema).collect():
        out[row.block] = np.frombuffer(row.counts, np.uint8)
    return out.reshape(-1)

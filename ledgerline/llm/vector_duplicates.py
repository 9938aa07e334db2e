"""Near-duplicate embeddings, found through iterative quantisation.

A rotation is learned that spreads the vectors' variance evenly over all
dimensions, so the signs of the rotated components make balanced binary codes
with few errors. Near copies differ in few bits and thus agree on at least one
of several substrings of the code: each substring has a hash table of its own,
and only vectors of one label that share a table's entry are compared, by the
cosine of the original vectors.

- The tables grow with the data: longer substrings keep entries small, and more
  of them keep the chance of meeting. Bits come from as many rotations as needed.
- Equal vectors are one node, whatever number of copies there is.
- A table entry with many vectors is cut into blocks, and each pair of blocks is
  compared in one task. A task returns counts and a spanning forest of the links
  it found, never the links themselves.
- A link counts in the first table where both vectors meet.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.components import connected_components
from ledgerline.llm.scratch import staged
from ledgerline.llm.vectors import complete, dimensions, matrix

FITTED_ON = 10_000  # vectors, at most, that the rotations are learned from
ROUNDS = 30  # of learning
MISSED = 0.02  # chance that a pair right at the wanted cosine shares no table entry, were its bits to differ at random
BLOCK = 1024  # vectors of one table entry that are compared with as many others at once
PACK = 8192  # rows that a task compares, about


@dataclass
class Codes:
    """Rotations of centred vectors, and how their sign bits are cut into table keys."""

    mean: np.ndarray
    rotations: np.ndarray  # one column per bit
    tables: int
    bits: int  # of a key

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """One row per vector, with its key in each table."""
        norms = np.linalg.norm(vectors, axis=1, keepdims=True)
        signs = (vectors / np.where(norms > 0, norms, 1) - self.mean) @ self.rotations > 0
        return signs.reshape(len(vectors), self.tables, self.bits) @ (1 << np.arange(self.bits, dtype=np.int64))


def _leaders(sample: np.ndarray, cosine: float) -> np.ndarray:
    """Unit vectors without those near an earlier one, so that a large group doesn't draw the centre to itself."""
    near = np.zeros(len(sample), bool)
    for at in range(0, len(sample), 1000):
        part = sample[at : at + 1000]
        near[at : at + 1000] = np.tril(part @ sample[: at + 1000].T >= cosine, at - 1).any(1)
    return sample[~near]


def learn_codes(sample: np.ndarray, tables: int, bits: int, cosine: float) -> Codes:
    """Learn rotations by turns: the codes nearest to the rotated vectors, then the rotation nearest to the codes."""
    sample = _leaders(sample / np.linalg.norm(sample, axis=1, keepdims=True), cosine)
    mean = sample.mean(0)
    sample = sample - mean
    width, random = sample.shape[1], np.random.default_rng(0)
    rotations = []
    for _ in range(-(-tables * bits // width)):
        rotation = np.linalg.qr(random.standard_normal((width, width)))[0]
        for _ in range(ROUNDS):
            left, _, right = np.linalg.svd(sample.T @ np.sign(sample @ rotation))
            rotation = left @ right
        rotations.append(rotation)
    chosen = np.concatenate(rotations, 1)[:, : tables * bits]
    return Codes(mean, chosen, tables, bits)


def table_sizes(rows: int, cosine: float) -> tuple[int, int]:
    """How many tables, and how many bits a key has, for so many vectors."""
    bits = min(max(math.ceil(math.log2(max(rows, 1))), 8), 30)
    meeting = (1 - math.acos(cosine) / math.pi) ** bits
    return math.ceil(math.log(MISSED) / math.log(1 - meeting)), bits


def _forest(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links the first row that it reaches."""
    root = np.arange(len(linked))
    while True:
        lower = np.minimum(root, np.where(linked, root, len(root)).min(1))
        lower = lower[lower]
        if (lower == root).all():
            return root
        root = lower


def _compare(pack: pa.Table, width: int, cosine: float) -> pa.Table:
    """Links within each cell of a pack: per vector their number, and the first vector that it reaches."""
    pack = pack.sort_by([(x, "ascending") for x in ("cell", "node", "h1")])
    cell, node, h1 = (pack.column(x).to_numpy() for x in ("cell", "node", "h1"))
    repeated = (np.diff(cell) == 0) & (np.diff(node) == 0) & (np.diff(h1) == 0)
    pack = pack.filter(pa.array(np.append(True, ~repeated)[: len(pack)]))
    cell, node, copies, label, table, block, apart = (pack.column(x).to_numpy() for x in ("cell", "node", "copies", "label", "table", "block", "apart"))
    vectors = matrix(pack.column("embedding"), width)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    keys = pack.column("keys").combine_chunks().flatten().to_numpy().reshape(len(pack), -1)
    links, roots = np.zeros(len(pack), np.int64), node.copy()
    bounds = np.append(np.flatnonzero(np.append(True, np.diff(cell) != 0)), len(cell))
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        linked = vectors[a:b] @ vectors[a:b].T >= cosine
        linked &= label[a:b, None] == label[a:b]
        np.fill_diagonal(linked, False)
        if apart[a]:  # either block is compared with itself in another cell
            linked &= block[a:b, None] != block[a:b]
        if not linked.any():
            continue
        for earlier in keys[a:b, : table[a]].T:
            linked &= earlier[:, None] != earlier
        links[a:b] = linked @ copies[a:b]
        roots[a:b] = node[a:b][_forest(linked)]
    found = links > 0
    return pa.table({"node": node[found], "links": links[found], "root": roots[found]})


def similar_vectors(vectors: DataFrame, cosine: float = 0.98) -> DataFrame:
    """One row per row of ``vectors``: vec_id, n_links, component_id, kept.

    ``vectors`` needs an integer ``vec_id``, a ``label`` and ``embedding``; other
    columns are ignored. Two vectors of one label link if their cosine is at
    least ``cosine``. ``n_links`` counts the other rows that a row links with,
    ``component_id`` is the smallest vec_id that it reaches by links, and ``kept``
    marks the row that has that id. Links between equal vectors are all found,
    those between near copies nearly all, and none is below ``cosine``.

    Vectors that are null, empty, all zeros or hold null or non-finite
    components, and rows without id or label link with nothing. Shorter vectors
    are filled up with zeros. Different vectors that share an id count as one,
    with the links of all. An empty table gives no rows.
    """
    links = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & complete(F.col("embedding")) & F.exists("embedding", lambda x: x != 0)
    # Two hashes with different seeds stand for label and vector.
    hashes = [F.when(links, F.xxhash64(F.lit(seed), "label", "embedding")).alias(f"h{seed}") for seed in (1, 2)]
    vectors = vectors.select("vec_id", *hashes, F.xxhash64("label").alias("label"), "embedding")
    usable = vectors.where("h1 IS NOT NULL").withColumnRenamed("vec_id", "node")
    width = dimensions(usable)
    tables, bits = table_sizes(usable.count(), cosine)
    sample = usable.select("embedding").orderBy("h1", "h2").limit(FITTED_ON).toArrow()
    codes = learn_codes(matrix(sample.column(0), width), tables, bits, cosine) if len(sample) else None

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = codes.keys(matrix(batch.column("embedding"), width)).astype(np.int32)
            ends = pa.array(np.arange(len(keys) + 1) * tables, pa.int32())
            columns = {x: batch.column(x) for x in ("node", "h1", "h2", "label")}
            yield pa.RecordBatch.from_pydict(columns | {"keys": pa.ListArray.from_arrays(ends, pa.array(keys.reshape(-1)))})

    distinct = usable.groupBy("h1", "h2").agg(F.min("node").alias("node"), F.count("*").alias("copies"))
    distinct = staged(distinct, "similar_vectors")
    coded = usable.mapInArrow(encode, "node long, h1 long, h2 long, label long, keys array<int>")
    coded = coded.join(distinct, ["node", "h1", "h2"]).dropDuplicates(["node", "h1", "h2"]).drop("h2")
    coded = staged(coded, "similar_vectors")

    postings = coded.select("node", "h1", "label", F.posexplode("keys").alias("table", "key"))
    postings = postings.select("node", "h1", "table", F.xxhash64("table", "key", "label").alias("entry"))
    entries = postings.groupBy("entry").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"), F.count("*").alias("n")).where("n > 1")
    met = postings.join(entries.drop("n"), "entry").withColumn("block", F.pmod(F.xxhash64("node", "h1"), "blocks").cast("int"))
    met = met.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    met = met.withColumn("cell", F.xxhash64("entry", F.least("block", "other"), F.greatest("block", "other")))
    met = staged(met.select("node", "h1", "table", "block", (F.col("block") != F.col("other")).alias("apart"), "cell"), "similar_vectors")

    packs = -(-met.count() // PACK) or 1
    points = met.join(coded, ["node", "h1"]).join(usable.select("node", "h1", "embedding"), ["node", "h1"])
    found = points.groupBy(F.pmod("cell", F.lit(packs)).alias("pack")).applyInArrow(lambda pack: _compare(pack, width, cosine), "node long, links long, root long")
    found = staged(found, "similar_vectors")
    roots = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    distinct = distinct.join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left").join(roots, "node", "left")
    distinct = distinct.select("h1", "h2", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("root", "node").alias("component_id"))
    component = F.coalesce("component_id", "vec_id")
    return vectors.select("vec_id", "h1", "h2").join(distinct, ["h1", "h2"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept")
    )

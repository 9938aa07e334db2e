"""Exact n-gram Jaccard self-join, reported as groups of linked documents.

Two documents link when their sets of word shingles have a Jaccard similarity
of at least ``percent`` / 100. Such a pair must share a token in the short
prefix of both sets under *any* global token order, so several orders each give
a necessary condition, and only pairs that meet all of them are verified.

- All orders put rare shingles first, by a table of approximate frequencies of
  fixed size; they break ties by different hashes. A shingle of a passage that
  many documents carry is thus hardly ever in a prefix.
- Equal sets are one node of the graph, whatever number of copies there is.
- Members of a prefix token's group are first compared with one hub of the
  group only. Each further round takes new hubs and compares them with what is
  in other components. Once few such members are left, or hubs no longer help, they
  are compared with their whole group. So a large group of near copies doesn't yield all its
  pairs, and no link between components is lost.
- The join itself applies the length, position and parity filters, none of which
  loses a link.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm import words as W
from ledgerline.llm.components import connected_components
from ledgerline.llm.frequency import cell, frequency_classes
from ledgerline.llm.scratch import staged
from ledgerline.session import bounded_broadcast

PARITY = ["p0", "p1", "p2", "p3"]
ROUNDS = 8  # of comparing with hubs, at most
CHEAP = 10  # comparisons for each posting that are made without another round
MOST_SENT = 5_000_000  # ids that every executor may get at once
TOKEN_BYTES = 5  # kept of each shingle hash for verification


def _set(part: W.Slice, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text."""
    return W.distinct(*W.shingles(W.words(part, W.FOLDED), size))


def _sketches(docs: DataFrame, classes: np.ndarray, size: int, percent: int, orders: int) -> DataFrame:
    """Per document: the 128-bit signature of its set, parity bits and prefixes by order."""
    shared = docs.sparkSession.sparkContext.broadcast(classes)

    def prefix(tokens: np.ndarray, bounds: np.ndarray, rare: np.ndarray, keep: np.ndarray, order: int) -> np.ndarray:
        text = np.repeat(np.arange(len(bounds) - 1, dtype=np.uint64), np.diff(bounds))
        rank = W.mix(tokens + np.uint64(order << 52)) >> np.uint64(18)
        ranked = np.argsort((text << np.uint64(52)) | (rare << np.uint64(46)) | rank)
        at = np.arange(keep.sum()) - np.repeat(np.cumsum(keep) - keep, keep)
        return tokens[ranked[np.repeat(bounds[:-1], keep) + at]]

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in W.slices(batch.column(1)):
                tokens, bounds = _set(part, size)
                n = np.diff(bounds)
                keep = np.where(n > 0, n - -(-n * percent // 100) + 1, 0)
                ends = pa.array(np.append(0, np.cumsum(keep)), pa.int32())
                rare = np.minimum(shared.value[cell(tokens)], 63).astype(np.uint64)
                text = np.repeat(np.arange(len(n)), n)
                bits = np.bincount(text * 256 + (W.mix(tokens * np.uint64(3)) >> np.uint64(56)).astype(np.int64), minlength=256 * len(n)) & 1
                parity = np.packbits(bits.reshape(-1, 256).astype(np.uint8), axis=1).view(np.int64)
                signature = np.stack([W.sums(W.mix(tokens + np.uint64(k << 53)), bounds) for k in (1, 2)], 1)
                out = {
                    "doc_id": batch.column(0).slice(part.first, len(part)),
                    "n": pa.array(n, pa.int64()),
                    "signature": pa.array([x.tobytes() if k else None for x, k in zip(signature, n, strict=True)], pa.binary()),
                }
                out |= {name: pa.array(parity[:, i]) for i, name in enumerate(PARITY)}
                first = prefix(tokens, bounds, rare, keep, 0).astype(np.int64)
                out["prefix"] = pa.ListArray.from_arrays(ends, pa.array(first))
                for k in range(1, orders):
                    other = prefix(tokens, bounds, rare, keep, k).astype(np.uint32).view(np.int32)
                    out[f"prefix{k}"] = pa.ListArray.from_arrays(ends, pa.array(other))
                yield pa.RecordBatch.from_pydict(out)

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n long, signature binary, " + ", ".join(f"{p} long" for p in PARITY) + ", prefix array<long>" + "".join(f", prefix{k} array<int>" for k in range(1, orders))
    return docs.select("doc_id", "text").mapInArrow(sketch, schema)


def _verify(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    def tokens(x: bytes) -> np.ndarray:
        out = np.zeros((len(x) // TOKEN_BYTES, 8), np.uint8)
        out[:, :TOKEN_BYTES] = np.frombuffer(x, np.uint8).reshape(-1, TOKEN_BYTES)
        return out.view(np.int64).reshape(-1)

    for batch in batches:
        linked = np.zeros(len(batch), bool)
        for i, (x, y) in enumerate(zip(batch.column("tokens_a"), batch.column("tokens_b"), strict=True)):
            both = np.sort(np.concatenate([tokens(x.as_py()), tokens(y.as_py())]))
            common = int((both[1:] == both[:-1]).sum())
            linked[i] = 100 * common >= percent * (len(both) - common)
        yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], ["a", "b"]).filter(pa.array(linked))


def _token_sets(docs: DataFrame, ids: DataFrame, size: int) -> DataFrame:
    """``node`` and ``tokens``, the whole set, for the documents that are in some pair."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in W.slices(batch.column(1)):
                tokens, bounds = _set(part, size)
                short = np.ascontiguousarray(tokens.view(np.uint8).reshape(-1, 8)[:, :TOKEN_BYTES])
                packed = pa.array([short[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)], pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(part.first, len(part)), packed], ["node", "tokens"])

    chosen = docs.join(bounded_broadcast(ids, MOST_SENT), "doc_id", "left_semi")
    return staged(chosen.mapInArrow(sets, f"node {docs.schema['doc_id'].dataType.simpleString()}, tokens binary"), "similar_groups")


def _links(pairs: DataFrame, nodes: DataFrame, docs: DataFrame, size: int, percent: int, orders: int) -> DataFrame:
    """The pairs that share a prefix token in every other order too and have the wanted similarity."""

    def with_columns(pairs: DataFrame, of: DataFrame, names: list[str]) -> DataFrame:
        for side in "ab":
            pairs = pairs.join(of.select(F.col("node").alias(side), *(F.col(x).alias(f"{x}_{side}") for x in names)), side)
        return pairs

    others = [f"prefix{k}" for k in range(1, orders)]
    pairs = with_columns(pairs.distinct(), nodes, others)
    for name in others:
        pairs = pairs.where(F.arrays_overlap(f"{name}_a", f"{name}_b"))
    pairs = staged(pairs.select("a", "b"), "similar_groups")
    ids = staged(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "similar_groups")
    pairs = with_columns(pairs, _token_sets(docs, ids, size), ["tokens"])
    return pairs.mapInArrow(lambda batches: _verify(batches, percent), pairs.select("a", "b").schema)


def _candidates(left: DataFrame, right: DataFrame, percent: int) -> DataFrame:
    """Pairs of different components that share a prefix token and may be similar.

    Each set has a parity bit for every cell its tokens fall into, so sets
    differ in at least as many tokens as in bits.
    """
    a, b = left.alias("x"), right.alias("y")
    total = F.col("x.n") + F.col("y.n")
    most = F.least(F.col("x.n") - F.col("x.pos"), F.col("y.n") - F.col("y.pos"))  # common tokens, if this is the first
    differing = sum((F.bit_count(F.col(f"x.{p}").bitwiseXOR(F.col(f"y.{p}"))) for p in PARITY), F.lit(0))
    return a.join(
        b,
        (F.col("x.token") == F.col("y.token"))
        & (F.col("x.label") != F.col("y.label"))
        & (100 * F.least("x.n", "y.n") >= percent * F.greatest("x.n", "y.n"))
        & ((100 + percent) * most >= percent * total)
        & ((100 + percent) * differing <= (100 - percent) * total),
    ).select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b"))


def similar_groups(docs: DataFrame, size: int = 5, percent: int = 80, orders: int = 3) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_shingles, component_id.

    ``docs`` needs an integer ``doc_id`` and ``text``; other columns are ignored.
    Words are split at ASCII white space with A-Z lower-cased; a text of fewer
    than ``size`` words is one shingle. ``component_id`` is the smallest doc_id
    reachable by links. Null, empty and blank texts have no shingle and link
    with nothing. Rows that share an id count as one document. A row without
    an id joins the group of an equal text that has one; else its component is null.
    """
    docs = docs.select("doc_id", "text")
    sketches = staged(_sketches(docs, frequency_classes(docs, lambda part: _set(part, size)[0]), size, percent, orders), "similar_groups")
    texts = sketches.where("signature IS NOT NULL").groupBy("signature").agg(F.min("doc_id").alias("node"))
    nodes = sketches.join(texts.select("node", F.col("signature").alias("s")), (F.col("doc_id") == F.col("node")) & (F.col("signature") == F.col("s")))
    nodes = nodes.drop("doc_id", "signature", "s")

    postings = nodes.select("node", "n", F.posexplode("prefix").alias("pos", "token")).withColumn("draw", F.xxhash64("token", "node"))
    groups = postings.groupBy("token").agg(F.min("draw").alias("least"), F.max("draw").alias("most")).where("least <> most")
    postings = postings.join(groups.drop("most"), "token").withColumn("hub", F.col("draw") == F.col("least")).drop("draw", "least")
    postings = staged(postings.join(nodes.select("node", *PARITY), "node").withColumn("label", F.col("node")), "similar_groups")
    found, total, before = _candidates(postings, postings.where("hub"), percent), postings.count(), math.inf
    links = _links(found, nodes, docs, size, percent, orders)
    for k in range(1, ROUNDS + 1):
        labels = staged(connected_components(links), "similar_groups")
        links = labels.where("node <> root").select(F.col("node").alias("a"), F.col("root").alias("b"))
        # Groups that have become one component are done with.
        labelled = postings.drop("label", "hub").join(labels, "node", "left").withColumn("label", F.coalesce("root", "node")).drop("root")
        labelled = labelled.withColumn("draw", F.xxhash64("token", "node", F.lit(k)))
        groups = labelled.groupBy("token").agg(
            F.min(F.struct("draw", "label")).alias("least"), F.count("*").alias("members"), (F.min("label") < F.max("label")).alias("open")
        )
        labelled = labelled.join(groups.where("open").drop("open"), "token")
        labelled = labelled.withColumn("hub", F.col("draw") == F.col("least.draw")).withColumn("stray", F.col("label") != F.col("least.label"))
        postings = staged(labelled.select("node", "n", "pos", "token", *PARITY, "label", "hub", "stray", "members"), "similar_groups")
        left = postings.where("stray").agg(F.sum("members")).first()[0] or 0  # comparisons, if all took place now
        last = k == ROUNDS or left <= CHEAP * total or left > 0.7 * before
        found = _candidates(postings.where("stray"), postings, percent) if last else _candidates(postings, postings.where("hub"), percent)
        postings, before = postings.drop("stray", "members"), left
        links = links.unionByName(_links(found, nodes, docs, size, percent, orders))
        if last:
            break
    labels = connected_components(links)

    texts = texts.join(labels, "node", "left").select("signature", F.coalesce("root", "node").alias("component_id"))
    return sketches.select("doc_id", F.col("n").alias("n_shingles"), "signature").join(texts, "signature", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )

"""Hard negatives for contrastive training, mined with the threshold algorithm.

A hard negative of an anchor and a positive is a row of another label whose
score lies in a window below the positive's: near enough to be hard, not so near
that it may be a mislabelled positive. Scores are integer inner products.

Candidates stand in one sorted list per dimension. An anchor reads all lists in
step, each from the end that its sign favours, and scores each row it meets on
the whole vector. The components at the current depth bound the score of every
row not met yet; once that threshold is below the last wanted score of all the
anchor's windows, the search is over. It has to be strictly below, since an
equal score may come with a smaller id.

Anchors and candidates are dealt into blocks of limited size and each pair of
blocks is searched by itself, so no task depends on the size of the table or of
a label, and a lost executor costs single blocks.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.scratch import staged
from ledgerline.llm.vectors import complete, dimensions, matrix

CANDIDATES = 8192  # rows in a block
ANCHORS = 2048
FIRST_DEPTH = 32  # of the sorted lists; each further step reads four times as far


class SortedLists:
    """Candidates with one list per dimension, ordered by that component."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.order = np.argsort(vectors, axis=0)

    def search(self, anchor: np.ndarray, wanted: np.ndarray, windows: list[tuple[int, int]], k: int) -> list[np.ndarray]:
        """For each window (least, greatest score), the ``k`` best rows in it, as indices.

        Only ``wanted`` rows count. Higher scores come first, then smaller ids.
        """
        n = len(self.ids)
        used = np.flatnonzero(anchor)
        up, down = used[anchor[used] > 0], used[anchor[used] < 0]
        met, rows, scores = np.zeros(n, bool), np.zeros(0, np.int64), np.zeros(0)
        depth, end = 0, min(FIRST_DEPTH, n)
        while True:
            before = met.copy()
            met[self.order[n - end : n - depth, up]] = True
            met[self.order[depth:end, down]] = True
            if end == n:
                met[:] = True  # an anchor of zeros reads no list
            new = np.flatnonzero(met & ~before & wanted)
            rows = np.append(rows, new)
            scores = np.append(scores, self.vectors[new] @ anchor if 4 * len(new) < n else (self.vectors @ anchor)[new])
            threshold = self.vectors[self.order[n - end, up], up] @ anchor[up] + self.vectors[self.order[end - 1, down], down] @ anchor[down]
            best, over = [], end == n
            for least, most in windows:
                inside = np.flatnonzero((scores >= least) & (scores <= most))
                best.append(inside[np.lexsort((self.ids[rows[inside]], -scores[inside]))[:k]])
            if over or all(threshold < (scores[x[-1]] if len(x) == k else least) for x, (least, _) in zip(best, windows, strict=True)):
                return [rows[x] for x in best]
            depth, end = end, min(4 * end, n)


def _one_per_id(table: pa.Table, width: int, scale: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Ids, labels, integer vectors and row numbers; of rows that share an id the one with the least label and vector."""
    ids, labels = (table.column(x).to_numpy() for x in ("vec_id", "label"))
    vectors = np.floor(scale * matrix(table.column("embedding"), width))
    rows = np.arange(len(ids))
    if len(np.unique(ids)) < len(ids):
        order = np.lexsort((*vectors.T[::-1], labels, ids))
        rows = order[np.append(True, np.diff(ids[order]) != 0)]
    return ids[rows], labels[rows], vectors[rows], rows


def mine_hard_negatives(
    vectors: DataFrame,
    anchors: Column,
    positives: int = 5,
    negatives: int = 10,
    least_percent: int = 30,
    most_percent: int = 90,
    scale: int = 256,
) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    ``vectors`` needs an integer ``vec_id``, an integer ``label`` and
    ``embedding``; other columns are ignored. ``anchors`` is a condition on them.
    Components become integers, ``floor(scale * x)``; shorter vectors are filled
    up with zeros. An anchor's positives are its ``positives`` best other rows of
    the same label. For each of them the ``negatives`` best rows of other labels
    are returned whose score is ``least_percent`` to ``most_percent`` of the
    positive's, so none if that is negative. Ties go to the smaller id.

    Rows without id or label, and vectors that are null, empty or hold null or
    non-finite components take no part. Rows that share an id count once, with
    their least label and vector. An empty table gives no rows. Scores are exact
    up to 2^53.
    """
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & complete(F.col("embedding")))
    chosen = usable.where(anchors).select("vec_id", "label", "embedding")
    usable = usable.select("vec_id", "label", "embedding")
    width = dimensions(usable)
    sides = [max(1, math.ceil(x.count() / size)) for x, size in ((usable, CANDIDATES), (chosen, ANCHORS))]
    candidate_blocks, anchor_blocks = sides

    def across(rows: DataFrame, own: str, blocks: int, other: str, copies: int) -> DataFrame:
        """Each row once for every block of the other side."""
        every = F.sequence(F.lit(0).cast("long"), F.lit(copies - 1).cast("long"))
        return rows.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(blocks))).withColumn(other, F.explode(every))

    def search(queries: DataFrame, found, schema: str) -> DataFrame:
        """Apply ``found`` to every pair of an anchor block and a candidate block."""
        left = across(queries, "a", anchor_blocks, "c", candidate_blocks)
        right = across(usable, "c", candidate_blocks, "a", anchor_blocks)
        return left.groupBy("a", "c").cogroup(right.groupBy("a", "c")).applyInArrow(found, schema)

    def nearest_of_label(queries: pa.Table, rows: pa.Table) -> pa.Table:
        ids, labels, points, _ = _one_per_id(rows, width, scale)
        out = []
        asking = list(zip(*_one_per_id(queries, width, scale)[:3], strict=True))
        for label in {int(x[1]) for x in asking}:
            lists = SortedLists(ids[labels == label], points[labels == label])
            if not len(lists.ids):
                continue
            for anchor, _, point in (x for x in asking if x[1] == label):
                (best,) = lists.search(point, lists.ids != anchor, [(-math.inf, math.inf)], positives)
                out += [(anchor, lists.ids[i], lists.vectors[i] @ point) for i in best]
        return _table(out, ["vec_id", "positive_id", "positive_score"])

    def windows_below(queries: pa.Table, rows: pa.Table) -> pa.Table:
        ids, labels, points, _ = _one_per_id(rows, width, scale)
        lists = SortedLists(ids, points)
        out = []
        for anchor, label, point, row in zip(*_one_per_id(queries, width, scale), strict=True):
            pairs = [(x["positive_id"], x["positive_score"]) for x in queries.column("positives")[int(row)].as_py()]
            windows = [(-(-least_percent * s // 100), most_percent * s // 100) for _, s in pairs]
            for (positive, score), best in zip(pairs, lists.search(point, labels != label, windows, negatives) if len(ids) else [], strict=False):
                out += [(anchor, positive, score, ids[i], points[i] @ point) for i in best]
        return _table(out, ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])

    near = search(chosen, nearest_of_label, "vec_id long, positive_id long, positive_score long")
    place = F.row_number().over(Window.partitionBy("vec_id").orderBy(F.desc("positive_score"), "positive_id"))
    near = near.withColumn("place", place).where(F.col("place") <= positives).groupBy("vec_id")
    near = near.agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    found = search(
        staged(chosen.join(near, "vec_id"), "hard_negatives"),
        windows_below,
        "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long",
    )
    rank = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id"))
    found = found.withColumn("rank", rank).where(F.col("rank") <= negatives)
    return found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def _table(rows: list[tuple], names: list[str]) -> pa.Table:
    columns = zip(*rows, strict=True) if rows else [()] * len(names)
    return pa.table({name: pa.array([int(x) for x in column], pa.int64()) for name, column in zip(names, columns, strict=True)})

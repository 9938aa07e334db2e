"""Periodic runs, hard negatives and near-duplicate vectors, each against a plain version.

All texts and vectors here are made up for the tests.
"""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from ledgerline.llm import hard_negatives, periodic_runs, vector_duplicates


def runs_of(words, copies, least):
    """Every run, by trying each period at each place."""
    out = []
    for period in range(1, len(words) // copies + 1):
        equal = [words[i] == words[i + period] for i in range(len(words) - period)] + [False]
        start = 0
        for i, same in enumerate(equal):
            if same:
                continue
            run = words[start : i + period]
            smaller = any(run[p:] == run[:-p] for p in range(1, period))
            if len(run) >= max(least, copies * period) and not smaller:
                out.append((start, len(run), period))
            start = i + 1
    return sorted(out, key=lambda x: (x[0], x[2]))


@pytest.mark.parametrize(("copies", "least"), [(4, 6), (3, 1)])
def test_runs_equal_those_found_by_trying_every_period(spark, copies, least):
    r = random.Random(copies)
    texts = [None, "", " \n\t ", "one", "É é É é É é É é", "x " * 30_000]
    for _ in range(400):
        part = r.choices("abc", k=r.randint(1, 7))
        texts.append(r.choice([" ", "\n", " \t"]).join(r.choices("ab", k=r.randint(0, 9)) + part * r.randint(1, 6) + r.choices("abc", k=r.randint(0, 9))))
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, runs int")
    got = {x.doc_id: x for x in periodic_runs.collapse_runs(docs, copies, least).collect()}
    for i, text in enumerate(texts):
        words = (text or "").split()
        runs = runs_of(words, copies, least) if len(words) < 1000 else [(0, len(words), 1)]
        assert [tuple(x) for x in got[i].runs] == runs
        later = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert got[i].text == " ".join(w for k, w in enumerate(words) if k not in later)
        assert got[i].n_words == len(words)


def test_longest_run_goes_to_the_first_then_to_the_smallest_period(spark):
    texts = ["a a a a a a x b b b b b b", "no run here", None]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {x.doc_id: x for x in periodic_runs.run_digests(docs).collect()}
    assert got[0][1:6] == (2, 0, 6, 1, 6000)
    assert got[1][1:6] == got[2][1:6] == (0, None, None, None, None)
    assert periodic_runs.run_digests(docs.limit(0)).count() == 0
    with pytest.raises(ValueError, match="3 periods"):
        periodic_runs.collapse_runs(docs, copies=2)


def table(spark, rows):
    return spark.createDataFrame([(*x, "clash") for x in rows], "vec_id long, label int, embedding array<float>, node string").repartition(3)


UNUSABLE = [
    (1000, 0, None),
    (1001, None, [1.0, 1.0, 0.0, 0.0]),
    (1002, 0, [1.0, None, 0.0, 0.0]),
    (1003, 0, [1.0, math.nan, 0.0, 0.0]),
    (1004, 0, [math.inf, 1.0, 0.0, 0.0]),
    (1005, 0, []),
]


def test_hard_negatives_equal_a_full_comparison(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "CANDIDATES", 60)  # several blocks on either side
    monkeypatch.setattr(hard_negatives, "ANCHORS", 10)
    r = random.Random(5)
    rows = [(i, r.randrange(3), [r.choice([-1.0, -0.5, 0.0, 0.25, 1.0]) for _ in range(4)]) for i in range(200)]
    repeated = rows[:20]
    found = hard_negatives.mine_hard_negatives(table(spark, rows + repeated + UNUSABLE), F.col("vec_id") % 10 == 0, positives=3, negatives=4)
    whole = {i: [math.floor(256 * x) for x in v] for i, _, v in rows}
    label = {i: k for i, k, _ in rows}
    expected = []
    for a in range(0, 200, 10):
        score = {i: sum(x * y for x, y in zip(whole[a], v, strict=True)) for i, v in whole.items()}
        order = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in order if label[i] == label[a] and i != a][:3]:
            hard = [i for i in order if label[i] != label[a] and 30 * score[p] <= 100 * score[i] <= 90 * score[p]]
            expected += [(a, p, k + 1, i, score[p], score[i]) for k, i in enumerate(hard[:4])]
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_hard_negatives_without_anchors_or_rows(spark):
    rows = table(spark, [(1, 0, [1.0]), (2, 1, [1.0]), (100, 0, [0.0])])
    assert hard_negatives.mine_hard_negatives(rows, F.col("vec_id") > 1000).count() == 0
    assert hard_negatives.mine_hard_negatives(rows.limit(0), F.col("vec_id") > 0).count() == 0
    zero = hard_negatives.mine_hard_negatives(rows, F.col("vec_id") == 100)
    assert [tuple(x) for x in zero.collect()] == [(100, 1, 1, 2, 0, 0)]


def test_search_stops_before_the_end_of_the_lists():
    """Most rows are far below the wanted score, so their components are never all read."""
    import numpy as np

    points = np.zeros((10_000, 2))
    points[:, 0] = np.arange(10_000)
    lists = hard_negatives.SortedLists(np.arange(10_000), points)
    reads = []

    class Recorded(np.ndarray):
        def __getitem__(self, key):
            reads.append(key)
            return super().__getitem__(key)

    lists.order = lists.order.view(Recorded)
    (best,) = lists.search(np.array([1.0, 0.0]), np.ones(10_000, bool), [(-math.inf, math.inf)], 5)
    assert list(best) == [9999, 9998, 9997, 9996, 9995]
    assert len(reads) <= 4


def near_groups(rows, cosine):
    """Links and smallest reachable id of every row, by comparing all pairs."""

    def linked(a, b):
        size = math.hypot(*a[2]) * math.hypot(*b[2])
        return a[1] == b[1] and size > 0 and sum(x * y for x, y in zip(a[2], b[2], strict=True)) / size >= cosine

    links = {a[0]: [b[0] for b in rows if a[0] != b[0] and linked(a, b)] for a in rows}
    root = {i: i for i in links}
    for _ in rows:
        root = {i: min([root[i], *(root[j] for j in links[i])]) for i in links}
    return {i: (len(links[i]), root[i], i == root[i]) for i in links}


def test_near_duplicate_vectors_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vector_duplicates, "BLOCK", 16)  # a large group takes several blocks
    monkeypatch.setattr(vector_duplicates, "PACK", 100)
    r = random.Random(7)
    rows = []
    for group in range(40):
        centre = [r.gauss(0, 1) for _ in range(16)]
        for _ in range(60 if group == 0 else r.randint(1, 4)):
            spread = r.choice([0.0, 0.03, 0.08])
            rows.append((len(rows), r.randrange(2), [x + r.gauss(0, spread) for x in centre]))
    rows.append((len(rows), 0, [2 * x for x in rows[0][2]]))
    rows.append((len(rows), 0, [0.0] * 16))
    found = {x[0]: tuple(x[1:]) for x in vector_duplicates.similar_vectors(table(spark, rows + UNUSABLE)).collect()}
    expected = near_groups(rows, 0.98)
    assert {i: found[i] for i, _, _ in UNUSABLE} == {i: (0, i, True) for i, _, _ in UNUSABLE}
    links = sum(x[0] for x in expected.values())
    assert all(found[i][0] <= expected[i][0] for i in expected)
    assert sum(found[i][0] for i in expected) >= 0.95 * links
    assert sum(found[i] == expected[i] for i in expected) >= 0.9 * len(expected)


def test_near_duplicate_vectors_of_repeated_rows_and_empty_tables(spark):
    rows = [(5, 0, [1.0, 2.0]), (5, 0, [1.0, 2.0]), (3, 0, [1.0, 2.0]), (4, 1, [1.0, 2.0]), (9, 0, [2.0, -1.0])]
    found = vector_duplicates.similar_vectors(table(spark, rows))
    assert sorted(map(tuple, found.collect())) == [(3, 2, 3, True), (4, 0, 4, True), (5, 2, 3, False), (5, 2, 3, False), (9, 0, 9, True)]
    assert vector_duplicates.similar_vectors(table(spark, rows).limit(0)).count() == 0

"""Toxicity grades by cumulative-link ordinal regression.

One weight per text feature serves all grades; ordered thresholds separate
them. Features are beginnings of words, so forms of a word share evidence. The
fit keeps the few that tell toxic from clean documents, which makes a document
a short list of features whatever its length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm import words as W

PREFIXES = (4, 5, 6)  # bytes
CODES = W.mix(np.arange(1, 1 + max(PREFIXES)))


def features(part: W.Slice) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every word and its beginnings, A-Z in lower case, and the text of each."""
    found = W.words(part, W.FOLDED, W.NOT_ALPHANUMERIC)
    lengths, owner = found.ends - found.starts, found.text_of
    data = np.concatenate([W.FOLDED[part.data], np.zeros(max(PREFIXES), np.uint8)])
    hashes, owners, total = [found.hashes], [owner], np.zeros(len(lengths), np.uint64)
    for k in range(max(PREFIXES)):
        total += (data[found.starts + k].astype(np.uint64) + np.uint64(1)) * CODES[k]
        if k + 1 in PREFIXES:
            long = lengths > k + 1
            hashes.append(W.mix(total[long] + np.uint64(k + 1)))
            owners.append(owner[long])
    return np.concatenate(hashes), np.concatenate(owners)


@dataclass
class SeverityModel:
    features: np.ndarray  # sorted hashes
    weights: np.ndarray
    thresholds: np.ndarray  # ascending, one less than there are grades

    def at_least(self, score: np.ndarray) -> np.ndarray:
        """Probability of each grade from 1 up or a higher one, by text."""
        return 1 / (1 + np.exp(self.thresholds[None, :] - score[:, None]))

    def scores(self, part: W.Slice) -> np.ndarray:
        where, owner = present(part, self.features)
        return np.bincount(owner, self.weights[where], len(part))


def present(part: W.Slice, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of the sorted hashes ``wanted`` each text has, each once."""
    if not len(wanted):
        return np.zeros(0, int), np.zeros(0, int)
    hashes, owner = features(part)
    likely = np.zeros(1 << 16, bool)
    likely[(wanted >> np.uint64(48)).astype(int)] = True
    kept = likely[(hashes >> np.uint64(48)).astype(int)]
    hashes, owner = hashes[kept], owner[kept]
    if not len(hashes):
        return np.zeros(0, int), np.zeros(0, int)
    at = np.minimum(np.searchsorted(wanted, hashes), len(wanted) - 1)
    pairs = np.unique((owner * len(wanted) + at)[wanted[at] == hashes])
    return pairs % len(wanted), pairs // len(wanted)


def _regress(x: np.ndarray, grade: np.ndarray, grades: int, steps: int = 400, ridge: float = 0.1) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds of the most likely cumulative-link model, by Adam steps over all rows."""
    share = np.clip([(grade >= k).mean() for k in range(1, grades)], 1e-4, 1 - 1e-4)
    first = np.log(1 / share - 1)
    gaps = np.log(np.maximum(np.diff(first), 1e-2))
    p = np.concatenate([np.zeros(x.shape[1]), first[:1], gaps])
    m, v, n = np.zeros_like(p), np.zeros_like(p), x.shape[1]
    for step in range(1, steps + 1):
        cuts = np.concatenate([[-np.inf], p[n] + np.append(0, np.cumsum(np.exp(p[n + 1 :]))), [np.inf]])
        s = x @ p[:n]
        upper, lower = (1 / (1 + np.exp(np.clip(s - cuts[k], -500, 500))) for k in (grade + 1, grade))
        mass = np.maximum(upper - lower, 1e-12)
        of_score = -(1 - upper - lower)  # slopes of the negative log likelihood, turned round
        of_cut = np.bincount(grade + 1, upper * (1 - upper) / mass, grades + 1) - np.bincount(grade, lower * (1 - lower) / mass, grades + 1)
        later = np.cumsum(of_cut[1:grades][::-1])[::-1]
        slope = np.concatenate([-(x.T @ of_score) + ridge * p[:n], -later[:1], -later[1:] * np.exp(p[n + 1 :])]) / len(x)
        m, v = 0.9 * m + 0.1 * slope, 0.99 * v + 0.01 * slope**2
        p -= 0.1 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-9)
    return p[:n], p[n] + np.append(0, np.cumsum(np.exp(p[n + 1 :])))


def fit_severity(docs: DataFrame, labels: DataFrame, sample: int = 20_000, most: int = 500) -> SeverityModel:
    """Learn from at most ``sample`` labelled documents, drawn by a hash, and keep at most ``most`` features.

    ``labels`` has doc_id and toxic, an integer grade from 0 (clean) up. With
    grades 0 and 1 only, toxic documents are split into 1 and 2 by how many
    toxic features they have. Repeated texts count once. Without labels of both
    kinds every document is clean.
    """
    drawn = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    drawn = drawn.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    rows = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").groupBy(F.xxhash64("text").alias("of")).agg(F.max("toxic").cast("int").alias("toxic"), F.first("text").alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in W.slices(batch.column(1)):
                toxic = batch.column(0).slice(part.first, len(part)).to_numpy() > 0
                hashes, owner = features(part)
                hashes, owner = W.distinct_pairs(hashes, owner)
                unique, where = np.unique(hashes, return_inverse=True)
                bad = np.bincount(where, toxic[owner], len(unique)).astype(np.int64)
                yield pa.RecordBatch.from_pydict({"feature": unique.view(np.int64), "toxic": bad, "documents": np.bincount(where, minlength=len(unique))})

    counted = rows.select("toxic", "text").mapInArrow(count, "feature long, toxic long, documents long").groupBy("feature").agg(F.sum("toxic").alias("a"), F.sum("documents").alias("n"))
    sizes = rows.agg(F.count("*").alias("n"), F.count_if(F.col("toxic") > 0).alias("a")).first()
    nothing = SeverityModel(np.zeros(0, np.uint64), np.zeros(0), np.array([20.0, 40.0]))
    if not 0 < sizes.a < sizes.n:
        return nothing
    # How unlikely the toxic share of a feature's documents is by chance (a likelihood ratio).
    share, rest = F.col("a") / F.col("n"), 1 - F.col("a") / F.col("n")
    part = lambda k, x, p: F.when(k > 0, k * F.log(x / p)).otherwise(0.0)
    ratio = 2 * (part(F.col("a"), share, sizes.a / sizes.n) + part(F.col("n") - F.col("a"), rest, 1 - sizes.a / sizes.n))
    best = counted.where((share > sizes.a / sizes.n) & (F.col("n") > 2)).select("feature", ratio.alias("ratio")).where("ratio > 10").orderBy(F.desc("ratio"), "feature").limit(most).collect()
    wanted = np.sort(np.array([r.feature for r in best], np.int64).view(np.uint64))
    if not len(wanted):
        return nothing

    def sparse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in W.slices(batch.column(1)):
                where, owner = present(part, wanted)
                lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(len(part) + 1)), pa.int32()), pa.array(where, pa.int32()))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(part.first, len(part)), lists], ["toxic", "has"])

    found = rows.select("toxic", "text").mapInArrow(sparse, "toxic int, has array<int>").groupBy("toxic", "has").agg(F.count("*").alias("n")).orderBy("toxic", "has").collect()
    x, grade = np.zeros((sizes.n, len(wanted)), np.float32), np.repeat([r.toxic for r in found], [r.n for r in found])
    for i, has in enumerate(np.repeat(np.arange(len(found)), [r.n for r in found])):
        x[i, found[has].has] = 1
    if grade.max() == 1:
        amount = x.sum(1)
        grade = grade + (grade * amount > np.median(amount[grade == 1])).astype(int)
    return SeverityModel(wanted, *_regress(x, grade, max(3, int(grade.max()) + 1)))


def severity(model: SeverityModel, text: str = "text") -> Column:
    """The expected grade of a text column and the grade it reaches, as a struct ``severity``, ``grade``."""

    @F.arrow_udf("severity double, grade int")
    def grade(texts: pa.Array) -> pa.Array:
        expected, reached = [np.zeros(0)], [np.zeros(0, int)]
        for part in W.slices(texts):
            chance = model.at_least(model.scores(part))
            expected.append(chance.sum(1))
            reached.append((chance >= 0.5).sum(1))
        return pa.StructArray.from_arrays([np.concatenate(expected), np.concatenate(reached).astype(np.int32)], ["severity", "grade"])

    return grade(F.col(text))


def grade_toxicity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """``doc_id``, ``severity``, ``grade`` and ``toxic`` for every row, from its whole text.

    ``severity`` is the expected grade, ``grade`` the highest that the document
    reaches more likely than not, and ``toxic`` whether that is over 0. Null and
    empty texts have no feature and so are clean. Other columns are ignored.
    """
    return docs.select("doc_id", severity(model).alias("s")).select("doc_id", "s.severity", "s.grade", (F.col("s.grade") > 0).alias("toxic"))

"""Approximate summaries with stated error bounds, all mergeable across tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.text import utf8_text


def approx_distinct(
    df: DataFrame, by: list[str], column: str, relative_sd: float = 0.01, count_name: str = "order_count"
) -> DataFrame:
    """Exact row count and a HyperLogLog++ estimate of distinct non-NULL ``column`` per group.

    With ``relative_sd=0.01`` the estimate's standard error is 1%, so a 5%
    error is five standard deviations away. Sketches merge in the partial
    aggregation, so the shuffle carries one sketch per group and task.
    """
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias(count_name),
        F.approx_count_distinct(column, rsd=relative_sd).cast("double").alias("estimated_customers"),
    )


def approx_quantiles(
    df: DataFrame,
    by: list[str],
    column: str,
    quantiles: tuple[float, ...] = (0.5, 0.9, 0.99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Exact count and approximate quantiles of non-NULL ``column`` per group.

    Each quantile is a value of the group whose rank lies within
    ``n / accuracy`` of ``ceil(q * n)`` (Greenwald-Khanna summaries, merged
    across tasks). Groups without a value are left out.
    """
    names = [f"p{int(round(q * 100))}" for q in quantiles]
    present = df.where(F.col(column).isNotNull())
    agg = present.groupBy(*by).agg(
        F.count(column).alias("n"),
        F.percentile_approx(column, list(quantiles), accuracy).alias("_q"),
    )
    return agg.select(*by, "n", *[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(names)])


def hot_keys(records: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Per topic, message keys carrying at least ``min_share`` of its records.

    ``records`` must hold one row per log position. Keys are read as UTF-8
    text; NULL keys count in the totals but are never reported. Counts are
    exact (a partial aggregation collapses every key within each task before
    the shuffle, so a key holding a third of the log costs one row per task),
    which is well inside the stated tolerance of the estimate.
    """
    keyed = records.select("topic", utf8_text("key").alias("key"))
    per_key = keyed.groupBy("topic", "key").agg(F.count(F.lit(1)).alias("_n"))
    # Topic totals are one row per topic, derived from the per-key counts;
    # they are joined back rather than summed over a window, which would put
    # every key of a topic in one task. Adaptive execution sees the tiny
    # totals stage at runtime and broadcasts it.
    totals = per_key.groupBy("topic").agg(F.sum("_n").alias("_total"))
    with_total = per_key.join(totals, "topic")
    hot = with_total.where(F.col("key").isNotNull() & (F.col("_n") >= F.lit(min_share) * F.col("_total")))
    return hot.select(
        "topic",
        "key",
        F.col("_n").cast("double").alias("estimated_count"),
        (F.col("_n") / F.col("_total")).alias("share"),
    )

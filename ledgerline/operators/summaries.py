"""Revenue and order summaries over current order state."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.money import money_total
from ledgerline.functions.time import utc_date_of_epoch_seconds


def sales_summary(orders: DataFrame, by: list["Column | str"] | None = None) -> DataFrame:
    """Order count and exact revenue per group (default: per status).

    Every status counts, NULL status is its own group, case and spaces
    matter. ``order_count`` counts rows with an order id (repeats count each
    time); ``total_revenue`` sums amounts rounded to cents exactly and is NULL
    when the group has no amount. Spark plans a partial aggregation before
    the shuffle, so even a group holding most rows shuffles one row per task.
    """
    groups = by if by is not None else ["status"]
    return orders.groupBy(*groups).agg(
        F.count("order_id").alias("order_count"),
        money_total("amount").alias("total_revenue"),
    )


def status_totals(orders: DataFrame) -> DataFrame:
    """Revenue and order count per status, as ``status, order_count, total_revenue``."""
    return sales_summary(orders).select("status", "order_count", "total_revenue")


def daily_sales(orders: DataFrame) -> DataFrame:
    """Order count and revenue per UTC order date (from ``created_at``) and status."""
    dated = orders.withColumn("order_date", utc_date_of_epoch_seconds("created_at"))
    return sales_summary(dated, ["order_date", "status"]).select(
        "order_date", "status", "order_count", "total_revenue"
    )


def customer_totals(orders: DataFrame, completed: str = "COMPLETED") -> DataFrame:
    """Per customer: orders, completed orders, completed revenue, first and last creation time.

    Empty text and NULL customer ids are each their own group.
    """
    is_completed = F.col("status") == F.lit(completed)
    return orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.count_if(is_completed).alias("completed_count"),
        money_total(F.when(is_completed, F.col("amount"))).alias("completed_revenue"),
        F.min("created_at").alias("first_created_at"),
        F.max("created_at").alias("last_created_at"),
    )


def top_by(df: DataFrame, value: str, tiebreak: str, n: int, rank: str = "rank") -> DataFrame:
    """The first ``n`` rows by ``value`` descending, ties by ``tiebreak`` ascending, ranked 1..n.

    Spark plans the ordered limit as a top-n: each task keeps its own best
    ``n`` rows and only those reach the final task.
    """
    top = df.orderBy(F.col(value).desc(), F.col(tiebreak).asc()).limit(n)
    w = Window.orderBy(F.col(value).desc(), F.col(tiebreak).asc())
    return top.withColumn(rank, F.row_number().over(w).cast("int"))

"""Payment outcomes and their reconciliation with orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.money import money_total


def payment_outcomes(payments: DataFrame, success: str = "SUCCESS", failed: str = "FAILED") -> DataFrame:
    """Per order: attempts, successes, failures, whether it is paid, and the method last used.

    ``payments`` holds the current row of every payment attempt. The last
    method is that of the attempt with the greatest ``processed_at`` (NULL
    times last), ties broken by the greatest ``payment_id``.
    """
    # max over a struct orders by its fields in turn; NULL processed_at sorts
    # below every time, so such attempts lose as required.
    last = F.max(F.struct(F.col("processed_at"), F.col("payment_id"), F.col("method")))
    return (
        payments.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("payment_count"),
            F.count_if(F.col("status") == F.lit(success)).alias("success_count"),
            F.count_if(F.col("status") == F.lit(failed)).alias("failed_count"),
            last.alias("_last"),
        )
        .select(
            "order_id",
            "payment_count",
            "success_count",
            "failed_count",
            (F.col("success_count") > 0).alias("paid"),
            F.col("_last.method").alias("last_method"),
        )
    )


def payment_recovery(payments: DataFrame, success: str = "SUCCESS", failed: str = "FAILED") -> DataFrame:
    """Per order with at least one failed attempt: attempts, failures, first failure and recovery.

    ``recovered`` is true when a successful attempt was processed after the
    order's first failed one (processing times; attempts without a time do
    not count as later). One aggregation per order.
    """
    first_failure = F.min(F.when(F.col("status") == F.lit(failed), F.col("processed_at")))
    last_success = F.max(F.when(F.col("status") == F.lit(success), F.col("processed_at")))
    per_order = (
        payments.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            F.count_if(F.col("status") == F.lit(failed)).alias("failures"),
            first_failure.alias("first_failure_at"),
            last_success.alias("_last_success"),
        )
    )
    return per_order.where(F.col("failures") > 0).select(
        "order_id",
        "attempts",
        "failures",
        "first_failure_at",
        F.coalesce(F.col("_last_success") > F.col("first_failure_at"), F.lit(False)).alias("recovered"),
    )


def order_payment_issues(orders: DataFrame, outcomes: DataFrame, completed: str = "COMPLETED") -> DataFrame:
    """Orders and payments that disagree, one row per order id with an issue.

    ``completed_unpaid``: status exactly COMPLETED and no successful payment.
    ``paid_not_completed``: the order exists, is paid, and has any other
    status (NULL included). ``payment_without_order``: payments name an id no
    order has.
    """
    o = orders.select("order_id", F.col("status").alias("order_status"), F.lit(True).alias("_order"))
    p = outcomes.select("order_id", "paid", F.lit(True).alias("_payments"))
    both = o.join(p, "order_id", "full_outer")
    paid = F.coalesce(F.col("paid"), F.lit(False))
    has_order = F.col("_order").isNotNull()
    issue = (
        F.when(~has_order, F.lit("payment_without_order"))
        .when((F.col("order_status") == F.lit(completed)) & ~paid, F.lit("completed_unpaid"))
        .when(paid & ~F.col("order_status").eqNullSafe(F.lit(completed)), F.lit("paid_not_completed"))
    )
    return (
        both.select(
            "order_id",
            F.when(has_order, F.col("order_status")).alias("order_status"),
            paid.alias("paid"),
            issue.alias("issue"),
        )
        .where(F.col("issue").isNotNull())
    )


def revenue_by_method(orders: DataFrame, payments: DataFrame, completed: str = "COMPLETED", success: str = "SUCCESS") -> DataFrame:
    """Completed-order revenue per method of the order's successful payment.

    An order's method is that of its successful payment with the greatest
    ``processed_at``, ties by the greatest ``payment_id``; NULL when it has
    none. NULL is one group, holding unpaid orders and successful payments
    without a method.
    """
    method = (
        payments.where((F.col("status") == F.lit(success)) & F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.max(F.struct("processed_at", "payment_id", "method")).alias("_m"))
        .select("order_id", F.col("_m.method").alias("method"))
    )
    done = orders.where(F.col("status") == F.lit(completed)).select("order_id", "amount")
    return (
        done.join(method, "order_id", "left")
        .groupBy("method")
        .agg(F.count(F.lit(1)).alias("order_count"), money_total("amount").alias("total_revenue"))
    )


def method_mix(payments: DataFrame) -> DataFrame:
    """Payment attempts per (method, status), exact text, NULL its own value."""
    return payments.groupBy("method", "status").agg(F.count(F.lit(1)).alias("payment_count"))

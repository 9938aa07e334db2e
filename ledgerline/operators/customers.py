"""Customer profile checks: shared emails and orders without a known customer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators import quality as q


def normalized_email(col: str = "email"):
    """Email with surrounding white space removed and lower-cased (Unicode rules)."""
    return F.lower(F.regexp_replace(F.col(col), r"(?U)^\s+|\s+$", ""))


def shared_emails(profiles: DataFrame) -> DataFrame:
    """Normalized emails held by at least two distinct customer ids, with the count."""
    emails = profiles.select(normalized_email().alias("email"), "customer_id").where(
        F.col("email").isNotNull() & (F.col("email") != F.lit(""))
    )
    return (
        emails.groupBy("email")
        .agg(F.count_distinct("customer_id").alias("customer_count"))
        .where(F.col("customer_count") >= 2)
    )


def unknown_references(
    rows: DataFrame, column: str, known: DataFrame, known_column: str, check_name: str
) -> DataFrame:
    """Referential check: rows whose non-NULL ``column`` equals no ``known_column`` value.

    Returns one verdict row. The known side is reduced to its distinct ids
    first (partial aggregation), and the left anti join is planned by Spark.
    """
    # Rows are counted per value before the join, so a value held by a third
    # of all rows (a marketplace customer) is one row on the join's input.
    per_value = rows.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    ids = known.select(F.col(known_column).alias("_ref")).where(F.col("_ref").isNotNull()).distinct()
    orphans = per_value.join(ids, F.col(column) == F.col("_ref"), "left_anti")
    check = q.Check(
        name=check_name,
        threshold=0.0,
        metric=F.coalesce(F.sum("_n"), F.lit(0)),
        message=lambda m: F.format_string(f"%.0f rows whose {column} is unknown", m),
    )
    return q.run_checks(orphans, [check])

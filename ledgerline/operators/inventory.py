"""Stock summaries from the current inventory record of every item."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def stock_by_location(items: DataFrame) -> DataFrame:
    """Per location (exact text, NULL its own group): items and their summed quantity.

    Negative quantities are included; the total is NULL when no item of the
    location has a quantity.
    """
    return items.groupBy("location").agg(
        F.count(F.lit(1)).alias("item_count"),
        F.sum("quantity").cast("bigint").alias("total_quantity"),
    )


def out_of_stock(items: DataFrame) -> DataFrame:
    """Items whose current quantity is exactly zero (NULL and negative are not)."""
    return items.where(F.col("quantity") == F.lit(0)).select(
        "item_id", "sku", "location", "updated_at", "ingested_at"
    )

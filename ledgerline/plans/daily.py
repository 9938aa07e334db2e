"""The daily run on stored layers: take in what a later dump of the log adds, and nothing twice."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.money import money_total
from ledgerline.functions.time import utc_month_of_epoch_seconds
from ledgerline.operators.latest import latest_per_key
from ledgerline.operators.offsets import delivered_ranges, merge_ranges, outside_ranges
from ledgerline.operators.records import bronze_envelope, one_per_log_position
from ledgerline.operators.upsert import upsert
from ledgerline.plans import feeds
from ledgerline.plans.duckdb_sql import NEXT_ORDERS_CTE, ORDERS_CTE, SILVER_SELECT, money_sum
from ledgerline.plans.refresh import ORDER_KEY, refresh_gold, refresh_silver
from ledgerline.retail import COMPLETED
from ledgerline.schemas import SILVER_COLUMNS
from ledgerline.session import new_run_dir
from ledgerline.sources.tables import Layer, read_table
from ledgerline.streaming.runner import write_batch

CHANGE_COLUMNS = ["order_id", "change", "old_status", "old_amount", "status", "amount", "ingested_at"]


@dataclass
class Layers:
    """The stored tables of the daily run, all under one folder."""

    bronze: str
    silver: Layer
    gold: Layer
    delivered: Layer  # ranges of offsets that Bronze holds

    @classmethod
    def under(cls, spark: SparkSession, root: str, fmt: str = "parquet") -> Layers:
        return cls(f"{root}/bronze", Layer(spark, f"{root}/silver", fmt), Layer(spark, f"{root}/gold", fmt), Layer(spark, f"{root}/delivered"))


def newer_states(target: DataFrame, source: DataFrame) -> DataFrame:
    """The source rows that are new to the target or later than all its rows of that order.

    Adds ``change`` (inserted or replaced) and the stored ``old_status`` and
    ``old_amount``, NULL for an inserted order.
    """
    stored = target.join(source.select(*ORDER_KEY), ORDER_KEY, "left_semi")
    stored = latest_per_key(stored, ORDER_KEY, [F.col("ingested_at").desc()]).select(
        *ORDER_KEY, F.col("status").alias("old_status"), F.col("amount").alias("old_amount"), F.col("ingested_at").alias("_stored_at")
    )
    both = source.join(stored, ORDER_KEY, "left").where(F.col("_stored_at").isNull() | (F.col("ingested_at") > F.col("_stored_at")))
    return both.withColumn("change", F.when(F.col("_stored_at").isNull(), "inserted").otherwise("replaced")).drop("_stored_at")


def take_in(spark: SparkSession, records: DataFrame, layers: Layers) -> DataFrame:
    """Bring all layers up to date with a dump of the log; returns one row per order that changed.

    Only log positions that no earlier run delivered count. They are appended to
    Bronze, whatever their topic; orders among them replace Silver rows only with
    later states; Gold is recomputed from the new Silver. The delivered ranges
    are written last and commit the run: a run that stopped before is repeated
    and overwrites its own part of Bronze. Running again on the same dump
    writes nothing and returns no rows.
    """
    known, stored = layers.delivered.read(), layers.silver.read()
    new = records if known is None else outside_ranges(records, known)
    if new.select("offset").isEmpty():
        return spark.createDataFrame([], "order_id string, change string, old_status string, old_amount double, status string, amount double, ingested_at timestamp")
    write_batch(bronze_envelope(one_per_log_position(new)), layers.bronze, len(layers.delivered.versions()), ["topic"])

    changes = feeds.latest_orders(new)
    if stored is None:
        stored = changes.limit(0)
    changed = Layer(spark, new_run_dir(spark, "order_changes"))
    changed.write(newer_states(stored, changes))
    layers.silver.write(upsert(stored, changed.read().select(*SILVER_COLUMNS), ORDER_KEY))
    refresh_gold(spark, layers.silver.read(), layers.gold)

    ranges = delivered_ranges(records)
    layers.delivered.write(ranges if known is None else merge_ranges(known.unionByName(ranges)))
    return changed.read().select(*CHANGE_COLUMNS)


def next_day_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The orders that the second daily run inserts or replaces, with their old and new state.

    The first run builds all layers from the first dump of the log. The second
    one takes in what the dump of the day after adds.
    """
    layers = Layers.under(spark, new_run_dir(spark, "next_day_refresh"))
    take_in(spark, feeds.records(spark, data_dir), layers)
    return take_in(spark, read_table(spark, data_dir, feeds.NEXT_RECORDS), layers)


def silver_from_bronze(spark: SparkSession, data_dir: str, silver_format: str = "parquet") -> DataFrame:
    """Silver rebuilt from the stored Bronze table alone, the same on every run.

    Bronze has no log positions, so among an order's records of equal time
    their content decides. ``silver_format`` is the layer's table format.
    """
    run = new_run_dir(spark, "silver_from_bronze")
    records = one_per_log_position(feeds.records(spark, data_dir))
    bronze_envelope(records).write.partitionBy("topic").parquet(f"{run}/bronze")
    silver = Layer(spark, f"{run}/silver", silver_format)
    refresh_silver(spark, spark.read.parquet(f"{run}/bronze"), silver)
    return silver.read().select(*SILVER_COLUMNS)


def one_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both dumps as one log; where they overlap the first one counts."""
    first = feeds.records(spark, data_dir)
    later = outside_ranges(read_table(spark, data_dir, feeds.NEXT_RECORDS), delivered_ranges(first))
    return first.unionByName(later)


def customer_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed orders and their exact revenue per customer and UTC month of order creation.

    Each order counts in its latest state over both dumps. Empty text and NULL
    are customers of their own, and ``month`` is NULL for an order without a
    usable creation time.
    """
    completed = feeds.latest_orders(one_log(spark, data_dir)).where(F.col("status") == COMPLETED)
    return completed.groupBy("customer_id", utc_month_of_epoch_seconds("created_at").alias("month")).agg(
        F.count(F.lit(1)).alias("completed_orders"), money_total("amount").alias("completed_revenue")
    )


# SQL (DuckDB) stating what the jobs above return.
NEXT_DAY_REFRESH_SQL = (
    f"WITH {ORDERS_CTE}, {NEXT_ORDERS_CTE} "
    "SELECT n.order_id, CASE WHEN o.order_id IS NULL THEN 'inserted' ELSE 'replaced' END AS change, "
    "o.status AS old_status, o.amount AS old_amount, n.status, n.amount, n.ingested_at "
    "FROM next_lat n LEFT JOIN lat o USING (order_id) WHERE o.order_id IS NULL OR n.ingested_at > o.ingested_at"
)

SILVER_FROM_BRONZE_SQL = (
    f"WITH {ORDERS_CTE} SELECT {SILVER_SELECT} FROM ord WHERE order_id IS NOT NULL QUALIFY row_number() OVER "
    "(PARTITION BY order_id ORDER BY ingested_at DESC, status ASC NULLS LAST, customer_id ASC NULLS LAST, "
    "amount ASC NULLS LAST, created_at ASC NULLS LAST) = 1"
)

CUSTOMER_MONTHLY_REVENUE_SQL = (
    f"WITH {ORDERS_CTE}, {NEXT_ORDERS_CTE}, every AS (SELECT * FROM lat UNION ALL SELECT * FROM next_lat), "
    "now AS (SELECT * FROM every QUALIFY row_number() OVER "
    '(PARTITION BY order_id ORDER BY ingested_at DESC, "partition" DESC, "offset" DESC) = 1) '
    "SELECT customer_id, CAST(date_trunc('month', make_timestamp(created_at * 1000000)) AS DATE) AS month, "
    f"COUNT(*) AS completed_orders, {money_sum('amount')} AS completed_revenue "
    "FROM now WHERE status = 'COMPLETED' GROUP BY ALL"
)

"""Refreshes that set faulty rows aside instead of stopping, and the replay of rejected records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import retail
from ledgerline.operators import quality as q
from ledgerline.operators.decode import rejected_records
from ledgerline.operators.latest import latest_per_key, newest_first
from ledgerline.operators.repair import joined_reasons, repaired_events, with_duplicates_marked
from ledgerline.operators.upsert import upsert
from ledgerline.plans import feeds
from ledgerline.plans.daily import newer_states
from ledgerline.plans.duckdb_sql import ORDERS_CTE, SILVER_SELECT
from ledgerline.plans.refresh import ORDER_KEY, refresh_gold, refresh_silver
from ledgerline.schemas import SILVER_COLUMNS
from ledgerline.session import new_run_dir
from ledgerline.sources.tables import Layer, read_table, written_once


def order_faults(orders: DataFrame) -> DataFrame:
    """Add ``reasons``: the Silver checks that a row breaks, joined by commas, or empty text."""
    checks = {f"null_{x}": F.col(x).isNull() for x in ("order_id", "customer_id", "amount", "status")}
    checks["negative_amount"] = F.col("amount") < 0
    checks["unknown_status"] = ~F.col("status").isin(retail.ORDER_STATUSES)
    checks["duplicate"] = F.col("duplicate")
    marked = with_duplicates_marked(orders.select(*SILVER_COLUMNS), "order_id", "ingested_at")
    return marked.select(*SILVER_COLUMNS, joined_reasons(checks).alias("reasons"))


def quarantining_refresh(spark: SparkSession, records: DataFrame, silver: Layer, gold: Layer, quarantine: Layer, target: DataFrame | None = None) -> DataFrame:
    """Refresh Silver and Gold with the rows that pass every check; returns the others with their reasons.

    The rejected rows are written to the quarantine first. The clean ones are
    checked while only staged, published as Silver, and Gold is built from them.
    If no row is clean, both layers stay as they are.
    """
    candidate = refresh_silver(spark, records, silver, target, publish=False)
    judged = written_once(order_faults(silver.load(candidate.path)), "order_faults")
    quarantine.write(judged.where("reasons <> ''"))
    clean = silver.stage(judged.where("reasons = ''").drop("reasons"))
    if not silver.load(clean).isEmpty():
        verdict = q.summarize(retail.silver_report(silver.load(clean)), *retail.SILVER_REPORT).first()
        if verdict.overall_status != "PASS":
            raise RuntimeError(f"rows without a fault fail {verdict.failed} checks of Silver")
        silver.publish(clean)
        refresh_gold(spark, silver.read(), gold)
    return quarantine.read()


def refresh_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily refresh of the stored Silver that publishes clean rows; returns the rejected ones."""
    run = new_run_dir(spark, "refresh_with_quarantine")
    layers = [Layer(spark, f"{run}/{x}") for x in ("silver", "gold", "quarantine")]
    return quarantining_refresh(spark, feeds.records(spark, data_dir), *layers, read_table(spark, data_dir, feeds.SILVER))


def replay(records: DataFrame, target: DataFrame, silver: Layer, quarantine: Layer) -> DataFrame:
    """Repair rejected order records and upsert them into Silver; returns each repaired record.

    ``applied`` marks those that Silver takes: an order's latest repaired record,
    if it is later than all stored rows of the order. What can't be repaired is
    written to the quarantine.
    """
    position = ["partition", "offset"]
    rejected = written_once(rejected_records(records, retail.ORDERS), "rejected_orders")
    repaired = written_once(repaired_events(rejected, retail.ORDERS), "repaired_orders")
    quarantine.write(rejected.join(repaired.select(*position), position, "left_anti"))
    applied = written_once(newer_states(target, latest_per_key(repaired, ORDER_KEY, newest_first())), "applied_orders")
    silver.write(upsert(target.select(*SILVER_COLUMNS), applied.select(*SILVER_COLUMNS), ORDER_KEY))
    marks = applied.select(*position, F.lit(True).alias("applied"))
    return repaired.join(marks, position, "left").select(*position, *SILVER_COLUMNS, F.coalesce("applied", F.lit(False)).alias("applied"))


def replay_quarantined_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected order records that could be repaired, and whether the stored Silver takes them."""
    run = new_run_dir(spark, "replay_quarantined_orders")
    layers = [Layer(spark, f"{run}/{x}") for x in ("silver", "quarantine")]
    return replay(feeds.records(spark, data_dir), read_table(spark, data_dir, feeds.SILVER), *layers)


# SQL (DuckDB) stating what the quarantining refresh returns.
REFRESH_WITH_QUARANTINE_SQL = (
    f"WITH {ORDERS_CTE}, fresh AS (SELECT {SILVER_SELECT} FROM orders_current WHERE order_id IS NULL OR order_id NOT IN (SELECT order_id FROM lat) "
    f"UNION ALL SELECT {SILVER_SELECT} FROM lat), "
    "ranked AS (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) AS place, "
    "ingested_at = MAX(ingested_at) OVER (PARTITION BY order_id) AS newest FROM fresh), "
    "tied AS (SELECT order_id FROM ranked WHERE newest GROUP BY order_id HAVING COUNT(DISTINCT {'c': customer_id, 'a': amount, 's': status, 't': created_at}) > 1), "
    "judged AS (SELECT *, concat_ws(',', CASE WHEN order_id IS NULL THEN 'null_order_id' END, "
    "CASE WHEN customer_id IS NULL THEN 'null_customer_id' END, CASE WHEN amount IS NULL THEN 'null_amount' END, "
    "CASE WHEN status IS NULL THEN 'null_status' END, CASE WHEN amount < 0 THEN 'negative_amount' END, "
    "CASE WHEN status NOT IN ('PENDING', 'COMPLETED', 'CANCELLED') THEN 'unknown_status' END, "
    "CASE WHEN order_id IS NOT NULL AND (place > 1 OR order_id IN (SELECT order_id FROM tied WHERE order_id IS NOT NULL)) THEN 'duplicate' END) AS reasons FROM ranked) "
    f"SELECT {SILVER_SELECT}, reasons FROM judged WHERE reasons <> ''"
)

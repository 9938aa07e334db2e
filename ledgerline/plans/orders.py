"""Jobs over the orders topic: decoding, current state and revenue reports.

Every job takes the session and the folder holding the tables and returns a
lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.time import utc_date_of_instant
from ledgerline.operators import history, log_health, quality, sketches, summaries
from ledgerline.operators.decode import decode_records, rejected_records
from ledgerline.operators.latest import latest_per_key, newest_first
from ledgerline.plans import feeds
from ledgerline.plans.duckdb_sql import ORDERS_CTE, SILVER_SELECT, money_sum
from ledgerline.retail import COMPLETED, ORDER_STATUSES, ORDERS
from ledgerline.schemas import SILVER_COLUMNS
from ledgerline.sources.tables import written_once


def decode_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order-topic records decoded against the order schema, flattened, keyless ones dropped."""
    return feeds.order_events(feeds.records(spark, data_dir)).select(*SILVER_COLUMNS)


def latest_order_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """One whole row per order: the decoded event with the latest record time."""
    return feeds.latest_orders(feeds.records(spark, data_dir))


def revenue_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and order count per status, counting each order once in its latest state."""
    return summaries.status_totals(feeds.latest_orders(feeds.records(spark, data_dir)))


def daily_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and order count per UTC order date and status, from each order's latest state."""
    return summaries.daily_sales(feeds.latest_orders(feeds.records(spark, data_dir)))


def customer_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: orders, completed orders, completed revenue, first and last order time."""
    return summaries.customer_totals(feeds.latest_orders(feeds.records(spark, data_dir)), COMPLETED)


def top_customers_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten customers with the highest completed-order revenue."""
    totals = customer_order_totals(spark, data_dir).where(
        F.col("customer_id").isNotNull() & F.col("completed_revenue").isNotNull()
    )
    top = summaries.top_by(totals, "completed_revenue", "customer_id", 10)
    return top.select("rank", "customer_id", "completed_revenue", "completed_count")


def order_event_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order: events, first and last record time, distinct statuses and final status."""
    events = feeds.order_events(feeds.records(spark, data_dir))
    # The final state comes from the same decoded events, so payloads are parsed once.
    latest = latest_per_key(events, ["order_id"], newest_first())
    return history.event_history(events, "order_id", latest).select(
        "order_id", "event_count", "first_ingested_at", "last_ingested_at", "status_count", "final_status"
    )


def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How orders move between statuses over their event history."""
    events = feeds.order_events(feeds.records(spark, data_dir)).select("order_id", "status", "ingested_at", "partition", "offset")
    return history.state_transitions(written_once(events, "order_status_transitions"), "order_id")


def order_backlog_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and amounts that stood in each status at the end of each UTC day with records."""
    events = decode_records(feeds.records(spark, data_dir), ORDERS).withColumn("day", utc_date_of_instant("ingested_at"))
    last = latest_per_key(events, ["day", "order_id"], newest_first(), null_keys_by=["partition", "offset", "ingested_at"])
    return history.backlog_by_day(written_once(last.select("day", "order_id", "status", "amount"), "order_backlog"), "order_id")


def late_state_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose current state arrived only after a newer record of its log partition, and how late.

    A state that was delivered several times is late only if all its deliveries
    were; the least lateness counts.
    """
    records = feeds.records(spark, data_dir).where(F.col("topic") == ORDERS.topic)
    content = [c for c in SILVER_COLUMNS if c != "order_id"]
    events = written_once(feeds.order_events(records).select(*SILVER_COLUMNS, "partition", "offset"), "late_state_corrections")
    current = latest_per_key(events, ["order_id"], newest_first()).select("order_id", F.struct(*content).alias("_state"))
    deliveries = events.join(current, "order_id").where(F.struct(*content).eqNullSafe(F.col("_state")))
    late = log_health.late_records(records).select("partition", "offset", "lateness_seconds")
    found = deliveries.join(late, ["partition", "offset"], "left").groupBy("order_id", "status", "ingested_at").agg(
        F.min("lateness_seconds").alias("lateness_seconds"), F.bool_and(F.col("lateness_seconds").isNotNull()).alias("_late")
    )
    return found.where("_late").drop("_late")


def order_fulfilment_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per completed order: first PENDING and first COMPLETED record time and the seconds between."""
    events = feeds.order_events(feeds.records(spark, data_dir))
    return history.time_between_states(events, "order_id", "PENDING", COMPLETED).withColumnRenamed(
        "seconds", "latency_seconds"
    )


def order_quality_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order checks per UTC day of record time, one row per day and check, to date producer faults."""
    events = feeds.order_events(feeds.records(spark, data_dir))
    dated = events.withColumn("day", utc_date_of_instant("ingested_at"))
    t = "order_events"
    checks = [
        quality.not_empty(t, 1),
        *quality.no_nulls(dated, t, ["customer_id", "amount", "status", "created_at"]),
        quality.value_range(dated, t, "amount", min_value=0),
        quality.allowed_values(dated, t, "status", ORDER_STATUSES),
    ]
    return quality.run_checks_by(dated, checks, ["day"])


def quarantine_rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order records the Silver refresh drops, with the raw payload and the reason."""
    return rejected_records(feeds.records(spark, data_dir), ORDERS)


def approx_distinct_customers_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact order count and estimated distinct customers per status of current orders."""
    latest = feeds.latest_orders(feeds.records(spark, data_dir))
    return sketches.approx_distinct(latest, ["status"], "customer_id")


def amount_quantiles_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order amount per status."""
    latest = feeds.latest_orders(feeds.records(spark, data_dir))
    return sketches.approx_quantiles(latest, ["status"], "amount")


# SQL (DuckDB) stating what the jobs above return.
_COMPLETED_AMOUNT = "CASE WHEN status = 'COMPLETED' THEN amount END"

DECODE_ORDERS_SQL = f"WITH {ORDERS_CTE} SELECT {SILVER_SELECT} FROM ord WHERE order_id IS NOT NULL"

LATEST_ORDER_STATE_SQL = f"WITH {ORDERS_CTE} SELECT {SILVER_SELECT} FROM lat"

REVENUE_BY_STATUS_SQL = (
    f"WITH {ORDERS_CTE} SELECT status, COUNT(*) AS order_count, {money_sum('amount')} AS total_revenue "
    "FROM lat GROUP BY status"
)

DAILY_SALES_SUMMARY_SQL = (
    f"WITH {ORDERS_CTE} SELECT DATE '1970-01-01' + CAST(floor(created_at / 86400) AS INTEGER) AS order_date, "
    f"status, COUNT(*) AS order_count, {money_sum('amount')} AS total_revenue FROM lat GROUP BY 1, 2"
)

CUSTOMER_ORDER_TOTALS_SQL = (
    f"WITH {ORDERS_CTE} SELECT customer_id, COUNT(*) AS order_count, "
    "COUNT(*) FILTER (WHERE status = 'COMPLETED') AS completed_count, "
    f"{money_sum(_COMPLETED_AMOUNT)} AS completed_revenue, "
    "MIN(created_at) AS first_created_at, MAX(created_at) AS last_created_at FROM lat GROUP BY customer_id"
)

TOP_CUSTOMERS_BY_REVENUE_SQL = (
    f"WITH {ORDERS_CTE}, t AS (SELECT customer_id, "
    f"{money_sum(_COMPLETED_AMOUNT)} AS completed_revenue, "
    "COUNT(*) FILTER (WHERE status = 'COMPLETED') AS completed_count FROM lat GROUP BY customer_id) "
    "SELECT CAST(row_number() OVER (ORDER BY completed_revenue DESC, customer_id ASC) AS INTEGER) AS rank, "
    "customer_id, completed_revenue, completed_count FROM t "
    "WHERE customer_id IS NOT NULL AND completed_revenue IS NOT NULL "
    "ORDER BY completed_revenue DESC, customer_id ASC LIMIT 10"
)

ORDER_EVENT_HISTORY_SQL = (
    f"WITH {ORDERS_CTE} SELECT e.order_id, COUNT(*) AS event_count, MIN(e.ingested_at) AS first_ingested_at, "
    "MAX(e.ingested_at) AS last_ingested_at, COUNT(DISTINCT e.status) AS status_count, "
    "ANY_VALUE(l.status) AS final_status FROM ord e JOIN lat l USING (order_id) "
    "WHERE e.order_id IS NOT NULL GROUP BY e.order_id"
)

ORDER_STATUS_TRANSITIONS_SQL = (
    f"WITH {ORDERS_CTE}, seq AS (SELECT order_id, status AS to_status, "
    "lag(status) OVER w AS from_status, row_number() OVER w AS n FROM ord WHERE order_id IS NOT NULL "
    "WINDOW w AS (PARTITION BY order_id ORDER BY ingested_at, \"partition\", \"offset\")) "
    "SELECT from_status, to_status, COUNT(*) AS transitions, COUNT(DISTINCT order_id) AS orders FROM seq "
    "WHERE n > 1 AND from_status IS DISTINCT FROM to_status GROUP BY from_status, to_status"
)

ORDER_FULFILMENT_LATENCY_SQL = (
    f"WITH {ORDERS_CTE}, s AS (SELECT order_id, MIN(ingested_at) FILTER (WHERE status = 'PENDING') AS first_pending_at, "
    "MIN(ingested_at) FILTER (WHERE status = 'COMPLETED') AS first_completed_at FROM ord "
    "WHERE order_id IS NOT NULL GROUP BY order_id) "
    "SELECT order_id, first_pending_at, first_completed_at, "
    "(epoch_us(first_completed_at) - epoch_us(first_pending_at)) / 1000000.0 AS latency_seconds "
    "FROM s WHERE first_completed_at IS NOT NULL"
)

QUARANTINE_REJECTED_RECORDS_SQL = (
    f"WITH {ORDERS_CTE} SELECT 'orders' AS topic, \"partition\", \"offset\", ingested_at AS \"timestamp\", "
    "txt AS value, CASE WHEN obj IS NULL THEN 'unparsable' ELSE 'missing_key' END AS reason "
    "FROM ord WHERE order_id IS NULL"
)

ORDER_BACKLOG_BY_DAY_SQL = (
    f"WITH {ORDERS_CTE}, dated AS (SELECT *, CAST(ingested_at AT TIME ZONE 'UTC' AS DATE) AS d FROM ord WHERE order_id IS NOT NULL), "
    "days AS (SELECT DISTINCT d AS day FROM dated), "
    "state AS (SELECT day, dated.* FROM days JOIN dated ON dated.d <= days.day QUALIFY row_number() OVER "
    '(PARTITION BY day, order_id ORDER BY ingested_at DESC, "partition" DESC, "offset" DESC) = 1) '
    f"SELECT day, status, COUNT(*) AS order_count, {money_sum('amount')} AS total_amount FROM state GROUP BY ALL"
)

LATE_STATE_CORRECTIONS_SQL = (
    f"WITH {ORDERS_CTE}, seen AS (SELECT \"partition\", \"offset\", \"timestamp\", MAX(\"timestamp\") OVER (PARTITION BY \"partition\" ORDER BY \"offset\" "
    "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM rec WHERE topic = 'orders'), "
    "late AS (SELECT *, (epoch_us(before) - epoch_us(\"timestamp\")) / 1e6 AS seconds FROM seen WHERE \"timestamp\" < before) "
    "SELECT l.order_id, l.status, l.ingested_at, MIN(seconds) AS lateness_seconds FROM lat l JOIN ord o ON l.order_id = o.order_id "
    "AND l.ingested_at = o.ingested_at AND l.status IS NOT DISTINCT FROM o.status AND l.amount IS NOT DISTINCT FROM o.amount "
    "AND l.customer_id IS NOT DISTINCT FROM o.customer_id AND l.created_at IS NOT DISTINCT FROM o.created_at "
    "LEFT JOIN late ON late.\"partition\" = o.\"partition\" AND late.\"offset\" = o.\"offset\" "
    "GROUP BY ALL HAVING COUNT(*) = COUNT(seconds)"
)

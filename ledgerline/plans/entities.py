"""Jobs building Silver for customers, payments and inventory, and the reports over them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import customers as cust
from ledgerline.operators import history
from ledgerline.operators import inventory as inv
from ledgerline.operators import payments as pay
from ledgerline.operators import decode as decode_ops
from ledgerline.operators.decode import decode_records, decoded_entities
from ledgerline.operators.latest import latest_per_key
from ledgerline.plans import feeds
from ledgerline.plans.duckdb_sql import ALL_TOPICS_CTE, CUSTOMERS_CTE, INVENTORY_CTE, money_sum, records_once
from ledgerline.retail import (
    COMPLETED,
    CUSTOMERS,
    INVENTORY,
    ORDERS,
    PAYMENT_FAILED,
    PAYMENT_SUCCESS,
    PAYMENTS,
    TOPICS,
    customer_report,
    inventory_report,
    payment_report,
)
from ledgerline.sources.tables import written_once


def _current(spark: SparkSession, data_dir: str, spec) -> DataFrame:
    cols = spec.field_names + ["ingested_at"]
    return feeds.current_state(feeds.records(spark, data_dir), spec).select(*cols)


def customer_profiles_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver for the customers topic: the latest profile of every customer."""
    return _current(spark, data_dir, CUSTOMERS)


def customer_profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each customer's profile with the time span in which it was valid."""
    events = feeds.entity_history(feeds.records(spark, data_dir), CUSTOMERS)
    return history.state_periods(events, "customer_id", ["name", "email", "address"])


def orders_with_past_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order with its customer's profile as it was when the order was placed; NULL where none was known yet."""
    orders = feeds.latest_orders(feeds.records(spark, data_dir)).select("order_id", "customer_id", "created_at")
    versions = written_once(customer_profile_history(spark, data_dir).drop("valid_to"), "profile_versions")
    # Creation times are whole seconds, so a version counts from the first whole second that it covers.
    versions = versions.withColumn("since", F.ceil(F.unix_micros("valid_from") / 1_000_000))
    versions = latest_per_key(versions, ["customer_id", "since"], [F.col("valid_from").desc()])
    found = history.with_value_then(written_once(orders, "placed_orders"), "customer_id", "created_at", versions, "since", "profile")
    profile = [F.col(f"profile.{x}") for x in ("name", "email", "address")]
    return found.select("order_id", "customer_id", "created_at", *profile, F.col("profile.valid_from").alias("profile_from"))


def stockout_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each item was out of stock, a quantity of exactly zero, and for how many seconds."""
    events = feeds.entity_history(feeds.records(spark, data_dir), INVENTORY)
    out = F.coalesce(F.col("quantity") == 0, F.lit(False))
    periods = history.state_periods(events.withColumn("out", out), "item_id", ["out"]).where("out")
    seconds = (F.unix_micros("valid_to") - F.unix_micros("valid_from")) / 1_000_000
    return periods.select("item_id", F.col("valid_from").alias("started_at"), F.col("valid_to").alias("ended_at"), seconds.alias("duration_seconds"))


def payments_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver for the payments topic: the latest record of every payment attempt."""
    return _current(spark, data_dir, PAYMENTS)


def inventory_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver for the inventory topic: the latest stock record of every item."""
    return _current(spark, data_dir, INVENTORY)


def payment_outcome_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order: payment attempts, successes, failures, paid flag and last method."""
    return pay.payment_outcomes(payments_current(spark, data_dir), PAYMENT_SUCCESS, PAYMENT_FAILED)


def payment_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order with a failed payment attempt: attempts, failures, first failure, and whether it recovered."""
    return pay.payment_recovery(payments_current(spark, data_dir), PAYMENT_SUCCESS, PAYMENT_FAILED)


def order_payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and payments that disagree, with the kind of disagreement."""
    orders = feeds.latest_orders(feeds.records(spark, data_dir))
    return pay.order_payment_issues(orders, payment_outcome_per_order(spark, data_dir), COMPLETED)


def revenue_by_payment_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed-order revenue per method of the order's successful payment."""
    orders = feeds.latest_orders(feeds.records(spark, data_dir))
    return pay.revenue_by_method(orders, payments_current(spark, data_dir), COMPLETED, PAYMENT_SUCCESS)


def payment_method_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment attempts by method and outcome."""
    return pay.method_mix(payments_current(spark, data_dir))


def orders_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order's latest state with its customer's profile and payment outcome.

    Both lookups are keyed one row per id (current profiles, per-order
    outcomes), so the left joins never drop or repeat an order.
    """
    orders = feeds.latest_orders(feeds.records(spark, data_dir))
    profiles = customer_profiles_current(spark, data_dir).select(
        "customer_id", F.col("name").alias("customer_name"), F.col("email").alias("customer_email")
    )
    outcomes = payment_outcome_per_order(spark, data_dir).select("order_id", "paid", "payment_count")
    return (
        orders.join(profiles, "customer_id", "left")
        .join(outcomes, "order_id", "left")
        .select(
            "order_id",
            "customer_id",
            "amount",
            "status",
            "created_at",
            "ingested_at",
            "customer_name",
            "customer_email",
            F.coalesce(F.col("paid"), F.lit(False)).alias("paid"),
            F.coalesce(F.col("payment_count"), F.lit(0)).cast("bigint").alias("payment_count"),
        )
    )


def customer_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check suite for the customers Silver built from the feed: one result row per check."""
    return customer_report(customer_profiles_current(spark, data_dir))


def payments_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check suite for the payments Silver built from the feed: one result row per check."""
    return payment_report(payments_current(spark, data_dir))


def inventory_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check suite for the inventory Silver built from the feed: one result row per check."""
    return inventory_report(inventory_current(spark, data_dir))


def rejected_records_by_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of every topic that cannot become Silver rows, with the raw value and the reason."""
    return decode_ops.rejected_records_by_topic(feeds.records(spark, data_dir), list(TOPICS.values()))


def customer_duplicate_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Email addresses shared by several customers, ignoring case and surrounding white space."""
    return cust.shared_emails(customer_profiles_current(spark, data_dir))


def stock_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current stock per location from the latest record of every item."""
    return inv.stock_by_location(inventory_current(spark, data_dir))


def out_of_stock_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items whose latest inventory record shows a quantity of zero."""
    return inv.out_of_stock(inventory_current(spark, data_dir))


def dq_orphan_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current orders whose customer never appears in the customers topic."""
    recs = feeds.records(spark, data_dir)
    known = decoded_entities(recs, CUSTOMERS)
    return cust.unknown_references(
        feeds.latest_orders(recs),
        "customer_id",
        known,
        "customer_id",
        "silver_orders_customer_id_references_customers",
    )


def dq_orphan_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments (one per log position) naming an order never seen in the orders topic."""
    recs = feeds.records(spark, data_dir)
    # Every payment record counts, whatever its payment id; orders count
    # whatever their message key.
    payment_rows = decode_records(recs, PAYMENTS).dropDuplicates(["partition", "offset"])
    known = decode_records(recs, ORDERS)
    return cust.unknown_references(
        payment_rows, "order_id", known, "order_id", "payments_order_id_references_orders"
    )


# SQL (DuckDB) stating what the jobs above return.
CUSTOMER_PROFILES_CURRENT_SQL = (
    f"WITH {ALL_TOPICS_CTE} SELECT customer_id, name, email, address, created_at, ingested_at FROM cus_cur"
)

PAYMENTS_CURRENT_SQL = (
    f"WITH {ALL_TOPICS_CTE} SELECT payment_id, order_id, method, status, processed_at, ingested_at FROM pay_cur"
)

INVENTORY_CURRENT_SQL = (
    f"WITH {ALL_TOPICS_CTE} SELECT item_id, sku, quantity, location, updated_at, ingested_at FROM inv_cur"
)

_OUTCOMES = (
    "outcomes AS (SELECT order_id, COUNT(*) AS payment_count, "
    "COUNT(*) FILTER (WHERE status = 'SUCCESS') AS success_count, "
    "COUNT(*) FILTER (WHERE status = 'FAILED') AS failed_count, "
    "COUNT(*) FILTER (WHERE status = 'SUCCESS') > 0 AS paid, "
    "arg_max(method, (processed_at IS NOT NULL, processed_at, payment_id)) AS last_method "
    "FROM pay_cur WHERE order_id IS NOT NULL GROUP BY order_id)"
)

PAYMENT_OUTCOME_PER_ORDER_SQL = (
    f"WITH {ALL_TOPICS_CTE}, {_OUTCOMES} "
    "SELECT order_id, payment_count, success_count, failed_count, paid, last_method FROM outcomes"
)

ORDER_PAYMENT_RECONCILIATION_SQL = (
    f"WITH {ALL_TOPICS_CTE}, {_OUTCOMES}, j AS (SELECT COALESCE(l.order_id, o.order_id) AS order_id, "
    "l.order_id IS NOT NULL AS has_order, l.status AS order_status, COALESCE(o.paid, false) AS paid "
    "FROM lat l FULL OUTER JOIN outcomes o ON l.order_id = o.order_id), "
    "k AS (SELECT order_id, CASE WHEN has_order THEN order_status END AS order_status, paid, "
    "CASE WHEN NOT has_order THEN 'payment_without_order' "
    "WHEN order_status = 'COMPLETED' AND NOT paid THEN 'completed_unpaid' "
    "WHEN paid AND order_status IS DISTINCT FROM 'COMPLETED' THEN 'paid_not_completed' END AS issue FROM j) "
    "SELECT * FROM k WHERE issue IS NOT NULL"
)

REVENUE_BY_PAYMENT_METHOD_SQL = (
    f"WITH {ALL_TOPICS_CTE}, m AS (SELECT order_id, "
    "arg_max(method, (processed_at IS NOT NULL, processed_at, payment_id)) AS method FROM pay_cur "
    "WHERE status = 'SUCCESS' AND order_id IS NOT NULL GROUP BY order_id) "
    f"SELECT m.method, COUNT(*) AS order_count, {money_sum('l.amount')} AS total_revenue "
    "FROM lat l LEFT JOIN m USING (order_id) WHERE l.status = 'COMPLETED' GROUP BY m.method"
)

PAYMENT_METHOD_MIX_SQL = (
    f"WITH {ALL_TOPICS_CTE} SELECT method, status, COUNT(*) AS payment_count FROM pay_cur GROUP BY method, status"
)

ORDERS_ENRICHED_SQL = (
    f"WITH {ALL_TOPICS_CTE}, {_OUTCOMES} SELECT l.order_id, l.customer_id, l.amount, l.status, l.created_at, "
    "l.ingested_at, c.name AS customer_name, c.email AS customer_email, COALESCE(o.paid, false) AS paid, "
    "CAST(COALESCE(o.payment_count, 0) AS BIGINT) AS payment_count FROM lat l "
    "LEFT JOIN cus_cur c ON l.customer_id = c.customer_id LEFT JOIN outcomes o ON l.order_id = o.order_id"
)

CUSTOMER_DUPLICATE_EMAILS_SQL = (
    f"WITH {ALL_TOPICS_CTE}, e AS (SELECT lower(trim(email)) AS email, customer_id FROM cus_cur) "
    "SELECT email, COUNT(DISTINCT customer_id) AS customer_count FROM e "
    "WHERE email IS NOT NULL AND email <> '' GROUP BY email HAVING COUNT(DISTINCT customer_id) >= 2"
)

STOCK_BY_LOCATION_SQL = (
    f"WITH {ALL_TOPICS_CTE} SELECT location, COUNT(*) AS item_count, "
    "CAST(SUM(quantity) AS BIGINT) AS total_quantity FROM inv_cur GROUP BY location"
)

OUT_OF_STOCK_ITEMS_SQL = (
    f"WITH {ALL_TOPICS_CTE} SELECT item_id, sku, location, updated_at, ingested_at FROM inv_cur WHERE quantity = 0"
)

ORPHAN_ORDER_COUNT_SQL = (
    f"WITH {ALL_TOPICS_CTE} SELECT COUNT(*) AS metric_value FROM lat WHERE customer_id IS NOT NULL "
    "AND customer_id NOT IN (SELECT customer_id FROM cus WHERE customer_id IS NOT NULL)"
)

ORPHAN_PAYMENT_COUNT_SQL = (
    f"WITH {ALL_TOPICS_CTE} SELECT COUNT(*) AS metric_value FROM pay WHERE order_id IS NOT NULL "
    "AND order_id NOT IN (SELECT order_id FROM ord WHERE order_id IS NOT NULL)"
)

REJECTED_RECORDS_BY_TOPIC_SQL = (
    f"WITH {ALL_TOPICS_CTE}, r AS ("
    "SELECT 'orders' AS topic, \"partition\", \"offset\", ingested_at, txt, obj, order_id AS id FROM ord UNION ALL "
    "SELECT 'payments', \"partition\", \"offset\", ingested_at, txt, obj, payment_id FROM pay UNION ALL "
    "SELECT 'customers', \"partition\", \"offset\", ingested_at, txt, obj, customer_id FROM cus UNION ALL "
    "SELECT 'inventory', \"partition\", \"offset\", ingested_at, txt, obj, item_id FROM inv) "
    "SELECT topic, \"partition\", \"offset\", ingested_at AS \"timestamp\", txt AS value, "
    "CASE WHEN obj IS NULL THEN 'unparsable' ELSE 'missing_key' END AS reason FROM r WHERE id IS NULL"
)

PAYMENT_RECOVERY_SQL = (
    f"WITH {ALL_TOPICS_CTE}, p AS (SELECT order_id, COUNT(*) AS attempts, "
    "COUNT(*) FILTER (WHERE status = 'FAILED') AS failures, "
    "MIN(processed_at) FILTER (WHERE status = 'FAILED') AS first_failure_at, "
    "MAX(processed_at) FILTER (WHERE status = 'SUCCESS') AS last_success FROM pay_cur "
    "WHERE order_id IS NOT NULL GROUP BY order_id) "
    "SELECT order_id, attempts, failures, first_failure_at, "
    "COALESCE(last_success > first_failure_at, false) AS recovered FROM p WHERE failures > 0"
)

_ONCE_PER_TIME = 'QUALIFY row_number() OVER (PARTITION BY {key}, ingested_at ORDER BY "partition" DESC, "offset" DESC) = 1'

CUSTOMER_PROFILE_HISTORY_SQL = (
    f"WITH {records_once()}, {CUSTOMERS_CTE}, once AS (SELECT * FROM cus WHERE customer_id IS NOT NULL {_ONCE_PER_TIME.format(key='customer_id')}), "
    "prev AS (SELECT *, lag({'n': name, 'e': email, 'a': address}) OVER (PARTITION BY customer_id ORDER BY ingested_at) AS p FROM once), "
    "versions AS (SELECT * FROM prev WHERE p IS NULL OR p IS DISTINCT FROM {'n': name, 'e': email, 'a': address}) "
    "SELECT customer_id, name, email, address, ingested_at AS valid_from, "
    "lead(ingested_at) OVER (PARTITION BY customer_id ORDER BY ingested_at) AS valid_to FROM versions"
)

STOCKOUT_PERIODS_SQL = (
    f"WITH {records_once()}, {INVENTORY_CTE}, once AS (SELECT *, COALESCE(quantity = 0, false) AS o FROM inv WHERE item_id IS NOT NULL "
    f"{_ONCE_PER_TIME.format(key='item_id')}), "
    "prev AS (SELECT *, lag(o) OVER (PARTITION BY item_id ORDER BY ingested_at) AS p FROM once), "
    "turns AS (SELECT *, lead(ingested_at) OVER (PARTITION BY item_id ORDER BY ingested_at) AS until FROM prev WHERE p IS DISTINCT FROM o) "
    "SELECT item_id, ingested_at AS started_at, until AS ended_at, (epoch_us(until) - epoch_us(ingested_at)) / 1e6 AS duration_seconds "
    "FROM turns WHERE o"
)

ORDERS_WITH_PAST_PROFILE_SQL = (
    f"WITH {ALL_TOPICS_CTE}, versions AS ({CUSTOMER_PROFILE_HISTORY_SQL.replace(f'WITH {records_once()}, {CUSTOMERS_CTE}, ', 'WITH ')}) "
    "SELECT o.order_id, o.customer_id, o.created_at, v.name, v.email, v.address, v.valid_from AS profile_from FROM lat o "
    "LEFT JOIN versions v ON o.customer_id = v.customer_id AND epoch_us(v.valid_from) <= o.created_at * 1000000 "
    "AND (v.valid_to IS NULL OR epoch_us(v.valid_to) > o.created_at * 1000000)"
)

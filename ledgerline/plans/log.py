"""Jobs over the raw message log: Bronze rows, replay encoding and log health."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import log_health, sketches
from ledgerline.operators.records import bronze_envelope as envelope
from ledgerline.operators.records import encode_events, one_per_log_position
from ledgerline.plans import feeds
from ledgerline.plans.duckdb_sql import ALL_TOPICS_CTE, records_once
from ledgerline.retail import ORDERS, TOPICS
from ledgerline.sources.tables import read_table


def bronze_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw log records as Bronze rows: topic, key and value as text, record time."""
    return envelope(feeds.records(spark, data_dir))


def bronze_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze without redeliveries: one row per distinct record content at its first position."""
    return log_health.first_deliveries(feeds.records(spark, data_dir))


def encode_order_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver order rows encoded as order-topic events, ready to publish or replay."""
    silver = read_table(spark, data_dir, feeds.SILVER)
    return encode_events(silver, ORDERS.topic, ORDERS.field_names, "ingested_at")


def topic_hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records, payload bytes and keyless records per topic and UTC hour."""
    return log_health.hourly_volume(feeds.records(spark, data_dir))


def late_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records older than a record at a lower offset of the same partition, with the lateness."""
    return log_health.late_records(feeds.records(spark, data_dir))


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition: offset range present and how many offsets are missing."""
    return log_health.offset_ranges(feeds.records(spark, data_dir))


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition: how far the stopped ingest lags behind the end of the log."""
    batches = read_table(spark, data_dir, feeds.BATCHES)
    return log_health.consumer_lag(feeds.records(spark, data_dir), batches)


def redelivered_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic: records sent again with the same key, payload and record time."""
    return log_health.redelivery_stats(feeds.records(spark, data_dir))


def decode_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic: unparsable payloads and payloads without their entity id."""
    return log_health.decode_health(feeds.records(spark, data_dir), list(TOPICS.values()))


def approx_top_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic, message keys carrying at least 1% of its records."""
    return sketches.hot_keys(one_per_log_position(feeds.records(spark, data_dir)), 0.01)


# SQL (DuckDB) stating what the jobs above return.
BRONZE_ENVELOPE_SQL = (
    "SELECT topic, CASE WHEN key IS NOT NULL THEN try(decode(key)) END AS key, "
    "CASE WHEN value IS NOT NULL THEN try(decode(value)) END AS value, \"timestamp\" FROM topic_records"
)

BRONZE_DEDUP_SQL = (
    "SELECT topic, arg_min(\"partition\", (\"partition\", \"offset\")) AS \"partition\", "
    "arg_min(\"offset\", (\"partition\", \"offset\")) AS \"offset\", "
    "CASE WHEN key IS NOT NULL THEN try(decode(key)) END AS key, "
    "CASE WHEN value IS NOT NULL THEN try(decode(value)) END AS value, \"timestamp\" "
    "FROM topic_records GROUP BY topic, key, value, \"timestamp\""
)

TOPIC_HOURLY_VOLUME_SQL = (
    f"WITH {records_once()} SELECT topic, "
    "to_timestamp((epoch_us(\"timestamp\") - (epoch_us(\"timestamp\") % 3600000000)) / 1000000) AS hour, "
    "COUNT(*) AS record_count, CAST(COALESCE(SUM(octet_length(value_bytes)), 0) AS BIGINT) AS value_bytes, "
    "COUNT(*) FILTER (WHERE key_bytes IS NULL) AS keyless FROM rec GROUP BY 1, 2"
)

LATE_RECORDS_SQL = (
    f"WITH {records_once()}, p AS (SELECT topic, \"partition\", \"offset\", \"timestamp\", "
    "MAX(\"timestamp\") OVER (PARTITION BY topic, \"partition\" ORDER BY \"offset\" "
    "RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max FROM rec) "
    "SELECT topic, \"partition\", \"offset\", \"timestamp\", "
    "(epoch_us(prior_max) - epoch_us(\"timestamp\")) / 1000000.0 AS lateness_seconds "
    "FROM p WHERE \"timestamp\" < prior_max"
)

OFFSET_GAPS_SQL = (
    "SELECT topic, \"partition\", MIN(\"offset\") AS first_offset, MAX(\"offset\") AS last_offset, "
    "COUNT(DISTINCT \"offset\") AS records, "
    "MAX(\"offset\") - MIN(\"offset\") + 1 - COUNT(DISTINCT \"offset\") AS missing "
    "FROM topic_records GROUP BY topic, \"partition\""
)

CONSUMER_LAG_SQL = (
    "WITH ends AS (SELECT topic, \"partition\", MAX(\"offset\") + 1 AS log_end FROM topic_records GROUP BY 1, 2), "
    "done AS (SELECT topic, \"partition\", MAX(end_offset) AS committed_end FROM ingest_batches "
    "WHERE committed GROUP BY 1, 2) "
    "SELECT e.topic, e.\"partition\", e.log_end, COALESCE(d.committed_end, 0) AS committed_end, "
    "e.log_end - COALESCE(d.committed_end, 0) AS lag FROM ends e LEFT JOIN done d USING (topic, \"partition\")"
)

REDELIVERED_PAYLOADS_SQL = (
    f"WITH {records_once()}, g AS (SELECT topic, COUNT(*) AS n FROM rec "
    "GROUP BY topic, key_bytes, value_bytes, \"timestamp\" HAVING COUNT(*) >= 2), "
    "t AS (SELECT DISTINCT topic FROM rec) "
    "SELECT t.topic, CAST(COUNT(g.n) AS BIGINT) AS duplicate_groups, "
    "CAST(COALESCE(SUM(g.n - 1), 0) AS BIGINT) AS extra_records FROM t LEFT JOIN g USING (topic) GROUP BY t.topic"
)

DECODE_ERROR_RATES_SQL = (
    f"WITH {ALL_TOPICS_CTE}, ids AS ("
    "SELECT 'orders' AS topic, obj, order_id AS id FROM ord UNION ALL "
    "SELECT 'payments', obj, payment_id FROM pay UNION ALL "
    "SELECT 'customers', obj, customer_id FROM cus UNION ALL "
    "SELECT 'inventory', obj, item_id FROM inv) "
    "SELECT topic, COUNT(*) AS records, COUNT(*) FILTER (WHERE obj IS NULL) AS unparsable, "
    "COUNT(*) FILTER (WHERE obj IS NOT NULL AND id IS NULL) AS missing_id, "
    "(COUNT(*) FILTER (WHERE obj IS NULL) + COUNT(*) FILTER (WHERE obj IS NOT NULL AND id IS NULL)) "
    "* 100.0 / COUNT(*) AS bad_pct FROM ids GROUP BY topic"
)

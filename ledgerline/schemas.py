"""Declared schemas of the pipeline's tables.

Schemas are fixed and applied on read; nothing is inferred.
"""

from pyspark.sql import types as T

# A record of the message log, as a Kafka consumer (or a dump of one) sees it.
TOPIC_RECORDS = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# Bronze: the record envelope with key and value read as text.
BRONZE = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

# Silver: the current state of every order.
SILVER_ORDERS = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("status", T.StringType()),
        T.StructField("created_at", T.LongType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)
SILVER_COLUMNS = [f.name for f in SILVER_ORDERS.fields]

# Gold: revenue and order count per status.
GOLD_TOTALS = T.StructType(
    [
        T.StructField("status", T.StringType()),
        T.StructField("total_revenue", T.DoubleType()),
        T.StructField("order_count", T.LongType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)
GOLD_COLUMNS = [f.name for f in GOLD_TOTALS.fields]

# Checkpoint log of the streaming ingest: one row per batch and topic partition.
INGEST_BATCHES = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("start_offset", T.LongType()),
        T.StructField("end_offset", T.LongType()),
        T.StructField("planned_at", T.TimestampType()),
        T.StructField("committed", T.BooleanType()),
    ]
)

# One data-quality verdict.
CHECK_RESULT = T.StructType(
    [
        T.StructField("check_name", T.StringType()),
        T.StructField("passed", T.BooleanType()),
        T.StructField("metric_value", T.DoubleType()),
        T.StructField("threshold", T.DoubleType()),
        T.StructField("severity", T.StringType()),
        T.StructField("message", T.StringType()),
    ]
)
CHECK_COLUMNS = [f.name for f in CHECK_RESULT.fields]

# Rollup of one suite's results.
REPORT_SUMMARY = T.StructType(
    [
        T.StructField("layer", T.StringType()),
        T.StructField("table", T.StringType()),
        T.StructField("total_checks", T.LongType()),
        T.StructField("passed", T.LongType()),
        T.StructField("failed", T.LongType()),
        T.StructField("overall_status", T.StringType()),
    ]
)
REPORT_COLUMNS = [f.name for f in REPORT_SUMMARY.fields]

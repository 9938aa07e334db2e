"""Data-quality jobs over the stored tables and the layer suites.

Each job scans every table it checks once: all metrics of a table are
computed in one aggregation.
"""

from __future__ import annotations

import sys
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import retail
from ledgerline.operators import quality as q
from ledgerline.plans import feeds
from ledgerline.plans.duckdb_sql import gold_suite_sql, silver_suite_sql
from ledgerline.sources.tables import read_table

TABLES = [feeds.RECORDS, feeds.SILVER, feeds.GOLD, feeds.BATCHES]

# Column names each table's consumers read.
EXPECTED_COLUMNS = {
    feeds.RECORDS: ["topic", "key", "value", "timestamp"],
    feeds.SILVER: ["order_id", "customer_id", "amount", "status", "created_at", "ingested_at"],
    feeds.GOLD: ["status", "total_revenue", "order_count"],
    feeds.BATCHES: ["batch_id", "topic", "partition", "start_offset", "end_offset", "committed"],
}

# Declared column types of each table.
DECLARED_TYPES = {
    feeds.RECORDS: [
        ("key", "binary"), ("value", "binary"), ("topic", "string"), ("partition", "int"),
        ("offset", "bigint"), ("timestamp", "timestamp"), ("timestampType", "int"),
    ],
    feeds.SILVER: [
        ("order_id", "string"), ("customer_id", "string"), ("status", "string"),
        ("amount", "double"), ("created_at", "bigint"), ("ingested_at", "timestamp"),
    ],
    feeds.GOLD: [
        ("status", "string"), ("total_revenue", "double"), ("order_count", "bigint"),
        ("updated_at", "timestamp"),
    ],
    feeds.BATCHES: [
        ("batch_id", "bigint"), ("topic", "string"), ("partition", "int"), ("start_offset", "bigint"),
        ("end_offset", "bigint"), ("planned_at", "timestamp"), ("committed", "boolean"),
    ],
}

# The natural key of each table.
NATURAL_KEYS = {
    feeds.RECORDS: ["topic", "partition", "offset"],
    feeds.SILVER: ["order_id"],
    feeds.GOLD: ["status"],
    feeds.BATCHES: ["batch_id", "topic", "partition"],
}


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _per_table(spark: SparkSession, data_dir: str, tables: list[str], checks_for) -> DataFrame:
    frames = []
    for name in tables:
        df = read_table(spark, data_dir, name)
        frames.append(q.run_checks(df, checks_for(name, df)))
    return _union(frames)


def dq_not_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum-row check on each of the four tables."""
    return _per_table(spark, data_dir, TABLES, lambda t, df: [q.not_empty(t, 1)])


def dq_no_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL check on every column of the four tables, as a percentage of rows."""
    return _per_table(spark, data_dir, TABLES, lambda t, df: q.no_nulls(df, t, df.columns))


def dq_no_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unique-key check on the natural key of each table."""
    return _per_table(spark, data_dir, TABLES, lambda t, df: [q.no_duplicates(df, t, NATURAL_KEYS[t])])


def dq_value_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inclusive value-range checks, one-sided and two-sided."""
    ranges = {
        feeds.SILVER: [("amount", 0, None), ("created_at", 1_700_000_000, 1_900_000_000)],
        feeds.GOLD: [("total_revenue", 0, None), ("order_count", 1, None)],
        feeds.BATCHES: [("start_offset", 0, None)],
    }
    return _per_table(
        spark,
        data_dir,
        list(ranges),
        lambda t, df: [q.value_range(df, t, c, lo, hi) for c, lo, hi in ranges[t]],
    )


def dq_expected_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each table must carry the column names its consumers read."""
    return _per_table(
        spark, data_dir, TABLES, lambda t, df: [q.expected_columns(df, t, EXPECTED_COLUMNS[t])]
    )


def dq_allowed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allowed-value checks on the status columns of Silver and Gold."""
    return _per_table(
        spark,
        data_dir,
        [feeds.SILVER, feeds.GOLD],
        lambda t, df: [q.allowed_values(df, t, "status", retail.ORDER_STATUSES)],
    )


def dq_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each table's column types with its declared schema, one row per expected column."""
    rows = []
    for name, declared in DECLARED_TYPES.items():
        actual = {f.name: f.dataType.simpleString() for f in read_table(spark, data_dir, name).schema.fields}
        for column, expected in declared:
            found = actual.get(column)
            rows.append((name, column, expected, found, found == expected))
    return spark.createDataFrame(
        rows,
        "table_name string, column_name string, expected_type string, actual_type string, passed boolean",
    )


def dq_row_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row loss between decoded Bronze orders and the deduplicated Silver orders, which hold each order id once."""
    events = feeds.order_events(feeds.records(spark, data_dir))
    counts = events.agg(F.count(F.lit(1)).alias("source_rows"), F.count_distinct("order_id").alias("target_rows"))
    return q.row_loss(counts, "bronze_orders", "silver_orders", 5.0)


def silver_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine Silver orders checks on the current Silver table."""
    return retail.silver_report(read_table(spark, data_dir, feeds.SILVER))


def gold_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven Gold summary checks on the per-status totals table."""
    return retail.gold_report(read_table(spark, data_dir, feeds.GOLD))


def audit_layers(spark: SparkSession, silver_path: str, gold_path: str, fmt: str = "parquet") -> DataFrame:
    """Run both suites, always both, and return one verdict row per layer.

    A table that cannot be read gives its suite one failed readability check.
    """
    silver = retail.report_or_unreadable(
        spark, lambda: spark.read.format(fmt).load(silver_path), retail.silver_report, retail.SILVER_TABLE
    )
    gold = retail.report_or_unreadable(
        spark, lambda: spark.read.format(fmt).load(gold_path), retail.gold_report, retail.GOLD_TABLE
    )
    return q.summarize(silver, *retail.SILVER_REPORT).unionByName(q.summarize(gold, *retail.GOLD_REPORT))


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the stored Silver and Gold tables: one verdict row per layer."""
    root = data_dir.rstrip("/")
    return audit_layers(spark, f"{root}/{feeds.SILVER}.parquet", f"{root}/{feeds.GOLD}.parquet")


# SQL (DuckDB): the verdict rows of both suites on the stored tables.
QUALITY_GATE_SQL = f"{silver_suite_sql('orders_current')} UNION ALL {gold_suite_sql('status_totals')}"


def main(argv: list[str] | None = None) -> int:
    """Command line: ``python -m ledgerline.plans.checks SILVER_PATH GOLD_PATH``.

    Prints the verdict rows and exits 0 when both layers pass, 1 otherwise.
    """
    args = sys.argv[1:] if argv is None else argv
    if len(args) != 2:
        print("usage: python -m ledgerline.plans.checks SILVER_PATH GOLD_PATH", file=sys.stderr)
        return 2
    spark = SparkSession.builder.appName("ledgerline-quality-gate").getOrCreate()
    summaries = audit_layers(spark, args[0], args[1])
    rows = summaries.collect()
    for r in rows:
        print(r.asDict())
    return 0 if all(r.overall_status == "PASS" for r in rows) else 1


if __name__ == "__main__":
    raise SystemExit(main())

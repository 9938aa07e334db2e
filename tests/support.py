"""Helpers for comparing Spark jobs with SQL run in DuckDB."""

from __future__ import annotations

import datetime
import decimal
import math
import os
from collections import Counter

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from ledgerline.schemas import TOPIC_RECORDS

TABLES = ["topic_records", "topic_records_next", "orders_current", "status_totals", "ingest_batches"]
_EPOCH = datetime.datetime(1970, 1, 1, tzinfo=datetime.timezone.utc)
UTC = datetime.timezone.utc


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duck_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    """Collect with timestamps as epoch microseconds, independent of any time zone."""
    cols = []
    for f in df.schema.fields:
        if f.dataType.typeName() in ("timestamp", "timestamp_ntz"):
            cols.append(F.unix_micros(F.col(f.name).cast("timestamp")).alias(f.name))
        else:
            cols.append(F.col(f.name))
    out = df.select(*cols)
    return out.columns, [tuple(r) for r in out.collect()]


def _norm(v):
    if isinstance(v, datetime.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=datetime.timezone.utc)
        delta = v - _EPOCH
        return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.10g}")
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def normalize(rows: list[tuple]) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same(spark_df: DataFrame, sql: str, folder: str, columns: list[str] | None = None) -> int:
    """Assert the job and the SQL return the same multiset of rows; returns the row count."""
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duck_rows(sql, folder)
    if columns is not None:
        s_idx = [s_cols.index(c) for c in columns]
        d_idx = [d_cols.index(c) for c in columns]
        s_rows = [tuple(r[i] for i in s_idx) for r in s_rows]
        d_rows = [tuple(r[i] for i in d_idx) for r in d_rows]
    else:
        assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    a, b = normalize(s_rows), normalize(d_rows)
    if a != b:
        only_spark = list((a - b).elements())[:5]
        only_sql = list((b - a).elements())[:5]
        raise AssertionError(
            f"rows differ: spark {sum(a.values())}, sql {sum(b.values())}; "
            f"only in spark {only_spark}; only in sql {only_sql}"
        )
    return sum(a.values())


def ts(day: int, hour: int = 0, minute: int = 0, second: int = 0, micro: int = 0) -> datetime.datetime:
    """An instant in June 2026 (UTC)."""
    return datetime.datetime(2026, 6, day, hour, minute, second, micro, tzinfo=UTC)


def records(spark: SparkSession, rows: list[dict]):
    """A topic_records frame from dicts; text values are encoded as UTF-8."""

    def as_bytes(v):
        if v is None or isinstance(v, (bytes, bytearray)):
            return v
        return v.encode("utf-8")

    data = [
        (
            as_bytes(r.get("key")),
            as_bytes(r.get("value")),
            r.get("topic", "orders"),
            r.get("partition", 0),
            r["offset"],
            r["timestamp"],
            0,
        )
        for r in rows
    ]
    return spark.createDataFrame(data, TOPIC_RECORDS)

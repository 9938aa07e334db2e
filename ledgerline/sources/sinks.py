"""Sinks for encoded events: files partitioned by topic, or a Kafka cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_event_files(events: DataFrame, path: str, mode: str = "append") -> None:
    """Write ``topic, key, value, timestamp`` events as Parquet, one folder per topic.

    The layout is the one the record stream reads back, so encoded events can
    be replayed through the ingest.
    """
    events.select("topic", "key", "value", "timestamp").write.mode(mode).partitionBy("topic").parquet(path)


def publish_events(events: DataFrame, bootstrap_servers: str) -> None:
    """Publish events to Kafka, each to the topic named in its row (needs the Kafka connector)."""
    (
        events.selectExpr("topic", "CAST(key AS STRING) AS key", "CAST(value AS STRING) AS value")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .save()
    )

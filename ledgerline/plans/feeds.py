"""Shared building blocks of the jobs: the record feed and the current state per topic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from ledgerline.operators.decode import TopicSpec, decode_records, decode_topic, has_log_position
from ledgerline.operators.latest import latest_per_key, newest_by_content, newest_first
from ledgerline.retail import ORDERS
from ledgerline.schemas import SILVER_COLUMNS
from ledgerline.sources.tables import read_table, written_once

RECORDS = "topic_records"
NEXT_RECORDS = "topic_records_next"
SILVER = "orders_current"
GOLD = "status_totals"
BATCHES = "ingest_batches"


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The message-log records table."""
    return read_table(spark, data_dir, RECORDS)


def newest(recs: DataFrame, spec: TopicSpec) -> list[Column]:
    """What makes a record of an entity the current one: its time, then its log position.

    Bronze rows have no log position; among equal times their content decides.
    """
    return newest_first() if has_log_position(recs) else newest_by_content(list(spec.ties or spec.field_names))


def current_state(recs: DataFrame, spec: TopicSpec) -> DataFrame:
    """The latest decoded record of every entity of a topic, with partition and offset.

    Newest record time wins; ties go to the greatest partition, then offset
    (see :func:`newest` for Bronze rows).
    Repeated log positions are exact copies, so they need no dedup here.
    Records without an id pass through the window one per log position and
    are dropped after it, so each payload is parsed once.
    """
    return latest_per_key(
        decode_records(recs, spec),
        [spec.id_field],
        newest(recs, spec),
        null_keys_by=["partition", "offset", "ingested_at"],
    )


def latest_orders(recs: DataFrame) -> DataFrame:
    """Silver-shaped latest state of every order in the feed."""
    return current_state(recs, ORDERS).select(*SILVER_COLUMNS)


def order_events(recs: DataFrame) -> DataFrame:
    """Decoded order events with an order id, one per log position, with partition and offset."""
    return decode_topic(recs, ORDERS)


def entity_history(recs: DataFrame, spec: TopicSpec) -> DataFrame:
    """All decoded records of a topic's entities, one per entity and record time.

    Of records with equal time the one from the greatest partition, then offset,
    counts. They are written once, since a history is read several times.
    """
    columns = [spec.id_field, "ingested_at"]
    rows = latest_per_key(decode_records(recs, spec), columns, newest_first(), null_keys_by=["partition", "offset", "ingested_at"])
    return written_once(rows, f"{spec.topic}_history")

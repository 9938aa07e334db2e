"""Health of the message log itself: volume, lateness, gaps, lag, redelivery, decode errors.

These read raw records and never decode more than the entity id. Operators
that need one row per log position deduplicate on the full position
``(topic, partition, offset)``; nothing here groups on a topic partition
alone in a way that would put a whole (possibly huge) partition in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.payload import is_json_object
from ledgerline.functions.text import utf8_text
from ledgerline.functions.time import epoch_micros, utc_hour_of_instant
from ledgerline.operators.decode import TopicSpec
from ledgerline.operators.records import one_per_log_position
from ledgerline.session import bounded_broadcast
from ledgerline.sources.tables import spread_narrow_scan

PARTITION_KEY = ["topic", "partition"]


def hourly_volume(records: DataFrame) -> DataFrame:
    """Records, payload bytes and keyless records per topic and UTC hour of record time.

    Counts one row per log position; late records count in their own hour.
    Repeated positions are exact copies, so each record is first reduced to
    a few fixed-width facts and only those are shuffled for the dedup, never
    the payload itself.
    """
    facts = records.select(
        "topic",
        "partition",
        "offset",
        utc_hour_of_instant("timestamp").alias("hour"),
        F.coalesce(F.octet_length("value"), F.lit(0)).alias("_bytes"),
        F.col("key").isNull().alias("_keyless"),
    ).dropDuplicates(["topic", "partition", "offset"])
    return facts.groupBy("topic", "hour").agg(
        F.count(F.lit(1)).alias("record_count"),
        F.coalesce(F.sum("_bytes"), F.lit(0)).cast("bigint").alias("value_bytes"),
        F.count_if(F.col("_keyless")).alias("keyless"),
    )


def late_records(records: DataFrame, block_size: int = 1 << 20) -> DataFrame:
    """Records whose time is older than that of some lower offset of the same partition.

    ``prior_max`` is the greatest timestamp among records of the same topic
    partition with a lower offset; a record is late when its timestamp is
    below it. ``lateness_seconds`` is ``prior_max - timestamp`` with
    microsecond precision.

    A topic partition can be arbitrarily large, so it is never sorted in one
    task: offsets are cut into blocks of ``block_size``. The running maximum
    is computed inside each block (one task per block), and the maxima of
    all earlier blocks come from a small per-block table. Repeated rows of a
    log position are collapsed first by a narrow aggregation that combines
    map-side, so even a position repeated a million times is one row and a
    block never holds more than ``block_size`` rows.
    """
    positions = records.groupBy("topic", "partition", "offset").agg(F.max("timestamp").alias("timestamp"))
    rec = positions.withColumn("_block", F.floor(F.col("offset") / F.lit(block_size)).cast("bigint"))
    block_key = PARTITION_KEY + ["_block"]
    block_max = rec.groupBy(*block_key).agg(F.max("timestamp").alias("_block_max"))
    earlier = Window.partitionBy(*PARTITION_KEY).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    prefix = block_max.select(*block_key, F.max("_block_max").over(earlier).alias("_before_block"))
    within = Window.partitionBy(*block_key).orderBy("offset").rangeBetween(Window.unboundedPreceding, -1)
    in_block = rec.withColumn("_in_block", F.max("timestamp").over(within))
    prior = in_block.join(prefix, block_key, "left").withColumn(
        "prior_max", F.greatest(F.col("_in_block"), F.col("_before_block"))
    )
    late = prior.where(F.col("timestamp") < F.col("prior_max"))
    return late.select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        ((epoch_micros("prior_max") - epoch_micros("timestamp")) / F.lit(1_000_000.0)).alias("lateness_seconds"),
    )


def offset_ranges(records: DataFrame) -> DataFrame:
    """Per topic partition: least and greatest offset, distinct offsets, and missing offsets."""
    return (
        records.groupBy(*PARTITION_KEY)
        .agg(
            F.min("offset").alias("first_offset"),
            F.max("offset").alias("last_offset"),
            F.count_distinct("offset").alias("records"),
        )
        .withColumn("missing", F.col("last_offset") - F.col("first_offset") + 1 - F.col("records"))
    )


def committed_ends(batches: DataFrame) -> DataFrame:
    """Per topic partition, the greatest end offset of a committed ingest batch."""
    return (
        batches.where(F.col("committed"))
        .groupBy(*PARTITION_KEY)
        .agg(F.max("end_offset").alias("committed_end"))
    )


def consumer_lag(records: DataFrame, batches: DataFrame, max_partitions: int = 100_000) -> DataFrame:
    """Per topic partition of the log: log end, committed end (0 when none) and lag.

    Uncommitted batches give no credit. The committed-end table has one row
    per topic partition; it is broadcast only once its size is proven small.
    """
    ends = records.groupBy(*PARTITION_KEY).agg((F.max("offset") + 1).alias("log_end"))
    committed = bounded_broadcast(committed_ends(batches), max_partitions)
    return (
        ends.join(committed, PARTITION_KEY, "left")
        .withColumn("committed_end", F.coalesce(F.col("committed_end"), F.lit(0)).cast("bigint"))
        .withColumn("lag", F.col("log_end") - F.col("committed_end"))
        .select("topic", "partition", "log_end", "committed_end", "lag")
    )


def uncommitted_records(records: DataFrame, batches: DataFrame, max_partitions: int = 100_000) -> DataFrame:
    """Records at or above the committed end of their partition, one per log position.

    Batches that were planned but not committed give no credit, so their
    records are included; records below the committed end never are.
    """
    committed = bounded_broadcast(committed_ends(batches), max_partitions)
    pending = records.join(committed, PARTITION_KEY, "left").where(
        F.col("offset") >= F.coalesce(F.col("committed_end"), F.lit(0))
    )
    return one_per_log_position(pending.drop("committed_end"))


_CONTENT = ["topic", "key", "value", "timestamp"]


def redelivery_stats(records: DataFrame) -> DataFrame:
    """Per topic: groups of two or more log positions with equal key, value and time.

    Bytes compare exactly and NULL equals NULL (grouping semantics).
    ``extra_records`` is the positions in those groups minus the groups.
    Spark plans the distinct count with a single shuffle on the content.
    """
    groups = records.groupBy(*_CONTENT).agg(
        F.count_distinct(F.struct("partition", "offset")).alias("_positions")
    )
    dup = groups.where(F.col("_positions") >= 2)
    topics = records.select("topic").distinct()
    stats = dup.groupBy("topic").agg(
        F.count(F.lit(1)).alias("duplicate_groups"),
        F.sum(F.col("_positions") - 1).alias("extra_records"),
    )
    return (
        topics.join(stats, "topic", "left")
        .select(
            "topic",
            F.coalesce(F.col("duplicate_groups"), F.lit(0)).cast("bigint").alias("duplicate_groups"),
            F.coalesce(F.col("extra_records"), F.lit(0)).cast("bigint").alias("extra_records"),
        )
    )


def first_deliveries(records: DataFrame) -> DataFrame:
    """Bronze without redeliveries: one row per distinct (topic, key, value, timestamp).

    Each row keeps the least partition and, within it, the least offset of
    its group. Different payloads are never merged, even when they decode to
    the same fields.
    """
    first = records.groupBy(*_CONTENT).agg(F.min(F.struct("partition", "offset")).alias("_first"))
    return first.select(
        "topic",
        F.col("_first.partition").alias("partition"),
        F.col("_first.offset").alias("offset"),
        utf8_text("key").alias("key"),
        utf8_text("value").alias("value"),
        "timestamp",
    )


def decode_health(records: DataFrame, specs: list[TopicSpec]) -> DataFrame:
    """Per topic: records, unparsable payloads, objects without their entity id, and bad share.

    Counts one row per log position. Each record is reduced to two flags
    before repeated positions are dropped, so the dedup shuffles flags, not
    payloads. Topics without a spec count their unparsable payloads only.
    """
    text = utf8_text("value")
    id_value = F.lit(None).cast("string")
    for spec in specs:
        ident = spec.id_value(text)
        id_value = F.when(F.col("topic") == F.lit(spec.topic), ident).otherwise(id_value)
    has_spec = F.col("topic").isin([s.topic for s in specs])
    # A record whose id decoded is an object; the object test (a second
    # parse) runs only for the others.
    unparsable = F.when(id_value.isNotNull(), F.lit(False)).otherwise(~is_json_object(text))
    rows = spread_narrow_scan(records, ["partition", "offset"])
    flagged = rows.select(
        "topic",
        "partition",
        "offset",
        unparsable.alias("_unparsable"),
        (has_spec & id_value.isNull()).alias("_no_id"),
    ).dropDuplicates(["topic", "partition", "offset"])
    return (
        flagged.groupBy("topic")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_if(F.col("_unparsable")).alias("unparsable"),
            F.count_if(~F.col("_unparsable") & F.col("_no_id")).alias("missing_id"),
        )
        .withColumn(
            "bad_pct",
            (F.col("unparsable") + F.col("missing_id")) * F.lit(100.0) / F.col("records"),
        )
    )

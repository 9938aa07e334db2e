"""Per-topic hourly volume maintained over a record stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.log_health import hourly_volume
from ledgerline.plans.log import TOPIC_HOURLY_VOLUME_SQL
from ledgerline.session import new_run_dir
from ledgerline.sources.streams import table_stream
from ledgerline.streaming.delivered import DeliveredPositions
from ledgerline.streaming.runner import batch_path, last_batch, run_available, write_batch


def start_hourly_volume(records: DataFrame, volume_root: str, checkpoint: str, available_now: bool = True):
    """Keep records, payload bytes and keyless records per topic and UTC hour up to date.

    Each micro-batch adds its own counts to the table of the batch before, which
    has one row per topic and hour, and writes the sums to a folder named after
    the batch id. Log positions that an earlier batch delivered don't count again.
    Late records update their own hour, however late they arrive.
    """
    delivered = DeliveredPositions(f"{checkpoint.rstrip('/')}_delivered")

    def add(batch: DataFrame, batch_id: int) -> None:
        counts = hourly_volume(delivered.unseen(batch, batch_id))
        last = last_batch(batch.sparkSession, volume_root, before=batch_id)
        if last is not None:
            counts = counts.unionByName(batch.sparkSession.read.parquet(batch_path(volume_root, last)))
        sums = [F.sum(x).alias(x) for x in ("record_count", "value_bytes", "keyless")]
        write_batch(counts.groupBy("topic", "hour").agg(*sums), volume_root, batch_id)
        delivered.add(batch, batch_id)

    writer = records.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def stream_topic_hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly volume report computed over the records read as a stream."""
    run = new_run_dir(spark, "topic_hourly_volume_stream")
    query = start_hourly_volume(table_stream(spark, data_dir), f"{run}/volume", f"{run}/checkpoint")
    run_available(query)
    last = last_batch(spark, f"{run}/volume")
    if last is None:
        return spark.createDataFrame(
            [], "topic string, hour timestamp, record_count bigint, value_bytes bigint, keyless bigint"
        )
    return spark.read.parquet(batch_path(f"{run}/volume", last)).select(
        "topic", "hour", "record_count", "value_bytes", "keyless"
    )


# SQL (DuckDB): the streamed report equals the batch report.
TOPIC_HOURLY_VOLUME_STREAM_SQL = TOPIC_HOURLY_VOLUME_SQL

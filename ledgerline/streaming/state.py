"""Continuously maintained order state and per-status totals.

Both jobs keep the latest record of every order in Spark's state store with
a streaming aggregation (``max`` over a struct that sorts by record time,
partition and offset), so a late record can never replace a newer one and
the result does not depend on batch boundaries. Each micro-batch appends the
orders whose state changed to a change table, partitioned by batch id; the
current Silver is the newest row per order of that table.

``stream_status_totals`` must also move an order out of its old status
group when it changes. It does so without any per-order Python: the state
each changed order was last counted with is looked up in the change table
of earlier batches, and ``-old``/``+new`` deltas are folded into the totals
table, which has one row per status. Every output is written to a folder
named after its batch id, so a batch retried after a failure rewrites the
same folders and nothing is counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.money import beyond_cents, to_cents
from ledgerline.operators.decode import decode_records
from ledgerline.operators.latest import latest_per_key
from ledgerline.plans.orders import LATEST_ORDER_STATE_SQL, REVENUE_BY_STATUS_SQL
from ledgerline.retail import ORDERS
from ledgerline.schemas import SILVER_COLUMNS
from ledgerline.session import new_run_dir
from ledgerline.sources.streams import table_stream
from ledgerline.streaming.runner import batch_path, last_batch, run_available, write_batch

_VERSION = ["ingested_at", "partition", "offset"]


def start_order_state(
    records: DataFrame,
    changes_root: str,
    checkpoint: str,
    available_now: bool = True,
    compact_every: int = 50,
):
    """Keep the latest state of every order; append changed orders per micro-batch.

    Every ``compact_every`` batches the change table is compacted into one
    Silver snapshot, so reading the current Silver costs one snapshot plus
    the changes since, however long the stream has run.
    """
    # Records without an order id fold into one NULL group that is dropped
    # from the output. The filter is on an aggregate result, so Catalyst does
    # not push it into the scan, where it would parse every payload twice.
    events = decode_records(records, ORDERS)
    payload = [c for c in SILVER_COLUMNS if c not in ("order_id", "ingested_at")]
    state = (
        events.groupBy("order_id")
        .agg(F.max(F.struct(*_VERSION, *payload)).alias("_s"), F.max(F.col("order_id").isNotNull()).alias("_keyed"))
        .where(F.col("_keyed"))
        .drop("_keyed")
    )

    def append_changes(changed: DataFrame, batch_id: int) -> None:
        if batch_id > 0 and batch_id % compact_every == 0:
            compact_changes(changed.sparkSession, changes_root, batch_id)
        write_batch(changed.select("order_id", "_s.*"), changes_root, batch_id)

    writer = (
        state.writeStream.outputMode("update")
        .foreachBatch(append_changes)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_orders(spark: SparkSession, changes_root: str) -> DataFrame:
    """Silver as of the last completed micro-batch: the newest recorded row of every order."""
    last = last_batch(spark, changes_root)
    history = _history(spark, changes_root, (last or 0) + 1)
    if history is None:
        return spark.createDataFrame([], _silver_ddl())
    newest = [F.col(c).desc() for c in _VERSION]
    return latest_per_key(history, ["order_id"], newest).select(*SILVER_COLUMNS)


def stream_order_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream order records, keeping each order's latest state; returns the final Silver."""
    run = new_run_dir(spark, "stream_order_state")
    query = start_order_state(table_stream(spark, data_dir), f"{run}/changes", f"{run}/checkpoint")
    run_available(query)
    if last_batch(spark, f"{run}/changes") is None:
        return spark.createDataFrame([], _silver_ddl())
    return current_orders(spark, f"{run}/changes")


def _silver_ddl() -> str:
    return (
        "order_id string, customer_id string, amount double, status string, "
        "created_at bigint, ingested_at timestamp"
    )


def _snapshot_root(changes_root: str) -> str:
    return f"{changes_root.rstrip('/')}_snapshots"


def _history(spark: SparkSession, changes_root: str, batch_id: int) -> DataFrame | None:
    """Every recorded order state before ``batch_id``: the newest compacted snapshot plus later changes."""
    snap = last_batch(spark, _snapshot_root(changes_root), before=batch_id)
    if last_batch(spark, changes_root, before=batch_id) is None:
        return None
    changes = spark.read.parquet(changes_root).where(F.col("batch_id") < F.lit(batch_id))
    if snap is None:
        return changes.drop("batch_id")
    recent = changes.where(F.col("batch_id") >= F.lit(snap)).drop("batch_id")
    return spark.read.parquet(batch_path(_snapshot_root(changes_root), snap)).unionByName(recent)


def _previous_states(spark: SparkSession, changes_root: str, batch_id: int, changed: DataFrame) -> DataFrame | None:
    """The last recorded state, before ``batch_id``, of each order changed in this batch."""
    history = _history(spark, changes_root, batch_id)
    if history is None:
        return None
    touched = history.join(changed.select("order_id"), "order_id", "left_semi")
    newest = [F.col(c).desc() for c in _VERSION]
    return latest_per_key(touched, ["order_id"], newest)


def compact_changes(spark: SparkSession, changes_root: str, batch_id: int) -> None:
    """Write the latest state of every order recorded before ``batch_id`` as one snapshot.

    Later look-ups read that snapshot plus the changes from ``batch_id`` on,
    so their cost no longer grows with the number of batches.
    """
    history = _history(spark, changes_root, batch_id)
    if history is None:
        return
    newest = [F.col(c).desc() for c in _VERSION]
    write_batch(latest_per_key(history, ["order_id"], newest), _snapshot_root(changes_root), batch_id)


def _fold_into_totals(spark: SparkSession, totals_root: str, batch_id: int, deltas: DataFrame) -> None:
    """Add this batch's per-status deltas to the previous totals and write them under the batch id."""
    change = deltas.groupBy("status").agg(
        F.sum("d_orders").alias("d_orders"), F.sum("d_cents").alias("d_cents"), F.sum("d_amounts").alias("d_amounts")
    )
    prev_id = last_batch(spark, totals_root, before=batch_id)
    if prev_id is None:
        merged = change.select(
            "status",
            F.col("d_orders").alias("orders"),
            F.col("d_cents").alias("cents"),
            F.col("d_amounts").alias("amounts"),
        )
    else:
        prev = spark.read.parquet(batch_path(totals_root, prev_id))
        j = prev.join(change, prev["status"].eqNullSafe(change["status"]), "full_outer")
        merged = j.select(
            F.coalesce(prev["status"], change["status"]).alias("status"),
            (F.coalesce(prev["orders"], F.lit(0)) + F.coalesce(change["d_orders"], F.lit(0))).alias("orders"),
            (F.coalesce(prev["cents"], F.lit(0)) + F.coalesce(change["d_cents"], F.lit(0))).alias("cents"),
            (F.coalesce(prev["amounts"], F.lit(0)) + F.coalesce(change["d_amounts"], F.lit(0))).alias("amounts"),
        )
    write_batch(merged.where(F.col("orders") != 0), totals_root, batch_id)


def _counted(df: DataFrame, sign: int) -> DataFrame:
    too_large = F.raise_error(F.concat(F.lit("order amount too large for exact totals: "), F.col("amount").cast("string")))
    cents = F.when(beyond_cents("amount").isNotNull(), too_large.cast("decimal(38,0)")).otherwise((to_cents("amount") * 100).cast("decimal(38,0)"))
    return df.select(
        "status",
        F.lit(sign).cast("bigint").alias("d_orders"),
        (F.coalesce(cents, F.lit(0)) * F.lit(sign)).alias("d_cents"),
        F.when(cents.isNotNull(), F.lit(sign)).otherwise(F.lit(0)).cast("bigint").alias("d_amounts"),
    )


def start_status_totals(
    spark: SparkSession,
    records: DataFrame,
    totals_root: str,
    checkpoint: str,
    changes_root: str | None = None,
    available_now: bool = True,
    compact_every: int = 50,
):
    """Maintain revenue and order count per status of the orders' latest states.

    The latest state of every order lives in the streaming aggregation's
    state store. Each micro-batch receives the orders whose state changed,
    looks up the state each of them was last counted with (the change log
    of earlier batches, read with partition pruning and a semi join on the
    changed ids), and folds ``-old`` and ``+new`` into the totals: an order
    that changes status leaves its old group. The change log doubles as the
    order state table (see :func:`current_orders`); every ``compact_every``
    batches it is compacted into one snapshot so look-ups stay bounded.
    """
    changes_root = changes_root or f"{totals_root.rstrip('/')}_changes"
    events = decode_records(records, ORDERS)
    payload = [c for c in SILVER_COLUMNS if c not in ("order_id", "ingested_at")]
    state = (
        events.groupBy("order_id")
        .agg(F.max(F.struct(*_VERSION, *payload)).alias("_s"), F.max(F.col("order_id").isNotNull()).alias("_keyed"))
        .where(F.col("_keyed"))
        .drop("_keyed")
    )

    def on_batch(changed: DataFrame, batch_id: int) -> None:
        if batch_id > 0 and batch_id % compact_every == 0:
            compact_changes(spark, changes_root, batch_id)
        changed = changed.select("order_id", "_s.*").persist()
        try:
            previous = _previous_states(spark, changes_root, batch_id, changed)
            deltas = _counted(changed, 1)
            if previous is not None:
                deltas = deltas.unionByName(_counted(previous, -1))
            _fold_into_totals(spark, totals_root, batch_id, deltas)
            write_batch(changed, changes_root, batch_id)
        finally:
            changed.unpersist()

    writer = state.writeStream.outputMode("update").foreachBatch(on_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_totals(spark: SparkSession, totals_root: str) -> DataFrame:
    """Totals as of the last completed micro-batch: ``status, order_count, total_revenue``."""
    last = last_batch(spark, totals_root)
    if last is None:
        return spark.createDataFrame([], "status string, order_count bigint, total_revenue double")
    t = spark.read.parquet(batch_path(totals_root, last))
    revenue = F.when(F.col("amounts") > 0, (F.col("cents").cast("decimal(38,0)") / F.lit(100)).cast("double"))
    return t.select("status", F.col("orders").cast("bigint").alias("order_count"), revenue.alias("total_revenue"))


def stream_status_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream order records, keeping revenue and order count per status; returns the final totals."""
    run = new_run_dir(spark, "stream_status_totals")
    query = start_status_totals(spark, table_stream(spark, data_dir), f"{run}/totals", f"{run}/checkpoint")
    run_available(query)
    return current_totals(spark, f"{run}/totals")


# SQL (DuckDB): once all records are processed the streamed state
# equals the batch results over the whole table.
STREAM_ORDER_STATE_SQL = LATEST_ORDER_STATE_SQL
STREAM_STATUS_TOTALS_SQL = REVENUE_BY_STATUS_SQL

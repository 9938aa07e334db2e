"""Layer refreshes: Bronze to Silver, Silver to Gold, gated and incremental runs.

A refresh reads the current snapshot of its target layer, computes the new
table lazily, writes it as a new snapshot and reports counts gathered while
that write runs (``DataFrame.observe``), so no separate counting job reads
the data again. Intermediate results that a plan would otherwise compute
twice are written once to the run's folder, which also cuts the lineage: a
lost executor recomputes from that table, not from the raw log.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerline import retail
from ledgerline.functions.time import utc_date_of_instant
from ledgerline.operators import quality as q
from ledgerline.operators import summaries
from ledgerline.operators.latest import latest_per_key, newest_first
from ledgerline.operators.decode import decode_records
from ledgerline.operators.log_health import committed_ends, uncommitted_records
from ledgerline.operators.records import bronze_envelope
from ledgerline.operators.upsert import upsert, upsert_newer_only
from ledgerline.plans import feeds
from ledgerline.plans.duckdb_sql import ORDERS_CTE, SILVER_SELECT, gold_suite_sql, money_sum, silver_suite_sql
from ledgerline.schemas import BRONZE, GOLD_COLUMNS, INGEST_BATCHES, SILVER_COLUMNS, SILVER_ORDERS
from ledgerline.session import bounded_broadcast, new_run_dir
from ledgerline.sources.tables import Buckets, Layer, read_table, written_once

ORDER_KEY = ["order_id"]
# Records and stored orders for each bucket of the day-by-day refresh.
BUCKET_ROWS = 500_000
log = logging.getLogger(__name__)


@dataclass
class SilverRefresh:
    """What a Silver refresh wrote and counted."""

    path: str
    parsed: int
    deduplicated: int
    written: int


def _count(observation: Observation, name: str) -> int:
    return int(observation.get.get(name, 0))


def _stage_latest_orders(records: DataFrame, work: Layer) -> tuple[DataFrame, int, int]:
    """Decode, deduplicate and write each order's latest state once; returns it and two counts."""
    parsed_obs, dedup_obs = Observation("parsed"), Observation("deduplicated")
    parsed = feeds.order_events(records).observe(parsed_obs, F.count(F.lit(1)).alias("n"))
    latest = latest_per_key(parsed, ORDER_KEY, feeds.newest(records, retail.ORDERS)).select(*SILVER_COLUMNS)
    latest = latest.observe(dedup_obs, F.count(F.lit(1)).alias("n"))
    path = work.stage(latest)
    return work.load(path), _count(parsed_obs, "n"), _count(dedup_obs, "n")


def refresh_silver(
    spark: SparkSession,
    records: DataFrame,
    silver: Layer,
    target: DataFrame | None = None,
    publish: bool = True,
) -> SilverRefresh:
    """Decode order events, keep each order's latest state and upsert it into Silver by order id.

    ``target`` defaults to the layer's current snapshot; when there is none
    (a missing or empty location) this is the first load and Silver is
    created from the source rows. Every column of a matched order is
    replaced by the source row; unmatched and NULL-id target rows are kept.
    The new snapshot is published unless ``publish`` is false, in which case
    it is only staged (see :func:`gated_refresh`).
    """
    if target is None:
        target = silver.read()
    source, parsed, deduplicated = _stage_latest_orders(records, silver)
    new = source if target is None else upsert(target.select(*SILVER_COLUMNS), source, ORDER_KEY)
    written_obs = Observation("written")
    new = new.observe(written_obs, F.count(F.lit(1)).alias("n"))
    staged = silver.stage(new)
    path = silver.publish(staged) if publish else staged
    result = SilverRefresh(path, parsed, deduplicated, _count(written_obs, "n"))
    log.info(
        "silver refresh %s: parsed=%d deduplicated=%d written=%d published=%s",
        path, result.parsed, result.deduplicated, result.written, publish,
    )
    return result


def gold_totals(silver_rows: DataFrame, stored: DataFrame | None) -> DataFrame:
    """Fresh per-status totals of Silver, stamped with one refresh time.

    The stamp is the current time, or one microsecond after the newest stored
    stamp if the clock is behind it, so it is always later than every stored
    ``updated_at``.
    """
    totals = summaries.sales_summary(silver_rows.select("order_id", "amount", "status"))
    stamp = F.current_timestamp()
    if stored is not None:
        newest = stored.agg(F.max("updated_at")).scalar()
        stamp = F.greatest(stamp, newest + F.expr("INTERVAL 1 MICROSECOND"))
    return totals.withColumn("updated_at", stamp).select(*GOLD_COLUMNS)


def refresh_gold(
    spark: SparkSession,
    silver_rows: DataFrame,
    gold: Layer,
    target: DataFrame | None = None,
    delete_missing: bool = True,
    publish: bool = True,
) -> str:
    """Recompute revenue and order count per status and upsert them into Gold.

    Totals replace stored values by null-safe status match. With
    ``delete_missing`` (the default for a refresh) statuses no longer present
    in Silver are removed, so the result depends on the stored table only
    through the refresh time. Returns the new snapshot's path.
    """
    if target is None:
        target = gold.read()
    fresh = gold_totals(silver_rows, target)
    new = fresh if target is None else upsert(
        target.select(*GOLD_COLUMNS), fresh, ["status"], null_safe=True, delete_missing=delete_missing
    )
    staged = gold.stage(new)
    path = gold.publish(staged) if publish else staged
    log.info("gold refresh %s: published=%s", path, publish)
    return path


# ---------------------------------------------------------------- jobs


def _run_layer(spark: SparkSession, job: str, name: str) -> Layer:
    return Layer(spark, f"{new_run_dir(spark, job)}/{name}")


def silver_first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """First Silver refresh: no Silver exists yet, so it is created from the feed's latest states."""
    silver = _run_layer(spark, "silver_first_load", "silver")
    if not silver.is_first_run():
        raise RuntimeError(f"{silver.path} already holds a Silver table")
    result = refresh_silver(spark, feeds.records(spark, data_dir), silver)
    return silver.load(result.path).select(*SILVER_COLUMNS)


def refresh_silver_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily Bronze-to-Silver refresh into the stored Silver orders table; returns the new Silver."""
    silver = _run_layer(spark, "refresh_silver_orders", "silver")
    target = read_table(spark, data_dir, feeds.SILVER)
    result = refresh_silver(spark, feeds.records(spark, data_dir), silver, target)
    return silver.load(result.path).select(*SILVER_COLUMNS)


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs the Silver refresh and reports its parsed, deduplicated and written row counts."""
    silver = _run_layer(spark, "stage_counts", "silver")
    target = read_table(spark, data_dir, feeds.SILVER)
    r = refresh_silver(spark, feeds.records(spark, data_dir), silver, target)
    return spark.createDataFrame(
        [("parsed", r.parsed), ("deduplicated", r.deduplicated), ("written", r.written)],
        "stage string, row_count bigint",
    )


def silver_change_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a Silver refresh does: orders inserted, orders replaced and stored rows kept."""
    source_ids = written_once(feeds.latest_orders(feeds.records(spark, data_dir)).select("order_id"), "silver_change_summary")
    target = read_table(spark, data_dir, feeds.SILVER)
    stored_ids = target.where(F.col("order_id").isNotNull()).select("order_id").distinct()
    matched = source_ids.join(stored_ids.withColumn("_stored", F.lit(True)), "order_id", "left")
    moves = matched.agg(
        F.count_if(F.col("_stored").isNull()).alias("inserted"),
        F.count_if(F.col("_stored").isNotNull()).alias("replaced"),
    )
    kept = target.join(source_ids, "order_id", "left_anti").agg(F.count(F.lit(1))).scalar()
    return moves.withColumn("kept", kept).select(
        F.inline(
            F.array(
                F.struct(F.lit("inserted").alias("change"), F.col("inserted").alias("row_count")),
                F.struct(F.lit("replaced").alias("change"), F.col("replaced").alias("row_count")),
                F.struct(F.lit("kept").alias("change"), F.col("kept").alias("row_count")),
            )
        )
    )


def upsert_orders_newer_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed's latest order states into Silver without older records overwriting newer rows."""
    source = written_once(feeds.latest_orders(feeds.records(spark, data_dir)), "upsert_orders_newer_only")
    target = read_table(spark, data_dir, feeds.SILVER).select(*SILVER_COLUMNS)
    return upsert_newer_only(target, source, ORDER_KEY, "ingested_at")


def upsert_status_totals_keep_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-status totals of Silver upserted into the stored summary, keeping absent statuses."""
    silver = read_table(spark, data_dir, feeds.SILVER)
    stored = read_table(spark, data_dir, feeds.GOLD).select(*GOLD_COLUMNS)
    fresh = gold_totals(silver, None)
    return upsert(stored, fresh, ["status"], null_safe=True)


def refresh_gold_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver-to-Gold refresh of the stored summary, removing statuses no longer present."""
    gold = _run_layer(spark, "refresh_gold_totals", "gold")
    silver = read_table(spark, data_dir, feeds.SILVER)
    stored = read_table(spark, data_dir, feeds.GOLD)
    path = refresh_gold(spark, silver, gold, stored)
    written = gold.load(path).select(*GOLD_COLUMNS)
    for row in written.collect():  # one row per status: the refresh reports what it wrote
        log.info("gold row written: %s", row.asDict())
    return written


def gold_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored per-status totals against a fresh recomputation from Silver, with a match flag."""
    silver = read_table(spark, data_dir, feeds.SILVER)
    computed = summaries.status_totals(silver).select(
        F.col("status").alias("_c_status"),
        F.col("total_revenue").alias("computed_revenue"),
        F.col("order_count").alias("computed_count"),
    )
    stored = read_table(spark, data_dir, feeds.GOLD).select(
        F.col("status").alias("_s_status"),
        F.col("total_revenue").alias("stored_revenue"),
        F.col("order_count").alias("stored_count"),
        F.lit(True).alias("_stored"),
    )
    both = stored.join(computed, stored["_s_status"].eqNullSafe(computed["_c_status"]), "full_outer")
    has_both = F.col("_stored").isNotNull() & F.col("computed_count").isNotNull()
    revenue_ok = (F.col("stored_revenue").isNull() & F.col("computed_revenue").isNull()) | (
        F.abs(F.col("stored_revenue") - F.col("computed_revenue")) < F.lit(0.005)
    )
    return both.select(
        F.when(F.col("_stored").isNotNull(), F.col("_s_status")).otherwise(F.col("_c_status")).alias("status"),
        "stored_revenue",
        "computed_revenue",
        "stored_count",
        "computed_count",
        F.coalesce(has_both & (F.col("stored_count") == F.col("computed_count")) & revenue_ok, F.lit(False)).alias(
            "matches"
        ),
    )


def gated_refresh_run(
    spark: SparkSession,
    records: DataFrame,
    silver: Layer,
    gold: Layer,
    silver_target: DataFrame | None = None,
    gold_target: DataFrame | None = None,
) -> DataFrame:
    """Build Silver, gate it, publish it, then build Gold and gate it; stop at the first failure.

    The new Silver is checked while it is only staged, so a failing snapshot
    is never visible to readers and Gold is left untouched. Each gate checks
    only its own layer. Returns one summary row per gate that ran, in order.
    """
    r = refresh_silver(spark, records, silver, silver_target, publish=False)
    staged = silver.load(r.path)
    silver_summary = q.summarize(retail.silver_report(staged), *retail.SILVER_REPORT)
    silver_rows = silver_summary.collect()
    silver_summary = spark.createDataFrame(silver_rows, silver_summary.schema)
    if silver_rows[0].overall_status != "PASS":
        return silver_summary
    published = silver.publish(r.path)
    gold_staged = refresh_gold(spark, silver.load(published), gold, gold_target, publish=False)
    gold_summary = q.summarize(retail.gold_report(gold.load(gold_staged)), *retail.GOLD_REPORT)
    gold_rows = gold_summary.collect()
    if gold_rows[0].overall_status == "PASS":
        gold.publish(gold_staged)
    return silver_summary.unionByName(spark.createDataFrame(gold_rows, gold_summary.schema))


def gated_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality-gated daily refresh of the stored Silver and Gold tables."""
    run = new_run_dir(spark, "gated_refresh")
    return gated_refresh_run(
        spark,
        feeds.records(spark, data_dir),
        Layer(spark, f"{run}/silver"),
        Layer(spark, f"{run}/gold"),
        read_table(spark, data_dir, feeds.SILVER),
        read_table(spark, data_dir, feeds.GOLD),
    )


def refresh_topics_run(spark: SparkSession, records: DataFrame, root: str) -> DataFrame:
    """Build and gate Silver for every topic; publish each topic's snapshot only if its gate passes.

    Each topic's Silver (under ``root/<topic>``) is upserted by its entity id
    with the latest decoded state of every entity, staged, checked with the
    topic's suite and published on a pass. A failing topic leaves its
    current Silver untouched and does not stop the others. Returns one
    summary row per topic.
    """
    suites = [
        (retail.ORDERS, retail.silver_checks),
        (retail.PAYMENTS, retail.payment_checks),
        (retail.CUSTOMERS, retail.customer_checks),
        (retail.INVENTORY, retail.inventory_checks),
    ]
    rows = []
    schema = None
    for spec, checks_for in suites:
        layer = Layer(spark, f"{root.rstrip('/')}/{spec.topic}")
        columns = spec.field_names + ["ingested_at"]
        source = feeds.current_state(records, spec).select(*columns)
        target = layer.read()
        new = source if target is None else upsert(target.select(*columns), source, [spec.id_field])
        staged = layer.stage(new)
        candidate = layer.load(staged)
        summary = q.summarize(q.run_checks(candidate, checks_for(candidate)), "silver", spec.topic)
        schema = summary.schema
        row = summary.first()
        if row.overall_status == "PASS":
            layer.publish(staged)
        rows.append(row)
    return spark.createDataFrame(rows, schema)


def silver_refresh_all_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gated Silver refresh for orders, payments, customers and inventory, one summary row per topic."""
    return refresh_topics_run(spark, feeds.records(spark, data_dir), new_run_dir(spark, "silver_refresh_all_topics"))


def incremental_silver_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh Silver once per UTC day of records with the newer-only rule; returns the last Silver.

    The latest state of each order within each day is computed for all days
    in one pass (one decode of the log) and written once. Each day's run then
    upserts its own states into the previous day's Silver and writes a new
    snapshot, so every day starts from the Silver the day before produced.
    States and snapshots lie in the same buckets of the order id: both are
    shuffled once, before the first day, and no day shuffles Silver again.
    """
    run = new_run_dir(spark, "incremental_silver_by_day")
    records, stored = feeds.records(spark, data_dir), read_table(spark, data_dir, feeds.SILVER).select(*SILVER_COLUMNS)
    buckets = Buckets("order_id", 1 + (records.count() + stored.count()) // BUCKET_ROWS)
    events = decode_records(records, retail.ORDERS).withColumn("_day", utc_date_of_instant("ingested_at"))
    per_day = latest_per_key(
        events, ["_day", "order_id"], newest_first(), null_keys_by=["partition", "offset", "ingested_at"]
    ).select(*SILVER_COLUMNS, "_day")
    staged = f"{run}/daily_latest"
    buckets.write(per_day.repartition(buckets.n, "order_id"), staged, sort_by="_day")
    daily = buckets.read(spark, staged, per_day.schema)
    silver = Layer(spark, f"{run}/silver")
    current = silver.write_in_buckets(buckets.deal(stored), buckets)
    for day in sorted(r._day for r in daily.select("_day").distinct().collect()):
        source = daily.where(F.col("_day") == F.lit(day)).select(*SILVER_COLUMNS)
        current = silver.write_in_buckets(
            upsert_newer_only(current, source, ORDER_KEY, "ingested_at", same_buckets=True), buckets
        )
    return silver.read().select(*SILVER_COLUMNS)


def ingest_bronze_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restart the stopped ingest from its checkpoint log; returns the records it appends.

    For each topic partition the committed end is the greatest end offset of
    a committed batch (0 if none); every record at or above it is appended to
    Bronze (partitioned by topic), so the batch that was planned but never
    committed is redone. Only after the append is the checkpoint log advanced
    with one committed batch per partition.
    """
    run = new_run_dir(spark, "ingest_bronze_resume")
    recs = feeds.records(spark, data_dir)
    batches = read_table(spark, data_dir, feeds.BATCHES)
    pending = uncommitted_records(recs, batches)
    bronze_path = f"{run}/bronze"
    bronze_envelope(pending).write.mode("append").partitionBy("topic").parquet(bronze_path)
    appended = spark.read.parquet(bronze_path).select(*BRONZE.fieldNames())

    # Advance the checkpoint: one new committed batch per topic partition read.
    next_batch = batches.agg(F.coalesce(F.max("batch_id") + 1, F.lit(0))).scalar()
    ends = bounded_broadcast(committed_ends(batches), 100_000)
    progress = (
        recs.groupBy("topic", "partition")
        .agg((F.max("offset") + 1).alias("end_offset"))
        .join(ends, ["topic", "partition"], "left")
        .select(
            next_batch.alias("batch_id"),
            "topic",
            "partition",
            F.coalesce(F.col("committed_end"), F.lit(0)).cast("bigint").alias("start_offset"),
            "end_offset",
            F.current_timestamp().alias("planned_at"),
            F.lit(True).alias("committed"),
        )
    )
    log = batches.select(*INGEST_BATCHES.fieldNames()).unionByName(progress)
    log.write.parquet(f"{run}/ingest_batches")
    # The run folder is kept: the returned frame reads from it lazily.
    return appended


# SQL (DuckDB) stating what the jobs above return.
SILVER_FIRST_LOAD_SQL = f"WITH {ORDERS_CTE} SELECT {SILVER_SELECT} FROM lat"

_REFRESHED = (
    f"refreshed AS (SELECT {SILVER_SELECT} FROM orders_current t "
    "WHERE t.order_id IS NULL OR t.order_id NOT IN (SELECT order_id FROM lat) "
    f"UNION ALL SELECT {SILVER_SELECT} FROM lat)"
)

REFRESH_SILVER_ORDERS_SQL = f"WITH {ORDERS_CTE}, {_REFRESHED} SELECT * FROM refreshed"

STAGE_COUNTS_SQL = (
    f"WITH {ORDERS_CTE}, {_REFRESHED} "
    "SELECT 'parsed' AS stage, COUNT(*) AS row_count FROM ord WHERE order_id IS NOT NULL "
    "UNION ALL SELECT 'deduplicated', COUNT(*) FROM lat "
    "UNION ALL SELECT 'written', COUNT(*) FROM refreshed"
)

SILVER_CHANGE_SUMMARY_SQL = (
    f"WITH {ORDERS_CTE}, ids AS (SELECT DISTINCT order_id FROM orders_current WHERE order_id IS NOT NULL) "
    "SELECT 'inserted' AS change, COUNT(*) AS row_count FROM lat WHERE order_id NOT IN (SELECT order_id FROM ids) "
    "UNION ALL SELECT 'replaced', COUNT(*) FROM lat WHERE order_id IN (SELECT order_id FROM ids) "
    "UNION ALL SELECT 'kept', COUNT(*) FROM orders_current "
    "WHERE order_id IS NULL OR order_id NOT IN (SELECT order_id FROM lat)"
)

UPSERT_ORDERS_NEWER_ONLY_SQL = (
    f"WITH {ORDERS_CTE}, tmax AS (SELECT order_id, MAX(ingested_at) AS m FROM orders_current "
    "WHERE order_id IS NOT NULL GROUP BY order_id), "
    "win AS (SELECT l.* FROM lat l LEFT JOIN tmax USING (order_id) WHERE tmax.m IS NULL OR l.ingested_at > tmax.m) "
    f"SELECT {SILVER_SELECT} FROM orders_current t "
    "WHERE t.order_id IS NULL OR t.order_id NOT IN (SELECT order_id FROM win) "
    f"UNION ALL SELECT {SILVER_SELECT} FROM win"
)

# Applying the feed day by day with the newer-only rule equals applying it at once.
INCREMENTAL_SILVER_BY_DAY_SQL = UPSERT_ORDERS_NEWER_ONLY_SQL

GOLD_RECONCILIATION_SQL = (
    f"WITH computed AS (SELECT status, {money_sum('amount')} AS computed_revenue, "
    "COUNT(order_id) AS computed_count FROM orders_current GROUP BY status), "
    "stored AS (SELECT status, total_revenue AS stored_revenue, order_count AS stored_count FROM status_totals) "
    "SELECT s.status, s.stored_revenue, c.computed_revenue, s.stored_count, c.computed_count, "
    "COALESCE(s.stored_count = c.computed_count AND ((s.stored_revenue IS NULL AND c.computed_revenue IS NULL) "
    "OR abs(s.stored_revenue - c.computed_revenue) < 0.005), false) AS matches "
    "FROM stored s LEFT JOIN computed c ON s.status IS NOT DISTINCT FROM c.status "
    "UNION ALL SELECT c.status, NULL, c.computed_revenue, NULL, c.computed_count, false FROM computed c "
    "WHERE NOT EXISTS (SELECT 1 FROM stored s WHERE s.status IS NOT DISTINCT FROM c.status)"
)


GATED_REFRESH_SQL = (
    f"WITH {ORDERS_CTE}, {_REFRESHED}, "
    f"fresh AS (SELECT status, {money_sum('amount')} AS total_revenue, COUNT(order_id) AS order_count "
    "FROM refreshed GROUP BY status), "
    f"silver_gate AS ({silver_suite_sql('refreshed')}), gold_gate AS ({gold_suite_sql('fresh')}) "
    "SELECT * FROM silver_gate UNION ALL "
    "SELECT * FROM gold_gate WHERE (SELECT overall_status FROM silver_gate) = 'PASS'"
)

INGEST_BRONZE_RESUME_SQL = (
    "WITH rec AS (SELECT * FROM topic_records QUALIFY row_number() OVER "
    "(PARTITION BY topic, \"partition\", \"offset\") = 1), "
    "done AS (SELECT topic, \"partition\", MAX(end_offset) AS committed_end FROM ingest_batches "
    "WHERE committed GROUP BY 1, 2) "
    "SELECT r.topic, CASE WHEN key IS NOT NULL THEN try(decode(key)) END AS key, "
    "CASE WHEN value IS NOT NULL THEN try(decode(value)) END AS value, r.\"timestamp\" "
    "FROM rec r LEFT JOIN done d USING (topic, \"partition\") WHERE r.\"offset\" >= COALESCE(d.committed_end, 0)"
)

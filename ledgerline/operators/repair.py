"""Setting faulty rows aside with their reasons, and repairing rejected records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.payload import is_json_object, text_of
from ledgerline.operators.decode import TopicSpec

_ROW = "_row"


def with_duplicates_marked(rows: DataFrame, key: str, time: str) -> DataFrame:
    """Add ``duplicate``: true for all rows of a key but the latest one.

    If rows that differ share the latest time, none of them can be trusted and
    all rows of the key are duplicates; of exact repeats one is no duplicate. A
    NULL key never repeats. ``rows`` must be a stored table, since rows are told
    apart by their place in it. Each task reduces its rows per key and time
    before any shuffle, so a key with most of the rows costs one row per task.
    """
    rows = rows.withColumn(_ROW, F.monotonically_increasing_id())
    content = F.xxhash64(*(x for x in rows.columns if x != _ROW))
    times = rows.where(F.col(key).isNotNull()).groupBy(key, time).agg(
        F.min(_ROW).alias(_ROW), (F.min(content) == F.max(content)).alias("same"), F.count("*").alias("n")
    )
    keys = times.groupBy(key).agg(F.max_by(F.struct(_ROW, "same"), time).alias("latest"), F.sum("n").alias("n"))
    repeated = keys.where("n > 1").select(key, F.when(F.col("latest.same"), F.col(f"latest.{_ROW}")).alias("_kept"), F.lit(True).alias("_repeated"))
    kept = F.col("_repeated").isNull() | F.coalesce(F.col(_ROW) == F.col("_kept"), F.lit(False))
    return rows.join(repeated, key, "left").withColumn("duplicate", ~kept).drop(_ROW, "_kept", "_repeated")


def joined_reasons(reasons: dict[str, Column]) -> Column:
    """The names of the conditions that hold, in order, joined by commas; empty text if none does."""
    return F.concat_ws(",", *(F.when(condition, F.lit(name)) for name, condition in reasons.items()))


def repaired_events(rejected: DataFrame, spec: TopicSpec) -> DataFrame:
    """Decode rejected records whose only fault is a misspelled id field or an array around the event.

    A record is repaired if its value is one JSON object, or an array of exactly
    one, in which exactly one field is named like the id field ignoring ASCII
    case, and that field holds an id. Its other fields follow the usual rules,
    exact names included. Returns ``partition, offset, <payload fields>,
    ingested_at``; records that can't be repaired are absent.
    """
    inner = F.regexp_extract("value", r"(?s)^\s*\[(.*)\]\s*$", 1)
    event = F.when(is_json_object("value"), F.col("value")).when(is_json_object(inner), inner)
    rows = rejected.select("partition", "offset", F.col("timestamp").alias("ingested_at"), event.alias("_event")).where("_event IS NOT NULL")

    def named_like_id(kind: str) -> Column:
        fields = F.map_entries(F.from_json("_event", f"map<string, {kind}>"))
        return F.filter(fields, lambda x: x["key"].rlike(f"(?i)^{spec.id_field}$"))

    rows = rows.withColumn("_typed", named_like_id("variant")).withColumn("_written", named_like_id("string"))
    ident = text_of(F.get("_typed", F.lit(0))["value"], F.get("_written", F.lit(0))["value"]).alias(spec.id_field)
    rows = rows.where(F.size("_typed") == 1).withColumn("_payload", spec.payload(F.col("_event")))
    fields = [ident if f.name == spec.id_field else f.column(F.col("_payload"), F.col("_event")) for f in spec.fields]
    return rows.select("partition", "offset", *fields, "ingested_at").where(F.col(spec.id_field).isNotNull())

"""Decoding topic payloads against a fixed schema.

Decoding rules (the same for every topic):

* field names match exactly, case-sensitively; unknown fields are ignored and
  a missing field is NULL;
* a value that is NULL or not exactly one JSON object decodes to all NULL;
* ``text`` fields keep a JSON string as is (no trimming, case kept, empty
  string kept) and give a JSON number as its text; anything else gives NULL;
* ``number`` fields take a JSON number as a double; text, NaN and the
  infinities give NULL;
* ``integer`` fields take a JSON whole number; text or any number written
  with a fraction or an exponent gives NULL;
* ``seconds`` fields take a JSON number truncated toward zero to a whole
  number of seconds;
* one bad field leaves the others intact.

Spark's JSON reader does the parsing (one pass per record, JVM side); the
helpers here only fix up non-finite numbers and truncation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.payload import finite_or_null, is_json_object, parse_object, text_of, truncate_to_long, written
from ledgerline.functions.text import utf8_text
from ledgerline.sources.tables import spread_narrow_scan

_JSON_TYPES = {
    "text": "variant",
    "number": "double",
    "integer": "bigint",
    "seconds": "double",
}
_PAYLOAD = "_payload"
_TEXT = "_text"


@dataclass(frozen=True)
class PayloadField:
    name: str
    kind: str  # one of: text, number, integer, seconds

    def column(self, payload: Column, text: Column) -> Column:
        raw = payload[self.name]
        if self.kind == "text":
            raw = text_of(raw, written(text, self.name))
        elif self.kind == "number":
            raw = finite_or_null(raw)
        elif self.kind == "seconds":
            raw = truncate_to_long(raw)
        return raw.alias(self.name)


@dataclass(frozen=True)
class TopicSpec:
    """The payload layout of one topic and the field that identifies its entity.

    ``ties`` lists the other fields in the order in which they decide between
    records of equal time that have no log position; by default as declared.
    """

    topic: str
    id_field: str
    fields: tuple[PayloadField, ...]
    ties: tuple[str, ...] = ()

    def payload(self, text: Column) -> Column:
        """The payload as a struct of all fields, for :meth:`PayloadField.column`."""
        return parse_object(text, ", ".join(f"`{f.name}`: {_JSON_TYPES[f.kind]}" for f in self.fields))

    def id_value(self, text: Column) -> Column:
        """The entity id alone."""
        return text_of(parse_object(text, f"`{self.id_field}`: variant")[self.id_field], written(text, self.id_field))

    @property
    def field_names(self) -> list[str]:
        return [f.name for f in self.fields]


def decode_records(records: DataFrame, spec: TopicSpec) -> DataFrame:
    """Every record of the spec's topic with its payload decoded.

    Returns ``topic, partition, offset, <payload fields>, ingested_at``; rows
    whose id is NULL are kept (see :func:`decoded_entities`), repeated log
    positions too. Accepts raw log records (value as bytes) and Bronze rows
    (value as text, no log position; partition and offset are then NULL and
    ties between equal record times are not broken by position).
    """
    text = utf8_text("value")
    topic_rows = with_log_position(records).where(F.col("topic") == F.lit(spec.topic)).select(
        "topic", "partition", "offset", "timestamp", "value"
    )
    decoded = spread_narrow_scan(topic_rows, spread_keys(records)).select(
        "topic", "partition", "offset", "timestamp", text.alias(_TEXT), spec.payload(text).alias(_PAYLOAD)
    )
    return decoded.select(
        "topic",
        "partition",
        "offset",
        *[f.column(F.col(_PAYLOAD), F.col(_TEXT)) for f in spec.fields],
        F.col("timestamp").alias("ingested_at"),
    )


def has_log_position(records: DataFrame) -> bool:
    return "partition" in records.columns and "offset" in records.columns


def spread_keys(records: DataFrame) -> list[str]:
    """Columns that spread rows evenly: the log position, or the record time for Bronze rows."""
    return ["partition", "offset"] if has_log_position(records) else ["timestamp"]


def with_log_position(records: DataFrame) -> DataFrame:
    """Add NULL ``partition`` and ``offset`` columns to rows that have no log position."""
    out = records
    if "partition" not in out.columns:
        out = out.withColumn("partition", F.lit(None).cast("int"))
    if "offset" not in out.columns:
        out = out.withColumn("offset", F.lit(None).cast("bigint"))
    return out


def decoded_entities(records: DataFrame, spec: TopicSpec) -> DataFrame:
    """Decoded records that carry an entity id; repeated log positions not removed."""
    return decode_records(records, spec).where(F.col(spec.id_field).isNotNull())


def decode_topic(records: DataFrame, spec: TopicSpec) -> DataFrame:
    """Decoded records with an entity id, one per log position.

    Keeps ``partition`` and ``offset`` so that later steps can break ties on
    the log position. The id filter sits after the dedup, where Catalyst
    cannot push it into the scan, so each payload is parsed once.
    """
    decoded = decode_records(records, spec)
    # Bronze rows carry no log position; Bronze already holds each one once.
    deduped = decoded.dropDuplicates(["partition", "offset"]) if has_log_position(records) else decoded
    return deduped.where(F.col(spec.id_field).isNotNull())


def rejection_reason(value_text: Column, id_value: Column) -> Column:
    """Why a record cannot become a Silver row, NULL when it can.

    ``unparsable``: the value is NULL or not a JSON object. ``missing_key``: an
    object whose id is absent, null, or spelled differently. The object test
    parses the text a second time but only for rejected records.
    """
    return (
        F.when(id_value.isNotNull(), F.lit(None).cast("string"))
        .when(is_json_object(value_text), F.lit("missing_key"))
        .otherwise(F.lit("unparsable"))
    )


def _flag_rejections(rows: DataFrame, text: Column, id_value: Column) -> DataFrame:
    """Each record's rejection reason; the raw text is kept only for rejected records.

    The repeated-position dedup that follows then shuffles the payload of
    rejected records only, and accepted records cross it as a few narrow
    columns.
    """
    reason = rejection_reason(text, id_value)
    flagged = rows.select("topic", "partition", "offset", "timestamp", text.alias("_text"), reason.alias("reason"))
    return flagged.select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        F.when(F.col("reason").isNotNull(), F.col("_text")).alias("value"),
        "reason",
    )


def rejected_records(records: DataFrame, spec: TopicSpec) -> DataFrame:
    """Records of the spec's topic that decoding drops, with the raw value and a reason.

    Returns ``topic, partition, offset, timestamp, value, reason``, one row per
    log position. Together with :func:`decode_topic` this accounts for every
    log position of the topic exactly once.
    """
    text = utf8_text("value")
    id_value = spec.id_value(text)
    topic_rows = with_log_position(records).where(F.col("topic") == F.lit(spec.topic)).select(
        "topic", "partition", "offset", "timestamp", "value"
    )
    flagged = _flag_rejections(spread_narrow_scan(topic_rows, spread_keys(records)), text, id_value)
    deduped = flagged.dropDuplicates(["partition", "offset"]) if has_log_position(records) else flagged
    return deduped.where(F.col("reason").isNotNull())


def rejected_records_by_topic(records: DataFrame, specs: list[TopicSpec]) -> DataFrame:
    """Rejected records of every topic with a spec, in one pass over the log.

    Each record's entity id is decoded with its own topic's id field (a
    one-field parse), so the log is scanned once for all topics. Same columns
    and reasons as :func:`rejected_records`.
    """
    text = utf8_text("value")
    id_value = F.lit(None).cast("string")
    for spec in specs:
        ident = spec.id_value(text)
        id_value = F.when(F.col("topic") == F.lit(spec.topic), ident).otherwise(id_value)
    rows = with_log_position(records).where(F.col("topic").isin([s.topic for s in specs])).select(
        "topic", "partition", "offset", "timestamp", "value"
    )
    flagged = _flag_rejections(spread_narrow_scan(rows, spread_keys(records)), text, id_value)
    positions = ["topic", "partition", "offset"]
    deduped = flagged.dropDuplicates(positions) if has_log_position(records) else flagged
    return deduped.where(F.col("reason").isNotNull())

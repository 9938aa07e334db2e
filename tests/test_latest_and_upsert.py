"""Latest row per key and keyed upserts."""

from __future__ import annotations

import datetime

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerline.operators.latest import latest_per_key, newest_first
from ledgerline.operators.upsert import upsert, upsert_newer_only
from ledgerline.schemas import SILVER_ORDERS
from ledgerline.sources.tables import Buckets, Layer

T0 = datetime.datetime(2026, 3, 29, 0, 45, tzinfo=datetime.timezone.utc)


def _silver(spark, rows):
    return spark.createDataFrame(rows, SILVER_ORDERS)


def _at(hours: float) -> datetime.datetime:
    return T0 + datetime.timedelta(hours=hours)


def _events(spark, rows):
    schema = "order_id string, status string, ingested_at timestamp, partition int, offset bigint"
    return spark.createDataFrame(rows, schema)


def test_ids_that_differ_in_any_character_are_different_orders(spark):
    ids = ["7f", "7F", " 7f", "7f ", "", "７f", "7f\n"]
    rows = [(x, None, None, "PAID" if n % 2 else None, None, None if n == 3 else _at(n % 2)) for n, x in enumerate(ids)]
    out = latest_per_key(_silver(spark, rows), ["order_id"], [F.col("ingested_at").desc()])
    assert sorted(r.order_id for r in out.collect()) == sorted(ids)
    assert out.columns == [f.name for f in SILVER_ORDERS.fields]


def test_latest_state_wins_whatever_the_order_of_arrival(spark):
    states = ["SHIPPED", "PENDING", "COMPLETED", "PAID"]
    minutes = [7, 1, 9, 3]
    rows = [("late", "c1", 8.25, state, 1, _at(m)) for state, m in zip(states, minutes, strict=True)] + [("alone", "c2", 0.0, "PAID", 1, _at(0))]
    for arrived in (rows, rows[::-1]):
        out = latest_per_key(_silver(spark, arrived), ["order_id"], [F.col("ingested_at").desc()])
        assert {r.order_id: r.status for r in out.collect()} == {"late": "COMPLETED", "alone": "PAID"}
        assert out.columns == [f.name for f in SILVER_ORDERS.fields]


def test_empty_and_single_input(spark):
    empty = _silver(spark, [])
    assert latest_per_key(empty, ["order_id"], [F.col("ingested_at").desc()]).count() == 0
    one = _silver(spark, [("only", None, -3.5, "PAID", None, _at(0))])
    assert latest_per_key(one, ["order_id"], [F.col("ingested_at").desc()]).collect()[0].order_id == "only"


def test_ties_break_on_partition_then_offset_and_late_records_lose(spark):
    rows = [
        ("a", "PENDING", _at(1), 0, 10),
        ("a", "CANCELLED", _at(1), 1, 3),  # same time, greater partition wins
        ("b", "PENDING", _at(1), 0, 5),
        ("b", "COMPLETED", _at(1), 0, 6),  # same time and partition, greater offset wins
        ("c", "COMPLETED", _at(5), 0, 1),
        ("c", "PENDING", _at(2), 0, 9),  # a late record at a higher offset loses
        (None, "PENDING", _at(9), 0, 20),  # no key: never a result row
    ]
    out = latest_per_key(_events(spark, rows), ["order_id"], newest_first())
    assert {r.order_id: r.status for r in out.collect()} == {"a": "CANCELLED", "b": "COMPLETED", "c": "COMPLETED"}


def _target(spark):
    return _silver(
        spark,
        [
            ("o1", "c", 1.0, "PENDING", 1, _at(0)),
            ("o2", "c", 2.0, "PENDING", 2, _at(5)),
            ("o2", "c", 2.0, "CANCELLED", 2, _at(6)),
            ("o3", "c", 3.0, "PENDING", 3, _at(0)),
            ("o3", "c", 3.0, "PENDING", 3, _at(0)),
            (None, "c", 4.0, "PENDING", 4, _at(0)),
        ],
    )


def _source(spark):
    return _silver(
        spark,
        [
            ("o1", "c", 1.0, "COMPLETED", 1, _at(3)),
            ("o2", "c", 2.0, "COMPLETED", 2, _at(4)),  # older than the stored rows of o2
            ("o4", "c", 9.0, "PENDING", 9, _at(1)),
        ],
    )


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_upsert_replaces_inserts_and_keeps(spark):
    out = upsert(_target(spark), _source(spark), ["order_id"])
    got = _rows(out)
    ids = [r[0] for r in got]
    assert ids.count("o1") == 1 and ids.count("o2") == 1 and ids.count("o3") == 2 and ids.count(None) == 1
    assert {r[0]: r[3] for r in got if r[0] in ("o1", "o2", "o4")} == {
        "o1": "COMPLETED", "o2": "COMPLETED", "o4": "PENDING"
    }
    assert len(got) == 6


def test_upsert_is_idempotent(spark):
    once = upsert(_target(spark), _source(spark), ["order_id"])
    twice = upsert(once, _source(spark), ["order_id"])
    assert _rows(once) == _rows(twice)


def test_upsert_delete_missing_returns_source(spark):
    out = upsert(_target(spark), _source(spark), ["order_id"], delete_missing=True)
    assert _rows(out) == _rows(_source(spark))


def test_null_safe_keys_replace_every_null_group_row(spark):
    schema = "status string, n bigint"
    target = spark.createDataFrame([(None, 1), (None, 2), ("A", 3), ("REFUNDED", 4)], schema)
    source = spark.createDataFrame([(None, 10), ("A", 30)], schema)
    got = sorted((tuple(r) for r in upsert(target, source, ["status"], null_safe=True).collect()), key=repr)
    assert got == sorted([(None, 10), ("A", 30), ("REFUNDED", 4)], key=repr)
    plain = sorted((tuple(r) for r in upsert(target, source, ["status"]).collect()), key=repr)
    assert len(plain) == 5  # without null-safe matching the NULL group would be inserted again


def test_newer_only_keeps_newer_stored_rows(spark):
    out = upsert_newer_only(_target(spark), _source(spark), ["order_id"], "ingested_at")
    got = _rows(out)
    o2 = [r for r in got if r[0] == "o2"]
    assert sorted(r[3] for r in o2) == ["CANCELLED", "PENDING"]  # both stored rows kept
    assert [r[3] for r in got if r[0] == "o1"] == ["COMPLETED"]
    assert [r[3] for r in got if r[0] == "o4"] == ["PENDING"]
    assert len(got) == 7


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.lists(
        st.tuples(st.sampled_from(["a", "b", "c", "d"]), st.integers(0, 6), st.sampled_from(["P", "C", "X"])),
        min_size=1,
        max_size=12,
    ),
    st.integers(1, 5),
)
def test_newer_only_in_time_ordered_batches_equals_one_pass(spark, events, cut):
    """Applying a feed in time-ordered batches gives the same Silver as applying it at once."""
    rows = [
        (k, "c", float(i), s, 1, _at(t) + datetime.timedelta(microseconds=i)) for i, (k, t, s) in enumerate(events)
    ]
    feed = _silver(spark, rows)
    target = _silver(spark, [("a", "c", 0.0, "P", 1, _at(3)), ("z", "c", 0.0, "P", 1, _at(0))])

    def latest(df):
        return latest_per_key(df, ["order_id"], [F.col("ingested_at").desc()])

    one_pass = upsert_newer_only(target, latest(feed), ["order_id"], "ingested_at")
    early = feed.where(F.col("ingested_at") < F.lit(_at(cut)))
    late = feed.where(F.col("ingested_at") >= F.lit(_at(cut)))
    step = upsert_newer_only(target, latest(early), ["order_id"], "ingested_at")
    step = upsert_newer_only(step, latest(late), ["order_id"], "ingested_at")
    assert _rows(one_pass) == _rows(step)


def test_null_keys_spread_through_the_window_give_the_same_result(spark):
    rows = [(None, "PENDING", _at(i / 100), i % 3, i) for i in range(300)]  # many keyless records
    rows += [("hot", "PENDING", _at(i / 100), i % 3, 1000 + i) for i in range(300)]
    rows += [("hot", "COMPLETED", _at(4), 2, 5000), ("cold", "CANCELLED", _at(1), 0, 6000)]
    df = _events(spark, rows).repartition(5)
    plain = latest_per_key(df, ["order_id"], newest_first())
    spread = latest_per_key(df, ["order_id"], newest_first(), null_keys_by=["partition", "offset"])
    assert _rows(plain) == _rows(spread)
    assert {r.order_id: r.status for r in spread.collect()} == {"hot": "COMPLETED", "cold": "CANCELLED"}


def test_newer_only_join_plan_equals_single_shuffle_plan(spark):
    joins = upsert_newer_only(_target(spark), _source(spark), ["order_id"], "ingested_at")
    window = upsert_newer_only(_target(spark), _source(spark), ["order_id"], "ingested_at", single_shuffle=True)
    assert _rows(joins) == _rows(window)


def test_newer_only_between_tables_in_the_same_buckets_shuffles_nothing(spark, tmp_path, capsys):
    buckets, layer = Buckets("order_id", 3), Layer(spark, str(tmp_path / "owner's silver"))
    target = layer.write_in_buckets(buckets.deal(_target(spark)), buckets)
    source = layer.write_in_buckets(buckets.deal(_source(spark)), buckets)
    out = upsert_newer_only(target, source, ["order_id"], "ingested_at", same_buckets=True)
    out.explain()
    plan = capsys.readouterr().out
    assert "ShuffledHashJoin" in plan and "Exchange" not in plan
    assert _rows(out) == _rows(upsert_newer_only(_target(spark), _source(spark), ["order_id"], "ingested_at"))

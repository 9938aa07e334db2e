"""Layer snapshots, Silver and Gold refreshes, and the quality-gated run."""

from __future__ import annotations

import datetime

import pytest
from support import data_dir, records, ts

from ledgerline.operators.summaries import status_totals
from ledgerline.plans import feeds, refresh
from ledgerline.schemas import GOLD_TOTALS, SILVER_COLUMNS, SILVER_ORDERS
from ledgerline.sources.tables import Layer


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_layer_first_run_and_versions(spark, tmp_path):
    layer = Layer(spark, str(tmp_path / "silver"))
    assert layer.is_first_run() and layer.read() is None
    df = spark.createDataFrame([("a", 1)], "k string, v int")
    first = layer.write(df)
    second = layer.write(df.union(df))
    assert first.endswith("v0000000001") and second.endswith("v0000000002")
    assert layer.read().count() == 2
    staged = layer.stage(df)
    assert layer.read().count() == 2  # a staged snapshot is not visible
    layer.publish(staged)
    assert layer.read().count() == 1


def test_unreadable_layer_raises_instead_of_recreating(spark, tmp_path):
    layer = Layer(spark, str(tmp_path / "silver"))
    broken = tmp_path / "silver" / "v0000000001"
    broken.mkdir(parents=True)
    (broken / "part-0.parquet").write_bytes(b"this is not parquet")  # deliberately corrupted file
    assert not layer.is_first_run()
    with pytest.raises(Exception):
        layer.read().collect()
    with pytest.raises(Exception):
        refresh.refresh_silver(spark, records(spark, []), layer)


def test_silver_refresh_is_idempotent_and_counts_its_stages(spark, tmp_path):
    folder = data_dir("odd")
    recs = feeds.records(spark, folder)
    target = spark.read.parquet(f"{folder}/orders_current.parquet")
    layer = Layer(spark, str(tmp_path / "silver"))
    first = refresh.refresh_silver(spark, recs, layer, target)
    again = refresh.refresh_silver(spark, recs, layer)  # the layer's own output is the target now
    a, b = spark.read.parquet(first.path), spark.read.parquet(again.path)
    assert _rows(a.select(*SILVER_COLUMNS)) == _rows(b.select(*SILVER_COLUMNS))
    assert first.parsed >= first.deduplicated and first.written >= first.deduplicated
    assert first.written == a.count()
    assert first.parsed == feeds.order_events(recs).count()
    assert first.deduplicated == feeds.latest_orders(recs).count()


def test_sales_summary_adds_up_each_status(spark):
    t = datetime.datetime(2026, 6, 1, tzinfo=datetime.timezone.utc)
    rows = [(f"o{i}", "c", i / 4, "PAID" if i % 3 else "SHIPPED", 1, t) for i in range(1, 13)]
    got = {r.status: (r.total_revenue, r.order_count) for r in status_totals(spark.createDataFrame(rows, SILVER_ORDERS)).collect()}
    assert got == {"SHIPPED": (7.5, 4), "PAID": (12.0, 8)}  # 30 and 48 quarters


def test_sales_summary_null_groups_nan_and_exact_cents(spark):
    t = datetime.datetime(2024, 1, 1, tzinfo=datetime.timezone.utc)
    rows = [
        ("o1", "c", 0.1, None, 1, t), ("o2", "c", 0.2, None, 1, t),
        ("o3", "c", None, "X", 1, t), ("o4", "c", float("nan"), "Y", 1, t), ("o5", "c", 1.005, "Y", 1, t),
        (None, "c", 5.0, "Y", 1, t),
    ]
    got = {r.status: (r.total_revenue, r.order_count) for r in status_totals(spark.createDataFrame(rows, SILVER_ORDERS)).collect()}
    assert got == {None: (0.3, 2), "X": (None, 1), "Y": (6.01, 2)}


def _stored_gold(spark):
    old = datetime.datetime(2030, 1, 1, tzinfo=datetime.timezone.utc)  # a stamp from the future
    return spark.createDataFrame(
        [("COMPLETED", 1.0, 1, old), ("REFUNDED", 2.0, 2, old), (None, 3.0, 3, old), (None, None, 4, old)],
        GOLD_TOTALS,
    )


def test_gold_refresh_replaces_deletes_and_stamps_later(spark, tmp_path):
    t = datetime.datetime(2024, 1, 1, tzinfo=datetime.timezone.utc)
    silver = spark.createDataFrame(
        [("o1", "c", 10.0, "COMPLETED", 1, t), ("o2", "c", 5.0, None, 1, t)], SILVER_ORDERS
    )
    gold = Layer(spark, str(tmp_path / "gold"))
    path = refresh.refresh_gold(spark, silver, gold, _stored_gold(spark))
    out = spark.read.parquet(path).collect()
    assert sorted(((r.status, r.total_revenue, r.order_count) for r in out), key=repr) == sorted(
        [("COMPLETED", 10.0, 1), (None, 5.0, 1)], key=repr
    )
    stamps = {r.updated_at for r in out}
    assert len(stamps) == 1 and stamps.pop() > datetime.datetime(2030, 1, 1)


def test_keep_missing_upsert_keeps_absent_statuses(spark):
    from ledgerline.operators.upsert import upsert

    t = datetime.datetime(2024, 1, 1, tzinfo=datetime.timezone.utc)
    silver = spark.createDataFrame([("o1", "c", 10.0, None, 1, t)], SILVER_ORDERS)
    fresh = refresh.gold_totals(silver, None)
    out = upsert(_stored_gold(spark), fresh, ["status"], null_safe=True).collect()
    got = sorted(((r.status, r.total_revenue, r.order_count) for r in out), key=repr)
    assert got == sorted([("COMPLETED", 1.0, 1), ("REFUNDED", 2.0, 2), (None, 10.0, 1)], key=repr)


def _clean_feed(spark):
    # Made-up order events for the test: two orders, one of them updated later.
    vals = [
        '{"order_id": "a", "customer_id": "c1", "amount": 10.0, "status": "PENDING", "created_at": 1781000000.5}',
        '{"order_id": "a", "customer_id": "c1", "amount": 10.0, "status": "COMPLETED", "created_at": 1781000000.5}',
        '{"order_id": "b", "customer_id": "c2", "amount": 20.0, "status": "CANCELLED", "created_at": 1781000001.5}',
    ]
    return records(spark, [{"offset": i, "timestamp": ts(1, i), "value": v} for i, v in enumerate(vals)])


def test_gated_refresh_first_run_builds_both_layers(spark, tmp_path):
    silver, gold = Layer(spark, str(tmp_path / "s")), Layer(spark, str(tmp_path / "g"))
    out = refresh.gated_refresh_run(spark, _clean_feed(spark), silver, gold)
    got = [(r.layer, r.table, r.total_checks, r.passed, r.failed, r.overall_status) for r in out.collect()]
    assert got == [("silver", "orders", 9, 9, 0, "PASS"), ("gold", "daily_sales_summary", 7, 7, 0, "PASS")]
    assert silver.versions() == [1] and gold.versions() == [1]
    assert {r.status for r in gold.read().collect()} == {"COMPLETED", "CANCELLED"}


def test_failing_silver_gate_leaves_gold_untouched(spark, tmp_path):
    silver, gold = Layer(spark, str(tmp_path / "s")), Layer(spark, str(tmp_path / "g"))
    gold.write(_stored_gold(spark))
    bad = records(spark, [{"offset": 0, "timestamp": ts(1), "value": '{"order_id": "x", "status": "UNKNOWN"}'}])
    out = refresh.gated_refresh_run(spark, bad, silver, gold)
    rows = out.collect()
    assert [(r.layer, r.overall_status) for r in rows] == [("silver", "FAIL")]
    assert silver.versions() == []  # the failing snapshot was never published
    assert gold.versions() == [1]


def test_refresh_of_every_topic_gates_each_one(spark, tmp_path):
    from ledgerline import retail
    from ledgerline.operators import quality as q

    recs = feeds.records(spark, data_dir("odd"))
    out = {r.table: r for r in refresh.refresh_topics_run(spark, recs, str(tmp_path)).collect()}
    assert set(out) == {"orders", "payments", "customers", "inventory"}
    assert out["orders"].total_checks == 9 and out["payments"].total_checks == 8
    # A topic is published exactly when its gate passed.
    for topic, row in out.items():
        layer = Layer(spark, str(tmp_path / topic))
        assert (layer.versions() == [1]) == (row.overall_status == "PASS")
    # The summary agrees with running the suite on the topic's latest states directly.
    cust = feeds.current_state(recs, retail.CUSTOMERS).select(*retail.CUSTOMERS.field_names, "ingested_at")
    direct = q.summarize(retail.customer_report(cust), "silver", "customers").first()
    assert (direct.passed, direct.failed) == (out["customers"].passed, out["customers"].failed)

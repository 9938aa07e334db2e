"""The command line: gated refresh and gate exit statuses."""

from __future__ import annotations

from support import records, ts

from ledgerline import cli


def test_refresh_then_gate(spark, tmp_path):
    # Made-up order events for the test.
    vals = [
        '{"order_id": "a", "customer_id": "c1", "amount": 10.0, "status": "COMPLETED", "created_at": 1781000000}',
        '{"order_id": "b", "customer_id": "c2", "amount": 5.5, "status": "PENDING", "created_at": 1781000001}',
    ]
    recs = str(tmp_path / "records")
    records(spark, [{"offset": i, "timestamp": ts(1, i), "value": v} for i, v in enumerate(vals)]).write.parquet(recs)
    for fmt in ("parquet", "orc"):
        layers = ["--silver", str(tmp_path / fmt / "silver"), "--gold", str(tmp_path / fmt / "gold"), "--format", fmt]
        assert cli.main(["refresh", "--records", recs, *layers]) == 0
        assert cli.main(["gate", *layers]) == 0


def test_gate_fails_without_snapshots(spark, tmp_path):
    assert cli.main(["gate", "--silver", str(tmp_path / "s"), "--gold", str(tmp_path / "g")]) == 1


def test_ingest_from_kafka_topics(spark, tmp_path, monkeypatch):
    """The connector isn't installed here, so record files stand in for what it would deliver."""
    inbox = str(tmp_path / "inbox")
    records(spark, [{"offset": i, "timestamp": ts(1), "value": "{}"} for i in range(3)]).write.parquet(inbox)
    asked = []

    def stream(spark, servers, topics):
        asked.append((servers, topics))
        return cli.record_stream(spark, inbox)

    monkeypatch.setattr(cli, "kafka_record_stream", stream)
    bronze = str(tmp_path / "bronze")
    assert cli.main(["ingest", "--kafka", "broker:9092", "--topics", "orders,payments", "--bronze", bronze, "--checkpoint", str(tmp_path / "c")]) == 0
    assert asked == [("broker:9092", ["orders", "payments"])]
    assert spark.read.parquet(bronze).count() == 3

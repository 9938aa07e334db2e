"""Log-health operators on small hand-built logs, checked against brute force."""

from __future__ import annotations

import random

from support import records, ts

from ledgerline.operators import log_health
from ledgerline.retail import TOPICS


def _late_brute_force(rows):
    out = {}
    by_part: dict = {}
    seen = set()
    for r in rows:
        pos = (r["topic"], r["partition"], r["offset"])
        if pos in seen:
            continue
        seen.add(pos)
        by_part.setdefault((r["topic"], r["partition"]), []).append(r)
    for part, rs in by_part.items():
        rs.sort(key=lambda r: r["offset"])
        prior = None
        for r in rs:
            if prior is not None and r["timestamp"] < prior:
                out[(part[0], part[1], r["offset"])] = (prior - r["timestamp"]).total_seconds()
            prior = r["timestamp"] if prior is None else max(prior, r["timestamp"])
    return out


def test_late_records_across_offset_blocks(spark):
    rng = random.Random(7)
    rows = []
    for part in range(3):
        t = 0
        for off in range(0, 200, rng.choice([1, 1, 2])):
            t += rng.randint(0, 5)
            late = rng.random() < 0.1
            stamp = ts(1, 0, 0, 0) if late else ts(1, t // 3600, (t // 60) % 60, t % 60, rng.randint(0, 999_999))
            rows.append({"topic": "orders", "partition": part, "offset": off, "timestamp": stamp})
            if rng.random() < 0.05:  # an exact repeat of the same log position
                rows.append(dict(rows[-1]))
    feed = records(spark, rows)
    expected = _late_brute_force(rows)
    for block in (1, 7, 64, 1 << 20):
        got = {
            (r.topic, r.partition, r.offset): r.lateness_seconds
            for r in log_health.late_records(feed, block_size=block).collect()
        }
        assert set(got) == set(expected), block
        for k, v in expected.items():
            assert abs(got[k] - v) < 1e-6


def test_offset_ranges_and_lag(spark):
    rows = [{"topic": "orders", "partition": 0, "offset": o, "timestamp": ts(1)} for o in (3, 4, 4, 7)]
    rows += [{"topic": "orders", "partition": 1, "offset": o, "timestamp": ts(1)} for o in (0, 1)]
    feed = records(spark, rows)
    got = {(r.topic, r.partition): tuple(r)[2:] for r in log_health.offset_ranges(feed).collect()}
    assert got == {("orders", 0): (3, 7, 3, 2), ("orders", 1): (0, 1, 2, 0)}
    batches = spark.createDataFrame(
        [(0, "orders", 0, 0, 5, ts(1), True), (1, "orders", 0, 5, 8, ts(1), False)],
        "batch_id bigint, topic string, partition int, start_offset bigint, end_offset bigint, "
        "planned_at timestamp, committed boolean",
    )
    lag = {(r.topic, r.partition): (r.log_end, r.committed_end, r.lag) for r in log_health.consumer_lag(feed, batches).collect()}
    assert lag == {("orders", 0): (8, 5, 3), ("orders", 1): (2, 0, 2)}
    pending = sorted(r.offset for r in log_health.uncommitted_records(feed, batches).collect() if r.partition == 0)
    assert pending == [7]


def test_redelivery_and_first_deliveries(spark):
    base = {"topic": "payments", "timestamp": ts(2), "key": "k", "value": '{"payment_id": "p"}'}
    rows = [
        dict(base, partition=1, offset=10),
        dict(base, partition=0, offset=12),  # redelivered in another partition
        dict(base, partition=0, offset=12),  # an exact repeat of the same position
        dict(base, partition=0, offset=15),
        dict(base, partition=2, offset=1, value='{"payment_id": "p" }'),  # different bytes: never merged
        dict(base, partition=2, offset=2, key=None),
        dict(base, partition=2, offset=3, key=None),
        {"topic": "orders", "partition": 0, "offset": 0, "timestamp": ts(2), "value": None},
    ]
    feed = records(spark, rows)
    stats = {r.topic: (r.duplicate_groups, r.extra_records) for r in log_health.redelivery_stats(feed).collect()}
    assert stats == {"payments": (2, 3), "orders": (0, 0)}
    first = sorted((r.partition, r.offset, r.key, r.value) for r in log_health.first_deliveries(feed).collect()
                   if r.topic == "payments")
    assert first == [
        (0, 12, "k", '{"payment_id": "p"}'),
        (2, 1, "k", '{"payment_id": "p" }'),
        (2, 2, None, '{"payment_id": "p"}'),
    ]


def test_decode_health(spark):
    rows = [
        {"topic": "orders", "offset": 0, "timestamp": ts(1), "value": '{"order_id": "a"}'},
        {"topic": "orders", "offset": 1, "timestamp": ts(1), "value": '{"Order_ID": "a"}'},
        {"topic": "orders", "offset": 2, "timestamp": ts(1), "value": "[1]"},
        {"topic": "orders", "offset": 3, "timestamp": ts(1), "value": None},
        {"topic": "inventory", "offset": 0, "timestamp": ts(1), "value": '{"item_id": null, "quantity": NaN}'},
        {"topic": "inventory", "offset": 1, "timestamp": ts(1), "value": '{"item_id": 7}'},
    ]
    got = {r.topic: tuple(r)[1:] for r in log_health.decode_health(records(spark, rows), list(TOPICS.values())).collect()}
    assert got == {"orders": (4, 2, 1, 75.0), "inventory": (2, 0, 1, 50.0)}


def test_hourly_volume_counts_late_records_in_their_own_hour(spark):
    rows = [
        {"topic": "orders", "offset": 0, "timestamp": ts(3, 10, 59, 59, 999_999), "value": "abc", "key": "k"},
        {"topic": "orders", "offset": 1, "timestamp": ts(3, 11, 0, 0), "value": "ü"},
        {"topic": "orders", "offset": 2, "timestamp": ts(3, 9, 30), "value": None},
    ]
    got = {r.hour.hour if r.hour.tzinfo is None else r.hour.hour: tuple(r)[2:]
           for r in log_health.hourly_volume(records(spark, rows)).collect()}
    assert sorted(got.values()) == sorted([(1, 3, 0), (1, 2, 1), (1, 0, 1)])

"""Status transitions and event history, including a key that holds most events."""

from __future__ import annotations

import datetime
import random

import pytest
from support import assert_same, data_dir, records, ts

from ledgerline.operators import history
from ledgerline.operators.history import event_history, state_transitions
from ledgerline.plans import entities, orders

T0 = datetime.datetime(2026, 6, 1, tzinfo=datetime.timezone.utc)
SCHEMA = "order_id string, status string, ingested_at timestamp, partition int, offset bigint"


def _brute_force(rows):
    by_key: dict = {}
    for r in rows:
        by_key.setdefault(r[0], []).append(r)
    counts: dict = {}
    for k, rs in by_key.items():
        rs.sort(key=lambda r: (r[2], r[3], r[4]))
        for a, b in zip(rs, rs[1:]):
            if a[1] != b[1]:
                c = counts.setdefault((a[1], b[1]), [0, set()])
                c[0] += 1
                c[1].add(k)
    return {pair: (n, len(keys)) for pair, (n, keys) in counts.items()}


@pytest.mark.parametrize("settings", [{}, {"spark.sql.exchange.reuse": "false", "spark.sql.adaptive.coalescePartitions.enabled": "false"}])
def test_transitions_with_a_hot_key_split_across_tasks(spark, monkeypatch, settings):
    monkeypatch.setattr(history, "BLOCK_SECONDS", 7)
    for name, value in settings.items():
        spark.conf.set(name, value)
    rng = random.Random(3)
    statuses = ["PENDING", "COMPLETED", "CANCELLED", None, "pending"]
    rows = []
    offset = 0
    for i in range(900):  # one order carries most of the events
        rows.append(("hot", rng.choice(statuses), T0 + datetime.timedelta(seconds=rng.randint(0, 500)), rng.randint(0, 2), offset))
        offset += 1
    for k in range(60):
        for _ in range(rng.randint(1, 4)):
            rows.append((f"o{k}", rng.choice(statuses), T0 + datetime.timedelta(seconds=rng.randint(0, 50)), 0, offset))
            offset += 1
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, SCHEMA).repartition(7)
    got = {(r.from_status, r.to_status): (r.transitions, r.orders) for r in state_transitions(df, "order_id").collect()}
    for name in settings:
        spark.conf.unset(name)
    assert got == _brute_force(rows)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (orders.order_status_transitions, orders.ORDER_STATUS_TRANSITIONS_SQL),
        (orders.order_backlog_by_day, orders.ORDER_BACKLOG_BY_DAY_SQL),
        (entities.customer_profile_history, entities.CUSTOMER_PROFILE_HISTORY_SQL),
        (entities.stockout_periods, entities.STOCKOUT_PERIODS_SQL),
        (entities.orders_with_past_profile, entities.ORDERS_WITH_PAST_PROFILE_SQL),
        (orders.late_state_corrections, orders.LATE_STATE_CORRECTIONS_SQL),
    ],
)
def test_jobs_return_what_their_sql_states(spark, job, sql, folder):
    assert assert_same(job(spark, data_dir(folder)), sql, data_dir(folder)) > 0


def test_periods_of_a_key_with_most_events(spark, monkeypatch):
    """One customer's history spans many blocks, some of them empty; values come back after others."""
    monkeypatch.setattr(history, "BLOCK_SECONDS", 10)
    rng, second = random.Random(4), datetime.timedelta(seconds=1)
    rows = [("hot", T0 + i * second, rng.choice(["x", "x", "y", None])) for i in range(900) if not 200 < i < 300]
    rows += [("cold", T0, "x"), ("cold", T0 + 100 * second, "x")]
    expected, last = [], {}
    for key, time, value in rows:
        if key not in last or last[key][1] != value:
            if key in last:
                expected[last[key][0]][3] = time
            last[key] = (len(expected), value)
            expected.append([key, value, time, None])
    df = spark.createDataFrame(rng.sample(rows, len(rows)), "k string, ingested_at timestamp, v string").repartition(5)
    found = history.state_periods(df, "k", ["v"]).collect()
    utc = datetime.timezone.utc
    got = [[r.k, r.v, r.valid_from.astimezone(utc), r.valid_to and r.valid_to.astimezone(utc)] for r in found]
    assert sorted(got, key=lambda x: (x[0], x[2])) == sorted(expected, key=lambda x: (x[0], x[2]))


def test_history_jobs_agree_with_the_current_state(spark):
    folder = data_dir("sf0.001")
    backlog = orders.order_backlog_by_day(spark, folder).collect()
    last = max(r.day for r in backlog)
    totals = {(r.status, r.order_count, r.total_revenue) for r in orders.revenue_by_status(spark, folder).collect()}
    assert {(r.status, r.order_count, r.total_amount) for r in backlog if r.day == last} == totals
    profiles = entities.customer_profile_history(spark, folder).where("valid_to IS NULL")
    current = entities.customer_profiles_current(spark, folder)
    columns = ["customer_id", "name", "email", "address"]
    assert sorted(map(str, profiles.select(*columns).collect())) == sorted(map(str, current.select(*columns).collect()))
    open_periods = entities.stockout_periods(spark, folder).where("ended_at IS NULL")
    out = entities.out_of_stock_items(spark, folder)
    assert {r.item_id for r in open_periods.collect()} == {r.item_id for r in out.collect()}


def test_backlog_forgets_a_huge_amount_with_its_order(spark):
    day = [datetime.date(2026, 6, d) for d in (1, 2, 3)]
    rows = [(day[0], "a", "PENDING", 1e37), (day[0], "b", "PENDING", 0.1), (day[1], "a", "COMPLETED", None), (day[2], "b", "PENDING", 0.3)]
    found = history.backlog_by_day(spark.createDataFrame(rows, "day date, order_id string, status string, amount double"), "order_id")
    assert sorted(map(tuple, found.collect())) == [
        (day[0], "PENDING", 2, 1e37),
        (day[1], "COMPLETED", 1, None),
        (day[1], "PENDING", 1, 0.1),
        (day[2], "COMPLETED", 1, None),
        (day[2], "PENDING", 1, 0.3),
    ]


def test_history_counts_and_final_state(spark):
    rows = [
        ("a", "PENDING", T0, 0, 1),
        ("a", "PENDING", T0 + datetime.timedelta(hours=1), 0, 2),
        ("a", "COMPLETED", T0 + datetime.timedelta(hours=2), 0, 3),
        ("b", None, T0, 1, 1),
    ]
    events = spark.createDataFrame(rows, SCHEMA)
    latest = spark.createDataFrame([("a", "COMPLETED"), ("b", None)], "order_id string, status string")
    got = {r.order_id: (r.event_count, r.status_count, r.final_status) for r in event_history(events, "order_id", latest).collect()}
    assert got == {"a": (3, 2, "COMPLETED"), "b": (1, 0, None)}


def test_value_at_a_time_for_a_key_with_most_rows(spark, monkeypatch):
    monkeypatch.setattr(history, "BLOCK_SECONDS", 10)
    rng = random.Random(6)
    given = [("hot", t, f"v{t}") for t in sorted(rng.sample(range(5, 400), 60))] + [("other", 7, "w")]
    asked = [(i, "hot", rng.randrange(450)) for i in range(500)] + [(500, "other", 7), (501, "other", 6), (502, None, 9), (503, "hot", None), (504, "new", 1)]
    rows = spark.createDataFrame(asked, "id int, k string, t long").repartition(4)
    values = spark.createDataFrame(given, "k string, since long, v string")
    found = history.with_value_then(rows, "k", "t", values, "since", "then").collect()
    expected = {i: max(((s, v) for g, s, v in given if g == k and t is not None and s <= t), default=(0, None))[1] for i, k, t in asked}
    assert {r.id: r.then and r.then.v for r in found} == expected and len(found) == len(asked)


def test_a_state_delivered_on_time_as_well_is_no_correction(spark, tmp_path):
    # Made-up order events: (offset, order, status, hour of the record time).
    events = [(0, "a", "PENDING", 1), (1, "b", "PENDING", 5), (2, "a", "COMPLETED", 3), (3, "c", "PENDING", 4), (4, "b", "PENDING", 5), (5, "d", "PENDING", 6), (6, "c", "PENDING", 4)]
    rows = [{"offset": o, "timestamp": ts(1, h), "value": f'{{"order_id": "{k}", "status": "{s}"}}'} for o, k, s, h in events]
    records(spark, rows).write.parquet(str(tmp_path / "topic_records.parquet"))
    found = orders.late_state_corrections(spark, str(tmp_path)).collect()
    assert sorted((r.order_id, r.status, r.lateness_seconds) for r in found) == [("a", "COMPLETED", 7200.0), ("c", "PENDING", 3600.0)]

"""The daily run: only new log positions, the same Silver from Bronze every time."""

from __future__ import annotations

import json

import pytest
from support import assert_same, data_dir, records, ts
from ledgerline.plans import daily, feeds
from ledgerline.plans.refresh import gated_refresh_run, refresh_silver
from ledgerline.session import new_run_dir
from ledgerline.sources.tables import Layer, read_table


def order(offset, order_id, status, time, amount=10.0, topic="orders", partition=0):
    """A made-up order event."""
    value = json.dumps({"order_id": order_id, "customer_id": "c", "amount": amount, "status": status, "created_at": 1780300000})
    return {"topic": topic, "partition": partition, "offset": offset, "timestamp": time, "value": value}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (daily.next_day_refresh, daily.NEXT_DAY_REFRESH_SQL),
        (daily.silver_from_bronze, daily.SILVER_FROM_BRONZE_SQL),
        (daily.customer_monthly_revenue, daily.CUSTOMER_MONTHLY_REVENUE_SQL),
    ],
)
def test_jobs_return_what_their_sql_states(spark, job, sql, folder):
    assert assert_same(job(spark, data_dir(folder)), sql, data_dir(folder)) > 0


def test_second_run_takes_only_new_positions_and_a_repeated_run_nothing(spark):
    layers = daily.Layers.under(spark, new_run_dir(spark, "test"))
    first = records(spark, [order(0, "a", "PENDING", ts(1)), order(1, "b", "PENDING", ts(2)), order(1, "b", "PENDING", ts(2))])
    assert daily.take_in(spark, first, layers).count() == 2
    dump = records(
        spark,
        [
            order(1, "b", "CANCELLED", ts(9)),  # known position: ignored, whatever it holds
            order(2, "a", "COMPLETED", ts(3), 12.5),
            order(3, "b", "CANCELLED", ts(2)),  # no later than the stored state
            order(4, "c", "PENDING", ts(4)),
            order(0, "d", "x", ts(4), topic="payments"),
        ],
    )
    changes = sorted(map(tuple, daily.take_in(spark, dump, layers).collect()))
    assert [x[:6] for x in changes] == [("a", "replaced", "PENDING", 10.0, "COMPLETED", 12.5), ("c", "inserted", None, None, "PENDING", 10.0)]
    assert {(r.order_id, r.status) for r in layers.silver.read().collect()} == {("a", "COMPLETED"), ("b", "PENDING"), ("c", "PENDING")}
    assert {(r.status, r.order_count) for r in layers.gold.read().collect()} == {("COMPLETED", 1), ("PENDING", 2)}
    assert spark.read.parquet(layers.bronze).count() == 6
    assert [tuple(r) for r in layers.delivered.read().orderBy("topic").collect()] == [("orders", 0, 0, 5), ("payments", 0, 0, 1)]

    versions = layers.silver.versions()
    assert daily.take_in(spark, dump, layers).count() == 0
    assert layers.silver.versions() == versions and spark.read.parquet(layers.bronze).count() == 6


def test_a_run_that_stopped_before_its_commit_is_repeated_without_doubles(spark, monkeypatch):
    layers = daily.Layers.under(spark, new_run_dir(spark, "test"))
    feed = records(spark, [order(0, "a", "PENDING", ts(1)), order(1, "b", "PENDING", ts(2))])

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(daily, "refresh_gold", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            daily.take_in(spark, feed, layers)
    daily.take_in(spark, feed, layers)
    assert spark.read.parquet(layers.bronze).count() == 2
    assert layers.silver.read().count() == 2
    assert layers.gold.read().first().order_count == 2


def test_layers_in_another_format_are_read_back_in_it(spark):
    assert_same(daily.silver_from_bronze(spark, data_dir("sf0.001"), "orc"), daily.SILVER_FROM_BRONZE_SQL, data_dir("sf0.001"))
    run = new_run_dir(spark, "test")
    silver, gold = Layer(spark, f"{run}/silver", "orc"), Layer(spark, f"{run}/gold", "orc")
    day = [[order(0, "a", "PENDING", ts(1))], [order(1, "a", "COMPLETED", ts(2)), order(2, "b", "PENDING", ts(2))]]
    refresh_silver(spark, records(spark, day[0]), silver)
    report = gated_refresh_run(spark, records(spark, day[1]), silver, gold)
    assert [r.overall_status for r in report.collect()] == ["PASS", "PASS"]
    assert {(r.order_id, r.status) for r in spark.read.orc(silver.current_path()).collect()} == {("a", "COMPLETED"), ("b", "PENDING")}
    assert {r.status for r in spark.read.orc(gold.current_path()).collect()} == {"COMPLETED", "PENDING"}


def test_next_dump_leaves_other_orders_as_they_were(spark):
    """The changes, laid over the first day's Silver, are the second day's Silver."""
    folder = data_dir("sf0.001")
    layers = daily.Layers.under(spark, new_run_dir(spark, "test"))
    daily.take_in(spark, feeds.records(spark, folder), layers)
    before = {r.order_id: tuple(r) for r in layers.silver.read().collect()}
    changed = {r.order_id for r in daily.take_in(spark, read_table(spark, folder, feeds.NEXT_RECORDS), layers).collect()}
    after = {r.order_id: tuple(r) for r in layers.silver.read().collect()}
    assert {k: v for k, v in after.items() if k not in changed} == {k: v for k, v in before.items() if k not in changed}
    assert set(after) == set(before) | changed

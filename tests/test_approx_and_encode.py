"""Approximate summaries against exact answers, and the order-event encoding round trip."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F
from support import data_dir, records, ts

from ledgerline.operators.decode import decode_topic
from ledgerline.operators.sketches import approx_quantiles, hot_keys
from ledgerline.plans import feeds, log, orders
from ledgerline.retail import ORDERS
from ledgerline.sources.tables import read_table


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_distinct_customer_estimates_within_five_percent(spark, dataset):
    folder = data_dir(dataset)
    latest = feeds.latest_orders(feeds.records(spark, folder))
    exact = {
        r.status: (r.n, r.d)
        for r in latest.groupBy("status")
        .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("customer_id").alias("d"))
        .collect()
    }
    got = {r.status: r for r in orders.approx_distinct_customers_by_status(spark, folder).collect()}
    assert set(got) == set(exact)
    for status, (n, d) in exact.items():
        assert got[status].order_count == n
        assert abs(got[status].estimated_customers - d) <= 0.05 * d


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_quantiles_are_group_values_of_the_right_rank(spark, dataset):
    folder = data_dir(dataset)
    latest = feeds.latest_orders(feeds.records(spark, folder))
    values: dict = {}
    for r in latest.select("status", "amount").collect():
        if r.amount is not None:
            values.setdefault(r.status, []).append(r.amount)
    got = {r.status: r for r in orders.amount_quantiles_by_status(spark, folder).collect()}
    assert set(got) == set(values)
    for status, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[status].n == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = getattr(got[status], col)
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks, f"{v} is not a value of group {status}"
            assert min(abs(r - target) for r in ranks) <= max(0.01 * n, 1)


def test_quantiles_skip_groups_without_amounts(spark):
    df = spark.createDataFrame([("A", None), ("B", 1.0), ("B", 3.0), (None, 2.0)], "status string, amount double")
    got = {r.status: (r.n, r.p50) for r in approx_quantiles(df, ["status"], "amount").collect()}
    assert got == {"B": (2, 1.0), None: (1, 2.0)}


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_hot_keys_report_every_key_over_one_percent(spark, dataset):
    folder = data_dir(dataset)
    recs = feeds.records(spark, folder).dropDuplicates(["topic", "partition", "offset"])
    counts: dict = {}
    totals: dict = {}
    for r in recs.select("topic", "key").collect():
        totals[r.topic] = totals.get(r.topic, 0) + 1
        if r.key is not None:
            k = (r.topic, bytes(r.key).decode("utf-8", "replace"))
            counts[k] = counts.get(k, 0) + 1
    got = {(r.topic, r.key): r for r in log.approx_top_keys(spark, folder).collect()}
    for (topic, key), n in counts.items():
        share = n / totals[topic]
        if share >= 0.01:
            assert (topic, key) in got
        if share < 0.005:
            assert (topic, key) not in got
    for (topic, key), r in got.items():
        assert abs(r.estimated_count - counts[(topic, key)]) <= 0.001 * totals[topic]
        assert r.share == pytest.approx(r.estimated_count / totals[topic])


def test_hot_keys_never_report_null_keys(spark):
    rows = [{"topic": "orders", "offset": i, "timestamp": ts(1), "key": None if i % 2 else "k"} for i in range(10)]
    got = [(r.key, r.estimated_count, r.share) for r in hot_keys(records(spark, rows)).collect()]
    assert got == [("k", 5.0, 0.5)]


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_encoded_orders_decode_back_to_the_same_fields(spark, dataset):
    folder = data_dir(dataset)
    silver = read_table(spark, folder, feeds.SILVER)
    encoded = log.encode_order_events(spark, folder)
    assert encoded.count() == silver.count()
    assert encoded.where("topic <> 'orders' OR key IS NOT NULL").count() == 0
    # Put the encoded events back into record form and decode them with the feed's rules.
    as_records = encoded.selectExpr(
        "CAST(NULL AS BINARY) AS key", "CAST(value AS BINARY) AS value", "topic",
        "0 AS partition", "monotonically_increasing_id() AS offset", "timestamp", "0 AS timestampType",
    )
    back = decode_topic(as_records, ORDERS).select(*ORDERS.field_names, "ingested_at")

    def key(row):
        return tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in row)

    original = sorted(
        (key((r.order_id, r.customer_id, None if r.amount is not None and math.isnan(r.amount) else r.amount,
              r.status, r.created_at, r.ingested_at)) for r in silver.collect() if r.order_id is not None),
        key=repr,
    )
    decoded = sorted((key(tuple(r)) for r in back.collect()), key=repr)
    assert decoded == original


def test_encoded_events_written_by_topic_read_back(spark, tmp_path):
    from ledgerline.sources.sinks import write_event_files

    folder = data_dir("sf0.001")
    encoded = log.encode_order_events(spark, folder)
    path = str(tmp_path / "events")
    write_event_files(encoded, path)
    back = spark.read.parquet(path)
    assert back.count() == encoded.count()
    assert [r.topic for r in back.select("topic").distinct().collect()] == ["orders"]
    assert sorted(r.value for r in back.collect()) == sorted(r.value for r in encoded.collect())

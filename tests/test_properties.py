"""Properties: results do not depend on partitioning, re-running changes nothing, counts add up."""

from __future__ import annotations

import datetime

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerline.operators.latest import latest_per_key, newest_first
from ledgerline.operators.summaries import status_totals
from ledgerline.operators.upsert import upsert
from ledgerline.plans import feeds
from ledgerline.schemas import SILVER_ORDERS
from support import data_dir

T0 = datetime.datetime(2026, 6, 1, tzinfo=datetime.timezone.utc)
EVENT = "order_id string, customer_id string, amount double, status string, created_at bigint, " \
        "ingested_at timestamp, partition int, offset bigint"

events_strategy = st.lists(
    st.tuples(
        st.sampled_from(["a", "b", "c", "d", "e", None]),
        st.one_of(st.none(), st.floats(min_value=-500, max_value=500, allow_nan=False).map(lambda x: round(x, 3))),
        st.sampled_from(["PENDING", "COMPLETED", "CANCELLED", "completed", None]),
        st.integers(0, 20),
        st.integers(0, 2),
    ),
    min_size=1,
    max_size=25,
)


def _frame(spark, events):
    rows = [
        (k, "c", amount, status, 1_781_000_000, T0 + datetime.timedelta(minutes=t), part, i)
        for i, (k, amount, status, t, part) in enumerate(events)
    ]
    return spark.createDataFrame(rows, EVENT)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(events_strategy, st.integers(1, 6))
def test_latest_and_totals_do_not_depend_on_partitioning(spark, events, parts):
    df = _frame(spark, events)
    spread = df.repartition(parts)
    a = latest_per_key(df.coalesce(1), ["order_id"], newest_first())
    b = latest_per_key(spread, ["order_id"], newest_first())
    assert _rows(a) == _rows(b)
    assert _rows(status_totals(a)) == _rows(status_totals(b))
    # Applying the rule to its own output changes nothing.
    assert _rows(latest_per_key(b, ["order_id"], newest_first())) == _rows(b)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(events_strategy)
def test_gold_counts_add_up_to_silver(spark, events):
    latest = latest_per_key(_frame(spark, events), ["order_id"], newest_first()).select(
        *[f.name for f in SILVER_ORDERS.fields]
    )
    totals = status_totals(latest)
    assert (totals.agg(F.sum("order_count")).first()[0] or 0) == latest.count()


def test_refresh_twice_changes_nothing_and_counts_add_up(spark):
    folder = data_dir("sf0.001")
    recs = feeds.records(spark, folder)
    source = feeds.latest_orders(recs)
    target = spark.read.parquet(f"{folder}/orders_current.parquet")
    once = upsert(target, source, ["order_id"])
    twice = upsert(once, source, ["order_id"])
    assert _rows(once) == _rows(twice)
    totals = status_totals(source)
    assert totals.agg(F.sum("order_count")).first()[0] == source.count()
    distinct_ids = feeds.order_events(recs).select("order_id").distinct().count()
    assert source.count() == distinct_ids

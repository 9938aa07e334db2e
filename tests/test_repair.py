"""Quarantine with reasons, and the replay of repaired records."""

from __future__ import annotations

import json
import re

import pytest
from support import assert_same, data_dir, records, ts

from ledgerline import retail
from ledgerline.plans import feeds, orders, repair
from ledgerline.plans.refresh import refresh_silver_orders
from ledgerline.schemas import SILVER_COLUMNS, SILVER_ORDERS
from ledgerline.session import new_run_dir
from ledgerline.sources.tables import Layer, read_table


def layers(spark, *names):
    run = new_run_dir(spark, "test")
    return [Layer(spark, f"{run}/{x}") for x in names]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_rejected_rows_and_published_rows_are_the_new_silver(spark, folder):
    folder = data_dir(folder)
    silver, gold, quarantine = layers(spark, "silver", "gold", "quarantine")
    target = read_table(spark, folder, feeds.SILVER)
    rejected = repair.quarantining_refresh(spark, feeds.records(spark, folder), silver, gold, quarantine, target)
    assert assert_same(rejected, repair.REFRESH_WITH_QUARANTINE_SQL, folder) > 0
    together = silver.read().select(*SILVER_COLUMNS).unionByName(rejected.select(*SILVER_COLUMNS))
    assert sorted(map(str, together.collect())) == sorted(map(str, refresh_silver_orders(spark, folder).select(*SILVER_COLUMNS).collect()))
    assert all(r.passed for r in retail.silver_report(silver.read()).collect())
    assert sum(r.order_count for r in gold.read().collect()) == silver.read().count()


def test_reasons_of_repeated_orders(spark):
    def row(order_id, day, status="PENDING", amount=1.0):
        return (order_id, "c", amount, status, 1, ts(day))

    rows = [
        row("repeat", 2), row("repeat", 2), row("repeat", 1),
        row("tie", 2), row("tie", 2, "COMPLETED"), row("tie", 1),
        row("once", 1, amount=float("nan")), row("bad", 1, "pending", -1.0), row(None, 1), row(None, 1, None, None),
    ]
    (table,) = layers(spark, "silver")
    table.write(spark.createDataFrame(rows, SILVER_ORDERS).repartition(3))
    found = sorted((str(r.order_id), r.reasons) for r in repair.order_faults(table.read()).collect())
    assert found == [
        ("None", "null_order_id"), ("None", "null_order_id,null_amount,null_status"), ("bad", "negative_amount,unknown_status"),
        ("once", ""), ("repeat", ""), ("repeat", "duplicate"), ("repeat", "duplicate"),
        ("tie", "duplicate"), ("tie", "duplicate"), ("tie", "duplicate"),
    ]


def test_nothing_is_published_without_a_clean_row(spark):
    feed = records(spark, [{"offset": 0, "timestamp": ts(1), "value": '{"order_id": "a"}'}])
    silver, gold, quarantine = layers(spark, "silver", "gold", "quarantine")
    rejected = repair.quarantining_refresh(spark, feed, silver, gold, quarantine).collect()
    assert [r.reasons for r in rejected] == ["null_customer_id,null_amount,null_status"]
    assert silver.read() is None and gold.read() is None


def test_replay_repairs_only_a_misspelled_id_or_an_array(spark):
    # Made-up damaged events: what was sent, and the order id that a repair finds.
    cases = [
        ('{"Order_ID": "a", "status": "PENDING", "amount": NaN}', "a"),
        (' [ {"ORDER_ID": "a", "status": "COMPLETED", "Amount": 3, "amount": 2.5} ] ', "a"),
        ('[{"order_id": 12.00}]', "12.0"),
        ('[{"order_id": "x"}, {}]', None),
        ('[[{"order_id": "x"}]]', None),
        ('{"Order_ID": "x", "order_ID": "y"}', None),
        ('{"order_id": null, "Order_id": "x"}', None),
        ('{"Order_ID": true}', None),
        ('{"orderid": "x"}', None),
        ('{"Order_ID": "x"', None),
        ("[]", None),
        (None, None),
        ('{"Order_ID": "old"}', "old"),
        ('{"Order_ID": "new"}', "new"),
        ('{"order_id": "fine"}', None),  # never rejected
    ]
    feed = records(spark, [{"offset": i, "timestamp": ts(3, 0, i), "value": v} for i, (v, _) in enumerate(cases)])
    stored = [("old", "c", 1.0, "PENDING", 1, ts(9)), ("new", "c", 1.0, "PENDING", 1, ts(1)), ("new", "c", 1.0, "PENDING", 1, ts(2))]
    silver, quarantine = layers(spark, "silver", "quarantine")
    found = repair.replay(feed, spark.createDataFrame(stored, SILVER_ORDERS), silver, quarantine).orderBy("offset").collect()
    assert {r.offset: r.order_id for r in found} == {i: x for i, (_, x) in enumerate(cases) if x is not None}
    assert [r.order_id for r in found if r.applied] == ["a", "12.0", "new"]
    assert (found[1].status, found[1].amount) == ("COMPLETED", 2.5)
    assert sorted((r.order_id, r.status) for r in silver.read().collect()) == [("12.0", None), ("a", "COMPLETED"), ("new", None), ("old", "PENDING")]
    assert sorted(r.offset for r in quarantine.read().collect()) == list(range(3, 12))


def test_replay_of_the_stored_tables(spark):
    """Every repaired record, by reading the rejected payloads in Python."""
    folder = data_dir("odd")
    expected = set()
    for r in orders.quarantine_rejected_records(spark, folder).collect():
        try:
            value = json.loads(r.value or "")
        except ValueError:
            continue
        value = value[0] if isinstance(value, list) and len(value) == 1 else value
        names = [k for k in value if re.fullmatch("order_id", k, re.IGNORECASE)] if isinstance(value, dict) else []
        if len(names) == 1 and isinstance(value[names[0]], str):
            expected.add((r.partition, r.offset, value[names[0]]))
    found = repair.replay_quarantined_orders(spark, folder).collect()
    assert {(r.partition, r.offset, r.order_id) for r in found} == expected and expected
    applied = [r.order_id for r in found if r.applied]
    assert len(applied) == len(set(applied))

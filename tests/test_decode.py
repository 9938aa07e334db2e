"""Payload decoding rules, one case per kind of payload."""

from __future__ import annotations

from support import records, ts

from ledgerline.functions import is_json_object, to_cents, utf8_text
from ledgerline.operators.decode import decode_records, decode_topic, rejected_records
from ledgerline.retail import INVENTORY, ORDERS

# Made-up order payloads for the test, each exercising one decoding rule.
CASES = [
    ('{"order_id": "o1", "customer_id": "c1", "amount": 10.5, "status": "PENDING", "created_at": 1781742996.9}',
     ("o1", "c1", 10.5, "PENDING", 1781742996)),
    ('{"order_id": "o2", "amount": "1.5", "created_at": "1781742996"}', ("o2", None, None, None, None)),
    ('{"order_id": "o3", "amount": NaN, "created_at": -1.5}', ("o3", None, None, None, -1)),
    ('{"order_id": "o4", "amount": Infinity}', ("o4", None, None, None, None)),
    ('{"order_id": "o5", "customer_id": 12345, "status": " pending "}', ("o5", "12345", None, " pending ", None)),
    ('{"order_id": "", "extra": {"note": "x"}}', ("", None, None, None, None)),
    ('{"Order_ID": "o7", "amount": 1}', None),
    ('{"ORDER_ID": "o8"}', None),
    ('{"order_id": null}', None),
    ("{}", None),
    ("null", None),
    ('[{"order_id": "o9"}]', None),
    ('{"order_id": "o10"', None),
    ("plain text", None),
    ("", None),
    (None, None),
    ('{"order_id": "c"}]garbage', None),
    ('{"order_id": "c"} ]', None),
    ('{"order_id": "c"}],"more":[{}', None),
    ('{"order_id": "}]", "status": "COMPLETED"}', ("}]", None, None, "COMPLETED", None)),
    ('{"order_id": 12.00, "customer_id": 1.50, "status": 1e2}', ("12.0", "1.5", None, "100.0", None)),
    ('{"order_id": 12345678901234567890123456789012345678901234567890}', ("12345678901234567890123456789012345678901234567890", None, None, None, None)),
    ('{"order_id": 0.1234567890123456789, "customer_id": true, "status": ["x"]}', ("0.12345678901234568", None, None, None, None)),
]


def _feed(spark):
    rows = [
        {"offset": i, "timestamp": ts(1, 0, i), "value": v, "partition": 0}
        for i, (v, _) in enumerate(CASES)
    ]
    return records(spark, rows)


def test_decode_cases(spark):
    got = {
        r.offset: (r.order_id, r.customer_id, r.amount, r.status, r.created_at)
        for r in decode_topic(_feed(spark), ORDERS).collect()
    }
    expected = {i: e for i, (_, e) in enumerate(CASES) if e is not None}
    assert got == expected


def test_rejections_account_for_every_record(spark):
    feed = _feed(spark)
    rejected = {r.offset: r.reason for r in rejected_records(feed, ORDERS).collect()}
    accepted = {r.offset for r in decode_topic(feed, ORDERS).collect()}
    assert accepted.isdisjoint(rejected)
    assert accepted | set(rejected) == set(range(len(CASES)))
    reasons = {i: rejected[i] for i in rejected}
    assert reasons[6] == "missing_key" and reasons[8] == "missing_key" and reasons[9] == "missing_key"
    for i in (10, 11, 12, 13, 14, 15, 16, 17, 18):
        assert reasons[i] == "unparsable"


def test_repeated_log_positions_count_once(spark):
    v = '{"order_id": "a", "amount": 1}'
    feed = records(
        spark,
        [
            {"offset": 1, "timestamp": ts(1), "value": v},
            {"offset": 1, "timestamp": ts(1), "value": v},
            {"offset": 2, "timestamp": ts(1), "value": v},
        ],
    )
    assert decode_topic(feed, ORDERS).count() == 2
    assert decode_records(feed, ORDERS).count() == 3


def test_topic_filter(spark):
    # A payment names an order id too; it must never become an order.
    feed = records(
        spark,
        [
            {"topic": "payments", "offset": 0, "timestamp": ts(1), "value": '{"order_id": "a", "payment_id": "p"}'},
            {"topic": "orders", "offset": 0, "timestamp": ts(1), "value": '{"order_id": "b"}'},
        ],
    )
    assert [r.order_id for r in decode_topic(feed, ORDERS).collect()] == ["b"]


def test_integer_fields_reject_fractions_and_text(spark):
    payloads = ['{"item_id": "i", "quantity": 12}', '{"item_id": "i", "quantity": 12.0}',
                '{"item_id": "i", "quantity": "12"}', '{"item_id": "i", "quantity": 1e2}',
                '{"item_id": "i", "quantity": -3}', '{"item_id": "i", "quantity": 99999999999999999999}']
    feed = records(spark, [{"topic": "inventory", "offset": i, "timestamp": ts(1), "value": p}
                           for i, p in enumerate(payloads)])
    got = {r.offset: r.quantity for r in decode_records(feed, INVENTORY).collect()}
    assert got == {0: 12, 1: None, 2: None, 3: None, 4: -3, 5: None}


def test_utf8_replacement_matches_python(spark):
    samples = [b"abc", b"\xff", b"a\xc3", b"\xe2\x82x", b"\xf0\x9f\x98", b"\xed\xa0\x80", b"ok\xe9t\xe9", b"", None]
    df = spark.createDataFrame([(b,) for b in samples], "b binary")
    got = [r.s for r in df.select(utf8_text("b").alias("s")).collect()]
    assert got == [None if b is None else b.decode("utf-8", "replace") for b in samples]


def test_is_json_object(spark):
    texts = ['{"a": NaN}', "{}", "[]", "null", '"s"', "12", "{", "", None, '{"a": [1, {"b": 2}]}']
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.o for r in df.select(is_json_object("t").alias("o")).collect()]
    assert got == [True, True, False, False, False, False, False, False, False, True]


def test_cents_round_shortest_decimal_half_away_from_zero(spark):
    values = [1.005, 2.675, -0.005, 0.125, 0.1 + 0.2, 38084003.32, float("nan"), float("inf"), None]
    df = spark.createDataFrame([(v,) for v in values], "a double")
    got = [None if r.c is None else str(r.c) for r in df.select(to_cents("a").alias("c")).collect()]
    assert got == ["1.01", "2.68", "-0.01", "0.13", "0.30", "38084003.32", None, None, None]


def test_decoded_frame_pushes_topic_filter_and_has_no_python(spark, tmp_path, capsys):
    feed = _feed(spark)
    path = str(tmp_path / "records")
    feed.write.parquet(path)
    capsys.readouterr()
    decode_topic(spark.read.parquet(path), ORDERS).explain()
    plan = capsys.readouterr().out
    assert "EqualTo(topic,orders)" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan

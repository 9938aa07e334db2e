"""Data-quality checks, suites, rollups and the gate."""

from __future__ import annotations

import pytest
from support import data_dir

from ledgerline import retail
from ledgerline.operators import quality as q
from ledgerline.plans.checks import dq_row_consistency

ORDER = "order_id string, customer_id string, amount double, status string, created_at bigint"


def _clean(spark):
    """Six orders of two customers, made from their number."""
    return spark.range(6).selectExpr(
        "concat('o', id) AS order_id",
        "concat('c', id % 2) AS customer_id",
        "12.5D * id + 3 AS amount",
        "IF(id < 4, 'COMPLETED', 'PENDING') AS status",
        "1780000000 + 60 * id AS created_at",
    )


def _nulls(spark):
    """The same without the id of one order and without the customers of two."""
    return _clean(spark).selectExpr(
        "nullif(order_id, 'o4') AS order_id", "IF(amount > 50, NULL, customer_id) AS customer_id", "amount", "status", "created_at"
    )


def _duplicates(spark):
    """The same with its last order sent again."""
    return _clean(spark).union(_clean(spark).where("order_id = 'o5'"))


def _narrow(spark, rows):
    return spark.createDataFrame(rows, "order_id string, amount double")


def _one(df, checks):
    rows = q.run_checks(df, checks).collect()
    return {r.check_name: r for r in rows}


def test_not_empty(spark):
    assert _one(_clean(spark), [q.not_empty("t")])["t_not_empty"].passed
    assert _one(_clean(spark), [q.not_empty("t", 3)])["t_not_empty"].passed
    assert not _one(_clean(spark), [q.not_empty("t", 10)])["t_not_empty"].passed
    r = _one(_narrow(spark, []), [q.not_empty("t")])["t_not_empty"]
    assert not r.passed and r.metric_value == 0


def test_no_nulls(spark):
    clean = _one(_clean(spark), q.no_nulls(_clean(spark), "t", ["order_id", "customer_id"]))
    assert all(r.passed for r in clean.values())
    df = _nulls(spark)
    got = _one(df, q.no_nulls(df, "t", ["order_id", "customer_id", "missing"]))
    assert not got["t_order_id_no_nulls"].passed
    assert got["t_order_id_no_nulls"].metric_value == pytest.approx(100 / 6)
    assert got["t_customer_id_no_nulls"].metric_value == pytest.approx(100 / 3)
    assert not got["t_missing_no_nulls"].passed and got["t_missing_no_nulls"].metric_value == 0
    assert "does not exist" in got["t_missing_no_nulls"].message
    empty = _narrow(spark, [])
    assert _one(empty, q.no_nulls(empty, "t", ["amount"]))["t_amount_no_nulls"].metric_value == 0


def test_nan_and_empty_text_are_not_null(spark):
    df = spark.createDataFrame([("", float("nan"))], "s string, d double")
    got = _one(df, q.no_nulls(df, "t", ["s", "d"]))
    assert got["t_s_no_nulls"].passed and got["t_d_no_nulls"].passed


def test_no_duplicates(spark):
    assert _one(_clean(spark), [q.no_duplicates(_clean(spark), "t", ["order_id"])])[
        "t_no_duplicates_on_order_id"
    ].metric_value == 0
    d = _duplicates(spark)
    r = _one(d, [q.no_duplicates(d, "t", ["order_id"])])["t_no_duplicates_on_order_id"]
    assert not r.passed and r.metric_value == 1
    triple = spark.createDataFrame([(None, 1), (None, 1), (None, 2), ("a", 1)], "k string, v int")
    r = _one(triple, [q.no_duplicates(triple, "t", ["k"])])["t_no_duplicates_on_k"]
    assert r.metric_value == 2  # NULL keys equal each other: three rows, one value
    r = _one(triple, [q.no_duplicates(triple, "t", ["k", "v"])])["t_no_duplicates_on_k_v"]
    assert r.metric_value == 1
    r = _one(triple, [q.no_duplicates(triple, "t", ["nope"])])
    assert not r["t_no_duplicates_on_nope"].passed


def test_value_range(spark):
    assert _one(_clean(spark), [q.value_range(_clean(spark), "t", "amount", 0)])["t_amount_in_range"].passed
    neg = _narrow(spark, [("a", -50.0), ("b", 100.0)])
    r = _one(neg, [q.value_range(neg, "t", "amount", 0)])["t_amount_in_range"]
    assert not r.passed and r.metric_value == 1
    # Two-sided ranges count rows below OR above the bounds.
    mixed = _narrow(spark, [("a", -1.0), ("b", 5.0), ("c", 500_000.0), ("d", None), ("e", float("nan"))])
    r = _one(mixed, [q.value_range(mixed, "t", "amount", 0, 400_000)])["t_amount_in_range"]
    assert r.metric_value == 3  # -1, 500000 and NaN (above every number); NULL never counts
    r = _one(mixed, [q.value_range(mixed, "t", "amount", 0)])["t_amount_in_range"]
    assert r.metric_value == 1
    with pytest.raises(ValueError):
        q.value_range(mixed, "t", "amount")
    with pytest.raises(ValueError):
        q.value_range(mixed, "t", "amount", 5, 1)
    assert not _one(mixed, [q.value_range(mixed, "t", "zzz", 0)])["t_zzz_in_range"].passed


def test_expected_columns(spark):
    df = _clean(spark)
    assert _one(df, [q.expected_columns(df, "t", ["order_id", "amount"])])["t_schema_check"].passed
    r = _one(df, [q.expected_columns(df, "t", ["order_id", "x", "y", "x"])])["t_schema_check"]
    assert not r.passed and r.metric_value == 2
    r = _one(df, [q.expected_columns(df, "t", ["Order_ID"])])["t_schema_check"]
    assert r.metric_value == 1  # names are case-sensitive


def test_allowed_values(spark):
    df = _clean(spark)
    assert _one(df, [q.allowed_values(df, "t", "status", retail.ORDER_STATUSES)])["t_status_allowed_values"].passed
    r = _one(df, [q.allowed_values(df, "t", "status", ["COMPLETED"])])["t_status_allowed_values"]
    assert not r.passed and r.metric_value == 2
    odd = spark.createDataFrame([("completed",), (None,), (" PENDING",)], "status string")
    r = _one(odd, [q.allowed_values(odd, "t", "status", retail.ORDER_STATUSES)])["t_status_allowed_values"]
    assert r.metric_value == 2


def test_row_consistency(spark):
    orders = _clean(spark)
    r = q.row_consistency(orders, orders, "a", "b").collect()[0]
    assert r.passed and r.metric_value == 0 and r.check_name == "a_to_b_row_consistency"
    r = q.row_consistency(orders, orders.limit(3), "a", "b", 50.0).collect()[0]
    assert r.passed
    r = q.row_consistency(orders, orders.limit(2), "a", "b", 5.0).collect()[0]
    assert not r.passed and r.metric_value == pytest.approx(200 / 3)
    r = q.row_consistency(_narrow(spark, []), orders, "a", "b").collect()[0]
    assert r.passed and r.severity == "WARN" and r.metric_value == 0


def test_summary_blocks_only_on_error(spark):
    schema = "check_name string, passed boolean, metric_value double, threshold double, severity string, message string"
    ok = spark.createDataFrame([("a", True, 0.0, 0.0, "ERROR", None)], schema)
    warn = spark.createDataFrame([("a", True, 0.0, 0.0, "ERROR", None), ("b", False, 1.0, 0.0, "WARN", None)], schema)
    bad = spark.createDataFrame([("a", False, 1.0, 0.0, "ERROR", None), ("b", True, 0.0, 0.0, "ERROR", None)], schema)
    empty = spark.createDataFrame([], schema)
    assert q.summarize(ok, "silver", "orders").collect()[0].overall_status == "PASS"
    w = q.summarize(warn, "silver", "orders").collect()[0]
    assert w.overall_status == "PASS" and w.failed == 1
    b = q.summarize(bad, "silver", "orders").collect()[0]
    assert b.overall_status == "FAIL" and b.failed == 1 and b.total_checks == 2
    assert q.summarize(empty, "silver", "orders").collect()[0].overall_status == "PASS"
    assert q.gate(q.summarize(ok, "s", "o").unionByName(q.summarize(warn, "g", "d")))
    assert not q.gate(q.summarize(ok, "s", "o").unionByName(q.summarize(bad, "g", "d")))


def test_silver_suite_has_nine_checks_and_one_scan(spark, tmp_path, capsys):
    path = str(tmp_path / "silver")
    _clean(spark).write.parquet(path)
    report = retail.silver_report(spark.read.parquet(path))
    capsys.readouterr()
    report.explain()
    plan = capsys.readouterr().out
    assert plan.count("Scan parquet") == 1
    names = [r.check_name for r in report.collect()]
    assert len(names) == 9 and "silver_orders_no_duplicates_on_order_id" in names


def test_suite_survives_missing_columns(spark):
    narrow = _narrow(spark, [("a", 1.0)])
    rows = {r.check_name: r for r in retail.silver_report(narrow).collect()}
    assert len(rows) == 9
    assert rows["silver_orders_schema_check"].metric_value == 4
    assert not rows["silver_orders_status_allowed_values"].passed
    assert rows["silver_orders_amount_in_range"].passed


def test_gold_suite(spark):
    schema = "status string, total_revenue double, order_count bigint"
    good = spark.createDataFrame([("COMPLETED", 600.0, 3), ("PENDING", 0.0, 1)], schema)
    rows = retail.gold_report(good).collect()
    assert len(rows) == 7 and all(r.passed for r in rows)
    bad = spark.createDataFrame([("COMPLETED", -1.0, 0), (None, None, 2)], schema)
    failed = {r.check_name for r in retail.gold_report(bad).collect() if not r.passed}
    assert failed == {
        "gold_sales_summary_total_revenue_in_range",
        "gold_sales_summary_order_count_in_range",
        "gold_sales_summary_status_no_nulls",
        "gold_sales_summary_total_revenue_no_nulls",
    }


def test_unreadable_table_gives_one_failed_check(spark, tmp_path):
    missing = str(tmp_path / "nothing-here")
    report = retail.report_or_unreadable(
        spark, lambda: spark.read.parquet(missing), retail.silver_report, retail.SILVER_TABLE
    )
    rows = report.collect()
    assert len(rows) == 1 and rows[0].check_name == "silver_orders_readable" and not rows[0].passed


def test_row_loss_reads_the_log_once(spark):
    plan = dq_row_consistency(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parquet") == 1

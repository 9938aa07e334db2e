"""Quality-check jobs against SQL restating each verdict (the free-text message is not compared)."""

from __future__ import annotations

import pytest
from support import assert_same, data_dir

from ledgerline.plans import checks, entities
from ledgerline.plans.duckdb_sql import ALL_TOPICS_CTE, ORDERS_CTE

VERDICT = ["check_name", "passed", "metric_value", "threshold", "severity"]


def _rows(*rows: str) -> str:
    return " UNION ALL ".join(rows)


def _check(name: str, metric: str, threshold: float, source: str, at_least: bool = False, severity="ERROR") -> str:
    op = ">=" if at_least else "<="
    return (
        f"SELECT '{name}' AS check_name, ({metric}) {op} {threshold} AS passed, "
        f"CAST({metric} AS DOUBLE) AS metric_value, CAST({threshold} AS DOUBLE) AS threshold, "
        f"'{severity}' AS severity FROM {source}"
    )


TABLES = ["topic_records", "orders_current", "status_totals", "ingest_batches"]
COLUMNS = {
    "topic_records": ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"],
    "orders_current": ["order_id", "customer_id", "amount", "status", "created_at", "ingested_at"],
    "status_totals": ["status", "total_revenue", "order_count", "updated_at"],
    "ingest_batches": ["batch_id", "topic", "partition", "start_offset", "end_offset", "planned_at", "committed"],
}
KEYS = {
    "topic_records": ["topic", "partition", "offset"],
    "orders_current": ["order_id"],
    "status_totals": ["status"],
    "ingest_batches": ["batch_id", "topic", "partition"],
}


def _q(c: str) -> str:
    return f'"{c}"'


NOT_EMPTY_SQL = _rows(*[_check(f"{t}_not_empty", "COUNT(*)", 1, t, at_least=True) for t in TABLES])

NO_NULLS_SQL = _rows(
    *[
        _check(
            f"{t}_{c}_no_nulls",
            f"COALESCE(COUNT(*) FILTER (WHERE {_q(c)} IS NULL) * 100.0 / NULLIF(COUNT(*), 0), 0)",
            0,
            t,
        )
        for t in TABLES
        for c in COLUMNS[t]
    ]
)

NO_DUPLICATES_SQL = _rows(
    *[
        _check(
            f"{t}_no_duplicates_on_{'_'.join(KEYS[t])}",
            "COUNT(*) - COUNT(DISTINCT {" + ", ".join(f"'k{i}': {_q(k)}" for i, k in enumerate(KEYS[t])) + "})",
            0,
            t,
        )
        for t in TABLES
    ]
)

_RANGES = [
    ("orders_current", "amount", 0, None),
    ("orders_current", "created_at", 1_700_000_000, 1_900_000_000),
    ("status_totals", "total_revenue", 0, None),
    ("status_totals", "order_count", 1, None),
    ("ingest_batches", "start_offset", 0, None),
]


def _outside(c: str, lo, hi) -> str:
    parts = []
    if lo is not None:
        parts.append(f"({c} < {lo} AND NOT (CAST({c} AS DOUBLE) = 'NaN'::DOUBLE))")
    if hi is not None:
        parts.append(f"({c} > {hi} OR CAST({c} AS DOUBLE) = 'NaN'::DOUBLE)")
    return " OR ".join(parts)


VALUE_RANGE_SQL = _rows(
    *[_check(f"{t}_{c}_in_range", f"COUNT(*) FILTER (WHERE {_outside(c, lo, hi)})", 0, t) for t, c, lo, hi in _RANGES]
)

ALLOWED_VALUES_SQL = _rows(
    *[
        _check(
            f"{t}_status_allowed_values",
            "COUNT(*) FILTER (WHERE status IS NOT NULL AND status NOT IN ('PENDING', 'COMPLETED', 'CANCELLED'))",
            0,
            t,
        )
        for t in ("orders_current", "status_totals")
    ]
)

SILVER_REPORT_SQL = _rows(
    _check("silver_orders_schema_check", "0", 0, "(SELECT 1) AS one"),
    _check("silver_orders_not_empty", "COUNT(*)", 1, "orders_current", at_least=True),
    *[
        _check(
            f"silver_orders_{c}_no_nulls",
            f"COALESCE(COUNT(*) FILTER (WHERE {c} IS NULL) * 100.0 / NULLIF(COUNT(*), 0), 0)",
            0,
            "orders_current",
        )
        for c in ("order_id", "customer_id", "amount", "status")
    ],
    _check("silver_orders_no_duplicates_on_order_id", "COUNT(*) - COUNT(DISTINCT {'k': order_id})", 0, "orders_current"),
    _check("silver_orders_amount_in_range", f"COUNT(*) FILTER (WHERE {_outside('amount', 0, None)})", 0, "orders_current"),
    _check(
        "silver_orders_status_allowed_values",
        "COUNT(*) FILTER (WHERE status IS NOT NULL AND status NOT IN ('PENDING', 'COMPLETED', 'CANCELLED'))",
        0,
        "orders_current",
    ),
)

GOLD_REPORT_SQL = _rows(
    _check("gold_sales_summary_schema_check", "0", 0, "(SELECT 1) AS one"),
    _check("gold_sales_summary_not_empty", "COUNT(*)", 1, "status_totals", at_least=True),
    *[
        _check(
            f"gold_sales_summary_{c}_no_nulls",
            f"COALESCE(COUNT(*) FILTER (WHERE {c} IS NULL) * 100.0 / NULLIF(COUNT(*), 0), 0)",
            0,
            "status_totals",
        )
        for c in ("status", "total_revenue", "order_count")
    ],
    _check(
        "gold_sales_summary_total_revenue_in_range",
        f"COUNT(*) FILTER (WHERE {_outside('total_revenue', 0, None)})",
        0,
        "status_totals",
    ),
    _check("gold_sales_summary_order_count_in_range", "COUNT(*) FILTER (WHERE order_count < 1)", 0, "status_totals"),
)

ROW_CONSISTENCY_SQL = (
    f"WITH {ORDERS_CTE}, "
    "c AS (SELECT (SELECT COUNT(*) FROM ord WHERE order_id IS NOT NULL) AS s, (SELECT COUNT(*) FROM lat) AS t) "
    "SELECT 'bronze_orders_to_silver_orders_row_consistency' AS check_name, "
    "CASE WHEN s = 0 THEN true ELSE (s - t) * 100.0 / s <= 5.0 END AS passed, "
    "CASE WHEN s = 0 THEN 0.0 ELSE (s - t) * 100.0 / s END AS metric_value, 5.0 AS threshold, "
    "CASE WHEN s = 0 THEN 'WARN' ELSE 'ERROR' END AS severity FROM c"
)

ORPHAN_ORDERS_SQL = (
    "SELECT 'silver_orders_customer_id_references_customers' AS check_name, metric_value = 0 AS passed, "
    f"CAST(metric_value AS DOUBLE) AS metric_value, 0.0 AS threshold, 'ERROR' AS severity "
    f"FROM ({entities.ORPHAN_ORDER_COUNT_SQL})"
)

ORPHAN_PAYMENTS_SQL = (
    "SELECT 'payments_order_id_references_orders' AS check_name, metric_value = 0 AS passed, "
    f"CAST(metric_value AS DOUBLE) AS metric_value, 0.0 AS threshold, 'ERROR' AS severity "
    f"FROM ({entities.ORPHAN_PAYMENT_COUNT_SQL})"
)

CUSTOMER_REPORT_SQL = (
    f"WITH {ALL_TOPICS_CTE} "
    + _rows(
        _check("silver_customers_schema_check", "0", 0, "(SELECT 1) AS one"),
        _check("silver_customers_not_empty", "COUNT(*)", 1, "cus_cur", at_least=True),
        *[
            _check(
                f"silver_customers_{c}_no_nulls",
                f"COALESCE(COUNT(*) FILTER (WHERE {c} IS NULL) * 100.0 / NULLIF(COUNT(*), 0), 0)",
                0,
                "cus_cur",
            )
            for c in ("customer_id", "email")
        ],
        _check("silver_customers_no_duplicates_on_customer_id", "COUNT(*) - COUNT(DISTINCT {'k': customer_id})", 0, "cus_cur"),
        _check(
            "silver_customers_email_format",
            "COUNT(*) FILTER (WHERE email IS NOT NULL AND NOT regexp_matches(email, '^[^@\\s]+@[^@\\s]+$'))",
            0,
            "cus_cur",
        ),
        _check(
            "silver_customers_name_format",
            "COUNT(*) FILTER (WHERE name IS NOT NULL AND NOT regexp_matches(name, '\\S'))",
            0,
            "cus_cur",
        ),
    )
)

INVENTORY_REPORT_SQL = (
    f"WITH {ALL_TOPICS_CTE} "
    + _rows(
        _check("silver_inventory_schema_check", "0", 0, "(SELECT 1) AS one"),
        _check("silver_inventory_not_empty", "COUNT(*)", 1, "inv_cur", at_least=True),
        *[
            _check(
                f"silver_inventory_{c}_no_nulls",
                f"COALESCE(COUNT(*) FILTER (WHERE {c} IS NULL) * 100.0 / NULLIF(COUNT(*), 0), 0)",
                0,
                "inv_cur",
            )
            for c in ("item_id", "quantity", "location")
        ],
        _check("silver_inventory_no_duplicates_on_item_id", "COUNT(*) - COUNT(DISTINCT {'k': item_id})", 0, "inv_cur"),
        _check(
            "silver_inventory_sku_format",
            "COUNT(*) FILTER (WHERE sku IS NOT NULL AND NOT regexp_matches(sku, '^[0-9]{13}$'))",
            0,
            "inv_cur",
        ),
        _check("silver_inventory_quantity_in_range", "COUNT(*) FILTER (WHERE quantity < 0)", 0, "inv_cur"),
    )
)

PAYMENTS_REPORT_SQL = (
    f"WITH {ALL_TOPICS_CTE} "
    + _rows(
        _check("silver_payments_schema_check", "0", 0, "(SELECT 1) AS one"),
        _check("silver_payments_not_empty", "COUNT(*)", 1, "pay_cur", at_least=True),
        *[
            _check(
                f"silver_payments_{c}_no_nulls",
                f"COALESCE(COUNT(*) FILTER (WHERE {c} IS NULL) * 100.0 / NULLIF(COUNT(*), 0), 0)",
                0,
                "pay_cur",
            )
            for c in ("payment_id", "order_id", "status")
        ],
        _check("silver_payments_no_duplicates_on_payment_id", "COUNT(*) - COUNT(DISTINCT {'k': payment_id})", 0, "pay_cur"),
        _check(
            "silver_payments_status_allowed_values",
            "COUNT(*) FILTER (WHERE status IS NOT NULL AND status NOT IN ('SUCCESS', 'FAILED'))",
            0,
            "pay_cur",
        ),
        _check(
            "silver_payments_method_allowed_values",
            "COUNT(*) FILTER (WHERE method IS NOT NULL AND method NOT IN ('CREDIT_CARD', 'PAYPAL', 'BITCOIN'))",
            0,
            "pay_cur",
        ),
    )
)

CASES = {
    "dq_not_empty": (checks.dq_not_empty, NOT_EMPTY_SQL),
    "dq_no_nulls": (checks.dq_no_nulls, NO_NULLS_SQL),
    "dq_no_duplicates": (checks.dq_no_duplicates, NO_DUPLICATES_SQL),
    "dq_value_range": (checks.dq_value_range, VALUE_RANGE_SQL),
    "dq_allowed_values": (checks.dq_allowed_values, ALLOWED_VALUES_SQL),
    "silver_quality_report": (checks.silver_quality_report, SILVER_REPORT_SQL),
    "gold_quality_report": (checks.gold_quality_report, GOLD_REPORT_SQL),
    "dq_row_consistency": (checks.dq_row_consistency, ROW_CONSISTENCY_SQL),
    "dq_orphan_orders": (entities.dq_orphan_orders, ORPHAN_ORDERS_SQL),
    "dq_orphan_payments": (entities.dq_orphan_payments, ORPHAN_PAYMENTS_SQL),
    "customer_quality_report": (entities.customer_quality_report, CUSTOMER_REPORT_SQL),
    "inventory_quality_report": (entities.inventory_quality_report, INVENTORY_REPORT_SQL),
    "payments_quality_report": (entities.payments_quality_report, PAYMENTS_REPORT_SQL),
}


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_check_job_matches_sql(spark, name, dataset):
    job, sql = CASES[name]
    folder = data_dir(dataset)
    assert_same(job(spark, folder), sql, folder, columns=VERDICT)


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_expected_columns_and_types(spark, dataset):
    folder = data_dir(dataset)
    rows = {r.check_name: r for r in checks.dq_expected_columns(spark, folder).collect()}
    assert set(rows) == {f"{t}_schema_check" for t in TABLES}
    assert all(r.passed and r.metric_value == 0 for r in rows.values())
    types = checks.dq_column_types(spark, folder).collect()
    assert len(types) == 24
    assert all(r.passed for r in types), [r for r in types if not r.passed]


def test_order_quality_trend_per_day(spark):
    from ledgerline.plans import orders

    folder = data_dir("odd")
    by_day = {(r.day, r.check_name): r for r in orders.order_quality_trend(spark, folder).collect()}
    days = {d for d, _ in by_day}
    assert len(by_day) == 7 * len(days)
    sql = (
        f"WITH {ORDERS_CTE} SELECT DATE '1970-01-01' + CAST(floor(epoch_us(ingested_at) / 86400000000) AS INTEGER) AS day, "
        "COUNT(*) AS n, COUNT(*) FILTER (WHERE amount < 0) AS neg, "
        "COUNT(*) FILTER (WHERE status IS NOT NULL AND status NOT IN ('PENDING', 'COMPLETED', 'CANCELLED')) AS bad, "
        "COUNT(*) FILTER (WHERE customer_id IS NULL) * 100.0 / COUNT(*) AS cnull "
        "FROM ord WHERE order_id IS NOT NULL GROUP BY 1"
    )
    from support import duck_rows

    _, rows = duck_rows(sql, folder)
    assert {r[0] for r in rows} == days
    for day, n, neg, bad, cnull in rows:
        assert by_day[(day, "order_events_not_empty")].metric_value == n
        assert by_day[(day, "order_events_amount_in_range")].metric_value == neg
        assert by_day[(day, "order_events_status_allowed_values")].metric_value == bad
        assert abs(by_day[(day, "order_events_customer_id_no_nulls")].metric_value - float(cnull)) < 1e-9

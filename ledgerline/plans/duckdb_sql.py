"""Shared DuckDB SQL fragments stating what the jobs return.

The jobs' own modules hold one SQL constant per job, named for what it
computes; tests run them with DuckDB over the same tables (registered as
views under their names) and compare the results with the Spark jobs. The
fragments here restate the decoding rules in DuckDB's JSON functions:
exact field names, JSON strings as is and numbers as their text in text
fields, finite numbers only in number fields, whole numbers only in
integer fields, truncation toward zero for seconds.
"""

from __future__ import annotations

_NUMERIC = "('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')"


def _text(field: str) -> str:
    path = f"'$.{field}'"
    return (
        f"CASE WHEN json_type(obj, {path}) = 'VARCHAR' THEN json_extract_string(obj, {path}) "
        f"WHEN json_type(obj, {path}) IN {_NUMERIC} THEN json_extract_string(obj, {path}) END"
    )


def _number(field: str) -> str:
    path = f"'$.{field}'"
    raw = f"TRY_CAST(json_extract_string(obj, {path}) AS DOUBLE)"
    return f"CASE WHEN json_type(obj, {path}) IN {_NUMERIC} AND isfinite({raw}) THEN {raw} END"


def _integer(field: str) -> str:
    path = f"'$.{field}'"
    return (
        f"CASE WHEN json_type(obj, {path}) IN ('BIGINT', 'UBIGINT') "
        f"THEN TRY_CAST(json_extract_string(obj, {path}) AS BIGINT) END"
    )


def _seconds(field: str) -> str:
    return f"TRY_CAST(trunc({_number(field)}) AS BIGINT)"


_KINDS = {"text": _text, "number": _number, "integer": _integer, "seconds": _seconds}


def records_once(name: str = "rec", table: str = "topic_records") -> str:
    """CTE ``name``: one row per log position of ``table`` with key and value as text."""
    return (
        f"{name} AS (SELECT topic, \"partition\", \"offset\", \"timestamp\", key AS key_bytes, value AS value_bytes, "
        "CASE WHEN key IS NOT NULL THEN try(decode(key)) END AS key_text, "
        "CASE WHEN value IS NOT NULL THEN try(decode(value)) END AS txt "
        f"FROM {table} QUALIFY row_number() OVER (PARTITION BY topic, \"partition\", \"offset\") = 1)"
    )


def decoded(name: str, topic: str, fields: list[tuple[str, str]], source: str = "rec") -> str:
    """CTE ``name``: every record of ``topic`` in ``source`` (one per log position) with decoded fields."""
    cols = ", ".join(f"{_KINDS[kind](f)} AS {f}" for f, kind in fields)
    return (
        f"{name}_obj AS (SELECT \"partition\", \"offset\", \"timestamp\", txt, "
        f"CASE WHEN json_valid(txt) THEN (CASE WHEN json_type(txt) = 'OBJECT' THEN txt END) END AS obj "
        f"FROM {source} WHERE topic = '{topic}'), "
        f"{name} AS (SELECT \"partition\", \"offset\", \"timestamp\" AS ingested_at, txt, obj, {cols} FROM {name}_obj)"
    )


ORDER_FIELDS = [
    ("order_id", "text"),
    ("customer_id", "text"),
    ("amount", "number"),
    ("status", "text"),
    ("created_at", "seconds"),
]
PAYMENT_FIELDS = [
    ("payment_id", "text"),
    ("order_id", "text"),
    ("method", "text"),
    ("status", "text"),
    ("processed_at", "number"),
]
CUSTOMER_FIELDS = [
    ("customer_id", "text"),
    ("name", "text"),
    ("email", "text"),
    ("address", "text"),
    ("created_at", "number"),
]
INVENTORY_FIELDS = [
    ("item_id", "text"),
    ("sku", "text"),
    ("quantity", "integer"),
    ("location", "text"),
    ("updated_at", "number"),
]


def latest(name: str, source: str, key: str) -> str:
    """CTE ``name``: the newest row per non-NULL key of ``source`` (time, partition, offset)."""
    return (
        f"{name} AS (SELECT * FROM {source} WHERE {key} IS NOT NULL QUALIFY row_number() OVER "
        f"(PARTITION BY {key} ORDER BY ingested_at DESC, \"partition\" DESC, \"offset\" DESC) = 1)"
    )


def money(expr: str) -> str:
    """Exact cents of a double: its shortest text rounded half away from zero."""
    return f"CAST(CAST({expr} AS VARCHAR) AS DECIMAL(38,2))"


def money_sum(expr: str) -> str:
    return f"CAST(SUM({money(expr)}) AS DOUBLE)"


ORDERS_CTE = f"{records_once()}, {decoded('ord', 'orders', ORDER_FIELDS)}, {latest('lat', 'ord', 'order_id')}"
#: The records that the next dump adds, and the latest state of each order among them.
NEXT_ORDERS_CTE = (
    f"{records_once('next_rec', 'topic_records_next')}, "
    'added AS (SELECT * FROM next_rec ANTI JOIN topic_records USING (topic, "partition", "offset")), '
    f"{decoded('next_ord', 'orders', ORDER_FIELDS, 'added')}, {latest('next_lat', 'next_ord', 'order_id')}"
)
PAYMENTS_CTE = f"{decoded('pay', 'payments', PAYMENT_FIELDS)}, {latest('pay_cur', 'pay', 'payment_id')}"
CUSTOMERS_CTE = f"{decoded('cus', 'customers', CUSTOMER_FIELDS)}, {latest('cus_cur', 'cus', 'customer_id')}"
INVENTORY_CTE = f"{decoded('inv', 'inventory', INVENTORY_FIELDS)}, {latest('inv_cur', 'inv', 'item_id')}"
ALL_TOPICS_CTE = f"{ORDERS_CTE}, {PAYMENTS_CTE}, {CUSTOMERS_CTE}, {INVENTORY_CTE}"

SILVER_SELECT = "order_id, customer_id, amount, status, created_at, ingested_at"


def silver_suite_sql(table: str) -> str:
    """Pass/fail counts of the nine Silver checks over ``table`` (all columns present)."""
    metrics = (
        f"SELECT 0 AS schema_missing, COUNT(*) AS n, "
        "COUNT(*) FILTER (WHERE order_id IS NULL) AS n1, COUNT(*) FILTER (WHERE customer_id IS NULL) AS n2, "
        "COUNT(*) FILTER (WHERE amount IS NULL) AS n3, COUNT(*) FILTER (WHERE status IS NULL) AS n4, "
        "COUNT(*) - COUNT(DISTINCT {'k': order_id}) AS dup, "
        "COUNT(*) FILTER (WHERE amount < 0 AND NOT isnan(amount)) AS neg, "
        "COUNT(*) FILTER (WHERE status IS NOT NULL AND status NOT IN ('PENDING', 'COMPLETED', 'CANCELLED')) AS bad "
        f"FROM {table}"
    )
    passes = (
        "(schema_missing = 0)::INT + (n >= 1)::INT + (n1 = 0)::INT + (n2 = 0)::INT + (n3 = 0)::INT "
        "+ (n4 = 0)::INT + (dup = 0)::INT + (neg = 0)::INT + (bad = 0)::INT"
    )
    return (
        f"SELECT 'silver' AS layer, 'orders' AS \"table\", CAST(9 AS BIGINT) AS total_checks, "
        f"CAST({passes} AS BIGINT) AS passed, CAST(9 - ({passes}) AS BIGINT) AS failed, "
        f"CASE WHEN {passes} = 9 THEN 'PASS' ELSE 'FAIL' END AS overall_status FROM ({metrics})"
    )


def gold_suite_sql(table: str) -> str:
    """Pass/fail counts of the seven Gold checks over ``table`` (all columns present)."""
    metrics = (
        "SELECT COUNT(*) AS n, COUNT(*) FILTER (WHERE status IS NULL) AS n1, "
        "COUNT(*) FILTER (WHERE total_revenue IS NULL) AS n2, COUNT(*) FILTER (WHERE order_count IS NULL) AS n3, "
        "COUNT(*) FILTER (WHERE total_revenue < 0 AND NOT isnan(total_revenue)) AS neg, "
        f"COUNT(*) FILTER (WHERE order_count < 1) AS low FROM {table}"
    )
    passes = "1 + (n >= 1)::INT + (n1 = 0)::INT + (n2 = 0)::INT + (n3 = 0)::INT + (neg = 0)::INT + (low = 0)::INT"
    return (
        f"SELECT 'gold' AS layer, 'daily_sales_summary' AS \"table\", CAST(7 AS BIGINT) AS total_checks, "
        f"CAST({passes} AS BIGINT) AS passed, CAST(7 - ({passes}) AS BIGINT) AS failed, "
        f"CASE WHEN {passes} = 7 THEN 'PASS' ELSE 'FAIL' END AS overall_status FROM ({metrics})"
    )

"""Retail presets: topic payloads, the order status domain and the layer check suites."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import quality as q
from ledgerline.operators.decode import PayloadField, TopicSpec

# The four topics of the retail event log and the fields each payload carries.
ORDERS = TopicSpec(
    topic="orders",
    id_field="order_id",
    fields=(
        PayloadField("order_id", "text"),
        PayloadField("customer_id", "text"),
        PayloadField("amount", "number"),
        PayloadField("status", "text"),
        PayloadField("created_at", "seconds"),
    ),
    ties=("status", "customer_id", "amount", "created_at"),  # PENDING yields to the final states
)
PAYMENTS = TopicSpec(
    topic="payments",
    id_field="payment_id",
    fields=(
        PayloadField("payment_id", "text"),
        PayloadField("order_id", "text"),
        PayloadField("method", "text"),
        PayloadField("status", "text"),
        PayloadField("processed_at", "number"),
    ),
)
CUSTOMERS = TopicSpec(
    topic="customers",
    id_field="customer_id",
    fields=(
        PayloadField("customer_id", "text"),
        PayloadField("name", "text"),
        PayloadField("email", "text"),
        PayloadField("address", "text"),
        PayloadField("created_at", "number"),
    ),
)
INVENTORY = TopicSpec(
    topic="inventory",
    id_field="item_id",
    fields=(
        PayloadField("item_id", "text"),
        PayloadField("sku", "text"),
        PayloadField("quantity", "integer"),
        PayloadField("location", "text"),
        PayloadField("updated_at", "number"),
    ),
)
TOPICS = {spec.topic: spec for spec in (ORDERS, PAYMENTS, CUSTOMERS, INVENTORY)}

# Order statuses the producer sends.
ORDER_STATUSES = ["PENDING", "COMPLETED", "CANCELLED"]
# Payment outcomes and methods the producer sends.
PAYMENT_SUCCESS = "SUCCESS"
PAYMENT_FAILED = "FAILED"
PAYMENT_METHODS = ["CREDIT_CARD", "PAYPAL", "BITCOIN"]
COMPLETED = "COMPLETED"

SILVER_TABLE = "silver_orders"
GOLD_TABLE = "gold_sales_summary"
SILVER_REPORT = ("silver", "orders")
GOLD_REPORT = ("gold", "daily_sales_summary")


def silver_checks(df: DataFrame) -> list[q.Check]:
    """The nine checks a Silver orders table must pass."""
    t = SILVER_TABLE
    return [
        q.expected_columns(
            df, t, ["order_id", "customer_id", "amount", "status", "created_at", "ingested_at"]
        ),
        q.not_empty(t, 1),
        *q.no_nulls(df, t, ["order_id", "customer_id", "amount", "status"]),
        q.no_duplicates(df, t, ["order_id"]),
        q.value_range(df, t, "amount", min_value=0),
        q.allowed_values(df, t, "status", ORDER_STATUSES),
    ]


def gold_checks(df: DataFrame) -> list[q.Check]:
    """The seven checks a Gold per-status summary must pass."""
    t = GOLD_TABLE
    return [
        q.expected_columns(df, t, ["status", "total_revenue", "order_count"]),
        q.not_empty(t, 1),
        *q.no_nulls(df, t, ["status", "total_revenue", "order_count"]),
        q.value_range(df, t, "total_revenue", min_value=0),
        q.value_range(df, t, "order_count", min_value=1),
    ]


CUSTOMERS_TABLE = "silver_customers"
# An email has one @ with text on both sides; a name has a non-space character.
EMAIL_PATTERN = r"^[^@\s]+@[^@\s]+$"
NAME_PATTERN = r"\S"


def customer_checks(df: DataFrame) -> list[q.Check]:
    """Checks for the customers Silver: ids present and unique, emails and names well formed."""
    t = CUSTOMERS_TABLE
    return [
        q.expected_columns(df, t, ["customer_id", "name", "email", "address", "created_at", "ingested_at"]),
        q.not_empty(t, 1),
        *q.no_nulls(df, t, ["customer_id", "email"]),
        q.no_duplicates(df, t, ["customer_id"]),
        q.matches(df, t, "email", EMAIL_PATTERN),
        q.matches(df, t, "name", NAME_PATTERN),
    ]


INVENTORY_TABLE = "silver_inventory"
# A stock-keeping unit is a 13-digit EAN code.
SKU_PATTERN = r"^[0-9]{13}$"


def inventory_checks(df: DataFrame) -> list[q.Check]:
    """Checks for the inventory Silver: ids unique, 13-digit sku, quantity known and not negative."""
    t = INVENTORY_TABLE
    return [
        q.expected_columns(df, t, ["item_id", "sku", "quantity", "location", "updated_at", "ingested_at"]),
        q.not_empty(t, 1),
        *q.no_nulls(df, t, ["item_id", "quantity", "location"]),
        q.no_duplicates(df, t, ["item_id"]),
        q.matches(df, t, "sku", SKU_PATTERN),
        q.value_range(df, t, "quantity", min_value=0),
    ]


PAYMENTS_TABLE = "silver_payments"


def payment_checks(df: DataFrame) -> list[q.Check]:
    """Checks for the payments Silver: ids unique, order named, outcome and method in their domains."""
    t = PAYMENTS_TABLE
    return [
        q.expected_columns(df, t, ["payment_id", "order_id", "method", "status", "processed_at", "ingested_at"]),
        q.not_empty(t, 1),
        *q.no_nulls(df, t, ["payment_id", "order_id", "status"]),
        q.no_duplicates(df, t, ["payment_id"]),
        q.allowed_values(df, t, "status", [PAYMENT_SUCCESS, PAYMENT_FAILED]),
        q.allowed_values(df, t, "method", PAYMENT_METHODS),
    ]


def payment_report(df: DataFrame) -> DataFrame:
    return q.run_checks(df, payment_checks(df))


def inventory_report(df: DataFrame) -> DataFrame:
    return q.run_checks(df, inventory_checks(df))


def customer_report(df: DataFrame) -> DataFrame:
    return q.run_checks(df, customer_checks(df))


def silver_report(df: DataFrame) -> DataFrame:
    return q.run_checks(df, silver_checks(df))


def gold_report(df: DataFrame) -> DataFrame:
    return q.run_checks(df, gold_checks(df))


def report_or_unreadable(spark: SparkSession, load, report, table: str) -> DataFrame:
    """Run ``report`` on the frame ``load()`` returns; a load error becomes one failed check."""
    try:
        checked = report(load())
        # A report has a row for each check. Run it now, so that a corrupt part file fails here too.
        return spark.createDataFrame(checked.collect(), checked.schema)
    except Exception as error:  # any read failure is reported, not raised
        return q.unreadable(spark, table, error)

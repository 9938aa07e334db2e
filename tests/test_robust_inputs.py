"""Inputs that once were lost or misread: table folders, huge amounts, near-JSON, foreign tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerline.functions.money import money_total
from ledgerline.operators.decode import decode_records
from ledgerline.retail import ORDERS, gold_report, report_or_unreadable
from ledgerline.session import new_run_dir
from ledgerline.sources.tables import Layer
from ledgerline.streaming.state import stream_status_totals
from tests.support import data_dir


def test_huge_amounts_stay_in_totals(spark):
    amounts = spark.createDataFrame([(1e40,), (5.0,), (None,), (float("nan"),)], "amount double")
    assert amounts.agg(money_total("amount")).first()[0] == 1e40
    assert amounts.where("amount = 5").agg(money_total("amount")).first()[0] == 5.0
    assert amounts.where("amount IS NULL").agg(money_total("amount")).first()[0] is None


@pytest.mark.parametrize(
    ("value", "order_id"),
    [
        # Payloads damaged on purpose for this test.
        ('{"order_id":"a"}', "a"),
        (' {"order_id":5} ', "5"),
        ('{"order_id":"a","amount":"x"}', "a"),
        ('{"order_id":"a"}garbage', None),
        ('{"order_id":"a"}{"order_id":"b"}', None),
        ('{"order_id":"a"},{"order_id":"b"}', None),
        ("{'order_id':'a'}", None),
        ('{"order_id":true}', None),
        ('{"order_id":[1,2]}', None),
        ('{"order_id":{"x":1}}', None),
        ('[{"order_id":"a"}]', None),
        ("null", None),
        ("", None),
    ],
)
def test_only_single_objects_with_text_or_number_ids_are_orders(spark, value, order_id):
    record = spark.createDataFrame([(value,)], "value string").select(
        F.lit("orders").alias("topic"), F.lit(0).alias("partition"), F.lit(0).cast("long").alias("offset"), F.current_timestamp().alias("timestamp"), F.col("value").cast("binary").alias("value")
    )
    assert decode_records(record, ORDERS).first()["order_id"] == order_id


def test_an_ordinary_table_is_no_first_run(spark):
    path = new_run_dir(spark, "plain")
    assert Layer(spark, path).is_first_run()
    spark.range(3).write.parquet(path)
    with pytest.raises(ValueError, match="no snapshot"):
        Layer(spark, path).is_first_run()


def test_a_corrupt_part_file_fails_the_readability_check(spark, tmp_path):
    table = tmp_path / "totals"
    spark.read.parquet(data_dir("sf0.001") + "/status_totals.parquet").repartition(2).write.parquet(str(table))
    schema = spark.read.parquet(str(table)).schema
    part = sorted(table.glob("part-*"))[-1]
    part.write_bytes(b"PAR1 not really parquet PAR1")  # broken on purpose for this test
    report = report_or_unreadable(spark, lambda: spark.read.schema(schema).parquet(str(table)), gold_report, "totals")
    assert [r.passed for r in report.collect()] == [False]

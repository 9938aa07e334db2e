"""Command line for the daily jobs.

    python -m ledgerline.cli refresh --records R --silver S --gold G [--silver-seed T] [--gold-seed T]
    python -m ledgerline.cli gate --silver S --gold G
    python -m ledgerline.cli ingest --source DIR --bronze B --checkpoint C [--continuous]
    python -m ledgerline.cli ingest --kafka SERVERS --topics T1,T2 --bronze B --checkpoint C [--continuous]

``refresh`` runs the quality-gated refresh (Silver, its gate, Gold, its gate)
and exits 1 when a gate fails. ``gate`` audits the current snapshots of both
layers. ``ingest`` streams record files, or Kafka topics if Spark has the Kafka
connector, into Bronze. Paths may use any
Hadoop file-system scheme.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from ledgerline.plans.checks import audit_layers
from ledgerline.plans.refresh import gated_refresh_run
from ledgerline.retail import TOPICS
from ledgerline.sources.streams import kafka_record_stream, record_stream
from ledgerline.sources.tables import Layer
from ledgerline.streaming.ingest import start_bronze_ingest
from ledgerline.streaming.runner import run_available


def _print(rows) -> bool:
    for r in rows:
        print(r.asDict())
    return all(r.overall_status == "PASS" for r in rows)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ledgerline")
    sub = parser.add_subparsers(dest="command", required=True)
    r = sub.add_parser("refresh", help="quality-gated Silver and Gold refresh")
    r.add_argument("--records", required=True, help="Parquet records (Bronze or a log dump)")
    r.add_argument("--silver", required=True, help="Silver layer base path")
    r.add_argument("--gold", required=True, help="Gold layer base path")
    r.add_argument("--silver-seed", help="existing Silver table to start from when the layer is empty")
    r.add_argument("--gold-seed", help="existing Gold table to start from when the layer is empty")
    g = sub.add_parser("gate", help="audit the current Silver and Gold snapshots")
    g.add_argument("--silver", required=True)
    g.add_argument("--gold", required=True)
    for command in (r, g):
        command.add_argument("--format", default="parquet", help="table format of both layers")
    i = sub.add_parser("ingest", help="stream record files or Kafka topics into Bronze")
    origin = i.add_mutually_exclusive_group(required=True)
    origin.add_argument("--source", help="folder of Parquet record files")
    origin.add_argument("--kafka", help="Kafka bootstrap servers")
    i.add_argument("--topics", default=",".join(TOPICS), help="Kafka topics, joined by commas")
    i.add_argument("--bronze", required=True)
    i.add_argument("--checkpoint", required=True)
    i.add_argument("--continuous", action="store_true", help="keep running instead of draining and stopping")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"ledgerline-{args.command}").getOrCreate()
    if args.command == "refresh":
        silver, gold = (Layer(spark, path, args.format) for path in (args.silver, args.gold))
        silver_target = silver.read()
        if silver_target is None and args.silver_seed:
            silver_target = spark.read.parquet(args.silver_seed)
        gold_target = gold.read()
        if gold_target is None and args.gold_seed:
            gold_target = spark.read.parquet(args.gold_seed)
        rows = gated_refresh_run(
            spark, spark.read.parquet(args.records), silver, gold, silver_target, gold_target
        ).collect()
        return 0 if _print(rows) else 1
    if args.command == "gate":
        silver, gold = (Layer(spark, path, args.format) for path in (args.silver, args.gold))
        missing = f"{args.silver}/_no_snapshot"
        rows = audit_layers(spark, silver.current_path() or missing, gold.current_path() or f"{args.gold}/_no_snapshot", args.format).collect()
        return 0 if _print(rows) else 1
    stream = kafka_record_stream(spark, args.kafka, args.topics.split(",")) if args.kafka else record_stream(spark, args.source)
    query = start_bronze_ingest(
        stream, args.bronze, args.checkpoint, dedup_positions=not args.kafka, available_now=not args.continuous
    )
    if args.continuous:
        query.awaitTermination()
    else:
        run_available(query)
    return 0


if __name__ == "__main__":
    sys.exit(main())

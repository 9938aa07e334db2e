"""Declarative data-quality checks.

A check is a description: a name, one aggregate metric, a threshold, a
direction and a severity. :func:`run_checks` evaluates every metric of a
table in a single aggregation (one scan, at most one shuffle for a
uniqueness check) and expands the one-row result into one verdict row per
check. Nothing is collected to the driver except by :func:`gate`, which
reads a rollup of a handful of rows.

A check on a column the table does not have never raises: it becomes a
failed verdict with metric 0, so one bad column cannot lose the report.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.schemas import CHECK_COLUMNS, REPORT_COLUMNS

ERROR = "ERROR"
WARN = "WARN"


@dataclass(frozen=True)
class Check:
    """One data-quality rule over a table.

    ``metric`` is an aggregate expression over the table, or None when the
    verdict is known without reading rows (``fixed_metric``). The check passes
    when the metric is at most ``threshold``, or at least it when
    ``at_least`` is set. ``message`` turns the metric column into free text.
    """

    name: str
    threshold: float
    metric: Column | None = None
    fixed_metric: float = 0.0
    fixed_passed: bool | None = None
    at_least: bool = False
    severity: str = ERROR
    message: Callable[[Column], Column] | None = field(default=None, compare=False)


def _col_missing(df: DataFrame, column: str) -> bool:
    return column not in df.columns


def _missing_column_check(name: str, column: str, table: str) -> Check:
    return Check(
        name=name,
        threshold=0.0,
        fixed_metric=0.0,
        fixed_passed=False,
        message=lambda m: F.lit(f"column {column} does not exist in {table}"),
    )


def not_empty(table: str, min_rows: int = 1) -> Check:
    """At least ``min_rows`` rows (repeats included); passes at equality."""
    return Check(
        name=f"{table}_not_empty",
        threshold=float(min_rows),
        metric=F.count(F.lit(1)),
        at_least=True,
        message=lambda m: F.format_string(f"%.0f rows (minimum {min_rows})", m),
    )


def no_nulls(df: DataFrame, table: str, columns: list[str]) -> list[Check]:
    """Percent (0-100) of rows where each column is NULL; 0 on an empty table.

    NaN, empty text and empty binary are values, not NULL.
    """
    checks = []
    for c in columns:
        name = f"{table}_{c}_no_nulls"
        if _col_missing(df, c):
            checks.append(_missing_column_check(name, c, table))
            continue
        pct = F.coalesce(
            F.try_divide(F.count_if(F.col(c).isNull()) * F.lit(100.0), F.count(F.lit(1))),
            F.lit(0.0),
        )
        checks.append(
            Check(
                name=name,
                threshold=0.0,
                metric=pct,
                message=lambda m, c=c: F.format_string(f"%.4f%% of rows have NULL {c}", m),
            )
        )
    return checks


def no_duplicates(df: DataFrame, table: str, keys: list[str]) -> Check:
    """Rows minus distinct key combinations, NULL equal to NULL (three copies count 2)."""
    name = f"{table}_no_duplicates_on_{'_'.join(keys)}"
    missing = [k for k in keys if _col_missing(df, k)]
    if missing:
        return _missing_column_check(name, ", ".join(missing), table)
    # A struct is never NULL, so rows whose key fields are NULL form one value.
    distinct = F.count_distinct(F.struct(*[F.col(k) for k in keys]))
    return Check(
        name=name,
        threshold=0.0,
        metric=F.count(F.lit(1)) - distinct,
        message=lambda m: F.format_string(f"%.0f duplicate rows on {', '.join(keys)}", m),
    )


def value_range(
    df: DataFrame,
    table: str,
    column: str,
    min_value: float | None = None,
    max_value: float | None = None,
) -> Check:
    """Rows below ``min_value`` or above ``max_value``; bounds inclusive.

    NULL is never a violation; NaN sorts above every number, so it violates
    only an upper bound. A check with no bound, or with a lower bound above
    the upper one, is rejected.
    """
    if min_value is None and max_value is None:
        raise ValueError("a range check needs at least one bound")
    if min_value is not None and max_value is not None and min_value > max_value:
        raise ValueError(f"lower bound {min_value} is above upper bound {max_value}")
    name = f"{table}_{column}_in_range"
    if _col_missing(df, column):
        return _missing_column_check(name, column, table)
    c = F.col(column)
    outside = []
    if min_value is not None:
        outside.append(c < F.lit(min_value))
    if max_value is not None:
        outside.append(c > F.lit(max_value))
    bounds = f"[{'' if min_value is None else min_value}, {'' if max_value is None else max_value}]"
    return Check(
        name=name,
        threshold=0.0,
        metric=F.count_if(reduce(lambda a, b: a | b, outside)),
        message=lambda m: F.format_string(f"%.0f rows with {column} outside {bounds}", m),
    )


def expected_columns(df: DataFrame, table: str, expected: list[str]) -> Check:
    """Number of distinct expected column names missing; case-sensitive, no scan."""
    missing = sorted(set(expected) - set(df.columns))
    text = f"missing columns: {', '.join(missing)}" if missing else "all expected columns present"
    return Check(
        name=f"{table}_schema_check",
        threshold=0.0,
        fixed_metric=float(len(missing)),
        message=lambda m: F.lit(text),
    )


def allowed_values(df: DataFrame, table: str, column: str, allowed: list[str]) -> Check:
    """Rows whose value is not NULL and not exactly one of ``allowed``."""
    name = f"{table}_{column}_allowed_values"
    if _col_missing(df, column):
        return _missing_column_check(name, column, table)
    c = F.col(column)
    bad = c.isNotNull() & ~c.isin(list(allowed)) if allowed else c.isNotNull()
    return Check(
        name=name,
        threshold=0.0,
        metric=F.count_if(bad),
        message=lambda m: F.format_string(f"%.0f rows with {column} not in {sorted(allowed)}", m),
    )


def matches(df: DataFrame, table: str, column: str, pattern: str, name: str | None = None) -> Check:
    """Rows whose value is not NULL and does not match the regular expression ``pattern``."""
    name = name or f"{table}_{column}_format"
    if _col_missing(df, column):
        return _missing_column_check(name, column, table)
    c = F.col(column)
    return Check(
        name=name,
        threshold=0.0,
        metric=F.count_if(c.isNotNull() & ~c.rlike(pattern)),
        message=lambda m: F.format_string(f"%.0f rows with {column} not matching {pattern}", m),
    )


def _verdicts(
    metrics_row: DataFrame, checks: list[Check], names: list[str | None], by: list[str] | None = None
) -> DataFrame:
    structs = []
    for check, mname in zip(checks, names):
        metric = F.col(mname).cast("double") if mname else F.lit(check.fixed_metric).cast("double")
        if check.fixed_passed is not None:
            passed = F.lit(check.fixed_passed)
        elif check.at_least:
            passed = metric >= F.lit(check.threshold)
        else:
            passed = metric <= F.lit(check.threshold)
        message = check.message(metric) if check.message else F.lit(None).cast("string")
        structs.append(
            F.struct(
                F.lit(check.name).alias("check_name"),
                F.coalesce(passed, F.lit(False)).alias("passed"),
                metric.alias("metric_value"),
                F.lit(float(check.threshold)).alias("threshold"),
                F.lit(check.severity).alias("severity"),
                message.cast("string").alias("message"),
            )
        )
    keys = list(by or [])
    return metrics_row.select(*keys, F.inline(F.array(*structs))).select(*keys, *CHECK_COLUMNS)


def run_checks(df: DataFrame, checks: list[Check]) -> DataFrame:
    """Evaluate all checks of one table in a single aggregation, one row per check."""
    aggs, names = [], []
    for i, check in enumerate(checks):
        if check.metric is None:
            names.append(None)
        else:
            names.append(f"_m{i}")
            aggs.append(check.metric.alias(f"_m{i}"))
    metrics_row = df.agg(*aggs) if aggs else df.sparkSession.range(1)
    return _verdicts(metrics_row, checks, names)


def run_checks_by(df: DataFrame, checks: list[Check], by: list["Column | str"]) -> DataFrame:
    """Evaluate the checks for every group of ``by``: one row per group and check.

    All metrics come from one grouped aggregation, which combines map-side, so
    a group holding most rows costs one row per task in the shuffle.
    """
    aggs, names = [], []
    for i, check in enumerate(checks):
        if check.metric is None:
            names.append(None)
        else:
            names.append(f"_m{i}")
            aggs.append(check.metric.alias(f"_m{i}"))
    grouped = df.groupBy(*by)
    metrics = grouped.agg(*aggs) if aggs else grouped.count().drop("count")
    keys = [c for c in metrics.columns if not c.startswith("_m")]
    return _verdicts(metrics, checks, names, keys)


def row_consistency(
    source: DataFrame,
    target: DataFrame,
    source_name: str,
    target_name: str,
    max_loss_pct: float = 5.0,
) -> DataFrame:
    """Row loss between two layers: (source - target) / source x 100, at most the threshold.

    Growth passes. An empty source passes with metric 0 and severity WARN.
    """
    # The target count is a scalar subquery: each side is counted once, with
    # no join between them.
    target_rows = target.agg(F.count(F.lit(1))).scalar()
    counts = source.agg(F.count(F.lit(1)).alias("source_rows")).withColumn("target_rows", target_rows)
    return row_loss(counts, source_name, target_name, max_loss_pct)


def row_loss(counts: DataFrame, source_name: str, target_name: str, max_loss_pct: float = 5.0) -> DataFrame:
    """The verdict of :func:`row_consistency` from one row with ``source_rows`` and ``target_rows``."""
    both = counts.select(F.col("source_rows").alias("_src"), F.col("target_rows").alias("_tgt"))
    loss = F.try_divide((F.col("_src") - F.col("_tgt")) * F.lit(100.0), F.col("_src"))
    empty = F.col("_src") == 0
    return both.select(
        F.lit(f"{source_name}_to_{target_name}_row_consistency").alias("check_name"),
        F.when(empty, F.lit(True)).otherwise(loss <= F.lit(max_loss_pct)).alias("passed"),
        F.when(empty, F.lit(0.0)).otherwise(loss).cast("double").alias("metric_value"),
        F.lit(float(max_loss_pct)).alias("threshold"),
        F.when(empty, F.lit(WARN)).otherwise(F.lit(ERROR)).alias("severity"),
        F.format_string(
            f"{source_name}: %d rows, {target_name}: %d rows", F.col("_src"), F.col("_tgt")
        ).alias("message"),
    )


def unreadable(spark: SparkSession, table: str, error: Exception) -> DataFrame:
    """The single failing verdict of a suite whose table cannot be read."""
    text = str(error).splitlines()[0][:500] if str(error) else type(error).__name__
    return spark.createDataFrame(
        [(f"{table}_readable", False, 0.0, 0.0, ERROR, f"cannot read {table}: {text}")],
        "check_name string, passed boolean, metric_value double, threshold double, severity string, message string",
    )


def summarize(results: DataFrame, layer: str, table: str) -> DataFrame:
    """Roll a suite's verdicts up to one row.

    ``overall_status`` is PASS unless a check with severity ERROR failed; a
    failed WARN check counts in ``failed`` but does not block. An empty
    report passes.
    """
    blocking = F.count_if(~F.col("passed") & (F.col("severity") == F.lit(ERROR)))
    summary = results.agg(
        F.lit(layer).alias("layer"),
        F.lit(table).alias("table"),
        F.count(F.lit(1)).alias("total_checks"),
        F.count_if(F.col("passed")).alias("passed"),
        F.count_if(~F.col("passed")).alias("failed"),
        F.when(blocking > 0, F.lit("FAIL")).otherwise(F.lit("PASS")).alias("overall_status"),
    )
    return summary.select(*REPORT_COLUMNS)


def gate(summaries: DataFrame) -> bool:
    """True only when every summarised suite passed. Reads one row per suite."""
    rows = summaries.select("overall_status").collect()
    return all(r.overall_status == "PASS" for r in rows)

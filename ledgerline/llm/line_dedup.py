"""Removes lines that recur on a large share of a host's pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.scratch import staged


def _key(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def boilerplate_lines(docs: DataFrame, host: str = "source", ratio: float = 0.03, min_pages: int = 3) -> DataFrame:
    """Lines of each host that stand on more than ``ratio`` of its pages, and on ``min_pages`` or more.

    Returns ``host``, ``line_key``, ``pages`` (that have the line) and ``host_pages``.
    Copies of a page count once, so the lines of a page don't become boilerplate
    by its being copied. Each task sums its own pages before the shuffle.
    """
    pages = docs.where("text IS NOT NULL").select(F.col(host).alias("host"), "text", F.xxhash64("text").alias("page"))
    keys = F.transform(F.filter(F.split("text", "\n"), lambda x: F.trim(x) != ""), _key)
    lines = pages.select("host", "page", F.explode(keys).alias("line_key")).groupBy("host", "line_key").agg(F.count_distinct("page").alias("pages"))
    totals = pages.groupBy(F.col("host").alias("of")).agg(F.count_distinct("page").alias("host_pages"))
    common = lines.where(F.col("pages") >= min_pages).join(totals, F.col("host").eqNullSafe(F.col("of"))).drop("of")
    return common.where(F.col("pages") > ratio * F.col("host_pages"))


def drop_boilerplate_lines(docs: DataFrame, host: str = "source", ratio: float = 0.03, min_pages: int = 3) -> DataFrame:
    """``docs`` with boilerplate lines cut from ``text``, plus ``dropped_lines``, how many went.

    Lines compare without spaces at their ends; blank lines stay. Rows without
    a host are one host. A null text stays null, and every row and column stays.
    A host has at most (lines per page / ratio) such lines, so its list is short.
    """
    found = boilerplate_lines(docs, host, ratio, min_pages).groupBy(F.col("host").alias("__host")).agg(F.collect_list("line_key").alias("__boilerplate"))
    joined = docs.join(staged(found, "boilerplate_lines"), F.col(host).eqNullSafe(F.col("__host")), "left")
    lines = F.split("text", "\n")
    kept = F.filter(lines, lambda x: ~F.array_contains("__boilerplate", _key(x)) | (F.trim(x) == ""))
    listed = F.col("__boilerplate").isNotNull() & F.col("text").isNotNull()
    text = F.when(listed, F.array_join(kept, "\n")).otherwise(F.col("text"))
    dropped = F.when(listed, F.size(lines) - F.size(kept)).otherwise(0)
    return joined.select(*(text.alias("text") if c == "text" else F.col(c) for c in docs.columns if c != "dropped_lines"), dropped.alias("dropped_lines"))

"""Latest record per key."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "_latest_rank"
_KEYED = "_has_key"


def latest_per_key(
    df: DataFrame,
    keys: list[str],
    order_by: list["Column | str"],
    tiebreak: list["Column | str"] | None = None,
    drop: list[str] | None = None,
    null_keys_by: list[str] | None = None,
) -> DataFrame:
    """One whole row per key: the one that sorts first by ``order_by`` then ``tiebreak``.

    Pass descending columns (``F.col("ts").desc_nulls_last()``) to keep the
    newest row. Rows with a NULL key are excluded. The schema is unchanged
    apart from ``drop``.

    Spark plans the ``row_number() = 1`` filter as a window group limit: each
    task first keeps its own best row per key before the shuffle, so a hot key
    sends at most one row per task across the network.

    By default rows with a NULL key are filtered out first. When that filter
    would be expensive to push down (a key decoded from JSON would be parsed a
    second time, in the scan), pass ``null_keys_by``: NULL-key rows then go
    through the window, each in its own group keyed by those columns (so they
    never pile up in one task), and are dropped afterwards.
    """
    ordering = [F.col(c) if isinstance(c, str) else c for c in list(order_by) + list(tiebreak or [])]
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    if null_keys_by:
        # The flag is not a partition column of the window, so Catalyst keeps
        # the filter on it above the window instead of pushing it to the scan.
        spread = F.when(any_null, F.struct(*[F.col(c) for c in null_keys_by]))
        w = Window.partitionBy(*keys, spread).orderBy(*ordering)
        flagged = df.withColumn(_KEYED, ~any_null)
        ranked = flagged.withColumn(_RANK, F.row_number().over(w))
        out = ranked.where((F.col(_RANK) == 1) & F.col(_KEYED)).drop(_RANK, _KEYED)
    else:
        w = Window.partitionBy(*keys).orderBy(*ordering)
        out = df.where(~any_null).withColumn(_RANK, F.row_number().over(w)).where(F.col(_RANK) == 1).drop(_RANK)
    if drop:
        out = out.drop(*drop)
    return out


def newest_first(ts: str = "ingested_at") -> list[Column]:
    """Order for the newest record of a log: time, then partition, then offset, all descending."""
    return [
        F.col(ts).desc_nulls_last(),
        F.col("partition").desc_nulls_last(),
        F.col("offset").desc_nulls_last(),
    ]


def newest_by_content(fields: list[str], ts: str = "ingested_at") -> list[Column]:
    """Order for the newest record where none has a log position: time descending, then the fields ascending.

    With every field that a row carries in it the order is total, so the same
    row comes first whatever the files and partitions.
    """
    return [F.col(ts).desc_nulls_last(), *(F.col(f).asc_nulls_last() for f in fields)]

"""Keyed upserts expressed as joins, for tables without MERGE support.

An upsert of ``source`` into ``target`` on ``keys`` is

    (target rows whose key no source row has)  UNION ALL  (source rows)

The anti join is planned by Spark: with adaptive execution a small source
(the usual daily increment) is broadcast and the large target is never
shuffled. Target rows with a NULL key never match and are kept.

Preconditions, as for MERGE: keys are unique in ``source`` (run
:func:`ledgerline.operators.latest.latest_per_key` first).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _key_condition(left: DataFrame, right: DataFrame, keys: list[str], null_safe: bool) -> Column:
    conds = [
        left[k].eqNullSafe(right[k]) if null_safe else (left[k] == right[k])
        for k in keys
    ]
    return reduce(lambda a, b: a & b, conds)


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: list[str],
    *,
    null_safe: bool = False,
    delete_missing: bool = False,
) -> DataFrame:
    """Replace matched target rows by the source row, insert new keys, keep the rest.

    ``null_safe`` matches NULL keys to each other (for group keys such as a
    NULL status). ``delete_missing`` drops target rows whose key is absent
    from the source, so the result is the source alone.
    """
    columns = target.columns
    src = source.select(*columns)
    if delete_missing:
        return src
    src_keys = src.select(*keys).alias("_src")
    if null_safe:
        tgt = target.alias("_tgt")
        kept = tgt.join(src_keys, _key_condition(tgt, src_keys, keys, null_safe), "left_anti")
        return kept.select(*columns).unionByName(src)
    # Rows with a NULL key can never match; they bypass the join so that a
    # large NULL group is never hashed into a single task.
    key_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    tgt = target.where(~key_null).alias("_tgt")
    kept = tgt.join(src_keys, _key_condition(tgt, src_keys, keys, null_safe), "left_anti")
    return kept.select(*columns).unionByName(target.where(key_null).select(*columns)).unionByName(src)


def upsert_newer_only(
    target: DataFrame,
    source: DataFrame,
    keys: list[str],
    newer_than: str,
    single_shuffle: bool = False,
    source_is_small: bool = False,
    same_buckets: bool = False,
) -> DataFrame:
    """Upsert where a source row replaces a key's target rows only if it is newer.

    A source row wins when its ``newer_than`` value is later than every target
    value for that key (or the key is new); otherwise the target rows for the
    key stay unchanged. Target rows with a NULL or unmatched key are kept.
    Applying a feed in time-ordered batches gives the same result as applying
    it at once.

    The default plan is built from steps that stay balanced whatever the key
    distribution: the newest stored time of each key the source touches (a
    semi join, then an aggregation that combines map-side), the winners (a
    join of one row per key on both sides), and the target without the
    winners' keys (an anti join that adaptive execution broadcasts when the
    winners are small and splits when a key is skewed). NULL keys bypass the
    joins. Pass ``source_is_small=True`` only when the source's size is known
    to be small (for example counted while it was written): it is then
    broadcast explicitly and the target is scanned, never shuffled.
    ``same_buckets=True`` is for a target and a source that are stored in the
    same buckets of the key: each bucket of the source is hashed in memory and
    neither side is shuffled or sorted.
    ``single_shuffle=True`` instead shuffles target and source together once
    and decides per key in a window: fewer stages, but every target row of a
    key lands in one task.
    """
    columns = target.columns
    src = source.select(*columns)
    key_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    keyed = target.select(*columns).where(~key_null)
    keyless = target.select(*columns).where(key_null)
    if source_is_small:
        decided = _newer_only_joins(keyed, src, keys, newer_than, "broadcast")
    elif same_buckets:
        decided = _newer_only_joins(keyed, src, keys, newer_than, "shuffle_hash")
    elif single_shuffle:
        decided = _newer_only_window(keyed, src, keys, newer_than)
    else:
        decided = _newer_only_joins(keyed, src, keys, newer_than)
    return decided.unionByName(keyless)


def _newer_only_window(keyed: DataFrame, src: DataFrame, keys: list[str], newer_than: str) -> DataFrame:
    columns = keyed.columns
    tagged = keyed.withColumn("_from_source", F.lit(False)).unionByName(src.withColumn("_from_source", F.lit(True)))
    per_key = Window.partitionBy(*keys)
    stored_max = F.max(F.when(~F.col("_from_source"), F.col(newer_than))).over(per_key)
    source_wins = F.col("_from_source") & (F.col("_stored_max").isNull() | (F.col(newer_than) > F.col("_stored_max")))
    decided = (
        tagged.withColumn("_stored_max", stored_max)
        .withColumn("_wins", source_wins)
        .withColumn("_key_won", F.max(F.col("_wins")).over(per_key))
    )
    keep = (F.col("_from_source") & F.col("_wins")) | (~F.col("_from_source") & ~F.col("_key_won"))
    return decided.where(keep).select(*columns)


def _newer_only_joins(
    keyed: DataFrame, src: DataFrame, keys: list[str], newer_than: str, strategy: str | None = None
) -> DataFrame:
    def hinted(side: DataFrame) -> DataFrame:
        return side.hint(strategy) if strategy else side

    stored = (
        keyed.join(hinted(src.select(*keys)), keys, "left_semi")
        .groupBy(*keys)
        .agg(F.max(newer_than).alias("_stored_max"))
    )
    winners = (
        hinted(src).join(stored, keys, "left")
        .where(F.col("_stored_max").isNull() | (F.col(newer_than) > F.col("_stored_max")))
        .select(*keyed.columns)
    )
    kept = keyed.join(hinted(winners.select(*keys)), keys, "left_anti")
    return kept.unionByName(winners)

"""Per-entity event history: counts, spans and status transitions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.money import beyond_cents, to_cents

BLOCK_SECONDS = 3600  # of a key's history that one task looks at together


def event_history(events: DataFrame, key: str, latest: DataFrame, state: str = "status") -> DataFrame:
    """Per key: events (log positions), first and last record time, distinct states, final state.

    ``events`` holds one row per log position with ``ingested_at``; ``latest``
    holds the one current row per key. Both are aggregated by key, so the
    join is between two frames already partitioned the same way.
    """
    per_key = events.groupBy(key).agg(
        F.count(F.lit(1)).alias("event_count"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
        F.count_distinct(F.col(state)).alias(f"{state}_count"),
    )
    final = latest.select(key, F.col(state).alias(f"final_{state}"))
    return per_key.join(final, key, "left")


def time_between_states(events: DataFrame, key: str, start: str, end: str, state: str = "status") -> DataFrame:
    """Per key that reached ``end``: first record time in ``start``, first in ``end``, and seconds between.

    States compare as exact text. ``seconds`` is NULL when the key never
    recorded ``start``; it can be negative when the start record arrived
    late. One partial aggregation per key, so a hot key costs one row per task.
    """
    first_start = F.min(F.when(F.col(state) == F.lit(start), F.col("ingested_at")))
    first_end = F.min(F.when(F.col(state) == F.lit(end), F.col("ingested_at")))
    spans = events.groupBy(key).agg(first_start.alias("_start"), first_end.alias("_end"))
    micros = F.unix_micros(F.col("_end")) - F.unix_micros(F.col("_start"))
    return spans.where(F.col("_end").isNotNull()).select(
        key,
        F.col("_start").alias(f"first_{start.lower()}_at"),
        F.col("_end").alias(f"first_{end.lower()}_at"),
        (micros / F.lit(1_000_000.0)).alias("seconds"),
    )


def with_neighbour(events: DataFrame, key: str, order: list[str], columns: list[str], name: str, later: bool = False) -> DataFrame:
    """Add ``name``, a struct of ``columns`` of the same key's event just before (or just after) each event.

    ``order`` names the columns that order a key's events, a timestamp first; it
    is NULL for the first event. A key's events are cut into blocks of time, so
    that one with a third of all events is many tasks' work. A task looks within
    its block, and the event that begins a block takes its neighbour from a table
    with one row per key and block.
    """
    place, value = F.struct(*order), F.struct(*columns)
    events = events.withColumn("_block", F.floor(F.unix_seconds(order[0]) / BLOCK_SECONDS))

    def nearest(column: Column, keys: list[str], by: list[str]) -> Column:
        return F.lag(column).over(Window.partitionBy(*keys).orderBy(*(F.col(x).desc() if later else F.col(x).asc() for x in by)))

    edges = events.groupBy(key, "_block").agg((F.min_by if later else F.max_by)(value, place).alias("_edge"))
    edges = edges.withColumn("_edge", nearest(F.col("_edge"), [key], ["_block"])).where("_edge IS NOT NULL")
    within = events.withColumn(name, nearest(value, [key, "_block"], order))
    return within.join(edges, [key, "_block"], "left").withColumn(name, F.coalesce(name, "_edge")).drop("_edge", "_block")


def state_periods(events: DataFrame, key: str, states: list[str], time: str = "ingested_at") -> DataFrame:
    """Runs of equal state in the history of each key: ``key, <states>, valid_from, valid_to``.

    ``events`` has one row per key and time. A run begins with the key's first
    event and with each one whose states differ from those before it (NULL equals
    NULL). It ends where the next begins; ``valid_to`` is NULL for the last run.
    """
    before = with_neighbour(events.select(key, time, *states), key, [time], states, "_before")
    begins = before.where(F.col("_before").isNull() | ~F.struct(*states).eqNullSafe(F.col("_before"))).drop("_before")
    periods = with_neighbour(begins, key, [time], [time], "_next", later=True)
    return periods.select(key, *states, F.col(time).alias("valid_from"), F.col(f"_next.{time}").alias("valid_to"))


def with_value_then(rows: DataFrame, key: str, at: str, values: DataFrame, since: str, name: str) -> DataFrame:
    """Add ``name``: the row of ``values`` of the same key that was the latest at the time ``at``, as a struct.

    ``at`` and ``since`` are whole seconds; of values that began at or before
    ``at`` the last one counts, and it is NULL if there is none. Rows without key
    or time get NULL. Keys are cut into blocks of time as in
    :func:`with_neighbour`, so a key with most of the rows is many tasks' work.
    """
    asking = F.col(key).isNotNull() & F.col(at).isNotNull()
    kept = F.struct(*rows.columns)
    asked = rows.where(asking).select(F.col(key).alias("_key"), F.col(at).alias("_time"), F.lit(1).alias("_asks"), kept.alias("_row"))
    given = values.select(F.col(key).alias("_key"), F.col(since).alias("_time"), F.lit(0).alias("_asks"), F.struct(*values.columns).alias("_value"))
    both = asked.unionByName(given, allowMissingColumns=True).withColumn("_block", F.floor(F.col("_time") / BLOCK_SECONDS))

    blocks = both.groupBy("_key", "_block").agg(F.max_by("_value", F.when(F.col("_value").isNotNull(), F.col("_time"))).alias("_edge"))
    earlier = Window.partitionBy("_key").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_edge", F.last("_edge", ignorenulls=True).over(earlier)).where("_edge IS NOT NULL")
    so_far = Window.partitionBy("_key", "_block").orderBy("_time", "_asks").rowsBetween(Window.unboundedPreceding, 0)
    found = both.withColumn("_value", F.last("_value", ignorenulls=True).over(so_far)).where("_asks = 1")
    found = found.join(blocks, ["_key", "_block"], "left").select("_row.*", F.coalesce("_value", "_edge").alias(name))
    return found.unionByName(rows.where(~asking), allowMissingColumns=True)


def state_transitions(events: DataFrame, key: str, state: str = "status") -> DataFrame:
    """Count moves between consecutive differing states of each key.

    Events of a key are ordered by record time, then partition, then offset.
    NULL differs from any text and equals NULL; repeated states add nothing.
    Returns ``from_<state>, to_<state>, transitions, orders``.
    """
    moves = with_neighbour(events, key, ["ingested_at", "partition", "offset"], [state], "_from")
    moves = moves.where(F.col("_from").isNotNull() & ~F.col(f"_from.{state}").eqNullSafe(F.col(state)))
    return moves.groupBy(F.col(f"_from.{state}").alias(f"from_{state}"), F.col(state).alias(f"to_{state}")).agg(
        F.count(F.lit(1)).alias("transitions"),
        F.count_distinct(key).alias("orders"),
    )


def backlog_by_day(states: DataFrame, key: str, state: str = "status", amount: str = "amount") -> DataFrame:
    """Keys and amounts that stood in each state at the end of each day.

    ``states`` has one row per ``day`` and key, the key's last state of that day;
    a key stays in it until its next row. Each row adds to its own state and
    takes from the one before, so that no key is repeated for the days without
    news. The sums of these changes then run over the days. Returns ``day,
    <state>, order_count, total_amount`` for every day in ``states`` and state
    that has any key then; amounts as in :func:`ledgerline.functions.money.money_total`.
    """
    before = F.lag(F.struct(state, amount)).over(Window.partitionBy(key).orderBy("day"))  # a row per day at most
    moves = states.select("day", F.struct(state, amount).alias("_new"), before.alias("_old"))
    signed = F.array(F.struct(F.lit(1).alias("sign"), F.col("_new").alias("s")), F.struct(F.lit(-1).alias("sign"), F.col("_old").alias("s")))
    moves = moves.select("day", F.inline(signed)).where("s IS NOT NULL").select("day", "sign", "s.*")
    # Amounts too large for cents are counted, so that their sum is dropped with the last of them.
    parts = {"order_count": F.lit(1), "_amounts": F.col(amount).isNotNull().cast("int"), "_cents": to_cents(amount), "_larges": beyond_cents(amount).isNotNull().cast("int"), "_large": beyond_cents(amount)}
    changes = moves.groupBy(state, "day").agg(*(F.sum(F.col("sign") * F.coalesce(x, F.lit(0))).alias(k) for k, x in parts.items()))

    days = Window.partitionBy(state).orderBy("day")
    so_far = changes.select("day", state, F.lead("day").over(days).alias("_until"), *(F.sum(k).over(days).alias(k) for k in parts))
    every = states.agg(F.array_sort(F.collect_set("day"))).scalar()
    first, until = F.array_position(every, F.col("day")), F.array_position(every, F.col("_until"))
    lasts = F.slice(every, first.cast("int"), (F.coalesce(until, F.size(every) + 1) - first).cast("int"))
    total = F.col("_cents").cast("double") + F.when(F.col("_larges") > 0, F.col("_large")).otherwise(0)
    return so_far.where("order_count > 0").select(
        F.explode(lasts).alias("day"), state, F.col("order_count").cast("bigint").alias("order_count"), F.when(F.col("_amounts") > 0, total).alias("total_amount")
    )

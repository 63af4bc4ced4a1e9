"""Reports over a key's whole history: daily summaries, regular series and visits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.time import bigint, difference, shifted, window_start
from eventide.plans.scan import Agg, ordered_scan, stored

MINUTE, HOUR, DAY = 60_000, 3_600_000, 86_400_000


def held_values(rows: DataFrame, longest: int, key: str = "sensor_id", value: str = "temperature",
                order: tuple | list = ("ts_ms", "seq")) -> DataFrame:
    """The stretches of time for which a value holds: ``key, value, _from, _to``.

    A value holds until the key's next row, but for ``longest`` ms at most, and
    so does the last one. Each row closes the stretch of the row before it, so
    the history of a key can be cut and spread over many tasks.
    """
    time = order[0]
    rows = rows.select(key, value, *order)
    seen = ordered_scan(rows, list(order), {"_from": Agg("last", time, inclusive=False),
                                            "_held": Agg("last", value, inclusive=False)}, by=[key], width=HOUR)
    closed = seen.where("_from IS NOT NULL").select(
        key, F.col("_held").alias(value), "_from", F.least(F.col(time), shifted(F.col("_from"), longest)).alias("_to"))
    last = rows.groupBy(key).agg(F.max(F.struct(*order, value)).alias("_last")).select(
        key, f"_last.{value}", F.col(f"_last.{time}").alias("_from"), shifted(F.col(f"_last.{time}"), longest).alias("_to"))
    return closed.union(last).where("_from < _to")


def daily_report(rows: DataFrame, limit: float = 32.0, longest: int = 10_000, key: str = "sensor_id",
                 value: str = "temperature", order: tuple | list = ("ts_ms", "seq")) -> DataFrame:
    """Per key and UTC day: the time observed, the time below ``limit``, and the mean weighted by time.

    Values hold as in ``held_values``, for less than a day; a stretch that
    crosses midnight counts in each day with its part.
    """
    held = (held_values(rows, longest, key, value, order)
            .withColumn("_day", window_start(F.col("_from"), DAY))
            .withColumn("_next", window_start(F.col("_to") - bigint(1), DAY)))
    parts = F.when(F.col("_day") == F.col("_next"), F.array(
        F.struct(F.col("_day").alias("day_start_ms"), (F.col("_to") - F.col("_from")).alias("_ms")))).otherwise(F.array(
            F.struct(F.col("_day").alias("day_start_ms"), (F.col("_next") - F.col("_from")).alias("_ms")),
            F.struct(F.col("_next").alias("day_start_ms"), (F.col("_to") - F.col("_next")).alias("_ms"))))
    ms = F.col("_ms")
    return (held.select(key, value, F.inline(parts)).groupBy(key, "day_start_ms").agg(
        F.sum(ms).alias("observed_ms"), F.sum(F.when(F.col(value) < F.lit(limit), ms).otherwise(0)).alias("freezing_ms"),
        (F.sum(F.col(value) * ms) / F.sum(ms)).alias("mean_temp")))


def minute_series(rows: DataFrame, longest: int = 60, key: str = "sensor_id", value: str = "temperature",
                  order: tuple | list = ("ts_ms", "seq")) -> DataFrame:
    """Each key's last value of every minute, carried into at most ``longest`` empty minutes of a gap.

    Returns ``key, minute_start_ms, value, carried_minutes`` (0 where the minute
    has rows). Nothing is carried past a key's last row. Rows are reduced to one
    a minute before a key's minutes come together, half a million a year.
    """
    minutes = rows.groupBy(key, window_start(F.col(order[0]), MINUTE).alias("_minute")).agg(
        F.max(F.struct(*order, value)).alias("_last"))
    following = F.lead("_minute").over(Window.partitionBy(key).orderBy("_minute"))
    empty = F.coalesce(F.floor(difference(following, F.col("_minute")) / MINUTE) - 1, F.lit(0))
    carried = F.greatest(F.least(empty, F.lit(longest)), F.lit(0)).cast("int")
    return (minutes.withColumn("_carried", carried)
            .select(key, "_minute", f"_last.{value}", F.explode(F.sequence(F.lit(0), "_carried")).alias("carried_minutes"))
            .select(key, (F.col("_minute") + F.col("carried_minutes") * bigint(MINUTE)).alias("minute_start_ms"),
                    value, "carried_minutes"))


def funnel(actions: DataFrame, steps: list[str], gap: int = 600_000, key: str = "user_id",
           action: str = "action", order: tuple | list = ("ts_ms", "seq")) -> DataFrame:
    """Each key's visits and how many of ``steps`` they took in the given order.

    A visit ends when the key's next action comes more than ``gap`` ms later.
    Returns ``key, session_start_ms, session_end_ms, actions, steps``. The
    earliest time at which a visit can have taken a step follows from that of
    the step before, so no visit's actions are gathered in a list.
    """
    time = order[0]
    visit = [key, "session_start_ms"]
    before = ordered_scan(actions.where(F.col(key).isNotNull()).select(key, action, *order), list(order),
                          {"_previous": Agg("last", time, inclusive=False)}, by=[key], width=DAY)
    stays = F.coalesce(difference(F.col(time), F.col("_previous")) <= gap, F.lit(False))
    marked = before.withColumn("_start", F.when(~stays, F.col(time))).drop("_previous")
    rows = stored(ordered_scan(marked, list(order), {"session_start_ms": Agg("last_valid", "_start")}, by=[key], width=DAY)
                  .select(*visit, action, F.struct(*order).alias("_at")))

    taken = rows.where(F.col(action) == steps[0]).groupBy(*visit).agg(F.min("_at").alias("_since"))
    reached = [taken]
    for step in steps[1:]:
        taken = (rows.where(F.col(action) == step).join(taken, visit).where(F.col("_at") > F.col("_since"))
                 .groupBy(*visit).agg(F.min("_at").alias("_since")))
        reached.append(taken)
    parts = rows.groupBy(*visit).agg(F.max(f"_at.{time}").alias("session_end_ms"), F.count(F.lit(1)).alias("actions"),
                                     F.lit(0).alias("steps"))
    for n, taken in enumerate(reached, 1):
        parts = parts.unionByName(taken.select(*visit, F.lit(n).alias("steps")), allowMissingColumns=True)
    return parts.groupBy(*visit).agg(*[F.max(c).alias(c) for c in ("session_end_ms", "actions", "steps")])

"""Timers and early window results, as rows.

A keyed timer registered at time ``t`` fires once per distinct ``(key, t)``;
every pending timer fires at the end of a bounded input, so the table form
of a timer job is the set of distinct timer times. Early firing releases a
window's running count at each whole-second watermark crossing before the
final count, and is computed as joins and grouped sums rather than per-row
callbacks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.time import FIRST, next_boundary, shifted, window_start
from eventide.operators import watermarks as wmk


# Tick of rows that came before any watermark: below every real one, shown as -1.
NO_WATERMARK = FIRST


def label_first_tick(firings: DataFrame) -> DataFrame:
    return firings.withColumn("tick_ms", F.when(F.col("tick_ms") == NO_WATERMARK, F.lit(-1).cast("bigint"))
                              .otherwise(F.col("tick_ms")))


def distinct_timers(events: DataFrame, key: str, clock: str, delay: int,
                    out: str = "fire_ms") -> DataFrame:
    """One row per distinct ``(key, clock + delay)``: each row registers a
    timer ``delay`` after its time on ``clock``; equal timers are one."""
    return events.select(key, shifted(F.col(clock), delay).alias(out)).distinct()


def early_fire_event_time(events: DataFrame, key: str = "key", ts: str = "ts_ms",
                          size: int = 10000, step: int = 1000, lag: int = 1,
                          order: tuple | list = ("arrival_ms", "seq")) -> DataFrame:
    """Cumulative window counts at each whole-``step`` watermark crossing.

    Rules: the watermark after a row is the greatest time so far minus
    ``lag``; rows for closed windows (``end - 1 <= watermark before``) are
    dropped. A crossing is a row after which ``floor(watermark / step)``
    grows or first exists, plus one at the end of input; its tick is the
    next multiple of ``step`` above the watermark before it (-1 when there
    was none). A window fires at each crossing at or after its first kept
    row whose tick is below its end, with its count so far, and finally with
    tick ``end - 1`` and its total.

    Plan: a row's tick is the tick of the first crossing at or after it, so
    counts group by ``(key, window, tick)``. After a window's first crossing
    every later crossing tick lies inside ``[start, end)``; those come from
    an equi-join of the distinct crossing ticks on the window start, and
    running sums per window (a handful of rows) give the counts.
    """
    cols = [key, ts, *order]
    marked = wmk.with_watermark(events.select(*cols), lag, ts=ts, order=order)
    wm = F.col("watermark_ms")
    start = window_start(F.col(ts), size)
    marked = marked.withColumns({
        "tick_ms": F.when(wm.isNull(), F.lit(NO_WATERMARK)).otherwise(next_boundary(wm, step)),
        "window_start_ms": start,
        "window_end_ms": shifted(start, size),
    })
    kept = wm.isNull() | (shifted(F.col("window_end_ms"), -1) > wm)
    # One aggregation over all rows feeds every branch below, so Spark
    # reuses its exchange and the watermark scan runs once.
    per_tick_all = marked.groupBy(key, "window_start_ms", "window_end_ms", "tick_ms").agg(
        F.count(F.when(kept, True)).alias("_n"), F.max(ts).alias("_max_ts"))
    per_tick = per_tick_all.where(F.col("_n") > 0).drop("_max_ts")

    final_tick = per_tick_all.agg(next_boundary(shifted(F.max("_max_ts"), -lag), step).alias("tick_ms"))
    crossings = per_tick_all.select("tick_ms").union(final_tick).distinct()
    crossings = crossings.where(F.col("tick_ms") > NO_WATERMARK).withColumn(
        "window_start_ms", window_start(F.col("tick_ms"), size))

    windows = per_tick.groupBy(key, "window_start_ms", "window_end_ms").agg(
        F.min("tick_ms").alias("_first_tick"), F.sum("_n").alias("_total"))
    inner = (windows.join(crossings, "window_start_ms")
             .where((F.col("tick_ms") >= F.col("_first_tick"))
                    & (F.col("tick_ms") < F.col("window_end_ms"))))
    first = windows.where(F.col("_first_tick") < F.col("window_start_ms")).select(
        key, "window_start_ms", "window_end_ms", F.col("_first_tick").alias("tick_ms"))
    firings = inner.select(key, "window_start_ms", "window_end_ms", "tick_ms").unionByName(first)

    probes = firings.select(key, "window_end_ms", "tick_ms", F.lit(0).cast("bigint").alias("_n"),
                            F.lit(1).alias("_probe"))
    adds = per_tick.select(key, "window_end_ms", "tick_ms", "_n", F.lit(0).alias("_probe"))
    running = Window.partitionBy(key, "window_end_ms").orderBy("tick_ms", "_probe").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    early = (probes.unionByName(adds)
             .withColumn("count", F.sum("_n").over(running))
             .where(F.col("_probe") == 1)
             .select(key, "window_end_ms", "tick_ms", "count"))
    final = windows.select(key, "window_end_ms", shifted(F.col("window_end_ms"), -1).alias("tick_ms"),
                           F.col("_total").alias("count"))
    return label_first_tick(early).unionByName(final)


def early_fire_processing_time(rows: DataFrame, key: str, clock: str = "arrival_ms",
                               size: int = 10000, step: int = 1000) -> DataFrame:
    """Cumulative counts of each window at every wall-clock ``step``.

    For a window with first arrival ``f``: one row per multiple ``tick`` of
    ``step`` with ``f < tick < end``, counting the window's rows that arrived
    strictly before ``tick``; then ``(end - 1, total)``. Rows are first
    counted per ``step`` slot; each slot's count is added to every later tick
    of its window (at most ``size / step`` of them).
    """
    start = window_start(F.col(clock), size)
    slots = rows.select(key, start.alias("window_start_ms"),
                        (F.floor(F.col(clock) / F.lit(step))).cast("bigint").alias("_slot"))
    per_slot = slots.groupBy(key, "window_start_ms", "_slot").agg(F.count(F.lit(1)).alias("_n"))
    end = shifted(F.col("window_start_ms"), size)
    last_tick = shifted(end, -1) / F.lit(step)
    first_tick = shifted(F.col("_slot"), 1)
    last = F.floor(last_tick).cast("bigint")
    ticks = per_slot.withColumn("_tick", F.explode(F.when(
        first_tick <= last, F.sequence(first_tick, last)).otherwise(F.array().cast("array<bigint>"))))
    early = ticks.groupBy(key, "window_start_ms", "_tick").agg(F.sum("_n").alias("count")).select(
        key, shifted(F.col("window_start_ms"), size).alias("window_end_ms"),
        (F.col("_tick") * F.lit(step)).alias("tick_ms"), "count")
    final = per_slot.groupBy(key, "window_start_ms").agg(F.sum("_n").alias("count")).select(
        key, shifted(F.col("window_start_ms"), size).alias("window_end_ms"),
        shifted(F.col("window_start_ms"), size - 1).alias("tick_ms"), "count")
    return early.unionByName(final)

"""Late data on event-time windows: dropping, diverting and correcting.

Inputs carry a per-row ``watermark_ms`` (see ``watermarks``). Two kinds of
late are distinguished:

* row-late: the row's time is strictly below its watermark;
* window-late: the row's window ``[start, end)`` has closed, i.e.
  ``end - 1 <= watermark``. A row behind the watermark still counts while
  its window is open.

With allowed lateness ``L`` a row is on time while ``watermark < end - 1``,
dropped once ``end - 1 + L <= watermark``, and accepted late in between.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.time import difference, shifted, window_start
from eventide.plans.scan import TASK_ROWS, Agg, dealt, ordered_scan

WM = "watermark_ms"


def row_is_late(ts: str = "ts_ms", wm: str = WM):
    return F.coalesce(F.col(ts) < F.col(wm), F.lit(False))


def window_closed(end: str = "window_end_ms", wm: str = WM):
    """The row's window had closed when it arrived (``end - 1 <= wm``)."""
    return F.coalesce(shifted(F.col(end), -1) <= F.col(wm), F.lit(False))


def assign_window(events: DataFrame, size: int, ts: str = "ts_ms") -> DataFrame:
    start = window_start(F.col(ts), size)
    return events.withColumns({"window_start_ms": start, "window_end_ms": shifted(start, size)})


def split_row_late(events: DataFrame, ts: str = "ts_ms", wm: str = WM) -> tuple[DataFrame, DataFrame]:
    """``(on_time, late)`` by the row-late rule; a NULL watermark is on time."""
    late = row_is_late(ts, wm)
    return events.where(~late), events.where(late)


def split_window_late(events: DataFrame, size: int, ts: str = "ts_ms",
                      wm: str = WM) -> tuple[DataFrame, DataFrame]:
    """``(kept, late)``: rows of open windows, and rows whose window closed."""
    windowed = assign_window(events, size, ts)
    closed = window_closed(wm=wm)
    return windowed.where(~closed), windowed.where(closed)


def count_on_close(events: DataFrame, key: str, size: int, ts: str = "ts_ms",
                   wm: str = WM) -> DataFrame:
    """One final count per key and window over the rows of open windows;
    rows for closed windows are dropped."""
    kept, _ = split_window_late(events, size, ts, wm)
    return kept.groupBy(key, "window_start_ms", "window_end_ms").agg(
        F.count(F.lit(1)).alias("count"))


def classify_lateness(events: DataFrame, size: int, lateness: int, ts: str = "ts_ms",
                      wm: str = WM) -> DataFrame:
    """Add ``window_end_ms`` and ``status``: ``on_time``, ``late`` or ``dropped``."""
    windowed = assign_window(events, size, ts)
    e = shifted(F.col("window_end_ms"), -1)
    w = F.col(wm)
    status = (F.when(w.isNull() | (w < e), F.lit("on_time"))
              .when(shifted(e, lateness) <= w, F.lit("dropped"))
              .otherwise(F.lit("late")))
    return windowed.withColumn("status", status)


def lateness_updates(events: DataFrame, key: str, size: int, lateness: int,
                     order: tuple | list = ("arrival_ms", "seq"), ts: str = "ts_ms",
                     value: str | None = None, wm: str = WM, rows: int = 0,
                     task_rows: int = TASK_ROWS) -> DataFrame:
    """First results and corrections of windows with allowed lateness.

    A window's on-time rows give one first result; each accepted late row,
    in arrival order, gives the window's cumulative result so far.
    ``is_update`` is true when the window already had a result, so a late
    row into an empty window is a first result. Returns ``key,
    window_end_ms, count, is_update`` and, with ``value``, ``avg_temp``.
    ``rows`` is the number of events; many are dealt to more tasks than the
    session's shuffles have, so that no task's share grows with the input.
    """
    classified = dealt(classify_lateness(events, size, lateness, ts, wm), rows, [key, "window_end_ms"], task_rows)
    aggs = [F.count(F.lit(1)).alias("_n")]
    if value:
        aggs.append(F.sum(value).alias("_sum"))
    # On-time rows, nearly all of them, are aggregated before the shuffle.
    on_time = classified.where(F.col("status") == "on_time").groupBy(key, "window_end_ms").agg(*aggs)

    late = classified.where(F.col("status") == "late")
    w = Window.partitionBy(key, "window_end_ms").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    late_cols = [F.count(F.lit(1)).over(w).alias("_late_n")]
    if value:
        late_cols.append(F.sum(value).over(w).alias("_late_sum"))
    late_ranked = late.select(key, "window_end_ms", *late_cols)
    # On-time totals per window are one row per window; joined to the few
    # late rows by (key, window_end) as an ordinary shuffle join.
    corrected = late_ranked.join(on_time, [key, "window_end_ms"], "left")
    base_n = F.coalesce(F.col("_n"), F.lit(0))
    corr_cols = [key, "window_end_ms", (base_n + F.col("_late_n")).alias("count")]
    first_cols = [key, "window_end_ms", F.col("_n").alias("count")]
    if value:
        total = F.coalesce(F.col("_sum"), F.lit(0.0)) + F.col("_late_sum")
        corr_cols.append((total / (base_n + F.col("_late_n"))).alias("avg_temp"))
        first_cols.append((F.col("_sum") / F.col("_n")).alias("avg_temp"))
    corr_cols.append(((base_n > 0) | (F.col("_late_n") > 1)).alias("is_update"))
    first_cols.append(F.lit(False).alias("is_update"))
    return on_time.select(*first_cols).unionByName(corrected.select(*corr_cols))


def latest_counts(updates: DataFrame, key: str) -> DataFrame:
    """Upsert view of a stream of window results: per ``(key, window_end_ms)``
    the newest count, which is the largest since counts only grow."""
    return updates.groupBy(key, "window_end_ms").agg(F.max("count").alias("count"))


def smallest_bounds(events: DataFrame, per_thousand: list[int], wm: str = WM,
                    end: str = "window_end_ms") -> DataFrame:
    """The smallest disorder bound that loses at most each share of events.

    ``wm`` is the greatest time of all earlier events. With bound ``b`` an event
    is lost when ``end - 1 <= wm - b``, so what counts is by how much its
    window had been passed. Events are counted by that delay, and a running
    sum from the greatest delay down gives the loss of every bound. Returns
    ``max_lost_per_1000, bound_ms, lost``; a bound beyond 64 bits is NULL.
    """
    late_by = shifted(difference(F.col(wm), F.col(end)), 1)
    delays = events.select(F.when(late_by >= 0, -late_by).alias("_d")).groupBy("_d").agg(F.count(F.lit(1)).alias("_n"))
    n, lost = delays.agg(F.sum("_n"), F.sum(F.when(F.col("_d").isNotNull(), F.col("_n")))).first()
    n, lost = n or 0, lost or 0
    # Every distinct delay is one row here; the bound just above it loses the greater ones.
    above = ordered_scan(delays.where("_d IS NOT NULL"), ["_d"], {"_lost": Agg("sum", "_n", inclusive=False)})
    answers = []
    for share in per_thousand:
        allowed = share * n // 1000
        least = F.min(F.when(F.col("_lost") <= allowed, F.struct((-F.col("_d")).alias("late_by"), "_lost")))
        bound = F.try_add(least["late_by"], F.lit(1).cast("bigint"))
        none = F.lit(lost <= allowed)
        answers.append(F.struct(
            F.lit(share).alias("max_lost_per_1000"), F.when(none, F.lit(0).cast("bigint")).otherwise(bound).alias("bound_ms"),
            F.when(none, F.lit(lost).cast("bigint")).otherwise(least["_lost"]).alias("lost")))
    return above.agg(F.array(*answers).alias("_a")).select(F.inline("_a"))

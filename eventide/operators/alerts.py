"""Stateful alerts over each key's rows in arrival order.

The per-key state of a streaming alert (the last value, a pending deadline)
becomes, on a table, a running value from ``ordered_scan``: the previous
reading of the same sensor is the scan's exclusive ``last``. The scan cuts a
sensor's rows by arrival time, so one hot sensor is spread over many tasks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.plans.scan import Agg, ordered_scan
from eventide.session import ensure_shipped

ORDER = ("arrival_ms", "seq")


def with_previous(rows: DataFrame, key: str, value: str, order: tuple | list = ORDER,
                  out: str = "previous") -> DataFrame:
    """Add the key's previous ``value`` in arrival order (NULL for its first row)."""
    return ordered_scan(rows, list(order), {out: Agg("last", value, inclusive=False)}, by=[key])


def jump_alerts(rows: DataFrame, key: str = "sensor_id", value: str = "temperature",
                threshold: float = 10.0, order: tuple | list = ORDER,
                keep: list[str] | tuple = ()) -> DataFrame:
    """Rows whose value differs from the key's previous value by strictly
    more than ``threshold``: ``key, seq, previous_temp, current_temp`` (plus
    the ``keep`` columns). A key's first row never alerts."""
    cols = list(dict.fromkeys([key, value, *order, *keep]))
    return jumps(with_previous(rows.select(*cols), key, value, order, "previous_temp"),
                 key, value, threshold, keep)


def jumps(prev: DataFrame, key: str = "sensor_id", value: str = "temperature", threshold: float = 10.0,
          keep: list[str] | tuple = ()) -> DataFrame:
    """``jump_alerts`` over rows that carry their ``previous_temp`` already."""
    diff = F.abs(F.col(value) - F.col("previous_temp"))
    return prev.where(F.col("previous_temp").isNotNull() & (diff > F.lit(threshold))).select(
        key, "seq", "previous_temp", F.col(value).alias("current_temp"), *keep)


def change_alerts(rows: DataFrame, key: str = "sensor_id", value: str = "temperature",
                  threshold: float = 10.0, order: tuple | list = ORDER,
                  initial: float = 0.0) -> DataFrame:
    """Rows whose absolute change from the key's previous value (``initial``
    before the first) exceeds ``threshold``: ``key, seq, value, difference``."""
    prev = with_previous(rows.select(key, value, *order), key, value, order, "_prev")
    diff = F.abs(F.col(value) - F.coalesce(F.col("_prev"), F.lit(initial)))
    return prev.where(diff > F.lit(threshold)).select(key, "seq", value, diff.alias("difference"))


_DEADLINES = T.StructType([
    T.StructField("_key", T.StringType()),
    T.StructField("alert_ms", T.LongType()),
    T.StructField("pending", T.BooleanType()),
])

# Kinds of rows the run fold sees, in their order at equal times.
SEED, END, RISE = 0, 1, 2
# Arrival time given to carried state so it sorts before every real row.
BEFORE_ALL = -(2 ** 62)


def _fold_runs(hold: int):
    """Fold each ``(key, run)`` in order: a rise with no deadline pending (or
    one already due) sets one ``hold`` later; a run's end fires a due deadline
    and cancels the rest; a run without an end leaves its deadline pending."""

    def fold(batches):
        run_key = None
        deadline = None
        out_k: list = []
        out_t: list = []
        out_p: list = []

        def emit(pending: bool):
            nonlocal deadline
            if deadline is not None:
                out_k.append(run_key[0])
                out_t.append(deadline)
                out_p.append(pending)
            deadline = None

        for pdf in batches:
            cols = zip(pdf["_key"].to_numpy(dtype=object), pdf["_run"].to_numpy(dtype=np.int64),
                       pdf["_t"].to_numpy(dtype=np.int64), pdf["_kind"].to_numpy(dtype=np.int64),
                       pdf["_deadline"].to_numpy(dtype=object))
            for k, r, t, kind, carried in cols:
                if run_key != (k, r):
                    emit(pending=True)
                    run_key = (k, r)
                if kind == SEED:
                    deadline = None if carried is None or pd.isna(carried) else int(carried)
                    continue
                if deadline is not None and deadline <= t:
                    emit(pending=False)
                if kind == END:
                    deadline = None
                    run_key = (k, r, "ended")
                    continue
                if deadline is None:
                    deadline = int(t) + hold
            if out_k:
                yield pd.DataFrame({"_key": out_k, "alert_ms": out_t, "pending": out_p})
                out_k, out_t, out_p = [], [], []
        emit(pending=True)
        if out_k:
            yield pd.DataFrame({"_key": out_k, "alert_ms": out_t, "pending": out_p})

    return fold


def rising_deadlines(rows: DataFrame, key: str = "sensor_id", value: str = "temperature",
                     clock: str = "arrival_ms", hold: int = 1000,
                     order: tuple | list = ORDER, seeds: DataFrame | None = None,
                     previous: str | None = None) -> DataFrame:
    """Deadlines of the rising rule: ``_key, alert_ms, pending``.

    ``pending`` marks a deadline that no later row of its key settled; on a
    bounded input those fire at the end. ``seeds`` (``key, prev, deadline``)
    is carried state from earlier input: each key's last value and its
    pending deadline, if any. Without seeds, ``previous`` may name a column that
    holds each row's previous value already.

    Plan: the previous value and the running count of resets come from two
    ordered scans; the resets cut each key into independent runs, which are
    hash-distributed by ``(key, run)``, so a hot key's runs spread over all
    tasks. A run that ends within ``hold`` of its first rise gives no alert;
    only the others are folded in order, in Python.
    """
    spark = rows.sparkSession
    ensure_shipped(spark)
    base = rows.select(F.col(key).alias("_key"), F.col(value).alias("_v"),
                       F.col(clock).alias("_t"), *order,
                       F.lit(None).cast("bigint").alias("_deadline"),
                       *([F.col(previous).alias("_prev")] if previous else []))
    if seeds is not None:
        seed_rows = seeds.select(F.col(key).alias("_key"), F.col("prev").alias("_v"),
                                 F.lit(BEFORE_ALL).alias("_t"),
                                 *[F.lit(BEFORE_ALL).alias(c) for c in order],
                                 F.col("deadline").alias("_deadline"))
        base = seed_rows.unionByName(base)
    prev = base if previous else ordered_scan(
        base, list(order), {"_prev": Agg("last", "_v", inclusive=False)}, by=["_key"])
    p = F.coalesce(F.col("_prev"), F.lit(0.0))
    flagged = prev.withColumns({
        "_reset": ((p == F.lit(0.0)) | (F.col("_v") < p)).cast("bigint"),
        "_rise": (p != F.lit(0.0)) & (F.col("_v") > p),
    })
    runs = ordered_scan(flagged.select("_key", "_t", "_reset", "_rise", "_deadline", *order),
                        list(order), {"_run": Agg("sum", "_reset")}, by=["_key"])
    fold_cols = ["_key", "_run", "_t", "_kind", "_deadline", *order]
    # All kinds come from one pass, as each further use of the scans would move all rows again.
    # A reset row starts run r and ends run r - 1.
    none = F.lit(None).cast("bigint")
    kinds = [(F.col("_rise"), F.col("_run"), RISE, F.col("_deadline")),
             (F.col("_reset") == 1, F.col("_run") - F.lit(1), END, none)]
    if seeds is not None:
        kinds.append((F.col("_deadline").isNotNull(), F.col("_run"), SEED, F.col("_deadline")))
    found = F.array(*[F.when(holds, F.struct(r.alias("_run"), F.lit(kind).alias("_kind"), carried.alias("_deadline")))
                      for holds, r, kind, carried in kinds])
    folded = runs.select("_key", "_t", *order, F.explode(found).alias("_found")).where("_found IS NOT NULL").select(
        "_key", "_t", *order, "_found.*")
    run = Window.partitionBy("_key", "_run")
    first = F.min(F.when(F.col("_kind") == RISE, F.col("_t"))).over(run)
    end = F.min(F.when(F.col("_kind") == END, F.col("_t"))).over(run)
    seeded = F.max("_deadline").over(run).isNotNull()
    folded = (folded.select(*fold_cols).repartition("_key", "_run")
              .withColumn("_lasts", seeded | end.isNull() | (end >= first + F.lit(hold)))
              .where("_lasts").select(*fold_cols)
              .sortWithinPartitions("_key", "_run", "_t", *order, "_kind"))
    return folded.select("_key", "_run", "_t", "_kind", "_deadline").mapInPandas(
        _fold_runs(hold), _DEADLINES)


def rising_alerts(rows: DataFrame, key: str = "sensor_id", value: str = "temperature",
                  clock: str = "arrival_ms", hold: int = 1000,
                  order: tuple | list = ORDER, previous: str | None = None) -> DataFrame:
    """Alerts when a value rises and then shows no fall for ``hold`` ms.

    Per key, ``prev`` starts at 0.0. A row with ``prev == 0.0`` or a value
    below ``prev`` is a reset and cancels any pending deadline (after firing
    one that is due at or before it); a rise with nothing pending sets a
    deadline at ``clock + hold``; equal values change nothing; deadlines
    still pending at the end fire. Returns ``key, alert_ms``.
    """
    out = rising_deadlines(rows, key, value, clock, hold, order, previous=previous)
    return out.select(F.col("_key").alias(key), "alert_ms")


def running_min(rows: DataFrame, key: str = "sensor_id", value: str = "temperature",
                time: str = "ts_ms", order: tuple | list = ORDER) -> DataFrame:
    """One row per input row: the key's lowest value so far (this row
    included), with the time of the key's first row."""
    scanned = ordered_scan(rows.select(key, value, time, *order), list(order),
                           {"min_temp": Agg("min", value), "_first_time": Agg("first", time)},
                           by=[key])
    return scanned.select("seq", key, F.col("_first_time").alias(time), "min_temp")


def running_reduce(rows: DataFrame, key: str = "sensor_id", value: str = "temperature",
                   time: str = "ts_ms", order: tuple | list = ORDER) -> DataFrame:
    """A running pairwise fold per key to ``(key, 0, lowest value so far)``:
    a key's first row is emitted unchanged (its own time), every later row
    with time 0."""
    scanned = ordered_scan(rows.select(key, value, time, *order), list(order),
                           {"min_temp": Agg("min", value), "_n": Agg("count")}, by=[key])
    ts = F.when(F.col("_n") == 1, F.col(time)).otherwise(F.lit(0).cast("bigint"))
    return scanned.select("seq", key, ts.alias(time), "min_temp")


def spells_below(rows: DataFrame, limit: float, key: str = "sensor_id", value: str = "temperature",
                 order: tuple | list = ("ts_ms", "seq")) -> DataFrame:
    """Unbroken runs of a key's values below ``limit``, in ``order``.

    A value at or above the limit ends a run. Counting those before each row
    numbers the runs, and the row that ends a run has the run's own number, so
    one grouped aggregate gives a run's start, end, rows and lowest value.
    """
    time, tie = order
    low = F.col(value) < F.lit(limit)
    marked = rows.select(key, value, *order).withColumn("_ends", F.when(low, 0).otherwise(1).cast("bigint"))
    numbered = ordered_scan(marked, list(order), {"_run": Agg("sum", "_ends", inclusive=False)}, by=[key])
    runs = numbered.groupBy(key, "_run").agg(
        F.min(F.when(low, F.struct(time, tie))).alias("_start"), F.min(F.when(~low, F.col(time))).alias("end_ms"),
        F.count_if(low).alias("readings"), F.min(F.when(low, F.col(value))).alias("min_temp"))
    return runs.where("readings > 0").select(
        key, F.col(f"_start.{tie}").alias("start_seq"), F.col(f"_start.{time}").alias("start_ms"), "end_ms",
        "readings", "min_temp")

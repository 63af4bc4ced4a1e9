"""Stream forms of the event-time, alert and gate operators.

Each ``*_step`` returns a step for ``run_carried``: it runs the table
operator on one micro-batch, seeded with the state carried from earlier
batches, and returns the rows to append plus the new state. Because the
seeded table operator applies the same rules row by row, the appended rows of
all batches equal the table operator's result on the whole input, whatever
the batch cuts. Batches are assumed to follow arrival order.

Carried state stays small: a one-row clock (the greatest event time so far),
the windows still open, or one row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.functions.time import FIRST, LAST, next_boundary, shifted, window_start
from eventide.operators import alerts, joins, lateness, timers, watermarks
from eventide.operators.windows import merged_minima, sliding_minima
from eventide.plans.scan import Agg, ordered_scan
from eventide.streaming.runner import held
from eventide.operators.ingest import (
    event_line_rejects,
    parse_event_lines,
    parse_reading_lines,
    reading_line_rejects,
    reading_rejects,
    valid_readings,
)

EVENT_COLS = ["key", "ts_ms", "arrival_ms", "seq"]

# State of event-time steps: one ``clock`` row and one row per open window.
WINDOW_STATE = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("key", T.StringType()),
    T.StructField("window_start_ms", T.LongType()),
    T.StructField("n", T.LongType()),
    T.StructField("n_late", T.LongType()),
    T.StructField("emitted", T.BooleanType()),
    T.StructField("max_ts", T.LongType()),
])


def _clock(state: DataFrame | None) -> int | None:
    """The carried greatest event time (a single row)."""
    if state is None:
        return None
    row = state.where(F.col("kind") == "clock").select("max_ts").first()
    return None if row is None else row[0]


def _windows(state: DataFrame | None, spark) -> DataFrame:
    if state is None:
        return spark.createDataFrame([], WINDOW_STATE)
    return state.where(F.col("kind") == "window")


def _clock_row(spark, max_ts: int | None) -> DataFrame:
    return spark.createDataFrame([("clock", None, None, None, None, None, max_ts)], WINDOW_STATE)


def _max_or(df: DataFrame, col: str, seed: int | None) -> int | None:
    got = df.agg(F.max(col)).first()[0]
    if got is None:
        return seed
    return got if seed is None else max(got, seed)


def late_split_step(lag: int = 1):
    """Route events strictly behind the carried ascending watermark to
    ``late`` (with the watermark they saw), the rest to ``on_time``."""

    def step(batch: DataFrame, state: DataFrame | None, _batch_id: int):
        spark = batch.sparkSession
        events = parse_event_lines(batch).select(*EVENT_COLS)
        seed = _clock(state)
        marked = held(watermarks.with_watermark(events, lag, seed_max=seed))
        on_time, late = lateness.split_row_late(marked)
        outs = {"on_time": on_time.select(*EVENT_COLS),
                "late": late.select("seq", "key", "ts_ms", "watermark_ms"),
                "quarantine": event_line_rejects(batch)}
        new_state = _clock_row(spark, _max_or(events, "ts_ms", seed))
        return outs, new_state

    return step


def window_count_step(size: int, lag: int):
    """Counts per key and event-time window; rows for windows closed under
    the carried watermark are dropped; a window is appended once, when the
    watermark passes its end (or by ``window_count_finish``)."""

    def step(batch: DataFrame, state: DataFrame | None, _batch_id: int):
        spark = batch.sparkSession
        events = parse_event_lines(batch).select(*EVENT_COLS)
        seed = _clock(state)
        now = _max_or(events, "ts_ms", seed)
        marked = watermarks.with_watermark(events, lag, seed_max=seed)
        kept, late = lateness.split_window_late(marked, size)
        fresh = kept.groupBy("key", "window_start_ms").agg(F.count(F.lit(1)).alias("n"))
        carried = _windows(state, spark).select("key", "window_start_ms", "n")
        merged = fresh.unionByName(carried).groupBy("key", "window_start_ms").agg(
            F.sum("n").alias("n"))
        merged = held(merged)
        wm_now = None if now is None else max(FIRST, now - lag)
        closed_cond = (shifted(F.col("window_start_ms"), size - 1) <= F.lit(wm_now)) \
            if wm_now is not None else F.lit(False)
        closed = merged.where(closed_cond)
        still = merged.where(~closed_cond)
        outs = {"windows": _window_rows(closed, size), "late": late.select(*EVENT_COLS),
                "quarantine": event_line_rejects(batch)}
        new_state = _clock_row(spark, now).unionByName(still.select(
            F.lit("window").alias("kind"), "key", "window_start_ms", "n",
            F.lit(None).cast("bigint").alias("n_late"), F.lit(None).cast("boolean").alias("emitted"),
            F.lit(None).cast("bigint").alias("max_ts")))
        return outs, new_state

    return step


def _window_rows(df: DataFrame, size: int) -> DataFrame:
    return df.select("key", "window_start_ms", shifted(F.col("window_start_ms"), size).alias(
        "window_end_ms"), F.col("n").alias("count"))


def window_count_finish(size: int):
    def finish(state: DataFrame | None):
        if state is None:
            return {}
        return {"windows": _window_rows(state.where(F.col("kind") == "window"), size)}

    return finish


def lateness_step(size: int, lag: int, allowed: int):
    """First results and corrections with allowed lateness, carrying each
    live window's on-time count, accepted late count and whether its first
    result was appended."""

    def step(batch: DataFrame, state: DataFrame | None, _batch_id: int):
        spark = batch.sparkSession
        events = parse_event_lines(batch).select(*EVENT_COLS)
        seed = _clock(state)
        now = _max_or(events, "ts_ms", seed)
        marked = watermarks.with_watermark(events, lag, seed_max=seed)
        classified = lateness.classify_lateness(marked, size, allowed).where(
            F.col("status") != "dropped").withColumn(
            "window_start_ms", shifted(F.col("window_end_ms"), -size))
        classified = held(classified)
        carried = _windows(state, spark).select(
            "key", "window_start_ms", F.col("n").alias("c_on"), F.col("n_late").alias("c_late"),
            F.col("emitted").alias("c_emitted"))
        batch_on = classified.where(F.col("status") == "on_time").groupBy(
            "key", "window_start_ms").agg(F.count(F.lit(1)).alias("b_on"))
        rank = Window.partitionBy("key", "window_start_ms").orderBy("arrival_ms", "seq")
        late = classified.where(F.col("status") == "late").withColumn("b_rank", F.row_number().over(rank))
        late = late.join(batch_on, ["key", "window_start_ms"], "left").join(
            carried, ["key", "window_start_ms"], "left")
        n_on = F.coalesce(F.col("c_on"), F.lit(0)) + F.coalesce(F.col("b_on"), F.lit(0))
        rank_total = F.coalesce(F.col("c_late"), F.lit(0)) + F.col("b_rank")
        corrections = late.select(
            "key", "window_end_ms", (n_on + rank_total).alias("count"),
            ((n_on > 0) | (rank_total > 1)).alias("is_update"))
        batch_late = classified.where(F.col("status") == "late").groupBy(
            "key", "window_start_ms").agg(F.count(F.lit(1)).alias("b_late"))
        merged = (carried.join(batch_on, ["key", "window_start_ms"], "full")
                  .join(batch_late, ["key", "window_start_ms"], "full")
                  .select("key", "window_start_ms",
                          (F.coalesce(F.col("c_on"), F.lit(0)) + F.coalesce(F.col("b_on"), F.lit(0))).alias("n"),
                          (F.coalesce(F.col("c_late"), F.lit(0)) + F.coalesce(F.col("b_late"), F.lit(0))).alias("n_late"),
                          F.coalesce(F.col("c_emitted"), F.lit(False)).alias("emitted")))
        merged = held(merged)
        end_1 = shifted(F.col("window_start_ms"), size - 1)
        wm_now = None if now is None else max(FIRST, now - lag)
        closes = (end_1 <= F.lit(wm_now)) if wm_now is not None else F.lit(False)
        due = merged.where(closes & (F.col("n") > 0) & ~F.col("emitted"))
        firsts = due.select("key", shifted(F.col("window_start_ms"), size).alias("window_end_ms"),
                            F.col("n").alias("count"), F.lit(False).alias("is_update"))
        expired = (shifted(end_1, allowed) <= F.lit(wm_now)) if wm_now is not None else F.lit(False)
        keep = merged.where(~expired).withColumn(
            "emitted", F.col("emitted") | (closes & (F.col("n") > 0)))
        outs = {"updates": firsts.unionByName(corrections), "quarantine": event_line_rejects(batch)}
        new_state = _clock_row(spark, now).unionByName(keep.select(
            F.lit("window").alias("kind"), "key", "window_start_ms", "n", "n_late", "emitted",
            F.lit(None).cast("bigint").alias("max_ts")))
        return outs, new_state

    return step


def lateness_finish(size: int):
    def finish(state: DataFrame | None):
        if state is None:
            return {}
        due = state.where((F.col("kind") == "window") & (F.col("n") > 0) & ~F.col("emitted"))
        return {"updates": due.select("key", shifted(F.col("window_start_ms"), size).alias(
            "window_end_ms"), F.col("n").alias("count"), F.lit(False).alias("is_update"))}

    return finish


LAST_READING = T.StructType([
    T.StructField("sensor_id", T.StringType()),
    T.StructField("temperature", T.DoubleType()),
    T.StructField("arrival_ms", T.LongType()),
    T.StructField("seq", T.LongType()),
])


def jump_step(threshold: float = 10.0):
    """Jump alerts over parsed reading lines; the state is each sensor's last
    reading, fed back in front of the next batch."""
    cols = ["sensor_id", "temperature", "arrival_ms", "seq"]

    def step(batch: DataFrame, state: DataFrame | None, _batch_id: int):
        spark = batch.sparkSession
        parsed = parse_reading_lines(batch).select(*cols).withColumn("_seed", F.lit(False))
        carried = (state if state is not None else spark.createDataFrame([], LAST_READING))
        rows = carried.select(*cols).withColumn("_seed", F.lit(True)).unionByName(parsed)
        found = alerts.jump_alerts(rows, threshold=threshold, keep=["_seed"])
        outs = {"alerts": found.where(~F.col("_seed")).drop("_seed"),
                "quarantine": reading_line_rejects(batch)}
        last = rows.groupBy("sensor_id").agg(F.max_by(F.struct("temperature", "arrival_ms", "seq"),
                                                       F.struct("arrival_ms", "seq")).alias("r"))
        new_state = last.select("sensor_id", "r.temperature", "r.arrival_ms", "r.seq")
        return outs, new_state

    return step


RISING_STATE = T.StructType([
    T.StructField("sensor_id", T.StringType()),
    T.StructField("prev", T.DoubleType()),
    T.StructField("deadline", T.LongType()),
])


def rising_step(hold: int = 1000):
    """Rising alerts; the state is each sensor's last value and pending
    deadline. After a batch, pending deadlines due by the greatest arrival
    seen fire (idle sensors included), since later rows arrive no earlier."""
    cols = ["sensor_id", "temperature", "arrival_ms", "seq"]

    def step(batch: DataFrame, state: DataFrame | None, _batch_id: int):
        spark = batch.sparkSession
        valid = valid_readings(batch).select(*cols)
        carried = state if state is not None else spark.createDataFrame([], RISING_STATE)
        now = _max_or(valid, "arrival_ms", None)
        deadlines = held(alerts.rising_deadlines(valid, seeds=carried, hold=hold))
        due = ~F.col("pending") | (F.col("alert_ms") <= F.lit(now)) if now is not None else ~F.col("pending")
        fired = deadlines.where(due).select(F.col("_key").alias("sensor_id"), "alert_ms")
        waiting = deadlines.where(~due).select(F.col("_key").alias("sensor_id"),
                                                F.col("alert_ms").alias("deadline"))
        last = valid.groupBy("sensor_id").agg(
            F.max_by("temperature", F.struct("arrival_ms", "seq")).alias("prev"))
        prevs = carried.select("sensor_id", F.col("prev").alias("old_prev")).join(last, "sensor_id", "full")
        new_state = prevs.select("sensor_id", F.coalesce("prev", "old_prev").alias("prev")).join(
            waiting, "sensor_id", "left")
        outs = {"alerts": fired, "quarantine": reading_rejects(batch)}
        return outs, new_state

    return step


def rising_finish():
    def finish(state: DataFrame | None):
        if state is None:
            return {}
        return {"alerts": state.where(F.col("deadline").isNotNull()).select(
            "sensor_id", F.col("deadline").alias("alert_ms"))}

    return finish


READING_COLS = ["sensor_id", "ts_ms", "temperature", "arrival_ms", "seq"]
READING, SWITCH = "reading", "switch"

# Each sensor's gate and its closes still to come (``gate``, ``close``), the rows that wait for the other
# input (``reading``, ``switch``) and how far each input came (``front``).
GATE_STATE = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("sensor_id", T.StringType()),
    T.StructField("t", T.LongType()),
    T.StructField("state", T.IntegerType()),
    T.StructField("ts_ms", T.LongType()),
    T.StructField("temperature", T.DoubleType()),
    T.StructField("duration_ms", T.LongType()),
    T.StructField("arrival_ms", T.LongType()),
    T.StructField("seq", T.LongType()),
])
GATE_WAITS = ["kind", *READING_COLS, "duration_ms"]


def _gated(rows: DataFrame, carried: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``joins.gate_events`` over settled rows of both inputs, from the carried gates on."""
    seeds = carried.where("kind IN ('gate', 'close')").select(
        "sensor_id", F.col("t").alias("_t"), F.when(F.col("kind") == "gate", joins.OPEN).otherwise(joins.CLOSE).alias("_kind"),
        "state")
    return joins.gate_events(rows.where(F.col("kind") == READING).select(*READING_COLS),
                             rows.where(F.col("kind") == SWITCH).select("sensor_id", "duration_ms", "arrival_ms", "seq"),
                             seeds=seeds)


def gate_step():
    """Control gate over readings and switches that are delivered independently.

    ``kind`` tells the inputs apart. A time is settled once both inputs have gone
    beyond it, for then no switch and no reading of that time can follow. Rows of
    later times wait in the state.
    """

    def step(batch: DataFrame, state: DataFrame | None, _batch_id: int):
        spark = batch.sparkSession
        carried = state if state is not None else spark.createDataFrame([], GATE_STATE)
        fronts = {r["sensor_id"]: r["t"] for r in carried.where("kind = 'front'").collect()}  # one for each input
        for row in batch.groupBy("kind").agg(F.max("arrival_ms").alias("t")).collect():
            fronts[row["kind"]] = max(row["t"], fronts.get(row["kind"], row["t"]))
        readings = batch.where(F.col("kind") == READING)
        rows = held(valid_readings(readings).unionByName(batch.where(F.col("kind") == SWITCH)).select(*GATE_WAITS)
                    .unionByName(carried.where(F.col("kind").isin(READING, SWITCH)).select(*GATE_WAITS)))
        kept = spark.createDataFrame([("front", name, t) for name, t in fronts.items()], "kind string, sensor_id string, t long")
        outs = {"quarantine": reading_rejects(readings.select(*READING_COLS))}
        if len(fronts) < 2:
            return outs, kept.unionByName(rows, allowMissingColumns=True).unionByName(
                carried.where("kind IN ('gate', 'close')"), allowMissingColumns=True)
        settled = F.col("arrival_ms") < F.lit(min(fronts.values()))
        outs["passed"], events = _gated(rows.where(settled), carried)
        events = held(events)
        over = F.col("_t") < F.lit(min(fronts.values()))
        gates = events.where(over & F.col("_state").isNotNull()).groupBy("sensor_id").agg(
            F.max_by("_state", F.struct("_t", "_kind", "seq")).alias("state"))
        closes = events.where(~over & (F.col("_kind") == joins.CLOSE))
        for part in (gates.select(F.lit("gate").alias("kind"), "sensor_id", F.lit(alerts.BEFORE_ALL).alias("t"), "state"),
                     closes.select(F.lit("close").alias("kind"), "sensor_id", F.col("_t").alias("t"), F.lit(0).alias("state")),
                     rows.where(~settled)):
            kept = kept.unionByName(part, allowMissingColumns=True)
        return outs, kept

    return step


def gate_finish():
    """End of both inputs: nothing can follow, so all waiting rows are settled."""

    def finish(state: DataFrame | None):
        if state is None:
            return {}
        return {"passed": _gated(state.where(F.col("kind").isin(READING, SWITCH)), state)[0]}

    return finish


def arrival_window_step(key: str, size: int, value: str | None, prepare):
    """Tumbling windows on the arrival clock: partial ``(n, total)`` per key
    and window are merged with the carried open windows; a window is appended
    once the greatest arrival seen reaches its end (later rows arrive no
    earlier). ``prepare(batch)`` returns ``(rows, quarantine)``."""

    def step(batch: DataFrame, state: DataFrame | None, _batch_id: int):
        spark = batch.sparkSession
        rows, quarantine = prepare(batch)
        now = _max_or(rows, "arrival_ms", None)
        aggs = [F.count(F.lit(1)).alias("n")]
        aggs.append((F.sum(value) if value else F.lit(0.0)).cast("double").alias("total"))
        fresh = rows.groupBy(key, window_start(F.col("arrival_ms"), size).alias("window_start_ms")).agg(*aggs)
        schema = arrival_window_state(key)
        carried = state if state is not None else spark.createDataFrame([], schema)
        merged = fresh.unionByName(carried).groupBy(key, "window_start_ms").agg(
            F.sum("n").alias("n"), F.sum("total").alias("total"))
        merged = held(merged)
        done = (shifted(F.col("window_start_ms"), size) <= F.lit(now)) if now is not None else F.lit(False)
        outs = {"windows": merged.where(done)}
        if quarantine is not None:
            outs["quarantine"] = quarantine
        return outs, merged.where(~done)

    return step


def arrival_window_state(key: str) -> T.StructType:
    return T.StructType([
        T.StructField(key, T.StringType()),
        T.StructField("window_start_ms", T.LongType()),
        T.StructField("n", T.LongType()),
        T.StructField("total", T.DoubleType()),
    ])


def arrival_window_finish():
    def finish(state: DataFrame | None):
        return {} if state is None else {"windows": state}

    return finish


OPEN_MINIMA = T.StructType([
    T.StructField("sensor_id", T.StringType()),
    T.StructField("window_start_ms", T.LongType()),
    T.StructField("n", T.LongType()),
    T.StructField("min_temp", T.DoubleType()),
    T.StructField("ts_ms", T.LongType()),
])


def sliding_minima_step(size: int = 10000, slide: int = 5000):
    """Lowest temperature per sensor and sliding arrival window. Minima of open
    windows are carried; a window is appended once an arrival reaches its end."""

    def step(batch: DataFrame, state: DataFrame | None, _batch_id: int):
        rows = valid_readings(batch)
        now = _max_or(rows, "arrival_ms", None)
        fresh = sliding_minima(rows, "sensor_id", "arrival_ms", "temperature", "ts_ms", size, slide)
        if state is not None:
            merged = merged_minima("ts_ms")
            fresh = fresh.unionByName(state).groupBy("sensor_id", "window_start_ms").agg(
                *[agg.alias(name) for name, agg in merged.items()])
        minima = held(fresh)
        done = (shifted(F.col("window_start_ms"), size) <= F.lit(now)) if now is not None else F.lit(False)
        return {"windows": minima.where(done), "quarantine": reading_rejects(batch)}, minima.where(~done)

    return step


EARLY_STATE = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("key", T.StringType()),
    T.StructField("window_start_ms", T.LongType()),
    T.StructField("first_tick", T.LongType()),
    T.StructField("n", T.LongType()),
    T.StructField("max_ts", T.LongType()),
])


def _early_clock(spark, max_ts):
    return spark.createDataFrame([("clock", None, None, None, None, max_ts)], EARLY_STATE)


def early_fire_step(size: int = 10000, step_ms: int = 1000, lag: int = 1):
    """Early window results at whole-second watermark crossings, carried
    across batches.

    A row's tick is the tick of the first crossing at or after it, and ticks
    grow with arrival; a tick is complete once the watermark reaches it. A
    batch fires every window at each tick it completes (from the window's
    first tick on, below its end) with the window's count of rows of ticks
    up to it, and fires a window's final count once the watermark closes it.
    The state is the clock and each open window's first tick and count."""
    def step(batch: DataFrame, state: DataFrame | None, _batch_id: int):
        spark = batch.sparkSession
        events = parse_event_lines(batch).select(*EVENT_COLS)
        seed = None
        if state is not None:
            row = state.where(F.col("kind") == "clock").select("max_ts").first()
            seed = None if row is None else row[0]
        now = _max_or(events, "ts_ms", seed)
        wm_now = None if now is None else max(FIRST, now - lag)
        marked = watermarks.with_watermark(events, lag, seed_max=seed)
        wm = F.col("watermark_ms")
        start = window_start(F.col("ts_ms"), size)
        marked = marked.withColumns({
            "tick": F.when(wm.isNull(), F.lit(timers.NO_WATERMARK)).otherwise(next_boundary(wm, step_ms)),
            "window_start_ms": start})
        kept = wm.isNull() | (shifted(F.col("window_start_ms"), size - 1) > wm)
        per_tick = held(marked.groupBy("key", "window_start_ms", "tick").agg(
            F.count(F.when(kept, True)).alias("n")))
        limit = F.lit(wm_now) if wm_now is not None else F.lit(None).cast("bigint")
        complete = per_tick.select("tick").distinct().where(F.col("tick") <= limit)
        carried = (state.where(F.col("kind") == "window") if state is not None
                   else spark.createDataFrame([], EARLY_STATE)).select(
            "key", "window_start_ms", F.col("first_tick").alias("s_first"), F.col("n").alias("s_n"))
        fresh = per_tick.where(F.col("n") > 0).groupBy("key", "window_start_ms").agg(
            F.min("tick").alias("b_first"), F.sum("n").alias("b_n"))
        windows = held(carried.join(fresh, ["key", "window_start_ms"], "full").select(
            "key", "window_start_ms",
            F.coalesce("s_first", "b_first").alias("first_tick"),
            F.coalesce("s_n", F.lit(0)).alias("n_before"),
            (F.coalesce("s_n", F.lit(0)) + F.coalesce("b_n", F.lit(0))).alias("n_after")))
        end = shifted(F.col("window_start_ms"), size)
        inside = windows.join(complete.withColumn("window_start_ms", window_start(F.col("tick"), size)),
                              "window_start_ms").where(
            (F.col("tick") >= F.col("first_tick")) & (F.col("tick") < end)).select(
            "key", "window_start_ms", "tick", "n_before")
        leading = windows.where(F.col("first_tick") < F.col("window_start_ms")).join(
            complete.withColumnRenamed("tick", "first_tick"), "first_tick").select(
            "key", "window_start_ms", F.col("first_tick").alias("tick"), "n_before")
        probes = inside.unionByName(leading).select(
            "key", "window_start_ms", "tick", F.col("n_before").alias("n"), F.lit(1).alias("_probe"))
        adds = per_tick.where(F.col("n") > 0).select(
            "key", "window_start_ms", "tick", "n", F.lit(0).alias("_probe"))
        running = Window.partitionBy("key", "window_start_ms").orderBy("tick", "_probe").rowsBetween(
            Window.unboundedPreceding, Window.currentRow)
        # A probe's own ``n`` seeds the carried count; batch rows add up to it.
        summed = probes.unionByName(adds).withColumn(
            "_added", F.sum(F.when(F.col("_probe") == 0, F.col("n")).otherwise(F.lit(0))).over(running))
        early = summed.where(F.col("_probe") == 1).select(
            "key", shifted(F.col("window_start_ms"), size).alias("window_end_ms"),
            F.col("tick").alias("tick_ms"), (F.col("n") + F.col("_added")).alias("count"))
        closed = (shifted(F.col("window_start_ms"), size - 1) <= limit) if wm_now is not None else F.lit(False)
        finals = windows.where(closed).select(
            "key", shifted(F.col("window_start_ms"), size).alias("window_end_ms"),
            shifted(F.col("window_start_ms"), size - 1).alias("tick_ms"), F.col("n_after").alias("count"))
        new_state = _early_clock(spark, now).unionByName(windows.where(~closed).select(
            F.lit("window").alias("kind"), "key", "window_start_ms", "first_tick",
            F.col("n_after").alias("n"), F.lit(None).cast("bigint").alias("max_ts")))
        return {"firings": timers.label_first_tick(early).unionByName(finals),
                "quarantine": event_line_rejects(batch)}, new_state

    return step


def early_fire_finish(size: int = 10000, step_ms: int = 1000, lag: int = 1):
    """End of input: one more crossing at the next whole second above the
    final watermark, then every open window's final count."""

    def finish(state: DataFrame | None):
        if state is None:
            return {}
        row = state.where(F.col("kind") == "clock").select("max_ts").first()
        if row is None or row[0] is None:
            return {}
        wm = max(FIRST, row[0] - lag)
        last_tick = min(LAST, wm - (wm % step_ms) + step_ms)
        windows = state.where(F.col("kind") == "window")
        end = shifted(F.col("window_start_ms"), size)
        early = windows.where((F.col("first_tick") <= F.lit(last_tick)) & (F.lit(last_tick) < end)).select(
            "key", end.alias("window_end_ms"), F.lit(last_tick).cast("bigint").alias("tick_ms"),
            F.col("n").alias("count"))
        finals = windows.select("key", end.alias("window_end_ms"),
                                shifted(end, -1).alias("tick_ms"), F.col("n").alias("count"))
        return {"firings": early.unionByName(finals)}

    return finish


ARRIVAL_TIMERS = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("fire_ms", T.LongType()),
])


def arrival_timer_step(delay: int = 10000):
    """Processing-time timers on the arrival clock: each parsed event
    registers ``(key, arrival + delay)``; a timer fires once the greatest
    arrival seen reaches it. Later events register later times only, so a
    fired timer is never registered again and equal timers fire once. The
    state is the set of pending timers."""

    def step(batch: DataFrame, state: DataFrame | None, _batch_id: int):
        spark = batch.sparkSession
        events = parse_event_lines(batch)
        now = _max_or(events, "arrival_ms", None)
        fresh = events.select("key", shifted(F.col("arrival_ms"), delay).alias("fire_ms"))
        carried = state if state is not None else spark.createDataFrame([], ARRIVAL_TIMERS)
        pending = held(fresh.unionByName(carried).distinct())
        due = (F.col("fire_ms") <= F.lit(now)) if now is not None else F.lit(False)
        return ({"fired": pending.where(due), "quarantine": event_line_rejects(batch)},
                pending.where(~due))

    return step


def arrival_timer_finish():
    def finish(state: DataFrame | None):
        return {} if state is None else {"fired": state}

    return finish


SLOT_STATE = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("sensor_id", T.StringType()),
    T.StructField("window_start_ms", T.LongType()),
    T.StructField("slot", T.LongType()),
    T.StructField("n", T.LongType()),
    T.StructField("now", T.LongType()),
])


def _slot_firings(slots: DataFrame, size: int, step_ms: int, low, high) -> DataFrame:
    """Ticks ``t`` (multiples of ``step_ms``) with ``low < t <= high``, after a
    window's first slot and before its end, each with the count of rows in
    earlier slots. ``low``/``high`` are Columns (NULL low: no lower limit)."""
    end = shifted(F.col("window_start_ms"), size)
    first = shifted(F.col("slot"), 1) * F.lit(step_ms)
    lo = F.when(low.isNull(), first).otherwise(F.greatest(first, (F.floor(low / step_ms) + 1) * step_ms))
    hi = F.least(high, shifted(end, -1))
    ticks = slots.withColumn("_lo", lo.cast("bigint")).withColumn("_hi", hi.cast("bigint")).withColumn(
        "tick_ms", F.explode(F.when(F.col("_lo") <= F.col("_hi"), F.sequence(
            F.col("_lo"), F.floor(F.col("_hi") / step_ms).cast("bigint") * step_ms, F.lit(step_ms).cast("bigint")))
            .otherwise(F.array().cast("array<bigint>"))))
    return ticks.groupBy("sensor_id", "window_start_ms", "tick_ms").agg(F.sum("n").alias("count")).select(
        "sensor_id", shifted(F.col("window_start_ms"), size).alias("window_end_ms"), "tick_ms", "count")


def arrival_early_fire_step(sensor: str, size: int = 10000, step_ms: int = 1000):
    """Early counts of one sensor's arrival windows at every wall-clock
    second. The state keeps each open window's per-second row counts and
    the greatest arrival seen; a batch emits the ticks its arrivals passed
    (later rows arrive no earlier) and the final count of every window that
    ended."""

    def step(batch: DataFrame, state: DataFrame | None, _batch_id: int):
        spark = batch.sparkSession
        rows = valid_readings(batch).where(F.col("sensor_id") == F.lit(sensor))
        carried = state if state is not None else spark.createDataFrame([], SLOT_STATE)
        clock = carried.where(F.col("kind") == "clock").select("now").first()
        before = None if clock is None else clock[0]
        now = _max_or(rows, "arrival_ms", before)
        fresh = rows.groupBy("sensor_id", window_start(F.col("arrival_ms"), size).alias("window_start_ms"),
                             F.floor(F.col("arrival_ms") / step_ms).cast("bigint").alias("slot")).agg(
            F.count(F.lit(1)).alias("n"))
        slots = held(fresh.unionByName(carried.where(F.col("kind") == "slot").select(
            "sensor_id", "window_start_ms", "slot", "n")).groupBy(
            "sensor_id", "window_start_ms", "slot").agg(F.sum("n").alias("n")))
        if now is None:
            return {"firings": _slot_firings(slots.limit(0), size, step_ms, F.lit(None), F.lit(None))}, carried
        early = _slot_firings(slots, size, step_ms, F.lit(before).cast("bigint"), F.lit(now).cast("bigint"))
        ended = shifted(F.col("window_start_ms"), size) <= F.lit(now)
        finals = slots.where(ended).groupBy("sensor_id", "window_start_ms").agg(F.sum("n").alias("count")).select(
            "sensor_id", shifted(F.col("window_start_ms"), size).alias("window_end_ms"),
            shifted(F.col("window_start_ms"), size - 1).alias("tick_ms"), "count")
        new_state = spark.createDataFrame([("clock", None, None, None, None, now)], SLOT_STATE).unionByName(
            slots.where(~ended).select(F.lit("slot").alias("kind"), "sensor_id", "window_start_ms", "slot", "n",
                                       F.lit(None).cast("bigint").alias("now")))
        return {"firings": early.unionByName(finals)}, new_state

    return step


def arrival_early_fire_finish(size: int = 10000, step_ms: int = 1000):
    """End of input: the remaining ticks of open windows up to their ends,
    then their final counts."""

    def finish(state: DataFrame | None):
        if state is None:
            return {}
        clock = state.where(F.col("kind") == "clock").select("now").first()
        before = None if clock is None else clock[0]
        slots = state.where(F.col("kind") == "slot").select("sensor_id", "window_start_ms", "slot", "n")
        end = shifted(F.col("window_start_ms"), size)
        early = _slot_firings(slots, size, step_ms, F.lit(before).cast("bigint"), end)
        finals = slots.groupBy("sensor_id", "window_start_ms").agg(F.sum("n").alias("count")).select(
            "sensor_id", end.alias("window_end_ms"), shifted(end, -1).alias("tick_ms"), "count")
        return {"firings": early.unionByName(finals)}

    return finish


EVENT_TIMER_STATE = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("key", T.StringType()),
    T.StructField("fire_ms", T.LongType()),
    T.StructField("max_ts", T.LongType()),
])


def event_timer_step(delay: int = 10000, lag: int = 1):
    """Event-time timers: each parsed event registers ``(key, ts + delay)``;
    a timer fires once the ascending watermark (greatest time so far minus
    ``lag``) reaches it. The state is the clock and the pending timers. A
    late event can register a timer that already fired; the results table is
    read as a set, so equal timers count once."""

    def step(batch: DataFrame, state: DataFrame | None, _batch_id: int):
        spark = batch.sparkSession
        events = parse_event_lines(batch)
        carried = state if state is not None else spark.createDataFrame([], EVENT_TIMER_STATE)
        clock = carried.where(F.col("kind") == "clock").select("max_ts").first()
        seed = None if clock is None else clock[0]
        now = _max_or(events, "ts_ms", seed)
        fresh = events.select("key", shifted(F.col("ts_ms"), delay).alias("fire_ms"))
        pending = held(fresh.unionByName(carried.where(F.col("kind") == "timer").select(
            "key", "fire_ms")).distinct())
        due = (F.col("fire_ms") <= F.lit(max(FIRST, now - lag))) if now is not None else F.lit(False)
        new_state = spark.createDataFrame([("clock", None, None, now)], EVENT_TIMER_STATE).unionByName(
            pending.where(~due).select(F.lit("timer").alias("kind"), "key", "fire_ms",
                                      F.lit(None).cast("bigint").alias("max_ts")))
        return {"fired": pending.where(due), "quarantine": event_line_rejects(batch)}, new_state

    return step


def event_timer_finish():
    def finish(state: DataFrame | None):
        if state is None:
            return {}
        return {"fired": state.where(F.col("kind") == "timer").select("key", "fire_ms")}

    return finish


RUNNING_STATE = T.StructType([
    T.StructField("sensor_id", T.StringType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("first_ts", T.LongType()),
])


def running_min_step():
    """Each reading with its sensor's lowest temperature so far and the time
    of the sensor's first reading. The state is one row per sensor."""

    def step(batch: DataFrame, state: DataFrame | None, _batch_id: int):
        valid = valid_readings(batch).select("sensor_id", "temperature", "ts_ms", "arrival_ms", "seq")
        carried = state if state is not None else batch.sparkSession.createDataFrame([], RUNNING_STATE)
        scanned = held(ordered_scan(valid, ["arrival_ms", "seq"], {
            "run_low": Agg("min", "temperature"), "run_first": Agg("first", "ts_ms"), "nth": Agg("count"),
        }, by=["sensor_id"]).join(carried, "sensor_id", "left"))
        first = F.coalesce("first_ts", "run_first")
        is_first = F.col("first_ts").isNull() & (F.col("nth") == 1)
        rows = scanned.select("seq", "sensor_id", F.least("low", "run_low").alias("min_temp"), first.alias("first_ts_ms"),
                              F.when(is_first, F.col("ts_ms")).otherwise(F.lit(0)).alias("fold_ts_ms"))
        fresh = scanned.groupBy("sensor_id").agg(F.min(F.least("low", "run_low")).alias("low"),
                                                 F.min(first).alias("first_ts"))
        idle = carried.join(fresh, "sensor_id", "left_anti")
        return {"rows": rows, "quarantine": reading_rejects(batch)}, fresh.unionByName(idle)

    return step


PERIOD_STATE = T.StructType([T.StructField("period", T.LongType()), T.StructField("max_ts", T.LongType())])


def periodic_watermark_step(period: int = 60_000, lag: int = 10_000):
    """Each event with the watermark published before its arrival period. The
    state is the greatest time of the open period and of all periods before it."""

    def step(batch: DataFrame, state: DataFrame | None, _batch_id: int):
        events = parse_event_lines(batch).select(*EVENT_COLS).withColumn(
            "period", window_start(F.col("arrival_ms"), period))
        carried = state if state is not None else batch.sparkSession.createDataFrame([], PERIOD_STATE)
        periods = held(events.groupBy("period").agg(F.max("ts_ms").alias("max_ts")).unionByName(carried)
                       .groupBy("period").agg(F.max("max_ts").alias("max_ts")))
        earlier = Window.orderBy("period").rowsBetween(Window.unboundedPreceding, -1)
        published = periods.select("period", shifted(F.max("max_ts").over(earlier), -lag).alias("watermark_ms"))
        rows = events.join(published, "period").select("seq", "key", "arrival_ms", "ts_ms", "watermark_ms")
        now = periods.agg(F.max("period")).first()[0]
        place = F.when(F.col("period") == F.lit(now), F.col("period")).otherwise(F.lit(now) - F.lit(period))
        new_state = periods.groupBy(place.cast("bigint").alias("period")).agg(F.max("max_ts").alias("max_ts"))
        return {"rows": rows, "quarantine": event_line_rejects(batch)}, new_state

    return step


# Events that wait for the other input, and for each input how far it came
# (``front``) and its greatest event time so far (``seen``).
UNION_STATE = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("key", T.StringType()),
    T.StructField("ts_ms", T.LongType()),
    T.StructField("arrival_ms", T.LongType()),
    T.StructField("seq", T.LongType()),
])
UNION_COLS = ["channel", "key", "ts_ms", "arrival_ms", "seq"]


def _union_rows(rows: DataFrame, seen: dict[str, int], sources: tuple) -> DataFrame:
    marked = watermarks.with_union_watermark(rows, sources=sources, seeds=seen)
    return marked.select("seq", "channel", "key", "ts_ms", "watermark_ms")


def union_watermark_step(sources: tuple = ("left", "right")):
    """The merged watermark over inputs that are delivered independently.

    An event can be settled once every input has come as far as its arrival;
    until then it waits in the state."""

    def step(batch: DataFrame, state: DataFrame | None, _batch_id: int):
        spark = batch.sparkSession
        carried = state if state is not None else spark.createDataFrame([], UNION_STATE)
        marks = {(r["kind"], r["channel"]): r for r in carried.where("kind <> 'waits'").collect()}  # two for each input
        fronts = {s: (r["arrival_ms"], r["seq"]) for s in sources if (r := marks.get(("front", s)))}
        for row in batch.groupBy("channel").agg(F.max(F.struct("arrival_ms", "seq")).alias("at")).collect():
            fronts[row["channel"]] = max(fronts.get(row["channel"], tuple(row["at"])), tuple(row["at"]))
        rows = held(parse_event_lines(batch).select(*UNION_COLS).unionByName(
            carried.where("kind = 'waits'").select(*UNION_COLS)))
        ready = F.lit(False)
        if len(fronts) == len(sources):
            arrival, seq = min(fronts.values())
            ready = (F.col("arrival_ms") < arrival) | ((F.col("arrival_ms") == arrival) & (F.col("seq") <= seq))
        seen = {s: r["ts_ms"] for s in sources if (r := marks.get(("seen", s)))}
        settled = rows.where(ready)
        out = _union_rows(settled, seen, sources)
        for row in settled.groupBy("channel").agg(F.max("ts_ms").alias("ts_ms")).collect():
            seen[row["channel"]] = max(seen.get(row["channel"], row["ts_ms"]), row["ts_ms"])
        kept = [("front", s, None, None, *at) for s, at in fronts.items()]
        kept += [("seen", s, None, ts, None, None) for s, ts in seen.items()]
        new_state = rows.where(~ready).select(F.lit("waits").alias("kind"), *UNION_COLS).unionByName(
            spark.createDataFrame(kept, UNION_STATE))
        return {"rows": out, "quarantine": event_line_rejects(batch)}, new_state

    return step


def union_watermark_finish(sources: tuple = ("left", "right")):
    def finish(state: DataFrame | None):
        if state is None:
            return {}
        seen = {r["channel"]: r["ts_ms"] for r in state.where("kind = 'seen'").collect()}
        return {"rows": _union_rows(state.where("kind = 'waits'").select(*UNION_COLS), seen, sources)}

    return finish

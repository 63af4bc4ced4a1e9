"""Stream jobs: ingest, sinks and stateless routing on replayed feeds.

Each job replays its table as an arrival-ordered stream (``replay_table``),
runs to the end of the input and returns the rows its sink tables hold.
Outputs and checkpoints live in a fresh folder under the session's shared
scratch folder; the ``*_into`` forms take that folder as a parameter, so
running them again resumes from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.functions.parsing import valid_reading
from eventide.functions.time import shifted, utc_date
from eventide.jobs.common import VALID_READINGS_CTE
from eventide.jobs.custom import OUTLIERS, SPELLS, SilentSensor, far_from_median
from eventide.operators import transforms as tf
from eventide.operators import windows as win
from eventide.operators.ingest import (
    event_line_rejects,
    parse_event_lines,
    parse_reading_lines,
    reading_line_rejects,
    reading_rejects,
    valid_readings,
)
from eventide.session import scratch_dir
from eventide.sources.tables import (
    EVENT_LINES,
    READING_LINES,
    READINGS,
    SWITCHES,
    TEXT_LINES,
    USER_ACTIONS,
    read_table,
)
from eventide.sources.text import read_lines_stream
from eventide.streaming import keyed, stateful
from eventide.streaming.replay import read_feed, stage_feed
from eventide.streaming.runner import run_carried
from eventide.streaming.tables import Tables, Upserted

QUARANTINE = T.StructType(list(READINGS.fields) + [T.StructField("reason", T.StringType())])
LINE_QUARANTINE = T.StructType(list(READING_LINES.fields) + [T.StructField("reason", T.StringType())])
PARSED_READINGS = T.StructType([
    T.StructField("sensor_id", T.StringType()),
    T.StructField("ts_ms", T.LongType()),
    T.StructField("temperature", T.DoubleType()),
    T.StructField("arrival_ms", T.LongType()),
    T.StructField("seq", T.LongType()),
])


def feed_of(spark: SparkSession, data_dir: str, table: str, folder: str,
            order: tuple = ("arrival_ms", "seq"), files: int | None = None) -> str:
    """Stage one table as an arrival-ordered feed under ``folder``."""
    return stage_feed(read_table(spark, data_dir, table), f"{folder}/source", order, files)


def run_out(query, timeout_s: int) -> None:
    """Wait until a stream has taken in all of its input."""
    query.awaitTermination(timeout_s)
    if query.isActive:
        query.stop()
        raise TimeoutError(f"stream did not finish within {timeout_s} s")


def ingest_readings_into(spark: SparkSession, feed: str, folder: str) -> dict[str, DataFrame]:
    """Valid readings appended to ``readings``, the rest to ``quarantine``."""
    stream = read_feed(spark, feed, READINGS)

    def step(batch, _state, _batch_id):
        return {"readings": valid_readings(batch), "quarantine": reading_rejects(batch)}, None

    return run_carried(stream, step, folder, {"readings": READINGS, "quarantine": QUARANTINE})


def ingest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the typed feed as a stream: valid rows to a readings table,
    invalid rows to quarantine; returns the readings table."""
    folder = scratch_dir(spark, "ingest_readings")
    feed = feed_of(spark, data_dir, "readings", folder)
    return ingest_readings_into(spark, feed, folder)["readings"]


def replay_table_as_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offer the readings table as an arrival-ordered stream that ends, and
    return every row the stream delivered."""
    folder = scratch_dir(spark, "replay")
    feed = feed_of(spark, data_dir, "readings", folder)
    stream = read_feed(spark, feed, READINGS)

    def step(batch, _state, _batch_id):
        return {"delivered": batch}, None

    return run_carried(stream, step, folder, {"delivered": READINGS})["delivered"]


SINK_ROWS = T.StructType([T.StructField("output", T.StringType())] + list(READINGS.fields))


def sink_results_into(spark: SparkSession, feed: str, folder: str) -> dict[str, DataFrame]:
    """One writer commits each batch to both ``readings`` and ``alarms``."""
    stream = read_feed(spark, feed, READINGS)

    def step(batch, _state, _batch_id):
        valid = valid_readings(batch)
        return {"readings": valid, "alarms": valid.where(F.col("temperature") < F.lit(32.0))}, None

    return run_carried(stream, step, folder, {"readings": READINGS, "alarms": READINGS})


def sink_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the valid readings and their freezing alarms to two table
    folders from one job; return both read back, tagged by folder."""
    folder = scratch_dir(spark, "sink_results")
    feed = feed_of(spark, data_dir, "readings", folder)
    out = sink_results_into(spark, feed, folder)
    return (out["readings"].select(F.lit("readings").alias("output"), "*")
            .unionByName(out["alarms"].select(F.lit("alarms").alias("output"), "*")))


def stream_freezing_alarm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed through to a main table and freezing alarms to an
    alarm table; return the alarm table."""
    folder = scratch_dir(spark, "stream_freezing_alarm")
    feed = feed_of(spark, data_dir, "readings", folder)
    return sink_results_into(spark, feed, folder)["alarms"]


def parse_reading_lines_into(spark: SparkSession, feed: str, folder: str) -> dict[str, DataFrame]:
    stream = read_feed(spark, feed, READING_LINES)

    def step(batch, _state, _batch_id):
        return {"readings": parse_reading_lines(batch),
                "quarantine": reading_line_rejects(batch)}, None

    return run_carried(stream, step, folder,
                       {"readings": PARSED_READINGS, "quarantine": LINE_QUARANTINE})


def parse_reading_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest reading lines as a stream: accepted readings to a table,
    rejected lines with a reason to quarantine; returns the readings table."""
    folder = scratch_dir(spark, "parse_reading_lines")
    feed = feed_of(spark, data_dir, "reading_lines", folder)
    return parse_reading_lines_into(spark, feed, folder)["readings"]


EVENT_QUARANTINE = T.StructType(list(EVENT_LINES.fields) + [T.StructField("reason", T.StringType())])
LATE_EVENTS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("key", T.StringType()),
    T.StructField("ts_ms", T.LongType()),
    T.StructField("watermark_ms", T.LongType()),
])
ON_TIME_EVENTS = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("ts_ms", T.LongType()),
    T.StructField("arrival_ms", T.LongType()),
    T.StructField("seq", T.LongType()),
])
WINDOW_COUNTS = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("window_start_ms", T.LongType()),
    T.StructField("window_end_ms", T.LongType()),
    T.StructField("count", T.LongType()),
])
UPDATES = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("window_end_ms", T.LongType()),
    T.StructField("count", T.LongType()),
    T.StructField("is_update", T.BooleanType()),
])
JUMPS = T.StructType([
    T.StructField("sensor_id", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("previous_temp", T.DoubleType()),
    T.StructField("current_temp", T.DoubleType()),
])
RISES = T.StructType([
    T.StructField("sensor_id", T.StringType()),
    T.StructField("alert_ms", T.LongType()),
])


def stream_late_split_into(spark: SparkSession, feed: str, folder: str) -> dict[str, DataFrame]:
    return run_carried(read_feed(spark, feed, EVENT_LINES), stateful.late_split_step(1), folder,
                       {"late": LATE_EVENTS, "on_time": ON_TIME_EVENTS,
                        "quarantine": EVENT_QUARANTINE},
                       state_schema=stateful.WINDOW_STATE)


def stream_late_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream event lines; events behind the ascending watermark (carried
    across batches) go to a side table, the rest to the main table.
    Returns the side table."""
    folder = scratch_dir(spark, "stream_late_split")
    feed = feed_of(spark, data_dir, "event_lines", folder)
    return stream_late_split_into(spark, feed, folder)["late"]


def stream_event_time_window_count_into(spark: SparkSession, feed: str, folder: str,
                                        flush: bool = True) -> dict[str, DataFrame]:
    return run_carried(read_feed(spark, feed, EVENT_LINES), stateful.window_count_step(10000, 5000),
                       folder, {"windows": WINDOW_COUNTS, "late": ON_TIME_EVENTS, "quarantine": EVENT_QUARANTINE},
                       state_schema=stateful.WINDOW_STATE,
                       finish=stateful.window_count_finish(10000), flush=flush)


def stream_event_time_window_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream event lines and count events per key per 10 s event-time
    window under a 5 s disorder bound, each window written once."""
    folder = scratch_dir(spark, "stream_event_time_window_count")
    feed = feed_of(spark, data_dir, "event_lines", folder)
    return stream_event_time_window_count_into(spark, feed, folder)["windows"]


def stream_late_window_split_into(spark: SparkSession, feed: str, folder: str,
                                  flush: bool = True) -> dict[str, DataFrame]:
    """``windows`` and ``late`` under the ascending watermark, and both as one table."""
    out = run_carried(read_feed(spark, feed, EVENT_LINES), stateful.window_count_step(10000, 1), folder,
                      {"windows": WINDOW_COUNTS, "late": ON_TIME_EVENTS, "quarantine": EVENT_QUARANTINE},
                      state_schema=stateful.WINDOW_STATE, finish=stateful.window_count_finish(10000), flush=flush)
    both = out["windows"].withColumn("output", F.lit("count")).unionByName(
        out["late"].withColumn("output", F.lit("late")), allowMissingColumns=True)
    out["both"] = both.select("output", "key", "window_start_ms", "window_end_ms", "count", "seq", "ts_ms",
                              "arrival_ms")
    return out


def stream_late_window_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream event lines into counts per key and 10 s window, each written
    once, and a side table of the events whose window had closed."""
    folder = scratch_dir(spark, "stream_late_window_split")
    feed = feed_of(spark, data_dir, "event_lines", folder)
    return stream_late_window_split_into(spark, feed, folder)["both"]


def stream_allowed_lateness_into(spark: SparkSession, feed: str, folder: str,
                                 flush: bool = True) -> dict[str, DataFrame]:
    return run_carried(read_feed(spark, feed, EVENT_LINES), stateful.lateness_step(5000, 5000, 5000),
                       folder, {"updates": UPDATES, "quarantine": EVENT_QUARANTINE},
                       state_schema=stateful.WINDOW_STATE, finish=stateful.lateness_finish(5000),
                       flush=flush)


def stream_allowed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream event lines into 5 s window counts with 5 s allowed lateness:
    first results and corrections appended as events arrive."""
    folder = scratch_dir(spark, "stream_allowed_lateness")
    feed = feed_of(spark, data_dir, "event_lines", folder)
    return stream_allowed_lateness_into(spark, feed, folder)["updates"]


def stream_jump_alert_into(spark: SparkSession, feed: str, folder: str) -> dict[str, DataFrame]:
    return run_carried(read_feed(spark, feed, READING_LINES), stateful.jump_step(10.0), folder,
                       {"alerts": JUMPS, "quarantine": LINE_QUARANTINE},
                       state_schema=stateful.LAST_READING)


def stream_jump_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream reading lines and alert on jumps of more than 10 degrees
    between a sensor's consecutive readings, across batches."""
    folder = scratch_dir(spark, "stream_jump_alert")
    feed = feed_of(spark, data_dir, "reading_lines", folder)
    return stream_jump_alert_into(spark, feed, folder)["alerts"]


def stream_rising_alert_into(spark: SparkSession, feed: str, folder: str,
                             flush: bool = True) -> dict[str, DataFrame]:
    return run_carried(read_feed(spark, feed, READINGS), stateful.rising_step(1000), folder,
                       {"alerts": RISES, "quarantine": QUARANTINE},
                       state_schema=stateful.RISING_STATE, finish=stateful.rising_finish(),
                       flush=flush)


def stream_rising_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the reading feed into rising-temperature alerts with a one
    second hold, firing deadlines of sensors that fall silent."""
    folder = scratch_dir(spark, "stream_rising_alert")
    feed = feed_of(spark, data_dir, "readings", folder)
    return stream_rising_alert_into(spark, feed, folder)["alerts"]


def gate_feeds(spark: SparkSession, data_dir: str, folder: str, files: tuple = (None, None)) -> list[str]:
    """Readings and switches as two feeds, each with batches of its own."""
    return [stage_feed(read_table(spark, data_dir, table), f"{folder}/{table}", files=n)
            for table, n in zip(("readings", "switches"), files)]


def stream_gate_by_control_into(spark: SparkSession, feeds: list[str], folder: str,
                                flush: bool = True) -> dict[str, DataFrame]:
    readings, switches = (read_feed(spark, feed, schema).withColumn("kind", F.lit(kind)) for feed, schema, kind in
                          zip(feeds, (READINGS, SWITCHES), (stateful.READING, stateful.SWITCH)))
    return run_carried(readings.unionByName(switches, allowMissingColumns=True), stateful.gate_step(), folder,
                       {"passed": READINGS, "quarantine": QUARANTINE}, state_schema=stateful.GATE_STATE,
                       finish=stateful.gate_finish(), flush=flush)


def stream_gate_by_control(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream readings and, separately, control switches; readings pass while
    their sensor's gate is open, whichever input runs ahead. Returns the passed readings."""
    folder = scratch_dir(spark, "stream_gate_by_control")
    return stream_gate_by_control_into(spark, gate_feeds(spark, data_dir, folder), folder)["passed"]


def _mean_windows(df: DataFrame, key: str, size: int) -> DataFrame:
    return df.select(key, "window_start_ms", shifted(F.col("window_start_ms"), size).alias("window_end_ms"),
                     (F.col("total") / F.col("n")).alias("avg_temp"))


def stream_window_avg_into(spark: SparkSession, feed: str, folder: str,
                           flush: bool = True) -> dict[str, DataFrame]:
    def prepare(batch):
        return valid_readings(batch), reading_rejects(batch)

    out = run_carried(read_feed(spark, feed, READINGS),
                      stateful.arrival_window_step("sensor_id", 5000, "temperature", prepare), folder,
                      {"windows": stateful.arrival_window_state("sensor_id"), "quarantine": QUARANTINE},
                      state_schema=stateful.arrival_window_state("sensor_id"),
                      finish=stateful.arrival_window_finish(), flush=flush)
    out["windows"] = _mean_windows(out["windows"], "sensor_id", 5000)
    return out


def stream_window_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the reading feed into per-sensor 5 s arrival-window means,
    each window appended once; open windows are written when input ends."""
    folder = scratch_dir(spark, "stream_window_avg")
    feed = feed_of(spark, data_dir, "readings", folder)
    return stream_window_avg_into(spark, feed, folder)["windows"]


WORD_WINDOWS = stateful.arrival_window_state("word")


def windowed_word_count_into(spark: SparkSession, feed: str, folder: str, size: int = 5000,
                             flush: bool = True) -> dict[str, DataFrame]:
    def prepare(batch):
        return tf.tokenize(batch, keep=["arrival_ms"]), None

    out = run_carried(read_feed(spark, feed, TEXT_LINES),
                      stateful.arrival_window_step("word", size, None, prepare), folder,
                      {"windows": WORD_WINDOWS}, state_schema=WORD_WINDOWS,
                      finish=stateful.arrival_window_finish(), flush=flush)
    w = out["windows"]
    out["windows"] = w.select("word", "window_start_ms",
                              shifted(F.col("window_start_ms"), size).alias("window_end_ms"),
                              F.col("n").alias("count"))
    return out


def windowed_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream text lines and append word counts per 5 s arrival window, each
    window once it has ended (the last ones when the input ends)."""
    folder = scratch_dir(spark, "windowed_word_count")
    feed = feed_of(spark, data_dir, "text_lines", folder, order=("arrival_ms",))
    return windowed_word_count_into(spark, feed, folder)["windows"]


WORD_TOTALS = T.StructType([T.StructField("word", T.StringType()), T.StructField("count", T.LongType())])


def stream_word_count_into(spark: SparkSession, feed: str, folder: str,
                           timeout_s: int = 3600) -> DataFrame:
    """Running totals kept by Spark's streaming aggregation state; after each
    batch the changed words are upserted into the results table, which
    holds the newest total per word."""
    totals = win.word_counts(tf.tokenize(read_feed(spark, feed, TEXT_LINES)))
    return keep_current(totals, folder, "words", Upserted(WORD_TOTALS, ["word"], ["count"]), timeout_s)


def keep_current(totals: DataFrame, folder: str, name: str, kind: Upserted, timeout_s: int) -> DataFrame:
    """Upsert the changed rows of a streaming aggregate into a table after every batch; returns the table."""
    tables = Tables(totals.sparkSession, folder, {name: kind})
    query = (totals.writeStream.outputMode("update")
             .foreachBatch(lambda changed, batch_id: tables.write(batch_id, {name: changed}))
             .option("checkpointLocation", f"{folder}/_checkpoint").trigger(availableNow=True).start())
    run_out(query, timeout_s)
    return tables.read(name)


def stream_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running word totals over a text stream, kept as an upserted table."""
    folder = scratch_dir(spark, "stream_word_count")
    feed = feed_of(spark, data_dir, "text_lines", folder, order=("arrival_ms",))
    return stream_word_count_into(spark, feed, folder)


PAIRS = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("click_seq", T.LongType()),
    T.StructField("click_ts_ms", T.LongType()),
    T.StructField("browse_seq", T.LongType()),
    T.StructField("browse_ts_ms", T.LongType()),
])


def stream_interval_join_into(spark: SparkSession, feed: str, folder: str,
                              lower_ms: int = 600000, delay: str = "1 second",
                              timeout_s: int = 3600) -> DataFrame:
    """Stream-stream interval join; both sides carry an event-time watermark,
    so Spark keeps a browse only as long as a later click can still match it
    and drops it after. Rows meet by user and time bucket, so a busy user's
    state is spread. Pairs are appended to a Parquet table exactly once."""
    actions = read_feed(spark, feed, USER_ACTIONS).withColumn(
        "_time", F.timestamp_millis(F.col("ts_ms")))
    clicks = (actions.where(F.col("action") == "click")
              .select(F.col("user_id").alias("c_user"), F.col("seq").alias("click_seq"),
                      F.col("ts_ms").alias("click_ts_ms"), F.col("_time").alias("click_time"),
                      F.explode(F.sequence(F.floor((F.col("ts_ms") - lower_ms) / lower_ms),
                                           F.floor(F.col("ts_ms") / lower_ms))).alias("c_bucket"))
              .withWatermark("click_time", delay))
    browses = (actions.where(F.col("action") == "browse")
               .select(F.col("user_id").alias("b_user"), F.col("seq").alias("browse_seq"),
                       F.col("ts_ms").alias("browse_ts_ms"), F.col("_time").alias("browse_time"),
                       F.floor(F.col("ts_ms") / lower_ms).alias("b_bucket"))
               .withWatermark("browse_time", delay))
    cond = ((F.col("c_user") == F.col("b_user")) & (F.col("c_bucket") == F.col("b_bucket"))
            & (F.col("browse_time") >= F.col("click_time") - F.expr(f"INTERVAL {lower_ms // 1000} SECONDS"))
            & (F.col("browse_time") <= F.col("click_time")))
    pairs = clicks.join(browses, cond, "inner").select(
        F.col("c_user").alias("user_id"), "click_seq", "click_ts_ms", "browse_seq", "browse_ts_ms")
    query = (pairs.writeStream.format("parquet").outputMode("append")
             .option("path", f"{folder}/pairs")
             .option("checkpointLocation", f"{folder}/_checkpoint")
             .trigger(availableNow=True).start())
    run_out(query, timeout_s)
    return spark.read.schema(PAIRS).parquet(f"{folder}/pairs")


def stream_interval_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream user actions in event-time order and join each click to the
    same user's browses in the ten minutes up to it."""
    folder = scratch_dir(spark, "stream_interval_join")
    feed = feed_of(spark, data_dir, "user_actions", folder, order=("ts_ms", "seq"))
    return stream_interval_join_into(spark, feed, folder)


EVENTS = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("ts_ms", T.LongType()),
    T.StructField("arrival_ms", T.LongType()),
    T.StructField("channel", T.StringType()),
    T.StructField("seq", T.LongType()),
])


def parse_event_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest event lines: parsed events to a table, rejected lines with a
    reason to quarantine; returns the events table."""
    folder = scratch_dir(spark, "parse_event_lines")
    lines = read_table(spark, data_dir, "event_lines")
    event_line_rejects(lines).write.parquet(f"{folder}/quarantine")
    parse_event_lines(lines).write.parquet(f"{folder}/events")
    return spark.read.schema(EVENTS).parquet(f"{folder}/events")


MEANS = T.StructType([
    T.StructField("sensor_id", T.StringType()),
    T.StructField("window_start_ms", T.LongType()),
    T.StructField("window_end_ms", T.LongType()),
    T.StructField("avg_temp", T.DoubleType()),
])


def lines_to_window_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse reading lines, quarantine bad ones, and write per-sensor 5 s
    arrival-window means to a table; returns the table."""
    folder = scratch_dir(spark, "lines_to_window_avg")
    lines = read_table(spark, data_dir, "reading_lines")
    reading_line_rejects(lines).write.parquet(f"{folder}/quarantine")
    means = win.window_mean(parse_reading_lines(lines), "sensor_id", "arrival_ms", "temperature", 5000)
    means.write.parquet(f"{folder}/window_means")
    return spark.read.schema(MEANS).parquet(f"{folder}/window_means")


FIRINGS = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("window_end_ms", T.LongType()),
    T.StructField("tick_ms", T.LongType()),
    T.StructField("count", T.LongType()),
])


def stream_early_fire_into(spark: SparkSession, feed: str, folder: str,
                           flush: bool = True) -> dict[str, DataFrame]:
    return run_carried(read_feed(spark, feed, EVENT_LINES), stateful.early_fire_step(), folder,
                       {"firings": FIRINGS, "quarantine": EVENT_QUARANTINE},
                       state_schema=stateful.EARLY_STATE, finish=stateful.early_fire_finish(),
                       flush=flush)


def stream_early_fire(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream event lines into early window results at each whole-second
    watermark crossing, then final counts."""
    folder = scratch_dir(spark, "stream_early_fire")
    feed = feed_of(spark, data_dir, "event_lines", folder)
    return stream_early_fire_into(spark, feed, folder)["firings"]


def window_count_upsert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep a results table of event-time window counts current: the first
    results and corrections of the allowed-lateness stream are merged by
    ``(key, window_end_ms)``, the newest count winning.

    The table is kept in a few runs of rows, which are merged as they add
    up, so neither its size nor the time to read it follows the number of batches."""
    folder = scratch_dir(spark, "window_count_upsert")
    return window_count_upsert_into(spark, feed_of(spark, data_dir, "event_lines", folder), folder)["counts"]


def window_count_upsert_into(spark: SparkSession, feed: str, folder: str, flush: bool = True) -> dict[str, DataFrame]:
    def as_counts(outs: dict[str, DataFrame]) -> dict[str, DataFrame]:
        return {"counts" if name == "updates" else name: rows.drop("is_update") for name, rows in outs.items()}

    first_and_later, rest = stateful.lateness_step(5000, 5000, 5000), stateful.lateness_finish(5000)

    def step(batch, state, batch_id):
        outs, new_state = first_and_later(batch, state, batch_id)
        return as_counts(outs), new_state

    counts = Upserted(T.StructType(UPDATES.fields[:3]), ["key", "window_end_ms"], ["count"])
    return run_carried(read_feed(spark, feed, EVENT_LINES), step, folder, {"counts": counts, "quarantine": EVENT_QUARANTINE},
                       state_schema=stateful.WINDOW_STATE, finish=lambda state: as_counts(rest(state)), flush=flush)


def stream_processing_time_timer_into(spark: SparkSession, feed: str, folder: str,
                                      flush: bool = True) -> dict[str, DataFrame]:
    return run_carried(read_feed(spark, feed, EVENT_LINES), stateful.arrival_timer_step(10000),
                       folder, {"fired": stateful.ARRIVAL_TIMERS, "quarantine": EVENT_QUARANTINE},
                       state_schema=stateful.ARRIVAL_TIMERS, finish=stateful.arrival_timer_finish(),
                       flush=flush)


def stream_processing_time_timer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream event lines; each registers a timer 10 s after its arrival,
    fired once the arrival clock reaches it, pending ones at the end."""
    folder = scratch_dir(spark, "stream_processing_time_timer")
    feed = feed_of(spark, data_dir, "event_lines", folder)
    return stream_processing_time_timer_into(spark, feed, folder)["fired"]


SENSOR_FIRINGS = T.StructType([
    T.StructField("sensor_id", T.StringType()),
    T.StructField("window_end_ms", T.LongType()),
    T.StructField("tick_ms", T.LongType()),
    T.StructField("count", T.LongType()),
])


def stream_early_fire_processing_time_into(spark: SparkSession, feed: str, folder: str,
                                           sensor: str = "sensor_1",
                                           flush: bool = True) -> dict[str, DataFrame]:
    return run_carried(read_feed(spark, feed, READINGS), stateful.arrival_early_fire_step(sensor),
                       folder, {"firings": SENSOR_FIRINGS}, state_schema=stateful.SLOT_STATE,
                       finish=stateful.arrival_early_fire_finish(), flush=flush)


def stream_early_fire_processing_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the reading feed into one sensor's early 10 s arrival-window
    counts at every wall-clock second, then final counts."""
    folder = scratch_dir(spark, "stream_early_fire_processing_time")
    feed = feed_of(spark, data_dir, "readings", folder)
    return stream_early_fire_processing_time_into(spark, feed, folder)["firings"]


def stream_event_time_timer_into(spark: SparkSession, feed: str, folder: str,
                                 flush: bool = True) -> dict[str, DataFrame]:
    out = run_carried(read_feed(spark, feed, EVENT_LINES), stateful.event_timer_step(10000), folder,
                      {"fired": stateful.ARRIVAL_TIMERS, "quarantine": EVENT_QUARANTINE},
                      state_schema=stateful.EVENT_TIMER_STATE, finish=stateful.event_timer_finish(),
                      flush=flush)
    out["fired"] = out["fired"].distinct()
    return out


def stream_event_time_timer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream event lines; each registers a timer 10 s of event time later,
    released when the carried watermark reaches it and at the end of input;
    the fired-timer table holds each (key, time) once."""
    folder = scratch_dir(spark, "stream_event_time_timer")
    feed = feed_of(spark, data_dir, "event_lines", folder)
    return stream_event_time_timer_into(spark, feed, folder)["fired"]


RUNNING_ROWS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("sensor_id", T.StringType()),
    T.StructField("min_temp", T.DoubleType()),
    T.StructField("first_ts_ms", T.LongType()),
    T.StructField("fold_ts_ms", T.LongType()),
])


def stream_running_min_into(spark: SparkSession, feed: str, folder: str, flush: bool = True) -> dict[str, DataFrame]:
    return run_carried(read_feed(spark, feed, READINGS), stateful.running_min_step(), folder,
                       {"rows": RUNNING_ROWS, "quarantine": QUARANTINE}, state_schema=stateful.RUNNING_STATE)


def stream_running_min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the reading feed; after every reading, its sensor's lowest
    temperature so far, as running minimum and as running fold."""
    folder = scratch_dir(spark, "stream_running_min")
    return stream_running_min_into(spark, feed_of(spark, data_dir, "readings", folder), folder)["rows"]


STAMPED_EVENTS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("key", T.StringType()),
    T.StructField("arrival_ms", T.LongType()),
    T.StructField("ts_ms", T.LongType()),
    T.StructField("watermark_ms", T.LongType()),
])


def stream_watermark_periodic_into(spark: SparkSession, feed: str, folder: str,
                                   flush: bool = True) -> dict[str, DataFrame]:
    return run_carried(read_feed(spark, feed, EVENT_LINES), stateful.periodic_watermark_step(), folder,
                       {"rows": STAMPED_EVENTS, "quarantine": EVENT_QUARANTINE}, state_schema=stateful.PERIOD_STATE)


def stream_watermark_periodic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream event lines and stamp each event with the watermark that was
    published before its 60 s arrival period."""
    folder = scratch_dir(spark, "stream_watermark_periodic")
    return stream_watermark_periodic_into(spark, feed_of(spark, data_dir, "event_lines", folder), folder)["rows"]


END_OF_INPUT = 2 ** 43  # an arrival time after all real ones, in ms, that still fits nanoseconds
KEYED_BATCH_ROWS = 4_000_000
KEYED_FEED = T.StructType([*READINGS.fields, T.StructField(keyed.END, T.BooleanType())])


def ending_feed(spark: SparkSession, data_dir: str, folder: str, files: int | None = None) -> str:
    """The reading feed with a last row that only moves the clock, so that timers fire and windows close at the end.

    Without ``files``, each file has about ``KEYED_BATCH_ROWS`` rows.
    """
    table = read_table(spark, data_dir, "readings")
    files = files or -(-(table.count() + 1) // KEYED_BATCH_ROWS)
    end = spark.createDataFrame([(END_OF_INPUT, True)], f"arrival_ms long, {keyed.END} boolean")
    return stage_feed(table.withColumn(keyed.END, F.lit(False)).unionByName(end, allowMissingColumns=True),
                      f"{folder}/source", ("arrival_ms",), files)


def stream_silent_sensors_into(spark: SparkSession, feed: str, folder: str, timeout_s: int = 3600) -> DataFrame:
    """Run the keyed function ``SilentSensor`` on the valid readings of a feed."""
    # One file a batch, whatever its size.
    rows = (read_feed(spark, feed, KEYED_FEED, batch_bytes=1).where(valid_reading() | F.col(keyed.END))
            .select("sensor_id", "arrival_ms", "seq", keyed.END))
    step = keyed.keyed_function_step("sensor_id", ["arrival_ms", "seq"], "arrival_ms", SilentSensor(), SPELLS, "alerts")
    return run_carried(rows, step, folder, {"alerts": SPELLS}, state_schema=keyed.kept_state(rows, "sensor_id"),
                       timeout_s=timeout_s)["alerts"]


def stream_silent_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the reading feed through a caller's keyed function, whose state
    and timers outlive batches and restarts: sensors silent for 10 s."""
    folder = scratch_dir(spark, "stream_silent_sensors")
    return stream_silent_sensors_into(spark, ending_feed(spark, data_dir, folder), folder)


def stream_window_function_into(spark: SparkSession, feed: str, folder: str, timeout_s: int = 3600) -> DataFrame:
    """Run the window function ``far_from_median`` on the valid readings of a feed."""
    rows = (read_feed(spark, feed, KEYED_FEED).where(valid_reading() | F.col(keyed.END))
            .select("sensor_id", "arrival_ms", "seq", "temperature", keyed.END))
    step = keyed.window_function_step("sensor_id", "arrival_ms", 5000, far_from_median, OUTLIERS, "outliers", batched=True)
    return run_carried(rows, step, folder, {"outliers": OUTLIERS}, state_schema=keyed.open_rows(rows),
                       timeout_s=timeout_s)["outliers"]


def stream_window_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the reading feed through a caller's function over all rows of each
    sensor's 5 s window: readings more than 10 degrees from the window's median."""
    folder = scratch_dir(spark, "stream_window_function")
    return stream_window_function_into(spark, ending_feed(spark, data_dir, folder), folder)


def stream_sliding_window_min_into(spark: SparkSession, feed: str, folder: str, flush: bool = True) -> dict[str, DataFrame]:
    out = run_carried(read_feed(spark, feed, READINGS), stateful.sliding_minima_step(), folder,
                      {"windows": stateful.OPEN_MINIMA, "quarantine": QUARANTINE}, state_schema=stateful.OPEN_MINIMA,
                      finish=stateful.arrival_window_finish(), flush=flush)
    out["windows"] = win.reduced_minima(out["windows"], "sensor_id", "ts_ms", 10000)
    return out


def stream_sliding_window_min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every 5 s, each sensor's lowest temperature of the last 10 s, appended once."""
    folder = scratch_dir(spark, "stream_sliding_window_min")
    return stream_sliding_window_min_into(spark, feed_of(spark, data_dir, "readings", folder), folder)["windows"]


HISTORY = T.StructType([*READINGS.fields, T.StructField("event_date", T.DateType())])


READINGS_HISTORY_SQL = ("WITH" + VALID_READINGS_CTE + """
SELECT DISTINCT ON (seq) sensor_id, ts_ms, temperature, arrival_ms, seq,
       CASE WHEN ts_ms BETWEEN -62135596800000 AND 253402300799999 THEN CAST(epoch_ms(ts_ms) AS DATE) END AS event_date
FROM valid""")


def stream_readings_history_into(spark: SparkSession, feed: str, folder: str, timeout_s: int = 3600) -> dict[str, DataFrame]:
    """``history`` has each valid reading once, by the day it was measured; invalid ones go to ``quarantine``.

    Copies may come at any time, so the sequence numbers seen stay in Spark's
    state, on the executors' disks.
    """
    rows = read_feed(spark, feed, READINGS)
    history = valid_readings(rows).dropDuplicates(["seq"]).withColumn("event_date", utc_date(F.col("ts_ms")))

    def sink(stream: DataFrame, name: str):
        return (stream.writeStream.format("parquet").option("path", f"{folder}/{name}")
                .option("checkpointLocation", f"{folder}/_checkpoint_{name}").trigger(availableNow=True))

    with keyed.state_in_rocksdb(spark):
        queries = [sink(history, "history").partitionBy("event_date").start(), sink(reading_rejects(rows), "quarantine").start()]
    for query in queries:
        run_out(query, timeout_s)
    return {name: spark.read.schema(schema).parquet(f"{folder}/{name}")
            for name, schema in (("history", HISTORY), ("quarantine", QUARANTINE))}


def stream_readings_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the clean history of a feed that repeats some readings: each once, filed by its day."""
    folder = scratch_dir(spark, "stream_readings_history")
    return stream_readings_history_into(spark, feed_of(spark, data_dir, "readings", folder), folder)["history"]


STATUS = T.StructType([
    T.StructField("sensor_id", T.StringType()),
    T.StructField("ts_ms", T.LongType()),
    T.StructField("temperature", T.DoubleType()),
    T.StructField("readings", T.LongType()),
])
REJECTED_LINES = T.StructType([T.StructField("value", T.StringType()), T.StructField("reason", T.StringType())])


def live_sensor_status(spark: SparkSession, lines_folder: str, folder: str, files_per_batch: int = 1000,
                       timeout_s: int = 3600) -> dict[str, DataFrame]:
    """Take in the text files of reading lines that have landed in ``lines_folder`` since the last call.

    ``status`` has every sensor's newest reading (the warmest of equally new
    ones) and how many it has sent; it is current after each batch. Rejected lines go
    to ``quarantine`` with a reason. Byte-order marks before a line do not count.
    """
    value = F.regexp_replace("value", "^\ufeff+", "")
    lines = read_lines_stream(spark, lines_folder, files_per_batch).select(value.alias("value"))
    rejects = (reading_line_rejects(lines).writeStream.format("parquet").option("path", f"{folder}/quarantine")
               .option("checkpointLocation", f"{folder}/_checkpoint_quarantine").trigger(availableNow=True).start())
    newest = (parse_reading_lines(lines).groupBy("sensor_id")
              .agg(F.max(F.struct("ts_ms", "temperature")).alias("newest"), F.count(F.lit(1)).alias("readings"))
              .select("sensor_id", "newest.ts_ms", "newest.temperature", "readings"))
    status = keep_current(newest, folder, "status", Upserted(STATUS, ["sensor_id"], ["readings"]), timeout_s)
    run_out(rejects, timeout_s)
    return {"status": status, "quarantine": spark.read.schema(REJECTED_LINES).parquet(f"{folder}/quarantine")}


MERGED_EVENTS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("channel", T.StringType()),
    T.StructField("key", T.StringType()),
    T.StructField("ts_ms", T.LongType()),
    T.StructField("watermark_ms", T.LongType()),
])


def stream_watermark_union_into(spark: SparkSession, feeds: list[str], folder: str,
                                flush: bool = True) -> dict[str, DataFrame]:
    """Read the two channels as two streams, each cut into batches of its own."""
    left, right = (read_feed(spark, feed, EVENT_LINES) for feed in feeds)
    return run_carried(left.unionByName(right), stateful.union_watermark_step(), folder,
                       {"rows": MERGED_EVENTS, "quarantine": EVENT_QUARANTINE}, state_schema=stateful.UNION_STATE,
                       finish=stateful.union_watermark_finish(), flush=flush)


def channel_feeds(spark: SparkSession, data_dir: str, folder: str, files: tuple = (None, None)) -> list[str]:
    lines = read_table(spark, data_dir, "event_lines")
    return [stage_feed(lines.where(F.col("channel") == side), f"{folder}/{side}", files=n)
            for side, n in zip(("left", "right"), files)]


def stream_watermark_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream two separately delivered inputs; each event with the lower of
    the two inputs' watermarks when it arrived."""
    folder = scratch_dir(spark, "stream_watermark_union")
    return stream_watermark_union_into(spark, channel_feeds(spark, data_dir, folder), folder)["rows"]

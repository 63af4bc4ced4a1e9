"""Watermark audits and late-data jobs over the event and reading feeds.

Every job orders its input by arrival, ``(arrival_ms, seq)``, and derives the
shared watermark with an ordered scan, so the results are deterministic and
stated exactly by the SQL beside each job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.time import difference, window_start
from eventide.jobs.common import EVENTS_CTE, VALID_READINGS_CTE, events, readings, window_start_sql
from eventide.operators import lateness as late
from eventide.operators import watermarks as wmk
from eventide.session import scratch_dir

EVENT_COLS = ["key", "ts_ms", "arrival_ms", "seq"]
READING_COLS = ["sensor_id", "ts_ms", "temperature", "arrival_ms", "seq"]


def _prior_max_sql(lag: int, source: str = "events", name: str = "watermark_ms") -> str:
    return (f"max(ts_ms) OVER (ORDER BY arrival_ms, seq ROWS BETWEEN UNBOUNDED PRECEDING "
            f"AND 1 PRECEDING) - {lag} AS {name}")


def watermark_bounded(spark: SparkSession, data_dir: str, lag: int = 5000) -> DataFrame:
    """For each event, the shared watermark it sees: greatest earlier event
    time minus ``lag``."""
    ev = events(spark, data_dir).select(*EVENT_COLS)
    return wmk.with_bounded_watermark(ev, lag).select("seq", "key", "ts_ms", "watermark_ms")


BOUNDED_WATERMARKS_SQL = ("WITH" + EVENTS_CTE + f"""
SELECT seq, key, ts_ms, {_prior_max_sql(5000)} FROM events""")


def watermark_ascending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watermark for input assumed ordered: greatest earlier time minus 1 ms."""
    ev = events(spark, data_dir).select(*EVENT_COLS)
    return wmk.with_ascending_watermark(ev).select("seq", "key", "ts_ms", "watermark_ms")


ASCENDING_WATERMARKS_SQL = ("WITH" + EVENTS_CTE + f"""
SELECT seq, key, ts_ms, {_prior_max_sql(1)} FROM events""")


def watermark_periodic(spark: SparkSession, data_dir: str, period: int = 60000,
                       lag: int = 10000) -> DataFrame:
    """Watermark published every ``period`` of arrival time."""
    ev = events(spark, data_dir).select(*EVENT_COLS)
    out = wmk.with_periodic_watermark(ev, period=period, lag=lag)
    return out.select("seq", "key", "arrival_ms", "ts_ms", "watermark_ms")


PERIODIC_WATERMARKS_SQL = ("WITH" + EVENTS_CTE + f""",
placed AS (SELECT *, {window_start_sql("arrival_ms", 60000)} AS period FROM events),
per_period AS (SELECT period, max(ts_ms) AS m FROM placed GROUP BY period),
published AS (
  SELECT period, max(m) OVER (ORDER BY period ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
         - 10000 AS watermark_ms
  FROM per_period
)
SELECT seq, key, arrival_ms, ts_ms, watermark_ms FROM placed JOIN published USING (period)""")


def watermark_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """For the two merged channels, the lower of their watermarks."""
    ev = events(spark, data_dir).select(*EVENT_COLS, "channel")
    out = wmk.with_union_watermark(ev, source="channel", sources=("left", "right"), lag=1)
    return out.select("seq", "channel", "key", "ts_ms", "watermark_ms")


UNION_WATERMARKS_SQL = ("WITH" + EVENTS_CTE + """
SELECT seq, channel, key, ts_ms,
       CASE WHEN l IS NOT NULL AND r IS NOT NULL THEN least(l, r) - 1 END AS watermark_ms
FROM (
  SELECT *, max(CASE WHEN channel = 'left' THEN ts_ms END) OVER w AS l,
            max(CASE WHEN channel = 'right' THEN ts_ms END) OVER w AS r
  FROM events
  WINDOW w AS (ORDER BY arrival_ms, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)""")


def _window_counts_sql(lag: int, size: int) -> str:
    start = window_start_sql("ts_ms", size)
    return ("WITH" + EVENTS_CTE + f""",
marked AS (SELECT *, {start} AS window_start_ms, {_prior_max_sql(lag)} FROM events)
SELECT key, window_start_ms, window_start_ms + {size} AS window_end_ms, count(*) AS count
FROM marked
WHERE watermark_ms IS NULL OR window_start_ms + {size} - 1 > watermark_ms
GROUP BY 1, 2, 3""")


def event_time_window_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per key per 10 s event-time window under a 5 s disorder bound;
    events for closed windows are dropped."""
    ev = events(spark, data_dir).select(*EVENT_COLS)
    return late.count_on_close(wmk.with_bounded_watermark(ev, 5000), "key", 10000)


BOUNDED_WINDOW_COUNTS_SQL = _window_counts_sql(5000, 10000)


def fire_on_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """One final count per key per 10 s window, on the ascending watermark."""
    ev = events(spark, data_dir).select(*EVENT_COLS)
    return late.count_on_close(wmk.with_ascending_watermark(ev), "key", 10000)


ASCENDING_WINDOW_COUNTS_SQL = _window_counts_sql(1, 10000)


def late_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts per key per 10 s window of the events whose window was open. The
    others go unchanged to a side table, ``late`` beside ``counts``."""
    return late_window_tables(spark, data_dir)["counts"]


def late_window_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The two tables that ``late_window_counts`` writes, read back."""
    folder = scratch_dir(spark, "late_window_counts")
    ev = wmk.with_ascending_watermark(events(spark, data_dir).select(*EVENT_COLS))
    # Both tables come from rows that are marked once.
    placed = late.assign_window(ev, 10000).withColumn("closed", late.window_closed())
    placed.write.partitionBy("closed").parquet(f"{folder}/events")
    placed = spark.read.schema(placed.schema).parquet(f"{folder}/events")
    tables = {"counts": placed.where("NOT closed").groupBy("key", "window_start_ms", "window_end_ms").agg(
                  F.count(F.lit(1)).alias("count")),
              "late": placed.where("closed").select("seq", "key", "ts_ms", "arrival_ms")}
    for name, table in tables.items():
        table.write.parquet(f"{folder}/{name}")
    return {name: spark.read.schema(table.schema).parquet(f"{folder}/{name}") for name, table in tables.items()}


def late_window_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events whose 10 s window had closed when they arrived, unchanged."""
    ev = events(spark, data_dir).select(*EVENT_COLS)
    _, closed = late.split_window_late(wmk.with_ascending_watermark(ev), 10000)
    return closed.select("seq", "key", "ts_ms", "arrival_ms")


WINDOW_LATE_EVENTS_SQL = ("WITH" + EVENTS_CTE + f""",
marked AS (SELECT *, {window_start_sql("ts_ms", 10000)} AS window_start_ms, {_prior_max_sql(1)}
           FROM events)
SELECT seq, key, ts_ms, arrival_ms FROM marked
WHERE window_start_ms + 10000 - 1 <= watermark_ms""")


def late_row_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events strictly behind the ascending watermark (keys and windows
    play no part); the on-time events are the main output."""
    ev = events(spark, data_dir).select(*EVENT_COLS)
    _, late_rows = late.split_row_late(wmk.with_ascending_watermark(ev))
    return late_rows.select("seq", "key", "ts_ms", "watermark_ms")


ROW_LATE_EVENTS_SQL = ("WITH" + EVENTS_CTE + f""",
marked AS (SELECT *, {_prior_max_sql(1)} FROM events)
SELECT seq, key, ts_ms, watermark_ms FROM marked WHERE ts_ms < watermark_ms""")


def allowed_lateness_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """5 s window counts, 5 s disorder, 5 s allowed lateness: first counts and
    one corrected count per accepted late event."""
    ev = events(spark, data_dir).select(*EVENT_COLS)
    return late.lateness_updates(wmk.with_bounded_watermark(ev, 5000), "key", 5000, 5000, rows=ev.count())


def _lateness_sql(source_cte: str, source: str, key: str, value: str | None) -> str:
    start = window_start_sql("ts_ms", 5000)
    n_sum = ", sum(" + value + ") AS s" if value else ""
    late_sum = (", sum(" + value + f") OVER (PARTITION BY {key}, window_end_ms ORDER BY arrival_ms, seq "
                "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ls") if value else ""
    first_mean = ", s / n AS avg_temp" if value else ""
    corr_mean = ", (coalesce(o.s, 0) + l.ls) / (coalesce(o.n, 0) + l.r) AS avg_temp" if value else ""
    count_name = "n" if value else "count"
    return ("WITH" + source_cte + f""",
marked AS (
  SELECT *, {start} + 5000 AS window_end_ms,
         max(ts_ms) OVER (ORDER BY arrival_ms, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
         - 5000 AS wm
  FROM {source}
),
classified AS (
  SELECT *, CASE WHEN wm IS NULL OR wm < window_end_ms - 1 THEN 'on_time'
                 WHEN window_end_ms - 1 + 5000 <= wm THEN 'dropped' ELSE 'late' END AS status
  FROM marked
),
on_time AS (
  SELECT {key}, window_end_ms, count(*) AS n{n_sum} FROM classified WHERE status = 'on_time'
  GROUP BY 1, 2
),
late_rows AS (
  SELECT {key}, window_end_ms,
         row_number() OVER (PARTITION BY {key}, window_end_ms ORDER BY arrival_ms, seq) AS r{late_sum}
  FROM classified WHERE status = 'late'
)
SELECT {key}, window_end_ms, n AS {count_name}{first_mean}, false AS is_update FROM on_time
UNION ALL
SELECT l.{key}, l.window_end_ms, coalesce(o.n, 0) + l.r{corr_mean},
       (coalesce(o.n, 0) > 0 OR l.r > 1)
FROM late_rows l LEFT JOIN on_time o ON l.{key} = o.{key} AND l.window_end_ms = o.window_end_ms""")


LATENESS_UPDATES_SQL = _lateness_sql(EVENTS_CTE, "events", "key", None)


def window_count_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The results table after merging every first result and correction by
    ``(key, window_end_ms)``, newest count winning."""
    return late.latest_counts(allowed_lateness_updates(spark, data_dir), "key")


LATEST_WINDOW_COUNTS_SQL = ("WITH updates AS (" + LATENESS_UPDATES_SQL
                            + ")\nSELECT key, window_end_ms, max(count) AS count FROM updates GROUP BY 1, 2")


def window_avg_late_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-sensor 5 s event-time window means with 5 s allowed lateness: a
    first mean, then a corrected mean per accepted late reading."""
    rd = readings(spark, data_dir).select(*READING_COLS)
    out = late.lateness_updates(wmk.with_bounded_watermark(rd, 5000), "sensor_id", 5000, 5000,
                                value="temperature", rows=rd.count())
    return out.select("sensor_id", "window_end_ms", F.col("count").alias("n"), "avg_temp",
                      "is_update")


LATE_MEAN_UPDATES_SQL = _lateness_sql(VALID_READINGS_CTE, "valid", "sensor_id", "temperature")


def event_time_window_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-sensor 5 s event-time window means under a 5 s disorder bound,
    dropping readings for closed windows."""
    rd = readings(spark, data_dir).select(*READING_COLS)
    kept, _ = late.split_window_late(wmk.with_bounded_watermark(rd, 5000), 5000)
    return kept.groupBy("sensor_id", "window_start_ms", "window_end_ms").agg(
        F.count(F.lit(1)).alias("n"), (F.sum("temperature") / F.count(F.lit(1))).alias("avg_temp"))


EVENT_TIME_WINDOW_MEANS_SQL = ("WITH" + VALID_READINGS_CTE + f""",
marked AS (SELECT *, {window_start_sql("ts_ms", 5000)} AS window_start_ms, {_prior_max_sql(5000)}
           FROM valid)
SELECT sensor_id, window_start_ms, window_start_ms + 5000 AS window_end_ms, count(*) AS n,
       sum(temperature) / count(*) AS avg_temp
FROM marked WHERE watermark_ms IS NULL OR window_start_ms + 5000 - 1 > watermark_ms
GROUP BY 1, 2, 3""")


def late_share_per_sensor(spark: SparkSession, data_dir: str, lag: int = 5000) -> DataFrame:
    """Per sensor: readings, readings behind the shared watermark, and the
    largest distance behind it."""
    rd = readings(spark, data_dir).select(*READING_COLS)
    marked = wmk.with_bounded_watermark(rd, lag)
    is_late = late.row_is_late()
    return marked.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(is_late, True)).alias("n_late"),
        F.max(F.when(is_late, difference(F.col("watermark_ms"), F.col("ts_ms")))).alias("max_behind_ms"))


LATE_SHARE_SQL = ("WITH" + VALID_READINGS_CTE + f""",
marked AS (SELECT *, {_prior_max_sql(5000)} FROM valid)
SELECT sensor_id, count(*) AS n, count(*) FILTER (WHERE ts_ms < watermark_ms) AS n_late,
       max(watermark_ms - ts_ms) FILTER (WHERE ts_ms < watermark_ms) AS max_behind_ms
FROM marked GROUP BY 1""")


def lateness_by_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival minute: events, events behind the ascending watermark, and
    the largest arrival delay."""
    ev = events(spark, data_dir).select(*EVENT_COLS)
    marked = wmk.with_ascending_watermark(ev)
    return marked.groupBy(window_start(F.col("arrival_ms"), 60000).alias("minute_start_ms")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(late.row_is_late(), True)).alias("n_late"),
        F.max(difference(F.col("arrival_ms"), F.col("ts_ms"))).alias("max_delay_ms"))


LATENESS_BY_MINUTE_SQL = ("WITH" + EVENTS_CTE + f""",
marked AS (SELECT *, {_prior_max_sql(1)} FROM events)
SELECT {window_start_sql("arrival_ms", 60000)} AS minute_start_ms, count(*) AS n,
       count(*) FILTER (WHERE ts_ms < watermark_ms) AS n_late,
       max(arrival_ms - ts_ms) AS max_delay_ms
FROM marked GROUP BY 1""")


def repair_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recount the 10 s windows from which the live count dropped late events.

    Writes the live counts to a results table and then the table with the full
    counts merged in; returns the windows that changed."""
    return repair_tables(spark, data_dir)["repaired"]


def repair_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The tables of one repair: ``live`` and ``results`` counts, and the windows ``repaired``."""
    marked = late.assign_window(wmk.with_bounded_watermark(events(spark, data_dir).select(*EVENT_COLS), 5000), 10000)
    window = ["key", "window_start_ms", "window_end_ms"]
    both = marked.groupBy(*window).agg(F.count_if(~late.window_closed()).alias("live_count"),
                                       F.count(F.lit(1)).alias("full_count"))
    folder = scratch_dir(spark, "repair_window_counts")
    both.write.parquet(f"{folder}/counted")
    both = spark.read.schema(both.schema).parquet(f"{folder}/counted")
    live = both.where("live_count > 0").select(*window, F.col("live_count").alias("count"))
    repaired = both.where("live_count < full_count")
    return {"live": _kept(live, f"{folder}/live"), "repaired": repaired,
            "results": _kept(merge_counts(live, repaired), f"{folder}/results")}


def merge_counts(results: DataFrame, repaired: DataFrame) -> DataFrame:
    """The results table with the full counts of repaired windows in place of its own."""
    window = ["key", "window_start_ms", "window_end_ms"]
    full = repaired.select(*window, F.col("full_count").alias("_full"))
    return results.join(full, window, "full").select(*window, F.coalesce("_full", "count").alias("count"))


def _kept(table: DataFrame, path: str) -> DataFrame:
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


REPAIRED_WINDOWS_SQL = ("WITH" + EVENTS_CTE + f""",
marked AS (SELECT *, {window_start_sql("ts_ms", 10000)} AS window_start_ms, {_prior_max_sql(5000, name="wm")}
           FROM events),
counted AS (
  SELECT key, window_start_ms, window_start_ms + 10000 AS window_end_ms,
         count(*) FILTER (wm IS NULL OR window_start_ms + 9999 > wm) AS live_count, count(*) AS full_count
  FROM marked GROUP BY 1, 2
)
SELECT * FROM counted WHERE live_count < full_count""")


def choose_disorder_bound(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each tolerated loss (events per 1000), the smallest disorder bound
    with which 10 s window counts lose no more, and how many they lose then."""
    ev = events(spark, data_dir).select(*EVENT_COLS)
    return late.smallest_bounds(late.assign_window(wmk.with_watermark(ev, 0), 10000), [0, 1, 10, 50])


_LOSSES = "(VALUES (0), (1), (10), (50)) AS shares(max_lost_per_1000)"
DISORDER_BOUNDS_SQL = ("WITH" + EVENTS_CTE + f""",
marked AS (SELECT {window_start_sql("ts_ms", 10000)} + 9999 AS last, {_prior_max_sql(0, name="seen")} FROM events),
behind AS (SELECT seen - last AS late_by FROM marked WHERE seen >= last),
bounds AS (SELECT 0 AS bound UNION SELECT late_by + 1 FROM behind),
by_delay AS (SELECT late_by, count(*) AS n FROM behind GROUP BY 1),
losses AS (SELECT bound, coalesce(sum(n), 0) AS lost FROM bounds LEFT JOIN by_delay ON late_by >= bound GROUP BY 1)
SELECT max_lost_per_1000, min(bound) AS bound_ms, CAST(max(lost) AS BIGINT) AS lost
FROM {_LOSSES} JOIN losses ON lost * 1000 <= max_lost_per_1000 * (SELECT count(*) FROM events)
GROUP BY 1""")

"""Windowed aggregates over the sensor feed and text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.jobs.basics import TOKENS_CTE
from eventide.jobs.common import (
    LINE_READINGS_CTE,
    VALID_READINGS_CTE,
    line_readings,
    readings,
    window_start_sql,
)
from eventide.operators import transforms as tf
from eventide.operators import windows as win
from eventide.sources.tables import read_table

SIZE = 5000


def window_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean temperature per sensor per 5 s tumbling window of arrival time."""
    return win.window_mean(readings(spark, data_dir), "sensor_id", "arrival_ms", "temperature", SIZE)


def _mean_sql(source_cte: str, source: str, clock: str) -> str:
    start = window_start_sql(clock, SIZE)
    return ("WITH" + source_cte + f"""
SELECT sensor_id, {start} AS window_start_ms, {start} + {SIZE} AS window_end_ms,
       sum(temperature) / count(*) AS avg_temp
FROM {source} GROUP BY 1, 2, 3""")


WINDOW_MEANS_SQL = _mean_sql(VALID_READINGS_CTE, "valid", "arrival_ms")


def window_avg_buffered(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same per-window mean. A buffered window function would hold every
    row of a window; the mergeable (count, sum) plan gives the identical
    result without buffering, so it is reused."""
    return window_avg(spark, data_dir)


def window_min_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest and highest temperature per sensor per 5 s arrival window."""
    return win.window_low_high(readings(spark, data_dir), "sensor_id", "arrival_ms",
                               "temperature", SIZE)


def window_min_max_reduce(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same low and high by folding ``(id, low, high)`` triples."""
    valid = readings(spark, data_dir)
    triples = valid.select("sensor_id", "arrival_ms",
                           valid.temperature.alias("low_temp"),
                           valid.temperature.alias("high_temp"))
    return win.fold_low_high(triples, "sensor_id", "arrival_ms", SIZE)


_LOW_HIGH_START = window_start_sql("arrival_ms", SIZE)
WINDOW_LOW_HIGH_SQL = ("WITH" + VALID_READINGS_CTE + f"""
SELECT sensor_id, {_LOW_HIGH_START} + {SIZE} AS window_end_ms,
       min(temperature) AS min_temp, max(temperature) AS max_temp
FROM valid GROUP BY 1, 2""")


def sliding_window_min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum per sensor over 10 s windows sliding by 5 s, as a pairwise
    reduce (``ts_ms`` is 0 once two rows were combined)."""
    return win.sliding_min_reduce(readings(spark, data_dir), "sensor_id", "arrival_ms",
                                  "temperature", "ts_ms", size=10000, slide=5000)


SLIDING_MINIMA_SQL = ("WITH" + VALID_READINGS_CTE + f""",
placed AS (
  SELECT *, {window_start_sql("arrival_ms", 5000)} AS s0 FROM valid
),
both_windows AS (
  SELECT sensor_id, s0 AS window_start_ms, temperature, ts_ms FROM placed
  UNION ALL SELECT sensor_id, s0 - 5000, temperature, ts_ms FROM placed
)
SELECT sensor_id, window_start_ms, window_start_ms + 10000 AS window_end_ms,
       min(temperature) AS min_temp,
       CASE WHEN count(*) > 1 THEN 0 ELSE min(ts_ms) END AS ts_ms
FROM both_windows GROUP BY 1, 2""")


def window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, min, max and freezing count per sensor per 5 s window of
    event time, over the whole stored feed."""
    return win.window_summary(readings(spark, data_dir), "sensor_id", "ts_ms", "temperature", SIZE)


_STATS_START = window_start_sql("ts_ms", SIZE)
WINDOW_STATS_SQL = ("WITH" + VALID_READINGS_CTE + f"""
SELECT sensor_id, {_STATS_START} AS window_start_ms, {_STATS_START} + {SIZE} AS window_end_ms,
       count(*) AS n, sum(temperature) / count(*) AS avg_temp,
       min(temperature) AS min_temp, max(temperature) AS max_temp,
       count(*) FILTER (WHERE temperature < 32.0) AS n_freezing
FROM valid GROUP BY 1, 2, 3""")


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every distinct token over all text lines."""
    return win.word_counts(tf.tokenize(read_table(spark, data_dir, "text_lines")))


WORD_COUNTS_SQL = "WITH" + TOKENS_CTE + "\nSELECT word, count(*) AS count FROM tokens GROUP BY word"


def windowed_word_count_table(spark: SparkSession, data_dir: str, size: int = SIZE) -> DataFrame:
    """Word counts per tumbling window of arrival time (table form)."""
    words = tf.tokenize(read_table(spark, data_dir, "text_lines"), keep=["arrival_ms"])
    return win.windowed_word_counts(words, "arrival_ms", size)


_WORD_START = window_start_sql("arrival_ms", SIZE)
WINDOWED_WORD_COUNTS_SQL = ("WITH" + TOKENS_CTE + f"""
SELECT word, {_WORD_START} AS window_start_ms, {_WORD_START} + {SIZE} AS window_end_ms,
       count(*) AS count
FROM tokens GROUP BY 1, 2, 3""")

LINE_WINDOW_MEANS_SQL = _mean_sql(LINE_READINGS_CTE, "line_readings", "arrival_ms")


def line_window_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Window means over readings parsed from lines (table form)."""
    return win.window_mean(line_readings(spark, data_dir), "sensor_id", "arrival_ms",
                           "temperature", SIZE)

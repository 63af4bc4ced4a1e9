"""Timer and early-firing jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.jobs.common import EVENTS_CTE, VALID_READINGS_CTE, events, readings
from eventide.operators import timers
from eventide.operators.transforms import filter_equal


def event_time_timer(spark: SparkSession, data_dir: str, delay: int = 10000) -> DataFrame:
    """Each event's timer ``delay`` ms of event time later; equal timers fire once."""
    return timers.distinct_timers(events(spark, data_dir), "key", "ts_ms", delay)


EVENT_TIMERS_SQL = "WITH" + EVENTS_CTE + "\nSELECT DISTINCT key, ts_ms + 10000 AS fire_ms FROM events"


def processing_time_timer(spark: SparkSession, data_dir: str, delay: int = 10000) -> DataFrame:
    """Each event's timer ``delay`` ms after its arrival; its own time is unused."""
    return timers.distinct_timers(events(spark, data_dir), "key", "arrival_ms", delay)


ARRIVAL_TIMERS_SQL = "WITH" + EVENTS_CTE + "\nSELECT DISTINCT key, arrival_ms + 10000 AS fire_ms FROM events"


def early_fire_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative 10 s window counts at each whole-second watermark crossing,
    then the final count."""
    return timers.early_fire_event_time(events(spark, data_dir), "key")


EARLY_EVENT_TIME_FIRINGS_SQL = ("WITH" + EVENTS_CTE + """,
marked AS (
  SELECT *, max(ts_ms) OVER (ORDER BY arrival_ms, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
            - 1 AS wm,
         ts_ms - (((ts_ms % 10000) + 10000) % 10000) + 10000 AS window_end_ms
  FROM events
),
ticked AS (
  SELECT *, CASE WHEN wm IS NULL THEN -1 ELSE wm - (((wm % 1000) + 1000) % 1000) + 1000 END AS tick
  FROM marked
),
crossings AS (
  SELECT DISTINCT tick FROM ticked
  UNION SELECT max(ts_ms) - 1 - ((((max(ts_ms) - 1) % 1000) + 1000) % 1000) + 1000 FROM events
),
kept AS (SELECT * FROM ticked WHERE wm IS NULL OR window_end_ms - 1 > wm),
windows AS (SELECT key, window_end_ms, min(tick) AS first_tick, count(*) AS total FROM kept GROUP BY 1, 2)
SELECT w.key, w.window_end_ms, c.tick AS tick_ms,
       (SELECT count(*) FROM kept k WHERE k.key = w.key AND k.window_end_ms = w.window_end_ms
          AND k.tick <= c.tick) AS count
FROM windows w JOIN crossings c ON c.tick >= w.first_tick AND c.tick < w.window_end_ms
UNION ALL
SELECT key, window_end_ms, window_end_ms - 1, total FROM windows""")


def early_fire_processing_time(spark: SparkSession, data_dir: str,
                               sensor: str = "sensor_1") -> DataFrame:
    """For one sensor: cumulative 10 s arrival-window counts at every
    wall-clock second, then the final count."""
    rows = filter_equal(readings(spark, data_dir), "sensor_id", sensor)
    return timers.early_fire_processing_time(rows, "sensor_id")


EARLY_ARRIVAL_FIRINGS_SQL = ("WITH" + VALID_READINGS_CTE + """,
mine AS (SELECT *, arrival_ms - (((arrival_ms % 10000) + 10000) % 10000) AS ws FROM valid
         WHERE sensor_id = 'sensor_1'),
windows AS (SELECT sensor_id, ws, min(arrival_ms) AS f, count(*) AS total FROM mine GROUP BY 1, 2),
ticks AS (
  SELECT sensor_id, ws, unnest(range(f - (((f % 1000) + 1000) % 1000) + 1000, ws + 10000, 1000)) AS tick
  FROM windows
)
SELECT t.sensor_id, t.ws + 10000 AS window_end_ms, t.tick AS tick_ms,
       (SELECT count(*) FROM mine m WHERE m.ws = t.ws AND m.arrival_ms < t.tick) AS count
FROM ticks t
UNION ALL SELECT sensor_id, ws + 10000, ws + 9999, total FROM windows""")

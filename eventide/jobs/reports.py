"""Report jobs: daily summaries and regular series of sensors, and visits of users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.jobs.common import VALID_READINGS_CTE, readings, window_start_sql
from eventide.operators import reports
from eventide.sources.tables import read_table

FUNNEL = ["browse", "click", "cart", "buy"]


def sensor_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor and day: how long it was observed, how long below freezing,
    and its mean temperature weighted by time."""
    return reports.daily_report(readings(spark, data_dir))


DAILY_REPORT_SQL = ("WITH" + VALID_READINGS_CTE + f""",
held AS (
  SELECT sensor_id, temperature, ts_ms AS a, {window_start_sql('ts_ms', 86400000)} AS d,
         least(ts_ms + 10000, lead(ts_ms) OVER (PARTITION BY sensor_id ORDER BY ts_ms, seq)) AS b
  FROM valid
),
parts AS (
  SELECT sensor_id, temperature, d, least(b, d + 86400000) - a AS ms FROM held WHERE b > a
  UNION ALL
  SELECT sensor_id, temperature, d + 86400000, b - d - 86400000 FROM held WHERE b > d + 86400000
)
SELECT sensor_id, d AS day_start_ms, sum(ms)::BIGINT AS observed_ms,
       coalesce(sum(ms) FILTER (temperature < 32.0), 0)::BIGINT AS freezing_ms,
       sum(temperature * ms) / sum(ms) AS mean_temp
FROM parts GROUP BY sensor_id, d""")


def minute_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """One value a minute for every sensor, with gaps of up to an hour filled."""
    return reports.minute_series(readings(spark, data_dir))


MINUTE_SERIES_SQL = ("WITH" + VALID_READINGS_CTE + f""",
minutes AS (
  SELECT sensor_id, {window_start_sql('ts_ms', 60000)} AS m, arg_max(temperature, (ts_ms, seq)) AS temperature
  FROM valid GROUP BY 1, 2
),
spaced AS (
  SELECT *, coalesce(lead(m) OVER (PARTITION BY sensor_id ORDER BY m), m + 60000) AS following FROM minutes
),
filled AS (SELECT *, unnest(range(0, least(61, (following - m) // 60000))) AS k FROM spaced)
SELECT sensor_id, m + k * 60000 AS minute_start_ms, temperature, k::INT AS carried_minutes FROM filled""")


def session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users' visits, and how far each got on the way from browsing to buying."""
    actions = read_table(spark, data_dir, "user_actions").dropDuplicates(["seq"])
    return reports.funnel(actions, FUNNEL)


SESSION_FUNNEL_SQL = """
WITH actions AS (SELECT DISTINCT user_id, action, ts_ms, seq FROM user_actions WHERE user_id IS NOT NULL),
marked AS (
  SELECT *, ts_ms - lag(ts_ms) OVER (PARTITION BY user_id ORDER BY ts_ms, seq) <= 600000 AS stays FROM actions
),
numbered AS (
  SELECT *, sum(CASE WHEN stays THEN 0 ELSE 1 END) OVER (PARTITION BY user_id ORDER BY ts_ms, seq) AS visit FROM marked
),
visits AS (
  SELECT user_id, min(ts_ms) AS session_start_ms, max(ts_ms) AS session_end_ms, count(*) AS actions,
         ' ' || string_agg(coalesce(action, ''), ' | ' ORDER BY ts_ms, seq) || ' ' AS path
  FROM numbered GROUP BY user_id, visit
)
SELECT user_id, session_start_ms, session_end_ms, actions,
       CASE WHEN path LIKE '% browse %| click %| cart %| buy %' THEN 4 WHEN path LIKE '% browse %| click %| cart %' THEN 3
            WHEN path LIKE '% browse %| click %' THEN 2 WHEN path LIKE '% browse %' THEN 1 ELSE 0 END AS steps
FROM visits"""

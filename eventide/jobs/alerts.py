"""Alert jobs over the sensor feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.jobs.common import LINE_READINGS_CTE, VALID_READINGS_CTE, line_readings, readings
from eventide.operators import alerts
from eventide.operators.transforms import union_all

READING_COLS = ["sensor_id", "temperature", "arrival_ms", "seq"]


def jump_alert(spark: SparkSession, data_dir: str, threshold: float = 10.0) -> DataFrame:
    """Parse reading lines and alert when a sensor's consecutive readings
    differ by more than ``threshold`` degrees."""
    return alerts.jump_alerts(line_readings(spark, data_dir).select(*READING_COLS),
                              threshold=threshold)


def _jump_sql(cte: str, source: str) -> str:
    return ("WITH" + cte + f""",
ordered AS (
  SELECT *, lag(temperature) OVER (PARTITION BY sensor_id ORDER BY arrival_ms, seq) AS previous_temp
  FROM {source}
)
SELECT sensor_id, seq, previous_temp, temperature AS current_temp FROM ordered
WHERE previous_temp IS NOT NULL AND abs(temperature - previous_temp) > 10.0""")


LINE_JUMPS_SQL = _jump_sql(LINE_READINGS_CTE, "line_readings")


def change_alert(spark: SparkSession, data_dir: str, threshold: float = 10.0) -> DataFrame:
    """Readings whose absolute change from the sensor's previous reading
    (0.0 before the first) exceeds ``threshold``."""
    return alerts.change_alerts(line_readings(spark, data_dir).select(*READING_COLS),
                                threshold=threshold)


LINE_CHANGES_SQL = ("WITH" + LINE_READINGS_CTE + """,
ordered AS (
  SELECT *, lag(temperature, 1, 0.0) OVER (PARTITION BY sensor_id ORDER BY arrival_ms, seq) AS prev
  FROM line_readings
)
SELECT sensor_id, seq, temperature, abs(temperature - prev) AS difference FROM ordered
WHERE abs(temperature - prev) > 10.0""")


def rising_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts when a sensor's temperature rises and shows no fall for one
    second of processing time."""
    return alerts.rising_alerts(readings(spark, data_dir).select(*READING_COLS))


# Rising alerts by the run rule: resets cut each sensor into runs; within a
# run the deadline chain restarts at the first rise at or after the last
# deadline; a run's last deadline fires only if due by the next reset.
RISING_CTES = """
flagged AS (
  SELECT *, coalesce(lag(temperature) OVER (PARTITION BY sensor_id ORDER BY arrival_ms, seq), 0.0) AS prev
  FROM valid
),
runs AS (
  SELECT *, (prev = 0.0 OR temperature < prev) AS is_reset,
         (prev <> 0.0 AND temperature > prev) AS is_rise,
         sum(CASE WHEN prev = 0.0 OR temperature < prev THEN 1 ELSE 0 END)
           OVER (PARTITION BY sensor_id ORDER BY arrival_ms, seq
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM flagged
),
run_ends AS (
  SELECT sensor_id, run - 1 AS run, min(arrival_ms) AS end_ms FROM runs WHERE is_reset GROUP BY 1, 2
),
rises AS (SELECT sensor_id, run, arrival_ms AS t FROM runs WHERE is_rise),
chain(sensor_id, run, deadline) AS (
  SELECT sensor_id, run, min(t) + 1000 FROM rises GROUP BY 1, 2
  UNION ALL
  SELECT c.sensor_id, c.run, (SELECT min(r.t) FROM rises r WHERE r.sensor_id = c.sensor_id
                                AND r.run = c.run AND r.t >= c.deadline) + 1000
  FROM chain c
  WHERE (SELECT min(r.t) FROM rises r WHERE r.sensor_id = c.sensor_id
           AND r.run = c.run AND r.t >= c.deadline) IS NOT NULL
),
rising AS (
  SELECT c.sensor_id, c.deadline AS alert_ms FROM chain c
  LEFT JOIN run_ends e ON c.sensor_id = e.sensor_id AND c.run = e.run
  WHERE e.end_ms IS NULL OR c.deadline <= e.end_ms
)"""

RISING_ALERTS_SQL = "WITH RECURSIVE" + VALID_READINGS_CTE + "," + RISING_CTES + """
SELECT sensor_id, alert_ms FROM rising"""


def alert_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Freezing, jump and rising alerts of the sensor feed in one table,
    tagged by kind."""
    valid = readings(spark, data_dir).select(*READING_COLS)
    freezing = valid.where(F.col("temperature") < F.lit(32.0)).select(
        F.lit("freezing").alias("kind"), "sensor_id", F.col("arrival_ms").alias("at_ms"), "seq")
    # Jumps and rises both compare a reading with the one before it.
    prev = alerts.with_previous(valid, "sensor_id", "temperature", out="previous_temp")
    jump_rows = alerts.jumps(prev, keep=["arrival_ms"]).select(F.lit("jump").alias("kind"), "sensor_id",
                             F.col("arrival_ms").alias("at_ms"), "seq")
    rising = alerts.rising_alerts(prev, previous="previous_temp").select(
        F.lit("rising").alias("kind"), "sensor_id", F.col("alert_ms").alias("at_ms"),
        F.lit(None).cast("bigint").alias("seq"))
    return union_all([freezing, jump_rows, rising])


ALERT_FEED_SQL = "WITH RECURSIVE" + VALID_READINGS_CTE + "," + RISING_CTES + """,
jumps AS (
  SELECT *, lag(temperature) OVER (PARTITION BY sensor_id ORDER BY arrival_ms, seq) AS last_temp
  FROM valid
)
SELECT 'freezing' AS kind, sensor_id, arrival_ms AS at_ms, seq FROM valid WHERE temperature < 32.0
UNION ALL
SELECT 'jump', sensor_id, arrival_ms, seq FROM jumps
WHERE last_temp IS NOT NULL AND abs(temperature - last_temp) > 10.0
UNION ALL
SELECT 'rising', sensor_id, alert_ms, NULL FROM rising"""


def freezing_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents instead of single alarms: each unbroken run of a sensor's
    readings below 32 degrees by event time, with its end and lowest value."""
    return alerts.spells_below(readings(spark, data_dir), 32.0)


FREEZING_SPELLS_SQL = ("WITH" + VALID_READINGS_CTE + """,
numbered AS (
  SELECT *, coalesce(sum(CASE WHEN temperature < 32.0 THEN 0 ELSE 1 END) OVER (
           PARTITION BY sensor_id ORDER BY ts_ms, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS run
  FROM valid
)
SELECT sensor_id, arg_min(seq, (ts_ms, seq)) FILTER (temperature < 32.0) AS start_seq,
       min(ts_ms) FILTER (temperature < 32.0) AS start_ms, min(ts_ms) FILTER (temperature >= 32.0) AS end_ms,
       count(*) FILTER (temperature < 32.0) AS readings, min(temperature) AS min_temp
FROM numbered GROUP BY sensor_id, run HAVING count(*) FILTER (temperature < 32.0) > 0""")


def running_min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reading: the sensor's lowest temperature so far, with the time of
    the sensor's first reading."""
    return alerts.running_min(readings(spark, data_dir))


RUNNING_MINIMA_SQL = ("WITH" + VALID_READINGS_CTE + """
SELECT seq, sensor_id, first_value(ts_ms) OVER w AS ts_ms,
       min(temperature) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS min_temp
FROM valid WINDOW w AS (PARTITION BY sensor_id ORDER BY arrival_ms, seq)""")


def running_reduce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reading: ``(sensor, 0, lowest temperature so far)``, the sensor's
    first reading unchanged."""
    return alerts.running_reduce(readings(spark, data_dir))


RUNNING_FOLD_SQL = ("WITH" + VALID_READINGS_CTE + """
SELECT seq, sensor_id, CASE WHEN row_number() OVER w = 1 THEN ts_ms ELSE 0 END AS ts_ms,
       min(temperature) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS min_temp
FROM valid WINDOW w AS (PARTITION BY sensor_id ORDER BY arrival_ms, seq)""")

"""Two-input jobs: control gates and click/browse interval joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.jobs.common import VALID_READINGS_CTE, readings
from eventide.operators import alerts, joins
from eventide.sources.tables import read_table

READING_COLS = ["sensor_id", "ts_ms", "temperature", "arrival_ms", "seq"]
LOWER, UPPER = -600000, 0


def gate_by_control(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings that arrive while a switch holds their sensor's gate open."""
    return joins.gate_by_control(readings(spark, data_dir).select(*READING_COLS),
                                 read_table(spark, data_dir, "switches"))


# Gate state a reading sees: the last close (0) or open (1) before it, with
# closes, then switches, then readings at equal times.
GATE_CTES = """
gate_events AS (
  SELECT sensor_id, arrival_ms AS t, 1 AS kind, 1 AS state, NULL AS ts_ms, NULL AS temperature,
         NULL AS arrival_ms, seq FROM switches
  WHERE sensor_id IS NOT NULL AND duration_ms > 0
  UNION ALL
  SELECT sensor_id, arrival_ms + duration_ms, 0, 0, NULL, NULL, NULL, seq FROM switches
  WHERE sensor_id IS NOT NULL AND duration_ms > 0
  UNION ALL
  SELECT sensor_id, arrival_ms, 2, NULL, ts_ms, temperature, arrival_ms, seq FROM valid
),
gated AS (
  SELECT *, last_value(state IGNORE NULLS) OVER (PARTITION BY sensor_id ORDER BY t, kind
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS gate
  FROM gate_events
),
passed AS (
  SELECT sensor_id, ts_ms::BIGINT AS ts_ms, temperature::DOUBLE AS temperature,
         arrival_ms::BIGINT AS arrival_ms, seq
  FROM gated WHERE kind = 2 AND gate = 1
)"""

GATED_READINGS_SQL = "WITH" + VALID_READINGS_CTE + "," + GATE_CTES + "\nSELECT * FROM passed"


def gated_jump_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jump alerts over only the readings a control switch let through."""
    passed = gate_by_control(spark, data_dir)
    return alerts.jump_alerts(passed.select("sensor_id", "temperature", "arrival_ms", "seq"))


GATED_JUMPS_SQL = ("WITH" + VALID_READINGS_CTE + "," + GATE_CTES + """,
ordered AS (
  SELECT *, lag(temperature) OVER (PARTITION BY sensor_id ORDER BY arrival_ms, seq) AS previous_temp
  FROM passed
)
SELECT sensor_id, seq, previous_temp, temperature AS current_temp FROM ordered
WHERE previous_temp IS NOT NULL AND abs(temperature - previous_temp) > 10.0""")


def _actions(spark: SparkSession, data_dir: str, action: str) -> DataFrame:
    return read_table(spark, data_dir, "user_actions").where(F.col("action") == F.lit(action))


def interval_join_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each click paired with the same user's browses in the ten minutes up to it."""
    clicks = _actions(spark, data_dir, "click").select(
        "user_id", F.col("seq").alias("click_seq"), F.col("ts_ms").alias("click_ts_ms"))
    browses = _actions(spark, data_dir, "browse").select(
        "user_id", F.col("seq").alias("browse_seq"), F.col("ts_ms").alias("browse_ts_ms"))
    pairs = joins.interval_join(clicks, browses, "user_id", "click_ts_ms", "browse_ts_ms",
                                LOWER, UPPER)
    return pairs.select("user_id", "click_seq", "click_ts_ms", "browse_seq", "browse_ts_ms")


CLICK_BROWSE_PAIRS_SQL = """
SELECT c.user_id, c.seq AS click_seq, c.ts_ms AS click_ts_ms, b.seq AS browse_seq,
       b.ts_ms AS browse_ts_ms
FROM user_actions c JOIN user_actions b
  ON c.user_id = b.user_id AND b.ts_ms BETWEEN c.ts_ms - 600000 AND c.ts_ms
WHERE c.action = 'click' AND b.action = 'browse'"""


def click_browse_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every click, the number of the user's browses in the ten minutes
    up to it, zero included."""
    clicks = _actions(spark, data_dir, "click").where(F.col("user_id").isNotNull()).select(
        "user_id", F.col("seq").alias("click_seq"), F.col("ts_ms").alias("click_ts_ms"))
    browses = _actions(spark, data_dir, "browse").select("user_id", "ts_ms")
    out = joins.interval_counts(clicks, browses, "user_id", "click_ts_ms", "ts_ms", LOWER, UPPER,
                                left_id=["click_seq"], out="n_browses")
    return out.select("user_id", "click_seq", "click_ts_ms", "n_browses")


CLICK_BROWSE_COUNTS_SQL = """
SELECT c.user_id, c.seq AS click_seq, c.ts_ms AS click_ts_ms,
       (SELECT count(*) FROM user_actions b WHERE b.action = 'browse' AND b.user_id = c.user_id
          AND b.ts_ms BETWEEN c.ts_ms - 600000 AND c.ts_ms) AS n_browses
FROM user_actions c WHERE c.action = 'click' AND c.user_id IS NOT NULL"""

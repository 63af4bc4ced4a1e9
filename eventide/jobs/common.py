"""Table loading shared by the jobs, and the matching SQL building blocks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.operators.ingest import parse_event_lines, parse_reading_lines, valid_readings
from eventide.sources.tables import read_table


def events(spark: SparkSession, data_dir: str, unit: int = 1000) -> DataFrame:
    """Parsed ``event_lines``: key, ts_ms, arrival_ms, channel, seq."""
    return parse_event_lines(read_table(spark, data_dir, "event_lines"), unit)


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid rows of the typed ``readings`` feed."""
    return valid_readings(read_table(spark, data_dir, "readings"))


def line_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted readings parsed from ``reading_lines``."""
    return parse_reading_lines(read_table(spark, data_dir, "reading_lines"))


# SQL building blocks (DuckDB dialect) that state the same inputs.

# Parsed event lines: key and seconds split at single spaces, times 1000.
EVENTS_CTE = r"""
events AS (
  SELECT parts[1] AS key, try_cast(parts[2] AS BIGINT) * 1000 AS ts_ms,
         arrival_ms, channel, seq
  FROM (SELECT string_split(value, ' ') AS parts, arrival_ms, channel, seq FROM event_lines)
  WHERE parts[1] <> '' AND regexp_full_match(coalesce(parts[2], ''), '[+-]?[0-9]+')
    AND try_cast(parts[2] AS BIGINT) IS NOT NULL
)"""

# Valid typed readings.
VALID_READINGS_CTE = r"""
valid AS (
  SELECT * FROM readings
  WHERE sensor_id IS NOT NULL AND ts_ms IS NOT NULL AND temperature IS NOT NULL
    AND NOT isnan(temperature)
)"""

# Readings parsed from comma-separated lines.
LINE_READINGS_CTE = r"""
line_readings AS (
  SELECT parts[1] AS sensor_id, try_cast(parts[2] AS BIGINT) AS ts_ms,
         try_cast(temp AS DOUBLE) AS temperature, arrival_ms, seq
  FROM (SELECT string_split(value, ',') AS parts,
               regexp_replace(string_split(value, ',')[3], '^[ \t\r]+|[ \t\r]+$', '', 'g') AS temp,
               arrival_ms, seq
        FROM reading_lines)
  WHERE len(parts) >= 3 AND parts[1] <> ''
    AND regexp_full_match(parts[2], '[+-]?[0-9]+') AND try_cast(parts[2] AS BIGINT) IS NOT NULL
    AND regexp_full_match(temp, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
    AND isfinite(try_cast(temp AS DOUBLE))
)"""


def window_start_sql(ts: str, size: int) -> str:
    return f"({ts} - ((({ts} % {size}) + {size}) % {size}))"

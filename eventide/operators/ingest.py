"""Ingest: raw lines and typed feeds to valid rows, with a quarantine side.

Every function returns the accepted rows; the ``*_rejects`` twins return the
rows that did not parse or validate, each with a ``reason``, so a job can
write both sides. Both are plain projections and filters, so they run
unchanged on tables and on streams.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions.parsing import (
    event_line_columns,
    reading_line_columns,
    reading_reject_reason,
    valid_reading,
)

READING_COLUMNS = ["sensor_id", "ts_ms", "temperature", "arrival_ms", "seq"]


def _with_columns(lines: DataFrame, cols: dict) -> DataFrame:
    return lines.withColumns(cols)


def parse_event_lines(lines: DataFrame, unit: int = 1000, value: str = "value") -> DataFrame:
    """``key seconds`` lines to ``key, ts_ms`` plus the line's other columns.

    ``unit`` scales the time field to milliseconds (1000 for seconds, 1 for
    lines already in milliseconds). Rejected lines are dropped here.
    """
    parsed = _with_columns(lines, event_line_columns(F.col(value), unit))
    rest = [c for c in lines.columns if c != value]
    return parsed.where(F.col("reject_reason").isNull()).select("key", "ts_ms", *rest)


def event_line_rejects(lines: DataFrame, unit: int = 1000, value: str = "value") -> DataFrame:
    """The lines ``parse_event_lines`` drops, with the reason."""
    parsed = _with_columns(lines, event_line_columns(F.col(value), unit))
    return (parsed.where(F.col("reject_reason").isNotNull())
            .select(*lines.columns, F.col("reject_reason").alias("reason")))


def parse_reading_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """``id,timestamp,temperature`` lines to typed readings."""
    parsed = _with_columns(lines, reading_line_columns(F.col(value)))
    rest = [c for c in lines.columns if c != value]
    return (parsed.where(F.col("reject_reason").isNull())
            .select("sensor_id", "ts_ms", "temperature", *rest))


def reading_line_rejects(lines: DataFrame, value: str = "value") -> DataFrame:
    parsed = _with_columns(lines, reading_line_columns(F.col(value)))
    return (parsed.where(F.col("reject_reason").isNotNull())
            .select(*lines.columns, F.col("reject_reason").alias("reason")))


def valid_readings(readings: DataFrame) -> DataFrame:
    """Readings with a sensor id, an event time and a real temperature."""
    return readings.where(valid_reading())


def reading_rejects(readings: DataFrame) -> DataFrame:
    return (readings.where(~F.coalesce(valid_reading(), F.lit(False)))
            .withColumn("reason", reading_reject_reason()))

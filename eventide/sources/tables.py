"""Fixed schemas of the feeds and readers for a folder of Parquet tables.

Every feed is read with an explicit schema, never inferred, so a stream and
a table of the same feed always agree on column types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

READINGS = T.StructType([
    T.StructField("sensor_id", T.StringType()),
    T.StructField("ts_ms", T.LongType()),
    T.StructField("temperature", T.DoubleType()),
    T.StructField("arrival_ms", T.LongType()),
    T.StructField("seq", T.LongType()),
])

READING_LINES = T.StructType([
    T.StructField("value", T.StringType()),
    T.StructField("arrival_ms", T.LongType()),
    T.StructField("seq", T.LongType()),
])

EVENT_LINES = T.StructType([
    T.StructField("value", T.StringType()),
    T.StructField("arrival_ms", T.LongType()),
    T.StructField("channel", T.StringType()),
    T.StructField("seq", T.LongType()),
])

TEXT_LINES = T.StructType([
    T.StructField("value", T.StringType()),
    T.StructField("arrival_ms", T.LongType()),
])

USER_ACTIONS = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("action", T.StringType()),
    T.StructField("ts_ms", T.LongType()),
    T.StructField("seq", T.LongType()),
])

SWITCHES = T.StructType([
    T.StructField("sensor_id", T.StringType()),
    T.StructField("duration_ms", T.LongType()),
    T.StructField("arrival_ms", T.LongType()),
    T.StructField("seq", T.LongType()),
])

MEASURES = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("amount", T.IntegerType()),
])

WORDS = T.StructType([T.StructField("value", T.StringType())])

SCHEMAS = {
    "readings": READINGS,
    "reading_lines": READING_LINES,
    "event_lines": EVENT_LINES,
    "text_lines": TEXT_LINES,
    "user_actions": USER_ACTIONS,
    "switches": SWITCHES,
    "weights": MEASURES,
    "ages": MEASURES,
    "colours": WORDS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one feed table from ``data_dir`` with its fixed schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))

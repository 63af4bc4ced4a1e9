"""Row-wise jobs: projections, filters, flat maps, routing, unions, co-maps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.jobs.common import LINE_READINGS_CTE, VALID_READINGS_CTE, line_readings, readings
from eventide.operators import transforms as tf
from eventide.sources.tables import read_table


def map_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading to its sensor and a low/high pair seeded from its
    temperature (NULL and NaN carried as they are)."""
    return tf.map_low_high(read_table(spark, data_dir, "readings"))


MAP_PROJECT_SQL = """
SELECT seq, sensor_id, temperature AS low_temp, temperature AS high_temp FROM readings
"""


def filter_sensor(spark: SparkSession, data_dir: str, sensor: str = "sensor_1") -> DataFrame:
    """The readings of one sensor, compared exactly."""
    return tf.filter_equal(read_table(spark, data_dir, "readings"), "sensor_id", sensor)


FILTER_SENSOR_SQL = "SELECT * FROM readings WHERE sensor_id = 'sensor_1'"

# Copies emitted per exact colour word; any other value is dropped.
COLOUR_COPIES = {"white": 1, "black": 2}


def flat_map_colours(spark: SparkSession, data_dir: str) -> DataFrame:
    """``white`` once, ``black`` twice, everything else dropped."""
    return tf.replicate(read_table(spark, data_dir, "colours"), COLOUR_COPIES)


FLAT_MAP_COLOURS_SQL = """
SELECT value FROM colours WHERE value = 'white'
UNION ALL SELECT value FROM colours WHERE value = 'black'
UNION ALL SELECT value FROM colours WHERE value = 'black'
"""


def tokenize_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """One ``(word, 1)`` row per token of every text line."""
    return tf.tokenize(read_table(spark, data_dir, "text_lines"))


# Tokens as a JVM line split makes them: strip trailing whitespace, split at
# each whitespace character; an all-whitespace non-empty line has none.
TOKENS_CTE = r"""
tokens AS (
  SELECT unnest(CASE WHEN value = '' THEN [''] 
                     WHEN regexp_replace(value, '[ \t\n\x0B\f\r]+$', '') = '' THEN []::VARCHAR[]
                     ELSE regexp_split_to_array(regexp_replace(value, '[ \t\n\x0B\f\r]+$', ''),
                                                '[ \t\n\x0B\f\r]') END) AS word,
         arrival_ms
  FROM text_lines
)"""

TOKENIZE_WORDS_SQL = "WITH" + TOKENS_CTE + "\nSELECT word, 1::BIGINT AS one FROM tokens"


def freezing_alarm(spark: SparkSession, data_dir: str) -> DataFrame:
    """The alarm side output: valid readings strictly below 32 degrees."""
    _, alarms = tf.freezing_split(readings(spark, data_dir))
    return alarms


FREEZING_ALARM_SQL = "WITH" + VALID_READINGS_CTE + "\nSELECT * FROM valid WHERE temperature < 32.0"


def co_map_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weights and ages mapped to one ``(kind, name, amount)`` type, each by
    its own projection; nothing is matched across the inputs."""
    weights = read_table(spark, data_dir, "weights")
    ages = read_table(spark, data_dir, "ages")
    return tf.co_map({
        "weights": (weights, [F.lit("weight").alias("kind"), "name", "amount"]),
        "ages": (ages, [F.lit("age").alias("kind"), "name", "amount"]),
    })


CO_MAP_MEASURES_SQL = """
SELECT 'weight' AS kind, name, amount FROM weights
UNION ALL SELECT 'age' AS kind, name, amount FROM ages
"""


def co_flat_map_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each weight twice and each age once, as one ``(kind, name, amount)``."""
    weights = read_table(spark, data_dir, "weights")
    ages = read_table(spark, data_dir, "ages")
    return tf.co_flat_map({
        "weights": (weights, [F.lit("weight").alias("kind"), F.col("name"), F.col("amount")], F.lit(2)),
        "ages": (ages, [F.lit("age").alias("kind"), F.col("name"), F.col("amount")], F.lit(1)),
    })


CO_FLAT_MAP_MEASURES_SQL = """
SELECT 'weight' AS kind, name, amount FROM weights
UNION ALL SELECT 'weight' AS kind, name, amount FROM weights
UNION ALL SELECT 'age' AS kind, name, amount FROM ages
"""


def union_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed feed and the parsed line feed merged, duplicates kept."""
    cols = ["sensor_id", "ts_ms", "temperature"]
    return tf.union_all([readings(spark, data_dir).select(*cols),
                         line_readings(spark, data_dir).select(*cols)])


UNION_STREAMS_SQL = ("WITH" + VALID_READINGS_CTE + "," + LINE_READINGS_CTE + """
SELECT sensor_id, ts_ms, temperature FROM valid
UNION ALL SELECT sensor_id, ts_ms, temperature FROM line_readings
""")


def partition_by_key(spark: SparkSession, data_dir: str, partitions: int | None = None) -> DataFrame:
    """All readings, hash-partitioned so each sensor's rows share a partition."""
    return tf.partition_by_key(read_table(spark, data_dir, "readings"), ["sensor_id"], partitions)


def rebalance_rows(spark: SparkSession, data_dir: str, partitions: int | None = None) -> DataFrame:
    """All readings spread round-robin over ``partitions`` near-equal partitions."""
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    return tf.rebalance(read_table(spark, data_dir, "readings"), n)


READINGS_AS_IS_SQL = "SELECT * FROM readings"

"""Newline-delimited text files as one row per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LINE = T.StructType([T.StructField("value", T.StringType())])


def _strip_cr(df: DataFrame) -> DataFrame:
    # Lines are split at "\n" only, so a lone "\r" inside a line stays; a
    # "\r" right before the newline (a CRLF file) is dropped.
    return df.select(F.regexp_replace("value", r"\r\z", "").alias("value"))


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of every text file under ``folder``, empty lines included."""
    return _strip_cr(spark.read.schema(LINE).option("lineSep", "\n").text(folder))


def read_lines_stream(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    """The same lines as a stream of the files arriving in ``folder``."""
    stream = (spark.readStream.schema(LINE).option("lineSep", "\n")
              .option("maxFilesPerTrigger", files_per_batch).option("maxFileAge", "36500d").text(folder))
    return _strip_cr(stream)


def write_lines(df: DataFrame, folder: str, column: str = "value") -> None:
    """Write one column as newline-terminated lines into a folder of files."""
    df.select(F.col(column).alias("value")).write.mode("errorifexists").text(folder)

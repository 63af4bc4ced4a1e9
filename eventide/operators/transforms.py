"""Row-wise transforms, filters, routing and repartitioning."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.parsing import tokens


def map_low_high(readings: DataFrame, key: str = "sensor_id",
                 value: str = "temperature") -> DataFrame:
    """Each reading to ``(seq, key, low, high)`` seeded from its value, ready
    for a field-wise min/max fold."""
    return readings.select("seq", key, F.col(value).alias("low_temp"),
                           F.col(value).alias("high_temp"))


def filter_equal(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose ``column`` equals ``value`` exactly; NULL never matches."""
    return df.where(F.col(column) == F.lit(value))


def replicate(df: DataFrame, copies: dict[str, int], column: str = "value") -> DataFrame:
    """Emit each row as many times as ``copies`` gives for its exact value,
    dropping values not listed (a flat map with zero, one or many outputs)."""
    times = F.lit(0)
    for word, n in copies.items():
        times = F.when(F.col(column) == F.lit(word), F.lit(n)).otherwise(times)
    return df.select(F.explode(F.array_repeat(F.col(column), times)).alias(column))


def tokenize(lines: DataFrame, column: str = "value", keep: list[str] | tuple = ()) -> DataFrame:
    """One ``(word, one=1)`` row per token of each line (see ``tokens``)."""
    return lines.select(*keep, F.explode(tokens(F.col(column))).alias("word"),
                        F.lit(1).cast("bigint").alias("one"))


def split_by(df: DataFrame, condition: Column) -> tuple[DataFrame, DataFrame]:
    """A main output with every row and a side output of rows matching
    ``condition``; both derive from the same parent plan."""
    return df, df.where(condition)


def freezing_split(readings: DataFrame, threshold: float = 32.0,
                   value: str = "temperature") -> tuple[DataFrame, DataFrame]:
    """Every reading on the main output; those strictly below ``threshold``
    also on the alarm output."""
    return split_by(readings, F.col(value) < F.lit(threshold))


def partition_by_key(df: DataFrame, keys: list[str], partitions: int | None = None) -> DataFrame:
    """Hash-partition so rows with equal keys share a partition (NULL keys
    form one group). The row multiset is unchanged."""
    if partitions:
        return df.repartition(partitions, *keys)
    return df.repartition(*keys)


def rebalance(df: DataFrame, partitions: int) -> DataFrame:
    """Round-robin rows into ``partitions`` near-equal partitions, whatever
    the key skew."""
    return df.repartition(partitions)


def union_all(frames: list[DataFrame]) -> DataFrame:
    """N-way union by column name; duplicates are kept."""
    return reduce(lambda a, b: a.unionByName(b), frames)


def tag_sources(inputs: dict[str, DataFrame], tag: str = "kind") -> DataFrame:
    """Union differently meant inputs of one shape, tagging each row with the
    name of its input (a co-map with one projection per input)."""
    return union_all([df.select(F.lit(name).alias(tag), *df.columns)
                      for name, df in inputs.items()])


def co_map(inputs: dict[str, tuple[DataFrame, list[Column]]]) -> DataFrame:
    """Map several inputs to one output type, each with its own projection.

    ``inputs`` maps an input name to ``(frame, columns)``; nothing is matched
    across inputs.
    """
    return union_all([df.select(*cols) for df, cols in inputs.values()])


def co_flat_map(inputs: dict[str, tuple[DataFrame, list[Column], Column]]) -> DataFrame:
    """As ``co_map`` with any number of outputs per row: the third element is
    an integer Column giving how many copies of the projected row to emit."""
    out = []
    for df, cols, times in inputs.values():
        names = [c for c in df.select(*cols).columns]
        exploded = df.select(F.explode(F.array_repeat(F.struct(*cols), times)).alias("_row"))
        out.append(exploded.select(*[F.col(f"_row.{n}").alias(n) for n in names]))
    return union_all(out)

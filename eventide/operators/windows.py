"""Windowed aggregates per key on a millisecond clock column.

Windows are epoch-aligned and half-open, ``[start, start + size)``. The clock
is a parameter: ``arrival_ms`` for processing-time jobs, ``ts_ms`` for
event-time ones. Aggregates are built-in and mergeable, so Spark combines
partial results map-side before the shuffle on ``(key, window)``; a hot key
is spread over its many windows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.time import shifted, sliding_starts, window_start


def assign_tumbling(df: DataFrame, clock: str, size: int,
                    start: str = "window_start_ms", end: str = "window_end_ms") -> DataFrame:
    s = window_start(F.col(clock), size)
    return df.withColumns({start: s, end: shifted(s, size)})


def window_aggregate(df: DataFrame, keys: list[str], clock: str, size: int, aggs: list[Column]) -> DataFrame:
    """Group rows by ``keys`` and tumbling window and apply built-in aggregates."""
    return assign_tumbling(df, clock, size).groupBy(*keys, "window_start_ms", "window_end_ms").agg(*aggs)


def sliding_aggregate(df: DataFrame, keys: list[str], clock: str, size: int, slide: int,
                      partial: dict[str, Column], merged: dict[str, Column]) -> DataFrame:
    """Aggregates over windows of ``size`` that begin every ``slide``.

    Neighbouring windows share panes, stretches that no window cuts. Rows are
    aggregated once for each pane with ``partial``, and a window's panes with
    ``merged``, so no row is copied into all of its windows.
    """
    pane = window_start(F.col(clock), math.gcd(size, slide))
    panes = df.groupBy(*keys, pane.alias("_pane")).agg(*[agg.alias(name) for name, agg in partial.items()])
    placed = panes.withColumn("window_start_ms", F.explode(sliding_starts(F.col("_pane"), size, slide)))
    return placed.groupBy(*keys, "window_start_ms").agg(*[agg.alias(name) for name, agg in merged.items()])


def mean_of(value: str, name: str = "avg_temp") -> Column:
    """Sum over count; equal to ``avg`` and kept explicit so the accumulator
    ``(count, sum)`` is visible."""
    return (F.sum(value) / F.count(value)).alias(name)


def window_mean(df: DataFrame, key: str, clock: str, value: str, size: int = 5000) -> DataFrame:
    """Mean of ``value`` per key per tumbling window, with its bounds."""
    return window_aggregate(df, [key], clock, size, [mean_of(value)])


def window_low_high(df: DataFrame, key: str, clock: str, value: str,
                    size: int = 5000) -> DataFrame:
    """Lowest and highest value per key per tumbling window."""
    out = window_aggregate(df, [key], clock, size,
                           [F.min(value).alias("min_temp"), F.max(value).alias("max_temp")])
    return out.select(key, "window_end_ms", "min_temp", "max_temp")


def fold_low_high(triples: DataFrame, key: str, clock: str, size: int = 5000,
                  low: str = "low_temp", high: str = "high_temp") -> DataFrame:
    """Field-wise fold of ``(key, low, high)`` triples per window: the lowest
    low and the highest high."""
    out = window_aggregate(triples, [key], clock, size,
                           [F.min(low).alias("min_temp"), F.max(high).alias("max_temp")])
    return out.select(key, "window_end_ms", "min_temp", "max_temp")


def sliding_minima(df: DataFrame, key: str, clock: str, value: str, time: str, size: int, slide: int) -> DataFrame:
    """``key, window_start_ms, n, min_temp`` and the earliest ``time`` of every sliding window."""
    return sliding_aggregate(df, [key], clock, size, slide,
                             {"n": F.count(F.lit(1)), "min_temp": F.min(value), time: F.min(time)}, merged_minima(time))


def merged_minima(time: str) -> dict[str, Column]:
    return {"n": F.sum("n"), "min_temp": F.min("min_temp"), time: F.min(time)}


def reduced_minima(minima: DataFrame, key: str, time: str, size: int) -> DataFrame:
    """Minima as a pairwise reduce gives them: the time is 0 once two rows were combined."""
    return minima.select(key, "window_start_ms", shifted(F.col("window_start_ms"), size).alias("window_end_ms"), "min_temp",
                         F.when(F.col("n") > 1, F.lit(0).cast("bigint")).otherwise(F.col(time)).alias(time))


def sliding_min_reduce(df: DataFrame, key: str, clock: str, value: str, time: str,
                       size: int = 10000, slide: int = 5000) -> DataFrame:
    """Minimum per key over sliding windows as a pairwise reduce.

    The reduce sets the time to 0 whenever it combines two rows, so a window
    of one row keeps that row's time and any larger window reports 0.
    """
    return reduced_minima(sliding_minima(df, key, clock, value, time, size, slide), key, time, size)


def window_summary(df: DataFrame, key: str, clock: str, value: str, size: int = 5000,
                   freezing: float = 32.0) -> DataFrame:
    """Count, mean, min, max and the number of readings below ``freezing``."""
    return window_aggregate(df, [key], clock, size, [
        F.count(F.lit(1)).alias("n"),
        mean_of(value),
        F.min(value).alias("min_temp"),
        F.max(value).alias("max_temp"),
        F.count(F.when(F.col(value) < F.lit(freezing), True)).alias("n_freezing"),
    ])


def word_counts(words: DataFrame, word: str = "word") -> DataFrame:
    """Total occurrences of every distinct word."""
    return words.groupBy(word).agg(F.count(F.lit(1)).alias("count"))


def windowed_word_counts(words: DataFrame, clock: str, size: int = 5000,
                         word: str = "word") -> DataFrame:
    return window_aggregate(words, [word], clock, size, [F.count(F.lit(1)).alias("count")])

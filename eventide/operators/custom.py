"""Caller-supplied logic: per-task maps, window aggregates and functions,
and ordered per-key processing with state and timers.

These are the general forms; the specific operators elsewhere in the
package are preferred wherever they apply, because they stay in the JVM.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.functions.time import shifted, sliding_starts, window_start
from eventide.session import ensure_shipped


def map_with_lifecycle(df: DataFrame, func: Callable, schema: T.StructType | str,
                       setup: Callable | None = None,
                       teardown: Callable | None = None) -> DataFrame:
    """A row-wise map with per-task set-up and tear-down.

    ``setup(task)`` runs once per task before its first batch and returns a
    resource; ``func(pdf, resource, task)`` maps each Arrow batch (a pandas
    frame) to an output frame; ``teardown(resource, task)`` runs once after
    the last batch, also when the task fails. ``task`` is Spark's
    ``TaskContext``.
    """
    ensure_shipped(df.sparkSession)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        task = TaskContext.get()
        resource = setup(task) if setup else None
        try:
            for pdf in batches:
                yield func(pdf, resource, task)
        finally:
            if teardown:
                teardown(resource, task)

    return df.mapInPandas(run, schema)


@dataclass
class WindowAggregate:
    """A mergeable aggregate per key and window.

    ``accumulators`` maps accumulator names to built-in aggregate Columns
    (their create/add/merge are Spark's, so partial results combine before
    the shuffle); ``result(key, start, end, acc)`` builds the output Columns
    from the key, the window bounds and the accumulator Columns.
    """

    accumulators: dict[str, Column]
    result: Callable[[Column, Column, Column, dict[str, Column]], dict[str, Column]]


def aggregate_windows(df: DataFrame, key: str, clock: str, size: int, spec: WindowAggregate,
                      slide: int | None = None) -> DataFrame:
    """Apply ``spec`` per ``key`` and window of ``size`` (sliding by ``slide``)."""
    if slide and slide != size:
        placed = df.withColumn("window_start_ms", F.explode(sliding_starts(F.col(clock), size, slide)))
    else:
        placed = df.withColumn("window_start_ms", window_start(F.col(clock), size))
    acc = placed.groupBy(key, "window_start_ms").agg(
        *[agg.alias(name) for name, agg in spec.accumulators.items()])
    start = F.col("window_start_ms")
    end = shifted(start, size)
    out = spec.result(F.col(key), start, end, {n: F.col(n) for n in spec.accumulators})
    return acc.select(key, start.alias("window_start_ms"), end.alias("window_end_ms"),
                      *[c.alias(n) for n, c in out.items()])


def process_windows(df: DataFrame, key: str, clock: str, size: int,
                    func: Callable, schema: T.StructType | str,
                    partitions: int | None = None, batched: bool = False) -> DataFrame:
    """Call a function over all rows of each key and tumbling window; it
    returns any number of output rows.

    ``func(key, start, end, rows)`` is called once per window. With
    ``batched=True``, ``func(rows)`` is instead called on frames holding
    several *complete* windows (column ``_window_start`` names each row's
    window), so vectorised pandas code can process many windows per call.

    Rows are hash-partitioned by ``(key, window)`` and sorted, then streamed
    through Arrow batches; a window's rows are handed over once the next
    window begins. A window is one key's rows within ``size`` ms, so its
    size is bounded by the key's rate, not by the table.
    """
    spark = df.sparkSession
    ensure_shipped(spark)
    placed = df.withColumn("_window_start", window_start(F.col(clock), size))
    placed = (placed.repartition(partitions, key, "_window_start") if partitions
              else placed.repartition(key, "_window_start"))
    placed = placed.sortWithinPartitions(key, "_window_start")

    def groups(pdf: pd.DataFrame):
        ids = (pdf[key].ne(pdf[key].shift()) | pdf["_window_start"].ne(pdf["_window_start"].shift()))
        return ids.cumsum()

    def call(group: pd.DataFrame) -> pd.DataFrame:
        start = int(group["_window_start"].iloc[0])
        return func(group[key].iloc[0], start, start + size,
                    group.drop(columns=["_window_start"]).reset_index(drop=True))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pending: list[pd.DataFrame] = []  # parts of the window that may go on
        for pdf in batches:
            if pdf.empty:
                continue
            same = (pdf[key] == pending[0][key].iloc[0]) & (
                pdf["_window_start"] == pending[0]["_window_start"].iloc[0]) if pending else None
            if pending and same.all():
                pending.append(pdf)
                continue
            pdf = pd.concat([*pending, pdf], ignore_index=True)
            gid = groups(pdf)
            last = gid.iloc[-1]
            done = pdf[gid != last]
            pending = [pdf[gid == last]]
            if done.empty:
                continue
            if batched:
                yield func(done.reset_index(drop=True))
                continue
            outs = [call(g) for _, g in done.groupby(gid[gid != last], sort=False)]
            if outs:
                yield pd.concat(outs, ignore_index=True)
        if pending:
            rest = pd.concat(pending, ignore_index=True)
            yield func(rest) if batched else call(rest)

    return placed.mapInPandas(run, schema)


@dataclass
class KeyContext:
    """What a keyed process function sees: the key, named state, timers and
    an output buffer."""

    key: object
    state: dict = field(default_factory=dict)
    timers: list = field(default_factory=list)
    out: list = field(default_factory=list)
    now: int | None = None

    def register_timer(self, at: int) -> None:
        if at not in self.timers:
            heapq.heappush(self.timers, at)

    def delete_timer(self, at: int) -> None:
        if at in self.timers:
            self.timers.remove(at)
            heapq.heapify(self.timers)

    def emit(self, **row) -> None:
        self.out.append(row)


class KeyedProcessFunction:
    """Override ``process_element`` and, for timers, ``on_timer``."""

    def process_element(self, row: dict, ctx: KeyContext) -> None:
        raise NotImplementedError

    def on_timer(self, at: int, ctx: KeyContext) -> None:
        return None


def fire_due(function: KeyedProcessFunction, ctx: KeyContext, upto: int | None) -> None:
    """Call the timers at or before ``upto`` in time order; all of them without it."""
    while ctx.timers and (upto is None or ctx.timers[0] <= upto):
        ctx.now = heapq.heappop(ctx.timers)
        function.on_timer(ctx.now, ctx)


def keyed_process(df: DataFrame, key: str, order: list[str], clock: str,
                  function: KeyedProcessFunction, schema: T.StructType,
                  partitions: int | None = None) -> DataFrame:
    """Run ``function`` over each key's rows in ``order``, with per-key state.

    Timers live on the ``clock`` column (event or processing time): before a
    row with clock ``t`` every timer at or before ``t`` fires, in time
    order; timers still pending after a key's last row fire at the end of
    the input. Rows are hash-partitioned by key and sorted within
    partitions, then streamed through pandas batches, so no key's rows are
    collected at once; each key is processed in one task.
    """
    spark = df.sparkSession
    ensure_shipped(spark)
    ordered = df.repartition(partitions, key) if partitions else df.repartition(key)
    ordered = ordered.sortWithinPartitions(key, *order)
    names = [f.name for f in schema.fields]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ctx = None
        for pdf in batches:
            for row in pdf.to_dict("records"):
                k = row[key]
                if ctx is None or ctx.key != k:
                    if ctx is not None:
                        fire_due(function, ctx, None)
                        yield from _flush(ctx, names)
                    ctx = KeyContext(key=k)
                t = row[clock]
                fire_due(function, ctx, t)
                ctx.now = t
                function.process_element(row, ctx)
            if ctx is not None:
                yield from _flush(ctx, names)
        if ctx is not None:
            fire_due(function, ctx, None)
            yield from _flush(ctx, names)

    return ordered.mapInPandas(run, schema)


def _flush(ctx: KeyContext, names: list[str]):
    if ctx.out:
        out = pd.DataFrame(ctx.out, columns=names)
        ctx.out = []
        yield out

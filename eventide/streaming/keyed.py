"""A caller's function for each key or window of a stream.

Each micro-batch is worked on by partitions. State, timers and the rows of
open windows are carried to the next one by ``run_carried``.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from eventide.functions.time import shifted, window_start
from eventide.operators.custom import KeyContext, KeyedProcessFunction, fire_due, process_windows
from eventide.session import ensure_shipped
from eventide.streaming.runner import Step, held

END = "end_of_input"
KEPT = "_kept"
PROVIDER = "spark.sql.streaming.stateStore.providerClass"


@contextmanager
def state_in_rocksdb(spark: SparkSession):
    """Queries started inside keep their state in RocksDB, on the executors' disks."""
    before = spark.conf.get(PROVIDER, None)
    spark.conf.set(PROVIDER, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(PROVIDER)
        else:
            spark.conf.set(PROVIDER, before)


def kept_state(stream: DataFrame, key: str) -> T.StructType:
    """The schema of what ``keyed_function_step`` carries from batch to batch: each key's state and timers."""
    return T.StructType([stream.schema[key], T.StructField(KEPT, T.BinaryType())])


def keyed_function_step(key: str, order: list[str], clock: str, function: KeyedProcessFunction, schema: T.StructType,
                        output: str) -> Step:
    """``keyed_process`` on a stream whose batches follow the ``clock`` column, as a step of ``run_carried``.

    A timer fires before the first row of its key at or after it, or once any
    row has moved the stream's clock to it. Rows in which the column
    ``end_of_input`` is true only move the clock. Spark sorts each key's rows, and
    a worker holds one Arrow batch of them at a time.
    """
    def step(batch: DataFrame, state: DataFrame | None, _batch_id: int):
        now = batch.agg(F.max(clock)).first()[0]
        if now is None:
            return {}, state
        ensure_shipped(batch.sparkSession)
        rows = batch.where(~F.col(END)).drop(END)
        names = rows.columns
        rows = rows.withColumn(KEPT, F.lit(None).cast("binary"))
        if state is not None:
            rows = rows.unionByName(state, allowMissingColumns=True)
        result = T.StructType([T.StructField("found", schema), *kept_state(batch, key).fields])
        arrow = to_arrow_schema(result)

        def left(ctx: KeyContext) -> Iterator[dict]:
            fire_due(function, ctx, now)
            if ctx.state or ctx.timers:
                yield {key: ctx.key, KEPT: pickle.dumps((ctx.state, ctx.timers))}

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            ctx = None
            for part in batches:
                out: list[dict] = []
                for *values, kept in zip(*[column.to_pylist() for column in part.columns]):
                    row = dict(zip(names, values))
                    if ctx is None or ctx.key != row[key]:
                        if ctx is not None:
                            out += left(ctx)
                            out += [{"found": found} for found in ctx.out]
                        ctx = KeyContext(row[key], *(pickle.loads(kept) if kept else ()))
                    if kept is None:
                        fire_due(function, ctx, row[clock])
                        ctx.now = row[clock]
                        function.process_element(row, ctx)
                if ctx is not None:
                    out += [{"found": found} for found in ctx.out]
                    ctx.out = []
                yield pa.RecordBatch.from_pylist(out, arrow)
            if ctx is not None:
                out = list(left(ctx))
                yield pa.RecordBatch.from_pylist(out + [{"found": found} for found in ctx.out], arrow)

        # A key's state comes before its rows.
        ordered = rows.repartition(key).sortWithinPartitions(key, F.col(KEPT).isNull(), *order)
        done = held(ordered.mapInArrow(run, result))
        return {output: done.where("found IS NOT NULL").select("found.*")}, \
            done.where(F.col(KEPT).isNotNull()).select(key, KEPT)

    return step


def open_rows(stream: DataFrame) -> T.StructType:
    """The schema of what ``window_function_step`` carries from batch to batch."""
    return stream.drop(END).schema


def window_function_step(key: str, clock: str, size: int, function: Callable, schema: T.StructType, output: str,
                         batched: bool = False) -> Step:
    """``process_windows`` on a stream whose batches follow the ``clock`` column, as a step of ``run_carried``.

    The function gets all rows of a key's window once the stream's clock has reached
    its end; until then they are carried along. It is called once for each window or,
    if ``batched``, on frames of many whole windows. Rows in which the column
    ``end_of_input`` is true only move the clock.
    """
    def step(batch: DataFrame, state: DataFrame | None, _batch_id: int):
        now = batch.agg(F.max(clock)).first()[0]
        if now is None:
            return {}, state
        rows = batch.where(~F.col(END)).drop(END)
        if state is not None:
            rows = rows.unionByName(state)
        ended = shifted(window_start(F.col(clock), size), size) <= F.lit(now)
        return {output: process_windows(rows.where(ended), key, clock, size, function, schema, batched=batched)}, \
            rows.where(~ended)

    return step

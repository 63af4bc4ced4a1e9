"""Run a stream to its end with ``foreachBatch``, carrying state between batches.

Stream jobs whose rules need an exact, shared watermark or ordered per-key
state run each micro-batch through a step function::

    step(batch, state, batch_id) -> (outputs, new_state)

``state`` is the previous batch's state, read back from the shared scratch
folder (``None`` before the first batch); ``outputs`` maps an output name to
a DataFrame. The new state is written under its batch id with overwrite, and all
outputs become visible with one commit (``eventide.streaming.tables``), so a
batch that runs again after a failure or restart leaves the tables as they are.
Reading the state back from storage also cuts the lineage between batches. After
the source is exhausted an optional ``finish(state)`` gives the remaining
results (windows still open, timers still pending).
"""

from __future__ import annotations

import threading
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from eventide.streaming.files import drop, listed
from eventide.streaming.tables import END, Tables, Upserted

Step = Callable[[DataFrame, DataFrame | None, int], tuple[dict[str, DataFrame], DataFrame | None]]


# Frames persisted by the batch that runs on this thread; other streams have threads of their own.
_batch = threading.local()


def held(df: DataFrame) -> DataFrame:
    """Persist a frame a step reads several times; the runner releases it
    once the batch's outputs and state are written."""
    _batch.held = [*getattr(_batch, "held", []), df.persist()]
    return df


def _release() -> None:
    for df in getattr(_batch, "held", []):
        df.unpersist()
    _batch.held = []


def _state_path(folder: str, batch_id: int) -> str:
    return f"{folder}/_state/batch_id={batch_id}"


def _latest_state(spark: SparkSession, folder: str, schema: T.StructType | None,
                  before: int) -> DataFrame | None:
    if schema is None:
        return None
    names = [s.getPath().getName() for s in listed(spark, f"{folder}/_state")]
    ids = [n for n in (int(name.split("=", 1)[1]) for name in names if name.startswith("batch_id=")) if n < before]
    if not ids:
        return None
    return spark.read.schema(schema).parquet(_state_path(folder, max(ids)))


def run_carried(stream: DataFrame, step: Step, folder: str, outputs: dict[str, T.StructType | Upserted],
                state_schema: T.StructType | None = None,
                finish: Callable[[DataFrame | None], dict[str, DataFrame]] | None = None,
                timeout_s: int = 3600, flush: bool = True) -> dict[str, DataFrame]:
    """Run ``stream`` to the end of its input and return each output read back.

    ``folder`` holds the checkpoint, the state and one sub-folder per output;
    running again with the same folder resumes from the checkpoint.
    """
    spark = stream.sparkSession
    tables = Tables(spark, folder, outputs)
    written: dict[int, str] = {}  # states that this run wrote

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        # The batch before this one has committed, so only its own state is still needed.
        for old in [b for b in written if b < batch_id - 1]:
            drop(spark, written.pop(old))
        state = _latest_state(spark, folder, state_schema, batch_id)
        try:
            outs, new_state = step(batch, state, batch_id)
            if new_state is not None:
                new_state.write.mode("overwrite").parquet(_state_path(folder, batch_id))
                written[batch_id] = _state_path(folder, batch_id)
            tables.write(batch_id, outs)
        finally:
            _release()

    query = (stream.writeStream.foreachBatch(on_batch)
             .option("checkpointLocation", f"{folder}/_checkpoint")
             .trigger(availableNow=True)
             .start())
    query.awaitTermination(timeout_s)
    if query.isActive:
        query.stop()
        raise TimeoutError(f"stream did not finish within {timeout_s} s")
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    if finish is not None and flush:
        tables.write(END, finish(_latest_state(spark, folder, state_schema, END)), ended=True)
    return {name: tables.read(name) for name in outputs}

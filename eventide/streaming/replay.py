"""Replay a stored table as a stream that follows arrival order and ends.

The table is written once, in parallel, range-partitioned on its arrival order.
A list beside the files then names them in that order. It has the form of the
log that Spark's own streaming file sink leaves, so the file source takes files
and their order from it: nothing depends on how a store lists files or dates
them. A ``readStream`` over the folder takes as many files per micro-batch as
fit ``BATCH_BYTES`` (one at least), and ``availableNow`` stops by itself once the
feed is exhausted; the query's checkpoint records the files already read, so a
restart neither loses nor repeats rows.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from eventide.streaming.files import listed, write_text

BATCH_BYTES = 64 << 30
FILE_LIST = "_spark_metadata"
LISTS = 10  # every so many lists, one repeats all files before it, as Spark expects


def stage_feed(df: DataFrame, folder: str, order: tuple | list = ("arrival_ms", "seq"),
               files: int | None = None) -> str:
    """Write ``df`` under ``folder`` as an arrival-ordered feed and return its path.

    Cuts fall between distinct values of ``order``, so rows equal in it
    share one file (cut on ``arrival_ms`` alone to keep equal arrival times
    together). Without ``files``, Spark sizes the files by their bytes.
    """
    feed = f"{folder}/feed"
    extend_feed(df, feed, order, files)
    return feed


def extend_feed(df: DataFrame, feed: str, order: tuple | list = ("arrival_ms", "seq"), files: int | None = None) -> None:
    """Add the rows of ``df``, which arrive after those that the feed holds.

    A stream sees either all of the new files or none.
    """
    spark = df.sparkSession
    number = len([s for s in listed(spark, f"{feed}/{FILE_LIST}") if s.getPath().getName()[0] != "."])
    ordered = df.repartitionByRange(files, *order) if files else df.repartitionByRange(*order)
    ordered.write.mode("errorifexists").parquet(f"{feed}/delivery-{number:09d}")
    whole = (number + 1) % LISTS == 0
    # Places in the feed stand in for times, by which the source orders files.
    first = 0 if whole else number
    entries = [{"path": s.getPath().toUri().toString(), "size": s.getLen(), "isDir": False,
                "modificationTime": (k << 32) + at + 1, "blockReplication": 1, "blockSize": s.getBlockSize(), "action": "add"}
               for k in range(first, number + 1)
               for at, s in enumerate(_parts(spark, f"{feed}/delivery-{k:09d}"))]
    write_text(spark, f"{feed}/{FILE_LIST}/{number}{'.compact' if whole else ''}",
               "\n".join(["v1", *map(json.dumps, entries)]))


def _parts(spark: SparkSession, folder: str) -> list:
    return [s for s in listed(spark, folder) if s.getPath().getName().startswith("part-")]


def read_feed(spark: SparkSession, feed: str, schema, batch_bytes: int | None = None) -> DataFrame:
    """A streaming DataFrame over a feed folder, about ``batch_bytes`` (else ``BATCH_BYTES``) per micro-batch."""
    return (spark.readStream.schema(schema)
            .option("maxBytesPerTrigger", batch_bytes or BATCH_BYTES).option("maxFileAge", "36500000d")
            .option("recursiveFileLookup", True).parquet(feed))

"""Running aggregates in a global or per-key order, without a one-task window.

``Window.partitionBy(key).orderBy(t)`` sends each key to one task, and a
window with no partition key sends the whole table to one task. Stream jobs
need exactly these running values: the watermark is the running maximum of
event time over *all* rows in arrival order, and alerts compare a reading
with the previous reading of the same sensor, where one sensor may hold a
third of the feed.

``ordered_scan`` cuts the order at fixed values instead:

1. Each row lies in a bucket, the ``width`` of the first order column (a minute
   of arrival time) that holds it. Rows are aggregated per key and bucket, with
   partial aggregation before the shuffle, and the small result is stored.
2. A window over that table gives what a bucket inherits from earlier ones of
   its key.
3. What a bucket inherits joins its rows as one more row, placed before them.
   A window inside each bucket then gives the results, so the rows themselves
   cross a single exchange and are joined with nothing.

A bucket with more than ``bucket_rows`` rows, such as a burst that arrives in
one millisecond, is cut once more, by time and then by blocks of the last order
column, in the same steps. All cuts follow from a row's own values, so
passes that are computed separately always agree.

Operators (``op``) and their results for a row:

* ``max`` / ``min`` - of the column over the key's rows so far (nulls skipped)
* ``sum`` - of the column (nulls as 0); ``count`` - of rows
* ``first`` - the column of the key's first row; ``last`` - of the latest row
* ``last_valid`` - the latest non-null value of the column

``inclusive=False`` gives the value over the rows strictly before the row,
NULL (0 for ``sum`` and ``count``) for a key's first row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.time import window_start
from eventide.session import scratch_dir

WIDTH = 60_000
BUCKET_ROWS = 1_000_000
BLOCK = 1 << 16  # values of the last order column in one part of a burst
TASK_ROWS = 1_000_000  # rows that one task sorts


@dataclass(frozen=True)
class Agg:
    op: str
    column: str | None = None
    inclusive: bool = True

    def value(self) -> Column:
        """What is aggregated; boxed where a NULL value must differ from no row."""
        if self.op == "count":
            return F.lit(1).cast("bigint")
        col = F.col(self.column)
        if self.op == "sum":
            return F.coalesce(col, F.lit(0))
        if self.op == "last_valid":
            return F.when(col.isNotNull(), F.struct(col.alias("v")))
        return F.struct(col.alias("v")) if self.op in ("first", "last") else col

    def total(self, order: list[str]) -> Column:
        """The aggregate of a whole bucket."""
        if self.op in ("first", "last", "last_valid"):
            placed = F.when(self.value().isNotNull(), F.struct(*order, self.value().alias("_boxed")))
            return (F.min(placed) if self.op == "first" else F.max(placed))["_boxed"]
        return {"max": F.max, "min": F.min, "sum": F.sum, "count": F.sum}[self.op](self.value())

    def running(self, value: Column, window) -> Column:
        """The aggregate of values or totals over a window."""
        if self.op == "first":
            return F.first(value, ignorenulls=True).over(window)
        if self.op in ("last", "last_valid"):
            return F.last(value, ignorenulls=True).over(window)
        return {"max": F.max, "min": F.min, "sum": F.sum, "count": F.sum}[self.op](value).over(window)

    def combined(self, earlier: Column, own: Column) -> Column:
        """The aggregate over two stretches of rows, the first of which comes earlier."""
        if self.op in ("max", "min"):
            return (F.greatest if self.op == "max" else F.least)(earlier, own)
        if self.op in ("sum", "count"):
            return F.coalesce(earlier + own, earlier, own)
        return F.coalesce(earlier, own) if self.op == "first" else F.coalesce(own, earlier)

    def result(self, value: Column) -> Column:
        if self.op in ("sum", "count"):
            return F.coalesce(value, F.lit(0))
        return value["v"] if self.op in ("first", "last", "last_valid") else value


def _inherited(rows: DataFrame, keys: list[str], cuts: list[str], order: list[str], aggs: dict[str, Agg]) -> DataFrame:
    """Per ``keys`` and ``cuts``: the number of rows, and what earlier cuts leave it."""
    totals = rows.groupBy(*keys, *cuts).agg(F.count(F.lit(1)).alias("_rows"),
                                            *[a.total(order).alias(f"_t_{n}") for n, a in aggs.items()])
    earlier = Window.partitionBy(*keys).orderBy(*cuts).rowsBetween(Window.unboundedPreceding, -1)
    return totals.select(*keys, *cuts, "_rows", *[a.running(F.col(f"_t_{n}"), earlier).alias(f"_v_{n}") for n, a in aggs.items()])


def stored(df: DataFrame) -> DataFrame:
    """The rows of ``df``, computed once and read from the shared folder."""
    path = scratch_dir(df.sparkSession, "scan")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def dealt(df: DataFrame, rows: int, columns: list[str], task_rows: int = TASK_ROWS) -> DataFrame:
    """``df``, which has ``rows`` rows, dealt by ``columns`` to one task per ``task_rows``.

    The session's number of shuffle partitions is fixed, so what a task sorts
    would grow with the input. Where that number is enough, nothing is changed.
    """
    tasks = -(-rows // task_rows)
    if tasks <= int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return df
    return df.repartition(tasks, *columns)


def _joined(rows: DataFrame, other: DataFrame, columns: list[str], how: str) -> DataFrame:
    """A join on equal ``columns``, NULL being equal to NULL."""
    renamed = other.withColumnsRenamed({c: f"_o_{c}" for c in columns})
    same = F.lit(True)
    for c in columns:
        same = same & F.col(c).eqNullSafe(F.col(f"_o_{c}"))
    return rows.join(renamed, same, how).drop(*[f"_o_{c}" for c in columns])


def _finer_cuts(rows: DataFrame, coarse: DataFrame, keys: list[str], order: list[str], aggs: dict[str, Agg],
                bucket_rows: int) -> tuple[DataFrame, DataFrame, list[str]]:
    """Rows and inherited values with further cut columns, which are NULL outside crowded buckets."""
    crowded = coarse.where(F.col("_rows") > bucket_rows)
    rows = _joined(rows, crowded.select(*keys, "_bucket", F.lit(True).alias("_crowded")), [*keys, "_bucket"], "left")
    *exact, last = [F.col(c).cast("bigint") for c in order]
    finer = [*exact, last.bitwiseAND(F.lit(-BLOCK).cast("bigint"))] if exact else [last]
    cuts = [f"_cut{i}" for i in range(len(finer))]
    rows = rows.withColumns({c: F.when(F.col("_crowded"), value) for c, value in zip(cuts, finer)})
    fine = _inherited(rows.where("_crowded"), [*keys, "_bucket"], cuts, order, aggs)
    before = crowded.select(*keys, "_bucket", *[F.col(f"_v_{n}").alias(f"_e_{n}") for n in aggs])
    fine = _joined(fine, before, [*keys, "_bucket"], "inner").select(
        *keys, "_bucket", *cuts, *[a.combined(F.col(f"_e_{n}"), F.col(f"_v_{n}")).alias(f"_v_{n}") for n, a in aggs.items()])
    plain = coarse.where(F.col("_rows") <= bucket_rows).drop("_rows")
    return rows.drop("_crowded"), plain.unionByName(fine, allowMissingColumns=True), cuts


def ordered_scan(df: DataFrame, order: list[str], aggs: dict[str, Agg], by: list[str] | tuple = (),
                 width: int = WIDTH, bucket_rows: int = BUCKET_ROWS, task_rows: int = TASK_ROWS) -> DataFrame:
    """Add running aggregates over ``order`` (per ``by`` key, or globally).

    The first and last order columns are whole numbers. Returns the input
    columns plus one column per entry of ``aggs``. Rows equal in ``by`` and
    ``order`` are taken in an arbitrary order. Calling this runs the small
    aggregation at once, and the rest with the result.
    """
    keys, order = list(by), list(order)
    rows = df.withColumn("_bucket", window_start(F.col(order[0]), width))
    inherited = stored(_inherited(rows, keys, ["_bucket"], order, aggs))
    cuts: list[str] = []
    most, total = inherited.agg(F.max("_rows"), F.sum("_rows")).first()
    if (most or 0) > bucket_rows:
        rows, inherited, cuts = _finer_cuts(rows, inherited, keys, order, aggs, bucket_rows)
    rows = rows.withColumns({f"_v_{n}": a.value() for n, a in aggs.items()} | {"_is_row": F.lit(1)})
    merged = rows.unionByName(inherited.drop("_rows").withColumn("_is_row", F.lit(0)), allowMissingColumns=True)
    merged = dealt(merged, total or 0, [*keys, "_bucket", *cuts], task_rows)

    inside = Window.partitionBy(*keys, "_bucket", *cuts).orderBy("_is_row", *order)
    results = []
    for name, agg in aggs.items():
        frame = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow if agg.inclusive else -1)
        results.append(agg.result(agg.running(F.col(f"_v_{name}"), frame)).alias(name))
    return merged.select(*df.columns, *results, "_is_row").where("_is_row = 1").drop("_is_row")

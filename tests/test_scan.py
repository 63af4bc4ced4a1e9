"""The ordered scan equals Spark's window functions on random input, whatever
its cuts, and its results do not hang on optimizer choices."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from eventide.operators.lateness import lateness_updates
from eventide.plans.scan import Agg, ordered_scan

COLUMNS = "k string, t long, s long, v double, x long"


def _random_rows(seed: int, n: int):
    rnd = random.Random(seed)
    keys = ["hot", "hot", "hot", "b", "c", None]
    out = []
    for i in range(n):
        key = rnd.choice(keys)
        value = None if rnd.random() < 0.1 else float(rnd.randint(-5, 5))
        # A third of the rows arrive at one time.
        row = (key, 7 if rnd.random() < 0.3 else rnd.randint(-50, 50), i * 999, value, rnd.randint(0, 100) + 2 ** 60)
        out.append(row)
        if rnd.random() < 0.05:
            out.append(row)  # an exact repeat, as feeds deliver twice
    return out


@pytest.mark.parametrize("width,bucket_rows", [(1000, 10_000), (10, 10_000), (10, 5), (1000, 0)])
def test_keyed_scan_matches_window_functions(spark, width, bucket_rows):
    df = spark.createDataFrame(_random_rows(width, 800), COLUMNS)
    aggs = {
        "mx": Agg("max", "x", inclusive=False), "mn": Agg("min", "v"), "n": Agg("count"),
        "n_before": Agg("count", inclusive=False), "first_x": Agg("first", "x"),
        "lv": Agg("last_valid", "v"), "sv": Agg("sum", "v", inclusive=False),
        "prev": Agg("last", "v", inclusive=False),
    }
    got = ordered_scan(df, ["t", "s"], aggs, by=["k"], width=width, bucket_rows=bucket_rows)
    w = Window.partitionBy("k").orderBy("t", "s")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    want = df.select(
        "*", F.max("x").over(before).alias("mx"), F.min("v").over(upto).alias("mn"),
        F.count(F.lit(1)).over(upto).alias("n"),
        F.coalesce(F.count(F.lit(1)).over(before), F.lit(0)).alias("n_before"),
        F.first("x").over(upto).alias("first_x"), F.last("v", True).over(upto).alias("lv"),
        F.coalesce(F.sum("v").over(before), F.lit(0.0)).alias("sv"), F.lag("v").over(w).alias("prev"))
    cols = want.columns
    assert got.select(cols).exceptAll(want).count() == 0
    assert want.exceptAll(got.select(cols)).count() == 0


@pytest.mark.parametrize("setting", ["spark.sql.exchange.reuse", "spark.sql.adaptive.enabled"])
def test_global_scan_without_optimizer_help(spark, setting):
    df = spark.createDataFrame(_random_rows(9, 3000), COLUMNS).repartition(8)
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        got = ordered_scan(df, ["t", "s"], {"p": Agg("max", "x", inclusive=False)}, width=10, bucket_rows=500)
        want = df.select("*", F.max("x").over(
            Window.orderBy("t", "s").rowsBetween(Window.unboundedPreceding, -1)).alias("p"))
        assert got.select(want.columns).exceptAll(want).count() == 0
    finally:
        spark.conf.set(setting, before)


def test_cached_input(spark):
    df = spark.createDataFrame(_random_rows(5, 3000), COLUMNS).persist()
    got = ordered_scan(df, ["t", "s"], {"p": Agg("max", "x", inclusive=False)}, by=["k"], width=5)
    want = df.select("*", F.max("x").over(
        Window.partitionBy("k").orderBy("t", "s").rowsBetween(Window.unboundedPreceding, -1)).alias("p"))
    assert got.select(want.columns).exceptAll(want).count() == 0
    df.unpersist()


def _tasks(df) -> int:
    return df.select(F.spark_partition_id()).distinct().count()


def test_many_rows_take_more_tasks_than_the_session_has(spark):
    df = spark.createDataFrame(_random_rows(4, 3000), COLUMNS)
    aggs = {"p": Agg("max", "x", inclusive=False)}
    usual = ordered_scan(df, ["t", "s"], aggs, width=1)
    spread = ordered_scan(df, ["t", "s"], aggs, width=1, bucket_rows=50, task_rows=60)
    assert _tasks(usual) <= int(spark.conf.get("spark.sql.shuffle.partitions")) < _tasks(spread)
    assert usual.exceptAll(spread).count() == 0
    assert spread.exceptAll(usual).count() == 0


def test_lateness_updates_of_many_rows_take_more_tasks(spark):
    events = spark.range(4000).selectExpr(
        "concat('k', id % 7) AS key", "id * 100 - id % 5 * 3000 AS ts_ms", "id * 100 AS arrival_ms", "id AS seq",
        "id * 100 - 4000 AS watermark_ms", "id % 11 AS v")
    usual = lateness_updates(events, "key", 5000, 5000, value="v")
    spread = lateness_updates(events, "key", 5000, 5000, value="v", rows=4000, task_rows=100)
    late = spread.where("is_update")
    assert late.count() > 0
    assert _tasks(usual.where("is_update")) <= int(spark.conf.get("spark.sql.shuffle.partitions")) < _tasks(late)
    assert usual.exceptAll(spread).count() == 0
    assert spread.exceptAll(usual).count() == 0

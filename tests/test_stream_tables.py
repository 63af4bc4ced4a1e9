"""Result tables of stream jobs: several of them change at once, and upserted ones stay small."""

import os

import pytest

from eventide.session import scratch_dir
from eventide.streaming.tables import END, FAN, Tables, Upserted
from tests.helpers import spark_rows


def upserted(spark) -> Upserted:
    return Upserted(spark.createDataFrame([], "k long, v long").schema, ["k"], ["v"])


def test_upserted_table_stays_small_over_many_batches(spark):
    folder = scratch_dir(spark, "test-upserts")
    tables = Tables(spark, folder, {"t": upserted(spark)})
    expected = {}
    for batch in range(21):
        rows = {batch % 3: -batch, 100 + batch % 2: batch}
        expected |= rows
        # A key's rows of one batch: the greatest value counts.
        tables.write(batch, {"t": spark.createDataFrame([*rows.items(), (batch % 3, -batch - 1)], "k long, v long")})
        if batch in (0, 6, 20):
            assert dict(spark_rows(tables.read("t"))) == expected
    levels = [level for level, _ in tables.newest_commit().runs["t"]]
    assert levels == [2, 1, 0]  # 16 + 4 + 1 batches
    # Merged runs go once the next batch is committed.
    assert len(os.listdir(f"{folder}/t")) <= len(levels) + FAN
    assert tables._runs("t", tables.newest_commit().runs["t"]).count() <= 5 * len(levels)


def test_tables_of_a_batch_appear_together(spark):
    tables = Tables(spark, scratch_dir(spark, "test-commit"), {"a": spark.range(1).schema, "b": spark.range(1).schema})
    tables.write(0, {"a": spark.range(2), "b": spark.range(3)})
    fails = spark.range(4).selectExpr("CAST(raise_error('made up for the test') AS LONG) AS id")
    with pytest.raises(Exception):
        tables.write(1, {"a": spark.range(5), "b": fails})
    assert (tables.read("a").count(), tables.read("b").count()) == (2, 3)
    tables.write(1, {"a": spark.range(5), "b": spark.range(4)})
    tables.write(1, {"a": spark.range(50)})  # committed already
    assert (tables.read("a").count(), tables.read("b").count()) == (7, 7)


def test_results_of_an_ended_input_hold_until_more_arrives(spark):
    tables = Tables(spark, scratch_dir(spark, "test-end"), {"a": spark.range(1).schema, "t": upserted(spark)})
    one = spark.createDataFrame([(1, 1)], "k long, v long")
    tables.write(0, {"a": spark.range(2), "t": one})
    tables.write(END, {"a": spark.range(5), "t": one.selectExpr("k", "v + 1 AS v")}, ended=True)
    assert (tables.read("a").count(), spark_rows(tables.read("t"))) == (7, [(1, 2)])
    tables.write(1, {"a": spark.range(1)})
    assert (tables.read("a").count(), spark_rows(tables.read("t"))) == (3, [(1, 1)])

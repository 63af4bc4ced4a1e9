"""Caller-supplied forms, and operators whose effect is where rows lie."""

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from eventide.jobs import custom as jobs
from eventide.jobs import lateness
from eventide.operators import custom, transforms
from tests.helpers import assert_matches_sql


def test_tear_down_runs_once_per_task_also_on_failure(spark, tmp_path):
    def leave_mark(task):
        return os.path.join(str(tmp_path), f"{task.stageId()}-{task.partitionId()}-{task.attemptNumber()}")

    def close(path, _task):
        with open(path, "a") as out:
            out.write("closed\n")

    def same(rows: pd.DataFrame, _path, _task):
        if (rows["id"] == 77).any():
            raise ValueError("made up for the test")
        return rows

    assert custom.map_with_lifecycle(spark.range(0, 60, 1, 3), same, "id long", leave_mark, close).count() == 60
    marks = os.listdir(tmp_path)
    assert len(marks) == 3 and all(open(tmp_path / m).read() == "closed\n" for m in marks)
    with pytest.raises(Exception):
        custom.map_with_lifecycle(spark.range(77, 78, 1, 1), same, "id long", leave_mark, close).count()
    assert len(os.listdir(tmp_path)) > 3


def test_lifecycle_job_labels_every_reading(spark, sf0001):
    rows = jobs.map_with_lifecycle(spark, sf0001)
    assert rows.where("task IS NULL OR task = ''").count() == 0
    assert_matches_sql(rows.select("seq"), sf0001, "SELECT seq FROM readings")


def test_equal_keys_share_a_partition(spark):
    df = spark.range(0, 5000, 1, 7).withColumn("key", F.col("id") % 40)
    placed = transforms.partition_by_key(df, ["key"], 5).withColumn("part", F.spark_partition_id())
    assert placed.select("key", "part").distinct().count() == 40
    assert placed.select("part").distinct().count() > 1


def test_rebalanced_partitions_are_even(spark):
    df = spark.range(0, 5000, 1, 1)
    sizes = [r["count"] for r in transforms.rebalance(df, 6).groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) == 6 and max(sizes) - min(sizes) <= 6


def test_silent_sensors(spark):
    rows = spark.createDataFrame([("s", 0, 1), ("s", 4000, 2), ("s", 14_000, 3), ("t", 5, 4)],
                                 "sensor_id string, arrival_ms long, seq long")
    got = custom.keyed_process(rows, "sensor_id", ["arrival_ms", "seq"], "arrival_ms", jobs.SilentSensor(), jobs.SPELLS)
    assert sorted(tuple(r) for r in got.collect()) == [
        ("s", 14_000, 0, 2), ("s", 24_000, 14_000, 1), ("t", 10_005, 5, 1)]


def test_late_events_go_to_a_side_table(spark, sf0001):
    tables = lateness.late_window_tables(spark, sf0001)
    assert_matches_sql(tables["counts"], sf0001, lateness.ASCENDING_WINDOW_COUNTS_SQL)
    assert_matches_sql(tables["late"], sf0001, lateness.WINDOW_LATE_EVENTS_SQL)

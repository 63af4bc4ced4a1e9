"""Plan shape: built-in jobs stay in the JVM, filters and projections reach
the Parquet scan, and no window funnels a whole table into one task."""

import os
import re

import pytest

from eventide.jobs import alerts, joins, lateness, windows
from tests.conftest import data_root


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_window_means_stay_in_jvm_and_prune_columns(spark):
    df = windows.window_avg(spark, os.path.join(data_root(), "sf0.001"))
    plan = plan_of(df)
    assert "Python" not in plan and "Pandas" not in plan
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "seq" not in re.search(r"ReadSchema: struct<([^>]*)>", scan).group(1)
    assert "PushedFilters: [IsNotNull(sensor_id), IsNotNull(ts_ms), IsNotNull(temperature)" in scan
    # Partial aggregation before the shuffle.
    assert plan.count("HashAggregate") >= 2


@pytest.mark.parametrize("job", [
    lateness.watermark_bounded, lateness.watermark_union, lateness.event_time_window_count,
    lateness.allowed_lateness_updates, alerts.jump_alert, alerts.running_min, joins.gate_by_control,
])
def test_running_values_stay_in_jvm(spark, job):
    plan = plan_of(job(spark, os.path.join(data_root(), "sf0.001")))
    assert "Python" not in plan and "Pandas" not in plan
    # A window without a partition key runs over one row for each bucket, never over the rows.
    for line in plan.splitlines():
        if "Window [" in line:
            first = line.split("windowspecdefinition(", 1)[1].split(",")[0]
            assert " ASC" not in first or "_bucket" in first, line


@pytest.mark.parametrize("job", [lateness.watermark_bounded, alerts.jump_alert, alerts.running_min, joins.gate_by_control])
def test_rows_of_running_values_cross_one_exchange(spark, job):
    plan = plan_of(job(spark, os.path.join(data_root(), "sf0.001")))
    assert plan.count("Exchange hashpartitioning") == 1 and "Join" not in plan


def test_interval_counts_make_no_pairs(spark):
    plan = plan_of(joins.click_browse_counts(spark, os.path.join(data_root(), "sf0.001")))
    assert not re.search(r"Join \[user_id#\d+, _bucket#\d+L?\], \[user_id#\d+, _bucket#\d+L?\], Inner, \(", plan)
    assert "Generate explode(sequence" not in plan


def test_interval_join_is_an_equi_join_on_key_and_bucket(spark):
    df = joins.interval_join_actions(spark, os.path.join(data_root(), "sf0.001"))
    plan = plan_of(df)
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert re.search(r"(SortMergeJoin|BroadcastHashJoin|ShuffledHashJoin) \[user_id#\d+, _bucket", plan)


def test_rows_of_rising_alerts_are_moved_once_a_step(spark):
    plan = plan_of(alerts.rising_alert(spark, os.path.join(data_root(), "sf0.001")))
    # By sensor for the previous value, then for the number of the run, then by run.
    assert plan.count("Exchange hashpartitioning") == 3

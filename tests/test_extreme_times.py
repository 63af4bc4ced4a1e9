"""Times at both ends of the 64-bit range end no job. All lines are made up for the test."""

import pytest

from eventide.functions.time import FIRST, LAST, difference, next_boundary, shifted, sliding_starts, window_start
from eventide.jobs import alerts, joins, lateness, reports, streams, timers
from eventide.session import scratch_dir
from eventide.sources.tables import read_table
from eventide.streaming import replay
from eventide.streaming.replay import stage_feed

SECONDS = [LAST // 1000, 5, -(LAST // 1000), 0, LAST // 1000, 12, -(LAST // 1000), 7]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("extreme"))
    lines = [(f"{key} {s}", 1000 * k, "left" if k % 2 else "right", k)
             for k, (s, key) in enumerate([(s, key) for s in SECONDS for key in "ab"])]
    spark.createDataFrame(lines, "value string, arrival_ms long, channel string, seq long").write.parquet(
        f"{folder}/event_lines.parquet")
    times = [LAST, FIRST, 0, LAST, 1, FIRST]
    spark.createDataFrame([("s", t, float(20 + k), 1000 * k, k) for k, t in enumerate(times)],
                          "sensor_id string, ts_ms long, temperature double, arrival_ms long, seq long").write.parquet(
        f"{folder}/readings.parquet")
    spark.createDataFrame([("s", LAST, 500, 0), ("s", 1000, 1500, 1)],
                          "sensor_id string, duration_ms long, arrival_ms long, seq long").write.parquet(
        f"{folder}/switches.parquet")
    return folder


@pytest.mark.parametrize("job", [
    lateness.watermark_bounded, lateness.watermark_ascending, lateness.watermark_periodic, lateness.watermark_union,
    lateness.event_time_window_count, lateness.fire_on_close, lateness.late_window_counts, lateness.late_window_rows,
    lateness.late_row_split, lateness.allowed_lateness_updates, lateness.window_avg_late_updates,
    lateness.event_time_window_avg, lateness.late_share_per_sensor, lateness.lateness_by_minute,
    lateness.repair_window_counts, lateness.choose_disorder_bound, timers.event_time_timer, timers.early_fire_event_time,
    alerts.freezing_spells, alerts.running_min, reports.sensor_daily_report, reports.minute_series,
], ids=lambda job: job.__name__)
def test_jobs_run(spark, tables, job):
    job(spark, tables).collect()


@pytest.mark.parametrize("job", [
    streams.stream_watermark_periodic_into, streams.stream_late_window_split_into, streams.stream_late_split_into,
    streams.stream_event_time_window_count_into, streams.stream_allowed_lateness_into, streams.stream_early_fire_into,
    streams.stream_event_time_timer_into,
], ids=lambda job: job.__name__)
def test_streams_run(spark, tables, job, monkeypatch):
    monkeypatch.setattr(replay, "BATCH_BYTES", 1)
    folder = scratch_dir(spark, "test-extreme")
    feed = stage_feed(read_table(spark, tables, "event_lines"), f"{folder}/source", files=3)
    for table in job(spark, feed, folder).values():
        table.collect()


def test_results_stop_at_the_ends(spark, tables):
    marks = {r.seq: r.watermark_ms for r in lateness.watermark_periodic(spark, tables).collect()}
    assert set(marks.values()) == {None}  # one period
    fired = {r.fire_ms for r in timers.event_time_timer(spark, tables).collect()}
    assert LAST in fired and min(fired) == -(LAST // 1000) * 1000 + 10000
    (none,) = lateness.choose_disorder_bound(spark, tables).where("max_lost_per_1000 = 0").collect()
    assert none.bound_ms is None


def test_a_gate_with_an_endless_duration_stays_open(spark, tables):
    # It opens at 500 ms for ever; the other switch closes it at 2500 ms.
    assert {r.seq for r in joins.gate_by_control(spark, tables).collect()} == {1, 2}


def test_time_expressions(spark):
    times = [FIRST, FIRST + 1, -10001, -1, 0, 9999, LAST - 1, LAST, None]
    table = spark.createDataFrame([(t,) for t in times], "t long")
    got = table.select("t", window_start(table.t, 10000), shifted(table.t, 7), shifted(table.t, -7), next_boundary(table.t, 1000),
                       difference(table.t, table.t * 0 + 5), sliding_starts(table.t, 10000, 5000)).collect()

    def end(x):
        return max(FIRST, min(LAST, x))

    for t, start, later, earlier, following, less, starts in got:
        if t is None:
            assert {start, later, earlier, following, less, starts} == {None}
            continue
        assert start == end(t // 10000 * 10000)
        assert (later, earlier, less) == (end(t + 7), end(t - 7), end(t - 5))
        assert following == end((t // 1000 + 1) * 1000) or t < FIRST + 1000
        assert starts and starts[-1] == end(t // 5000 * 5000)



"""Stream jobs equal their table jobs whatever the batch cuts, and resume
from their checkpoint without losing or repeating rows."""

import os
import subprocess
import sys

import pandas as pd
import pytest
from pyspark.sql import types as T

from eventide.jobs import alerts, custom, joins, lateness, timers, windows
from eventide.jobs import streams
from eventide.operators.custom import KeyedProcessFunction
from eventide.session import scratch_dir
from eventide.sources.tables import read_table
from eventide.streaming import keyed, replay, stateful
from eventide.streaming.replay import extend_feed, read_feed, stage_feed
from eventide.streaming.runner import run_carried
from tests.conftest import data_root
from tests.helpers import assert_matches_sql, assert_same_rows, spark_rows


@pytest.fixture(autouse=True)
def one_file_per_batch(monkeypatch):
    monkeypatch.setattr(replay, "BATCH_BYTES", 1)


def small() -> str:
    return os.path.join(data_root(), "sf0.001")


BOTH_WINDOW_OUTPUTS_SQL = (
    "SELECT 'count' AS output, key, window_start_ms, window_end_ms, count, NULL AS seq, NULL AS ts_ms,"
    " NULL AS arrival_ms FROM (" + lateness.ASCENDING_WINDOW_COUNTS_SQL + ") UNION ALL "
    "SELECT 'late', key, NULL, NULL, NULL, seq, ts_ms, arrival_ms FROM (" + lateness.WINDOW_LATE_EVENTS_SQL + ")")

RUNNING_ROWS_SQL = ("SELECT m.seq, m.sensor_id, m.min_temp, m.ts_ms AS first_ts_ms, f.ts_ms AS fold_ts_ms FROM ("
                    + alerts.RUNNING_MINIMA_SQL.replace("SELECT seq", "SELECT row_number() OVER w AS nth, seq") + ") m JOIN ("
                    + alerts.RUNNING_FOLD_SQL.replace("SELECT seq", "SELECT row_number() OVER w AS nth, seq")
                    + ") f USING (sensor_id, nth)")

CARRIED = [
    ("readings", streams.stream_sliding_window_min_into, "windows", windows.SLIDING_MINIMA_SQL),
    ("event_lines", streams.window_count_upsert_into, "counts", lateness.LATEST_WINDOW_COUNTS_SQL),
    ("readings", streams.stream_running_min_into, "rows", RUNNING_ROWS_SQL),
    ("event_lines", streams.stream_watermark_periodic_into, "rows", lateness.PERIODIC_WATERMARKS_SQL),
    ("event_lines", streams.stream_late_window_split_into, "both", BOTH_WINDOW_OUTPUTS_SQL),
    ("event_lines", streams.stream_late_split_into, "late", lateness.ROW_LATE_EVENTS_SQL),
    ("event_lines", streams.stream_event_time_window_count_into, "windows",
     lateness.BOUNDED_WINDOW_COUNTS_SQL),
    ("event_lines", streams.stream_allowed_lateness_into, "updates", lateness.LATENESS_UPDATES_SQL),
    ("event_lines", streams.stream_early_fire_into, "firings", timers.EARLY_EVENT_TIME_FIRINGS_SQL),
    ("reading_lines", streams.stream_jump_alert_into, "alerts", alerts.LINE_JUMPS_SQL),
    ("readings", streams.stream_rising_alert_into, "alerts", alerts.RISING_ALERTS_SQL),
    ("readings", streams.stream_window_avg_into, "windows", windows.WINDOW_MEANS_SQL),
    ("event_lines", streams.stream_processing_time_timer_into, "fired", timers.ARRIVAL_TIMERS_SQL),
    ("readings", streams.stream_early_fire_processing_time_into, "firings",
     timers.EARLY_ARRIVAL_FIRINGS_SQL),
    ("event_lines", streams.stream_event_time_timer_into, "fired", timers.EVENT_TIMERS_SQL),
]


@pytest.mark.parametrize("files", [1, 5])
@pytest.mark.parametrize("table,job,output,sql", CARRIED, ids=[c[1].__name__ for c in CARRIED])
def test_stream_equals_table(spark, table, job, output, sql, files):
    folder = scratch_dir(spark, "test-stream")
    feed = stage_feed(read_table(spark, small(), table), f"{folder}/source", files=files)
    assert_matches_sql(job(spark, feed, folder)[output], small(), sql)


@pytest.mark.parametrize("files", [(1, 1), (6, 1), (2, 5)])
def test_gate_of_two_separate_streams(spark, files):
    folder = scratch_dir(spark, "test-gate")
    feeds = streams.gate_feeds(spark, small(), folder, files)
    assert_matches_sql(streams.stream_gate_by_control_into(spark, feeds, folder)["passed"], small(),
                       joins.GATED_READINGS_SQL)


@pytest.mark.parametrize("shares", [(0.3, 0.8), (0.8, 0.3)], ids=["switches ahead", "readings ahead"])
def test_gate_resumes_with_one_input_ahead(spark, shares):
    folder = scratch_dir(spark, "test-gate-restart")
    feeds, rest = [], []
    for name, share in zip(("readings", "switches"), shares):
        table = read_table(spark, small(), name)
        cut = table.approxQuantile("arrival_ms", [share], 0.0)[0]
        feeds.append(stage_feed(table.where(table.arrival_ms <= cut), f"{folder}/{name}-a", files=2))
        rest.append(table.where(table.arrival_ms > cut))
    streams.stream_gate_by_control_into(spark, feeds, folder, flush=False)
    for feed, more in zip(feeds, rest):
        extend_feed(more, feed, files=3)
    assert_matches_sql(streams.stream_gate_by_control_into(spark, feeds, folder)["passed"], small(),
                       joins.GATED_READINGS_SQL)


def test_interval_join_stream(spark):
    assert_matches_sql(streams.stream_interval_join(spark, small()), small(), joins.CLICK_BROWSE_PAIRS_SQL)


def test_word_count_stream(spark):
    assert_matches_sql(streams.stream_word_count(spark, small()), small(), windows.WORD_COUNTS_SQL)


@pytest.mark.parametrize("job,output,sql", [
    (streams.stream_event_time_window_count_into, "windows", lateness.BOUNDED_WINDOW_COUNTS_SQL),
    (streams.stream_allowed_lateness_into, "updates", lateness.LATENESS_UPDATES_SQL),
    (streams.stream_rising_alert_into, "alerts", alerts.RISING_ALERTS_SQL),
], ids=["window_count", "allowed_lateness", "rising_alert"])
def test_restart_resumes_without_loss_or_repeats(spark, job, output, sql):
    table = "readings" if "rising" in job.__name__ else "event_lines"
    df = read_table(spark, small(), table)
    folder = scratch_dir(spark, "test-restart")
    cut = df.approxQuantile("arrival_ms", [0.5], 0.0)[0]
    first = df.where(df.arrival_ms <= cut)
    rest = df.where(df.arrival_ms > cut)
    feed = stage_feed(first, f"{folder}/a", files=3)
    job(spark, feed, folder, flush=False)
    # New input lands in the same feed folder after the first run stopped.
    extend_feed(rest, feed, files=3)
    result = job(spark, feed, folder)[output]
    assert_matches_sql(result, small(), sql)


def test_stateless_streams(spark):
    from eventide.jobs.common import LINE_READINGS_CTE, VALID_READINGS_CTE
    assert_matches_sql(streams.ingest_readings(spark, small()), small(),
                       "WITH" + VALID_READINGS_CTE + " SELECT * FROM valid")
    assert_matches_sql(streams.replay_table_as_stream(spark, small()), small(), "SELECT * FROM readings")
    sink = streams.sink_results(spark, small())
    assert_matches_sql(sink, small(), "WITH" + VALID_READINGS_CTE
                       + " SELECT 'readings', * FROM valid UNION ALL"
                       " SELECT 'alarms', * FROM valid WHERE temperature < 32.0")
    assert_matches_sql(streams.parse_reading_lines_job(spark, small()), small(),
                       "WITH" + LINE_READINGS_CTE + " SELECT * FROM line_readings")
    assert_matches_sql(streams.windowed_word_count(spark, small()), small(),
                       windows.WINDOWED_WORD_COUNTS_SQL)
    rows = spark_rows(streams.stream_freezing_alarm(spark, small()))
    assert_same_rows(rows, spark_rows(sink.where("output = 'alarms'").drop("output")))


def test_batches_follow_arrival_order_with_several_files_each(spark, monkeypatch):
    folder = scratch_dir(spark, "test-order")
    table = read_table(spark, small(), "readings")
    feed = stage_feed(table, f"{folder}/source", files=9)
    sizes = [r.length for r in spark.read.format("binaryFile").option("recursiveFileLookup", True).load(feed).select("length").collect()]
    monkeypatch.setattr(replay, "BATCH_BYTES", 3 * max(sizes))
    spans = []

    def step(batch, _state, _batch_id):
        spans.append(tuple(batch.selectExpr("min(struct(arrival_ms, seq))", "max(struct(arrival_ms, seq))").first()))
        return {"rows": batch}, None

    out = run_carried(read_feed(spark, feed, table.schema), step, folder, {"rows": table.schema})
    assert out["rows"].count() == table.count()
    assert 1 < len(spans) < 9
    assert all(a[1] < b[0] for a, b in zip(spans, spans[1:]))


def test_only_needed_states_stay(spark):
    folder = scratch_dir(spark, "test-states")
    feed = stage_feed(read_table(spark, small(), "event_lines"), f"{folder}/source", files=6)
    streams.stream_event_time_window_count_into(spark, feed, folder)
    assert len([f for f in os.listdir(f"{folder}/_state".replace("file:", "")) if f.startswith("batch_id=")]) <= 2


def test_a_batch_that_failed_half_way_runs_again(spark):
    folder = scratch_dir(spark, "test-failure")
    feed = stage_feed(read_table(spark, small(), "event_lines"), f"{folder}/source", files=4)
    real = stateful.window_count_step(10000, 5000)
    failed = []

    def breaks_once(batch, state, batch_id):
        outs, new_state = real(batch, state, batch_id)
        if batch_id == 2 and not failed:
            failed.append(batch_id)
            # Its first table is written before the second one fails.
            outs["late"] = outs["late"].selectExpr("key", "ts_ms", "arrival_ms", "raise_error('made up for the test') AS seq")
            outs["quarantine"] = outs["late"]
        return outs, new_state

    def run(step):
        return run_carried(read_feed(spark, feed, streams.EVENT_LINES), step, folder,
                           {"windows": streams.WINDOW_COUNTS}, state_schema=stateful.WINDOW_STATE,
                           finish=stateful.window_count_finish(10000))

    with pytest.raises(Exception):
        run(breaks_once)
    assert failed
    assert_matches_sql(run(real)["windows"], small(), lateness.BOUNDED_WINDOW_COUNTS_SQL)


@pytest.mark.parametrize("files", [1, 4])
def test_silent_sensor_stream(spark, files):
    folder = scratch_dir(spark, "test-silent")
    feed = streams.ending_feed(spark, small(), folder, files)
    assert_matches_sql(streams.stream_silent_sensors_into(spark, feed, folder, 600), small(), custom.SILENT_SENSORS_SQL)


def test_silent_sensor_job_takes_bounded_batches(spark, monkeypatch):
    monkeypatch.setattr(replay, "BATCH_BYTES", 64 << 30)
    rows = read_table(spark, small(), "readings").count()
    monkeypatch.setattr(streams, "KEYED_BATCH_ROWS", rows // 3, raising=False)
    folder = scratch_dir(spark, "test-bounded")
    monkeypatch.setattr(streams, "scratch_dir", lambda *_: folder)
    assert_matches_sql(streams.stream_silent_sensors(spark, small()), small(), custom.SILENT_SENSORS_SQL)
    batches = spark.read.format("binaryFile").load(f"{folder}/_checkpoint/offsets").count()
    assert batches >= 3


def test_keyed_function_runs_in_a_plain_session(tmp_path):
    """A process of its own, in another folder, whose session has none of the library's settings."""
    script = ("import sys; sys.path.append(sys.argv[1])\n"
              "from pyspark.sql import SparkSession\n"
              "from eventide.jobs import custom, streams\n"
              "spark = (SparkSession.builder.master('local[2]').config('spark.ui.enabled', False)\n"
              "         .config('spark.sql.shuffle.partitions', 2).getOrCreate())\n"
              "found = streams.stream_silent_sensors(spark, sys.argv[2])\n"
              "print('rows', found.count(), custom.custom_keyed_process(spark, sys.argv[2]).count())\n")
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", script, root, small()], cwd=tmp_path, env=env, capture_output=True,
                          text=True, timeout=600)
    _, stream, table = next(line for line in done.stdout.splitlines() if line.startswith("rows")).split()
    assert int(stream) == int(table) > 0


def test_two_inputs_cut_independently(spark):
    folder = scratch_dir(spark, "test-union")
    feeds = streams.channel_feeds(spark, small(), folder, (5, 2))
    assert_matches_sql(streams.stream_watermark_union_into(spark, feeds, folder)["rows"], small(),
                       lateness.UNION_WATERMARKS_SQL)


@pytest.mark.parametrize("files", [1, 4])
def test_window_function_stream(spark, files):
    folder = scratch_dir(spark, "test-windows")
    feed = streams.ending_feed(spark, small(), folder, files)
    assert_matches_sql(streams.stream_window_function_into(spark, feed, folder, 600), small(), custom.FAR_FROM_MEDIAN_SQL)


def test_keyed_function_keeps_state_of_idle_keys(spark):
    class Total(KeyedProcessFunction):
        def process_element(self, row, ctx):
            ctx.state["total"] = ctx.state.get("total", 0) + row["n"]
            ctx.register_timer(50)

        def on_timer(self, at, ctx):
            ctx.emit(sensor_id=ctx.key, at=at, total=ctx.state["total"])

    schema = T.StructType([T.StructField("sensor_id", T.StringType()), *[T.StructField(c, T.LongType())
                                                                         for c in ("at", "total")]])
    folder = scratch_dir(spark, "test-idle")
    large = 2 ** 60 + 1  # a double cannot hold it
    rows = spark.createDataFrame([("a", 1, large, False), ("b", 2, 5, False), ("b", 20, 6, False), ("b", 40, 7, False),
                                  (None, 99, None, True)], f"sensor_id string, arrival_ms long, n long, {keyed.END} boolean")
    feed = read_feed(spark, stage_feed(rows, folder, ("arrival_ms",), 3), rows.schema, batch_bytes=1)
    step = keyed.keyed_function_step("sensor_id", ["arrival_ms"], "arrival_ms", Total(), schema, "found")
    found = run_carried(feed, step, folder, {"found": schema}, state_schema=keyed.kept_state(feed, "sensor_id"))["found"]
    assert sorted(map(tuple, found.collect())) == [("a", 50, large), ("b", 50, 18)]


def test_function_called_for_each_window_of_a_stream(spark):
    def summary(sensor, start, end, rows):
        return pd.DataFrame({"sensor_id": [sensor], "start": [start], "end": [end], "n": [len(rows)]})

    schema = T.StructType([T.StructField("sensor_id", T.StringType()), *[T.StructField(c, T.LongType())
                                                                         for c in ("start", "end", "n")]])
    folder = scratch_dir(spark, "test-each-window")
    rows = spark.createDataFrame([("a", 1, False), ("b", 4, False), ("a", 9, False), ("a", 10, False), ("b", 31, False),
                                  (None, 99, True)], f"sensor_id string, arrival_ms long, {keyed.END} boolean")
    feed = read_feed(spark, stage_feed(rows, folder, ("arrival_ms",), 3), rows.schema, batch_bytes=1)
    step = keyed.window_function_step("sensor_id", "arrival_ms", 10, summary, schema, "found")
    found = run_carried(feed, step, folder, {"found": schema}, state_schema=keyed.open_rows(feed))["found"]
    assert sorted(map(tuple, found.collect())) == [("a", 0, 10, 2), ("a", 10, 20, 1), ("b", 0, 10, 1), ("b", 30, 40, 1)]


def test_history_has_each_reading_once_across_restarts(spark):
    folder = scratch_dir(spark, "test-history")
    table = read_table(spark, small(), "readings")
    feed = stage_feed(table.where("seq % 3 <> 0"), folder, files=3)
    streams.stream_readings_history_into(spark, feed, folder)
    # Copies of readings from before the restart, the missing ones, and times beyond all dates.
    far = table.limit(1).selectExpr("sensor_id", "9223372036854775807 AS ts_ms", "1.0D AS temperature", "arrival_ms", "-1L AS seq")
    extend_feed(table.where("seq % 3 <> 1").union(far), feed, files=2)
    out = streams.stream_readings_history_into(spark, feed, folder)["history"]
    assert [r.event_date for r in out.where("seq = -1").collect()] == [None]
    assert_matches_sql(out.where("seq >= 0"), small(), streams.READINGS_HISTORY_SQL)


def test_status_of_text_files_that_land_between_calls(spark, tmp_path):
    lines, folder = tmp_path / "lines", scratch_dir(spark, "test-status")
    lines.mkdir()

    def land(name: str, text: str) -> dict:
        (lines / name).write_bytes(text.encode())
        out = streams.live_sensor_status(spark, str(lines), folder)
        return {r.sensor_id: tuple(r)[1:] for r in out["status"].collect()} | {"bad": out["quarantine"].count()}

    assert land("b.txt", "\ufeffs1,5,20.5\r\ns2,7,1\nnot a reading\n") == {"s1": (5, 20.5, 1), "s2": (7, 1.0, 1), "bad": 1}
    # An older reading counts but does not replace a newer one; of equally new ones the warmest stays.
    assert land("a.txt", "s1,4,99\ns2,7,3\ns2,7,2\n") == {"s1": (5, 20.5, 2), "s2": (7, 3.0, 3), "bad": 1}


def test_feed_of_many_deliveries_keeps_their_order(spark):
    folder = scratch_dir(spark, "test-deliveries")
    feed = stage_feed(spark.range(3), folder, ["id"], files=1)
    for k in range(1, 12):
        extend_feed(spark.range(3 * k, 3 * k + 3), feed, ["id"], files=1)
    seen = []

    def step(batch, _state, _batch_id):
        seen.append(sorted(r.id for r in batch.collect()))
        return {}, None

    run_carried(read_feed(spark, feed, "id long"), step, folder, {})
    assert seen == [[3 * k, 3 * k + 1, 3 * k + 2] for k in range(12)]

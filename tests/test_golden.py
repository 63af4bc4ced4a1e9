"""Boundary cases of every rule, on tiny inputs built here.

Times are milliseconds unless a helper converts seconds. Sensor ids, names
and words below are made up for the tests.
"""

from pyspark.sql import functions as F

from eventide.functions.parsing import tokens
from eventide.operators import alerts, joins, lateness, timers, transforms, watermarks, windows
from eventide.operators.ingest import parse_event_lines, parse_reading_lines

READING = "sensor_id string, ts_ms long, temperature double, arrival_ms long, seq long"
LINES = "value string, arrival_ms long, channel string, seq long"


def rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def readings(spark, pairs, clock="arrival"):
    """(ms, temperature) pairs on one sensor, in arrival order."""
    data = [("s1", t, v, t, i) for i, (t, v) in enumerate(pairs)]
    return spark.createDataFrame(data, READING)


def events(spark, seconds, key="a", channel="left"):
    """Event lines ``key seconds`` arriving one per second in the given order."""
    data = [(f"{key} {s}", 1000 * i, channel, i) for i, s in enumerate(seconds)]
    return parse_event_lines(spark.createDataFrame(data, LINES))


def test_word_count(spark):
    lines = spark.createDataFrame([("red kite",), ("kite over red kite",)], "value string")
    assert rows(windows.word_counts(transforms.tokenize(lines)), "word", "count") == [
        ("kite", 3), ("over", 1), ("red", 2)]


def test_tokens_keep_leading_and_inner_empties(spark):
    lines = spark.createDataFrame([(" a  b  ",), ("",), ("  ",), ("x\ty\r",)], "value string")
    got = [r.t for r in lines.select(tokens(F.col("value")).alias("t")).collect()]
    assert got == [["", "a", "", "b"], [""], [], ["x", "y"]]


def test_colours(spark):
    df = spark.createDataFrame([("white",), ("gray",), ("black",), ("Black",), (None,)], "value string")
    assert rows(transforms.replicate(df, {"white": 1, "black": 2}), "value") == [
        ("black",), ("black",), ("white",)]


def test_freezing_boundary(spark):
    df = readings(spark, [(1, 31.9), (2, 32.0)])
    main, alarms = transforms.freezing_split(df)
    assert main.count() == 2
    assert rows(alarms, "temperature") == [(31.9,)]


def test_co_map_and_co_flat_map(spark):
    w = spark.createDataFrame([("Ilse", 171), ("Marek", 94)], "name string, amount int")
    a = spark.createDataFrame([("Marek", 58), ("Oona", 7)], "name string, amount int")
    mapped = transforms.co_map({"w": (w, [F.lit("weight").alias("kind"), "name", "amount"]),
                                "a": (a, [F.lit("age").alias("kind"), "name", "amount"])})
    assert mapped.count() == 4
    flat = transforms.co_flat_map({
        "w": (w, [F.lit("weight").alias("kind"), F.col("name"), F.col("amount")], F.lit(2)),
        "a": (a, [F.lit("age").alias("kind"), F.col("name"), F.col("amount")], F.lit(1))})
    assert rows(flat.where(F.col("kind") == "weight"), "name") == [("Ilse",), ("Ilse",), ("Marek",), ("Marek",)]
    assert flat.count() == 6


def test_gate_overlapping_switches_do_not_extend(spark):
    switches = spark.createDataFrame(
        [("s1", 10000, 0, 1), ("s1", 10000, 5000, 2), ("s1", 10000, 12000, 3)],
        "sensor_id string, duration_ms long, arrival_ms long, seq long")
    data = readings(spark, [(1000, 1.0), (7000, 1.0), (11000, 1.0), (13000, 1.0), (16000, 1.0)])
    passed = joins.gate_by_control(data, switches)
    assert rows(passed, "arrival_ms") == [(1000,), (7000,), (13000,)]


def test_gate_ties_close_then_switch_then_reading(spark):
    switches = spark.createDataFrame(
        [("s1", 1000, 0, 1), ("s1", 5000, 1000, 2)],
        "sensor_id string, duration_ms long, arrival_ms long, seq long")
    data = readings(spark, [(1000, 1.0)])
    assert rows(joins.gate_by_control(data, switches), "arrival_ms") == [(1000,)]


def test_interval_join_bounds(spark):
    schema = "user_id string, action string, ts_ms long, seq long"
    acts = spark.createDataFrame([("1", "click", 3600000, 1), ("1", "browse", 2000000, 2),
                                  ("1", "browse", 3100000, 3), ("1", "browse", 3200000, 4),
                                  ("1", "browse", 3000000, 5)], schema)
    clicks = acts.where("action = 'click'").selectExpr("user_id", "ts_ms AS c_ts")
    browses = acts.where("action = 'browse'").selectExpr("user_id", "ts_ms AS b_ts")
    pairs = joins.interval_join(clicks, browses, "user_id", "c_ts", "b_ts", -600000, 0)
    assert sorted(r.b_ts for r in pairs.collect()) == [3000000, 3100000, 3200000]


def test_running_min_and_reduce(spark):
    df = readings(spark, [(1000, 5.0), (2000, 3.0), (3000, 4.0)]).withColumn("ts_ms", F.col("arrival_ms"))
    assert rows(alerts.running_min(df), "seq", "ts_ms", "min_temp") == [
        (0, 1000, 5.0), (1, 1000, 3.0), (2, 1000, 3.0)]
    assert rows(alerts.running_reduce(df), "seq", "ts_ms", "min_temp") == [
        (0, 1000, 5.0), (1, 0, 3.0), (2, 0, 3.0)]


def test_tumbling_windows(spark):
    df = readings(spark, [(1000, 10.0), (4999, 20.0), (5000, -5.0)])
    assert rows(windows.window_mean(df, "sensor_id", "arrival_ms", "temperature"),
                "window_end_ms", "avg_temp") == [(5000, 15.0), (10000, -5.0)]
    assert rows(windows.window_low_high(df, "sensor_id", "arrival_ms", "temperature"),
                "window_end_ms", "min_temp", "max_temp") == [(5000, 10.0, 20.0), (10000, -5.0, -5.0)]


def test_sliding_reduce_keeps_single_row_time(spark):
    df = readings(spark, [(1000, 10.0), (4999, 20.0), (5000, -5.0)]).withColumn("ts_ms", F.col("arrival_ms"))
    got = rows(windows.sliding_min_reduce(df, "sensor_id", "arrival_ms", "temperature", "ts_ms"),
               "window_end_ms", "ts_ms", "min_temp")
    assert got == [(5000, 0, 10.0), (10000, 0, -5.0), (15000, 5000, -5.0)]


def test_bounded_watermark_and_dropping(spark):
    ev = events(spark, [1, 2, 12, 3, 15, 4])
    marked = watermarks.with_bounded_watermark(ev, 5000)
    assert [r.watermark_ms for r in marked.orderBy("seq").collect()] == [None, -4000, -3000, 7000, 7000, 10000]
    counts = lateness.count_on_close(marked, "key", 10000)
    assert rows(counts, "window_end_ms", "count") == [(10000, 3), (20000, 2)]


def test_periodic_watermark(spark):
    data = [(f"a {e}", 1000 * a, "left", i) for i, (a, e) in
            enumerate([(1, 20), (30, 50), (61, 70), (90, 45), (121, 80)])]
    ev = parse_event_lines(spark.createDataFrame(data, LINES))
    marked = watermarks.with_periodic_watermark(ev, 60000, 10000)
    assert [r.watermark_ms for r in marked.orderBy("seq").collect()] == [None, None, 40000, 40000, 60000]


def test_union_watermark(spark):
    data = [(f"k {s}", 1000 * i, ch, i) for i, (ch, s) in
            enumerate([("A", 5), ("B", 3), ("A", 20), ("B", 9), ("A", 21)])]
    ev = parse_event_lines(spark.createDataFrame(data, LINES))
    marked = watermarks.with_union_watermark(ev, sources=("A", "B"), lag=1)
    assert [r.watermark_ms for r in marked.orderBy("seq").collect()] == [None, None, 2999, 2999, 8999]


def test_window_late_and_row_late(spark):
    ev = watermarks.with_ascending_watermark(events(spark, [1, 5, 3, 10, 2, 12]))
    kept, late = lateness.split_window_late(ev, 10000)
    assert rows(late, "ts_ms") == [(2000,)]
    assert rows(lateness.count_on_close(ev, "key", 10000), "window_end_ms", "count") == [
        (10000, 3), (20000, 2)]
    _, row_late = lateness.split_row_late(ev)
    assert rows(row_late, "ts_ms") == [(2000,), (3000,)]


def test_ascending_watermark_in_ms(spark):
    data = [(f"a {t}", i, "left", i) for i, t in enumerate([5000, 4999, 4998])]
    ev = parse_event_lines(spark.createDataFrame(data, LINES), unit=1)
    marked = watermarks.with_ascending_watermark(ev)
    assert [r.watermark_ms for r in marked.orderBy("seq").collect()] == [None, 4999, 4999]
    assert rows(lateness.split_row_late(marked)[1], "ts_ms") == [(4998,)]


def test_allowed_lateness(spark):
    ev = watermarks.with_bounded_watermark(events(spark, [1, 2, 10, 3, 15, 4, 6]), 5000)
    got = rows(lateness.lateness_updates(ev, "key", 5000, 5000), "window_end_ms", "count", "is_update")
    assert got == [(5000, 2, False), (5000, 3, True), (10000, 1, False), (15000, 1, False),
                   (20000, 1, False)]


def test_late_row_into_empty_window_is_a_first_result(spark):
    ev = watermarks.with_bounded_watermark(events(spark, [20, 14, 13]), 5000)
    got = rows(lateness.lateness_updates(ev, "key", 5000, 5000), "window_end_ms", "count", "is_update")
    assert got == [(15000, 1, False), (15000, 2, True), (25000, 1, False)]


def test_timers_fire_once_per_key_and_time(spark):
    ev = events(spark, [1, 12, 23, 34, 34])
    assert rows(timers.distinct_timers(ev, "key", "ts_ms", 10000), "fire_ms") == [
        (11000,), (22000,), (33000,), (44000,)]
    arrivals = spark.createDataFrame([("a", 100), ("a", 100), ("a", 700)], "key string, arrival_ms long")
    assert rows(timers.distinct_timers(arrivals, "key", "arrival_ms", 10000), "fire_ms") == [
        (10100,), (10700,)]


def test_early_fire_event_time(spark):
    data = [(f"a {t}", i, "left", i) for i, t in enumerate([1234, 1500, 2001, 5500, 10000])]
    ev = parse_event_lines(spark.createDataFrame(data, LINES), unit=1)
    got = rows(timers.early_fire_event_time(ev, "key"), "window_end_ms", "tick_ms", "count")
    assert got == [(10000, -1, 1), (10000, 2000, 3), (10000, 3000, 4), (10000, 6000, 4),
                   (10000, 9999, 4), (20000, 6000, 1), (20000, 10000, 1), (20000, 19999, 1)]


def test_early_fire_below_zero(spark):
    data = [(f"a {t}", i, "left", i) for i, t in enumerate([-5000, -3000, -1500, 2500])]
    ev = parse_event_lines(spark.createDataFrame(data, LINES), unit=1)
    got = rows(timers.early_fire_event_time(ev, "key"), "window_end_ms", "tick_ms", "count")
    assert got == [(0, -5000, 2), (0, -3000, 3), (0, -1000, 3), (0, -1, 1), (0, -1, 3),
                   (10000, -1000, 1), (10000, 3000, 1), (10000, 9999, 1)]


def test_line_ends_and_other_separators(spark):
    lines = spark.createDataFrame([("a 12\r", 0, "left", 0), ("a 12", 0, "left", 1)], LINES)
    assert rows(parse_event_lines(lines), "seq") == [(1,)]
    numbers = spark.createDataFrame([("s,12\r,3.5", 0, 0), ("s,12,3.5\r", 0, 1)], "value string, arrival_ms long, seq long")
    assert rows(parse_reading_lines(numbers), "seq", "temperature") == [(1, 3.5)]
    words = spark.createDataFrame([("abc \u0085",)], "value string")
    assert words.select(tokens(F.col("value"))).first()[0] == ["abc", "\u0085"]


def test_watermarks_are_exact_for_great_times(spark):
    great = 2 ** 53 + 1
    data = [(f"a {t}", i, "left", i) for i, t in enumerate([great, 5, great + 2, 6])]
    ev = watermarks.with_ascending_watermark(parse_event_lines(spark.createDataFrame(data, LINES), unit=1))
    assert [r.watermark_ms for r in ev.orderBy("seq").collect()] == [None, great - 1, great - 1, great + 1]


def test_interval_counts(spark):
    clicks = spark.createDataFrame([("u", 100, 1), ("u", 100, 1), ("u", 40, 2), ("v", 100, 3), (None, 100, 4)],
                                   "user string, t long, id long")
    browses = spark.createDataFrame([("u", 100), ("u", 90), ("u", 90), ("u", 89), ("v", 101)], "user string, b long")
    got = joins.interval_counts(clicks, browses, "user", "t", "b", -10, 0, ["id"])
    assert rows(got, "id", "n") == [(1, 3), (1, 3), (2, 0), (3, 0), (4, 0)]


def test_early_fire_processing_time(spark):
    df = readings(spark, [(6500, 1.0), (6800, 1.0), (8200, 1.0)])
    got = rows(timers.early_fire_processing_time(df, "sensor_id"), "window_end_ms", "tick_ms", "count")
    assert got == [(10000, 7000, 2), (10000, 8000, 2), (10000, 9000, 3), (10000, 9999, 3)]


def test_jump_and_change_alerts(spark):
    df = readings(spark, [(1, 35.0), (2, 36.0), (3, 46.0), (4, 20.0)])
    assert rows(alerts.jump_alerts(df), "previous_temp", "current_temp") == [(46.0, 20.0)]
    assert rows(alerts.change_alerts(df), "temperature", "difference") == [(20.0, 26.0), (35.0, 35.0)]


def test_rising_alert_cases(spark):
    def alerts_of(pairs):
        return [r.alert_ms for r in alerts.rising_alerts(readings(spark, pairs)).collect()]

    assert alerts_of([(0, 10.0), (300, 11.0), (600, 11.0), (900, 12.0), (1500, 13.0), (1800, 9.0)]) == [1300]
    assert alerts_of([(0, 10.0), (300, 11.0), (600, 9.0)]) == []
    assert alerts_of([(0, -1.0), (300, 0.0), (600, 1.0)]) == []
    assert alerts_of([(0, 10.0), (300, 11.0)]) == [1300]
    # A deadline due exactly when a fall arrives fires first.
    assert alerts_of([(0, 10.0), (300, 11.0), (1300, 5.0)]) == [1300]

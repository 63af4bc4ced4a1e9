"""Every table job equals the SQL that states its result, on the odd-row
tables (NULLs, NaN, repeated rows and keys) and on the smallest scale."""

import os

import pytest

from eventide.jobs import alerts, basics, custom, joins, lateness, reports, timers, windows
from eventide.jobs.common import EVENTS_CTE, LINE_READINGS_CTE, VALID_READINGS_CTE
from eventide.jobs import streams
from tests.conftest import data_root
from tests.helpers import assert_matches_sql

CASES = [
    (basics.map_project, basics.MAP_PROJECT_SQL),
    (basics.filter_sensor, basics.FILTER_SENSOR_SQL),
    (basics.flat_map_colours, basics.FLAT_MAP_COLOURS_SQL),
    (basics.tokenize_words, basics.TOKENIZE_WORDS_SQL),
    (basics.freezing_alarm, basics.FREEZING_ALARM_SQL),
    (basics.co_map_measures, basics.CO_MAP_MEASURES_SQL),
    (basics.co_flat_map_measures, basics.CO_FLAT_MAP_MEASURES_SQL),
    (basics.union_streams, basics.UNION_STREAMS_SQL),
    (basics.partition_by_key, basics.READINGS_AS_IS_SQL),
    (basics.rebalance_rows, basics.READINGS_AS_IS_SQL),
    (windows.window_avg, windows.WINDOW_MEANS_SQL),
    (windows.window_avg_buffered, windows.WINDOW_MEANS_SQL),
    (windows.window_min_max, windows.WINDOW_LOW_HIGH_SQL),
    (windows.window_min_max_reduce, windows.WINDOW_LOW_HIGH_SQL),
    (windows.sliding_window_min, windows.SLIDING_MINIMA_SQL),
    (windows.window_stats, windows.WINDOW_STATS_SQL),
    (windows.word_count, windows.WORD_COUNTS_SQL),
    (windows.windowed_word_count_table, windows.WINDOWED_WORD_COUNTS_SQL),
    (lateness.watermark_bounded, lateness.BOUNDED_WATERMARKS_SQL),
    (lateness.watermark_ascending, lateness.ASCENDING_WATERMARKS_SQL),
    (lateness.watermark_periodic, lateness.PERIODIC_WATERMARKS_SQL),
    (lateness.watermark_union, lateness.UNION_WATERMARKS_SQL),
    (lateness.event_time_window_count, lateness.BOUNDED_WINDOW_COUNTS_SQL),
    (lateness.fire_on_close, lateness.ASCENDING_WINDOW_COUNTS_SQL),
    (lateness.late_window_rows, lateness.WINDOW_LATE_EVENTS_SQL),
    (lateness.late_row_split, lateness.ROW_LATE_EVENTS_SQL),
    (lateness.allowed_lateness_updates, lateness.LATENESS_UPDATES_SQL),
    (lateness.window_count_upsert, lateness.LATEST_WINDOW_COUNTS_SQL),
    (lateness.window_avg_late_updates, lateness.LATE_MEAN_UPDATES_SQL),
    (lateness.event_time_window_avg, lateness.EVENT_TIME_WINDOW_MEANS_SQL),
    (lateness.late_share_per_sensor, lateness.LATE_SHARE_SQL),
    (lateness.lateness_by_minute, lateness.LATENESS_BY_MINUTE_SQL),
    (timers.event_time_timer, timers.EVENT_TIMERS_SQL),
    (timers.processing_time_timer, timers.ARRIVAL_TIMERS_SQL),
    (timers.early_fire_event_time, timers.EARLY_EVENT_TIME_FIRINGS_SQL),
    (timers.early_fire_processing_time, timers.EARLY_ARRIVAL_FIRINGS_SQL),
    (alerts.jump_alert, alerts.LINE_JUMPS_SQL),
    (alerts.change_alert, alerts.LINE_CHANGES_SQL),
    (alerts.rising_alert, alerts.RISING_ALERTS_SQL),
    (alerts.alert_feed, alerts.ALERT_FEED_SQL),
    (alerts.freezing_spells, alerts.FREEZING_SPELLS_SQL),
    (lateness.repair_window_counts, lateness.REPAIRED_WINDOWS_SQL),
    (lateness.choose_disorder_bound, lateness.DISORDER_BOUNDS_SQL),
    (alerts.running_min, alerts.RUNNING_MINIMA_SQL),
    (alerts.running_reduce, alerts.RUNNING_FOLD_SQL),
    (joins.gate_by_control, joins.GATED_READINGS_SQL),
    (joins.gated_jump_alerts, joins.GATED_JUMPS_SQL),
    (joins.interval_join_actions, joins.CLICK_BROWSE_PAIRS_SQL),
    (joins.click_browse_counts, joins.CLICK_BROWSE_COUNTS_SQL),
    (custom.custom_window_aggregate, custom.WINDOW_SPREADS_SQL),
    (custom.custom_window_process, custom.MEDIAN_OUTLIERS_SQL),
    (custom.custom_keyed_process, custom.SILENT_SENSORS_SQL),
    (reports.sensor_daily_report, reports.DAILY_REPORT_SQL),
    (reports.minute_series, reports.MINUTE_SERIES_SQL),
    (reports.session_funnel, reports.SESSION_FUNNEL_SQL),
    (streams.parse_event_lines_job, "WITH" + EVENTS_CTE + "\nSELECT * FROM events"),
    (streams.lines_to_window_avg, windows.LINE_WINDOW_MEANS_SQL),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, job, sql, folder):
    data_dir = os.path.join(data_root(), folder)
    assert_matches_sql(job(spark, data_dir), data_dir, sql)


def test_valid_and_parsed_readings_sql_agree(spark):
    data_dir = os.path.join(data_root(), "odd")
    from eventide.jobs.common import line_readings, readings
    assert_matches_sql(readings(spark, data_dir), data_dir, "WITH" + VALID_READINGS_CTE + " SELECT * FROM valid")
    assert_matches_sql(line_readings(spark, data_dir), data_dir,
                       "WITH" + LINE_READINGS_CTE + " SELECT * FROM line_readings")

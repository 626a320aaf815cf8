"""Test thresholds, rounding, null handling and window bounds against hand-computed results."""

from datetime import timedelta

import pytest

from emberline.operators import (
    alerts,
    cleansing,
    devices,
    episodes,
    lateness,
    reports,
    rolling,
    series,
    windows,
)
from tests.compare import collect_rows
from tests.fleet import format_device_time, time_at, make_silver, table

RAW_READINGS = [
    ("a", format_device_time(time_at(0)), 20.14, 40.0, "OK"),
    ("a", format_device_time(time_at(0, 30)), 20.15, 50.5, "OK"),
    ("a", format_device_time(time_at(2)), 80.04, 45.0, "WARNING"),
    ("a", format_device_time(time_at(5)), 80.05, 55.0, "WARNING"),
    ("a", format_device_time(time_at(6)), 30.04, 60.0, "OK"),
    ("b", format_device_time(time_at(1)), 95.0, None, "WARNING"),
    ("b", format_device_time(time_at(1, 10)), None, 42.0, "OK"),
    (None, format_device_time(time_at(1, 20)), 25.0, 50.0, "OK"),
    ("b", "not-a-time", 25.0, 50.0, "OK"),
    ("c", format_device_time(time_at(1, 30)), 30.05, 35.25, "OK"),
]


@pytest.fixture(scope="module")
def bronze(spark):
    columns = ("device_id", "event_time", "temperature", "humidity", "status")
    return spark.createDataFrame(
        table(
            "bronze_readings",
            (dict(zip(columns, row, strict=True)) for row in RAW_READINGS),
        )
    )


@pytest.fixture(scope="module")
def silver(bronze):
    return cleansing.cleanse(bronze)


def test_every_row_is_either_valid_or_rejected(bronze, silver):
    expected_valid = [
        (1, 20.1),
        (2, 20.2),
        (3, 80.0),
        (4, 80.1),
        (5, 30.0),
        (7, None),
        (10, 30.1),
    ]
    assert collect_rows(silver, "seq", "temperature") == expected_valid
    expected_rejected = [
        (6, "missing_humidity"),
        (8, "missing_device"),
        (9, "bad_event_time"),
    ]
    assert (
        collect_rows(cleansing.rejected_readings(bronze), "seq", "reject_reason")
        == expected_rejected
    )


def test_gold_window_stats(silver):
    expected = [
        ("a", (-4, -3), 20.2, 45.3, 20.2, "NORMAL"),
        ("a", (-2, -1, 0), 40.1, 45.2, 80.0, "NORMAL"),
        ("a", (1,), 80.1, 50.0, 80.1, "CRITICAL"),
        ("a", (2,), 63.4, 53.3, 80.1, "CRITICAL"),
        ("a", (3, 4, 5), 55.1, 57.5, 80.1, "CRITICAL"),
        ("a", (6,), 30.0, 60.0, 30.0, "NORMAL"),
        ("b", range(-3, 2), None, 42.0, None, "NORMAL"),
        ("c", range(-3, 2), 30.1, 35.3, 30.1, "NORMAL"),
    ]
    assert collect_rows(windows.window_stats(silver)) == [
        (device, time_at(start), time_at(start + 5), *stats)
        for device, starts, *stats in expected
        for start in starts
    ]


def test_window_length_slide_and_threshold_are_configurable(silver):
    hourly_stats = windows.window_stats(
        silver, timedelta(hours=1), timedelta(hours=1), threshold=30
    )
    assert collect_rows(
        hourly_stats, "device_id", "window_end", "avg_temperature", "alert_status"
    ) == [
        ("a", time_at(60), 46.1, "CRITICAL"),
        ("b", time_at(60), None, "NORMAL"),
        ("c", time_at(60), 30.1, "CRITICAL"),
    ]


def test_device_overview(silver):
    assert collect_rows(reports.device_overview(silver)) == [
        ("a", "OK", 3, 23.43, 50.17),
        ("a", "WARNING", 2, 80.05, 50.0),
        ("b", "OK", 1, None, 42.0),
        ("c", "OK", 1, 30.1, 35.25),
    ]


def test_fleet_status_shows_devices_without_readings_as_ok(spark, silver):
    roster = spark.createDataFrame(
        table("device_roster", ({"device_id": device} for device in "abcd"))
    )
    assert collect_rows(
        devices.fleet_status(roster, silver), "device_id", "temperature", "health"
    ) == [
        ("a", 30.0, "OK"),
        ("b", None, "OK"),
        ("c", 30.1, "WARM"),
        ("d", None, "OK"),
    ]


def test_overheat_with_null_humidity_is_reported_as_suppressed(bronze):
    assert collect_rows(alerts.suppressed_overheats(bronze)) == [
        (6, "b", time_at(1), 95.0, 0)
    ]


def test_recent_ingestion_window_is_start_exclusive_and_end_inclusive(spark):
    times = [time_at(0), time_at(0, 0.000001), time_at(60), time_at(60, 0.000001)]
    bronze = spark.createDataFrame(
        table("bronze_readings", ({"_ingested_time": time} for time in times))
    )
    assert collect_rows(reports.ingested_last_hour(bronze, as_of=time_at(60))) == [
        (time_at(60), 2)
    ]


def test_single_spike_keeps_rolling_alert_active_for_fifteen_readings(spark):
    readings = make_silver(
        spark,
        [("a", time_at(minute), 90.0 if minute == 0 else 20.0) for minute in range(21)],
    )
    assert collect_rows(rolling.alert_total(readings)) == [(15, 1)]


def test_adjacent_windows_merge_into_one_incident(spark):
    readings = make_silver(
        spark, [("a", time_at(minute), 90.0 + minute) for minute in (0, 9, 19)]
    )
    assert collect_rows(alerts.overheat_incidents(readings)) == [
        ("a", time_at(-4), time_at(14), 10, 2, 99.0),
        ("a", time_at(15), time_at(24), 5, 1, 109.0),
    ]


def test_trailing_window_excludes_reading_exactly_five_minutes_old(spark):
    readings = make_silver(
        spark,
        [
            ("a", time_at(1), 90.0),
            ("a", time_at(6, -0.000001), 20.0),
            *[("a", time_at(6), None)] * 2,
        ],
    )
    assert collect_rows(
        rolling.trailing_window_stats(readings),
        "seq",
        "reading_count",
        "avg_temperature",
    ) == [
        (1, 1, 90.0),
        (2, 2, 55.0),
        (3, 3, 20.0),
        (4, 3, 20.0),
    ]


def test_gaps_are_forward_filled_for_up_to_ten_minutes(spark):
    readings = make_silver(
        spark,
        [("a", time_at(0, 5), 1.0), ("a", time_at(0, 5), 2.0), ("a", time_at(12), 3.0)],
    )
    assert collect_rows(
        series.minute_series_fill(readings),
        "minute_start",
        "temperature",
        "age_minutes",
    ) == [
        (time_at(start + age), temperature, age)
        for start, temperature in ((0, 2.0), (12, 3.0))
        for age in range(11)
    ]


def test_gap_of_exactly_ten_minutes_does_not_split_activity_span(spark):
    readings = make_silver(
        spark,
        [("a", time, 20.0) for time in (time_at(0), time_at(10), time_at(20, 0.001))],
    )
    assert collect_rows(
        episodes.merge_activity_spans(episodes.build_activity_spans(readings))
    ) == [
        ("a", time_at(0), time_at(10), time_at(20, 0.001)),
        ("a", time_at(20, 0.001), time_at(20, 0.001), None),
    ]


def test_late_reading_misses_window_once_watermark_reaches_window_end(spark):
    readings = make_silver(
        spark,
        [
            ("a", time, 90.0)
            for time in (
                time_at(15),
                time_at(5),
                time_at(4, 59),
                time_at(1),
                time_at(0, 59),
            )
        ],
    )
    assert collect_rows(lateness.lateness_sweep(readings, [10])) == [(10, 5, 2, 1, 1)]

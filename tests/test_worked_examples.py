"""Small cases with hand-computed results, to catch bugs shared by a job and its reference SQL."""

import json
import math

import pytest

from emberline.plans.catalog import JOBS
from tests.compare import collect_rows
from tests.fleet import format_device_time, time_at, write_tables

TODAY = time_at().date()
YESTERDAY = time_at(-1).date()


@pytest.fixture
def result_of(spark, tmp_path):
    """Return a job runner for Silver rows of ``(device_id, event_time, temperature[, humidity[, _ingested_time]])``."""

    def run_job(job: str, *readings: tuple, **tables: list[dict]) -> list[tuple]:
        columns = (
            "device_id",
            "event_time",
            "temperature",
            "humidity",
            "_ingested_time",
        )
        silver_rows = [
            dict(zip(columns, reading, strict=False)) for reading in readings
        ]
        return collect_rows(
            JOBS[job](
                spark, write_tables(tmp_path, silver_readings=silver_rows, **tables)
            )
        )

    return run_job


def make_minute_readings(device_id: str, *temperatures: float | None) -> list[tuple]:
    return [
        (device_id, time_at(minute), temperature)
        for minute, temperature in enumerate(temperatures)
    ]


def test_isolated_spike_requires_single_timestamp_between_much_cooler_readings(
    result_of,
):
    readings = make_minute_readings(
        "a", 20.0, 90.0, None, 50.0, 89.9, 20.0, 90.0, 91.0, 20.0, 99.0
    )
    assert result_of("lone_spikes", *readings) == [
        (2, "a", time_at(1), 90.0, 20.0, 50.0)
    ]


def test_reliability_excludes_outages_from_uptime(result_of):
    """Two 30-minute uptime periods. One overheat gives a 9-minute incident; two, 2 minutes apart, an 11-minute one."""
    overheat_minutes = {10, 110, 112}
    readings = [
        ("a", time_at(minute), 90.0 if minute in overheat_minutes else 20.0)
        for minute in (0, 10, 20, 30, 100, 110, 112, 120, 130)
    ]
    assert result_of("device_reliability", *readings, ("b", time_at(), 20.0)) == [
        ("a", 1.0, 2, 0.5, 10.0),
        ("b", 0.0, 0, None, None),
    ]


def test_thermal_exposure_weights_temperatures_by_duration(result_of):
    """4 degrees for 5 minutes (ignoring a sensor glitch), then 12 degrees for the maximum hold time of 10 minutes."""
    readings = [
        ("a", time_at(0), 4.0),
        ("a", time_at(2), 655.4),
        ("a", time_at(5), 12.0),
        ("a", time_at(50), 30.0),
    ]
    mean_kinetic_temperature = (
        -10_000
        / math.log((math.exp(-10_000 / 277.15) + 2 * math.exp(-10_000 / 285.15)) / 3)
        - 273.15
    )
    assert result_of(
        "thermal_exposure_daily", *readings, device_roster=[{"temperature_limit": 8.0}]
    ) == [("a", TODAY, 8.0, 15.0, 10.0, 40.0, pytest.approx(mean_kinetic_temperature))]


def test_clock_skew_distinguishes_fast_late_and_reset_clocks(result_of):
    times = (
        time_at(seconds=90),
        time_at(),
        time_at(-10),
        time_at(-11),
        time_at(hours=-24 * 400),
    )
    assert result_of("device_clock_skew", *(("a", time) for time in times)) == [
        ("a", 5, 1, 90.0, 1, 1)
    ]


def test_alert_reaches_gold_when_ten_minute_watermark_closes_its_window(result_of):
    readings = [
        ("a", time_at(0, 30), 90.0, 50.0, time_at(0, 35)),
        ("b", time_at(12), 20.0, 50.0, time_at(12, 30)),
    ]
    closed_windows = [
        ("a", time_at(start), time_at(0, 30), time_at(12, 30), 5.0, 720.0)
        for start in (-4, -3)
    ]
    open_windows = [
        ("a", time_at(start), time_at(0, 30), None, 5.0, None) for start in (-2, -1, 0)
    ]
    assert result_of("alert_delays", *readings) == closed_windows + open_windows


def test_excursion_ends_when_temperature_returns_to_limit(result_of):
    readings = make_minute_readings("a", 8.0, 9.0, None, 11.0, 8.0, 8.1)
    assert result_of(
        "limit_excursions",
        *readings,
        ("b", time_at(), 79.0),
        device_roster=[{"temperature_limit": 8.0}],
    ) == [
        (2, "a", 8.0, time_at(1), time_at(3), time_at(4), 2, 11.0),
        (6, "a", 8.0, time_at(5), time_at(5), None, 1, 8.1),
    ]


def test_stuck_sensor_requires_fifteen_distinct_timestamps(result_of):
    stuck_readings = make_minute_readings("a", *[21.0] * 15, 22.0)
    duplicated_readings = make_minute_readings("b", *[21.0] * 14) * 2
    assert result_of(
        "stuck_sensors", *stuck_readings, stuck_readings[3], *duplicated_readings
    ) == [(1, "a", time_at(0), time_at(14), 16, 21.0, 50.0)]


def test_health_duration_is_capped_at_ten_minutes_and_attributed_to_reading_date(
    result_of,
):
    readings = [
        ("a", time_at(-2), 30.0),
        ("a", time_at(1), 30.1),
        ("a", time_at(1, 1.5), 80.0),
        ("a", time_at(60), 80.1),
    ]
    assert result_of("health_durations", *readings) == [
        ("a", YESTERDAY, "OK", 1, 180.0),
        ("a", TODAY, "OVERHEAT ALERT", 1, 0.0),
        ("a", TODAY, "WARM", 2, 601.5),
    ]


def test_health_changes_ignore_stale_and_null_readings(result_of):
    readings = [
        ("a", time_at(5), 31.0),
        ("a", time_at(4), 90.0),
        ("a", time_at(9), None),
        ("a", time_at(5), 80.0),
        ("a", time_at(5), 30.0),
    ]
    assert result_of("health_changes_stream", *readings) == [
        (1, "a", time_at(5), 31.0, "OK", "WARM"),
        (5, "a", time_at(5), 30.0, "WARM", "OK"),
    ]


def test_readings_are_deduplicated_after_rounding(result_of):
    bronze_rows = [
        {"event_time": format_device_time(time_at()), "temperature": value}
        for value in (20.04, 20.01, None, None, 20.05)
    ]
    assert result_of("silver_dedup_stream", bronze_readings=bronze_rows) == [
        (seq, "a", time_at(), temperature, 50.0, "OK")
        for seq, temperature in [(1, 20.0), (3, None), (5, 20.1)]
    ]


def test_roster_reconciliation_assigns_first_matching_status(result_of):
    readings = [
        (device_id, time_at(), 20.0, 50.0, time_at(minute))
        for device_id, minute in [("a", 60), ("b", 0), (" A", 0), ("z", 1)]
    ]
    assert result_of(
        "roster_reconciliation",
        *readings,
        device_roster=[{"device_id": device_id} for device_id in "abc"],
    ) == [
        (" A", 1, time_at(0), "unregistered", "a"),
        ("a", 1, time_at(60), "active", None),
        ("b", 1, time_at(0), "stale", None),
        ("c", 0, None, "never_seen", None),
        ("z", 1, time_at(1), "unregistered", None),
    ]


def test_late_overheat_causes_mismatches_only_in_closed_windows(result_of):
    """The first batch advances the watermark to minute 2, closing the windows that end at minutes 1 and 2."""
    readings = [
        ("a", time_at(0), 20.0),
        ("b", time_at(12), 20.0),
        ("a", time_at(0, 30), 90.0, 50.0, time_at(hours=24)),
    ]
    assert result_of("gold_reconciliation", *readings) == [
        ("a", time_at(start), 2, 1, 90.0, 20.0, True) for start in (-4, -3)
    ]


def test_lag_quantiles_are_not_interpolated(result_of):
    readings = [("a", time_at(seconds=-lag)) for lag in (-3, 1.5, 600, 601)]
    assert result_of("ingestion_lag_profile", *readings) == [
        (time_at(), 4, 1, 1.5, 601.0, 601.0, 1, 1)
    ]


def test_each_site_rollup_grain_sums_to_fleet_total(result_of):
    roster = [{"site": "hall", "asset_type": "machine"}]
    readings = [*make_minute_readings("a", 20.0, 80.1, None), ("b", time_at(), 1.0)]
    assert result_of("site_daily_rollup", *readings, device_roster=roster) == [
        (TODAY, "asset_type", "machine", 1, 3, 1, 50.05, 80.1),
        (TODAY, "asset_type", None, 1, 1, 0, 1.0, 1.0),
        (TODAY, "fleet", None, 2, 4, 1, 33.7, 80.1),
        (TODAY, "site", "hall", 1, 3, 1, 50.05, 80.1),
        (TODAY, "site", None, 1, 1, 0, 1.0, 1.0),
    ]


def test_anomaly_score_is_squared_mahalanobis_distance(result_of):
    """The history is 32 readings on the corners of a square, so both variances are 32 / 31 and the covariance is 0."""
    history = [
        ("a", time_at(minute), 19.0 + minute % 2 * 2, 49.0 + minute // 2 % 2 * 2)
        for minute in range(32)
    ]
    new_readings = [
        ("a", time_at(hours=48), 23.0, 52.0),
        ("a", time_at(hours=48), 24.0, 50.0),
        ("b", time_at(hours=48), 24.0, 50.0),
    ]
    assert result_of("reading_anomaly_scores", *history, *new_readings) == [
        (33, "a", pytest.approx(13 * 31 / 32), False),
        (34, "a", pytest.approx(16 * 31 / 32), True),
        (35, "b", None, False),
    ]


def test_files_are_classified_and_duplicates_reference_earliest_copy(result_of):
    # The body of file "e" is deliberately truncated for this test.
    bodies = {
        "a": ("[{}, {}]", 2),
        "b": ("[{}, {}]", 1),
        "c": ("[]", 0),
        "d": ("[]", 1),
        "e": ('[{"ü', 0),
    }
    files = [
        {"file_name": name, "body": body, "landed_time": time_at(minute)}
        for name, (body, minute) in bodies.items()
    ]
    assert result_of("landing_file_validation", landing_files=files) == [
        ("a", "ok", 2, 8, "b"),
        ("b", "ok", 2, 8, None),
        ("c", "empty", 0, 2, None),
        ("d", "empty", 0, 2, None),
        ("e", "malformed", 0, 5, None),
    ]


def test_schema_drift_counts_objects_and_files_and_allows_nulls(result_of):
    base_record = {
        "device_id": "a",
        "timestamp": "t",
        "temperature": -1.5e3,
        "humidity": None,
    }
    bodies = [
        [{**base_record, "Status": "OK"}] * 2,
        [{**base_record, "temperature": "1"}],
    ]
    files = [
        {"file_name": str(n), "body": json.dumps(body), "landed_time": time_at(n)}
        for n, body in enumerate(bodies)
    ]
    assert result_of("schema_drift_report", landing_files=files) == [
        ("Status", "unknown", 2, 1, time_at(0), time_at(0)),
        ("status", "missing", 3, 2, time_at(0), time_at(1)),
        ("temperature", "wrong_type", 1, 1, time_at(1), time_at(1)),
    ]

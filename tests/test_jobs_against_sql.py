"""Test that every job with a reference SQL query returns the same rows as that query."""

import pytest

from emberline.plans.catalog import JOBS, get_reference_sql
from tests.compare import assert_same_rows, run_sql

WITH_SQL = [name for name in JOBS if get_reference_sql(name)]
ORDERED_JOBS = {
    "file_audit",
    "device_overview",
    "critical_windows",
    "temperature_trend",
}
# These need a tolerance because the two engines compute their statistics with different floating-point operations.
INEXACT_JOBS = {"sensor_drift", "reading_anomaly_scores", "thermal_exposure_daily"}
HOT_KEY_JOBS = [
    "rolling_alerts",
    "alert_total",
    "trailing_window_stats",
    "limit_excursions",
    "stuck_sensors",
    "lone_spikes",
    "health_durations",
    "gold_incremental_repair",
    "source_file_retraction",
    "co_overheat_groups",
    "rolling_alerts_stream",
    "health_changes_stream",
    "live_monitor_stream",
]


def assert_job_matches_sql(spark, data_dir: str, name: str) -> int:
    expected = run_sql(data_dir, get_reference_sql(name))
    assert_same_rows(
        JOBS[name](spark, data_dir),
        expected,
        name in ORDERED_JOBS,
        2e-9 if name in INEXACT_JOBS else 0,
    )
    return expected.num_rows


@pytest.mark.parametrize("name", WITH_SQL)
def test_job_matches_sql_on_sample_data(spark, small_dir, name):
    assert_job_matches_sql(spark, small_dir, name)


@pytest.mark.parametrize("name", WITH_SQL)
def test_job_matches_sql_on_edge_cases(spark, awkward_dir, name):
    assert assert_job_matches_sql(spark, awkward_dir, name) > 0


@pytest.mark.parametrize("name", HOT_KEY_JOBS)
def test_job_matches_sql_with_hot_key_splitting(spark, awkward_dir, hot_keys, name):
    assert_job_matches_sql(spark, awkward_dir, name)


@pytest.mark.parametrize("name", JOBS)
def test_job_handles_empty_tables_and_preserves_session_config(spark, empty_dir, name):
    spark = spark.newSession()
    original_conf = spark.conf.getAll
    if name in WITH_SQL:
        assert_job_matches_sql(spark, empty_dir, name)
    else:
        expected = [("all", None, 0, 0, 0)] if name == "approx_active_devices" else []
        assert JOBS[name](spark, empty_dir).collect() == expected
    assert spark.conf.getAll == original_conf

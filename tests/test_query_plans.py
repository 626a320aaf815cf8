"""Tests for the physical plan properties that jobs rely on at scale."""

import re

import pytest

from emberline.operators.parsing import parse_files
from emberline.plans import dashboard
from emberline.plans.catalog import JOBS
from emberline.sources.tables import read_table
from tests.compare import assert_same_rows


@pytest.fixture
def plan_of(spark, small_dir, capsys):
    def explain(job_or_df) -> str:
        (
            JOBS[job_or_df](spark, small_dir)
            if isinstance(job_or_df, str)
            else job_or_df
        ).explain("formatted")
        return capsys.readouterr().out

    return explain


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


def get_scanned_columns(plan: str) -> set[str]:
    schemas = re.findall("ReadSchema: struct<(.*)>", plan)
    return {field.split(":")[0] for schema in schemas for field in schema.split(",")}


@pytest.mark.parametrize(
    "name",
    [
        "alerts_by_device",
        "overheat_incidents",
        "worst_devices_daily",
        "alert_threshold_sweep",
    ],
)
def test_alert_reports_push_down_temperature_filter_and_prune_columns(plan_of, name):
    plan = plan_of(name)
    assert re.search(r"PushedFilters: .*GreaterThan\(temperature", plan)
    assert get_scanned_columns(plan) == {"device_id", "event_time", "temperature"}


@pytest.mark.parametrize(
    "name",
    [
        "window_stats",
        "rolling_alerts",
        "trailing_window_stats",
        "current_device_state",
        "recent_history",
        "stuck_sensors",
        "health_durations",
    ],
)
def test_per_device_statistics_use_one_shuffle_and_no_python_udfs(plan_of, name):
    plan = plan_of(name)
    assert count_shuffles(plan) == 1
    assert not re.search("Python|Pandas", plan)
    assert not get_scanned_columns(plan) & {"status", "_input_file_name"}


@pytest.mark.parametrize(
    "name", ["latest_reading", "current_device_state", "recent_history", "fleet_status"]
)
def test_latest_readings_apply_window_group_limit_before_shuffle(plan_of, name):
    assert re.search(r"row_number\(\), \d+, Partial", plan_of(name))


@pytest.mark.parametrize("name", ["latest_rows", "latest_files", "newest_devices"])
def test_top_n_queries_avoid_global_sort(plan_of, name):
    plan = plan_of(name)
    assert "TakeOrderedAndProject" in plan
    assert "rangepartitioning" not in plan


@pytest.mark.parametrize(
    "name",
    ["fleet_status", "site_daily_rollup", "roster_reconciliation", "limit_excursions"],
)
def test_roster_join_respects_auto_broadcast_threshold(plan_of, configure, name):
    configure("spark.sql.autoBroadcastJoinThreshold", 0)
    assert "Broadcast" not in plan_of(name)


def test_critical_windows_expand_only_readings_near_overheats(plan_of, monkeypatch):
    monkeypatch.setattr(dashboard, "PRUNE_FROM_BYTES", 1)
    plan = plan_of("critical_windows")
    assert re.search(r"PushedFilters: .*GreaterThan\(temperature", plan)
    assert plan.index("Expand") < plan.index("LeftSemi")


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir", "empty_dir"])
def test_critical_windows_match_with_and_without_pruning(
    spark, request, monkeypatch, folder
):
    data_dir = request.getfixturevalue(folder)
    unpruned = dashboard.critical_windows(spark, data_dir)
    monkeypatch.setattr(dashboard, "PRUNE_FROM_BYTES", 0)
    assert_same_rows(dashboard.critical_windows(spark, data_dir), unpruned)


def test_json_is_parsed_once_with_fallback_for_malformed_input(
    spark, small_dir, plan_of
):
    for job_or_df in (
        "json_lines_ingest",
        "schema_drift_report",
        parse_files(read_table(spark, small_dir, "landing_files")),
    ):
        assert plan_of(job_or_df).count("from_json(") == 2

"""Tests that window aggregation is distributed across tasks regardless of how the input files are split."""

from datetime import timedelta

import pytest

from emberline.operators import windows
from emberline.plans.catalog import JOBS, get_reference_sql
from emberline.sources.tables import read_table, table_bytes
from emberline.streaming import runner
from tests.compare import assert_same_rows, run_sql
from tests.fleet import time_at, write_tables


@pytest.fixture
def assert_dealt_out(spark, awkward_dir, monkeypatch, capsys):
    """Return a helper that checks a job's output and that its last query repartitions before window expansion."""
    queries, original_start = [], runner._start

    def start_and_record(*args):
        queries.append(original_start(*args))
        return queries[-1]

    def check_job(job: str) -> None:
        assert_same_rows(
            JOBS[job](spark, awkward_dir), run_sql(awkward_dir, get_reference_sql(job))
        )
        queries[-1].explain()
        assert (
            "Exchange hashpartitioning(device_id"
            in capsys.readouterr().out.partition("Expand")[2]
        )

    monkeypatch.setattr(runner, "_start", start_and_record)
    return check_job


def test_full_pipeline_repartitions_before_window_expansion(assert_dealt_out):
    assert_dealt_out("landing_to_gold_stream")


def test_resumed_pipeline_repartitions_before_window_expansion(assert_dealt_out):
    assert_dealt_out("landing_to_gold_restart")


@pytest.fixture
def small_shares(monkeypatch):
    """Lower the target bytes per task so that even a small table is split across several tasks."""
    monkeypatch.setattr(windows, "_BYTES_PER_TASK", 1000, raising=False)


def test_temperature_trend_repartitions_large_table_and_stays_sorted(
    spark, awkward_dir, small_shares, capsys
):
    trend = JOBS["temperature_trend"](spark, awkward_dir)
    trend.explain()
    assert (
        "Exchange hashpartitioning(device_id"
        in capsys.readouterr().out.rpartition("HashAggregate")[2]
    )
    assert_same_rows(
        trend,
        run_sql(awkward_dir, get_reference_sql("temperature_trend")),
        ordered=True,
    )


def test_gold_partition_count_scales_with_table_size_in_one_shuffle(
    spark, awkward_dir, small_shares, capsys
):
    gold = JOBS["window_stats"](spark, awkward_dir)
    gold.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    assert (
        gold.rdd.getNumPartitions()
        >= table_bytes(spark, awkward_dir, "silver_readings") // 1000
        > 4
    )
    assert_same_rows(gold, run_sql(awkward_dir, get_reference_sql("window_stats")))


@pytest.mark.parametrize(("size", "slide"), [(300, 60), (420, 110), (90, 90)])
def test_windows_of_any_size_and_slide_are_complete_across_time_buckets(
    spark, tmp_path, monkeypatch, size, slide
):
    data_dir = tmp_path / "kühl 100%+"
    data_dir.mkdir()
    midnights = time_at(0), time_at(0).replace(1970, 1, 1)
    times = [
        midnight + timedelta(seconds=30 * n)
        for midnight in midnights
        for n in range(-200, 200)
    ]
    readings = [
        {
            "device_id": device,
            "event_time": time,
            "temperature": float(n % 97) if n % 7 else None,
        }
        for n, time in enumerate([*times, None])
        for device in ("a", "a", None)
    ]
    silver = read_table(
        spark, write_tables(data_dir, silver_readings=readings), "silver_readings"
    )
    window_args = timedelta(seconds=size), timedelta(seconds=slide)
    expected = windows.window_stats(silver, *window_args)
    monkeypatch.setattr(windows, "_FEW_TASKS", 0)
    assert_same_rows(windows.window_stats(silver, *window_args), expected)


@pytest.mark.parametrize(
    "job", ["gold_window_alerts_stream", "site_cooling_failure_stream"]
)
def test_alert_streams_repartition_before_window_expansion(assert_dealt_out, job):
    assert_dealt_out(job)

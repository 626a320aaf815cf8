"""Tests that merges, repairs and compactions are idempotent and guard against data loss."""

import contextlib
import re
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import current_timestamp, lit

from emberline.operators import maintenance, repairs
from emberline.operators.cleansing import cleanse
from emberline.operators.windows import window_stats
from emberline.plans.catalog import JOBS, get_reference_sql
from emberline.schemas import DATE_COLUMN
from emberline.sources.tables import read_table
from tests.compare import assert_same_rows, collect_rows, run_sql
from tests.fleet import format_device_time, time_at, make_silver, write_tables


@pytest.fixture
def silver(spark, awkward_dir):
    return read_table(spark, awkward_dir, "silver_readings")


@pytest.fixture
def backlog(spark, awkward_dir):
    return cleanse(read_table(spark, awkward_dir, "bronze_readings"))


def test_merge_backlog_is_idempotent(silver, backlog):
    merged_once = maintenance.merge_backlog(silver, backlog)
    merged_twice = maintenance.merge_backlog(merged_once, backlog)
    assert {row.outcome for row in merged_once.collect()} == {
        "inserted",
        "updated",
        "unchanged",
        "kept",
    }
    assert {row.outcome for row in merged_twice.collect()} == {"unchanged", "kept"}
    assert_same_rows(merged_twice.drop("outcome"), merged_once.drop("outcome"))


def test_gold_repair_matches_full_rebuild_and_is_idempotent(
    spark, awkward_dir, silver, backlog, tmp_path
):
    rebuilt = window_stats(silver.union(backlog)).toArrow()
    for _ in range(2):
        repaired = JOBS["gold_incremental_repair"](spark, awkward_dir, str(tmp_path))
        assert_same_rows(
            repaired, run_sql(awkward_dir, get_reference_sql("gold_incremental_repair"))
        )
        assert_same_rows(
            spark.read.parquet(str(tmp_path / "gold")).drop(DATE_COLUMN), rebuilt
        )


def test_compaction_preserves_data_and_bounds_file_count_and_size(silver, tmp_path):
    compacted = maintenance.compact_by_date(
        silver, str(tmp_path / "copy"), rows_per_file=400
    )
    assert_same_rows(compacted.drop(DATE_COLUMN), silver)
    file_row_counts = [
        pq.read_metadata(path).num_rows for path in tmp_path.rglob("*.parquet")
    ]
    assert max(file_row_counts) <= 400
    assert len(file_row_counts) <= 10


def test_compaction_does_not_publish_output_that_differs_from_source(
    spark, silver, tmp_path
):
    maintenance.compact_by_date(silver, str(tmp_path / "copy"))
    nondeterministic = silver.withColumn("_ingested_time", current_timestamp())
    with pytest.raises(maintenance.DataLossError, match="2025-03-09"):
        maintenance.compact_by_date(nondeterministic, str(tmp_path / "copy"))
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "copy")).drop(DATE_COLUMN), silver
    )


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("hourly_device_rollup", "device_hours"),
        ("silver_compact_by_date", "silver_by_date"),
        ("rejected_readings", "quarantine"),
        ("landing_backfill", "gold"),
    ],
)
def test_rerun_fully_overwrites_previous_output(
    spark, small_dir, awkward_dir, tmp_path, name, table
):
    row_and_file_counts = []
    for data_dir in (awkward_dir, small_dir, awkward_dir):
        assert_same_rows(
            JOBS[name](spark, data_dir, str(tmp_path)),
            run_sql(data_dir, get_reference_sql(name)),
        )
        row_and_file_counts.append(
            (
                spark.read.parquet(str(tmp_path / table)).count(),
                len(list(tmp_path.rglob("*.parquet"))),
            )
        )
    assert row_and_file_counts[0] == row_and_file_counts[2]


def test_second_backlog_preserves_alerts_from_first(spark, tmp_path):
    def run_repair(temperature: float) -> list[tuple]:
        backlog = [
            {"event_time": format_device_time(time_at(30)), "temperature": temperature}
        ]
        data_dir = write_tables(
            tmp_path,
            silver_readings=[{"event_time": time_at(30)}],
            bronze_readings=backlog,
        )
        repaired = JOBS["gold_incremental_repair"](
            spark, data_dir, str(tmp_path / "out")
        )
        stored = spark.read.parquet(str(tmp_path / "out" / "gold")).drop(DATE_COLUMN)
        assert_same_rows(stored, repaired.drop("previous_alert_status"))
        return collect_rows(
            repaired,
            "avg_temperature",
            "max_temperature",
            "previous_alert_status",
            "alert_status",
        )

    assert (
        run_repair(95.0) == run_repair(95.0) == [(57.5, 95.0, "NORMAL", "CRITICAL")] * 5
    )
    assert (
        run_repair(23.0)
        == run_repair(23.0)
        == [(46.0, 95.0, "CRITICAL", "CRITICAL")] * 5
    )


def test_repair_pushes_down_event_time_range_filter(spark, silver, capsys):
    repairs.touched_windows(
        silver, make_silver(spark, [("press", time_at(30), 90.0)])
    ).explain("formatted")
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(event_time.*LessThanOrEqual\(event_time",
        capsys.readouterr().out,
    )


def test_repair_includes_all_history_for_sparse_backlog(spark):
    history, new_readings = (
        make_silver(
            spark,
            [("a", time_at(minute, hours=n * n), 20.0 + minute) for n in range(40)],
        )
        for minute in (-1, 1)
    )
    affected_windows = repairs.touched_windows(history, new_readings).drop(
        "previous_alert_status"
    )
    assert_same_rows(
        affected_windows,
        window_stats(history.union(new_readings)).where("max_temperature = 21"),
    )


@pytest.mark.parametrize("steps_done", [1, 2, 3])
def test_retraction_can_be_retried_after_any_step(
    spark, awkward_dir, backlog, tmp_path, monkeypatch, steps_done
):
    steps = [repairs.upsert] * steps_done + [Mock(side_effect=ConnectionError)]
    with monkeypatch.context() as patched, contextlib.suppress(ConnectionError):
        patched.setattr(
            repairs, "upsert", lambda *args, **kwargs: steps.pop(0)(*args, **kwargs)
        )
        JOBS["source_file_retraction"](spark, awkward_dir, str(tmp_path))
    corrected = JOBS["source_file_retraction"](spark, awkward_dir, str(tmp_path))
    assert_same_rows(
        corrected, run_sql(awkward_dir, get_reference_sql("source_file_retraction"))
    )

    files = repairs.find_suspicious_files(
        read_table(spark, awkward_dir, "bronze_readings")
    )
    retained, retracted = (
        backlog.join(files, files.columns, how).select(*backlog.columns)
        for how in ("anti", "semi")
    )
    for table, expected in {
        "silver": retained,
        "quarantine": retracted,
        "gold": window_stats(retained),
    }.items():
        assert_same_rows(
            spark.read.parquet(str(tmp_path / table)).drop(DATE_COLUMN), expected
        )


def test_compaction_sorts_fewer_rows_per_task_for_wide_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(maintenance, "_SORTED_BYTES_PER_TASK", 200_000, raising=False)
    silver = make_silver(
        spark, [("a", time_at(n), 20.0) for n in range(400)]
    ).withColumn("status", lit("x" * 2000))
    assert_same_rows(
        maintenance.compact_by_date(silver, str(tmp_path / "copy")).drop(DATE_COLUMN),
        silver,
    )
    file_row_counts = [
        pq.read_metadata(path).num_rows for path in tmp_path.rglob("*.parquet")
    ]
    assert max(file_row_counts) <= 100
    assert len(file_row_counts) == 5


def test_repair_does_not_scan_new_backlog_as_history(
    spark, silver, backlog, tmp_path, monkeypatch
):
    monkeypatch.setattr(repairs, "touched_windows", Mock(wraps=repairs.touched_windows))
    repairs.repair_gold(str(tmp_path), silver, backlog)
    history, _ = repairs.touched_windows.call_args.args
    assert not [path for path in history.inputFiles() if "/backlogs/" in path]
    assert spark.read.parquet(str(tmp_path / "backlogs")).count() == backlog.count()

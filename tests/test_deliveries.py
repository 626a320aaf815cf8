"""Test that jobs replaying history in incremental deliveries resume without dropping or duplicating rows."""

from pathlib import Path
from unittest.mock import Mock

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from emberline.plans import pipeline
from emberline.plans.catalog import JOBS, get_reference_sql
from emberline.sources.replay import deliver_rows
from tests.compare import assert_same_rows, collect_rows, run_sql
from tests.fleet import time_at, table, write_tables


@pytest.fixture(scope="module")
def earlier_dir(awkward_dir, tmp_path_factory) -> str:
    """Write a snapshot of the edge-case dataset as of shortly before the end of its last day and return its path."""
    snapshot_dir = tmp_path_factory.mktemp("earlier")
    for path in Path(awkward_dir).glob("*.parquet"):
        rows = pq.read_table(path)
        for arrival_col in {"_ingested_time", "landed_time"} & set(rows.column_names):
            rows = rows.filter(pc.field(arrival_col) < time_at(hours=36))
        pq.write_table(rows, snapshot_dir / path.name)
    return str(snapshot_dir)


@pytest.mark.parametrize(
    ("job", "stored", "source"),
    [
        (
            "landing_to_gold_restart",
            "bronze",
            get_reference_sql("bronze_ingest_stream"),
        ),
        (
            "landing_to_gold_continuous",
            "bronze",
            get_reference_sql("bronze_ingest_stream"),
        ),
        ("landing_archive_stream", "bronze", get_reference_sql("bronze_ingest_stream")),
        ("schema_upgrade_stream", "silver", get_reference_sql("schema_upgrade_stream")),
        ("dashboard_refresh", "bronze", "FROM bronze_readings"),
        ("gold_late_data_stream", "silver", "FROM silver_readings"),
        ("open_window_alerts_stream", "silver", "FROM silver_readings"),
    ],
    ids=lambda value: value if value.isidentifier() else "",
)
def test_job_resumed_after_partial_day_ingests_each_row_exactly_once(
    spark, earlier_dir, awkward_dir, tmp_path, job, stored, source
):
    def read_ingested_rows():
        return (
            spark.read.parquet(str(tmp_path / stored))
            .select("device_id", "event_time", "temperature")
            .toArrow()
        )

    JOBS[job](spark, earlier_dir, str(tmp_path))
    initial_count = len(read_ingested_rows())
    result = JOBS[job](spark, awkward_dir, str(tmp_path))
    assert initial_count < len(read_ingested_rows())
    assert_same_rows(
        read_ingested_rows(),
        run_sql(
            awkward_dir, f"SELECT device_id, event_time, temperature FROM ({source})"
        ),
    )
    if job == "dashboard_refresh":
        assert_same_rows(result, run_sql(awkward_dir, get_reference_sql(job)))
    if job == "landing_to_gold_restart":
        expected = run_sql(awkward_dir, get_reference_sql(job)).select(
            ["delivery_date", "bronze_rows", "silver_rows"]
        )
        assert_same_rows(result.select(*expected.column_names), expected)


def test_late_rows_for_delivered_days_are_assigned_to_latest_delivered_day(
    spark, tmp_path
):
    def deliver(*hours):
        rows = table(
            "silver_readings",
            (
                {"event_time": time_at(), "_ingested_time": time_at(hours=hour)}
                for hour in hours
            ),
        )
        deliveries = deliver_rows(spark.createDataFrame(rows), str(tmp_path))
        return [
            (
                delivery.number,
                delivery.start,
                spark.read.parquet(delivery.folder).count(),
            )
            for delivery in deliveries
        ]

    assert deliver(1, 25) == [(0, time_at(), 1), (1, time_at(hours=24), 1)]
    assert deliver(1, 25, 2, 26, 49) == [
        (1, time_at(hours=24), 1),
        (2, time_at(hours=24), 2),
        (3, time_at(hours=48), 1),
    ]
    assert deliver(1, 25, 2, 26, 49) == [(3, time_at(hours=48), 1)]


def test_failed_delivery_is_retried_before_the_next(
    spark, awkward_dir, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(pipeline, "run_pipeline", Mock(side_effect=ConnectionError))
        pipeline.schema_upgrade_stream(spark, awkward_dir, str(tmp_path))
    silver = pipeline.schema_upgrade_stream(spark, awkward_dir, str(tmp_path))
    assert_same_rows(silver, run_sql(awkward_dir, pipeline.SCHEMA_UPGRADE_STREAM_SQL))
    upgraded_rows = collect_rows(
        silver.where("vibration IS NOT NULL"),
        "event_time",
        "vibration",
        "firmware",
        "schema_version",
    )
    assert upgraded_rows == [
        (time_at(seconds=0.5, hours=hour), 0.125, "7", 2) for hour in (-17, -1, 1, 4.5)
    ]


def test_future_dated_reading_is_quarantined_without_advancing_watermark(
    spark, tmp_path
):
    valid_rows = [
        ("a", time_at(-1), time_at(-1)),
        ("a", time_at(-1, 30), time_at(5)),
        ("b", time_at(60), time_at(50)),
    ]
    columns = ("device_id", "event_time", "_ingested_time")
    future_rows = [
        {
            "device_id": "fast",
            "event_time": time_at(hours=9),
            "_ingested_time": time_at(-1),
        }
    ]
    silver = [
        dict(zip(columns, row), temperature=20.0 + 70 * i)
        for i, row in enumerate(valid_rows)
    ]
    data_dir = write_tables(
        tmp_path, silver_readings=silver, fast_clock_readings=future_rows
    )
    for _ in range(2):
        gold = pipeline.gold_guarded_watermark_stream(
            spark, data_dir, str(tmp_path / "out")
        )
        assert (
            collect_rows(gold, "device_id", "avg_temperature", "alert_status")
            == [("a", 55.0, "CRITICAL")] * 5
        )
        assert_same_rows(
            spark.read.parquet(str(tmp_path / "out" / "quarantine")),
            table("fast_clock_readings", future_rows),
        )

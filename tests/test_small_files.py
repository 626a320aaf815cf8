"""Tests that many small landing files are packed into few tasks, even with the default Spark configuration."""

import gzip
import json

import pytest

from emberline.plans.catalog import JOBS, get_reference_sql
from emberline.sources.layers import Lake
from emberline.streaming.monitor import LiveMonitor
from emberline.streaming.pipeline import run_pipeline
from tests.compare import assert_same_rows, collect_rows, run_sql
from tests.fleet import format_device_time, time_at, write_tables

FILE_SETTINGS = (
    "spark.sql.files.openCostInBytes",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism",
    "spark.sql.sources.parallelPartitionDiscovery.threshold",
)


@pytest.fixture
def data_dir(spark, configure, tmp_path):
    """Yield a dataset of 200 landing files that fit in two tasks, then check the job left ``FILE_SETTINGS`` unset."""
    configure("spark.sql.files.minPartitionNum", 1)
    for key in FILE_SETTINGS:
        configure(key, 1)
        spark.conf.unset(key)
    readings = [
        {
            "device_id": "a",
            "timestamp": format_device_time(time_at(n)),
            "temperature": n,
            "humidity": 50,
        }
        for n in range(200)
    ]
    files = [
        {"file_name": f"{n}.json", "body": json.dumps([reading])}
        for n, reading in enumerate(readings)
    ]
    yield write_tables(tmp_path, landing_files=files, device_roster=[{"site": "hall"}])
    assert [spark.conf.get(key, None) for key in FILE_SETTINGS] == [None] * 3


def test_live_monitor_reads_small_files_in_few_tasks(spark, data_dir, monkeypatch):
    partition_counts = []
    original_apply = LiveMonitor.apply

    def spy_apply(monitor, batch, batch_id):
        partition_counts.append(batch.rdd.getNumPartitions())
        original_apply(monitor, batch, batch_id)

    monkeypatch.setattr(LiveMonitor, "apply", spy_apply)
    assert_same_rows(
        JOBS["live_monitor_stream"](spark, data_dir),
        run_sql(data_dir, get_reference_sql("live_monitor_stream")),
    )
    assert sum(partition_counts) in (1, 2)


def assert_ingested_by_few_tasks(spark, job_name: str, data_dir: str) -> None:
    JOBS[job_name](spark, data_dir, f"{data_dir}/lake")
    bronze = spark.read.parquet(f"{data_dir}/lake/bronze")
    assert bronze.count() == 200
    assert len(bronze.inputFiles()) <= 2


def test_continuous_pipeline_ingests_small_files_in_few_tasks(spark, data_dir):
    assert_ingested_by_few_tasks(spark, "landing_to_gold_continuous", data_dir)


@pytest.mark.parametrize(
    ("options", "encode"), [({}, gzip.compress), ({"decompress": False}, bytes)]
)
def test_files_are_decompressed_by_extension_unless_disabled(
    spark, tmp_path, options, encode
):
    lake = Lake(str(tmp_path), **options)
    (tmp_path / "landing_zone").mkdir()
    (tmp_path / "landing_zone" / "a b+c.json.gz").write_bytes(
        encode('[{"device_id": "kühler"}]'.encode())
    )
    run_pipeline(spark, lake, ["bronze"])
    ((device, source_file),) = collect_rows(
        spark.read.parquet(lake.table("bronze")), "device_id", "_input_file_name"
    )
    assert (device, source_file.rpartition("/")[2]) == ("kühler", "a b+c.json.gz")


@pytest.mark.parametrize("job", ["landing_archive_stream", "bronze_ingest_stream"])
def test_bronze_only_streams_ingest_small_files_in_few_tasks(spark, data_dir, job):
    assert_ingested_by_few_tasks(spark, job, data_dir)


def test_schema_upgrade_stream_ingests_small_files_in_few_tasks(spark, data_dir):
    assert_ingested_by_few_tasks(spark, "schema_upgrade_stream", data_dir)

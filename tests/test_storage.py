"""Tests for table overwrites and upserts, batch and change logs, and scratch directories."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col

from emberline.sources import folders
from emberline.sources.batches import BatchLog, ChangeLog
from emberline.sources.stored import (
    SUPERSEDED_DIR,
    partition_by_date,
    partition_by_hour,
    publish,
    read_stored,
    recover_table,
    upsert,
)
from tests.compare import collect_rows
from tests.fleet import time_at, make_silver

KEY = ["device_id", "event_time"]
SCHEMA = "device_id string, event_time timestamp, temperature double"


def readings(spark, *hours_and_temperatures):
    rows = [
        ("a", time_at(hours=hours), temperature)
        for hours, temperature in hours_and_temperatures
    ]
    return make_silver(spark, rows).select(*KEY, "temperature")


def collect_temperatures(df) -> list[float]:
    return [
        temperature for _, temperature in collect_rows(df, "event_time", "temperature")
    ]


@pytest.fixture
def path(tmp_path) -> str:
    return str(tmp_path / "table")


@pytest.fixture
def next_run(monkeypatch):
    """Return a callable that changes the run signature, so existing output appears to be from a previous run."""
    return lambda: monkeypatch.setattr(
        folders, "_SIGNATURE", f"{folders._SIGNATURE}-next"
    )


def test_overwrite_deletes_current_run_output_and_archives_previous_run_output(
    spark, tmp_path, path, next_run
):
    publish(readings(spark, (0, 1.0)), path)
    next_run()
    for temperature in (2.0, 3.0):
        publish(readings(spark, (0, temperature)), path)
    assert collect_temperatures(spark.read.parquet(path)) == [3.0]
    (archived_path,) = tmp_path.glob(f"{SUPERSEDED_DIR}/*/table")
    assert collect_temperatures(spark.read.parquet(str(archived_path))) == [1.0]


def test_publish_does_not_delete_unmanaged_files(spark, tmp_path, path):
    Path(folders.ensure_folder(spark, path), "notes.txt").write_text("not ours")
    publish(spark.range(3), path)
    assert [notes.read_text() for notes in tmp_path.rglob("notes.txt")] == ["not ours"]


def test_paths_support_bare_names_and_trailing_slashes(spark, path):
    assert folders.split("table") == (".", "table")
    assert [
        publish(spark.range(row_count), f"{path}/").count() for row_count in (2, 3)
    ] == [2, 3]


def test_interrupted_write_leaves_table_readable(spark, path):
    publish(spark.range(3), path)
    with pytest.raises(PySparkException, match="disk lost"):
        publish(
            spark.range(8).where(assert_true(col("id") < 7, "disk lost").isNull()), path
        )
    assert collect_rows(spark.read.parquet(path)) == [(0,), (1,), (2,)]


@pytest.mark.parametrize("divided", [False, True])
def test_swap_interrupted_between_renames_is_rolled_back(
    spark, path, monkeypatch, divided
):
    partitioning = partition_by_date("event_time") if divided else None
    original_move = folders.move
    publish(readings(spark, (1, 1.0)), path, partitioning)

    def fail_on_staging_move(session, source, target):
        if "_draft" in source:
            raise ConnectionError("lost halfway")
        original_move(session, source, target)

    with monkeypatch.context() as patched, pytest.raises(ConnectionError):
        patched.setattr(folders, "move", fail_on_staging_move)
        upsert(readings(spark, (2, 2.0)), path, KEY, partitioning)
    assert recover_table(spark, path)
    assert collect_temperatures(spark.read.parquet(path)) == [1.0]


def test_upsert_rewrites_only_affected_partitions_and_can_empty_a_partition(
    spark, path
):
    publish(
        readings(spark, (1, 1.0), (25, 2.0), (26, 3.0), (49, 4.0)),
        path,
        partition_by_date("event_time"),
    )
    first_day_files = read_stored(
        spark, path, SCHEMA, ["event_date=2025-03-09"]
    ).inputFiles()
    upsert(
        readings(spark, (26, 30.0), (27, 40.0)),
        path,
        KEY,
        partition_by_date("event_time"),
        readings(spark, (49, None)),
    )
    assert collect_temperatures(spark.read.parquet(path)) == [1.0, 2.0, 30.0, 40.0]
    assert (
        read_stored(spark, path, SCHEMA, ["event_date=2025-03-09"]).inputFiles()
        == first_day_files
        != []
    )


def test_missing_table_reads_as_empty(spark, path):
    assert not recover_table(spark, path)
    assert (
        read_stored(spark, path, SCHEMA).collect()
        == ChangeLog(spark, path, SCHEMA).read().collect()
        == []
    )


@pytest.mark.parametrize("divided", [False, True])
def test_batch_replay_is_idempotent_and_reads_only_earlier_batches(
    spark, path, divided
):
    log = BatchLog(
        spark, path, SCHEMA, partition_by_hour("event_time") if divided else None
    )
    for batch_id in (0, 1, 1):
        log.append(readings(spark, (batch_id, 5.0 + batch_id), (3, 9.0)), batch_id)
    assert collect_temperatures(spark.read.parquet(path)) == [5.0, 6.0, 9.0, 9.0]
    assert collect_temperatures(log.read(before=1)) == [5.0, 9.0]


def test_change_log_compaction_preserves_keys_and_bounds_batches_read_and_retained(
    spark, path, next_run
):
    log = ChangeLog(spark, path, SCHEMA, KEY, compact_every=2)
    log.write(readings(spark, (0, 0.0), (1, 50.0)), 0)
    next_run()
    for batch_id in range(1, 8):
        log.write(readings(spark, (0, float(batch_id))), batch_id)
        assert collect_temperatures(log.read(before=batch_id)) == [batch_id - 1, 50.0]
    assert collect_temperatures(log.read()) == [7.0, 50.0]
    assert {Path(file).parent.name for file in log.read().inputFiles()} == {
        "batch=6",
        "batch=7",
    }
    assert folders.list_names(spark, path) == [
        f"batch={batch_id}" for batch_id in (0, 4, 5, 6, 7)
    ]


def test_materialize_steps_deletes_intermediate_results(spark):
    input_files = []

    def double_ids(df):
        input_files.extend(df.inputFiles())
        return df.withColumn("id", col("id") * 2)

    assert collect_rows(
        folders.materialize_steps(spark.range(1, 3), [double_ids] * 3, "doubled")
    ) == [(8,), (16,)]
    assert input_files
    assert not any(folders.exists(spark, file) for file in input_files)


def test_scratch_paths_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    outer_path = folders.create_scratch_path(spark, "lasting")
    with folders.scratch_scope():
        scoped_path = folders.create_scratch_path(spark, "passing")
        assert folders.exists(spark, scoped_path)
    assert (folders.exists(spark, outer_path), folders.exists(spark, scoped_path)) == (
        True,
        False,
    )
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert Path(outer_path).parent == Path(checkpoint_dir)


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        folders.create_scratch_path(
            SimpleNamespace(sparkContext=spark_context, conf={}), "blocks"
        )

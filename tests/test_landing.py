"""Test writing to and reading from the landing directory."""

import json
import re

import pytest
from pyspark.errors import PythonException

from emberline.operators.cleansing import parse_event_time
from emberline.operators.maintenance import backfill
from emberline.plans.landing import write_landing
from emberline.schemas import JSON_FIELDS, READING_COLUMNS
from emberline.sources import landing
from emberline.sources.tables import read_table
from tests.compare import assert_same_rows, collect_rows
from tests.fleet import format_device_time, time_at, make_silver


def test_export_limits_records_per_file_writes_explicit_nulls_and_round_trips(
    spark, awkward_dir, tmp_path, configure
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 33)
    silver = read_table(spark, awkward_dir, "silver_readings")
    replayed_df = write_landing(spark, awkward_dir, str(tmp_path), records_per_file=50)
    assert_same_rows(
        parse_event_time(replayed_df).drop("file_name"), silver.select(*READING_COLUMNS)
    )

    readings_by_file = {
        path.name: json.loads(path.read_text())
        for path in tmp_path.rglob("*")
        if path.is_file()
    }
    assert all(
        re.fullmatch(r"telemetry_\d+_\d+\.json", name) for name in readings_by_file
    )
    assert len(readings_by_file) == -(-silver.count() // 50)
    assert all(1 <= len(readings) <= 50 for readings in readings_by_file.values())
    assert all(
        list(reading) == list(JSON_FIELDS)
        for readings in readings_by_file.values()
        for reading in readings
    )


def test_second_export_does_not_overwrite_existing_files(spark, tmp_path):
    for temperature in (1.0, 2.0):
        landing.write_landing(
            make_silver(spark, [("a", time_at(), temperature)]), str(tmp_path)
        )
    assert collect_rows(
        landing.read_json_batches(spark, str(tmp_path)), "temperature"
    ) == [(1.0,), (2.0,)]


def test_lineage_preserves_special_characters_in_paths(spark, tmp_path):
    landing_dir = tmp_path / "zone 100%"
    landing.write_files(
        spark.createDataFrame([("a+b ü.json", "{}")], "file_name string, body string"),
        str(landing_dir),
    )
    readings = landing.read_json_batches(spark, str(landing_dir))
    assert collect_rows(readings, "_input_file_name") == [
        (f"file:{landing_dir}/a+b ü.json",)
    ]


@pytest.mark.parametrize("name", ["../outside.json", "_hidden.json"])
def test_rejects_file_names_that_ingestion_would_skip(spark, tmp_path, name):
    with pytest.raises(PythonException, match="would not find"):
        landing.write_files(
            spark.createDataFrame([(name, "{}")], "file_name string, body string"),
            str(tmp_path),
        )


def test_backfill_reads_json_and_jsonl_and_is_idempotent(spark, tmp_path):
    landing_dir = tmp_path / "zone"
    landing_dir.mkdir()
    reading = json.dumps(
        {
            "device_id": "a",
            "timestamp": format_device_time(time_at(30)),
            "temperature": 90,
            "humidity": 40,
        }
    )
    (landing_dir / "one.json").write_text(f"[{reading},\n{reading}]")
    (landing_dir / "two.jsonl").write_text(f"{reading}\n\n{{}}\n")
    files = landing.read_landed_files(spark, str(landing_dir), "*.json")
    lines = landing.read_landed_lines(spark, str(landing_dir))
    for _ in range(2):
        layers = backfill(files, lines, str(tmp_path / "lake"))
    assert [layer.count() for layer in layers] == [4, 3, 5]
    assert layers.bronze.select("_input_file_name").distinct().count() == 2

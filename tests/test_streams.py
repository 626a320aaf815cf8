"""Tests for streaming jobs across micro-batches, restarts and failures."""

import json
import os
import random
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime, timedelta
from pathlib import Path
from time import sleep
from unittest.mock import Mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, lit

from emberline import schemas
from emberline.operators.maintenance import with_seq
from emberline.operators.parsing import with_ingested_time
from emberline.operators.reports import ingested_last_hour
from emberline.operators.synthetic import (
    generate_readings_from_ticks,
    synthetic_readings,
)
from emberline.plans import sql
from emberline.plans.catalog import JOBS, get_reference_sql
from emberline.sources.landing import read_landing_stream
from emberline.sources.layers import Lake
from emberline.sources.tables import read_table, stream_table
from emberline.streaming.dashboard import DashboardLayers
from emberline.streaming.devices import (
    DeviceOutages,
    DeviceState,
    HealthChanges,
    RollingAlerts,
)
from emberline.streaming.monitor import LiveMonitor
from emberline.streaming.pipeline import (
    GoldConfig,
    append_to_lake,
    process_all_available,
    run_pipeline,
    running_pipeline,
    start_bronze,
    start_gold,
    start_silver,
)
from emberline.streaming.quality import SilverDeduplicator, QualityFunnel
from emberline.streaming.runner import append_layer, await_termination
from emberline.streaming.windows import (
    OpenWindowAlerts,
    cooling_failures_stream,
    late_data,
)
from tests.compare import assert_same_rows, collect_rows, run_sql
from tests.fleet import format_device_time, time_at, make_silver, table, write_tables


class IncrementalSource:
    """A streaming source backed by a Parquet table that is appended to one file at a time."""

    def __init__(self, spark, base_dir: Path, name: str = "silver_readings"):
        self.data_dir = str(base_dir / "feed")
        self._table = Path(self.data_dir, f"{name}.parquet")
        self._table.mkdir(parents=True)
        self.stream = stream_table(spark, self.data_dir, name)

    def add(self, rows: pa.Table) -> None:
        pq.write_table(
            rows, self._table / f"part-{len(list(self._table.iterdir()))}.parquet"
        )

    def add_readings(self, *readings: tuple) -> None:
        columns = ("device_id", "event_time", "temperature")
        self.add(
            table(
                "silver_readings",
                (dict(zip(columns, row, strict=False)) for row in readings),
            )
        )


def split_into_thirds(
    data_dir: str, name: str, sort_columns: list[str] | None
) -> list[pa.Table]:
    """Split a table into three batches, sorted by ``sort_columns`` if given and shuffled otherwise."""
    rows = pq.read_table(f"{data_dir}/{name}.parquet")
    shuffled_indices = random.Random(3).sample(range(len(rows)), len(rows))
    rows = (
        rows.sort_by([(column, "ascending") for column in sort_columns])
        if sort_columns
        else rows.take(shuffled_indices)
    )
    batch_size = -(-len(rows) // 3)
    return [rows.slice(start, batch_size) for start in range(0, len(rows), batch_size)]


def run_with_crash_recovery(
    spark, processor_type, batches, source: IncrementalSource, base_dir: str
):
    """Restart the query for each batch. The second batch fails after writing but before committing, and is replayed."""

    class CrashingProcessor(processor_type):
        def apply(self, batch, batch_id):
            super().apply(batch, batch_id)
            raise ConnectionError("lost before the commit")

    for index, rows in enumerate(batches):
        source.add(rows)
        if index == 1:
            with pytest.raises(StreamingQueryException, match="lost before the commit"):
                await_termination(
                    CrashingProcessor(spark, base_dir).start(source.stream)
                )
        await_termination(processor_type(spark, base_dir).start(source.stream))
    return processor_type(spark, base_dir)


@pytest.mark.parametrize(
    ("keeper_type", "source", "order", "job"),
    [
        (RollingAlerts, "silver_readings", ["seq"], "rolling_alerts_stream"),
        (HealthChanges, "silver_readings", ["seq"], "health_changes_stream"),
        (DeviceState, "silver_readings", None, "device_state_stream"),
        (DeviceOutages, "silver_readings", None, "device_silence_stream"),
        (SilverDeduplicator, "bronze_readings", ["seq"], "silver_dedup_stream"),
        (QualityFunnel, "bronze_readings", None, "quality_funnel_stream"),
    ],
)
def test_results_match_reference_after_restarts_and_replay(
    spark, awkward_dir, tmp_path, keeper_type, source, order, job
):
    batches = split_into_thirds(awkward_dir, source, order)
    processor = run_with_crash_recovery(
        spark,
        keeper_type,
        batches,
        IncrementalSource(spark, tmp_path, source),
        str(tmp_path / "out"),
    )
    assert_same_rows(processor.read(), run_sql(awkward_dir, get_reference_sql(job)))


@pytest.mark.parametrize(
    ("keeper_type", "job"),
    [
        (RollingAlerts, "rolling_alerts_stream"),
        (HealthChanges, "health_changes_stream"),
    ],
)
def test_state_persists_across_batches_when_hot_keys_are_split(
    spark, awkward_dir, tmp_path, hot_keys, keeper_type, job
):
    feed = IncrementalSource(spark, tmp_path)
    processor = keeper_type(spark, str(tmp_path / "out"))
    for batch in split_into_thirds(awkward_dir, "silver_readings", ["seq"]):
        feed.add(batch)
        await_termination(processor.start(feed.stream))
    assert_same_rows(processor.read(), run_sql(awkward_dir, get_reference_sql(job)))


def test_monitor_preserves_counters_and_bounded_history_across_restarts(
    spark, awkward_dir, tmp_path
):
    batches = split_into_thirds(
        awkward_dir, "landing_files", ["landed_time", "file_name"]
    )
    feed = IncrementalSource(spark, tmp_path, "landing_files")
    monitor = run_with_crash_recovery(
        spark, LiveMonitor, batches, feed, str(tmp_path / "out")
    )

    cards = monitor.read_cards(read_table(spark, awkward_dir, "device_roster"))
    assert_same_rows(
        cards, run_sql(awkward_dir, get_reference_sql("live_monitor_stream"))
    )
    counters_sql = f"""
        SELECT (SELECT count(*) FROM landing_files) AS files, count(*) AS raw_rows,
               count(*) FILTER ({sql.IS_CLEAN}) AS clean_rows, raw_rows - clean_rows AS filtered_rows
        FROM {sql.FILE_READINGS}"""
    assert_same_rows(
        monitor.read_counters().drop("alerts"), run_sql(awkward_dir, counters_sql)
    )
    alert_count, max_history_size = (
        monitor.devices.read()
        .selectExpr("sum(alert_readings)", "max(size(history))")
        .first()
    )
    assert (monitor.read_counters().first().alerts, max_history_size) == (
        alert_count,
        15,
    )


def test_dashboard_gold_matches_full_rebuild_after_replay(spark, awkward_dir, tmp_path):
    batches = split_into_thirds(awkward_dir, "bronze_readings", None)
    feed = IncrementalSource(spark, tmp_path, "bronze_readings")
    panels = run_with_crash_recovery(
        spark, DashboardLayers, batches, feed, str(tmp_path / "out")
    ).refresh()
    assert_same_rows(
        spark.table("iot_gold_view"),
        run_sql(awkward_dir, f"FROM {sql.gold(sql.sliding_windows_sql(sql.silver()))}"),
    )
    for name in ("file_audit", "critical_windows", "ingested_last_hour"):
        assert_same_rows(
            panels[name], run_sql(awkward_dir, get_reference_sql(name)), ordered=True
        )


@pytest.mark.parametrize(
    ("job", "source"),
    [
        ("silver_cleanse_stream", "bronze_readings"),
        ("device_limit_alerts_stream", "silver_readings"),
    ],
)
def test_job_resumes_from_existing_output_directory(
    spark, awkward_dir, tmp_path, job, source
):
    feed = IncrementalSource(spark, tmp_path, source)
    Path(feed.data_dir, "device_roster.parquet").symlink_to(
        Path(awkward_dir, "device_roster.parquet")
    )
    for batch in split_into_thirds(awkward_dir, source, None):
        feed.add(batch)
        result = JOBS[job](spark, feed.data_dir, str(tmp_path / "out"))
    assert_same_rows(result, run_sql(awkward_dir, get_reference_sql(job)))


def test_outage_opens_immediately_closes_on_resume_and_is_retracted_by_late_data(
    spark, tmp_path
):
    feed = IncrementalSource(spark, tmp_path)
    outages = DeviceOutages(spark, str(tmp_path / "out"))

    def run_batch(*readings):
        feed.add_readings(*readings)
        await_termination(outages.start(feed.stream))
        return collect_rows(outages.read())

    assert run_batch(("a", time_at(-5)), ("b", time_at(5))) == []
    assert run_batch(("b", time_at(6))) == [("a", time_at(-5), None)]
    assert run_batch(("a", time_at(10))) == [("a", time_at(-5), time_at(10))]
    assert run_batch(("a", time_at(2))) == []


def test_alert_is_published_for_open_window_and_updated_until_it_closes(
    spark, tmp_path
):
    feed = IncrementalSource(spark, tmp_path)
    alerts = OpenWindowAlerts(spark, str(tmp_path / "out"))

    def run_batch(*readings):
        if readings:
            feed.add_readings(*readings)
        await_termination(alerts.start(feed.stream))
        return collect_rows(alerts.read(), "avg_temperature", "is_closed")

    assert run_batch(("a", time_at(0, 10), 90.0)) == [(90.0, False)] * 5
    assert (
        run_batch(("a", time_at(0, 20), 20.0), ("b", time_at(12), 20.0))
        == [(55.0, False)] * 3 + [(55.0, True)] * 2
    )
    assert run_batch() == [(55.0, False)] * 3 + [(55.0, True)] * 2


def test_incident_extends_across_restarts_and_is_closed_by_normal_readings(
    spark, tmp_path
):
    feed = IncrementalSource(spark, tmp_path)

    def run_batch(*readings):
        feed.add_readings(*readings)
        return collect_rows(
            JOBS["overheat_incidents_stream"](
                spark, feed.data_dir, str(tmp_path / "out")
            )
        )

    assert run_batch(("a", time_at(0), 90.0), ("b", time_at(18), 20.0)) == []
    assert run_batch(("a", time_at(9), 95.0), ("b", time_at(28, 59), 20.0)) == []
    assert run_batch(("b", time_at(29), 20.0)) == [
        ("a", time_at(-4), time_at(14), 10, 2, 95.0)
    ]


def write_landing_file(lake: Lake, name: str, *times_and_temperatures: tuple) -> None:
    readings = [
        {
            "device_id": "a",
            "timestamp": format_device_time(time),
            "temperature": temperature,
            "humidity": 50,
        }
        for time, temperature in times_and_temperatures
    ]
    staging_path = Path(lake.landing, f".{name}")
    staging_path.parent.mkdir(exist_ok=True)
    staging_path.write_text(json.dumps(readings, indent=2))
    staging_path.rename(staging_path.with_name(name))


def test_late_readings_update_only_open_windows_without_duplicate_writes(
    spark, tmp_path
):
    lake = Lake(str(tmp_path))

    def collect_gold():
        return collect_rows(lake.snapshot(spark).gold, "window_end", "avg_temperature")

    write_landing_file(
        lake,
        "first.json",
        (time_at(0, 30), 10),
        (time_at(18, 30), 20),
        (time_at(30), 30),
    )
    run_pipeline(spark, lake)
    closed_windows = [(time_at(end), 10.0) for end in range(1, 6)] + [
        (time_at(19), 20.0),
        (time_at(20), 20.0),
    ]
    assert collect_gold() == closed_windows

    write_landing_file(
        lake, "second.json", (time_at(1), 99), (time_at(17, 30), 40), (time_at(50), 50)
    )
    await_termination(start_bronze(spark, lake))
    await_termination(start_silver(spark, lake))
    progress = await_termination(start_gold(spark, lake)).recentProgress
    second_batch = lake.snapshot(spark).silver.where(
        col("_input_file_name").endswith("second.json")
    )
    assert collect_rows(late_data(second_batch, lit(time_at(20)))) == [
        (3, 1, 1, 5 + 3, time_at(40))
    ]
    assert (
        sum(
            state.numRowsDroppedByWatermark
            for batch in progress
            for state in batch.stateOperators
        )
        == 5 + 3
    )
    closed_windows += [
        (time_at(21), 30.0),
        (time_at(22), 30.0),
        (time_at(23), 20.0),
    ] + [(time_at(end), 30.0) for end in range(31, 36)]
    assert collect_gold() == closed_windows

    run_pipeline(spark, lake)
    assert collect_gold() == closed_windows
    silver_with_seq = with_seq(lake.snapshot(spark).silver)
    assert collect_rows(silver_with_seq, "seq", "temperature") == list(
        enumerate([10.0, 20.0, 30.0, 99.0, 40.0, 50.0], 1)
    )


def test_snapshots_of_running_streams_are_isolated_from_later_writes(spark, tmp_path):
    lake = Lake(str(tmp_path))
    with running_pipeline(spark, lake, timedelta(milliseconds=100)) as queries:
        snapshots = [lake.snapshot(spark)]
        for index, time in enumerate((time_at(0), time_at(60))):
            write_landing_file(lake, f"{index}.json", (time, 90))
            process_all_available(queries)
            snapshots.append(lake.snapshot(spark))
    assert not any(query.isActive for query in queries)
    assert [[layer.count() for layer in layers] for layers in snapshots] == [
        [0, 0, 0],
        [1, 1, 0],
        [2, 2, 5],
    ]


def test_uncommitted_files_are_invisible_to_readers_and_downstream_layer(
    spark, tmp_path
):
    lake = Lake(str(tmp_path))
    write_landing_file(lake, "first.json", (time_at(0), 20))
    await_termination(start_bronze(spark, lake))
    (committed_file,) = Path(lake.table("bronze")).glob("*/*.parquet")
    committed_file.with_name("left-by-a-lost-executor.parquet").write_bytes(
        committed_file.read_bytes()
    )
    await_termination(start_silver(spark, lake))
    assert spark.read.schema(schemas.BRONZE).parquet(lake.table("bronze")).count() == 1
    assert spark.read.schema(schemas.SILVER).parquet(lake.table("silver")).count() == 1


def test_continuous_job_reports_monotonic_row_counts_and_processes_all_readings(
    spark, awkward_dir
):
    progress = JOBS["landing_to_gold_continuous"](
        spark, awkward_dir, wave=timedelta(days=1)
    )
    expected = run_sql(
        awkward_dir, get_reference_sql("landing_to_gold_restart")
    ).drop_columns("delivery_date")
    row_counts = progress.where("caught_up").selectExpr(
        "bronze_rows", "silver_rows", "trend_rows AS gold_rows", "critical_rows"
    )
    assert_same_rows(row_counts, expected)
    sorted_rows = collect_rows(
        progress, "wave_start", "caught_up", "bronze_rows", "silver_rows", "trend_rows"
    )
    assert len(sorted_rows) == 2 * len(expected)
    assert all(list(counts) == sorted(counts) for counts in list(zip(*sorted_rows))[2:])
    assert spark.streams.active == []


def test_last_hour_count_spans_midnight_and_prunes_older_partitions(spark, tmp_path):
    lake = Lake(str(tmp_path / "lake"))
    feed = IncrementalSource(spark, tmp_path, "bronze_readings")
    midnight = datetime(2025, 3, 8, tzinfo=UTC)
    times = (
        midnight + timedelta(minutes=minutes) for minutes in (-3000, -50, -10, 10, 30)
    )
    feed.add(table("bronze_readings", ({"_ingested_time": time} for time in times)))
    await_termination(
        append_to_lake(
            lake, "bronze", stream_table(spark, feed.data_dir, "bronze_readings")
        )
    )
    bronze = spark.read.parquet(lake.table("bronze"))
    # Deliberately corrupt the file so that the scan fails unless its partition is pruned.
    (oldest_file,) = Path(lake.table("bronze")).glob(
        "ingestion_date=2025-03-05/*.parquet"
    )
    oldest_file.write_bytes(bytes(oldest_file.stat().st_size))
    assert (
        ingested_last_hour(bronze, midnight + timedelta(minutes=20))
        .first()
        .record_count
        == 2
    )


def test_existing_unpartitioned_bronze_table_retains_all_rows(spark, tmp_path):
    lake = Lake(str(tmp_path))
    write_landing_file(lake, "first.json", (time_at(0), 20))
    readings = with_ingested_time(read_landing_stream(spark, lake.landing))
    await_termination(
        append_layer(readings, lake.table("bronze"), lake.checkpoint("bronze"))
    )
    write_landing_file(lake, "second.json", (time_at(1), 21))
    run_pipeline(spark, lake)
    bronze, silver, _ = lake.snapshot(spark)
    assert (
        silver.count()
        == ingested_last_hour(bronze, datetime.now(UTC)).first().record_count
        == 2
    )


def test_pipeline_supports_orc_format_and_one_file_per_batch(spark, tmp_path):
    lake = Lake(str(tmp_path), table_format="orc")
    write_landing_file(lake, "newer.json", (time_at(60), 20))
    write_landing_file(lake, "older.json", (time_at(0), 90))
    assert (
        len(
            await_termination(
                start_bronze(spark, lake, files_per_batch=1)
            ).recentProgress
        )
        == 2
    )
    run_pipeline(spark, lake)
    assert [layer.count() for layer in lake.snapshot(spark)] == [2, 2, 5]
    assert {path.parent.name for path in tmp_path.glob("gold/*/*.orc")} == {
        "event_date=2025-03-08",
        "event_date=2025-03-09",
    }


def test_streaming_generator_matches_batch_generator(spark, awkward_dir, tmp_path):
    roster = read_table(spark, awkward_dir, "device_roster")
    lake = Lake(str(tmp_path))
    ticks = (
        spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 200).load()
    )
    await_termination(
        append_to_lake(lake, "feed", generate_readings_from_ticks(ticks, roster))
    )
    streamed_readings = spark.read.parquet(lake.table("feed"))
    assert_same_rows(
        streamed_readings.drop("event_time"),
        synthetic_readings(roster, 200).drop("event_time"),
    )


def test_json_lines_stream_splits_large_file_across_tasks(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", 20)
    lake = Lake(str(tmp_path), framing="lines")
    Path(lake.landing).mkdir()
    # One line is deliberately truncated for this test.
    Path(lake.landing, "first.jsonl").write_text(
        '{"device_id": "a"}\r\n\n{"device_id": \n{"device_id": "b"}\n'
    )
    await_termination(start_bronze(spark, lake))
    bronze = spark.read.parquet(lake.table("bronze"))
    assert collect_rows(bronze, "device_id") == [("a",), ("b",), (None,)]
    assert len(bronze.inputFiles()) > 1


def test_upsert_handles_min_and_max_timestamps(spark, tmp_path):
    times = ["0001-01-01T00:00:00.000Z", "9999-12-31T23:59:59.999Z"]
    batch = spark.createDataFrame(
        table("bronze_readings", ({"event_time": time} for time in times))
    )
    layers = DashboardLayers(spark, str(tmp_path))
    for batch_id in range(2):
        layers.apply(batch, batch_id)
    layers.refresh()
    assert (
        spark.table("iot_silver_view").count(),
        spark.table("iot_gold_view").count(),
    ) == (4, 10)


def test_max_ahead_prevents_future_timestamps_from_advancing_watermark(spark, tmp_path):
    lake = Lake(str(tmp_path))
    config = GoldConfig(threshold=50.0, max_ahead=timedelta(minutes=10))
    write_landing_file(lake, "first.json", (time_at(hours=24 * 365 * 200), 20))
    run_pipeline(spark, lake, rules=config)
    write_landing_file(lake, "second.json", (time_at(0), 60), (time_at(60), 20))
    run_pipeline(spark, lake, rules=config)
    layers = lake.snapshot(spark)
    assert layers.silver.count() == 3
    assert collect_rows(layers.gold, "window_end", "alert_status") == [
        (time_at(end), "CRITICAL") for end in range(1, 6)
    ]


@pytest.mark.parametrize("files", [1, 7])
def test_dropped_readings_are_counted_per_delivery_regardless_of_partitioning(
    spark, tmp_path, files
):
    arrivals = [
        (time_at(30), time_at(30)),
        (time_at(17), time_at(hours=24)),
        (time_at(20), time_at(hours=24)),
        *[(time_at(3), time_at(hours=24))] * 1000,
    ]
    rows = [{"event_time": t, "_ingested_time": i} for t, i in arrivals]
    feed = IncrementalSource(spark, tmp_path)
    for file_index in range(files):
        feed.add(table("silver_readings", rows[file_index::files]))
    JOBS["gold_late_data_stream"](spark, feed.data_dir, str(tmp_path / "out"))
    report = spark.read.parquet(str(tmp_path / "out" / "late_data"))
    assert collect_rows(
        report,
        "delivery_date",
        "readings",
        "partly_dropped",
        "wholly_dropped",
        "dropped_updates",
    ) == [
        (time_at().date(), 1, 0, 0, 0),
        (time_at(hours=24).date(), 1002, 1, 1000, 5003),
    ]


def test_start_rejects_tables_without_checkpoint_to_avoid_skipping_batches(
    spark, tmp_path
):
    state = DeviceState(spark, str(tmp_path / "out"))
    state.apply(state.prepare(make_silver(spark, [("a", time_at(), 20.0)])), 5)
    with pytest.raises(FileNotFoundError, match="without their checkpoint"):
        state.start(IncrementalSource(spark, tmp_path).stream)


def test_replay_completes_batch_that_failed_between_log_and_state_writes(
    spark, tmp_path, monkeypatch
):
    feed = IncrementalSource(spark, tmp_path)
    alerts = RollingAlerts(spark, str(tmp_path / "out"))
    feed.add_readings(("a", time_at(0), 90.0))
    with monkeypatch.context() as patch:
        patch.setattr(
            type(alerts.memory),
            "write",
            Mock(side_effect=ConnectionError("lost halfway")),
        )
        with pytest.raises(StreamingQueryException, match="lost halfway"):
            await_termination(alerts.start(feed.stream))
    feed.add_readings(("a", time_at(1), 20.0))
    await_termination(alerts.start(feed.stream))
    assert collect_rows(alerts.read(), "window_end", "avg_temperature") == [
        (time_at(0), 90.0),
        (time_at(1), 55.0),
    ]


def test_file_with_old_modification_time_is_ingested_exactly_once(spark, tmp_path):
    lake = Lake(str(tmp_path))
    write_landing_file(lake, "today.json", (time_at(0), 20))
    run_pipeline(spark, lake, ["bronze"])
    write_landing_file(lake, "restored.json", (time_at(1), 21))
    restored_file = Path(lake.landing, "restored.json")
    os.utime(
        restored_file,
        (0, restored_file.stat().st_mtime - timedelta(days=30).total_seconds()),
    )
    for _ in range(2):
        run_pipeline(spark, lake, ["bronze"])
    assert collect_rows(spark.read.parquet(lake.table("bronze")), "temperature") == [
        (20.0,),
        (21.0,),
    ]


def test_backlog_is_one_batch_per_layer_and_concurrent_gold_matches_sequential(
    spark, tmp_path
):
    sequential_lake = Lake(str(tmp_path / "in-turn"))
    concurrent_lake = Lake(str(tmp_path / "side-by-side"))
    for lake in (sequential_lake, concurrent_lake):
        Path(lake.base_dir).mkdir()
        for age_hours in range(8):
            write_landing_file(
                lake, f"{age_hours}.json", (time_at(hours=-age_hours), 90)
            )
    run_pipeline(spark, sequential_lake)
    with running_pipeline(
        spark, concurrent_lake, timedelta(milliseconds=100)
    ) as queries:
        process_all_available(queries)
        assert [
            [b.numInputRows for b in query.recentProgress if b.numInputRows]
            for query in queries
        ] == [[8]] * 3
    assert sequential_lake.snapshot(spark).gold.count() == 35
    assert_same_rows(
        concurrent_lake.snapshot(spark).gold, sequential_lake.snapshot(spark).gold
    )


def test_snapshots_are_consistent_while_batches_are_in_flight(spark, tmp_path):
    lake = Lake(str(tmp_path))
    num_files = 12
    snapshots = []

    def produce_files(queries):
        for index in range(num_files):
            write_landing_file(
                lake,
                f"{index}.json",
                *((time_at(30 * index, second), 90) for second in range(5)),
            )
            sleep(0.15)
        process_all_available(queries)

    with running_pipeline(
        spark, lake, timedelta(milliseconds=50)
    ) as queries, ThreadPoolExecutor(1) as pool:
        producer = pool.submit(produce_files, queries)
        while not producer.done():
            if any(query.status["isDataAvailable"] for query in queries):
                snapshots.append(lake.snapshot(spark))
            sleep(0.2)
        producer.result()
    assert snapshots

    row_counts = []
    for bronze, silver, gold in [*snapshots, lake.snapshot(spark)]:
        bronze_counts, silver_counts = (
            Counter(collect_rows(layer, "_input_file_name"))
            for layer in (bronze, silver)
        )
        assert {*bronze_counts.values(), *silver_counts.values()} <= {5}
        assert silver_counts <= bronze_counts
        row_counts.append((bronze_counts.total(), silver_counts.total(), gold.count()))
    assert all(list(counts) == sorted(counts) for counts in zip(*row_counts))
    assert row_counts[-1] == (5 * num_files, 5 * num_files, 5 * (num_files - 1))


@pytest.mark.parametrize(
    ("keeper_type", "state"),
    [
        (RollingAlerts, "memory"),
        (HealthChanges, "memory"),
        (DeviceState, "state"),
        (DeviceOutages, "devices"),
    ],
)
def test_state_is_written_only_for_devices_in_batch(
    spark, tmp_path, keeper_type, state
):
    processor = keeper_type(spark, str(tmp_path))
    processor.apply(
        processor.prepare(
            make_silver(spark, [(f"d{n}", time_at(), 20.0) for n in range(500)])
        ),
        0,
    )
    processor.apply(
        processor.prepare(make_silver(spark, [("d7", time_at(1), 90.0)])), 1
    )
    assert collect_rows(
        spark.read.parquet(str(tmp_path / state / "batch=1")), "device_id"
    ) == [("d7",)]


@pytest.mark.parametrize(
    "keeper_type", [DashboardLayers, SilverDeduplicator, DeviceOutages]
)
def test_batch_does_not_read_unrelated_date_partitions(spark, tmp_path, keeper_type):
    processor = keeper_type(spark, str(tmp_path))
    source_layer = "silver" if keeper_type is DeviceOutages else "bronze"

    def apply_batch(batch_id, *times):
        rows = (
            {
                "event_time": (
                    time if source_layer == "silver" else format_device_time(time)
                )
            }
            for time in times
        )
        processor.apply(
            processor.prepare(
                spark.createDataFrame(table(f"{source_layer}_readings", rows))
            ),
            batch_id,
        )

    apply_batch(
        0, time_at(hours=1), time_at(hours=2), time_at(hours=100), time_at(hours=101)
    )
    old_files = list(tmp_path.glob("*/*=2025-03-09*/**/*.parquet"))
    assert old_files
    # Deliberately corrupt the files so that any attempt to read them fails.
    for path in old_files:
        path.write_bytes(b"unreadable")
    apply_batch(1, time_at(hours=100.5), time_at(hours=102))


def test_late_readings_split_outages_of_any_length(spark, tmp_path):
    outages = DeviceOutages(spark, str(tmp_path))
    times = []
    for batch_id, hours in enumerate(
        [(0, 20, 30, 200, 201), (22, 100), (-50, 110, 300)]
    ):
        times = sorted([*times, *(time_at(hours=hour) for hour in hours)])
        outages.apply(
            outages.prepare(
                make_silver(spark, [("a", time_at(hours=hour)) for hour in hours])
            ),
            batch_id,
        )
        assert collect_rows(outages.read(), "last_seen", "resumed_at") == list(
            zip(times, times[1:])
        )


def test_cooling_failure_requires_sensor_majority_and_is_emitted_on_window_close(
    spark, tmp_path
):
    feed = IncrementalSource(spark, tmp_path)
    roster = [
        {"device_id": device_id, "site": "room", "temperature_limit": 30.0}
        for device_id in "abcd"
    ]
    pq.write_table(
        table("device_roster", roster), Path(feed.data_dir, "device_roster.parquet")
    )

    def run_batch(*readings):
        feed.add_readings(*readings)
        failures = JOBS["site_cooling_failure_stream"](
            spark, feed.data_dir, str(tmp_path / "out")
        )
        return collect_rows(
            failures,
            "window_end",
            "reporting_devices",
            "hot_devices",
            "max_temperature",
        )

    assert (
        run_batch(
            ("a", time_at(0), 35.0),
            ("a", time_at(0), 36.0),
            ("c", time_at(0), 20.0),
            ("d", time_at(0), None),
        )
        == []
    )
    assert run_batch(
        ("b", time_at(0), 31.0),
        ("d", time_at(2), 30.0),
        ("unlisted", time_at(11), None),
    ) == [(time_at(1), 3, 2, 36.0)]
    assert run_batch(("unlisted", time_at(60), 20.0)) == [
        (time_at(1), 3, 2, 36.0),
        (time_at(2), 3, 2, 36.0),
    ]


def test_closed_windows_are_not_broadcast_in_roster_join(
    spark, tmp_path, configure, capsys
):
    configure("spark.sql.autoBroadcastJoinThreshold", 100)
    feed = IncrementalSource(spark, tmp_path)
    feed.add_readings(
        *((device_id, time_at(0), 90.0) for device_id in "abcde"),
        ("a", time_at(60), 20.0),
    )
    sites = [
        {"device_id": device_id, "site": site}
        for device_id, site in {"a": "room", "b": "room", "c": None}.items()
    ]
    roster = read_table(
        spark, write_tables(tmp_path, device_roster=sites), "device_roster"
    )
    alerts_path = str(tmp_path / "alerts")
    await_termination(
        append_layer(
            cooling_failures_stream(feed.stream, roster),
            alerts_path,
            str(tmp_path / "checkpoint"),
        )
    ).explain()
    plan = capsys.readouterr().out
    assert "StateStoreSave" in plan
    assert "Broadcast" not in plan
    assert (
        collect_rows(
            spark.read.parquet(alerts_path), "site", "reporting_devices", "hot_devices"
        )
        == [("room", 2, 2)] * 5
    )


def test_scheduled_run_checkpoints_state_as_snapshots_without_changelogs(
    spark, tmp_path
):
    readings = [
        {"event_time": time_at(hours=hours), "_ingested_time": time_at(hours=hours)}
        for hours in (0, 24)
    ]
    gold = JOBS["gold_late_data_stream"](
        spark, write_tables(tmp_path, silver_readings=readings), str(tmp_path / "out")
    )
    assert collect_rows(gold, "window_end") == [(time_at(end),) for end in range(1, 6)]
    assert list(tmp_path.rglob("4.zip"))
    assert not list(tmp_path.rglob("*.changelog"))

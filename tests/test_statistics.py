"""Tests for jobs without reference SQL, using brute-force implementations or documented error bounds."""

import statistics

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import desc

from emberline.models.baselines import median_slope
from emberline.operators import rollups, synthetic
from emberline.plans.catalog import JOBS
from emberline.sources.tables import read_table
from tests.compare import assert_same_rows, collect_rows, run_sql, to_pandas


def group_measurements_by_device(data_dir: str):
    silver = pd.read_parquet(f"{data_dir}/silver_readings.parquet").dropna(
        subset="temperature"
    )
    return silver.sort_values(["event_time", "seq"]).groupby("device_id")


@pytest.mark.parametrize("split", [False, True])
def test_smoothing_matches_ewma_across_blocks_and_arrow_batches(
    spark, awkward_dir, configure, request, split
):
    if split:
        request.getfixturevalue("hot_keys")
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 17)
    expected = {}
    for device, readings in group_measurements_by_device(awkward_dir):
        smoothed = readings["temperature"].iloc[0]
        for reading in readings.itertuples():
            smoothed = 0.125 * reading.temperature + 0.875 * smoothed
            expected[reading.seq, device, reading.event_time] = smoothed
    rows = collect_rows(JOBS["smoothed_temperature"](spark, awkward_dir))
    assert len(rows) == len(expected)
    assert {row[:3]: row[3] for row in rows} == pytest.approx(expected, abs=1e-11)


@pytest.mark.parametrize("folder", ["awkward_dir", "medium_dir"])
def test_clipped_baseline_matches_brute_force_sigma_clipping(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected = []
    for device, readings in group_measurements_by_device(data_dir):
        retained, passes = list(readings["temperature"]), 0
        while True:
            mean, stddev = statistics.fmean(retained), statistics.pstdev(retained)
            inliers = [
                value for value in retained if abs(value - mean) <= 2 * stddev + 1e-6
            ]
            if len(inliers) == len(retained):
                break
            retained, passes = inliers, passes + 1
        stats = (pytest.approx(mean, abs=1e-9), pytest.approx(stddev, abs=1e-9))
        expected.append(
            (device, *stats, len(retained), len(readings) - len(retained), passes)
        )
    assert collect_rows(JOBS["clipped_baseline"](spark, data_dir)) == expected


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    st.integers(1025, 1100),
    st.sampled_from([0.0, 0.001, -0.05]),
    st.sampled_from([0.0, 0.05, 3.0]),
)
def test_median_slope_of_long_series_matches_brute_force_theil_sen(size, drift, noise):
    rng = np.random.default_rng(size)
    hours = 480_000 + np.cumsum(rng.integers(1, 5, size)).astype(float)
    levels = np.round(20 + drift * (hours - hours[0]) + rng.normal(0, noise, size), 1)
    i, j = np.triu_indices(size, 1)
    expected = np.median((levels[j] - levels[i]) / (hours[j] - hours[i]))
    assert median_slope(hours, levels) == pytest.approx(expected, abs=1e-12)


@pytest.mark.parametrize("folder", ["awkward_dir", "medium_dir"])
def test_approx_quantiles_are_observed_values_within_rank_error_bound(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    estimates = to_pandas(
        JOBS["approx_temperature_quantiles"](spark, data_dir)
    ).set_index("device_id")
    temperatures_by_device = group_measurements_by_device(data_dir)["temperature"]
    assert (
        estimates["reading_count"].to_dict() == temperatures_by_device.size().to_dict()
    )
    for device, temperatures in temperatures_by_device:
        for column, quantile in (("p50", 0.5), ("p95", 0.95), ("p99", 0.99)):
            estimate = estimates.loc[device, column]
            assert estimate in temperatures.to_numpy()
            assert (temperatures < estimate).mean() <= quantile + 0.002
            assert (temperatures <= estimate).mean() >= quantile - 0.002


def test_sketches_are_exact_at_low_cardinality_including_empty_id(spark, awkward_dir):
    exact_counts_sql = """
        SELECT grain, period_start, count(*) AS record_count, count(DISTINCT device_id) AS approx_devices,
               count(DISTINCT _input_file_name) AS approx_files
        FROM (SELECT *, unnest(['hour', 'day', 'all']) AS grain,
                     unnest([date_trunc('hour', _ingested_time), date_trunc('day', _ingested_time)]) AS period_start
              FROM bronze_readings)
        GROUP BY ALL"""
    assert_same_rows(
        JOBS["approx_active_devices"](spark, awkward_dir),
        run_sql(awkward_dir, exact_counts_sql),
    )


def test_merged_sketches_are_within_five_percent_at_high_cardinality(spark):
    bronze = spark.range(480_000).selectExpr(
        "string(id % 150000) AS device_id",
        "string(id div 5) AS _input_file_name",
        "timestamp_seconds(id div 10000 * 3600) AS _ingested_time",
    )
    exact_counts = {
        "hour": (10_000, 2_000),
        "day": (150_000, 48_000),
        "all": (150_000, 96_000),
    }
    estimates = rollups.approx_active_devices(rollups.hourly_sketches(bronze)).collect()
    assert len(estimates) == 48 + 2 + 1
    for row in estimates:
        assert (row.approx_devices, row.approx_files) == pytest.approx(
            exact_counts[row.grain], rel=0.05
        )


def test_layer_preview_returns_ten_source_rows(spark, awkward_dir):
    preview_rows = collect_rows(JOBS["layer_preview"](spark, awkward_dir))
    assert len(set(preview_rows)) == 10
    assert set(preview_rows) <= set(
        collect_rows(read_table(spark, awkward_dir, "silver_readings"))
    )


def assert_uniform(values: pd.Series, low: float, high: float) -> None:
    assert values.between(low, high).all()
    assert (values == values.round(2)).all()
    assert (
        abs(values.mean() - (low + high) / 2)
        < 6 * (high - low) / (12 * len(values)) ** 0.5
    )


def assert_proportion(mask: pd.Series, probability: float) -> None:
    assert (
        abs(mask.mean() - probability)
        < 6 * (probability * (1 - probability) / len(mask)) ** 0.5
    )


def test_synthetic_readings_follow_expected_distribution(spark, medium_dir):
    roster = pd.read_parquet(f"{medium_dir}/device_roster.parquet")["device_id"]
    generated = (
        to_pandas(JOBS["synthetic_readings"](spark, medium_dir))
        .set_index("reading_no")
        .sort_index()
    )
    assert list(generated.index) == list(range(1000 * len(roster)))
    assert generated["event_time"][61_001] == "2025-01-01T00:01:01.001Z"
    is_warning = generated["status"] == "WARNING"
    assert_proportion(is_warning, 0.05)
    assert_proportion(generated["humidity"].isna(), 0.03)
    assert_proportion(generated["humidity"][is_warning].isna(), 0.03)
    assert_uniform(generated["temperature"][is_warning], 80, 95)
    assert_uniform(generated["temperature"][~is_warning], 18, 32)
    assert_uniform(generated["humidity"].dropna(), 35, 65)
    for device in roster:
        assert_proportion(generated["device_id"] == device, 1 / len(roster))


def test_same_seed_generates_same_readings_regardless_of_partitioning(
    spark, awkward_dir, request
):
    roster = read_table(spark, awkward_dir, "device_roster")
    baseline = collect_rows(synthetic.synthetic_readings(roster, 500, seed=4))
    request.getfixturevalue("hot_keys")
    assert (
        collect_rows(
            synthetic.synthetic_readings(roster.orderBy(desc("device_id")), 500, seed=4)
        )
        == baseline
    )
    assert collect_rows(synthetic.synthetic_readings(roster, 500, seed=5)) != baseline


def test_faults_are_injected_only_into_selected_readings(spark, medium_dir):
    actual = (
        to_pandas(JOBS["inject_faults"](spark, medium_dir))
        .set_index("seq")
        .sort_index()
    )
    expected = (
        pd.read_parquet(f"{medium_dir}/bronze_readings.parquet")
        .set_index("seq")
        .sort_index()[actual.columns]
    )
    is_overheated = expected.index % 20 == 0
    assert_uniform(actual["temperature"][is_overheated], 80, 95)
    expected.loc[is_overheated, "temperature"] = actual["temperature"]
    expected.loc[is_overheated, "status"] = "WARNING"
    expected.loc[expected.index % 33 == 0, "humidity"] = None
    pd.testing.assert_frame_equal(actual, expected, check_exact=True)

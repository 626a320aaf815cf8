"""Tests for model holdout accuracy, absence of future data leakage, and reproducibility."""

import math
import random
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, when

from emberline.models import risk
from emberline.models.change_points import temperature_change_points
from emberline.models.clusters import device_behaviour_clusters
from emberline.models.forecast import temperature_forecast
from emberline.models.holdout import holdout_cutoff
from emberline.models.humidity import HumidityModel
from emberline.plans.catalog import JOBS
from emberline.sources.tables import read_table
from tests.compare import assert_same_rows, collect_rows, run_sql, to_pandas
from tests.fleet import time_at, make_silver

CUTOFF_SQL = "(SELECT max(event_time) - INTERVAL 24 HOUR FROM silver_readings)"
LABELLED_SQL = """(
    SELECT *, EXISTS (
        FROM silver_readings AS later
        WHERE later.device_id = own.device_id AND later.temperature > 80
              AND later.event_time > own.event_time AND later.event_time <= own.event_time + INTERVAL 5 MINUTE
    ) AS overheats_soon
    FROM silver_readings AS own WHERE temperature <= 80)"""
INTERVAL_MEANS_SQL = f"""
    WITH means AS (
        SELECT device_id, time_bucket(INTERVAL 5 MINUTE, event_time) AS interval_start, avg(temperature) AS mean
        FROM silver_readings WHERE temperature BETWEEN -50 AND 150 GROUP BY ALL)
    SELECT device_id, own.interval_start, own.mean AS actual_mean, earlier.mean AS previous_mean
    FROM means AS own JOIN means AS earlier USING (device_id)
    WHERE earlier.interval_start = own.interval_start - INTERVAL 5 MINUTE AND own.interval_start >= {CUTOFF_SQL}"""


@pytest.fixture(scope="module")
def silver(spark, medium_dir):
    return read_table(spark, medium_dir, "silver_readings")


def perturb_future_readings(silver, start_time):
    """Perturb temperatures at or after ``start_time`` and repartition the result."""
    perturbed = when(
        col("event_time") >= start_time, 100 - col("temperature")
    ).otherwise(col("temperature"))
    return silver.withColumn("temperature", perturbed).repartition(7)


def test_risk_labels_match_five_minute_lookahead_sql(spark, awkward_dir, hot_keys):
    examples = risk.risk_examples(read_table(spark, awkward_dir, "silver_readings"))
    expected = run_sql(awkward_dir, f"SELECT seq, overheats_soon FROM {LABELLED_SQL}")
    assert_same_rows(examples.select("seq", "overheats_soon"), expected)


def test_risk_model_beats_base_rate_without_data_leakage(
    spark, medium_dir, silver, tmp_path
):
    scored = JOBS["overheat_risk_model"](spark, medium_dir)
    holdout_sql = f"SELECT seq, device_id, overheats_soon FROM {LABELLED_SQL} WHERE event_time >= {CUTOFF_SQL}"
    assert_same_rows(scored.drop("risk"), run_sql(medium_dir, holdout_sql))
    base_rate_sql = f"SELECT avg(overheats_soon::INT) FROM {LABELLED_SQL} WHERE event_time < {CUTOFF_SQL} - INTERVAL 5 MINUTE"
    base_rate = run_sql(medium_dir, base_rate_sql)[0][0].as_py()
    rows = to_pandas(scored)
    assert rows["risk"].between(0, 1).all()
    labels = rows["overheats_soon"]
    assert ((rows["risk"] - labels) ** 2).mean() < 0.8 * (
        (base_rate - labels) ** 2
    ).mean()

    cutoff = holdout_cutoff(silver)
    perturb_start = holdout_cutoff(silver, timedelta(hours=12))
    examples = risk.risk_examples(perturb_future_readings(silver, perturb_start))
    model_path = str(tmp_path / "model")
    risk.train_risk_model(examples, cutoff, model_path)
    rescored = risk.score_risk(
        examples.where(
            (col("event_time") >= cutoff) & (col("event_time") < perturb_start)
        ),
        model_path,
    )
    assert (
        set()
        < set(collect_rows(rescored, "seq", "risk"))
        < set(collect_rows(scored, "seq", "risk"))
    )


def test_forecast_beats_previous_mean_without_data_leakage(spark, medium_dir, silver):
    forecasts = JOBS["temperature_forecast"](spark, medium_dir)
    assert_same_rows(
        forecasts.drop("forecast"),
        run_sql(medium_dir, INTERVAL_MEANS_SQL),
        tolerance=1e-12,
    )
    rows = to_pandas(forecasts)
    actuals = rows["actual_mean"]
    assert math.dist(rows["forecast"], actuals) < 0.7 * math.dist(
        rows["previous_mean"], actuals
    )

    perturb_start = lit(
        rows["interval_start"].quantile(0.5, interpolation="lower").to_pydatetime()
    )
    perturbed = temperature_forecast(
        perturb_future_readings(silver, perturb_start), holdout_cutoff(silver)
    )
    is_unaffected = col("interval_start") <= perturb_start
    assert_same_rows(
        perturbed.where(is_unaffected).drop("actual_mean"),
        forecasts.where(is_unaffected).drop("actual_mean"),
    )


def test_humidity_imputation_beats_per_device_mean(spark, medium_dir):
    rows = to_pandas(JOBS["humidity_imputation_model"](spark, medium_dir))
    bronze = pd.read_parquet(f"{medium_dir}/bronze_readings.parquet").dropna(
        subset="device_id"
    )
    assert sorted(rows["seq"]) == sorted(bronze["seq"])
    assert rows["estimated_humidity"].between(0, 100).all()
    assert (rows["needs_estimate"] == rows["humidity"].isna()).all()

    history = pd.read_parquet(f"{medium_dir}/silver_readings.parquet").query(
        "0 <= humidity <= 100"
    )
    observed = rows.query("0 <= humidity <= 100")
    device_means = (
        observed["device_id"]
        .map(history.groupby("device_id")["humidity"].mean())
        .fillna(history["humidity"].mean())
    )
    actuals = observed["humidity"]
    assert (observed["estimated_humidity"] - actuals).abs().mean() < 0.6 * (
        device_means - actuals
    ).abs().mean()


def test_humidity_model_handles_unseen_devices_null_temperature_and_empty_history(
    spark,
):
    history = make_silver(
        spark,
        [
            ("a", time_at(), 20.0, 40.0),
            ("b", time_at(), None, 70.0),
            ("a", time_at(), 20.0, 255.0),
        ],
    )
    inputs = make_silver(
        spark,
        [
            ("a", time_at(), None),
            ("b", time_at(), 25.0),
            ("new", time_at(), 20.0),
            ("new", time_at(), -40.0),
        ],
    )
    estimates = HumidityModel.fit(history).estimate(inputs.drop("humidity"))
    assert collect_rows(estimates, "seq", "estimated_humidity") == [
        (1, 40.0),
        (2, 70.0),
        (3, 40.0),
        (4, 55.0),
    ]
    assert set(
        collect_rows(
            HumidityModel.fit(history.limit(0)).estimate(inputs), "estimated_humidity"
        )
    ) == {(50.0,)}


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def compute_centroids(points: np.ndarray, cluster_ids: np.ndarray) -> np.ndarray:
    return np.array(
        [
            points[cluster_ids == cluster_id].mean(axis=0)
            for cluster_id in np.unique(cluster_ids)
        ]
    )


def test_clusters_are_converged_near_optimal_and_deterministic(
    spark, medium_dir, silver
):
    clustered = JOBS["device_behaviour_clusters"](spark, medium_dir)
    profiles_sql = """
        SELECT device_id, median(temperature) AS median_temperature, avg(humidity) AS avg_humidity,
               avg((temperature > 80)::INT) AS overheat_share
        FROM silver_readings WHERE temperature IS NOT NULL GROUP BY ALL"""
    assert_same_rows(
        clustered.drop("cluster_id"), run_sql(medium_dir, profiles_sql), tolerance=1e-12
    )

    rows = to_pandas(clustered).set_index("device_id")
    cluster_ids = rows.pop("cluster_id").to_numpy()
    points = ((rows - rows.mean()) / rows.std(ddof=0)).to_numpy()
    distances = squared_distances(points, compute_centroids(points, cluster_ids))
    assert set(cluster_ids) == {0, 1, 2}
    assert (distances.argmin(axis=1) == cluster_ids).all()

    rng = np.random.default_rng(0)
    best_inertia = math.inf
    for _ in range(200):
        centroids = rng.choice(points, 3, replace=False)
        for _ in range(20):
            centroids = compute_centroids(
                points, squared_distances(points, centroids).argmin(axis=1)
            )
        best_inertia = min(
            best_inertia, squared_distances(points, centroids).min(axis=1).sum()
        )
    assert distances.min(axis=1).sum() <= 1.25 * best_inertia
    assert_same_rows(device_behaviour_clusters(silver.repartition(7)), clustered)


def test_three_imbalanced_profiles_form_three_clusters(spark):
    readings = [(f"same-{n}", time_at(), 20.0) for n in range(40)] + [
        ("near", time_at(), 20.1),
        ("far", time_at(), 70.0),
    ]
    clustered = device_behaviour_clusters(make_silver(spark, readings))
    assert sorted(
        size for _, size in clustered.groupBy("cluster_id").count().collect()
    ) == [1, 1, 40]


def test_change_points_detect_level_shifts_and_ignore_faults_drift_and_seasonality(
    spark,
):
    offset_fns = {
        "repaired": lambda hour: -5 * (hour >= 30),
        "failed-and-fixed": lambda hour: 6 * (20 <= hour < 50),
        "two-runs-a-day": lambda hour: 5 * (hour >= 40),
        "steady": lambda hour: 0,
        "drifting": lambda hour: hour / 12,
        "faulty": lambda hour: 45 * (hour % 17 < 1.2),
    }
    rng = random.Random(2)
    readings = [
        (
            device,
            time_at(hours=hour),
            round(
                22
                + 2 * math.sin(hour * math.tau / 24)
                + offset_fn(hour)
                + rng.gauss(0, 0.4),
                1,
            ),
        )
        for device, offset_fn in offset_fns.items()
        for hour in (step / 10 for step in range(720))
        if device != "two-runs-a-day" or hour % 12 < 2
    ]
    change_points = collect_rows(
        temperature_change_points(make_silver(spark, readings)),
        "device_id",
        "changed_at",
        "shift",
    )
    assert change_points == [
        ("failed-and-fixed", time_at(hours=20), pytest.approx(6, abs=1)),
        ("failed-and-fixed", time_at(hours=50), pytest.approx(-6, abs=1)),
        ("repaired", time_at(hours=30), pytest.approx(-5, abs=1)),
        ("two-runs-a-day", time_at(hours=48), pytest.approx(5, abs=1)),
    ]


def test_change_points_detect_sustained_overheat_and_sparse_series_shifts_but_not_transient_faults(
    spark,
):
    device_profiles = {
        "cooling-failed": (6, lambda hour: 85 if hour >= 30 else 25),
        "half-hourly": (30, lambda hour: 40 if hour >= 20 else 25),
        "every-three-hours": (180, lambda hour: 40 if hour >= 36 else 25),
        "long-faults": (6, lambda hour: 88 if hour % 17 < 1.9 else 25),
        "slow-and-faulty": (30, lambda hour: 88 if hour % 17 < 1.2 else 25),
        "slow-and-drifting": (30, lambda hour: 25 + hour / 12),
    }
    rng = random.Random(4)
    readings = [
        (
            device,
            time_at(minute),
            round(
                level_fn(minute / 60)
                + math.sin(minute * math.tau / 1440)
                + rng.gauss(0, 0.3),
                1,
            ),
        )
        for device, (interval_minutes, level_fn) in device_profiles.items()
        for minute in range(0, 70 * 60, interval_minutes)
    ]
    assert collect_rows(
        temperature_change_points(make_silver(spark, readings)),
        "device_id",
        "changed_at",
        "shift",
    ) == [
        ("cooling-failed", time_at(hours=30), pytest.approx(60, abs=1)),
        ("every-three-hours", time_at(hours=36), pytest.approx(15, abs=1)),
        ("half-hourly", time_at(hours=20), pytest.approx(15, abs=1)),
    ]

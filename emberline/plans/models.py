"""Jobs that fit models on historical fleet data. Predictive jobs hold out the last 24 hours for scoring."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from emberline.models import (
    anomalies,
    baselines,
    change_points,
    clusters,
    forecast,
    risk,
)
from emberline.models.holdout import holdout_cutoff
from emberline.models.humidity import HumidityModel
from emberline.operators.cleansing import drop_missing_device
from emberline.plans import sql
from emberline.sources.folders import (
    materialize,
    create_unique_folder,
    create_scratch_path,
)
from emberline.sources.stored import publish
from emberline.sources.tables import read_table


def clipped_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each device's baseline temperature by iteratively removing outliers until none remain."""
    return baselines.clipped_baseline(read_table(spark, data_dir, "silver_readings"))


def sensor_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sensor's temperature drift with an outlier-robust Theil-Sen slope, to plan recalibration."""
    return baselines.sensor_drift(read_table(spark, data_dir, "silver_readings"))


SENSOR_DRIFT_SQL = f"""
    WITH hours AS (
        SELECT device_id, epoch(date_trunc('hour', event_time)) AS start, median(temperature) AS level
        FROM {sql.MEASURED_READINGS} GROUP BY ALL)
    SELECT earlier.device_id, count(DISTINCT earlier.start) AS hour_count,
           round(median((later.level - earlier.level) / ((later.start - earlier.start) / 86400)), 9) AS drift_per_day
    FROM hours AS earlier
    LEFT JOIN hours AS later ON later.device_id = earlier.device_id AND later.start > earlier.start GROUP BY ALL"""


def temperature_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect change points in each device's baseline temperature."""
    return change_points.temperature_change_points(
        read_table(spark, data_dir, "silver_readings")
    )


def device_behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster devices by behaviour to identify peer groups and outliers."""
    return clusters.device_behaviour_clusters(
        read_table(spark, data_dir, "silver_readings")
    )


def reading_anomaly_scores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and save per-device temperature and humidity baselines, then score the last 24 hours for anomalies."""
    out_dir = out_dir or create_scratch_path(spark, "anomalies")
    silver = read_table(spark, data_dir, "silver_readings")
    is_holdout = col("event_time") >= holdout_cutoff(silver)
    models = publish(
        anomalies.fit_normal_behaviour(silver.where(~is_holdout)),
        f"{out_dir}/normal_behaviour",
    )
    return anomalies.score_anomalies(silver.where(is_holdout), models)


READING_ANOMALY_SCORES_SQL = """
    WITH readings AS (
        SELECT *, event_time >= max(event_time) OVER () - INTERVAL 24 HOUR AS is_new FROM silver_readings),
    models AS (
        SELECT device_id, avg(temperature) AS mean_t, avg(humidity) AS mean_h, var_samp(temperature) AS var_t,
               var_samp(humidity) AS var_h, covar_samp(temperature, humidity) AS cov
        FROM readings WHERE NOT is_new AND temperature BETWEEN -50 AND 80 AND humidity BETWEEN 0 AND 100
        GROUP BY device_id
        HAVING count(*) >= 30 AND count(DISTINCT temperature) > 1 AND count(DISTINCT humidity) > 1
               AND cov * cov <= 0.9999 * var_t * var_h)
    SELECT seq, device_id,
           (var_h * (temperature - mean_t) ^ 2 - 2 * cov * (temperature - mean_t) * (humidity - mean_h)
            + var_t * (humidity - mean_h) ^ 2) / (var_t * var_h - cov * cov) AS score,
           (score > 13.82) IS TRUE AS is_anomaly
    FROM readings LEFT JOIN models USING (device_id) WHERE is_new"""


def overheat_risk_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train and save a model that predicts overheating five minutes ahead, then score the last 24 hours."""
    silver = read_table(spark, data_dir, "silver_readings")
    cutoff = holdout_cutoff(silver)
    examples = materialize(risk.risk_examples(silver), "risk-examples")
    model_path = f"{create_unique_folder(spark, out_dir or create_scratch_path(spark, 'risk'), 'overheat-risk').path}/model"
    risk.train_risk_model(examples, cutoff, model_path)
    return risk.score_risk(examples.where(col("event_time") >= cutoff), model_path)


def temperature_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model to forecast each device's mean temperature over the next five minutes; score the last 24 hours."""
    silver = read_table(spark, data_dir, "silver_readings")
    return forecast.temperature_forecast(silver, holdout_cutoff(silver))


def humidity_imputation_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a humidity model on Silver and estimate humidity for every Bronze reading with a device ID."""
    model = HumidityModel.fit(read_table(spark, data_dir, "silver_readings"))
    estimated = model.estimate(
        drop_missing_device(read_table(spark, data_dir, "bronze_readings"))
    )
    needs_estimate = col("humidity").isNull().alias("needs_estimate")
    return estimated.select(
        "seq", "device_id", "humidity", needs_estimate, "estimated_humidity"
    )

"""Detect readings that are anomalous for their device, even when well below the overheat threshold."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, covar_samp, stddev, try_divide, when

from emberline.functions.measures import exceeds
from emberline.operators.skew import join_lookup_table
from emberline.rules import (
    OVERHEAT_THRESHOLD,
    PLAUSIBLE_HUMIDITY_RANGE,
    PLAUSIBLE_TEMPERATURE_RANGE,
)

# The 99.9th percentile score for normally distributed readings (chi-squared, two degrees of freedom).
ANOMALY_THRESHOLD = 13.82
_MAX_SQUARED_CORRELATION = 0.9999


def fit_normal_behaviour(history: DataFrame, min_readings: int = 30) -> DataFrame:
    """Return per-device means, standard deviations and correlation of temperature and humidity in normal operation.

    Devices with too few normal readings or a singular or near-singular covariance matrix are omitted.
    """
    normal_readings = history.where(
        col("temperature").between(PLAUSIBLE_TEMPERATURE_RANGE[0], OVERHEAT_THRESHOLD)
        & col("humidity").between(*PLAUSIBLE_HUMIDITY_RANGE)
    )
    has_variance = (F.min("temperature") < F.max("temperature")) & (
        F.min("humidity") < F.max("humidity")
    )
    correlation = try_divide(
        covar_samp("temperature", "humidity"),
        stddev("temperature") * stddev("humidity"),
    )
    return (
        normal_readings.groupBy("device_id")
        .agg(
            count("*").alias("training_readings"),
            avg("temperature").alias("temperature_mean"),
            stddev("temperature").alias("temperature_stddev"),
            avg("humidity").alias("humidity_mean"),
            stddev("humidity").alias("humidity_stddev"),
            when(has_variance, correlation).alias("correlation"),
        )
        .where(
            (col("training_readings") >= min_readings)
            & (col("correlation") ** 2 <= _MAX_SQUARED_CORRELATION)
        )
    )


def score_anomalies(
    readings: DataFrame, models: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Score batch or streaming readings by squared Mahalanobis distance. Devices without a model get a null score."""
    temperature_z = (col("temperature") - col("temperature_mean")) / col(
        "temperature_stddev"
    )
    humidity_z = (col("humidity") - col("humidity_mean")) / col("humidity_stddev")
    correlation = col("correlation")
    score = temperature_z**2 + (humidity_z - correlation * temperature_z) ** 2 / (
        1 - correlation**2
    )
    return (
        join_lookup_table(readings, models, ["device_id"])
        .select("seq", "device_id", score.alias("score"))
        .withColumn("is_anomaly", exceeds(col("score"), threshold))
    )

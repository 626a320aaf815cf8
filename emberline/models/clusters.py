"""Cluster devices by behaviour into peer groups, such as freezers, chillers and fault-prone machines."""

import math
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    lit,
    median,
    stddev_pop,
    struct,
)

from emberline.functions.measures import mean
from emberline.rules import OVERHEAT_THRESHOLD
from emberline.sources.folders import cached, materialize

_FEATURES = ("median_temperature", "avg_humidity", "overheat_share")
_DEVICES_PER_TASK = 100_000


def device_profiles(
    silver: DataFrame, threshold: float = OVERHEAT_THRESHOLD
) -> DataFrame:
    """Return each device's median temperature, mean humidity and fraction of overheating readings.

    The exact median is cheap: Spark computes it from counts of distinct values, and Silver has only ten per degree.
    """
    return (
        silver.where(col("temperature").isNotNull())
        .groupBy("device_id")
        .agg(
            median("temperature").alias("median_temperature"),
            mean("humidity").alias("avg_humidity"),
            (count_if(col("temperature") > threshold) / count("*")).alias(
                "overheat_share"
            ),
        )
    )


def device_behaviour_clusters(
    silver: DataFrame, k: int = 3, restarts: int = 3, seed: int = 0
) -> DataFrame:
    """Add a ``cluster_id`` to each device profile, using the best of several k-means runs on standardised features."""
    profiles = materialize(device_profiles(silver), "profiles")
    stat_exprs = [
        struct(F.avg(name), stddev_pop(name), F.min(name) < F.max(name))
        for name in _FEATURES
    ]
    num_devices, *feature_stats = profiles.agg(count("*"), *stat_exprs).first()
    if num_devices == 0:
        return profiles.withColumn("cluster_id", lit(0))

    standardised = [
        (col(name) - avg) / stddev if has_variance else lit(0.0)
        for name, (avg, stddev, has_variance) in zip(
            _FEATURES, feature_stats, strict=True
        )
    ]
    points = profiles.withColumn("features", array_to_vector(array(*standardised)))
    # Initial centroids are sampled per partition, so partition and sort deterministically to make them reproducible.
    train_df = points.repartition(
        math.ceil(num_devices / _DEVICES_PER_TASK), "device_id"
    ).sortWithinPartitions("device_id")

    @inheritable_thread_target(silver.sparkSession)
    def fit_model(run: int) -> KMeansModel:
        return KMeans(
            k=k, seed=seed + run, maxIter=100, predictionCol="cluster_id"
        ).fit(train_df)

    with cached(train_df), ThreadPoolExecutor(restarts) as pool:
        models = list(pool.map(fit_model, range(restarts)))
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(points)
        .drop("features")
    )

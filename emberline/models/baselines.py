"""Estimate each sensor's baseline temperature and drift with statistics that are robust to faults and spikes.

Spark first aggregates a device's readings into a summary whose size is independent of its reporting rate:
a histogram of one-decimal temperatures, or one median per hour. NumPy computes the estimates from each summary.
"""

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    median,
    pandas_udf,
    sort_array,
    struct,
    unix_seconds,
)

from emberline.functions.clock import DAY, HOUR, floor_time

# Pickle this module's helpers by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Prevents rounding errors from dropping a value that lies exactly on the clipping bound.
_CLIP_TOLERANCE = 1e-6
_SHORT_SERIES_LIMIT = 1024
_SLOPE_PRECISION = 1e-14


def clip_outliers(
    values: np.ndarray, counts: np.ndarray, num_stddevs: float
) -> tuple[float, float, int, int, int]:
    """Sigma-clip to convergence; return mean, stddev, kept and dropped counts, and iterations that dropped values."""
    total, iterations = counts.sum(), 0
    while True:
        mean = np.average(values, weights=counts)
        stddev = np.sqrt(np.average((values - mean) ** 2, weights=counts))
        is_outlier = np.abs(values - mean) > num_stddevs * stddev + _CLIP_TOLERANCE
        if not is_outlier.any():
            return mean, stddev, counts.sum(), total - counts.sum(), iterations
        values = values[~is_outlier]
        counts = counts[~is_outlier]
        iterations = iterations + 1


def clipped_baseline(silver: DataFrame, num_stddevs: float = 2.0) -> DataFrame:
    """Return each device's temperature mean and stddev after iterative sigma clipping at ``num_stddevs``."""
    if num_stddevs < 1:
        raise ValueError("less than one deviation could drop every reading")

    @pandas_udf(
        "mean double, stddev double, kept_readings bigint, dropped_readings bigint, rounds int"
    )
    def sigma_clip_udf(values: pd.Series, counts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            [
                clip_outliers(*histogram, num_stddevs)
                for histogram in zip(values, counts, strict=True)
            ]
        )

    return (
        silver.where(col("temperature").isNotNull())
        .groupBy("device_id", "temperature")
        .count()
        .groupBy("device_id")
        .agg(
            sort_array(collect_list(struct("temperature", "count"))).alias("histogram")
        )
        .select(
            "device_id",
            sigma_clip_udf("histogram.temperature", "histogram.count").alias("clipped"),
        )
        .select(
            "device_id",
            F.round("clipped.mean", 9).alias("baseline_mean"),
            F.round("clipped.stddev", 9).alias("baseline_stddev"),
            "clipped.kept_readings",
            "clipped.dropped_readings",
            "clipped.rounds",
        )
    )


def _count_inversions(values: np.ndarray) -> int:
    """Count inversions, including ties, by merging runs of doubling width as in a bottom-up merge sort."""
    size = len(values)
    ranks = np.unique(values, return_inverse=True)[1]
    inversions, width = 0, 1
    while width < size:
        merge_id, side = np.divmod(np.arange(size) // width, 2)
        keys, right = merge_id * size + ranks, side == 1
        inversions += int(
            (
                (merge_id[right] + 1) * width
                - np.searchsorted(np.sort(keys[~right]), keys[right])
            ).sum()
        )
        width *= 2
    return inversions


def _nth_slope(times: np.ndarray, values: np.ndarray, n: int) -> float:
    """Bisect for the n-th smallest slope: detrending by a slope turns pairs with lower slopes into inversions."""
    adjacent_slopes = np.diff(values) / np.diff(times)
    low = adjacent_slopes.min()
    high = adjacent_slopes.max()
    while high - low > _SLOPE_PRECISION * max(1.0, abs(low)):
        mid = (low + high) / 2
        low, high = (
            (low, mid) if _count_inversions(values - mid * times) >= n else (mid, high)
        )
    return high


def median_slope(times: np.ndarray, values: np.ndarray) -> float | None:
    """Return the Theil-Sen slope of a time-ordered series. Pairwise slopes are enumerated only for short series."""
    size = len(times)
    if size < 2:
        return None
    if size <= _SHORT_SERIES_LIMIT:
        earlier, later = np.triu_indices(size, 1)
        return np.median(
            (values[later] - values[earlier]) / (times[later] - times[earlier])
        )
    pairs = size * (size - 1) // 2
    return np.mean(
        [
            _nth_slope(times - times[size // 2], values, n)
            for n in {(pairs + 1) // 2, pairs // 2 + 1}
        ]
    )


def sensor_drift(silver: DataFrame) -> DataFrame:
    """Return each device's drift in degrees per day: the Theil-Sen slope of its hourly median temperatures."""

    @pandas_udf("double")
    def slope_udf(hours: pd.Series, levels: pd.Series) -> pd.Series:
        return pd.Series(
            [median_slope(*series) for series in zip(hours, levels, strict=True)],
            dtype=float,
        )

    hour = unix_seconds(floor_time("event_time", HOUR)) / HOUR.total_seconds()
    return (
        silver.where(col("temperature").isNotNull())
        .groupBy("device_id", hour.alias("hour"))
        .agg(median("temperature").alias("level"))
        .groupBy("device_id")
        .agg(
            count("*").alias("hour_count"),
            sort_array(collect_list(struct("hour", "level"))).alias("series"),
        )
        .select(
            "device_id",
            "hour_count",
            F.round(slope_udf("series.hour", "series.level") * (DAY / HOUR), 9).alias(
                "drift_per_day"
            ),
        )
    )

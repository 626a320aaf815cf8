"""Detect persistent shifts in a device's baseline temperature, for example after a repair or a cooling failure.

Three sources of false positives are handled. Faults are transient, so overheating counts only after it lasts for
hours. Daily seasonality is fleet-wide and is subtracted. Drift is slow, so only nearby hours are compared.
All windows run over hourly aggregates rather than raw readings, so their size is bounded by the time range.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    count,
    count_if,
    get,
    lag,
    least,
    lit,
    median,
    percentile,
    row_number,
    shiftright,
    signum,
    sort_array,
    struct,
    transform,
    when,
)

from emberline.functions.clock import (
    DAY,
    HOUR,
    floor_time,
    to_micros,
    micros_between,
    utc_date,
)
from emberline.rules import OVERHEAT_THRESHOLD, PLAUSIBLE_TEMPERATURE_RANGE
from emberline.sources.folders import materialize

_MIN_READINGS = 3
# Maximum p10-p40 spread of a steady hour, in degrees. A wider spread means the device was heating or cooling.
_STEADY_SPREAD = 1.5
_MIN_SHIFT_TO_NOISE = 6


def _array_median(values: Column) -> Column:
    sorted_values = sort_array(values)
    size = F.size(values)
    return (
        get(sorted_values, shiftright(size - 1, 1))
        + get(sorted_values, shiftright(size, 1))
    ) / 2


def hourly_levels(silver: DataFrame, max_fault_time: timedelta) -> DataFrame:
    """Return the ``level`` of each device's steady hours: the lower quartile, since faults only raise temperature.

    Hours with very few readings are dropped as partial, unless the device normally reports at a low rate.
    Consecutive overheated hours are dropped as a fault unless their observed duration exceeds ``max_fault_time``.
    """
    p10, p25, p40 = (
        percentile("temperature", [0.1, 0.25, 0.4])[index] for index in range(3)
    )
    hourly_stats = (
        silver.where(col("temperature").between(*PLAUSIBLE_TEMPERATURE_RANGE))
        .groupBy("device_id", floor_time("event_time", HOUR).alias("hour_start"))
        .agg(
            p25.alias("level"),
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
            count("*").alias("readings"),
            (p40 - p10 <= _STEADY_SPREAD).alias("steady"),
        )
    )
    device_window = Window.partitionBy("device_id")
    is_overheated = col("level") > OVERHEAT_THRESHOLD
    duration = when(col("is_slow"), to_micros(HOUR)).otherwise(
        micros_between("first_time", "last_time")
    )
    return (
        hourly_stats.withColumn(
            "is_slow", median("readings").over(device_window) < _MIN_READINGS
        )
        .withColumn(
            "spell", count_if(~is_overheated).over(device_window.orderBy("hour_start"))
        )
        .withColumn(
            "hot_for",
            F.sum(when(is_overheated, duration)).over(
                Window.partitionBy("device_id", "spell")
            ),
        )
        .where(col("steady") & (col("is_slow") | (col("readings") >= _MIN_READINGS)))
        .where(~is_overheated | (col("hot_for") > to_micros(max_fault_time)))
        .select("device_id", "hour_start", "level", "first_time", "readings")
    )


def _remove_daily_seasonality(levels: DataFrame) -> DataFrame:
    levels = levels.withColumn(
        "hour_of_day", micros_between(floor_time("hour_start", DAY), "hour_start")
    )
    device_day_window = Window.partitionBy("device_id", utc_date("hour_start"))
    seasonality = (
        levels.withColumn(
            "above_day",
            F.round(col("level") - median("level").over(device_day_window), 1),
        )
        .groupBy("hour_of_day")
        .agg(median("above_day").alias("cycle"))
    )
    return levels.join(broadcast(seasonality), "hour_of_day").withColumn(
        "level", col("level") - col("cycle")
    )


def temperature_change_points(
    silver: DataFrame,
    min_shift: float = 3.0,
    hours: int = 4,
    min_hours: int = 2,
    max_fault_time: timedelta = 2 * HOUR,
) -> DataFrame:
    """Return each shift of at least ``min_shift`` degrees at hourly resolution, with the levels before and after.

    Compares up to ``hours`` steady hours on either side of each candidate. Each side needs at least ``min_hours``
    hours and three readings, so devices with a low reporting rate may need more hours.
    ``changed_at`` is the time of the first reading in the first hour at the new level, and ``unchanged_at`` that of
    the first reading in the last hour at the old level. They can be far apart if the device was off in between.
    """
    levels = _remove_daily_seasonality(
        materialize(hourly_levels(silver, max_fault_time), "hourly-levels")
    )
    device_window = Window.partitionBy("device_id").orderBy("hour_start")
    before_window = device_window.rowsBetween(-hours, -1)
    after_window = device_window.rowsBetween(0, hours - 1)
    abs_shift = F.abs("shift")

    def capped_residuals(values: Column | str, centre_col: str) -> Column:
        return transform(
            values, lambda level: least(F.abs(level - col(centre_col)), abs_shift)
        )

    def array_sum(values: Column) -> Column:
        return aggregate(values, lit(0.0), lambda acc, x: acc + x)

    residuals = concat(
        capped_residuals("before", "level_before"),
        capped_residuals("after", "level_after"),
    )
    candidates = (
        levels.select(
            "device_id",
            row_number().over(device_window).alias("place"),
            lag("first_time").over(device_window).alias("unchanged_at"),
            col("first_time").alias("changed_at"),
            lag("level").over(device_window).alias("last_before"),
            col("level").alias("first_after"),
            collect_list("level").over(before_window).alias("before"),
            collect_list("level").over(after_window).alias("after"),
            least(
                F.sum("readings").over(before_window),
                F.sum("readings").over(after_window),
            ).alias("support"),
        )
        .where(
            (least(F.size("before"), F.size("after")) >= min_hours)
            & (col("support") >= _MIN_READINGS)
        )
        .withColumns(
            {
                "level_before": _array_median(col("before")),
                "level_after": _array_median(col("after")),
            }
        )
        .withColumn("shift", col("level_after") - col("level_before"))
        .where(abs_shift >= min_shift)
        .where(F.abs(col("last_before") - col("level_before")) < abs_shift / 2)
        .where(F.abs(col("first_after") - col("level_after")) < abs_shift / 2)
        .where(abs_shift >= _MIN_SHIFT_TO_NOISE * _array_median(residuals))
        .withColumn("one_level", _array_median(concat("before", "after")))
        .withColumn(
            "gain",
            array_sum(capped_residuals(concat("before", "after"), "one_level"))
            - array_sum(residuals),
        )
    )
    # Non-maximum suppression: among nearby candidates for the same shift, keep the one with the best two-level fit.
    nms_window = (
        Window.partitionBy("device_id", signum("shift"))
        .orderBy("place")
        .rangeBetween(1 - hours, hours - 1)
    )
    return (
        candidates.withColumn(
            "best_place", F.max(struct("gain", "place")).over(nms_window)["place"]
        )
        .where(col("place") == col("best_place"))
        .select(
            "device_id",
            "changed_at",
            "unchanged_at",
            *(
                F.round(name, 1).alias(name)
                for name in ("level_before", "level_after", "shift")
            ),
        )
    )

"""Forecasts of each device's mean temperature in the next interval.

The model predicts the change in mean from the previous interval. It learns that temperatures rise,
plateau and fall during a fault, and that isolated spikes do not persist.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    lead,
    median,
    rint,
    struct,
    when,
)

from emberline.functions.clock import floor_time, subtract_duration, add_duration
from emberline.functions.measures import mean
from emberline.models.trees import fit_tree, predict
from emberline.operators.timeline import EVENT_ORDER
from emberline.rules import PLAUSIBLE_TEMPERATURE_RANGE
from emberline.sources.folders import materialize

INTERVAL = timedelta(minutes=5)

# All edges are in degrees, except for the reading count.
_BIN_EDGES = {
    "last": (0, 15, 33, 45, 60, 70, 80),
    "last_over_mean": (-20, -10, -3, 1.5, 3, 6, 10, 15, 20, 35),
    "last_over_usual": (-3, 3, 6, 10, 20, 30, 45, 60),
    "mean_over_usual": (2, 5, 10, 20, 40),
    "mean_over_earlier": (-20, -3, 1, 3, 10, 20, 35),
    "readings": (2, 4, 8),
}
_LABEL_STEPS_PER_DEGREE = 10


def _build_examples(silver: DataFrame, cutoff: Column) -> DataFrame:
    """Return one row per interval that directly follows another, with features from before its start."""
    intervals = (
        silver.where(col("temperature").between(*PLAUSIBLE_TEMPERATURE_RANGE))
        .groupBy(
            "device_id",
            add_duration(floor_time("event_time", INTERVAL), INTERVAL).alias("end"),
        )
        .agg(
            mean("temperature").alias("mean"),
            F.max(struct(*EVENT_ORDER, "temperature"))["temperature"].alias("last"),
            count("*").cast("double").alias("readings"),
        )
    )
    # These windows run over intervals rather than readings, so the time range bounds the partition size.
    device_window = Window.partitionBy("device_id")
    ordered_window = device_window.orderBy("end")
    training_baseline = median(when(col("end") <= cutoff, col("mean"))).over(
        device_window
    )
    earlier_mean = when(
        lag("end").over(ordered_window) >= subtract_duration("end", 2 * INTERVAL),
        lag("mean").over(ordered_window),
    )
    next_mean = when(
        lead("end").over(ordered_window) == add_duration("end", INTERVAL),
        lead("mean").over(ordered_window),
    )
    return (
        intervals.withColumn(
            "usual", coalesce(training_baseline, F.min("mean").over(ordered_window))
        )
        .select(
            "device_id",
            col("end").alias("interval_start"),
            next_mean.alias("actual_mean"),
            col("mean").alias("previous_mean"),
            "last",
            "readings",
            (col("last") - col("mean")).alias("last_over_mean"),
            (col("last") - col("usual")).alias("last_over_usual"),
            (col("mean") - col("usual")).alias("mean_over_usual"),
            (col("mean") - earlier_mean).alias("mean_over_earlier"),
        )
        .where(col("actual_mean").isNotNull())
    )


def temperature_forecast(silver: DataFrame, cutoff: Column) -> DataFrame:
    """Train on the intervals that ended by the cutoff, and forecast those that start at or after it."""
    examples = materialize(_build_examples(silver, cutoff), "forecast-examples")
    label = rint((col("actual_mean") - col("previous_mean")) * _LABEL_STEPS_PER_DEGREE)
    train_df = examples.where(
        col("interval_start") <= subtract_duration(cutoff, INTERVAL)
    )
    model = fit_tree(train_df.withColumn("label", label), _BIN_EDGES, min_leaf=5)
    return predict(model, examples.where(col("interval_start") >= cutoff)).select(
        "device_id",
        "interval_start",
        "actual_mean",
        "previous_mean",
        (col("previous_mean") + col("prediction") / _LABEL_STEPS_PER_DEGREE).alias(
            "forecast"
        ),
    )

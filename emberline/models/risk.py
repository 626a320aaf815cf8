"""Early warning model: the probability that a device will start overheating within minutes.

Most faults heat a device steadily for several minutes before it crosses the threshold, so the features
describe its current temperature, rate of change and projected temperature.
"""

from datetime import timedelta

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, greatest, lag, lit, when

from emberline.functions.clock import (
    MINUTE,
    floor_time,
    to_micros,
    micros_between,
    subtract_duration,
    add_duration,
)
from emberline.models.trees import fit_tree, predict
from emberline.operators.skew import join_lookup_table
from emberline.operators.timeline import Timeline
from emberline.operators.windows import filter_overheating
from emberline.rules import OVERHEAT_THRESHOLD

HORIZON = timedelta(minutes=5)

# Units: degrees (headroom), degrees per minute (pace) and minutes since the previous reading (pause).
_BIN_EDGES = {
    "headroom": (5, 10, 15, 20, 25, 30, 35, 40, 45, 50, 60, 70, 90),
    "projected_headroom": (-30, -10, 0, 10, 25, 40, 60),
    "last_pace": (-5, -2, 2, 4, 7, 10, 20),
    "recent_pace": (-5, -2, 2, 4, 7, 10, 20),
    "pause": (0.5, 1.5, 5, 10),
}
_RECENT_READINGS = 3
# In minutes. A rate measured over a shorter span is mostly sensor noise.
_MIN_RATE_SPAN = 1 / 3


def _with_features(silver: DataFrame, threshold: float) -> DataFrame:
    def build_lag_features(window: WindowSpec) -> dict[str, Column]:
        def minutes_since(offset: int) -> Column:
            return micros_between(
                lag("event_time", offset).over(window), "event_time"
            ) / to_micros(MINUTE)

        def rate_of_change(offset: int) -> Column:
            delta = col("temperature") - lag("temperature", offset).over(window)
            return delta / greatest(minutes_since(offset), lit(_MIN_RATE_SPAN))

        return {
            "last_pace": rate_of_change(1),
            "recent_pace": rate_of_change(_RECENT_READINGS),
            "pause": minutes_since(1),
        }

    readings = silver.where(col("temperature").isNotNull()).select(
        "seq", "device_id", "event_time", "temperature"
    )
    headroom = threshold - col("temperature")
    return (
        Timeline.of(readings)
        .with_frames(build_lag_features, preceding=_RECENT_READINGS)
        .rows()
        .withColumns(
            {
                "headroom": headroom,
                "projected_headroom": headroom
                - col("recent_pace") * (HORIZON / MINUTE),
            }
        )
    )


def risk_examples(
    silver: DataFrame, threshold: float = OVERHEAT_THRESHOLD
) -> DataFrame:
    """Return the readings at or below the threshold, with lag features and the label ``overheats_soon``.

    Time is bucketed into periods of one horizon, so two timestamps determine the label: the last overheat
    in the reading's own period and the first in the next.
    """
    is_next = col("is_next")
    period = floor_time("event_time", HORIZON)
    overheats = (
        filter_overheating(silver, threshold)
        .withColumn("is_next", explode(lit([False, True])))
        .groupBy(
            "device_id",
            when(is_next, subtract_duration(period, HORIZON))
            .otherwise(period)
            .alias("period"),
        )
        .agg(
            F.max(when(~is_next, col("event_time"))).alias("last_here"),
            F.min(when(is_next, col("event_time"))).alias("first_next"),
        )
    )
    overheats_soon = (col("last_here") > col("event_time")) | (
        col("first_next") <= add_duration("event_time", HORIZON)
    )
    not_overheating_df = _with_features(silver, threshold).where(
        col("temperature") <= threshold
    )
    return join_lookup_table(
        not_overheating_df.withColumn("period", period),
        overheats,
        ["device_id", "period"],
    ).select(
        "seq",
        "device_id",
        "event_time",
        coalesce(overheats_soon, lit(False)).alias("overheats_soon"),
        *_BIN_EDGES
    )


def train_risk_model(examples: DataFrame, cutoff: Column, path: str) -> None:
    """Train on the examples whose label was known before the cutoff, and save the model to a new path."""
    train_df = examples.where(col("event_time") < subtract_duration(cutoff, HORIZON))
    fit_tree(
        train_df.withColumn("label", col("overheats_soon").cast("double")),
        _BIN_EDGES,
        min_leaf=20,
    ).save(path)


def score_risk(examples: DataFrame, path: str) -> DataFrame:
    """Score each example with the model saved at ``path``, returning the probability as ``risk``."""
    scored = predict(PipelineModel.load(path), examples)
    return scored.select(
        "seq", "device_id", "overheats_soon", col("prediction").alias("risk")
    )

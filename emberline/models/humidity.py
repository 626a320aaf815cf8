"""Humidity imputation, so that readings with missing humidity need not be dropped.

Humidity falls as a device warms above its baseline temperature. An estimate is the device's humidity level plus the
fleet-wide response to that deviation. Devices without history fall back to the fleet mean at their temperature.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, lit, rint, when

from emberline.functions.measures import UNITS_PER_DEGREE, to_fixed_point
from emberline.operators.skew import join_lookup_table
from emberline.rules import PLAUSIBLE_HUMIDITY_RANGE, PLAUSIBLE_TEMPERATURE_RANGE
from emberline.sources.folders import materialize

_BINS_PER_DEGREE = 2
# Measured in bins. The response plateaus outside this range.
_DEVIATION_RANGE = (-20, 50)
_BASELINE_TOLERANCE = 2
# Pseudo-count that shrinks the response towards zero for deviations with few readings.
_DAMPING = 10


def _clamp(value: Column, low: float, high: float) -> Column:
    return when(value < low, low).when(value > high, high).otherwise(value)


def _temperature_bin() -> Column:
    temperature = col("temperature")
    return when(
        temperature.between(*PLAUSIBLE_TEMPERATURE_RANGE),
        rint(temperature * _BINS_PER_DEGREE).cast("int"),
    )


def _baseline_deviation() -> Column:
    return coalesce(_clamp(col("step") - col("usual_step"), *_DEVIATION_RANGE), lit(0))


@dataclass(frozen=True)
class HumidityModel:
    """Per-device temperature and humidity baselines, plus two lookup tables of at most a few hundred rows.

    Humidities are fixed-point values (ten-thousandths), so their sums do not depend on partitioning.
    """

    devices: DataFrame
    response: DataFrame
    fleet: DataFrame

    @classmethod
    def fit(cls, silver: DataFrame) -> "HumidityModel":
        """Fit the model in a single pass over the readings with a plausible humidity."""
        bin_stats = (
            silver.where(col("humidity").between(*PLAUSIBLE_HUMIDITY_RANGE))
            .groupBy("device_id", _temperature_bin().alias("step"))
            .agg(
                count("*").alias("readings"),
                F.sum(to_fixed_point("humidity")).alias("total"),
            )
        )
        # Partitions stay small: a device has at most one row per bin in the plausible range.
        device_window = Window.partitionBy("device_id")
        near_baseline = (F.abs("departure") <= _BASELINE_TOLERANCE).cast("int")
        baseline_total, baseline_count = (
            F.sum(near_baseline * col(name)).over(device_window)
            for name in ("total", "readings")
        )
        bin_stats = materialize(
            bin_stats.withColumn(
                "reached", F.sum("readings").over(device_window.orderBy("step"))
            )
            .withColumn(
                "past_middle",
                2 * col("reached") >= F.sum("readings").over(device_window),
            )
            .withColumn(
                "usual_step",
                F.min(when(col("past_middle"), col("step"))).over(device_window),
            )
            .withColumn("departure", _baseline_deviation())
            .withColumn("usual_humidity", rint(baseline_total / baseline_count)),
            "humidity-steps",
        )

        def mean_residual(fitted: Column, damping: int = 0) -> Column:
            return rint(
                F.sum(col("total") - fitted * col("readings"))
                / (F.sum("readings") + damping)
            )

        response = bin_stats.groupBy("departure").agg(
            mean_residual(col("usual_humidity"), _DAMPING).alias("response")
        )
        devices = (
            bin_stats.join(broadcast(response), "departure")
            .groupBy("device_id", "usual_step")
            .agg(mean_residual(col("response")).alias("level"))
        )
        fleet = bin_stats.groupBy("step").agg(
            F.sum("total").alias("total"), F.sum("readings").alias("readings")
        )
        return cls(devices, response, fleet)

    def estimate(self, readings: DataFrame) -> DataFrame:
        """Add a non-null ``estimated_humidity`` column, using only each reading's device and temperature."""
        global_mean = self.fleet.agg(F.sum("total") / F.sum("readings")).scalar()
        device_estimate = col("level") + coalesce("response", lit(0))
        estimate = (
            coalesce(device_estimate, col("total") / col("readings"), global_mean)
            / UNITS_PER_DEGREE
        )
        return (
            join_lookup_table(readings, self.devices, ["device_id"])
            .withColumn("step", _temperature_bin())
            .withColumn("departure", _baseline_deviation())
            .join(broadcast(self.response), "departure", "left")
            .join(broadcast(self.fleet), "step", "left")
            .withColumn(
                "estimate", coalesce(estimate, lit(sum(PLAUSIBLE_HUMIDITY_RANGE) / 2))
            )
            .select(
                *readings.columns,
                _clamp(col("estimate"), *PLAUSIBLE_HUMIDITY_RANGE).alias(
                    "estimated_humidity"
                )
            )
        )

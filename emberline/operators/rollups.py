"""Hourly, per-site and sketch-based rollups for long-range charts and capacity planning."""

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    when,
)

from emberline.functions.clock import DAY, HOUR, floor_time, utc_date
from emberline.functions.measures import mean, fixed_point_mean, to_fixed_point
from emberline.rules import OVERHEAT_THRESHOLD

# 2**14 registers give a standard error of 0.8% in 16 kB.
_SKETCH_BITS = 14


def hourly_device_rollup(
    silver: DataFrame, threshold: float = OVERHEAT_THRESHOLD
) -> DataFrame:
    """Aggregate readings to one row per device and UTC hour."""
    return silver.groupBy(
        "device_id", floor_time("event_time", HOUR).alias("hour_start")
    ).agg(
        count("*").alias("reading_count"),
        count_if(col("temperature") > threshold).alias("overheat_readings"),
        F.min("temperature").alias("min_temperature"),
        mean("temperature", 1).alias("avg_temperature"),
        F.max("temperature").alias("max_temperature"),
        mean("humidity", 1).alias("avg_humidity"),
    )


def site_daily_rollup(
    silver: DataFrame, roster: DataFrame, threshold: float = OVERHEAT_THRESHOLD
) -> DataFrame:
    """Aggregate daily readings by site, by asset type and fleet-wide. Unknown sites and types form a null group.

    Readings are pre-aggregated to one row per device and day before the roster join.
    """
    daily_device_stats = silver.groupBy(
        utc_date("event_time").alias("event_date"), "device_id"
    ).agg(
        count("*").alias("readings"),
        count_if(col("temperature") > threshold).alias("overheats"),
        F.sum(to_fixed_point("temperature")).alias("total"),
        count("temperature").alias("measured"),
        F.max("temperature").alias("peak"),
    )
    grouping_sets = [
        ("event_date", "site"),
        ("event_date", "asset_type"),
        ("event_date",),
    ]
    grain = (
        when(grouping("site") == 0, "site")
        .when(grouping("asset_type") == 0, "asset_type")
        .otherwise("fleet")
    )
    return (
        daily_device_stats.join(roster, "device_id", "left")
        .groupingSets(grouping_sets, "event_date", "site", "asset_type")
        .agg(
            grain.alias("grain"),
            coalesce("site", "asset_type").alias("group_name"),
            count("*").alias("device_count"),
            F.sum("readings").alias("reading_count"),
            F.sum("overheats").alias("overheat_readings"),
            fixed_point_mean("sum(total)", "sum(measured)", 2).alias("avg_temperature"),
            F.max("peak").alias("max_temperature"),
        )
        .drop("site", "asset_type")
    )


def approx_temperature_quantiles(
    silver: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Estimate each device's median, 95th and 99th percentile temperature, with a rank error of ``1 / accuracy``."""
    quantiles = percentile_approx("temperature", [0.5, 0.95, 0.99], accuracy)
    return (
        silver.where(col("temperature").isNotNull())
        .groupBy("device_id")
        .agg(
            count("*").alias("reading_count"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(("p50", "p95", "p99"))
            ),
        )
    )


def hourly_sketches(bronze: DataFrame) -> DataFrame:
    """Return the row count and HyperLogLog sketches of devices and files for each ingestion hour."""
    # Sketches ignore empty strings, but an empty ID counts as a device. A prefix preserves it while nulls stay null.
    sketches = [
        hll_sketch_agg(concat(lit("="), column), _SKETCH_BITS).alias(name)
        for name, column in (("devices", "device_id"), ("files", "_input_file_name"))
    ]
    grouped_by_hour = bronze.groupBy(
        floor_time("_ingested_time", HOUR).alias("hour_start")
    )
    return grouped_by_hour.agg(count("*").alias("record_count"), *sketches)


def approx_active_devices(sketches: DataFrame) -> DataFrame:
    """Estimate distinct devices and files per hour, per day and overall by merging :func:`hourly_sketches` output."""

    def estimate_distinct_counts(grain: str, grouped: GroupedData) -> DataFrame:
        return grouped.agg(
            coalesce(F.sum("record_count"), lit(0)).alias("record_count"),
            hll_sketch_estimate(hll_union_agg("devices")).alias("approx_devices"),
            hll_sketch_estimate(hll_union_agg("files")).alias("approx_files"),
        ).select(lit(grain).alias("grain"), "*")

    hourly = estimate_distinct_counts(
        "hour", sketches.groupBy(col("hour_start").alias("period_start"))
    )
    daily = estimate_distinct_counts(
        "day", sketches.groupBy(floor_time("hour_start", DAY).alias("period_start"))
    )
    return hourly.union(daily).unionByName(
        estimate_distinct_counts("all", sketches.groupBy()), allowMissingColumns=True
    )

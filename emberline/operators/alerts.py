"""Overheat alert analysis: incidents, rankings, source file lineage and suppressed alerts.

Only overheating readings make a window critical, so alert queries filter to them at scan time.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    inline,
    lit,
    row_number,
    session_window,
    struct,
)

from emberline.functions.clock import (
    HOUR,
    MINUTE,
    to_interval_string,
    to_micros,
    micros_between,
    utc_date,
)
from emberline.operators import cleansing
from emberline.operators.episodes import build_activity_spans, merge_activity_spans
from emberline.operators.skew import join_lookup_table
from emberline.operators.windows import (
    compute_alert_windows,
    flatten_window,
    in_first_slide,
    filter_overheating,
    sliding_window,
)
from emberline.rules import OVERHEAT_THRESHOLD, WINDOW_SIZE

SWEEP_THRESHOLDS = (30, 50, 60, 70, 75, 80, 85, 90)


def overheat_incidents(
    silver: DataFrame, threshold: float = OVERHEAT_THRESHOLD
) -> DataFrame:
    """Merge each device's overlapping or adjacent critical windows, so that each fault is reported once.

    On a stream with a watermark, an incident is emitted once no further window can extend it.
    """
    return (
        compute_alert_windows(silver, threshold)
        .groupBy("device_id", session_window("window", to_interval_string(WINDOW_SIZE)))
        .agg(
            F.min("window.start").alias("incident_start"),
            F.max("window.end").alias("incident_end"),
            count("*").alias("critical_windows"),
            F.sum("overheat_readings").alias("overheat_readings"),
            F.max("max_temperature").alias("peak_temperature"),
        )
        .drop("session_window")
    )


def device_reliability(
    silver: DataFrame, threshold: float = OVERHEAT_THRESHOLD
) -> DataFrame:
    """Return each device's incident metrics and uptime, the hours it reported without an inactivity gap."""
    uptime = merge_activity_spans(build_activity_spans(silver)).groupBy("device_id")
    uptime = uptime.agg(
        (F.sum(micros_between("first_seen", "last_seen")) / to_micros(HOUR)).alias(
            "running_hours"
        )
    )
    duration_minutes = micros_between("incident_start", "incident_end") / to_micros(
        MINUTE
    )
    incidents = overheat_incidents(silver, threshold).groupBy("device_id")
    incidents = incidents.agg(
        count("*").alias("incidents"),
        avg(duration_minutes).alias("mean_incident_minutes"),
    )
    return uptime.join(incidents, "device_id", "left").select(
        "device_id",
        "running_hours",
        coalesce("incidents", lit(0)).alias("incident_count"),
        (col("running_hours") / col("incidents")).alias("hours_per_incident"),
        "mean_incident_minutes",
    )


def worst_devices_daily(
    silver: DataFrame, n: int = 10, threshold: float = OVERHEAT_THRESHOLD
) -> DataFrame:
    """Return each day's top ``n`` devices by critical window count, breaking ties by highest peak temperature."""
    rank_window = Window.partitionBy("event_date").orderBy(
        desc("critical_windows"), desc("peak_temperature"), "device_id"
    )
    return (
        compute_alert_windows(silver, threshold)
        .groupBy(utc_date("window.start").alias("event_date"), "device_id")
        .agg(
            count("*").alias("critical_windows"),
            F.max("max_temperature").alias("peak_temperature"),
        )
        .withColumn("place", row_number().over(rank_window))
        .where(col("place") <= n)
        .select(
            "event_date", "place", "device_id", "critical_windows", "peak_temperature"
        )
    )


def alert_lineage(
    silver: DataFrame, threshold: float = OVERHEAT_THRESHOLD
) -> DataFrame:
    """Return the source files of the overheating readings in each critical window."""
    sources = (
        filter_overheating(silver, threshold)
        .groupBy("device_id", sliding_window(), "_input_file_name")
        .agg(
            count("*").alias("overheat_readings"),
            F.max("temperature").alias("max_temperature"),
            F.min("_ingested_time").alias("first_ingested"),
        )
    )
    return flatten_window(sources).drop("window_end")


def alert_threshold_sweep(
    silver: DataFrame, thresholds: Sequence[float] = SWEEP_THRESHOLDS
) -> DataFrame:
    """Count the readings, windows and devices that each threshold would have alerted on, in one pass."""
    threshold_counts = [
        struct(
            lit(threshold).alias("threshold"),
            count_if(col("counts_here") & (col("temperature") > threshold)).alias(
                "readings"
            ),
        )
        for threshold in thresholds
    ]
    per_device = (
        filter_overheating(silver, min(thresholds))
        .select("device_id", "event_time", "temperature", sliding_window())
        .withColumn("counts_here", in_first_slide())
        .groupBy("device_id", "window.start")
        .agg(
            F.max("temperature").alias("peak"),
            array(*threshold_counts).alias("outcomes"),
        )
        .select("device_id", "peak", inline("outcomes"))
        .where(col("peak") > col("threshold"))
        .groupBy("threshold", "device_id")
        .agg(F.sum("readings").alias("readings"), count("*").alias("windows"))
    )
    thresholds_df = silver.sparkSession.tvf.explode(lit([*thresholds])).toDF(
        "threshold"
    )
    return (
        per_device.unionByName(thresholds_df, allowMissingColumns=True)
        .groupBy("threshold")
        .agg(
            F.sum("readings").alias("overheat_readings"),
            F.sum("windows").alias("critical_windows"),
            count("device_id").alias("alerting_devices"),
        )
        .fillna(0)
    )


def suppressed_overheats(
    bronze: DataFrame, threshold: float = OVERHEAT_THRESHOLD
) -> DataFrame:
    """Return the overheating readings that cleansing drops only because humidity is missing.

    ``critical_windows`` counts how many of the reading's windows are already critical due to clean readings.
    """
    # This looser filter can be pushed down to the scan, unlike the exact one on the rounded temperature.
    candidates = filter_overheating(bronze, threshold - 0.1)
    overheats = (
        candidates.transform(cleansing.drop_missing_device)
        .transform(cleansing.parse_event_time)
        .transform(cleansing.drop_missing_event_time)
        .transform(cleansing.round_temperature)
        .transform(filter_overheating, threshold)
    )
    reading_cols = ("seq", "device_id", "event_time", "temperature")
    rejected_df = overheats.where(col("humidity").isNull()).select(
        *reading_cols, sliding_window()
    )
    return (
        join_lookup_table(
            rejected_df,
            compute_alert_windows(
                cleansing.drop_missing_humidity(overheats), threshold
            ),
            ["device_id", "window"],
        )
        .groupBy(*reading_cols)
        .agg(count("max_temperature").cast("int").alias("critical_windows"))
    )

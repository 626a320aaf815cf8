"""Current device state from the latest readings, and reconciliation of the fleet against its roster."""

import string
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    element_at,
    lit,
    posexplode,
    row_number,
    size,
    sort_array,
    struct,
    translate,
    trim,
    when,
)

from emberline.functions.clock import HOUR, subtract_duration
from emberline.functions.measures import health_status, mean
from emberline.operators.reports import get_top_n
from emberline.operators.rolling import frame_columns
from emberline.operators.skew import join_lookup_table
from emberline.operators.timeline import EVENT_ORDER
from emberline.rules import HISTORY_SIZE, OVERHEAT_THRESHOLD, WARM_THRESHOLD


def get_latest_readings(
    readings: DataFrame, n: int, order: Sequence[str] = EVENT_ORDER
) -> DataFrame:
    """Return each device's last ``n`` readings according to the ``order`` columns.

    Spark applies the limit in every task before the shuffle, so a hot key shuffles at most ``n`` rows per task.
    """
    newest_first = Window.partitionBy("device_id").orderBy(*map(desc, order))
    return (
        readings.withColumn("_age", row_number().over(newest_first))
        .where(col("_age") <= n)
        .drop("_age")
    )


def aggregate_latest_readings(
    readings: DataFrame,
    n: int,
    history_cols: Sequence[str],
    order: Sequence[str] = EVENT_ORDER,
) -> DataFrame:
    """Return one row per device with the mean and maximum temperature of its last ``n`` readings.

    ``history`` holds the ``history_cols`` of those readings, oldest first.
    """
    sorted_readings = sort_array(
        collect_list(struct(*order, struct(*history_cols).alias("reading")))
    )
    return (
        get_latest_readings(readings, n, order)
        .groupBy("device_id")
        .agg(
            mean("temperature", 1).alias("avg_temperature"),
            F.max("temperature").alias("max_temperature"),
            sorted_readings["reading"].alias("history"),
        )
    )


def device_state_with_history(
    silver: DataFrame, n: int = HISTORY_SIZE, threshold: float = OVERHEAT_THRESHOLD
) -> DataFrame:
    """Return :func:`current_device_state` with the ``history`` needed for incremental updates."""
    device_stats = aggregate_latest_readings(silver, n, (*EVENT_ORDER, "temperature"))
    latest_time = element_at("history", -1)["event_time"]
    return device_stats.select(
        "device_id", *frame_columns(latest_time, threshold), "history"
    )


def current_device_state(
    silver: DataFrame, n: int = HISTORY_SIZE, threshold: float = OVERHEAT_THRESHOLD
) -> DataFrame:
    """Return each device's mean and maximum temperature and alert status over its latest ``n`` readings."""
    return device_state_with_history(silver, n, threshold).drop("history")


def latest_reading(silver: DataFrame) -> DataFrame:
    """Return each device's latest reading by event time. Older readings that arrive late never replace it."""
    return get_latest_readings(
        silver.select("device_id", "seq", "event_time", "temperature", "humidity"), 1
    )


def recent_history(
    silver: DataFrame, n: int = HISTORY_SIZE, min_points: int = 2
) -> DataFrame:
    """Return the last ``n`` temperatures, indexed from 0, for each device with at least ``min_points`` to plot."""
    return (
        aggregate_latest_readings(silver, n, ("event_time", "temperature"))
        .where(size("history") >= min_points)
        .select("device_id", posexplode("history").alias("point_index", "point"))
        .select("device_id", "point_index", "point.*")
    )


def newest_devices(silver: DataFrame, n: int = 5) -> DataFrame:
    """Return the current state of the ``n`` devices with the latest ``first_seen`` time."""
    first_seen_df = silver.groupBy("device_id").agg(
        F.min("event_time").alias("first_seen")
    )
    newest_devices = broadcast(
        get_top_n(first_seen_df, n, desc("first_seen"), asc("device_id"))
    )
    state = current_device_state(silver.join(newest_devices, "device_id", "left_semi"))
    return state.join(newest_devices, "device_id").select(
        "place", "first_seen", *state.columns
    )


def classify_health(
    rows: DataFrame, warm: float = WARM_THRESHOLD, hot: float = OVERHEAT_THRESHOLD
) -> DataFrame:
    """Add a ``health`` status column based on each row's temperature."""
    return rows.withColumn("health", health_status(col("temperature"), warm, hot))


def fleet_status(roster: DataFrame, silver: DataFrame) -> DataFrame:
    """Return every registered device's latest measurements and health. Devices with no readings show as OK."""
    joined = roster.join(latest_reading(silver), "device_id", "left")
    return classify_health(
        joined.select(
            "device_id", col("event_time").alias("last_seen"), "temperature", "humidity"
        )
    )


def with_limits(
    readings: DataFrame, roster: DataFrame, default_limit: float = OVERHEAT_THRESHOLD
) -> DataFrame:
    """Add each device's ``site`` and ``temperature_limit`` from the roster, using ``default_limit`` for missing limits."""
    enriched = join_lookup_table(
        readings, roster.select("device_id", "site", "temperature_limit"), ["device_id"]
    )
    return enriched.withColumn(
        "temperature_limit", coalesce("temperature_limit", lit(default_limit))
    )


def limit_alerts(
    silver: DataFrame, roster: DataFrame, default_limit: float = OVERHEAT_THRESHOLD
) -> DataFrame:
    """Return the readings that exceed their device's limit. Supports batch and streaming input."""
    return (
        with_limits(silver, roster, default_limit)
        .where(col("temperature") > col("temperature_limit"))
        .select(
            "seq", "device_id", "site", "event_time", "temperature", "temperature_limit"
        )
    )


def roster_reconciliation(
    roster: DataFrame, silver: DataFrame, stale_after: timedelta = HOUR
) -> DataFrame:
    """Classify every device in the roster or the feed as unregistered, never_seen, stale or active.

    If an unregistered ID matches a registered one after trimming and lowercasing, ``likely_id`` holds the match.
    """
    feed_stats = silver.groupBy("device_id").agg(
        count("*").alias("reading_count"),
        F.max("_ingested_time").alias("last_ingested"),
    )
    latest_ingest_time = silver.agg(F.max("_ingested_time")).scalar()
    normalized_id = translate(
        trim("device_id"), string.ascii_uppercase, string.ascii_lowercase
    ).alias("plain_id")
    id_lookup = roster.groupBy(normalized_id).agg(F.min("device_id").alias("likely_id"))
    is_unregistered = col("registered").isNull()
    return (
        feed_stats.join(
            roster.select("device_id", lit(True).alias("registered")),
            "device_id",
            "full",
        )
        .select("*", normalized_id)
        .join(id_lookup, "plain_id", "left")
        .select(
            "device_id",
            coalesce("reading_count", lit(0)).alias("reading_count"),
            "last_ingested",
            when(is_unregistered, "unregistered")
            .when(col("last_ingested").isNull(), "never_seen")
            .when(
                col("last_ingested")
                <= subtract_duration(latest_ingest_time, stale_after),
                "stale",
            )
            .otherwise("active")
            .alias("standing"),
            when(is_unregistered, col("likely_id")).alias("likely_id"),
        )
    )

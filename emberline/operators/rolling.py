"""Per-device rolling statistics for each reading, over row-based or time-based windows."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    lit,
    when,
)

from emberline.functions.clock import floor_time, subtract_duration, add_duration
from emberline.functions.measures import alert_status, fixed_point_mean, to_fixed_point
from emberline.operators.skew import join_lookup_table, split_hot_keys
from emberline.operators.timeline import EVENT_ORDER, Timeline
from emberline.operators.windows import flag_alerts
from emberline.rules import HISTORY_SIZE, OVERHEAT_THRESHOLD, WINDOW_SIZE
from emberline.session import get_shuffle_partitions

_ADDITIVE_COLUMNS = ("reading_count", "_measured", "_total")


def rolling_stats(
    readings: DataFrame, n: int = HISTORY_SIZE, order: Sequence[str] = EVENT_ORDER
) -> DataFrame:
    """Add the mean and maximum temperature over each reading and up to ``n - 1`` preceding readings.

    Null temperatures count toward the frame size but are excluded from the aggregates.
    """

    def build_stat_columns(window: WindowSpec) -> dict[str, Column]:
        frame = window.rowsBetween(1 - n, Window.currentRow)
        return {
            "_total": F.sum("_units").over(frame),
            "_measured": count("temperature").over(frame),
            "max_temperature": F.max("temperature").over(frame),
        }

    timeline = Timeline.of(
        readings.withColumn("_units", to_fixed_point("temperature")), order=order
    )
    stats = timeline.with_frames(build_stat_columns, preceding=n - 1).rows()
    average = fixed_point_mean("_total", "_measured", 1).alias("avg_temperature")
    return stats.select(*readings.columns, average, "max_temperature")


def frame_columns(
    window_end: Column, threshold: float = OVERHEAT_THRESHOLD
) -> list[Column]:
    """Return a frame's statistics as Gold-style columns. The window bounds are labels and do not limit the frame."""
    return [
        subtract_duration(window_end, WINDOW_SIZE).alias("window_start"),
        window_end.alias("window_end"),
        col("avg_temperature"),
        col("max_temperature"),
        alert_status(col("max_temperature"), threshold).alias("alert_status"),
    ]


def rolling_alerts(
    silver: DataFrame, n: int = HISTORY_SIZE, threshold: float = OVERHEAT_THRESHOLD
) -> DataFrame:
    """Return each reading's rolling mean, maximum and alert status. A spike keeps the alert on for ``n`` readings."""
    stats = rolling_stats(
        silver.select("seq", "device_id", "event_time", "temperature"), n
    )
    return stats.select(
        "seq", "device_id", *frame_columns(col("event_time"), threshold)
    )


def alert_total(
    silver: DataFrame, n: int = HISTORY_SIZE, threshold: float = OVERHEAT_THRESHOLD
) -> DataFrame:
    """Count readings with an active rolling alert and readings whose own temperature exceeds the threshold."""
    return rolling_stats(
        silver.select("seq", "device_id", "event_time", "temperature"), n
    ).agg(
        count_if(col("max_temperature") > threshold).alias("alert_total"),
        count_if(col("temperature") > threshold).alias("overheat_readings"),
    )


def _trailing_totals(
    partial_aggs: DataFrame, span: timedelta, key_cols: Sequence[str]
) -> DataFrame:
    """Merge each device's partial aggregates over the trailing ``span`` ending at each row.

    A sliding RANGE frame would re-aggregate the whole frame for every row. With time bucketed into periods
    of one span, a frame is a prefix of the current period plus a suffix of the previous one. Each row gets
    a copy shifted forward by one span (``_echo``), so both parts are running aggregates within one period.
    """
    expanded = partial_aggs.withColumn("_echo", explode(lit([False, True]))).withColumn(
        "_at",
        when(col("_echo"), add_duration("event_time", span)).otherwise(
            col("event_time")
        ),
    )
    period_window = Window.partitionBy("device_id", "_period")
    prefix_window = period_window.orderBy("_at")
    # Original rows sort before shifted copies at the same timestamp, which are exactly one span old and out of frame.
    suffix_window = period_window.orderBy(desc("_at"), "_echo")

    def aggregate_frame_parts(agg_fn, name: str) -> list[Column]:
        original = when(~col("_echo"), col(name))
        shifted = when(col("_echo"), col(name))
        return [
            agg_fn(original).over(prefix_window),
            agg_fn(shifted).over(suffix_window),
        ]

    def sum_over_frame(name: str) -> Column:
        prefix_sum, suffix_sum = (
            coalesce(part, lit(0)) for part in aggregate_frame_parts(F.sum, name)
        )
        return (prefix_sum + suffix_sum).alias(name)

    return (
        expanded.withColumn("_period", floor_time("_at", span))
        # The copies compress so well that Spark would coalesce to too few partitions for the two sorts.
        .repartition(
            get_shuffle_partitions(partial_aggs.sparkSession), "device_id", "_period"
        )
        .select(
            *key_cols,
            "_echo",
            *map(sum_over_frame, _ADDITIVE_COLUMNS),
            greatest(*aggregate_frame_parts(F.max, "max_temperature")).alias(
                "max_temperature"
            ),
        )
        .where(~col("_echo"))
        .select(
            *key_cols,
            "reading_count",
            when(
                col("_measured") > 0, fixed_point_mean("_total", "_measured", 1)
            ).alias("avg_temperature"),
            "max_temperature",
        )
    )


def trailing_window_stats(
    silver: DataFrame,
    span: timedelta = WINDOW_SIZE,
    threshold: float = OVERHEAT_THRESHOLD,
) -> DataFrame:
    """Return each reading's count, mean, maximum and alert status over its device's trailing ``span`` of event time.

    Readings with the same timestamp share a frame. Hot keys are pre-aggregated to one row per timestamp,
    which limits a task's rows to the number of distinct timestamps the device can report in two spans.
    """
    reading_keys = ["seq", "device_id", "event_time"]
    timestamp_keys = ["device_id", "event_time"]
    partial_aggs = silver.select(
        *reading_keys,
        lit(1).alias("reading_count"),
        col("temperature").isNotNull().cast("int").alias("_measured"),
        to_fixed_point("temperature").alias("_total"),
        col("temperature").alias("max_temperature"),
    )
    split = split_hot_keys(partial_aggs, "device_id")
    stats = _trailing_totals(split.ordinary, span, reading_keys)
    if split.hot is not None:
        timestamp_aggs = split.hot.groupBy(*timestamp_keys).agg(
            *(F.sum(name).alias(name) for name in _ADDITIVE_COLUMNS),
            F.max("max_temperature").alias("max_temperature"),
        )
        timestamp_stats = _trailing_totals(timestamp_aggs, span, timestamp_keys)
        stats = stats.unionByName(
            join_lookup_table(
                split.hot.select(*reading_keys), timestamp_stats, timestamp_keys
            )
        )
    return flag_alerts(stats, threshold)

"""Silver-to-Gold aggregation: per-device statistics over sliding event-time windows.

Windows are half-open and epoch-aligned. A task keeps state for every window it aggregates, which takes many times
the size of the stored readings. Large tables and streams are therefore first repartitioned by device and time span,
which spreads the windows evenly across tasks regardless of file layout or device reporting rate.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    lit,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    window,
)

from emberline.functions.clock import (
    floor_time,
    to_interval_string,
    to_micros,
    subtract_duration,
    add_duration,
)
from emberline.functions.measures import alert_status, mean
from emberline.rules import OVERHEAT_THRESHOLD, WINDOW_SIZE, WINDOW_SLIDE
from emberline.sources.folders import estimate_input_bytes

GOLD_KEY = ("device_id", "window_start")
# Target on-disk input size per task. Tables that need only a few tasks are aggregated without repartitioning.
_BYTES_PER_TASK = 2**22
_FEW_TASKS = 4
_WINDOWS_PER_SPAN = 12


def sliding_window(
    size: timedelta = WINDOW_SIZE, slide: timedelta = WINDOW_SLIDE
) -> Column:
    """Return the ``window`` column, which expands each row to one row per window containing its ``event_time``."""
    return window("event_time", to_interval_string(size), to_interval_string(slide))


def in_first_slide(slide: timedelta = WINDOW_SLIDE) -> Column:
    """Return a predicate that is true in exactly one of a reading's windows, to avoid double counting across them."""
    return col("event_time") < add_duration("window.start", slide)


def flatten_window(rows: DataFrame) -> DataFrame:
    """Replace the ``window`` struct with ``window_start`` and ``window_end``, preserving column order."""
    window_index = rows.columns.index("window")
    bounds = [
        col("window.start").alias("window_start"),
        col("window.end").alias("window_end"),
    ]
    return rows.select(
        *rows.columns[:window_index], *bounds, *rows.columns[window_index + 1 :]
    )


def flag_alerts(stats: DataFrame, threshold: float = OVERHEAT_THRESHOLD) -> DataFrame:
    """Add ``alert_status`` based only on ``max_temperature``, ignoring the device-reported status."""
    return stats.withColumn(
        "alert_status", alert_status(col("max_temperature"), threshold)
    )


def _aggregate_in_spans(
    readings: DataFrame,
    aggregates: Sequence[Column],
    size: timedelta,
    slide: timedelta,
    num_partitions: int,
) -> DataFrame:
    """Shuffle each reading to the one or two time spans where its windows start, then aggregate within each span."""
    span = _WINDOWS_PER_SPAN * size
    start = col("_start")
    first = floor_time(subtract_duration("event_time", size), span)
    last = floor_time("event_time", span)
    # Assign windows manually: F.window does not preserve the partitioning, which would cause a second shuffle.
    return (
        readings.withColumn(
            "_span",
            explode(when(first == last, array(last)).otherwise(array(first, last))),
        )
        .repartition(num_partitions, "device_id", "_span")
        .withColumn(
            "_lead",
            explode(sequence(lit(0), lit(to_micros(size) - 1), lit(to_micros(slide)))),
        )
        .withColumn(
            "_start",
            timestamp_micros(
                unix_micros(floor_time("event_time", slide)) - col("_lead")
            ),
        )
        .where(
            (floor_time(start, span) == col("_span"))
            & (col("event_time") < add_duration(start, size))
        )
        .groupBy("device_id", "_span", "_start")
        .agg(*aggregates)
        .withColumn(
            "_span",
            struct(start.alias("start"), add_duration(start, size).alias("end")),
        )
        .withColumnRenamed("_span", "window")
        .drop("_start")
    )


def aggregate_windows(
    readings: DataFrame,
    aggregates: Sequence[Column],
    size: timedelta = WINDOW_SIZE,
    slide: timedelta = WINDOW_SLIDE,
) -> DataFrame:
    """Return ``device_id``, ``window`` and the aggregates for each device and non-empty window."""
    if readings.isStreaming:
        readings = readings.repartition(
            "device_id", floor_time("event_time", _WINDOWS_PER_SPAN * size)
        )
    elif (num_tasks := estimate_input_bytes(readings) // _BYTES_PER_TASK) >= _FEW_TASKS:
        parallelism = readings.sparkSession.sparkContext.defaultParallelism
        return _aggregate_in_spans(
            readings, aggregates, size, slide, max(num_tasks, parallelism)
        )
    return readings.groupBy("device_id", sliding_window(size, slide)).agg(*aggregates)


def window_stats(
    silver: DataFrame,
    size: timedelta = WINDOW_SIZE,
    slide: timedelta = WINDOW_SLIDE,
    threshold: float = OVERHEAT_THRESHOLD,
    also: Sequence[Column] = (),
) -> DataFrame:
    """Compute Gold: mean temperature and humidity, maximum temperature and alert per device and non-empty window.

    Accepts a batch DataFrame or a watermarked stream. Use ``also`` to pass additional aggregates.
    """
    aggregates = (
        mean("temperature", 1).alias("avg_temperature"),
        mean("humidity", 1).alias("avg_humidity"),
        F.max("temperature").alias("max_temperature"),
        *also,
    )
    return flag_alerts(
        flatten_window(aggregate_windows(silver, aggregates, size, slide)), threshold
    )


def get_nearby_periods(readings: DataFrame) -> DataFrame:
    """Return each ``device_id`` and window-sized ``period`` whose readings may share a window with ``readings``.

    A pair can appear up to three times. The duplicates do not affect a semi-join.
    """
    periods = readings.select(
        "device_id", floor_time("event_time", WINDOW_SIZE).alias("period")
    ).distinct()
    return periods.withColumn(
        "period",
        explode(
            array(
                *(add_duration("period", offset * WINDOW_SIZE) for offset in (-1, 0, 1))
            )
        ),
    )


def filter_nearby_readings(readings: DataFrame, targets: DataFrame) -> DataFrame:
    """Keep enough readings to fully compute every window that contains a reading from ``targets``."""
    bucketed = readings.withColumn("period", floor_time("event_time", WINDOW_SIZE))
    return bucketed.join(
        get_nearby_periods(targets), ["device_id", "period"], "left_semi"
    ).select(*readings.columns)


def filter_overheating(
    silver: DataFrame, threshold: float = OVERHEAT_THRESHOLD
) -> DataFrame:
    """Return the readings above the threshold. Only these determine which windows are critical."""
    return silver.where(col("temperature") > threshold)


def compute_alert_windows(
    silver: DataFrame, threshold: float = OVERHEAT_THRESHOLD
) -> DataFrame:
    """Return each critical ``window`` with its ``max_temperature``, without computing the rest of Gold.

    ``overheat_readings`` counts each reading in only one of its windows, so it is additive across windows.
    """
    return (
        filter_overheating(silver, threshold)
        .select("device_id", "event_time", "temperature", sliding_window())
        .groupBy("device_id", "window")
        .agg(
            F.max("temperature").alias("max_temperature"),
            count_if(in_first_slide()).alias("overheat_readings"),
        )
    )

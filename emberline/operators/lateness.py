"""Late-arriving data metrics and the impact of allowed lateness on the Gold table."""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    floor,
    greatest,
    inline,
    lit,
    struct,
    unix_seconds,
    when,
)

from emberline.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    SECOND,
    floor_time,
    to_micros,
    micros_between,
    subtract_duration,
    add_duration,
)
from emberline.functions.measures import exceeds
from emberline.operators.skew import join_lookup_table
from emberline.operators.windows import (
    flatten_window,
    filter_overheating,
    sliding_window,
)
from emberline.rules import (
    ALLOWED_LATENESS,
    OVERHEAT_THRESHOLD,
    WINDOW_SIZE,
    WINDOW_SLIDE,
)
from emberline.sources.folders import materialize

SWEEP_DELAY_MINUTES = (1, 5, 10, 30, 60, 360)


def lateness_sweep(
    silver: DataFrame,
    delay_minutes: Sequence[int] = SWEEP_DELAY_MINUTES,
    threshold: float = OVERHEAT_THRESHOLD,
) -> DataFrame:
    """Count the readings that would be dropped from some or all of their windows for each watermark delay.

    Simulates readings arriving one at a time in ``seq`` order, with the watermark trailing the maximum event
    time seen so far. The readings do not need sorting: windows end on minute boundaries, so it is enough to
    know the first ``seq`` whose event time reached each minute.
    """
    readings = silver.select(
        "seq", "temperature", floor(unix_seconds("event_time") / 60).alias("minute")
    )

    def get_closing_seq(window_end_offset: timedelta, delay: int) -> Column:
        offset_minutes = window_end_offset // MINUTE + delay
        return F.min("first_seq").over(
            Window.orderBy(desc("minute")).rangeBetween(
                Window.unboundedPreceding, -offset_minutes
            )
        )

    closing_seqs = [
        struct(
            lit(delay).alias("delay_minutes"),
            get_closing_seq(WINDOW_SLIDE, delay).alias("closes_first_window"),
            get_closing_seq(WINDOW_SIZE, delay).alias("closes_last_window"),
        )
        for delay in delay_minutes
    ]
    minute_lookup = readings.groupBy("minute").agg(F.min("seq").alias("first_seq"))
    # Materialize the lookup so Spark knows its size and can broadcast it before shuffling any readings.
    minute_lookup = materialize(
        minute_lookup.select("minute", array(*closing_seqs).alias("closings")),
        "minutes",
    )
    all_delays = silver.sparkSession.tvf.explode(lit([*delay_minutes])).toDF(
        "delay_minutes"
    )
    misses_any = col("seq") > col("closes_first_window")
    misses_all = col("seq") > col("closes_last_window")
    return (
        join_lookup_table(readings, minute_lookup, ["minute"])
        .select("seq", "temperature", inline("closings"))
        .unionByName(all_delays, allowMissingColumns=True)
        .groupBy("delay_minutes")
        .agg(
            count("seq").alias("total_readings"),
            (count_if(misses_any) - count_if(misses_all)).alias("partly_dropped"),
            count_if(misses_all).alias("fully_dropped"),
            count_if(misses_all & (col("temperature") > threshold)).alias(
                "overheats_dropped"
            ),
        )
    )


def gold_reconciliation(
    silver: DataFrame,
    period: timedelta = DAY,
    lateness: timedelta = ALLOWED_LATENESS,
    threshold: float = OVERHEAT_THRESHOLD,
) -> DataFrame:
    """Return the windows where the Gold stream dropped late readings, and whether an alert was missed as a result.

    Assumes the stream runs one batch per ``period`` of ``_ingested_time``.
    """
    batched = silver.withColumn("delivery", floor_time("_ingested_time", period))
    # This unpartitioned window sees only one row per period, regardless of the number of readings.
    previous_batches = Window.orderBy("delivery").rowsBetween(
        Window.unboundedPreceding, -1
    )
    watermarks = (
        batched.groupBy("delivery")
        .agg(F.max("event_time").alias("newest"))
        .select(
            "delivery",
            subtract_duration(F.max("newest").over(previous_batches), lateness).alias(
                "watermark"
            ),
        )
    )
    is_dropped = coalesce(col("window.end") <= col("watermark"), lit(False))
    return (
        batched.join(broadcast(watermarks), "delivery")
        .select("device_id", "temperature", "watermark", sliding_window())
        .groupBy("device_id", col("window.start").alias("window_start"))
        .agg(
            count("*").alias("total_readings"),
            count_if(is_dropped).alias("missed_readings"),
            F.max("temperature").alias("full_max"),
            F.max(when(~is_dropped, col("temperature"))).alias("streamed_max"),
        )
        .where(col("missed_readings") > 0)
        .withColumn(
            "alert_missed",
            exceeds(col("full_max"), threshold)
            & ~exceeds(col("streamed_max"), threshold),
        )
    )


def _lag_percentiles(lags: DataFrame, percentiles: Mapping[str, int]) -> DataFrame:
    """Return exact hourly ``lag`` percentiles without shuffling all of an hour's rows to one task.

    A histogram with one-second buckets locates the bucket containing each percentile. Only the distinct
    lags within that bucket are then ranked.
    """
    lags = lags.withColumn("second", floor(col("lag") / to_micros(SECOND)))
    hour_window = Window.partitionBy("hour_start")
    target_rank = expr("(total * percent + 99) div 100")
    target_buckets = (
        lags.groupBy("hour_start", "second")
        .count()
        .withColumns(
            {
                "total": F.sum("count").over(hour_window),
                "reached": F.sum("count").over(hour_window.orderBy("second")),
            }
        )
        .withColumn("percent", explode(lit(list(percentiles.values()))))
        .withColumn("rank", target_rank - (col("reached") - col("count")))
        .where(col("rank").between(1, col("count")))
        .select("hour_start", "second", "percent", "rank")
    )
    percentile_aggs = [
        (
            F.min(when(col("percent") == percentile, col("lag"))) / to_micros(SECOND)
        ).alias(name)
        for name, percentile in percentiles.items()
    ]
    # Safe to broadcast: there is only one target bucket per percentile and hour.
    return (
        lags.join(broadcast(target_buckets), ["hour_start", "second"])
        .groupBy("hour_start", "percent", "rank", "lag")
        .count()
        .withColumn(
            "reached",
            F.sum("count").over(
                Window.partitionBy("hour_start", "percent").orderBy("lag")
            ),
        )
        .where(col("reached") >= col("rank"))
        .groupBy("hour_start")
        .agg(*percentile_aggs)
    )


def ingestion_lag_profile(
    silver: DataFrame, lateness: timedelta = ALLOWED_LATENESS
) -> DataFrame:
    """Return the volume and event-to-ingestion lag statistics, in seconds, for each ingestion hour."""
    lags = silver.select(
        floor_time("_ingested_time", HOUR).alias("hour_start"),
        micros_between("event_time", "_ingested_time").alias("lag"),
        "_input_file_name",
    )
    totals = lags.groupBy("hour_start").agg(
        count("*").alias("record_count"),
        count_distinct("_input_file_name").alias("file_count"),
        (F.max("lag") / to_micros(SECOND)).alias("max_lag"),
        count_if(col("lag") > to_micros(lateness)).alias("late_rows"),
        count_if(col("lag") < 0).alias("ahead_rows"),
    )
    return totals.join(
        _lag_percentiles(lags, {"median_lag": 50, "p95_lag": 95}), "hour_start"
    ).select(
        "hour_start",
        "record_count",
        "file_count",
        "median_lag",
        "p95_lag",
        "max_lag",
        "late_rows",
        "ahead_rows",
    )


def device_clock_skew(
    silver: DataFrame,
    lateness: timedelta = ALLOWED_LATENESS,
    reset_after: timedelta = timedelta(days=365),
) -> DataFrame:
    """Count each device's readings that are future-dated at ingestion, late, or affected by a clock reset.

    A fast clock advances the global watermark, reducing the allowed lateness of all devices by up to
    ``seconds_ahead``. A lag greater than ``reset_after`` counts as a clock reset rather than a late arrival.
    """
    lag = micros_between("event_time", "_ingested_time")
    return silver.groupBy("device_id").agg(
        count("*").alias("reading_count"),
        count_if(lag < 0).alias("ahead_readings"),
        (greatest(F.max(-lag), lit(0)) / to_micros(SECOND)).alias("seconds_ahead"),
        count_if((lag > to_micros(lateness)) & (lag <= to_micros(reset_after))).alias(
            "late_readings"
        ),
        count_if(lag > to_micros(reset_after)).alias("reset_readings"),
    )


def alert_delays(
    silver: DataFrame, lateness_minutes: int = 10, threshold: float = OVERHEAT_THRESHOLD
) -> DataFrame:
    """Return the live and Gold alert latency of each critical window, in seconds since its first overheat.

    The live alert is available as soon as any of the window's overheating readings is ingested. Gold emits the
    window at ``closed_at``, when the first reading past the window end plus the allowed lateness is ingested.
    ``gold_delay`` is null if the window is still open, or closed before any of its overheating readings arrived.
    """
    windows = flatten_window(
        filter_overheating(silver, threshold)
        .groupBy("device_id", sliding_window())
        .agg(
            F.min("event_time").alias("first_overheat"),
            F.min("_ingested_time").alias("first_ingested"),
        )
    ).withColumn("minute", add_duration("window_end", lateness_minutes * MINUTE))

    # One row per minute: the ingestion time at which the maximum event time across all devices first reached it.
    first_arrivals = silver.groupBy(
        floor_time("event_time", MINUTE).alias("minute")
    ).agg(F.min("_ingested_time").alias("arrived"))
    close_times = first_arrivals.unionByName(
        windows.select("minute").distinct(), allowMissingColumns=True
    ).select(
        "minute",
        F.min("arrived").over(Window.orderBy(desc("minute"))).alias("closed_at"),
    )

    def get_delay_seconds(time_column: str) -> Column:
        return micros_between("first_overheat", time_column) / to_micros(SECOND)

    return join_lookup_table(windows, close_times.distinct(), ["minute"]).select(
        "device_id",
        "window_start",
        "first_overheat",
        "closed_at",
        get_delay_seconds("first_ingested").alias("live_delay"),
        when(
            col("first_ingested") <= col("closed_at"), get_delay_seconds("closed_at")
        ).alias("gold_delay"),
    )

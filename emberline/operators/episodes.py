"""Runs of consecutive readings per device: limit excursions, stuck sensors, health states and activity spans."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, GroupedData, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    exp,
    greatest,
    lag,
    lead,
    least,
    lit,
    log,
    when,
)

from emberline.functions.clock import (
    MINUTE,
    SECOND,
    floor_time,
    to_micros,
    micros_between,
    utc_date,
)
from emberline.operators.devices import classify_health, with_limits
from emberline.operators.timeline import EVENT_ORDER, Timeline
from emberline.rules import (
    HISTORY_SIZE,
    OVERHEAT_THRESHOLD,
    PLAUSIBLE_TEMPERATURE_RANGE,
    INACTIVITY_GAP,
)

# The standard activation energy for stored goods, 83.144 kJ/mol, divided by the gas constant.
_ACTIVATION_KELVIN = 10_000.0
_ZERO_CELSIUS = 273.15


def _build_temperature_timeline(
    silver: DataFrame, *extra_cols: str, order: Sequence[str] = EVENT_ORDER
) -> Timeline:
    readings = silver.where(col("temperature").isNotNull())
    return Timeline.of(
        readings.select("device_id", "event_time", "seq", "temperature", *extra_cols),
        order=order,
    )


def _group_by_run(timeline: Timeline) -> GroupedData:
    """Group readings into runs, starting a new run wherever ``opens`` is true."""
    return (
        timeline.with_running_count("run", col("opens"))
        .rows()
        .groupBy("device_id", "run")
    )


def _start_seq() -> Column:
    return F.max(when(col("opens"), col("seq"))).alias("start_seq")


def limit_excursions(
    silver: DataFrame, roster: DataFrame, default_limit: float = OVERHEAT_THRESHOLD
) -> DataFrame:
    """Return each maximal run of consecutive readings above the device's limit, with its recovery time."""
    exceeds_limit = col("temperature") > col("temperature_limit")

    def mark_run_boundaries(window: WindowSpec) -> dict[str, Column]:
        return {
            "opens": ~lag(exceeds_limit, default=False).over(window),
            "recovered_at": when(
                ~lead(exceeds_limit).over(window), lead("event_time").over(window)
            ),
        }

    timeline = _build_temperature_timeline(silver).transform(
        lambda readings: with_limits(readings, roster, default_limit)
    )
    excursions = _group_by_run(
        timeline.with_frames(mark_run_boundaries, preceding=1, following=1).where(
            exceeds_limit
        )
    ).agg(
        _start_seq(),
        F.max("temperature_limit").alias("temperature_limit"),
        F.min("event_time").alias("started_at"),
        F.max("event_time").alias("last_above"),
        F.max("recovered_at").alias("recovered_at"),
        count("*").alias("reading_count"),
        F.max("temperature").alias("peak_temperature"),
    )
    return excursions.select("start_seq", *excursions.drop("start_seq", "run").columns)


def stuck_sensors(silver: DataFrame, min_timestamps: int = HISTORY_SIZE) -> DataFrame:
    """Return each run of constant temperature and humidity with at least ``min_timestamps`` distinct event times.

    Counting timestamps rather than rows prevents duplicate readings alone from qualifying as a run.
    """

    def mark_run_boundaries(window: WindowSpec) -> dict[str, Column]:
        def equals_neighbour(name: str, offset: int) -> Column:
            return col(name).eqNullSafe(lead(name, offset).over(window))

        return {
            "opens": ~(
                equals_neighbour("temperature", -1) & equals_neighbour("humidity", -1)
            ),
            "time_moved": ~equals_neighbour("event_time", -1),
            "lasts": equals_neighbour("temperature", 1)
            & equals_neighbour("humidity", 1),
        }

    # Nearly all runs are one reading long. Dropping those first keeps the aggregation small.
    is_candidate = ~col("opens") | col("lasts") | lit(min_timestamps <= 1)
    timeline = _build_temperature_timeline(silver, "humidity").with_frames(
        mark_run_boundaries, preceding=1, following=1
    )
    return (
        _group_by_run(timeline.where(is_candidate))
        .agg(
            _start_seq(),
            F.min("event_time").alias("stuck_from"),
            F.max("event_time").alias("stuck_until"),
            count("*").alias("reading_count"),
            F.max("temperature").alias("temperature"),
            F.max("humidity").alias("humidity"),
            count_if(col("opens") | col("time_moved")).alias("times"),
        )
        .where(col("times") >= min_timestamps)
        .select(
            "start_seq",
            "device_id",
            "stuck_from",
            "stuck_until",
            "reading_count",
            "temperature",
            "humidity",
        )
    )


def lone_spikes(
    silver: DataFrame, threshold: float = OVERHEAT_THRESHOLD, min_jump: float = 40.0
) -> DataFrame:
    """Return single-timestamp overheats that are at least ``min_jump`` degrees above both adjacent readings.

    A real fault heats up and cools down gradually. These are more likely glitches, yet each raises five alerts.
    """
    is_overheating = col("temperature") > threshold

    def build_neighbour_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "opens": ~lag(is_overheating, default=False).over(window),
            "before": lag(when(~is_overheating, col("temperature"))).over(window),
            "after": lead(when(~is_overheating, col("temperature"))).over(window),
        }

    peak = col("peak_temperature")
    return (
        _group_by_run(
            _build_temperature_timeline(silver)
            .with_frames(build_neighbour_columns, preceding=1, following=1)
            .where(is_overheating)
        )
        .agg(
            _start_seq(),
            F.min("event_time").alias("event_time"),
            F.max("event_time").alias("last_time"),
            F.max("temperature").alias("peak_temperature"),
            F.max("before").alias("temperature_before"),
            F.max("after").alias("temperature_after"),
        )
        .where(col("event_time") == col("last_time"))
        .where(
            (peak - col("temperature_before") >= min_jump)
            & (peak - col("temperature_after") >= min_jump)
        )
        .select(
            "start_seq",
            "device_id",
            "event_time",
            "peak_temperature",
            "temperature_before",
            "temperature_after",
        )
    )


def _with_hold_duration(silver: DataFrame, max_hold: timedelta) -> DataFrame:
    """Add ``held``: microseconds until the next temperature reading, capped at ``max_hold``, or 0 for the last one."""
    timeline = _build_temperature_timeline(silver).with_frames(
        lambda window: {"until": lead("event_time").over(window)}, following=1
    )
    hold_micros = least(
        micros_between("event_time", coalesce("until", "event_time")),
        lit(to_micros(max_hold)),
    )
    return timeline.rows().withColumns(
        {"held": hold_micros, "event_date": utc_date("event_time")}
    )


def health_durations(
    silver: DataFrame, max_hold: timedelta = INACTIVITY_GAP
) -> DataFrame:
    """Sum the time that each device spent in each health status per day.

    A reading's status lasts until the next reading, up to ``max_hold``, and is attributed to its own event date.
    """
    return (
        classify_health(_with_hold_duration(silver, max_hold))
        .groupBy("device_id", "event_date", "health")
        .agg(
            count("*").alias("reading_count"),
            (F.sum("held") / to_micros(SECOND)).alias("seconds_held"),
        )
    )


def thermal_exposure_daily(
    silver: DataFrame, roster: DataFrame, max_hold: timedelta = INACTIVITY_GAP
) -> DataFrame:
    """Compute each device's daily time-weighted exposure above its limit, excluding implausible temperatures.

    The mean kinetic temperature is the constant temperature at which stored goods would degrade at the same rate.
    """
    valid_df = silver.where(col("temperature").between(*PLAUSIBLE_TEMPERATURE_RANGE))
    weighted_df = with_limits(
        _with_hold_duration(valid_df, max_hold).where(col("held") > 0), roster
    )
    excess = greatest(col("temperature") - col("temperature_limit"), lit(0.0))
    degradation_rate = exp(-_ACTIVATION_KELVIN / (col("temperature") + _ZERO_CELSIUS))
    mean_kinetic_temperature = (
        -_ACTIVATION_KELVIN / log(F.sum(degradation_rate * col("held")) / F.sum("held"))
        - _ZERO_CELSIUS
    )
    return weighted_df.groupBy("device_id", "event_date", "temperature_limit").agg(
        (F.sum("held") / to_micros(MINUTE)).alias("minutes_observed"),
        (F.sum(when(excess > 0, col("held")).otherwise(0)) / to_micros(MINUTE)).alias(
            "minutes_above"
        ),
        (F.sum(excess * col("held")) / to_micros(MINUTE)).alias("degree_minutes_above"),
        mean_kinetic_temperature.alias("mean_kinetic_temperature"),
    )


def detect_health_changes(silver: DataFrame) -> DataFrame:
    """Return the readings that change their device's health status, processing them in ``seq`` order.

    Every device starts as OK. Out-of-order readings, older than one already received, are skipped.
    """
    return (
        _build_temperature_timeline(silver, order=["seq"])
        .transform(classify_health)
        .with_running_max("newest_time", col("event_time"))
        .where(col("event_time") == col("newest_time"))
        .with_frames(
            lambda window: {
                "previous_health": lag("health", default="OK").over(window)
            },
            preceding=1,
        )
        .rows()
        .where(col("health") != col("previous_health"))
        .select(
            "seq", "device_id", "event_time", "temperature", "previous_health", "health"
        )
    )


def build_activity_spans(
    silver: DataFrame, gap: timedelta = INACTIVITY_GAP
) -> DataFrame:
    """Aggregate readings into one span, ``first_seen`` to ``last_seen``, per device and time bucket of length ``gap``.

    A span is too short to contain an inactivity gap, so gap detection gives the same result on spans as on readings.
    """
    return (
        silver.groupBy("device_id", floor_time("event_time", gap))
        .agg(
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
        )
        .select("device_id", "first_seen", "last_seen")
    )


def merge_activity_spans(
    spans: DataFrame, gap: timedelta = INACTIVITY_GAP
) -> DataFrame:
    """Merge each device's spans that are at most ``gap`` apart, and add the next span's start as ``resumed_at``."""
    ordered_window = Window.partitionBy("device_id").orderBy("first_seen")
    previous_end = F.max("last_seen").over(
        ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "after_silence", micros_between(previous_end, "first_seen") > to_micros(gap)
        )
        .withColumn("stretch", count_if("after_silence").over(ordered_window))
        .groupBy("device_id", "stretch")
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .select(
            "device_id",
            "first_seen",
            "last_seen",
            lead("first_seen").over(ordered_window).alias("resumed_at"),
        )
    )

"""Load test data: deterministic synthetic readings for a fleet, and fault injection for real readings."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros, when

from emberline.functions.clock import MILLISECOND, format_iso_millis, to_micros
from emberline.functions.draws import KeyedRandom
from emberline.operators.timeline import with_row_number

# Ranges for generated measurements: temperature in degrees Celsius, humidity in percent.
NORMAL_TEMPERATURE_RANGE = (18.0, 32.0)
FAULT_TEMPERATURE_RANGE = (80.0, 95.0)
NORMAL_HUMIDITY_RANGE = (35.0, 65.0)

DEFAULT_START_TIME = datetime(2025, 1, 1, tzinfo=UTC)


def inject_faults(
    readings: DataFrame,
    overheat_when: Column,
    corrupt_when: Column,
    key: str = "seq",
    seed: int = 0,
) -> DataFrame:
    """Set a fault temperature and WARNING status where ``overheat_when``, and null humidity where ``corrupt_when``.

    Both conditions are evaluated on the original values, and a reading can match both. The injected temperature
    depends only on ``key`` and ``seed``.
    """
    fault_temperature = KeyedRandom(col(key), seed).uniform(
        "fault temperature", *FAULT_TEMPERATURE_RANGE
    )
    return readings.withColumns(
        {
            "temperature": when(overheat_when, fault_temperature).otherwise(
                col("temperature")
            ),
            "status": when(overheat_when, "WARNING").otherwise(col("status")),
            "humidity": when(corrupt_when, None).otherwise(col("humidity")),
        }
    )


def generate_readings_from_ticks(
    ticks: DataFrame,
    roster: DataFrame,
    anomaly_rate: float = 0.05,
    null_rate: float = 0.03,
    seed: int = 0,
) -> DataFrame:
    """Generate a raw reading from a random roster device for each ``(value, timestamp)`` row in ``ticks``.

    Spark's ``rate`` source has these columns and can be used to generate an unbounded stream.
    """
    rng = KeyedRandom(col("reading_no"), seed)
    devices = with_row_number(roster.select("device_id"), "device_no", ["device_id"])
    normal_readings = (
        ticks.withColumnRenamed("value", "reading_no")
        .withColumn("device_no", rng.below("device", max(roster.count(), 1)) + 1)
        .join(devices, "device_no")
        .select(
            "reading_no",
            "device_id",
            format_iso_millis("timestamp").alias("event_time"),
            rng.uniform("temperature", *NORMAL_TEMPERATURE_RANGE).alias("temperature"),
            rng.uniform("humidity", *NORMAL_HUMIDITY_RANGE).alias("humidity"),
            lit("OK").alias("status"),
        )
    )
    is_overheating = rng.chance("overheat", anomaly_rate)
    is_corrupt = rng.chance("corrupt", null_rate)
    return inject_faults(
        normal_readings, is_overheating, is_corrupt, "reading_no", seed
    )


def synthetic_readings(
    roster: DataFrame,
    n: int,
    anomaly_rate: float = 0.05,
    null_rate: float = 0.03,
    seed: int = 0,
    start: datetime = DEFAULT_START_TIME,
    step: timedelta = MILLISECOND,
) -> DataFrame:
    """Generate ``n`` raw readings, one per ``step`` from ``start``. The output is deterministic for a given seed."""
    timestamp = timestamp_micros(unix_micros(lit(start)) + col("id") * to_micros(step))
    ticks = roster.sparkSession.range(n).select(
        col("id").alias("value"), timestamp.alias("timestamp")
    )
    return generate_readings_from_ticks(ticks, roster, anomaly_rate, null_rate, seed)

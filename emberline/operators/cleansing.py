"""Bronze-to-Silver cleansing rules and handling of rejected readings.

All transformations are row-level and support both batch and streaming DataFrames.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, when

from emberline.functions.clock import parse_any_time, parse_device_time, time_of_day
from emberline.functions.measures import exceeds
from emberline.functions.payloads import file_basename
from emberline.rules import OVERHEAT_THRESHOLD, UTC_TIME_PATTERN


def parse_event_time(readings: DataFrame, pattern: str = UTC_TIME_PATTERN) -> DataFrame:
    """Parse ``event_time`` as a timestamp using ``pattern``. Invalid values become null."""
    # Without the explode, Spark would inline the expression into the next filter and parse each value twice.
    return readings.withColumn(
        "event_time", explode(array(parse_device_time("event_time", pattern)))
    )


def drop_missing_device(readings: DataFrame) -> DataFrame:
    """Drop readings with a null ``device_id``. An empty string is a valid ID."""
    return readings.where(col("device_id").isNotNull())


def drop_missing_event_time(readings: DataFrame) -> DataFrame:
    """Drop readings whose parsed time is null."""
    return readings.where(col("event_time").isNotNull())


def drop_missing_humidity(readings: DataFrame) -> DataFrame:
    """Drop readings with null humidity, even overheating ones."""
    return readings.where(col("humidity").isNotNull())


def round_temperature(readings: DataFrame, scale: int = 1) -> DataFrame:
    """Round temperatures by their decimal value, with ties away from zero: 80.05 becomes 80.1."""
    return readings.withColumn("temperature", F.round("temperature", scale))


def cleanse(bronze: DataFrame, time_pattern: str = UTC_TIME_PATTERN) -> DataFrame:
    """Cleanse Bronze rows into Silver. Duplicates, null temperatures and implausible measurements are kept."""
    return (
        bronze.transform(drop_missing_device)
        .transform(drop_missing_humidity)
        .transform(parse_event_time, time_pattern)
        .transform(drop_missing_event_time)
        .transform(round_temperature)
    )


def has_invalid_event_time() -> Column:
    """Return whether a Bronze row's event time is missing or not a valid timestamp in the device UTC format."""
    return parse_device_time("event_time").isNull()


def reject_reason() -> Column:
    """Return the first :func:`cleanse` rule that a Bronze row fails, or null for a clean row."""
    return (
        when(col("device_id").isNull(), "missing_device")
        .when(has_invalid_event_time(), "bad_event_time")
        .when(col("humidity").isNull(), "missing_humidity")
    )


def is_clean() -> Column:
    """Return whether :func:`cleanse` keeps a Bronze row."""
    return reject_reason().isNull()


def rejected_readings(bronze: DataFrame) -> DataFrame:
    """Return the rows that :func:`cleanse` drops, unchanged, with their ``reject_reason``."""
    return bronze.where(~is_clean()).withColumn("reject_reason", reject_reason())


def recover_event_times(bronze: DataFrame) -> DataFrame:
    """Reparse the rows rejected only for an invalid event time, keeping the original string as ``raw_time``.

    ``event_time`` is the recovered timestamp, or null if the string is unparseable or ambiguous.
    """
    rejected_df = (
        bronze.transform(drop_missing_device)
        .transform(drop_missing_humidity)
        .where(has_invalid_event_time())
    )
    return rejected_df.withColumns(
        {"raw_time": col("event_time"), "event_time": parse_any_time("event_time")}
    )


def flag_readings(
    bronze: DataFrame, threshold: float = OVERHEAT_THRESHOLD
) -> DataFrame:
    """Flag raw readings for overheating (before and after rounding), missing humidity and device warnings."""
    return bronze.select(
        "seq",
        "device_id",
        exceeds(col("temperature"), threshold).alias("overheat_raw"),
        exceeds(F.round("temperature", 1), threshold).alias("overheat_rounded"),
        col("humidity").isNull().alias("missing_humidity"),
        col("status").eqNullSafe("WARNING").alias("device_warned"),
        file_basename("_input_file_name").alias("file_name"),
    )


def clean_readings_view(silver: DataFrame) -> DataFrame:
    """Format readings for display: drop lineage, round measurements to one decimal and add the UTC time of day."""
    return silver.select(
        "seq",
        "device_id",
        "event_time",
        F.round("temperature", 1).alias("temperature"),
        F.round("humidity", 1).alias("humidity"),
        "status",
        time_of_day("event_time", millis=True).alias("time_of_day"),
    )

"""Time-based cutoff between training data and holdout data."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, timestamp_micros, unix_micros

from emberline.functions.clock import DAY, subtract_duration


def holdout_cutoff(silver: DataFrame, holdout_duration: timedelta = DAY) -> Column:
    """Return the latest event time minus ``holdout_duration``, as a literal to allow predicate pushdown."""
    (latest_micros,) = silver.agg(unix_micros(F.max("event_time"))).first()
    return subtract_duration(
        timestamp_micros(lit(latest_micros).cast("long")), holdout_duration
    )

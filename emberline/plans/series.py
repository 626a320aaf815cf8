"""Jobs that convert irregular readings into time series for charts and further analysis."""

from pyspark.sql import DataFrame, SparkSession

from emberline.operators import rolling, series
from emberline.plans import sql
from emberline.sources.tables import read_table


def trailing_window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each reading, compute the mean, maximum and alert over its device's exact trailing five-minute window."""
    return rolling.trailing_window_stats(read_table(spark, data_dir, "silver_readings"))


TRAILING_WINDOW_STATS_SQL = f"""
    SELECT seq, device_id, event_time, count(*) OVER frame AS reading_count,
           {sql.mean("temperature", over="OVER frame")} AS avg_temperature,
           max(temperature) OVER frame AS max_temperature, {sql.ALERT_STATUS}
    FROM silver_readings
    WINDOW frame AS (PARTITION BY device_id ORDER BY epoch_us(event_time) RANGE 299999999 PRECEDING)"""


def minute_series_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample readings to one value per device and minute, forward-filling for up to ten minutes."""
    return series.minute_series_fill(read_table(spark, data_dir, "silver_readings"))


MINUTE_SERIES_FILL_SQL = f"""
    SELECT device_id, date_trunc('minute', event_time) + to_minutes(age) AS minute_start,
           temperature, humidity, age::INT AS age_minutes
    FROM (SELECT *, unnest(range(11)) AS age FROM {sql.MEASURED_READINGS})
    QUALIFY row_number() OVER (PARTITION BY device_id, minute_start ORDER BY event_time DESC, seq DESC) = 1"""


def smoothed_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply exponential smoothing to each device's temperature to distinguish sustained heat from isolated spikes."""
    return series.smoothed_temperature(read_table(spark, data_dir, "silver_readings"))

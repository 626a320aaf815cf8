"""Jobs that profile late-arriving readings to tune the watermark delay and audit its impact."""

from pyspark.sql import DataFrame, SparkSession

from emberline.operators import lateness
from emberline.plans import sql
from emberline.sources.tables import read_table


def ingestion_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly ingestion volume and the lag between event time and ingestion time."""
    return lateness.ingestion_lag_profile(
        read_table(spark, data_dir, "silver_readings")
    )


INGESTION_LAG_PROFILE_SQL = """
    WITH lags AS (
        SELECT date_trunc('hour', _ingested_time) AS hour_start, _input_file_name,
               (epoch_us(_ingested_time) - epoch_us(event_time)) / 1e6 AS lag
        FROM silver_readings),
    ranked AS (
        SELECT *, count(*) OVER (PARTITION BY hour_start ORDER BY lag) AS reached,
               count(*) OVER (PARTITION BY hour_start) AS total
        FROM lags)
    SELECT hour_start, count(*) AS record_count, count(DISTINCT _input_file_name) AS file_count,
           min(lag) FILTER (100 * reached >= 50 * total) AS median_lag,
           min(lag) FILTER (100 * reached >= 95 * total) AS p95_lag, max(lag) AS max_lag,
           count(*) FILTER (lag > 600) AS late_rows, count(*) FILTER (lag < 0) AS ahead_rows
    FROM ranked GROUP BY ALL"""


def lateness_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings that each candidate watermark delay would drop."""
    return lateness.lateness_sweep(read_table(spark, data_dir, "silver_readings"))


LATENESS_SWEEP_SQL = f"""
    WITH fronts AS (
        SELECT *, max(event_time) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS front
        FROM silver_readings),
    misses AS (
        SELECT delay_minutes, seq, temperature,
               count(*) FILTER (window_end <= front - to_minutes(delay_minutes)) AS missed
        FROM (SELECT unnest([1, 5, 10, 30, 60, 360]) AS delay_minutes) LEFT JOIN {sql.sliding_windows_sql("fronts")} ON true
        GROUP BY ALL)
    SELECT delay_minutes, count(seq) AS total_readings, count(*) FILTER (missed BETWEEN 1 AND 4) AS partly_dropped,
           count(*) FILTER (missed = 5) AS fully_dropped,
           count(*) FILTER (missed = 5 AND temperature > 80) AS overheats_dropped
    FROM misses GROUP BY ALL"""


def gold_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare Gold streamed from daily batches with a full recomputation to find windows that missed late data."""
    return lateness.gold_reconciliation(read_table(spark, data_dir, "silver_readings"))


GOLD_RECONCILIATION_SQL = f"""
    SELECT device_id, window_start, count(*) AS total_readings, count(*) FILTER (missed) AS missed_readings,
           max(temperature) AS full_max, max(temperature) FILTER (NOT missed) AS streamed_max,
           (full_max > 80) IS TRUE AND (streamed_max > 80) IS NOT TRUE AS alert_missed
    FROM {sql.daily_replay_sql()} GROUP BY device_id, window_start HAVING missed_readings > 0"""


def device_clock_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect reset or fast device clocks. A fast clock advances the watermark early for all devices."""
    return lateness.device_clock_skew(read_table(spark, data_dir, "silver_readings"))


DEVICE_CLOCK_SKEW_SQL = """
    SELECT device_id, count(*) AS reading_count, count(*) FILTER (lag < 0) AS ahead_readings,
           coalesce(max(-lag) FILTER (lag < 0), 0) AS seconds_ahead,
           count(*) FILTER (lag > 600 AND lag <= 365 * 86400) AS late_readings,
           count(*) FILTER (lag > 365 * 86400) AS reset_readings
    FROM (SELECT device_id, (epoch_us(_ingested_time) - epoch_us(event_time)) / 1e6 AS lag FROM silver_readings)
    GROUP BY ALL"""


def alert_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each alert's latency to the live alert table and to Gold."""
    return lateness.alert_delays(read_table(spark, data_dir, "silver_readings"))


ALERT_DELAYS_SQL = f"""
    WITH windows AS (
        SELECT device_id, window_start, window_end, min(event_time) AS first_overheat,
               min(_ingested_time) AS first_ingested
        FROM {sql.sliding_windows_sql()} WHERE temperature > 80 GROUP BY ALL),
    closings AS (
        FROM windows ASOF LEFT JOIN (
            SELECT event_time - INTERVAL 10 MINUTE AS watermark,
                   min(_ingested_time) OVER (ORDER BY event_time DESC) AS closed_at
            FROM silver_readings) ON window_end <= watermark)
    SELECT device_id, window_start, first_overheat, closed_at,
           (epoch_us(first_ingested) - epoch_us(first_overheat)) / 1e6 AS live_delay,
           CASE WHEN first_ingested <= closed_at THEN (epoch_us(closed_at) - epoch_us(first_overheat)) / 1e6 END
               AS gold_delay
    FROM closings"""

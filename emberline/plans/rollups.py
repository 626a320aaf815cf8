"""Jobs that aggregate readings for long-range charts, retention and planning."""

from pyspark.sql import DataFrame, SparkSession

from emberline.operators import rollups
from emberline.plans import sql
from emberline.schemas import DATE_COLUMN
from emberline.sources.folders import create_scratch_path
from emberline.sources.stored import partition_by_date, publish
from emberline.sources.tables import read_table


def hourly_device_rollup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate readings by device and hour, and write the result to a table."""
    out_dir = out_dir or create_scratch_path(spark, "hourly")
    hourly_rollup = rollups.hourly_device_rollup(
        read_table(spark, data_dir, "silver_readings")
    )
    return publish(
        hourly_rollup, f"{out_dir}/device_hours", partition_by_date("hour_start")
    ).drop(DATE_COLUMN)


HOURLY_DEVICE_ROLLUP_SQL = f"""
    SELECT device_id, date_trunc('hour', event_time) AS hour_start, count(*) AS reading_count,
           count(*) FILTER (temperature > 80) AS overheat_readings, min(temperature) AS min_temperature,
           {sql.mean("temperature")} AS avg_temperature, max(temperature) AS max_temperature,
           {sql.mean("humidity")} AS avg_humidity
    FROM silver_readings GROUP BY ALL"""


def site_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily aggregates by site, by asset type and for the whole fleet."""
    roster = read_table(spark, data_dir, "device_roster")
    return rollups.site_daily_rollup(
        read_table(spark, data_dir, "silver_readings"), roster
    )


SITE_DAILY_ROLLUP_SQL = f"""
    SELECT event_time::DATE AS event_date, grain, group_name, count(DISTINCT device_id) AS device_count,
           count(*) AS reading_count, count(*) FILTER (temperature > 80) AS overheat_readings,
           {sql.mean("temperature", 2)} AS avg_temperature, max(temperature) AS max_temperature
    FROM (SELECT *, unnest(['site', 'asset_type', 'fleet']) AS grain, unnest([site, asset_type, NULL]) AS group_name
          FROM silver_readings LEFT JOIN device_roster USING (device_id))
    GROUP BY ALL"""


def approx_temperature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each device's median and upper temperature quantiles over its full history, for tuning thresholds."""
    return rollups.approx_temperature_quantiles(
        read_table(spark, data_dir, "silver_readings")
    )


def approx_active_devices(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write hourly sketches and use them to estimate distinct device and file counts per hour, per day and overall."""
    out_dir = out_dir or create_scratch_path(spark, "sketches")
    sketches = rollups.hourly_sketches(read_table(spark, data_dir, "bronze_readings"))
    return rollups.approx_active_devices(
        publish(sketches, f"{out_dir}/hourly_sketches")
    )

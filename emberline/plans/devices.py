"""Jobs that report current device and fleet status."""

from pyspark.sql import DataFrame, SparkSession

from emberline.operators import devices, episodes
from emberline.plans import sql
from emberline.sources.tables import read_table


def current_device_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean and max temperature and alert status over each device's latest 15 readings."""
    return devices.current_device_state(read_table(spark, data_dir, "silver_readings"))


CURRENT_DEVICE_STATE_SQL = f"""
    SELECT device_id, max(event_time) - INTERVAL 5 MINUTE AS window_start, max(event_time) AS window_end,
           {sql.mean("temperature")} AS avg_temperature, max(temperature) AS max_temperature, {sql.ALERT_STATUS}
    FROM (FROM silver_readings QUALIFY row_number() OVER ({sql.NEWEST_FIRST}) <= 15) GROUP BY device_id"""


def latest_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest temperature and humidity for each reporting device."""
    return devices.latest_reading(read_table(spark, data_dir, "silver_readings"))


LATEST_READING_SQL = f"""
    SELECT device_id, seq, event_time, temperature, humidity FROM silver_readings
    QUALIFY row_number() OVER ({sql.NEWEST_FIRST}) = 1"""


def recent_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's latest 15 temperatures as a chart series."""
    return devices.recent_history(read_table(spark, data_dir, "silver_readings"))


RECENT_HISTORY_SQL = f"""
    SELECT device_id, (row_number() OVER ({sql.BY_EVENT_TIME}) - 1)::INT AS point_index, event_time, temperature
    FROM (FROM silver_readings QUALIFY row_number() OVER ({sql.NEWEST_FIRST}) <= 15)
    QUALIFY count(*) OVER (PARTITION BY device_id) >= 2"""


def newest_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current state of the five newest devices by first-seen time."""
    return devices.newest_devices(read_table(spark, data_dir, "silver_readings"))


NEWEST_DEVICES_SQL = f"""
    SELECT row_number() OVER (ORDER BY first_seen DESC, device_id)::INT AS place, first_seen, state.*
    FROM ({CURRENT_DEVICE_STATE_SQL}) AS state
    JOIN (SELECT device_id, min(event_time) AS first_seen FROM silver_readings GROUP BY ALL) USING (device_id)
    QUALIFY place <= 5"""


def fleet_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest measurements and health status for each registered device."""
    roster = read_table(spark, data_dir, "device_roster")
    return devices.fleet_status(roster, read_table(spark, data_dir, "silver_readings"))


FLEET_STATUS_SQL = f"""
    SELECT device_id, event_time AS last_seen, temperature, humidity, {sql.HEALTH} AS health
    FROM device_roster LEFT JOIN ({LATEST_READING_SQL}) USING (device_id)"""


def roster_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the roster with Silver readings to find unregistered, never-seen and stale devices."""
    roster = read_table(spark, data_dir, "device_roster")
    return devices.roster_reconciliation(
        roster, read_table(spark, data_dir, "silver_readings")
    )


_PLAIN_ID = "translate(trim(device_id, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS plain_id"

ROSTER_RECONCILIATION_SQL = f"""
    WITH devices AS (
        SELECT device_id, {_PLAIN_ID}, count(seq) AS reading_count, max(_ingested_time) AS last_ingested,
               count(device_roster.device_id) = 0 AS unregistered
        FROM silver_readings FULL JOIN device_roster USING (device_id) GROUP BY ALL)
    SELECT device_id, reading_count, last_ingested,
           CASE WHEN unregistered THEN 'unregistered' WHEN reading_count = 0 THEN 'never_seen'
                WHEN last_ingested <= max(last_ingested) OVER () - INTERVAL 1 HOUR THEN 'stale'
                ELSE 'active' END AS standing,
           CASE WHEN unregistered THEN spelling END AS likely_id
    FROM devices LEFT JOIN (SELECT {_PLAIN_ID}, min(device_id) AS spelling FROM device_roster GROUP BY ALL)
    USING (plain_id)"""


def health_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the time each device spent healthy, warm and overheating per day."""
    return episodes.health_durations(read_table(spark, data_dir, "silver_readings"))


HEALTH_DURATIONS_SQL = f"""
    SELECT device_id, event_time::DATE AS event_date, {sql.HEALTH} AS health, count(*) AS reading_count,
           sum(least(epoch_us(coalesce(next_time, event_time)) - epoch_us(event_time), 600000000)) / 1e6
               AS seconds_held
    FROM (SELECT *, lead(event_time) OVER ({sql.BY_EVENT_TIME}) AS next_time FROM {sql.MEASURED_READINGS}) GROUP BY ALL"""


def thermal_exposure_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each device's daily time and degree-minutes above its limit, to assess cold-chain spoilage."""
    roster = read_table(spark, data_dir, "device_roster")
    return episodes.thermal_exposure_daily(
        read_table(spark, data_dir, "silver_readings"), roster
    )


THERMAL_EXPOSURE_DAILY_SQL = f"""
    WITH held AS (
        SELECT * REPLACE (coalesce(temperature_limit, 80) AS temperature_limit),
               least(epoch_us(lead(event_time, 1, event_time) OVER ({sql.BY_EVENT_TIME})) - epoch_us(event_time), 6e8)
                   / 6e7 AS minutes_held
        FROM silver_readings LEFT JOIN device_roster USING (device_id) WHERE temperature BETWEEN -50 AND 150)
    SELECT device_id, event_time::DATE AS event_date, temperature_limit, sum(minutes_held) AS minutes_observed,
           sum(if(temperature > temperature_limit, minutes_held, 0)) AS minutes_above,
           sum(greatest(temperature - temperature_limit, 0) * minutes_held) AS degree_minutes_above,
           -1e4 / ln(sum(exp(-1e4 / (temperature + 273.15)) * minutes_held) / sum(minutes_held)) - 273.15
               AS mean_kinetic_temperature
    FROM held WHERE minutes_held > 0 GROUP BY ALL"""

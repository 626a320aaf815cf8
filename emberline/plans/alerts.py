"""Batch jobs for raising and triaging overheat alerts."""

from pyspark.sql import DataFrame, SparkSession

from emberline.operators import alerts, episodes, neighbours, rolling, windows
from emberline.plans import sql
from emberline.sources.tables import read_table


def window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full Gold table in batch: sliding-window means, maximum and alert status per device."""
    return windows.window_stats(read_table(spark, data_dir, "silver_readings"))


WINDOW_STATS_SQL = f"FROM {sql.gold()}"


def rolling_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each reading, compute the mean, maximum and alert status over its device's last 15 readings."""
    return rolling.rolling_alerts(read_table(spark, data_dir, "silver_readings"))


ROLLING_ALERTS_SQL = sql.rolling_alerts("event_time, seq")


def alert_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings with an active rolling alert and readings whose own temperature exceeds the threshold."""
    return rolling.alert_total(read_table(spark, data_dir, "silver_readings"))


ALERT_TOTAL_SQL = f"""
    SELECT (SELECT count(*) FROM ({ROLLING_ALERTS_SQL}) WHERE alert_status = 'CRITICAL') AS alert_total,
           (SELECT count(*) FROM silver_readings WHERE temperature > 80) AS overheat_readings"""


def overheat_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each device's overlapping critical windows into incidents, so that each fault is reported once."""
    return alerts.overheat_incidents(read_table(spark, data_dir, "silver_readings"))


OVERHEAT_INCIDENTS_SQL = f"""
    WITH marked AS (
        SELECT *, window_start > lag(window_end) OVER (PARTITION BY device_id ORDER BY window_start) AS apart
        FROM {sql.CRITICAL_WINDOWS}),
    incidents AS (
        SELECT device_id, min(window_start) AS incident_start, max(window_end) AS incident_end,
               count(*) AS critical_windows
        FROM (SELECT *, count(*) FILTER (apart) OVER (PARTITION BY device_id ORDER BY window_start) AS incident
              FROM marked)
        GROUP BY device_id, incident)
    SELECT incidents.*, count(*) AS overheat_readings, max(temperature) AS peak_temperature
    FROM incidents JOIN silver_readings USING (device_id)
    WHERE temperature > 80 AND event_time >= incident_start AND event_time < incident_end GROUP BY ALL"""


def limit_excursions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each excursion above a device's own temperature limit, for cold-chain and server-room records."""
    roster = read_table(spark, data_dir, "device_roster")
    return episodes.limit_excursions(
        read_table(spark, data_dir, "silver_readings"), roster
    )


LIMIT_EXCURSIONS_SQL = f"""
    WITH readings AS (
        SELECT * REPLACE (coalesce(temperature_limit, 80) AS temperature_limit)
        FROM {sql.MEASURED_READINGS} LEFT JOIN device_roster USING (device_id)),
    spells AS (
        SELECT *, lead(event_time) OVER ({sql.BY_EVENT_TIME}) AS next_time,
               count(*) FILTER (temperature <= temperature_limit) OVER ({sql.BY_EVENT_TIME}) AS spell
        FROM readings)
    SELECT first(seq ORDER BY event_time, seq) AS start_seq, device_id, temperature_limit,
           min(event_time) AS started_at, max(event_time) AS last_above,
           last(next_time ORDER BY event_time, seq) AS recovered_at,
           count(*) AS reading_count, max(temperature) AS peak_temperature
    FROM spells WHERE temperature > temperature_limit GROUP BY device_id, temperature_limit, spell"""


def worst_devices_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each day's top ten devices by critical window count, to prioritize maintenance."""
    return alerts.worst_devices_daily(read_table(spark, data_dir, "silver_readings"))


WORST_DEVICES_DAILY_SQL = f"""
    SELECT event_date,
           row_number() OVER (
               PARTITION BY event_date ORDER BY critical_windows DESC, peak_temperature DESC, device_id)::INT AS place,
           device_id, critical_windows, peak_temperature
    FROM (SELECT window_start::DATE AS event_date, device_id, count(*) AS critical_windows,
                 max(max_temperature) AS peak_temperature
          FROM {sql.CRITICAL_WINDOWS} GROUP BY ALL)
    QUALIFY place <= 10"""


def alert_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each critical window back to the source files whose readings triggered the alert."""
    return alerts.alert_lineage(read_table(spark, data_dir, "silver_readings"))


ALERT_LINEAGE_SQL = f"""
    SELECT device_id, window_start, _input_file_name, count(*) AS overheat_readings,
           max(temperature) AS max_temperature, min(_ingested_time) AS first_ingested
    FROM {sql.sliding_windows_sql()} WHERE temperature > 80 GROUP BY ALL"""


def alert_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest candidate alert thresholds on historical readings and count the alerts each would raise."""
    return alerts.alert_threshold_sweep(read_table(spark, data_dir, "silver_readings"))


ALERT_THRESHOLD_SWEEP_SQL = f"""
    SELECT threshold, count(DISTINCT seq) AS overheat_readings,
           count(DISTINCT (device_id, window_start)) FILTER (seq IS NOT NULL) AS critical_windows,
           count(DISTINCT device_id) AS alerting_devices
    FROM (SELECT unnest([30, 50, 60, 70, 75, 80, 85, 90]) AS threshold)
    LEFT JOIN {sql.sliding_windows_sql()} ON temperature > threshold GROUP BY ALL"""


def suppressed_overheats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overheating readings dropped during cleansing for null humidity, and whether an alert covered them."""
    return alerts.suppressed_overheats(read_table(spark, data_dir, "bronze_readings"))


SUPPRESSED_OVERHEATS_SQL = f"""
    WITH dry AS (SELECT * REPLACE (0.0 AS humidity) FROM bronze_readings WHERE bronze_readings.humidity IS NULL)
    SELECT seq, device_id, event_time, temperature, (count(*) FILTER (max_temperature > 80))::INT AS critical_windows
    FROM {sql.sliding_windows_sql(sql.silver("dry"))}
    LEFT JOIN {sql.gold(sql.sliding_windows_sql(sql.silver()))} USING (device_id, window_start)
    WHERE temperature > 80 GROUP BY ALL"""


def co_overheat_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group devices at the same site that overheat together, which suggests a shared cooling fault."""
    roster = read_table(spark, data_dir, "device_roster")
    return neighbours.co_overheat_groups(
        read_table(spark, data_dir, "silver_readings"), roster
    )


CO_OVERHEAT_GROUPS_SQL = """
    WITH RECURSIVE hot AS (
        SELECT DISTINCT device_id, site, date_trunc('minute', event_time) AS hot_minute
        FROM silver_readings JOIN device_roster USING (device_id) WHERE temperature > 80),
    links AS (
        SELECT site, own.device_id, other.device_id AS partner
        FROM hot AS own JOIN hot AS other USING (site, hot_minute)
        WHERE own.device_id <> other.device_id GROUP BY ALL HAVING count(*) >= 5),
    reached AS (
        SELECT device_id, partner FROM links
        UNION SELECT reached.device_id, links.partner FROM reached JOIN links ON reached.partner = links.device_id)
    SELECT device_id, site, group_id, group_size, link_count
    FROM (SELECT device_id, min(partner) AS group_id, count(*) AS group_size FROM reached GROUP BY ALL)
    JOIN (SELECT device_id, site, count(*) AS link_count FROM links GROUP BY ALL) USING (device_id)"""


def lone_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect likely false alarms: isolated spikes at a single timestamp between much cooler readings."""
    return episodes.lone_spikes(read_table(spark, data_dir, "silver_readings"))


LONE_SPIKES_SQL = f"""
    SELECT first(seq ORDER BY seq) AS start_seq, device_id, min(event_time) AS event_time,
           max(temperature) AS peak_temperature, first(earlier ORDER BY seq) AS temperature_before,
           last(later ORDER BY seq) AS temperature_after
    FROM (SELECT *, lag(temperature) OVER in_order AS earlier, lead(temperature) OVER in_order AS later,
                 count(*) FILTER (temperature <= 80) OVER in_order AS spell
          FROM {sql.MEASURED_READINGS} WINDOW in_order AS ({sql.BY_EVENT_TIME}))
    WHERE temperature > 80 GROUP BY device_id, spell
    HAVING count(DISTINCT event_time) = 1
           AND peak_temperature - temperature_before >= 40 AND peak_temperature - temperature_after >= 40"""


def device_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each device's operating hours per overheat incident and mean incident duration, to plan maintenance."""
    return alerts.device_reliability(read_table(spark, data_dir, "silver_readings"))


DEVICE_RELIABILITY_SQL = f"""
    WITH steps AS (
        SELECT device_id, epoch_us(lead(event_time) OVER ({sql.BY_EVENT_TIME})) - epoch_us(event_time) AS step
        FROM silver_readings),
    running AS (SELECT device_id, sum(if(step <= 6e8, step, 0)) / 3.6e9 AS running_hours FROM steps GROUP BY ALL)
    SELECT device_id, running_hours, count(incident_start) AS incident_count,
           running_hours / nullif(incident_count, 0) AS hours_per_incident,
           avg(date_diff('minute', incident_start, incident_end)::DOUBLE) AS mean_incident_minutes
    FROM running LEFT JOIN ({OVERHEAT_INCIDENTS_SQL}) USING (device_id) GROUP BY device_id, running_hours"""

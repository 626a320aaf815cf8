"""Streaming jobs that monitor devices and emit updates in the micro-batch that detects an event."""

from pyspark.sql import DataFrame, SparkSession

from emberline import schemas
from emberline.operators.devices import limit_alerts
from emberline.plans import sql
from emberline.plans.alerts import OVERHEAT_INCIDENTS_SQL
from emberline.plans.devices import CURRENT_DEVICE_STATE_SQL
from emberline.sources.folders import create_scratch_path
from emberline.sources.landing import small_file_read_scope
from emberline.sources.layers import Lake, read_layer, read_layer_stream
from emberline.sources.replay import deliver_rows, stream_archive
from emberline.sources.tables import read_table, stream_table
from emberline.streaming.devices import (
    DeviceOutages,
    DeviceState,
    HealthChanges,
    RollingAlerts,
)
from emberline.streaming.monitor import LiveMonitor
from emberline.streaming.pipeline import append_to_lake
from emberline.streaming.runner import await_termination
from emberline.streaming.windows import (
    OpenWindowAlerts,
    cooling_failures_stream,
    incidents_stream,
)


def live_monitor_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream landing files into running counters, rolling alerts and one status card per registered device."""
    lake = Lake(out_dir or create_scratch_path(spark, "monitor"))
    monitor = LiveMonitor(spark, lake.table("monitor"))
    with small_file_read_scope(spark, lake.landing):
        await_termination(
            monitor.start(
                stream_archive(
                    read_table(spark, data_dir, "landing_files"), lake.landing
                )
            )
        )
    return monitor.read_cards(read_table(spark, data_dir, "device_roster"))


LIVE_MONITOR_STREAM_SQL = f"""
    WITH arrivals AS (
        SELECT *, row_number() OVER frame AS arrival, max(temperature) OVER frame AS max_temperature,
               {sql.mean("temperature", over="OVER frame")} AS avg_temperature
        FROM {sql.silver(sql.FILE_READINGS)}
        WINDOW frame AS (PARTITION BY device_id ORDER BY landed_time, file_name, place ROWS 14 PRECEDING)),
    cards AS (
        SELECT *, count(*) FILTER (max_temperature > 80) OVER (PARTITION BY device_id) AS alerts FROM arrivals
        QUALIFY arrival = count(*) OVER (PARTITION BY device_id))
    SELECT device_id, coalesce(arrival, 0) AS clean_readings, coalesce(alerts, 0) AS alert_readings, temperature,
           {sql.round_sql("humidity")} AS humidity, {sql.HEALTH} AS health, avg_temperature, max_temperature
    FROM device_roster LEFT JOIN cards USING (device_id)"""


def open_window_alerts_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Emit and update window alerts from daily batches without waiting for the windows to close."""
    lake = Lake(out_dir or create_scratch_path(spark, "open-alerts"))
    alerts = OpenWindowAlerts(spark, lake.table("open_alerts"))
    for _ in deliver_rows(
        read_table(spark, data_dir, "silver_readings"), lake.table("silver")
    ):
        silver = read_layer_stream(
            spark, lake.table("silver"), schemas.TABLES["silver_readings"]
        )
        await_termination(alerts.start(silver))
    return alerts.read()


OPEN_WINDOW_ALERTS_STREAM_SQL = f"""
    WITH counted AS (FROM {sql.daily_replay_sql()} WHERE NOT missed)
    SELECT * EXCLUDE (avg_humidity, alert_status), window_end <= {sql.final_watermark_sql()} AS is_closed
    FROM {sql.gold("counted")} WHERE max_temperature > 80"""


def rolling_alerts_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Emit a rolling mean, max and alert status per reading, over its device's last 15 readings in arrival order."""
    alerts = RollingAlerts(
        spark, out_dir or create_scratch_path(spark, "rolling-alerts")
    )
    await_termination(alerts.start(stream_table(spark, data_dir, "silver_readings")))
    return alerts.read()


ROLLING_ALERTS_STREAM_SQL = sql.rolling_alerts("seq")


def device_state_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert one rolling-state row per device as readings arrive."""
    state = DeviceState(spark, out_dir or create_scratch_path(spark, "device-state"))
    await_termination(
        state.start(stream_table(spark, data_dir, "silver_readings", in_steps=True))
    )
    return state.read()


DEVICE_STATE_STREAM_SQL = CURRENT_DEVICE_STATE_SQL


def device_limit_alerts_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Alert on readings above a per-device limit (e.g. for a refrigerated truck), including the site to notify."""
    lake = Lake(out_dir or create_scratch_path(spark, "limit-alerts"))
    roster = read_table(spark, data_dir, "device_roster")
    alerts = limit_alerts(
        stream_table(spark, data_dir, "silver_readings", in_steps=True), roster
    )
    await_termination(append_to_lake(lake, "limit_alerts", alerts))
    return read_layer(spark, lake.table("limit_alerts"), alerts.schema)


DEVICE_LIMIT_ALERTS_STREAM_SQL = """
    SELECT seq, device_id, site, event_time, temperature, coalesce(temperature_limit, 80) AS temperature_limit
    FROM silver_readings LEFT JOIN device_roster USING (device_id)
    WHERE temperature > coalesce(device_roster.temperature_limit, 80)"""


def health_changes_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Emit one event per device health transition instead of one alert per reading."""
    health_changes = HealthChanges(
        spark, out_dir or create_scratch_path(spark, "health-changes")
    )
    await_termination(
        health_changes.start(stream_table(spark, data_dir, "silver_readings"))
    )
    return health_changes.read()


HEALTH_CHANGES_STREAM_SQL = f"""
    SELECT seq, device_id, event_time, temperature,
           lag(health, 1, 'OK') OVER (PARTITION BY device_id ORDER BY seq) AS previous_health, health
    FROM (SELECT *, {sql.HEALTH} AS health FROM {sql.MEASURED_READINGS}
          QUALIFY event_time = max(event_time) OVER (PARTITION BY device_id ORDER BY seq))
    QUALIFY health <> previous_health"""


def device_silence_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Record device outages (no readings for over ten minutes) and when reporting resumes."""
    outages = DeviceOutages(spark, out_dir or create_scratch_path(spark, "silences"))
    await_termination(
        outages.start(stream_table(spark, data_dir, "silver_readings", in_steps=True))
    )
    return outages.read()


DEVICE_SILENCE_STREAM_SQL = """
    SELECT device_id, event_time AS last_seen,
           lead(event_time) OVER (PARTITION BY device_id ORDER BY event_time) AS resumed_at
    FROM (SELECT DISTINCT device_id, event_time FROM silver_readings)
    QUALIFY coalesce(resumed_at, max(event_time) OVER ()) > event_time + INTERVAL 10 MINUTE"""


def overheat_incidents_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append one row per overheat incident as soon as it closes, for a ticket queue."""
    lake = Lake(out_dir or create_scratch_path(spark, "incidents"))
    incidents = incidents_stream(stream_table(spark, data_dir, "silver_readings"))
    await_termination(append_to_lake(lake, "incidents", incidents))
    return read_layer(spark, lake.table("incidents"), incidents.schema)


OVERHEAT_INCIDENTS_STREAM_SQL = f"""
    FROM ({OVERHEAT_INCIDENTS_SQL}) WHERE incident_end + INTERVAL 5 MINUTE <= {sql.final_watermark_sql()}"""


def site_cooling_failure_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append an alert for each site and closed window in which most reporting devices exceed their limits."""
    lake = Lake(out_dir or create_scratch_path(spark, "cooling-failures"))
    roster = read_table(spark, data_dir, "device_roster")
    failures = cooling_failures_stream(
        stream_table(spark, data_dir, "silver_readings"), roster
    )
    await_termination(append_to_lake(lake, "cooling_failures", failures))
    return read_layer(spark, lake.table("cooling_failures"), failures.schema)


SITE_COOLING_FAILURE_STREAM_SQL = f"""
    SELECT site, window_start, window_end, count(DISTINCT device_id) AS reporting_devices,
           count(DISTINCT device_id) FILTER (is_hot) AS hot_devices,
           max(temperature) FILTER (is_hot) AS max_temperature
    FROM (SELECT *, temperature > coalesce(temperature_limit, 80) AS is_hot
          FROM {sql.sliding_windows_sql(sql.MEASURED_READINGS)} JOIN device_roster USING (device_id))
    WHERE site IS NOT NULL AND window_end <= {sql.final_watermark_sql()}
    GROUP BY ALL HAVING hot_devices >= 2 AND 2 * hot_devices > reporting_devices"""

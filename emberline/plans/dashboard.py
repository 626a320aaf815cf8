"""Dashboard jobs: reports, widgets, panels and incremental refresh."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from emberline import schemas
from emberline.operators import cleansing, quality, reports, windows
from emberline.plans import sql
from emberline.sources.folders import create_scratch_path
from emberline.sources.layers import read_layer
from emberline.sources.replay import deliver_rows
from emberline.sources.stored import read_stored, upsert
from emberline.sources.tables import read_table, table_bytes
from emberline.streaming.dashboard import DashboardLayers

# About a million readings. Below this size, pre-filtering for overheating readings costs more than it saves.
PRUNE_FROM_BYTES = 2**24


def file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the record count and first and last ingestion time per file, newest first."""
    reports.register_views(bronze=read_table(spark, data_dir, "bronze_readings"))
    return spark.sql(reports.REPORT_SQL["file_audit"])


FILE_AUDIT_SQL = """
    SELECT _input_file_name, count(*) AS record_count,
           min(_ingested_time) AS ingestion_start, max(_ingested_time) AS ingestion_end
    FROM bronze_readings GROUP BY ALL ORDER BY ingestion_end DESC, _input_file_name"""


def device_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report reading counts and mean temperature and humidity per device and reported status."""
    reports.register_views(silver=read_table(spark, data_dir, "silver_readings"))
    return spark.sql(reports.REPORT_SQL["device_overview"])


DEVICE_OVERVIEW_SQL = f"""
    SELECT device_id, status, count(*) AS total_readings,
           {sql.mean("temperature", 2)} AS avg_temp, {sql.mean("humidity", 2)} AS avg_humidity
    FROM silver_readings GROUP BY ALL ORDER BY device_id, status NULLS LAST"""


def critical_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the five-minute windows in which each device overheated, computed from Bronze, newest first.

    Registers the full Gold view for SQL queries. For large tables, only readings near an overheating reading
    are aggregated, which produces the same result.
    """
    bronze = read_table(spark, data_dir, "bronze_readings")
    silver = cleansing.cleanse(bronze)
    reports.register_views(gold=windows.window_stats(silver))
    if table_bytes(spark, data_dir, "bronze_readings") < PRUNE_FROM_BYTES:
        return spark.sql(reports.REPORT_SQL["critical_windows"])
    # Filter before rounding to allow predicate pushdown. Rounding never lifts a value above the threshold.
    overheats = cleansing.cleanse(windows.filter_overheating(bronze))
    return reports.critical_windows(
        windows.window_stats(windows.filter_nearby_readings(silver, overheats))
    )


CRITICAL_WINDOWS_SQL = f"""
    SELECT * EXCLUDE (avg_humidity) FROM {sql.gold(sql.sliding_windows_sql(sql.silver()))}
    WHERE max_temperature > 80 ORDER BY window_start DESC, device_id"""


def alerts_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count critical windows per device for the bar chart."""
    # Filtering first is safe: only overheating readings determine whether a window is critical.
    overheats = windows.filter_overheating(
        read_table(spark, data_dir, "silver_readings")
    )
    return reports.alerts_by_device(windows.window_stats(overheats))


ALERTS_BY_DEVICE_SQL = f"SELECT device_id, count(*) AS critical_windows FROM {sql.CRITICAL_WINDOWS} GROUP BY ALL"


def temperature_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean temperature per device and sliding window for the line chart."""
    return reports.temperature_trend(
        windows.window_stats(read_table(spark, data_dir, "silver_readings"))
    )


TEMPERATURE_TREND_SQL = (
    f"SELECT device_id, window_start, avg_temperature FROM {sql.gold()} ORDER BY ALL"
)


def ingested_last_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records ingested in the hour ending at the latest ingestion time, for the headline counter."""
    return reports.ingested_last_hour(read_table(spark, data_dir, "bronze_readings"))


INGESTED_LAST_HOUR_SQL = """
    SELECT max(_ingested_time) AS as_of, count(*) AS record_count FROM bronze_readings
    WHERE _ingested_time > (SELECT max(_ingested_time) - INTERVAL 1 HOUR FROM bronze_readings)"""


def layer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count landing files, Bronze rows, Silver rows and devices with a current state."""
    return quality.layer_counts(read_table(spark, data_dir, "bronze_readings"))


LAYER_COUNTS_SQL = f"""
    SELECT 'landing' AS layer, count(DISTINCT _input_file_name) AS row_count FROM bronze_readings
    UNION ALL SELECT 'bronze', count(*) FROM bronze_readings
    UNION ALL SELECT 'silver', count(*) FROM {sql.silver()}
    UNION ALL SELECT 'device_state', count(DISTINCT device_id) FROM {sql.silver()}"""


def layer_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten arbitrary Silver rows as a sanity check."""
    return reports.preview(read_table(spark, data_dir, "silver_readings"))


def latest_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest five Bronze rows by ingestion time and the latest five Silver rows by event time."""

    def get_latest_layer_rows(layer: str, time_col: str) -> DataFrame:
        latest = reports.latest_rows(
            read_table(spark, data_dir, f"{layer}_readings"), time_col
        )
        return latest.select(lit(layer).alias("layer"), "*")

    return get_latest_layer_rows("bronze", "_ingested_time").union(
        get_latest_layer_rows("silver", "event_time")
    )


LATEST_ROWS_SQL = """
    SELECT layer, row_number() OVER (PARTITION BY layer ORDER BY row_time DESC, seq DESC)::INT AS place,
           seq, row_time, device_id, temperature, humidity, status
    FROM (SELECT 'bronze' AS layer, _ingested_time AS row_time, * EXCLUDE (event_time) FROM bronze_readings
          UNION ALL SELECT 'silver', event_time, * EXCLUDE (event_time) FROM silver_readings)
    QUALIFY place <= 5"""


def latest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the five most recently ingested files, oldest first."""
    return reports.latest_files(read_table(spark, data_dir, "bronze_readings"))


LATEST_FILES_SQL = f"""
    SELECT row_number() OVER (ORDER BY ingestion_end, _input_file_name)::INT AS place,
           split_part(_input_file_name, '/', -1) AS file_name, record_count, ingestion_end
    FROM (FROM ({FILE_AUDIT_SQL}) ORDER BY ingestion_end DESC, _input_file_name DESC LIMIT 5)"""


def dashboard_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load each daily batch into all three layers, refresh the SQL views, and upsert a dashboard summary."""
    out_dir = out_dir or create_scratch_path(spark, "dashboard")
    layers = DashboardLayers(spark, out_dir)
    refreshes_path = f"{out_dir}/refreshes"
    for delivery in deliver_rows(
        read_table(spark, data_dir, "bronze_readings"), f"{out_dir}/inbox"
    ):
        layers.apply(
            read_layer(spark, delivery.folder, schemas.TABLES["bronze_readings"]),
            delivery.number,
        )
        summary = reports.summarize_dashboard(layers.refresh())
        upsert(
            summary.select(lit(delivery.start.date()).alias("delivery_date"), "*"),
            refreshes_path,
            ["delivery_date"],
        )
    return read_stored(
        spark, refreshes_path, f"delivery_date date, {reports.SUMMARY_SCHEMA}"
    )


DASHBOARD_REFRESH_SQL = f"""
    WITH deliveries AS (
        SELECT _ingested_time::DATE AS delivery_date, max(_ingested_time) AS as_of FROM bronze_readings GROUP BY 1),
    raw AS (FROM bronze_readings JOIN deliveries ON _ingested_time <= as_of),
    bronze_panels AS (
        SELECT delivery_date, count(DISTINCT _input_file_name) AS audit_rows,
               count(*) FILTER (_ingested_time > as_of - INTERVAL 1 HOUR) AS last_hour_records
        FROM raw GROUP BY ALL),
    other_panels AS (
        SELECT delivery_date, count(DISTINCT (device_id, status)) AS overview,
               count(DISTINCT (device_id, window_start)) AS trend,
               count(DISTINCT (device_id, window_start)) FILTER (temperature > 80) AS critical,
               count(DISTINCT device_id) FILTER (temperature > 80) AS alerting
        FROM {sql.sliding_windows_sql(sql.silver("raw"))} GROUP BY ALL)
    SELECT delivery_date, audit_rows, coalesce(overview, 0) AS overview_rows, coalesce(trend, 0) AS trend_rows,
           coalesce(critical, 0) AS critical_rows, coalesce(alerting, 0) AS alerting_devices, last_hour_records
    FROM bronze_panels LEFT JOIN other_panels USING (delivery_date)"""

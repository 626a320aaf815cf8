"""Batch maintenance jobs for the stored layers: backfill, merge, repair, retraction and compaction."""

from pyspark.sql import DataFrame, SparkSession

from emberline import schemas
from emberline.operators import cleansing, maintenance, repairs, windows
from emberline.plans import sql
from emberline.sources.folders import create_scratch_path
from emberline.sources.stored import (
    partition_by_date,
    publish,
    read_stored,
    recover_table,
)
from emberline.sources.tables import read_table


def landing_backfill(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill all three layers from JSON array and JSON Lines landing files, and return counts per date."""
    files, lines = (
        read_table(spark, data_dir, name).withColumnRenamed(
            "file_name", "_input_file_name"
        )
        for name in ("landing_files", "landing_lines")
    )
    return maintenance.daily_layer_sizes(
        maintenance.backfill(
            files, lines, out_dir or create_scratch_path(spark, "backfill")
        )
    )


LANDING_BACKFILL_SQL = f"""
    WITH raw AS (FROM {sql.FILE_READINGS} UNION ALL BY NAME FROM {sql.LINE_READINGS}),
    clean AS {sql.silver("raw")}
    SELECT event_date, count(device_id) AS silver_rows, count(DISTINCT device_id) AS device_count,
           count(alert_status) AS gold_rows, count(*) FILTER (alert_status = 'CRITICAL') AS critical_rows
    FROM (SELECT event_time::DATE AS event_date, device_id FROM clean
          UNION ALL BY NAME
          SELECT window_start::DATE AS event_date, alert_status FROM {sql.gold(sql.sliding_windows_sql("clean"))})
    GROUP BY ALL"""


def silver_merge_backlog(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert a Bronze backlog of new, duplicate and updated readings into a stored copy of Silver.

    The first run uses the Silver input as the merge base; later runs use the stored copy.
    """
    path = f"{out_dir or create_scratch_path(spark, 'merge')}/merged_silver"
    if recover_table(spark, path):
        silver = read_stored(spark, path, schemas.TABLES["silver_readings"])
    else:
        silver = read_table(spark, data_dir, "silver_readings")
    backlog = cleansing.cleanse(read_table(spark, data_dir, "bronze_readings"))
    return publish(maintenance.merge_backlog(silver, backlog), path).select(
        *schemas.READING_COLUMNS, "outcome"
    )


_LAST_PER_KEY = "QUALIFY seq = max(seq) OVER (PARTITION BY device_id, event_time)"

SILVER_MERGE_BACKLOG_SQL = f"""
    SELECT device_id, event_time,
           if(sent.seq IS NULL, kept.temperature, sent.temperature) AS temperature,
           if(sent.seq IS NULL, kept.humidity, sent.humidity) AS humidity,
           if(sent.seq IS NULL, kept.status, sent.status) AS status,
           CASE WHEN kept.seq IS NULL THEN 'inserted' WHEN sent.seq IS NULL THEN 'kept'
                WHEN kept.temperature IS NOT DISTINCT FROM sent.temperature AND kept.humidity = sent.humidity
                     AND kept.status IS NOT DISTINCT FROM sent.status THEN 'unchanged'
                ELSE 'updated' END AS outcome
    FROM (FROM silver_readings {_LAST_PER_KEY}) AS kept
    FULL JOIN (FROM {sql.silver()} {_LAST_PER_KEY}) AS sent USING (device_id, event_time)"""


def gold_incremental_repair(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply a Bronze backlog to the stored Gold table, recomputing only the affected windows.

    Gold is first built from Silver if it does not exist. Recomputed windows include previously applied backlogs.
    """
    out_dir = out_dir or create_scratch_path(spark, "repair")
    silver = read_table(spark, data_dir, "silver_readings")
    if not recover_table(spark, f"{out_dir}/gold"):
        publish(
            windows.window_stats(silver),
            f"{out_dir}/gold",
            partition_by_date("window_start"),
        )
    return repairs.repair_gold(
        out_dir,
        silver,
        cleansing.cleanse(read_table(spark, data_dir, "bronze_readings")),
    )


GOLD_INCREMENTAL_REPAIR_SQL = f"""
    WITH backlog AS {sql.silver()}, everything AS (FROM silver_readings UNION ALL FROM backlog)
    SELECT rebuilt.*, earlier.alert_status AS previous_alert_status
    FROM {sql.gold(sql.sliding_windows_sql("everything"))} AS rebuilt
    SEMI JOIN {sql.sliding_windows_sql("backlog")} USING (device_id, window_start)
    LEFT JOIN {sql.gold()} AS earlier USING (device_id, window_start)"""


def source_file_retraction(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files: DataFrame | None = None,
) -> DataFrame:
    """Delete the given source files' rows from stored Silver and recompute the affected Gold windows and alerts.

    ``files`` lists the files in ``_input_file_name`` and defaults to those with an out-of-range measurement. Silver
    and Gold are first built from Bronze if they do not exist. Returns the windows that had readings removed.
    """
    out_dir = out_dir or create_scratch_path(spark, "retraction")
    bronze = read_table(spark, data_dir, "bronze_readings")
    if not recover_table(spark, f"{out_dir}/silver"):
        publish(
            cleansing.cleanse(bronze),
            f"{out_dir}/silver",
            partition_by_date("event_time"),
        )
    if not recover_table(spark, f"{out_dir}/gold"):
        silver = read_stored(
            spark, f"{out_dir}/silver", schemas.TABLES["silver_readings"]
        )
        publish(
            windows.window_stats(silver),
            f"{out_dir}/gold",
            partition_by_date("window_start"),
        )
    corrected = repairs.retract_files(
        out_dir, repairs.find_suspicious_files(bronze) if files is None else files
    )
    count_cols = ("removed_readings", "remaining_readings")
    status_cols = ("alert_status", "previous_alert_status")
    return corrected.select(
        *windows.GOLD_KEY,
        *count_cols,
        "avg_temperature",
        "avg_humidity",
        "max_temperature",
        *status_cols,
    )


SOURCE_FILE_RETRACTION_SQL = f"""
    WITH placed AS (
        SELECT *, _input_file_name IN (
            SELECT _input_file_name FROM bronze_readings
            WHERE temperature < -50 OR temperature > 150 OR humidity < 0 OR humidity > 100) AS withdrawn
        FROM {sql.sliding_windows_sql(sql.silver())}),
    losses AS (
        SELECT device_id, window_start, count(*) FILTER (withdrawn) AS removed_readings,
               count(*) FILTER (NOT withdrawn) AS remaining_readings
        FROM placed GROUP BY ALL HAVING removed_readings > 0)
    SELECT losses.*, rebuilt.* EXCLUDE (device_id, window_start, window_end),
           earlier.alert_status AS previous_alert_status
    FROM losses JOIN {sql.gold("placed")} AS earlier USING (device_id, window_start)
    LEFT JOIN {sql.gold("(FROM placed WHERE NOT withdrawn)")} AS rebuilt USING (device_id, window_start)"""


def silver_compact_by_date(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a compacted copy of Silver partitioned by event date, verify no data was lost, and return its manifest."""
    out_dir = out_dir or create_scratch_path(spark, "compaction")
    compacted = maintenance.compact_by_date(
        read_table(spark, data_dir, "silver_readings"), f"{out_dir}/silver_by_date"
    )
    return maintenance.date_manifest(compacted)


SILVER_COMPACT_BY_DATE_SQL = """
    SELECT event_time::DATE AS event_date, count(*) AS row_count, count(DISTINCT device_id) AS device_count,
           count(*) - count(temperature) AS null_temperature_rows, min(event_time) AS first_event,
           max(event_time) AS last_event, min(seq) AS min_seq, max(seq) AS max_seq
    FROM silver_readings GROUP BY ALL"""

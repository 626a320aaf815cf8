"""Landing zone jobs that ingest, validate and export device JSON files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from emberline import schemas
from emberline.functions.payloads import file_basename
from emberline.operators import parsing, quality
from emberline.plans import sql
from emberline.sources import landing
from emberline.sources.folders import ensure_folder, create_scratch_path, strip_scheme
from emberline.sources.layers import Lake, read_layer
from emberline.sources.replay import deliver_files
from emberline.sources.tables import read_table
from emberline.streaming.pipeline import run_pipeline, start_bronze
from emberline.streaming.runner import await_termination


def _select_readings_with_file_name(raw: DataFrame) -> DataFrame:
    return raw.select(
        *schemas.READING_COLUMNS, file_basename("_input_file_name").alias("file_name")
    )


def bronze_ingest_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write archived files to the landing zone, ingest each into Bronze exactly once, and return the readings."""
    lake = Lake(
        out_dir or create_scratch_path(spark, "bronze-ingest"), decompress=False
    )
    landing.write_files(read_table(spark, data_dir, "landing_files"), lake.landing)
    with landing.small_file_read_scope(spark, lake.landing):
        await_termination(start_bronze(spark, lake))
    return _select_readings_with_file_name(
        read_layer(spark, lake.table("bronze"), schemas.BRONZE)
    )


BRONZE_INGEST_STREAM_SQL = (
    f"SELECT * EXCLUDE (landed_time, place) FROM {sql.FILE_READINGS}"
)


def landing_archive_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest daily batches, archive the ingested files, and return a manifest of all landed files.

    A batch's files are archived when the next batch starts, so the final batch remains in the landing zone.
    The manifest lists each file's location, size, checksum and Bronze row count.
    """
    lake = Lake(
        out_dir or create_scratch_path(spark, "archiving-lake"),
        archiving=True,
        decompress=False,
    )
    for _ in deliver_files(read_table(spark, data_dir, "landing_files"), lake.landing):
        run_pipeline(spark, lake, ["bronze"])
    unarchived = landing.file_digests(spark, lake.landing).withColumn(
        "location", lit("landing")
    )
    archived = landing.file_digests(
        spark, lake.archive + strip_scheme(spark, lake.landing)
    )
    bronze = _select_readings_with_file_name(
        read_layer(spark, ensure_folder(spark, lake.table("bronze")), schemas.BRONZE)
    )
    return (
        unarchived.union(archived.withColumn("location", lit("archive")))
        .join(bronze.groupBy("file_name").count(), "file_name", "left")
        .selectExpr(
            "file_name",
            "location",
            "body_bytes",
            "body_sha256",
            "coalesce(count, 0) AS bronze_rows",
        )
    )


LANDING_ARCHIVE_STREAM_SQL = f"""
    SELECT file_name, if(landed_time::DATE < max(landed_time::DATE) OVER (), 'archive', 'landing') AS location,
           strlen(body) AS body_bytes, sha256(body) AS body_sha256, coalesce(len(items), 1) AS bronze_rows
    FROM {sql.FILE_ITEMS}"""


def json_lines_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse JSON Lines with the declared schema, flagging malformed lines instead of failing."""
    return parsing.parse_lines(read_table(spark, data_dir, "landing_lines"))


JSON_LINES_INGEST_SQL = f"FROM {sql.LINE_READINGS}"


def landing_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate landing files before ingestion, flagging empty, malformed and duplicate files."""
    return quality.validate_files(read_table(spark, data_dir, "landing_files"))


LANDING_FILE_VALIDATION_SQL = f"""
    SELECT file_name,
           CASE WHEN items IS NULL THEN 'malformed' WHEN len(items) = 0 THEN 'empty' ELSE 'ok' END AS verdict,
           coalesce(len(items), 0) AS record_count, strlen(body) AS body_bytes,
           CASE WHEN len(items) > 0 THEN
               nullif(first_value(file_name) OVER (PARTITION BY body ORDER BY landed_time, file_name), file_name)
           END AS duplicate_of
    FROM {sql.FILE_ITEMS}"""


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unknown fields, missing fields and type mismatches that ingestion silently ignores or sets to null."""
    return quality.schema_drift_report(read_table(spark, data_dir, "landing_files"))


SCHEMA_DRIFT_REPORT_SQL = f"""
    WITH objects AS (
        SELECT file_name, landed_time, unnest(items) AS item,
               ['device_id', 'timestamp', 'temperature', 'humidity', 'status'] AS declared
        FROM {sql.FILE_ITEMS}),
    fields AS (SELECT *, unnest(list_distinct(json_keys(item) || declared)) AS field_name FROM objects),
    issues AS (
        SELECT *, CASE WHEN NOT list_contains(declared, field_name) THEN 'unknown'
                       WHEN NOT list_contains(json_keys(item), field_name) THEN 'missing'
                       WHEN json_type(item, '$.' || field_name) = 'NULL' THEN NULL
                       WHEN field_name IN ('temperature', 'humidity') THEN
                           if(json_type(item, '$.' || field_name) IN {sql.JSON_NUMBER}, NULL, 'wrong_type')
                       WHEN json_type(item, '$.' || field_name) <> 'VARCHAR' THEN 'wrong_type' END AS issue
        FROM fields)
    SELECT field_name, issue, count(*) AS record_count, count(DISTINCT file_name) AS file_count,
           min(landed_time) AS first_landed, max(landed_time) AS last_landed
    FROM issues WHERE issue IS NOT NULL GROUP BY ALL"""


def write_landing(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    records_per_file: int = 1000,
) -> DataFrame:
    """Export Silver as JSON array files of bounded size, then read them back with the ingestion reader."""
    lake = Lake(out_dir or create_scratch_path(spark, "export"))
    export_path = landing.write_landing(
        read_table(spark, data_dir, "silver_readings"), lake.landing, records_per_file
    )
    return _select_readings_with_file_name(
        landing.read_json_batches(spark, export_path)
    )

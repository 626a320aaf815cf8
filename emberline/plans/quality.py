"""Data quality jobs: cleansing results, rejected readings and per-device quality metrics."""

from pyspark.sql import DataFrame, SparkSession

from emberline.operators import cleansing, episodes, quality
from emberline.plans import sql
from emberline.sources.folders import create_scratch_path
from emberline.sources.stored import publish
from emberline.sources.tables import read_table, stream_table
from emberline.streaming.quality import QualityFunnel
from emberline.streaming.runner import await_termination


def cleanse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive Silver from Bronze in batch without writing it, to test the cleansing rules on historical data."""
    return cleansing.cleanse(read_table(spark, data_dir, "bronze_readings"))


CLEANSE_SQL = f"FROM {sql.silver()}"


def quality_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw, clean and filtered readings."""
    return quality.quality_funnel(read_table(spark, data_dir, "bronze_readings"))


QUALITY_FUNNEL_SQL = f"""
    SELECT count(*) AS raw_rows, count(*) FILTER ({sql.IS_CLEAN}) AS clean_rows, raw_rows - clean_rows AS filtered_rows
    FROM bronze_readings"""


def quality_funnel_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain running counts of raw, clean and filtered readings from the Bronze stream."""
    funnel = QualityFunnel(spark, out_dir or create_scratch_path(spark, "funnel"))
    await_termination(
        funnel.start(stream_table(spark, data_dir, "bronze_readings", in_steps=True))
    )
    return funnel.read()


QUALITY_FUNNEL_STREAM_SQL = QUALITY_FUNNEL_SQL


def clean_readings_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format clean readings for display, rounding temperature and humidity to one decimal and adding time of day."""
    return cleansing.clean_readings_view(read_table(spark, data_dir, "silver_readings"))


CLEAN_READINGS_VIEW_SQL = f"""
    SELECT seq, device_id, event_time, {sql.round_sql("temperature")} AS temperature,
           {sql.round_sql("humidity")} AS humidity, status, strftime(event_time, '%H:%M:%S.%g') AS time_of_day
    FROM silver_readings"""


def flag_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add overheat, missing-humidity and device-warning flags to each raw reading."""
    return cleansing.flag_readings(read_table(spark, data_dir, "bronze_readings"))


FLAG_READINGS_SQL = f"""
    SELECT seq, device_id, (temperature > 80) IS TRUE AS overheat_raw,
           ({sql.round_sql("temperature")} > 80) IS TRUE AS overheat_rounded, humidity IS NULL AS missing_humidity,
           (status = 'WARNING') IS TRUE AS device_warned, split_part(_input_file_name, '/', -1) AS file_name
    FROM bronze_readings"""


def rejected_readings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write readings that fail cleansing to a quarantine table, with their rejection reason and lineage."""
    out_dir = out_dir or create_scratch_path(spark, "quarantine")
    return publish(
        cleansing.rejected_readings(read_table(spark, data_dir, "bronze_readings")),
        f"{out_dir}/quarantine",
    )


REJECTED_READINGS_SQL = f"""
    SELECT *, CASE WHEN device_id IS NULL THEN 'missing_device'
                   WHEN {sql.PARSED_EVENT_TIME} IS NULL THEN 'bad_event_time'
                   ELSE 'missing_humidity' END AS reject_reason
    FROM bronze_readings WHERE NOT {sql.IS_CLEAN}"""


def rejected_time_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover event times for readings rejected only because of their timestamp format."""
    recovered = cleansing.recover_event_times(
        read_table(spark, data_dir, "bronze_readings")
    )
    return recovered.select("seq", "device_id", "raw_time", "event_time")


REJECTED_TIME_RECOVERY_SQL = rf"""
    SELECT seq, device_id, raw_time,
           CASE WHEN regexp_full_match(bare, '\d{{13}}') THEN epoch_ms(bare::BIGINT)::TIMESTAMPTZ
                WHEN regexp_full_match(
                    bare, '\d{{4}}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{{1,9}})?(Z|[+-]\d\d:\d\d)?')
                THEN date_trunc('millisecond', try_cast(bare AS TIMESTAMPTZ)) END AS event_time
    FROM (SELECT seq, device_id, event_time AS raw_time, upper(trim(event_time, ' ')) AS bare
          FROM bronze_readings WHERE device_id IS NOT NULL AND humidity IS NOT NULL AND {sql.PARSED_EVENT_TIME} IS NULL)"""


def device_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute data quality metrics per device to identify the sources of rejected and duplicate readings."""
    return quality.device_quality_scorecard(
        read_table(spark, data_dir, "bronze_readings")
    )


DEVICE_QUALITY_SCORECARD_SQL = f"""
    SELECT device_id, count(*) AS raw_rows, count(*) FILTER ({sql.IS_CLEAN}) AS clean_rows,
           count(*) FILTER ({sql.PARSED_EVENT_TIME} IS NULL) AS bad_time_rows,
           raw_rows - count(humidity) AS null_humidity_rows, raw_rows - count(temperature) AS null_temperature_rows,
           raw_rows - count(DISTINCT (event_time, temperature, humidity, status)) AS repeated_rows,
           (raw_rows - clean_rows) / raw_rows AS reject_rate
    FROM bronze_readings GROUP BY device_id"""


def status_alert_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each device's warnings with measured overheating to find firmware false positives and negatives."""
    return quality.status_alert_agreement(
        read_table(spark, data_dir, "silver_readings")
    )


STATUS_ALERT_AGREEMENT_SQL = """
    SELECT device_id, count(*) FILTER (hot AND warned) AS hot_warned,
           count(*) FILTER (hot AND NOT warned) AS hot_unwarned, count(*) FILTER (NOT hot AND warned) AS cool_warned,
           count(*) FILTER (NOT hot AND NOT warned) AS cool_unwarned, count(*) FILTER (hot IS NULL) AS no_temperature
    FROM (SELECT device_id, temperature > 80 AS hot, (status = 'WARNING') IS TRUE AS warned FROM silver_readings)
    GROUP BY ALL"""


def stuck_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sensors that keep reporting identical values, which could mask overheating."""
    return episodes.stuck_sensors(read_table(spark, data_dir, "silver_readings"))


STUCK_SENSORS_SQL = f"""
    SELECT first(seq ORDER BY event_time, seq) AS start_seq, device_id, min(event_time) AS stuck_from,
           max(event_time) AS stuck_until, count(*) AS reading_count, temperature, humidity
    FROM (SELECT *, row_number() OVER ({sql.BY_EVENT_TIME})
                    - row_number() OVER (PARTITION BY device_id, temperature, humidity ORDER BY event_time, seq) AS run
          FROM {sql.MEASURED_READINGS})
    GROUP BY device_id, temperature, humidity, run HAVING count(DISTINCT event_time) >= 15"""

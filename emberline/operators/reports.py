"""Dashboard queries: three reports, three widgets and panels showing the most recently ingested data.

Reports and widgets are written in Spark SQL, so analysts can run and adapt the same queries against the layer
views. The functions below run them against any DataFrame.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, row_number

from emberline.functions.clock import HOUR, subtract_duration, utc_date
from emberline.functions.measures import mean_sql
from emberline.functions.payloads import file_basename
from emberline.schemas import INGESTION_DATE_COLUMN

VIEWS = {
    "bronze": "iot_bronze_view",
    "silver": "iot_silver_view",
    "gold": "iot_gold_view",
}

_TEMPLATES = {
    "file_audit": """
        SELECT _input_file_name, count(*) AS record_count,
               min(_ingested_time) AS ingestion_start, max(_ingested_time) AS ingestion_end
        FROM {bronze} GROUP BY ALL
        ORDER BY ingestion_end DESC, _input_file_name""",
    "device_overview": f"""
        SELECT device_id, status, count(*) AS total_readings,
               {mean_sql("temperature", 2)} AS avg_temp,
               {mean_sql("humidity", 2)} AS avg_humidity
        FROM {{silver}} GROUP BY ALL
        ORDER BY device_id, status NULLS LAST""",
    "critical_windows": """
        SELECT device_id, window_start, window_end, avg_temperature, max_temperature, alert_status
        FROM {gold} WHERE alert_status = 'CRITICAL'
        ORDER BY window_start DESC, device_id""",
    "alerts_by_device": """
        SELECT device_id, count(*) AS critical_windows FROM {gold}
        WHERE alert_status = 'CRITICAL' GROUP BY ALL""",
    "temperature_trend": """
        SELECT device_id, window_start, avg_temperature FROM {gold}
        ORDER BY device_id, window_start""",
}

REPORT_SQL = {name: template.format(**VIEWS) for name, template in _TEMPLATES.items()}

# Output schema of summarize_dashboard.
SUMMARY_SCHEMA = (
    "audit_rows bigint, overview_rows bigint, trend_rows bigint, "
    "critical_rows bigint, alerting_devices bigint, last_hour_records bigint"
)


def register_views(**layers: DataFrame) -> None:
    """Register any of ``bronze``, ``silver`` and ``gold`` as temporary views under the names in ``VIEWS``.

    A view keeps the file listing from when its DataFrame was read, so reload and re-register a growing
    layer before each refresh.
    """
    for layer, df in layers.items():
        df.createOrReplaceTempView(VIEWS[layer])


def build_dashboard(
    spark: SparkSession, as_of: datetime | None = None
) -> dict[str, DataFrame]:
    """Build all six reports and widgets from the registered views."""
    panels = {name: spark.sql(query) for name, query in REPORT_SQL.items()}
    return {
        **panels,
        "ingested_last_hour": ingested_last_hour(spark.table(VIEWS["bronze"]), as_of),
    }


def row_count(df: DataFrame) -> Column:
    """Return the row count of a DataFrame as a scalar subquery."""
    return df.agg(count("*")).scalar()


def summarize_dashboard(panels: dict[str, DataFrame]) -> DataFrame:
    """Summarize the panels from :func:`build_dashboard` as a single row with one count per panel."""
    return panels["ingested_last_hour"].select(
        row_count(panels["file_audit"]).alias("audit_rows"),
        row_count(panels["device_overview"]).alias("overview_rows"),
        row_count(panels["temperature_trend"]).alias("trend_rows"),
        row_count(panels["critical_windows"]).alias("critical_rows"),
        row_count(panels["alerts_by_device"]).alias("alerting_devices"),
        col("record_count").alias("last_hour_records"),
    )


def file_audit(bronze: DataFrame) -> DataFrame:
    """Return each source file's record count and first and last ingestion time, newest file first."""
    return bronze.sparkSession.sql(_TEMPLATES["file_audit"], bronze=bronze)


def device_overview(silver: DataFrame) -> DataFrame:
    """Return the reading count and mean temperature and humidity per device and reported status, ordered by device."""
    return silver.sparkSession.sql(_TEMPLATES["device_overview"], silver=silver)


def critical_windows(gold: DataFrame) -> DataFrame:
    """Return the windows in which a device overheated, newest first."""
    return gold.sparkSession.sql(_TEMPLATES["critical_windows"], gold=gold)


def alerts_by_device(gold: DataFrame) -> DataFrame:
    """Count the critical windows per device. A single spike falls into five overlapping sliding windows."""
    return gold.sparkSession.sql(_TEMPLATES["alerts_by_device"], gold=gold)


def temperature_trend(gold: DataFrame) -> DataFrame:
    """Return each device's series of mean temperatures, in time order."""
    return gold.sparkSession.sql(_TEMPLATES["temperature_trend"], gold=gold)


def ingested_last_hour(
    bronze: DataFrame, as_of: datetime | None = None, lookback: timedelta = HOUR
) -> DataFrame:
    """Count the rows ingested in the ``lookback`` period ending at ``as_of``, which defaults to the latest ingestion time.

    If ``as_of`` is given and Bronze is partitioned by ingestion date, partitions outside the period are pruned.
    """
    end = bronze.agg(F.max("_ingested_time")).scalar() if as_of is None else lit(as_of)
    if as_of is not None and INGESTION_DATE_COLUMN in bronze.columns:
        date = col(INGESTION_DATE_COLUMN)
        bronze = bronze.where(
            date.isNull()
            | date.between(utc_date(subtract_duration(end, lookback)), utc_date(end))
        )
    recent = bronze.where(
        (col("_ingested_time") > subtract_duration(end, lookback))
        & (col("_ingested_time") <= end)
    )
    return recent.agg(count("*").alias("record_count")).select(
        end.alias("as_of"), "record_count"
    )


def preview(layer: DataFrame, n: int = 10) -> DataFrame:
    """Return ``n`` arbitrary rows of a layer, scanning only as much data as needed."""
    return layer.limit(n)


def get_top_n(df: DataFrame, n: int, *sort_columns: Column) -> DataFrame:
    """Return the top ``n`` rows by ``sort_columns``, with a 1-based rank in ``place``. Each task keeps only its local top ``n``."""
    return (
        df.orderBy(*sort_columns)
        .limit(n)
        .select(row_number().over(Window.orderBy(*sort_columns)).alias("place"), "*")
    )


def latest_rows(layer: DataFrame, time_column: str, n: int = 5) -> DataFrame:
    """Return a layer's latest ``n`` rows by ``time_column``, which is aliased to ``row_time``."""
    projected = layer.select(
        "seq",
        col(time_column).alias("row_time"),
        "device_id",
        "temperature",
        "humidity",
        "status",
    )
    return get_top_n(projected, n, desc("row_time"), desc("seq"))


def latest_files(bronze: DataFrame, n: int = 5) -> DataFrame:
    """Return the ``n`` most recently ingested files, oldest first."""
    sort_columns = ("ingestion_end", "_input_file_name")
    return (
        file_audit(bronze)
        .orderBy(*map(desc, sort_columns))
        .limit(n)
        .select(
            row_number().over(Window.orderBy(*sort_columns)).alias("place"),
            file_basename("_input_file_name").alias("file_name"),
            "record_count",
            "ingestion_end",
        )
    )

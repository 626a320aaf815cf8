"""Streaming jobs for the Bronze, Silver and Gold layers, run per stage or end to end."""

import logging
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from emberline import schemas
from emberline.functions.payloads import file_basename
from emberline.operators import cleansing, reports
from emberline.plans import sql
from emberline.rules import MAX_CLOCK_LEAD, UTC_OR_OFFSET_TIME_PATTERN
from emberline.sources.batches import BatchLog
from emberline.sources.folders import ensure_folder, create_scratch_path
from emberline.sources.landing import write_files
from emberline.sources.layers import Lake, read_layer, read_layer_stream
from emberline.sources.replay import (
    Delivery,
    deliver_files,
    deliver_rows,
    list_deliveries,
)
from emberline.sources.stored import read_stored, upsert
from emberline.sources.tables import read_table, stream_table
from emberline.streaming.pipeline import (
    append_to_lake,
    process_all_available,
    run_pipeline,
    running_pipeline,
    summarize_layer_sizes,
)
from emberline.streaming.quality import SilverDeduplicator
from emberline.streaming.runner import await_termination
from emberline.streaming.windows import (
    LATE_DATA_SCHEMA,
    is_future_dated,
    late_data,
    window_alerts_stream,
)

_log = logging.getLogger(__name__)

_SIZES = (
    "bronze_rows bigint, silver_rows bigint, gold_rows bigint, critical_rows bigint"
)
_FIRST_FEED = schemas.FeedSchema(version=1)
_UPGRADED_FEED = schemas.FeedSchema(
    {"vibration": "double", "firmware": "string"}, UTC_OR_OFFSET_TIME_PATTERN, version=2
)


def _read_gold(spark: SparkSession, lake: Lake) -> DataFrame:
    return read_layer(
        spark, ensure_folder(spark, lake.table("gold")), schemas.GOLD
    ).drop(schemas.DATE_COLUMN)


def silver_cleanse_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream Bronze into Silver, parsing timestamps, dropping invalid readings and rounding temperatures."""
    lake = Lake(out_dir or create_scratch_path(spark, "silver"))
    bronze = stream_table(spark, data_dir, "bronze_readings", in_steps=True)
    await_termination(append_to_lake(lake, "silver", cleansing.cleanse(bronze)))
    return read_layer(
        spark, lake.table("silver"), schemas.TABLES["silver_readings"]
    ).drop(schemas.DATE_COLUMN)


SILVER_CLEANSE_STREAM_SQL = f"FROM {sql.silver()}"


def silver_dedup_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cleanse Bronze into Silver and deduplicate re-sent readings."""
    deduplicator = SilverDeduplicator(
        spark, out_dir or create_scratch_path(spark, "distinct-silver")
    )
    await_termination(
        deduplicator.start(stream_table(spark, data_dir, "bronze_readings"))
    )
    return deduplicator.read()


SILVER_DEDUP_STREAM_SQL = f"""
    SELECT min(seq) AS seq, device_id, event_time, temperature, humidity, status FROM {sql.silver()} GROUP BY ALL"""


def gold_window_alerts_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream Silver and append each device's finalized sliding windows, with their alerts, to the Gold table.

    The backlog runs as a single micro-batch, so none of its readings is late. The latest windows stay open for
    the next run.
    """
    lake = Lake(out_dir or create_scratch_path(spark, "gold"))
    await_termination(
        append_to_lake(
            lake,
            "gold",
            window_alerts_stream(stream_table(spark, data_dir, "silver_readings")),
        )
    )
    return _read_gold(spark, lake)


GOLD_WINDOW_ALERTS_STREAM_SQL = (
    f"FROM {sql.gold()} WHERE window_end <= {sql.final_watermark_sql()}"
)


def gold_late_data_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build Gold from daily deliveries, including late readings in open windows and dropping them from closed ones.

    The stream stops after each delivery and resumes for the next. Counts of partially and fully dropped readings
    are logged, and stored per delivery in the ``late_data`` table.
    """
    lake = Lake(out_dir or create_scratch_path(spark, "late-gold"))
    schema = schemas.TABLES["silver_readings"]
    late_data_log = BatchLog(
        spark, lake.table("late_data"), f"delivery_date date, {LATE_DATA_SCHEMA}"
    )
    for delivery in deliver_rows(
        read_table(spark, data_dir, "silver_readings"), lake.table("silver")
    ):
        await_termination(
            append_to_lake(
                lake,
                "gold",
                window_alerts_stream(
                    read_layer_stream(spark, lake.table("silver"), schema)
                ),
            )
        )
        watermark = (
            late_data_log.read(before=delivery.number).agg(F.max("watermark")).scalar()
        )
        late_counts = late_data(read_layer(spark, delivery.folder, schema), watermark)
        late_data_log.append(
            late_counts.select(lit(delivery.start.date()).alias("delivery_date"), "*"),
            delivery.number,
        )
    totals = (
        late_data_log.read()
        .groupBy()
        .sum("wholly_dropped", "partly_dropped", "readings")
        .fillna(0)
        .first()
    )
    _log.info(
        "so far %d readings were dropped from all their windows and %d from some, of %d",
        *totals,
    )
    return _read_gold(spark, lake)


GOLD_LATE_DATA_STREAM_SQL = f"""
    WITH counted AS (FROM {sql.daily_replay_sql()} WHERE NOT missed)
    FROM {sql.gold("counted")} WHERE window_end <= {sql.final_watermark_sql()}"""


def gold_guarded_watermark_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_ahead: timedelta = MAX_CLOCK_LEAD,
) -> DataFrame:
    """Build Gold from daily deliveries without letting one device's clock skew advance the global watermark.

    Readings timestamped more than ``max_ahead`` after ingestion are routed unchanged to the ``quarantine`` table.
    """
    lake = Lake(out_dir or create_scratch_path(spark, "guarded-gold"))
    readings = read_table(spark, data_dir, "silver_readings").union(
        read_table(spark, data_dir, "fast_clock_readings")
    )
    for _ in deliver_rows(readings, lake.table("silver")):
        silver = read_layer_stream(
            spark, lake.table("silver"), schemas.TABLES["silver_readings"]
        )
        await_termination(
            append_to_lake(lake, "quarantine", silver.where(is_future_dated(max_ahead)))
        )
        await_termination(
            append_to_lake(
                lake,
                "gold",
                window_alerts_stream(silver.where(~is_future_dated(max_ahead))),
            )
        )
    return _read_gold(spark, lake)


GOLD_GUARDED_WATERMARK_STREAM_SQL = f"""
    WITH accepted AS (
        FROM (FROM silver_readings UNION ALL FROM fast_clock_readings)
        WHERE event_time <= _ingested_time + INTERVAL 10 MINUTE),
    counted AS (FROM {sql.daily_replay_sql("accepted")} WHERE NOT missed)
    FROM {sql.gold("counted")} WHERE window_end <= {sql.final_watermark_sql("accepted")}"""


def schema_upgrade_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    before: schemas.FeedSchema = _FIRST_FEED,
    after: schemas.FeedSchema = _UPGRADED_FEED,
) -> DataFrame:
    """Evolve a deployed pipeline's schema and timestamp pattern without rebuilding Bronze and Silver.

    The first day's files are ingested with the ``before`` schema and all later ones with ``after``, which by
    default adds vibration, firmware and timestamps with a UTC offset. Returns both old and new Silver rows.
    """
    lake = Lake(
        out_dir or create_scratch_path(spark, "upgraded-lake"), decompress=False
    )
    for delivery in deliver_files(
        read_table(spark, data_dir, "landing_files"), lake.landing
    ):
        is_upgraded = delivery.start > list_deliveries(spark, lake.landing)[0].start
        run_pipeline(
            spark,
            replace(lake, feed=after if is_upgraded else before),
            ["bronze", "silver"],
        )
    silver = read_layer(spark, ensure_folder(spark, lake.table("silver")), after.silver)
    file_name = file_basename("_input_file_name").alias("file_name")
    version_columns = [] if after.version is None else ["schema_version"]
    return silver.select(
        *schemas.READING_COLUMNS, *after.extra_fields, file_name, *version_columns
    )


SCHEMA_UPGRADE_STREAM_SQL = rf"""
    WITH objects AS (
        SELECT file_name, unnest(items) AS item,
               landed_time::DATE > (SELECT min(landed_time)::DATE FROM landing_files) AS upgraded
        FROM {sql.FILE_ITEMS}),
    raw AS (SELECT {sql.READING_FIELDS}, * FROM objects),
    timed AS (
        SELECT * REPLACE (coalesce({sql.PARSED_EVENT_TIME}, CASE WHEN upgraded AND regexp_full_match(event_time,
            '\d{{4}}-\d\d-\d\d[Tt]([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{{1,3}}[+-]((0\d|1[0-7]):[0-5]\d|18:00)')
            THEN try_cast(upper(event_time) AS TIMESTAMPTZ) END) AS event_time)
        FROM raw)
    SELECT device_id, event_time, {sql.round_sql("temperature")} AS temperature, humidity, status,
           CASE WHEN upgraded AND json_type(item, '$.vibration') IN {sql.JSON_NUMBER}
                THEN (item ->> 'vibration')::DOUBLE END AS vibration,
           CASE WHEN upgraded THEN item ->> 'firmware' END AS firmware, file_name, 1 + upgraded::INT AS schema_version
    FROM timed WHERE device_id IS NOT NULL AND humidity IS NOT NULL AND event_time IS NOT NULL"""


def landing_to_gold_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the archived files to the landing folder, run the full pipeline and return the Gold table."""
    lake = Lake(out_dir or create_scratch_path(spark, "lake"), decompress=False)
    write_files(read_table(spark, data_dir, "landing_files"), lake.landing)
    run_pipeline(spark, lake)
    return _read_gold(spark, lake)


LANDING_TO_GOLD_STREAM_SQL = f"""
    WITH clean AS {sql.silver(sql.FILE_READINGS)}
    FROM {sql.gold(sql.sliding_windows_sql("clean"))} WHERE window_end <= {sql.final_watermark_sql("clean")}"""


def landing_to_gold_restart(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the pipeline once per daily delivery, as a scheduler would, and record layer row counts after each run."""
    lake = Lake(
        out_dir or create_scratch_path(spark, "scheduled-lake"), decompress=False
    )
    for delivery in deliver_files(
        read_table(spark, data_dir, "landing_files"), lake.landing
    ):
        run_pipeline(spark, lake)
        row_counts = summarize_layer_sizes(lake.snapshot(spark)).select(
            lit(delivery.start.date()).alias("delivery_date"), "*"
        )
        upsert(row_counts, lake.table("runs"), ["delivery_date"])
    return read_stored(spark, lake.table("runs"), f"delivery_date date, {_SIZES}")


LANDING_TO_GOLD_RESTART_SQL = f"""
    WITH raw AS MATERIALIZED {sql.FILE_READINGS},
    clean AS MATERIALIZED {sql.silver("raw")},
    counted AS (FROM {sql.daily_replay_sql("clean", "landed_time")} WHERE NOT missed),
    windows AS MATERIALIZED {sql.gold("counted")},
    deliveries AS (
        SELECT delivery_date,
               (SELECT max(event_time) - INTERVAL 10 MINUTE FROM clean WHERE landed_time::DATE <= delivery_date)
                   AS watermark
        FROM (SELECT DISTINCT landed_time::DATE AS delivery_date FROM landing_files))
    SELECT delivery_date,
           (SELECT count(*) FROM raw WHERE landed_time::DATE <= delivery_date) AS bronze_rows,
           (SELECT count(*) FROM clean WHERE landed_time::DATE <= delivery_date) AS silver_rows,
           (SELECT count(*) FROM windows WHERE window_end <= watermark) AS gold_rows,
           (SELECT count(*) FROM windows WHERE window_end <= watermark AND max_temperature > 80) AS critical_rows
    FROM deliveries"""


def landing_to_gold_continuous(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    wave: timedelta = timedelta(hours=12),
    every: timedelta = timedelta(milliseconds=200),
) -> DataFrame:
    """Run the three streams concurrently and refresh the dashboard as file deliveries arrive.

    The streams keep running during a refresh, which reads a single snapshot of the layers. Each delivery triggers
    one refresh as soon as it is in Bronze, while Silver and Gold are processing it, and another once they have
    ``caught_up``. Each refresh upserts a summary with the row counts of Bronze, Silver and every panel.
    """
    lake = Lake(out_dir or create_scratch_path(spark, "live-lake"), decompress=False)

    def refresh_dashboard(delivery: Delivery, caught_up: bool) -> None:
        layers = lake.snapshot(spark)
        reports.register_views(**layers._asdict())
        summary = reports.summarize_dashboard(reports.build_dashboard(spark)).select(
            lit(delivery.start).alias("wave_start"),
            lit(caught_up).alias("caught_up"),
            reports.row_count(layers.bronze).alias("bronze_rows"),
            reports.row_count(layers.silver).alias("silver_rows"),
            "*",
        )
        upsert(summary, lake.table("refreshes"), ["wave_start", "caught_up"])

    with running_pipeline(spark, lake, every) as (bronze_query, *downstream_queries):
        for delivery in deliver_files(
            read_table(spark, data_dir, "landing_files"), lake.landing, wave
        ):
            process_all_available([bronze_query])
            refresh_dashboard(delivery, caught_up=False)
            process_all_available(downstream_queries)
            refresh_dashboard(delivery, caught_up=True)
    schema = f"wave_start timestamp, caught_up boolean, bronze_rows bigint, silver_rows bigint, {reports.SUMMARY_SCHEMA}"
    return read_stored(spark, lake.table("refreshes"), schema)

"""Replay historical data in its original arrival order.

The output of a watermarked stream depends on when each reading arrived, so history is fed to the streams one
period at a time. It is read only once, regardless of how many periods it spans.

Each delivery is a numbered folder that is published atomically. A resumed replay delivers only the missing data,
so a period with new data gets an additional delivery, which also includes late data from earlier periods. It
first yields the previous run's last delivery, whose processing may have been interrupted.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    count,
    format_string,
    greatest,
    lit,
    split,
    timestamp_micros,
    unix_micros,
    unix_seconds,
    when,
    xxhash64,
)

from emberline.functions.clock import DAY, floor_time
from emberline.functions.payloads import file_basename
from emberline.sources import folders
from emberline.sources.landing import stream_landed_files, write_files

_PREFIX = "delivery="
# Lists a delivery's files, which may be archived later. Ingestion skips folders that begin with an underscore.
_MANIFEST_PATH = "_contents/names"


@dataclass(frozen=True, order=True)
class Delivery:
    """A batch of replayed rows or files for the period beginning at ``start``, with a zero-based ``number``."""

    number: int
    start: datetime
    inbox: str

    @property
    def folder(self) -> str:
        """The path of this delivery's folder."""
        return f"{self.inbox}/{_PREFIX}{self.number}_{int(self.start.timestamp())}"


def list_deliveries(spark: SparkSession, inbox: str) -> list[Delivery]:
    """Return the existing deliveries in a folder, in order."""
    names = (
        name.removeprefix(_PREFIX)
        for name in folders.list_names(spark, inbox)
        if name.startswith(_PREFIX)
    )
    parsed_names = (map(int, name.split("_")) for name in names)
    return sorted(
        Delivery(number, datetime.fromtimestamp(start, UTC), inbox)
        for number, start in parsed_names
    )


def _delivery_period(
    time_column: str, period: timedelta, existing: list[Delivery]
) -> Column:
    period_start = unix_seconds(floor_time(time_column, period))
    return (
        greatest(period_start, lit(int(existing[-1].start.timestamp())))
        if existing
        else period_start
    )


def _publish_deliveries(
    spark: SparkSession,
    inbox: str,
    existing: list[Delivery],
    stage: Callable[[str], None],
) -> Iterator[Delivery]:
    """Call ``stage`` to write one ``period=<epoch second>`` folder per delivery, then move each into ``inbox``."""
    yield from existing[-1:]
    with folders.hidden_temp_folder(spark, inbox) as staging_dir:
        stage(f"{staging_dir}/periods")
        starts = sorted(
            int(name.removeprefix("period="))
            for name in folders.list_names(spark, f"{staging_dir}/periods")
        )
        for number, start in enumerate(
            starts, existing[-1].number + 1 if existing else 0
        ):
            delivery = Delivery(number, datetime.fromtimestamp(start, UTC), inbox)
            folders.move(
                spark, f"{staging_dir}/periods/period={start}", delivery.folder
            )
            yield delivery


def _find_undelivered_rows(
    df: DataFrame, delivered_df: DataFrame, period: timedelta
) -> DataFrame:
    """Return undelivered rows, comparing only periods whose count or checksum differs to avoid shuffling the rest."""
    start = floor_time("_ingested_time", period)
    checksum = F.sum(xxhash64(*df.columns).cast("decimal(28)"))
    source_stats, delivered_stats = (
        side.groupBy(start.alias("start")).agg(count("*"), checksum)
        for side in (df, delivered_df)
    )
    changed_periods = broadcast(
        folders.materialize(
            source_stats.exceptAll(delivered_stats).select("start"), "changed-periods"
        )
    )
    df, delivered_df = (
        side.join(changed_periods, start == col("start"), "left_semi")
        for side in (df, delivered_df)
    )
    return df.exceptAll(delivered_df)


def deliver_rows(
    df: DataFrame, inbox: str, period: timedelta = DAY
) -> Iterator[Delivery]:
    """Append Bronze or Silver rows to a Parquet folder, one period of ``_ingested_time`` at a time, oldest first."""
    spark = df.sparkSession
    existing = list_deliveries(spark, inbox)
    if existing:
        delivered_df = spark.read.schema(df.schema).parquet(
            *(delivery.folder for delivery in existing)
        )
        df = _find_undelivered_rows(df, delivered_df, period)
    writer = df.withColumn(
        "period", _delivery_period("_ingested_time", period, existing)
    ).write.partitionBy("period")
    return _publish_deliveries(spark, inbox, existing, writer.parquet)


def deliver_files(
    archive_df: DataFrame, landing_dir: str, period: timedelta = DAY
) -> Iterator[Delivery]:
    """Replay archived files into the landing folder, one period of ``landed_time`` at a time, oldest first."""
    spark = archive_df.sparkSession
    existing = list_deliveries(spark, landing_dir)
    if existing:
        manifests = (f"{delivery.folder}/{_MANIFEST_PATH}" for delivery in existing)
        archive_df = archive_df.join(
            spark.read.schema("file_name string").parquet(*manifests),
            "file_name",
            "left_anti",
        )
    files_df = archive_df.withColumn(
        "period", _delivery_period("landed_time", period, existing)
    )

    def stage_files(path: str) -> None:
        write_files(
            files_df.withColumn(
                "file_name", format_string("period=%d/%s", "period", "file_name")
            ),
            path,
        )
        files_df.select("period", "file_name").write.partitionBy("period").parquet(
            f"{path}-names"
        )
        for name in folders.list_names(spark, path):
            manifest_path = f"{path}/{name}/{_MANIFEST_PATH}"
            folders.ensure_folder(spark, folders.split(manifest_path)[0])
            folders.move(spark, f"{path}-names/{name}", manifest_path)

    return _publish_deliveries(spark, landing_dir, existing, stage_files)


def stream_archive(archive_df: DataFrame, landing_dir: str) -> DataFrame:
    """Replay archived files into the landing folder and read them as a stream with the archive's columns.

    Rewriting a file resets its modification time, so the original ``landed_time`` is encoded in its name. An
    empty body is written as a newline, because Spark's file scans skip zero-byte files.
    """
    name = concat_ws("@", unix_micros("landed_time"), "file_name")
    body = when(col("body") == "", "\n").otherwise(col("body"))
    write_files(archive_df.withColumns({"file_name": name, "body": body}), landing_dir)
    parts = split(file_basename("_input_file_name"), "@", 2)
    return stream_landed_files(archive_df.sparkSession, landing_dir).select(
        parts[1].alias("file_name"),
        timestamp_micros(parts[0].cast("long")).alias("landed_time"),
        "body",
    )

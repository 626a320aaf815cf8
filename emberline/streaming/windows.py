"""Streaming Gold aggregations: windows stay open until the watermark passes their end.

The watermark is the maximum event time across all devices minus the allowed lateness, as of the previous batch.
A late reading contributes only to windows that are still open. Spark initializes the watermark to the Unix epoch,
so windows that end before 1970 are closed from the start.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    floor,
    greatest,
    least,
    lit,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    when,
)

from emberline.functions.clock import (
    floor_time,
    to_interval_string,
    to_micros,
    micros_between,
    subtract_duration,
    add_duration,
)
from emberline.operators.alerts import overheat_incidents
from emberline.operators.neighbours import detect_cooling_failures
from emberline.operators.windows import GOLD_KEY, window_stats
from emberline.rules import (
    ALLOWED_LATENESS,
    OVERHEAT_THRESHOLD,
    WINDOW_SIZE,
    WINDOW_SLIDE,
)
from emberline.sources.batches import ChangeLog
from emberline.sources.folders import cached
from emberline.sources.stored import partition_by_hour, read_stored, upsert
from emberline.streaming.runner import MicroBatchWriter

LATE_DATA_SCHEMA = "readings bigint, partly_dropped bigint, wholly_dropped bigint, dropped_updates bigint, watermark timestamp"
_OPEN_ALERT_SCHEMA = "device_id string, window_start timestamp, window_end timestamp, avg_temperature double, max_temperature double"


def with_watermark(
    stream: DataFrame, lateness: timedelta = ALLOWED_LATENESS
) -> DataFrame:
    """Apply an event-time watermark with a delay of ``lateness``."""
    return stream.withWatermark("event_time", to_interval_string(lateness))


def is_future_dated(max_ahead: timedelta) -> Column:
    """Return whether a reading's event time is more than ``max_ahead`` after its ingestion time.

    One such reading would advance the watermark into the future, making every device's data late until then.
    """
    return col("event_time") > add_duration("_ingested_time", max_ahead)


def window_alerts_stream(
    silver: DataFrame,
    lateness: timedelta = ALLOWED_LATENESS,
    size: timedelta = WINDOW_SIZE,
    slide: timedelta = WINDOW_SLIDE,
    threshold: float = OVERHEAT_THRESHOLD,
    also: Sequence[Column] = (),
) -> DataFrame:
    """Aggregate a Silver stream into Gold rows. A window's state is evicted when it closes."""
    readings = silver.select("device_id", "event_time", "temperature", "humidity")
    return window_stats(
        with_watermark(readings, lateness), size, slide, threshold, also
    )


def incidents_stream(
    silver: DataFrame,
    lateness: timedelta = ALLOWED_LATENESS,
    threshold: float = OVERHEAT_THRESHOLD,
) -> DataFrame:
    """Merge the critical windows of a Silver stream into incidents, emitting each once it ends."""
    readings = with_watermark(
        silver.select("device_id", "event_time", "temperature"), lateness
    )
    # Readings below the threshold must advance the watermark too. Referencing event_time blocks filter pushdown.
    watermarked = readings.withColumn(
        "temperature", when(col("event_time").isNotNull(), col("temperature"))
    )
    return overheat_incidents(watermarked, threshold)


def cooling_failures_stream(
    silver: DataFrame, roster: DataFrame, lateness: timedelta = ALLOWED_LATENESS
) -> DataFrame:
    """Emit each site's alert when its window closes. Devices missing from the roster also advance the watermark."""
    return detect_cooling_failures(
        with_watermark(
            silver.select("device_id", "event_time", "temperature"), lateness
        ),
        roster,
    )


def late_data(
    batch: DataFrame, watermark: Column, lateness: timedelta = ALLOWED_LATENESS
) -> DataFrame:
    """Count the late data dropped from a Silver batch, given the previous ``watermark`` (null for the first batch).

    Returns one row of ``LATE_DATA_SCHEMA``: counts of readings dropped from some of their windows, readings dropped
    from all of them and dropped (reading, window) pairs, plus the watermark after the batch.
    """
    watermark = coalesce(watermark, timestamp_seconds(lit(0)))
    num_windows = WINDOW_SIZE // WINDOW_SLIDE
    elapsed_slides = floor(
        micros_between(floor_time("event_time", WINDOW_SLIDE), watermark)
        / to_micros(WINDOW_SLIDE)
    )
    num_closed = col("closed")
    totals = batch.withColumn(
        "closed", least(greatest(elapsed_slides, lit(0)), lit(num_windows))
    ).agg(
        count("*").alias("readings"),
        count_if(num_closed.between(1, num_windows - 1)).alias("partly_dropped"),
        count_if(num_closed == num_windows).alias("wholly_dropped"),
        coalesce(F.sum(num_closed), lit(0)).alias("dropped_updates"),
        subtract_duration(F.max("event_time"), lateness).alias("watermark"),
    )
    return totals.withColumn("watermark", greatest("watermark", watermark))


class OpenWindowAlerts(MicroBatchWriter):
    """Publishes an alert in the batch where a window becomes critical, over ten minutes before it reaches Gold."""

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        lateness: timedelta = ALLOWED_LATENESS,
        threshold: float = OVERHEAT_THRESHOLD,
    ):
        super().__init__(spark, base_dir)
        self.lateness = lateness
        self.threshold = threshold
        self.alerts_path = self._table("alerts")
        self.watermark = ChangeLog(
            spark, self._table("watermark"), "watermark timestamp", keys=()
        )

    def prepare(self, source: DataFrame) -> DataFrame:
        max_event_micros = F.max(unix_micros("event_time")).alias("newest")
        return window_alerts_stream(
            source, self.lateness, also=[max_event_micros]
        ).drop("avg_humidity", "alert_status")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        # A replayed batch is reapplied, not skipped: Spark commits window state only when the batch is consumed.
        with cached(batch):
            (max_event_micros,) = batch.agg(F.max("newest")).first()
            if max_event_micros is None:
                return
            # A window's maximum never decreases, so an alert is never retracted.
            alerts = batch.where(col("max_temperature") > self.threshold).drop("newest")
            upsert(
                alerts, self.alerts_path, GOLD_KEY, partition_by_hour("window_start")
            )
        new_watermark = greatest(
            F.max("watermark"),
            timestamp_micros(lit(max_event_micros - to_micros(self.lateness))),
        )
        self.watermark.write(
            self.watermark.read().agg(new_watermark.alias("watermark")), batch_id
        )

    def read(self) -> DataFrame:
        """Return the alerts, with an ``is_closed`` flag marking finalized windows."""
        is_closed = coalesce(
            col("window_end") <= self.watermark.read().scalar(), lit(False)
        )
        return read_stored(self.spark, self.alerts_path, _OPEN_ALERT_SCHEMA).withColumn(
            "is_closed", is_closed
        )

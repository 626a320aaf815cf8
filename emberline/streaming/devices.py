"""Streams that maintain per-device state across micro-batches.

Spark's per-key stateful operators send all of a device's rows in a batch to one Python task, so the busiest
device would become a straggler. Instead, each batch is unioned with the latest stored state of its devices and run
through the batch operators, which split hot keys. New state rows are then written for those devices only.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    explode,
    inline,
    lead,
    lit,
    posexplode,
    sequence,
    when,
)

from emberline.functions.clock import DAY, subtract_duration, add_duration, utc_date
from emberline.operators.devices import (
    device_state_with_history,
    aggregate_latest_readings,
    get_latest_readings,
)
from emberline.operators.episodes import (
    build_activity_spans,
    detect_health_changes,
    merge_activity_spans,
)
from emberline.operators.rolling import frame_columns, rolling_stats
from emberline.rules import HISTORY_SIZE, OVERHEAT_THRESHOLD, INACTIVITY_GAP
from emberline.sources.batches import BatchLog, ChangeLog
from emberline.sources.folders import cached
from emberline.sources.stored import PartitionSpec
from emberline.streaming.runner import MicroBatchWriter

_ROLLING_STATS_SCHEMA = (
    "device_id string, window_start timestamp, window_end timestamp, "
    "avg_temperature double, max_temperature double, alert_status string"
)


def union_with_history(
    new_readings: DataFrame, state: DataFrame, order_by: Sequence[str]
) -> tuple[DataFrame, tuple[str, ...]]:
    """Union new readings, flagged ``is_new``, with the stored ``history``; return the rows and their sort columns."""
    history = state.select("device_id", posexplode("history").alias("slot", "reading"))
    previous = history.select(
        "device_id", "slot", "reading.*", lit(False).alias("is_new")
    )
    readings = new_readings.withColumn("is_new", lit(True)).unionByName(
        previous, allowMissingColumns=True
    )
    return readings, ("is_new", "slot", *order_by)


class RollingAlerts(MicroBatchWriter):
    """Logs each reading's rolling mean, maximum and alert status over its device's last ``n`` readings by arrival."""

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        n: int = HISTORY_SIZE,
        threshold: float = OVERHEAT_THRESHOLD,
    ):
        super().__init__(spark, base_dir)
        self.n = n
        self.threshold = threshold
        self.log = BatchLog(
            spark, self._table("log"), f"seq bigint, {_ROLLING_STATS_SCHEMA}"
        )
        history_field = "history array<struct<temperature: double>>"
        self.memory = ChangeLog(
            spark, self._table("memory"), f"device_id string, {history_field}"
        )

    def prepare(self, source: DataFrame) -> DataFrame:
        return source.select("seq", "device_id", "event_time", "temperature")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        readings, order_by = union_with_history(
            batch, self.memory.read(before=batch_id, only=batch), ["seq"]
        )
        stats = rolling_stats(readings, self.n, order_by).where("is_new")
        self.log.append(
            stats.select(
                "seq", "device_id", *frame_columns(col("event_time"), self.threshold)
            ),
            batch_id,
        )
        new_state = aggregate_latest_readings(
            readings, self.n, ["temperature"], order_by
        )
        self.memory.write(new_state.select("device_id", "history"), batch_id)

    def read(self) -> DataFrame:
        """Return the append-only log, with one row per reading."""
        return self.log.read()


class DeviceState(MicroBatchWriter):
    """Maintains one row per device with statistics over its ``n`` latest readings, regardless of arrival order."""

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        n: int = HISTORY_SIZE,
        threshold: float = OVERHEAT_THRESHOLD,
    ):
        super().__init__(spark, base_dir)
        self.n = n
        self.threshold = threshold
        history_field = "history array<struct<event_time: timestamp, seq: bigint, temperature: double>>"
        self.state = ChangeLog(
            spark, self._table("state"), f"{_ROLLING_STATS_SCHEMA}, {history_field}"
        )

    def prepare(self, source: DataFrame) -> DataFrame:
        return source.select("seq", "device_id", "event_time", "temperature")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        history = self.state.read(before=batch_id, only=batch).select(
            "device_id", inline("history")
        )
        self.state.write(
            device_state_with_history(
                batch.unionByName(history), self.n, self.threshold
            ),
            batch_id,
        )

    def read(self) -> DataFrame:
        """Return the current state of each device."""
        return self.state.read().drop("history")


class HealthChanges(MicroBatchWriter):
    """Logs one event whenever a device's health status changes."""

    def __init__(self, spark: SparkSession, base_dir: str):
        super().__init__(spark, base_dir)
        reading_schema = "device_id string, event_time timestamp, temperature double"
        self.log = BatchLog(
            spark,
            self._table("log"),
            f"seq bigint, {reading_schema}, previous_health string, health string",
        )
        self.memory = ChangeLog(spark, self._table("memory"), reading_schema)

    def prepare(self, source: DataFrame) -> DataFrame:
        return source.where(col("temperature").isNotNull()).select(
            "seq", "device_id", "event_time", "temperature"
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        # The stored reading has a null seq, so it sorts first and is excluded from the log.
        readings = batch.unionByName(
            self.memory.read(before=batch_id, only=batch), allowMissingColumns=True
        )
        self.log.append(
            detect_health_changes(readings).where(col("seq").isNotNull()), batch_id
        )
        self.memory.write(get_latest_readings(readings, 1).drop("seq"), batch_id)

    def read(self) -> DataFrame:
        """Return all health change events."""
        return self.log.read()


class DeviceOutages(MicroBatchWriter):
    """Records when a device stops reporting for longer than ``gap``, and when it resumes.

    ``devices`` holds each device's first and last event time. A device is flagged ``silent`` once it lags the
    fleet's latest event time by more than ``gap``. When it resumes, the completed outage is appended to ``ended``.
    Late data is never dropped: a reading inside a completed outage retracts it with a row of the opposite ``sign``
    and logs any remaining outage intervals. Outages of up to a day are partitioned by end date and the few longer
    ones share one partition, so a late reading is compared only with outages that could contain it.
    """

    _LONG = "long"

    def __init__(
        self, spark: SparkSession, base_dir: str, gap: timedelta = INACTIVITY_GAP
    ):
        super().__init__(spark, base_dir)
        self.gap = gap
        device_schema = "device_id string, first_seen timestamp, last_seen timestamp, silent boolean"
        self.devices = ChangeLog(spark, self._table("devices"), device_schema)
        is_short = col("resumed_at") <= add_duration("last_seen", DAY)
        partition_spec = PartitionSpec(
            "ended",
            when(is_short, utc_date("resumed_at").cast("string")).otherwise(self._LONG),
        )
        outage_schema = (
            "device_id string, last_seen timestamp, resumed_at timestamp, sign int"
        )
        self.ended = BatchLog(
            spark, self._table("ended"), outage_schema, partition_spec
        )

    def prepare(self, source: DataFrame) -> DataFrame:
        return source.select("device_id", "event_time")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        with cached(build_activity_spans(batch, self.gap)) as new_spans, cached(
            self.devices.read(before=batch_id)
        ) as fleet:
            prior_state = fleet.join(new_spans, "device_id", "left_semi").drop("silent")
            retracted = self._silences_reached(new_spans, prior_state, batch_id)
            spans = merge_activity_spans(
                new_spans.union(_subtract_outages(retracted, prior_state)), self.gap
            )
            completed = spans.where("resumed_at IS NOT NULL").select(*retracted.columns)
            self.ended.append(
                completed.withColumn("sign", lit(1)).union(
                    retracted.withColumn("sign", lit(-1))
                ),
                batch_id,
            )

            max_event_time = (
                new_spans.select("last_seen")
                .union(fleet.select("last_seen"))
                .agg(F.max("last_seen"))
                .scalar()
            )
            is_inactive = col("last_seen") < subtract_duration(max_event_time, self.gap)
            updated = new_spans.union(prior_state).groupBy("device_id")
            updated = updated.agg(
                F.min("first_seen").alias("first_seen"),
                F.max("last_seen").alias("last_seen"),
            )
            newly_inactive = fleet.where(~col("silent") & is_inactive).join(
                new_spans, "device_id", "left_anti"
            )
            self.devices.write(
                updated.union(newly_inactive.drop("silent")).withColumn(
                    "silent", is_inactive
                ),
                batch_id,
            )

    def _silences_reached(
        self, new_spans: DataFrame, prior_state: DataFrame, batch_id: int
    ) -> DataFrame:
        latest_times = prior_state.selectExpr("device_id", "last_seen AS newest")
        late_spans = new_spans.join(latest_times, "device_id").where(
            "first_seen < newest"
        )
        days = explode(
            sequence(utc_date("first_seen"), date_add(utc_date("last_seen"), 1))
        )
        partitions = PartitionSpec("ended", col("day")).folders_of(
            late_spans.select(days.alias("day"))
        )
        candidates = _apply_retractions(
            self.ended.read(
                before=batch_id,
                partitions=partitions and {*partitions, f"ended={self._LONG}"},
            )
        )
        bounds = late_spans.groupBy("device_id").agg(
            F.min("first_seen").alias("since"), F.max("last_seen").alias("until")
        )
        return (
            candidates.join(bounds, "device_id")
            .where("resumed_at > since AND last_seen < until")
            .select(*candidates.columns)
        )

    def read(self) -> DataFrame:
        """Return all outages; ``resumed_at`` is null for ongoing ones."""
        ongoing = self.devices.read().where("silent").select("device_id", "last_seen")
        return _apply_retractions(self.ended.read()).unionByName(
            ongoing, allowMissingColumns=True
        )


def _apply_retractions(outage_log: DataFrame) -> DataFrame:
    net_counts = outage_log.groupBy("device_id", "last_seen", "resumed_at").agg(
        F.sum("sign").alias("sign")
    )
    return net_counts.where("sign > 0").drop("sign")


def _subtract_outages(outages: DataFrame, prior_state: DataFrame) -> DataFrame:
    """Return the activity spans left after subtracting the outages from each device's observed time range."""
    starts = prior_state.select(
        "device_id", "first_seen", col("last_seen").alias("newest")
    )
    resumed = outages.selectExpr(
        "device_id", "resumed_at AS first_seen", "last_seen AS paused_at"
    )
    device_window = Window.partitionBy("device_id")
    span_end = coalesce(
        lead("paused_at").over(device_window.orderBy("first_seen")),
        F.max("newest").over(device_window),
    )
    spans = starts.unionByName(resumed, allowMissingColumns=True)
    return spans.select("device_id", "first_seen", span_end.alias("last_seen"))

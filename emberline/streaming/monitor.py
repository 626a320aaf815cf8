"""Live fleet monitor that reads landing files directly, without waiting for windows to close."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, element_at, lit

from emberline.functions.measures import health_status
from emberline.operators.cleansing import cleanse
from emberline.operators.devices import aggregate_latest_readings
from emberline.operators.parsing import parse_files
from emberline.operators.rolling import rolling_stats
from emberline.rules import HISTORY_SIZE, OVERHEAT_THRESHOLD
from emberline.sources.batches import ChangeLog
from emberline.sources.folders import cached
from emberline.streaming.devices import union_with_history
from emberline.streaming.runner import MicroBatchWriter

_ARRIVAL_ORDER = ("landed_time", "file_name", "_position")
_MEASURES = ("temperature", "humidity")
_DEVICE_COUNTERS = ("clean_readings", "alert_readings")
_FLEET_COUNTERS = ("files", "raw_rows", "clean_rows", "filtered_rows", "alerts")


class LiveMonitor(MicroBatchWriter):
    """Maintains running fleet counters and a summary card per device, based on its last ``n`` readings.

    The source has one row per file: ``file_name``, ``landed_time`` and ``body``. Readings are ordered by
    arrival, not by event time.
    """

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
        counters_schema = ", ".join(f"{name} bigint" for name in _FLEET_COUNTERS)
        self.counters = ChangeLog(
            spark, self._table("counters"), counters_schema, keys=()
        )
        self.devices = ChangeLog(
            spark,
            self._table("devices"),
            "device_id string, clean_readings bigint, alert_readings bigint, avg_temperature double, "
            "max_temperature double, history array<struct<temperature: double, humidity: double>>",
        )

    def prepare(self, source: DataFrame) -> DataFrame:
        return source.select("file_name", "landed_time", "body")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        raw = parse_files(batch)
        clean = cleanse(raw).select("device_id", *_MEASURES, *_ARRIVAL_ORDER)
        with cached(batch), cached(raw), cached(clean):
            prior_state = self.devices.read(before=batch_id, only=clean)
            readings, order_by = union_with_history(clean, prior_state, _ARRIVAL_ORDER)
            batch_counts = (
                rolling_stats(readings, self.n, order_by)
                .where("is_new")
                .groupBy("device_id")
                .agg(
                    count("*").alias("clean_readings"),
                    count_if(col("max_temperature") > self.threshold).alias(
                        "alert_readings"
                    ),
                )
            )
            with cached(batch_counts):
                self.counters.write(
                    self._counters_after(batch_id, batch, raw, batch_counts), batch_id
                )
                totals = batch_counts.union(
                    prior_state.select(*batch_counts.columns)
                ).groupBy("device_id")
                totals = totals.agg(
                    *(F.sum(name).alias(name) for name in _DEVICE_COUNTERS)
                )
                summaries = totals.join(
                    aggregate_latest_readings(readings, self.n, _MEASURES, order_by),
                    "device_id",
                )
                self.devices.write(summaries, batch_id)

    def _counters_after(
        self, batch_id: int, files: DataFrame, raw: DataFrame, batch_counts: DataFrame
    ) -> DataFrame:
        input_counts = files.selectExpr("1L AS files").unionByName(
            raw.selectExpr("1L AS raw_rows"), allowMissingColumns=True
        )
        clean_counts = batch_counts.select(
            col("clean_readings").alias("clean_rows"),
            col("alert_readings").alias("alerts"),
        )
        return (
            input_counts.unionByName(clean_counts, allowMissingColumns=True)
            .unionByName(self.counters.read(before=batch_id), allowMissingColumns=True)
            .agg(
                *(coalesce(F.sum(name), lit(0)).alias(name) for name in _FLEET_COUNTERS)
            )
            .withColumn("filtered_rows", col("raw_rows") - col("clean_rows"))
        )

    def read_counters(self) -> DataFrame:
        """Return one row counting files (with or without readings), raw, clean and filtered readings, and alerts."""
        return self.counters.read()

    def read_cards(self, roster: DataFrame) -> DataFrame:
        """Return a summary card per registered device. Devices with no readings have zero counts and OK health."""
        last_reading = element_at("history", -1)
        return roster.join(self.devices.read(), "device_id", "left").select(
            "device_id",
            *(coalesce(name, lit(0)).alias(name) for name in _DEVICE_COUNTERS),
            last_reading["temperature"].alias("temperature"),
            F.round(last_reading["humidity"], 1).alias("humidity"),
            health_status(last_reading["temperature"], hot=self.threshold).alias(
                "health"
            ),
            "avg_temperature",
            "max_temperature",
        )

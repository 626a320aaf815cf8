"""Streams over Bronze that count the rows dropped by cleansing and deduplicate readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.operators.cleansing import cleanse
from emberline.operators.quality import quality_funnel
from emberline.schemas import READING_COLUMNS
from emberline.sources.batches import BatchLog, ChangeLog
from emberline.sources.folders import cached, materialize
from emberline.sources.stored import partition_by_hour
from emberline.streaming.runner import MicroBatchWriter

_READING_SCHEMA = "seq bigint, device_id string, event_time timestamp, temperature double, humidity double, status string"


class QualityFunnel(MicroBatchWriter):
    """Publishes the running totals of raw, clean and filtered readings after every batch."""

    output_mode = "complete"

    def __init__(self, spark: SparkSession, base_dir: str):
        super().__init__(spark, base_dir)
        totals_schema = "raw_rows bigint, clean_rows bigint, filtered_rows bigint"
        self.totals = ChangeLog(spark, self._table("totals"), totals_schema, keys=())

    def prepare(self, source: DataFrame) -> DataFrame:
        return quality_funnel(source)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        # Materialize even a replayed batch: Spark commits the aggregation state only when the batch is consumed.
        self.totals.write(materialize(batch, "totals"), batch_id)

    def read(self) -> DataFrame:
        """Return the most recently published totals."""
        return self.totals.read()


class SilverDeduplicator(MicroBatchWriter):
    """Maintains a deduplicated Silver table, keeping each reading's first occurrence however late duplicates arrive.

    ``dropDuplicates`` would require unbounded state. Instead, each batch is anti-joined against the table itself,
    reading only the hourly partitions that the batch touches.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        super().__init__(spark, base_dir)
        self.readings = BatchLog(
            spark,
            self._table("readings"),
            _READING_SCHEMA,
            partition_by_hour("event_time"),
        )

    def prepare(self, source: DataFrame) -> DataFrame:
        return cleanse(source).select("seq", *READING_COLUMNS)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        deduplicated = (
            batch.groupBy(*READING_COLUMNS)
            .agg(F.min("seq").alias("seq"))
            .select(*batch.columns)
        )
        with cached(batch):
            existing = self.readings.read(
                before=batch_id, partitions=self.readings.division.folders_of(batch)
            )
            join_condition = [
                deduplicated[name].eqNullSafe(existing[name])
                for name in READING_COLUMNS
            ]
            self.readings.append(
                deduplicated.join(existing, join_condition, "left_anti"), batch_id
            )

    def read(self) -> DataFrame:
        """Return the deduplicated readings."""
        return self.readings.read()

"""Helpers for starting and stopping streaming queries.

Each stream takes a trigger interval, ``every``. If set, the stream runs a micro-batch at that interval until stopped.
Otherwise it processes all available data and exits, which suits scheduled jobs. Both resume from the same checkpoint.
"""

from abc import ABC, abstractmethod
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from emberline.functions.clock import to_interval_string
from emberline.session import SKEW_JOIN_SETTINGS, is_local, temporary_default_settings
from emberline.sources.folders import (
    exists,
    has_part_files,
    list_names,
    qualify_path,
    scratch_scope,
)
from emberline.sources.stored import PartitionSpec

# A backlog opens all of its windows at once, more than the default state store could keep on the heap.
_STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# Changelog checkpointing makes frequent small batches cheap, but a restart replays all changes since the last
# snapshot, which is taken only every ten batches. A scheduled run would replay the backlogs of several earlier runs.
_LOGGED_STATE = {
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true"
}
# On a mounted filesystem, the default manager spawns several shell processes for every checkpoint file.
_MOUNTED_CHECKPOINTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


def _start(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint: str,
    every: timedelta | None,
) -> StreamingQuery:
    trigger = (
        {"availableNow": True}
        if every is None
        else {"processingTime": to_interval_string(every)}
    )
    settings = {
        **_STATE_ON_DISK,
        **SKEW_JOIN_SETTINGS,
        **({} if every is None else _LOGGED_STATE),
    }
    # A checkpoint permanently fixes the number of state partitions. A cluster may not have all of its cores yet,
    # so derive that number from the default parallelism only in local mode.
    if is_local(spark):
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    if qualify_path(spark, checkpoint).startswith("file:"):
        settings |= _MOUNTED_CHECKPOINTS
    with temporary_default_settings(spark, settings):
        return (
            writer.trigger(**trigger).option("checkpointLocation", checkpoint).start()
        )


def append_layer(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    every: timedelta | None = None,
    table_format: str = "parquet",
    partition_spec: PartitionSpec | None = None,
) -> StreamingQuery:
    """Append a stream to a table exactly once, partitioned by ``partition_spec`` if given.

    Batches become visible to readers atomically. An existing unpartitioned table stays unpartitioned, because Spark
    would ignore its top-level files once partition directories were added.
    """
    spark = stream.sparkSession
    writer = stream.writeStream
    if partition_spec and not has_part_files(spark, path):
        writer = stream.withColumn(
            partition_spec.column, partition_spec.value
        ).writeStream.partitionBy(partition_spec.column)
    return _start(
        spark,
        writer.format(table_format).outputMode("append").option("path", path),
        checkpoint,
        every,
    )


def await_termination(query: StreamingQuery) -> StreamingQuery:
    """Wait for a query started without ``every`` to terminate. It is stopped even if the wait is interrupted."""
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return query


class MicroBatchWriter(ABC):
    """Base class for ``foreachBatch`` streams that maintain tables under ``base_dir``.

    Spark replays the last batch after a failure, so :meth:`apply` must be idempotent.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir
        self._tables: list[str] = []

    @abstractmethod
    def prepare(self, source: DataFrame) -> DataFrame:
        """Return the stream whose batches :meth:`apply` receives."""

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Update the tables with one micro-batch."""

    def start(
        self, source: DataFrame, every: timedelta | None = None
    ) -> StreamingQuery:
        """Start streaming from ``source``, resuming from the checkpoint if one exists."""
        checkpoint = f"{self.base_dir}/_checkpoint"
        # Without the checkpoint, batch IDs would restart at 0 and the tables would skip them as already written.
        if not exists(self.spark, checkpoint) and any(
            list_names(self.spark, table) for table in self._tables
        ):
            raise FileNotFoundError(
                f"{self.base_dir} holds tables without their checkpoint; start in a new folder"
            )

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                self.apply(batch, batch_id)

        writer = (
            self.prepare(source)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(process_batch)
        )
        return _start(self.spark, writer, checkpoint, every)

    def _table(self, name: str) -> str:
        """Register a table that is valid only together with this stream's checkpoint, and return its path."""
        self._tables.append(f"{self.base_dir}/{name}")
        return self._tables[-1]

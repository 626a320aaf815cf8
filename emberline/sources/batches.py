"""Parquet tables that store each streaming micro-batch in its own ``batch=<id>`` folder.

Each folder is committed by an atomic rename and never rewritten. Retries are idempotent: a replayed batch reads
only the batches ``before`` it, so it recomputes the same rows and adds only the missing folders.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from emberline.sources import folders
from emberline.sources.stored import PartitionSpec, read_stored, write_partitioned


@dataclass(frozen=True)
class BatchLog:
    """An append-only table. If partitioned by ``division``, each partition has its own batch folders."""

    spark: SparkSession
    path: str
    schema: str
    division: PartitionSpec | None = None

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch's rows, skipping any folders that are already committed."""
        if folders.exists(self.spark, f"{self.path}/batch={batch_id}"):
            return
        with folders.hidden_temp_folder(self.spark, self.path) as temp_dir:
            staging_dir = f"{temp_dir}/rows"
            write_partitioned(df, staging_dir, self.division)
            for partition in (
                [f"/{name}" for name in folders.list_names(self.spark, staging_dir)]
                if self.division
                else [""]
            ):
                target = f"{folders.ensure_folder(self.spark, self.path + partition)}/batch={batch_id}"
                if not folders.exists(self.spark, target):
                    folders.move(self.spark, staging_dir + partition, target)

    def read(
        self, before: int | None = None, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read the table, optionally limited to batch IDs below ``before`` and to the given ``partitions``."""
        df = read_stored(
            self.spark, self.path, f"{self.schema}, batch bigint", partitions
        )
        return (df if before is None else df.where(col("batch") < before)).drop("batch")


@dataclass(frozen=True)
class ChangeLog:
    """A change log where the latest row per key is the current state. Without keys, the state is a single row.

    Compaction writes a full snapshot every ``compact_every`` batches, so readers never need to scan further back.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str] = ("device_id",)
    compact_every: int = 25

    def write(self, updates: DataFrame, batch_id: int) -> None:
        """Write a batch's new and updated rows, unless the batch is already committed."""
        batch_ids = self._batches()
        if batch_id in batch_ids:
            return
        should_compact = bool(batch_ids) and batch_ids[-1] < self._compaction_before(
            batch_id
        )
        if should_compact and self.keys:
            updates = self._latest(
                self._rows(batch_ids).unionByName(
                    updates.withColumn("batch", lit(batch_id))
                )
            )
        with folders.staging_folder(
            self.spark, f"{self.path}/batch={batch_id}"
        ) as staging_dir:
            updates.write.mode("append").parquet(staging_dir)
            folders.sign(self.spark, staging_dir)
        if should_compact:
            # Retain the batches since the previous compaction, as concurrent readers may have already listed them.
            self._remove_own(
                [
                    batch
                    for batch in batch_ids
                    if batch < self._compaction_before(batch_ids[-1])
                ]
            )

    def read(
        self, before: int | None = None, only: DataFrame | None = None
    ) -> DataFrame:
        """Return the latest row per key, optionally limited to batch IDs below ``before`` and to keys in ``only``."""
        df = self._rows(
            [batch for batch in self._batches() if before is None or batch < before]
        )
        if only is not None:
            df = df.join(
                only.select(*self.keys).distinct(), list(self.keys), "left_semi"
            )
        return self._latest(df)

    def _batches(self) -> list[int]:
        return sorted(
            int(name.removeprefix("batch="))
            for name in folders.list_names(self.spark, self.path)
        )

    def _compaction_before(self, batch_id: int) -> int:
        return batch_id - batch_id % self.compact_every

    def _rows(self, batch_ids: list[int]) -> DataFrame:
        required_ids = [
            batch
            for batch in batch_ids
            if batch >= self._compaction_before(batch_ids[-1])
        ]
        partitions = [
            f"batch={batch}"
            for batch in (required_ids if self.keys else required_ids[-1:])
        ]
        return read_stored(
            self.spark, self.path, f"{self.schema}, batch bigint", partitions
        )

    def _latest(self, df: DataFrame) -> DataFrame:
        if self.keys:
            row_number = F.row_number().over(
                Window.partitionBy(*self.keys).orderBy(desc("batch"))
            )
            df = df.withColumn("batch", row_number).where("batch = 1")
        return df.drop("batch")

    def _remove_own(self, batch_ids: list[int]) -> None:
        """Delete obsolete batches, newest first, stopping at the first one this run did not write."""
        for batch in reversed(batch_ids):
            owned_folder = folders.get_owned_folder(
                self.spark, f"{self.path}/batch={batch}"
            )
            if owned_folder is None:
                return
            owned_folder.remove()

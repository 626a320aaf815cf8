"""Overwrite and upsert support for plain Parquet tables, which remain readable with ``spark.read.parquet``.

Spark's overwrite mode deletes before it writes, so a failure in between would lose the table. This module writes to
a hidden staging folder, then renames the table, or each changed partition, into place. Replaced data is deleted
only if the current run wrote it. Data from earlier runs is moved to ``_superseded`` next to the table and left to
the owner's retention policy.
"""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, left, lit
from pyspark.sql.types import StructType

from emberline.functions.clock import time_of_day, utc_date
from emberline.schemas import DATE_COLUMN
from emberline.sources import folders

# About 200 MB of Silver data.
ROWS_PER_FILE = 10_000_000
SUPERSEDED_DIR = "_superseded"
_BACKUP_DIR = "_outgoing"


@dataclass(frozen=True)
class PartitionSpec:
    """A table's partition column name and the expression that computes its value."""

    column: str
    value: Column

    def folders_of(self, rows: DataFrame) -> set[str]:
        """Return the partition folder names for ``rows``. Partitions are time-based, so the collect stays small."""
        values = (
            rows.select(self.value.alias("value"))
            .distinct()
            .selectExpr("string(value)")
            .collect()
        )
        return {f"{self.column}={value}" for (value,) in values}

    def arrange(self, rows: DataFrame) -> DataFrame:
        """Add the partition column and rebalance on it, so tasks do not each write a small file to every partition."""
        return rows.withColumn(self.column, self.value).hint("rebalance", self.column)


def partition_by_date(
    time_column: str, partition_column: str = DATE_COLUMN
) -> PartitionSpec:
    """Return a spec that partitions by the UTC date of a column, named ``event_date`` by default."""
    return PartitionSpec(partition_column, utc_date(time_column))


def partition_by_hour(time_column: str) -> PartitionSpec:
    """Return a spec that partitions by UTC hour (``event_hour=2025-03-06_07``), for tables updated by every batch."""
    return PartitionSpec(
        "event_hour",
        concat_ws("_", utc_date(time_column), left(time_of_day(time_column), lit(2))),
    )


def read_stored(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    partitions: Collection[str] | None = None,
) -> DataFrame:
    """Read the ``schema`` columns, listing and scanning only ``partitions`` if given. A missing table reads as empty."""
    reader = spark.read.schema(schema)
    empty_df = reader.parquet().limit(0)
    paths = [path] if partitions is None else [f"{path}/{name}" for name in partitions]
    paths = [path for path in paths if folders.exists(spark, path)]
    return (
        reader.option("basePath", path).parquet(*paths).select(*empty_df.columns)
        if paths
        else empty_df
    )


def _parent(path: str) -> str:
    return folders.split(path)[0]


def _finalize_swap(spark: SparkSession, target: str, table_path: str) -> None:
    """Finish a possibly interrupted swap: restore the backup if the target is missing, else delete or archive it."""
    parent, name = folders.split(target)
    backup_path = f"{parent}/{_BACKUP_DIR}/{name}"
    if not folders.exists(spark, backup_path):
        return
    if not folders.exists(spark, target):
        folders.move(spark, backup_path, target)
    elif owned_folder := folders.get_owned_folder(spark, backup_path):
        owned_folder.remove()
    else:
        archive = folders.create_unique_folder(
            spark,
            f"{_parent(table_path)}/{SUPERSEDED_DIR}",
            folders.split(table_path)[1],
        )
        folders.move(spark, backup_path, f"{archive.path}/{name}")


def _swap_folder(
    spark: SparkSession, staging_dir: str, target: str, table_path: str
) -> None:
    parent, name = folders.split(target)
    folders.sign(spark, staging_dir)
    if folders.exists(spark, target):
        folders.move(
            spark,
            target,
            f"{folders.ensure_folder(spark, f'{parent}/{_BACKUP_DIR}')}/{name}",
        )
    folders.move(spark, staging_dir, target)
    _finalize_swap(spark, target, table_path)


def recover_table(spark: SparkSession, path: str) -> bool:
    """Recover from interrupted swaps and return whether the table exists. Only the table's writer may call this."""
    _finalize_swap(spark, path, path)
    for name in folders.list_names(spark, f"{path}/{_BACKUP_DIR}"):
        _finalize_swap(spark, f"{path}/{name}", path)
    return folders.exists(spark, path)


def replace_table(spark: SparkSession, path: str, write: Callable[[str], None]) -> None:
    """Call ``write`` with a staging path and, if it succeeds, replace the table at ``path`` with its output."""
    recover_table(spark, path)
    with folders.hidden_temp_folder(spark, _parent(path)) as staging_dir:
        write(f"{staging_dir}/table")
        _swap_folder(spark, f"{staging_dir}/table", path, path)


def write_partitioned(
    rows: DataFrame, path: str, division: PartitionSpec | None
) -> None:
    """Write rows to a new path as Parquet files of bounded size, partitioned by ``division`` if given."""
    writer = (
        division.arrange(rows).write.partitionBy(division.column)
        if division
        else rows.write
    )
    writer.option("maxRecordsPerFile", ROWS_PER_FILE).parquet(path)


def publish(
    rows: DataFrame, path: str, division: PartitionSpec | None = None
) -> DataFrame:
    """Overwrite a table with ``rows``, which may be derived from it, and read it back with any partition column."""
    replace_table(
        rows.sparkSession,
        path,
        lambda staging_dir: write_partitioned(rows, staging_dir, division),
    )
    return read_stored(
        rows.sparkSession, path, (division.arrange(rows) if division else rows).schema
    )


def upsert(
    rows: DataFrame,
    path: str,
    keys: Sequence[str],
    division: PartitionSpec | None = None,
    remove: DataFrame | None = None,
) -> None:
    """Upsert ``rows`` by ``keys`` and delete existing rows whose keys are in ``remove``. Idempotent.

    For a partitioned table, only the affected partitions are replaced, one at a time, so ``keys`` must include
    the column that the partition value is derived from. Both inputs are read more than once.
    """
    spark, keys = rows.sparkSession, list(keys)
    recover_table(spark, path)
    keys_df = (
        rows.select(*keys)
        if remove is None
        else rows.select(*keys).union(remove.select(*keys))
    )
    affected_partitions = division.folders_of(keys_df) if division else None
    merged_df = rows.unionByName(
        read_stored(spark, path, rows.schema, affected_partitions).join(
            keys_df, keys, "left_anti"
        )
    )
    if division is None:
        publish(merged_df, path)
    elif affected_partitions:
        with folders.hidden_temp_folder(
            spark, _parent(folders.ensure_folder(spark, path))
        ) as staging_dir:
            write_partitioned(merged_df, f"{staging_dir}/table", division)
            for name in sorted(affected_partitions):
                _swap_folder(
                    spark, f"{staging_dir}/table/{name}", f"{path}/{name}", path
                )

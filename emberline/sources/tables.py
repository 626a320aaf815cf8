"""Readers for the input tables in a data folder. Each is ``<name>.parquet``, either one file or a folder of files."""

from pyspark.sql import DataFrame, SparkSession

from emberline.schemas import TABLES
from emberline.session import file_stream_options
from emberline.sources.folders import is_file, get_size_bytes


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def table_bytes(spark: SparkSession, data_dir: str, name: str) -> int:
    """Return the on-disk size of an input table in bytes."""
    return get_size_bytes(spark, f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, in_steps: bool = False
) -> DataFrame:
    """Read an input table as a stream: existing files first, then new files as they are added.

    A backlog is processed in a single micro-batch, because its files may be in any order. Streams unaffected by
    out-of-order or late data can set ``in_steps`` to split a large backlog across micro-batches.
    """
    path = f"{data_dir}/{name}.parquet"
    reader = spark.readStream.schema(TABLES[name]).options(
        **file_stream_options(spark, in_steps)
    )
    # The file stream source rejects a single-file path, but accepts a glob that matches it.
    return reader.parquet(
        f"{data_dir}/{name}[.]parquet" if is_file(spark, path) else path
    )

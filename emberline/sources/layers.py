"""The append-only Bronze, Silver and Gold layers under one base folder."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from emberline import schemas
from emberline.session import file_stream_options


class Layers(NamedTuple):
    """The three layers as DataFrames."""

    bronze: DataFrame
    silver: DataFrame
    gold: DataFrame


@dataclass(frozen=True)
class Lake:
    """Storage paths and formats for one pipeline. A layer and its checkpoint must be kept or deleted together.

    With ``archiving``, ingested files are moved out of the landing folder, which Spark lists for every batch.
    Enable it only if no other stream reads that folder. If no landed file is compressed, disabling ``decompress``
    speeds up ingestion.
    """

    base_dir: str
    framing: str = "array"
    table_format: str = "parquet"
    feed: schemas.FeedSchema = schemas.FeedSchema()
    archiving: bool = False
    decompress: bool = True

    @property
    def landing(self) -> str:
        """The landing folder for incoming JSON files."""
        return f"{self.base_dir}/landing_zone"

    @property
    def archive(self) -> str:
        """The archive folder, under which each file keeps its full original path."""
        return f"{self.base_dir}/archive"

    def table(self, layer: str) -> str:
        """Return the path of a layer's table."""
        return f"{self.base_dir}/{layer}"

    def checkpoint(self, layer: str) -> str:
        """Return the checkpoint location of the stream that writes a layer."""
        return f"{self.base_dir}/_checkpoints/{layer}"

    def snapshot(self, spark: SparkSession) -> Layers:
        """Snapshot the committed batches of all three layers, even while their streams are writing.

        Gold is read first and Bronze last, so the snapshot includes the upstream records of every row.
        """
        event_date_ddl = f"{schemas.DATE_COLUMN} date"
        ingestion_date_ddl = f"{schemas.INGESTION_DATE_COLUMN} date"
        gold = read_layer(
            spark,
            self.table("gold"),
            f"{schemas.GOLD}, {event_date_ddl}",
            self.table_format,
        )
        silver = read_layer(
            spark,
            self.table("silver"),
            f"{self.feed.silver}, {event_date_ddl}",
            self.table_format,
        )
        bronze = read_layer(
            spark,
            self.table("bronze"),
            f"{self.feed.bronze}, {ingestion_date_ddl}",
            self.table_format,
        )
        return Layers(bronze, silver, gold)


def read_layer(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    table_format: str = "parquet",
) -> DataFrame:
    """Read the batches committed to a layer so far. Call again to see later batches.

    A partitioned layer also has ``event_date`` or ``ingestion_date``; filter on it for partition pruning.
    """
    return spark.read.format(table_format).schema(schema).load(path)


def read_layer_stream(
    spark: SparkSession, path: str, schema: str, table_format: str = "parquet"
) -> DataFrame:
    """Stream the rows appended to a layer. Any backlog is processed in a single micro-batch."""
    reader = (
        spark.readStream.format(table_format)
        .schema(schema)
        .option("recursiveFileLookup", True)
    )
    return reader.options(**file_stream_options(spark)).load(path)

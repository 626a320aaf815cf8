"""Streaming medallion pipeline from landing files to Bronze, Silver and Gold.

The three streams share only their tables. Each has its own checkpoint and can be stopped, resumed or run on
another cluster independently. Each processes a backlog as a single batch: the files are unordered, so splitting
them across batches would advance Gold's watermark past readings that have not been processed yet.
"""

from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit
from pyspark.sql.streaming import StreamingQuery

from emberline.operators.cleansing import cleanse
from emberline.operators.parsing import with_ingested_time
from emberline.operators.reports import row_count
from emberline.rules import (
    ALLOWED_LATENESS,
    OVERHEAT_THRESHOLD,
    WINDOW_SIZE,
    WINDOW_SLIDE,
)
from emberline.schemas import INGESTION_DATE_COLUMN
from emberline.session import temporary_default_settings
from emberline.sources.landing import read_landing_stream, small_file_read_scope
from emberline.sources.layers import Lake, Layers, read_layer_stream
from emberline.sources.stored import partition_by_date
from emberline.streaming.runner import append_layer, await_termination
from emberline.streaming.windows import is_future_dated, window_alerts_stream

LAYERS = Layers._fields
# By default Spark archives asynchronously and skips any files still pending when the stream terminates.
_SYNC_ARCHIVE_SETTINGS = {"spark.sql.streaming.fileSource.cleaner.numThreads": "0"}


@dataclass(frozen=True)
class GoldConfig:
    """Gold layer configuration. Changing ``size`` or ``slide`` requires a new Gold table and checkpoint.

    If ``max_ahead`` is set, readings timestamped more than that after their ingestion time stay in Silver only.
    """

    threshold: float = OVERHEAT_THRESHOLD
    lateness: timedelta = ALLOWED_LATENESS
    max_ahead: timedelta | None = None
    size: timedelta = WINDOW_SIZE
    slide: timedelta = WINDOW_SLIDE


_DEFAULT_GOLD_CONFIG = GoldConfig()


def append_to_lake(
    lake: Lake, layer: str, stream: DataFrame, every: timedelta | None = None
) -> StreamingQuery:
    """Append a stream to a lake table, using that table's checkpoint."""
    partition_specs = {
        "bronze": partition_by_date("_ingested_time", INGESTION_DATE_COLUMN),
        "silver": partition_by_date("event_time"),
        "gold": partition_by_date("window_start"),
    }
    path = lake.table(layer)
    checkpoint = lake.checkpoint(layer)
    return append_layer(
        stream, path, checkpoint, every, lake.table_format, partition_specs.get(layer)
    )


def start_bronze(
    spark: SparkSession,
    lake: Lake,
    every: timedelta | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Ingest each landing file once, preserving every raw reading along with its lineage.

    Use ``files_per_batch`` to rate-limit a large backlog only while the Gold stream is stopped.
    """
    archive_dir = lake.archive if lake.archiving else None
    readings = read_landing_stream(
        spark,
        lake.landing,
        lake.framing,
        files_per_batch,
        lake.feed.fields,
        archive_dir,
        lake.decompress,
    )
    if lake.feed.version is not None:
        readings = readings.withColumn("schema_version", lit(lake.feed.version))
    return append_to_lake(lake, "bronze", with_ingested_time(readings), every)


def start_silver(
    spark: SparkSession, lake: Lake, every: timedelta | None = None
) -> StreamingQuery:
    """Stream from Bronze and append the cleansed readings to Silver."""
    bronze = read_layer_stream(
        spark, lake.table("bronze"), lake.feed.bronze, lake.table_format
    )
    return append_to_lake(
        lake, "silver", cleanse(bronze, lake.feed.time_pattern), every
    )


def start_gold(
    spark: SparkSession,
    lake: Lake,
    every: timedelta | None = None,
    rules: GoldConfig = _DEFAULT_GOLD_CONFIG,
) -> StreamingQuery:
    """Stream from Silver and append each window to Gold once, when it closes."""
    silver = read_layer_stream(
        spark, lake.table("silver"), lake.feed.silver, lake.table_format
    )
    if rules.max_ahead is not None:
        silver = silver.where(~is_future_dated(rules.max_ahead))
    gold = window_alerts_stream(
        silver, rules.lateness, rules.size, rules.slide, rules.threshold
    )
    return append_to_lake(lake, "gold", gold, every)


def _get_start_functions(
    layers: Collection[str], rules: GoldConfig
) -> list[Callable[..., StreamingQuery]]:
    start_functions = (start_bronze, start_silver, partial(start_gold, rules=rules))
    return [
        start
        for layer, start in zip(LAYERS, start_functions, strict=True)
        if layer in layers
    ]


def run_pipeline(
    spark: SparkSession,
    lake: Lake,
    layers: Collection[str] = LAYERS,
    rules: GoldConfig = _DEFAULT_GOLD_CONFIG,
) -> None:
    """Process all available data through each layer in sequence, then stop."""
    with temporary_default_settings(
        spark, _SYNC_ARCHIVE_SETTINGS
    ), small_file_read_scope(spark, lake.landing):
        for start in _get_start_functions(layers, rules):
            await_termination(start(spark, lake))


@contextmanager
def running_pipeline(
    spark: SparkSession,
    lake: Lake,
    every: timedelta,
    layers: Collection[str] = LAYERS,
    rules: GoldConfig = _DEFAULT_GOLD_CONFIG,
) -> Iterator[list[StreamingQuery]]:
    """Run the layers' streams concurrently until the context exits. Yields the queries, Bronze first."""
    with temporary_default_settings(
        spark, _SYNC_ARCHIVE_SETTINGS
    ), small_file_read_scope(spark, lake.landing), ExitStack() as stack:
        queries = []
        for start in _get_start_functions(layers, rules):
            queries.append(start(spark, lake, every))
            stack.callback(queries[-1].stop)
        yield queries


def process_all_available(queries: Sequence[StreamingQuery]) -> None:
    """Block until the running queries, ordered upstream to downstream, have processed all available data."""
    for query in queries:
        # The first call may return after a source poll that started before the input arrived.
        query.processAllAvailable()
        query.processAllAvailable()


def summarize_layer_sizes(layers: Layers) -> DataFrame:
    """Return one row with each layer's row count and the number of critical windows."""
    gold_counts = layers.gold.agg(
        count("*").alias("gold_rows"),
        count_if(col("alert_status") == "CRITICAL").alias("critical_rows"),
    )
    bronze_rows = row_count(layers.bronze)
    silver_rows = row_count(layers.silver)
    return gold_counts.select(
        bronze_rows.alias("bronze_rows"), silver_rows.alias("silver_rows"), "*"
    )

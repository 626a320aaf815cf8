"""Batch maintenance of stored layers: backfills, backlog merges and compaction."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count_distinct,
    count_if,
    lit,
    octet_length,
    struct,
    when,
    xxhash64,
)

from emberline.functions.clock import utc_date
from emberline.operators.cleansing import cleanse
from emberline.operators.parsing import parse_files, parse_lines, with_ingested_time
from emberline.operators.timeline import EVENT_ORDER, with_row_number
from emberline.operators.windows import window_stats
from emberline.schemas import DATE_COLUMN, READING_COLUMNS
from emberline.sources.layers import Layers
from emberline.sources.stored import (
    ROWS_PER_FILE,
    partition_by_date,
    publish,
    read_stored,
    replace_table,
)

# A table that would fit in fewer files than this is still written by up to this many tasks.
_FEW_FILES = 8
_ROWS_WORTH_A_TASK = 50_000
# Each task sorts the rows of its output file, which are several times larger in memory than in Parquet.
_SORTED_BYTES_PER_TASK = 2**28


class DataLossError(RuntimeError):
    """Raised when the rows of a copied table do not match its source."""


def with_seq(layer: DataFrame) -> DataFrame:
    """Add an arrival-order ``seq``, required by the per-device reports, to a layer written by the ingestion streams.

    JSON Lines readings have no ``_position``, so within a file they are ordered by device and time.
    """
    return with_row_number(
        layer,
        "seq",
        ["_ingested_time", "_input_file_name", "_position", *READING_COLUMNS],
    )


def backfill(files: DataFrame, lines: DataFrame, base_dir: str) -> Layers:
    """Rebuild all three layers from whole JSON files and JSON Lines, overwriting any previous backfill.

    Both inputs identify their source file in ``_input_file_name``. Each layer is built from the persisted
    upstream layer, so the JSON is parsed only once.
    """
    file_readings = parse_files(files.select("_input_file_name", "body")).drop(
        "_position"
    )
    line_readings = parse_lines(lines.select("_input_file_name", "line_text")).drop(
        "is_malformed"
    )
    bronze = publish(
        with_ingested_time(file_readings.unionByName(line_readings)),
        f"{base_dir}/bronze",
    )
    silver = publish(
        cleanse(bronze), f"{base_dir}/silver", partition_by_date("event_time")
    )
    gold = publish(
        window_stats(silver), f"{base_dir}/gold", partition_by_date("window_start")
    )
    return Layers(bronze, silver, gold)


def daily_layer_sizes(layers: Layers) -> DataFrame:
    """Count the rows, devices and alerts per date in the output of :func:`backfill`."""
    silver_counts = layers.silver.groupBy(DATE_COLUMN).agg(
        F.count("*").alias("silver_rows"),
        count_distinct("device_id").alias("device_count"),
    )
    gold_counts = layers.gold.groupBy(DATE_COLUMN).agg(
        F.count("*").alias("gold_rows"),
        count_if(col("alert_status") == "CRITICAL").alias("critical_rows"),
    )
    return silver_counts.join(gold_counts, DATE_COLUMN, "full").fillna(0)


def merge_backlog(silver: DataFrame, backlog: DataFrame) -> DataFrame:
    """Merge clean backlog readings into Silver, returning one row per device and event time with its ``outcome``.

    Each side is deduplicated by keeping the highest ``seq``. A backlog row replaces the existing row only if
    its values differ, so the merge is idempotent. Uses a single aggregation instead of a join.
    """
    merge_key = ["device_id", "event_time"]
    row_struct = struct("seq", *backlog.drop("seq", *merge_key).columns)
    combined = silver.select(*merge_key, row_struct.alias("stored")).unionByName(
        backlog.select(*merge_key, row_struct.alias("sent")), allowMissingColumns=True
    )
    existing_values, incoming_values = (
        struct(*(f"{side}.{name}" for name in ("temperature", "humidity", "status")))
        for side in ("stored", "sent")
    )
    outcome = (
        when(col("stored").isNull(), "inserted")
        .when(col("sent").isNull(), "kept")
        .when(existing_values == incoming_values, "unchanged")
        .otherwise("updated")
    )
    merged_row = when(
        col("outcome").isin("inserted", "updated"), col("sent")
    ).otherwise(col("stored"))
    return (
        combined.groupBy(*merge_key)
        .agg(F.max("stored").alias("stored"), F.max("sent").alias("sent"))
        .withColumn("outcome", outcome)
        .withColumn("winner", merged_row)
        .select(
            *(
                name if name in merge_key else f"winner.{name}"
                for name in backlog.columns
            ),
            "outcome",
        )
    )


def _estimate_row_bytes(rows: DataFrame) -> Column:
    """Estimate a row's in-memory size during a sort: its string and binary lengths plus 12 bytes per column."""
    variable_columns = [
        col(name) for name, dtype in rows.dtypes if dtype in ("string", "binary")
    ]
    return sum(
        (coalesce(octet_length(column), lit(0)) for column in variable_columns),
        lit(12 * len(rows.columns)),
    )


def compact_by_date(
    silver: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE
) -> DataFrame:
    """Write a compacted copy of Silver with a few large files per date partition, and return it.

    Rows are range-partitioned by device and time, so a large date or a high-volume device spans as many files
    as needed and readers can skip files by device. Each range is sorted by one task, so it is limited in both
    rows and bytes. The copy replaces a previous one only if the row count, the size and a checksum over all
    columns match the source for every date.
    """
    spark = silver.sparkSession
    source = silver.withColumn(DATE_COLUMN, utc_date("event_time"))

    def compute_fingerprints(rows: DataFrame) -> dict:
        aggs = (
            F.count("*"),
            F.sum(_estimate_row_bytes(source)),
            bit_xor(xxhash64(*source.columns)),
        )
        return {
            day: tuple(values)
            for day, *values in rows.groupBy(DATE_COLUMN).agg(*aggs).collect()
        }

    expected = compute_fingerprints(source)
    sort_columns = (DATE_COLUMN, "device_id", *EVENT_ORDER)
    total_rows = sum(count for count, _, _ in expected.values())
    # Range boundaries are estimates. Aiming below the row limit keeps most partitions from needing a second file.
    num_partitions = max(
        math.ceil(total_rows / (0.8 * rows_per_file)),
        min(_FEW_FILES, 1 + total_rows // _ROWS_WORTH_A_TASK),
    )
    num_partitions = max(
        num_partitions,
        math.ceil(
            sum(size for _, size, _ in expected.values()) / _SORTED_BYTES_PER_TASK
        ),
    )

    def write_and_verify(staging_path: str) -> None:
        writer = (
            source.repartitionByRange(num_partitions, *sort_columns)
            .sortWithinPartitions(*sort_columns)
            .write
        )
        writer.option("maxRecordsPerFile", rows_per_file).parquet(
            staging_path, partitionBy=DATE_COLUMN
        )
        actual = compute_fingerprints(read_stored(spark, staging_path, source.schema))
        mismatched_dates = sorted({day for day, _ in actual.items() ^ expected.items()})
        if mismatched_dates:
            raise DataLossError(
                f"the copy differs from its source on {', '.join(map(str, mismatched_dates))}"
            )

    replace_table(spark, path, write_and_verify)
    return read_stored(spark, path, source.schema)


def date_manifest(silver: DataFrame) -> DataFrame:
    """Return summary statistics for each partition of a date-partitioned Silver table."""
    return silver.groupBy(DATE_COLUMN).agg(
        F.count("*").alias("row_count"),
        count_distinct("device_id").alias("device_count"),
        count_if(col("temperature").isNull()).alias("null_temperature_rows"),
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"),
        F.min("seq").alias("min_seq"),
        F.max("seq").alias("max_seq"),
    )

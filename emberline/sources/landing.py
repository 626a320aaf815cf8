"""Readers and writers for the JSON files that devices upload to the landing folder."""

import hashlib
import re
from collections.abc import Mapping
from contextlib import AbstractContextManager
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    replace,
    struct,
    url_decode,
)
from pyspark.sql.streaming import DataStreamReader

from emberline.functions.clock import format_iso_millis
from emberline.functions.payloads import batch_file_name, encode_json, file_basename
from emberline.operators.parsing import parse_files, parse_lines
from emberline.schemas import JSON_FIELDS, READING_COLUMNS
from emberline.session import (
    file_stream_options,
    temporary_default_settings,
    get_shuffle_partitions,
    small_file_settings,
)
from emberline.sources import folders

FRAMINGS = ("array", "lines")
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
# On a mounted file system, files are cheap to open, and listing them on the driver is cheaper than using tasks.
_MOUNTED_FS_SETTINGS = {
    "spark.sql.files.openCostInBytes": "16k",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": str(2**31 - 1),
}


def small_file_read_scope(
    spark: SparkSession, path: str
) -> AbstractContextManager[None]:
    """Temporarily configure any session to read the many small files under a folder with few tasks.

    A file stream reads the session settings on every batch, so the context must stay open while the stream runs.
    """
    mounted_settings = (
        _MOUNTED_FS_SETTINGS
        if folders.qualify_path(spark, path).startswith("file:")
        else {}
    )
    return temporary_default_settings(
        spark, small_file_settings(spark) | mounted_settings
    )


def with_source_file(df: DataFrame) -> DataFrame:
    """Add each row's source file path to a file scan as ``_input_file_name``."""
    # The path is percent-encoded; escape plus signs so they are not decoded as spaces.
    path = url_decode(replace(col("_metadata.file_path"), lit("+"), lit("%2B")))
    return df.withColumn("_input_file_name", path)


def _load_files(
    reader: DataFrameReader | DataStreamReader, path: str, decompress: bool = True
) -> DataFrame:
    if decompress:
        df = reader.text(path, wholetext=True, recursiveFileLookup=True)
        body_column = "value"
    else:
        df = reader.load(
            path, "binaryFile", _BINARY_FILE_SCHEMA, recursiveFileLookup=True
        )
        body_column = "content"
    return with_source_file(df).select(
        "_input_file_name",
        col("_metadata.file_modification_time").alias("landed_time"),
        col(body_column).cast("string").alias("body"),
    )


def _load_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    df = reader.text(path, recursiveFileLookup=True)
    return with_source_file(df).select(
        "_input_file_name", col("value").alias("line_text")
    )


def _readings(
    reader: DataFrameReader | DataStreamReader,
    path: str,
    framing: str,
    fields: Mapping[str, str],
    decompress: bool = True,
) -> DataFrame:
    if framing not in FRAMINGS:
        raise ValueError(f"framing must be one of {FRAMINGS}")
    if framing == "array":
        return parse_files(
            _load_files(reader, path, decompress).drop("landed_time"), fields
        )
    # A large JSON Lines file may be split across tasks, so a line's position in the file is unknown.
    readings = parse_lines(_load_lines(reader, path), fields).drop("is_malformed")
    return readings.withColumn("_position", lit(None).cast("int"))


def _build_stream_reader(
    spark: SparkSession, files_per_batch: int | None, archive_dir: str | None
) -> DataStreamReader:
    reader = spark.readStream.options(**file_stream_options(spark))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return (
        reader.options(cleanSource="archive", sourceArchiveDir=archive_dir)
        if archive_dir
        else reader
    )


def read_landed_files(spark: SparkSession, path: str, pattern: str = "*") -> DataFrame:
    """Read one row per file under a folder: ``_input_file_name``, ``landed_time`` and ``body``."""
    return _load_files(spark.read.option("pathGlobFilter", pattern), path)


def read_landed_lines(
    spark: SparkSession, path: str, pattern: str = "*.jsonl"
) -> DataFrame:
    """Read one row per line of the JSON Lines files under a folder: ``_input_file_name`` and ``line_text``."""
    return _load_lines(spark.read.option("pathGlobFilter", pattern), path)


def stream_landed_files(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream each file under a folder once as it lands, with the columns of :func:`read_landed_files`."""
    return _load_files(
        _build_stream_reader(spark, files_per_batch, None),
        folders.ensure_folder(spark, path),
    )


def read_json_batches(
    spark: SparkSession,
    path: str,
    framing: str = "array",
    fields: Mapping[str, str] = JSON_FIELDS,
) -> DataFrame:
    """Read raw readings from the JSON files under a folder, using ``array`` or ``lines`` framing."""
    return _readings(spark.read, path, framing, fields)


def read_landing_stream(
    spark: SparkSession,
    path: str,
    framing: str = "array",
    files_per_batch: int | None = None,
    fields: Mapping[str, str] = JSON_FIELDS,
    archive_dir: str | None = None,
    decompress: bool = True,
) -> DataFrame:
    """Stream raw readings from the files that land under a folder, regardless of modification time.

    If ``archive_dir`` is set, Spark moves the files of a committed batch there when it starts the next batch.
    If ``decompress`` is false, array files are read as is, regardless of extension. That is much faster for
    small files, because Spark's text reader copies the whole Hadoop configuration for each file.
    """
    reader = _build_stream_reader(spark, files_per_batch, archive_dir)
    return _readings(
        reader, folders.ensure_folder(spark, path), framing, fields, decompress
    )


def _resolve_arrow_filesystem(
    spark: SparkSession, path: str
) -> tuple[pyarrow.fs.FileSystem, str]:
    uri = re.sub(r"^s3[an]:", "s3:", folders.qualify_path(spark, path))
    return pyarrow.fs.FileSystem.from_uri(quote(uri, safe=":/@"))


def file_digests(spark: SparkSession, path: str) -> DataFrame:
    """Return the ``file_name``, ``body_bytes`` and ``body_sha256`` of every visible file under a folder, if it exists.

    Spark's file scans skip zero-byte files, so the tasks list the subfolders and read the files through Arrow.
    """
    filesystem, root = _resolve_arrow_filesystem(spark, path)

    def list_files(batches):
        top_level_paths = [
            f"{root}/{name}" for batch in batches for name in batch["name"].to_pylist()
        ]
        entries, pending_dirs = filesystem.get_file_info(top_level_paths), []
        while True:
            visible = [
                entry for entry in entries if not entry.base_name.startswith(("_", "."))
            ]
            pending_dirs += [entry.path for entry in visible if not entry.is_file]
            yield pa.record_batch(
                {
                    "path": pa.array(
                        [entry.path for entry in visible if entry.is_file], pa.string()
                    )
                }
            )
            if not pending_dirs:
                return
            entries = filesystem.get_file_info(
                pyarrow.fs.FileSelector(pending_dirs.pop())
            )

    def hash_file(file_path: str) -> dict:
        with filesystem.open_input_file(file_path) as stream:
            digest = hashlib.sha256(stream.read()).hexdigest()
            return {
                "path": file_path,
                "body_bytes": stream.size(),
                "body_sha256": digest,
            }

    def hash_files(batches):
        return (
            pa.RecordBatch.from_pylist([*map(hash_file, batch["path"].to_pylist())])
            for batch in batches
        )

    num_tasks = get_shuffle_partitions(spark)
    names_df = spark.createDataFrame(
        pa.table({"name": pa.array(folders.list_names(spark, path), pa.string())})
    )
    files_df = (
        names_df.repartition(num_tasks, "name")
        .mapInArrow(list_files, "path string")
        .repartition(num_tasks, "path")
    )
    digests_df = files_df.mapInArrow(
        hash_files, "path string, body_bytes long, body_sha256 string"
    )
    return digests_df.select(
        file_basename("path").alias("file_name"), "body_bytes", "body_sha256"
    )


def write_files(files_df: DataFrame, path: str) -> None:
    """Write each row's ``body`` to its ``file_name`` under a folder, from the executors.

    Spark's writers do not allow custom file names, so this uses Arrow, which supports mounted file systems,
    HDFS, S3, GCS and Azure. Each file is published atomically and never overwritten, so a retried task writes
    only the missing files.
    """
    spark = files_df.sparkSession
    filesystem, root = _resolve_arrow_filesystem(
        spark, folders.ensure_folder(spark, path)
    )

    def write_partition(batches):
        created_folders = {root}
        for batch in batches:
            for name, body in zip(
                batch["file_name"].to_pylist(), batch["body"], strict=True
            ):
                if any(part[:1] in ("", ".", "_") for part in name.split("/")):
                    raise ValueError(f"ingestion would not find a file named {name!r}")
                folder, _, basename = f"{root}/{name}".rpartition("/")
                if filesystem.get_file_info(f"{folder}/{basename}").is_file:
                    continue
                if folder not in created_folders:
                    filesystem.create_dir(folder)
                    created_folders.add(folder)
                temp_path = f"{folder}/.{basename}.{TaskContext.get().taskAttemptId()}"
                with filesystem.open_output_stream(
                    temp_path, compression=None
                ) as stream:
                    stream.write(body.as_buffer())
                filesystem.move(temp_path, f"{folder}/{basename}")
            yield batch.select(["file_name"])

    files_df.select("file_name", "body").mapInArrow(
        write_partition, "file_name string"
    ).write.format("noop").mode("append").save()


def pack_files(
    readings: DataFrame, records_per_file: int = 5, prefix: str = "telemetry"
) -> DataFrame:
    """Serialize clean readings into JSON arrays of bounded size, one row per file with ``file_name`` and ``body``.

    Each partition is serialized independently to avoid a shuffle. Its rows are sorted first, so that a retry
    produces the same files.
    """
    if records_per_file < 1:
        raise ValueError("records_per_file must be at least 1")

    def serialize_partition(batches):
        def build_file_batches(table):
            records = table["json"].to_pylist()
            offsets = range(0, len(table), records_per_file)
            bodies = [
                "[\n" + ",\n".join(records[offset : offset + records_per_file]) + "\n]"
                for offset in offsets
            ]
            return pa.table(
                {"event_time": table["event_time"].take(list(offsets)), "body": bodies}
            ).to_batches()

        buffer = None
        for batch in batches:
            buffer = pa.Table.from_batches(
                [*(buffer.to_batches() if buffer else []), batch]
            )
            flush_count = len(buffer) - len(buffer) % records_per_file
            if flush_count:
                yield from build_file_batches(buffer.slice(0, flush_count))
                buffer = buffer.slice(flush_count)
        if buffer:
            yield from build_file_batches(buffer)

    fields = [
        format_iso_millis("event_time").alias(key) if key == "timestamp" else key
        for key in JSON_FIELDS
    ]
    return (
        readings.select(*READING_COLUMNS)
        .sortWithinPartitions("event_time", *READING_COLUMNS)
        .select("event_time", encode_json(struct(*fields)).alias("json"))
        .mapInArrow(serialize_partition, "event_time timestamp, body string")
        .select(
            batch_file_name("event_time", monotonically_increasing_id(), prefix).alias(
                "file_name"
            ),
            "body",
        )
    )


def write_landing(
    readings: DataFrame, path: str, records_per_file: int = 5, prefix: str = "telemetry"
) -> str:
    """Export clean readings as JSON array files that ingestion can replay without loss.

    Each export is published atomically to a unique subfolder, so it cannot overwrite another export's files.
    Returns the path of that subfolder.
    """
    spark = readings.sparkSession
    staging = folders.create_unique_folder(spark, path, "_export")
    write_files(pack_files(readings, records_per_file, prefix), staging.path)
    export_path = f"{path}/{staging.name.removeprefix('_')}"
    folders.move(spark, staging.path, export_path)
    return export_path

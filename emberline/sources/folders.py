"""File system helpers for Hadoop-compatible storage, and scratch storage that survives executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from emberline.session import SKEW_JOIN_SETTINGS, is_local, temporary_default_settings

_scoped_folders: ContextVar[list["Owned"] | None] = ContextVar(
    "scoped_folders", default=None
)
_SIGNATURE = f"_run-{uuid.uuid4().hex}"
_FILES_LOOKED_UP = 64


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def split(path: str) -> tuple[str, str]:
    """Split a path into its parent folder and base name."""
    parent, slash, name = path.rstrip("/").rpartition("/")
    return parent if slash else ".", name


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path as Spark resolves it, including the file system scheme."""
    filesystem, hadoop_path = _get_fs_and_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def strip_scheme(spark: SparkSession, path: str) -> str:
    """Return the absolute path without its scheme or authority."""
    filesystem, hadoop_path = _get_fs_and_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toUri().getPath()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    filesystem, hadoop_path = _get_fs_and_path(spark, path)
    return filesystem.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether a path is a single file."""
    filesystem, hadoop_path = _get_fs_and_path(spark, path)
    return filesystem.isFile(hadoop_path)


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    filesystem, hadoop_path = _get_fs_and_path(spark, path)
    return filesystem.getContentSummary(hadoop_path).getLength()


def estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate the total size of a DataFrame's input files from a sample of them."""
    files = sorted(rows.inputFiles())
    # inputFiles() returns percent-encoded URIs.
    sizes = [
        get_size_bytes(rows.sparkSession, unquote(file))
        for file in files[:: 1 + len(files) // _FILES_LOOKED_UP]
    ]
    return sum(sizes) * len(files) // max(1, len(sizes))


def ensure_folder(spark: SparkSession, path: str) -> str:
    """Create a folder if it does not exist, and return its path."""
    filesystem, hadoop_path = _get_fs_and_path(spark, path)
    filesystem.mkdirs(hadoop_path)
    return path


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names in a folder, excluding those that Spark treats as hidden."""
    filesystem, hadoop_path = _get_fs_and_path(spark, path)
    if not filesystem.exists(hadoop_path):
        return []
    names = (entry.getPath().getName() for entry in filesystem.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def has_part_files(spark: SparkSession, path: str) -> bool:
    """Return whether a folder contains Spark part files directly, ignoring partition subfolders."""
    return any(name.startswith("part-") for name in list_names(spark, path))


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder, raising ``FileExistsError`` if the target exists."""
    filesystem, hadoop_path = _get_fs_and_path(spark, target)
    if filesystem.exists(hadoop_path):
        raise FileExistsError(target)
    if not filesystem.rename(_get_fs_and_path(spark, source)[1], hadoop_path):
        raise OSError(f"could not rename {source} to {target}")


@dataclass(frozen=True)
class Owned:
    """A file or folder created by the current run. These are the only paths that the library ever deletes."""

    spark: SparkSession
    path: str

    @property
    def name(self) -> str:
        """The base name of the path."""
        return self.path.rpartition("/")[2]

    def remove(self) -> None:
        """Delete the file or folder recursively."""
        filesystem, hadoop_path = _get_fs_and_path(self.spark, self.path)
        filesystem.cancelDeleteOnExit(hadoop_path)
        filesystem.delete(hadoop_path, True)


def create_unique_folder(spark: SparkSession, parent: str, prefix: str) -> Owned:
    """Create a uniquely named folder under ``parent``."""
    return Owned(spark, ensure_folder(spark, f"{parent}/{prefix}-{uuid.uuid4().hex}"))


@contextmanager
def hidden_temp_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a temporary folder hidden from Spark's readers, and delete it and any remaining contents on exit."""
    temp_folder = create_unique_folder(spark, parent, "_draft")
    try:
        yield temp_folder.path
    finally:
        temp_folder.remove()


@contextmanager
def staging_folder(spark: SparkSession, target: str) -> Iterator[str]:
    """Yield a staging folder next to ``target``, and rename it to ``target`` if the block succeeds."""
    with hidden_temp_folder(spark, split(target)[0]) as staging_dir:
        yield staging_dir
        move(spark, staging_dir, target)


def sign(spark: SparkSession, draft: str) -> None:
    """Add this run's ownership marker to a new folder, so :func:`get_owned_folder` recognizes it after a rename."""
    ensure_folder(spark, f"{draft}/{_SIGNATURE}")


def get_owned_folder(spark: SparkSession, path: str) -> Owned | None:
    """Return an :class:`Owned` handle if the folder has this run's ownership marker, otherwise ``None``."""
    return Owned(spark, path) if exists(spark, f"{path}/{_SIGNATURE}") else None


def _scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="emberline-"))
    return sc.getCheckpointDir()


def _create_scratch_folder(spark: SparkSession, purpose: str) -> Owned:
    folder = create_unique_folder(spark, _scratch_root(spark), purpose)
    filesystem, hadoop_path = _get_fs_and_path(spark, folder.path)
    filesystem.deleteOnExit(hadoop_path)
    scope = _scoped_folders.get()
    if scope is not None:
        scope.append(folder)
    return folder


def create_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a new folder under ``spark.checkpoint.dir`` that lasts until the application or scope ends."""
    return _create_scratch_folder(spark, purpose).path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch folders created in the block on exit, so they do not accumulate in long-running streams."""
    created_folders: list[Owned] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            folder.remove()


def _write_and_reload(rows: DataFrame, folder: Owned) -> DataFrame:
    spark = rows.sparkSession
    path = f"{folder.path}/rows"
    with temporary_default_settings(spark, SKEW_JOIN_SETTINGS):
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back to truncate its lineage."""
    return _write_and_reload(rows, _create_scratch_folder(rows.sparkSession, purpose))


def materialize_steps(
    rows: DataFrame, steps: Iterable[Callable[[DataFrame], DataFrame]], purpose: str
) -> DataFrame:
    """Apply and materialize each step in order, keeping only the latest result and one step's scratch data."""
    previous_folder = None
    for step in steps:
        folder = _create_scratch_folder(rows.sparkSession, purpose)
        with scratch_scope():
            rows = _write_and_reload(step(rows), folder)
        if previous_folder:
            previous_folder.remove()
        previous_folder = folder
    return rows


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of the block; lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()

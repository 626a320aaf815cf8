"""Spark session configuration. Results never depend on these settings or on the session time zone.

Only :func:`build_session` applies settings permanently. Jobs and operators leave the configuration unchanged.
"""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Without this, Spark leaves a skewed key in one task whenever a later stage could reuse the join's partitioning.
SKEW_JOIN_SETTINGS = {"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"}
_CLUSTER_LISTING_PARALLELISM = 1000


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a SparkSession configured for the jobs. Omit ``master`` under spark-submit, which supplies it."""
    builder = SparkSession.builder.appName("emberline")
    if master:
        builder = builder.master(master)
    # Recording the Python call site of every Column takes longer than planning most of the reports.
    startup_settings = {
        "spark.ui.enabled": "false",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    spark = builder.config(map={**startup_settings, **(settings or {})}).getOrCreate()
    _apply_default_settings(
        spark,
        {
            # Spark's default INT96 timestamps have no statistics, so time filters cannot skip row groups.
            "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
            **small_file_settings(spark),
            **SKEW_JOIN_SETTINGS,
        },
    )
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, with a fixed number of cores."""
    return spark.sparkContext.master.startswith("local")


def small_file_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings tuned for small files. By default Spark lists one file per task and reads 32 per task."""
    listing_tasks = (
        2 * spark.sparkContext.defaultParallelism
        if is_local(spark)
        else _CLUSTER_LISTING_PARALLELISM
    )
    return {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(listing_tasks),
        "spark.sql.files.openCostInBytes": "256k",
    }


def _apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> list[str]:
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys


@contextmanager
def temporary_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply settings not already configured by the cluster or caller, and unset them on exit."""
    applied_keys = _apply_default_settings(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def file_stream_options(
    spark: SparkSession, rate_limited: bool = False
) -> dict[str, str]:
    """Return the options shared by all file stream sources.

    By default Spark silently skips files more than seven days older than the newest one. ``rate_limited`` splits
    a backlog into micro-batches of 1 GiB per core to limit reprocessing after a restart. Never enable it upstream
    of a watermark: the first micro-batch would advance the watermark past the readings in later ones.
    """
    rate_limit_options = (
        {"maxBytesPerTrigger": f"{spark.sparkContext.defaultParallelism * 2**30}"}
        if rate_limited
        else {}
    )
    return {"maxFileAge": "3650000d", **rate_limit_options}

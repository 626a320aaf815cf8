"""Repair a stored Gold table when readings are added to or removed from Silver.

Windows are recomputed from their readings rather than adjusted by deltas, so every repair is idempotent and
safe to rerun after an interruption.
"""

from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    lit,
    struct,
    timestamp_micros,
    to_json,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from emberline.functions.clock import HOUR, floor_time, to_micros, utc_date
from emberline.functions.measures import alert_status
from emberline.operators.skew import join_lookup_table, split_hot_keys
from emberline.operators.windows import (
    GOLD_KEY,
    get_nearby_periods,
    filter_nearby_readings,
    window_stats,
)
from emberline.rules import PLAUSIBLE_HUMIDITY_RANGE, PLAUSIBLE_TEMPERATURE_RANGE
from emberline.schemas import DATE_COLUMN, GOLD, TABLES
from emberline.sources.folders import materialize
from emberline.sources.stored import (
    partition_by_date,
    read_stored,
    recover_table,
    upsert,
)

# More range predicates would cost the scan more than they save, so the closest ranges are merged.
_MAX_TIME_RANGES = 16
_SILVER = TABLES["silver_readings"]
# ``seq`` is unique only within one table, so the key includes source metadata to identify readings across backlogs.
_READING_KEY = ("seq", "device_id", "event_time", "_input_file_name", "_ingested_time")


def _filter_to_time_ranges(history: DataFrame, periods: DataFrame) -> DataFrame:
    """Filter readings by time ranges that push down to the scan, with partition pruning if the table is date-partitioned."""
    hours = sorted(
        hour
        for (hour,) in periods.select(unix_micros(floor_time("period", HOUR)))
        .distinct()
        .collect()
    )
    gaps = [
        (prev_hour + to_micros(HOUR), next_hour)
        for prev_hour, next_hour in pairwise(hours)
        if next_hour - prev_hour > to_micros(HOUR)
    ]
    gaps = sorted(sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_TIME_RANGES - 1])
    bounds = [
        *hours[:1],
        *(bound for gap in gaps for bound in gap),
        *(hour + to_micros(HOUR) for hour in hours[-1:]),
    ]

    def build_range_predicate(start: int, stop: int) -> Column:
        first = timestamp_micros(lit(start))
        last = timestamp_micros(lit(stop - 1))
        in_range = col("event_time").between(first, last)
        is_partitioned = DATE_COLUMN in history.columns
        return (
            in_range & col(DATE_COLUMN).between(utc_date(first), utc_date(last))
            if is_partitioned
            else in_range
        )

    return history.where(
        reduce(or_, map(build_range_predicate, bounds[::2], bounds[1::2]), lit(False))
    )


def _union_nearby_history(changed: DataFrame, history: DataFrame) -> DataFrame:
    """Union the changed readings, flagged ``is_changed``, with the historical readings that may share their windows."""
    # Hot keys bypass the join: partial aggregation reduces their rows before the shuffle.
    split = split_hot_keys(
        _filter_to_time_ranges(history, get_nearby_periods(changed)), "device_id"
    )
    nearby = filter_nearby_readings(split.ordinary, changed)
    if split.hot is not None:
        nearby = nearby.unionByName(split.hot)
    columns = ("device_id", "event_time", "temperature", "humidity")
    return changed.select(*columns, lit(True).alias("is_changed")).union(
        nearby.select(*columns, lit(False))
    )


def touched_windows(history: DataFrame, new: DataFrame) -> DataFrame:
    """Recompute the Gold rows for windows that contain a new reading, using both existing and new readings.

    ``previous_alert_status`` is the window's status from the existing readings alone, or null if it had none.
    """
    is_existing = ~col("is_changed")
    previous_status = when(
        bool_or(is_existing), alert_status(F.max(when(is_existing, col("temperature"))))
    )
    extra_aggs = [
        bool_or("is_changed").alias("touched"),
        previous_status.alias("previous"),
    ]
    gold = window_stats(_union_nearby_history(new, history), also=extra_aggs).where(
        "touched"
    )
    return gold.withColumn("previous_alert_status", col("previous")).drop(
        "touched", "previous"
    )


def repair_gold(base_dir: str, silver: DataFrame, backlog: DataFrame) -> DataFrame:
    """Upsert the windows affected by a clean backlog into the ``gold`` table, and return :func:`touched_windows`.

    ``silver`` is the data Gold was originally built from. Each backlog's readings are stored once in the
    ``backlogs`` table and serve as history for all other backlogs.
    """
    spark = silver.sparkSession
    backlogs_path = f"{base_dir}/backlogs"
    content_hash = xxhash64(to_json(struct("temperature", "humidity", "status")))
    backlog = materialize(backlog.withColumn("content", content_hash), "backlog")
    merge_key = [*_READING_KEY, "content"]
    # Upsert this backlog only after recomputing, or all its rows would be shuffled twice just for the anti join to drop them.
    recover_table(spark, backlogs_path)
    stored_backlogs = read_stored(
        spark,
        backlogs_path,
        backlog.schema,
        partition_by_date("period").folders_of(get_nearby_periods(backlog)),
    )
    history = silver.unionByName(
        stored_backlogs.join(backlog, merge_key, "left_anti").drop("content")
    )
    repaired = materialize(touched_windows(history, backlog), "repaired-windows")
    upsert(backlog, backlogs_path, merge_key, partition_by_date("event_time"))
    upsert(
        repaired.drop("previous_alert_status"),
        f"{base_dir}/gold",
        GOLD_KEY,
        partition_by_date("window_start"),
    )
    return repaired


def find_suspicious_files(bronze: DataFrame) -> DataFrame:
    """Return the ``_input_file_name`` of each file with a measurement outside the plausible sensor range."""
    is_plausible = col("temperature").between(*PLAUSIBLE_TEMPERATURE_RANGE) & col(
        "humidity"
    ).between(*PLAUSIBLE_HUMIDITY_RANGE)
    return bronze.where(~is_plausible).select("_input_file_name").distinct()


def depleted_windows(remaining: DataFrame, removed: DataFrame) -> DataFrame:
    """Recompute the Gold rows for windows that lost readings, with removed and remaining counts and the previous status.

    A window with no remaining readings has null metrics and a null ``alert_status``.
    """
    is_remaining = ~col("is_changed")
    remaining_measures = {
        name: when(is_remaining, col(name)) for name in ("temperature", "humidity")
    }
    readings = _union_nearby_history(removed, remaining).withColumns(
        {"former": col("temperature"), **remaining_measures}
    )
    extra_aggs = [
        count_if("is_changed").alias("removed_readings"),
        count_if(is_remaining).alias("remaining_readings"),
        alert_status(F.max("former")).alias("previous_alert_status"),
    ]
    windows = window_stats(readings, also=extra_aggs).where("removed_readings > 0")
    return windows.withColumn(
        "alert_status", when(col("remaining_readings") > 0, col("alert_status"))
    )


def retract_files(base_dir: str, files: DataFrame) -> DataFrame:
    """Move the rows ingested from ``files`` from the ``silver`` table to ``quarantine``, and repair the ``gold`` table.

    Returns :func:`depleted_windows`. The quarantine table is written first and is the source for the Gold repair.
    """
    spark, files = files.sparkSession, files.select("_input_file_name").distinct()
    silver_path = f"{base_dir}/silver"
    quarantine_path = f"{base_dir}/quarantine"

    def read_retracted_rows(table_path: str) -> DataFrame:
        recover_table(spark, table_path)
        df = read_stored(spark, table_path, _SILVER)
        return materialize(
            join_lookup_table(df, files, files.columns, "left_semi").select(
                *df.columns
            ),
            "withdrawn",
        )

    retracted = read_retracted_rows(silver_path)
    upsert(retracted, quarantine_path, _READING_KEY, partition_by_date("event_time"))
    upsert(
        retracted.limit(0),
        silver_path,
        _READING_KEY,
        partition_by_date("event_time"),
        remove=retracted,
    )
    remaining = read_stored(spark, silver_path, f"{_SILVER}, {DATE_COLUMN} date")
    windows = materialize(
        depleted_windows(remaining, read_retracted_rows(quarantine_path)),
        "depleted-windows",
    )
    non_empty_windows = windows.where("remaining_readings > 0").select(
        *StructType.fromDDL(GOLD).names
    )
    upsert(
        non_empty_windows,
        f"{base_dir}/gold",
        GOLD_KEY,
        partition_by_date("window_start"),
        remove=windows,
    )
    return windows

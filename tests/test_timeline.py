"""Tests that splitting hot keys reduces data skew without changing results."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lead, timestamp_seconds, when

from emberline.operators.skew import join_lookup_table, split_hot_keys
from emberline.operators.timeline import BLOCK_COLUMN, Timeline, with_row_number
from tests.compare import assert_same_rows, collect_rows
from tests.fleet import time_at, make_silver


def device_window():
    return Window.partitionBy("device_id").orderBy("event_time", "seq")


@pytest.fixture
def readings(spark):
    rng = random.Random(1)
    devices = ["hot"] * 60 + ["warm"] * 25 + [None] * 5 + list("abcde") * 4
    rng.shuffle(devices)
    return make_silver(
        spark,
        [
            (device, time_at(rng.randrange(9)), rng.choice([None, *range(50)]))
            for device in devices
        ],
    )


def test_window_frames_span_multiple_small_blocks(readings, hot_keys):
    def build_window_columns(window):
        return {
            "around": F.sum("seq").over(window.rowsBetween(-9, 4)),
            "next": lead("temperature").over(window),
        }

    timeline = Timeline.of(readings)
    assert (
        timeline.blocks.groupBy(BLOCK_COLUMN).count().agg(F.max("count")).first()[0] < 9
    )
    assert_same_rows(
        timeline.with_frames(build_window_columns, 9, 4).rows(),
        readings.withColumns(build_window_columns(device_window())),
    )


def test_running_aggregates_propagate_across_blocks_emptied_by_filter(
    readings, hot_keys
):
    row_filter = col("seq") % 4 == 0
    is_warm = col("temperature") > 20
    timeline = (
        Timeline.of(readings)
        .where(row_filter)
        .with_running_max("peak", col("temperature"))
    )
    expected = readings.where(row_filter).withColumns(
        {
            "peak": F.max("temperature").over(device_window()),
            "warm": count_if(is_warm).over(device_window()),
        }
    )
    assert_same_rows(timeline.with_running_count("warm", is_warm).rows(), expected)


def test_row_numbers_have_no_gaps(readings, hot_keys):
    assert collect_rows(
        with_row_number(readings, "number", ["seq"]), "seq", "number"
    ) == [(n, n) for n in range(1, 111)]


def test_hot_key_with_identical_timestamps_is_split_evenly_by_default(spark):
    is_hot_key = col("id") % 3 == 0
    df = spark.range(450_000).select(
        when(is_hot_key, "hot")
        .otherwise((col("id") % 1000).cast("string"))
        .alias("device_id"),
        timestamp_seconds(when(is_hot_key, 0).otherwise(col("id"))).alias("event_time"),
        col("id").alias("seq"),
    )
    block_sizes = [
        size
        for _, size in Timeline.of(df).blocks.groupBy(BLOCK_COLUMN).count().collect()
    ]
    assert sum(block_sizes) == 150_000
    assert max(block_sizes) < 40_000


def test_low_volume_keys_are_not_split(readings):
    assert split_hot_keys(readings, "device_id").hot is None


def test_lookup_join_on_large_aggregate_enables_skew_join_unlike_plain_join(
    spark, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    df = spark.range(0, 100_000, 1, 8).selectExpr("if(id % 10 = 0, id, 0) AS key", "id")
    lookup_df = df.groupBy("key").agg(F.min("id").alias("first"))

    def uses_skew_join(joined_df) -> bool:
        id_ranges = joined_df.groupBy("key").agg(F.max(col("id") - col("first")))
        assert dict(id_ranges.collect())[0] == 99_999
        return "skew=true" in id_ranges._jdf.queryExecution().executedPlan().toString()

    assert uses_skew_join(join_lookup_table(df, lookup_df, ["key"]))
    assert not uses_skew_join(df.join(lookup_df, "key", "left"))

"""Resampling and smoothing of irregular temperature time series."""

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    lead,
    least,
    lit,
    max_by,
    row_number,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
)

from emberline.functions.clock import MINUTE, floor_time, to_micros, micros_between
from emberline.operators.timeline import BLOCK_COLUMN, EVENT_ORDER, Timeline
from emberline.rules import HISTORY_SIZE


def minute_series_fill(silver: DataFrame, max_age_minutes: int = 10) -> DataFrame:
    """Resample to each device's last measurement per minute, forward-filling gaps for up to ``max_age_minutes``."""
    last_per_minute = (
        silver.where(col("temperature").isNotNull())
        .groupBy("device_id", floor_time("event_time", MINUTE).alias("measured_minute"))
        .agg(F.max(struct(*EVENT_ORDER, "temperature", "humidity")).alias("last"))
    )
    # The window runs over per-minute rows, so its partition size is bounded by the time range, not the reading count.
    next_minute = lead("measured_minute").over(
        Window.partitionBy("device_id").orderBy("measured_minute")
    )
    gap_minutes = micros_between("measured_minute", next_minute) / to_micros(MINUTE) - 1
    age_micros = col("age_minutes").cast("long") * to_micros(MINUTE)
    return (
        last_per_minute.withColumn(
            "reach", least(gap_minutes, lit(max_age_minutes)).cast("int")
        )
        .withColumn("age_minutes", explode(sequence(lit(0), "reach")))
        .select(
            "device_id",
            timestamp_micros(unix_micros("measured_minute") + age_micros).alias(
                "minute_start"
            ),
            "last.temperature",
            "last.humidity",
            "age_minutes",
        )
    )


def _compute_block_initial_values(blocks: DataFrame, alpha: float) -> DataFrame:
    """Return the initial smoothed value, as ``temperature``, for each of a hot key's blocks after the first.

    A block maps its initial value to ``decay * value + gain``, so one summary row per block is enough.
    """
    block_window = Window.partitionBy("device_id", BLOCK_COLUMN).orderBy(
        *map(desc, EVENT_ORDER)
    )
    summaries = (
        blocks.withColumn("age", row_number().over(block_window) - 1)
        .groupBy("device_id", BLOCK_COLUMN)
        .agg(
            F.pow(lit(1 - alpha), count("*")).alias("decay"),
            F.sum(F.pow(lit(1 - alpha), "age") * alpha * col("temperature")).alias(
                "gain"
            ),
            max_by("temperature", "age").alias("opening"),
        )
    )

    def compute_seeds(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(BLOCK_COLUMN)
        seeds = [pdf["opening"].iloc[0]]
        for decay, gain in zip(pdf["decay"], pdf["gain"], strict=True):
            seeds.append(decay * seeds[-1] + gain)
        return pdf[["device_id", BLOCK_COLUMN]].assign(temperature=seeds[:-1]).iloc[1:]

    return summaries.groupBy("device_id").applyInPandas(
        compute_seeds, f"device_id string, {BLOCK_COLUMN} int, temperature double"
    )


def smoothed_temperature(silver: DataFrame, span: int = HISTORY_SIZE) -> DataFrame:
    """Compute each device's exponentially weighted moving average (EWMA) temperature, with alpha ``2 / (span + 1)``.

    The recurrence has no SQL equivalent, so pandas computes it over sorted partitions, one Arrow batch at a time.
    """
    alpha = 2 / (span + 1)
    readings = silver.where(col("temperature").isNotNull()).select(
        "seq", "device_id", "event_time", "temperature"
    )
    timeline = Timeline.of(readings)
    df = timeline.ordinary.withColumns({BLOCK_COLUMN: lit(0), "is_seed": lit(False)})
    if timeline.blocks is not None:
        # Seed rows need a placeholder seq because pandas would cast an integer column with nulls to float.
        seeds = _compute_block_initial_values(timeline.blocks, alpha).withColumns(
            {"is_seed": lit(True), "seq": lit(0)}
        )
        df = df.unionByName(timeline.blocks.withColumn("is_seed", lit(False)))
        df = df.unionByName(seeds, allowMissingColumns=True)

    def compute_ewma(batches):
        seed_row = None
        for batch in batches:
            batch = pd.concat([seed_row, batch], ignore_index=True)
            series = batch.groupby(["device_id", BLOCK_COLUMN], sort=False)[
                "temperature"
            ]
            batch["smoothed"] = (
                series.ewm(alpha=alpha, adjust=False).mean().droplevel([0, 1])
            )
            seed_row = batch.tail(1).assign(
                temperature=batch["smoothed"].iloc[-1], is_seed=True
            )
            yield batch.loc[
                ~batch["is_seed"], ["seq", "device_id", "event_time", "smoothed"]
            ]

    return (
        df.withColumn("event_time", coalesce(unix_micros("event_time"), lit(0)))
        .repartition("device_id", BLOCK_COLUMN)
        .sortWithinPartitions("device_id", BLOCK_COLUMN, desc("is_seed"), *EVENT_ORDER)
        .mapInPandas(
            compute_ewma,
            "seq bigint, device_id string, event_time bigint, smoothed double",
        )
        .withColumn("event_time", timestamp_micros("event_time"))
    )

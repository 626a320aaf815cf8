"""Hot key detection and skew-tolerant joins."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from emberline.session import get_shuffle_partitions

# A key with at most this many rows is never split.
HOT_KEY_MIN_ROWS = "spark.emberline.hotKeyMinRows"
_DEFAULT_MIN_ROWS = "50000"
# Keep blocks smaller than an average partition, because several can hash to the same partition.
_BLOCKS_PER_PARTITION = 4


@dataclass(frozen=True)
class HotKeySplit:
    """A DataFrame split into ordinary-key rows and hot-key rows. The hot-key rows need ``block_count`` blocks."""

    ordinary: DataFrame
    hot: DataFrame | None = None
    block_count: int = 0


def split_hot_keys(df: DataFrame, key: str) -> HotKeySplit:
    """Split out keys with more rows than an average shuffle partition. Eagerly scans the key column.

    The average is the row count divided by the shuffle partition count, so there are fewer hot keys than partitions.
    """
    spark = df.sparkSession
    num_partitions = get_shuffle_partitions(spark)
    min_rows = int(spark.conf.get(HOT_KEY_MIN_ROWS, _DEFAULT_MIN_ROWS))
    observation = Observation()
    key_counts = (
        df.groupBy(key)
        .count()
        .observe(observation, F.sum("count").alias("rows"))
        .where(col("count") > min_rows)
    )
    top_counts = dict(key_counts.orderBy(desc("count")).limit(num_partitions).collect())
    threshold = (
        max(min_rows, observation.get["rows"] / num_partitions)
        if top_counts
        else min_rows
    )
    hot_counts = {
        value: count for value, count in top_counts.items() if count > threshold
    }
    if not hot_counts:
        return HotKeySplit(df)
    is_hot = (
        col(key).isin([value for value in hot_counts if value is not None])
        | col(key).isNull()
    )
    return HotKeySplit(
        df.where(~is_hot),
        df.where(is_hot),
        math.ceil(_BLOCKS_PER_PARTITION * sum(hot_counts.values()) / threshold),
    )


def join_lookup_table(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table of any size with one row per join key.

    Spark broadcasts the lookup table if it is small enough. Otherwise adaptive query execution (AQE) splits the
    skewed partitions. AQE skips this if the table is still partitioned by the join keys from an earlier aggregation,
    which the rebalance hint prevents. ``session.SKEW_JOIN_SETTINGS`` covers the only other exception.
    """
    return df.join(lookup_df.hint("rebalance"), list(join_keys), how)

"""Skew-tolerant window functions over each key's ordered rows.

``Window.partitionBy("device_id")`` sends all rows of a device to one task. That is the best plan for
non-skewed keys, and :class:`Timeline` uses it for them. A hot key's rows are instead range-partitioned
into consecutive blocks. Each block is processed independently, using either a few boundary rows or one
summary row from each of the other blocks. Both plans produce the same results.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    asc,
    broadcast,
    coalesce,
    col,
    collect_set,
    desc,
    explode,
    greatest,
    lit,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from emberline.operators.skew import split_hot_keys
from emberline.sources.folders import materialize

EVENT_ORDER = ("event_time", "seq")
BLOCK_COLUMN = "_block"


@dataclass(frozen=True)
class Timeline:
    """Rows partitioned by ``key`` and ordered by ``order``, which must have no ties.

    ``ordinary`` holds the keys that fit in a single task. ``blocks`` holds the hot keys, if any,
    with a block number that increases in sort order. There are at most five (key, block) pairs per
    shuffle partition, which bounds the size of all cross-block computations.
    """

    key: str
    order: tuple[str, ...]
    ordinary: DataFrame
    blocks: DataFrame | None

    @classmethod
    def of(
        cls, df: DataFrame, key: str = "device_id", order: Sequence[str] = EVENT_ORDER
    ) -> "Timeline":
        """Build a timeline from a DataFrame. Select only the needed columns first, as hot-key rows are materialized."""
        split = split_hot_keys(df, key)
        blocks = None
        if split.hot is not None:
            # Range boundaries are resampled on every evaluation, so materialize to keep block numbers stable.
            partitioned = split.hot.repartitionByRange(split.block_count, key, *order)
            blocks = materialize(
                partitioned.withColumn(BLOCK_COLUMN, spark_partition_id()), "blocks"
            )
        return cls(key, tuple(order), split.ordinary, blocks)

    def rows(self) -> DataFrame:
        """Return all rows as one DataFrame."""
        return (
            self.ordinary
            if self.blocks is None
            else self.ordinary.unionByName(self.blocks.drop(BLOCK_COLUMN))
        )

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> "Timeline":
        """Apply a row-wise transformation that filters rows or adds columns."""
        return replace(
            self,
            ordinary=func(self.ordinary),
            blocks=None if self.blocks is None else func(self.blocks),
        )

    def where(self, condition: Column) -> "Timeline":
        """Filter rows by a condition. Dropped rows are excluded from subsequent window frames."""
        return self.transform(lambda df: df.where(condition))

    def with_frames(
        self,
        build_columns: Callable[[WindowSpec], dict[str, Column]],
        preceding: int = 0,
        following: int = 0,
    ) -> "Timeline":
        """Add window columns whose frames extend at most ``preceding`` rows back and ``following`` rows ahead."""
        ordinary = self.ordinary.withColumns(build_columns(self._along_key()))
        if self.blocks is None:
            return replace(self, ordinary=ordinary)
        padded = self.blocks.withColumn("_borrowed", lit(False))
        if preceding:
            padded = padded.unionByName(self._lent_rows(preceding, asc, desc))
        if following:
            padded = padded.unionByName(self._lent_rows(following, desc, asc))
        blocks = (
            padded.withColumns(build_columns(self._along_block()))
            .where(~col("_borrowed"))
            .drop("_borrowed")
        )
        return replace(self, ordinary=ordinary, blocks=blocks)

    def with_running_max(self, name: str, value: Column) -> "Timeline":
        """Add the running maximum of ``value`` per key, including the current row."""
        return self._with_running(name, value, F.max, greatest)

    def with_running_count(
        self, name: str, condition: Column | None = None
    ) -> "Timeline":
        """Add the running count per key of rows matching ``condition`` (all by default), including the current row."""
        value = lit(1) if condition is None else when(condition, 1).otherwise(0)
        return self._with_running(
            name, value, F.sum, lambda count, offset: count + coalesce(offset, lit(0))
        )

    def _along_key(self) -> WindowSpec:
        return Window.partitionBy(self.key).orderBy(*self.order)

    def _along_block(self) -> WindowSpec:
        return Window.partitionBy(self.key, BLOCK_COLUMN).orderBy(*self.order)

    def _lent_rows(
        self,
        overlap: int,
        sort_fn: Callable[[str], Column],
        reverse_sort_fn: Callable[[str], Column],
    ) -> DataFrame:
        """Replicate the rows at one boundary of each block to every other block starting within ``overlap`` rows."""
        boundary_window = Window.partitionBy(self.key, BLOCK_COLUMN).orderBy(
            *map(reverse_sort_fn, self.order)
        )
        overlap_window = (
            Window.partitionBy(self.key)
            .orderBy(*map(sort_fn, self.order))
            .rowsBetween(1, overlap)
        )
        return (
            self.blocks.withColumn("_depth", row_number().over(boundary_window))
            .where(col("_depth") <= overlap)
            .withColumn("_reached", collect_set(BLOCK_COLUMN).over(overlap_window))
            .withColumn(
                BLOCK_COLUMN, explode(array_remove("_reached", col(BLOCK_COLUMN)))
            )
            .select(*self.blocks.columns, lit(True).alias("_borrowed"))
        )

    def _with_running(
        self,
        name: str,
        value: Column,
        agg_fn: Callable[[Column], Column],
        combine_fn: Callable[[Column, Column], Column],
    ) -> "Timeline":
        def build_running_agg(window: WindowSpec) -> Column:
            return agg_fn(value).over(
                window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            )

        ordinary = self.ordinary.withColumn(name, build_running_agg(self._along_key()))
        if self.blocks is None:
            return replace(self, ordinary=ordinary)
        prior_blocks_window = (
            Window.partitionBy(self.key)
            .orderBy(BLOCK_COLUMN)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        prior_block_aggs = (
            self.blocks.groupBy(self.key, BLOCK_COLUMN)
            .agg(agg_fn(value).alias("_total"))
            .select(
                self.key,
                BLOCK_COLUMN,
                agg_fn(col("_total")).over(prior_blocks_window).alias("_earlier"),
            )
            .select(struct(self.key, BLOCK_COLUMN).alias("_of"), "_earlier")
        )
        blocks = (
            self.blocks.withColumn("_of", struct(self.key, BLOCK_COLUMN))
            .join(broadcast(prior_block_aggs), "_of")
            .withColumn(
                name,
                combine_fn(build_running_agg(self._along_block()), col("_earlier")),
            )
            .drop("_of", "_earlier")
        )
        return replace(self, ordinary=ordinary, blocks=blocks)


def with_row_number(df: DataFrame, name: str, order: Sequence[str]) -> DataFrame:
    """Add a consecutive global row number from 1, treating all rows as one hot key. ``order`` must have no ties."""
    timeline = Timeline.of(df.withColumn("_all", lit(0)), "_all", order)
    return timeline.with_running_count(name).rows().select(name, *df.columns)

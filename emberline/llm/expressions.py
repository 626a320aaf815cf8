"""Expression helpers for operators implemented entirely with Spark SQL functions."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    concat,
    element_at,
    from_json,
    greatest,
    inline,
    lit,
    sequence,
    size,
    transform,
)

_BLOCK_SIZE = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``, so that it is not recomputed at each reference."""
    return transform(array(value), lambda bound: body(bound))[0]


def running_totals(values: Column) -> Column:
    """Return the cumulative sums of an array, with a leading 0.

    Appending copies the array, so sums are built in blocks to copy the result once per block, not per element.
    """

    def append_sum(acc: Column, value: Column) -> Column:
        return array_append(acc, element_at(acc, -1) + value)

    def append_block(acc: Column, block: Column) -> Column:
        return concat(
            acc,
            F.slice(aggregate(block, F.slice(acc, -1, 1), append_sum), 2, _BLOCK_SIZE),
        )

    def accumulate_blocks(items: Column) -> Column:
        starts = sequence(lit(1), greatest(size(items), lit(1)), lit(_BLOCK_SIZE))
        initial = array(lit(0)).cast("array<long>")
        return aggregate(
            starts,
            initial,
            lambda acc, start: append_block(acc, F.slice(items, start, _BLOCK_SIZE)),
        )

    return let(values, accumulate_blocks)


def literal_table(spark: SparkSession, rows: Sequence[dict], schema: str) -> DataFrame:
    """Build a small configuration DataFrame as a query plan literal, avoiding deserialisation in a Python worker."""
    return spark.range(0, 1, 1, 1).select(
        inline(from_json(lit(json.dumps(rows)), f"array<struct<{schema}>>"))
    )

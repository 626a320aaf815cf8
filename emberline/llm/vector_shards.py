"""Partition vectors into overlapping shards of bounded size, so that similar vectors share at least one shard."""

from collections.abc import Callable
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    count,
    expr,
    least,
    lit,
    pmod,
    xxhash64,
)

from emberline.llm.arrays import column, pair_hash
from emberline.operators.skew import join_lookup_table
from emberline.sources.folders import materialize

CogroupFunction = Callable[[pa.Table, pa.Table], pa.Table]

_MAX_CLUSTERS = 256
_SAMPLES_PER_CLUSTER = 32
_LLOYD_STEPS = 5
_BLOCK_ROWS = 4096


def pack_vector(vector: Column) -> Column:
    """Serialise a float or double array as a type code plus raw bytes, which Spark shuffles and compares far faster."""

    @arrow_udf("binary")
    def pack_udf(vectors: pa.Array) -> pa.Array:
        values = vectors.values.to_numpy(zero_copy_only=False)
        type_code = values.dtype.char.encode()
        bounds = pairwise(vectors.offsets.to_pylist())
        return pa.array(
            [type_code + values[start:stop].tobytes() for start, stop in bounds],
            pa.binary(),
        )

    return pack_udf(vector)


def unpack_vectors(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Unpack equal-length vectors to doubles, scaling each by a power of two so that squaring cannot overflow."""
    packed = np.frombuffer(b"".join(rows["vector"].to_pylist()), np.uint8).reshape(
        rows.num_rows, -1
    )
    vectors = packed[:, 1:].copy().view(chr(packed[0, 0])).astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def normalise_vectors(vectors: np.ndarray) -> np.ndarray:
    """Return L2-normalised vectors as float32, which is precise enough for clustering and graph traversal."""
    return (
        vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-30)
    ).astype(np.float32)


def apply_to_cogroups(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    func: CogroupFunction,
    schema: str,
) -> DataFrame:
    """Cogroup ``left`` and ``right`` by ``keys`` and apply ``func`` to each pair of groups."""
    # Both sides derive from the same table, so re-alias their columns to avoid ambiguous references.
    left, right = (df.toDF(*df.columns).groupBy(*keys) for df in (left, right))
    return left.cogroup(right).applyInArrow(
        lambda left_group, right_group: func(left_group, right_group), schema
    )


def apply_in_blocks(
    large: DataFrame, small: DataFrame, func: CogroupFunction, schema: str
) -> DataFrame:
    """Apply ``func`` to each bounded-size block of a shard's ``large`` rows, paired with all its ``small`` rows."""
    counts = materialize(
        large.groupBy("shard").agg(ceil(count("*") / _BLOCK_ROWS).alias("blocks")),
        "blocks",
    )
    large = join_lookup_table(large, counts, ["shard"], "inner").withColumn(
        "block", pmod(xxhash64("node"), "blocks")
    )
    small = small.join(counts, "shard").withColumn(
        "block", expr("explode(sequence(0L, blocks - 1))")
    )
    return apply_to_cogroups(
        large.drop("blocks"), small.drop("blocks"), ["shard", "block"], func, schema
    )


def _fit_centroids(sample: pa.Table) -> pa.Table:
    """Run spherical k-means on a shard's sample."""
    points = normalise_vectors(unpack_vectors(sample.sort_by("draw")))
    centroids = points[: sample["clusters"][0].as_py()]
    for _ in range(_LLOYD_STEPS):
        sums = centroids.copy()
        np.add.at(sums, (points @ centroids.T).argmax(axis=1), points)
        centroids = normalise_vectors(sums)
    return pa.table({"shard": sample["shard"][:1], "centroids": [centroids.tobytes()]})


def _assign_clusters(overlap: int, rows: pa.Table, model: pa.Table) -> pa.Table:
    """Assign each row to its nearest cluster, and replicate primary (``at_home``) rows to the next-nearest ones."""
    points = normalise_vectors(unpack_vectors(rows))
    centroids = np.frombuffer(model["centroids"][0].as_py(), np.float32).reshape(
        -1, points.shape[1]
    )
    parent_shard = model["shard"][0].as_py()
    # Jitter spreads near-identical vectors that the centroids cannot separate, so that every shard shrinks.
    jitter = pair_hash(column(rows, "draw")[:, None], np.arange(len(centroids))) * (
        1e-5 / 2**64
    )
    nearest_clusters = np.argsort(jitter - points @ centroids.T, axis=1)[:, :overlap]
    is_primary = column(rows, "at_home")
    row_indices, ranks = np.nonzero(
        is_primary[:, None] | (np.arange(nearest_clusters.shape[1]) == 0)
    )
    child_shards = pa.array(
        [f"{parent_shard}/{cluster}" for cluster in range(len(centroids))]
    )
    assignments = rows.select(["node", "weight", "vector"]).take(row_indices)
    assignments = assignments.append_column(
        "shard", child_shards.take(nearest_clusters[row_indices, ranks])
    )
    return assignments.append_column(
        "at_home", pa.array(is_primary[row_indices] & (ranks == 0))
    )


def assign_overlapping_shards(
    points: DataFrame, shard_size: int, overlap: int
) -> DataFrame:
    """Assign ``points`` (``node``, ``weight``, packed ``vector``, ``space``) to shards of at most ``shard_size`` rows.

    Each space starts as one shard. Oversized shards are repeatedly split by clustering a sample of about 32 rows
    per cluster. Returns one row per point and ``shard``; ``at_home`` marks each point's single primary shard.
    """
    pending = points.select(
        "node",
        "weight",
        "vector",
        col("space").alias("shard"),
        lit(True).alias("at_home"),
    )
    schema = pending.schema.simpleString()
    assigned = pending.limit(0)
    while True:
        oversized_shards = materialize(
            pending.groupBy("shard").count().where(col("count") > shard_size), "crowded"
        )
        if oversized_shards.isEmpty():
            return assigned.unionByName(pending)
        assigned = assigned.unionByName(
            join_lookup_table(pending, oversized_shards, ["shard"], "left_anti")
        )
        # Target a third of the maximum shard size to leave headroom for skewed clusters.
        num_clusters = least(
            ceil(3 * overlap * col("count") / shard_size), lit(_MAX_CLUSTERS)
        )
        rows = join_lookup_table(pending, oversized_shards, ["shard"], "inner")
        rows = rows.withColumns(
            {"clusters": num_clusters, "draw": xxhash64("shard", "node")}
        )
        sample = rows.where(
            pmod("draw", "count") < _SAMPLES_PER_CLUSTER * col("clusters")
        )
        models = sample.groupBy("shard").applyInArrow(
            _fit_centroids, "shard string, centroids binary"
        )
        pending = materialize(
            apply_in_blocks(rows, models, partial(_assign_clusters, overlap), schema),
            "shards",
        )

"""Sorted-neighbourhood clustering of similar fingerprints, so that an exact search can skip intra-cluster pairs.

Near-duplicates of one text differ in the same few unstable bits, so they sort close together. Comparing each with
the rows that follow it, under a few bit permutations, connects all but a cluster's outliers. The bits shared by a
whole cluster then give a lower bound on Hamming distance, which rules out edges to other clusters.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_and,
    bit_or,
    col,
    count,
    desc,
    posexplode,
    shiftleft,
    shiftrightunsigned,
)

from emberline.llm.arrays import column, spanning_links
from emberline.operators.components import connected_components

# Each sort order has a rotation, which changes the leading bits, and a mask that makes every fourth bit a tie-breaker.
_ORDERS = [
    (16 * order, (2**63 - 1) & ~(0x1111111111111111 << order)) for order in range(4)
]
_NEIGHBOURS = 32
_MAX_CROWDS = 1024


def _neighbour_links(
    ordered: np.ndarray, distance: int
) -> tuple[np.ndarray, np.ndarray]:
    pairs = []
    for offset in range(1, _NEIGHBOURS + 1):
        matches = np.flatnonzero(
            np.bitwise_count((ordered[:-offset] ^ ordered[offset:]).view(np.uint64))
            <= distance
        )
        pairs.append([ordered[matches], ordered[matches + offset]])
    return spanning_links(*np.concatenate(pairs, axis=1))


def _link_batches(
    distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch(
            list(_neighbour_links(column(batch, "fingerprint"), distance)),
            names=["left", "right"],
        )


def estimate_largest_cluster_share(sample: np.ndarray, distance: int) -> float:
    """Estimate the largest cluster's share of all fingerprints from a non-empty sample of unsigned fingerprints."""
    sort_keys = (
        (sample & mask) << rotation | (sample & mask) >> (-rotation % 64)
        for rotation, mask in _ORDERS
    )
    _, roots = _neighbour_links(
        np.concatenate([sample[np.lexsort([sample, key])] for key in sort_keys]),
        distance,
    )
    return (np.unique(roots, return_counts=True)[1].max(initial=0) + 1) / len(sample)


def _groups_by_sorting(fingerprints: DataFrame, distance: int) -> DataFrame:
    """Return connected components as ``node`` and ``root``. There are no false edges, but some may be missed."""

    def build_sort_key(rotation: int, mask: int) -> Column:
        bits = col("fingerprint").bitwiseAND(mask)
        return shiftleft(bits, rotation).bitwiseOR(
            shiftrightunsigned(bits, -rotation % 64)
        )

    sort_keys = array(*(build_sort_key(rotation, mask) for rotation, mask in _ORDERS))
    keyed_df = fingerprints.select(
        posexplode(sort_keys).alias("order", "key"), "fingerprint"
    )
    keyed_df = keyed_df.repartitionByRange(*keyed_df.columns).sortWithinPartitions(
        *keyed_df.columns
    )
    return connected_components(
        keyed_df.mapInArrow(partial(_link_batches, distance), "left long, right long")
    )


def find_interior_members(
    fingerprints: DataFrame, distance: int, min_members: int
) -> DataFrame:
    """Return ``fingerprint`` and ``root`` for cluster members that can skip the neighbour search.

    Each is connected to its root by edges of Hamming distance at most ``distance``, and none is that close to a
    returned member with a different root. The search must still cover the roots themselves, members that may be within
    ``distance`` of a larger cluster, and clusters with fewer than ``min_members`` or outside the 1,024 largest.
    """
    members = _groups_by_sorting(fingerprints, distance)
    clusters = members.groupBy("root").agg(
        bit_and("node"), bit_or("node"), count("*").alias("size")
    )
    clusters = (
        clusters.where(col("size") >= min_members)
        .orderBy(desc("size"), "root")
        .take(_MAX_CROWDS)
    )

    @arrow_udf("boolean")
    def is_interior_member(nodes: pa.Array, roots: pa.Array) -> pa.Array:
        nodes, roots, is_interior = (
            nodes.to_numpy(),
            roots.to_numpy(),
            np.zeros(len(nodes), bool),
        )
        for root, set_in_all, set_in_any, _ in reversed(clusters):
            always_differing_bits = set_in_all & ~nodes | nodes & ~set_in_any
            may_match = (
                np.bitwise_count(always_differing_bits.view(np.uint64)) <= distance
            )
            is_interior[may_match] = roots[may_match] == root
        return pa.array(is_interior)

    return members.where(is_interior_member("node", "root")).selectExpr(
        "node AS fingerprint", "root"
    )

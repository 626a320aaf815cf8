"""Exact Hamming-distance similarity join of 64-bit fingerprints, using the generalised pigeonhole principle.

Split the bits into m partitions with thresholds t(i) >= -1 that sum to d - m + 1. Two fingerprints within
distance d then differ in at most t(i) bits of some partition i. Every fingerprint is indexed under each
partition and probes with its own thresholds: a partition in which it has many neighbours gets -1 and is skipped,
at the cost of a larger probe radius elsewhere. The estimates affect only performance, never the result.

A large cluster of near-duplicates (a "crowd") skews every partition at once. Such clusters are linked up front,
then indexed without probing. Matching is symmetric, so nearby fingerprints still find them with their own probes.
"""

import itertools
import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from emberline.llm.arrays import (
    blocks,
    column,
    concat_ranges,
    splitmix64,
    slice_by_weight,
    spanning_links,
    rebatch_by_key,
)
from emberline.llm.crowds import estimate_largest_cluster_share, find_interior_members
from emberline.operators.skew import join_lookup_table
from emberline.sources.folders import materialize

BITS = 64
# Shuffling one probe takes about as long as this many comparisons.
_PROBE_COST = 100
_HISTOGRAM_BITS = 13
_ROWS_AT_ONCE = 2**20
_FINGERPRINTS_COSTED = 2048


def correlated_partitions(sample: np.ndarray, count: int) -> list[np.ndarray]:
    """Split the bit positions into ``count`` evenly sized groups, keeping correlated bits together."""
    bits = (
        (sample[:, None] >> np.arange(BITS, dtype=np.uint64)) & np.uint64(1)
    ).astype(np.float32)
    bits -= bits.mean(axis=0)
    bits /= np.maximum(np.linalg.norm(bits, axis=0), 1e-9)
    affinity = np.abs(bits.T @ bits)
    unassigned, groups = list(range(BITS)), []
    for size in map(len, np.array_split(unassigned, count)):
        group = []
        while len(group) < size:
            group.append(
                unassigned.pop(
                    int(
                        affinity[np.ix_(unassigned, group or unassigned)]
                        .sum(axis=1)
                        .argmax()
                    )
                )
            )
        groups.append(np.array(group, np.uint64))
    return groups


def allocate_thresholds(costs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Find each fingerprint's minimum-cost thresholds by dynamic programming, and return them with their cost.

    ``costs[i, t + 1, f]`` is the cost of threshold t, from -1 to the distance, for fingerprint f in partition i.
    """
    _, num_levels, num_fingerprints = costs.shape
    min_costs, choices = costs[0], []
    for cost in costs[1:]:
        candidate_costs = np.full((num_levels, num_levels, num_fingerprints), np.inf)
        for level in range(num_levels):
            candidate_costs[level, level:] = (
                min_costs[: num_levels - level] + cost[level]
            )
        choices.append(candidate_costs.argmin(axis=0))
        min_costs = candidate_costs.min(axis=0)
    remaining = np.full(num_fingerprints, num_levels - 1)
    allocations = []
    for choice in reversed(choices):
        allocations.append(choice[remaining, np.arange(num_fingerprints)])
        remaining = remaining - allocations[-1]
    return np.array([remaining, *reversed(allocations)]) - 1, min_costs[-1]


class _Partition:
    """A subset of bit positions, with histograms that estimate the number of fingerprints near a given value."""

    def __init__(
        self, bits: np.ndarray, sample: np.ndarray, population: int, distance: int
    ):
        self._bit_values = [1 << int(bit) for bit in bits]
        self._mask = np.uint64(sum(self._bit_values))
        self._population = population
        self._distance = distance
        self._slices = np.array_split(bits, math.ceil(len(bits) / _HISTOGRAM_BITS))
        self._shares = [
            self._shares_by_distance(sample, positions) for positions in self._slices
        ]

    def costs(self, fingerprints: np.ndarray) -> np.ndarray:
        """Estimate the cost of probing and verifying candidates for each threshold from -1 to the distance."""
        radii = range(self._distance + 1)
        counts = np.zeros((len(radii), len(fingerprints)))
        counts[0] = self._population
        for positions, shares in zip(self._slices, self._shares):
            selectivity = shares[:, _project(fingerprints, positions)]
            counts = np.array(
                [
                    (counts[: radius + 1] * selectivity[radius::-1]).sum(axis=0)
                    for radius in radii
                ]
            )
        probes = np.array(
            [math.comb(len(self._bit_values), radius) for radius in radii], float
        )
        return np.vstack(
            [
                np.zeros(len(fingerprints)),
                np.cumsum(counts + _PROBE_COST * probes[:, None], axis=0),
            ]
        )

    def entries(
        self, fingerprints: np.ndarray, radius: int, probing: bool
    ) -> Iterator[pa.RecordBatch]:
        """Emit each fingerprint once for every bucket that differs from its own in exactly ``radius`` bits."""
        if not len(fingerprints) or radius > len(self._bit_values):
            return
        flip_masks = np.array(
            [sum(bits) for bits in itertools.combinations(self._bit_values, radius)],
            np.uint64,
        )
        for rows in blocks(len(fingerprints), max(1, _ROWS_AT_ONCE // len(flip_masks))):
            buckets = (
                splitmix64((fingerprints[rows, None] & self._mask) ^ flip_masks).ravel()
                ^ self._mask
            )
            yield pa.record_batch(
                {
                    "bucket": buckets.view(np.int64),
                    "fingerprint": np.repeat(fingerprints[rows], len(flip_masks)).view(
                        np.int64
                    ),
                    "probing": np.full(len(buckets), probing),
                }
            )

    def _shares_by_distance(
        self, sample: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        values = np.arange(2 ** len(positions))
        shares = np.zeros((self._distance + 1, len(values)), np.float32)
        shares[0] = np.bincount(
            _project(sample, positions), minlength=len(values)
        ) / len(sample)
        for bit in range(len(positions)):
            shares[1:] += shares[:-1, values ^ (1 << bit)]
        return shares


def _project(fingerprints: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return ((fingerprints[:, None] >> positions) & np.uint64(1)).view(np.int64) @ (
        1 << np.arange(len(positions))
    )


def _choose_partitions(
    sample: np.ndarray, population: int, distance: int
) -> list[_Partition]:
    """Choose the lowest-cost bit partitions: many narrow ones for a small corpus, few wide ones for a large one."""

    def build_partitions(count: int) -> list[_Partition]:
        return [
            _Partition(bits, sample, population, distance)
            for bits in correlated_partitions(sample, count)
        ]

    def mean_cost(partitions: list[_Partition]) -> float:
        costs = np.array(
            [partition.costs(sample[:_FINGERPRINTS_COSTED]) for partition in partitions]
        )
        return allocate_thresholds(costs)[1].mean() + _PROBE_COST * len(partitions)

    return min(map(build_partitions, range(1, distance + 2)), key=mean_cost)


def _index_and_probe(
    partitions: list[_Partition], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fingerprints = column(batch, "fingerprint").view(np.uint64)
        queries = fingerprints[~column(batch, "in_crowd")]
        thresholds, _ = allocate_thresholds(
            np.array([partition.costs(queries) for partition in partitions])
        )
        for partition, partition_thresholds in zip(partitions, thresholds):
            yield from partition.entries(fingerprints, 0, probing=False)
            for radius in range(partition_thresholds.max(initial=-1) + 1):
                yield from partition.entries(
                    queries[partition_thresholds >= radius], radius, probing=True
                )


def _tile_skewed_buckets(entries: DataFrame, tile_rows: int) -> DataFrame:
    """Salt each skewed bucket into a grid of tiles, so that every probe and indexed row share exactly one tile."""
    probing = col("probing")
    grids = entries.groupBy("bucket").agg(
        ceil(count_if(probing) / tile_rows).alias("height"),
        ceil(count_if(~probing) / tile_rows).alias("width"),
    )
    with_grid = join_lookup_table(
        entries, grids.where("height > 1 OR width > 1"), ["bucket"]
    ).fillna(1, ["height", "width"])
    salt = pmod(
        xxhash64("fingerprint"), when(probing, col("height")).otherwise(col("width"))
    )
    other_salts = sequence(
        lit(0), when(probing, col("width")).otherwise(col("height")) - 1
    )
    replicated = with_grid.where("height > 0 AND width > 0").withColumn(
        "other", explode(other_salts)
    )
    tile = when(probing, xxhash64("bucket", salt, "other")).otherwise(
        xxhash64("bucket", "other", salt)
    )
    return replicated.select(tile.alias("tile"), "fingerprint", "probing")


def _verify_candidates(
    distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "tile"):
        tiles, fingerprints, probing = (
            column(batch, name) for name in ("tile", "fingerprint", "probing")
        )
        probes = fingerprints[probing]
        indexed = fingerprints[~probing]
        starts = np.searchsorted(tiles[~probing], tiles[probing])
        sizes = np.searchsorted(tiles[~probing], tiles[probing], side="right") - starts
        for chunk in slice_by_weight(sizes, _ROWS_AT_ONCE):
            left = np.repeat(probes[chunk], sizes[chunk])
            right = indexed[concat_ranges(starts[chunk], sizes[chunk])]
            is_match = (
                np.bitwise_count((left ^ right).view(np.uint64)) <= distance
            ) & (left != right)
            yield pa.record_batch(
                list(spanning_links(left[is_match], right[is_match])),
                names=["left", "right"],
            )


def _sample_fingerprints(flagged: DataFrame, size: int) -> np.ndarray:
    """Sample fingerprints by hash. Probing fingerprints sort first, since their cost determines the partitions."""
    sample = flagged.orderBy(xxhash64("fingerprint")).limit(size).toArrow()
    return column(sample.sort_by("in_crowd"), "fingerprint").view(np.uint64)


def hamming_links(
    fingerprints: DataFrame,
    distance: int,
    sample_size: int = 65_536,
    tile_rows: int = 1024,
    min_crowd: int = 20_000,
) -> DataFrame:
    """Return edges (``left``, ``right``) with the same connected components as all pairs within ``distance`` bits.

    ``fingerprints`` has one row per distinct ``fingerprint`` and is read more than once. Bit partitions and cost
    estimates are based on at most ``sample_size`` rows. A task holds at most about ``tile_rows`` probes and as many
    indexed rows per bucket. If the sample suggests a cluster of more than ``min_crowd`` members, clusters large
    enough to fill a tile are linked by sorting. None of these tuning parameters affects connectivity.
    """
    if not 0 <= distance < BITS:
        raise ValueError(f"distance must be from 0 to {BITS - 1}")
    flagged = fingerprints.selectExpr("fingerprint", "false AS in_crowd")
    sample = _sample_fingerprints(flagged, sample_size)
    population = flagged.count()
    clusters = flagged.selectExpr("fingerprint", "fingerprint AS root").limit(0)
    if not population:
        return clusters.toDF("left", "right")
    if estimate_largest_cluster_share(sample, distance) * population > min_crowd:
        clusters = materialize(
            find_interior_members(flagged, distance, tile_rows), "crowds"
        )
        flagged = flagged.join(clusters, "fingerprint", "left").selectExpr(
            "fingerprint", "root IS NOT NULL AS in_crowd"
        )
        flagged = materialize(flagged, "marked-prints")
        sample = _sample_fingerprints(flagged, sample_size)
    partitions = _choose_partitions(sample, population, distance)
    entries = flagged.repartition("fingerprint").mapInArrow(
        partial(_index_and_probe, partitions),
        "bucket long, fingerprint long, probing boolean",
    )
    tiles = (
        _tile_skewed_buckets(entries, tile_rows)
        .repartition("tile")
        .sortWithinPartitions("tile")
    )
    return tiles.mapInArrow(
        partial(_verify_candidates, distance), "left long, right long"
    ).union(clusters)

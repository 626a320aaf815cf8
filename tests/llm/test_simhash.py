"""Test SimHash near-duplicate grouping against a brute-force pairwise comparison."""

import itertools
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from emberline.llm import crowds, pigeonhole
from emberline.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    make_edge_case_documents,
    generate_text,
    reference_connected_components,
    tokenize,
)


def reference_fingerprint(text: str | None) -> int:
    words = tokenize(text)
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def test_fingerprints_and_groups_match_brute_force(spark):
    rng = random.Random(1)
    texts = [*EDGE_CASE_TEXTS, "a b c d e", "A  b\nc d E", "la " * 70_000 + "end"]
    for _ in range(6):
        words = generate_text(rng, 400).split()
        for _ in range(12):
            words[rng.randrange(len(words))] = generate_text(rng, 1)
            texts.append(" ".join(words))
    rng.shuffle(texts)
    fingerprints = list(map(reference_fingerprint, texts))
    pairs = itertools.combinations(range(len(texts)), 2)
    edges = [
        (a, b) for a, b in pairs if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    ]
    assert any(fingerprints[a] != fingerprints[b] for a, b in edges)

    rows_by_id = collect_by_id(near_duplicate_groups(make_documents(spark, texts)))
    assert [
        rows_by_id[doc_id].fingerprint % 2**64 for doc_id in range(len(texts))
    ] == fingerprints
    assert {
        doc_id: row.component_id for doc_id, row in rows_by_id.items()
    } == reference_connected_components(range(len(texts)), edges)


def make_skewed_fingerprints(count: int) -> np.ndarray:
    """Generate fingerprints where half share their upper 26 bits and each has a neighbour at Hamming distance 1-6."""
    rng = random.Random(2)
    seeds = [rng.getrandbits(38 if i % 2 else 64) for i in range(count)]
    neighbours = [
        seed ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        for seed in seeds
    ]
    return np.unique(np.array([*seeds, *neighbours], np.uint64))


@pytest.mark.parametrize(
    ("distance", "population"),
    [(4, 10**3), (4, 10**7), (4, 10**11), (0, 10**3), (6, 10**5)],
)
def test_hamming_join_is_exact_for_any_planned_corpus_size_with_small_tiles(
    spark, monkeypatch, distance, population
):
    choose_partitions = pigeonhole._choose_partitions
    monkeypatch.setattr(
        pigeonhole,
        "_choose_partitions",
        lambda sample, _, max_distance: choose_partitions(
            sample, population, max_distance
        ),
    )
    fingerprints = make_skewed_fingerprints(150)
    nodes = fingerprints.view(np.int64)
    edges_df = pigeonhole.hamming_links(
        spark.createDataFrame(pa.table({"fingerprint": nodes})), distance, tile_rows=8
    )
    expected_edges = nodes[
        np.argwhere(np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= distance)
    ]
    assert reference_connected_components(
        nodes.tolist(), edges_df.collect()
    ) == reference_connected_components(nodes.tolist(), expected_edges.tolist())


def test_dense_cluster_is_connected_without_enumerating_all_pairs(spark):
    nodes = [
        sum(1 << bit for bit in bits) for bits in itertools.combinations(range(40), 2)
    ]
    edges = pigeonhole.hamming_links(
        spark.createDataFrame(pa.table({"fingerprint": nodes})), 4, tile_rows=200
    ).collect()
    assert set(reference_connected_components(nodes, edges).values()) == {min(nodes)}
    assert len(edges) < 10 * len(nodes)


def make_near_duplicate_fingerprints(
    rng: np.random.Generator, bit_weights: np.ndarray, count: int
) -> np.ndarray:
    """Simulate near-duplicate fingerprints by adding noise to a document's per-bit SimHash weights."""
    return (
        np.packbits(bit_weights + rng.normal(0, 5, (count, 64)) > 0, axis=1)
        .view(np.int64)
        .ravel()
    )


def test_overlapping_clusters_and_boundary_nodes_stay_connected(spark):
    rng = np.random.default_rng(4)
    bit_weights = rng.normal(0, 20, 64)
    overlapping_clusters = [
        make_near_duplicate_fingerprints(rng, bit_weights + rng.normal(0, 6, 64), count)
        for count in (900, 500, 500, 100)
    ]
    nodes = np.unique(
        np.concatenate(
            [
                *overlapping_clusters,
                make_near_duplicate_fingerprints(rng, -bit_weights, 300),
            ]
        )
    )
    fingerprints_df = spark.createDataFrame(pa.table({"fingerprint": nodes}))
    expected_edges = nodes[
        np.argwhere(np.bitwise_count((nodes[:, None] ^ nodes).view(np.uint64)) <= 4)
    ]
    expected = reference_connected_components(nodes.tolist(), expected_edges.tolist())

    interior_nodes, roots = np.array(
        crowds.find_interior_members(fingerprints_df, 4, min_members=1).collect()
    ).T
    assert all(
        expected[node] == expected[root] for node, root in zip(interior_nodes, roots)
    )
    (largest_root, largest_size), (_, second_largest_size) = Counter(roots).most_common(
        2
    )
    assert (
        500 < largest_size + 1 < list(expected.values()).count(expected[largest_root])
        and second_largest_size > 100
    )
    is_adjacent = (
        np.bitwise_count((interior_nodes[:, None] ^ interior_nodes).view(np.uint64))
        <= 4
    )
    assert (roots[:, None] == roots)[is_adjacent].all()
    edges = pigeonhole.hamming_links(
        fingerprints_df, 4, tile_rows=64, min_crowd=100
    ).collect()
    assert reference_connected_components(nodes.tolist(), edges) == expected


def test_clusters_found_by_sorting_skip_the_self_join(spark):
    roots = {-(2**40), 0, 0xFFFF << 20}
    nodes = [root + offset for root in roots for offset in range(2048)]
    fingerprints_df = spark.createDataFrame(pa.table({"fingerprint": nodes}))
    edges = pigeonhole.hamming_links(
        fingerprints_df, 4, tile_rows=64, min_crowd=100
    ).collect()
    assert set(reference_connected_components(nodes, edges).values()) == roots
    assert len(edges) < 2 * len(nodes)


def test_clusters_are_merged_when_sorting_misses_their_only_connecting_edge(
    spark, monkeypatch
):
    # Two chains with consecutive nodes at Hamming distance 4. Only their last nodes are that close to each other.
    chain = [2 ** (4 * step) - 1 for step in range(9)]
    groups = [(node, chain[0]) for node in chain[1:5]] + [
        (node, chain[-1]) for node in chain[5:-1]
    ]
    monkeypatch.setattr(
        crowds,
        "_groups_by_sorting",
        lambda *_: spark.createDataFrame(groups, "node long, root long"),
    )
    fingerprints_df = spark.createDataFrame(pa.table({"fingerprint": chain}))
    assert set(
        collect_by_id(
            crowds.find_interior_members(fingerprints_df, 4, 2), "fingerprint"
        )
    ) == {*chain[1:5], *chain[6:-1]}
    edges = pigeonhole.hamming_links(
        fingerprints_df, 4, tile_rows=2, min_crowd=1
    ).collect()
    assert set(reference_connected_components(chain, edges).values()) == {0}


def test_allocate_thresholds_finds_minimum_cost_valid_allocation():
    costs = np.cumsum(
        np.random.default_rng(3).exponential(size=(3, 6, 50)) ** 3, axis=1
    )
    thresholds, min_costs = pigeonhole.allocate_thresholds(costs)
    valid_allocations = [
        allocation
        for allocation in itertools.product(range(6), repeat=3)
        if sum(allocation) == 5
    ]
    assert (thresholds.sum(axis=0) == 4 - 3 + 1).all()
    assert min_costs == pytest.approx(
        np.min(
            [
                costs[range(3), allocation].sum(axis=0)
                for allocation in valid_allocations
            ],
            axis=0,
        )
    )
    assert min_costs == pytest.approx(
        np.take_along_axis(costs, thresholds[:, None] + 1, axis=1).sum(axis=(0, 1))
    )


def test_correlated_bits_share_a_partition_and_skewed_partition_is_skipped():
    sample = make_skewed_fingerprints(2000)
    assert set(range(38, 64)) <= set(
        pigeonhole.correlated_partitions(sample, 2)[0].tolist()
    )
    partitions = pigeonhole._choose_partitions(
        np.random.default_rng(0).permutation(sample), 10**6, 4
    )
    thresholds, _ = pigeonhole.allocate_thresholds(
        np.array([partition.costs(sample[:1]) for partition in partitions])
    )
    assert thresholds[0] == -1
    assert thresholds.max() > 0


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    docs = make_edge_case_documents(spark, "the same few words again")
    assert [row.component_id for row in near_duplicate_groups(docs).collect()] == [
        1
    ] * 4
    assert drop_near_duplicates(docs).collect() == [docs.first()]

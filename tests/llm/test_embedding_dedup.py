"""Tests for embedding deduplication against a brute-force pairwise comparison."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from emberline.llm.embedding_dedup import (
    MIN_COSINE,
    GraphSettings,
    group_similar_embeddings,
)
from emberline.llm.vector_graph import Graph, robust_prune
from emberline.llm.vector_shards import (
    normalise_vectors,
    assign_overlapping_shards,
    pack_vector,
)
from tests.llm.corpus import (
    collect_by_id,
    reference_connected_components,
    with_conflicting_columns,
)


def make_embeddings(spark, vectors, labels=None, ids=None, kind=pa.float64()):
    columns = {
        "vec_id": pa.array(ids or range(len(vectors)), pa.int64()),
        "embedding": pa.array(list(vectors), pa.list_(kind)),
        "label": pa.array([0] * len(vectors) if labels is None else labels, pa.int32()),
    }
    return spark.createDataFrame(pa.table(columns))


def rotate_to_cosine(rng, vectors: np.ndarray, cosines) -> np.ndarray:
    """Return randomly rotated unit vectors with the given cosine similarities to the originals."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal -= (orthogonal * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    cosines = np.reshape(cosines, (-1, 1))
    return cosines * unit_vectors + np.sqrt(
        1 - cosines**2
    ) * orthogonal / np.linalg.norm(orthogonal, axis=1, keepdims=True)


def brute_force_adjacency(vectors: np.ndarray, labels: np.ndarray) -> np.ndarray:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return (
        (unit_vectors @ unit_vectors.T >= MIN_COSINE)
        & (labels[:, None] == labels)
        & ~np.eye(len(vectors), dtype=bool)
    )


def test_duplicates_clusters_and_chains_match_brute_force_across_shards(spark):
    rng = np.random.default_rng(1)
    base_vectors = rng.normal(size=(300, 16))
    cluster = rotate_to_cosine(rng, np.repeat(base_vectors[:1], 250, axis=0), 0.995)
    scaled = base_vectors[1] * np.arange(1, 151)[:, None]
    angles = np.arange(40)[:, None] * 0.1
    chain = np.cos(angles) * np.eye(16)[0] + np.sin(angles) * np.eye(16)[1]
    vectors = rng.permutation(
        np.vstack(
            [
                base_vectors,
                cluster,
                scaled,
                chain,
                np.repeat(base_vectors[2:3], 200, axis=0),
            ]
        )
    )
    labels = (rng.random(len(vectors)) < 0.1).astype(int)
    adjacency = brute_force_adjacency(vectors, labels)

    actual = collect_by_id(
        group_similar_embeddings(
            make_embeddings(spark, vectors, labels),
            settings=GraphSettings(shard_size=100),
        ),
        "vec_id",
    )
    link_counts = np.array([actual[vec_id].n_links for vec_id in range(len(vectors))])
    assert (link_counts <= adjacency.sum(axis=1)).all()
    assert link_counts.sum() >= 0.999 * adjacency.sum()
    components = reference_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    assert {vec_id: row.component_id for vec_id, row in actual.items()} == components


def test_failed_recall_audit_rebuilds_graph_until_threshold_pairs_are_found(spark):
    rng = np.random.default_rng(2)
    originals = rng.normal(size=(1000, 64))
    vectors = np.vstack(
        [
            originals,
            rotate_to_cosine(rng, originals, MIN_COSINE + np.tile([1e-9, -1e-9], 500)),
        ]
    )
    expected_counts = brute_force_adjacency(vectors, np.zeros(2000)).sum(axis=1)
    embeddings = make_embeddings(spark, vectors)

    with pytest.warns(UserWarning, match="audited recall"):
        group_similar_embeddings(
            embeddings, settings=GraphSettings(shard_size=500, overlap=1, max_overlap=1)
        )
    actual = collect_by_id(
        group_similar_embeddings(
            embeddings, settings=GraphSettings(shard_size=500, overlap=1)
        ),
        "vec_id",
    )
    link_counts = np.array([actual[vec_id].n_links for vec_id in range(2000)])
    assert (link_counts <= expected_counts).all()
    assert link_counts.sum() / expected_counts.sum() == pytest.approx(
        actual[0].audited_recall
    )
    assert actual[0].audited_recall >= 0.95


def test_invalid_vectors_have_no_links_and_extreme_magnitudes_link_by_direction(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [-math.inf, 1.0],
    ] * 2
    rows = [
        *((vector, 0) for vector in invalid_vectors),
        *[([1.0, 1.0], None)] * 2,
        ([1.0, 1.0], 1),
        ([1.0, 1.0, 0.0], 0),
        ([-1.0, -1.0], 0),
        *((vector, 0) for vector in ([1e300, 1e300], [1e-300, 1e-300], [1.0, 1.1])),
    ]
    actual = collect_by_id(
        group_similar_embeddings(make_embeddings(spark, *zip(*rows))), "vec_id"
    )
    n_isolated = len(rows) - 3
    expected = [(vec_id, 0, vec_id) for vec_id in range(n_isolated)] + [
        (n_isolated + n, 2, n_isolated) for n in range(3)
    ]
    assert [actual[vec_id][:3] for vec_id in range(len(rows))] == expected


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    embeddings = with_conflicting_columns(
        make_embeddings(spark, [[1.0, 2.0]] * 4, ids=[5, 5, None, 3], kind=pa.float32())
    )
    embeddings = embeddings.withColumns(
        dict.fromkeys(["node", "vector", "space", "shard", "point"], lit(0))
    )
    assert sorted(
        row[:3] for row in group_similar_embeddings(embeddings).collect()
    ) == [(3, 1, 3), (5, 1, 3)]


def test_shards_are_bounded_and_overlap_with_one_primary_shard_per_point(spark):
    vectors = np.random.default_rng(3).normal(size=(600, 8))
    packed = make_embeddings(spark, vectors).withColumn(
        "vector", pack_vector(col("embedding"))
    )
    points = packed.selectExpr(
        "vec_id AS node", "1L AS weight", "vector", "'s' AS space"
    )
    assignments = assign_overlapping_shards(
        points, shard_size=100, overlap=2
    ).toPandas()
    assert assignments.groupby("shard").size().max() <= 100
    assert assignments.groupby("node").at_home.sum().tolist() == [1] * 600
    assert assignments.groupby("node").shard.nunique().min() >= 2


def test_pruning_drops_occluded_neighbours_and_range_search_from_medoid_has_full_recall():
    points = normalise_vectors(np.random.default_rng(4).normal(size=(500, 3)))
    sources, targets = robust_prune(points, degree=24, alpha=1.2)
    degrees = np.bincount(sources)
    assert 2 <= degrees.min() <= degrees.max() < 24
    graph = Graph(points, sources, targets)
    actual = graph.range_search(
        points[:50], np.full((50, 1), graph.medoid()), 0.9, beam=4
    )
    assert np.array_equal(actual, np.nonzero(points[:50] @ points.T >= 0.9))

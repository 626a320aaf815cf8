"""Find near-duplicate embeddings by searching a robust-pruned neighbour graph.

The graph is built on overlapping shards, and each vector's adjacency lists are merged into one flat graph.
Each vector is then queried against its shards, starting from their medoids. When an in-range edge crosses a shard
boundary, the search continues in the target's home (primary) shard. Links are verified in double precision and
counted only in the target's home shard, which avoids double counting without any task emitting the full pair list.
"""

import warnings
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    col,
    collect_list,
    count,
    exists,
    explode,
    flatten,
    forall,
    inline,
    lit,
    size,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from emberline.llm.arrays import (
    blocks,
    column,
    concat_ranges,
    slice_by_weight,
    spanning_links,
    start_offsets,
)
from emberline.llm.vector_graph import Graph, paired_dot_products, robust_prune
from emberline.llm.vector_shards import (
    apply_in_blocks,
    apply_to_cogroups,
    normalise_vectors,
    assign_overlapping_shards,
    pack_vector,
    unpack_vectors,
)
from emberline.operators.components import connected_components
from emberline.operators.skew import join_lookup_table
from emberline.sources.folders import materialize

MIN_COSINE = 0.93
# The search runs in single precision, so its threshold is this much lower than the verification threshold.
_COSINE_TOLERANCE = 1e-4
_QUERIES_PER_BATCH = 128
_EXITS_PER_BATCH = 2**20
_MEMBERS_SCHEMA = """
    shard string, node long, weight long, at_home boolean, vector binary,
    neighbours array<long>, exits array<struct<shard: string, entry: long>>"""
_SEARCH_RESULTS_SCHEMA = """
    shard string,
    counts array<struct<node: long, in_range: long>>,
    links array<struct<left: long, right: long>>,
    onward array<struct<node: long, shard: string, entry: long>>"""


@dataclass(frozen=True)
class GraphSettings:
    """Settings for graph construction, search and recall auditing.

    ``audit_queries`` vectors, sampled by id hash, are compared with all others by brute force. While their recall
    is below ``min_recall``, the graph is rebuilt with a higher ``overlap``, up to ``max_overlap``.
    """

    shard_size: int = 2048
    overlap: int = 2
    degree: int = 24
    alpha: float = 1.2
    beam: int = 8
    audit_queries: int = 2048
    min_recall: float = 0.95
    max_overlap: int = 5


def _to_list_array(values: pa.Array, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(lengths)]), values)


def _to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _build_shard(
    min_cosine: float, settings: GraphSettings, members: pa.Table, homes: pa.Table
) -> pa.Table:
    """Add bidirectional ``neighbours`` and ``exits``, the home shards of each member and its in-range neighbours."""
    members = members.sort_by("node")
    points = normalise_vectors(unpack_vectors(members))
    nodes = column(members, "node")
    num_nodes = members.num_rows
    sources, targets = robust_prune(points, settings.degree, settings.alpha)
    self_loops = np.arange(num_nodes) * (num_nodes + 1)
    edges = np.unique(
        np.concatenate(
            [sources * num_nodes + targets, targets * num_nodes + sources, self_loops]
        )
    )
    sources, targets = np.divmod(edges, num_nodes)

    homes = homes.sort_by("node")["home"].combine_chunks()
    in_range = np.flatnonzero(
        paired_dot_products(points, sources, points, targets)
        >= min_cosine - _COSINE_TOLERANCE
    )
    home_codes = homes.dictionary_encode().indices.to_numpy()
    exits = in_range[
        np.unique(
            sources[in_range] * num_nodes + home_codes[targets[in_range]],
            return_index=True,
        )[1]
    ]
    exit_structs = _to_struct_array(
        shard=homes.take(targets[exits]), entry=nodes[targets[exits]]
    )
    members = members.append_column(
        "neighbours", _to_list_array(pa.array(nodes[targets]), np.bincount(sources))
    )
    return members.append_column(
        "exits",
        _to_list_array(exit_structs, np.bincount(sources[exits], minlength=num_nodes)),
    )


def _build_graph(
    points: DataFrame, min_cosine: float, settings: GraphSettings, overlap: int
) -> DataFrame:
    """Return the members of all shards, with each node's adjacency lists merged across shards."""
    members = assign_overlapping_shards(points, settings.shard_size, overlap)
    homes = members.select("shard", "node").join(
        members.where("at_home").selectExpr("node", "shard AS home"), "node"
    )
    subgraphs = apply_to_cogroups(
        members,
        homes,
        ["shard"],
        partial(_build_shard, min_cosine, settings),
        _MEMBERS_SCHEMA,
    )

    def merge_lists(col_name: str) -> Column:
        return sort_array(
            array_distinct(
                flatten(collect_list(col_name).over(Window.partitionBy("node")))
            )
        )

    return materialize(
        subgraphs.withColumns(
            {name: merge_lists(name) for name in ("neighbours", "exits")}
        ),
        "graph",
    )


def _shard_subgraph(members: pa.Table, points: np.ndarray) -> Graph:
    nodes = column(members, "node")
    neighbours = members["neighbours"].combine_chunks()
    neighbour_ids = neighbours.flatten().to_numpy()
    targets = np.searchsorted(nodes, neighbour_ids).clip(max=len(nodes) - 1)
    in_shard = nodes[targets] == neighbour_ids
    return Graph(
        points,
        neighbours.value_parent_indices().to_numpy()[in_shard],
        targets[in_shard],
    )


def _search_shard(
    min_cosine: float, beam: int, visits: pa.Table, members: pa.Table
) -> pa.Table:
    """Search one shard for a block of query vectors and return a single ``_SEARCH_RESULTS_SCHEMA`` row."""
    members = members.sort_by("node")
    nodes = column(members, "node")
    vectors = unpack_vectors(members)
    query_ids = column(visits, "node")
    queries = unpack_vectors(visits)
    norms = np.linalg.norm(vectors, axis=1)
    query_norms = np.linalg.norm(queries, axis=1)
    graph = _shard_subgraph(members, normalise_vectors(vectors))
    seeds = np.stack(
        [
            np.full(len(query_ids), graph.medoid()),
            np.searchsorted(nodes, column(visits, "entry")),
        ],
        axis=1,
    )
    home_weights = column(members, "weight") * column(members, "at_home")

    exit_counts = pc.list_value_length(members["exits"]).to_numpy()
    exits = members["exits"].combine_chunks().flatten()
    target_shards = exits.field("shard").dictionary_encode().indices.to_numpy()

    match_counts = []
    links = []
    forwarded_ids = []
    exit_indices = []
    for block in blocks(len(query_ids), _QUERIES_PER_BATCH):
        query, point = graph.range_search(
            normalise_vectors(queries[block]),
            seeds[block],
            min_cosine - _COSINE_TOLERANCE,
            beam,
        )
        cosines = paired_dot_products(queries[block], query, vectors, point) / (
            query_norms[block][query] * norms[point]
        )
        is_match = (cosines >= min_cosine) | (query_ids[block][query] == nodes[point])
        query, point = query[is_match], point[is_match]
        match_counts.append(
            np.bincount(query, home_weights[point], block.stop - block.start).astype(
                np.int64
            )
        )
        links.append(np.array(spanning_links(query_ids[block][query], nodes[point])))

        selected_exits = np.full(
            (block.stop - block.start, target_shards.max() + 1), -1
        )
        for pairs in slice_by_weight(exit_counts[point], _EXITS_PER_BATCH):
            counts = exit_counts[point[pairs]]
            candidate_exits = concat_ranges(
                start_offsets(exit_counts)[point[pairs]], counts
            )
            selected_exits[
                np.repeat(query[pairs], counts), target_shards[candidate_exits]
            ] = candidate_exits
        forwarded_ids.append(query_ids[block][np.nonzero(selected_exits >= 0)[0]])
        exit_indices.append(selected_exits[selected_exits >= 0])

    left, right = spanning_links(*np.concatenate(links, axis=1))
    next_hops = exits.take(np.concatenate(exit_indices))
    results = {
        "counts": _to_struct_array(
            node=query_ids, in_range=np.concatenate(match_counts)
        ),
        "links": _to_struct_array(left=left, right=right),
        "onward": _to_struct_array(
            node=np.concatenate(forwarded_ids),
            shard=next_hops.field("shard"),
            entry=next_hops.field("entry"),
        ),
    }
    result_row = {
        name: _to_list_array(rows, [len(rows)]) for name, rows in results.items()
    }
    return pa.table({"shard": members["shard"][:1], **result_row})


def _search_graph(
    points: DataFrame, graph: DataFrame, min_cosine: float, beam: int
) -> DataFrame:
    """Query each vector against its own shards, then follow cross-shard edges until no unvisited shard is reached."""
    search = partial(_search_shard, min_cosine, beam)

    def search_local_shard(members: pa.Table) -> pa.Table:
        return search(members.append_column("entry", members["node"]), members)

    results = latest = materialize(
        graph.groupBy("shard").applyInArrow(search_local_shard, _SEARCH_RESULTS_SCHEMA),
        "findings",
    )
    while True:
        visited = results.select("shard", explode("counts.node").alias("node"))
        frontier = (
            latest.select(inline("onward"))
            .groupBy("shard", "node")
            .agg(F.min("entry").alias("entry"))
        )
        frontier = materialize(
            frontier.join(visited, ["shard", "node"], "left_anti"), "visits"
        )
        if frontier.isEmpty():
            return results
        visits = join_lookup_table(
            frontier, points.select("node", "vector"), ["node"], "inner"
        )
        latest = materialize(
            apply_in_blocks(visits, graph, search, _SEARCH_RESULTS_SCHEMA), "findings"
        )
        results = results.union(latest)


def _count_exact_neighbours(
    sample: pa.Table, min_cosine: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for space in pc.unique(
            batch["space"].filter(pc.is_in(batch["space"], sample["space"]))
        ):
            query_rows, rows = (
                table.filter(pc.equal(table["space"], space))
                for table in (sample, batch)
            )
            queries, vectors = (
                v / np.linalg.norm(v, axis=1, keepdims=True)
                for v in map(unpack_vectors, (query_rows, rows))
            )
            for block in blocks(len(queries), _QUERIES_PER_BATCH):
                counts = (queries[block] @ vectors.T >= min_cosine) @ column(
                    rows, "weight"
                )
                yield pa.record_batch(
                    {
                        "node": column(query_rows, "node")[block],
                        "truly_in_range": counts,
                    }
                )


def _compute_ground_truth(
    points: DataFrame, min_cosine: float, num_queries: int
) -> DataFrame:
    """Return exact in-range counts for a sample of points, excluding those that match only their own duplicates."""
    sample = points.orderBy(xxhash64("node")).limit(num_queries).toArrow()
    counts = points.mapInArrow(
        partial(_count_exact_neighbours, sample, min_cosine),
        "node long, truly_in_range long",
    )
    ground_truth = counts.groupBy("node").agg(
        F.sum("truly_in_range").alias("truly_in_range")
    )
    weights = points.sparkSession.createDataFrame(sample.select(["node", "weight"]))
    return materialize(
        ground_truth.join(broadcast(weights), "node").where("truly_in_range > weight"),
        "audit",
    )


def _recall(counts: DataFrame, ground_truth: DataFrame) -> float:
    """Return the lower of micro-averaged (per link) and macro-averaged (per vector) recall, ignoring duplicates."""
    audited = counts.join(broadcast(ground_truth), "node")
    audited = audited.selectExpr(
        "in_range - weight AS found", "truly_in_range - weight AS due"
    )
    return audited.selectExpr(
        "least(sum(found) / sum(due), avg(found / due), 1D)"
    ).first()[0]


def _prepare_embeddings(embeddings: DataFrame) -> DataFrame:
    """Deduplicate by id and add ``space``, the blocking key (label and dimension), which is null for invalid rows."""
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_valid = (
        col("label").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )
    space = to_json(struct("label", size("embedding").alias("size")))
    dtype = (
        "array<float>"
        if dict(embeddings.dtypes)["embedding"] == "array<float>"
        else "array<double>"
    )
    point = when(
        is_valid,
        struct(
            space.alias("space"),
            pack_vector(col("embedding").cast(dtype)).alias("vector"),
        ),
    )
    by_id = embeddings.where("vec_id IS NOT NULL").groupBy(
        col("vec_id").cast("long").alias("vec_id")
    )
    return by_id.agg(F.min(point).alias("point")).select("vec_id", "point.*")


def group_similar_embeddings(
    embeddings: DataFrame,
    min_cosine: float = MIN_COSINE,
    settings: GraphSettings = GraphSettings(),
) -> DataFrame:
    """Link ``embeddings`` (``vec_id``, ``embedding``, ``label``) whose cosine similarity is at least ``min_cosine``.

    Returns ``vec_id``, ``n_links`` (the number of other directly linked vectors), ``component_id`` (the smallest id
    in the connected component) and ``audited_recall``, which is 1 if the audited vectors have no links. There are no
    false positives. Exact duplicates are always linked because they are collapsed into one weighted node.

    Only vectors with the same label and dimension are compared. A row is never linked if its label is null, or its
    vector is null, empty, zero or has a null or non-finite element. Rows with a null id are dropped, and duplicate
    ids are reduced to the smallest valid label and vector. Other columns are ignored, and an empty input returns
    an empty result.
    """
    prepared = materialize(_prepare_embeddings(embeddings), "vectors")
    valid = prepared.where("space IS NOT NULL")
    points = valid.groupBy("space", "vector").agg(
        F.min("vec_id").alias("node"), count("*").alias("weight")
    )
    points = materialize(points, "points")
    ground_truth = _compute_ground_truth(points, min_cosine, settings.audit_queries)
    for overlap in range(
        settings.overlap, max(settings.overlap, settings.max_overlap) + 1
    ):
        results = _search_graph(
            points,
            _build_graph(points, min_cosine, settings, overlap),
            min_cosine,
            settings.beam,
        )
        counts = (
            results.select(inline("counts"))
            .groupBy("node")
            .agg(F.sum("in_range").alias("in_range"))
        )
        recall = _recall(counts, ground_truth)
        if recall >= settings.min_recall:
            break
    else:
        warnings.warn(
            f"audited recall is only {recall:.3f}: raise degree, beam or shard_size",
            stacklevel=2,
        )

    components = counts.join(
        connected_components(results.select(inline("links"))), "node", "left"
    )
    duplicates = materialize(points.where("weight > 1"), "copied")
    nodes = join_lookup_table(valid, duplicates, ["space", "vector"]).selectExpr(
        "vec_id", "coalesce(node, vec_id) AS node"
    )
    grouped = join_lookup_table(nodes, components, ["node"], "inner")
    grouped = grouped.selectExpr(
        "vec_id", "in_range - 1 AS n_links", "coalesce(root, node) AS component_id"
    )
    invalid = prepared.where("space IS NULL").selectExpr(
        "vec_id", "0L AS n_links", "vec_id AS component_id"
    )
    return grouped.union(invalid).withColumn("audited_recall", lit(recall))

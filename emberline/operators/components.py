"""Distributed connected components, using alternating large-star and small-star steps."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from emberline.operators.skew import join_lookup_table
from emberline.sources.folders import materialize


def connected_components(raw_edges: DataFrame) -> DataFrame:
    """Given edges (``left``, ``right``), map each ``node`` to its ``root``, the smallest node in its component.

    Roots themselves get no row. Duplicate edges and self-loops are allowed. The number of iterations is
    logarithmic in component size, and no node's adjacency list is ever collected in one place.
    """
    edges = raw_edges.select(
        greatest("left", "right").alias("node"), least("left", "right").alias("root")
    )
    edges = materialize(edges.where("node != root").distinct(), "links")
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)), "links")
    return edges


def _smallest_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with the minimum of that endpoint and its neighbours."""
    root_lookup = _smallest_neighbours(edges).withColumnRenamed("node", "root")
    return join_lookup_table(edges, root_lookup, ["root"]).select(
        "node", coalesce("smallest", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    source_node = when(col("root") == col("smallest"), col("node")).otherwise(
        col("root")
    )
    joined = join_lookup_table(edges, _smallest_neighbours(edges), ["node"], "inner")
    return joined.select(
        source_node.alias("node"), col("smallest").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a smaller node has degree 1."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("points", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.max("points").alias("points"), count("*").alias("degree")
    )
    return degrees.where("points = 1 AND degree > 1").isEmpty()

"""Compute connected components with the alternating large-star/small-star algorithm.

See Kiveris et al., "Connected Components in MapReduce and Beyond", 2014. Each iteration roughly halves the length of
a path and uses only aggregations and joins, so a node's adjacency list is never collected in one place.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, least, struct, when

from tapeline.storage.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its component's smallest node (``root``), given edges where ``root`` < ``node``.

    Component roots have no row of their own. ``edges`` is scanned several times, so it should be cheap to read.
    """
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    directions = [
        struct(col(src).alias("node"), col(dst).alias("other"))
        for src, dst in [("node", "root"), ("root", "node")]
    ]
    return edges.select(inline(array(*directions)))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if every node with a smaller neighbour has degree 1."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min("other").alias("least"), count("*").alias("degree"))
    )
    return nodes.filter((col("least") < col("node")) & (col("degree") > 1)).isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    neighbours = _symmetrize_edges(edges)
    min_neighbours = neighbours.groupBy("node").agg(
        least(F.min("other"), col("node")).alias("root")
    )
    larger_neighbours = neighbours.filter(col("other") > col("node"))
    return (
        larger_neighbours.join(min_neighbours, "node")
        .select(col("other").alias("node"), "root")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("least"))
    src = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return (
        edges.join(min_neighbours, "node")
        .select(src.alias("node"), col("least").alias("root"))
        .distinct()
    )

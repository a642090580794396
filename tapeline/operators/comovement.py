"""Group symbols whose prices move together, directly or transitively.

Two symbols are linked if their cosine similarity meets a threshold, and the search must find every link. Symbols are
clustered into cells, which are split into blocks of bounded size. By the triangle inequality, two cells have no links
if the angle between their centroids exceeds the sum of their radii and the threshold angle, so their block pairs are
pruned. Each remaining block pair is compared with one matrix multiplication. The cost therefore depends on the data:
near linear in the number of symbols if the market has tight sectors, and quadratic if it has none. Symbol pairs are
never materialized as rows: each block pair yields at most one row per symbol.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    xxhash64,
    zeroifnull,
)

from tapeline.operators.cells import centre_angles, find_centres, index
from tapeline.operators.components import connected_components
from tapeline.operators.return_vectors import ReturnVectors, compute_cosine_similarities
from tapeline.storage.scratch import materialize

# Well above the floating-point error of an angle, so rounding cannot prune a pair that should be compared.
ANGLE_TOLERANCE = 1e-5

LINK_SCHEMA = pa.schema(
    {"symbol": pa.string(), "root": pa.string(), "links": pa.int64()}
)


def find_comoving_groups(
    vectors: ReturnVectors, min_cosine: float = 0.5, block_size: int = 2048
) -> DataFrame:
    """Return each symbol with its group's smallest symbol, the group size and its own link count."""
    axis = vectors.axis

    def link_block_pair(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        return _link_blocks(key, table, axis, min_cosine)

    block_pairs = assign_block_pairs(vectors, min_cosine, block_size).groupBy(
        "low", "high"
    )
    links = materialize(
        block_pairs.applyInArrow(
            link_block_pair, "symbol string, root string, links bigint"
        )
    )
    edges = links.filter(col("symbol") != col("root")).select(
        col("symbol").alias("node"), "root"
    )
    roots = connected_components(edges).withColumnRenamed("node", "symbol")
    members = (
        vectors.rows.select("symbol")
        .unionByName(links.drop("root"), allowMissingColumns=True)
        .unionByName(roots, allowMissingColumns=True)
        .groupBy("symbol")
        .agg(
            coalesce(F.min("root"), col("symbol")).alias("group_symbol"),
            zeroifnull(F.sum("links")).alias("link_count"),
        )
    )
    group_sizes = members.groupBy("group_symbol").agg(count("*").alias("group_size"))
    return members.join(group_sizes, "group_symbol").select(
        "symbol", "group_symbol", "group_size", "link_count"
    )


def assign_block_pairs(
    vectors: ReturnVectors, min_cosine: float, block_size: int
) -> DataFrame:
    """Assign each vector a ``block`` and replicate it to every candidate pair (``low``, ``high``) with that block."""
    centroids = find_centres(vectors, max(1, ceil(vectors.symbol_count / block_size)))
    cells = index(vectors, centroids)
    max_angles = (
        np.add.outer(cells.radii, cells.radii) + np.arccos(min_cosine) + ANGLE_TOLERANCE
    )
    candidate_mask = vectors.rows.sparkSession.sparkContext.broadcast(
        centre_angles(centroids, vectors.axis) <= max_angles
    )
    block_counts = -(-np.array(cells.sizes) // block_size)
    block_offsets = np.cumsum(block_counts) - block_counts

    def add_candidate_blocks(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        cell_by_block = np.repeat(np.arange(len(block_counts)), block_counts)
        for batch in batches:
            candidates = [
                np.flatnonzero(
                    candidate_mask.value[cell_by_block[block]][cell_by_block]
                )
                for block in batch["block"].to_numpy()
            ]
            yield batch.append_column(
                "partners", pa.array(candidates, pa.list_(pa.int64()))
            )

    blocks = vectors.rows.sparkSession.range(int(block_counts.sum())).toDF("block")
    block_offset, block_count = (
        lit(values.tolist())[col("cell")] for values in (block_offsets, block_counts)
    )
    block_id = (block_offset + pmod(xxhash64("symbol"), block_count)).alias("block")
    return (
        cells.rows.select("symbol", "hours", "weights", block_id)
        .join(
            materialize(
                blocks.mapInArrow(
                    add_candidate_blocks, "block long, partners array<long>"
                )
            ),
            "block",
        )
        .select(
            "symbol", "hours", "weights", "block", explode("partners").alias("partner")
        )
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
    )


def _link_blocks(
    key: tuple, table: pa.Table, axis: np.ndarray, min_cosine: float
) -> pa.Table:
    """Return each linked symbol's link count and the smallest symbol in its component, within one block pair."""
    low, high = key
    left, right = (table.filter(pc.equal(table["block"], block)) for block in key)
    adjacency = compute_cosine_similarities(left, right, axis) >= min_cosine
    symbols = left["symbol"].to_pylist()
    if low == high:
        adjacency = np.triu(adjacency, 1)
    else:
        adjacency = np.pad(adjacency, [(0, right.num_rows), (left.num_rows, 0)])
        symbols += right["symbol"].to_pylist()
    adjacency = adjacency | adjacency.T

    degree = adjacency.sum(axis=1)
    rows, unvisited = [], degree > 0
    for root in sorted(np.flatnonzero(degree), key=symbols.__getitem__):
        frontier = [root] if unvisited[root] else []
        while len(frontier):
            unvisited[frontier] = False
            rows += [
                {"symbol": symbols[node], "root": symbols[root], "links": degree[node]}
                for node in frontier
            ]
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return pa.Table.from_pylist(rows, LINK_SCHEMA)

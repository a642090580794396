"""Find each symbol's approximate nearest neighbours using an inverted-file (IVF) index with calibrated recall.

Vectors are clustered into cells, and each symbol is compared only with the members of its nearest cells. The number
of cells to probe depends on how clustered the market is, so it is calibrated rather than configured: exact neighbours
are computed for a sample, and enough cells are probed to reach the target recall on it. Similarity scores are always
exact, and the same algorithm is used for any number of symbols.
"""

from __future__ import annotations

from functools import partial
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    percentile_approx,
    pmod,
    row_number,
    sequence,
    xxhash64,
    zeroifnull,
)

from tapeline.operators.cells import (
    ClusteredVectors,
    find_centres,
    index,
    assign_nearest_clusters,
    sample,
)
from tapeline.operators.return_vectors import (
    CHUNK_VECTORS,
    ReturnVectors,
    compute_cosine_similarities,
)
from tapeline.storage.scratch import materialize

CALIBRATION_SAMPLE_SIZE = 512

PEER_SCHEMA = "symbol string, peer string, similarity double"


def find_nearest_peers(
    vectors: ReturnVectors,
    peers: int = 5,
    recall: float = 0.97,
    cell_size: int | None = None,
) -> DataFrame:
    """Return ``peers`` rows per symbol with ``place``, ``peer`` and ``similarity``, targeting the given ``recall``.

    ``cell_size`` is the average number of symbols per cell and defaults to the square root of the symbol count.
    """
    search = partial(
        _search_cells, axis=vectors.axis, peers=peers, tile_size=CHUNK_VECTORS
    )
    symbol_count = max(vectors.symbol_count, 1)
    centroids = find_centres(
        vectors, ceil(symbol_count / (cell_size or sqrt(symbol_count)))
    )
    members = index(vectors, centroids)

    sampled = materialize(sample(vectors.rows, CALIBRATION_SAMPLE_SIZE, "calibration"))
    exact_peers = search(
        _assign_single_cell(sampled, CALIBRATION_SAMPLE_SIZE),
        _assign_single_cell(vectors.rows, symbol_count),
    )
    cell_ranks = assign_nearest_clusters(
        sampled, vectors.axis, centroids, len(centroids)
    )
    # Probing this many cells yields enough candidates even if they are the smallest cells.
    min_probe_count = (
        int(np.searchsorted(np.cumsum(sorted(members.sizes)), peers + 1)) + 1
    )
    probe_count = max(
        _estimate_probe_count(exact_peers, members.rows, cell_ranks, recall),
        min_probe_count,
    )
    return search(index(vectors, centroids, probe_count), members)


def _assign_single_cell(df: DataFrame, size: int) -> ClusteredVectors:
    return ClusteredVectors(df.withColumn("cell", lit(0)), [size], [np.pi])


def _estimate_probe_count(
    exact_peers: DataFrame, members: DataFrame, cell_ranks: DataFrame, recall: float
) -> int:
    """Estimate how many nearest cells must be probed to reach the target ``recall`` on the sampled symbols."""
    peer_cells = members.select(col("symbol").alias("peer"), "cell")
    peer_cell_ranks = exact_peers.join(peer_cells, "peer").join(
        cell_ranks, ["symbol", "cell"]
    )
    return (
        peer_cell_ranks.agg(zeroifnull(percentile_approx("depth", recall))).first()[0]
        + 1
    )


def _search_cells(
    queries: ClusteredVectors,
    members: ClusteredVectors,
    *,
    axis: np.ndarray,
    peers: int,
    tile_size: int,
) -> DataFrame:
    """Find each query's top peers among the members of its cells. Large cells are tiled on both sides to limit skew."""

    def count_tiles(side: ClusteredVectors) -> Column:
        return lit([max(1, ceil(size / tile_size)) for size in side.sizes])[col("cell")]

    def assign_tiles(
        side: ClusteredVectors,
        other: ClusteredVectors,
        part_column: str,
        other_part_column: str,
    ) -> DataFrame:
        return side.rows.select(
            "symbol",
            "hours",
            "weights",
            "cell",
            pmod(xxhash64("symbol"), count_tiles(side)).alias(part_column),
            explode(sequence(lit(0), count_tiles(other) - 1)).alias(other_part_column),
            lit(part_column == "query_part").alias("is_query"),
        )

    def search_tile(tile: pa.Table) -> pa.Table:
        return _find_top_k_peers(
            tile.filter(tile["is_query"]),
            tile.filter(pc.invert(tile["is_query"])),
            axis,
            peers,
        )

    candidates = (
        assign_tiles(queries, members, "query_part", "member_part")
        .unionByName(assign_tiles(members, queries, "member_part", "query_part"))
        .groupBy("cell", "query_part", "member_part")
        .applyInArrow(search_tile, PEER_SCHEMA)
    )
    rank = row_number().over(
        Window.partitionBy("symbol").orderBy(desc("similarity"), "peer")
    )
    return candidates.select(
        "symbol", rank.alias("place"), "peer", "similarity"
    ).filter(col("place") <= peers)


def _find_top_k_peers(
    queries: pa.Table, members: pa.Table, axis: np.ndarray, peers: int
) -> pa.Table:
    members = members.sort_by("symbol")
    similarities = compute_cosine_similarities(queries, members, axis)
    # Take one extra candidate, since self-matches are filtered out below.
    k = min(peers + 1, members.num_rows)
    query_indices = np.repeat(np.arange(queries.num_rows), k)
    member_indices = np.argpartition(-similarities, k - 1, axis=1)[:, :k].ravel()
    candidates = pa.table(
        {
            "symbol": queries["symbol"].take(query_indices),
            "peer": members["symbol"].take(member_indices),
            "similarity": similarities[query_indices, member_indices],
        }
    )
    return candidates.filter(pc.not_equal(candidates["symbol"], candidates["peer"]))

"""Cluster return vectors into cells so that similarity searches can prune distant cells.

Centroids are broadcast, so their size must not grow with the length of the history. Each centroid is therefore a
periodic vector that repeats every ``PERIOD`` hours of the axis, and only one period is stored. It is still a unit
vector over the full axis, so angles to and between centroids are exact.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, posexplode, xxhash64

from tapeline.operators.return_vectors import SparseEntries, ReturnVectors, chunks
from tapeline.storage.scratch import materialize

# Together these cap the centroid matrix at 32 MB. The number of vectors per cell is not limited.
PERIOD, MAX_CELLS = 1024, 4096
CLUSTERING_PASSES = 2


class ClusteredVectors(NamedTuple):
    """Vectors with their assigned ``cell``, plus each cell's size and radius (maximum angle from its centroid)."""

    rows: DataFrame
    sizes: list[int]
    radii: list[float]


def sample(df: DataFrame, count: int, salt: str) -> DataFrame:
    return df.orderBy(xxhash64("symbol", lit(salt))).limit(count)


def find_centres(vectors: ReturnVectors, num_cells: int) -> np.ndarray:
    """Fit up to ``num_cells`` centroids with a few iterations of spherical k-means, seeded from sampled vectors."""
    axis = vectors.axis
    seeds = sample(vectors.rows, min(num_cells, MAX_CELLS), "centres").withColumn(
        "cell", xxhash64("symbol")
    )
    centroids = _compute_centres(seeds, axis)
    for _ in range(CLUSTERING_PASSES):
        centroids = _compute_centres(
            assign_nearest_clusters(vectors.rows, axis, centroids, 1), axis
        )
    return centroids


def centre_angles(centroids: np.ndarray, axis: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(centroids * _axis_weights(axis) @ centroids.T, -1, 1))


def index(
    vectors: ReturnVectors, centroids: np.ndarray, num_nearest: int = 1
) -> ClusteredVectors:
    assigned = materialize(
        assign_nearest_clusters(vectors.rows, vectors.axis, centroids, num_nearest)
    )
    sizes = [0] * len(centroids)
    radii = [0.0] * len(centroids)
    for cell, size, radius in (
        assigned.groupBy("cell").agg(F.count("*"), F.max("angle")).collect()
    ):
        sizes[cell], radii[cell] = size, radius
    return ClusteredVectors(assigned, sizes, radii)


def assign_nearest_clusters(
    df: DataFrame, axis: np.ndarray, centroids: np.ndarray, num_nearest: int
) -> DataFrame:
    """Return a row for each vector's ``num_nearest`` cells, with ``cell``, ``depth`` (0-based rank) and ``angle``."""
    broadcast_centroids = df.sparkSession.sparkContext.broadcast(centroids)

    def rank_cells(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, entries in chunks(batches, axis):
            angles = np.arccos(
                np.clip(
                    _sum_over_periods(entries, axis) @ broadcast_centroids.value.T,
                    -1,
                    1,
                )
            )
            nearest = np.argsort(angles, axis=1, kind="stable")[:, :num_nearest]
            chunk = chunk.append_column(
                "cells", pa.array(list(nearest), pa.list_(pa.int32()))
            )
            yield chunk.append_column(
                "angles", pa.array(list(np.take_along_axis(angles, nearest, 1)))
            )

    ranked = df.mapInArrow(
        rank_cells, f"{df.schema.toDDL()}, cells array<int>, angles array<double>"
    )
    exploded = ranked.select(
        *df.columns, "angles", posexplode("cells").alias("depth", "cell")
    )
    return exploded.withColumn("angle", col("angles")[col("depth")]).drop("angles")


def _axis_weights(axis: np.ndarray) -> np.ndarray:
    """Count the hours of the axis that map to each stored centroid component."""
    return np.bincount(np.arange(len(axis)) % PERIOD, minlength=1)


def _sum_over_periods(entries: SparseEntries, axis: np.ndarray) -> np.ndarray:
    """Sum each vector across periods, so its dot product with a stored centroid equals that with the full centroid."""
    width = len(_axis_weights(axis))
    flat_indices = entries.rows * width + entries.columns % PERIOD
    return np.bincount(flat_indices, entries.weights, entries.count * width).reshape(
        -1, width
    )


def _compute_centres(assigned: DataFrame, axis: np.ndarray) -> np.ndarray:
    """Compute a unit-length centroid for each ``cell``. Always returns at least one centroid."""

    def sum_by_cell(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, entries in chunks(batches, axis):
            cells, cell_indices = np.unique(
                chunk["cell"].to_numpy().astype(np.int64), return_inverse=True
            )
            sums = _sum_over_periods(
                entries._replace(count=len(cells), rows=cell_indices[entries.rows]),
                axis,
            )
            rows, cols = np.nonzero(sums)
            yield pa.record_batch(
                {"cell": cells[rows], "place": cols, "total": sums[rows, cols]}
            )

    partial_sums = assigned.select("cell", "hours", "weights").mapInArrow(
        sum_by_cell, "cell long, place long, total double"
    )
    cells, cols, totals = (
        column.to_numpy()
        for column in partial_sums.groupBy("cell", "place").sum("total").toArrow()
    )
    unique_cells, rows = np.unique(cells, return_inverse=True)
    centroids = np.zeros((len(unique_cells), len(_axis_weights(axis))))
    centroids[rows, cols] = totals
    centroids = (
        centroids[centroids.any(axis=1)]
        if centroids.any()
        else np.ones((1, centroids.shape[1]))
    )
    return (
        centroids / np.sqrt(centroids**2 @ np.maximum(_axis_weights(axis), 1))[:, None]
    )

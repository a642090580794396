"""L2-normalized vectors of hourly log returns per symbol, so that a dot product gives the cosine similarity."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count_if,
    lag,
    log,
    posexplode,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    unix_seconds,
)

from tapeline.operators.bars import ONE_HOUR, build_close_bars
from tapeline.operators.trend import symbol_window_spec
from tapeline.storage.scratch import materialize

# Maximum dimensions of a dense matrix block, which bound its memory use regardless of history length.
CHUNK_VECTORS, CHUNK_HOURS = 2048, 2048


class ReturnVectors(NamedTuple):
    """Sparse return vectors. ``rows`` holds each ``symbol`` with its non-zero entries as ``hours`` and ``weights``.

    ``axis`` lists the distinct hours. Its size is bounded by the date range: four bytes per hour, regardless of the
    number of ticks.
    """

    rows: DataFrame
    axis: np.ndarray
    symbol_count: int


class SparseEntries(NamedTuple):
    """Non-zero entries of ``count`` vectors in coordinate (COO) format. ``columns`` are indices into the axis."""

    count: int
    rows: np.ndarray
    columns: np.ndarray
    weights: np.ndarray

    def stretches(self) -> set[int]:
        """Return the start index of each non-empty block of ``CHUNK_HOURS`` columns."""
        return set(
            (
                np.flatnonzero(np.bincount(self.columns // CHUNK_HOURS)) * CHUNK_HOURS
            ).tolist()
        )

    def dense(self, block_start: int, num_hours: int) -> np.ndarray:
        """Return the column block at ``block_start`` as a dense matrix. ``num_hours`` is the full axis length."""
        matrix = np.zeros((self.count, min(CHUNK_HOURS, num_hours - block_start)))
        in_block = (self.columns >= block_start) & (
            self.columns < block_start + CHUNK_HOURS
        )
        matrix[self.rows[in_block], self.columns[in_block] - block_start] = (
            self.weights[in_block]
        )
        return matrix


def build_return_vectors(ticks: DataFrame, min_returns: int = 20) -> ReturnVectors:
    """Build a vector for each symbol with at least ``min_returns`` non-zero returns. Prices must be positive."""
    log_return = log(col("close_price") / lag("close_price").over(symbol_window_spec()))
    hour = (unix_seconds("window_start") / 3600).cast("int")
    vectors = materialize(
        build_close_bars(ticks, ONE_HOUR)
        .select("symbol", hour.alias("hour"), log_return.alias("change"))
        .filter(col("change") != 0)
        .groupBy("symbol")
        .agg(
            sort_array(collect_list(struct("hour", "change"))).alias("entries"),
            sqrt(F.sum(col("change") * col("change"))).alias("norm"),
        )
        .filter(size("entries") >= min_returns)
        .select(
            "symbol",
            col("entries.hour").alias("hours"),
            transform("entries.change", lambda value: value / col("norm")).alias(
                "weights"
            ),
        )
    )
    entries = vectors.select(posexplode("hours").alias("place", "hour"))
    hours, symbol_count = entries.agg(
        collect_set("hour"), count_if(col("place") == 0)
    ).first()
    return ReturnVectors(
        vectors, np.sort(np.array(hours, dtype=np.int32)), symbol_count
    )


def to_sparse_entries(
    vectors: pa.Table | pa.RecordBatch, axis: np.ndarray
) -> SparseEntries:
    rows = np.repeat(
        np.arange(vectors.num_rows), pc.list_value_length(vectors["hours"]).to_numpy()
    )
    columns = np.searchsorted(axis, pc.list_flatten(vectors["hours"]).to_numpy())
    return SparseEntries(
        vectors.num_rows, rows, columns, pc.list_flatten(vectors["weights"]).to_numpy()
    )


def chunks(
    batches: Iterable[pa.RecordBatch], axis: np.ndarray
) -> Iterator[tuple[pa.RecordBatch, SparseEntries]]:
    """Yield a partition's vectors in chunks of at most ``CHUNK_VECTORS``, each with its sparse entries."""
    for batch in batches:
        for start in range(0, batch.num_rows, CHUNK_VECTORS):
            chunk = batch.slice(start, CHUNK_VECTORS)
            yield chunk, to_sparse_entries(chunk, axis)


def compute_cosine_similarities(
    left: pa.Table, right: pa.Table, axis: np.ndarray
) -> np.ndarray:
    """Compute pairwise cosine similarities between two bounded sets of vectors, one column block at a time."""
    entries = to_sparse_entries(left, axis), to_sparse_entries(right, axis)
    similarities = np.zeros((left.num_rows, right.num_rows))
    for block_start in sorted(entries[0].stretches() & entries[1].stretches()):
        similarities += (
            entries[0].dense(block_start, len(axis))
            @ entries[1].dense(block_start, len(axis)).T
        )
    return similarities

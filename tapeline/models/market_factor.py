"""Estimate the market factor as the leading singular vector of the symbols' return vectors."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, when

from tapeline.operators.return_vectors import CHUNK_HOURS, ReturnVectors, chunks
from tapeline.storage.scratch import materialize


def fit_market_factor(
    vectors: ReturnVectors,
    width: int = 64,
    tolerance: float = 1e-12,
    max_iterations: int = 200,
) -> np.ndarray:
    """Find the unit vector over ``vectors.axis`` that maximizes the sum of squared cosines, by subspace iteration.

    Each iteration scans the symbols to multiply ``width`` basis vectors by the Gram matrix, without materializing it.
    With at most ``width`` hours the basis spans the whole space and the first iteration is exact. The basis is
    broadcast, and its size depends only on the time range: 4.5 MB per year of 24-hour trading, regardless of the
    number of symbols or ticks.
    """
    num_hours = len(vectors.axis)
    if not num_hours:
        return np.zeros(0)
    product = np.random.default_rng(0).standard_normal(
        (num_hours, min(num_hours, width))
    )
    for _ in range(max_iterations):
        basis = np.linalg.qr(product)[0]
        product = _multiply_by_gram_matrix(vectors, basis)
        eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ product)
        factor = basis @ eigenvectors[:, -1]
        if (
            np.linalg.norm(product @ eigenvectors[:, -1] - eigenvalues[-1] * factor)
            <= tolerance * eigenvalues[-1]
        ):
            return factor
    raise RuntimeError(f"the market factor did not settle in {max_iterations} passes")


def factor_loadings(vectors: ReturnVectors, factor: np.ndarray) -> DataFrame:
    """Return each symbol's ``loading``, its cosine similarity with the factor.

    The sign is chosen so that the loadings have a non-negative sum. ``explained_share`` is their mean square.
    """
    axis = vectors.axis

    def project(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, (count, rows, columns, weights) in chunks(batches, axis):
            counts = np.bincount(rows, minlength=count)
            products = np.bincount(rows, weights * factor[columns], count)
            yield pa.record_batch(
                {"symbol": chunk["symbol"], "return_count": counts, "cosine": products}
            )

    cosines = materialize(
        vectors.rows.mapInArrow(
            project, "symbol string, return_count bigint, cosine double"
        )
    )
    sign = cosines.select(when(F.sum("cosine") < 0, -1.0).otherwise(1.0)).scalar()
    explained_share = cosines.select(avg(col("cosine") * col("cosine"))).scalar()
    return cosines.select(
        "symbol",
        "return_count",
        (col("cosine") * sign).alias("loading"),
        explained_share.alias("explained_share"),
    )


def _multiply_by_gram_matrix(vectors: ReturnVectors, basis: np.ndarray) -> np.ndarray:
    axis = vectors.axis
    broadcast_basis = vectors.rows.sparkSession.sparkContext.broadcast(basis)

    def multiply_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        local_basis = broadcast_basis.value
        total = np.zeros_like(broadcast_basis.value)
        for _, entries in chunks(batches, axis):
            block_starts = sorted(entries.stretches())
            projections = sum(
                entries.dense(start, len(axis))
                @ local_basis[start : start + CHUNK_HOURS]
                for start in block_starts
            )
            for start in block_starts:
                total[start : start + CHUNK_HOURS] += (
                    entries.dense(start, len(axis)).T @ projections
                )
        yield pa.record_batch({"entry": np.arange(total.size), "value": total.ravel()})

    partial_products = vectors.rows.mapInArrow(
        multiply_partition, "entry bigint, value double"
    )
    sums = (
        partial_products.groupBy("entry").agg(F.sum("value").alias("value")).toArrow()
    )
    broadcast_basis.destroy()
    return sums.sort_by("entry")["value"].to_numpy().reshape(basis.shape)

"""Fit the EMA smoothing factor that minimizes each symbol's one-step-ahead forecast error.

The error can have several local minima, so a grid search evaluates all factors in a single scan. The grid resolution
is sufficient: the error ``E`` of factor ``a`` satisfies ``|E''| <= 6 E / a**2``, so a factor within 1.5% of the
optimum has an error within 0.07% of the minimum.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tapeline.operators.ema import partition_and_sort_series, smoothing_factor
from tapeline.operators.trend import DEFAULT_SPANS

FACTOR_GRID = np.geomspace(0.01, 1.0, 160)
# Series are buffered and fitted as one batch once either limit is reached.
GROUP_SYMBOLS, GROUP_BARS = 256, 2**22
FIT_SCHEMA = "symbol string, bar_count bigint, alpha double, fitted_error double, default_error double, moves boolean"


def fit_smoothing(
    bars: DataFrame, default_span: int = DEFAULT_SPANS.fast, min_bars: int = 20
) -> DataFrame:
    """Return each symbol's best smoothing factor, its mean squared error, and the error for ``default_span``.

    Symbols with a constant price or fewer than ``min_bars`` bars are excluded.
    """
    series = partition_and_sort_series(
        bars.select("symbol", "window_start", "close_price")
    )
    factors = np.append(FACTOR_GRID, smoothing_factor(default_span))
    fits = series.mapInArrow(partial(_fit_partition, factors=factors), FIT_SCHEMA)
    return fits.filter(col("moves") & (col("bar_count") >= min_bars)).drop("moves")


def _fit_partition(
    batches: Iterable[pa.RecordBatch], factors: np.ndarray
) -> Iterator[pa.RecordBatch]:
    buffer, bar_count = {}, 0
    for symbol, chunks in groupby(
        _iter_series_chunks(batches), key=lambda chunk: chunk[0]
    ):
        buffer[symbol] = np.concatenate([closes for _, closes in chunks])
        bar_count += len(buffer[symbol])
        if len(buffer) == GROUP_SYMBOLS or bar_count >= GROUP_BARS:
            yield _fit_vectorized(buffer, factors)
            buffer, bar_count = {}, 0
    if buffer:
        yield _fit_vectorized(buffer, factors)


def _iter_series_chunks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, np.ndarray]]:
    for batch in batches:
        is_first_bar = batch["bar_no"].to_numpy() == 1
        closes = batch["close_price"].to_numpy()
        for start, end in pairwise(
            sorted({0, *np.flatnonzero(is_first_bar).tolist(), batch.num_rows})
        ):
            yield batch["symbol"][start].as_py(), closes[start:end]


def _fit_vectorized(
    series: dict[str, np.ndarray], factors: np.ndarray
) -> pa.RecordBatch:
    """Fit all series in one vectorized pass. Sorting by descending length keeps the active series in a prefix."""
    symbols = sorted(series, key=lambda symbol: -len(series[symbol]))
    lengths = np.array([len(series[name]) for name in symbols])
    closes = np.concatenate([*map(series.get, symbols)])
    offsets = np.cumsum(lengths) - lengths
    emas = np.repeat(closes[offsets, None], len(factors), axis=1)
    errors, decay = np.zeros_like(emas), 1 - factors
    for step, num_active in enumerate(
        np.searchsorted(-lengths, -np.arange(1, lengths[0])), 1
    ):
        close = closes[offsets[:num_active] + step, None]
        errors[:num_active] += np.square(close - emas[:num_active])
        emas[:num_active] = factors * close + decay * emas[:num_active]
    errors /= np.maximum(lengths - 1, 1)[:, None]
    return pa.record_batch(
        {
            "symbol": symbols,
            "bar_count": lengths,
            "alpha": factors[errors[:, :-1].argmin(axis=1)],
            "fitted_error": errors[:, :-1].min(axis=1),
            "default_error": errors[:, -1],
            "moves": np.minimum.reduceat(closes, offsets)
            < np.maximum.reduceat(closes, offsets),
        }
    )

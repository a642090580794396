"""Compute exponential moving averages (EMAs) over each symbol's bars.

An EMA is seeded with a symbol's first price and updated as ``a * close + (1 - a) * previous``, with
``a = 2 / (span + 1)``. Signals are sensitive to floating-point rounding (even a flat price can produce a crossover),
so the formula is evaluated sequentially, exactly as written. Window functions cannot express a recurrence, and
closed forms round differently.

Spark shuffles and sorts the bars. Python then processes one Arrow batch at a time and keeps a single row of state
between batches, so memory use does not depend on the length of a symbol's history.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import row_number
from pyspark.sql.types import DoubleType, StructField, StructType


def smoothing_factor(span: int) -> float:
    return 2 / (span + 1)


def ema_name(span: int) -> str:
    return f"ema_{span}"


def previous_name(span: int) -> str:
    return f"previous_ema_{span}"


def partition_and_sort_series(
    bars: DataFrame, keys: Sequence[str] = ("symbol",)
) -> DataFrame:
    """Co-locate each series' bars in one partition, contiguous and sorted by time, and add a 1-based ``bar_no``.

    The window function guarantees the partitioning. The optimizer may remove a plain ``repartition`` that looks
    redundant, which would allow adaptive query execution to split a series across partitions.
    """
    bar_no = row_number().over(Window.partitionBy(*keys).orderBy("window_start"))
    return bars.withColumn("bar_no", bar_no.cast("bigint")).sortWithinPartitions(
        *keys, "window_start"
    )


def with_emas(
    bars: DataFrame,
    spans: Sequence[int],
    seeds: Sequence[str] | None = None,
    keys: Sequence[str] = ("symbol",),
) -> DataFrame:
    """Add ``ema_<span>`` and ``previous_ema_<span>`` for each span, plus ``bar_no`` (1-based) and ``previous_close``.

    ``bars`` must have ``window_start``, ``close_price`` and non-null ``keys`` that identify each series. All other
    columns are serialized through Python, so drop unused ones first. ``seeds`` names one column per span, whose value
    on a series' first bar initializes the EMA; it defaults to the close. The ``previous_*`` columns are null on a
    series' first bar and let downstream steps avoid a window function and its shuffle.
    """
    if min(spans) < 1 or len(set(spans)) < len(spans):
        raise ValueError("spans must be distinct and at least 1")
    new_columns = [
        "previous_close",
        *(name_fn(span) for span in spans for name_fn in (ema_name, previous_name)),
    ]
    series = partition_and_sort_series(bars, keys)
    schema = StructType(
        [
            *series.schema.fields,
            *(StructField(name, DoubleType()) for name in new_columns),
        ]
    )
    seed_by_span = dict(zip(spans, seeds or ["close_price"] * len(spans), strict=True))
    return series.mapInArrow(partial(scan_averages, seeds=seed_by_span), schema)


def scan_averages(
    batches: Iterable[pa.RecordBatch], seeds: dict[int, str]
) -> Iterator[pa.RecordBatch]:
    """Compute the EMA and lag columns of :func:`with_emas` for one sorted partition."""
    last_close = np.nan
    last_ema = dict.fromkeys(seeds, np.nan)
    for batch in batches:
        start_mask = batch["bar_no"].to_numpy() == 1
        close = batch["close_price"].to_numpy(zero_copy_only=False)
        new_columns = {"previous_close": _lag_values(close, last_close, start_mask)}
        for span, seed in seeds.items():
            alpha = smoothing_factor(span)
            inputs = np.where(
                start_mask, batch[seed].to_numpy(zero_copy_only=False), alpha * close
            )
            emas = _apply_ema_recurrence(inputs, start_mask, 1 - alpha, last_ema[span])
            new_columns[ema_name(span)] = pa.array(emas)
            new_columns[previous_name(span)] = _lag_values(
                emas, last_ema[span], start_mask
            )
            last_ema[span] = float(emas[-1])
        last_close = close[-1]
        yield pa.record_batch(
            [*batch.columns, *new_columns.values()],
            names=[*batch.schema.names, *new_columns],
        )


def continue_ema(
    closes: np.ndarray, span: int, previous_ema: float | None
) -> np.ndarray:
    """Return one symbol's EMA after each new close. If ``previous_ema`` is None, seed it with the first close."""
    alpha = smoothing_factor(span)
    start_mask = (np.arange(len(closes)) == 0) & (previous_ema is None)
    return _apply_ema_recurrence(
        np.where(start_mask, closes, alpha * closes),
        start_mask,
        1 - alpha,
        previous_ema,
    )


def _apply_ema_recurrence(
    inputs: np.ndarray, start_mask: np.ndarray, decay: float, ema: float
) -> np.ndarray:
    steps = zip(inputs.tolist(), start_mask.tolist())
    return np.array(
        [
            (ema := value if is_start else value + decay * ema)
            for value, is_start in steps
        ]
    )


def _lag_values(
    values: np.ndarray, previous_value: float, start_mask: np.ndarray
) -> pa.Array:
    return pa.array(np.concatenate([[previous_value], values[:-1]]), mask=start_mask)

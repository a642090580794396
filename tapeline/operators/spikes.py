"""Detect price spikes: outliers relative to the rolling median of a symbol's preceding ticks."""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_list,
    get,
    lit,
    max_by,
    size,
    when,
)

from tapeline.operators.bars import FIVE_MINUTES, Windows
from tapeline.operators.signal_reports import diff_advice
from tapeline.storage.scratch import materialize

TICK_COLUMNS = ["seq", "symbol", "event_time", "last_price"]
SCAN_SCHEMA = "seq bigint, symbol string, event_time timestamp, last_price double, reference_price double, role string"


def find_spikes(
    ticks: DataFrame,
    lookback: int = 9,
    tolerance: float = 0.2,
    slices: int | None = None,
) -> DataFrame:
    """Return the usable ticks whose relative deviation from their ``reference_price`` exceeds ``tolerance``.

    The reference price is the median of the preceding ``lookback`` ticks in trade order. Ticks with fewer
    predecessors are skipped.

    A window partitioned by symbol would send a hot symbol to one task. Instead, the ticks are range-partitioned and
    each sorted partition is scanned independently. Only the few ticks at partition boundaries are shuffled again, to
    check those whose lookback extends into another partition.
    """
    sort_cols = ["symbol", "event_time", "seq"]
    partitioned = ticks.select(*TICK_COLUMNS).repartitionByRange(
        *([slices] if slices else []), *sort_cols
    )
    scan = partial(scan_slice, lookback=lookback, tolerance=tolerance)
    scanned = materialize(
        partitioned.sortWithinPartitions(*sort_cols).mapInArrow(scan, SCAN_SCHEMA)
    )

    lookback_window = (
        Window.partitionBy("symbol")
        .orderBy("event_time", "seq")
        .rowsBetween(-lookback, -1)
    )
    prices = array_sort(collect_list("last_price").over(lookback_window))
    low = get(prices, (lookback - 1) // 2)
    high = get(prices, lookback // 2)
    median = when(size(prices) == lookback, low if lookback % 2 else (low + high) / 2)
    boundary_spikes = (
        scanned.filter(col("role") != "spike")
        .withColumn("reference_price", median)
        .filter(col("role") == "head")
        .filter(
            F.abs(col("last_price") - col("reference_price"))
            > tolerance * F.abs("reference_price")
        )
    )
    return (
        scanned.filter(col("role") == "spike").unionByName(boundary_spikes).drop("role")
    )


def diff_advice_without_spikes(
    ticks: DataFrame, window_config: Windows = FIVE_MINUTES
) -> DataFrame:
    """Return ``raw_advice``, ``clean_advice`` and ``correction`` for windows where spike removal changes the signal."""
    spikes = find_spikes(ticks).select("seq", lit(True).alias("is_spike"))
    bars = (
        ticks.join(materialize(spikes), "seq", "left")
        .withColumn("window_start", window_config.start("event_time"))
        .groupBy("symbol", "window_start")
        .agg(
            max_by("last_price", "seq").alias("raw_price"),
            max_by("last_price", when(col("is_spike").isNull(), col("seq"))).alias(
                "clean_price"
            ),
        )
    )
    return diff_advice(bars, "raw", "clean")


def scan_slice(
    batches: Iterable[pa.RecordBatch], lookback: int, tolerance: float
) -> Iterator[pa.RecordBatch]:
    """Yield a sorted partition's spikes, first ``lookback`` ticks (role ``head``) and last ticks (role ``tail``)."""
    lookback_buffer, row_count = None, 0
    for batch in batches:
        if row_count < lookback:
            yield _with_role(batch.slice(0, lookback - row_count), "head")
        row_count += batch.num_rows
        ticks = (
            batch
            if lookback_buffer is None
            else pa.concat_batches([lookback_buffer, batch])
        )
        if ticks.num_rows > lookback:
            prices = ticks["last_price"].to_numpy()
            symbols = ticks["symbol"]
            medians = np.median(
                np.lib.stride_tricks.sliding_window_view(prices[:-1], lookback), axis=1
            )
            has_full_lookback = pc.equal(
                symbols[lookback:], symbols[:-lookback]
            ).to_numpy(zero_copy_only=False)
            is_spike = has_full_lookback & (
                np.abs(prices[lookback:] - medians) > tolerance * np.abs(medians)
            )
            yield _with_role(
                ticks.slice(lookback).filter(is_spike), "spike", medians[is_spike]
            )
        lookback_buffer = ticks[-lookback:]
    if row_count > lookback:
        yield _with_role(lookback_buffer[lookback - row_count :], "tail")


def _with_role(
    ticks: pa.RecordBatch, role: str, medians: np.ndarray | None = None
) -> pa.RecordBatch:
    reference_prices = (
        pa.nulls(ticks.num_rows, pa.float64()) if medians is None else pa.array(medians)
    )
    return ticks.append_column("reference_price", reference_prices).append_column(
        "role", pa.repeat(role, ticks.num_rows)
    )

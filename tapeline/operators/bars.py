"""Aggregate ticks into price bars, one per symbol and time window.

Bars use partial (map-side) aggregation to limit skew: after the shuffle, a symbol with a third of all ticks costs no
more than any other active symbol. The output has at most one row per symbol and window regardless of tick volume,
which makes per-symbol sorting safe downstream.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta
from decimal import Decimal
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    count,
    explode,
    expr,
    lit,
    max_by,
    min_by,
    unix_micros,
    xxhash64,
)

from tapeline.functions.times import HOUR, MINUTE, add_time, floor_time
from tapeline.functions.values import as_column

BAR_MEASURES_SCHEMA = (
    "first_price double, close_price double, low_price double, high_price double, tick_count bigint, "
    "first_seq bigint, last_seq bigint"
)
# Target number of partial bars per task when merging into sliding windows.
PARTS_PER_TASK = 500_000


@dataclass(frozen=True)
class Windows:
    """Epoch-aligned, half-open ``[start, end)`` time windows. Windows are tumbling if ``slide`` is not set."""

    size: timedelta
    slide: timedelta | None = None

    def __post_init__(self) -> None:
        if not timedelta(0) < self.step <= self.size or self.size % self.step:
            raise ValueError("a window's size must be a positive multiple of its slide")

    @property
    def step(self) -> timedelta:
        return self.size if self.slide is None else self.slide

    @property
    def overlap(self) -> int:
        """The number of windows that contain any given timestamp."""
        return self.size // self.step

    def starts(self, time: Column | str) -> Column:
        """Return the start times of all windows containing ``time``, in ascending order."""
        latest_start = floor_time(time, self.step)
        return array(
            *(
                add_time(latest_start, -offset * self.step)
                for offset in reversed(range(self.overlap))
            )
        )

    def start(self, time: Column | str) -> Column:
        """Return the start of the window containing ``time``. Sliding windows explode into one row per window."""
        return (
            floor_time(time, self.step)
            if self.overlap == 1
            else explode(self.starts(time))
        )

    def end(self, start: Column | str = "window_start") -> Column:
        return add_time(start, self.size)


ONE_MINUTE = Windows(MINUTE)
FIVE_MINUTES = Windows(5 * MINUTE)
FIVE_MINUTES_SLIDING = Windows(5 * MINUTE, slide=MINUTE)
ONE_HOUR = Windows(HOUR)


def tick_aggregates(order: Column | str = "seq") -> list[Column]:
    """Return the aggregate expressions that build a bar from ticks. Catalyst prunes any that a query does not use."""
    return [
        min_by("last_price", order).alias("first_price"),
        max_by("last_price", order).alias("close_price"),
        F.min("last_price").alias("low_price"),
        F.max("last_price").alias("high_price"),
        count("*").alias("tick_count"),
        F.min(order).alias("first_seq"),
        F.max(order).alias("last_seq"),
    ]


def ticks_to_partial_bars(
    ticks: DataFrame, windows: Windows, *extra_cols: Column | str
) -> DataFrame:
    """Convert each tick to one partial bar per window, so a single aggregation can merge ticks into stored bars."""
    price_exprs = [
        f"last_price AS {name}_price" for name in ("first", "close", "low", "high")
    ]
    measures = map(
        expr, [*price_exprs, "1L AS tick_count", "seq AS first_seq", "seq AS last_seq"]
    )
    return ticks.select(
        "symbol",
        windows.start("event_time").alias("window_start"),
        *measures,
        *extra_cols,
    )


def bar_merge_aggregates() -> list[Column]:
    """Return the aggregate expressions that merge partial or shorter bars into one, regardless of input order."""
    return [
        min_by("first_price", "first_seq").alias("first_price"),
        max_by("close_price", "last_seq").alias("close_price"),
        F.min("low_price").alias("low_price"),
        F.max("high_price").alias("high_price"),
        F.sum("tick_count").alias("tick_count"),
        F.min("first_seq").alias("first_seq"),
        F.max("last_seq").alias("last_seq"),
    ]


def merge_panes(
    panes: DataFrame,
    window_start: Column,
    closing: Sequence[str] = (),
    *,
    parts: int = 0,
) -> DataFrame:
    """Merge partial bars into their windows, shuffling them before they are exploded.

    Spark sizes partitions by shuffle volume and does not account for a later explode. When ``window_start`` explodes
    the panes, ``parts`` is the estimated row count after the explode and determines the number of partitions. The
    output is partitioned by symbol, so sorting each symbol's bars needs no further shuffle.
    """
    if parts > PARTS_PER_TASK:
        default_parallelism = panes.sparkSession.sparkContext.defaultParallelism
        partitioned_df = panes.repartition(
            max(ceil(parts / PARTS_PER_TASK), default_parallelism), "symbol"
        )
    else:
        partitioned_df = panes.repartition("symbol")
    return (
        partitioned_df.withColumn("window_start", window_start)
        .groupBy("symbol", "window_start")
        .agg(
            *bar_merge_aggregates(),
            *(max_by(name, "last_seq").alias(name) for name in closing),
        )
    )


def trade_order(arrival_order: Column | str = "seq") -> Column:
    """Return a sort key that orders ticks by event time, breaking ties by arrival order.

    Both are packed into one decimal: a fixed-width key allows hash aggregation, whereas a struct would force a sort.
    """
    return unix_micros("event_time").cast("decimal(19, 0)") * lit(
        Decimal(2**64)
    ) + as_column(arrival_order)


def build_bars(
    ticks: DataFrame,
    windows: Windows = FIVE_MINUTES,
    *,
    order: Column | str = "seq",
    closing: Sequence[str] = (),
) -> DataFrame:
    """Build one bar per ``symbol`` and non-empty ``event_time`` window.

    ``order`` is the sort key that determines the first and closing prices; it defaults to arrival order.
    ``closing`` lists low-cardinality columns, such as the security type, to take from the closing tick.
    For sliding windows, this call eagerly scans the ticks once to estimate the number of partitions needed.
    """
    # Ticks go through a single hash aggregation into panes one step long. Exploding panes into sliding windows and
    # aggregating string columns (which would force a sort) are deferred until ticks are reduced to partial bars.
    pane = floor_time("event_time", windows.step).alias("window_start")
    bars = ticks.groupBy("symbol", pane, *closing).agg(*tick_aggregates(order))
    if closing or windows.overlap > 1:
        estimated_rows = (
            windows.overlap * _approx_distinct_count(ticks, "symbol", pane, *closing)
            if windows.overlap > 1
            else 0
        )
        bars = merge_panes(
            bars, windows.start("window_start"), closing, parts=estimated_rows
        )
    return bars.withColumn("window_end", windows.end())


def build_close_bars(
    ticks: DataFrame, windows: Windows = FIVE_MINUTES, *, order: Column | str = "seq"
) -> DataFrame:
    """Build bars with only ``symbol``, ``window_start``, ``window_end`` and ``close_price``."""
    return build_bars(ticks, windows, order=order).select(
        "symbol", "window_start", "window_end", "close_price"
    )


def _approx_distinct_count(rows: DataFrame, *keys: Column | str) -> int:
    return rows.select(approx_count_distinct(xxhash64(*keys))).first()[0]

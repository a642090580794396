"""Detect late ticks using a watermark that is evaluated per tick, in arrival order.

The watermark is the maximum event time seen so far across all symbols, minus a delay. A window closes when the
watermark reaches its end, and a tick that arrives for a closed window is late. Spark's built-in watermark advances
only between micro-batches, so the rows it drops depend on batch boundaries; this rule is independent of batching.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    inline,
    lit,
    max_by,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    zeroifnull,
)

from tapeline.functions.times import SECOND, add_time, floor_time, micros
from tapeline.operators.bars import FIVE_MINUTES, Windows
from tapeline.operators.running import with_preceding_max
from tapeline.operators.signal_reports import diff_advice
from tapeline.operators.trend import DEFAULT_SPANS, Spans
from tapeline.storage.scratch import materialize

DEFAULT_WATERMARK_DELAY = 10 * SECOND


def find_late_ticks(
    ticks: DataFrame,
    windows: Windows = FIVE_MINUTES,
    delay: timedelta = DEFAULT_WATERMARK_DELAY,
) -> DataFrame:
    """Return the late ticks, each with its ``window_end`` and the ``watermark`` at the time it arrived."""
    with_max_time = with_preceding_max(
        ticks, "latest_seen", unix_micros("event_time"), position="seq"
    )
    watermark = timestamp_micros(col("latest_seen") - micros(delay))
    return (
        with_max_time.withColumn("window_start", windows.start("event_time"))
        .select(
            *ticks.columns,
            windows.end().alias("window_end"),
            watermark.alias("watermark"),
        )
        .filter(col("window_end") <= col("watermark"))
    )


def filter_on_time_ticks(
    ticks: DataFrame,
    windows: Windows = FIVE_MINUTES,
    delay: timedelta = DEFAULT_WATERMARK_DELAY,
) -> DataFrame:
    """Return the ticks a live job would keep, with one row per ``window_start`` that was still open on arrival."""
    return (
        _join_window_close_seqs(ticks, windows, {"closing_seq": delay})
        .filter(arrived_before_close("closing_seq"))
        .drop("closing_seq")
    )


def compute_window_close_seqs(
    ticks: DataFrame,
    windows: Windows,
    delays: dict[str, timedelta],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Return the ``seq`` of the tick that closes each non-empty window, or null if the window is still open.

    The result has one column per named delay and one row per window regardless of tick volume, so joining it
    determines lateness without sorting the ticks. Each combination of ``keys`` has its own watermark.
    """
    # Pre-aggregate: ticks between the same window boundaries and deadlines are equivalent except for their seq.
    offsets = sorted(
        {timedelta(0), *(delay % windows.step for delay in delays.values())}
    )
    buckets = ticks.groupBy(
        *keys,
        *(
            floor_time(add_time("event_time", -offset), windows.step)
            for offset in offsets
        ),
    ).agg(F.min("seq").alias("seq"), F.max("event_time").alias("event_time"))

    def make_event(time: Column, seq: Column, delay_name: str | None) -> Column:
        return struct(
            time.alias("time"),
            seq.alias("seq"),
            lit(delay_name).cast("string").alias("deadline"),
        )

    null_seq = lit(None).cast("bigint")
    deadlines = [
        make_event(add_time(windows.end(), delay), null_seq, name)
        for name, delay in delays.items()
    ]
    events = buckets.select(
        *keys, "seq", "event_time", windows.start("event_time").alias("window_start")
    ).select(
        *keys,
        "window_start",
        inline(array(make_event(col("event_time"), col("seq"), None), *deadlines)),
    )
    # In descending time order, the running minimum of seq is the first tick to arrive with an event time at or after
    # each deadline. With only a few rows per window, the time range bounds the row count, so one task can sort them.
    first_arrival = F.min("seq").over(Window.partitionBy(*keys).orderBy(desc("time")))
    return materialize(
        events.withColumn("closing_seq", first_arrival)
        .groupBy(*keys, "window_start")
        .agg(
            *(
                F.min(when(col("deadline") == name, col("closing_seq"))).alias(name)
                for name in delays
            )
        )
    )


def arrived_before_close(close_seq_column: str) -> Column:
    """Check whether a tick arrived while its window was open, given a column from :func:`compute_window_close_seqs`."""
    return col(close_seq_column).isNull() | (col("seq") < col(close_seq_column))


def compute_delay_losses(
    ticks: DataFrame, delays: Sequence[timedelta], windows: Windows = FIVE_MINUTES
) -> DataFrame:
    """Count the late ticks, affected bars, lost bars and changed closes for each candidate watermark delay.

    All candidates share one aggregation of the ticks.
    """
    named_delays = {f"closing_{i}": delay for i, delay in enumerate(delays)}
    bars = _build_bars_by_delay(ticks, windows, named_delays)

    def build_loss_metrics(name: str, delay: timedelta) -> Column:
        on_time_count = col(f"{name}_count")
        return struct(
            lit(delay // SECOND).alias("delay_seconds"),
            zeroifnull(F.sum("tick_count")).alias("tick_count"),
            zeroifnull(F.sum(col("tick_count") - on_time_count)).alias("late_count"),
            count_if(on_time_count < col("tick_count")).alias("bars_touched"),
            count_if(on_time_count == 0).alias("bars_lost"),
            count_if(col(f"{name}_price") != col("close_price")).alias(
                "closes_changed"
            ),
        )

    totals = bars.agg(
        array(
            *(build_loss_metrics(name, delay) for name, delay in named_delays.items())
        ).alias("losses")
    )
    return totals.select(inline("losses"))


def find_restated_signals(
    ticks: DataFrame,
    windows: Windows = FIVE_MINUTES,
    delay: timedelta = DEFAULT_WATERMARK_DELAY,
    spans: Spans = DEFAULT_SPANS,
) -> DataFrame:
    """Return the windows whose advice differs between a live run, which drops late ticks, and a run over all ticks."""
    bars = _build_bars_by_delay(ticks, windows, {"live": delay}).withColumnRenamed(
        "close_price", "final_price"
    )
    return diff_advice(bars, "live", "final", spans)


def _build_bars_by_delay(
    ticks: DataFrame, windows: Windows, delays: dict[str, timedelta]
) -> DataFrame:
    """Build bars from all ticks, plus each delay's on-time count (``<name>_count``) and close (``<name>_price``)."""
    aggregates = [
        count("*").alias("tick_count"),
        max_by("last_price", "seq").alias("close_price"),
    ]
    for name in delays:
        on_time_seq = when(arrived_before_close(name), col("seq"))
        aggregates += [
            count(on_time_seq).alias(f"{name}_count"),
            max_by("last_price", on_time_seq).alias(f"{name}_price"),
        ]
    return (
        _join_window_close_seqs(ticks, windows, delays)
        .groupBy("symbol", "window_start")
        .agg(*aggregates)
    )


def _join_window_close_seqs(
    ticks: DataFrame, windows: Windows, delays: dict[str, timedelta]
) -> DataFrame:
    close_seqs = compute_window_close_seqs(ticks, windows, delays)
    return ticks.withColumn("window_start", windows.start("event_time")).join(
        close_seqs, "window_start", "left"
    )

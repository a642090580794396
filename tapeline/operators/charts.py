"""Prepare price series for charting."""

from collections.abc import Sequence
from datetime import timedelta
from math import gcd

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    explode,
    inline,
    lead,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    timestamp_micros,
    to_date,
    unix_micros,
)

from tapeline.functions.feed_text import parse_timestamp
from tapeline.functions.records import evaluate_once
from tapeline.functions.times import HOUR, MINUTE, floor_time, micros
from tapeline.functions.values import is_finite, is_non_empty, normalize_negative_zero
from tapeline.operators.bars import FIVE_MINUTES, Windows, build_bars, trade_order
from tapeline.operators.running import asof_join, with_coarse_time
from tapeline.operators.ticks import parse_tick_messages, messages_to_ticks


def price_series(messages: DataFrame, symbol: str) -> DataFrame:
    """Return one symbol's ticks from the topic, including late arrivals."""
    # Pre-filter to skip parsing: a payload can only match if it contains the symbol or an escape sequence.
    may_match = col("payload").contains(symbol) | col("payload").contains("\\")
    return messages_to_ticks(parse_tick_messages(messages.filter(may_match))).filter(
        col("symbol") == symbol
    )


def build_chart_documents(ticks: DataFrame, index_name: Column) -> DataFrame:
    """Build chart documents from parsed ticks, deduplicated by index, timestamp string and price. Keeps late ticks."""
    return ticks.groupBy(
        index_name.alias("index_name"), "timestamp_str", "last_price"
    ).agg(F.max("arrival_time").alias("indexed_at"))


def watched_symbols(changes: DataFrame) -> DataFrame:
    """Return the symbols whose latest watchlist change set ``watched`` to true."""
    return (
        changes.filter(is_non_empty("symbol") & col("watched").isNotNull())
        .groupBy("symbol")
        .agg(max_by("watched", struct("changed_at", "change_id")).alias("watched"))
        .filter("watched")
        .select("symbol")
    )


def watched_points(ticks: DataFrame, changes: DataFrame) -> DataFrame:
    """Deduplicate ticks that arrived while watched into points, keeping the first tick's ``seq`` and ``change_id``."""
    changes = changes.filter(is_non_empty("symbol") & col("watched").isNotNull())
    bucketed_ticks = with_coarse_time(
        ticks,
        "arrival_time",
        "at",
        events=changes,
        event_time="changed_at",
        keys=["symbol"],
        block=HOUR,
    )
    return (
        asof_join(
            bucketed_ticks,
            changes,
            keys=["symbol"],
            at="at",
            since="changed_at",
            values=["change_id", "watched"],
        )
        .filter("watched")
        .groupBy("symbol", "event_time", "last_price")
        .agg(F.min("seq").alias("seq"), min_by("change_id", "seq").alias("change_id"))
    )


def build_candles(ticks: DataFrame, sizes_minutes: Sequence[int]) -> DataFrame:
    """Build OHLC candles in trade order at several sizes. Ticks are aggregated once into base bars, then rolled up."""
    base_bars = build_bars(
        ticks, Windows(gcd(*sizes_minutes) * MINUTE), order=trade_order()
    )
    resolutions = [
        struct(
            lit(size).alias("size_minutes"),
            floor_time("part", size * MINUTE).alias("window_start"),
        )
        for size in sizes_minutes
    ]
    return (
        base_bars.withColumnRenamed("window_start", "part")
        .select("*", inline(array(*resolutions)))
        .groupBy("symbol", "size_minutes", "window_start")
        .agg(
            min_by("first_price", "part").alias("open_price"),
            F.max("high_price").alias("high_price"),
            F.min("low_price").alias("low_price"),
            max_by("close_price", "part").alias("close_price"),
            F.sum("tick_count").alias("tick_count"),
        )
    )


def forward_fill_windows(bars: DataFrame, windows: Windows = FIVE_MINUTES) -> DataFrame:
    """Forward-fill each close to the symbol's next bar on the same day. ``stale_windows`` is its age in windows."""
    step = micros(windows.step)
    start = unix_micros("window_start")
    daily_window_spec = Window.partitionBy("symbol", to_date("window_start")).orderBy(
        "window_start"
    )
    window_count = coalesce(
        ((lead(start).over(daily_window_spec) - start) / step).cast("int"), lit(1)
    )
    return (
        bars.withColumn("covered", window_count)
        .withColumn("stale_windows", explode(sequence(lit(0), col("covered") - 1)))
        .withColumn(
            "window_start",
            timestamp_micros(start + col("stale_windows").cast("bigint") * step),
        )
        .select("symbol", "window_start", "close_price", "stale_windows")
    )


def downsample_points(documents: DataFrame, period: timedelta = HOUR) -> DataFrame:
    """Keep the first, last, lowest and highest point per index and period (M4), which preserves the rendered line."""
    points = documents.filter(is_finite("last_price")).select(
        "index_name",
        normalize_negative_zero("last_price").alias("last_price"),
        evaluate_once(parse_timestamp("timestamp_str")).alias("point_time"),
    )
    point = struct("point_time", "last_price")
    aggregates = {
        "first": F.min(point),
        "last": F.max(point),
        "low": min_by(point, struct("last_price", "point_time")),
        "high": min_by(point, struct(-col("last_price"), "point_time")),
    }
    return (
        points.filter(col("point_time").isNotNull())
        .groupBy("index_name", floor_time("point_time", period))
        .agg(*(expr.alias(name) for name, expr in aggregates.items()))
        .withColumn("point", explode(array_distinct(array(*aggregates))))
        .select(
            "index_name",
            "point.*",
            *((col("point") == col(name)).alias(f"is_{name}") for name in aggregates),
        )
    )

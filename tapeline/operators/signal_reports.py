"""Summary reports on trends and trading signals."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    last,
    lit,
    max_by,
    struct,
    to_date,
    when,
)

from tapeline.functions.symbols import extract_exchange
from tapeline.functions.values import is_non_empty
from tapeline.operators.bars import ONE_HOUR, Windows
from tapeline.operators.ema import with_emas
from tapeline.operators.trend import (
    BUY,
    DEFAULT_SPANS,
    SELL,
    Spans,
    filter_signals,
    with_trend,
)


def get_latest_trend_by_symbol(
    trend: DataFrame, spans: Spans = DEFAULT_SPANS
) -> DataFrame:
    """Return one row per symbol with its latest bar and latest signal."""
    signal_bar_no = when(col("advice").isNotNull(), col("bar_no"))
    # Aggregating a boolean instead of the advice string keeps this a hash aggregate.
    last_is_buy = max_by(col("advice") == BUY, signal_bar_no)
    return trend.groupBy("symbol").agg(
        *(
            max_by(name, "bar_no").alias(name)
            for name in ["window_start", "close_price", *spans.columns]
        ),
        when(last_is_buy, BUY).when(~last_is_buy, SELL).alias("last_advice"),
        max_by("window_start", signal_bar_no).alias("last_advice_start"),
        (F.max("bar_no") - F.max(signal_bar_no)).alias("bars_since_advice"),
        count("*").alias("bar_count"),
        count("advice").alias("signal_count"),
    )


def confirm_with_hourly_trend(
    bars: DataFrame, spans: Spans = DEFAULT_SPANS, hourly_config: Windows = ONE_HOUR
) -> DataFrame:
    """Return each signal with the hourly EMAs as of the end of its bar, and whether they confirm the signal."""
    hourly_bars = (
        bars.groupBy(
            "symbol", hourly_config.start("window_start").alias("window_start")
        )
        .agg(max_by("close_price", "last_seq").alias("close_price"))
        .withColumn("window_end", hourly_config.end())
    )
    hourly_struct = struct(
        "window_start", *spans.columns, spans.stance().alias("stance")
    )
    hourly_trend = with_trend(hourly_bars, spans).select(
        "symbol", "window_end", hourly_struct.alias("hour")
    )
    signals = filter_signals(
        with_trend(
            bars.select(
                "symbol", "window_start", "window_end", "close_price", "last_seq"
            ),
            spans,
        )
    )
    asof_window = Window.partitionBy("symbol").orderBy("window_end")
    is_confirmed = col("hour.stance") == when(col("advice") == BUY, 1).otherwise(-1)
    timeline = signals.select(
        "symbol", "window_start", "window_end", "advice"
    ).unionByName(hourly_trend, allowMissingColumns=True)
    return filter_signals(
        timeline.withColumn("hour", last("hour", ignorenulls=True).over(asof_window))
    ).select(
        "symbol",
        "window_start",
        "advice",
        col("hour.window_start").alias("hour_start"),
        *(col("hour")[name].alias(f"hourly_{name}") for name in spans.columns),
        coalesce(is_confirmed, lit(False)).alias("confirmed"),
    )


def diff_advice(
    bars: DataFrame, old: str, new: str, spans: Spans = DEFAULT_SPANS
) -> DataFrame:
    """Return the windows whose signal differs between two versions of the close prices, with the ``correction`` type.

    ``bars`` has ``<old>_price`` and ``<new>_price``, which are null where the bar is missing from that version. The
    result has ``<old>_advice`` and ``<new>_advice``.
    """
    versions = [
        struct(lit(name).alias("version"), col(f"{name}_price").alias("close_price"))
        for name in (old, new)
    ]
    series = bars.select("symbol", "window_start", inline(array(*versions))).filter(
        col("close_price").isNotNull()
    )
    old_advice = col(f"{old}_advice")
    new_advice = col(f"{new}_advice")
    return (
        filter_signals(
            with_emas(series, spans, keys=["symbol", "version"]).withColumn(
                "advice", spans.advice()
            )
        )
        .groupBy("symbol", "window_start")
        .agg(
            *(
                F.max(when(col("version") == name, col("advice"))).alias(
                    f"{name}_advice"
                )
                for name in (old, new)
            )
        )
        .filter(~old_advice.eqNullSafe(new_advice))
        .withColumn(
            "correction",
            when(new_advice.isNull(), "withdrawn")
            .when(old_advice.isNull(), "added")
            .otherwise("reversed"),
        )
    )


def compute_market_breadth(trend: DataFrame, spans: Spans = DEFAULT_SPANS) -> DataFrame:
    """Count, per exchange and window, the symbols that traded and the symbols with a rising, falling or flat trend.

    A symbol keeps its trend direction until its next bar. To avoid forward-filling every symbol into every window,
    each bar contributes a delta to the counts, followed by a running sum over one row per exchange and window.
    """
    directions = {"rising_count": 1, "falling_count": -1, "level_count": 0}

    def compute_delta(direction: int) -> Column:
        return (spans.stance() == direction).cast(
            "int"
        ) - spans.previous_stance().eqNullSafe(direction).cast("int")

    deltas = trend.groupBy(extract_exchange().alias("exchange"), "window_start").agg(
        count("*").alias("traded_count"),
        *(
            F.sum(compute_delta(direction)).alias(name)
            for name, direction in directions.items()
        ),
    )
    running_window = Window.partitionBy("exchange").orderBy("window_start")
    return deltas.withColumns(
        {name: F.sum(name).over(running_window) for name in directions}
    )


def count_signals(trend: DataFrame, whipsaw_bars: int = 6) -> DataFrame:
    """Count signals per day, exchange and ``sec_type``. A whipsaw is a signal reversed within ``whipsaw_bars`` bars."""
    lookahead_window = (
        Window.partitionBy("symbol").orderBy("bar_no").rangeBetween(0, whipsaw_bars)
    )
    return (
        filter_signals(trend)
        .withColumn(
            "reversed",
            F.min("advice").over(lookahead_window)
            != F.max("advice").over(lookahead_window),
        )
        .groupBy(
            to_date("window_start").alias("trade_date"),
            extract_exchange().alias("exchange"),
            when(is_non_empty("sec_type"), col("sec_type"))
            .otherwise("unknown")
            .alias("sec_type"),
        )
        .agg(
            count_if(col("advice") == BUY).alias("buy_count"),
            count_if(col("advice") == SELL).alias("sell_count"),
            count_distinct("symbol").alias("symbol_count"),
            count_if("reversed").alias("whipsaw_count"),
        )
    )

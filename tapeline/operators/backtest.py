"""Per-symbol backtests of the trading signals, ignoring transaction costs. All functions require positive prices."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    first,
    last,
    lit,
    max_by,
    min_by,
    product,
    sequence,
    signum,
    to_date,
    when,
)

from tapeline.operators.ema import ema_name, previous_name, with_emas
from tapeline.operators.trend import (
    BUY,
    SELL,
    Spans,
    crossover_signal,
    symbol_window_spec,
)


def with_position(trend: DataFrame) -> DataFrame:
    """Add ``held`` (whether the latest preceding signal is a Buy) and ``trade_no`` (the number of preceding Sells)."""
    preceding_window = symbol_window_spec().rowsBetween(Window.unboundedPreceding, -1)
    return trend.withColumns(
        {
            "held": last("advice", ignorenulls=True)
            .over(preceding_window)
            .eqNullSafe(BUY),
            "trade_no": count_if(col("advice") == SELL).over(preceding_window),
        }
    )


def build_trades(trend: DataFrame) -> DataFrame:
    """Return one row per trade, from its opening Buy to the next Sell. Exit columns are null for open trades."""
    is_sell = col("advice") == SELL
    entry_price = min_by("close_price", "bar_no")
    exit_price = F.max(when(is_sell, col("close_price")))
    return (
        with_position(trend)
        .filter(col("held") | (col("advice") == BUY))
        .groupBy("symbol", "trade_no")
        .agg(
            F.min("window_end").alias("entry_time"),
            entry_price.alias("entry_price"),
            F.max(when(is_sell, col("window_end"))).alias("exit_time"),
            exit_price.alias("exit_price"),
            (exit_price / entry_price).alias("growth"),
            count_if("held").alias("bars_held"),
            F.min("close_price").alias("lowest_close"),
        )
        .drop("trade_no")
    )


def equity_curve(trend: DataFrame) -> DataFrame:
    """Return each symbol's end-of-day strategy equity, buy-and-hold growth and maximum drawdown to date."""
    cumulative_window = symbol_window_spec().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    curve = (
        with_position(trend)
        .withColumn(
            "equity",
            product(_holding_growth_factor(col("held"))).over(cumulative_window),
        )
        .withColumn(
            "hold_growth",
            col("close_price") / first("close_price").over(cumulative_window),
        )
        .withColumn(
            "peak_ratio", col("equity") / F.max("equity").over(cumulative_window)
        )
    )
    daily_df = curve.groupBy("symbol", to_date("window_start").alias("trade_date")).agg(
        max_by("equity", "bar_no").alias("equity"),
        max_by("hold_growth", "bar_no").alias("hold_growth"),
        F.min("peak_ratio").alias("worst_peak_ratio"),
    )
    daily_window = Window.partitionBy("symbol").orderBy("trade_date")
    return daily_df.withColumn(
        "worst_peak_ratio", F.min("worst_peak_ratio").over(daily_window)
    )


def sweep_spans(bars: DataFrame, candidates: Sequence[Spans]) -> DataFrame:
    """Backtest each span pair on each symbol. All pairs share one scan and are aggregated before being shuffled."""
    current = col("stance")
    previous = col("previous_stance")
    return (
        _candidate_bars(bars, candidates)
        .groupBy("symbol", "fast_span", "slow_span")
        .agg(
            count_if(crossover_signal(current, previous) == BUY).alias("buy_count"),
            count_if(crossover_signal(current, previous) == SELL).alias("sell_count"),
            count_if(previous > 0).alias("bars_held"),
            product("growth").alias("growth"),
        )
    )


def walk_forward(
    bars: DataFrame, candidates: Sequence[Spans], tolerance: float = 1e-9
) -> DataFrame:
    """For each symbol and day after its first, select the best spans over all prior days and evaluate them on that day.

    Candidates within a relative ``tolerance`` of the best are tied, and the first one listed is selected.
    """
    train_window = (
        Window.partitionBy("symbol", "place")
        .orderBy("trade_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    symbol_day_window = Window.partitionBy("symbol", "trade_date")
    is_within_tolerance = col("train_growth") >= col("best") * (1 - tolerance)
    return (
        _candidate_bars(bars, candidates)
        .groupBy(
            "symbol",
            to_date("window_start").alias("trade_date"),
            "place",
            "fast_span",
            "slow_span",
        )
        .agg(product("growth").alias("test_growth"))
        .repartition("symbol")
        .withColumn("train_growth", product("test_growth").over(train_window))
        .withColumn("best", F.max("train_growth").over(symbol_day_window))
        .withColumn(
            "chosen",
            F.min(when(is_within_tolerance, col("place"))).over(symbol_day_window),
        )
        .filter(col("place") == col("chosen"))
        .select(
            "symbol",
            "trade_date",
            "fast_span",
            "slow_span",
            "train_growth",
            "test_growth",
        )
    )


def _candidate_bars(bars: DataFrame, candidates: Sequence[Spans]) -> DataFrame:
    """Explode each bar into one row per candidate, with the current and previous sign of fast EMA minus slow EMA.

    ``growth`` is the bar's growth factor for a strategy that is long while the fast EMA is above the slow EMA.
    """
    spans = sorted({span for pair in candidates for span in pair})
    fast_idx, slow_idx = (
        lit([spans.index(span) for span in side])[col("place")]
        for side in zip(*candidates)
    )

    def compare_emas(emas_col: str) -> Column:
        return signum(col(emas_col)[fast_idx] - col(emas_col)[slow_idx])

    return (
        with_emas(bars.select("symbol", "window_start", "close_price"), spans)
        .withColumns(
            {
                "now": array(*map(ema_name, spans)),
                "before": array(*map(previous_name, spans)),
            }
        )
        .withColumn("place", explode(sequence(lit(0), lit(len(candidates) - 1))))
        .withColumns(
            {"stance": compare_emas("now"), "previous_stance": compare_emas("before")}
        )
        .withColumns(
            {"fast_span": lit(spans)[fast_idx], "slow_span": lit(spans)[slow_idx]}
        )
        .withColumn("growth", _holding_growth_factor(col("previous_stance") > 0))
    )


def _holding_growth_factor(is_held: Column) -> Column:
    return when(is_held, col("close_price") / col("previous_close")).otherwise(1.0)

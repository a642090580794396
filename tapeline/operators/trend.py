"""Per-symbol trends and crossover signals from a fast and a slow exponential moving average (EMA)."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    max_by,
    signum,
    struct,
    unix_millis,
    when,
)

from tapeline.functions.times import format_bound, processing_millis
from tapeline.functions.values import is_finite
from tapeline.operators.bars import (
    FIVE_MINUTES,
    ONE_MINUTE,
    Windows,
    build_bars,
    build_close_bars,
)
from tapeline.operators.ema import ema_name, previous_name, with_emas

BUY, SELL = "Buy", "Sell"
BULLISH = "Bullish Breakout"
BEARISH = "Bearish Breakout"


def crossover_signal(direction: Column, previous_direction: Column) -> Column:
    """Return Buy where the fast EMA crosses above the slow EMA, Sell where it crosses below, and null otherwise."""
    return when((direction > 0) & (previous_direction <= 0), BUY).when(
        (direction < 0) & (previous_direction >= 0), SELL
    )


class Spans(NamedTuple):
    """Spans of the fast and slow EMAs, in bars."""

    fast: int = 38
    slow: int = 100

    @property
    def columns(self) -> list[str]:
        return [ema_name(span) for span in self]

    @property
    def schema(self) -> str:
        return ", ".join(f"{name} double" for name in self.columns)

    def stance(self) -> Column:
        """Return the trend direction: 1 if the fast EMA is above the slow EMA, -1 if below, 0 if equal."""
        return signum(col(ema_name(self.fast)) - col(ema_name(self.slow)))

    def previous_stance(self) -> Column:
        """Return the previous bar's trend direction, or null for a symbol's first bar."""
        return signum(col(previous_name(self.fast)) - col(previous_name(self.slow)))

    def advice(self) -> Column:
        return crossover_signal(self.stance(), self.previous_stance())


DEFAULT_SPANS = Spans()


def state_schema(spans: Spans = DEFAULT_SPANS) -> str:
    return f"symbol string, window_end timestamp, {spans.schema}"


def trend_schema(spans: Spans = DEFAULT_SPANS) -> str:
    return f"symbol string, window_start timestamp, window_end timestamp, {spans.schema}, advice string"


def advice_schema(spans: Spans = DEFAULT_SPANS) -> str:
    bounds = "window_start string, window_end string"
    return f"symbol string, {bounds}, {spans.schema}, advice string, advice_timestamp bigint"


def symbol_window_spec() -> WindowSpec:
    """Return a window spec partitioned by symbol and ordered by time.

    Use it for bars only: the number of bars per symbol is bounded by the date range, but the number of ticks is not.
    """
    return Window.partitionBy("symbol").orderBy("window_start")


def with_trend(
    bars: DataFrame, spans: Spans = DEFAULT_SPANS, *, seed: str = "close_price"
) -> DataFrame:
    """Add both EMAs and ``advice`` (Buy, Sell or null) to bars. There is no warm-up period, and gaps are ignored."""
    return with_emas(bars, spans, [seed, seed]).withColumn("advice", spans.advice())


def compute_tick_trend(
    ticks: DataFrame,
    window_config: Windows = FIVE_MINUTES,
    spans: Spans = DEFAULT_SPANS,
) -> DataFrame:
    """Compute the trend from usable ticks, using the last price to arrive as each bar's close."""
    return with_trend(build_close_bars(ticks, window_config), spans)


def compute_trend_with_sec_type(
    ticks: DataFrame, spans: Spans = DEFAULT_SPANS
) -> DataFrame:
    """Compute the five-minute trend with ``sec_type``, the security type of each bar's closing tick."""
    bars = build_bars(ticks, closing=["sec_type"])
    return with_trend(
        bars.select("symbol", "window_start", "close_price", "sec_type"), spans
    )


def compute_breakout_trend(
    ticks: DataFrame,
    window_config: Windows = ONE_MINUTE,
    spans: Spans = DEFAULT_SPANS,
    *,
    order: Column | str = "seq",
) -> DataFrame:
    """Compute the breakout trend for ticks whose ``symbol`` is a root symbol spanning several ``exchange`` values.

    The EMAs are seeded with the root symbol's first price rather than its first close, and crossovers are reported
    as ``breakout_type``.
    """
    bars = build_bars(ticks, window_config, order=order, closing=["exchange"])
    bars = bars.select(
        "symbol", "window_start", "window_end", "exchange", "first_price", "close_price"
    )
    breakout = when(col("advice") == BUY, BULLISH).when(col("advice") == SELL, BEARISH)
    return with_trend(bars, spans, seed="first_price").select(
        "symbol",
        unix_millis("window_start").alias("window_start"),
        unix_millis("window_end").alias("window_end"),
        "exchange",
        *spans.columns,
        breakout.alias("breakout_type"),
    )


def filter_signals(trend: DataFrame) -> DataFrame:
    """Keep the bars that have a signal. The dropped bars have already contributed to the EMAs."""
    return trend.filter(col("advice").isNotNull())


def to_advice_records(
    trend: DataFrame, spans: Spans = DEFAULT_SPANS, clock: Column | None = None
) -> DataFrame:
    """Format trend rows for consumers: window bounds as strings, and ``""`` and -1 where there is no signal.

    ``clock`` supplies ``advice_timestamp`` in epoch milliseconds and defaults to processing time.
    """
    advice_timestamp = when(
        col("advice").isNotNull(), processing_millis() if clock is None else clock
    ).otherwise(-1)
    return trend.select(
        "symbol",
        format_bound("window_start").alias("window_start"),
        format_bound("window_end").alias("window_end"),
        *spans.columns,
        coalesce("advice", lit("")).alias("advice"),
        advice_timestamp.alias("advice_timestamp"),
    )


def get_latest_saved_state(
    state_log: DataFrame, spans: Spans = DEFAULT_SPANS
) -> DataFrame:
    """Return each symbol's latest valid saved state by ``window_end``, breaking ties by the highest ``save_id``."""
    fast, slow = spans.columns
    valid_states = state_log.filter(
        col("window_end").isNotNull() & is_finite(fast) & is_finite(slow)
    )
    latest = valid_states.groupBy("symbol").agg(
        F.max(struct("window_end", "save_id", fast, slow)).alias("latest")
    )
    return latest.select("symbol", "latest.*").drop("save_id")


def get_final_state(trend: DataFrame, spans: Spans = DEFAULT_SPANS) -> DataFrame:
    """Return each symbol's EMAs after its last bar, which is all the state needed to resume the trend."""
    return trend.groupBy("symbol").agg(
        F.max("window_end").alias("window_end"),
        *(max_by(name, "window_end").alias(name) for name in spans.columns),
    )


def continue_trend(
    bars: DataFrame, state: DataFrame, spans: Spans = DEFAULT_SPANS
) -> DataFrame:
    """Compute the trend incrementally for bars after a saved state. Results are bit-identical to a full run.

    Each state row acts as the bar preceding its symbol's first new bar and is returned with a null ``window_start``.
    Applied to the result, :func:`get_final_state` therefore returns the complete new state, including symbols without
    new bars, and :func:`drop_state_rows` returns only the new bars.
    """
    seeds = [f"seed_{span}" for span in spans]
    seed_rows = state.select(
        "symbol",
        "window_end",
        *(col(name).alias(seed) for name, seed in zip(spans.columns, seeds)),
    )
    series = bars.withColumns(dict.fromkeys(seeds, col("close_price"))).unionByName(
        seed_rows, allowMissingColumns=True
    )
    return (
        with_emas(series, spans, seeds)
        .withColumn("advice", spans.advice())
        .drop(*seeds)
    )


def drop_state_rows(continued_trend: DataFrame) -> DataFrame:
    return continued_trend.filter(col("window_start").isNotNull())

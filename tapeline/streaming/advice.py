"""Streaming trend jobs that turn ticks or tick messages into bars, moving averages, advice and chart points.

Windowed jobs fail if ``seq`` or ``msg_offset`` is out of order across micro-batches. Every job can be restarted
without losing or duplicating rows. See ``runner.start_foreach_batch`` for ``state_dir`` and ``every``.
"""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import StreamingQuery

from tapeline.functions.symbols import has_exchange, extract_root_symbol
from tapeline.functions.values import is_finite
from tapeline.operators.bars import FIVE_MINUTES, ONE_MINUTE, Windows
from tapeline.operators.charts import build_chart_documents
from tapeline.operators.lateness import DEFAULT_WATERMARK_DELAY
from tapeline.operators.ticks import (
    parse_tick_messages,
    messages_to_ticks,
    filter_rejected,
    usable_ticks,
)
from tapeline.operators.trend import (
    to_advice_records,
    get_final_state,
    filter_signals,
    state_schema,
    compute_tick_trend,
)
from tapeline.session import run_concurrently
from tapeline.sinks.chart_store import ChartSink
from tapeline.sinks.rows import RowSink
from tapeline.storage.scratch import cached
from tapeline.storage.tables import Table
from tapeline.streaming.closing import (
    DEFAULT_TREND_CONFIG,
    BarAggregator,
    TrendRule,
    TrendTracker,
)
from tapeline.streaming.runner import BatchHandler, start_foreach_batch

BAR_SCHEMA = (
    "symbol string, window_start timestamp, window_end timestamp, first_price double, close_price double, "
    "tick_count bigint"
)


def make_decoding_handler(quarantine: RowSink, *handlers: BatchHandler) -> BatchHandler:
    """Build a batch handler that parses messages once, quarantines invalid ones and fans ticks out to ``handlers``."""

    def process_batch(messages: DataFrame, token: str) -> None:
        rejected_payload = when(col("reason").isNotNull(), col("payload"))
        with cached(
            parse_tick_messages(messages).withColumn("payload", rejected_payload)
        ) as parsed_df:
            run_concurrently(
                messages.sparkSession,
                lambda: quarantine.append(
                    filter_rejected(parsed_df).select(
                        "msg_offset", "reason", "payload"
                    ),
                    token,
                ),
                *(
                    partial(handler, messages_to_ticks(parsed_df), token)
                    for handler in handlers
                ),
            )

    return process_batch


def start_live_advice(
    messages: DataFrame,
    *,
    advice: RowSink,
    charts: ChartSink,
    charted_symbol: str,
    quarantine: RowSink,
    state_dir: str,
    ticker: RowSink | None = None,
    rule: TrendRule = DEFAULT_TREND_CONFIG,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Start the main job, which writes Buy/Sell advice for all symbols and chart points for one from a single read.

    ``charts`` receives deduplicated points. ``ticker``, if given, receives one point per message, including duplicates.
    """
    tracker = TrendTracker(messages.sparkSession, state_dir, rule)
    write_chart = _make_chart_handler(charts, charted_symbol)

    def write_advice(ticks: DataFrame, token: str) -> None:
        advice.append(
            to_advice_records(
                filter_signals(tracker.advance(ticks, token)), rule.spans
            ),
            token,
        )

    def write_ticker(ticks: DataFrame, token: str) -> None:
        points_df = ticks.filter(col("symbol") == charted_symbol).select(
            "symbol", "timestamp_str", "last_price"
        )
        ticker.append(points_df, token)

    handlers = (
        [write_advice, write_chart]
        if ticker is None
        else [write_advice, write_chart, write_ticker]
    )
    return start_foreach_batch(
        messages,
        make_decoding_handler(quarantine, *handlers),
        "live_advice",
        state_dir,
        every,
    )


def start_live_ticker(
    messages: DataFrame,
    *,
    charts: ChartSink,
    charted_symbol: str,
    quarantine: RowSink,
    state_dir: str,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Start a chart-only job that upserts one symbol's points, however late, into the index named after the symbol."""
    process_batch = make_decoding_handler(
        quarantine, _make_chart_handler(charts, charted_symbol)
    )
    return start_foreach_batch(messages, process_batch, "live_ticker", state_dir, every)


def start_live_trend(
    messages: DataFrame,
    *,
    trend: RowSink,
    quarantine: RowSink,
    state_dir: str,
    rule: TrendRule = DEFAULT_TREND_CONFIG,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Write the EMAs of every closed window, whether or not it produces advice."""
    tracker = TrendTracker(messages.sparkSession, state_dir, rule)

    def process_batch(ticks: DataFrame, token: str) -> None:
        trend.append(
            to_advice_records(tracker.advance(ticks, token), rule.spans), token
        )

    return start_foreach_batch(
        messages,
        make_decoding_handler(quarantine, process_batch),
        "live_trend",
        state_dir,
        every,
    )


def start_after_backfill(
    history: DataFrame,
    messages: DataFrame,
    *,
    advice: RowSink,
    quarantine: RowSink,
    state_dir: str,
    rule: TrendRule = DEFAULT_TREND_CONFIG,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Bootstrap the EMAs from archived ticks, then emit advice for live windows after the last archived window.

    The archive is read only on the first run; restarts use the saved backfill state.
    """
    spark = messages.sparkSession
    backfill_table = Table(spark, f"{state_dir}/handover", state_schema(rule.spans))
    initial_state_df = get_final_state(
        compute_tick_trend(usable_ticks(history), rule.windows, rule.spans), rule.spans
    )
    backfill_table.append(initial_state_df, "history")
    tracker = TrendTracker(spark, state_dir, rule)
    tracker.start_from(backfill_table.read())

    def process_batch(ticks: DataFrame, token: str) -> None:
        advice.append(filter_signals(tracker.advance(ticks, token)), token)

    return start_foreach_batch(
        messages,
        make_decoding_handler(quarantine, process_batch),
        "advice_after_backfill",
        state_dir,
        every,
    )


def start_tick_advice(
    ticks: DataFrame,
    *,
    advice: RowSink,
    state_dir: str,
    rule: TrendRule = DEFAULT_TREND_CONFIG,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Emit advice from a stream of already parsed ticks."""
    tracker = TrendTracker(ticks.sparkSession, state_dir, rule)

    def process_batch(batch_df: DataFrame, token: str) -> None:
        advice.append(filter_signals(tracker.advance(batch_df, token)), token)

    return start_foreach_batch(
        _select_bar_inputs(ticks), process_batch, "tick_advice", state_dir, every
    )


def start_bars(
    ticks: DataFrame,
    *,
    bars: RowSink,
    state_dir: str,
    windows: Windows = FIVE_MINUTES,
    delay: timedelta = DEFAULT_WATERMARK_DELAY,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Append each bar once, when its window closes. Emitted bars are never updated."""
    aggregator = BarAggregator(ticks.sparkSession, state_dir, windows, delay)

    def process_batch(batch_df: DataFrame, token: str) -> None:
        bars.append(aggregator.advance(batch_df, token), token)

    return start_foreach_batch(
        _select_bar_inputs(ticks), process_batch, "live_bars", state_dir, every
    )


def start_arrival_bars(
    ticks: DataFrame,
    *,
    bars: RowSink,
    state_dir: str,
    windows: Windows = ONE_MINUTE,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Emit arrival-time bars per root symbol with no watermark delay. Trade times are ignored and may be null."""
    aggregator = BarAggregator(
        ticks.sparkSession, state_dir, windows, delay=timedelta(0)
    )

    def process_batch(batch_df: DataFrame, token: str) -> None:
        bars.append(aggregator.advance(batch_df, token), token)

    arrivals_df = ticks.filter(has_exchange() & is_finite("last_price")).select(
        "seq",
        extract_root_symbol().alias("symbol"),
        col("arrival_time").alias("event_time"),
        "last_price",
    )
    return start_foreach_batch(
        arrivals_df, process_batch, "arrival_bars", state_dir, every
    )


def _select_bar_inputs(ticks: DataFrame) -> DataFrame:
    """Filter rows and prune columns on the stream, since Spark cannot push either down from a batch handler."""
    return usable_ticks(ticks).select("seq", "symbol", "event_time", "last_price")


def _make_chart_handler(charts: ChartSink, symbol: str) -> BatchHandler:
    index_name = symbol.lower()
    charts.create_index(index_name)

    def process_batch(ticks: DataFrame, token: str) -> None:
        charts.upsert(
            build_chart_documents(
                ticks.filter(col("symbol") == symbol), lit(index_name)
            ),
            token,
        )

    return process_batch

"""The live trend as a single streaming DataFrame, using Spark's native watermarks and state store.

It requires neither ordered arrival across topic partitions nor messages keyed by symbol. Each partition is a separate
stream with its own watermark, and a window closes once the minimum watermark passes it. A lagging partition therefore
loses no data, but an idle one stalls the output, and after a restart nothing is emitted until every partition has
delivered a new tick. For a topic keyed by symbol, ``TrendRule.partitions`` avoids both drawbacks.

The trade-off is that watermarks only advance between micro-batches: a tick that exceeds the watermark delay within its
own partition may be kept or dropped depending on batch boundaries. Watermarks also start at the epoch, so a tick dated
before 1970 is always late. In the absence of such ticks, the output matches ``streaming.advice``.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import timedelta
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, max_by, window
from pyspark.sql.streaming import (
    StatefulProcessor,
    StatefulProcessorHandle,
    StreamingQuery,
)

from tapeline.operators.ema import continue_ema, ema_name, previous_name
from tapeline.operators.ticks import (
    parse_tick_messages,
    messages_to_ticks,
    filter_rejected,
    usable_ticks,
)
from tapeline.operators.trend import Spans
from tapeline.sinks.rows import RowSink
from tapeline.streaming.closing import DEFAULT_TREND_CONFIG, TrendRule
from tapeline.streaming.runner import (
    DEFAULT_STATE_PARTITIONS,
    ROCKSDB_SETTINGS,
    start_foreach_batch,
    start_query,
    state_stores,
)

MIN_WATERMARK_CONF = {"spark.sql.streaming.multipleWatermarkPolicy": "min"}


def watermarked_bars(
    *partitions: DataFrame, rule: TrendRule = DEFAULT_TREND_CONFIG
) -> DataFrame:
    """Aggregate usable ticks into close prices. Append mode emits each window once all watermarks have passed it."""
    delay, window_duration, slide_duration = (
        f"{duration.total_seconds()} seconds"
        for duration in (rule.delay, rule.windows.size, rule.windows.step)
    )
    return (
        reduce(
            DataFrame.unionByName,
            [ticks.withWatermark("event_time", delay) for ticks in partitions],
        )
        .groupBy("symbol", window("event_time", window_duration, slide_duration))
        .agg(max_by("last_price", "seq").alias("close_price"))
        .select("symbol", col("window.start").alias("window_start"), "close_price")
    )


def watermarked_trend(
    *partitions: DataFrame, rule: TrendRule = DEFAULT_TREND_CONFIG
) -> DataFrame:
    """Compute EMAs and advice from streams of usable ticks. Requires append mode and the RocksDB state store."""
    ema_schema = ", ".join(
        f"{name_fn(span)} double"
        for span in rule.spans
        for name_fn in (ema_name, previous_name)
    )
    ema_df = (
        watermarked_bars(*partitions, rule=rule)
        .groupBy("symbol")
        .transformWithStateInPandas(
            MovingAverageProcessor(rule.spans),
            f"symbol string, window_start timestamp, {ema_schema}",
            "Append",
            "None",
        )
    )
    trend_df = ema_df.withColumns(
        {"window_end": rule.windows.end(), "advice": rule.spans.advice()}
    )
    return trend_df.select(
        "symbol", "window_start", "window_end", *rule.spans.columns, "advice"
    )


def start_watermarked_trend(
    *partitions: DataFrame,
    output_dir: str,
    state_dir: str,
    rule: TrendRule = DEFAULT_TREND_CONFIG,
    state_partitions: int = DEFAULT_STATE_PARTITIONS,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Append the trend for each closed window to a plain Parquet directory with exactly-once semantics."""
    trend_df = watermarked_trend(*map(usable_ticks, partitions), rule=rule)
    with state_stores(
        trend_df.sparkSession, state_partitions, ROCKSDB_SETTINGS | MIN_WATERMARK_CONF
    ):
        writer = trend_df.writeStream.format("parquet").option("path", output_dir)
        return start_query(writer, "watermarked_trend", state_dir, every)


def start_topic_trend(
    partitions: Sequence[DataFrame],
    *,
    quarantine: RowSink,
    state_dir: str,
    every: timedelta | None = None,
    **options,
) -> list[StreamingQuery]:
    """Run :func:`start_watermarked_trend` on message streams, plus a second query that quarantines invalid messages."""

    def quarantine_invalid(messages: DataFrame, token: str) -> None:
        quarantine.append(
            filter_rejected(parse_tick_messages(messages)).select(
                "msg_offset", "reason", "payload"
            ),
            token,
        )

    tick_streams = [
        messages_to_ticks(parse_tick_messages(messages)) for messages in partitions
    ]
    return [
        start_watermarked_trend(
            *tick_streams, state_dir=state_dir, every=every, **options
        ),
        start_foreach_batch(
            reduce(DataFrame.unionByName, partitions),
            quarantine_invalid,
            "quarantine",
            f"{state_dir}/refused",
            every,
        ),
    ]


class MovingAverageProcessor(StatefulProcessor):
    """Updates a symbol's EMA state with the bars closed in each micro-batch. The state has no TTL."""

    def __init__(self, spans: Spans):
        self.spans = list(spans)
        self.state_schema = spans.schema

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.averages = handle.getValueState("averages", self.state_schema)

    def handleInputRows(
        self, key, rows: Iterator[pd.DataFrame], timerValues
    ) -> Iterator[pd.DataFrame]:
        bars = pd.concat(rows, ignore_index=True).sort_values("window_start")
        close_prices = bars.pop("close_price").to_numpy()
        for span, previous_ema in zip(
            self.spans, self.averages.get() or [None] * len(self.spans)
        ):
            ema_values = continue_ema(close_prices, span, previous_ema)
            bars[ema_name(span)] = ema_values
            bars[previous_name(span)] = np.concatenate(
                [[np.nan if previous_ema is None else previous_ema], ema_values[:-1]]
            )
        self.averages.update(
            tuple(float(bars[ema_name(span)].iloc[-1]) for span in self.spans)
        )
        yield bars

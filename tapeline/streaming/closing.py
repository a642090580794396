"""Window finalization and incremental EMA updates across micro-batches.

Lateness is evaluated per tick (see ``operators.lateness``), so results do not depend on micro-batch boundaries.
This requires a watermark shared by all symbols *within* a batch, which per-key state cannot provide, so state is stored
in tables and each batch is processed with the batch operators. Hot symbols are pre-aggregated before any shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, unix_micros

from tapeline.functions.times import micros
from tapeline.operators.bars import (
    BAR_MEASURES_SCHEMA,
    FIVE_MINUTES,
    Windows,
    merge_panes,
    bar_merge_aggregates,
    ticks_to_partial_bars,
)
from tapeline.operators.lateness import (
    DEFAULT_WATERMARK_DELAY,
    arrived_before_close,
    compute_window_close_seqs,
)
from tapeline.operators.trend import (
    DEFAULT_SPANS,
    Spans,
    continue_trend,
    get_final_state,
    drop_state_rows,
    trend_schema,
)
from tapeline.storage.folders import Folder
from tapeline.storage.tables import StateTable
from tapeline.streaming.arrival import (
    MIN_SEQ,
    PROGRESS_SCHEMA,
    topic_partition_id,
    save_state_with_order_check,
    drop_progress_rows,
)


@dataclass(frozen=True)
class TrendRule:
    """Streaming trend settings: windows, watermark delay and EMA spans.

    A topic with multiple ``partitions`` must be keyed by symbol. Each partition then closes windows for its own
    symbols, so a lagging partition does not lose data.
    """

    windows: Windows = FIVE_MINUTES
    delay: timedelta = DEFAULT_WATERMARK_DELAY
    spans: Spans = DEFAULT_SPANS
    partitions: int = 1


DEFAULT_TREND_CONFIG = TrendRule()


class BarAggregator:
    """Maintains partial bars for open windows. These imply the watermark, as the latest tick's window is always open.

    Ticks are aggregated by *pane*, the interval between consecutive window starts, so sliding windows do not duplicate
    them. A pane's windows close in order, one step apart. ``missed`` counts those that closed before a tick arrived,
    and ``closed`` those closed by the end of the batch. Each pane is merged into the closed windows it did not miss.
    """

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        windows: Windows,
        delay: timedelta,
        partitions: int = 1,
    ):
        self.windows = windows
        self.panes = Windows(windows.step)
        self.partitions = partitions
        self._waits = {
            f"closing_{i}": delay + i * windows.step for i in range(windows.overlap)
        }
        schema = f"symbol string, window_start timestamp, {BAR_MEASURES_SCHEMA}, latest_time timestamp, missed int, closed int"
        settings = [
            *map(micros, (windows.size, windows.step, delay)),
            *([partitions] if partitions > 1 else []),
        ]
        self._state = _state_table(
            spark, state_dir, "panes", settings, f"{schema}, {PROGRESS_SCHEMA}"
        )

    def advance(self, ticks: DataFrame, token: str) -> DataFrame:
        """Process the next batch of usable ticks and return bars for the newly closed windows."""
        updated_df = self._add_ticks(
            drop_progress_rows(self._state.before(token)), ticks
        )
        panes_df = save_state_with_order_check(
            self._state, updated_df, ticks, token, self.partitions
        )
        if self.partitions > 1:
            _require_keyed_by_symbol(panes_df)
        missed_count = col("missed")
        closed_count = col("closed")
        bars_df = panes_df.filter(missed_count < closed_count)
        if self.windows.overlap > 1:
            newly_closed = F.slice(
                self.windows.starts("window_start"),
                missed_count + 1,
                closed_count - missed_count,
            )
            bars_df = merge_panes(
                bars_df,
                explode(newly_closed),
                parts=self.windows.overlap * bars_df.count(),
            )
        return bars_df.drop("partition", "latest_time", "missed", "closed").withColumn(
            "window_end", self.windows.end()
        )

    def _add_ticks(self, panes_df: DataFrame, ticks: DataFrame) -> DataFrame:
        open_panes_df = panes_df.filter(col("closed") < self.windows.overlap).drop(
            "partition", "missed", "closed"
        )
        partial_bars_df = (
            ticks_to_partial_bars(
                ticks, self.panes, col("event_time").alias("latest_time"), "seq"
            )
            .unionByName(open_panes_df.withColumn("seq", lit(MIN_SEQ)))
            .select("*", topic_partition_id("last_seq", self.partitions))
        )
        events_df = partial_bars_df.withColumnRenamed("latest_time", "event_time")
        close_seqs_df = compute_window_close_seqs(
            events_df, self.panes, self._waits, ["partition"]
        )
        missed_count = sum(
            (~arrived_before_close(name)).cast("int") for name in self._waits
        )
        closed_count = sum(col(name).isNotNull().cast("int") for name in self._waits)
        return (
            partial_bars_df.join(close_seqs_df, ["partition", "window_start"], "left")
            .withColumns({"missed": missed_count, "closed": closed_count})
            .filter(col("missed") < self.windows.overlap)
            .groupBy("partition", "symbol", "window_start", "missed", "closed")
            .agg(*bar_merge_aggregates(), F.max("latest_time").alias("latest_time"))
        )


class TrendTracker:
    """Maintains open bars and per-symbol EMAs. The EMA state never expires."""

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        rule: TrendRule = DEFAULT_TREND_CONFIG,
    ):
        self.spans = rule.spans
        self._closer = BarAggregator(
            spark, state_dir, rule.windows, rule.delay, rule.partitions
        )
        self._trend = _state_table(
            spark, state_dir, "trend", rule.spans, trend_schema(rule.spans)
        )
        self._is_live = lit(True)

    def start_from(self, state_df: DataFrame) -> None:
        """Initialize from saved EMAs, treating all windows through the latest one they cover as closed.

        Call this with the same state on every start; the EMAs are imported only the first time.
        """
        if not self._trend.exists():
            self._trend.save(state_df.to(self._trend.schema), "start")
        max_window_end = state_df.agg(F.max(unix_micros("window_end"))).first()[0]
        if max_window_end is not None:
            self._is_live = unix_micros("window_end") > max_window_end

    def advance(self, ticks: DataFrame, token: str) -> DataFrame:
        """Process the next batch of usable ticks and return trend rows for the newly closed windows."""
        closed_df = self._closer.advance(ticks, token).filter(self._is_live)
        bars_df = closed_df.select(
            "symbol", "window_start", "window_end", "close_price"
        )
        if self._trend.exists() and bars_df.isEmpty():
            return bars_df.limit(0).to(self._trend.schema)
        state_df = get_final_state(self._trend.before(token), self.spans)
        return drop_state_rows(
            self._trend.save(continue_trend(bars_df, state_df, self.spans), token)
        )


def _require_keyed_by_symbol(panes_df: DataFrame) -> None:
    multi_partition_df = (
        panes_df.groupBy("symbol")
        .agg((F.min("partition") < F.max("partition")).alias("strays"))
        .filter("strays")
    )
    if violation := multi_partition_df.first():
        raise ValueError(
            f"{violation.symbol} comes from several partitions; key the topic by symbol"
        )


def _state_table(
    spark: SparkSession,
    state_dir: str,
    prefix: str,
    settings: Iterable[int],
    schema: str,
) -> StateTable:
    """State means nothing under other settings than it was saved with, so its folder is named after them."""
    name = "-".join([prefix, *map(str, settings)])
    if conflicting_names := set(Folder(spark, state_dir).names(rf"{prefix}[-\d]+")) - {
        name
    }:
        raise ValueError(
            f"{state_dir} holds the state of other settings: {conflicting_names.pop()}, not {name}"
        )
    return StateTable(spark, f"{state_dir}/{name}", schema)

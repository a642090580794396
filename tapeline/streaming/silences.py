"""Alerts for silences: gaps in a symbol's feed that leave its moving averages stale."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, min_by, to_date
from pyspark.sql.streaming import StreamingQuery

from tapeline.functions.times import MINUTE, add_time, floor_time
from tapeline.functions.values import is_non_empty
from tapeline.sinks.rows import RowSink
from tapeline.storage.scratch import materialize
from tapeline.storage.tables import StateTable
from tapeline.streaming.arrival import (
    MIN_SEQ,
    PROGRESS_SCHEMA,
    save_state_with_order_check,
    drop_progress_rows,
)
from tapeline.streaming.runner import start_foreach_batch

DEFAULT_SILENCE_THRESHOLD = 30 * MINUTE
SILENCE_SCHEMA = (
    "symbol string, last_seen timestamp, resumed_at timestamp, overnight boolean"
)


def find_silences(
    ticks: DataFrame, threshold: timedelta = DEFAULT_SILENCE_THRESHOLD
) -> DataFrame:
    """Return the silences ended by ``ticks``, plus one last-seen row per symbol with a null ``resumed_at``.

    A tick ends a silence if it arrives more than ``threshold`` after the maximum arrival time preceding it in ``seq``
    order. With time bucketed into periods of that length, only a tick that advances its symbol to a later period can
    qualify. Ticks are therefore aggregated to one row per symbol and period, and are rescanned only for periods that
    received out-of-order ticks after the symbol had advanced past them.
    """
    keys = ["symbol", "period"]
    ticks = ticks.withColumn("period", floor_time("arrival_time", threshold))
    later_window = (
        Window.partitionBy("symbol")
        .orderBy(desc("period"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    periods_df = materialize(
        ticks.groupBy(*keys)
        .agg(
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
            min_by("arrival_time", "seq").alias("entered_at"),
            F.max("arrival_time").alias("last_seen"),
        )
        .withColumns(
            {
                "left_seq": F.min("first_seq").over(later_window),
                "resumed_at": min_by("entered_at", "first_seq").over(later_window),
            }
        )
        .filter(col("left_seq").isNull() | (col("first_seq") < col("left_seq")))
    )
    has_out_of_order_ticks = coalesce(col("last_seq") > col("left_seq"), lit(False))
    corrected_df = (
        ticks.join(periods_df.filter(has_out_of_order_ticks), keys)
        .filter(col("seq") < col("left_seq"))
        .groupBy(*keys, "resumed_at")
        .agg(F.max("arrival_time").alias("last_seen"))
    )
    columns = ["symbol", "last_seen", "resumed_at"]
    return (
        periods_df.filter(~has_out_of_order_ticks)
        .select(*columns)
        .union(corrected_df.select(*columns))
        .filter(
            col("resumed_at").isNull()
            | (col("resumed_at") > add_time("last_seen", threshold))
        )
        .withColumn("overnight", to_date("resumed_at") > to_date("last_seen"))
    )


class SilenceMonitor:
    """Emits an alert when a silence ends and tracks which symbols are currently silent."""

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        threshold: timedelta = DEFAULT_SILENCE_THRESHOLD,
    ):
        self.state_dir = state_dir
        self.patience = threshold
        self._state = StateTable(
            spark, f"{state_dir}/last_seen", f"{SILENCE_SCHEMA}, {PROGRESS_SCHEMA}"
        )

    def start(
        self, ticks: DataFrame, *, alerts: RowSink, every: timedelta | None = None
    ) -> StreamingQuery:
        """Start monitoring. Any tick with a symbol counts as activity. Fails if ``seq`` regresses across batches."""

        def process_batch(batch_df: DataFrame, token: str) -> None:
            last_seen_df = _get_last_seen(self._state.before(token)).select(
                lit(MIN_SEQ), "symbol", "last_seen"
            )
            silences_df = save_state_with_order_check(
                self._state,
                find_silences(batch_df.union(last_seen_df), self.patience),
                batch_df,
                token,
            )
            alerts.append(
                silences_df.filter(col("resumed_at").isNotNull()).drop("partition"),
                token,
            )

        activity_df = ticks.filter(is_non_empty("symbol")).select(
            "seq", "symbol", "arrival_time"
        )
        return start_foreach_batch(
            activity_df, process_batch, "silence_alerts", self.state_dir, every
        )

    def open_silences(self) -> DataFrame:
        """Return the symbols whose last tick lags the latest tick of any symbol by more than the threshold."""
        last_seen_df = _get_last_seen(self._state.read())
        return last_seen_df.filter(
            add_time("last_seen", self.patience)
            < last_seen_df.select(F.max("last_seen")).scalar()
        )


def _get_last_seen(state_df: DataFrame) -> DataFrame:
    return (
        drop_progress_rows(state_df)
        .filter(col("resumed_at").isNull())
        .drop("partition")
    )

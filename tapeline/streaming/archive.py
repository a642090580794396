"""Streaming jobs that store all ticks, or only those for symbols on the watchlist."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    collect_set,
    min_by,
    to_date,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from tapeline.operators.charts import watched_points
from tapeline.operators.ticks import TICK_DEDUP_KEY, usable_ticks
from tapeline.sinks.chart_store import symbol_bucket
from tapeline.sinks.rows import RowSink
from tapeline.storage.tables import KeyedTable
from tapeline.streaming.advice import make_decoding_handler
from tapeline.streaming.runner import start_foreach_batch
from tapeline.streaming.time_log import TimeLog, TimeRange


def live_archive_table(spark: SparkSession, path: str) -> TimeLog:
    schema = (
        "msg_offset bigint, received_at timestamp, symbol string, sec_type string, event_time timestamp, "
        "trade_date date, last_price double"
    )
    return TimeLog(spark, path, schema, "event_time", partition_by=["trade_date"])


def start_tick_archive(
    messages: DataFrame,
    *,
    archive: TimeLog,
    quarantine: RowSink,
    state_dir: str,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Archive the first message for each distinct tick, dropping duplicates however late they arrive.

    Batches are deduplicated against the archive itself, which avoids unbounded streaming state. Duplicates share a
    trade time, so each batch is checked only against the commits, dates and time range that it overlaps.
    """

    def process_batch(ticks: DataFrame, token: str) -> None:
        dated_df = ticks.withColumn("trade_date", to_date("event_time"))
        event_micros = unix_micros("event_time")
        trade_dates, min_time, max_time = dated_df.agg(
            collect_set("trade_date"), F.min(event_micros), F.max(event_micros)
        ).first()
        if not trade_dates:
            return
        time_range = TimeRange(min_time, max_time)
        existing_df = archive.within(time_range).filter(
            col("trade_date").isin(trade_dates)
        )
        deduped_df = dated_df.groupBy(*TICK_DEDUP_KEY).agg(
            F.min("seq").alias("msg_offset"),
            min_by("arrival_time", "seq").alias("received_at"),
            F.min("trade_date").alias("trade_date"),
        )
        archive.record(
            deduped_df.join(existing_df, TICK_DEDUP_KEY, "left_anti"), time_range, token
        )

    return start_foreach_batch(
        messages,
        make_decoding_handler(quarantine, process_batch),
        "tick_archive",
        state_dir,
        every,
    )


def watched_points_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of chart points, partitioned by symbol bucket. Each point keeps its earliest-arriving tick."""
    return KeyedTable(
        spark,
        path,
        "seq bigint, symbol string, event_time timestamp, last_price double, change_id bigint, bucket int",
        ["symbol", "event_time", "last_price"],
        precedence=bitwise_not("seq"),
        partition_by=["bucket"],
        sort_by=["symbol", "event_time"],
    )


def start_watchlist_ticker(
    ticks: DataFrame,
    read_changes: Callable[[], DataFrame],
    *,
    points: KeyedTable,
    state_dir: str,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Upsert the ticks whose symbol was on the watchlist when they arrived.

    ``read_changes`` is called for every micro-batch, so watchlist changes take effect without a restart.
    """

    def process_batch(batch_df: DataFrame, token: str) -> None:
        points.upsert(
            watched_points(batch_df, read_changes()).withColumn(
                "bucket", symbol_bucket("symbol")
            ),
            token,
        )

    return start_foreach_batch(
        usable_ticks(ticks).drop("sec_type"),
        process_batch,
        "watchlist_ticker",
        state_dir,
        every,
    )

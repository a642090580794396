"""Streaming jobs that maintain the latest row per symbol, so views do not have to reread the stream."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit, max_by, struct, to_date
from pyspark.sql.streaming import StreamingQuery

from tapeline.functions.times import parse_bound
from tapeline.operators.advisories import actionable_advisories
from tapeline.operators.ticks import usable_ticks
from tapeline.storage.scratch import materialize
from tapeline.storage.tables import SMALL_TABLE_COMPACTION_INTERVAL, KeyedTable
from tapeline.streaming.runner import (
    DEFAULT_STATE_PARTITIONS,
    start_foreach_batch,
    state_stores,
)


def latest_price_table(spark: SparkSession, path: str) -> KeyedTable:
    schema = (
        "symbol string, seq bigint, event_time timestamp, last_price double, day_low double, day_high double, "
        "day_tick_count bigint"
    )
    return KeyedTable(
        spark, path, schema, ["symbol"], compact_every=SMALL_TABLE_COMPACTION_INTERVAL
    )


def start_latest_price(
    ticks: DataFrame,
    *,
    prices: KeyedTable,
    state_dir: str,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Maintain each symbol's latest trade and that day's price range. A late tick never overwrites a newer price.

    A symbol's latest trade date never decreases, so its row in the output table is the only state required.
    """

    def process_batch(batch_df: DataFrame, token: str) -> None:
        price = col("last_price")
        incoming_df = batch_df.withColumns(
            {
                "day_low": price,
                "day_high": price,
                "day_tick_count": lit(1),
                "new": lit(True),
            }
        )
        daily_df = (
            incoming_df.unionByName(prices.read().withColumn("new", lit(False)))
            .groupBy("symbol", to_date("event_time").alias("day"))
            .agg(
                F.max(struct("event_time", "seq", "last_price")).alias("trade"),
                F.min("day_low").alias("day_low"),
                F.max("day_high").alias("day_high"),
                F.sum("day_tick_count").alias("day_tick_count"),
                bool_or("new").alias("changed"),
            )
        )
        daily_stats = struct(
            "trade.*", "day_low", "day_high", "day_tick_count", "changed"
        )
        latest_df = (
            daily_df.groupBy("symbol")
            .agg(max_by(daily_stats, "day").alias("latest"))
            .select("symbol", "latest.*")
        )
        prices.upsert(latest_df.filter("changed"), token)

    trades_df = usable_ticks(ticks).select("symbol", "seq", "event_time", "last_price")
    return start_foreach_batch(
        trades_df, process_batch, "latest_price", state_dir, every
    )


def current_advisory_table(spark: SparkSession, path: str) -> KeyedTable:
    schema = "symbol string, window_start timestamp, advice string, msg_offset bigint, message_count bigint"
    return KeyedTable(
        spark, path, schema, ["symbol"], compact_every=SMALL_TABLE_COMPACTION_INTERVAL
    )


def start_current_advisories(
    messages: DataFrame,
    *,
    standing: KeyedTable,
    state_dir: str,
    state_partitions: int = DEFAULT_STATE_PARTITIONS,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Maintain each symbol's advice for its latest window. Corrections replace it; advice for older windows doesn't."""
    updates_df = (
        actionable_advisories(messages)
        .withColumn("window_start", parse_bound("window_start"))
        .filter(col("window_start").isNotNull())
        .groupBy("symbol")
        .agg(
            F.max(struct("window_start", "msg_offset", "advice")).alias("latest"),
            count("*").alias("message_count"),
        )
        .select("symbol", "latest.*", "message_count")
    )

    def process_batch(batch_df: DataFrame, token: str) -> None:
        # Materialize even if the table already has this batch; otherwise Spark's state store would not commit.
        standing.upsert(materialize(batch_df), token)

    with state_stores(messages.sparkSession, state_partitions):
        return start_foreach_batch(
            updates_df,
            process_batch,
            "current_advisories",
            state_dir,
            every,
            mode="update",
        )

"""Streaming jobs that monitor feed volume and health."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_list,
    count,
    desc,
    get,
    inline,
    lit,
    row_number,
    struct,
    to_date,
    transform,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from tapeline.functions.times import MINUTE, floor_time
from tapeline.functions.values import is_non_empty
from tapeline.operators.feed_quality import TALLY_SCHEMA, minute_health, minute_tallies
from tapeline.operators.lateness import DEFAULT_WATERMARK_DELAY
from tapeline.operators.ticks import parse_tick_messages
from tapeline.storage.tables import SMALL_TABLE_COMPACTION_INTERVAL, KeyedTable
from tapeline.streaming.runner import start_foreach_batch
from tapeline.streaming.time_log import TimeLog, get_time_range


def feed_health_table(spark: SparkSession, path: str) -> KeyedTable:
    schema = (
        "minute_start timestamp, message_count bigint, valid_count bigint, symbol_count bigint, delayed_count bigint, "
        "max_lag_ms bigint"
    )
    return KeyedTable(spark, path, schema, ["minute_start"])


def start_feed_health(
    messages: DataFrame,
    *,
    health: KeyedTable,
    state_dir: str,
    lag_threshold: timedelta = DEFAULT_WATERMARK_DELAY,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Maintain message volume, validity and lag metrics per minute of arrival.

    Late messages are never dropped. Counts are logged per minute and symbol to keep the distinct symbol count
    exact, and each micro-batch re-aggregates only the minutes that it covers.
    """
    counts_log = TimeLog(
        messages.sparkSession, f"{state_dir}/tallies", TALLY_SCHEMA, "minute_start"
    )

    def process_batch(batch_df: DataFrame, token: str) -> None:
        if time_range := get_time_range(batch_df, floor_time("received_at", MINUTE)):
            counts_log.record(
                minute_tallies(parse_tick_messages(batch_df), lag_threshold),
                time_range,
                token,
            )
            health.upsert(minute_health(counts_log.within(time_range)), token)

    return start_foreach_batch(messages, process_batch, "feed_health", state_dir, every)


class HotSymbolTracker:
    """Estimates the top symbols by tick count for each arrival date, using a fixed number of counters per day.

    Uses the mergeable Misra-Gries summary (Agarwal et al., "Mergeable Summaries", 2012): add a batch's counts, keep
    the largest counters and, if all are in use, subtract the smallest from each. It never overestimates, and it
    underestimates by at most the day's total divided by the number of counters, regardless of micro-batch boundaries.
    """

    def __init__(self, spark: SparkSession, state_dir: str, num_counters: int = 1000):
        self.state_dir = state_dir
        self.counters = num_counters
        counter_type = "struct<place: int, symbol: string, ticks: bigint>"
        schema = f"arrival_date date, day_total bigint, counters array<{counter_type}>"
        self._days = KeyedTable(
            spark,
            f"{state_dir}/counters",
            schema,
            ["arrival_date"],
            compact_every=SMALL_TABLE_COMPACTION_INTERVAL,
        )

    def start(
        self, ticks: DataFrame, *, every: timedelta | None = None
    ) -> StreamingQuery:
        arrivals_df = ticks.filter(is_non_empty("symbol")).select(
            to_date("arrival_time").alias("arrival_date"), "symbol"
        )
        return start_foreach_batch(
            arrivals_df, self._add, "hot_symbols", self.state_dir, every
        )

    def leaders(self, top_n: int = 10) -> DataFrame:
        top_df = self._days.read().select(
            "arrival_date", "day_total", inline(F.slice("counters", 1, top_n))
        )
        return top_df.select(
            "arrival_date",
            "place",
            "symbol",
            "day_total",
            col("ticks").alias("tick_estimate"),
        )

    def _add(self, batch_df: DataFrame, token: str) -> None:
        totals_df = batch_df.groupBy("arrival_date").agg(count("*").alias("added"))
        daily_df = totals_df.join(self._days.read(), "arrival_date", "left")
        rank_window = Window.partitionBy("arrival_date").orderBy(
            desc("ticks"), "symbol"
        )
        top_counters_df = (
            batch_df.withColumn("ticks", lit(1))
            .unionByName(
                daily_df.select("arrival_date", inline("counters")).drop("place")
            )
            .groupBy("arrival_date", "symbol")
            .agg(F.sum("ticks").alias("ticks"))
            # Spark applies this limit within each task before shuffling by date.
            .withColumn("place", row_number().over(rank_window))
            .filter(col("place") <= self.counters)
            .groupBy("arrival_date")
            .agg(
                array_sort(collect_list(struct("place", "symbol", "ticks"))).alias(
                    "largest"
                )
            )
        )
        decrement = zeroifnull(get("largest", self.counters - 1)["ticks"])
        new_counters = transform(
            "largest",
            lambda counter: counter.withField("ticks", counter["ticks"] - decrement),
        )
        updated_df = daily_df.join(top_counters_df, "arrival_date").select(
            "arrival_date",
            (zeroifnull("day_total") + col("added")).alias("day_total"),
            new_counters.alias("counters"),
        )
        self._days.upsert(updated_df, token)

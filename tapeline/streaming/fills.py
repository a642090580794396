"""Streaming job that matches each advisory to the first price at which it could have been filled."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tapeline.functions.times import MINUTE
from tapeline.functions.values import is_finite, is_non_empty
from tapeline.operators.advisories import actionable_advisories, match_first_fills
from tapeline.session import run_concurrently
from tapeline.storage.tables import KeyedTable
from tapeline.streaming.runner import start_foreach_batch
from tapeline.streaming.time_log import TimeLog, get_time_range

DEFAULT_FILL_TIMEOUT = 5 * MINUTE

ADVISORY_LOG_SCHEMA = "msg_offset bigint, symbol string, advice string, time timestamp"
TICK_LOG_SCHEMA = "seq bigint, symbol string, last_price double, time timestamp"


def fill_table(spark: SparkSession, path: str) -> KeyedTable:
    schema = "msg_offset bigint, symbol string, advice string, fill_seq bigint, fill_time timestamp, fill_price double"
    return KeyedTable(spark, path, schema, ["msg_offset"])


def start_advisory_fills(
    messages: DataFrame,
    ticks: DataFrame,
    *,
    fills: KeyedTable,
    state_dir: str,
    fill_timeout: timedelta = DEFAULT_FILL_TIMEOUT,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Match advisories to fill prices, tolerating any amount of lag between the advisory and tick streams.

    A stream-stream join would require a watermark and drop fills when one side lags. Instead, both sides are logged,
    and each micro-batch recomputes only the advisories whose fill window overlaps its time range.
    """
    spark = ticks.sparkSession
    advisory_log = TimeLog(
        spark, f"{state_dir}/advisories", ADVISORY_LOG_SCHEMA, "time"
    )
    tick_log = TimeLog(spark, f"{state_dir}/ticks", TICK_LOG_SCHEMA, "time")

    def process_batch(batch_df: DataFrame, token: str) -> None:
        if not (time_range := get_time_range(batch_df, "time")):
            return
        advisories_df = actionable_advisories(
            batch_df.filter(col("msg_offset").isNotNull())
        )
        run_concurrently(
            spark,
            lambda: advisory_log.record(
                advisories_df.withColumnRenamed("received_at", "time"),
                time_range,
                token,
            ),
            lambda: tick_log.record(
                batch_df.filter(col("seq").isNotNull()), time_range, token
            ),
        )
        affected_df = advisory_log.within(time_range.widened(fill_timeout))
        candidates_df = tick_log.within(time_range.widened(fill_timeout, fill_timeout))
        fills.upsert(match_first_fills(affected_df, candidates_df, fill_timeout), token)

    advisory_stream = messages.select(
        "msg_offset", "received_at", "payload", col("received_at").alias("time")
    )
    valid_ticks_df = ticks.filter(
        is_non_empty("symbol") & is_finite("last_price") & (col("last_price") > 0)
    )
    tick_stream = valid_ticks_df.select(
        "seq", "symbol", "last_price", col("arrival_time").alias("time")
    )
    return start_foreach_batch(
        advisory_stream.unionByName(tick_stream, allowMissingColumns=True),
        process_batch,
        "advisory_fills",
        state_dir,
        every,
    )

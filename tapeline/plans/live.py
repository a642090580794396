"""Streaming trend jobs, run by replaying stored tables.

Each table is replayed as a stream in ``segments`` parts, and the job is stopped and restarted between them. The
result is read from the job's output table and does not depend on the number of segments.
"""

from pyspark.sql import DataFrame, SparkSession

from tapeline.operators.bars import FIVE_MINUTES_SLIDING
from tapeline.operators.trend import advice_schema, trend_schema
from tapeline.plans import sql_parts as sql
from tapeline.plans.market_names import CHARTED_SYMBOL
from tapeline.sinks.chart_store import ChartStore
from tapeline.sinks.rows import (
    TICKER_CONSOLE,
    WINDOW_CONSOLE,
    ConsoleSink,
    TeeSink,
    message_quarantine_table,
    read_console_output,
)
from tapeline.sources.replay import DEFAULT_SEGMENTS, replay_table
from tapeline.sources.tables import read_table
from tapeline.storage.folders import Folder
from tapeline.storage.scratch import new_work_dir
from tapeline.storage.tables import Table
from tapeline.streaming import advice as jobs
from tapeline.streaming.arrival import topic_partition_id
from tapeline.streaming.closing import TrendRule
from tapeline.streaming.runner import DEFAULT_STATE_PARTITIONS, await_all
from tapeline.streaming.watermarked import start_topic_trend


def live_advice_job(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    segments: int = DEFAULT_SEGMENTS,
) -> DataFrame:
    """Run the main job on the tick topic and return its advice. Also write one symbol's ticks to the chart store."""
    work_dir = work_dir or new_work_dir(spark, "live-advice")
    advice_table = Table(spark, f"{work_dir}/advice", advice_schema())
    for messages in replay_table(spark, data_dir, "tick_messages", work_dir, segments):
        jobs.start_live_advice(
            messages,
            advice=advice_table,
            charts=ChartStore(spark, f"{work_dir}/chart_store"),
            charted_symbol=CHARTED_SYMBOL,
            quarantine=message_quarantine_table(spark, f"{work_dir}/quarantine"),
            state_dir=f"{work_dir}/state",
        ).awaitTermination()
    return advice_table.read()


def live_trend_restart(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    segments: int = DEFAULT_SEGMENTS,
) -> DataFrame:
    """Write each closed window's EMAs exactly once across mid-stream restarts, and return the trend table."""
    work_dir = work_dir or new_work_dir(spark, "live-trend")
    trend_table = Table(spark, f"{work_dir}/trend", advice_schema())
    quarantine_table = message_quarantine_table(spark, f"{work_dir}/quarantine")
    for messages in replay_table(spark, data_dir, "tick_messages", work_dir, segments):
        jobs.start_live_trend(
            messages,
            trend=trend_table,
            quarantine=quarantine_table,
            state_dir=f"{work_dir}/state",
        ).awaitTermination()
    return trend_table.read()


LIVE_TREND_SQL = sql.select(
    sql.DECODED_TICKS_CTE,
    sql.closed_bars_cte("decoded"),
    sql.trend_cte(),
    f"""SELECT symbol, strftime(window_start, {sql.WINDOW_BOUND_FORMAT}) AS window_start,
               strftime(window_end, {sql.WINDOW_BOUND_FORMAT}) AS window_end, ema_38, ema_100, coalesce(advice, '') AS advice
        FROM trend""",
)
LIVE_ADVICE_SQL = f"SELECT * FROM ({LIVE_TREND_SQL}) WHERE advice <> ''"


def live_console_job(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    segments: int = DEFAULT_SEGMENTS,
) -> DataFrame:
    """Run the main job, printing and storing every signal and ticker point, and return the console output.

    Console output goes to a text file under ``<work_dir>/console``. ``live-advice --console`` uses stdout instead.
    """
    work_dir = work_dir or new_work_dir(spark, "live-console")
    advice_table = Table(spark, f"{work_dir}/advice", advice_schema())
    with Folder(spark, f"{work_dir}/console").new_text_file() as console_file:
        for messages in replay_table(
            spark, data_dir, "tick_messages", work_dir, segments
        ):
            jobs.start_live_advice(
                messages,
                advice=TeeSink(advice_table, ConsoleSink(WINDOW_CONSOLE, console_file)),
                ticker=ConsoleSink(TICKER_CONSOLE, console_file),
                charts=ChartStore(spark, f"{work_dir}/chart_store"),
                charted_symbol=CHARTED_SYMBOL,
                quarantine=message_quarantine_table(spark, f"{work_dir}/quarantine"),
                state_dir=f"{work_dir}/state",
            ).awaitTermination()
    return read_console_output(
        spark,
        f"{work_dir}/console",
        f"{advice_schema()}, timestamp_str string, last_price double",
    )


PRINTED_RECORDS_SQL = f"""
    SELECT '{WINDOW_CONSOLE}' AS sink, * FROM ({LIVE_ADVICE_SQL})
    UNION ALL BY NAME
    SELECT '{TICKER_CONSOLE}' AS sink, symbol, timestamp_str, last_price
    FROM ({sql.select(sql.DECODED_TICKS_CTE, "SELECT * FROM decoded")}) WHERE symbol = '{CHARTED_SYMBOL}'"""


def live_ticker_job(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    segments: int = DEFAULT_SEGMENTS,
) -> DataFrame:
    """Upsert one symbol's points from the tick topic into the existing chart store, and return that symbol's index."""
    work_dir = work_dir or new_work_dir(spark, "live-ticker")
    chart_store = ChartStore(spark, f"{work_dir}/chart_store")
    chart_store.start_from(read_table(spark, data_dir, "ticker_docs"))
    for messages in replay_table(spark, data_dir, "tick_messages", work_dir, segments):
        jobs.start_live_ticker(
            messages,
            charts=chart_store,
            charted_symbol=CHARTED_SYMBOL,
            quarantine=message_quarantine_table(spark, f"{work_dir}/quarantine"),
            state_dir=f"{work_dir}/state",
        ).awaitTermination()
    return chart_store.index(CHARTED_SYMBOL.lower())


CHARTED_INDEX_SQL = sql.select(
    sql.DECODED_TICKS_CTE,
    f"""written AS (
        SELECT * FROM ticker_docs WHERE index_name = lower('{CHARTED_SYMBOL}')
        UNION ALL
        SELECT lower(symbol), timestamp_str, last_price, received_at FROM decoded WHERE symbol = '{CHARTED_SYMBOL}')""",
    "SELECT index_name, timestamp_str, last_price, max(indexed_at) AS indexed_at FROM written GROUP BY ALL",
)


def backfill_then_live(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    segments: int = DEFAULT_SEGMENTS,
) -> DataFrame:
    """Backfill EMA state from the tick archive, continue from the tick topic, and return the live advice."""
    work_dir = work_dir or new_work_dir(spark, "backfill")
    advice_table = Table(spark, f"{work_dir}/advice", trend_schema())
    for messages in replay_table(spark, data_dir, "tick_messages", work_dir, segments):
        jobs.start_after_backfill(
            read_table(spark, data_dir, "ticks"),
            messages,
            advice=advice_table,
            quarantine=message_quarantine_table(spark, f"{work_dir}/quarantine"),
            state_dir=f"{work_dir}/state",
        ).awaitTermination()
    return advice_table.read().drop("window_end")


WARMED_UP_ADVICE_SQL = sql.select(
    sql.USABLE_TICKS_CTE,
    sql.bars_cte(name="history"),
    sql.DECODED_TICKS_CTE,
    sql.closed_bars_cte("decoded", name="live"),
    """bars AS (
        SELECT *, false AS is_live FROM history
        UNION ALL
        SELECT *, true FROM live WHERE coalesce(window_start > (SELECT max(window_start) FROM history), true))""",
    sql.trend_cte(),
    "SELECT symbol, window_start, ema_38, ema_100, advice FROM trend WHERE is_live AND advice IS NOT NULL",
)


def stream_bars_5m(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    segments: int = DEFAULT_SEGMENTS,
) -> DataFrame:
    """Build five-minute bars, emitting each once event time is ten seconds past its window end."""
    work_dir = work_dir or new_work_dir(spark, "live-bars")
    bars_table = Table(spark, f"{work_dir}/bars", jobs.BAR_SCHEMA)
    for ticks in replay_table(
        spark,
        data_dir,
        "ticks",
        work_dir,
        segments,
        without=["sec_type", "arrival_time"],
    ):
        jobs.start_bars(
            ticks, bars=bars_table, state_dir=f"{work_dir}/state"
        ).awaitTermination()
    return bars_table.read()


CLOSED_BARS_SQL = sql.select(
    sql.USABLE_TICKS_CTE,
    sql.closed_bars_cte(),
    "SELECT * EXCLUDE (close_seq) FROM bars",
)


def stream_arrival_bars(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    segments: int = DEFAULT_SEGMENTS,
) -> DataFrame:
    """Build one-minute bars per root symbol by arrival time, with no watermark delay.

    Intended for feeds with unreliable event times.
    """
    work_dir = work_dir or new_work_dir(spark, "arrival-bars")
    bars_table = Table(spark, f"{work_dir}/bars", jobs.BAR_SCHEMA)
    for ticks in replay_table(
        spark, data_dir, "ticks", work_dir, segments, without=["sec_type", "event_time"]
    ):
        jobs.start_arrival_bars(
            ticks, bars=bars_table, state_dir=f"{work_dir}/state"
        ).awaitTermination()
    return bars_table.read().withColumnRenamed("symbol", "root").drop("window_end")


ARRIVAL_BARS_SQL = sql.select(
    f"""used AS (
        SELECT seq, split_part(symbol, '.', 1) AS symbol, arrival_time AS event_time, last_price
        FROM ticks WHERE isfinite(last_price) AND {sql.HAS_EXCHANGE_SUFFIX})""",
    sql.closed_bars_cte(minutes=1, step=1, delay=0),
    "SELECT symbol AS root, window_start, first_price, close_price, tick_count FROM bars",
)


def stream_sliding_advice(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    segments: int = DEFAULT_SEGMENTS,
) -> DataFrame:
    """Generate live advice from five-minute windows with a one-minute slide."""
    work_dir = work_dir or new_work_dir(spark, "sliding-advice")
    advice_table = Table(spark, f"{work_dir}/advice", trend_schema())
    config = TrendRule(windows=FIVE_MINUTES_SLIDING)
    for ticks in replay_table(
        spark,
        data_dir,
        "ticks",
        work_dir,
        segments,
        without=["sec_type", "arrival_time"],
    ):
        jobs.start_tick_advice(
            ticks, advice=advice_table, state_dir=f"{work_dir}/state", rule=config
        ).awaitTermination()
    return advice_table.read()


SLIDING_ADVICE_SQL = sql.select(
    sql.USABLE_TICKS_CTE,
    sql.closed_bars_cte(step=1),
    sql.trend_cte(),
    "SELECT symbol, window_start, window_end, ema_38, ema_100, advice FROM trend WHERE advice IS NOT NULL",
)


def stream_watermarked_trend(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    segments: int = DEFAULT_SEGMENTS,
    partitions: int = 1,
    state_partitions: int = DEFAULT_STATE_PARTITIONS,
) -> DataFrame:
    """Compute the tick topic's trend using Spark's native watermarks and state store.

    Unlike in the other jobs, segment boundaries affect which ticks are late.
    ``partitions`` is the number of topic partitions whose offsets are interleaved in the ``msg_offset`` column.
    """
    work_dir = work_dir or new_work_dir(spark, "watermarked-trend")
    paths = {"output_dir": f"{work_dir}/trend", "state_dir": f"{work_dir}/state"}
    quarantine_table = message_quarantine_table(spark, f"{work_dir}/quarantine")
    for messages in replay_table(spark, data_dir, "tick_messages", work_dir, segments):
        streams = [
            messages.filter(topic_partition_id("msg_offset", partitions) == i)
            for i in range(partitions)
        ]
        await_all(
            start_topic_trend(
                streams,
                quarantine=quarantine_table,
                state_partitions=state_partitions,
                **paths,
            )
        )
    return spark.read.schema(trend_schema()).parquet(f"{work_dir}/trend")

"""Test long-running streaming jobs: many micro-batches, backlogs, out-of-order batches and lagging partitions."""

import random

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from tapeline import schemas
from tapeline.functions.times import SECOND
from tapeline.operators.trend import advice_schema, compute_tick_trend, trend_schema
from tapeline.sinks.chart_store import ChartStore
from tapeline.sinks.rows import message_quarantine_table
from tapeline.sources.topics import FolderTopic
from tapeline.storage.tables import Table
from tapeline.streaming import advice, archive, monitoring
from tapeline.streaming.closing import TrendRule, TrendTracker
from tapeline.streaming.runner import await_all
from tapeline.streaming.silences import SILENCE_SCHEMA, SilenceMonitor
from tapeline.streaming.watermarked import start_topic_trend
from tests.support import (
    time_after_open,
    make_df,
    make_messages_df,
    payload,
    collect_sorted_rows,
    make_ticks_df,
)


def test_backlog_is_processed_in_ordered_micro_batches_with_bounded_commit_folders(
    spark, tmp_path, set_conf
):
    payloads = [payload("A.FR", time_after_open(n), str(100 + n)) for n in range(30)]
    topic = FolderTopic(spark, f"{tmp_path}/topic", batch_bytes=1)
    set_conf("spark.sql.files.maxRecordsPerFile", "1")
    topic.restore(make_messages_df(spark, payloads).repartition(4))
    set_conf("spark.sql.files.maxRecordsPerFile", "0")

    output_dir = tmp_path / "out"
    signals = Table(spark, f"{output_dir}/advice", advice_schema())
    charts = ChartStore(spark, f"{output_dir}/charts")
    ticks = archive.live_archive_table(spark, f"{output_dir}/ticks")
    health = monitoring.feed_health_table(spark, f"{output_dir}/feed")

    def make_job_kwargs(job_name):
        return {
            "quarantine": message_quarantine_table(
                spark, f"{output_dir}/{job_name}/quarantine"
            ),
            "state_dir": f"{output_dir}/{job_name}/state",
        }

    stream = topic.read_stream()
    queries = [
        advice.start_live_advice(
            stream,
            advice=signals,
            charts=charts,
            charted_symbol="A.FR",
            **make_job_kwargs("main"),
        ),
        archive.start_tick_archive(stream, archive=ticks, **make_job_kwargs("archive")),
        monitoring.start_feed_health(
            stream, health=health, state_dir=f"{output_dir}/health"
        ),
    ]
    await_all(queries)

    assert [len(query.recentProgress) for query in queries] == [30, 30, 30]
    assert collect_sorted_rows(signals.read(), "window_start", "advice") == [
        ("2024-02-12 09:05:00", "Buy")
    ]
    assert (
        charts.index("a.fr").count()
        == ticks.read().count()
        == health.read().first().message_count
        == 30
    )
    assert len(signals.commits()) == 1 and not list(
        output_dir.glob("*/quarantine/commit=*")
    )
    assert all(
        len(list(commit.parent.glob("commit=*"))) <= 9
        for commit in output_dir.rglob("commit=*")
    )


@pytest.mark.parametrize("job", ["bars", "silences"])
def test_out_of_sequence_batch_fails_query(spark, tmp_path, job):
    ticks = make_ticks_df(spark, [("A", time_after_open(5 * n), 1.0) for n in range(6)])
    source = Table(spark, f"{tmp_path}/ticks", schemas.TICKS)

    def run_batch(predicate):
        source.append(ticks.filter(predicate))
        if job == "bars":
            bars = Table(spark, f"{tmp_path}/bars", advice.BAR_SCHEMA)
            query = advice.start_bars(
                source.read_stream(), bars=bars, state_dir=f"{tmp_path}/state"
            )
        else:
            alerts = Table(spark, f"{tmp_path}/alerts", SILENCE_SCHEMA)
            query = SilenceMonitor(spark, f"{tmp_path}/state").start(
                source.read_stream(), alerts=alerts
            )
        query.awaitTermination()

    run_batch("seq > 3")
    with pytest.raises(StreamingQueryException, match="seq 1 came after 6"):
        run_batch("seq <= 3")


def test_topic_replacement_fails_active_readers_but_not_new_readers(spark, tmp_path):
    topic = FolderTopic(spark, f"{tmp_path}/topic")
    health = monitoring.feed_health_table(spark, f"{tmp_path}/health")
    topic.restore(make_messages_df(spark, [payload()]))
    query = monitoring.start_feed_health(
        topic.read_stream(), health=health, state_dir=f"{tmp_path}/a", every=SECOND / 10
    )
    try:
        query.processAllAvailable()
        topic.restore(make_messages_df(spark, [payload()] * 2))
        with pytest.raises(StreamingQueryException, match="was replaced"):
            query.awaitTermination(60)
    finally:
        query.stop()
    monitoring.start_feed_health(
        topic.read_stream(), health=health, state_dir=f"{tmp_path}/b"
    ).awaitTermination()
    assert collect_sorted_rows(health.read(), "message_count") == [(2,)]


@pytest.fixture
def two_partitions():
    """Return trades over the same 45 minutes for symbol A (even offsets) and symbol B (odd offsets)."""
    rng = random.Random(3)
    return [
        (n, "AB"[n % 2], time_after_open(n // 2, 20), round(rng.uniform(90, 110), 2))
        for n in range(90)
    ]


def collect_closed_window_trend(spark, trades):
    ticks = make_ticks_df(spark, [trade[1:] for trade in trades])
    return collect_sorted_rows(
        compute_tick_trend(ticks).filter(col("window_end") <= time_after_open(40)),
        "symbol",
        "window_start",
        "ema_38",
    )


def test_windows_close_independently_per_partition(spark, tmp_path, two_partitions):
    ticks = make_df(
        spark,
        two_partitions,
        "seq bigint, symbol string, event_time timestamp, last_price double",
    )
    tracker = TrendTracker(spark, str(tmp_path), TrendRule(partitions=2))
    closed_windows = []
    for symbol in "AB":
        trend = tracker.advance(ticks.filter(col("symbol") == symbol), symbol)
        closed_windows += collect_sorted_rows(trend, "symbol", "window_start", "ema_38")
    assert (
        closed_windows == collect_closed_window_trend(spark, two_partitions)
        and len(closed_windows) == 16
    )
    with pytest.raises(ValueError, match="key the topic by symbol"):
        tracker.advance(
            make_df(
                spark, [(101, "A", time_after_open(44), 1.0)], ticks.schema.toDDL()
            ),
            "stray",
        )


def test_watermarked_trend_waits_for_lagging_partition_and_quarantines_invalid_messages(
    spark, tmp_path, two_partitions
):
    partition_logs = {
        symbol: Table(spark, f"{tmp_path}/{symbol}", schemas.MESSAGES)
        for symbol in "AB"
    }
    quarantine = message_quarantine_table(spark, f"{tmp_path}/quarantine")
    job_kwargs = {
        "output_dir": f"{tmp_path}/trend",
        "state_dir": f"{tmp_path}/state",
        "quarantine": quarantine,
    }
    streams = [log.read_stream() for log in partition_logs.values()]
    queries = start_topic_trend(
        streams, state_partitions=3, every=SECOND / 10, **job_kwargs
    )
    try:
        for offset, (partition_symbol, log) in enumerate(partition_logs.items(), 100):
            trades = [trade for trade in two_partitions if trade[1] == partition_symbol]
            valid_messages = [
                (n, time, payload(symbol, time, str(price)))
                for n, symbol, time, price in trades
            ]
            log.append(
                make_df(
                    spark,
                    [*valid_messages, (offset, time_after_open(), "{made-up damage")],
                    schemas.MESSAGES,
                )
            )
            for query in queries:
                query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    trend = spark.read.schema(trend_schema()).parquet(f"{tmp_path}/trend")
    assert collect_sorted_rows(
        trend, "symbol", "window_start", "ema_38"
    ) == collect_closed_window_trend(spark, two_partitions)
    assert collect_sorted_rows(quarantine.read(), "msg_offset", "reason") == [
        (100, "bad_json"),
        (101, "bad_json"),
    ]
    assert len(list(tmp_path.glob("state/checkpoint/state/0/[0-9]*"))) == 3

"""Tests for streaming job restarts, retries and batch boundaries. ``test_queries`` compares their results with SQL."""

import random
from collections import Counter
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error, year

from tapeline import schemas
from tapeline.functions.times import DAY, SECOND
from tapeline.operators.ticks import parse_tick_messages, messages_to_ticks
from tapeline.operators.trend import (
    Spans,
    advice_schema,
    compute_tick_trend,
    trend_schema,
)
from tapeline.plans.live import stream_watermarked_trend
from tapeline.sinks.chart_store import ChartStore
from tapeline.sinks.rows import message_quarantine_table
from tapeline.sources.replay import replay
from tapeline.sources.tables import read_table
from tapeline.storage.tables import Table
from tapeline.streaming import advice, archive, boards, fills, monitoring
from tapeline.streaming.closing import TrendRule, TrendTracker
from tapeline.streaming.watermarked import start_watermarked_trend
from tests.support import (
    time_after_open,
    make_df,
    make_messages_df,
    payload,
    collect_sorted_rows,
    make_ticks_df,
)


def fail_once(monkeypatch, sink, method_name, after_writing):
    """Patch the sink so its next write fails the job, either before or after the rows are written."""
    original_write = getattr(sink, method_name)

    def failing_write(*args):
        monkeypatch.undo()
        if after_writing:
            original_write(*args)
        raise OSError("made-up crash")

    monkeypatch.setattr(sink, method_name, failing_write)


def crash_and_restart(start_job):
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        start_job().awaitTermination()
    start_job().awaitTermination()


@pytest.mark.parametrize("after_writing", [False, True])
def test_live_advice_writes_exactly_once_after_batch_failure(
    spark, tmp_path, monkeypatch, after_writing
):
    topic = Table(spark, f"{tmp_path}/topic", schemas.MESSAGES)
    advice_table = Table(spark, f"{tmp_path}/advice", advice_schema())
    charts = ChartStore(spark, f"{tmp_path}/charts")
    quarantine = message_quarantine_table(spark, f"{tmp_path}/quarantine")

    def start_job():
        sinks = {"advice": advice_table, "charts": charts, "quarantine": quarantine}
        return advice.start_live_advice(
            topic.read_stream(),
            charted_symbol="A.FR",
            state_dir=f"{tmp_path}/state",
            **sinks,
        )

    topic.append(
        make_messages_df(
            spark,
            [
                payload("A.FR", time_after_open(0), "100"),
                payload("A.FR", time_after_open(6), "90"),
            ],
        )
    )
    start_job().awaitTermination()
    late_payload = payload("A.FR", time_after_open(1), "500")
    duplicate_payload = payload("A.FR", time_after_open(0), "100.0")
    topic.append(
        make_messages_df(
            spark,
            [
                late_payload,
                duplicate_payload,
                "[1]",
                payload("A.FR", time_after_open(5), "110"),
                payload("B.FR", time_after_open(10, 10)),
            ],
            3,
        )
    )
    fail_once(monkeypatch, advice_table, "append", after_writing)
    crash_and_restart(start_job)

    assert collect_sorted_rows(
        advice_table.read(), "window_start", "ema_38", "advice"
    ) == [("2024-02-12 09:05:00", 100.5128205128205, "Buy")]
    assert collect_sorted_rows(charts.index("a.fr"), "last_price") == [
        (90.0,),
        (100.0,),
        (110.0,),
        (500.0,),
    ]
    assert collect_sorted_rows(charts.index_names()) == [("a.fr",)]
    assert collect_sorted_rows(quarantine.read()) == [(5, "bad_json", "[1]")]

    idle_query = start_job()
    idle_query.awaitTermination()
    assert sum(progress.numInputRows for progress in idle_query.recentProgress) == 0


def test_restarted_job_reads_only_unprocessed_files(spark, tmp_path):
    close_prices = ["100", "110", "80", "80"]
    topic = Table(spark, f"{tmp_path}/topic", schemas.MESSAGES)
    messages_df = make_messages_df(
        spark,
        [
            payload("A.FR", time_after_open(5 * i, 10), price)
            for i, price in enumerate(close_prices)
        ],
    )
    for file_filter in ("msg_offset <= 2", "msg_offset > 2"):
        topic.append(messages_df.filter(file_filter).coalesce(1))
    rate_limited_reader = spark.readStream.schema(schemas.MESSAGES).option(
        "maxFilesPerTrigger", 1
    )
    trend_table = Table(spark, f"{tmp_path}/trend", advice_schema())
    start_job = partial(
        advice.start_live_trend,
        rate_limited_reader.parquet(f"{tmp_path}/topic/commit=*"),
        trend=trend_table,
        quarantine=message_quarantine_table(spark, f"{tmp_path}/quarantine"),
        state_dir=f"{tmp_path}/state",
    )

    initial_query = start_job(every=3650 * DAY)
    while not initial_query.recentProgress:
        initial_query.awaitTermination(0.2)
    initial_query.stop()
    assert collect_sorted_rows(trend_table.read(), "advice", "advice_timestamp") == [
        ("", -1)
    ]

    restarted_query = start_job()
    restarted_query.awaitTermination()
    assert [progress.numInputRows for progress in restarted_query.recentProgress] == [2]
    assert [
        signal
        for _, signal in collect_sorted_rows(
            trend_table.read(), "window_start", "advice"
        )
    ] == ["", "Buy", "Sell"]


def test_backfill_is_read_only_at_cutover_and_its_windows_stay_closed(spark, tmp_path):
    history_df = make_ticks_df(
        spark, [("A.FR", time_after_open(0), 100.0), ("B.FR", time_after_open(5), 1.0)]
    )
    unreadable_df = history_df.withColumn(
        "last_price", raise_error("history was read again").cast("double")
    )
    live_payloads = [
        payload("A.FR", time_after_open(6), "500"),
        payload("A.FR", time_after_open(10), "90"),
        payload("B.FR", time_after_open(16), "1"),
    ]
    advice_table = Table(spark, f"{tmp_path}/advice", trend_schema())
    sinks = {
        "advice": advice_table,
        "quarantine": message_quarantine_table(spark, f"{tmp_path}/quarantine"),
    }
    for backfill_df, stream in zip(
        [history_df, unreadable_df],
        replay(make_messages_df(spark, live_payloads), "msg_offset", f"{tmp_path}/log"),
    ):
        advice.start_after_backfill(
            backfill_df, stream, state_dir=f"{tmp_path}/state", **sinks
        ).awaitTermination()
    assert collect_sorted_rows(
        advice_table.read(), "symbol", "window_start", "advice"
    ) == [("A.FR", time_after_open(10), "Sell")]


def test_rejects_state_saved_with_different_config(spark, tmp_path):
    TrendTracker(spark, str(tmp_path)).advance(
        make_ticks_df(spark, [("A", time_after_open(), 1.0)]), "first"
    )
    for config in TrendRule(spans=Spans(5, 26)), TrendRule(delay=SECOND):
        with pytest.raises(ValueError, match="other settings"):
            TrendTracker(spark, str(tmp_path), config)


def test_running_job_drops_late_tick_in_first_batch_after_window_closes(
    spark, tmp_path
):
    ticks_df = make_ticks_df(
        spark,
        [
            ("A", time_after_open(4), 1.0),
            ("A", time_after_open(1), 2.0),
            ("B", time_after_open(5, 10), 3.0),
            ("A", time_after_open(2), 4.0),
            ("A", time_after_open(11), 5.0),
        ],
    )
    ticks_table = Table(spark, f"{tmp_path}/ticks", schemas.TICKS)
    bars_table = Table(spark, f"{tmp_path}/bars", advice.BAR_SCHEMA)
    query = advice.start_bars(
        ticks_table.read_stream(),
        bars=bars_table,
        state_dir=f"{tmp_path}/state",
        every=SECOND / 10,
    )
    try:
        for batch_filter in ("seq < 2", "seq in (2, 3)", "seq > 3"):
            ticks_table.append(ticks_df.filter(batch_filter))
            query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(bars_table.read()) == [
        ("A", time_after_open(0), time_after_open(5), 1.0, 2.0, 2),
        ("B", time_after_open(5), time_after_open(10), 3.0, 3.0, 1),
    ]


def test_watermarked_trend_matches_batch_trend_for_closed_windows(spark, tmp_path):
    rng = random.Random(4)
    original_conf = spark.conf.getAll
    ticks_df = make_ticks_df(
        spark,
        [
            (
                rng.choice("AB"),
                time_after_open(minute, -rng.randrange(10)),
                rng.uniform(90, 110),
            )
            for minute in range(120)
        ],
    )
    for stream in replay(ticks_df, "seq", f"{tmp_path}/log", segments=2):
        start_watermarked_trend(
            stream,
            output_dir=f"{tmp_path}/trend",
            state_dir=f"{tmp_path}/state",
            state_partitions=3,
        ).awaitTermination()
    actual_df = spark.read.schema(trend_schema()).parquet(f"{tmp_path}/trend")
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(
        compute_tick_trend(ticks_df).filter(col("window_end") <= time_after_open(115)),
        *actual_df.columns,
    )
    assert spark.conf.getAll == original_conf


def test_watermark_drops_only_pre_epoch_ticks_in_single_batch(spark, odd_dir):
    ticks_df = messages_to_ticks(
        parse_tick_messages(read_table(spark, odd_dir, "tick_messages"))
    )
    watermark = ticks_df.agg(F.max("event_time")).first()[0] - 10 * SECOND
    actual_df = stream_watermarked_trend(spark, odd_dir, segments=1, state_partitions=3)
    expected_df = compute_tick_trend(
        ticks_df.filter(year("event_time") >= 1970)
    ).filter(col("window_end") <= watermark)
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(
        expected_df, *actual_df.columns
    )


def test_latest_price_upsert_is_idempotent_on_batch_retry(spark, tmp_path, monkeypatch):
    prices_table = boards.latest_price_table(spark, f"{tmp_path}/prices")
    [stream] = replay(
        make_ticks_df(
            spark,
            [
                ("A", time_after_open(2), 1.0),
                ("A", time_after_open(1), 3.0),
                ("A", time_after_open(-1440), 9.0),
            ],
        ),
        "seq",
        f"{tmp_path}/log",
        1,
    )
    fail_once(monkeypatch, prices_table, "upsert", after_writing=True)
    crash_and_restart(
        lambda: boards.start_latest_price(
            stream, prices=prices_table, state_dir=f"{tmp_path}/state"
        )
    )
    assert collect_sorted_rows(prices_table.read()) == [
        ("A", 1, time_after_open(2), 1.0, 1.0, 3.0, 2)
    ]


def test_current_advisory_upsert_is_idempotent_on_batch_retry(
    spark, tmp_path, monkeypatch
):
    advisories_table = boards.current_advisory_table(spark, f"{tmp_path}/standing")
    payloads = [
        f'{{"symbol": "A", "window_start": "{time_after_open(start_minute)}", "advice": "{signal}"}}'
        for start_minute, signal in [(5, "Buy"), (0, "Sell")]
    ]
    [stream] = replay(
        make_messages_df(spark, payloads), "msg_offset", f"{tmp_path}/log", 1
    )
    fail_once(monkeypatch, advisories_table, "upsert", after_writing=True)
    crash_and_restart(
        lambda: boards.start_current_advisories(
            stream, standing=advisories_table, state_dir=f"{tmp_path}/state"
        )
    )
    assert collect_sorted_rows(advisories_table.read()) == [
        ("A", time_after_open(5), "Buy", 1, 2)
    ]


def test_watchlist_changes_take_effect_without_restart(spark, tmp_path):
    ticks_df = make_ticks_df(
        spark,
        [
            ("A", time_after_open(0), 1.0),
            ("B", time_after_open(0), 2.0),
            ("A", time_after_open(2), 3.0),
            ("B", time_after_open(2), 4.0),
        ],
    )
    ticks_table = Table(spark, f"{tmp_path}/ticks", schemas.TICKS)
    changes_table = Table(spark, f"{tmp_path}/changes", schemas.WATCHLIST_CHANGES)
    points_table = archive.watched_points_table(spark, f"{tmp_path}/points")
    changes_by_batch = {
        "seq <= 2": [(1, "A", True, time_after_open(0))],
        "seq > 2": [
            (2, "A", False, time_after_open(1)),
            (3, "B", True, time_after_open(1)),
        ],
    }
    query = archive.start_watchlist_ticker(
        ticks_table.read_stream(),
        changes_table.read,
        points=points_table,
        state_dir=f"{tmp_path}/state",
        every=SECOND / 10,
    )
    try:
        for batch_filter, new_changes in changes_by_batch.items():
            changes_table.append(make_df(spark, new_changes, schemas.WATCHLIST_CHANGES))
            ticks_table.append(ticks_df.filter(batch_filter))
            query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(points_table.read(), "seq", "change_id") == [
        (1, 1),
        (4, 3),
    ]


@pytest.mark.parametrize("order", [("advisories", "ticks"), ("ticks", "advisories")])
def test_advisory_fills_do_not_depend_on_which_stream_arrives_first(
    spark, tmp_path, order
):
    advisories = [
        (offset, time_after_open(minute), '{"symbol": "A", "advice": "Buy"}')
        for offset, minute in enumerate([0, 4, 600, 1440], 1)
    ]
    input_dfs = {
        "advisories": make_df(spark, advisories, schemas.MESSAGES),
        "ticks": make_ticks_df(
            spark,
            [
                ("A", time_after_open(0), 1.0),
                ("A", time_after_open(6), 2.0),
                ("A", time_after_open(5), 3.0),
                ("A", time_after_open(1441), 4.0),
            ],
        ),
    }
    source_tables = {
        name: Table(spark, f"{tmp_path}/{name}", df.schema.toDDL())
        for name, df in input_dfs.items()
    }
    fills_table = fills.fill_table(spark, f"{tmp_path}/fills")
    for name in order:
        source_tables[name].append(input_dfs[name])
        streams = [table.read_stream() for table in source_tables.values()]
        fills.start_advisory_fills(
            *streams, fills=fills_table, state_dir=f"{tmp_path}/state"
        ).awaitTermination()
    assert collect_sorted_rows(fills_table.read(), "msg_offset", "fill_seq") == [
        (1, 3),
        (2, 2),
        (4, 4),
    ]


def test_hot_symbol_estimates_stay_within_error_bound_with_few_counters(
    spark, tmp_path
):
    rng, num_counters = random.Random(5), 50
    skewed_ids = rng.choices(range(2000), [1 / rank for rank in range(1, 2001)], k=6000)
    trades = [(f"S{symbol_id}", time_after_open(), 1.0) for symbol_id in skewed_ids] + [
        (f"S{symbol_id}", time_after_open(1440), 1.0) for symbol_id in range(500)
    ]
    tracker = monitoring.HotSymbolTracker(spark, f"{tmp_path}/state", num_counters)
    for stream in replay(
        make_ticks_df(spark, rng.sample(trades, len(trades))),
        "seq",
        f"{tmp_path}/log",
        segments=3,
    ):
        tracker.start(stream).awaitTermination()

    ranked_rows = tracker.leaders().orderBy("place").collect()
    for day in (time_after_open(), time_after_open(1440)):
        exact_counts = Counter(
            symbol for symbol, event_time, _ in trades if event_time == day
        )
        day_rows = [row for row in ranked_rows if row.arrival_date == day.date()]
        error_bound, top_symbols = exact_counts.total() / num_counters, {
            row.symbol for row in day_rows
        }
        assert [(row.place, row.day_total) for row in day_rows] == [
            (rank, exact_counts.total()) for rank in range(1, 11)
        ]
        assert all(
            0 <= exact_counts[row.symbol] - row.tick_estimate <= error_bound
            for row in day_rows
        )
        assert (
            max(exact_counts[symbol] for symbol in exact_counts.keys() - top_symbols)
            <= min(exact_counts[symbol] for symbol in top_symbols) + error_bound
        )

"""Test batch job outputs and idempotency."""

import json
from datetime import date

import pytest
from pyspark.sql.functions import col, lit

from tapeline import schemas
from tapeline.jobs import advisories, archive, charts, indexes, redrive
from tapeline.operators.ticks import first_copies
from tapeline.operators.trend import state_schema
from tapeline.sinks.bulk import RequestFiles, RequestLimits
from tapeline.sinks.chart_store import ChartStore
from tapeline.sinks.rows import message_quarantine_table
from tapeline.sources.topics import FolderTopic
from tests.support import (
    MARKET_OPEN,
    assert_same_rows,
    time_after_open,
    make_df,
    make_messages_df,
    payload,
    collect_sorted_rows,
    make_ticks_from_closes,
    make_ticks_df,
)

VOLATILE_CLOSES = {"A.FR": [100.0, 110.0, 80.0, 80.0, 150.0], "B.NL": [5.0, 4.0]}
MINUTES_PER_DAY = 1440


def test_compaction_keeps_undated_ticks_and_overwrites_table(spark, tmp_path):
    nan = float("nan")
    ticks = make_ticks_df(
        spark,
        [
            ("A", time_after_open(), -0.0),
            ("A", time_after_open(), 0.0),
            (None, None, nan),
            (None, None, nan),
            ("A", time_after_open(), 1.0),
        ],
    )
    for _ in range(2):
        table = archive.compact_ticks(ticks, str(tmp_path))
    compacted_df = table.read().withColumn(
        "last_price", col("last_price").cast("string")
    )
    expected = [
        (1, "-0.0", MARKET_OPEN.date(), 2),
        (3, "NaN", None, 2),
        (5, "1.0", MARKET_OPEN.date(), 1),
    ]
    assert (
        collect_sorted_rows(compacted_df, "seq", "last_price", "trade_date", "copies")
        == expected
    )


def test_compaction_fails_on_row_count_mismatch(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        archive, "first_copies", lambda ticks: first_copies(ticks).filter("seq > 1")
    )
    with pytest.raises(RuntimeError, match="6 rows, but there were 7"):
        archive.compact_ticks(
            make_ticks_from_closes(spark, VOLATILE_CLOSES), str(tmp_path)
        )


def test_bar_table_handles_repeated_overlapping_and_out_of_order_loads(spark, tmp_path):
    rows = [
        (
            seq,
            "A",
            "E",
            time_after_open(),
            time_after_open(seq * MINUTES_PER_DAY),
            price,
        )
        for seq, price in enumerate([5.0, 9.0, 7.0])
    ]
    ticks = make_df(spark, rows, schemas.TICKS)
    for start_day, end_day in [(14, 14), (12, 12), (14, 14), (12, 14)]:
        bars = archive.BarTable(spark, str(tmp_path))
        bars.load(ticks, date(2024, 2, start_day), date(2024, 2, end_day))
    assert collect_sorted_rows(bars.read()) == [
        ("A", MARKET_OPEN, 5.0, 7.0, 5.0, 9.0, 3, date(2024, 2, 12), date(2024, 2, 14))
    ]


def test_resume_trend_preserves_idle_symbol_state_and_rerun_is_noop(spark, tmp_path):
    ticks = make_ticks_from_closes(spark, VOLATILE_CLOSES)
    saved_state = make_df(
        spark,
        [
            ("A.FR", time_after_open(10), 100.1, 100.0),
            ("IDLE.FR", time_after_open(), 1.0, 2.0),
        ],
        state_schema(),
    )
    trend = archive.resume_trend(ticks, saved_state, str(tmp_path))
    assert collect_sorted_rows(trend, "symbol", "window_start", "advice", "resumed")[
        0
    ] == ("A.FR", time_after_open(10), "Sell", True)

    state = archive.trend_state_table(spark, str(tmp_path))
    first_run_state = collect_sorted_rows(state.read())
    assert [row[:2] for row in first_run_state] == [
        ("A.FR", time_after_open(25)),
        ("B.NL", time_after_open(10)),
        ("IDLE.FR", time_after_open()),
    ]
    assert archive.resume_trend(ticks, state.read(), str(tmp_path)).isEmpty()
    assert collect_sorted_rows(state.read()) == first_run_state


def test_publishes_only_new_signals_in_order(spark, tmp_path):
    existing_signal = json.dumps(
        {"symbol": "A.FR", "window_start": "2024-02-12 09:10:00", "advice": "Sell"}
    )
    topic = FolderTopic(spark, str(tmp_path))
    topic.restore(make_messages_df(spark, [existing_signal, existing_signal, None]))
    for _ in range(2):
        advisories.publish_new_signals(
            make_ticks_from_closes(spark, VOLATILE_CLOSES), topic
        )
    published_signals = [
        json.loads(text)
        for _, text in collect_sorted_rows(topic.read(), "msg_offset", "payload")[3:]
    ]
    assert [
        (m["symbol"], m["window_start"][11:16], m["publish_no"])
        for m in published_signals
    ] == [
        ("A.FR", "09:05", 1),
        ("A.FR", "09:20", 2),
        ("B.NL", "09:05", 1),
    ]


def test_exports_advisories_as_json_and_quarantines_invalid_messages(spark, tmp_path):
    advisories.export_advisories(
        make_messages_df(spark, ['{"symbol": "A.FR"}', "[1]"]), str(tmp_path)
    )
    exported_rows = [
        json.loads(line)
        for file in tmp_path.glob("advisories/commit=*/*.json")
        for line in file.read_text().splitlines()
    ]
    assert [
        (row["msg_offset"], row["symbol"], row["advice"]) for row in exported_rows
    ] == [(1, "A.FR", None)]
    assert collect_sorted_rows(
        message_quarantine_table(spark, f"{tmp_path}/quarantine").read()
    ) == [(2, "bad_json", "[1]")]


def test_signal_indexing_is_idempotent(spark, tmp_path):
    index = indexes.signal_index(spark, str(tmp_path))
    for _ in range(2):
        indexes.index_signals(make_ticks_from_closes(spark, VOLATILE_CLOSES), index)
    assert index.read().count() == 4
    assert index.read().columns == list(indexes.SIGNAL_FIELDS)


def test_indexing_fails_if_document_is_not_stored(spark, tmp_path, monkeypatch):
    index = indexes.signal_index(spark, str(tmp_path))
    monkeypatch.setattr(
        index,
        "upsert",
        lambda documents: index.append(documents.filter("symbol = 'A.FR'")),
    )
    with pytest.raises(RuntimeError, match="1 signal document"):
        indexes.index_signals(make_ticks_from_closes(spark, VOLATILE_CLOSES), index)


def test_instrument_bulk_requests_respect_limits_and_keep_action_document_pairs_intact(
    spark, tmp_path
):
    rows = [
        ('a"\n\n\\é ', None, ""),
        ("x" * 500, "E", None),
        *[("A.FR", "E", "12-02-2024")] * 8,
    ]
    records = make_df(spark, rows, schemas.INSTRUMENT_RECORDS).coalesce(1)
    requests = indexes.export_instruments(
        records, str(tmp_path), RequestLimits(documents=3, bytes=400)
    )
    for (body,) in requests.bodies().collect():
        *lines, trailing_text = body.split("\n")
        assert (
            trailing_text == ""
            and len(lines) in (2, 4, 6)
            and (len(body.encode()) <= 400 or len(lines) == 2)
        )
        assert all(
            json.loads(action) == {"index": {"_index": "stock_data"}}
            for action in lines[::2]
        )
        assert all(
            list(json.loads(document)) == ["timestamp", "symbol", "type"]
            for document in lines[1::2]
        )
    assert_same_rows(
        collect_sorted_rows(
            requests.documents(indexes.INSTRUMENT_SCHEMA), "symbol", "type", "timestamp"
        ),
        rows,
    )


def test_chart_requests_contain_sorted_deduplicated_points_per_index(spark, tmp_path):
    trades = [
        ("A.FR", time_after_open(1), 2.0),
        ("a.fr", time_after_open(1, 0.0004), 2.0),
        ("A.FR", time_after_open(1), 1.5),
        ("A.FR", time_after_open(0), 3.0),
        ("B.FR", time_after_open(), 1.0),
    ]
    summary = charts.export_chart_requests(
        make_ticks_df(spark, trades), str(tmp_path), request_size=2
    )
    assert collect_sorted_rows(summary) == [
        ("a.fr", 1, 2, time_after_open(0), time_after_open(1)),
        ("a.fr", 2, 1, time_after_open(1), time_after_open(1)),
        ("b.fr", 1, 1, time_after_open(), time_after_open()),
    ]
    bodies = collect_sorted_rows(RequestFiles(spark, str(tmp_path)).bodies())
    assert len(bodies) == 3
    assert [json.loads(line) for line in bodies[0][0].splitlines()] == [
        {"index": {"_index": "a.fr", "_id": "12-02-2024 09:00:00.000_3.0"}},
        {"timestamp": "12-02-2024 09:00:00.000", "last_price": 3.0},
        {"index": {"_index": "a.fr", "_id": "12-02-2024 09:01:00.000_1.5"}},
        {"timestamp": "12-02-2024 09:01:00.000", "last_price": 1.5},
    ]


def test_watchlist_upsert_creates_missing_indexes_skips_unwatched_and_is_idempotent(
    spark, tmp_path
):
    store = ChartStore(spark, str(tmp_path))
    store.start_from(
        make_df(
            spark,
            [
                (name, "12-02-2024 09:00:00.000", 10.5, time_after_open(-5))
                for name in ("a.fr", "b.fr")
            ],
            schemas.CHART_DOCUMENTS,
        )
    )
    changes = [
        (1, "A.FR", True, time_after_open()),
        (2, "B.FR", True, time_after_open()),
        (3, "B.FR", False, time_after_open()),
        (4, "NEW.FR", True, time_after_open()),
    ]
    messages = make_messages_df(
        spark,
        [
            payload("A.FR", price="10.50"),
            payload("A.FR", price="10.75"),
            payload("B.FR"),
        ],
    )

    reports = [
        charts.upsert_watched(
            messages, make_df(spark, changes, schemas.WATCHLIST_CHANGES), store
        )
        for _ in range(2)
    ]
    assert collect_sorted_rows(reports[0]) == [
        ("a.fr", 1, 1, 1, 2),
        ("new.fr", 0, 0, 0, 0),
    ]
    assert collect_sorted_rows(reports[1]) == [
        ("a.fr", 2, 2, 0, 2),
        ("new.fr", 0, 0, 0, 0),
    ]
    assert collect_sorted_rows(store.index_names()) == [
        ("a.fr",),
        ("b.fr",),
        ("new.fr",),
    ]
    assert collect_sorted_rows(store.index("b.fr"), "doc_id", "indexed_at") == [
        ("12-02-2024 09:00:00.000_10.5", time_after_open(-5))
    ]


def test_in_place_expiry_drops_empty_indexes(spark, tmp_path):
    documents = [
        ("a.fr", "05-02-2024 09:00:00.000", 1.0, MARKET_OPEN),
        ("a.fr", "05-02-2024 08:59:59.999", 2.0, MARKET_OPEN),
        ("b.fr", "unreadable", 3.0, time_after_open(-8 * MINUTES_PER_DAY)),
    ]
    store = ChartStore(spark, str(tmp_path))
    store.start_from(make_df(spark, documents, schemas.CHART_DOCUMENTS))
    report = charts.expire_points(store.documents(), store)
    assert collect_sorted_rows(report) == [
        ("a.fr", 1, 1, time_after_open(-7 * MINUTES_PER_DAY)),
        ("b.fr", 0, 1, None),
    ]
    assert collect_sorted_rows(store.documents()) == documents[:1]
    assert collect_sorted_rows(store.index_names()) == [("a.fr",)]


def test_expiry_deletes_stale_files_from_same_run_and_reports_those_from_other_runs(
    spark, tmp_path
):
    rows = [
        ("a.fr", "unreadable", float(age), time_after_open(-age * MINUTES_PER_DAY))
        for age in range(20)
    ]
    store = ChartStore(spark, str(tmp_path))
    store.replace(make_df(spark, rows, schemas.CHART_DOCUMENTS))
    report = charts.expire_points(store.documents(), store)
    assert collect_sorted_rows(report, "kept_count", "removed_count") == [(8, 12)]
    assert spark.read.parquet(f"{tmp_path}/documents").count() == 8

    reopened_store = ChartStore(spark, str(tmp_path))
    charts.expire_points(reopened_store.documents(), reopened_store)
    assert (
        len(reopened_store.replaced_paths()) == 2
        and reopened_store.documents().count() == 8
    )


def test_interrupted_redrive_recovers_without_data_loss_or_duplicates(
    spark, tmp_path, monkeypatch
):
    nonstandard_fields = {
        "Last": " 1,5 ",
        "Trading date": " 2024-02-12",
        "Trading time": "09:00:00 ",
    }
    recoverable = [
        payload(changes=nonstandard_fields),
        payload(changes={"Trading time": "09:00:00.123456789"}),
    ]
    unrecoverable = [
        payload(price="1,000.5"),
        payload(price=""),
        payload(changes={"Trading date": " "}),
        "{bad",
        None,
    ]
    quarantine = message_quarantine_table(spark, f"{tmp_path}/quarantine")
    quarantine.append(
        make_messages_df(spark, recoverable + unrecoverable).withColumn(
            "reason", lit("as it was")
        )
    )
    ticks = redrive.recovered_tick_table(spark, f"{tmp_path}/ticks")
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(quarantine, "replace", None)
        redrive.redrive(quarantine, ticks)
    for _ in range(2):
        redrive.redrive(quarantine, ticks)
    assert collect_sorted_rows(
        ticks.read(), "msg_offset", "event_time", "last_price"
    ) == [(1, MARKET_OPEN, 1.5), (2, time_after_open(0, 0.123), 12.34)]
    assert collect_sorted_rows(quarantine.read()) == [
        (offset, "as it was", text) for offset, text in enumerate(unrecoverable, 3)
    ]

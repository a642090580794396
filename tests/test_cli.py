"""End-to-end CLI tests, from file ingestion to live advice."""

import json
from collections import defaultdict

import pytest

from tapeline.cli import main, create_search_store, create_topic
from tapeline.operators.ticks import parse_tick_messages, messages_to_ticks
from tapeline.plans.catalog import QUERIES
from tapeline.sinks.chart_store import ChartStore
from tapeline.sinks.rows import TICKER_CONSOLE, WINDOW_CONSOLE
from tapeline.sources.tables import read_table
from tapeline.sources.topics import FolderTopic
from tests.support import (
    time_after_open,
    make_messages_df,
    payload,
    collect_sorted_rows,
)

DAILY_TICKS_CSV = """ID,SecType,Date,Last,Trading time
AAA.FR,E,12-02-2024,100,09:00:00.000
AAA.FR,E,12-02-2024,110,09:05:00.000
BBB.NL,E,12-02-2024,7,09:10:10.000
"""


def run(command_line):
    main(command_line.split())


@pytest.fixture(scope="module")
def topic(spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("files")
    work_dir = tmp_path_factory.mktemp("work")
    (input_dir / "day.csv").write_text(DAILY_TICKS_CSV)
    run(
        f"csv-to-topic --input {input_dir} --topic {work_dir}/topic --output {work_dir}/reports"
    )
    return f"{work_dir}/topic"


def test_live_advice_writes_advice_table_and_search_store_from_topic(
    spark, topic, tmp_path
):
    path_args = f"--output {tmp_path} --state {tmp_path}/state --store {tmp_path}/spool"
    run(f"live-advice --topic {topic} --symbol AAA.FR {path_args}")
    advice = spark.read.parquet(f"{tmp_path}/advice")
    assert collect_sorted_rows(advice, "symbol", "window_start", "advice") == [
        ("AAA.FR", "2024-02-12 09:05:00", "Buy")
    ]
    assert (
        sum(
            file.read_text().count('"_index":"aaa.fr"')
            for file in tmp_path.glob("spool/requests/*")
        )
        == 2
    )


def read_stdout_records(capsys):
    records = defaultdict(list)
    for line in capsys.readouterr().out.splitlines():
        sink, record = line.split("> ", 1)
        records[sink].append(json.loads(record))
    return records


def test_console_output_matches_stored_signals_and_chart_points(
    spark, sample_dir, tmp_path, capsys
):
    messages = read_table(spark, sample_dir, "tick_messages")
    FolderTopic(spark, f"{tmp_path}/topic").restore(messages)
    run(
        f"live-advice --topic {tmp_path}/topic --symbol ZQVRA.FR --output {tmp_path} --state {tmp_path}/s --console"
    )
    console_records = read_stdout_records(capsys)
    advice = spark.read.parquet(f"{tmp_path}/advice").drop("commit")
    assert sorted(
        tuple(record.values()) for record in console_records[WINDOW_CONSOLE]
    ) == collect_sorted_rows(advice)
    assert advice.count() > 100

    ticks = messages_to_ticks(parse_tick_messages(messages)).filter(
        "symbol = 'ZQVRA.FR'"
    )
    points = sorted(
        (record["timestamp_str"], record["last_price"])
        for record in console_records[TICKER_CONSOLE]
    )
    assert points == collect_sorted_rows(ticks, "timestamp_str", "last_price")
    stored_df = ChartStore(spark, f"{tmp_path}/chart_store").index("zqvra.fr")
    assert collect_sorted_rows(stored_df, "timestamp_str", "last_price") == sorted(
        set(points)
    )


@pytest.mark.parametrize(
    "command, table, rows",
    [
        ("archive-ticks", "archive", 3),
        ("feed-health", "health", 1),
        ("watermarked-trend --window 600", "trend", 1),
    ],
)
def test_streaming_commands_write_output_tables(
    spark, topic, tmp_path, command, table, rows
):
    run(f"{command} --topic {topic} --output {tmp_path} --state {tmp_path}/state")
    assert spark.read.parquet(f"{tmp_path}/{table}").count() == rows


def test_redrives_quarantine_and_expires_charts_after_job_stops(
    spark, tmp_path, capsys
):
    payloads = [payload(time=time_after_open(-20_000)), payload(), payload(price="1,5")]
    FolderTopic(spark, f"{tmp_path}/topic").restore(make_messages_df(spark, payloads))
    run(
        f"live-advice --topic {tmp_path}/topic --symbol AAA.FR --output {tmp_path} --state {tmp_path}/state"
    )
    run(f"redrive-quarantine --output {tmp_path}")
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/recovered_ticks"), "msg_offset", "last_price"
    ) == [(3, 1.5)]
    run(f"expire-charts --output {tmp_path}")
    store = ChartStore(spark, f"{tmp_path}/chart_store")
    assert store.documents().count() == 1
    assert capsys.readouterr().out.splitlines() == store.replaced_paths() != []


def test_file_commands_write_output_tables(spark, tmp_path, capsys):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "day.csv").write_text(DAILY_TICKS_CSV)
    run(f"csv-load --input {tmp_path}/in --output {tmp_path}/load")
    run(f"csv-to-advice --input {tmp_path}/in --symbol AAA.FR --output {tmp_path}/all")
    run(
        f"file-breakouts --input {tmp_path}/in --output {tmp_path}/roots --positions 0 1 2 4 3 4 2 --console"
    )
    assert sorted(
        record["symbol"] for record in read_stdout_records(capsys)[WINDOW_CONSOLE]
    ) == ["AAA", "BBB"]
    run(f"folder-intake --input {tmp_path}/in --output {tmp_path}/load")
    expected_counts = {
        "load/ticks": 3,
        "load/manifest": 1,
        "all/advice": 1,
        "all/ticker_points": 2,
        "roots/breakout_windows": 2,
    }
    assert {
        table: spark.read.parquet(f"{tmp_path}/{table}").count()
        for table in expected_counts
    } == expected_counts


def test_published_advice_can_be_exported_and_delivered(spark, data_root, tmp_path):
    data_dir = f"{data_root}/sf0.001"
    run(f"publish-advisories --data-dir {data_dir} --topic {tmp_path}/topic")
    run(f"export-advisories --topic {tmp_path}/topic --output {tmp_path}")
    columns = ["symbol", "window_start", "ema_38", "ema_100", "advice"]
    signals = collect_sorted_rows(QUERIES["advice_signals"](spark, data_dir), *columns)
    assert (
        collect_sorted_rows(spark.read.json(f"{tmp_path}/advisories"), *columns)
        == signals
    )
    run(
        f"current-advisories --topic {tmp_path}/topic --output {tmp_path} --state {tmp_path}/state"
    )
    assert spark.read.parquet(f"{tmp_path}/standing").count() == len(
        {symbol for symbol, *_ in signals}
    )

    expected_counts = {
        "signals": len(signals),
        "charts": read_table(spark, data_dir, "ticker_docs").count(),
    }
    expected_counts["instruments"] = read_table(
        spark, data_dir, "instrument_records"
    ).count()
    for dataset, count in expected_counts.items():
        run(f"deliver-{dataset} --data-dir {data_dir} --store {tmp_path}/{dataset}")
        assert (
            sum(
                file.read_bytes().count(b"\n")
                for file in tmp_path.glob(f"{dataset}/requests/*")
            )
            == 2 * count
        )


def test_query_command_writes_parquet(spark, data_root, tmp_path):
    run(f"query bars_5m --data-dir {data_root}/sf0.001 --output {tmp_path}/bars")
    assert spark.read.parquet(f"{tmp_path}/bars").count() > 0


def test_list_queries_prints_all_queries(capsys):
    run("list-queries")
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )


def test_uri_scheme_selects_transport(spark, monkeypatch):
    topic = create_topic(
        spark,
        "kafka://one.invalid:9092,two.invalid:9092/ticks?partitions=4&minPartitions=64",
    )
    assert (topic.servers, topic.name) == ("one.invalid:9092,two.invalid:9092", "ticks")
    assert (topic.partitions, topic.options) == (4, {"minPartitions": "64"})
    monkeypatch.setenv("TAPELINE_STORE_USER", "someone")
    assert (
        create_search_store(spark, "https://store.invalid").client.transport.user
        == "someone"
    )

"""The command line: run a job over folders, topics and stores, or a ready-made query over a data folder."""

from __future__ import annotations

import argparse
import inspect
import os
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import timedelta
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import SparkSession

from tapeline.jobs import advisories, charts, files, indexes
from tapeline.jobs.redrive import recovered_tick_table, redrive
from tapeline.operators.bars import Windows
from tapeline.operators.positional import DEFAULT_FIELD_POSITIONS, Positions
from tapeline.operators.trend import DEFAULT_SPANS, Spans, advice_schema
from tapeline.plans.catalog import QUERIES
from tapeline.session import get_session
from tapeline.sinks.chart_store import ChartStore
from tapeline.sinks.rows import (
    TICKER_CONSOLE,
    WINDOW_CONSOLE,
    ConsoleSink,
    RowSink,
    TeeSink,
    line_quarantine_table,
    message_quarantine_table,
)
from tapeline.sinks.search_client import SearchClient
from tapeline.sinks.search_store import RemoteChartStore, SearchStore
from tapeline.sinks.transports import HttpTransport, SpoolTransport
from tapeline.sources.tables import read_table
from tapeline.sources.topics import FolderTopic, KafkaTopic, Topic
from tapeline.storage.folders import Folder
from tapeline.storage.tables import Table
from tapeline.streaming import archive, boards, monitoring
from tapeline.streaming.advice import start_live_advice
from tapeline.streaming.closing import TrendRule
from tapeline.streaming.runner import DEFAULT_STATE_PARTITIONS, await_all
from tapeline.streaming.watermarked import start_topic_trend

# The arguments that several commands share.
ARGUMENTS = {
    "--data-dir": "folder of input tables",
    "--input": "folder of tick files",
    "--output": "folder for the job's tables",
    "--topic": "kafka://SERVERS/NAME[?partitions=N&ordered=false&connector options], or a folder standing in",
    "--store": "URL of a search store, or a folder that takes its requests",
    "--symbol": "the symbol to chart",
    "--state": "folder for the job's saved state",
}


def create_topic(spark: SparkSession, address: str) -> Topic:
    parts = urlsplit(address)
    if parts.scheme != "kafka":
        return FolderTopic(spark, address)
    options = dict(parse_qsl(parts.query))
    partitions = int(options.pop("partitions", 1))
    ordered = options.pop("ordered", "true") != "false"
    return KafkaTopic(
        spark, parts.netloc, parts.path.strip("/"), partitions, options, ordered
    )


def create_search_store(spark: SparkSession, address: str) -> SearchStore:
    """Credentials come from the environment, so that they show neither in process lists nor in Spark's settings."""
    if urlsplit(address).scheme not in ("http", "https"):
        return SearchStore(SearchClient(SpoolTransport(Folder(spark, address).uri())))
    access = (
        os.environ.get(f"TAPELINE_STORE_{name}")
        for name in ("USER", "PASSWORD", "CA_FILE")
    )
    return SearchStore(SearchClient(HttpTransport(address, *access)))


def build_trend_rule(args: argparse.Namespace) -> TrendRule:
    return TrendRule(Windows(args.window, args.slide), args.delay, Spans(*args.spans))


def list_queries(args: argparse.Namespace) -> None:
    """List the ready-made queries."""
    for name, function in QUERIES.items():
        print(f"{name:28} {inspect.getdoc(function).splitlines()[0]}")


def query(args: argparse.Namespace) -> None:
    """Run a ready-made query, and show its first rows or write all of them as Parquet."""
    function = QUERIES[args.name]
    options = (
        {"work_dir": args.work_dir}
        if "work_dir" in inspect.signature(function).parameters
        else {}
    )
    result = function(get_session(), args.data_dir, **options)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


def with_console_sink(table: Table, args: argparse.Namespace) -> RowSink:
    return TeeSink(table, ConsoleSink(WINDOW_CONSOLE)) if args.console else table


def live_advice(args: argparse.Namespace) -> None:
    """Turn the tick topic into Buy and Sell advice, and chart one symbol on the side."""
    spark = get_session()
    topic = create_topic(spark, args.topic)
    rule = replace(build_trend_rule(args), partitions=topic.partitions)
    if args.store:
        chart_sink = RemoteChartStore(create_search_store(spark, args.store))
    else:
        chart_sink = ChartStore(spark, f"{args.output}/chart_store")
    start_live_advice(
        topic.read_stream(),
        advice=with_console_sink(
            Table(spark, f"{args.output}/advice", advice_schema(rule.spans)), args
        ),
        charts=chart_sink,
        charted_symbol=args.symbol,
        quarantine=message_quarantine_table(spark, f"{args.output}/quarantine"),
        state_dir=args.state,
        ticker=ConsoleSink(TICKER_CONSOLE) if args.console else None,
        rule=rule,
        every=args.every,
    ).awaitTermination()


def watermarked_trend(args: argparse.Namespace) -> None:
    """Store every window's averages and advice from a tick topic that need not be keyed by symbol."""
    spark = get_session()
    queries = start_topic_trend(
        create_topic(spark, args.topic).partition_streams(),
        output_dir=f"{args.output}/trend",
        quarantine=message_quarantine_table(spark, f"{args.output}/quarantine"),
        state_dir=args.state,
        state_partitions=args.state_partitions,
        rule=build_trend_rule(args),
        every=args.every,
    )
    await_all(queries)


def redrive_quarantine(args: argparse.Namespace) -> None:
    """Win back the ticks in a stopped job's quarantine that were only written in another notation."""
    spark = get_session()
    recovered = recovered_tick_table(spark, f"{args.output}/recovered_ticks")
    redrive(message_quarantine_table(spark, f"{args.output}/quarantine"), recovered)


def expire_charts(args: argparse.Namespace) -> None:
    """Rewrite a stopped job's chart store without its old points, and list the folders that can then be deleted."""
    store = ChartStore(get_session(), f"{args.output}/chart_store")
    charts.expire_points(store.documents(), store, timedelta(days=args.days))
    for path in store.replaced_paths():
        print(path)


def archive_ticks(args: argparse.Namespace) -> None:
    """Archive the tick topic by trading day, without resent messages."""
    spark = get_session()
    archive.start_tick_archive(
        create_topic(spark, args.topic).read_stream(),
        archive=archive.live_archive_table(spark, f"{args.output}/archive"),
        quarantine=message_quarantine_table(spark, f"{args.output}/quarantine"),
        state_dir=args.state,
        every=args.every,
    ).awaitTermination()


def feed_health(args: argparse.Namespace) -> None:
    """Keep a table of the tick topic's volume, validity and lag per minute."""
    spark = get_session()
    health = monitoring.feed_health_table(spark, f"{args.output}/health")
    messages = create_topic(spark, args.topic).read_stream()
    monitoring.start_feed_health(
        messages, health=health, state_dir=args.state, every=args.every
    ).awaitTermination()


def current_advisories(args: argparse.Namespace) -> None:
    """Keep a table of every symbol's standing advice from the advisory topic."""
    spark = get_session()
    boards.start_current_advisories(
        create_topic(spark, args.topic).read_stream(),
        standing=boards.current_advisory_table(spark, f"{args.output}/standing"),
        state_dir=args.state,
        state_partitions=args.state_partitions,
        every=args.every,
    ).awaitTermination()


def csv_to_topic(args: argparse.Namespace) -> None:
    """Publish every record of a folder of CSV files as a JSON message."""
    spark = get_session()
    files.publish_csv_files(
        spark, args.input, create_topic(spark, args.topic), args.output
    )


def csv_load(args: argparse.Namespace) -> None:
    """Add the new CSV files of a folder to a typed tick table."""
    files.load_csv_ticks(get_session(), args.input, args.output)


def folder_intake(args: argparse.Namespace) -> None:
    """Like csv-load, for a folder that only grows: fail unless the manifest accounts for exactly its files."""
    files.ingest_folder(get_session(), args.input, args.output)


def csv_to_advice(args: argparse.Namespace) -> None:
    """Work out the advice, and one symbol's chart points, from a folder of CSV files."""
    files.advise_from_csv_files(get_session(), args.input, args.output, args.symbol)


def file_breakouts(args: argparse.Namespace) -> None:
    """Report each minute's averages and breakouts from a folder of positional tick lines."""
    spark = get_session()
    files.report_file_breakouts(
        spark,
        args.input,
        windows=with_console_sink(
            Table(spark, f"{args.output}/breakout_windows", files.breakout_schema()),
            args,
        ),
        dropped=line_quarantine_table(spark, f"{args.output}/dropped_lines"),
        positions=Positions(*args.positions),
    )


def export_advisories(args: argparse.Namespace) -> None:
    """Write the advisory topic, up to its present end, as typed JSON."""
    advisories.export_advisories(
        create_topic(get_session(), args.topic).read(), args.output
    )


def publish_advisories(args: argparse.Namespace) -> None:
    """Publish the tick archive's signals that the advisory topic lacks."""
    spark = get_session()
    advisories.publish_new_signals(
        read_table(spark, args.data_dir, "ticks"), create_topic(spark, args.topic)
    )


def deliver_charts(args: argparse.Namespace) -> None:
    """Send the chart documents to a search store."""
    spark = get_session()
    charts.deliver_chart_documents(
        read_table(spark, args.data_dir, "ticker_docs"),
        create_search_store(spark, args.store),
    ).show()


def deliver_signals(args: argparse.Namespace) -> None:
    """Send the tick archive's signals to a search store."""
    spark = get_session()
    indexes.deliver_signals(
        read_table(spark, args.data_dir, "ticks"),
        create_search_store(spark, args.store),
    )


def deliver_instruments(args: argparse.Namespace) -> None:
    """Send the instrument entries to a search store."""
    spark = get_session()
    indexes.deliver_instruments(
        read_table(spark, args.data_dir, "instrument_records"),
        create_search_store(spark, args.store),
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tapeline", description="Market tick analytics on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        run: Callable[[argparse.Namespace], None], *required: str
    ) -> argparse.ArgumentParser:
        command = commands.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__, description=run.__doc__
        )
        command.set_defaults(run=run)
        for flag in required:
            command.add_argument(flag, required=True, help=ARGUMENTS[flag])
        return command

    def seconds(text: str) -> timedelta:
        return timedelta(seconds=float(text))

    def add_stream(
        run: Callable[[argparse.Namespace], None], *required: str
    ) -> argparse.ArgumentParser:
        command = add(run, "--topic", "--output", "--state", *required)
        command.add_argument(
            "--every",
            type=seconds,
            help="keep running, with a micro-batch every so many seconds",
        )
        return command

    add(list_queries)
    command = add(query, "--data-dir")
    command.add_argument(
        "name", choices=QUERIES, metavar="name", help="see list-queries"
    )
    command.add_argument("--output", help="a new folder for the result")
    command.add_argument(
        "--work-dir",
        help="where a query that runs a job keeps that job's tables and state",
    )

    live = add_stream(live_advice, "--symbol")
    live.add_argument(
        "--store", help=f"chart to this instead of a table: {ARGUMENTS['--store']}"
    )
    live.add_argument(
        "--console",
        action="store_true",
        help="also print every signal and every ticker point",
    )
    watermarked = add_stream(watermarked_trend)
    for command in live, watermarked:
        command.add_argument(
            "--window", type=seconds, default="300", help="window length in seconds"
        )
        command.add_argument(
            "--slide",
            type=seconds,
            help="seconds between window starts, if windows are to overlap",
        )
        command.add_argument(
            "--delay", type=seconds, default="10", help="seconds to wait for stragglers"
        )
        command.add_argument(
            "--spans", type=int, nargs=2, default=DEFAULT_SPANS, metavar=Spans._fields
        )
    add_stream(archive_ticks)
    add_stream(feed_health)
    for command in watermarked, add_stream(current_advisories):
        command.add_argument(
            "--state-partitions",
            type=int,
            default=DEFAULT_STATE_PARTITIONS,
            help="fixed by the job's first start",
        )
    add(redrive_quarantine, "--output")
    add(expire_charts, "--output").add_argument(
        "--days", type=float, default=7, help="how long points are kept"
    )

    add(csv_to_topic, "--input", "--topic", "--output")
    add(csv_load, "--input", "--output")
    add(folder_intake, "--input", "--output")
    add(csv_to_advice, "--input", "--symbol", "--output")
    command = add(file_breakouts, "--input", "--output")
    command.add_argument(
        "--positions",
        type=int,
        nargs=7,
        default=DEFAULT_FIELD_POSITIONS,
        metavar=Positions._fields,
    )
    command.add_argument(
        "--console", action="store_true", help="also print every window"
    )
    add(export_advisories, "--topic", "--output")
    add(publish_advisories, "--data-dir", "--topic")
    add(deliver_charts, "--data-dir", "--store")
    add(deliver_signals, "--data-dir", "--store")
    add(deliver_instruments, "--data-dir", "--store")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    args.run(args)

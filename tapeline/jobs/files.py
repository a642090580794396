"""Batch jobs that process tick files.

Each job takes a ``source``: either a directory path or a DataFrame of lines as returned by ``read_lines``.
"""

from __future__ import annotations

from functools import partial
from operator import eq
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, create_map, lit, to_date, when

from tapeline.functions.times import processing_millis
from tapeline.operators.bars import build_close_bars, trade_order
from tapeline.operators.csv_files import (
    check_csv_lines,
    parse_csv_records,
    find_file_headers,
    file_order,
    is_csv,
    with_file_number,
)
from tapeline.operators.positional import (
    DEFAULT_FIELD_POSITIONS,
    Positions,
    parse_positional_lines,
)
from tapeline.operators.ticks import filter_valid, filter_rejected
from tapeline.operators.trend import (
    DEFAULT_SPANS,
    Spans,
    to_advice_records,
    advice_schema,
    compute_breakout_trend,
    filter_signals,
    with_trend,
)
from tapeline.session import run_concurrently
from tapeline.sinks.rows import RowSink, line_quarantine_table
from tapeline.sources.text_files import list_files, read_lines
from tapeline.sources.topics import Topic
from tapeline.storage.scratch import materialize, scratch_scope
from tapeline.storage.tables import Table


class AdviceOutputs(NamedTuple):
    advice: Table
    ticker_points: Table
    quarantine: Table


def breakout_schema(spans: Spans = DEFAULT_SPANS) -> str:
    return (
        f"symbol string, window_start bigint, window_end bigint, {spans.schema}, breakout_type string, "
        "breakout_timestamp bigint"
    )


def loaded_tick_table(spark: SparkSession, path: str) -> Table:
    schema = (
        "file_name string, line_no bigint, symbol string, sec_type string, event_time timestamp, trade_date date, "
        "last_price double"
    )
    return Table(spark, path, schema, partition_by=["trade_date"])


def manifest_table(spark: SparkSession, output_dir: str) -> Table:
    """Return the table of ingested files, with status (``not_csv``, ``no_header`` or ``loaded``) and line counts."""
    schema = "file_name string, status string, line_count bigint, loaded_count bigint, rejected_count bigint"
    return Table(spark, f"{output_dir}/manifest", schema)


@scratch_scope()
def publish_csv_files(
    spark: SparkSession, source: str | DataFrame, topic: Topic, report_dir: str
) -> DataFrame:
    """Overwrite a topic with one JSON message per CSV record; report and return the CSV files without a header.

    Messages are keyed by symbol and carry their source file and line in headers. Offsets follow file and line order.
    """
    lines = _resolve_lines(spark, source)
    headers = materialize(with_file_number(find_file_headers(lines)))
    headerless_files = (
        _files(spark, source).filter(is_csv()).join(headers, "file_name", "left_anti")
    )
    lineage = create_map(
        lit("file_name"), "file_name", lit("line_no"), col("line_no").cast("string")
    )
    messages = parse_csv_records(lines, headers, "file_no").select(
        file_order().alias("position"),
        col("id").alias("key"),
        lineage.alias("headers"),
        "payload",
    )
    report = Table(spark, f"{report_dir}/files_without_header", "file_name string")
    run_concurrently(
        spark, lambda: report.replace(headerless_files), lambda: topic.replace(messages)
    )
    return report.read()


@scratch_scope()
def load_csv_ticks(
    spark: SparkSession, source: str | DataFrame, output_dir: str
) -> Table:
    """Incrementally load new files, identified by name, and return the tick table.

    Under ``output_dir``, valid ticks go to ``ticks``, invalid records to ``quarantine`` and one row per file, CSV or
    not, to ``manifest``. Each load first records its file names in a write-ahead log, so a file is never ingested
    twice, even if it produced no rows. An interrupted load is resumed with the same files before the next one starts.
    """
    claims = Table(spark, f"{output_dir}/claims", "file_name string")
    manifest = manifest_table(spark, output_dir)
    source_files = materialize(_files(spark, source))
    load_count = len(claims.commits())
    if load_count and not manifest.holds(last_token := f"load-{load_count - 1}"):
        _load(
            source,
            source_files,
            claims.read_some(partial(eq, last_token)),
            output_dir,
            last_token,
        )
    new_files = source_files.join(claims.read(), "file_name", "left_anti")
    if not new_files.isEmpty():
        claims.append(new_files, token := f"load-{load_count}")
        _load(
            source,
            source_files,
            claims.read_some(partial(eq, token)),
            output_dir,
            token,
        )
    return loaded_tick_table(spark, f"{output_dir}/ticks")


def ingest_folder(spark: SparkSession, path: str, output_dir: str) -> DataFrame:
    """Load a folder's new files and return the manifest. Raise if the manifest and the folder listing differ."""
    load_csv_ticks(spark, path, output_dir)
    manifest = manifest_table(spark, output_dir).read()
    joined = manifest.join(list_files(spark, path), "file_name", "full")
    _raise_if_any_files(
        joined.filter("status IS NULL OR file_size IS NULL"),
        "is in only one of the manifest and the folder",
    )
    return manifest


@scratch_scope()
def advise_from_csv_files(
    spark: SparkSession,
    source: str | DataFrame,
    output_dir: str,
    charted_symbol: str,
    spans: Spans = DEFAULT_SPANS,
) -> AdviceOutputs:
    """Run the full pipeline on historical files (no late ticks), overwriting the tables under ``output_dir``."""
    outputs = AdviceOutputs(
        Table(spark, f"{output_dir}/advice", advice_schema(spans)),
        Table(
            spark,
            f"{output_dir}/ticker_points",
            "symbol string, timestamp_str string, last_price double",
        ),
        line_quarantine_table(spark, f"{output_dir}/quarantine"),
    )
    is_charted = col("symbol") == charted_symbol
    lines = _resolve_lines(spark, source)
    records = check_csv_lines(
        lines, with_file_number(find_file_headers(lines)), "file_no"
    )
    validated = materialize(
        records.withColumn("timestamp_str", when(is_charted, col("timestamp_str")))
    )
    ticks = filter_valid(validated)
    points = (
        ticks.filter(is_charted)
        .select("symbol", "timestamp_str", "last_price")
        .distinct()
    )
    advice = to_advice_records(
        filter_signals(with_trend(build_close_bars(ticks, order=file_order()), spans)),
        spans,
    )
    run_concurrently(
        spark,
        lambda: outputs.advice.replace(advice),
        lambda: outputs.ticker_points.replace(points),
        lambda: outputs.quarantine.replace(filter_rejected(validated)),
    )
    return outputs


@scratch_scope()
def report_file_breakouts(
    spark: SparkSession,
    source: str | DataFrame,
    *,
    windows: RowSink,
    dropped: RowSink,
    positions: Positions = DEFAULT_FIELD_POSITIONS,
    spans: Spans = DEFAULT_SPANS,
) -> None:
    """Parse positional lines and write EMAs and breakouts per root symbol for each arrival-time minute with ticks."""
    columns = ["file_name", "line_no", "symbol", "exchange", "last_price", "reason"]
    parsed = parse_positional_lines(_resolve_lines(spark, source), positions)
    validated = materialize(
        parsed.select(*columns, col("arrival_time").alias("event_time"))
    )
    ticks = filter_valid(validated).join(
        materialize(with_file_number(validated.select("file_name").distinct())),
        "file_name",
    )
    trend = compute_breakout_trend(ticks, spans=spans, order=trade_order(file_order()))
    breakout_timestamp = when(col("breakout_type").isNotNull(), processing_millis())
    run_concurrently(
        spark,
        lambda: windows.replace(
            trend.drop("exchange").withColumn("breakout_timestamp", breakout_timestamp)
        ),
        lambda: dropped.replace(
            filter_rejected(validated).select("file_name", "line_no", "reason")
        ),
    )


def _load(
    source: str | DataFrame,
    source_files: DataFrame,
    claimed_files: DataFrame,
    output_dir: str,
    token: str,
) -> None:
    spark = claimed_files.sparkSession
    _raise_if_any_files(
        claimed_files.join(source_files, "file_name", "left_anti"),
        "belongs to an unfinished load but is missing",
    )
    if isinstance(source, str):
        lines = read_lines(
            spark, source, names=[row.file_name for row in claimed_files.collect()]
        )
    else:
        lines = source.join(claimed_files, "file_name", "left_semi")
    headers = materialize(find_file_headers(lines))
    validated = materialize(check_csv_lines(lines, headers).drop("timestamp_str"))
    ticks = loaded_tick_table(spark, f"{output_dir}/ticks")
    quarantine = line_quarantine_table(spark, f"{output_dir}/quarantine")
    run_concurrently(
        spark,
        lambda: ticks.append(
            filter_valid(validated).withColumn("trade_date", to_date("event_time")),
            token,
        ),
        lambda: quarantine.append(filter_rejected(validated), token),
    )

    is_current_load = partial(eq, token)
    rows_by_kind = {
        "line": lines,
        "loaded": ticks.read_some(is_current_load),
        "rejected": quarantine.read_some(is_current_load),
    }
    status = (
        when(~is_csv(), "not_csv")
        .when(col("header_line_no").isNull(), "no_header")
        .otherwise("loaded")
    )
    files = (
        source_files.join(claimed_files, "file_name")
        .join(headers, "file_name", "left")
        .withColumn("status", status)
    )
    for kind, df in rows_by_kind.items():
        counts = df.groupBy("file_name").agg(count("*").alias(f"{kind}_count"))
        files = files.join(counts, "file_name", "left").fillna(0, f"{kind}_count")
    manifest_table(spark, output_dir).append(files, token)


def _raise_if_any_files(files: DataFrame, message: str) -> None:
    if first_file := files.select("file_name").first():
        raise RuntimeError(f"{first_file.file_name!r} {message}")


def _files(spark: SparkSession, source: str | DataFrame) -> DataFrame:
    return (
        (list_files(spark, source) if isinstance(source, str) else source)
        .select("file_name")
        .distinct()
    )


def _resolve_lines(spark: SparkSession, source: str | DataFrame) -> DataFrame:
    return read_lines(spark, source) if isinstance(source, str) else source

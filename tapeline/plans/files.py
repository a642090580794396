"""Queries over the raw tick files, stored line by line in the ``tick_file_lines`` table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, json_tuple

from tapeline.jobs.files import (
    advise_from_csv_files,
    breakout_schema,
    load_csv_ticks,
    publish_csv_files,
    report_file_breakouts,
)
from tapeline.operators.csv_files import TICK_FIELDS, audit_files
from tapeline.operators.positional import parse_positional_lines
from tapeline.operators.ticks import FEED_FIELDS, filter_valid
from tapeline.plans import sql_parts as sql
from tapeline.plans.market_names import CHARTED_SYMBOL
from tapeline.sinks.rows import line_quarantine_table
from tapeline.sources.tables import read_table
from tapeline.sources.topics import FolderTopic
from tapeline.storage.scratch import new_work_dir
from tapeline.storage.tables import Table

_HEADER_MAPPED_FIELDS = ", ".join(
    f"fields[len(names) + 1 - list_position(list_reverse(names), '{header_name}')] AS {column}"
    for column, header_name in FEED_FIELDS.items()
)
_RECORDS_CTE = f"""headers AS (
        SELECT file_name, line_no AS header_line_no, string_split({sql.strip_whitespace("line_text")}, ',') AS names
        FROM tick_file_lines WHERE file_name LIKE '%.csv' AND list_contains(names, 'ID')
        QUALIFY line_no = min(line_no) OVER (PARTITION BY file_name)),
    split_lines AS (
        SELECT *, [CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
                   FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
        FROM tick_file_lines JOIN headers USING (file_name) WHERE line_no > header_line_no),
    records AS MATERIALIZED (
        SELECT file_name, line_no, {_HEADER_MAPPED_FIELDS} FROM split_lines WHERE id <> '' AND id NOT LIKE '#%')"""
_POSITIONAL_LINES_CTE = f"""split_lines AS MATERIALIZED (
        SELECT *, [{sql.strip_whitespace("field")} FOR field IN string_split(line_text, ',')] AS f
        FROM tick_file_lines WHERE line_text NOT LIKE '#%'),
    lines AS (
        SELECT file_name, line_no, split_part(f[1], '.', 1) AS symbol, split_part(f[1], '.', 2) AS exchange,
               f[2] AS sec_type, read_at AS arrival_time, f[3] || ' ' || f[4] AS timestamp_str,
               {sql.price("f[23]")} AS last_price, f[24] AS trading_time, f[28] AS trading_date
        FROM split_lines WHERE len(f) >= 28 AND len(string_split(f[1], '.')) = 2 AND last_price IS NOT NULL)"""


def csv_to_topic_job(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Publish each CSV record as JSON and return the messages with their source file, line number and feed fields."""
    work_dir = work_dir or new_work_dir(spark, "csv-to-topic")
    topic = FolderTopic(spark, f"{work_dir}/topic")
    publish_csv_files(
        spark, read_table(spark, data_dir, "tick_file_lines"), topic, work_dir
    )
    return topic.read().select(
        col("headers")["file_name"].alias("file_name"),
        col("headers")["line_no"].cast("bigint").alias("line_no"),
        json_tuple("payload", *FEED_FIELDS.values()).alias(*FEED_FIELDS),
        "payload",
    )


CSV_RECORDS_SQL = sql.select(_RECORDS_CTE, "SELECT * FROM records")


def csv_tick_load(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load valid CSV records into a typed table partitioned by trading day and return the table."""
    lines = read_table(spark, data_dir, "tick_file_lines")
    return load_csv_ticks(
        spark, lines, work_dir or new_work_dir(spark, "csv-load")
    ).read()


CSV_TICKS_SQL = sql.select(
    _RECORDS_CTE,
    sql.validation_cte("records"),
    """SELECT file_name, line_no, symbol, sec_type, event_time, event_time::DATE AS trade_date, last_price
       FROM checked WHERE reason IS NULL""",
)


def csv_to_advice_job(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run the end-to-end pipeline from CSV files to Buy and Sell signals and return the advice table."""
    lines = read_table(spark, data_dir, "tick_file_lines")
    outputs = advise_from_csv_files(
        spark, lines, work_dir or new_work_dir(spark, "csv-to-advice"), CHARTED_SYMBOL
    )
    return outputs.advice.read()


CSV_ADVICE_SQL = sql.select(
    _RECORDS_CTE,
    sql.validation_cte("records"),
    "used AS (SELECT *, row_number() OVER (ORDER BY file_name, line_no) AS seq FROM checked WHERE reason IS NULL)",
    sql.bars_cte(),
    sql.trend_cte(),
    f"""SELECT symbol, strftime(window_start, {sql.WINDOW_BOUND_FORMAT}) AS window_start,
               strftime(window_end, {sql.WINDOW_BOUND_FORMAT}) AS window_end, ema_38, ema_100, advice
        FROM trend WHERE advice IS NOT NULL""",
)


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for unreadable files, incomplete headers and duplicate files before loading."""
    return audit_files(read_table(spark, data_dir, "tick_file_lines"))


FILE_AUDIT_SQL = sql.select(
    _RECORDS_CTE,
    """files AS (
        SELECT file_name, count(*) AS line_count, list(line_text ORDER BY line_no) AS content
        FROM tick_file_lines GROUP BY file_name)""",
    f"""SELECT file_name,
               CASE WHEN file_name NOT LIKE '%.csv' THEN 'not_csv' WHEN names IS NULL THEN 'no_header'
                    ELSE 'readable' END AS status,
               line_count, (SELECT count(*) FROM records WHERE records.file_name = files.file_name) AS record_count,
               header_line_no,
               CASE WHEN names IS NOT NULL THEN coalesce(array_to_string(
                   [field FOR field IN {TICK_FIELDS} IF NOT list_contains(names, field)], ','), '')
               END AS missing_columns,
               nullif(min(file_name) OVER (PARTITION BY content), file_name) AS copy_of
        FROM files LEFT JOIN headers USING (file_name)""",
)


def positional_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse file lines by field position, splitting each instrument ID into root symbol and exchange."""
    return filter_valid(
        parse_positional_lines(read_table(spark, data_dir, "tick_file_lines"))
    ).drop("line_text")


POSITIONAL_TICKS_SQL = sql.select(_POSITIONAL_LINES_CTE, "SELECT * FROM lines")


def file_breakout_job(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compute EMAs and breakouts per root symbol over one-minute ingestion-time windows."""
    work_dir = work_dir or new_work_dir(spark, "file-breakouts")
    windows = Table(spark, f"{work_dir}/breakout_windows", breakout_schema())
    lines = read_table(spark, data_dir, "tick_file_lines")
    report_file_breakouts(
        spark,
        lines,
        windows=windows,
        dropped=line_quarantine_table(spark, f"{work_dir}/dropped_lines"),
    )
    return windows.read()


FILE_BREAKOUTS_SQL = sql.select(
    _POSITIONAL_LINES_CTE,
    """used AS (
        SELECT *, arrival_time AS event_time, row_number() OVER (ORDER BY arrival_time, file_name, line_no) AS seq
        FROM lines)""",
    sql.bars_cte(minutes=1),
    sql.trend_cte(seed="first_price"),
    """SELECT symbol, epoch_ms(window_start) AS window_start, epoch_ms(window_end) AS window_end, ema_38, ema_100,
              CASE advice WHEN 'Buy' THEN 'Bullish Breakout' WHEN 'Sell' THEN 'Bearish Breakout' END AS breakout_type
       FROM trend""",
)

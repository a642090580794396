"""Helpers for building small test inputs and comparing results. All market data built here is synthetic."""

import json
import math
from datetime import datetime, timedelta

import duckdb
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tapeline import schemas

MARKET_OPEN = datetime(2024, 2, 12, 9, 0)


def time_after_open(minutes=0.0, seconds=0.0):
    return MARKET_OPEN + timedelta(minutes=minutes, seconds=seconds)


def make_arrow_table(rows, schema):
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark, rows, schema):
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_ticks_df(spark, trades):
    """Build a ticks DataFrame from ``(symbol, event_time, last_price)`` tuples listed in arrival order."""
    rows = [
        (seq, symbol, "E", time, time, price)
        for seq, (symbol, time, price) in enumerate(trades, 1)
    ]
    return make_df(spark, rows, schemas.TICKS)


def make_ticks_from_closes(spark, closes_by_symbol):
    """Build ticks that produce the given closing prices for each symbol on consecutive five-minute bars."""
    return make_ticks_df(
        spark,
        [
            (symbol, time_after_open(5 * n), close)
            for symbol, closes in closes_by_symbol.items()
            for n, close in enumerate(closes)
        ],
    )


def payload(symbol="AAA.FR", time=MARKET_OPEN, price="12.34", changes=None, without=()):
    fields = {
        "ID": symbol,
        "SecType": "E",
        "Date": f"{time:%d-%m-%Y}",
        "Time": "23:59:59.999",
        "Last": price,
        "Trading time": f"{time:%H:%M:%S.%f}"[:-3],
        "Trading date": f"{time:%d-%m-%Y}",
        **(changes or {}),
    }
    return json.dumps(
        {key: value for key, value in fields.items() if key not in without}
    )


def make_messages_df(spark, payloads, first_offset=1):
    rows = [
        (offset, time_after_open(seconds=offset), text)
        for offset, text in enumerate(payloads, first_offset)
    ]
    return make_df(spark, rows, schemas.MESSAGES)


def make_file_lines_df(spark, lines_by_file):
    rows = [
        (name, n, time_after_open(seconds=n), line)
        for name, lines in lines_by_file.items()
        for n, line in enumerate(lines, 1)
    ]
    return make_df(spark, rows, schemas.FILE_LINES)


def collect_sorted_rows(df, *columns):
    """Collect a DataFrame's rows as a sorted list of tuples."""
    return sorted(
        (tuple(row) for row in (df.select(*columns) if columns else df).collect()),
        key=_sort_key,
    )


def connect(data_dir):
    connection = duckdb.connect()
    for name in schemas.TABLE_SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def assert_same_rows(actual, expected, tolerance=0.0):
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            _values_equal(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def _values_equal(a, b, tolerance):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def _sort_key(row):
    """Return a sort key that orders nulls first and NaN last."""
    return [
        (0, 0) if value is None else (2, 0) if value != value else (1, value)
        for value in row
    ]

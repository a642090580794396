"""Parse tick lines by field position, with or without a header."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, get, lit, size, split, when

from tapeline.functions.feed_text import parse_price
from tapeline.functions.records import evaluate_once
from tapeline.functions.symbols import (
    extract_exchange,
    has_exchange,
    extract_root_symbol,
)
from tapeline.functions.times import ingestion_time
from tapeline.functions.values import strip


class Positions(NamedTuple):
    """Zero-based index of each field in a line."""

    instrument: int = 0
    sec_type: int = 1
    date: int = 2
    time: int = 3
    price: int = 22
    trading_time: int = 23
    trading_date: int = 27


DEFAULT_FIELD_POSITIONS = Positions()


def parse_positional_lines(
    lines: DataFrame, positions: Positions = DEFAULT_FIELD_POSITIONS
) -> DataFrame:
    """Parse each comma-separated line into a tick, with a rejection ``reason`` if the line is invalid.

    Quotes are treated as literal characters and fields are trimmed. Only the instrument and the price are validated,
    since these ticks are timestamped by ingestion time.
    """

    def get_field(position: int) -> Column:
        return strip(get("fields", position))

    instrument = get_field(positions.instrument)
    price = get_field(positions.price)
    reason = (
        when(col("line_text").startswith("#"), "comment")
        .when(
            size("fields") <= max(positions),
            when(strip("line_text") == "", "blank").otherwise("short_line"),
        )
        .when(~has_exchange(instrument), "bad_id")
        .when(price == "", "missing_price")
        .when(parse_price(price).isNull(), "bad_price")
    )
    return lines.withColumn(
        "fields", evaluate_once(split("line_text", ",", max(positions) + 2))
    ).select(
        "file_name",
        "line_no",
        "line_text",
        extract_root_symbol(instrument).alias("symbol"),
        extract_exchange(instrument).alias("exchange"),
        get_field(positions.sec_type).alias("sec_type"),
        ingestion_time("read_at").alias("arrival_time"),
        concat(get_field(positions.date), lit(" "), get_field(positions.time)).alias(
            "timestamp_str"
        ),
        parse_price(price).alias("last_price"),
        get_field(positions.trading_time).alias("trading_time"),
        get_field(positions.trading_date).alias("trading_date"),
        reason.alias("reason"),
    )

"""Parse and validate feed records into typed ticks, and filter and deduplicate stored ticks for analytics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    lit,
    min_by,
    struct,
    to_date,
    when,
)

from tapeline.functions.feed_text import parse_date_and_time, parse_price
from tapeline.functions.records import evaluate_once, struct_type_ddl, with_json_object
from tapeline.functions.values import is_finite, is_non_empty
from tapeline.session import ensure_min_parallelism

# Maps each raw string column to its field name in feed messages and file headers.
FEED_FIELDS = {
    "id": "ID",
    "sec_type": "SecType",
    "date_text": "Date",
    "time_text": "Time",
    "last_text": "Last",
    "trading_time": "Trading time",
    "trading_date": "Trading date",
}

# Ticks that match on these columns are duplicate deliveries of the same tick.
TICK_DEDUP_KEY = ["symbol", "sec_type", "event_time", "last_price"]


def usable_ticks(ticks: DataFrame) -> DataFrame:
    """Return the ticks that can be aggregated into bars: those with a symbol, a trade time and a finite price."""
    return ticks.filter(
        is_non_empty("symbol") & col("event_time").isNotNull() & is_finite("last_price")
    )


def filter_tradable_ticks(ticks: DataFrame) -> DataFrame:
    """Keep the usable ticks with a positive price, which is required to compute returns."""
    return usable_ticks(ticks).filter(col("last_price") > 0)


def validate_records(
    records: DataFrame, upstream_reason: Column | None = None
) -> DataFrame:
    """Parse and validate records that have the raw string columns in ``FEED_FIELDS``.

    Those columns are replaced by ``symbol``, ``sec_type``, ``timestamp_str``, ``event_time``, ``last_price`` and
    ``reason``, which holds the first validation failure or null. The trade date falls back to the date the record was
    sent; the trade time has no fallback.
    """
    date = when(is_non_empty("trading_date"), col("trading_date")).otherwise(
        col("date_text")
    )
    parsed_fields = struct(
        parse_date_and_time(date, "trading_time").alias("event_time"),
        parse_price("last_text").alias("last_price"),
    )
    reason = (
        when(~is_non_empty("id"), "missing_id")
        .when(~is_non_empty("sec_type"), "missing_sec_type")
        .when(~is_non_empty("last_text"), "missing_price")
        .when(col("typed.last_price").isNull(), "bad_price")
        .when(col("typed.event_time").isNull(), "bad_time")
    )
    return records.withColumn("typed", evaluate_once(parsed_fields)).select(
        *(name for name in records.columns if name not in FEED_FIELDS),
        col("id").alias("symbol"),
        "sec_type",
        concat(date, lit(" "), "trading_time").alias("timestamp_str"),
        "typed.*",
        (
            reason if upstream_reason is None else coalesce(upstream_reason, reason)
        ).alias("reason"),
    )


def parse_tick_messages(
    messages: DataFrame, overrides: dict[str, Column] | None = None
) -> DataFrame:
    """Parse batch or streaming JSON tick messages into one row each, as described in :func:`validate_records`.

    ``overrides`` replace raw string columns in ``FEED_FIELDS`` before validation.
    """
    parsed = with_json_object(
        ensure_min_parallelism(messages),
        "message",
        struct_type_ddl(FEED_FIELDS.values(), "string"),
    )
    fields = [
        col(f"message.`{name}`").alias(column) for column, name in FEED_FIELDS.items()
    ]
    records = parsed.select("msg_offset", "received_at", "payload", "message", *fields)
    if overrides:
        records = records.withColumns(overrides)
    return validate_records(records, when(col("message").isNull(), "bad_json")).drop(
        "message"
    )


def filter_valid(validated_records: DataFrame) -> DataFrame:
    return validated_records.filter(col("reason").isNull()).drop("reason")


def filter_rejected(validated_records: DataFrame) -> DataFrame:
    return validated_records.filter(col("reason").isNotNull())


def messages_to_ticks(validated_messages: DataFrame) -> DataFrame:
    """Convert valid messages to ticks, using the topic offsets as the arrival order."""
    return filter_valid(validated_messages).select(
        col("msg_offset").alias("seq"),
        "symbol",
        "sec_type",
        "timestamp_str",
        "event_time",
        col("received_at").alias("arrival_time"),
        "last_price",
    )


def first_copies(ticks: DataFrame) -> DataFrame:
    """Deduplicate ticks, keeping the first to arrive and adding ``copies`` and ``trade_date``.

    Uses an aggregate rather than a ranking window, so a tick resent millions of times is reduced before the shuffle.
    """
    # Grouping normalizes -0.0 to 0.0, so take the price from the first occurrence rather than the grouping key.
    deduplicated = ticks.groupBy(*TICK_DEDUP_KEY).agg(
        F.min("seq").alias("seq"),
        min_by("arrival_time", "seq").alias("arrival_time"),
        min_by("last_price", "seq").alias("first_price"),
        count("*").alias("copies"),
    )
    return deduplicated.select(
        "seq",
        "symbol",
        "sec_type",
        "event_time",
        "arrival_time",
        col("first_price").alias("last_price"),
        to_date("event_time").alias("trade_date"),
        "copies",
    )

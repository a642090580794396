"""Parse and format the feed's prices and trade times. Malformed input parses to null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    date_format,
    date_trunc,
    lit,
    regexp_replace,
    translate,
    trim,
    try_to_timestamp,
    when,
)

from tapeline.functions.values import as_column

# The feed's formats. Spark's casts are more lenient and would accept "1.5d" as a price.
PRICE_PATTERN = r"\A\s*+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\s*+\z"
DATE_PATTERN = r"\d{1,2}-\d{1,2}-(?!0000)\d{4}"
TIME_PATTERN = r"\d{1,2}:\d{1,2}:\d{1,2}\.\d{1,6}"
READ_FORMAT = "d-M-yyyy H:m:s.SSSSSS"
WRITE_FORMAT = "dd-MM-yyyy HH:mm:ss.SSS"


def parse_price(text: Column | str) -> Column:
    """Parse a finite decimal number with optional sign, exponent and surrounding whitespace."""
    text = as_column(text)
    price = text.try_cast("double")
    return when(text.rlike(PRICE_PATTERN) & (F.abs(price) < float("inf")), price)


def parse_date_and_time(date: Column | str, time: Column | str) -> Column:
    """Parse a day-first date and a time with fractional seconds, trimming spaces and truncating to milliseconds."""
    date, time = trim(date), trim(time)
    is_well_formed = date.rlike(rf"\A{DATE_PATTERN}\z") & time.rlike(
        rf"\A{TIME_PATTERN}\z"
    )
    return when(
        is_well_formed, _parse_millisecond_timestamp(concat(date, lit(" "), time))
    )


def parse_timestamp(text: Column | str) -> Column:
    """Parse a space-separated date and time using the same rules as :func:`parse_date_and_time`."""
    text = trim(text)
    is_well_formed = text.rlike(rf"\A{DATE_PATTERN} +{TIME_PATTERN}\z")
    return when(
        is_well_formed, _parse_millisecond_timestamp(regexp_replace(text, " +", " "))
    )


def mend_price(text: Column | str) -> Column:
    """Replace a decimal comma with a decimal point."""
    return translate(text, ",", ".")


def mend_date(text: Column | str) -> Column:
    """Convert a ``yyyy-MM-dd`` date to ``dd-MM-yyyy``."""
    return regexp_replace(text, r"\A *(\d{4})-(\d\d)-(\d\d) *\z", "$3-$2-$1")


def mend_time(text: Column | str) -> Column:
    """Normalize a time to the feed's format by adding missing fractional seconds or truncating to microseconds."""
    text = trim(text)
    truncated = regexp_replace(text, r"(\.\d{6})\d+\z", "$1")
    return when(text.contains("."), truncated).otherwise(concat(text, lit(".0")))


def timestamp_text(time: Column | str) -> Column:
    return date_format(time, WRITE_FORMAT)


def _parse_millisecond_timestamp(text: Column) -> Column:
    return date_trunc("millisecond", try_to_timestamp(text, lit(READ_FORMAT)))

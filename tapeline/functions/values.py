"""Validation and normalization of untrusted strings and numbers."""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, col, greatest, least, lit

WHITE_SPACE = " \t\n\r\f\v"


def as_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def is_non_empty(text: Column | str) -> Column:
    """Check that the text is neither null nor ``""``. Whitespace counts as non-empty."""
    text = as_column(text)
    return text.isNotNull() & (text != "")


def is_finite(number: Column | str) -> Column:
    """Check that the number is not null, NaN or infinite.

    Spark orders NaN above infinity, so two comparisons suffice, and both can be pushed down to a Parquet scan.
    """
    number = as_column(number)
    return number.isNotNull() & (number > float("-inf")) & (number < float("inf"))


def normalize_negative_zero(number: Column | str) -> Column:
    """Convert -0.0 to 0.0, so that equal numbers have the same string representation and hash."""
    return as_column(number) + 0.0


def clip(number: Column | str, limit: float) -> Column:
    """Clamp the number to ``[-limit, limit]``. The input must not be null."""
    return greatest(least(as_column(number), lit(limit)), lit(-limit))


def strip(text: Column | str) -> Column:
    """Remove leading and trailing whitespace. Spark's ``trim`` does not remove tabs."""
    return btrim(text, lit(WHITE_SPACE))

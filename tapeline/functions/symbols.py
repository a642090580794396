"""Parse instrument symbols in ``ROOT.EXCHANGE`` format."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, lower, octet_length, replace, substring_index


def has_exchange(symbol: Column | str = "symbol") -> Column:
    """Check whether the symbol contains exactly one dot. The root or exchange may be empty."""
    return octet_length(symbol) - octet_length(replace(symbol, lit("."))) == 1


def extract_root_symbol(symbol: Column | str = "symbol") -> Column:
    return substring_index(symbol, ".", 1)


def extract_exchange(symbol: Column | str = "symbol") -> Column:
    return substring_index(symbol, ".", -1)


def chart_index_name(symbol: Column | str = "symbol") -> Column:
    """Return the chart index name for a symbol's prices. Search stores require lowercase index names."""
    return lower(symbol)

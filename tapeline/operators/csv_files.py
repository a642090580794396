"""Parse CSV tick files with differing headers from a DataFrame of numbered lines.

Spark's CSV reader binds columns by position, so it would silently swap values in a file with a different column
order. Instead, each file's header is found with an aggregation and joined back to its lines. No step collects a whole
file in one task, so files can be arbitrarily large.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    array_join,
    array_position,
    bit_xor,
    col,
    count,
    get,
    lit,
    map_from_arrays,
    min_by,
    nullif,
    reverse,
    row_number,
    sha2,
    size,
    split,
    to_json,
    transform,
    try_element_at,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from tapeline.functions.records import parse_csv_fields, evaluate_once
from tapeline.functions.values import is_non_empty, strip
from tapeline.operators.running import RUNNING_SUM, with_running_aggregate
from tapeline.operators.ticks import FEED_FIELDS, validate_records
from tapeline.session import ensure_min_parallelism
from tapeline.storage.scratch import materialize

ID_FIELD = FEED_FIELDS["id"]

# Fields used to build a tick, in addition to the ID.
TICK_FIELDS = ["SecType", "Date", "Last", "Trading time", "Trading date"]

# Number of consecutive lines per block when ranking a file's lines.
LINE_BLOCK = 2**16

# Supports 134 million files of 68 billion lines each.
POSITIONS_PER_FILE = 2**36


def is_csv() -> Column:
    return col("file_name").endswith(".csv")


def with_file_number(files: DataFrame) -> DataFrame:
    """Add ``file_no``, ordered by file name. Expects one row per file, which is small enough for a single partition."""
    return files.withColumn(
        "file_no", row_number().over(Window.orderBy("file_name")).cast("long")
    )


def file_order() -> Column:
    """Combine the file and line numbers into a single sort key that defines arrival order."""
    return col("file_no") * POSITIONS_PER_FILE + col("line_no")


def find_file_headers(lines: DataFrame) -> DataFrame:
    """Return ``header_line_no``, the distinct column ``names`` and their ``positions`` per CSV file with a header.

    The header is the first line with a field equal to ``ID``, so a preamble that only mentions the word is skipped.
    A duplicate column name resolves to its last position.
    """
    fields = split(strip("line_text"), ",")
    header_lines = (
        lines.filter(
            is_csv()
            & col("line_text").contains(ID_FIELD)
            & array_contains(fields, ID_FIELD)
        )
        .groupBy("file_name")
        .agg(
            F.min("line_no").alias("header_line_no"),
            min_by(fields, "line_no").alias("header"),
        )
    )
    names = array_distinct("header")
    positions = transform(
        names, lambda name: size("header") - array_position(reverse("header"), name)
    )
    return header_lines.select(
        "file_name",
        "header_line_no",
        names.alias("names"),
        positions.cast("array<int>").alias("positions"),
    )


def parse_csv_records(
    lines: DataFrame, headers: DataFrame | None = None, *extra_columns: str
) -> DataFrame:
    """Parse the records after each header, skipping comments and records without an ID. Performs no validation.

    Returns ``file_name``, ``line_no``, the ``FEED_FIELDS`` string columns and ``payload`` (all fields as a JSON object).
    Pass ``headers`` to reuse the result of :func:`find_file_headers`, and ``extra_columns`` to keep columns from it.
    """
    headers = find_file_headers(lines) if headers is None else headers
    position_by_name = map_from_arrays("names", "positions")
    layouts = headers.withColumns(
        {
            f"{column}_at": try_element_at(position_by_name, lit(name))
            for column, name in FEED_FIELDS.items()
        }
    )
    values = transform("positions", lambda position: get("fields", position))
    return (
        ensure_min_parallelism(lines)
        .filter(is_csv())
        .join(materialize(layouts), "file_name")
        .filter(col("line_no") > col("header_line_no"))
        .withColumn("fields", evaluate_once(parse_csv_fields("line_text")))
        .select(
            "file_name",
            "line_no",
            *extra_columns,
            *(get("fields", f"{column}_at").alias(column) for column in FEED_FIELDS),
            to_json(map_from_arrays("names", values)).alias("payload"),
        )
        .filter(is_non_empty("id") & ~col("id").startswith("#"))
    )


def check_csv_lines(
    lines: DataFrame, headers: DataFrame | None = None, *extra_columns: str
) -> DataFrame:
    """Parse each record into a typed tick with ``file_name``, ``line_no`` and, if it fails validation, a ``reason``."""
    return validate_records(
        parse_csv_records(lines, headers, *extra_columns).drop("payload")
    )


def file_fingerprints(lines: DataFrame) -> DataFrame:
    """Compute each file's ``line_count`` and an order-sensitive 128-bit ``fingerprint`` of its lines.

    Each line is hashed with its rank and the hashes are combined with XOR, so the aggregation can run in parallel.
    """
    digests = lines.select(
        "file_name", "line_no", unhex(sha2("line_text", 256)).alias("digest")
    )
    ranked = with_running_aggregate(
        digests,
        "rank",
        RUNNING_SUM,
        lit(1),
        keys=["file_name"],
        position=col("line_no"),
        blocks=[LINE_BLOCK],
    )
    hashes = bit_xor(xxhash64("rank", "digest")), bit_xor(xxhash64("digest", "rank"))
    return ranked.groupBy("file_name").agg(
        count("*").alias("line_count"), array(*hashes).alias("fingerprint")
    )


def audit_files(lines: DataFrame) -> DataFrame:
    """Report each file's status, line and record counts, missing columns and the file it duplicates, if any."""
    headers = materialize(find_file_headers(lines))
    files = materialize(file_fingerprints(lines))
    originals = files.groupBy("line_count", "fingerprint").agg(
        F.min("file_name").alias("original")
    )
    record_counts = (
        parse_csv_records(lines, headers)
        .groupBy("file_name")
        .agg(count("*").alias("record_count"))
    )
    status = (
        when(~is_csv(), "not_csv")
        .when(col("header_line_no").isNull(), "no_header")
        .otherwise("readable")
    )
    return (
        files.join(originals, ["line_count", "fingerprint"])
        .join(headers, "file_name", "left")
        .join(record_counts, "file_name", "left")
        .select(
            "file_name",
            status.alias("status"),
            "line_count",
            zeroifnull("record_count").alias("record_count"),
            "header_line_no",
            array_join(array_except(lit(TICK_FIELDS), "names"), ",").alias(
                "missing_columns"
            ),
            nullif("original", "file_name").alias("copy_of"),
        )
    )

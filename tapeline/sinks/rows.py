"""Sinks for job results and quarantine tables for rejected input."""

from collections.abc import Callable
from dataclasses import dataclass
from threading import Lock
from typing import Protocol, TextIO

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, split

from tapeline.functions.records import to_json_line
from tapeline.storage.scratch import materialize, scratch_scope
from tapeline.storage.tables import Table

# Console sink names used by the jobs, and the separator printed between a name and a record.
WINDOW_CONSOLE = "print windows stream"
TICKER_CONSOLE = "print tickers"
CONSOLE_SEPARATOR = "> "

_console_lock = Lock()


class RowSink(Protocol):
    """Destination for output rows. ``Table`` implements this protocol."""

    def append(self, df: DataFrame, token: str = "") -> None:
        """Append the rows of the batch identified by ``token``."""

    def replace(self, df: DataFrame) -> None:
        """Overwrite any previous output with the full result of a run."""


@dataclass(frozen=True)
class ConsoleSink:
    """Prints each row as an untruncated JSON line, prefixed with the sink name, to ``out`` or stdout.

    Rows are fetched one partition at a time. A retried micro-batch is printed again.
    """

    name: str
    out: TextIO | None = None

    def append(self, df: DataFrame, token: str = "") -> None:
        for (record,) in (
            df.select(to_json_line("*")).hint("rebalance").toLocalIterator()
        ):
            with _console_lock:
                print(f"{self.name}{CONSOLE_SEPARATOR}{record}", file=self.out)
        with _console_lock:
            print(end="", file=self.out, flush=True)

    def replace(self, df: DataFrame) -> None:
        self.append(df)


class TeeSink:
    """Writes the same rows to multiple sinks."""

    def __init__(self, *sinks: RowSink):
        self.sinks = sinks

    def append(self, df: DataFrame, token: str = "") -> None:
        self._to_each(
            df, lambda sink, materialized_df: sink.append(materialized_df, token)
        )

    def replace(self, df: DataFrame) -> None:
        self._to_each(df, lambda sink, materialized_df: sink.replace(materialized_df))

    @scratch_scope()
    def _to_each(
        self, df: DataFrame, write: Callable[[RowSink, DataFrame], None]
    ) -> None:
        # Materialize first so that current-time expressions are not re-evaluated for each sink.
        materialized_df = materialize(df)
        for sink in self.sinks:
            write(sink, materialized_df)


def read_console_output(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Parse console sink output saved as text at ``path`` into a ``sink`` column and the fields of ``schema``."""
    parts = split("value", CONSOLE_SEPARATOR, 2)
    parsed_df = spark.read.text(path).select(
        parts[0].alias("sink"), from_json(parts[1], schema).alias("record")
    )
    return parsed_df.select("sink", "record.*")


def message_quarantine_table(spark: SparkSession, path: str) -> Table:
    """Return the table of rejected messages. Full payloads are kept so they can be fixed and republished."""
    return Table(spark, path, "msg_offset bigint, reason string, payload string")


def line_quarantine_table(spark: SparkSession, path: str) -> Table:
    """Return the table that records the file name, line number and reason for each rejected line."""
    return Table(spark, path, "file_name string, line_no bigint, reason string")

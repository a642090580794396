"""Time-indexed storage for rows that a stream needs to look up while late data can still arrive."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from tapeline.functions.times import micros
from tapeline.storage.tables import Commit, Table


class TimeRange(NamedTuple):
    """A time range in epoch microseconds, inclusive at both ends."""

    first: int
    last: int

    def widened(self, before: timedelta, after: timedelta = timedelta(0)) -> TimeRange:
        return TimeRange(self.first - micros(before), self.last + micros(after))


def get_time_range(df: DataFrame, time: Column | str) -> TimeRange | None:
    start, end = df.agg(F.min(unix_micros(time)), F.max(unix_micros(time))).first()
    return None if start is None else TimeRange(start, end)


class TimeLog(Table):
    """An append-only table that encodes each commit's time range in its token.

    Unlike streaming state, it needs no watermark: old commits are only read when late data requires them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        time: str,
        partition_by: Sequence[str] = (),
    ):
        super().__init__(spark, path, schema, partition_by=partition_by, sort_by=[time])
        self.time = time

    def record(self, df: DataFrame, time_range: TimeRange, token: str) -> None:
        self.append(df, f"{token}_{time_range.first}_{time_range.last}")

    def within(self, time_range: TimeRange) -> DataFrame:
        def overlaps(token: str) -> bool:
            start, end = _parse_time_range(token)
            return start <= time_range.last and time_range.first <= end

        bounds = (timestamp_micros(lit(bound)) for bound in time_range)
        return self.read_some(overlaps).filter(col(self.time).between(*bounds))

    def _merged_token(self, commits: list[Commit]) -> str:
        starts, ends = zip(*(_parse_time_range(commit.token) for commit in commits))
        return f"{commits[-1].token.rsplit('_', 2)[0]}_{min(starts)}_{max(ends)}"


def _parse_time_range(token: str) -> TimeRange:
    return TimeRange(*map(int, token.rsplit("_", 2)[1:]))

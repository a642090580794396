"""Jobs that maintain the tick archive and the tables derived from it."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, to_date, zeroifnull

from tapeline import schemas
from tapeline.functions.times import DAY
from tapeline.operators.bars import (
    BAR_MEASURES_SCHEMA,
    FIVE_MINUTES,
    Windows,
    build_close_bars,
    bar_merge_aggregates,
    ticks_to_partial_bars,
)
from tapeline.operators.ticks import first_copies, usable_ticks
from tapeline.operators.trend import (
    DEFAULT_SPANS,
    Spans,
    continue_trend,
    get_final_state,
    drop_state_rows,
    state_schema,
)
from tapeline.storage.scratch import materialize
from tapeline.storage.tables import KeyedTable, Table


def compact_ticks(ticks: DataFrame, path: str) -> Table:
    """Overwrite the table at ``path`` with deduplicated ticks partitioned by trading day, if row counts reconcile."""
    schema = f"{schemas.TICKS}, trade_date date, copies bigint"
    table = Table(
        ticks.sparkSession, path, schema, partition_by=["trade_date"], sort_by=["seq"]
    )

    def validate_row_count(written: DataFrame) -> None:
        actual = written.agg(zeroifnull(F.sum("copies"))).first()[0]
        expected = ticks.count()
        if actual != expected:
            raise RuntimeError(
                f"the compacted ticks stand for {actual} rows, but there were {expected}"
            )

    table.replace(first_copies(ticks), validate_row_count)
    return table


class BarTable:
    """Bar table loaded incrementally by tick arrival date. A late tick updates the existing bar for its window."""

    KEY = ["symbol", "window_start"]

    def __init__(self, spark: SparkSession, path: str, windows: Windows = FIVE_MINUTES):
        self.windows = windows
        schema = (
            f"symbol string, window_start timestamp, {BAR_MEASURES_SCHEMA}, first_arrival_date date, last_arrival_date date, "
            "trade_date date"
        )
        self._table = KeyedTable(
            spark, path, schema, self.KEY, partition_by=["trade_date"]
        )

    def read(self) -> DataFrame:
        return self._table.read().drop("first_seq", "last_seq", "trade_date")

    def loads(self) -> list[tuple[date, date]]:
        """Return the date range of each load. Ranges come from commit tokens, so they always match the committed data."""
        tokens = [commit.token for commit in self._table.commits() if commit.token]
        return [
            tuple(date.fromisoformat(day) for day in token.split("_"))
            for token in tokens
        ]

    def load(self, ticks: DataFrame, start_date: date, end_date: date) -> None:
        """Merge ticks that arrived in the inclusive date range, skipping loaded dates. Loads can run in any order."""
        new_ticks = usable_ticks(ticks).filter(_arrived_between(start_date, end_date))
        for loaded_start, loaded_end in self.loads():
            if loaded_start <= end_date and start_date <= loaded_end:
                new_ticks = new_ticks.filter(
                    ~_arrived_between(loaded_start, loaded_end)
                )
        arrival_date = to_date("arrival_time")
        arrival_cols = [
            arrival_date.alias("first_arrival_date"),
            arrival_date.alias("last_arrival_date"),
        ]
        partial_bars = ticks_to_partial_bars(
            new_ticks, self.windows, *arrival_cols
        ).withColumn("trade_date", to_date("window_start"))

        affected_dates = [
            row.trade_date
            for row in partial_bars.select("trade_date").distinct().collect()
        ]
        existing_bars = self._table.read().filter(
            col("trade_date").isin(affected_dates)
        )
        merged = (
            partial_bars.withColumn("changed", lit(True))
            .unionByName(existing_bars.withColumn("changed", lit(False)))
            .groupBy(*self.KEY, "trade_date")
            .agg(
                *bar_merge_aggregates(),
                F.min("first_arrival_date").alias("first_arrival_date"),
                F.max("last_arrival_date").alias("last_arrival_date"),
                bool_or("changed").alias("changed"),
            )
        )
        self._table.upsert(merged.filter("changed"), f"{start_date}_{end_date}")

    def compact(self) -> None:
        self._table.compact()


def arrival_day_ranges(ticks: DataFrame, parts: int) -> list[tuple[date, date]]:
    """Split the dates from the earliest to the latest arrival into at most ``parts`` inclusive ranges."""
    min_date, max_date = ticks.agg(
        to_date(F.min("arrival_time")), to_date(F.max("arrival_time"))
    ).first()
    if min_date is None:
        return []
    num_days = (max_date - min_date).days + 1
    boundaries = sorted({num_days * i // parts for i in range(parts + 1)})
    return [
        (min_date + start * DAY, min_date + (end - 1) * DAY)
        for start, end in zip(boundaries, boundaries[1:])
    ]


def resume_trend(
    ticks: DataFrame,
    state: DataFrame,
    state_path: str,
    windows: Windows = FIVE_MINUTES,
    spans: Spans = DEFAULT_SPANS,
) -> DataFrame:
    """Resume each symbol's EMAs over the bars after its saved state, and overwrite the state at ``state_path``.

    Returns the trend for the new bars. The ``resumed`` column indicates whether the symbol had saved state.
    """
    high_water_marks = state.select("symbol", col("window_end").alias("saved_through"))
    bars = (
        build_close_bars(usable_ticks(ticks), windows)
        .join(high_water_marks, "symbol", "left")
        .withColumn("resumed", col("saved_through").isNotNull())
        .filter(~col("resumed") | (col("window_end") > col("saved_through")))
        .drop("saved_through")
    )
    columns = [
        "symbol",
        "window_start",
        "window_end",
        *spans.columns,
        "advice",
        "resumed",
    ]
    trend = materialize(continue_trend(bars, state, spans).select(*columns))
    trend_state_table(ticks.sparkSession, state_path, spans).replace(
        get_final_state(trend, spans)
    )
    return drop_state_rows(trend)


def trend_state_table(
    spark: SparkSession, path: str, spans: Spans = DEFAULT_SPANS
) -> Table:
    return Table(spark, path, state_schema(spans))


def _arrived_between(start_date: date, end_date: date) -> Column:
    """Build an inclusive date range predicate on the raw arrival timestamp, so it can be pushed down to the scan."""
    arrival_time = col("arrival_time")
    return (arrival_time >= lit(start_date).cast("timestamp")) & (
        arrival_time < lit(end_date + DAY).cast("timestamp")
    )

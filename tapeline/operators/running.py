"""Running aggregates, as-of joins and row numbers that stay parallel under key skew.

An ordered window sends all of a key's rows to one task. These operators split the ordering into blocks instead: each
block is pre-aggregated, the partial aggregates are accumulated, and a window runs only within each block.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    percentile_approx,
    spark_partition_id,
    struct,
    unix_micros,
    when,
)

from tapeline.functions.times import (
    HOUR,
    MICROSECOND,
    add_time,
    floor_time,
    floor_to_multiple,
    micros,
)
from tapeline.storage.scratch import materialize


class RunningAggregate(NamedTuple):
    """An aggregate function and a function that merges two partial results, either of which may be null."""

    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


RUNNING_MAX = RunningAggregate(F.max, greatest)
RUNNING_MIN = RunningAggregate(F.min, least)
RUNNING_SUM = RunningAggregate(F.sum, lambda acc, x: coalesce(acc + x, acc, x))


def with_running_aggregate(
    rows: DataFrame,
    name: str,
    agg: RunningAggregate,
    value: Column,
    *,
    position: Column,
    blocks: Sequence[int],
    keys: Sequence[str] = (),
    exclusive: bool = False,
) -> DataFrame:
    """Add column ``name`` with the running aggregate of ``value``, partitioned by ``keys`` and ordered by ``position``.

    ``position`` must be an integer, and neither it nor the keys may be null. With ``exclusive``, the current row is
    excluded and positions must be unique per key. ``blocks`` lists the block widths, narrowest first. One task sorts
    a key's rows within one narrow block, and one task sorts the partial aggregates of a key's widest blocks.
    """
    window_spec = Window.partitionBy(*keys).orderBy(position)
    if not blocks:
        return rows.withColumn(
            name, agg.aggregate(value).over(_cumulative_window(window_spec, exclusive))
        )

    block_col = f"_block_{len(blocks)}"
    prefix_col = f"_carried_{len(blocks)}"
    rows = rows.withColumn(block_col, floor_to_multiple(position, blocks[0]))
    block_aggs = rows.groupBy(*keys, block_col).agg(
        agg.aggregate(value).alias("_summary")
    )
    prefix_aggs = with_running_aggregate(
        block_aggs,
        prefix_col,
        agg,
        col("_summary"),
        position=col(block_col),
        blocks=blocks[1:],
        keys=keys,
        exclusive=True,
    )
    return (
        rows.withColumn(
            name,
            agg.aggregate(value).over(
                _cumulative_window(window_spec.partitionBy(*keys, block_col), exclusive)
            ),
        )
        .join(prefix_aggs.drop("_summary"), [*keys, block_col], "left")
        .select(
            *rows.drop(block_col).columns,
            agg.combine(col(prefix_col), col(name)).alias(name),
        )
    )


def with_preceding_max(
    rows: DataFrame, name: str, value: Column, *, position: str
) -> DataFrame:
    """Add column ``name`` with the maximum of the integer ``value`` over all rows with a lower ``position``.

    Positions must be unique. Quantiles split them into balanced buckets, a few per shuffle partition, regardless of
    their distribution. Only one maximum per bucket is carried forward, so the rows need one shuffle and no join.
    """
    bucketed, num_buckets = with_range_bucket(rows, "_slice", position)
    max_by_bucket = dict(
        bucketed.groupBy("_slice").agg(F.max(value)).dropna().collect()
    )
    prefix_maxima = [None]
    for bucket in range(num_buckets - 1):
        prefix_maxima.append(
            max({prefix_maxima[-1], max_by_bucket.get(bucket)} - {None}, default=None)
        )
    local_max = F.max(value).over(
        _cumulative_window(
            Window.partitionBy("_slice").orderBy(position), exclusive=True
        )
    )
    return bucketed.withColumn(
        name, greatest(_array_literal(prefix_maxima)[col("_slice")], local_max)
    ).drop("_slice")


def with_range_bucket(
    rows: DataFrame, name: str, position: str
) -> tuple[DataFrame, int]:
    """Add column ``name`` with the approximate quantile bucket of ``position``. Also return the number of buckets."""
    search_depth = (
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")).bit_length() + 1
    )
    num_buckets = 2**search_depth
    probabilities = expr(
        f"array({', '.join(f'{bucket / num_buckets!r}D' for bucket in range(num_buckets))})"
    )
    lower_bounds = _array_literal(
        rows.select(
            percentile_approx(position, probabilities, 8 * num_buckets)
        ).first()[0]
        or [0] * num_buckets
    )
    rows = rows.withColumn(name, lit(0))
    for step in (2**power for power in reversed(range(search_depth))):
        candidate = col(name) + step
        rows = rows.withColumn(
            name,
            when(col(position) >= lower_bounds[candidate], candidate).otherwise(
                col(name)
            ),
        )
    return rows, num_buckets


def asof_join(
    left: DataFrame,
    right: DataFrame,
    *,
    keys: Sequence[str],
    at: str,
    since: str,
    values: Sequence[str],
    block: timedelta = HOUR,
) -> DataFrame:
    """Join each ``left`` row to the ``values`` of the latest ``right`` row with the same keys and ``since <= at``.

    Unmatched rows get nulls. Timestamp ties resolve to the greatest ``values``, compared in the order given. Both
    sides are first reduced to one row per key and timestamp, so neither duplicates nor hot keys overload a task, and
    each left row matches at most one right row.
    """
    entry = struct(col(since).alias("_since"), *values)
    deduplicated = materialize(
        right.select(*keys, col(since).alias(at), entry.alias("_entry"))
        .unionByName(left.select(*keys, at).distinct(), allowMissingColumns=True)
        .groupBy(*keys, at)
        .agg(
            F.max("_entry").alias("_entry"),
            bool_or(col("_entry").isNull()).alias("_probed"),
        )
    )
    timeline = with_running_aggregate(
        deduplicated,
        "_found",
        RUNNING_MAX,
        col("_entry"),
        keys=keys,
        position=unix_micros(at),
        blocks=[micros(block)],
    )
    matches = timeline.filter("_probed").select(
        *keys, at, *(col("_found")[name].alias(name) for name in values)
    )
    return left.join(materialize(matches), [*keys, at], "left")


def with_coarse_time(
    rows: DataFrame,
    time_col: str,
    name: str,
    *,
    events: DataFrame,
    event_time: str,
    keys: Sequence[str],
    block: timedelta,
) -> DataFrame:
    """Add column ``name`` with a coarsened ``time_col`` that keeps its order relative to every event of the same key.

    Time is split into blocks. Rows before a block's first event share one timestamp, rows after its last event share
    another, and only rows in between keep their own. Grouping by this column reduces a dense series to a row or two
    per block before it is sorted together with sparse events.
    """
    event_bounds = events.groupBy(*keys, floor_time(event_time, block).alias(name)).agg(
        F.min(event_time).alias("_first"), F.max(event_time).alias("_last")
    )
    coarse_time = (
        when(col(time_col) > col("_last"), add_time("_last", MICROSECOND))
        .when(col(time_col) >= col("_first"), col(time_col))
        .otherwise(col(name))
    )
    bucketed = rows.withColumn(name, floor_time(time_col, block))
    return bucketed.join(materialize(event_bounds), [*keys, name], "left").select(
        *rows.columns, coarse_time.alias(name)
    )


def with_row_number(
    rows: DataFrame, name: str, *, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add column ``name`` with the 1-based row number per key. ``keys`` and ``order`` must uniquely identify a row.

    Range partitioning on keys and order gives balanced partitions regardless of skew. The partitions are materialized
    because recomputing them would sample different range bounds. The row number is then the row's position within its
    partition plus the key's row count in earlier partitions.
    """
    sorted_rows = rows.repartitionByRange(*keys, *order).sortWithinPartitions(
        *keys, *order
    )
    partitioned = materialize(
        sorted_rows.withColumns(
            {"_slice": spark_partition_id(), "_id": monotonically_increasing_id()}
        )
    )
    preceding_count = F.sum("_rows").over(
        Window.partitionBy(*keys).orderBy("_slice")
    ) - col("_rows")
    offsets = (
        partitioned.groupBy(*keys, "_slice")
        .agg(count("*").alias("_rows"), F.min("_id").alias("_first_id"))
        .select(
            *keys, "_slice", (preceding_count + 1 - col("_first_id")).alias("_shift")
        )
    )
    joined = partitioned.join(materialize(offsets), [*keys, "_slice"])
    return joined.select(*rows.columns, (col("_id") + col("_shift")).alias(name))


def _array_literal(values: Sequence[int | None]) -> Column:
    """Build an array literal with a single ``F.expr`` call, regardless of its length."""
    items = ", ".join("NULL" if value is None else str(value) for value in values)
    return expr(f"array({items})").cast("array<long>")


def _cumulative_window(window_spec: WindowSpec, exclusive: bool) -> WindowSpec:
    if exclusive:
        return window_spec.rowsBetween(Window.unboundedPreceding, -1)
    return window_spec.rangeBetween(Window.unboundedPreceding, Window.currentRow)

"""Instrument reference data: the history of each symbol's security type."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lag,
    lead,
    lit,
    row_number,
    when,
)

from tapeline.functions.feed_text import parse_timestamp
from tapeline.functions.times import HOUR, floor_time
from tapeline.functions.values import is_non_empty
from tapeline.operators.running import asof_join, with_coarse_time
from tapeline.storage.scratch import materialize


def instrument_entries(records: DataFrame) -> DataFrame:
    """Deduplicate valid records by ``symbol`` and ``valid_from``, keeping the maximum ``sec_type`` on conflict."""
    return (
        records.filter(is_non_empty("symbol") & is_non_empty("sec_type"))
        .groupBy("symbol", parse_timestamp("timestamp_str").alias("valid_from"))
        .agg(F.max("sec_type").alias("sec_type"))
        .filter(col("valid_from").isNotNull())
    )


def build_type_periods(entries: DataFrame) -> DataFrame:
    """Merge each symbol's consecutive same-type entries into contiguous, non-overlapping periods (SCD Type 2).

    Entries are first merged within each hour. Only an hour's first and last periods can extend beyond it, so only
    those take part in the per-symbol merge across hours.
    """
    hourly_window_spec = Window.partitionBy("symbol", "hour").orderBy("valid_from")
    bucketed = entries.withColumns(
        {"hour": floor_time("valid_from", HOUR), "last_confirmed": col("valid_from")}
    )
    hourly = _merge_periods(
        bucketed.withColumn("valid_to", lit(None).cast("timestamp")), "symbol", "hour"
    )
    hourly = hourly.withColumn(
        "inner",
        (row_number().over(hourly_window_spec) > 1) & col("valid_to").isNotNull(),
    )
    boundary_periods = _merge_periods(hourly.filter(~col("inner")), "symbol")
    return boundary_periods.unionByName(hourly.filter("inner").drop("hour", "inner"))


def check_tick_types(ticks: DataFrame, entries: DataFrame) -> DataFrame:
    """Compare each tick's security type with the entry in effect at trade time and count the outcomes per symbol.

    Ticks are pre-aggregated into hourly buckets, split at type changes, so the as-of join only processes counts.
    """
    periods = materialize(
        build_type_periods(entries).select(
            "symbol", "valid_from", col("sec_type").alias("listed_type")
        )
    )
    valid_ticks = ticks.filter(is_non_empty("symbol") & col("event_time").isNotNull())
    counts = (
        with_coarse_time(
            valid_ticks,
            "event_time",
            "at",
            events=periods,
            event_time="valid_from",
            keys=["symbol"],
            block=HOUR,
        )
        .groupBy("symbol", "at", "sec_type")
        .agg(
            count("*").alias("ticks"),
            F.min("event_time").alias("first"),
            F.max("event_time").alias("last"),
        )
    )
    outcome = (
        when(col("listed_type").isNull(), "unlisted")
        .when(~is_non_empty("sec_type"), "untyped")
        .when(col("sec_type") != col("listed_type"), "mismatch")
        .otherwise("match")
    )
    return (
        asof_join(
            materialize(counts),
            periods,
            keys=["symbol"],
            at="at",
            since="valid_from",
            values=["listed_type"],
        )
        .groupBy("symbol", outcome.alias("outcome"))
        .agg(
            F.sum("ticks").alias("tick_count"),
            F.min("first").alias("first_event_time"),
            F.max("last").alias("last_event_time"),
        )
    )


def _merge_periods(periods: DataFrame, *keys: str) -> DataFrame:
    """Merge each open-ended period with the next if their types match; otherwise close it where the next begins."""
    window_spec = Window.partitionBy(*keys).orderBy("valid_from")
    previous_open_type = lag(when(col("valid_to").isNull(), col("sec_type"))).over(
        window_spec
    )
    valid_to = coalesce("valid_to", lead("valid_from").over(window_spec))
    return (
        periods.withColumn(
            "starts_run", ~col("sec_type").eqNullSafe(previous_open_type)
        )
        .withColumn("run", count_if("starts_run").over(window_spec))
        .groupBy(*keys, "run", "sec_type")
        .agg(
            F.min("valid_from").alias("valid_from"),
            *(F.max(name).alias(name) for name in ("valid_to", "last_confirmed")),
        )
        .select(
            *keys,
            "valid_from",
            valid_to.alias("valid_to"),
            "sec_type",
            "last_confirmed",
        )
    )

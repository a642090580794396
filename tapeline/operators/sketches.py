"""Estimates from mergeable sketches. Each task shuffles one fixed-size sketch per group, regardless of skew."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    to_date,
    unix_micros,
    xxhash64,
)

from tapeline.functions.symbols import extract_exchange, has_exchange
from tapeline.functions.values import normalize_negative_zero


def estimate_distinct_counts(ticks: DataFrame, log2_registers: int = 14) -> DataFrame:
    """Estimate distinct symbols and chart points per trading day and over ``all`` days using HyperLogLog.

    The standard error is 0.8% at the default precision.
    """
    point_hash = xxhash64("symbol", "event_time", normalize_negative_zero("last_price"))
    daily_sketches = ticks.groupBy(to_date("event_time").alias("day")).agg(
        count("*").alias("ticks"),
        hll_sketch_agg(xxhash64("symbol"), log2_registers).alias("symbols"),
        hll_sketch_agg(point_hash, log2_registers).alias("points"),
    )
    estimates = daily_sketches.rollup("day").agg(
        F.sum("ticks").alias("tick_count"),
        hll_sketch_estimate(hll_union_agg("symbols")).alias("symbol_estimate"),
        hll_sketch_estimate(hll_union_agg("points")).alias("point_estimate"),
    )
    period = coalesce(col("day").cast("string"), lit("all"))
    return estimates.select(
        period.alias("period"), "tick_count", "symbol_estimate", "point_estimate"
    )


def estimate_delay_quantiles(ticks: DataFrame, rank_error: float = 0.0005) -> DataFrame:
    """Estimate quantiles of the trade-to-arrival latency in microseconds, per exchange and arrival date."""
    delay = unix_micros("arrival_time") - unix_micros("event_time")
    return (
        ticks.filter(has_exchange() & col("event_time").isNotNull())
        .groupBy(
            extract_exchange().alias("exchange"),
            to_date("arrival_time").alias("arrival_date"),
        )
        .agg(
            count("*").alias("tick_count"),
            F.max(delay).alias("max_delay_us"),
            *approx_quantile_columns(
                delay, {"p50_us": 0.5, "p95_us": 0.95, "p99_us": 0.99}, rank_error
            ),
        )
    )


def estimate_price_bands(ticks: DataFrame, rank_error: float = 0.0025) -> DataFrame:
    """Estimate the 5th, 50th and 95th price percentiles per symbol and day."""
    return ticks.groupBy("symbol", to_date("event_time").alias("trade_date")).agg(
        count("*").alias("tick_count"),
        *approx_quantile_columns(
            col("last_price"),
            {"low_band": 0.05, "median_price": 0.5, "high_band": 0.95},
            rank_error,
        ),
    )


def approx_quantile_columns(
    value: Column, probabilities: dict[str, float], rank_error: float
) -> list[Column]:
    """Return named approximate quantiles of ``value`` from one shared sketch. Each is an observed value."""
    quantiles = percentile_approx(
        value, list(probabilities.values()), int(1 / rank_error)
    )
    return [quantiles[index].alias(name) for index, name in enumerate(probabilities)]

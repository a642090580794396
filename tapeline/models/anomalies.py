"""Detect anomalous ticks against per-symbol baselines for price, tick rate and arrival delay.

Baselines use quantiles, which are robust to the outliers being detected. Each metric is scaled to 0 at the symbol's
median and 1 at its 99th percentile, so scores are comparable across metrics and symbols.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    coalesce,
    col,
    collect_list,
    count,
    get,
    greatest,
    lag,
    least,
    lit,
    log,
    size,
    sqrt,
    struct,
    to_date,
    try_divide,
    unix_micros,
    when,
)

from tapeline.functions.times import micros
from tapeline.models.features import first_test_date
from tapeline.operators.bars import FIVE_MINUTES, Windows, build_bars
from tapeline.operators.sketches import approx_quantile_columns
from tapeline.operators.trend import symbol_window_spec
from tapeline.storage.scratch import materialize
from tapeline.storage.tables import Table

# Minimum spread between the median and the 99th percentile of each metric. Without this floor, any change in a
# symbol with zero variance would get an unbounded score.
MIN_SPREAD = {"price": 0.001, "pace": 0.7, "delay": 2.5}

LEVEL_BARS = 5
MAX_GAP_WINDOWS = 100

BASELINE_SCHEMA = "symbol string, tick_count bigint, " + ", ".join(
    f"{m}_usual double, {m}_rare double" for m in MIN_SPREAD
)


def with_tick_metrics(ticks: DataFrame, windows: Windows = FIVE_MINUTES) -> DataFrame:
    """Add three metrics to valid ticks, all available by the time the tick's window closes and updates the EMAs.

    ``price`` is the relative deviation from the median of the symbol's recent closes, scaled down as the gap since
    the previous bar grows. ``pace`` is the log of the window's tick count. ``delay`` is the absolute difference
    between event time and arrival time, in seconds.
    """
    symbol_window = symbol_window_spec()
    recent_closes = array_sort(
        collect_list("close_price").over(symbol_window.rowsBetween(-LEVEL_BARS, -1))
    )
    start = unix_micros("window_start")
    gap_windows = least(
        (start - lag(start).over(symbol_window)) / micros(windows.step),
        lit(MAX_GAP_WINDOWS),
    )
    bar_stats = build_bars(ticks, windows).select(
        "symbol",
        "window_start",
        get(recent_closes, (size(recent_closes) / 2).cast("int")).alias("level"),
        sqrt(gap_windows).alias("leeway"),
        log("tick_count").alias("pace"),
    )
    price_scale = (F.abs("last_price") + F.abs("level")) / 2
    delay_seconds = (unix_micros("arrival_time") - unix_micros("event_time")) / 1e6
    return (
        ticks.withColumn("window_start", windows.start("event_time"))
        .join(materialize(bar_stats), ["symbol", "window_start"], "left")
        .select(
            *ticks.columns,
            try_divide(
                F.abs(col("last_price") - col("level")), price_scale * col("leeway")
            ).alias("price"),
            "pace",
            F.abs(delay_seconds).alias("delay"),
        )
    )


def fit_baselines(metrics_df: DataFrame, min_ticks: int = 200) -> DataFrame:
    """Compute each metric's median (``usual``) and 99th percentile (``rare``).

    Returns one row per symbol with at least ``min_ticks`` ticks, plus a market-wide row with a null symbol.
    """
    quantile_cols = []
    for metric in MIN_SPREAD:
        quantile_cols += approx_quantile_columns(
            col(metric),
            {f"{metric}_usual": 0.5, f"{metric}_rare": 0.99},
            rank_error=0.002,
        )
    baselines = metrics_df.rollup("symbol").agg(
        count("*").alias("tick_count"), *quantile_cols
    )
    return baselines.filter(col("symbol").isNull() | (col("tick_count") >= min_ticks))


def score_ticks(
    metrics_df: DataFrame, baselines: DataFrame, threshold: float = 4.0
) -> DataFrame:
    """Score ticks on each metric. ``score`` is the maximum, and ``cause`` names its metric if above ``threshold``.

    Symbols without their own baseline fall back to the market-wide baseline.
    """
    baseline = struct(*baselines.drop("symbol").columns)
    market_baseline = baselines.filter(col("symbol").isNull()).select(baseline).scalar()
    joined_df = metrics_df.join(
        baselines.select("symbol", baseline.alias("norm")), "symbol", "left"
    )

    def score_metric(metric: str) -> Column:
        median = col(f"norm.{metric}_usual")
        p99 = col(f"norm.{metric}_rare")
        return greatest(
            (col(metric) - median) / greatest(p99 - median, lit(MIN_SPREAD[metric])),
            lit(0.0),
        )

    scores = {f"{metric}_score": score_metric(metric) for metric in MIN_SPREAD}
    top_metric = coalesce(
        *(when(col(f"{metric}_score") == col("score"), metric) for metric in MIN_SPREAD)
    )
    return (
        joined_df.withColumn("norm", coalesce("norm", market_baseline))
        .withColumns(scores)
        .select(
            "seq",
            "symbol",
            "event_time",
            "last_price",
            *scores,
            greatest(*scores).alias("score"),
        )
        .withColumn("cause", when(col("score") > threshold, top_metric))
    )


def find_anomalies(ticks: DataFrame, model_path: str, test_days: int = 3) -> DataFrame:
    """Fit and save baselines on all but the last ``test_days`` days (flagged ``held_out``), then score every tick."""
    is_held_out = to_date("event_time") >= lit(
        first_test_date(ticks, "event_time", test_days)
    )
    metrics_df = materialize(with_tick_metrics(ticks))
    baseline_table = Table(ticks.sparkSession, model_path, BASELINE_SCHEMA)
    baseline_table.replace(fit_baselines(metrics_df.filter(~is_held_out)))
    return score_ticks(metrics_df, baseline_table.read()).withColumn(
        "held_out", is_held_out
    )

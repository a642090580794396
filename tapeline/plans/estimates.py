"""Low-cost approximate aggregations over the tick archive, for capacity planning and tuning."""

from pyspark.sql import DataFrame, SparkSession

from tapeline.operators.sketches import (
    estimate_delay_quantiles,
    estimate_distinct_counts,
    estimate_price_bands,
)
from tapeline.operators.ticks import usable_ticks
from tapeline.sources.tables import read_table


def approx_distinct_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily distinct counts of symbols and chart points, to size job state and the chart store."""
    return estimate_distinct_counts(usable_ticks(read_table(spark, data_dir, "ticks")))


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate arrival delay quantiles per exchange and day, to evaluate the streaming job's ten-second watermark."""
    return estimate_delay_quantiles(read_table(spark, data_dir, "ticks"))


def approx_price_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each symbol's typical daily price range, for chart axis limits that are robust to outliers."""
    return estimate_price_bands(usable_ticks(read_table(spark, data_dir, "ticks")))

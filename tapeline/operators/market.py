"""Compare symbols with each other and with the market. All functions expect positive prices."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    covar_pop,
    lag,
    log,
    row_number,
    stddev_pop,
    struct,
    to_date,
    try_divide,
    var_pop,
    when,
)

from tapeline.functions.symbols import (
    extract_exchange,
    has_exchange,
    extract_root_symbol,
)
from tapeline.functions.times import DAY
from tapeline.operators.bars import (
    FIVE_MINUTES,
    ONE_HOUR,
    Windows,
    build_close_bars,
    trade_order,
)
from tapeline.operators.trend import symbol_window_spec


def rank_top_movers(ticks: DataFrame, top_n: int = 10) -> DataFrame:
    """Rank the top gainers and losers per exchange and day, relative to each symbol's own previous trading day."""
    daily_bars = build_close_bars(
        ticks.filter(has_exchange()), Windows(DAY), order=trade_order()
    )
    growth = col("growth")
    rank_window_spec = Window.partitionBy("trade_date", "exchange", "side").orderBy(
        when(growth > 1, -growth).otherwise(growth), "symbol"
    )
    return (
        daily_bars.withColumn(
            "previous_close", lag("close_price").over(symbol_window_spec())
        )
        .withColumn("growth", col("close_price") / col("previous_close"))
        .filter(growth != 1)
        .withColumns(
            {
                "trade_date": to_date("window_start"),
                "exchange": extract_exchange(),
                "side": when(growth > 1, "gainer").otherwise("loser"),
            }
        )
        # Spark pushes this limit below the shuffle, so each task sends only its top rows, even for a large exchange.
        .withColumn("place", row_number().over(rank_window_spec))
        .filter(col("place") <= top_n)
        .select(
            "trade_date",
            "exchange",
            "side",
            "place",
            "symbol",
            "close_price",
            "previous_close",
            "growth",
        )
    )


def compute_listing_spreads(
    ticks: DataFrame, windows: Windows = FIVE_MINUTES
) -> DataFrame:
    """Return each root symbol's lowest and highest close for the windows in which it traded on multiple exchanges."""
    return (
        build_close_bars(ticks.filter(has_exchange()), windows)
        .withColumn("exchange", extract_exchange())
        .groupBy(extract_root_symbol().alias("root"), "window_start")
        .agg(
            count("*").alias("exchange_count"),
            F.min(struct("close_price", "exchange"))["exchange"].alias("low_exchange"),
            F.min("close_price").alias("low_close"),
            F.min(struct(-col("close_price"), "exchange"))["exchange"].alias(
                "high_exchange"
            ),
            F.max("close_price").alias("high_close"),
        )
        .filter(col("exchange_count") > 1)
        .withColumn("spread_ratio", col("high_close") / col("low_close"))
    )


def compute_betas(
    ticks: DataFrame,
    index_symbol: str,
    windows: Windows = ONE_HOUR,
    min_pairs: int = 10,
) -> DataFrame:
    """Regress each symbol's log returns on the index's, over the windows in which both traded."""
    is_index = col("symbol") == index_symbol
    index_bars = build_close_bars(ticks.filter(is_index), windows).select(
        "window_start", col("close_price").alias("index_price")
    )

    def log_return(price_column: str) -> Column:
        return log(col(price_column) / lag(price_column).over(symbol_window_spec()))

    returns = (
        build_close_bars(ticks.filter(~is_index), windows)
        .join(index_bars, "window_start")
        .select(
            "symbol",
            log_return("close_price").alias("own"),
            log_return("index_price").alias("market"),
        )
        .filter(col("own").isNotNull())
    )
    both_have_variance = (F.min("own") < F.max("own")) & (
        F.min("market") < F.max("market")
    )
    covariance = when(both_have_variance, covar_pop("own", "market"))
    return (
        returns.groupBy("symbol")
        .agg(
            count("*").alias("pair_count"),
            try_divide(covariance, var_pop("market")).alias("beta"),
            try_divide(covariance, stddev_pop("own") * stddev_pop("market")).alias(
                "correlation"
            ),
        )
        .filter(col("pair_count") >= min_pairs)
    )

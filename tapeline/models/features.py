"""Feature engineering for the signal models. No feature looks ahead of the bar's own window."""

from __future__ import annotations

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asinh,
    coalesce,
    col,
    desc,
    greatest,
    least,
    lit,
    log,
    log1p,
    tanh,
    to_date,
    when,
    zeroifnull,
)

from tapeline.functions.values import clip
from tapeline.operators.ema import smoothing_factor
from tapeline.operators.trend import Spans, symbol_window_spec

FEATURE_COUNT = 13
VOLATILITY_BARS = 48

# Cap returns so bad ticks do not inflate volatility, and floor volatility to avoid dividing by zero on flat prices.
MAX_MOVE = 0.02
MIN_VOLATILITY = 1e-6

# Distances are in units of volatility. Beyond the near limit only their order of magnitude matters, and beyond the
# far limit they are clipped.
NEAR_CLIP_LIMIT = 4.0
FAR_CLIP_LIMIT = 1000.0


def first_test_date(df: DataFrame, time_col: str, test_days: int) -> date:
    """Return the earliest of the last ``test_days`` distinct dates in the data."""
    last_dates = (
        df.select(to_date(time_col).alias("day"))
        .distinct()
        .orderBy(desc("day"))
        .limit(test_days)
    )
    return min((row.day for row in last_dates.collect()), default=date.max)


def with_features(trend: DataFrame, spans: Spans, horizon: int) -> DataFrame:
    """Add ``inputs``, an array of features for predicting the next ``horizon`` bars.

    The EMAs follow a known recurrence, so the main feature has a closed form: the sustained price move needed for
    them to cross within a given number of bars. This *crossover margin* is normalized by the symbol's volatility, so
    one model works across price levels and volatilities.
    """
    symbol_window = symbol_window_spec()
    log_return = zeroifnull(log(col("close_price") / col("previous_close")))
    signal_bar_no = when(col("advice").isNotNull(), col("bar_no"))
    lagged_closes = [
        coalesce(F.lag("close_price", lag).over(symbol_window), "close_price")
        for lag in (1, 2)
    ]
    median_of_three = greatest(
        least(*lagged_closes), least(greatest(*lagged_closes), "close_price")
    )
    bars = trend.withColumns(
        {
            "travelled": F.sum(least(F.abs(log_return), lit(MAX_MOVE))).over(
                symbol_window
            ),
            "last_signal_no": F.max(signal_bar_no).over(symbol_window),
            "steady_price": median_of_three,
        }
    )
    return_count = greatest(least(col("bar_no") - 1, lit(VOLATILITY_BARS)), lit(1))
    volatility = (
        col("travelled") - F.lag("travelled", VOLATILITY_BARS, 0.0).over(symbol_window)
    ) / return_count
    bars = bars.withColumns(
        {
            "volatility": greatest(volatility, lit(MIN_VOLATILITY)),
            "calm_bars": col("bar_no")
            - coalesce(F.lag("last_signal_no").over(symbol_window), lit(1)),
        }
    )
    distances = [
        *(
            _crossover_margin("close_price", spans, bars_ahead)
            for bars_ahead in (1, horizon / 2, horizon)
        ),
        _crossover_margin("steady_price", spans, horizon),
        spans.stance() * log_return / col("volatility"),
    ]
    features = [
        *(asinh(clip(distance, FAR_CLIP_LIMIT)) for distance in distances),
        *(tanh(distance / NEAR_CLIP_LIMIT) for distance in distances),
        log1p("calm_bars"),
        1 / col("bar_no"),
        (col("volatility") <= MIN_VOLATILITY).cast("double"),
    ]
    return bars.select(*trend.columns, array(*features).alias("inputs"))


def with_feature_vector(examples: DataFrame) -> DataFrame:
    return examples.withColumn("features", array_to_vector("inputs"))


def _crossover_margin(price_col: str, spans: Spans, bars_ahead: float) -> Column:
    """Return the crossover margin, negative if the EMAs would cross within ``bars_ahead`` bars at a constant price."""
    fast, slow = (col(name) / col(price_col) - 1 for name in spans.columns)
    fast_decay, slow_decay = (
        (1 - smoothing_factor(span)) ** bars_ahead for span in spans
    )
    projected_gap = fast * fast_decay - slow * slow_decay
    return (
        spans.stance()
        * projected_gap
        / ((slow_decay - fast_decay) * bars_ahead**0.5)
        / col("volatility")
    )

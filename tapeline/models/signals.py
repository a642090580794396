"""Models that predict upcoming signals and the return from trading on them.

Each model is trained on the days before a test period, using only labels that were final before that period began.
Training saves the model to a new ``model_path`` and returns test-period predictions alongside the actual outcomes.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count,
    explode,
    first,
    lead,
    lit,
    log,
    stddev_pop,
    when,
)

from tapeline.functions.values import clip
from tapeline.models.features import (
    FEATURE_COUNT,
    with_feature_vector,
    first_test_date,
    with_features,
)
from tapeline.operators.trend import (
    BUY,
    DEFAULT_SPANS,
    Spans,
    filter_signals,
    symbol_window_spec,
)
from tapeline.storage.scratch import materialize

CROSSOVER_BARS = 6
WHIPSAW_BARS = 24
HOLDING_BARS = 48
TEST_DAYS = 3

# A bad tick can trigger a signal at any time, so probabilities are kept at least this far from 0 and 1.
MIN_PROBABILITY = 1e-4

# Training returns are clipped to this magnitude so that a few trades at erroneous prices do not dominate the fit.
MAX_FITTED_RETURN = 0.1

# L2 regularization strength for the classifiers and the profit model. The penalty shrinks as the training set grows.
PRIOR_PRECISION = 4
PRIOR_TRADES = 500


def predict_crossovers(
    trend: DataFrame,
    model_path: str,
    horizon: int = CROSSOVER_BARS,
    test_days: int = TEST_DAYS,
    spans: Spans = DEFAULT_SPANS,
) -> DataFrame:
    """Return each test bar's ``probability`` of a signal in the next ``horizon`` bars, with the actual ``label``."""
    bars = _build_examples(trend, spans, horizon, _has_signal_within(horizon))
    return _fit_classifier(bars, _test_period_start(bars, test_days), model_path)


def predict_whipsaws(
    trend: DataFrame,
    model_path: str,
    horizon: int = WHIPSAW_BARS,
    test_days: int = TEST_DAYS,
    spans: Spans = DEFAULT_SPANS,
) -> DataFrame:
    """Return each test signal's ``probability`` of another within ``horizon`` bars, with the actual ``label``."""
    bars = _build_examples(
        trend,
        spans,
        horizon,
        _has_signal_within(horizon),
        only=col("advice").isNotNull(),
    )
    return _fit_classifier(
        filter_signals(bars), _test_period_start(bars, test_days), model_path
    )


def score_bars(
    trend: DataFrame, model_path: str, horizon: int, spans: Spans = DEFAULT_SPANS
) -> DataFrame:
    """Add ``probability`` to every bar using a saved crossover or whipsaw model. ``horizon`` must match training."""
    model = LogisticRegressionModel.load(model_path)
    return _with_probability(with_features(trend, spans, horizon), model).select(
        *trend.columns, "probability"
    )


def predict_profits(
    trend: DataFrame,
    model_path: str,
    horizon: int = HOLDING_BARS,
    test_days: int = TEST_DAYS,
    spans: Spans = DEFAULT_SPANS,
) -> DataFrame:
    """Return each test signal's ``expected_return`` and, where known, its ``realized_return``.

    A trade goes long on a Buy or short on a Sell at the signal's close, and exits at the symbol's next signal or after
    ``horizon`` bars, whichever comes first. Training uses only signals with a full horizon before the test period:
    including all closed trades would bias the sample towards short-lived ones, which are the losing trades. The labels
    are log returns and are mostly noise, so the regression is heavily regularized towards their mean.
    """
    symbol_window = symbol_window_spec()
    is_signal = col("advice").isNotNull()
    signal_price = when(is_signal, col("close_price"))
    next_signal_price = first(signal_price, ignorenulls=True).over(
        symbol_window.rowsBetween(1, horizon)
    )
    exit_price = coalesce(
        next_signal_price, lead("close_price", horizon).over(symbol_window)
    )
    direction = when(col("advice") == BUY, 1).otherwise(-1)
    bars = _build_examples(
        trend,
        spans,
        horizon,
        direction * log(exit_price / col("close_price")),
        only=is_signal,
    )
    test_start = _test_period_start(bars, test_days)

    train_signals = filter_signals(bars).filter(col("settled_at") < test_start)
    train_df = _add_prior_examples(
        train_signals.withColumn("label", clip("label", MAX_FITTED_RETURN)), [0.0]
    )
    # Spark divides regParam by the label's standard deviation, so multiply by it to compensate.
    reg_param = train_df.agg(PRIOR_TRADES * stddev_pop("label") / count("*")).first()[0]
    model = LinearRegression(regParam=reg_param, solver="normal").fit(
        with_feature_vector(train_df)
    )
    model.save(model_path)
    predictions = model.transform(
        with_feature_vector(
            filter_signals(bars).filter(col("window_start") >= test_start)
        )
    )
    column_mapping = {"prediction": "expected_return", "label": "realized_return"}
    return predictions.select(
        "symbol", "window_start", "advice", *column_mapping
    ).withColumnsRenamed(column_mapping)


def score_profits(
    trend: DataFrame,
    model_path: str,
    horizon: int = HOLDING_BARS,
    spans: Spans = DEFAULT_SPANS,
) -> DataFrame:
    """Return the signals in ``trend`` with the ``expected_return`` predicted by a saved profit model."""
    examples = with_feature_vector(filter_signals(with_features(trend, spans, horizon)))
    predictions = LinearRegressionModel.load(model_path).transform(examples)
    return predictions.select(
        *trend.columns, col("prediction").alias("expected_return")
    )


def _has_signal_within(horizon: int) -> Column:
    return count("advice").over(symbol_window_spec().rowsBetween(1, horizon)) > 0


def _build_examples(
    trend: DataFrame,
    spans: Spans,
    horizon: int,
    label: Column,
    only: Column | None = None,
) -> DataFrame:
    """Build one example per bar, with its features, ``label`` and ``settled_at``.

    ``settled_at`` is the start of the last bar the label can depend on, or null if fewer than ``horizon`` bars follow.
    If ``only`` is given, features are computed only for bars that match that condition.
    """
    return materialize(
        with_features(trend, spans, horizon).select(
            "symbol",
            "window_start",
            "advice",
            (
                col("inputs")
                if only is None
                else when(only, col("inputs")).alias("inputs")
            ),
            label.alias("label"),
            lead("window_start", horizon)
            .over(symbol_window_spec())
            .alias("settled_at"),
        )
    )


def _test_period_start(bars: DataFrame, test_days: int) -> Column:
    return lit(first_test_date(bars, "window_start", test_days)).cast("timestamp")


def _fit_classifier(
    examples: DataFrame, test_start: Column, model_path: str
) -> DataFrame:
    train_df = _add_prior_examples(
        examples.filter(col("settled_at") < test_start), [0.0, 1.0]
    )
    reg_param = PRIOR_PRECISION / train_df.count()
    model = LogisticRegression(regParam=reg_param, maxIter=20, tol=1e-4).fit(
        with_feature_vector(train_df)
    )
    model.save(model_path)
    test_df = examples.filter(
        (col("window_start") >= test_start) & col("settled_at").isNotNull()
    )
    return _with_probability(test_df, model).select(
        "symbol", "window_start", "advice", "label", "probability"
    )


def _add_prior_examples(examples: DataFrame, labels: list[float]) -> DataFrame:
    """Add one all-zero example per label so that a model can be fitted even on small or single-class training data."""
    prior_df = examples.sparkSession.range(1, numPartitions=1).select(
        array_repeat(lit(0.0), FEATURE_COUNT).alias("inputs"),
        explode(lit(labels)).alias("label"),
    )
    return examples.select("inputs", col("label").cast("double")).union(prior_df)


def _with_probability(examples: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    raw_probability = vector_to_array("probability")[1]
    bounded_probability = MIN_PROBABILITY + (1 - 2 * MIN_PROBABILITY) * raw_probability
    return model.transform(with_feature_vector(examples)).withColumn(
        "probability", bounded_probability
    )

"""Models fitted to the tick archive. Predictive models use the last three days as the test set."""

from pyspark.sql import DataFrame, SparkSession

from tapeline.models.activity import activity_profiles, cluster_profiles
from tapeline.models.anomalies import find_anomalies
from tapeline.models.market_factor import factor_loadings, fit_market_factor
from tapeline.models.signals import (
    CROSSOVER_BARS,
    WHIPSAW_BARS,
    predict_whipsaws,
    predict_profits,
    predict_crossovers,
)
from tapeline.models.smoothing import fit_smoothing
from tapeline.operators.bars import build_close_bars
from tapeline.operators.return_vectors import build_return_vectors
from tapeline.operators.ticks import filter_tradable_ticks, usable_ticks
from tapeline.operators.trend import compute_tick_trend
from tapeline.plans import sql_parts as sql
from tapeline.sources.tables import read_table
from tapeline.storage.scratch import new_work_dir


def _trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return compute_tick_trend(
        filter_tradable_ticks(read_table(spark, data_dir, "ticks"))
    )


def _test_labels_sql(horizon: int) -> str:
    return sql.select(
        sql.TRADABLE_TICKS_CTE,
        sql.bars_cte(),
        sql.trend_cte(),
        "test_days AS (SELECT DISTINCT window_start::DATE FROM bars ORDER BY 1 DESC LIMIT 3)",
        f"""SELECT symbol, window_start, advice, count(advice) OVER ahead > 0 AS label FROM trend
            WHERE window_start::DATE IN (FROM test_days)
            WINDOW ahead AS (PARTITION BY symbol ORDER BY bar_no ROWS BETWEEN 1 FOLLOWING AND {horizon} FOLLOWING)
            QUALIFY count(*) OVER ahead = {horizon}""",
    )


def fit_ema_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the smoothing factor that best predicts each symbol's next close, and compare its error with span 38."""
    return fit_smoothing(
        build_close_bars(usable_ticks(read_table(spark, data_dir, "ticks")))
    )


def market_factor_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each active symbol's loading on the dominant market factor."""
    vectors = build_return_vectors(
        filter_tradable_ticks(read_table(spark, data_dir, "ticks"))
    )
    return factor_loadings(vectors, fit_market_factor(vectors))


def activity_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group symbols into four clusters by hourly trading activity."""
    return cluster_profiles(
        activity_profiles(usable_ticks(read_table(spark, data_dir, "ticks")))
    )


def crossover_warning_model(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Fit and save a model that predicts a crossover within six bars, and return its test predictions."""
    model_path = f"{work_dir or new_work_dir(spark, 'crossover-warning')}/model"
    return predict_crossovers(_trend(spark, data_dir), model_path).drop("advice")


CROSSOVER_LABELS_SQL = (
    f"SELECT symbol, window_start, label FROM ({_test_labels_sql(CROSSOVER_BARS)})"
)


def whipsaw_filter_model(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Fit and save a model that predicts signal reversals within 24 bars, and return its test predictions."""
    return predict_whipsaws(
        _trend(spark, data_dir),
        f"{work_dir or new_work_dir(spark, 'whipsaw-filter')}/model",
    )


WHIPSAW_LABELS_SQL = (
    f"SELECT * FROM ({_test_labels_sql(WHIPSAW_BARS)}) WHERE advice IS NOT NULL"
)


def signal_profit_model(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Fit and save a model that predicts the profit from one signal to the next, and return its test predictions."""
    return predict_profits(
        _trend(spark, data_dir),
        f"{work_dir or new_work_dir(spark, 'signal-profit')}/model",
    )


def tick_anomaly_model(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Fit and save per-symbol baselines for price, tick rate and latency, and score every tick against them."""
    ticks = usable_ticks(read_table(spark, data_dir, "ticks"))
    return find_anomalies(
        ticks, f"{work_dir or new_work_dir(spark, 'tick-anomalies')}/model"
    )

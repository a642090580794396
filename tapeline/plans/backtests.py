"""Backtests of the trading signals over the tick archive, using positive prices only."""

from pyspark.sql import DataFrame, SparkSession

from tapeline.operators.backtest import (
    equity_curve,
    sweep_spans,
    build_trades,
    walk_forward,
)
from tapeline.operators.bars import build_close_bars
from tapeline.operators.portfolio import backtest_portfolio
from tapeline.operators.ticks import filter_tradable_ticks
from tapeline.operators.trend import Spans, with_trend
from tapeline.plans import sql_parts as sql
from tapeline.sources.tables import read_table

SWEPT_SPANS = [
    Spans(fast, slow)
    for fast in (5, 12, 20, 38, 50)
    for slow in (26, 60, 100, 200)
    if fast < slow
]

# In order of preference.
WALK_FORWARD_SPANS = [
    Spans(38, 100),
    Spans(50, 200),
    Spans(20, 60),
    Spans(12, 26),
    Spans(5, 26),
]

_TREND_CTES = sql.TRADABLE_TICKS_CTE, sql.bars_cte(), sql.trend_cte()


def _bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_close_bars(filter_tradable_ticks(read_table(spark, data_dir, "ticks")))


def _candidate_bars_sql(candidates: list[Spans]) -> str:
    union_sql = " UNION ALL ".join(
        f"""SELECT symbol, bar_no, window_start, close_price, {priority} AS place,
                   {fast} AS fast_span, {slow} AS slow_span, ema_{fast} AS fast, ema_{slow} AS slow FROM averages"""
        for priority, (fast, slow) in enumerate(candidates)
    )
    spans = sorted({span for pair in candidates for span in pair})
    return f"""{sql.TRADABLE_TICKS_CTE}, {sql.bars_cte()}, {sql.averages(spans=spans)},
    judged AS (
        SELECT *, lag(fast > slow) OVER series AS held, lag(fast < slow) OVER series AS was_below,
               if(lag(fast > slow) OVER series, close_price / lag(close_price) OVER series, 1) AS factor
        FROM ({union_sql}) WINDOW series AS (PARTITION BY symbol, place ORDER BY bar_no))"""


def advice_backtest_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate trades that enter on a Buy signal and exit on the next Sell signal."""
    return build_trades(with_trend(_bars(spark, data_dir)))


TRADES_SQL = sql.select(
    *_TREND_CTES,
    """entries AS (
        SELECT * FROM trend WHERE advice IS NOT NULL
        QUALIFY advice = 'Buy' AND lag(advice, 1, 'Sell') OVER (PARTITION BY symbol ORDER BY bar_no) = 'Sell'),
    paired AS (
        SELECT e.symbol, e.window_end AS entry_time, e.close_price AS entry_price, x.window_end AS exit_time,
               x.close_price AS exit_price, e.bar_no AS entry_no, coalesce(x.bar_no, 9223372036854775807) AS exit_no
        FROM entries e
        ASOF LEFT JOIN (FROM trend WHERE advice = 'Sell') x ON e.symbol = x.symbol AND e.bar_no < x.bar_no)""",
    """SELECT p.symbol, entry_time, entry_price, exit_time, exit_price, exit_price / entry_price AS growth,
              count(*) - 1 AS bars_held, min(close_price) AS lowest_close
       FROM paired p JOIN trend t ON t.symbol = p.symbol AND bar_no BETWEEN entry_no AND exit_no GROUP BY ALL""",
)


def strategy_equity_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the strategy's daily equity curve per symbol, with its maximum drawdown and a buy-and-hold benchmark."""
    return equity_curve(with_trend(_bars(spark, data_dir)))


EQUITY_CURVE_SQL = sql.select(
    *_TREND_CTES,
    """steps AS (
        SELECT *, if(last(advice IGNORE NULLS) OVER (series ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) = 'Buy',
                     close_price / lag(close_price) OVER series, 1) AS factor
        FROM trend WINDOW series AS (PARTITION BY symbol ORDER BY bar_no)),
    curve AS (
        SELECT *, product(factor) OVER series AS equity, close_price / first(close_price) OVER series AS hold_growth
        FROM steps WINDOW series AS (PARTITION BY symbol ORDER BY bar_no)),
    peaks AS (SELECT *, equity / max(equity) OVER (PARTITION BY symbol ORDER BY bar_no) AS peak_ratio FROM curve)""",
    """SELECT symbol, window_start::DATE AS trade_date, equity, hold_growth,
              min(peak_ratio) OVER (PARTITION BY symbol ORDER BY bar_no) AS worst_peak_ratio
       FROM peaks QUALIFY bar_no = max(bar_no) OVER (PARTITION BY symbol, trade_date)""",
)


def ema_span_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest 18 EMA span pairs, including the default 38/100, on every symbol."""
    return sweep_spans(_bars(spark, data_dir), SWEPT_SPANS)


SPAN_SWEEP_SQL = sql.select(
    _candidate_bars_sql(SWEPT_SPANS),
    """SELECT symbol, fast_span, slow_span, count(*) FILTER (fast > slow AND NOT held) AS buy_count,
              count(*) FILTER (fast < slow AND NOT was_below) AS sell_count, count(*) FILTER (held) AS bars_held,
              product(factor) AS growth
       FROM judged GROUP BY ALL""",
)


def walk_forward_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each symbol and day, select the best EMA spans from prior days and evaluate them out of sample."""
    return walk_forward(_bars(spark, data_dir), WALK_FORWARD_SPANS)


WALK_FORWARD_SQL = sql.select(
    _candidate_bars_sql(WALK_FORWARD_SPANS),
    """days AS (
        SELECT symbol, window_start::DATE AS trade_date, place, fast_span, slow_span, product(factor) AS test_growth
        FROM judged GROUP BY ALL),
    options AS (
        SELECT d.*, product(e.test_growth) AS train_growth
        FROM days d JOIN days e ON e.symbol = d.symbol AND e.place = d.place AND e.trade_date < d.trade_date
        GROUP BY ALL),
    best AS (
        SELECT * FROM options
        QUALIFY train_growth >= (1 - 1e-9) * max(train_growth) OVER (PARTITION BY symbol, trade_date))""",
    """SELECT symbol, trade_date, fast_span, slow_span, train_growth, test_growth FROM best
       QUALIFY place = min(place) OVER (PARTITION BY symbol, trade_date)""",
)


def portfolio_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily portfolio results for one million in initial cash, up to 20 positions and a 0.1% fee per trade."""
    return backtest_portfolio(with_trend(_bars(spark, data_dir)))

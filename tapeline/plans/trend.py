"""Batch queries for bars, moving averages and advice over the tick archive. Late ticks are never dropped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from tapeline.functions.symbols import (
    extract_exchange,
    has_exchange,
    extract_root_symbol,
)
from tapeline.functions.times import format_bound
from tapeline.jobs.archive import resume_trend
from tapeline.jobs.indexes import index_signals, signal_index
from tapeline.operators.bars import FIVE_MINUTES_SLIDING, build_bars
from tapeline.operators.signal_reports import (
    compute_market_breadth,
    confirm_with_hourly_trend,
    count_signals,
    get_latest_trend_by_symbol,
)
from tapeline.operators.ticks import usable_ticks
from tapeline.operators.trend import (
    DEFAULT_SPANS,
    to_advice_records,
    compute_breakout_trend,
    get_latest_saved_state,
    filter_signals,
    compute_tick_trend,
    compute_trend_with_sec_type,
)
from tapeline.plans import sql_parts as sql
from tapeline.sources.tables import read_table
from tapeline.storage.scratch import new_work_dir

TREND_COLUMNS = [
    "symbol",
    "window_start",
    "window_end",
    "close_price",
    *DEFAULT_SPANS.columns,
    "advice",
]

_TREND_CTES = sql.USABLE_TICKS_CTE, sql.bars_cte(), sql.trend_cte()


def _read_usable_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    return usable_ticks(read_table(spark, data_dir, "ticks"))


def bars_5m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build five-minute bars with the first and last price in arrival order."""
    bars = build_bars(_read_usable_ticks(spark, data_dir))
    return bars.select(
        "symbol",
        "window_start",
        "window_end",
        "first_price",
        "close_price",
        "tick_count",
    )


BARS_SQL = sql.select(
    sql.USABLE_TICKS_CTE, sql.bars_cte(), "SELECT * EXCLUDE (close_seq) FROM bars"
)


def ema_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute both EMAs and any advice for each five-minute bar."""
    return compute_tick_trend(_read_usable_ticks(spark, data_dir)).select(
        *TREND_COLUMNS
    )


TREND_SQL = sql.select(*_TREND_CTES, f"SELECT {', '.join(TREND_COLUMNS)} FROM trend")


def advice_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all Buy and Sell signals in the streaming job's output format."""
    return to_advice_records(
        filter_signals(compute_tick_trend(_read_usable_ticks(spark, data_dir)))
    )


SIGNALS_SQL = sql.select(
    *_TREND_CTES,
    f"""SELECT symbol, strftime(window_start, {sql.WINDOW_BOUND_FORMAT}) AS window_start,
               strftime(window_end, {sql.WINDOW_BOUND_FORMAT}) AS window_end, ema_38, ema_100, advice
        FROM trend WHERE advice IS NOT NULL""",
)


def sliding_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trend on five-minute windows with a one-minute slide, updating the EMAs five times as often."""
    return compute_tick_trend(
        _read_usable_ticks(spark, data_dir), FIVE_MINUTES_SLIDING
    ).select(*TREND_COLUMNS)


SLIDING_TREND_SQL = sql.select(
    sql.USABLE_TICKS_CTE,
    f"placed AS (SELECT *, {sql.time_bucket(minutes=1)} - to_minutes(unnest(range(5))) AS opens FROM used)",
    sql.bars_cte("placed", start="opens"),
    sql.trend_cte(),
    f"SELECT {', '.join(TREND_COLUMNS)} FROM trend",
)


def cross_exchange_breakouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect one-minute breakouts per root symbol, combining ticks from all its exchanges."""
    listed_ticks = _read_usable_ticks(spark, data_dir).filter(has_exchange())
    trend = compute_breakout_trend(
        listed_ticks.withColumns(
            {"exchange": extract_exchange(), "symbol": extract_root_symbol()}
        )
    )
    return trend.filter(col("breakout_type").isNotNull()).withColumnRenamed(
        "symbol", "root"
    )


ROOT_BREAKOUTS_SQL = sql.select(
    sql.USABLE_TICKS_CTE,
    f"""roots AS (
        SELECT * REPLACE (split_part(symbol, '.', 1) AS symbol), {sql.EXCHANGE} AS exchange
        FROM used WHERE {sql.HAS_EXCHANGE_SUFFIX})""",
    sql.bars_cte("roots", minutes=1),
    sql.trend_cte(seed="first_price"),
    """SELECT trend.symbol AS root, epoch_ms(window_start) AS window_start, epoch_ms(window_end) AS window_end,
              exchange, ema_38, ema_100, if(advice = 'Buy', 'Bullish Breakout', 'Bearish Breakout') AS breakout_type
       FROM trend JOIN roots ON seq = close_seq WHERE advice IS NOT NULL""",
)


def trend_float32_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trend to match a system with float32 prices and outputs. EMA state stays in double precision."""
    float32_price = col("last_price").cast("float").cast("double")
    trend = compute_tick_trend(
        usable_ticks(
            read_table(spark, data_dir, "ticks").withColumn("last_price", float32_price)
        )
    )
    return trend.select(
        "symbol",
        format_bound("window_start").alias("window_start"),
        *(col(name).cast("float") for name in ["close_price", *DEFAULT_SPANS.columns]),
        coalesce("advice", lit("")).alias("advice"),
    )


FLOAT32_TREND_SQL = sql.select(
    sql.USABLE_TICKS_CTE,
    """narrowed AS (
        SELECT * REPLACE (try_cast(last_price AS FLOAT)::DOUBLE AS last_price)
        FROM used WHERE isfinite(try_cast(last_price AS FLOAT)))""",
    sql.bars_cte("narrowed"),
    sql.trend_cte(),
    f"""SELECT symbol, strftime(window_start, {sql.WINDOW_BOUND_FORMAT}) AS window_start, close_price::FLOAT AS close_price,
               ema_38::FLOAT AS ema_38, ema_100::FLOAT AS ema_100, coalesce(advice, '') AS advice
        FROM trend""",
)


def trend_resume_from_state(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Resume the trend from the EMA state saved by earlier runs, and save the updated state."""
    state = get_latest_saved_state(read_table(spark, data_dir, "ema_states"))
    state_path = f"{work_dir or new_work_dir(spark, 'resume')}/state"
    return resume_trend(read_table(spark, data_dir, "ticks"), state, state_path).drop(
        "window_end"
    )


RESUMED_TREND_SQL = sql.select(
    sql.USABLE_TICKS_CTE,
    sql.bars_cte(),
    """states AS (
        SELECT symbol, window_end AS saved_through, ema_38 AS saved_38, ema_100 AS saved_100 FROM ema_states
        WHERE window_end IS NOT NULL AND isfinite(ema_38) AND isfinite(ema_100)
        QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY window_end DESC, save_id DESC) = 1),
    later AS (SELECT * FROM bars LEFT JOIN states USING (symbol) WHERE coalesce(window_end > saved_through, true))""",
    sql.averages(
        "later",
        seed="coalesce((2::DOUBLE / ({n} + 1)) * close_price + (1 - 2::DOUBLE / ({n} + 1)) * saved_{n}, close_price)",
    ),
    """SELECT symbol, window_start, ema_38, ema_100,
              CASE WHEN ema_38 > ema_100 AND lag(ema_38 <= ema_100, 1, saved_38 <= saved_100) OVER series THEN 'Buy'
                   WHEN ema_38 < ema_100 AND lag(ema_38 >= ema_100, 1, saved_38 >= saved_100) OVER series THEN 'Sell'
              END AS advice, saved_through IS NOT NULL AS resumed
       FROM averages WINDOW series AS (PARTITION BY symbol ORDER BY bar_no)""",
)


def ema_index_job(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write one document per Buy or Sell signal to the signal index, and return its documents."""
    index = signal_index(spark, work_dir or new_work_dir(spark, "signal-index"))
    index_signals(read_table(spark, data_dir, "ticks"), index)
    return index.read()


SIGNAL_DOCUMENTS_SQL = sql.select(
    *_TREND_CTES,
    f"""SELECT strftime(window_start, {sql.WINDOW_BOUND_FORMAT}) AS timestamp, trend.symbol, sec_type AS type, ema_38, ema_100, advice
        FROM trend JOIN used ON seq = close_seq WHERE advice IS NOT NULL""",
)


def trend_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest close, EMAs and advice for each symbol."""
    return get_latest_trend_by_symbol(
        compute_tick_trend(_read_usable_ticks(spark, data_dir))
    )


LATEST_TREND_SQL = sql.select(
    *_TREND_CTES,
    """SELECT symbol, max(window_start) AS window_start, arg_max(close_price, bar_no) AS close_price,
              arg_max(ema_38, bar_no) AS ema_38, arg_max(ema_100, bar_no) AS ema_100,
              arg_max(advice, bar_no) FILTER (advice IS NOT NULL) AS last_advice,
              max(window_start) FILTER (advice IS NOT NULL) AS last_advice_start,
              max(bar_no) - max(bar_no) FILTER (advice IS NOT NULL) AS bars_since_advice,
              count(*) AS bar_count, count(advice) AS signal_count
       FROM trend GROUP BY symbol""",
)


def hourly_confirmed_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each five-minute signal agrees with the hourly trend as of the signal time."""
    return confirm_with_hourly_trend(build_bars(_read_usable_ticks(spark, data_dir)))


CONFIRMED_ADVICE_SQL = sql.select(
    *_TREND_CTES,
    sql.bars_cte(minutes=60, name="hours"),
    sql.averages("hours", "hourly"),
    """SELECT t.symbol, t.window_start, advice, h.window_start AS hour_start,
              h.ema_38 AS hourly_ema_38, h.ema_100 AS hourly_ema_100,
              coalesce(if(advice = 'Buy', h.ema_38 > h.ema_100, h.ema_38 < h.ema_100), false) AS confirmed
       FROM trend t ASOF LEFT JOIN hourly h ON t.symbol = h.symbol AND t.window_end >= h.window_end
       WHERE advice IS NOT NULL""",
)


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the symbols in an uptrend or downtrend per exchange and five-minute window."""
    return compute_market_breadth(
        compute_tick_trend(_read_usable_ticks(spark, data_dir).filter(has_exchange()))
    )


BREADTH_SQL = sql.select(
    sql.USABLE_TICKS_CTE,
    sql.bars_cte(),
    sql.averages(),
    f"""standing AS (
        SELECT *, {sql.EXCHANGE} AS exchange,
               lead(window_start, 1, TIMESTAMP 'infinity') OVER (PARTITION BY symbol ORDER BY bar_no) AS next_start
        FROM averages WHERE {sql.HAS_EXCHANGE_SUFFIX}),
    traded AS (SELECT exchange, window_start, count(*) AS traded_count FROM standing GROUP BY ALL)""",
    """SELECT t.exchange, t.window_start, traded_count, count(*) FILTER (ema_38 > ema_100) AS rising_count,
              count(*) FILTER (ema_38 < ema_100) AS falling_count, count(*) FILTER (ema_38 = ema_100) AS level_count
       FROM traded t JOIN standing s
         ON s.exchange = t.exchange AND s.window_start <= t.window_start AND t.window_start < s.next_start
       GROUP BY ALL""",
)


def advice_dashboard_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count signals and whipsaws (reversals within six bars) per day, exchange and security type."""
    return count_signals(
        compute_trend_with_sec_type(
            _read_usable_ticks(spark, data_dir).filter(has_exchange())
        )
    )


SIGNAL_COUNTS_SQL = sql.select(
    *_TREND_CTES,
    f"""signals AS (
        SELECT *, EXISTS (FROM trend n WHERE n.symbol = t.symbol AND n.advice <> t.advice
                                         AND n.bar_no - t.bar_no BETWEEN 1 AND 6) AS reversed
        FROM trend t WHERE advice IS NOT NULL AND {sql.HAS_EXCHANGE_SUFFIX})""",
    f"""SELECT window_start::DATE AS trade_date, {sql.EXCHANGE} AS exchange,
               coalesce(nullif(sec_type, ''), 'unknown') AS sec_type,
               count(*) FILTER (advice = 'Buy') AS buy_count, count(*) FILTER (advice = 'Sell') AS sell_count,
               count(DISTINCT symbol) AS symbol_count, count(*) FILTER (reversed) AS whipsaw_count
        FROM signals JOIN (SELECT seq, sec_type FROM used) ON seq = close_seq GROUP BY 1, 2, 3""",
)

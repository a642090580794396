"""Cross-symbol comparison queries, using only ticks with positive prices."""

from pyspark.sql import DataFrame, SparkSession

from tapeline.operators.comovement import find_comoving_groups
from tapeline.operators.market import (
    compute_betas,
    compute_listing_spreads,
    rank_top_movers,
)
from tapeline.operators.peers import find_nearest_peers
from tapeline.operators.return_vectors import build_return_vectors
from tapeline.operators.ticks import filter_tradable_ticks
from tapeline.plans import sql_parts as sql
from tapeline.plans.market_names import MAIN_INDEX
from tapeline.sources.tables import read_table


def _read_tradable_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_tradable_ticks(read_table(spark, data_dir, "ticks"))


def daily_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten gainers and losers per exchange and day."""
    return rank_top_movers(_read_tradable_ticks(spark, data_dir))


TOP_MOVERS_SQL = sql.select(
    sql.TRADABLE_TICKS_CTE,
    f"""days AS (
        SELECT symbol, event_time::DATE AS trade_date, last(last_price ORDER BY event_time, seq) AS close_price
        FROM used WHERE {sql.HAS_EXCHANGE_SUFFIX} GROUP BY ALL),
    moves AS (
        SELECT *, {sql.EXCHANGE} AS exchange,
               lag(close_price) OVER (PARTITION BY symbol ORDER BY trade_date) AS previous_close,
               close_price / previous_close AS growth, if(growth > 1, 'gainer', 'loser') AS side
        FROM days)""",
    """SELECT trade_date, exchange, side,
              row_number() OVER (PARTITION BY trade_date, exchange, side
                                 ORDER BY if(growth > 1, -growth, growth), symbol)::INT AS place,
              symbol, close_price, previous_close, growth
       FROM moves WHERE growth <> 1 QUALIFY place <= 10""",
)


def cross_listing_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each root symbol's close price spread across exchanges, to check if its listings are safe to merge."""
    return compute_listing_spreads(_read_tradable_ticks(spark, data_dir))


LISTING_SPREADS_SQL = sql.select(
    sql.TRADABLE_TICKS_CTE,
    sql.bars_cte(),
    f"""listings AS (
        SELECT *, split_part(symbol, '.', 1) AS root, {sql.EXCHANGE} AS exchange FROM bars WHERE {sql.HAS_EXCHANGE_SUFFIX})""",
    """SELECT root, window_start, count(*) AS exchange_count,
              first(exchange ORDER BY close_price, exchange) AS low_exchange, min(close_price) AS low_close,
              first(exchange ORDER BY close_price DESC, exchange) AS high_exchange, max(close_price) AS high_close,
              max(close_price) / min(close_price) AS spread_ratio
       FROM listings GROUP BY 1, 2 HAVING count(*) > 1""",
)


def index_beta(
    spark: SparkSession, data_dir: str, index_symbol: str = MAIN_INDEX
) -> DataFrame:
    """Compute each symbol's beta against ``index_symbol`` from hourly returns."""
    return compute_betas(_read_tradable_ticks(spark, data_dir), index_symbol)


BETAS_SQL = sql.select(
    sql.TRADABLE_TICKS_CTE,
    sql.bars_cte(minutes=60),
    f"""pairs AS (
        SELECT s.symbol, ln(s.close_price / lag(s.close_price) OVER series) AS y,
               ln(i.close_price / lag(i.close_price) OVER series) AS x
        FROM bars s JOIN bars i USING (window_start) WHERE i.symbol = '{MAIN_INDEX}' AND s.symbol <> i.symbol
        WINDOW series AS (PARTITION BY s.symbol ORDER BY window_start))""",
    """SELECT symbol, count(x) AS pair_count,
              if(least(count(DISTINCT x), count(DISTINCT y)) > 1, regr_slope(y, x), NULL) AS beta,
              if(least(count(DISTINCT x), count(DISTINCT y)) > 1, corr(y, x), NULL) AS correlation
       FROM pairs GROUP BY symbol HAVING pair_count >= 10""",
)


def approx_similar_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each active symbol's five approximate nearest neighbours by hourly returns."""
    return find_nearest_peers(
        build_return_vectors(_read_tradable_ticks(spark, data_dir))
    )


RETURN_VECTORS_SQL = sql.select(
    sql.TRADABLE_TICKS_CTE,
    sql.bars_cte(minutes=60),
    """changes AS (
        SELECT *, ln(close_price / lag(close_price) OVER (PARTITION BY symbol ORDER BY window_start)) AS change
        FROM bars)""",
    """SELECT symbol, window_start, change / sqrt(sum(change * change) OVER (PARTITION BY symbol)) AS weight
       FROM changes WHERE change <> 0 QUALIFY count(*) OVER (PARTITION BY symbol) >= 20""",
)


def comovement_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group symbols into connected components by return similarity.

    Signals within a group should not be treated as independent.
    """
    return find_comoving_groups(
        build_return_vectors(_read_tradable_ticks(spark, data_dir))
    )


COMOVING_GROUPS_SQL = sql.select(
    f"entries AS MATERIALIZED ({RETURN_VECTORS_SQL})",
    """links AS MATERIALIZED (
        SELECT a.symbol, b.symbol AS other FROM entries a JOIN entries b USING (window_start)
        WHERE a.symbol <> b.symbol GROUP BY ALL HAVING sum(a.weight * b.weight) >= 0.5),
    reach AS (
        SELECT symbol, symbol AS other FROM entries
        UNION SELECT reach.symbol, links.other FROM reach JOIN links ON links.symbol = reach.other)""",
    """SELECT symbol, min(other) AS group_symbol, count(*) AS group_size,
              (SELECT count(*) FROM links WHERE links.symbol = reach.symbol) AS link_count
       FROM reach GROUP BY symbol""",
)

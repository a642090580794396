"""Queries that prepare price series for charts and maintain the chart store."""

from pyspark.sql import DataFrame, SparkSession

from tapeline.jobs.charts import (
    deliver_chart_documents,
    expire_points,
    export_chart_requests,
    upsert_watched,
)
from tapeline.operators.bars import build_close_bars
from tapeline.operators.charts import (
    build_candles,
    forward_fill_windows,
    price_series,
    downsample_points,
)
from tapeline.operators.ticks import usable_ticks
from tapeline.plans import sql_parts as sql
from tapeline.plans.market_names import CHARTED_SYMBOL
from tapeline.sinks.chart_store import ChartStore
from tapeline.sinks.search_client import SearchClient
from tapeline.sinks.search_store import SearchStore
from tapeline.sinks.transports import SpoolTransport
from tapeline.sources.tables import read_table
from tapeline.storage.folders import Folder
from tapeline.storage.scratch import new_work_dir

ZOOM_LEVEL_MINUTES = [5, 60, 1440]


def ticker_series(
    spark: SparkSession, data_dir: str, symbol: str = CHARTED_SYMBOL
) -> DataFrame:
    """Return one symbol's price series from the tick topic, preserving the feed's raw timestamp strings."""
    ticks = price_series(read_table(spark, data_dir, "tick_messages"), symbol)
    return ticks.withColumnRenamed("seq", "msg_offset").select(
        "msg_offset", "timestamp_str", "last_price"
    )


PRICE_SERIES_SQL = sql.select(
    sql.DECODED_TICKS_CTE,
    f"SELECT msg_offset, timestamp_str, last_price FROM decoded WHERE symbol = '{CHARTED_SYMBOL}'",
)


def chart_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build five-minute, hourly and daily OHLC candles."""
    return build_candles(
        usable_ticks(read_table(spark, data_dir, "ticks")), ZOOM_LEVEL_MINUTES
    )


CANDLES_SQL = sql.select(
    sql.USABLE_TICKS_CTE,
    f"sized AS (SELECT *, unnest({ZOOM_LEVEL_MINUTES}) AS size_minutes FROM used)",
    """SELECT symbol, size_minutes, time_bucket(to_minutes(size_minutes), event_time) AS window_start,
              first(last_price ORDER BY event_time, seq) AS open_price, max(last_price) AS high_price,
              min(last_price) AS low_price, last(last_price ORDER BY event_time, seq) AS close_price,
              count(*) AS tick_count
       FROM sized GROUP BY 1, 2, 3""",
)


def filled_price_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a five-minute close price series per symbol and trading day, forward-filling empty windows."""
    return forward_fill_windows(
        build_close_bars(usable_ticks(read_table(spark, data_dir, "ticks")))
    )


PRICE_GRID_SQL = sql.select(
    sql.USABLE_TICKS_CTE,
    sql.bars_cte(),
    """grid AS (
        SELECT symbol, unnest(generate_series(min(window_start), max(window_start), INTERVAL 5 MINUTE)) AS slot
        FROM bars GROUP BY symbol, window_start::DATE)""",
    """SELECT grid.symbol, slot AS window_start, close_price,
              (date_diff('minute', bars.window_start, slot) / 5)::INT AS stale_windows
       FROM grid ASOF JOIN bars ON grid.symbol = bars.symbol AND slot >= bars.window_start""",
)


def ticker_chart_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each stored series to its first, last, lowest and highest point per hour."""
    return downsample_points(read_table(spark, data_dir, "ticker_docs"))


CHART_POINTS_SQL = sql.select(
    f"""points AS (
        SELECT DISTINCT index_name, {sql.parse_timestamp("timestamp_str")} AS point_time, last_price FROM ticker_docs
        WHERE isfinite(last_price) AND point_time IS NOT NULL)""",
    """SELECT *, row_number() OVER (hourly ORDER BY point_time, last_price) = 1 AS is_first,
              row_number() OVER (hourly ORDER BY point_time DESC, last_price DESC) = 1 AS is_last,
              row_number() OVER (hourly ORDER BY last_price, point_time) = 1 AS is_low,
              row_number() OVER (hourly ORDER BY last_price DESC, point_time) = 1 AS is_high
       FROM points WINDOW hourly AS (PARTITION BY index_name, date_trunc('hour', point_time))
       QUALIFY is_first OR is_last OR is_low OR is_high""",
)


def watchlist_store_upsert(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert the topic's points for the current watchlist into the chart store and return upsert counts per index."""
    store = ChartStore(
        spark, f"{work_dir or new_work_dir(spark, 'watchlist-upsert')}/chart_store"
    )
    store.start_from(read_table(spark, data_dir, "ticker_docs"))
    changes = read_table(spark, data_dir, "watchlist_changes")
    return upsert_watched(read_table(spark, data_dir, "tick_messages"), changes, store)


WATCHLIST_UPSERT_SQL = sql.select(
    sql.DECODED_TICKS_CTE,
    """watched AS (
        SELECT symbol, lower(symbol) AS index_name FROM watchlist_changes WHERE symbol <> '' AND watched IS NOT NULL
        GROUP BY symbol HAVING last(watched ORDER BY changed_at, change_id)),
    points AS (SELECT DISTINCT index_name, timestamp_str, last_price FROM decoded JOIN watched USING (symbol)),
    outcomes AS (
        SELECT index_name, count(indexed_at) AS known, count(*) - count(indexed_at) AS fresh
        FROM points LEFT JOIN ticker_docs USING (index_name, timestamp_str, last_price) GROUP BY index_name),
    sizes AS (SELECT index_name, count(*) AS stored FROM ticker_docs GROUP BY index_name)""",
    """SELECT DISTINCT index_name, coalesce(stored, 0) AS docs_before, coalesce(known, 0) AS matched,
              coalesce(fresh, 0) AS inserted, docs_before + inserted AS docs_after
       FROM watched LEFT JOIN sizes USING (index_name) LEFT JOIN outcomes USING (index_name)""",
)


def ticker_bulk_export(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Export the archive's chart points as bulk requests of up to 1000 documents and return a summary per request."""
    ticks = read_table(spark, data_dir, "ticks")
    return export_chart_requests(
        ticks, f"{work_dir or new_work_dir(spark, 'bulk-export')}/requests"
    )


BULK_REQUESTS_SQL = sql.select(
    sql.USABLE_TICKS_CTE,
    """documents AS (
        SELECT DISTINCT lower(symbol) AS index_name, date_trunc('millisecond', event_time) AS moment, last_price
        FROM used),
    numbered AS (
        SELECT *, row_number() OVER (PARTITION BY index_name ORDER BY moment, last_price) AS doc_no FROM documents)""",
    """SELECT index_name, (doc_no - 1) // 1000 + 1 AS request_no, count(*) AS doc_count,
              min(moment) AS first_time, max(moment) AS last_time
       FROM numbered GROUP BY 1, 2""",
)


def ticker_store_retention(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the chart store with seven-day retention applied and return retained and expired counts per index."""
    store = ChartStore(
        spark, f"{work_dir or new_work_dir(spark, 'retention')}/chart_store"
    )
    return expire_points(read_table(spark, data_dir, "ticker_docs"), store)


RETENTION_SQL = sql.select(
    f"""judged AS (
        SELECT index_name, coalesce({sql.parse_timestamp("timestamp_str")}, indexed_at) AS moment,
               max(indexed_at) OVER () - INTERVAL 7 DAY AS cutoff
        FROM ticker_docs)""",
    """SELECT index_name, count(*) FILTER (moment >= cutoff) AS kept_count,
              count(*) FILTER (moment < cutoff) AS removed_count, min(moment) FILTER (moment >= cutoff) AS oldest_kept
       FROM judged GROUP BY index_name""",
)


def search_store_delivery(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Bulk-index the chart documents and return document, request and retry counts per index.

    This dry run writes requests to a spool directory. The ``deliver-charts`` command sends them to a real store.
    """
    spool_dir = Folder(spark, work_dir or new_work_dir(spark, "delivery")) / "spool"
    store = SearchStore(SearchClient(SpoolTransport(spool_dir.uri())))
    return deliver_chart_documents(read_table(spark, data_dir, "ticker_docs"), store)


DELIVERED_COUNTS_SQL = (
    "SELECT index_name, count(*) AS doc_count FROM ticker_docs GROUP BY index_name"
)

"""Streaming jobs that archive, aggregate and monitor the feeds, run over stored tables as in ``plans.live``."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tapeline.plans import sql_parts as sql
from tapeline.sinks.rows import message_quarantine_table
from tapeline.sources.replay import DEFAULT_SEGMENTS, replay_table
from tapeline.sources.tables import read_table
from tapeline.storage.scratch import new_work_dir
from tapeline.storage.tables import Table
from tapeline.streaming import archive, boards, fills, monitoring, silences
from tapeline.streaming.runner import DEFAULT_STATE_PARTITIONS

# Trade detail columns, not needed by jobs that only count arrivals.
TRADE_COLUMNS = ["sec_type", "event_time", "last_price"]


def stream_tick_archive(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    segments: int = DEFAULT_SEGMENTS,
) -> DataFrame:
    """Deduplicate the tick topic into an archive partitioned by trade date, and return the archive."""
    work_dir = work_dir or new_work_dir(spark, "tick-archive")
    archive_table = archive.live_archive_table(spark, f"{work_dir}/archive")
    quarantine_table = message_quarantine_table(spark, f"{work_dir}/quarantine")
    for messages in replay_table(spark, data_dir, "tick_messages", work_dir, segments):
        archive.start_tick_archive(
            messages,
            archive=archive_table,
            quarantine=quarantine_table,
            state_dir=f"{work_dir}/state",
        ).awaitTermination()
    return archive_table.read()


LIVE_ARCHIVE_SQL = sql.select(
    sql.DECODED_TICKS_CTE,
    """SELECT msg_offset, received_at, symbol, sec_type, event_time, event_time::DATE AS trade_date, last_price
       FROM decoded
       QUALIFY msg_offset = min(msg_offset) OVER (PARTITION BY symbol, sec_type, event_time, last_price + 0)""",
)


def stream_watchlist_ticker(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    segments: int = DEFAULT_SEGMENTS,
) -> DataFrame:
    """Store and return the ticker points of symbols that are on the watchlist when each tick arrives."""
    work_dir = work_dir or new_work_dir(spark, "watchlist-ticker")
    points_table = archive.watched_points_table(spark, f"{work_dir}/points")
    read_changes = partial(read_table, spark, data_dir, "watchlist_changes")
    for ticks in replay_table(
        spark, data_dir, "ticks", work_dir, segments, without=["sec_type"]
    ):
        archive.start_watchlist_ticker(
            ticks, read_changes, points=points_table, state_dir=f"{work_dir}/state"
        ).awaitTermination()
    return points_table.read().drop("bucket")


WATCHED_POINTS_SQL = sql.select(
    sql.USABLE_TICKS_CTE,
    """changes AS (
        SELECT * FROM watchlist_changes WHERE watched IS NOT NULL AND symbol IS NOT NULL
        QUALIFY change_id = max(change_id) OVER (PARTITION BY symbol, changed_at)),
    judged AS MATERIALIZED (
        SELECT used.*, change_id, watched
        FROM used ASOF JOIN changes ON used.symbol = changes.symbol AND arrival_time >= changed_at)""",
    """SELECT min(seq) AS seq, symbol, event_time, last_price, arg_min(change_id, seq) AS change_id
       FROM judged WHERE watched GROUP BY symbol, event_time, last_price""",
)


def stream_latest_price(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    segments: int = DEFAULT_SEGMENTS,
) -> DataFrame:
    """Maintain a table of each symbol's latest trade and daily price range, and return its final state."""
    work_dir = work_dir or new_work_dir(spark, "latest-price")
    prices_table = boards.latest_price_table(spark, f"{work_dir}/prices")
    for ticks in replay_table(
        spark,
        data_dir,
        "ticks",
        work_dir,
        segments,
        without=["sec_type", "arrival_time"],
    ):
        boards.start_latest_price(
            ticks, prices=prices_table, state_dir=f"{work_dir}/state"
        ).awaitTermination()
    return prices_table.read()


LATEST_PRICES_SQL = sql.select(
    sql.USABLE_TICKS_CTE,
    """SELECT symbol, seq, event_time, last_price, min(last_price) OVER daily AS day_low,
              max(last_price) OVER daily AS day_high, count(*) OVER daily AS day_tick_count
       FROM used WINDOW daily AS (PARTITION BY symbol, event_time::DATE)
       QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY event_time DESC, seq DESC) = 1""",
)


def stream_current_advisories(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    segments: int = DEFAULT_SEGMENTS,
    state_partitions: int = DEFAULT_STATE_PARTITIONS,
) -> DataFrame:
    """Maintain a table of each symbol's latest advice from the advisory topic, and return its final state."""
    work_dir = work_dir or new_work_dir(spark, "current-advisories")
    advisory_table = boards.current_advisory_table(spark, f"{work_dir}/standing")
    for messages in replay_table(
        spark, data_dir, "advisory_messages", work_dir, segments
    ):
        boards.start_current_advisories(
            messages,
            standing=advisory_table,
            state_dir=f"{work_dir}/state",
            state_partitions=state_partitions,
        ).awaitTermination()
    return advisory_table.read()


CURRENT_ADVISORIES_SQL = sql.select(
    sql.ADVISORIES_CTE,
    f"""timed AS (
        SELECT *, try_strptime(window_start, {sql.WINDOW_BOUND_FORMAT}) AS opens FROM advisories
        WHERE strftime(opens, {sql.WINDOW_BOUND_FORMAT}) = window_start)""",
    """SELECT symbol, opens AS window_start, advice, msg_offset, count(*) OVER (PARTITION BY symbol) AS message_count
       FROM timed QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY opens DESC, msg_offset DESC) = 1""",
)


def stream_advisory_fills(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    segments: int = DEFAULT_SEGMENTS,
) -> DataFrame:
    """Join each advisory to the first tick for its symbol that arrives within the next five minutes."""
    work_dir = work_dir or new_work_dir(spark, "advisory-fills")
    fills_table = fills.fill_table(spark, f"{work_dir}/fills")
    streams = (
        replay_table(spark, data_dir, name, work_dir, segments)
        for name in ("advisory_messages", "ticks")
    )
    for messages, ticks in zip(*streams, strict=True):
        fills.start_advisory_fills(
            messages, ticks, fills=fills_table, state_dir=f"{work_dir}/state"
        ).awaitTermination()
    return fills_table.read()


FILLS_SQL = sql.select(
    sql.ADVISORIES_CTE,
    """SELECT msg_offset, symbol, advice, min(seq) AS fill_seq, arg_min(arrival_time, seq) AS fill_time,
              arg_min(last_price, seq) AS fill_price
       FROM advisories JOIN ticks USING (symbol)
       WHERE isfinite(last_price) AND last_price > 0
         AND arrival_time > received_at AND arrival_time <= received_at + INTERVAL 5 MINUTE
       GROUP BY ALL""",
)


def stream_silence_alerts(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    segments: int = DEFAULT_SEGMENTS,
) -> DataFrame:
    """Detect gaps of over thirty minutes in each symbol's ticks, including gaps still open when the stream ends."""
    work_dir = work_dir or new_work_dir(spark, "silence-alerts")
    alerts_table = Table(spark, f"{work_dir}/silences", silences.SILENCE_SCHEMA)
    monitor = silences.SilenceMonitor(spark, f"{work_dir}/state")
    for ticks in replay_table(
        spark, data_dir, "ticks", work_dir, segments, without=TRADE_COLUMNS
    ):
        monitor.start(ticks, alerts=alerts_table).awaitTermination()
    return alerts_table.read().unionByName(monitor.open_silences())


SILENCES_SQL = sql.select(
    """signs AS (
        SELECT symbol, arrival_time, max(arrival_time) OVER (
            PARTITION BY symbol ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS last_seen
        FROM ticks WHERE symbol <> '')""",
    """SELECT symbol, last_seen, arrival_time AS resumed_at, arrival_time::DATE > last_seen::DATE AS overnight
       FROM signs WHERE arrival_time > last_seen + INTERVAL 30 MINUTE
       UNION ALL
       SELECT symbol, max(arrival_time), NULL, NULL FROM signs GROUP BY symbol
       HAVING max(arrival_time) + INTERVAL 30 MINUTE < (SELECT max(arrival_time) FROM signs)""",
)


def stream_feed_health(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    segments: int = DEFAULT_SEGMENTS,
) -> DataFrame:
    """Compute per-minute health metrics for the tick topic: total messages, valid messages and lag."""
    work_dir = work_dir or new_work_dir(spark, "feed-health")
    health_table = monitoring.feed_health_table(spark, f"{work_dir}/health")
    for messages in replay_table(spark, data_dir, "tick_messages", work_dir, segments):
        monitoring.start_feed_health(
            messages, health=health_table, state_dir=f"{work_dir}/state"
        ).awaitTermination()
    return health_table.read()


FEED_HEALTH_SQL = sql.select(
    sql.DECODED_TICKS_CTE,
    """lags AS (
        SELECT *, if(reason IS NULL, epoch_us(received_at) // 1000 - epoch_ms(event_time), NULL) AS lag
        FROM checked)""",
    """SELECT date_trunc('minute', received_at) AS minute_start, count(*) AS message_count, count(lag) AS valid_count,
              count(DISTINCT symbol) FILTER (reason IS NULL) AS symbol_count,
              count(*) FILTER (lag > 10000) AS delayed_count, max(lag) AS max_lag_ms
       FROM lags GROUP BY 1""",
)


def approx_hot_symbols(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    segments: int = DEFAULT_SEGMENTS,
) -> DataFrame:
    """Estimate the daily top ten symbols by tick count. State size does not grow with the number of symbols."""
    work_dir = work_dir or new_work_dir(spark, "hot-symbols")
    tracker = monitoring.HotSymbolTracker(spark, f"{work_dir}/state")
    for ticks in replay_table(
        spark, data_dir, "ticks", work_dir, segments, without=TRADE_COLUMNS
    ):
        tracker.start(ticks).awaitTermination()
    return tracker.leaders()

"""Tick archive maintenance queries: duplicates, price spikes, out-of-order ticks and late arrivals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by

from tapeline.functions.times import SECOND
from tapeline.jobs.archive import BarTable, arrival_day_ranges, compact_ticks
from tapeline.operators import lateness
from tapeline.operators.bars import FIVE_MINUTES, trade_order
from tapeline.operators.spikes import diff_advice_without_spikes, find_spikes
from tapeline.operators.ticks import usable_ticks
from tapeline.plans import sql_parts as sql
from tapeline.sources.tables import read_table
from tapeline.storage.scratch import new_work_dir

CANDIDATE_DELAY_SECONDS = [0, 10, 60, 300, 3600]

_WATERMARK_CTES = (
    sql.USABLE_TICKS_CTE,
    sql.max_event_time_cte(),
    f"placed AS (SELECT *, {sql.time_bucket()} + INTERVAL 5 MINUTE AS closes FROM seen)",
)


def _read_usable_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    return usable_ticks(read_table(spark, data_dir, "ticks")).select(
        "seq", "symbol", "event_time", "last_price"
    )


def tick_archive_compaction(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Deduplicate the archive, rewrite it partitioned by trading day, and return the new table."""
    ticks = read_table(spark, data_dir, "ticks")
    return compact_ticks(
        ticks, f"{work_dir or new_work_dir(spark, 'compaction')}/ticks"
    ).read()


COMPACTED_TICKS_SQL = """
    SELECT *, event_time::DATE AS trade_date, count(*) OVER same AS copies FROM ticks
    WINDOW same AS (PARTITION BY symbol, sec_type, event_time, last_price + 0) QUALIFY seq = min(seq) OVER same"""


def bars_incremental_merge(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Incrementally merge the archive into a bar table in three batches by arrival date, and return the table."""
    ticks = read_table(spark, data_dir, "ticks")
    bar_table = BarTable(spark, f"{work_dir or new_work_dir(spark, 'bar-merge')}/bars")
    for first_day, last_day in arrival_day_ranges(ticks, parts=3):
        bar_table.load(ticks, first_day, last_day)
    return bar_table.read()


MERGED_BARS_SQL = sql.select(
    sql.USABLE_TICKS_CTE,
    f"""SELECT symbol, {sql.time_bucket()} AS window_start,
               arg_min(last_price, seq) AS first_price, arg_max(last_price, seq) AS close_price,
               min(last_price) AS low_price, max(last_price) AS high_price, count(*) AS tick_count,
               min(arrival_time)::DATE AS first_arrival_date, max(arrival_time)::DATE AS last_arrival_date
        FROM used GROUP BY 1, 2""",
)


def price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return likely bad ticks: prices deviating over 20% from the median of the symbol's previous nine ticks."""
    return find_spikes(_read_usable_ticks(spark, data_dir))


SPIKES_SQL = sql.select(
    sql.USABLE_TICKS_CTE,
    """judged AS (
        SELECT *, list(last_price) OVER (
            PARTITION BY symbol ORDER BY event_time, seq ROWS BETWEEN 9 PRECEDING AND 1 PRECEDING) AS earlier
        FROM used)""",
    """SELECT seq, symbol, event_time, last_price, list_sort(earlier)[5] AS reference_price FROM judged
       WHERE len(earlier) = 9 AND abs(last_price - reference_price) > 0.2::DOUBLE * abs(reference_price)""",
)


def spike_signal_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the signals that would be withdrawn, added or reversed if price spikes were removed."""
    return diff_advice_without_spikes(_read_usable_ticks(spark, data_dir))


SPIKE_IMPACT_SQL = sql.select(
    sql.USABLE_TICKS_CTE,
    f"sound AS (SELECT * FROM used ANTI JOIN ({SPIKES_SQL}) USING (seq))",
    sql.bars_cte("sound", name="clean_bars"),
    sql.trend_cte("clean_bars", "clean"),
    sql.bars_cte(),
    sql.trend_cte(),
    """SELECT symbol, window_start, trend.advice AS raw_advice, clean.advice AS clean_advice,
              CASE WHEN clean.advice IS NULL THEN 'withdrawn' WHEN trend.advice IS NULL THEN 'added'
                   ELSE 'reversed' END AS correction
       FROM trend LEFT JOIN clean USING (symbol, window_start) WHERE clean.advice IS DISTINCT FROM trend.advice""",
)


def close_order_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bars whose close price differs between arrival order and event-time order."""
    return (
        _read_usable_ticks(spark, data_dir)
        .groupBy("symbol", FIVE_MINUTES.start("event_time").alias("window_start"))
        .agg(
            max_by("last_price", "seq").alias("arrival_close"),
            max_by("last_price", trade_order()).alias("event_close"),
            F.max("seq").alias("arrival_close_seq"),
            max_by("seq", trade_order()).alias("event_close_seq"),
        )
        .filter(col("arrival_close") != col("event_close"))
    )


CLOSE_CONFLICTS_SQL = sql.select(
    sql.USABLE_TICKS_CTE,
    f"""SELECT symbol, {sql.time_bucket()} AS window_start, arg_max(last_price, seq) AS arrival_close,
               last(last_price ORDER BY event_time, seq) AS event_close, max(seq) AS arrival_close_seq,
               last(seq ORDER BY event_time, seq) AS event_close_seq
        FROM used GROUP BY 1, 2 HAVING arrival_close <> event_close""",
)


def late_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ticks the streaming job would drop because their window had closed, with the watermark at arrival."""
    return lateness.find_late_ticks(_read_usable_ticks(spark, data_dir))


LATE_TICKS_SQL = sql.select(
    *_WATERMARK_CTES,
    """SELECT seq, symbol, event_time, last_price, closes AS window_end, latest_seen - INTERVAL 10 SECOND AS watermark
       FROM placed WHERE closes <= watermark""",
)


def watermark_delay_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ticks and bars the streaming job would drop at each of five watermark delays."""
    return lateness.compute_delay_losses(
        _read_usable_ticks(spark, data_dir),
        [seconds * SECOND for seconds in CANDIDATE_DELAY_SECONDS],
    )


DELAY_LOSSES_SQL = sql.select(
    *_WATERMARK_CTES,
    f"""delays AS (SELECT unnest({CANDIDATE_DELAY_SECONDS}) AS delay_seconds),
    judged AS (
        SELECT *, coalesce(closes <= latest_seen - to_seconds(delay_seconds), false) AS late
        FROM (SELECT *, unnest({CANDIDATE_DELAY_SECONDS}) AS delay_seconds FROM placed)),
    bars AS (
        SELECT delay_seconds, count(*) AS total, count(*) FILTER (late) AS dropped,
               arg_max(last_price, seq) <> arg_max(last_price, seq) FILTER (NOT late) AS changed
        FROM judged GROUP BY delay_seconds, symbol, closes)""",
    """SELECT delay_seconds, coalesce(sum(total), 0)::BIGINT AS tick_count,
              coalesce(sum(dropped), 0)::BIGINT AS late_count,
              count(*) FILTER (dropped > 0) AS bars_touched, count(*) FILTER (dropped = total) AS bars_lost,
              count(*) FILTER (changed) AS closes_changed
       FROM delays LEFT JOIN bars USING (delay_seconds) GROUP BY delay_seconds""",
)


def late_signal_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live signals that must be withdrawn, added or reversed once late ticks are included."""
    return lateness.find_restated_signals(_read_usable_ticks(spark, data_dir))


RESTATED_SIGNALS_SQL = sql.select(
    *_WATERMARK_CTES,
    "on_time AS (SELECT * FROM placed WHERE coalesce(latest_seen < closes + INTERVAL 10 SECOND, true))",
    sql.bars_cte("on_time", name="live_bars"),
    sql.trend_cte("live_bars", "live"),
    sql.bars_cte(),
    sql.trend_cte(),
    """SELECT symbol, window_start, live.advice AS live_advice, trend.advice AS final_advice,
              CASE WHEN trend.advice IS NULL THEN 'withdrawn' WHEN live.advice IS NULL THEN 'added'
                   ELSE 'reversed' END AS correction
       FROM trend LEFT JOIN live USING (symbol, window_start) WHERE live.advice IS DISTINCT FROM trend.advice""",
)

"""Queries that export, publish and evaluate the messages in the advisory topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json

from tapeline.jobs.advisories import export_advisories, publish_new_signals
from tapeline.operators.advisories import (
    actionable_advisories,
    audit_advisories,
    forward_prices,
)
from tapeline.operators.ticks import filter_tradable_ticks
from tapeline.operators.trend import advice_schema
from tapeline.plans import sql_parts as sql
from tapeline.plans.trend import SIGNALS_SQL, advice_signals
from tapeline.sources.tables import read_table
from tapeline.sources.topics import FolderTopic
from tapeline.storage.scratch import new_work_dir

HORIZON_MINUTES = [5, 30, 120]


def _read_advisory_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "advisory_messages")


def advisory_feed_job(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Export the topic's advisories as typed JSON for display and return them, including conflicts and duplicates."""
    return export_advisories(
        _read_advisory_messages(spark, data_dir),
        work_dir or new_work_dir(spark, "advisory-feed"),
    ).read()


ADVISORY_FEED_SQL = sql.select(
    sql.json_objects_cte("advisory_messages"),
    """SELECT msg_offset, received_at, doc ->> 'symbol' AS symbol,
              doc ->> 'window_start' AS window_start, doc ->> 'window_end' AS window_end,
              CASE WHEN json_type(doc, 'ema_38') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                   THEN (doc ->> 'ema_38')::DOUBLE END AS ema_38,
              CASE WHEN json_type(doc, 'ema_100') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                   THEN (doc ->> 'ema_100')::DOUBLE END AS ema_100,
              doc ->> 'advice' AS advice,
              CASE WHEN json_type(doc, 'advice_timestamp') IN ('BIGINT', 'UBIGINT')
                   THEN try_cast(doc ->> 'advice_timestamp' AS BIGINT) END AS advice_timestamp
       FROM advisory_messages_json WHERE doc IS NOT NULL""",
)


def publish_advisories(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Publish the archive's unpublished signals to a working copy of the topic and read back the new messages."""
    topic = FolderTopic(
        spark, f"{work_dir or new_work_dir(spark, 'publish')}/advisory_topic"
    )
    if not topic.exists():
        topic.restore(_read_advisory_messages(spark, data_dir))
    start_offset = topic.next_offset()
    publish_new_signals(read_table(spark, data_dir, "ticks"), topic)
    published = topic.read().filter(col("msg_offset") >= start_offset)
    return published.select(
        from_json("payload", f"{advice_schema()}, publish_no bigint").alias("sent")
    ).select("sent.*")


UNPUBLISHED_SIGNALS_SQL = sql.select(
    sql.ADVISORIES_CTE,
    f"signals AS ({SIGNALS_SQL})",
    """SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY window_start) AS publish_no
       FROM signals ANTI JOIN advisories USING (symbol, window_start, advice)""",
)


def advisory_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the latest advisory per symbol and window with the archive's signals, including missed signals."""
    return audit_advisories(
        actionable_advisories(_read_advisory_messages(spark, data_dir)),
        advice_signals(spark, data_dir),
    )


ADVISORY_AUDIT_SQL = sql.select(
    sql.ADVISORIES_CTE,
    f"signals AS ({SIGNALS_SQL})",
    """standing AS (
        SELECT * FROM advisories WHERE window_start IS NOT NULL
        QUALIFY msg_offset = max(msg_offset) OVER (PARTITION BY symbol, window_start))""",
    """SELECT symbol, window_start, signals.advice AS computed_advice, standing.advice AS published_advice, msg_offset,
              CASE WHEN signals.advice = standing.advice THEN 'confirmed'
                   WHEN signals.advice <> standing.advice THEN 'contradicted'
                   WHEN signals.advice IS NULL THEN 'unfounded' ELSE 'missed' END AS verdict
       FROM signals FULL JOIN standing USING (symbol, window_start)""",
)


def advisory_forward_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the price moved in the advised direction 5, 30 and 120 minutes after each advisory."""
    ticks = filter_tradable_ticks(read_table(spark, data_dir, "ticks"))
    return forward_prices(
        actionable_advisories(_read_advisory_messages(spark, data_dir)),
        ticks,
        HORIZON_MINUTES,
    )


FORWARD_RETURNS_SQL = sql.select(
    sql.ADVISORIES_CTE,
    sql.TRADABLE_TICKS_CTE,
    f"""prices AS (SELECT symbol, event_time, arg_max(last_price, seq) AS price FROM used GROUP BY ALL),
    asked AS (SELECT *, unnest({HORIZON_MINUTES}) AS horizon_minutes FROM advisories)""",
    """SELECT msg_offset, horizon_minutes, a.symbol, advice, s.price AS start_price, e.price AS end_price,
              if(advice = 'Buy', e.price > s.price, e.price < s.price) AS paid_off
       FROM asked a
       ASOF LEFT JOIN prices s ON a.symbol = s.symbol AND received_at >= s.event_time
       ASOF LEFT JOIN prices e ON a.symbol = e.symbol AND received_at + to_minutes(horizon_minutes) >= e.event_time""",
)

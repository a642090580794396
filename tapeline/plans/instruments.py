"""Queries over instrument reference data."""

from pyspark.sql import DataFrame, SparkSession

from tapeline.jobs.indexes import INSTRUMENT_SCHEMA, export_instruments
from tapeline.operators.instruments import (
    check_tick_types,
    instrument_entries,
    build_type_periods,
)
from tapeline.plans import sql_parts as sql
from tapeline.sources.tables import read_table
from tapeline.storage.scratch import new_work_dir

_ENTRIES_CTE = f"""entries AS (
    SELECT symbol, {sql.parse_timestamp("timestamp_str")} AS since, max(sec_type) AS sec_type FROM instrument_records
    WHERE symbol <> '' AND sec_type <> '' AND since IS NOT NULL GROUP BY 1, 2)"""


def instrument_index_job(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Export instrument records as bulk index requests and read back the exported documents."""
    records = read_table(spark, data_dir, "instrument_records")
    requests = export_instruments(
        records, f"{work_dir or new_work_dir(spark, 'instrument-index')}/requests"
    )
    return requests.documents(INSTRUMENT_SCHEMA).drop("doc_id")


INSTRUMENT_DOCUMENTS_SQL = """
    SELECT 'stock_data' AS index_name, timestamp_str AS timestamp, symbol, sec_type AS type FROM instrument_records"""


def instrument_type_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's security type history as validity periods (SCD Type 2)."""
    return build_type_periods(
        instrument_entries(read_table(spark, data_dir, "instrument_records"))
    )


TYPE_HISTORY_SQL = sql.select(
    _ENTRIES_CTE,
    """runs AS (
        SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY since)
                  - row_number() OVER (PARTITION BY symbol, sec_type ORDER BY since) AS run
        FROM entries)""",
    """SELECT symbol, min(since) AS valid_from,
              lead(min(since)) OVER (PARTITION BY symbol ORDER BY min(since)) AS valid_to,
              sec_type, max(since) AS last_confirmed
       FROM runs GROUP BY symbol, sec_type, run""",
)


def tick_instrument_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate tick security types against the reference data as of event time and count outcomes per symbol."""
    entries = instrument_entries(read_table(spark, data_dir, "instrument_records"))
    return check_tick_types(read_table(spark, data_dir, "ticks"), entries)


TYPE_CHECK_SQL = sql.select(
    _ENTRIES_CTE,
    "timed AS (SELECT * FROM ticks WHERE symbol <> '' AND event_time IS NOT NULL)",
    """SELECT t.symbol,
              CASE WHEN e.sec_type IS NULL THEN 'unlisted' WHEN coalesce(t.sec_type, '') = '' THEN 'untyped'
                   WHEN t.sec_type <> e.sec_type THEN 'mismatch' ELSE 'match' END AS outcome,
              count(*) AS tick_count, min(event_time) AS first_event_time, max(event_time) AS last_event_time
       FROM timed t ASOF LEFT JOIN entries e ON t.symbol = e.symbol AND event_time >= since GROUP BY 1, 2""",
)

"""Reprocess quarantined messages that were rejected only because of their price, date or time format."""

from pyspark.sql import SparkSession
from pyspark.sql.functions import lit

from tapeline.functions.feed_text import mend_date, mend_price, mend_time
from tapeline.operators.ticks import filter_valid, parse_tick_messages
from tapeline.storage.scratch import materialize, scratch_scope
from tapeline.storage.tables import Table

REPAIRS = {
    "last_text": mend_price,
    "date_text": mend_date,
    "trading_date": mend_date,
    "trading_time": mend_time,
}


def recovered_tick_table(spark: SparkSession, path: str) -> Table:
    """Return the table of recovered ticks, which retains their original offsets and raw payloads."""
    tick_schema = (
        "symbol string, sec_type string, event_time timestamp, last_price double"
    )
    return Table(spark, path, f"msg_offset bigint, payload string, {tick_schema}")


@scratch_scope()
def redrive(quarantine: Table, ticks: Table) -> None:
    """Move messages that are valid after ``REPAIRS`` from ``quarantine`` to ``ticks``. No other fixes are attempted.

    Ticks are appended first, skipping existing offsets, and only then removed from the quarantine. An interrupted run
    therefore loses no data, and a retry adds no duplicates. No other job may write to the quarantine concurrently.
    """
    quarantined = quarantine.read()
    messages = quarantined.select(
        "msg_offset", lit(None).cast("timestamp").alias("received_at"), "payload"
    )
    recovered = materialize(
        filter_valid(
            parse_tick_messages(
                messages, {name: repair(name) for name, repair in REPAIRS.items()}
            )
        )
    )
    if not recovered.isEmpty():
        ticks.append(recovered.join(ticks.read(), "msg_offset", "left_anti"))
        quarantine.replace(quarantined.join(recovered, "msg_offset", "left_anti"))

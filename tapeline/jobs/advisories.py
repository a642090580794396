"""Jobs that export from and publish to the advisory topic."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, monotonically_increasing_id, row_number

from tapeline.functions.records import to_json_line
from tapeline.operators.advisories import actionable_advisories, check_advisories
from tapeline.operators.ticks import filter_valid, filter_rejected, usable_ticks
from tapeline.operators.trend import (
    DEFAULT_SPANS,
    Spans,
    to_advice_records,
    advice_schema,
    filter_signals,
    symbol_window_spec,
    compute_tick_trend,
)
from tapeline.sinks.rows import message_quarantine_table
from tapeline.sources.topics import Topic
from tapeline.storage.scratch import cached, materialize, scratch_scope
from tapeline.storage.tables import Table

LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "ignoreNullFields": "false",
}


def export_advisories(
    messages: DataFrame, output_dir: str, spans: Spans = DEFAULT_SPANS
) -> Table:
    """Overwrite ``<output_dir>/advisories`` with the messages as typed JSON lines, quarantining any that fail to parse."""
    spark = messages.sparkSession
    schema = f"msg_offset bigint, received_at timestamp, {advice_schema(spans)}"
    advisories = Table(
        spark,
        f"{output_dir}/advisories",
        schema,
        file_format="json",
        options=LOSSLESS_JSON_OPTIONS,
    )
    with cached(check_advisories(messages, spans)) as validated:
        message_quarantine_table(spark, f"{output_dir}/quarantine").replace(
            filter_rejected(validated)
        )
        advisories.replace(filter_valid(validated))
    return advisories


@scratch_scope()
def publish_new_signals(
    ticks: DataFrame, topic: Topic, spans: Spans = DEFAULT_SPANS
) -> None:
    """Compute signals from the ticks and publish those not already in the topic.

    Messages are keyed by symbol. ``publish_no`` is a per-symbol sequence number within this run, in window order.
    """
    records = to_advice_records(
        filter_signals(compute_tick_trend(usable_ticks(ticks), spans=spans)), spans
    )
    unpublished = records.join(
        actionable_advisories(topic.read()),
        ["symbol", "window_start", "advice"],
        "left_anti",
    )
    numbered = unpublished.withColumn(
        "publish_no", row_number().over(symbol_window_spec())
    )
    messages = numbered.sortWithinPartitions("symbol", "publish_no").select(
        monotonically_increasing_id().alias("position"),
        col("symbol").alias("key"),
        lit(None).cast("map<string, string>").alias("headers"),
        to_json_line(*records.columns, "publish_no").alias("payload"),
    )
    # Materialize first, because publishing modifies the topic that the messages are derived from.
    topic.publish(materialize(messages))

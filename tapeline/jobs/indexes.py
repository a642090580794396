"""Jobs that populate the signal and instrument search indexes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit

from tapeline.functions.times import format_bound, processing_millis
from tapeline.operators.ticks import usable_ticks
from tapeline.operators.trend import (
    DEFAULT_SPANS,
    filter_signals,
    compute_trend_with_sec_type,
)
from tapeline.sinks.bulk import (
    DEFAULT_LIMITS,
    RequestFiles,
    RequestLimits,
    build_bulk_item,
    pack_requests,
)
from tapeline.sinks.search_store import SearchStore
from tapeline.storage.scratch import materialize, scratch_scope
from tapeline.storage.tables import KeyedTable

# Index names, with their search store field mappings and equivalent Spark schemas.
INSTRUMENT_INDEX = "stock_data"
INSTRUMENT_FIELDS = {"timestamp": "text", "symbol": "keyword", "type": "keyword"}
INSTRUMENT_SCHEMA = "timestamp string, symbol string, type string"
SIGNAL_INDEX = "ema_data"
SIGNAL_FIELDS = {
    **INSTRUMENT_FIELDS,
    "ema_38": "float",
    "ema_100": "float",
    "advice": "keyword",
    "advice_timestamp": "long",
}
SIGNAL_SCHEMA = f"{INSTRUMENT_SCHEMA}, {DEFAULT_SPANS.schema}, advice string, advice_timestamp bigint"


def build_signal_documents(ticks: DataFrame) -> DataFrame:
    """Build one document per Buy or Sell signal, using the window start as its ``timestamp``."""
    return filter_signals(compute_trend_with_sec_type(usable_ticks(ticks))).select(
        format_bound("window_start").alias("timestamp"),
        "symbol",
        col("sec_type").alias("type"),
        *DEFAULT_SPANS.columns,
        "advice",
        processing_millis().alias("advice_timestamp"),
    )


def signal_index(spark: SparkSession, store_dir: str) -> KeyedTable:
    """Return the keyed table used in place of the remote signal index."""
    return KeyedTable(
        spark, f"{store_dir}/{SIGNAL_INDEX}", SIGNAL_SCHEMA, ["symbol", "timestamp"]
    )


@scratch_scope()
def index_signals(ticks: DataFrame, index: KeyedTable) -> None:
    """Upsert the ticks' signals by symbol and window start. Raise if any cannot be read back."""
    documents = materialize(build_signal_documents(ticks))
    index.upsert(documents)
    if missing_count := documents.join(
        index.read(), ["symbol", "timestamp", "advice_timestamp"], "left_anti"
    ).count():
        raise RuntimeError(f"{missing_count} signal document(s) were not stored")


def deliver_signals(ticks: DataFrame, store: SearchStore) -> None:
    """Upsert the same documents as :func:`index_signals` into a remote search store."""
    store.client.create_index(SIGNAL_INDEX, SIGNAL_FIELDS)
    documents = build_signal_documents(ticks).withColumn(
        "index_name", lit(SIGNAL_INDEX)
    )
    store.write(
        documents,
        build_bulk_item(
            col("index_name"),
            list(SIGNAL_FIELDS),
            concat_ws("_", "symbol", "timestamp"),
        ),
    )


def export_instruments(
    records: DataFrame, path: str, limits: RequestLimits = DEFAULT_LIMITS
) -> RequestFiles:
    """Write the instrument records, unchanged and without document IDs, as bulk requests for the instrument index."""
    files = RequestFiles(records.sparkSession, path)
    files.replace(pack_requests(records, _instrument_bulk_item(), limits))
    return files


def deliver_instruments(records: DataFrame, store: SearchStore) -> None:
    """Like :func:`export_instruments`, but write to a remote search store. Fail rather than risk duplicates."""
    store.client.create_index(INSTRUMENT_INDEX, INSTRUMENT_FIELDS)
    store.without_ids().write(
        records.withColumn("index_name", lit(INSTRUMENT_INDEX)), _instrument_bulk_item()
    )


def _instrument_bulk_item() -> Column:
    fields = [
        col("timestamp_str").alias("timestamp"),
        "symbol",
        col("sec_type").alias("type"),
    ]
    return build_bulk_item(lit(INSTRUMENT_INDEX), fields)

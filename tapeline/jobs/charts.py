"""Jobs that load, export and expire chart store data."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    count_if,
    date_trunc,
    expr,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from tapeline.functions.feed_text import parse_timestamp, timestamp_text
from tapeline.functions.symbols import chart_index_name
from tapeline.functions.times import DAY
from tapeline.operators.charts import build_chart_documents, watched_symbols
from tapeline.operators.running import with_row_number
from tapeline.operators.ticks import (
    parse_tick_messages,
    messages_to_ticks,
    usable_ticks,
)
from tapeline.sinks.bulk import RequestFiles, chart_item
from tapeline.sinks.chart_store import DOCUMENT_KEY, ChartStore
from tapeline.sinks.search_store import CHART_FIELDS, SearchStore
from tapeline.storage.scratch import materialize


def upsert_watched(
    messages: DataFrame, watchlist_changes: DataFrame, store: ChartStore
) -> DataFrame:
    """Upsert chart points for the symbols currently on the watchlist, and return upsert counts per index."""
    watchlist = materialize(
        watched_symbols(watchlist_changes).withColumn("index_name", chart_index_name())
    )
    ticks = messages_to_ticks(parse_tick_messages(messages)).join(
        watchlist, "symbol", "left_semi"
    )
    points = materialize(build_chart_documents(ticks, chart_index_name()))
    existing_docs = store.documents().join(watchlist, "index_name", "left_semi")
    in_target = col("stored").isNotNull()
    in_source = col("sent").isNotNull()
    count_conditions = {
        "docs_before": in_target,
        "matched": in_target & in_source,
        "inserted": ~in_target,
        "docs_after": lit(True),
    }
    counts_by_index = (
        existing_docs.select(*DOCUMENT_KEY, lit(True).alias("stored"))
        .join(
            points.select(*DOCUMENT_KEY, lit(True).alias("sent")), DOCUMENT_KEY, "full"
        )
        .groupBy("index_name")
        .agg(
            *(
                count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            )
        )
    )
    # The report can safely be evaluated after the upsert: ``existing_docs`` reads a snapshot of the earlier commits.
    report = (
        watchlist.select("index_name")
        .distinct()
        .join(counts_by_index, "index_name", "left")
        .fillna(0)
    )
    store.create_indexes(watchlist)
    store.upsert(points)
    return report


def export_chart_requests(
    ticks: DataFrame, path: str, request_size: int = 1000
) -> DataFrame:
    """Write every symbol's distinct points as bulk requests, in time order, and return one summary row per request."""
    documents = usable_ticks(ticks).select(
        chart_index_name().alias("index_name"),
        date_trunc("millisecond", "event_time").alias("time"),
        "last_price",
    )
    numbered = with_row_number(
        documents.distinct(),
        "doc_no",
        keys=["index_name"],
        order=["time", "last_price"],
    )
    requests = numbered.groupBy(
        "index_name", expr(f"(doc_no - 1) div {request_size:d} + 1").alias("request_no")
    )
    requests = materialize(
        requests.agg(
            sort_array(collect_list(struct("time", "last_price"))).alias("points")
        )
    )
    timestamps = col("points.time")
    bulk_items = zip_with(
        transform(timestamps, timestamp_text), "points.last_price", chart_item
    )
    RequestFiles(ticks.sparkSession, path).replace(
        requests.withColumn("body", array_join(bulk_items, "\n"))
    )
    return requests.select(
        "index_name",
        "request_no",
        size(timestamps).cast("bigint").alias("doc_count"),
        array_min(timestamps).alias("first_time"),
        array_max(timestamps).alias("last_time"),
    )


def deliver_chart_documents(documents: DataFrame, store: SearchStore) -> DataFrame:
    """Create any missing indexes in a remote store, send the documents, and return the counts per index."""
    store.create_indexes(documents, CHART_FIELDS)
    # Requests that span fewer indexes are cheaper for the store. Rebalancing still splits a skewed index across tasks.
    rebalanced = (
        documents.select(*DOCUMENT_KEY)
        .hint("rebalance", "index_name")
        .sortWithinPartitions(*DOCUMENT_KEY)
    )
    return store.deliver(rebalanced, chart_item())


def expire_points(
    documents: DataFrame, store: ChartStore, retention: timedelta = 7 * DAY
) -> DataFrame:
    """Overwrite the store with the documents within the retention period, and return kept and removed counts per index.

    The cutoff is relative to the latest write rather than the current time, so an idle store is not emptied. Documents
    with an unparseable timestamp fall back to ``indexed_at``. Files previously written by this ``store`` instance are
    deleted; files from earlier runs are left for their owner to clean up and are listed by ``store.replaced_paths()``.
    """
    cutoff = documents.select(F.max("indexed_at") - lit(retention)).scalar()
    timestamped = documents.withColumn(
        "time", coalesce(parse_timestamp("timestamp_str"), "indexed_at")
    )
    flagged = timestamped.withColumn("kept", col("time") >= cutoff)
    report = materialize(
        flagged.groupBy("index_name").agg(
            count_if("kept").alias("kept_count"),
            count_if(~col("kept")).alias("removed_count"),
            F.min(when(col("kept"), col("time"))).alias("oldest_kept"),
        )
    )
    store.replace(flagged.filter("kept"))
    store.discard_replaced()
    return report

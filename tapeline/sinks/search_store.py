"""Write DataFrames to a remote search store. Each task sends its own partition, one size-limited request at a time."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import islice, tee

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeline.sinks.bulk import (
    DEFAULT_LIMITS,
    RequestLimits,
    chart_item,
    batch_into_requests,
)
from tapeline.sinks.search_client import DeliveryError, SearchClient
from tapeline.storage.scratch import materialize

# Field mapping for a chart index, using the search store's type names.
CHART_FIELDS = {"timestamp": "text", "last_price": "float"}

DELIVERY_STATS_SCHEMA = (
    "index_name string, doc_count bigint, request_count bigint, retry_count bigint"
)


@dataclass(frozen=True)
class SearchStore:
    """Bulk writer. A document that cannot be indexed fails its task, and eventually the job or micro-batch.

    Spark may rerun a task, so bulk items should have IDs. For items without IDs, use :meth:`without_ids`.
    """

    client: SearchClient
    limits: RequestLimits = DEFAULT_LIMITS

    def without_ids(self) -> SearchStore:
        """Return a copy configured for items without IDs, which fails rather than risk writing duplicates."""
        return replace(self, client=replace(self.client, has_ids=False))

    def create_indexes(self, df: DataFrame, fields: dict[str, str]) -> None:
        """Create any missing indexes listed in the ``index_name`` column."""
        names_df = df.select("index_name").distinct()
        _force_evaluation(
            names_df.mapInArrow(
                partial(_create_indexes, client=self.client, fields=fields),
                names_df.schema,
            )
        )

    def write(self, df: DataFrame, item: Column) -> None:
        """Send a bulk item for each row."""
        _force_evaluation(self._receipts(df, item))

    def deliver(self, df: DataFrame, item: Column) -> DataFrame:
        """Like :meth:`write`, but return materialized counts per ``index_name``. Reading them does not resend items."""
        agg_exprs = [
            F.sum(name).alias(name)
            for name in ("doc_count", "request_count", "retry_count")
        ]
        return materialize(
            self._receipts(df, item).groupBy("index_name").agg(*agg_exprs)
        )

    def _receipts(self, df: DataFrame, item: Column) -> DataFrame:
        send_partition = partial(_send_items, client=self.client, limits=self.limits)
        return df.select("index_name", item.alias("item")).mapInArrow(
            send_partition, DELIVERY_STATS_SCHEMA
        )


@dataclass(frozen=True)
class RemoteChartStore:
    """Chart sink backed by a search store. Streaming jobs accept it in place of a ``ChartStore``."""

    store: SearchStore

    def create_index(self, name: str) -> None:
        self.store.client.create_index(name, CHART_FIELDS)

    def upsert(self, documents_df: DataFrame, token: str = "") -> None:
        self.store.write(documents_df, chart_item())


def _force_evaluation(df: DataFrame) -> None:
    df.write.format("noop").mode("append").save()


def _create_indexes(
    batches: Iterable[pa.RecordBatch], client: SearchClient, fields: dict[str, str]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for name in batch["index_name"].to_pylist():
            client.create_index(name, fields)
        yield batch


def _send_items(
    batches: Iterable[pa.RecordBatch], client: SearchClient, limits: RequestLimits
) -> Iterator[pa.RecordBatch]:
    if not client.has_ids and TaskContext.get().attemptNumber():
        raise DeliveryError(
            "an earlier try of this task may have stored some of its documents, which have no ids"
        )
    item_batches, name_batches = tee(batches)
    items = (item for batch in item_batches for item in batch["item"].to_pylist())
    index_names = (
        name for batch in name_batches for name in batch["index_name"].to_pylist()
    )
    for request in batch_into_requests(items, limits):
        request_index_names = list(islice(index_names, len(request)))
        doc_counts, retry_counts = Counter(request_index_names), Counter()
        for name, retries in zip(request_index_names, client.store(request)):
            retry_counts[name] += retries
        yield pa.record_batch(
            {
                "index_name": list(doc_counts),
                "doc_count": list(doc_counts.values()),
                "request_count": [1] * len(doc_counts),
                "retry_count": [retry_counts[name] for name in doc_counts],
            }
        )

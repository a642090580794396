"""Bulk requests for a search store: newline-delimited JSON, an action line and a document line per document."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    from_json,
    lit,
    regexp_extract_all,
    split,
    struct,
)

from tapeline.functions.records import to_json_line, evaluate_once
from tapeline.functions.values import as_column, normalize_negative_zero
from tapeline.storage.tables import Table


class RequestLimits(NamedTuple):
    """Maximum documents and bytes per request. A document over the byte limit is sent in its own request."""

    documents: int = 1000
    bytes: int = 5 * 2**20


DEFAULT_LIMITS = RequestLimits()


def build_bulk_item(
    index_name: Column, fields: list[Column | str], doc_id: Column | None = None
) -> Column:
    """Build the action and document lines of a bulk item. With an ID, resending overwrites instead of duplicating."""
    metadata_cols = [
        index_name.alias("_index"),
        *([] if doc_id is None else [doc_id.alias("_id")]),
    ]
    return concat(
        to_json_line(struct(*metadata_cols).alias("index")),
        lit("\n"),
        to_json_line(*fields),
    )


def point_id(
    timestamp: Column | str = "timestamp_str", price: Column | str = "last_price"
) -> Column:
    """Build a chart document ID. The price string round-trips to the same double, so distinct prices never collide."""
    return concat(
        as_column(timestamp), lit("_"), normalize_negative_zero(price).cast("string")
    )


def chart_item(
    timestamp: Column | str = "timestamp_str", price: Column | str = "last_price"
) -> Column:
    """Build the bulk item for a chart point, targeting the row's ``index_name``."""
    fields = [
        as_column(timestamp).alias("timestamp"),
        as_column(price).alias("last_price"),
    ]
    return build_bulk_item(col("index_name"), fields, point_id(timestamp, price))


def batch_into_requests(
    items: Iterable[str], limits: RequestLimits
) -> Iterator[list[str]]:
    """Batch items into requests, buffering only one request at a time."""
    request, request_bytes = [], 0
    for item in items:
        item_bytes = len(item.encode()) + 1
        if request and (
            len(request) == limits.documents
            or request_bytes + item_bytes > limits.bytes
        ):
            yield request
            request, request_bytes = [], 0
        request.append(item)
        request_bytes += item_bytes
    if request:
        yield request


def pack_requests(
    df: DataFrame, item: Column, limits: RequestLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Batch items into request bodies within each partition, without a shuffle."""
    return df.select(item.alias("item")).mapInArrow(
        partial(_pack_partition, limits=limits), "body string"
    )


def _pack_partition(
    batches: Iterable[pa.RecordBatch], limits: RequestLimits
) -> Iterator[pa.RecordBatch]:
    items = (item for batch in batches for item in batch["item"].to_pylist())
    for request in batch_into_requests(items, limits):
        yield pa.record_batch({"body": ["\n".join(request)]})


class RequestFiles:
    """Request bodies stored as UTF-8 text. Each file holds many, delimited by blank lines, to avoid small files."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(
            spark, path, "value string", file_format="text", options={"lineSep": "\n\n"}
        )

    def replace(self, requests_df: DataFrame) -> None:
        self.table.replace(requests_df.select(col("body").alias("value")))

    def bodies(self) -> DataFrame:
        """Return the request bodies ready to send, including the trailing newline."""
        return self.table.read().select(concat("value", lit("\n")).alias("body"))

    def documents(self, schema: str) -> DataFrame:
        """Parse the stored documents, adding ``index_name`` and ``doc_id`` from their action lines."""
        line_pairs_df = (
            self.table.read()
            .select(
                explode(regexp_extract_all("value", lit(r"([^\n]++\n[^\n]++)"))).alias(
                    "item"
                )
            )
            .select(evaluate_once(split("item", "\n")).alias("lines"))
        )
        return line_pairs_df.select(
            from_json(col("lines")[0], "index struct<_index: string, _id: string>")[
                "index"
            ].alias("target"),
            from_json(col("lines")[1], schema).alias("document"),
        ).select(
            col("target._index").alias("index_name"),
            col("target._id").alias("doc_id"),
            "document.*",
        )

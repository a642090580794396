"""Message topics backed by Kafka, or by a folder when no broker is available.

Both return rows of ``msg_offset``, ``received_at``, ``key``, ``headers`` and ``payload``, and both publish rows of
``position``, ``key``, ``headers`` and ``payload``. Positions define message order and must be unique and non-negative.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_sort,
    col,
    current_timestamp,
    element_at,
    lit,
    map_entries,
    map_from_arrays,
    pmod,
    raise_error,
    sha2,
    struct,
    to_json,
    transform,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import DataStreamReader

from tapeline.storage.scratch import materialize
from tapeline.storage.tables import Table

TOPIC_SCHEMA = "msg_offset bigint, received_at timestamp, key string, headers map<string, string>, payload string"

# Approximate micro-batch size limits when consuming a backlog.
BATCH_BYTES, BATCH_MESSAGES = 2**30, 10_000_000


class Topic(Protocol):
    partitions: int

    def read(self) -> DataFrame:
        """Read all messages from the earliest to the latest offset."""

    def read_stream(self) -> DataFrame:
        """Stream messages from the earliest offset, in size-limited micro-batches ordered by offset."""

    def partition_streams(self) -> list[DataFrame]:
        """Like :meth:`read_stream`, but return one stream per partition."""

    def publish(self, messages_df: DataFrame) -> None:
        """Append messages, preserving per-key ordering."""

    def replace(self, messages_df: DataFrame) -> None:
        """Overwrite the topic with the given messages. Offsets are reset, so consumers need fresh state."""


class FolderTopic:
    """Table-backed topic. Offsets increase in publish order but are not contiguous."""

    partitions = 1

    def __init__(self, spark: SparkSession, path: str, batch_bytes: int = BATCH_BYTES):
        self.table = Table(spark, path, TOPIC_SCHEMA, stream_order="msg_offset")
        self.batch_bytes = batch_bytes

    def exists(self) -> bool:
        return self.table.exists()

    def next_offset(self) -> int:
        return self.read().agg(zeroifnull(F.max("msg_offset") + 1)).first()[0]

    def read(self) -> DataFrame:
        return self.table.read()

    def read_stream(self) -> DataFrame:
        return self.table.read_stream(self.batch_bytes)

    def partition_streams(self) -> list[DataFrame]:
        return [self.read_stream()]

    def publish(self, messages_df: DataFrame) -> None:
        self.table.append(_with_offsets(messages_df, self.next_offset()))

    def replace(self, messages_df: DataFrame) -> None:
        self.table.replace(_with_offsets(messages_df, 0))

    def restore(self, archived_df: DataFrame) -> None:
        """Overwrite the topic with archived messages, preserving their offsets and timestamps."""
        self.table.replace(archived_df.to(self.table.schema))


@dataclass(frozen=True)
class KafkaTopic:
    """Kafka-backed topic. Requires Spark's Kafka connector, to which ``options`` are passed.

    With multiple ``partitions``, ``msg_offset`` interleaves their offsets, so it is unique and increases within each.
    If ``ordered`` is false, all tasks publish concurrently and message order can only be recovered from the headers.
    """

    spark: SparkSession
    servers: str
    name: str
    partitions: int = 1
    options: dict[str, str] = field(default_factory=dict, repr=False)
    ordered: bool = True

    def read(self) -> DataFrame:
        return self._load(self.spark.read, subscribe=self.name)

    def read_stream(self) -> DataFrame:
        return self._load(
            self.spark.readStream,
            subscribe=self.name,
            maxOffsetsPerTrigger=BATCH_MESSAGES,
        )

    def partition_streams(self) -> list[DataFrame]:
        max_offsets = BATCH_MESSAGES // self.partitions
        assignments = (
            json.dumps({self.name: [partition_id]})
            for partition_id in range(self.partitions)
        )
        return [
            self._load(
                self.spark.readStream,
                assign=assignment,
                maxOffsetsPerTrigger=max_offsets,
            )
            for assignment in assignments
        ]

    def publish(self, messages_df: DataFrame) -> None:
        writer = to_kafka_records(
            messages_df, self.partitions, self.ordered
        ).write.format("kafka")
        writer.options(**self._connection(), topic=self.name).save()

    def replace(self, messages_df: DataFrame) -> None:
        """Publish only the missing messages, resuming any interrupted run, since Spark cannot truncate a Kafka topic."""
        self.publish(find_unpublished_messages(messages_df, self.read()))

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}

    def _load(self, reader: DataFrameReader | DataStreamReader, **options) -> DataFrame:
        parallelism = self.spark.sparkContext.defaultParallelism
        options |= {
            "startingOffsets": "earliest",
            "includeHeaders": "true",
            "minPartitions": parallelism,
        }
        records_df = (
            reader.format("kafka").options(**(options | self._connection())).load()
        )
        return from_kafka_records(records_df, self.partitions)


def find_unpublished_messages(
    messages_df: DataFrame, published_df: DataFrame
) -> DataFrame:
    """Return unpublished messages, matching on headers and payload. Raise if the topic contains unexpected messages."""
    content_hash = sha2(
        to_json(struct(array_sort(map_entries("headers")).alias("headers"), "payload")),
        256,
    )
    expected_df = messages_df.withColumn("identity", content_hash)
    published_hashes_df = materialize(
        published_df.select(content_hash.alias("identity"))
    )
    if not published_hashes_df.join(expected_df, "identity", "left_anti").isEmpty():
        raise RuntimeError(
            "the topic holds other messages; have the broker's operator empty it first"
        )
    return expected_df.join(published_hashes_df, "identity", "left_anti").drop(
        "identity"
    )


def from_kafka_records(records_df: DataFrame, partitions: int = 1) -> DataFrame:
    """Convert Kafka connector records to the topic message schema."""
    offset = when(
        col("partition") < partitions, col("offset") * partitions + col("partition")
    )
    partition_count_error = raise_error(
        f"the topic has more than {partitions} partition(s)"
    )
    header_keys = array_distinct("headers.key")
    last_values = transform(
        header_keys,
        lambda key: element_at(F.filter("headers", lambda h: h["key"] == key), -1)[
            "value"
        ].cast("string"),
    )
    return records_df.select(
        offset.otherwise(partition_count_error).alias("msg_offset"),
        col("timestamp").alias("received_at"),
        col("key").cast("string"),
        map_from_arrays(header_keys, last_values).alias("headers"),
        col("value").cast("string").alias("payload"),
    )


def to_kafka_records(
    messages_df: DataFrame, partitions: int = 1, ordered: bool = True
) -> DataFrame:
    """Convert messages to Kafka connector records, hash-partitioned by key.

    Kafka only guarantees ordering per producer and partition, so ``ordered`` messages are sent by one task per
    partition. Otherwise, messages are sent from their current Spark partitions, without a shuffle.
    """
    headers = transform(
        map_entries("headers"),
        lambda h: struct(
            h["key"].alias("key"), h["value"].cast("binary").alias("value")
        ),
    )
    partitioned_df = messages_df.withColumn(
        "partition", pmod(F.hash("key"), lit(partitions))
    )
    if ordered:
        partitioned_df = partitioned_df.repartitionById(
            partitions, "partition"
        ).sortWithinPartitions("position")
    return partitioned_df.select(
        "partition", "key", col("payload").alias("value"), headers.alias("headers")
    )


def _with_offsets(messages_df: DataFrame, base_offset: int) -> DataFrame:
    return messages_df.withColumns(
        {
            "msg_offset": col("position") + base_offset,
            "received_at": current_timestamp(),
        }
    )

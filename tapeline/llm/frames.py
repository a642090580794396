"""Shared Spark helpers for corpus operators: passing texts to Python UDFs in small blocks, and scratch storage."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import copy_context

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, max_by, to_json
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tapeline.llm.arrays import sizes_to_offsets
from tapeline.storage.scratch import materialize, scratch_scope

# Block size limits; an oversized text gets its own block. Task memory scales with block size, not partition size.
BLOCK_BYTES = 2**18
BLOCK_ROWS = 2**12

# By default Arrow batches can reach 64 MB, and both the JVM and each Python worker hold several copies.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2**22
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Columns = Mapping[str, Sequence]


def to_utf8_bytes(text: Column | str) -> Column:
    """Encode a text column as UTF-8 bytes, treating null as empty."""
    return coalesce(text, lit("")).cast("binary")


def split_into_blocks(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[slice]:
    """Yield slices that split a batch of texts into size-limited blocks."""
    offsets = sizes_to_offsets(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        max_end = (
            int(np.searchsorted(offsets, offsets[start] + block_bytes, "right")) - 1
        )
        end = min(max(max_end, start + 1), start + BLOCK_ROWS)
        yield slice(start, end)
        start = end


def iter_row_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[dict[str, list]]:
    """Yield a partition's rows as dicts of column lists, in blocks sized by the binary ``text`` column."""
    for batch in batches:
        for block in split_into_blocks(batch["text"], block_bytes):
            yield batch[block].to_pydict()


def map_texts(
    func: Callable[..., Columns], fields: str, text: Column | str, *extra_cols: Column
) -> Column:
    """Compute a struct of ``fields`` per row. ``func`` receives a block's texts as bytes, then its ``extra_cols``."""
    _use_small_batches(SparkSession.active())
    schema = StructType.fromDDL(fields)
    arrow_schema = to_arrow_schema(schema)

    def apply(texts: pa.Array, *extras: pa.Array) -> pa.Array:
        results = (
            func(*(column[block].to_pylist() for column in (texts, *extras)))
            for block in split_into_blocks(texts)
        )
        structs = [
            pa.record_batch(columns, schema=arrow_schema).to_struct_array()
            for columns in results
        ]
        _release_memory()
        return pa.concat_arrays(structs)

    return arrow_udf(apply, schema)(to_utf8_bytes(text), *extra_cols)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    fields: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields mappings of column name to values."""
    _use_small_batches(df.sparkSession)
    schema = StructType.fromDDL(fields)
    arrow_schema = to_arrow_schema(schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from (
            pa.record_batch(columns, schema=arrow_schema) for columns in func(batches)
        )
        _release_memory()

    apply.__name__ = func.__name__
    return df.mapInArrow(apply, schema)


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing existing columns with the same names."""
    return df.withColumns(
        {name: struct[name] for name in df.select(struct).schema[0].dataType.names}
    )


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Deduplicate by ``doc_id``, keeping the row whose text sorts last. All rows with a null ID are kept.

    Only the IDs are shuffled, unless the set of duplicate IDs is too large to broadcast.
    """
    counts = docs.where(col("doc_id").isNotNull()).groupBy("doc_id").count()
    duplicate_ids = materialize(counts.where(col("count") > 1).select("doc_id"))
    if duplicate_ids.isEmpty():
        return docs
    duplicates = docs.join(duplicate_ids, "doc_id", "left_semi").select(
        F.struct("*").alias("row")
    )
    deduped = duplicates.groupBy("row.doc_id").agg(
        max_by("row", F.struct("row.text", to_json("row"))).alias("row")
    )
    return docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    ).unionByName(deduped.select("row.*"))


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open a scratch scope for a multi-step operator. Yield a function that materialises results in the outer scope.

    Shuffle files are deleted as soon as each step is materialised, so their peak disk usage is that of the largest
    step rather than the sum of all steps. Intermediate results are deleted when the context exits.
    """
    outer_context = copy_context()
    previous_setting = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        with scratch_scope():
            yield lambda df: outer_context.run(materialize, df)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, previous_setting)


def _use_small_batches(spark: SparkSession) -> None:
    """Limit the Arrow batch size unless already configured. The setting is not restored, as evaluation is lazy."""
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def _release_memory() -> None:
    """Release unused Arrow memory. Workers are reused across tasks and would otherwise retain their peak allocation."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()

"""Exact substring deduplication using a distributed suffix sort.

1. Sort a uniform sample of all suffixes to choose splitters that define equal-sized buckets. The sort key ends with
   the document id and position, so even a passage in a third of the corpus just fills more buckets, without skew.
2. Shuffle the suffixes to their buckets and sort each with multikey quicksort (see ``suffixes.py``). Equal substrings
   are then adjacent, and all are marked as duplicates except those in the document with the lowest id.
3. Compare the first and last substring of each bucket with those of the other buckets.

Suffixes are partitioned in two stages to avoid broadcasting all the splitters. A bounded subset divides the key space
into *ranges*, one per task. Each task then uses its range's splitters, which arrive in the same shuffle, to form
buckets that fit in memory. Ranges are processed in a few waves to bound the shuffle files that exist at any one time.
"""

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import groupby
from math import ceil
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    length,
    lit,
    pmod,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from tapeline.llm.arrays import find_equal_runs
from tapeline.llm.frames import (
    BLOCK_BYTES,
    map_batches,
    deduplicate_by_id,
    map_texts,
    iter_row_blocks,
    to_utf8_bytes,
    workspace,
)
from tapeline.llm.suffixes import (
    SuffixLayout,
    SuffixPartitioner,
    make_bundles,
    merge_spans,
    sort_bucket,
    suffix_keys,
)
from tapeline.operators.running import with_row_number
from tapeline.storage.scratch import materialize

SAMPLES_PER_BUCKET = 32
# Ranges have RANGE_BUCKETS buckets, or more if needed to keep a wave's broadcast splitters within MAX_WAVE_RANGES.
RANGE_BUCKETS, MAX_WAVE_RANGES = 4, 2**18
# Bundles are routed in batches of this size and shuffled as one row per destination.
MAX_BUNDLES_PER_BATCH = 2**15

PAYLOAD_SCHEMA = "part long, content binary"
SPANS_SCHEMA = "array<struct<start long, end long>>"


def find_duplicate_spans(
    docs: DataFrame,
    *,
    min_length: int = 50,
    bucket_suffixes: int = 2**20,
    waves: int = 3,
) -> DataFrame:
    """Find the bytes covered by substrings of ``min_length`` UTF-8 bytes that also occur in a document with a lower id.

    Returns ``doc_id`` and ``spans`` (sorted, maximal byte ranges) for documents with duplicates. Substrings never cross
    document boundaries, and repeats within one document do not count. Ids must be unique; null ids are skipped.
    ``bucket_suffixes`` controls task memory, and ``waves`` trades extra scans for less disk. Neither affects the result.
    """
    if not 8 <= min_length <= 4096:
        raise ValueError("min_length must be from 8 to 4096 bytes")
    layout = SuffixLayout(min_length)
    spark = docs.sparkSession
    texts = docs.select(
        col("doc_id").cast("long"), to_utf8_bytes("text").alias("text")
    ).dropna()
    with workspace(spark) as persist_result:
        splitters = materialize(_sample_splitters(texts, layout, bucket_suffixes))
        n_buckets = splitters.count()
        buckets_per_range = max(
            RANGE_BUCKETS, ceil(n_buckets / (waves * MAX_WAVE_RANGES))
        )
        buckets_per_wave = buckets_per_range * ceil(
            n_buckets / (waves * buckets_per_range)
        )
        sorted_waves = []
        for first_bucket in range(0, n_buckets, buckets_per_wave):
            wave = range(
                first_bucket,
                min(first_bucket + buckets_per_wave, n_buckets),
                buckets_per_range,
            )
            sorted_waves.append(
                materialize(
                    _sort_buckets(
                        _partition_suffixes(texts, splitters, layout, wave), layout
                    )
                )
            )
        candidates = reduce(DataFrame.union, sorted_waves)
        duplicates = (
            candidates.filter(col("edge").isNull())
            .select("doc_id", "span")
            .union(_find_cross_bucket_duplicates(candidates))
        )
        return persist_result(
            duplicates.groupBy("doc_id").agg(
                _merge_packed_spans(collect_list("span")).alias("spans")
            )
        )


def strip_duplicate_spans(docs: DataFrame, **options) -> DataFrame:
    """Strip the spans found by :func:`find_duplicate_spans`, nesting each original row in ``doc`` to avoid name clashes.

    Also returns ``n_bytes``, the removed ``spans``, their total size ``n_removed``, the exact remainder ``kept_bytes``,
    and ``kept_text``, which omits any character split by a span boundary. Null text is treated as empty.
    For duplicate ids, only the row whose text sorts last is returned. Nothing is removed from rows with a null id.
    """
    docs = deduplicate_by_id(docs)
    with_spans = docs.select("doc_id", struct("*").alias("doc")).join(
        find_duplicate_spans(docs, **options), "doc_id", "left"
    )
    spans = coalesce("spans", array().cast(SPANS_SCHEMA))
    text = col("doc.text")

    def build_stripped_column(dtype: str, join_segments) -> Column:
        def strip_spans(texts, span_lists):
            return {
                "rest": [
                    join_segments(_segments_outside_spans(raw, doc_spans))
                    for raw, doc_spans in zip(texts, span_lists)
                ]
            }

        # Avoid the Python round trip for texts with nothing to remove.
        has_spans = col("spans").isNotNull()
        stripped = map_texts(
            strip_spans, f"rest {dtype}", when(has_spans, text), spans
        )["rest"]
        return when(has_spans, stripped).otherwise(to_utf8_bytes(text).cast(dtype))

    return with_spans.select(
        "doc",
        length(to_utf8_bytes(text)).cast("long").alias("n_bytes"),
        aggregate(
            spans,
            lit(0).cast("long"),
            lambda acc, span: acc + span["end"] - span["start"],
        ).alias("n_removed"),
        spans.alias("spans"),
        build_stripped_column("binary", b"".join).alias("kept_bytes"),
        build_stripped_column(
            "string",
            lambda parts: "".join(part.decode(errors="ignore") for part in parts),
        ).alias("kept_text"),
    )


def remove_duplicate_passages(docs: DataFrame, **options) -> DataFrame:
    """Rewrite texts with :func:`strip_duplicate_spans` and drop fully duplicated documents. Null texts stay null."""
    stripped = strip_duplicate_spans(docs, **options).filter(
        (col("n_removed") == 0) | (col("n_removed") < col("n_bytes"))
    )
    text = when(col("doc.text").isNotNull(), col("kept_text"))
    return stripped.select(col("doc").withField("text", text).alias("doc")).select(
        "doc.*"
    )


def _sample_splitters(
    texts: DataFrame, layout: SuffixLayout, bucket_suffixes: int
) -> DataFrame:
    """Return the lower-bound ``key`` of each ``bucket``, chosen from a uniform sample of the suffixes."""
    stride = max(1, bucket_suffixes // SAMPLES_PER_BUCKET)
    first_offset = pmod(xxhash64("doc_id"), lit(stride)).cast("int")
    last_offset = length("text") - layout.length
    sampled = texts.filter(first_offset <= last_offset).withColumn(
        "start", explode(sequence(first_offset, last_offset, lit(stride)))
    )

    def build_sample_keys(batches):
        for block in iter_row_blocks(batches):
            bundles = make_bundles(
                layout, block["doc_id"], block["start"], block["text"], layout.extremes
            )
            yield {
                "key": [
                    key.ljust(layout.key.itemsize, b"\0")
                    for key in suffix_keys(layout, bundles).tolist()
                ]
            }

    prefixes = sampled.withColumn(
        "text", substring("text", col("start") + 1, layout.length)
    )
    ranked = with_row_number(
        materialize(map_batches(prefixes, build_sample_keys, "key binary")),
        "rank",
        keys=[],
        order=["key"],
    )
    bucket = expr(f"rank div {SAMPLES_PER_BUCKET}").alias("bucket")
    min_splitter = texts.sparkSession.range(1).select("id", lit(layout.extremes[0]))
    return (
        ranked.filter(col("rank") % SAMPLES_PER_BUCKET == 0)
        .select(bucket, "key")
        .union(min_splitter)
    )


def _partition_suffixes(
    texts: DataFrame, splitters: DataFrame, layout: SuffixLayout, wave: range
) -> DataFrame:
    """Partition a wave's suffixes into per-bucket payloads. ``wave`` holds the first bucket id of each range."""
    bucket = col("bucket")
    key_dtype = f"S{layout.key.itemsize}"
    range_splitters = splitters.filter(
        bucket.between(wave.start, wave.stop) & (bucket % wave.step == 0)
    )
    keys = [
        *range_splitters.toArrow().sort_by("bucket")["key"].to_pylist(),
        layout.extremes[1],
    ][: len(wave) + 1]
    bounds = texts.sparkSession.sparkContext.broadcast(np.array(keys, key_dtype))

    def route_to_ranges(batches):
        buffers = (
            make_bundles(layout, *block, bounds.value[[0, -1]]).tobytes()
            for block in _iter_overlapping_chunks(batches, layout)
        )
        yield from _pack_payloads(SuffixPartitioner(layout, bounds.value), buffers, 0)

    def route_to_buckets(batches):
        for part, buffers in _unpack_payloads(batches):
            if part % 2 == 0:
                partitioner = SuffixPartitioner(
                    layout,
                    np.sort(
                        np.frombuffer(
                            b"".join([*buffers, layout.extremes[1]]), key_dtype
                        )
                    ),
                )
            else:
                yield from _pack_payloads(partitioner, buffers, wave[part // 2])

    # Give a range's splitters an even part number and its suffixes the next odd one, so the splitters sort first.
    range_id = expr(f"(bucket - {wave.start}) div {wave.step}")
    bucket_splitters = splitters.filter(
        bucket.between(wave.start, wave.stop - 1)
    ).select(2 * range_id, "key")
    payloads = (
        map_batches(texts, route_to_ranges, PAYLOAD_SCHEMA)
        .withColumn("part", 2 * col("part") + 1)
        .union(bucket_splitters)
    )
    partitioned = payloads.repartitionById(
        len(wave), expr("int(part div 2)")
    ).sortWithinPartitions("part")
    return map_batches(partitioned, route_to_buckets, PAYLOAD_SCHEMA)


def _iter_overlapping_chunks(
    batches: Iterable[pa.RecordBatch], layout: SuffixLayout
) -> Iterator[tuple[list, list, list]]:
    """Yield blocks of ids, offsets and texts. Long texts are split into chunks overlapping by ``layout.length - 1`` bytes."""
    for block in iter_row_blocks(batches):
        doc_ids, texts = block["doc_id"], block["text"]
        if len(texts) > 1:
            yield doc_ids, [0] * len(texts), texts
        else:
            for start in range(0, len(texts[0]), BLOCK_BYTES):
                yield doc_ids, [start], [
                    texts[0][start : start + BLOCK_BYTES + layout.length - 1]
                ]


def _pack_payloads(
    partitioner: SuffixPartitioner, contents: Iterable[bytes], first_part: int
) -> Iterator[dict]:
    """Partition serialized bundles in bounded batches, packing each batch into one row per destination."""
    bundle_dtype, buffer = partitioner.layout.bundle, bytearray()

    def flush(n_bytes: int) -> dict:
        parts, records = partitioner.route(
            np.frombuffer(buffer[:n_bytes], bundle_dtype)
        )
        del buffer[:n_bytes]
        run_starts, _ = find_equal_runs(parts)
        offsets = (np.append(run_starts, len(parts)) * bundle_dtype.itemsize).astype(
            np.int32
        )
        content = pa.Array.from_buffers(
            pa.binary(),
            len(run_starts),
            [None, pa.py_buffer(offsets), pa.py_buffer(records)],
        )
        return {"part": first_part + parts[run_starts], "content": content}

    for content in contents:
        buffer += content
        while len(buffer) >= MAX_BUNDLES_PER_BATCH * bundle_dtype.itemsize:
            yield flush(MAX_BUNDLES_PER_BATCH * bundle_dtype.itemsize)
    if buffer:
        yield flush(len(buffer))


def _unpack_payloads(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator[pa.Buffer]]]:
    """Group sorted payloads into ``(part, buffers)`` pairs. A part's adjacent rows in a batch form a single buffer."""

    def iter_runs() -> Iterator[tuple[int, pa.Buffer]]:
        for batch in batches:
            contents = batch["content"].cast(pa.large_binary())
            parts = batch["part"].to_numpy()
            _, offsets, data = contents.buffers()
            offsets = np.frombuffer(offsets, np.int64)[contents.offset :]
            for start, count in zip(*find_equal_runs(parts)):
                yield parts[start], data[offsets[start] : offsets[start + count]]

    return (
        (part, map(itemgetter(1), runs))
        for part, runs in groupby(iter_runs(), itemgetter(0))
    )


def _sort_buckets(payloads: DataFrame, layout: SuffixLayout) -> DataFrame:
    """Sort each bucket and return its duplicate spans and boundary (``edge``) spans, each packed into one long."""

    def sort_suffixes(batches):
        for _, buffers in _unpack_payloads(batches):
            for edge, (doc_ids, starts, ends) in sort_bucket(
                layout, np.frombuffer(b"".join(buffers), layout.bundle)
            ):
                yield {
                    "doc_id": doc_ids,
                    "span": starts << 32 | ends,
                    "edge": [edge] * len(doc_ids),
                }

    return map_batches(
        payloads.sortWithinPartitions("part"),
        sort_suffixes,
        "doc_id long, span long, edge binary",
    )


def _find_cross_bucket_duplicates(candidates: DataFrame) -> DataFrame:
    """Return the bucket-boundary spans whose substring also occurs in another bucket with a lower document id."""
    boundary_spans = candidates.filter(col("edge").isNotNull())
    min_doc_ids = boundary_spans.groupBy("edge").agg(F.min("doc_id").alias("least"))
    return (
        boundary_spans.join(min_doc_ids, "edge")
        .filter(col("doc_id") > col("least"))
        .select("doc_id", "span")
    )


def _merge_packed_spans(packed_spans: Column) -> Column:
    def merge(span_lists: pa.Array) -> pa.Array:
        packed = span_lists.flatten().to_numpy()
        row_indices, starts, ends = merge_spans(
            span_lists.value_parent_indices().to_numpy(),
            packed >> 32,
            packed & 0xFFFFFFFF,
        )
        offsets = np.searchsorted(row_indices, np.arange(len(span_lists) + 1)).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays([starts, ends], ["start", "end"])
        )

    return arrow_udf(merge, SPANS_SCHEMA)(packed_spans)


def _segments_outside_spans(raw: bytes, spans: list[dict]) -> list[bytes]:
    boundaries = [
        0,
        *(offset for span in spans for offset in (span["start"], span["end"])),
        len(raw),
    ]
    return [raw[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])]

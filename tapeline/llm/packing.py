"""Sequence packing by power-of-two decomposition, with no padding and no sequences that cross document boundaries.

Each document is split into as many full-length chunks as possible, and the remainder by the binary representation of
its length. Each chunk is one sequence. Sequences are bucketed by length, and equal-sized batches are drawn from each
bucket. See Pouransari et al., "Dataset Decomposition", 2024.
"""

from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from tapeline.llm.frames import map_batches, iter_row_blocks, to_utf8_bytes, workspace
from tapeline.llm.tokens import ID_BYTES, Encoder, is_wordwise, pack_ids
from tapeline.operators.running import with_row_number
from tapeline.storage.scratch import materialize

CHUNK_FIELDS = {
    "doc_id": "long",
    "start": "long",
    "length": "long",
    "doc_tokens": "long",
    "ids": "binary",
}


def power_of_two_lengths(n_tokens: int, max_length: int) -> list[int]:
    """Return the fewest powers of two, each at most ``max_length``, that sum to ``n_tokens``, in descending order."""
    n_full, remainder = divmod(n_tokens, max_length)
    return [max_length] * n_full + [
        1 << bit
        for bit in reversed(range(remainder.bit_length()))
        if remainder >> bit & 1
    ]


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_file: str, *, end_id: int, max_length: int = 2048
) -> DataFrame:
    """Tokenize each full text, append ``end_id``, and split the token ids into chunks without a shuffle.

    Each chunk has a ``doc_id``, a token offset (``start``), a ``length``, the document's token count (``doc_tokens``)
    and its ``ids`` as little-endian unsigned 32-bit integers. A null or empty text yields only the end id. Rows with
    null or duplicate ids are processed too; other columns are ignored. The tokenizer file is read on the driver and
    broadcast.
    """
    if max_length < 1 or max_length & (max_length - 1):
        raise ValueError(f"max_length must be a power of two, not {max_length}")
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    wordwise = is_wordwise(tokenizer_json)

    def split_into_chunks(batches):
        encoder = Encoder(broadcast_tokenizer.value, wordwise)
        for block in iter_row_blocks(batches, 2**20):
            chunks = []
            for doc_id, ids in zip(block["doc_id"], encoder.encode(block["text"])):
                ids += pack_ids([end_id])
                start, n_tokens = 0, len(ids) // ID_BYTES
                for length in power_of_two_lengths(n_tokens, max_length):
                    chunks.append(
                        (
                            doc_id,
                            start,
                            length,
                            n_tokens,
                            ids[ID_BYTES * start : ID_BYTES * (start + length)],
                        )
                    )
                    start += length
            yield dict(zip(CHUNK_FIELDS, zip(*chunks)))

    texts = docs.select(col("doc_id").cast("long"), to_utf8_bytes("text").alias("text"))
    return map_batches(
        texts,
        split_into_chunks,
        ", ".join(f"{name} {dtype}" for name, dtype in CHUNK_FIELDS.items()),
    )


def bucket_chunks(chunks: DataFrame, *, batch_tokens: int = 2**19) -> DataFrame:
    """Bucket the chunks from :func:`tokenize_and_chunk` by length, one sequence per chunk, adding these columns.

    - ``sequence_id`` is contiguous from 0, ordered by ascending length and then by a hash of ``doc_id`` and ``start``
      to interleave the documents. ``offset``, the chunk's position in its sequence, is always 0.
    - ``batch`` indexes the batches of ``batch_tokens`` tokens in each bucket. Only a bucket's last one may be partial.

    Row numbers are computed without the token ids, which are shuffled only once, in the final join.
    """
    tagged = materialize(
        chunks.select(
            struct("*").alias("piece"), monotonically_increasing_id().alias("tag")
        )
    )
    with workspace(chunks.sparkSession) as persist_result:
        metadata = tagged.select("tag", "piece.length", "piece.doc_id", "piece.start")
        sort_keys = metadata.select(
            "tag", "length", xxhash64("doc_id", "start").alias("draw"), "doc_id"
        )
        numbered = materialize(
            with_row_number(
                sort_keys, "number", keys=[], order=["length", "draw", "doc_id", "tag"]
            )
        )
        # Small enough to broadcast: one row per power of two.
        bucket_starts = broadcast(
            numbered.groupBy("length").agg(F.min("number").alias("first"))
        )
        batch = expr(f"(number - first) * length div {batch_tokens:d}").alias("batch")
        assignments = persist_result(
            numbered.join(bucket_starts, "length").select("tag", "number", batch)
        )
    sequence = (
        col("piece")
        .withField("sequence_id", col("number") - 1)
        .withField("offset", lit(0).cast("long"))
    )
    return (
        tagged.join(assignments, "tag")
        .select(sequence.withField("batch", col("batch")).alias("row"))
        .select("row.*")
    )

"""Predefined queries that run the corpus operators over full tables in a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, lit, sha2, size, to_json

from tapeline.llm.contamination import find_contamination
from tapeline.llm.frames import to_utf8_bytes
from tapeline.llm.language import fit_language_model, identify_languages
from tapeline.llm.near_duplicates import SimilarityConfig, near_duplicate_components
from tapeline.llm.packing import bucket_chunks, tokenize_and_chunk
from tapeline.llm.passages import strip_duplicate_spans
from tapeline.llm.repetition import COUNT_COLUMNS, measure_repetition
from tapeline.llm.sharding import assign_shards
from tapeline.llm.toxicity import fit_lexicon, score_toxicity
from tapeline.llm.urls import (
    ALLOW,
    BLOCK,
    UrlRule,
    host_reputation,
    classify_urls,
    mentions_spam,
)

TOKENIZER_FILE, END_ID = "word_bpe_49k.json", 1
SEQUENCE_COLUMNS = [
    "doc_id",
    "start",
    "length",
    "ids_crc32",
    "doc_tokens",
    "sequence_id",
    "offset",
    "batch",
]

URL_RULES = [
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
]


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def in_fold(fold: int, n_folds: int) -> Column:
    """Check fold membership using the CRC-32 of the document id as a string. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % n_folds).eqNullSafe(
        fold
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. The third of documents marked ``held_out`` is excluded from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(1, 3)
    predictions = identify_languages(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's overlap with the benchmark, including the matched items and spans."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs.select("doc_id", "text"), benchmark).select(
        "doc.doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        to_json("spans").alias("spans"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates using four-word shingles and flag the document to keep in each cluster."""
    return near_duplicate_components(
        read_corpus_table(spark, data_dir, "documents"), SimilarityConfig(words=4)
    )


def repetition_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's repetition metrics and whether it passes the quality filters."""
    metrics = measure_repetition(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    share_cols = [name for name in metrics.columns if name.endswith("_share")]
    return metrics.select("doc_id", *COUNT_COLUMNS, "base_failed", "kept", *share_cols)


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. The lexicon is fitted without the labels of the quarter marked ``held_out``."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = in_fold(2, 4)
    scored = score_toxicity(docs, fit_lexicon(docs, labels.filter(~held_out)))
    terms = array_join("terms", ",").alias("terms")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", terms
    )


def balanced_shards(
    spark: SparkSession, data_dir: str, n_shards: int = 16
) -> DataFrame:
    """Assign documents to shards of roughly equal byte size, co-locating identical texts.

    Shard boundaries change with the shard count, so ``grown_shard`` is always null.
    """
    checksum = crc32(to_utf8_bytes("text")).alias("text_crc32")
    assignments = assign_shards(
        read_corpus_table(spark, data_dir, "documents"),
        n_shards,
        carry=["doc_id", checksum],
    )
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return assignments.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def build_token_chunks(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return token chunks with the CRC-32 of their ids. ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` env var."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return tokenize_and_chunk(docs, tokenizer_file, end_id=END_ID).withColumn(
        "ids_crc32", crc32("ids")
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return training sequences of power-of-two length for all documents, with checksums in place of token ids."""
    chunks = build_token_chunks(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    )
    return bucket_chunks(chunks.drop("ids")).select(*SEQUENCE_COLUMNS)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip 50-byte substrings seen in earlier documents, and report removal counts and a digest of each remainder."""
    return strip_duplicate_spans(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc.doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the URL rules, falling back to its host's spam rate."""
    pages = read_corpus_table(spark, data_dir, "pages")
    reputation = host_reputation(pages, mentions_spam(col("html")))
    return classify_urls(pages.select("page_id", "url"), reputation, URL_RULES).drop(
        "url"
    )

"""Five-stage pipeline that converts raw documents into training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir`` is the input
table directory. All stages but the last preserve their input columns, regardless of name. Empty input gives empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tapeline.llm.contamination import drop_contaminated
from tapeline.llm.frames import workspace
from tapeline.llm.language import fit_language_model, filter_by_language
from tapeline.llm.near_duplicates import drop_near_duplicates
from tapeline.llm.packing import bucket_chunks
from tapeline.llm.passages import remove_duplicate_passages
from tapeline.llm.queries import SEQUENCE_COLUMNS, read_corpus_table, build_token_chunks


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language classifier on ``lang`` and drop texts that are null, have no letters or match no language clearly.

    The ``lang`` label is optional. If no document is labeled, only texts without letters are dropped.
    """
    return filter_by_language(docs, fit_language_model(docs))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates (80% five-word shingle overlap), keeping the lowest id per group and one row per id.

    Rows with no id or no words are retained.
    """
    return drop_near_duplicates(docs)


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of at least 50 bytes that also occur in a document with a lower id, and recompute ``n_chars``.

    Documents left empty are dropped. Rows with no id or no text are retained, and duplicate ids are reduced to one row.
    """
    deduplicated = remove_duplicate_passages(docs)
    if "n_chars" not in docs.columns:
        return deduplicated
    return deduplicated.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words come from benchmark items. Null and empty texts are retained."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per training sequence with its token ``ids``. A null or empty text yields only the end token."""
    return bucket_chunks(build_token_chunks(docs)).select(*SEQUENCE_COLUMNS, "ids")


STAGES = [
    ("language_id", filter_languages),
    ("near_dedup", deduplicate_documents),
    ("suffix_array_dedup", deduplicate_passages),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with workspace(spark) as materialize:
            docs = materialize(stage(spark, docs, sf_dir))
    return docs

"""Language identification: multinomial naive Bayes over hashed character n-grams.

Training pre-aggregates the n-gram counts of labelled texts within each task, so only counts are shuffled. The model is
a matrix of log-probabilities with one row per language and one column per hash bucket. A block of texts is scored by
multiplying its sparse count matrix with the broadcast model, which requires no shuffle.
"""

from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tapeline.llm.arrays import find_equal_runs
from tapeline.llm.frames import (
    map_batches,
    map_texts,
    iter_row_blocks,
    to_utf8_bytes,
    with_struct_fields,
)

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 3

# A text's index within its block and a bucket index are packed into 32 bits. An extra column counts texts for the prior.
BUCKET_BITS = 17
PRIOR_COLUMN = 2**BUCKET_BITS

# ASCII digits and punctuation carry little language information, so they are treated as word separators.
LETTERS_ONLY_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)


class LanguageModel(NamedTuple):
    """Sorted language labels and a matrix row for each: per-bucket log-probabilities followed by the log prior."""

    languages: list[str]
    log_probabilities: np.ndarray


def fit_language_model(
    docs: DataFrame, *, smoothing: float = 0.1, max_languages: int = 256
) -> LanguageModel:
    """Train on the full ``text`` of every row with a non-null ``lang`` and at least one letter, including duplicates.

    The matrix takes half a megabyte per language and is broadcast, so more than ``max_languages`` labels raise a
    ``ValueError``. With no training examples, the model is empty.
    """
    labelled = docs.select(
        col("lang").cast("string"), to_utf8_bytes("text").alias("text")
    ).filter(col("lang").isNotNull())
    if (label_count := labelled.select("lang").distinct().count()) > max_languages:
        raise ValueError(
            f"{label_count} language labels are more than max_languages={max_languages}"
        )

    def count_ngrams(batches):
        totals = defaultdict(lambda: np.zeros(PRIOR_COLUMN + 1, np.int64))
        for block in iter_row_blocks(batches):
            row_offsets, columns, counts = _count_matrix(
                texts := _normalize_texts(block["text"])
            )
            for row, language in enumerate(block["lang"]):
                if texts[row]:
                    entries = slice(row_offsets[row], row_offsets[row + 1])
                    totals[language][columns[entries]] += counts[entries]
        for language, total in totals.items():
            seen_buckets = np.flatnonzero(total)
            yield {
                "lang": [language] * len(seen_buckets),
                "bucket": seen_buckets,
                "count": total[seen_buckets],
            }

    partial_counts = map_batches(
        labelled, count_ngrams, "lang string, bucket long, count long"
    )
    total_counts = (
        partial_counts.groupBy("lang", "bucket")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    languages, rows = np.unique(total_counts["lang"].to_numpy(), return_inverse=True)
    counts = np.zeros((len(languages), PRIOR_COLUMN + 1))
    counts[rows, total_counts["bucket"].to_numpy()] = total_counts["count"].to_numpy()
    return LanguageModel(languages.tolist(), _log_probabilities(counts, smoothing))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the most likely language of each full text, and a confidence ``score`` from 0 to 1.

    The score is that language's posterior probability times the fraction of the text's n-grams seen in training,
    so a text in an unknown script scores low even though some language always ranks first.

    Texts that are null or have no letters get ``und`` and 0, as do all texts if the model is empty. Ties go to the
    first language in sorted order. Rows are scored independently, and existing ``lang_pred`` and ``score`` columns
    are replaced.
    """
    return with_struct_fields(docs, _predict_language(docs, model))


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    *,
    languages: Sequence[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Keep rows classified as one of ``languages`` (default: any in the model) with a score of at least ``min_score``.

    Rows are returned unchanged. With an empty model, only texts without letters are dropped.
    """
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    prediction = _predict_language(docs, model)
    allowed_languages = model.languages if languages is None else list(languages)
    return docs.filter(
        prediction["lang_pred"].isin(allowed_languages)
        & (prediction["score"] >= min_score)
    )


def _predict_language(docs: DataFrame, model: LanguageModel) -> Column:
    matrix = docs.sparkSession.sparkContext.broadcast(model.log_probabilities)
    labels = np.array([*model.languages, UNDETERMINED], object)

    def predict(raw_texts):
        texts = _normalize_texts(raw_texts)
        if len(labels) == 1:
            return {
                "lang_pred": [UNDETERMINED] * len(texts),
                "score": np.zeros(len(texts)),
            }
        row_offsets, columns, counts = _count_matrix(texts)
        # Each character is counted once per n-gram length, so scale the counts to avoid an overconfident posterior.
        weights = np.where(columns == PRIOR_COLUMN, 1.0, counts / MAX_NGRAM_LENGTH)
        log_joint = np.array(
            [
                np.add.reduceat(row.take(columns) * weights, row_offsets[:-1])
                for row in matrix.value
            ]
        )
        row_totals = np.add.reduceat(counts, row_offsets[:-1])
        coverage = (
            np.add.reduceat(
                counts * (matrix.value[0].take(columns) < 0), row_offsets[:-1]
            )
            / row_totals
        )
        has_letters = np.array([bool(text) for text in texts])
        return {
            "lang_pred": labels[np.where(has_letters, log_joint.argmax(axis=0), -1)],
            "score": has_letters
            * coverage
            / np.exp(log_joint - log_joint.max(axis=0)).sum(axis=0),
        }

    return map_texts(predict, "lang_pred string, score double", "text")


def _normalize_texts(raw_texts: list[bytes]) -> list[str]:
    """Normalise texts to lower-case words surrounded by single spaces. Texts without letters become empty strings."""
    texts = (
        b" ".join(raw.translate(LETTERS_ONLY_TABLE).split())
        .decode(errors="replace")
        .lower()
        for raw in raw_texts
    )
    return [f" {text} " if any(map(str.isalpha, text)) else "" for text in texts]


def _count_matrix(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the texts' n-gram counts in CSR format: row offsets, column indices and counts. No row is empty."""
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    row_keys = np.arange(len(texts) + 1, dtype=np.uint32) << (BUCKET_BITS + 1)
    char_row_keys = np.repeat(row_keys[:-1], [len(text) for text in texts])
    cell_keys = [row_keys[:-1] | PRIOR_COLUMN]
    hashes = np.zeros(len(code_points) + 1, np.uint32)
    for offset in range(MAX_NGRAM_LENGTH):
        hashes = (hashes[:-1] + code_points[offset:]) * np.uint32(0x9E3779B1)
        in_same_text = char_row_keys[offset:] == char_row_keys[: len(hashes)]
        cell_keys.append(
            (char_row_keys[offset:] | hashes >> (32 - BUCKET_BITS))[in_same_text]
        )
    cell_keys = np.sort(np.concatenate(cell_keys))
    starts, counts = find_equal_runs(cell_keys)
    cell_keys = cell_keys[starts]
    return (
        np.searchsorted(cell_keys, row_keys),
        (cell_keys & (2 * PRIOR_COLUMN - 1)).astype(np.intp),
        counts,
    )


def _log_probabilities(counts: np.ndarray, smoothing: float) -> np.ndarray:
    """Compute smoothed log-probabilities and log priors. Unseen buckets stay at zero so they favour no language."""
    log_probs = np.zeros(counts.shape, np.float32)
    seen_buckets = np.flatnonzero(counts[:, :PRIOR_COLUMN].any(axis=0))
    smoothed = counts[:, seen_buckets] + smoothing
    log_probs[:, seen_buckets] = np.log(smoothed / smoothed.sum(axis=1, keepdims=True))
    log_probs[:, PRIOR_COLUMN] = np.log(
        counts[:, PRIOR_COLUMN] / counts[:, PRIOR_COLUMN].sum()
    )
    return log_probs

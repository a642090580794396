"""Repetition quality filters: the fraction of a text covered by duplicate word n-grams and duplicate lines.

Word hashes are combined into n-gram hashes of increasing length with a rolling hash. An n-gram can only repeat if its
prefix does, so after the first length only the repeated positions remain candidates. No shuffle is required.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame

from tapeline.llm.arrays import (
    GOLDEN_GAMMA,
    TextBlock,
    sizes_to_offsets,
    byte_lookup_table,
    character_offsets,
    spans_to_mask,
    mix64,
    ragged_indices,
)
from tapeline.llm.frames import map_texts, with_struct_fields

IS_SYMBOL = byte_lookup_table(b"#*$%&|<>")
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


class RepetitionRules(NamedTuple):
    """Thresholds for dropping a text. Share limits are from Rae et al., "Scaling Language Models", 2021, table A1."""

    min_words: int = 10
    window: int = 5
    max_repeat_percent: int = 20
    max_line_share: float = 0.20
    max_gram_shares: Sequence[tuple[int, float]] = (
        (5, 0.15),
        (6, 0.14),
        (7, 0.13),
        (8, 0.12),
        (9, 0.11),
        (10, 0.10),
    )


def measure_repetition(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Add repetition metrics, replacing existing columns of the same names. Words are split on ASCII whitespace.

    - ``n_words``; ``word_chars``, the number of code points in words; ``n_symbols``, the count of ``#*$%&|<>``.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words covered by any occurrence of a repeated n-gram of length ``window``.
    - ``dup_line_share``, and ``dup_<n>gram_share`` for each length: the fraction of ``word_chars`` in lines or
      n-grams that occurred earlier. Characters in overlapping duplicates are counted once.
    - ``base_failed``: too few words, or too many repeated words. ``kept``: passes the base check and all share limits.

    A null or empty text gets zero for every metric and fails the length check. Each row is evaluated independently.
    """
    return with_struct_fields(docs, _repetition_metrics(rules))


def drop_repetitive(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Return the rows that :func:`measure_repetition` marks as ``kept``, without adding columns."""
    return docs.where(_repetition_metrics(rules)["kept"])


def _share_limits(rules: RepetitionRules) -> dict[str, float]:
    return {"dup_line_share": rules.max_line_share} | {
        f"dup_{n}gram_share": limit for n, limit in rules.max_gram_shares
    }


def _repetition_metrics(rules: RepetitionRules) -> Column:
    fields = [f"{name} long" for name in COUNT_COLUMNS] + [
        f"{name} double" for name in _share_limits(rules)
    ]
    return map_texts(
        partial(_measure_block, rules),
        ", ".join([*fields, "base_failed boolean, kept boolean"]),
        "text",
    )


def _measure_block(rules: RepetitionRules, texts: list[bytes]) -> dict[str, np.ndarray]:
    block = TextBlock(texts)
    starts, ends, word_bounds = block.words()
    word_lengths = character_offsets(block.data, ends) - character_offsets(
        block.data, starts
    )

    def sum_per_text(per_word: np.ndarray) -> np.ndarray:
        return np.diff(sizes_to_offsets(per_word)[word_bounds])

    def char_share(first_words: np.ndarray, end_words: np.ndarray) -> np.ndarray:
        return sum_per_text(
            word_lengths * spans_to_mask(first_words, end_words, len(word_lengths))
        ) / np.maximum(metrics["word_chars"], 1)

    metrics = {
        "n_words": np.diff(word_bounds),
        "word_chars": sum_per_text(word_lengths),
    }
    metrics["n_symbols"] = np.diff(
        np.searchsorted(np.flatnonzero(IS_SYMBOL.take(block.data)), block.bounds)
    )

    first_words, end_words = _find_repeated_lines(block, starts)
    metrics["n_dup_lines"] = np.diff(np.searchsorted(first_words, word_bounds))
    metrics["dup_line_share"] = char_share(first_words, end_words)

    ngram_sizes = {n for n, _ in rules.max_gram_shares}
    for n, positions, is_duplicate in _find_repeated_ngrams(
        block.hashes(starts, ends), word_bounds, ngram_sizes | {rules.window}
    ):
        if n == rules.window:
            metrics["n_repeat_words"] = sum_per_text(
                spans_to_mask(positions, positions + n, len(word_lengths))
            )
        if n in ngram_sizes:
            metrics[f"dup_{n}gram_share"] = char_share(
                positions[is_duplicate], positions[is_duplicate] + n
            )

    too_repetitive = (
        100 * metrics["n_repeat_words"] > rules.max_repeat_percent * metrics["n_words"]
    )
    failed = (metrics["n_words"] < rules.min_words) | too_repetitive
    within_limits = np.all(
        [metrics[name] <= limit for name, limit in _share_limits(rules).items()], axis=0
    )
    return metrics | {"base_failed": failed, "kept": ~failed & within_limits}


def _find_repeated_lines(
    block: TextBlock, word_starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index ranges of lines that duplicate an earlier line in the same text."""
    line_bounds = np.concatenate([[0], np.flatnonzero(block.data == ord("\n")) + 1])
    word_bounds = np.searchsorted(word_starts, line_bounds)
    lines = np.flatnonzero(np.diff(word_bounds))
    text_ids = np.searchsorted(block.bounds, line_bounds[lines], "right")
    duplicates = lines[
        pd.Index(
            block.hashes(line_bounds[lines], line_bounds[lines + 1]) + mix64(text_ids)
        ).duplicated()
    ]
    return word_bounds[duplicates], word_bounds[duplicates + 1]


def _find_repeated_ngrams(
    word_hashes: np.ndarray, word_bounds: np.ndarray, ngram_sizes: set[int]
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each size, the start positions of n-grams repeated within a text, and a mask of non-first occurrences."""
    text_ids, _ = ragged_indices(np.diff(word_bounds))
    positions = np.arange(len(word_hashes))
    hashes = mix64(text_ids + 1)
    text_ends = word_bounds[text_ids + 1]
    for n in range(1, max(ngram_sizes) + 1):
        hashes = hashes * GOLDEN_GAMMA + word_hashes.take(
            positions + n - 1, mode="clip"
        )
        if n in ngram_sizes:
            in_bounds = np.flatnonzero(positions + n <= text_ends[positions])
            repeated = in_bounds[pd.Index(hashes[in_bounds]).duplicated(keep=False)]
            positions = positions[repeated]
            hashes = hashes[repeated]
            yield n, positions, pd.Index(hashes).duplicated()

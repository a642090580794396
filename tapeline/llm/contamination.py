"""Benchmark decontamination using an Aho-Corasick automaton over the word n-grams of all benchmark items.

Items and documents share the same normalisation: A-Z is lower-cased, and a word is a run of ASCII letters, digits and
non-ASCII characters. Each text is scanned once, and its matches are mapped back to offsets in the original text. No
shuffle is required.
"""

from collections.abc import Iterator, Sequence

import ahocorasick
import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, concat_ws, struct

from tapeline.llm.arrays import character_offsets, spans_to_mask, find_true_runs
from tapeline.llm.frames import map_texts, to_utf8_bytes
from tapeline.storage.scratch import materialize

SPACE = ord(" ")
BYTE_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else SPACE for byte in range(256)
).lower()

SPANS_SCHEMA = "array<struct<first_word long, end_word long, start long, end long>>"
MATCHES_SCHEMA = (
    f"n_words long, n_hit long, spans {SPANS_SCHEMA}, item_ids array<string>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    fields: Sequence[str] = ("text",),
    window: int = 13,
    min_percent: int = 5,
    automaton_bytes: int = 2**22,
) -> DataFrame:
    """Compute benchmark overlap for each row of ``docs``, nesting the row in a ``doc`` struct to avoid name collisions.

    An item is a row of ``benchmark``: an ``item_id`` and its concatenated ``fields``, such as a question and its
    answer. Items are split into n-grams of ``window`` words; a shorter item with any words forms a single n-gram.

    - ``n_words``, ``n_hit``: the number of words in total and within a matching n-gram. Null text has no words.
    - ``spans``: the maximal runs of matched words, as zero-based, end-exclusive word indices and character offsets.
    - ``item_ids``: the IDs of items with a matching n-gram, as distinct sorted strings. Items with a null ID are
      matched but not listed.
    - ``contaminated``: whether at least one word, and at least ``min_percent`` percent of all words, matched.

    The automaton is broadcast, so it is finalised once it holds ``automaton_bytes`` of n-grams. A larger benchmark is
    split across several automata, each requiring its own scan; this does not affect the result.
    """
    no_matches = struct(
        array().cast(SPANS_SCHEMA).alias("spans"),
        array().cast("array<string>").alias("item_ids"),
    )
    scanned = docs.select(struct("*").alias("doc"), no_matches.alias("found"))
    for scan_index, automaton in enumerate(
        _build_automata(benchmark, fields, window, automaton_bytes)
    ):
        matches = _scan_for_matches(
            docs.sparkSession.sparkContext.broadcast(automaton),
            col("doc.text"),
            col("found"),
        )
        scanned = (materialize(scanned) if scan_index else scanned).withColumn(
            "found", matches
        )
    is_contaminated = (col("n_hit") > 0) & (
        100 * col("n_hit") >= min_percent * col("n_words")
    )
    return scanned.select("doc", "found.*").withColumn("contaminated", is_contaminated)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop the rows that :func:`find_contamination` flags as contaminated and return the rest unchanged."""
    return (
        find_contamination(docs, benchmark, **options)
        .filter(~col("contaminated"))
        .select("doc.*")
    )


def _join_and_pad_words(words: Sequence[bytes]) -> bytes:
    """Join words with spaces and pad both ends, so that only whole words match."""
    return b" ".join([b"", *words, b""])


def _build_automata(
    benchmark: DataFrame, fields: Sequence[str], window: int, max_bytes: int
) -> Iterator[ahocorasick.Automaton]:
    """Yield one or more automata, each mapping an n-gram to its word count and the IDs of the items containing it."""
    items = benchmark.select(
        col("item_id").cast("string"), to_utf8_bytes(concat_ws(" ", *fields))
    )
    automaton, size_bytes = ahocorasick.Automaton(), 0
    for item_id, text in items.toLocalIterator():
        words = bytes(text).translate(BYTE_NORMALIZATION_TABLE).split()
        width = min(window, len(words))
        for start in range(len(words) - width + 1 if words else 0):
            if size_bytes >= max_bytes:
                automaton.make_automaton()
                yield automaton
                automaton, size_bytes = ahocorasick.Automaton(), 0
            pattern = _join_and_pad_words(words[start : start + width]).decode(
                "latin-1"
            )
            if pattern not in automaton:
                automaton.add_word(pattern, (width, set()))
            automaton.get(pattern)[1].update({item_id} - {None})
            size_bytes += len(pattern)
    automaton.make_automaton()
    yield automaton


def _scan_for_matches(
    automaton: Broadcast, text: Column, previous_matches: Column
) -> Column:
    """Scan each text with one automaton and merge its matches with those from previous automata."""

    def scan_text(raw_text: bytes, spans: list[dict], item_ids: list[str]) -> tuple:
        normalized = raw_text.translate(BYTE_NORMALIZATION_TABLE)
        words = normalized.split()
        padded = _join_and_pad_words(words)
        matches = (
            list(automaton.value.iter(padded.decode("latin-1")))
            if len(automaton.value)
            else []
        )
        if not matches and not spans:
            return len(words), 0, [], []
        # A match ends on its trailing space, whose index among all spaces equals the index of the next word.
        ends = np.searchsorted(
            np.flatnonzero(np.frombuffer(padded, np.uint8) == SPACE),
            [end for end, _ in matches],
        )
        match_mask = spans_to_mask(
            ends - np.array([width for _, (width, _) in matches], int), ends, len(words)
        )
        for span in spans:
            match_mask[span["first_word"] : span["end_word"]] = True
        merged_ids = sorted(
            set(item_ids).union(*(matched_ids for _, (_, matched_ids) in matches))
        )
        return (
            len(words),
            int(match_mask.sum()),
            _original_spans(normalized, match_mask),
            merged_ids,
        )

    def scan_block(*columns):
        return dict(
            zip(
                ("n_words", "n_hit", "spans", "item_ids"),
                zip(*map(scan_text, *columns)),
            )
        )

    return map_texts(
        scan_block,
        MATCHES_SCHEMA,
        text,
        previous_matches["spans"],
        previous_matches["item_ids"],
    )


def _original_spans(normalized: bytes, match_mask: np.ndarray) -> list[tuple]:
    """Return runs of matched words with their original character offsets. Normalisation preserves byte positions."""
    data = np.frombuffer(normalized, np.uint8)
    (word_starts, word_ends), (run_starts, run_ends) = find_true_runs(
        data != SPACE
    ), find_true_runs(match_mask)
    offsets = character_offsets(
        data, np.array([word_starts[run_starts], word_ends[run_ends - 1]])
    )
    return list(zip(run_starts.tolist(), run_ends.tolist(), *offsets.tolist()))

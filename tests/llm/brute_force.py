"""Brute-force reference implementations of the operators."""

import re
from collections import Counter, defaultdict
from functools import cache
from itertools import combinations


def lower_ascii(text):
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ngrams(words, n):
    return [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]


def compute_contamination(texts, items):
    """Map each document ID to its word count, matched word count and sorted matching benchmark item IDs."""

    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))

    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        if words := tokenize(text):
            for item_ngram in ngrams(words, min(13, len(words))):
                item_ids_by_ngram[item_ngram].add(str(item_id))
    ngram_sizes = {len(item_ngram) for item_ngram in item_ids_by_ngram}
    results = {}
    for doc_id, text in texts.items():
        words = tokenize(text)
        matched_positions = set()
        matched_item_ids = set()
        for n in ngram_sizes:
            for start, ngram in enumerate(ngrams(words, n)):
                if ngram in item_ids_by_ngram:
                    matched_positions.update(range(start, start + n))
                    matched_item_ids |= item_ids_by_ngram[ngram]
        results[doc_id] = len(words), len(matched_positions), sorted(matched_item_ids)
    return results


def find_connected_components(texts, shingle_size):
    """Map each document ID to its distinct shingle count, its component's minimum ID and whether it is that minimum."""
    shingles = {}
    doc_ids_by_shingle = defaultdict(list)
    for doc_id, text in texts.items():
        words = split_words(lower_ascii(text))
        shingles[doc_id] = (
            set(ngrams(words, min(shingle_size, len(words)))) if words else set()
        )
        for shingle in shingles[doc_id]:
            doc_ids_by_shingle[shingle].append(doc_id)
    components = {doc_id: {doc_id} for doc_id in texts}
    for a, b in {
        pair
        for ids in {*map(tuple, doc_ids_by_shingle.values())}
        for pair in combinations(ids, 2)
    }:
        if components[a] is not components[b] and 100 * len(
            shingles[a] & shingles[b]
        ) >= 80 * len(shingles[a] | shingles[b]):
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {
        doc_id: (len(shingles[doc_id]), min(component), min(component) == doc_id)
        for doc_id, component in components.items()
    }


def compute_repetition_metrics(text):
    words = split_words(text)
    word_chars = sum(map(len, words))
    seen_lines, duplicate_lines = set(), []
    for line in (text or "").split("\n"):
        if split_words(line) and line in seen_lines:
            duplicate_lines.append(line)
        seen_lines.add(line)
    counts = Counter(ngrams(words, 5))
    repeated_positions = {
        start + k
        for start, ngram in enumerate(ngrams(words, 5))
        if counts[ngram] > 1
        for k in range(5)
    }
    metrics = {
        "n_words": len(words),
        "word_chars": word_chars,
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(duplicate_lines),
        "n_repeat_words": len(repeated_positions),
        "dup_line_share": sum(map(len, split_words(" ".join(duplicate_lines))))
        / max(word_chars, 1),
    }
    for n in range(5, 11):
        first_seen = {}
        duplicate_starts = [
            pos
            for pos, ngram in enumerate(ngrams(words, n))
            if first_seen.setdefault(ngram, pos) != pos
        ]
        duplicate_positions = {pos + k for pos in duplicate_starts for k in range(n)}
        metrics[f"dup_{n}gram_share"] = sum(
            len(words[pos]) for pos in duplicate_positions
        ) / max(word_chars, 1)
    return metrics


def remove_repeated_spans(texts, min_length=50):
    """Map each document ID to its removed byte spans and remaining bytes."""
    seen, results = set(), {}
    for doc_id in sorted(texts):
        raw = (texts[doc_id] or "").encode()
        substrings = [
            raw[start : start + min_length]
            for start in range(len(raw) - min_length + 1)
        ]
        removed_mask = bytearray(len(raw))
        for start, substring in enumerate(substrings):
            if substring in seen:
                removed_mask[start : start + min_length] = b"\1" * min_length
        seen.update(substrings)
        remaining_bytes = bytes(
            byte for byte, is_removed in zip(raw, removed_mask) if not is_removed
        )
        results[doc_id] = [
            match.span() for match in re.finditer(b"\1+", removed_mask)
        ], remaining_bytes
    return results


def min_max_partition_sum(sizes, num_partitions):
    """Return the minimum largest partition sum over all splits of ``sizes`` into ``num_partitions`` contiguous parts."""

    @cache
    def solve(start, remaining):
        if remaining == 1:
            return sum(sizes[start:])
        return min(
            max(sum(sizes[start:split]), solve(split, remaining - 1))
            for split in range(start, len(sizes) + 1)
        )

    return solve(0, num_partitions)

"""Encode blocks of texts as token ids, packed as little-endian unsigned 32-bit integers."""

import json
import string
import struct

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tapeline.llm.arrays import IS_WORD_BYTE, TextBlock, byte_lookup_table

ID_BYTES = 4

# Normalizer and pre-tokenizer settings of the lowercasing word-level BPE vocabularies, as in their tokenizer files.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
WORDWISE_PRETOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

IS_CAPITAL = byte_lookup_table(string.ascii_uppercase.encode())
IS_ALPHANUMERIC = byte_lookup_table((string.ascii_letters + string.digits).encode())
IS_PUNCTUATION_OR_DIGIT = byte_lookup_table(
    (string.punctuation + string.digits).encode()
)
# Combining marks start at U+0300, whose UTF-8 encoding starts with this byte.
MIN_COMBINING_MARK_BYTE = 0xCC

CACHE_BYTES = 2**26
CACHE_ENTRY_BYTES = 120


def is_wordwise(tokenizer_json: str) -> bool:
    """Return whether tokenizing word by word is known to produce the same ids as tokenizing the whole text."""
    config = json.loads(tokenizer_json)
    return (
        (config["normalizer"] or {}).get("normalizers") == WORDWISE_NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers")
        == WORDWISE_PRETOKENIZERS
        and not config["model"].get("dropout")
        and not any(token["normalized"] for token in config["added_tokens"])
    )


class Encoder:
    """Encodes whole texts to the same ids as the underlying tokenizer, without adding special tokens.

    With ``wordwise``, each distinct word is tokenized once and cached, which is several times faster.
    """

    def __init__(self, tokenizer_json: str, wordwise: bool):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._wordwise = wordwise
        self._added = [
            token.content.encode()
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._known: dict[bytes, bytes] = {}
        self._known_bytes = 0

    def encode(self, texts: list[bytes]) -> list[bytes]:
        if not self._wordwise:
            return [self._whole(text) for text in texts]
        # Added tokens, such as end-of-text, are matched before word splitting, so texts with one are encoded whole.
        return [
            self._whole(text) if any(token in text for token in self._added) else ids
            for text, ids in zip(texts, self._by_words(texts))
        ]

    def _whole(self, text: bytes) -> bytes:
        return pack_ids(
            self._tokenizer.encode(
                text.decode(errors="replace"), add_special_tokens=False
            ).ids
        )

    def _by_words(self, texts: list[bytes]) -> list[bytes]:
        if self._known_bytes > CACHE_BYTES:
            self._known, self._known_bytes = {}, 0
        words, bounds = _split_words(TextBlock(texts))
        dict_array = words.dictionary_encode()
        ids_per_word = [
            self._known.get(word) or self._learn(word)
            for word in dict_array.dictionary.to_numpy(False)
        ]
        _, offsets, ids = (
            pa.array(ids_per_word, pa.large_binary()).take(dict_array.indices).buffers()
        )
        text_offsets, ids = (
            np.frombuffer(offsets, np.int64)[bounds].tolist(),
            ids.to_pybytes(),
        )
        return [ids[start:end] for start, end in zip(text_offsets, text_offsets[1:])]

    def _learn(self, word: bytes) -> bytes:
        if word.isalpha() and word.islower():
            ids = pack_ids(
                [token.id for token in self._tokenizer.model.tokenize(word.decode())]
            )
        else:
            ids = self._whole(word)
        self._known[word] = ids
        self._known_bytes += len(word) + len(ids) + CACHE_ENTRY_BYTES
        return ids


def pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _split_words(block: TextBlock) -> tuple[pa.Array, np.ndarray]:
    """Split only at guaranteed token boundaries: whitespace, or an alphanumeric followed by punctuation or a digit.

    ASCII letters are lowercased unless a combining mark may follow, since the two cases can compose differently.
    Returns the words and each text's offsets into them.
    """
    data = block.data.copy()
    upper_positions = np.flatnonzero(IS_CAPITAL.take(data))
    data[upper_positions[data[upper_positions + 1] < MIN_COMBINING_MARK_BYTE]] += ord(
        "a"
    ) - ord("A")
    in_word = IS_WORD_BYTE.take(data)
    continues_word = (
        in_word[:-1]
        & in_word[1:]
        & ~(IS_ALPHANUMERIC.take(data[:-1]) & IS_PUNCTUATION_OR_DIGIT.take(data[1:]))
    )
    is_word_start = in_word & np.concatenate([[True], ~continues_word])
    word_bytes = data[in_word]
    offsets = np.append(np.flatnonzero(is_word_start[in_word]), len(word_bytes))
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(word_bytes)]
    words = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
    return words, np.searchsorted(np.flatnonzero(is_word_start), block.bounds)

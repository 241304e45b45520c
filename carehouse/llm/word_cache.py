"""Per-worker cache of word encodings, for tokenizers that pre-tokenize with `SPLIT_PATTERN`.

Texts are split into words and reassembled with vectorized operations, so Python handles each
distinct word once per batch, however often it occurs in that batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

from carehouse.llm.workers import slice_by_bytes, to_object_array

# Pre-tokenization regex for byte-level BPE; each match is encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

ID_DTYPE = np.dtype("<u4")
MAX_WORD_LENGTH = 40
WORDS_PER_CALL = 1024
# Intermediate arrays use many times the memory of the text, so batches are smaller than elsewhere.
PORTION_BYTES = 2**19


class WordCache:
    """Caches the token IDs of up to `max_words` words, at about 150 bytes per entry.

    `encode_words` takes a list of words and returns each word's token IDs as the raw bytes of an
    `ID_DTYPE` array.
    """

    def __init__(
        self, encode_words: Callable[[list[str]], Iterable[bytes]], max_words: int
    ):
        self._encode_words = encode_words
        self._max_words = max_words
        self.known: dict[str, bytes] = {}

    def encode(self, texts: Sequence[str]) -> list[np.ndarray]:
        """Return the token IDs of each text."""
        batch_slices = slice_by_bytes(pa.array(texts, pa.large_string()), PORTION_BYTES)
        return [
            ids for rows in batch_slices for ids in self._encode_portion(texts[rows])
        ]

    def _encode_portion(self, texts: Sequence[str]) -> list[np.ndarray]:
        text_offsets, data = _offsets_and_data(pa.array(texts, pa.large_string()))
        word_offsets = find_word_boundaries(data, text_offsets)
        words = pa.LargeStringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
        ).dictionary_encode()
        encodings = pa.array(
            self._look_up(to_object_array(words.dictionary)), pa.large_binary()
        )
        id_offsets, id_bytes = _offsets_and_data(encodings.take(words.indices))
        text_id_offsets = id_offsets[
            np.searchsorted(word_offsets, text_offsets)
        ].tolist()
        return [
            id_bytes[start:stop].view(ID_DTYPE)
            for start, stop in pairwise(text_id_offsets)
        ]

    def _look_up(self, words: np.ndarray) -> list[bytes]:
        encodings = list(map(self.known.get, words))
        cache_misses = [i for i, ids in enumerate(encodings) if ids is None]
        for start in range(0, len(cache_misses), WORDS_PER_CALL):
            indices = cache_misses[start : start + WORDS_PER_CALL]
            new_words = words[indices].tolist()
            for i, word, ids in zip(
                indices, new_words, self._encode_words(new_words), strict=True
            ):
                encodings[i] = ids
                if len(word) <= MAX_WORD_LENGTH:
                    self.known[word] = ids
            if len(self.known) > self._max_words:
                # Frequent words tend to appear early, so evict the newest entries first.
                for _ in range(len(self.known) - self._max_words * 3 // 4):
                    self.known.popitem()
        return encodings


def find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of word boundaries in concatenated UTF-8 texts.

    A word ends where an ASCII letter is followed by an ASCII non-letter, and where whitespace
    begins. No `SPLIT_PATTERN` match spans either boundary and the pattern has no lookbehind, so
    words can be encoded independently.
    """

    def in_range(values: np.ndarray, low: int, high: int) -> np.ndarray:
        return (values >= low) & (values <= high)

    is_letter = in_range(data | 0x20, ord("a"), ord("z"))
    is_space = in_range(data, ord("\t"), ord("\r")) | (data == ord(" "))
    # Non-ASCII whitespace is two bytes starting with C2, or three bytes starting with E1 to E3.
    may_end_space = is_space.copy()
    may_end_space[1:] |= data[:-1] == 0xC2
    may_end_space[2:] |= in_range(data[:-2], 0xE1, 0xE3)

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    is_boundary[1:-1] |= is_space[1:] & ~may_end_space[:-1]
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _offsets_and_data(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and data of a newly built (unsliced) large string or binary array."""
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(values) + 1)
    return offsets, np.frombuffer(data_buffer, np.uint8, offsets[-1])

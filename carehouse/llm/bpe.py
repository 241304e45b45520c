"""Byte-level BPE as a tree reduction: encode each half, then re-encode around the boundary.

Encodings form a monoid under `Vocabulary.join`. This relies on one property: a token sequence is
the encoding of its bytes if and only if every adjacent pair is the encoding of its own bytes. (The
first merge across a boundary would also occur with only the two tokens at that boundary.) So once
a re-encoded window keeps its original first and last tokens, nothing outside it can change.
"""

from __future__ import annotations

import base64
import heapq
import struct
from collections.abc import Iterator, Mapping, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from carehouse.llm.rows import unused_column_name, text_or_empty
from carehouse.llm.word_cache import SPLIT_PATTERN, WordCache
from carehouse.llm.workers import broadcast_file, make_text_udf

LEAF_BYTES, LEAF_TOKENS = 8, 4096
WINDOW_GROWTH = 2
# Leaves and windows up to this length repeat often enough to be worth caching.
MAX_CACHED_WORD_BYTES = 32
MAX_CACHED_WORDS = 2**19

Tokens = tuple[bytes, ...]


class Vocabulary:
    """Tokens and their ranks, which are also their ids. Lower ranks merge first, leftmost first."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self.ranks = ranks
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(tokens_by_rank.get, range(max(tokens_by_rank) + 1)), pa.binary()
        )
        self._splitter = Split(Regex(SPLIT_PATTERN), "isolated")
        self._remembered = lru_cache(2**17)(self._merge)
        self._words = WordCache(self._encode_words, MAX_CACHED_WORDS)

    def encode(self, texts: Sequence[str]) -> list[np.ndarray]:
        """Return the token ids of each text, encoding each `SPLIT_PATTERN` match independently."""
        return self._words.encode(texts)

    def decode(self, ids: np.ndarray) -> bytes:
        """Decode token ids to bytes by tree reduction. Raises `IndexError` for an unknown id."""
        if len(ids) > LEAF_TOKENS:
            return self.decode(ids[: len(ids) // 2]) + self.decode(ids[len(ids) // 2 :])
        tokens = self._tokens.take(ids)
        if tokens.null_count:
            raise IndexError("an id is not in the vocabulary")
        return tokens.buffers()[2][: tokens.total_values_length].to_pybytes()

    def reduce(self, piece: bytes) -> Tokens:
        if len(piece) <= LEAF_BYTES:
            return self._remembered(piece)
        # Splitting at a power of two lands on a token boundary in runs of a repeated character.
        middle = 2 ** ((len(piece) - 1).bit_length() - 1)
        return self.join(self.reduce(piece[:middle]), self.reduce(piece[middle:]))

    def join(self, left: Tokens, right: Tokens) -> Tokens:
        """Combine the encodings of two adjacent byte strings into that of their concatenation."""
        left_size = right_size = 1
        while True:
            prefix = left[:-left_size]
            window = left[-left_size:] + right[:right_size]
            suffix = right[right_size:]
            data = b"".join(window)
            reencoded = (
                self._remembered(data)
                if len(data) <= MAX_CACHED_WORD_BYTES
                else self._merge(data)
            )
            left_stable = not prefix or reencoded[0] == window[0]
            right_stable = not suffix or reencoded[-1] == window[-1]
            if left_stable and right_stable:
                return prefix + reencoded + suffix
            left_size *= 1 if left_stable else WINDOW_GROWTH
            right_size *= 1 if right_stable else WINDOW_GROWTH

    def _merge(self, data: bytes) -> Tokens:
        """Apply standard BPE merges to a leaf or window."""
        # Indexed by byte offset: the end of the token starting there (0 if none), and the start of
        # the previous token.
        ends = list(range(1, len(data) + 1))
        prev_starts = list(range(-1, len(data)))
        merge_heap: list[tuple[int, int, int]] = []

        def push_candidate(start: int, stop: int) -> None:
            if (rank := self.ranks.get(data[start:stop])) is not None:
                heapq.heappush(merge_heap, (rank, start, stop))

        for start in range(len(data) - 1):
            push_candidate(start, start + 2)
        while merge_heap:
            _, start, stop = heapq.heappop(merge_heap)
            if start < (boundary := ends[start]) < stop == ends[boundary]:
                ends[start], ends[boundary], prev_starts[stop] = stop, 0, start
                if start:
                    push_candidate(prev_starts[start], stop)
                if stop < len(data):
                    push_candidate(start, ends[stop])
        return tuple(data[start:stop] for start, stop in enumerate(ends) if stop)

    def _encode_words(self, words: list[str]) -> Iterator[bytes]:
        for word in words:
            ids = []
            for piece in map(str.encode, self._matches(word)):
                ids += map(
                    self.ranks.get,
                    (piece,) if piece in self.ranks else self.reduce(piece),
                )
            yield struct.pack(f"<{len(ids)}I", *ids)

    def _matches(self, word: str) -> list[str]:
        # Fast path: most words are a space plus ASCII letters, which the pattern does not split.
        if word.isascii() and word.removeprefix(" ").isalpha():
            return [word]
        return [match for match, _ in self._splitter.pre_tokenize_str(word)]


@lru_cache(maxsize=1)
def load_vocabulary(rank_file: bytes) -> Vocabulary:
    """Parse a rank file with one base64-encoded token and its rank per line."""
    entries = (line.split() for line in rank_file.splitlines() if line.strip())
    return Vocabulary({base64.b64decode(token): int(rank) for token, rank in entries})


def encode_texts(
    docs: DataFrame, rank_file: str, text_column: str = "text"
) -> DataFrame:
    """Add `ids`: the text's token ids as little-endian unsigned 32-bit integers.

    Special tokens are treated as ordinary text. Rows are encoded independently, without
    deduplication or a shuffle. Null and empty texts produce no ids.
    """
    broadcast_ranks = broadcast_file(docs.sparkSession, rank_file)

    def encode(texts: np.ndarray) -> pa.Array:
        vocabulary = load_vocabulary(broadcast_ranks.value)
        return pa.array(map(np.ndarray.tobytes, vocabulary.encode(texts)), pa.binary())

    ids = make_text_udf(docs.sparkSession, encode, "binary")(text_or_empty(text_column))
    # Without the coalesce, Spark would re-evaluate the UDF for each reference to its column.
    return docs.withColumn("ids", coalesce(ids, lit(b"")))


def decode_ids(df: DataFrame, rank_file: str, ids_column: str = "ids") -> DataFrame:
    """Add `decoded`: the token ids decoded to bytes. Null is treated as empty.

    The column is binary because a token sequence may end in the middle of a character.
    """
    broadcast_ranks = broadcast_file(df.sparkSession, rank_file)

    def decode(sequences: np.ndarray) -> pa.Array:
        vocabulary = load_vocabulary(broadcast_ranks.value)
        return pa.array(
            [vocabulary.decode(np.frombuffer(ids, "<u4")) for ids in sequences],
            pa.binary(),
        )

    ids = coalesce(col(ids_column), lit(b""))
    return df.withColumn(
        "decoded", make_text_udf(df.sparkSession, decode, "binary")(ids)
    )


def encode_and_decode(
    docs: DataFrame, rank_file: str, text_column: str = "text"
) -> DataFrame:
    """Fuse `encode_texts` and `decode_ids` to use one Python worker per task instead of two."""
    broadcast_ranks = broadcast_file(docs.sparkSession, rank_file)

    def round_trip(texts: np.ndarray) -> pa.Array:
        vocabulary = load_vocabulary(broadcast_ranks.value)
        sequences = vocabulary.encode(texts)
        columns = (
            map(np.ndarray.tobytes, sequences),
            map(vocabulary.decode, sequences),
        )
        arrays = [pa.array(column, pa.binary()) for column in columns]
        return pa.StructArray.from_arrays(arrays, ["ids", "decoded"])

    temp_column = unused_column_name(docs, "both")
    round_trip_udf = make_text_udf(
        docs.sparkSession, round_trip, "ids binary, decoded binary"
    )
    return (
        docs.withColumn(temp_column, round_trip_udf(text_or_empty(text_column)))
        .withColumns({name: col(temp_column)[name] for name in ("ids", "decoded")})
        .drop(temp_column)
    )

"""Document fingerprinting with winnowing (Schleimer, Wilkerson and Aiken, 2003)."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_union,
    coalesce,
    col,
    inline,
    lit,
    size,
    struct,
    try_divide,
)

from carehouse.llm.rows import text_or_empty
from carehouse.llm.workers import list_offsets, make_text_udf
from carehouse.operators.skew import skew_join

# Odd 64-bit constants: the base of the rolling hash, and a bit-mixing multiplier.
BASE = 0x9E3779B97F4A7C15
STIR = np.uint64(0xBF58476D1CE4E5B9)
# Number of k-grams winnowed per block. Hashes are compared on the bits above POSITION_MASK.
BLOCK_SIZE = 2**16
POSITION_MASK = np.uint64(BLOCK_SIZE - 1)
REVERSED_POSITIONS = np.arange(BLOCK_SIZE, dtype=np.uint64)[::-1].copy()


@dataclass(frozen=True)
class Winnowing:
    """Selects the minimum hash from every `window` consecutive k-grams of `gram` code points.

    Two texts that share a passage of `guarantee` code points share a hash at the same offset in
    that passage. Passages shorter than `gram` never match. About `2 / (window + 1)` of all k-grams
    are selected.
    """

    gram: int = 16
    window: int = 49

    def __post_init__(self):
        if self.gram < 1 or not 1 <= self.window <= BLOCK_SIZE // 2:
            raise ValueError(
                f"need a positive gram and a window of 1 to {BLOCK_SIZE // 2}: {self}"
            )

    @property
    def guarantee(self) -> int:
        return self.gram + self.window - 1

    def select(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the selected hashes and their positions, sorted by position."""
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        k = min(self.gram, len(code_points))
        num_grams = len(code_points) - k + 1 if k else 0
        window = max(min(self.window, num_grams), 1)
        hashes = [np.empty(0, np.uint64)]
        positions = [np.empty(0, np.int64)]
        last_position = -1
        for start in range(0, num_grams - window + 1, BLOCK_SIZE - window + 1):
            block_hashes = rolling_hashes(
                code_points[start : start + BLOCK_SIZE + k - 1], k
            )
            indices = rightmost_minima(block_hashes, window)
            indices = indices[indices + start > last_position]
            hashes.append(block_hashes[indices])
            positions.append(indices + start)
            last_position = indices[-1] + start if len(indices) else last_position
        return np.concatenate(hashes).view(np.int64), np.concatenate(positions)


def rolling_hashes(code_points: np.ndarray, k: int) -> np.ndarray:
    """Compute a polynomial hash of every k-gram as the difference of two prefix sums."""
    powers, inverse_powers = _power_tables(len(code_points).bit_length())
    prefix_sums = np.zeros(len(code_points) + 1, np.uint64)
    np.cumsum(code_points * powers[: len(code_points)], out=prefix_sums[1:])
    hashes = prefix_sums[k:] - prefix_sums[:-k]
    hashes *= inverse_powers[: len(hashes)]
    hashes ^= hashes >> np.uint64(32)
    hashes *= STIR
    return hashes


def rightmost_minima(hashes: np.ndarray, window: int) -> np.ndarray:
    """Return the distinct indices of a block's sliding-window minima, the rightmost on a tie."""
    # Pack the reversed position into the low bits, so ties resolve to the right and each minimum
    # carries its own index.
    minima = (hashes & ~POSITION_MASK) | REVERSED_POSITIONS[: len(hashes)]
    span = 1
    while span < window:
        step = min(span, window - span)
        minima = np.minimum(minima[:-step], minima[step:])
        span += step
    distinct_minima = minima[np.append(True, minima[1:] != minima[:-1])]
    return (~distinct_minima & POSITION_MASK).astype(np.int64)


def fingerprint_texts(
    docs_df: DataFrame,
    winnowing: Winnowing = Winnowing(),
    text_column: str = "text",
    output_column: str = "fingerprint",
) -> DataFrame:
    """Add an array of (`hash`, `position`) structs, sorted by position, without a shuffle.

    Identical texts, including duplicate rows, get identical fingerprints. A text shorter than
    `winnowing.guarantee` has one hash. Null and empty texts have none.
    """

    def winnow_batch(texts: np.ndarray) -> pa.Array:
        hashes, positions = zip(*map(winnowing.select, texts))
        entries = pa.StructArray.from_arrays(
            [np.concatenate(hashes), np.concatenate(positions)], ["hash", "position"]
        )
        return pa.ListArray.from_arrays(list_offsets([len(h) for h in hashes]), entries)

    udf = make_text_udf(
        docs_df.sparkSession, winnow_batch, "array<struct<hash: long, position: long>>"
    )
    return docs_df.withColumn(output_column, udf(text_or_empty(text_column)))


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hash sets, or 1.0 if both are empty."""
    intersection_size = size(array_intersect(left["hash"], right["hash"]))
    union_size = size(array_union(left["hash"], right["hash"]))
    return coalesce(try_divide(intersection_size, union_size), lit(1.0))


def find_earlier_matches(
    fingerprinted_df: DataFrame, id_column: str = "doc_id"
) -> DataFrame:
    """Find passages that duplicate an earlier document.

    Returns `doc_id`, `position`, `source_id` and `source_position`. Each hash is matched to its
    first occurrence in the document with the smallest ID, so a widely shared passage produces one
    row per occurrence rather than one per pair. Null IDs never match. The input is scanned twice,
    so persist it first.
    """
    hashes_df = fingerprinted_df.select(
        col(id_column).alias("doc_id"), inline("fingerprint")
    ).dropna()
    earliest_df = hashes_df.groupBy("hash").agg(
        F.min(struct("doc_id", "position")).alias("source")
    )
    return (
        skew_join(hashes_df, earliest_df, ["hash"])
        .filter("doc_id <> source.doc_id")
        .selectExpr(
            "doc_id",
            "position",
            "source.doc_id AS source_id",
            "source.position AS source_position",
        )
    )


@cache
def _power_tables(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the first `2**bits` powers of the base and of its modular inverse."""
    bases = (BASE, pow(BASE, -1, 2**64))
    return tuple(np.cumprod(np.full(2**bits, base, np.uint64)) for base in bases)

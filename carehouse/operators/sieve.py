"""Prefilter the large side of a join with a Bloom filter before it is shuffled."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

KEYS_PER_WORD, BITS_PER_KEY = 5, 4
# Caps the broadcast size. Overfilling the filter only raises the false positive rate.
MOST_WORDS = 2**21


def bloom_prefilter(
    rows: DataFrame,
    build_df: DataFrame,
    key: Sequence[str],
    expected_keys: int | None = None,
) -> DataFrame:
    """Return all rows whose `key` occurs in `build_df`, plus some false positives.

    The Bloom filter is a broadcast table of 64-bit words, so `rows` is not shuffled. Follow it with
    an exact join if false positives matter. Rows with the same key are kept or dropped together.
    The key columns must have the same types on both sides. `expected_keys` is the approximate
    number of keys in `build_df` and defaults to its row count.
    """
    num_words = min(
        (build_df.count() if expected_keys is None else expected_keys) // KEYS_PER_WORD
        + 1,
        MOST_WORDS,
    )
    hash_sql = f"xxhash64({', '.join(key)})"
    word_index_sql = f"shiftright(shiftrightunsigned({hash_sql}, 32) * {num_words}, 32)"
    bit_masks = [
        f"shiftleft(1L, int(shiftright({hash_sql}, {6 * n}) & 63))"
        for n in range(BITS_PER_KEY)
    ]
    bloom_filter_df = build_df.groupBy(expr(f"{word_index_sql} AS _word")).agg(
        expr(f"bit_or({' | '.join(bit_masks)}) AS _bits")
    )
    might_contain_sql = " AND ".join(
        [f"{word_index_sql} = _word", *(f"(_bits & {mask}) <> 0" for mask in bit_masks)]
    )
    # With any other join type, Spark would push a later semi-join down below the Bloom filter.
    return rows.join(broadcast(bloom_filter_df), expr(might_contain_sql), "left_semi")

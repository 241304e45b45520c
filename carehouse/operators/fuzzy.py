"""Fuzzy join that finds every pair within edit distance 2 without a cross join.

Each candidate string is split into equal segments. Two edits affect at most two segments, so a
matching probe contains all the others unchanged, shifted by at most a few positions. Both sides are
therefore joined on blocking signatures, which hash the string with two segments removed. The
Levenshtein distance is computed only for pairs that share a signature.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    floor,
    levenshtein,
    lit,
    substr,
    xxhash64,
)

MAX_EDIT_DISTANCE = 2
NUM_SEGMENTS = 5


def fuzzy_join(
    probes_df: DataFrame,
    candidates_df: DataFrame,
    probe_col: str,
    candidate_col: str,
    equal: Sequence[str] = (),
) -> DataFrame:
    """Join rows that match on the `equal` columns and are within two edits, adding `distance`.

    An edit inserts, deletes or substitutes a code point. The result is not deduplicated: a pair
    appears once per shared signature.
    """
    candidate_segmentations = [
        (first, second, 0, 0) for first, second in combinations(range(NUM_SEGMENTS), 2)
    ]
    pairs_df = _with_signatures(
        probes_df, probe_col, list(_probe_segmentations())
    ).join(
        _with_signatures(candidates_df, candidate_col, candidate_segmentations),
        [*equal, "_signature"],
    )
    distance = levenshtein(probe_col, candidate_col, MAX_EDIT_DISTANCE)
    return (
        pairs_df.withColumn("distance", distance)
        .filter("distance >= 0")
        .drop("_signature")
    )


def _probe_segmentations() -> Iterator[tuple[int, int, int, int]]:
    """Yield the two edited segments' indices and the shifts of the text between and after them."""
    for first, second in combinations(range(NUM_SEGMENTS), 2):
        if second == first + 1:
            for length_delta in range(-MAX_EDIT_DISTANCE, MAX_EDIT_DISTANCE + 1):
                yield first, second, 0, length_delta
        else:
            for first_delta, second_delta in product((-1, 0, 1), repeat=2):
                yield first, second, first_delta, first_delta + second_delta


def _with_signatures(
    df: DataFrame, text_col: str, segmentations: Sequence[tuple[int, ...]]
) -> DataFrame:
    segmentation_array = expr(
        f"array({', '.join(f'array{segmentation}' for segmentation in segmentations)})"
    )
    first, second, middle_shift, end_shift = (col("_cut")[index] for index in range(4))
    length = F.length(text_col) - end_shift

    def segment_start(segment: Column) -> Column:
        return floor(segment * length / NUM_SEGMENTS).cast("int")

    middle_start = segment_start(first + 1)
    signature = xxhash64(
        length,
        first,
        second,
        substr(text_col, lit(1), segment_start(first)),
        substr(
            text_col,
            middle_start + middle_shift + 1,
            segment_start(second) - middle_start,
        ),
        substr(text_col, segment_start(second + 1) + end_shift + 1),
    )
    exploded_df = df.withColumn("_cut", explode(segmentation_array))
    return exploded_df.withColumn("_signature", signature).drop("_cut")

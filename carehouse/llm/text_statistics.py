"""Language-independent, document-level statistics for separating prose from low-quality text."""

from __future__ import annotations

import operator
import sys
import unicodedata
from collections import Counter
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession

from carehouse.llm.workers import make_text_udf

LOWER, UPPER, DIGIT, SPACE, STOP, SYMBOL = CHARACTER_KINDS = range(6)
SHORT_WORD_LENGTH = 3
# Count distinct words per fixed-size window; otherwise every long text would look repetitive.
WORDS_PER_WINDOW = 200


class TextStatistics(NamedTuple):
    """Quality features of a single text.

    Each share is a fraction of the text's characters, words or non-blank lines, and is 0 when the
    denominator is 0.
    """

    characters: float
    words: float
    word_length: float
    words_per_line: float
    letter_share: float
    upper_share: float
    digit_share: float
    stop_share: float
    symbol_share: float
    short_word_share: float
    plain_word_share: float
    symbol_ending_share: float
    distinct_word_share: float
    top_word_share: float
    doubled_word_share: float
    repeated_line_share: float


def compute_statistics(text: str) -> TextStatistics:
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    classes = _char_class_table().take(code_points)
    shares = (
        np.bincount(classes, minlength=len(CHARACTER_KINDS)) / max(len(text), 1)
    ).tolist()
    before_space = np.append(classes, SPACE)[1:] == SPACE
    words = text.split()
    word_counts = Counter(words)
    word_weight = 1 / max(len(words), 1)
    word_lengths = np.fromiter(map(len, words), np.int64, len(words))
    windows = (
        words[i : i + WORDS_PER_WINDOW] for i in range(0, len(words), WORDS_PER_WINDOW)
    )
    lines = [line for line in text.splitlines() if line.strip()]
    return TextStatistics(
        characters=len(text),
        words=len(words),
        word_length=word_lengths.sum() * word_weight,
        words_per_line=len(words) / max(len(lines), 1),
        letter_share=shares[LOWER] + shares[UPPER],
        upper_share=shares[UPPER],
        digit_share=shares[DIGIT],
        stop_share=shares[STOP],
        symbol_share=shares[SYMBOL],
        short_word_share=np.count_nonzero(word_lengths <= SHORT_WORD_LENGTH)
        * word_weight,
        plain_word_share=sum(map(str.isalpha, words)) * word_weight,
        symbol_ending_share=np.count_nonzero((classes == SYMBOL) & before_space)
        * word_weight,
        distinct_word_share=sum(len(set(window)) for window in windows) * word_weight,
        top_word_share=max(word_counts.values(), default=0) * word_weight,
        doubled_word_share=sum(map(operator.eq, words, words[1:])) * word_weight,
        repeated_line_share=(len(lines) - len(set(lines))) / max(len(lines), 1),
    )


def statistics(spark: SparkSession, text: Column) -> Column:
    """Compute `TextStatistics` for a non-null text column, as a struct of doubles."""

    def compute_batch(texts: np.ndarray) -> pa.Array:
        features = np.array([compute_statistics(text) for text in texts], float)
        columns = features.reshape(len(texts), len(TextStatistics._fields)).T
        return pa.StructArray.from_arrays(list(columns), TextStatistics._fields)

    schema = ", ".join(f"{name} double" for name in TextStatistics._fields)
    return make_text_udf(spark, compute_batch, schema)(text)


@cache
def _char_class_table() -> np.ndarray:
    """Build a lookup table from code point to character class.

    Caseless letters and combining marks are classified as lowercase.
    """
    by_category = {
        "Lu": UPPER,
        "Lt": UPPER,
        "L": LOWER,
        "M": LOWER,
        "N": DIGIT,
        "Z": SPACE,
    }
    categories = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    classify = cache(lambda cat: by_category.get(cat, by_category.get(cat[0], SYMBOL)))
    table = np.fromiter(map(classify, categories), np.uint8)
    table[[ord(char) for char in "\t\n\v\f\r"]] = SPACE
    table[[ord(char) for char in ".,;。，、"]] = STOP
    return table

"""Deterministic pseudo-random values, derived by hashing the seed, the row number and a salt."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import col, date_add, lit, lpad, pmod, split, xxhash64


class DeterministicSampler:
    """Uniform sampler for the rows of one table. Samples with different salts are independent.

    Unlike `rand`, the values do not depend on partitioning, so task retries produce the same rows.
    """

    def __init__(self, seed: int, table_name: str, row_number_col: str = "row_no"):
        self._scope = f"{seed}/{table_name}"
        self._row = col(row_number_col)

    def integer(self, salt: str, min_value: int, max_value: int) -> Column:
        """Sample an integer between `min_value` and `max_value`, inclusive."""
        row_hash = xxhash64(lit(f"{self._scope}/{salt}"), self._row)
        return pmod(row_hash, lit(max_value - min_value + 1)) + min_value

    def choice(self, salt: str, options: Sequence[str]) -> Column:
        """Sample one of `options`, which must not contain newlines."""
        options_array = split(lit("\n".join(options)), "\n")
        return options_array[self.integer(salt, 0, len(options) - 1)]

    def day(self, salt: str, start: date, end: date) -> Column:
        """Sample a date between `start` and `end`, inclusive."""
        return date_add(
            lit(start), self.integer(salt, 0, (end - start).days).cast("int")
        )

    def digits(self, salt: str, length: int) -> Column:
        """Sample a string of `length` digits, possibly with leading zeros."""
        return lpad(self.integer(salt, 0, 10**length - 1).cast("string"), length, "0")

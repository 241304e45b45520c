"""Helpers for building small test corpora and checking results."""

import random

import duckdb
import pyarrow.parquet as pq
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from carehouse.sources.literals import create_literal_df
from tests.support import to_multiset

# Column names the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = """digest batch keep_id kept identity place _hash component bucket leader tile sketch
score statistics row label document kind start end personal_data ids decoded pool host path rule
verdict found fingerprint payload content page holder a.b""".split()

# Synthetic texts covering edge cases in tokenization and offset handling.
EDGE_CASE_TEXTS = [
    "",
    " ",
    "a",
    "it's we'll 'S 'tis they'RE 12's ''d",
    "two  spaces   three\n\nlines \n x\t\ty\r\n\r\nz  ",
    "naïve Ünïcode é  è ß\u00a0no-break\u2003em\u3000wide\u0085next \u2028 sep\x1c\x1d!\x1f",
    "中文文本没有空格。日本語も。 👩‍👩‍👧 e\u0301 ٣٤٥ \u0558x a×b",
    "<|endoftext|> a<|endoftext|>b \x00 nul",
    "a" * 3000 + " " + "ab" * 1501 + "=" * 777 + " " * 130 + "1234567890" * 50,
]


def table(spark, schema_ddl, rows):
    return create_literal_df(spark, rows, StructType.fromDDL(schema_ddl))


def with_conflicting_columns(df):
    return df.select("*", *(lit("theirs").alias(name) for name in CONFLICTING_COLUMNS))


def corpus(spark, rows):
    """Create documents from (id, text) pairs, with extra columns to expose name collisions."""
    return with_conflicting_columns(table(spark, "doc_id long, text string", rows))


def words(seed, num_words):
    rng = random.Random(seed)
    return [
        "".join(rng.choices("ghijklmnop", k=rng.randint(2, 9)))
        for _ in range(num_words)
    ]


def generate_text(seed, num_words):
    return " ".join(words(seed, num_words))


def read_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def assert_same_as_sql(actual_df, data_dir, table_name, query):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(table_name)
        expected_df = actual_df.sparkSession.createDataFrame(
            conn.sql(query).to_arrow_table()
        )
    assert actual_df.dtypes == expected_df.dtypes
    assert to_multiset(actual_df) == to_multiset(expected_df)

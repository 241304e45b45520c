import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from carehouse.llm.winnowing import (
    BASE,
    BLOCK_SIZE,
    STIR,
    Winnowing,
    find_earlier_matches,
    fingerprint_texts,
    jaccard_similarity,
)
from tests.llm.support import corpus, generate_text, table
from tests.support import to_multiset


def gram_hash(gram):
    value = sum(ord(char) * BASE**i for i, char in enumerate(gram)) % 2**64
    return (value ^ value >> 32) * int(STIR) % 2**64


def reference_winnow(text, gram_size, window_size):
    hashes = [
        gram_hash(text[i : i + gram_size])
        for i in range(max(len(text) - gram_size, 0) + 1)
        if text
    ]
    starts = range(max(len(hashes) - window_size, 0) + 1) if hashes else []
    windows = (range(start, min(start + window_size, len(hashes))) for start in starts)
    positions = sorted(
        {min(window, key=lambda i: (hashes[i], -i)) for window in windows}
    )
    return [hashes[i] for i in positions], positions


def run_winnow(text, gram_size, window_size):
    hashes, positions = Winnowing(gram_size, window_size).select(text)
    return hashes.view(np.uint64).tolist(), positions.tolist()


@settings(max_examples=500, deadline=None)
@given(st.text("ab😀", max_size=60), st.integers(1, 5), st.integers(1, 9))
def test_selection_matches_reference_implementation(text, gram_size, window_size):
    assert run_winnow(text, gram_size, window_size) == reference_winnow(
        text, gram_size, window_size
    )


def test_selection_matches_reference_across_block_boundaries():
    text = "".join(random.Random(1).choices("ab", k=2 * BLOCK_SIZE + 99))
    assert run_winnow(text, 3, 7) == reference_winnow(text, 3, 7)


def test_ties_select_rightmost_position():
    assert run_winnow("a" * 8, 2, 4)[1] == [3, 4, 5, 6]


@pytest.mark.parametrize("seed", range(50))
def test_shared_passage_has_common_fingerprint_at_same_offset(seed):
    winnowing = Winnowing()
    passage = generate_text(seed, 50)[: winnowing.guarantee]

    def get_fingerprints(prefix, suffix):
        hashes, positions = winnowing.select(prefix + passage + suffix)
        return set(zip(hashes, positions - len(prefix)))

    assert get_fingerprints(
        generate_text(seed + 100, 30), generate_text(200, 9)
    ) & get_fingerprints(generate_text(seed + 300, 70), generate_text(400, 9))


def test_matches_point_to_first_document_containing_passage(spark):
    passage = generate_text(0, 60)
    texts = {n: f"{generate_text(n, 10 * n)}{n}{passage}{n}" for n in (1, 2, 3)} | {
        4: generate_text(4, 99)
    }
    docs_df = corpus(spark, [*texts.items(), (None, passage)])
    matches = find_earlier_matches(fingerprint_texts(docs_df)).collect()
    assert {(match.doc_id, match.source_id) for match in matches} == {(2, 1), (3, 1)}
    for doc_id, position, source_id, source_position in matches:
        assert texts[doc_id][position:][:16] == texts[source_id][source_position:][:16]


def test_jaccard_similarity(spark):
    text = generate_text(1, 3000)
    pairs = [
        (text, text),
        (text, generate_text(2, 3000)),
        (text, text[: len(text) // 2]),
    ]
    pairs += [(None, ""), ("a", "")]
    df = table(spark, "one string, other string", pairs)
    for column in df.columns:
        df = fingerprint_texts(df, text_column=column, output_column=column)
    similarities = [
        row[0]
        for row in df.select(jaccard_similarity(col("one"), col("other"))).collect()
    ]
    assert similarities == pytest.approx([1, 0, 0.5, 1, 0], abs=0.05)


def test_fingerprints_edge_case_texts(spark):
    texts = [None, "", "x", "x", "😀" * 100, generate_text(1, 200_000)]
    fingerprints_df = fingerprint_texts(corpus(spark, [(None, text) for text in texts]))
    positions_df = fingerprints_df.selectExpr("array_join(fingerprint.position, ' ')")
    expected = (Winnowing().select(text or "")[1] for text in texts)
    assert to_multiset(positions_df) == Counter(
        " ".join(map(str, positions)) for positions in expected
    )


def test_empty_table(spark):
    assert find_earlier_matches(fingerprint_texts(corpus(spark, []))).collect() == []

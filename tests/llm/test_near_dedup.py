import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from carehouse.llm import near_dedup, queries
from carehouse.llm.minhash import SLOT_BITS, MinHash, circulant_tables
from carehouse.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from tests.llm.support import corpus, generate_text, words
from tests.support import to_multiset

DECISION_COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")


def shingle_set(text, width):
    tokens = text.encode().lower().split()
    return {
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width, 0) + 1)
        if tokens
    }


def brute_force_dedup(texts, width):
    shingles = {doc_id: shingle_set(text, width) for doc_id, text in texts.items()}
    components = {doc_id: {doc_id} for doc_id in shingles}
    for (id_a, a), (id_b, b) in combinations(shingles.items(), 2):
        if a and 5 * min(len(a), len(b)) >= 4 * max(len(a), len(b)):
            if 9 * len(a & b) >= 4 * (len(a) + len(b)):
                components.update(
                    dict.fromkeys(merged := components[id_a] | components[id_b], merged)
                )
    return Counter(
        (n, len(shingles[n]), min(components[n]), min(components[n]) == n)
        for n in shingles
    )


def test_sample_matches_brute_force(spark, sample_dir, sample_texts):
    assert to_multiset(
        queries.near_duplicate_groups(spark, sample_dir)
    ) == brute_force_dedup(sample_texts, 4)


def test_signature_matches_circulant_minhash_definition():
    minhash = MinHash()
    shingles = minhash.shingles(generate_text(1, 5000).encode())
    length = minhash.bands * minhash.rows
    first_perm, shifts = circulant_tables(minhash.seed, length)
    second_perm = shifts[1:, -1]
    assert (np.sort(first_perm) == np.arange(2**SLOT_BITS)).all()
    assert (np.sort(second_perm) == np.arange(2**SLOT_BITS)).all()
    slots = first_perm[shingles >> np.uint64(64 - SLOT_BITS)].astype(int)
    expected = [
        second_perm[(slots - shift) % len(second_perm)].min()
        for shift in range(1, length + 1)
    ]
    assert minhash.signature(shingles).tolist() == expected


def test_signature_match_rate_estimates_jaccard_similarity():
    minhash = MinHash(shingle_words=1)

    def compute_signature(numbers):
        return minhash.signature(minhash.shingles(" ".join(map(str, numbers)).encode()))

    starts = range(0, 20_000, 100)
    matches = [
        compute_signature(range(i, i + 90)) == compute_signature(range(i + 10, i + 100))
        for i in starts
    ]
    assert np.mean(matches) == pytest.approx(0.8, abs=0.01)
    assert all(mask.reshape(minhash.bands, -1).all(axis=1).any() for mask in matches)


def test_threshold_is_exact_and_components_are_transitive(spark):
    def make_text(start, stop):
        return " ".join(f"w{number}" for number in range(start, stop))

    texts = {
        3: make_text(0, 90),
        2: make_text(10, 100),
        1: make_text(20, 110),
        4: make_text(31, 121),
    }
    decisions = find_near_duplicates(
        corpus(spark, texts.items()), MinHash(shingle_words=1)
    )
    assert dict(to_multiset(decisions, "doc_id", "component_id").keys()) == {
        1: 1,
        2: 1,
        3: 1,
        4: 4,
    }


def test_many_incrementally_edited_copies_match_brute_force(spark):
    rng, texts = random.Random(5), [words(0, 160)]
    for number in range(250):
        edited = list(rng.choice(texts))
        for _ in range(rng.randint(1, 4)):
            edited[rng.randrange(len(edited))] = f"edit{number}"
        texts.append(edited)
    texts = dict(zip(rng.sample(range(10**12), len(texts)), map(" ".join, texts)))
    decisions = find_near_duplicates(corpus(spark, texts.items()), block_documents=4)
    assert to_multiset(decisions, *DECISION_COLUMNS) == brute_force_dedup(texts, 5)


def test_boilerplate_and_hot_duplicates_avoid_quadratic_comparisons(spark, monkeypatch):
    boilerplate = generate_text(0, 120)
    hot_text = generate_text(1, 200)
    texts = {n: f"{boilerplate} {generate_text(n, 40)}" for n in range(2, 302)}
    texts |= {n: f"{hot_text} end{n % 200}" for n in range(1000, 1600)}
    tile_sizes = []
    original_links_within = near_dedup._links_within

    def links_within_spy(tiles, *args):
        tile_sizes.append(list(to_multiset(tiles, "tile").values()))
        return original_links_within(tiles, *args)

    monkeypatch.setattr(near_dedup, "_links_within", links_within_spy)
    decisions = find_near_duplicates(corpus(spark, texts.items()), block_documents=16)
    assert set(to_multiset(decisions.filter("kept"), "doc_id")) == {
        *range(2, 302),
        1000,
    }
    leader_tile_sizes, block_pair_tile_sizes = tile_sizes
    assert max(leader_tile_sizes) <= 40 and not block_pair_tile_sizes


def test_repeated_rows_are_deduplicated_before_candidate_search(spark, monkeypatch):
    text = generate_text(1, 60)
    searched_ids = []
    original_followers = near_dedup._followers

    def followers_spy(sketches, *args):
        searched_ids.append(to_multiset(sketches, "doc_id"))
        return original_followers(sketches, *args)

    monkeypatch.setattr(near_dedup, "_followers", followers_spy)
    docs = corpus(spark, [(2, text)] * 2000 + [(3, text.upper()), (1, f"{text} more")])
    actual = to_multiset(find_near_duplicates(docs), "doc_id", "component_id")
    assert actual == {(1, 1): 1, (2, 1): 2000, (3, 1): 1}
    assert searched_ids == [{1: 1, 2: 1}]


def test_edge_case_rows(spark):
    long_text = generate_text(3, 200_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "Two\x0bWords"),
        (5, "two words"),
        (11, "two"),
    ]
    rows += [(6, "two\xa0words"), (7, "É"), (8, "é"), (8, "é"), (None, "é")]
    rows += [(9, long_text), (10, long_text + " more")]
    docs = corpus(spark, rows)
    actual = to_multiset(find_near_duplicates(docs), "doc_id", "component_id", "kept")
    representatives = [(n, n, True) for n in (1, 2, 3, 4, 6, 7, 8, 8, 9, 11, None)]
    assert actual == Counter([*representatives, (5, 4, False), (10, 9, False)])
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert to_multiset(deduplicated, "doc_id") == Counter(
        [1, 2, 3, 4, 6, 7, 8, 9, 11, None]
    )


def test_empty_table(spark):
    assert drop_near_duplicates(corpus(spark, [])).count() == 0

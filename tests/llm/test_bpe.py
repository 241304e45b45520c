import hashlib
import random
from collections import Counter
from itertools import product
from pathlib import Path

import numpy as np
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from carehouse.llm import queries
from carehouse.llm.bpe import (
    Vocabulary,
    decode_ids,
    encode_and_decode,
    encode_texts,
    load_vocabulary,
)
from carehouse.llm.word_cache import SPLIT_PATTERN, WordCache, find_word_boundaries
from tests.llm.support import EDGE_CASE_TEXTS, corpus, generate_text
from tests.support import to_multiset, get_final_plan

SPLIT_REGEX = regex.compile(SPLIT_PATTERN)


@pytest.fixture(scope="module")
def rank_file():
    return queries.resolve_vocabulary_path(queries.RANKS)


@pytest.fixture(scope="module")
def vocabulary(rank_file):
    return load_vocabulary(Path(rank_file).read_bytes())


def make_reference_encoder(ranks):
    encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: np.array(encoding.encode_ordinary(text), "<u4").tobytes()


@pytest.fixture(scope="module")
def expected_ids(vocabulary):
    return make_reference_encoder(vocabulary.ranks)


def test_sample_matches_tiktoken_and_round_trips(
    spark, sample_dir, sample_texts, expected_ids
):
    def summarize(text):
        ids = expected_ids(text)
        return len(ids) // 4, *(
            hashlib.sha256(data).hexdigest() for data in (ids, text.encode())
        )

    result = queries.token_round_trip(spark, sample_dir)
    assert to_multiset(result) == Counter(
        (n, *summarize(text)) for n, text in sample_texts.items()
    )
    assert get_final_plan(result).count("in_portions(") == 1


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.text() | st.text(" \n\t\xa0\u3000\x1c'stlé×1!中", max_size=30), max_size=5
    )
)
def test_arbitrary_texts_match_tiktoken(vocabulary, expected_ids, texts):
    encoded = vocabulary.encode(texts)
    assert [ids.tobytes() for ids in encoded] == list(map(expected_ids, texts))
    assert list(map(vocabulary.decode, encoded)) == list(map(str.encode, texts))


def test_word_boundaries_never_split_a_pattern_match():
    whitespace = regex.findall(r"\s", "".join(map(chr, range(0xD800))))
    for characters in product([*whitespace, *"'sZ@[1é©…中я😀"], repeat=3):
        text = "".join(characters) + "s"
        data = text.encode()
        bounds = find_word_boundaries(
            np.frombuffer(data, np.uint8), np.array([0, len(data)])
        )
        words = [data[start:stop].decode() for start, stop in zip(bounds, bounds[1:])]
        assert sum(map(SPLIT_REGEX.findall, words), []) == SPLIT_REGEX.findall(text)


@pytest.mark.parametrize("seed", range(20))
def test_join_is_associative_for_random_ranks(seed):
    rng = random.Random(seed)
    tokens = [bytes([byte]) for byte in range(256)]
    tokens += dict.fromkeys(
        bytes(rng.choices(b"abc", k=rng.randint(2, 5))) for _ in range(90)
    )
    vocabulary = Vocabulary({token: rank for rank, token in enumerate(tokens)})
    encode = make_reference_encoder(vocabulary.ranks)
    join = vocabulary.join
    for _ in range(50):
        parts = [bytes(rng.choices(b"aabc", k=rng.randint(0, 40))) for _ in range(3)]
        a, b, c = map(vocabulary.reduce, parts)
        assert (
            join(join(a, b), c)
            == join(a, join(b, c))
            == vocabulary.reduce(b"".join(parts))
        )
        text = b"".join(parts).decode()
        assert vocabulary.encode([text])[0].tobytes() == encode(text)


@pytest.mark.parametrize("unit", ["a", " ", "=", "ab", "000", "é", "\n"])
def test_long_runs_with_cascading_merges_match_tiktoken(vocabulary, expected_ids, unit):
    text = f" {unit * 30_001}"
    assert vocabulary.encode([text])[0].tobytes() == expected_ids(text)


def test_word_cache_size_is_bounded(monkeypatch):
    monkeypatch.setattr("carehouse.llm.word_cache.PORTION_BYTES", 1000)
    cache = WordCache(
        lambda words: [word.encode("utf-32-le") for word in words], max_words=8
    )
    texts = [
        generate_text(1, 3000),
        "",
        *(generate_text(seed, 50) for seed in range(20)),
    ]
    assert [ids.tolist() for ids in cache.encode(texts)] == [
        list(t.encode()) for t in texts
    ]
    assert len(cache.known) <= 8


def test_decode_raises_on_unknown_token_id(vocabulary):
    with pytest.raises(IndexError):
        vocabulary.decode(np.array([10**6]))


def test_edge_case_rows(spark, rank_file, expected_ids):
    texts = [
        None,
        *EDGE_CASE_TEXTS,
        "a",
        generate_text(1, 20_000).replace(" ", ""),
        "word " * 10**6,
    ]
    docs = corpus(spark, [(None, text) for text in texts])
    result = decode_ids(encode_texts(docs, rank_file), rank_file).select(
        "ids", "decoded"
    )
    assert to_multiset(result) == Counter(
        (expected_ids(t or ""), (t or "").encode()) for t in texts
    )
    assert get_final_plan(result).count("in_portions(") == 2
    assert to_multiset(
        encode_and_decode(docs, rank_file), "ids", "decoded"
    ) == to_multiset(result)


def test_empty_table(spark, rank_file):
    assert (
        decode_ids(encode_texts(corpus(spark, []), rank_file), rank_file).collect()
        == []
    )

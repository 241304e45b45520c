import math
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path
from statistics import pstdev

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from carehouse.llm import queries
from carehouse.llm.packing import (
    POOLS_PER_TASK,
    ROW_OVERHEAD_BYTES,
    assemble_sequences,
    attention_cost,
    pack_balanced,
    load_encoder,
    pack_documents,
)
from tests import support
from tests.llm.support import EDGE_CASE_TEXTS, corpus, generate_text


@pytest.fixture(scope="module")
def tokenizer_file():
    return queries.resolve_vocabulary_path(queries.TOKENIZER)


def make_reference_encoder(path):
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def get_contiguous_lengths(pieces, group_column, offset_column):
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece[offset_column]):
        assert piece[offset_column] == lengths[piece[group_column]] and piece.length > 0
        lengths[piece[group_column]] += piece.length
    return lengths


def test_sample_is_packed_losslessly_into_fewest_sequences(
    spark, sample_dir, sample_texts, tokenizer_file
):
    encode = make_reference_encoder(tokenizer_file)
    ids = {n: np.array([*encode(text), 1], "<u4") for n, text in sample_texts.items()}
    pieces = queries.packed_pieces(spark, sample_dir).collect()
    assert get_contiguous_lengths(pieces, "doc_id", "start") == {
        n: len(tokens) for n, tokens in ids.items()
    }
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.doc_id][piece.start :][: piece.length]
        )
        assert piece.doc_tokens == len(ids[piece.doc_id])
    seq_lengths = get_contiguous_lengths(pieces, "sequence_id", "offset").values()
    assert max(seq_lengths) <= 2048 and len(seq_lengths) == math.ceil(
        sum(seq_lengths) / 2048
    )


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(1, 16), max_size=40))
def test_balanced_packing_matches_linear_scan_reference(lengths):
    sequences = range(math.ceil(sum(lengths) / 16))
    free_space = [16] * len(sequences)
    cost = [0.0] * len(sequences)
    pending = [(-length, piece, 0) for piece, length in enumerate(lengths)]
    expected = []
    while pending:
        pending.sort()
        neg_length, piece, start = pending.pop(0)
        length = min(-neg_length, max(free_space))
        target = min(
            (n for n in sequences if free_space[n] >= length), key=lambda n: cost[n]
        )
        expected.append((piece, start, length, target, 16 - free_space[target]))
        free_space[target] -= length
        cost[target] += attention_cost(length, 2)
        pending += [(neg_length + length, piece, start + length)] * (
            length < -neg_length
        )
    assert list(pack_balanced(lengths, 16, 2)) == expected


def test_attention_cost_variance_is_much_lower_than_first_fit():
    rng = random.Random(1)
    lengths = [min(int(rng.lognormvariate(5, 0.9)) + 1, 700) for _ in range(3000)]
    balanced_costs = Counter()
    first_fit_costs = Counter()
    seq_lengths = Counter()
    for placement in pack_balanced(lengths, 2048, 128):
        balanced_costs[placement.sequence] += attention_cost(placement.length, 128)
    for length in sorted(lengths, reverse=True):
        sequence = next(
            n for n in range(len(lengths)) if seq_lengths[n] + length <= 2048
        )
        seq_lengths[sequence] += length
        first_fit_costs[sequence] += attention_cost(length, 128)
    assert pstdev(balanced_costs.values()) < pstdev(first_fit_costs.values()) / 5


@pytest.mark.parametrize("name", [queries.TOKENIZER, "word_bpe_49k.json"])
def test_encoders_match_huggingface_tokenizers(name):
    path = queries.resolve_vocabulary_path(name)
    encode = load_encoder(Path(path).read_bytes())
    reference_encode = make_reference_encoder(path)
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices(" \n\t\xa0\x1c'stlé×1!中", k=20)) for _ in range(1000)
    ]
    texts = [*EDGE_CASE_TEXTS, *random_texts]
    assert [ids.tolist() for ids in encode(texts)] == list(map(reference_encode, texts))


def test_pools_are_bounded_and_independent_of_partitioning(spark, tokenizer_file):
    docs = corpus(
        spark, [(n, generate_text(n if n % 3 else 0, 30)) for n in range(300)]
    )

    def pack(df):
        return pack_documents(df, tokenizer_file, 1, capacity=64, pool_bytes=8000)

    pieces = pack(docs).collect()
    assert Counter(pieces) == Counter(pack(docs.repartition(7)).collect())
    seq_lengths = get_contiguous_lengths(pieces, "sequence_id", "offset").values()
    assert max(seq_lengths) == 64 and len(seq_lengths) < sum(seq_lengths) / 64 + 10


@pytest.mark.parametrize("doc_id", [7, None])
def test_heavily_duplicated_row_does_not_skew_pools(spark, tokenizer_file, doc_id):
    rows = [(doc_id, "same")] * 3000 + [(n, "rest") for n in range(100, 6100)]
    docs, num_pools = corpus(spark, rows), 30

    def pack(df):
        pool_bytes = len(rows) * (4 + ROW_OVERHEAD_BYTES) // num_pools
        return pack_documents(
            df, tokenizer_file, 1, capacity=64, pool_bytes=pool_bytes
        ).collect()

    pieces = pack(docs)
    assert Counter(p.doc_id for p in pieces if p.start == 0) == Counter(
        n for n, _ in rows
    )
    assert max(get_contiguous_lengths(pieces, "sequence_id", "offset").values()) <= 64
    assert (
        max(Counter(p.sequence_id % num_pools for p in pieces).values())
        < 1.3 * len(rows) / num_pools
    )
    assert Counter(pieces) == Counter(pack(docs.repartition(3)))


def test_partition_count_scales_with_pools_and_ids_are_shuffled_once(
    spark, tokenizer_file
):
    docs = corpus(spark, [(n, "") for n in range(3 * POOLS_PER_TASK)])
    with support.override_conf(spark, {"spark.sql.shuffle.partitions": "2"}):
        pieces = pack_documents(docs, tokenizer_file, 1, pool_bytes=ROW_OVERHEAD_BYTES)
        assert support.get_final_plan(pieces).count("Exchange") == 1
        assert pieces.selectExpr("spark_partition_id()").distinct().count() == 3


def test_edge_case_rows(spark, tokenizer_file):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "twice"),
        (3, "twice"),
        (4, generate_text(1, 50_000)),
    ]
    pieces = pack_documents(corpus(spark, rows), tokenizer_file, 70_000)
    encode = make_reference_encoder(tokenizer_file)
    long_doc_pieces = pieces.filter("doc_id = 4").orderBy("start").collect()
    reassembled_ids = np.frombuffer(
        b"".join(piece.ids for piece in long_doc_pieces), "<u4"
    )
    assert reassembled_ids.tolist() == [*encode(rows[-1][1]), 70_000]

    sequences = assemble_sequences(pieces).collect()
    assert all(len(row.ids) == 4 * sum(row.lengths) <= 4 * 2048 for row in sequences)
    packed_ids = np.frombuffer(b"".join(row.ids for row in sequences), "<u4").tolist()
    assert Counter(packed_ids) == Counter(
        n for _, text in rows for n in [*encode(text), 70_000]
    )


def test_empty_table(spark, tokenizer_file):
    assert pack_documents(corpus(spark, []), tokenizer_file, 1).collect() == []

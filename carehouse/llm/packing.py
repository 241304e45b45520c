"""Pack documents into full training sequences with balanced compute cost.

Documents are tokenized, split into pieces of at most the sequence length, and hash-partitioned into
pools of bounded size, which also mixes their sources. Within a pool, pieces are assigned longest
first to the lowest-cost sequence with enough space. The output is deterministic regardless of input
order or partitioning.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    concat,
    expr,
    lit,
    octet_length,
    pmod,
    xxhash64,
)
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from carehouse.llm.rows import number_duplicates, text_or_empty
from carehouse.llm.word_cache import ID_DTYPE, WordCache
from carehouse.llm.workers import (
    broadcast_file,
    slice_by_bytes,
    to_object_array,
    ship_package,
)

# Added to each row's text size when sizing pools, so empty texts also count toward the limit.
ROW_OVERHEAD_BYTES = 64
# Above this many pools per shuffle partition, the task count grows instead of the task size.
POOLS_PER_TASK = 32
MAX_CACHED_WORDS = 2**18


class Placement(NamedTuple):
    """A slice of `piece` (`length` tokens from index `skipped`) at `offset` in `sequence`."""

    piece: int
    skipped: int
    length: int
    sequence: int
    offset: int


def attention_cost(length, model_width: int):
    """Estimate the compute cost of a piece that attends only to itself.

    The unit is the dense-layer cost of one token. For model width w, a layer takes about 24 * w^2
    operations per token in its dense layers and 4 * w per token pair in attention.
    """
    return length + length * length / (6 * model_width)


def pack_balanced(
    lengths: Sequence[int], capacity: int, model_width: int
) -> Iterator[Placement]:
    """Pack pieces into the minimum number of sequences, breaking ties by lowest index.

    A piece that does not fit in any sequence is split: it fills the sequence with the most free
    space, and the remainder is requeued.
    """
    pieces = sorted((-length, piece, 0) for piece, length in enumerate(lengths))
    space_heap = [
        (-capacity, 0.0, index) for index in range(math.ceil(sum(lengths) / capacity))
    ]
    cost_heap = []
    while pieces:
        negative_length, piece, piece_offset = heapq.heappop(pieces)
        # Lengths never increase, so a sequence that fits this piece also fits any later one.
        while space_heap and (space_heap[0][0] <= negative_length or not cost_heap):
            negative_space, cost, sequence = heapq.heappop(space_heap)
            heapq.heappush(cost_heap, (cost, sequence, -negative_space))
        cost, sequence, free_space = heapq.heappop(cost_heap)
        length = min(-negative_length, free_space)
        yield Placement(piece, piece_offset, length, sequence, capacity - free_space)
        if length < free_space:
            cost += attention_cost(length, model_width)
            heapq.heappush(space_heap, (length - free_space, cost, sequence))
        if length < -negative_length:
            heapq.heappush(
                pieces, (negative_length + length, piece, piece_offset + length)
            )


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = 2048,
    id_column: str = "doc_id",
    text_column: str = "text",
    *,
    model_width: int = 1024,
    pool_bytes: int = 4 * 2**20,
) -> DataFrame:
    """Pack documents into sequences of at most `capacity` tokens, returning one row per piece.

    The columns are `doc_id`, `start` (token offset within the document), `length`, `doc_tokens`,
    `sequence_id`, `offset`, `cost` and `ids` (little-endian unsigned 32-bit integers). Documents
    are encoded with a `tokenizers` JSON file and terminated with `end_id`; special token strings in
    the input are treated as ordinary text. Each pool holds about `pool_bytes` of text and needs
    less than one sequence of padding.

    Every row is packed, including duplicates and rows with a null id. Duplicates that would skew a
    pool are salted across all pools. A null or empty text is encoded as just `end_id`.
    """
    spark = docs.sparkSession
    ship_package(spark)
    definition = broadcast_file(spark, tokenizer_file)

    texts = docs.select(
        col(id_column).cast("long").alias("doc_id"),
        text_or_empty(text_column).alias("text"),
    )
    corpus_bytes, max_duplicate_bytes = _measure_input_bytes(texts)
    num_pools = max(math.ceil(corpus_bytes / pool_bytes), 1)
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_tasks = min(
        num_pools, max(shuffle_partitions, math.ceil(num_pools / POOLS_PER_TASK))
    )

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encode = load_encoder(definition.value)
        shuffle_dtype = _narrowest_id_dtype(definition.value, end_id)
        for batch in batches:
            for row_slice in slice_by_bytes(batch["text"]):
                encoded = encode(to_object_array(batch["text"][row_slice]))
                documents = [
                    np.append(ids, end_id).astype(shuffle_dtype) for ids in encoded
                ]
                yield _split_into_pieces(
                    batch["doc_id"][row_slice], documents, capacity
                )

    def pack_pool(pool: pa.Table) -> pa.Table:
        shuffle_dtype = _narrowest_id_dtype(definition.value, end_id)
        pool = pool.sort_by([(name, "ascending") for name in pool.column_names])
        pieces = [
            np.frombuffer(ids, shuffle_dtype) for ids in to_object_array(pool["ids"])
        ]
        placements = pack_balanced([len(ids) for ids in pieces], capacity, model_width)
        placements = sorted(placements, key=lambda p: (p.sequence, p.offset))
        piece, piece_offset, length, sequence, offset = np.array(placements).T
        ids = (
            pieces[p.piece][p.skipped : p.skipped + p.length].astype("<u4")
            for p in placements
        )
        return pa.table(
            {
                "doc_id": pool["doc_id"].take(piece),
                "start": pool["start"].to_numpy()[piece] + piece_offset,
                "length": length,
                "doc_tokens": pool["doc_tokens"].take(piece),
                "sequence_id": sequence * num_pools + pool["pool"][0].as_py(),
                "offset": offset,
                "cost": attention_cost(length, model_width),
                "ids": pa.array(map(np.ndarray.tobytes, ids), pa.binary()),
            }
        )

    pieces = texts.mapInArrow(
        tokenize_and_split, "doc_id long, start long, doc_tokens long, ids binary"
    )
    if max_duplicate_bytes > pool_bytes:
        pieces = number_duplicates(pieces, "copy")
    return (
        pieces.withColumn(
            "pool", pmod(xxhash64(*pieces.columns), lit(num_pools)).cast("int")
        )
        .repartitionById(num_tasks, "pool")
        .groupBy("pool")
        .applyInArrow(
            pack_pool,
            "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long,"
            " cost double, ids binary",
        )
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its unpadded `ids`, `cost` and ordered piece `lengths`."""
    sequences = pieces.groupBy("sequence_id").agg(
        expr("array_sort(collect_list((offset, length, ids))) AS pieces"),
        F.sum("cost").alias("cost"),
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    return sequences.select(
        "sequence_id", ids.alias("ids"), "cost", col("pieces.length").alias("lengths")
    )


@lru_cache(maxsize=1)
def load_encoder(definition: bytes) -> Callable[[Sequence[str]], list[np.ndarray]]:
    """Return a text-to-token-id encoder that caches by word when that is safe for the tokenizer."""
    tokenizer = _load_tokenizer(definition)

    def encode_texts(texts: Sequence[str]) -> list[np.ndarray]:
        encodings = (tokenizer.encode(text, add_special_tokens=False) for text in texts)
        return [np.array(encoding.ids, ID_DTYPE) for encoding in encodings]

    def encode_words(words: list[str]) -> list[bytes]:
        encoding = tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(encoding.ids, ID_DTYPE).tobytes()
        offsets = (
            np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
            * ID_DTYPE.itemsize
        )
        return [ids[start:stop] for start, stop in pairwise(offsets.tolist())]

    pre_tokenizer = tokenizer.pre_tokenizer
    can_cache_words = (
        isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and tokenizer.normalizer is None
        and all(
            token.special for token in tokenizer.get_added_tokens_decoder().values()
        )
    )
    return (
        WordCache(encode_words, MAX_CACHED_WORDS).encode
        if can_cache_words
        else encode_texts
    )


@lru_cache(maxsize=1)
def _load_tokenizer(definition: bytes) -> Tokenizer:
    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@lru_cache(maxsize=1)
def _narrowest_id_dtype(definition: bytes, end_id: int) -> np.dtype:
    """Return the narrowest dtype that fits every token id, to reduce shuffle size."""
    max_id = max(end_id, *_load_tokenizer(definition).get_vocab().values())
    return np.dtype("<u2" if max_id < 2**16 else "<u4")


def _measure_input_bytes(texts: DataFrame) -> tuple[int, int]:
    """Return the total input bytes and the maximum bytes per id, excluding its largest row."""
    row_bytes = octet_length("text").cast("long") + ROW_OVERHEAD_BYTES
    bytes_per_id = texts.groupBy("doc_id").agg(
        F.sum(row_bytes).alias("total"), F.max(row_bytes).alias("largest")
    )
    return tuple(
        bytes_per_id.selectExpr(
            "nvl(sum(total), 0)", "nvl(max(total - largest), 0)"
        ).first()
    )


def _split_into_pieces(
    doc_ids: pa.Array, documents: list[np.ndarray], capacity: int
) -> pa.RecordBatch:
    splits = [
        (row, start)
        for row, ids in enumerate(documents)
        for start in range(0, len(ids), capacity)
    ]
    rows, starts = np.array(splits, np.int64).reshape(-1, 2).T
    ids = [documents[row][start : start + capacity].tobytes() for row, start in splits]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(rows),
            "start": starts,
            "doc_tokens": np.array([len(document) for document in documents], np.int64)[
                rows
            ],
            "ids": pa.array(ids, pa.binary()),
        }
    )

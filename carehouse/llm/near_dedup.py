"""Near-duplicate detection: MinHash LSH finds candidates, exact Jaccard similarity verifies them.

Candidate pairs are never materialized. Each LSH bucket selects a leader, and all documents with the
same leader form a candidate group. A group is compared within a single task as a *tile*, a unit of
work of bounded size that returns only a spanning forest.

A group too large for one tile is *oversized*. It is split into tiles that each include the leader,
which resolves a large cluster of near duplicates in one pass. Members that only share boilerplate
are then pruned by counting the shingles unique to their component. Members that may still have an
undiscovered edge are compared in block pairs, so splitting a group does not reduce recall.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from carehouse.llm.minhash import MinHash
from carehouse.llm.rows import select_rows_by_key, text_or_empty
from carehouse.llm.workers import list_offsets, to_object_array, make_text_udf
from carehouse.operators.graphs import connected_components
from carehouse.operators.skew import skew_join
from carehouse.sources.folders import materialize

DOCUMENTS_PER_BLOCK = 128
# Documents with more shingles than this are weighted proportionally when sizing blocks.
TYPICAL_SHINGLE_COUNT = 2048
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def find_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    id_column: str = "doc_id",
    text_column: str = "text",
    block_documents: int = DOCUMENTS_PER_BLOCK,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id`, `kept` and `text_hash` for every row.

    `component_id` is the smallest id in the row's connected component of similar documents, and
    that document is kept. `block_documents` controls the amount of work per task.

    Rows with no words or a null id are never matched and are always kept. Rows that share an id are
    treated as one document: they get the same result, and any of their texts can produce a match.
    """
    texts = docs.select(
        col(id_column).cast("long").alias("doc_id"),
        text_or_empty(text_column).cast("binary").alias("text"),
    )
    sketches = materialize(_compute_sketches(texts, minhash))
    with _eager_shuffle_cleanup(docs.sparkSession):
        components = _find_components(sketches, texts, minhash, block_documents)
    min_ids = components.groupBy("component").agg(F.min("node").alias("smallest"))
    canonical_ids = skew_join(components, min_ids, ["component"]).select(
        "node", "smallest"
    )
    return _with_component(sketches, canonical_ids).select(
        "doc_id",
        "n_shingles",
        col("component").alias("component_id"),
        col("component").eqNullSafe(col("doc_id")).alias("kept"),
        "text_hash",
    )


def drop_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop near duplicates, preserving all columns. The result is also unique by id and text."""
    retained = find_near_duplicates(docs, minhash, id_column, text_column).filter(
        "kept"
    )
    row_key = struct(
        col(id_column).cast("long").alias("doc_id"),
        xxhash64(text_or_empty(text_column)).alias("text_hash"),
    )
    return select_rows_by_key(
        docs, row_key, retained.select(struct("doc_id", "text_hash"))
    )


def _compute_sketches(texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Compute each row's shingle count, shingle set digest and LSH band keys.

    The shingle sets are not stored because they are larger than the source texts.
    """

    def sketch_batch(batch: np.ndarray) -> pa.Array:
        sizes, digests = [], []
        signatures = np.zeros((len(batch), minhash.bands * minhash.rows), np.uint64)
        for row, shingles in enumerate(map(minhash.shingles, batch)):
            sizes.append(len(shingles))
            digests.append(xxh3_128_digest(shingles.tobytes()))
            if len(shingles):
                signatures[row] = minhash.signature(shingles)
        offsets = list_offsets([minhash.bands] * len(batch))
        buckets = pa.ListArray.from_arrays(
            offsets, minhash.band_keys(signatures).ravel()
        )
        return pa.StructArray.from_arrays(
            [pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), buckets],
            ["n_shingles", "set_digest", "buckets"],
        )

    schema = "n_shingles long, set_digest binary, buckets array<long>"
    sketch = make_text_udf(texts.sparkSession, sketch_batch, schema)(col("text")).alias(
        "sketch"
    )
    hashed = texts.select("doc_id", xxhash64("text").alias("text_hash"), sketch)
    return hashed.select("doc_id", "text_hash", "sketch.*")


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files after each query instead of on garbage collection."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, previous_value)


def _find_components(
    sketches: DataFrame, texts: DataFrame, minhash: MinHash, block_documents: int
) -> DataFrame:
    """Return `node` and `component` for each matched document, materializing every step."""
    eligible = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")

    # Deduplicate identical shingle sets so each is searched once, under its smallest document id.
    by_shingle_set = eligible.groupBy("set_digest", "n_shingles", "buckets")
    unique_sketches = materialize(by_shingle_set.agg(F.min("doc_id").alias("doc_id")))
    first_ids = unique_sketches.selectExpr("set_digest", "doc_id AS first_id").hint(
        "shuffle_hash"
    )
    duplicate_edges = skew_join(eligible, first_ids, ["set_digest"]).select(
        "doc_id", "first_id"
    )
    groups = materialize(_followers(unique_sketches, block_documents))
    candidate_ids = groups.select("doc_id").distinct().hint("shuffle_hash")
    candidates = materialize(
        texts.join(candidate_ids, "doc_id", "left_semi").distinct()
    )

    edges = _links_within(_build_leader_tiles(groups), candidates, minhash)
    components = materialize(connected_components(edges.union(duplicate_edges)))
    oversized_groups = groups.filter("blocks > 1 AND doc_id <> leader").drop("blocks")
    if not oversized_groups.isEmpty():
        unresolved = materialize(
            _find_unresolved_members(
                _with_component(oversized_groups, components), candidates, minhash
            )
        )
        edges = materialize(
            _links_within(_build_block_pair_tiles(unresolved), candidates, minhash)
        )
        if not edges.isEmpty():
            components = materialize(connected_components(components.union(edges)))
    return components


def _followers(sketches: DataFrame, block_documents: int) -> DataFrame:
    """Assign documents to candidate groups, keyed by `leader`.

    `load` is the fraction of a block that a document uses, and `blocks` is its group's block count.

    A bucket's leader is the member with the largest total size of shared buckets (`company`). Among
    edited copies this is the one closest to the original, so most buckets select the same leader
    and most members match it.
    """
    doc_buckets = sketches.select("doc_id", explode("buckets").alias("bucket"))
    shared_buckets = (
        doc_buckets.groupBy("bucket").count().filter("count > 1").hint("shuffle_hash")
    )
    total_bucket_size = (
        F.sum("count").over(Window.partitionBy("doc_id")).alias("company")
    )
    collisions = skew_join(doc_buckets, shared_buckets, ["bucket"])
    members = materialize(collisions.select("bucket", "doc_id", total_bucket_size))
    leaders = members.groupBy("bucket").agg(
        expr("min_by(doc_id, (-company, doc_id)) AS leader")
    )
    assignments = (
        skew_join(members, leaders, ["bucket"]).select("leader", "doc_id").distinct()
    )

    sizes = sketches.groupBy("doc_id").agg(F.min("n_shingles").alias("n_shingles"))
    load = greatest(col("n_shingles") / TYPICAL_SHINGLE_COUNT, lit(1)) / block_documents
    weighted = materialize(assignments.join(sizes, "doc_id").withColumn("load", load))
    block_counts = weighted.groupBy("leader").agg(ceil(F.sum("load")).alias("blocks"))
    return skew_join(weighted, block_counts, ["leader"])


def _block_id(num_blocks_column: str) -> Column:
    return pmod(xxhash64("leader", "doc_id"), col(num_blocks_column))


def _build_leader_tiles(groups: DataFrame) -> DataFrame:
    """Hash each member into one block of its group and replicate the leader to every block."""
    leader_blocks = when(expr("doc_id = leader"), expr("sequence(0, blocks - 1)"))
    block = explode(leader_blocks.otherwise(array(_block_id("blocks"))))
    return groups.withColumn("block", block).selectExpr(
        "(leader, block) AS tile", "doc_id"
    )


def _find_unresolved_members(
    groups: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return members of oversized groups that could still match a member of another component.

    The overlap between members of different components is bounded by the number of shingles of
    either component that also occur outside it. A member is pruned if that bound cannot reach the
    similarity threshold even against the smallest document in its group.
    """
    group_stats = groups.groupBy("leader").agg(
        expr("min(component) <> max(component) AS divided"),
        F.min("n_shingles").alias("fewest"),
    )
    members = materialize(skew_join(groups, group_stats.filter("divided"), ["leader"]))

    def shingle_batch(batch: np.ndarray) -> pa.Array:
        return pa.array(
            [minhash.shingles(t).view(np.int64) for t in batch], pa.list_(pa.int64())
        )

    shingles = make_text_udf(texts.sparkSession, shingle_batch, "array<long>")(
        col("text")
    )
    component_shingles = (
        texts.join(
            members.select("doc_id", "component").distinct().hint("shuffle_hash"),
            "doc_id",
        )
        .select("component", explode(shingles).alias("shingle"))
        .distinct()
    )
    shingle_counts = component_shingles.groupBy("shingle").agg(
        F.min("component").alias("component"), count("*").alias("holders")
    )
    # Both sides of the union read `shingle`, so Spark reuses the shuffle of `component_shingles`
    # and the texts are shingled only once.
    deltas = component_shingles.selectExpr(
        "component", "if(shingle IS NULL, 0, 1) AS change"
    ).union(shingle_counts.filter("holders = 1").selectExpr("component", "-1"))
    overlap_bounds = deltas.groupBy("component").agg(
        F.sum("change").alias("found_outside")
    )

    numerator, denominator = minhash.ratio
    return skew_join(members, overlap_bounds, ["component"]).filter(
        f"""{denominator} * found_outside >= {numerator} * n_shingles
        AND {denominator + numerator} * found_outside >= {numerator} * (n_shingles + fewest)"""
    )


def _build_block_pair_tiles(members: DataFrame) -> DataFrame:
    """Build tiles that cover every pair in a group, except pairs within its largest component."""
    component_loads = members.groupBy("leader", "component").agg(
        F.sum("load").alias("load")
    )
    layout = component_loads.groupBy("leader").agg(
        expr("max_by(component, (load, component)) AS largest"),
        expr("ceil(max(load)) AS inner_blocks"),
        expr("ceil(sum(load) - max(load)) AS outer_blocks"),
    )
    in_largest = expr("component = largest")
    block = when(in_largest, col("outer_blocks") + _block_id("inner_blocks"))
    num_partners = col("outer_blocks") + when(in_largest, 0).otherwise(
        col("inner_blocks")
    )
    return (
        skew_join(members, layout.filter("outer_blocks > 0"), ["leader"])
        .withColumn("block", block.otherwise(_block_id("outer_blocks")))
        .withColumn("partner", explode(sequence(lit(0), num_partners - 1)))
        .selectExpr(
            "(leader, least(block, partner), greatest(block, partner)) AS tile",
            "doc_id",
        )
    )


def _links_within(tiles: DataFrame, texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Compare full shingle sets per tile and link each document to the smallest reachable id."""

    def build_spanning_forest(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("doc_id")
        ids = tile["doc_id"].to_numpy()
        adjacency = minhash.similar(
            [minhash.shingles(text) for text in to_object_array(tile["text"])]
        )
        roots = np.full(len(ids), -1)
        for root in range(len(ids)):
            frontier = [root] if roots[root] < 0 else []
            while len(frontier):
                roots[frontier] = root
                frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
        has_edge = ids != ids[roots]
        return pa.table({"source": ids[has_edge], "target": ids[roots][has_edge]})

    tile_texts = texts.join(tiles.hint("shuffle_hash"), "doc_id")
    return tile_texts.groupBy("tile").applyInArrow(
        build_spanning_forest, "source long, target long"
    )


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    """Add each document's `component`, defaulting to its own id if it has no edges."""
    joined = skew_join(rows, components.toDF("doc_id", "component"), ["doc_id"], "left")
    return joined.withColumn("component", coalesce("component", "doc_id"))

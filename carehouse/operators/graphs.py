"""Graph algorithms over edge lists with the columns `source` and `target`.

Each iteration is written to shared storage to truncate lineage, so query plans stay small and
losing an executor recomputes at most one step.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    row_number,
    xxhash64,
)

from carehouse.operators.keys import number_rows
from carehouse.operators.rows import union_all
from carehouse.operators.sieve import bloom_prefilter
from carehouse.operators.skew import skew_join
from carehouse.sources.folders import checkpoint, materialize

# Broadcast per-node state of up to this many rows to avoid shuffling the edges.
BROADCAST_NODES = 200_000

# Groups up to this size are processed in a single task. Larger groups are split across tasks.
SMALL_GROUP = 2**16
# Update votes incrementally when relabeled nodes account for less than this share of memberships.
FEW_MOVES = 0.1

ENDPOINT_COLUMNS = ("source", "target")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `node` and `component` for each node linked to another.

    The component id is one of its member nodes. Each step contracts every node into the minimum of
    its neighborhood, so a component is never collected in a single task. Steps alternate between
    natural node order, which collapses a star centered on its minimum node in one step, and hash
    order, which shrinks any graph, including long chains, by a constant factor (randomized
    contraction; Bögeholz, Brand and Todor, 2020).
    """
    # Materialize, because a checkpoint would retain a size estimate that each step cubes.
    remaining_edges = materialize(_simplify_edges(edges))
    mappings = []
    while not remaining_edges.isEmpty():
        candidates = _symmetrize_edges(remaining_edges).withColumn(
            "choice", explode(array(*ENDPOINT_COLUMNS))
        )
        order = (
            xxhash64(lit(len(mappings)), "choice") if len(mappings) % 2 else "choice"
        )
        mapping = (
            candidates.groupBy("source")
            .agg(min_by("choice", order))
            .toDF("node", "component")
        )
        mappings.append(mapping)
        contracted_edges = with_endpoint_values(remaining_edges, mapping, "component")
        remaining_edges = materialize(
            _simplify_edges(
                contracted_edges.select("source_component", "target_component")
            )
        )

    components = remaining_edges.toDF("node", "component").limit(0)
    for mapping in reversed(mappings):
        final_mapping = components.toDF("component", "final")
        components = skew_join(mapping, final_mapping, ["component"], "left").select(
            "node", coalesce("final", "component").alias("component")
        )
    return components


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return `node` and its PageRank `score`, given distinct nodes and edges with a `weight`.

    Scores sum to 1. Mass lost in an iteration to damping or dangling nodes is redistributed
    uniformly over all nodes. A score is therefore a weighted sum of random walks of length 0, 1,
    2, ... from the uniform distribution. Computing the walks first and combining them at the end
    avoids a global aggregation between iterations.
    """
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outflow"))
    transition_prob = (damping * col("weight") / col("outflow")).alias("share")
    transitions = checkpoint(
        skew_join(edges, out_weights, ["source"]).select(
            "source", "target", transition_prob
        )
    )
    node_count = nodes.count()

    walks = [nodes.select("node", lit(1 / max(node_count, 1)).alias("mass"))]
    for _ in range(iterations):
        contributions = _with_source_state(
            transitions, walks[-1].toDF("source", "mass"), node_count
        )
        incoming_mass = contributions.groupBy("target").agg(expr("sum(mass * share)"))
        walks.append(checkpoint(incoming_mass.toDF("node", "mass")))
    masses = union_all(
        walk.withColumn("steps", lit(steps)) for steps, walk in enumerate(walks)
    )

    mass_by_steps = dict(masses.groupBy("steps").sum("mass").collect())
    walk_weights = [1.0]
    for _ in range(iterations):
        propagated_mass = sum(
            weight * mass_by_steps.get(steps, 0)
            for steps, weight in enumerate(walk_weights, start=1)
        )
        walk_weights.insert(0, 1 - propagated_mass)
    weighted_mass = col("mass") * lit(walk_weights)[col("steps")]
    return masses.groupBy("node").agg(F.sum(weighted_mass).alias("score"))


def label_propagation(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return `node` and `community` for each distinct node, using weighted label propagation.

    Edges are treated as undirected. Each edge's vote is its weight normalized by the degrees of
    both endpoints, so hubs do not absorb their neighbors into one community. Labels are initialized
    from each node's strongest edge and updated until convergence.
    """
    # Integer sums do not depend on evaluation order, which keeps tie-breaking deterministic.
    vote_sql = "ceil(1e9 * weight / sqrt(1D * source_degree * target_degree)) AS vote"
    votes = _symmetrize_edges(
        with_degrees(edges).selectExpr("source", "target", vote_sql)
    )
    # Zero-weight self-loops include each node's current label among its candidates.
    vote_edges = materialize(votes.union(nodes.selectExpr("node", "node", "0L")))
    node_count = nodes.count()

    def compute_votes(labels: DataFrame) -> DataFrame:
        labeled_edges = _with_source_state(
            vote_edges, labels.toDF("source", "label"), node_count
        )
        return labeled_edges.selectExpr(
            "target AS node", "label", "vote", "source = target AS own"
        )

    initial_label_sql = (
        "max_by(least(source, target), struct(vote, xxhash64(source))) AS label"
    )
    labels = vote_edges.groupBy("target").agg(expr(initial_label_sql))
    return _propagate_until_stable(labels, compute_votes).select("node", "community")


def affiliation_communities(memberships: DataFrame) -> DataFrame:
    """Detect communities of nodes that share groups, given distinct `node` and `group` rows.

    Each shared group links two nodes, with less weight for large groups and for nodes that belong
    to many groups. Node pairs are never enumerated. Instead, a group sends each member two votes:
    the weight of that member's label among the other members, and the weight of the strongest
    competing label. Each iteration is therefore linear in the number of memberships. Once few nodes
    change label, only their groups are recomputed, by retracting the old votes and adding new ones.
    Labels are updated as in `_propagate_until_stable`.

    `cohesion` is the fraction of a node's link weight within its `community`, or null if the node
    has no links.
    """
    nodes, members = _numbered(memberships)
    node_count = nodes.count()
    member_count, max_group_size = members.selectExpr(
        "count(*)", "nvl(max(size), 0)"
    ).first()

    def compute_votes(
        voters: DataFrame, labels: DataFrame, rows_per_node: int = 1
    ) -> DataFrame:
        state = labels.toDF("source", "label", "sign")
        return _group_votes(
            _with_source_state(voters, state, rows_per_node * node_count),
            max_group_size,
        )

    state = nodes.selectExpr("node", "node AS community")
    votes = compute_votes(members, state.selectExpr("*", "1"))
    for iteration in itertools.count():
        summed_votes = votes.groupBy("node", "label").agg(F.sum("vote").alias("vote"))
        vote_totals = materialize(summed_votes.filter("vote > 0"), compact=True)
        current_labels = state.selectExpr("node", "community", "0L", "true")
        best_labels = _select_best_labels(
            vote_totals.selectExpr("*", "false AS own").union(current_labels), "label"
        )
        state = materialize(
            best_labels.join(nodes, "node").selectExpr(
                "node",
                _next_label_sql(iteration, "name"),
                "held",
                "best",
                "votes",
                "degree",
            )
        )
        unconverged_count, changed_membership_count = state.selectExpr(
            "count_if(held <> best)", "sum(if(held <> community, degree, 0))"
        ).first()
        if not unconverged_count:
            break
        if changed_membership_count < FEW_MOVES * member_count:
            changed_nodes = state.filter("held <> community").selectExpr(
                "node AS source"
            )
            changed_members = bloom_prefilter(
                members, changed_nodes, ["source"], changed_membership_count
            )
            voters = bloom_prefilter(
                members, changed_members, ["group"], changed_membership_count
            )
            signed_labels = state.selectExpr("node", "stack(2, held, -1, community, 1)")
            votes = vote_totals.union(
                compute_votes(voters, signed_labels, rows_per_node=2)
            )
        else:
            votes = compute_votes(members, state.selectExpr("node", "community", "1"))

    group_weights = members.groupBy("group").agg(F.sum("voice").alias("voices"))
    members_by_node = skew_join(members, group_weights, ["group"]).groupBy(
        col("source").alias("node")
    )
    node_totals = members_by_node.agg(
        expr(f"sum({_vote_weight_sql('voices - voice')}) AS all_votes")
    )
    community_names = nodes.selectExpr("node AS community", "name AS founder")
    final_state = state.join(node_totals, "node", "left").join(nodes, "node")
    named_state = skew_join(final_state, community_names, ["community"])
    return named_state.selectExpr(
        "name AS node", "founder AS community", "votes / all_votes AS cohesion"
    )


def _numbered(memberships: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the nodes and the memberships of shared groups, encoded with integer ids.

    Integer ids are cheaper to shuffle than names. Node ids are assigned in hash order, which is the
    order used to break tied votes.
    """
    degrees = memberships.groupBy(col("node").alias("name")).agg(
        count("*").alias("degree")
    )
    indexed_nodes = number_rows(
        degrees.withColumn("lot", xxhash64("name")), "node", ["lot", "name"]
    )
    nodes = materialize(indexed_nodes.drop("lot"))
    group_sizes = (
        memberships.groupBy("group").agg(count("*").alias("size")).filter("size > 1")
    )
    groups = materialize(
        group_sizes.withColumn("number", monotonically_increasing_id())
    )
    shared_memberships = skew_join(
        memberships.withColumnRenamed("node", "name"), groups, ["group"]
    )
    members = skew_join(shared_memberships, nodes, ["name"]).selectExpr(
        "node AS source", "number AS group", "size", "ceil(1e6 / sqrt(degree)) AS voice"
    )
    return nodes, materialize(members)


def _group_votes(labeled_members: DataFrame, max_group_size: int) -> DataFrame:
    """Return each group's votes for its members' own and strongest competing labels.

    Votes are multiplied by `sign`, and rows with different signs are aggregated separately.
    """
    group_key = ["group", "sign"]
    label_key = ["group", "sign", "label"]
    group_window = Window.partitionBy(*group_key)
    member_stats = (
        labeled_members.filter(col("size") <= SMALL_GROUP)
        .repartition(*group_key)
        .withColumn(
            "voices",
            F.sum("voice").over(group_window.orderBy("label").rangeBetween(0, 0)),
        )
        .withColumn("camp", expr("(-voices AS rank, label, voices)"))
        .withColumn("first", F.min("camp").over(group_window))
        .withColumn(
            "second",
            F.min(expr("if(label = first.label, NULL, camp)")).over(group_window),
        )
    )
    if max_group_size > SMALL_GROUP:
        large_group_members = labeled_members.filter(col("size") > SMALL_GROUP)
        label_weights = large_group_members.groupBy(*label_key).agg(
            F.sum("voice").alias("voices")
        )
        rank_window = group_window.orderBy(desc("voices"), "label")
        top_two_labels = (
            label_weights.withColumn("place", row_number().over(rank_window))
            .filter("place <= 2")
            .groupBy(*group_key)
            .agg(
                expr(
                    "sort_array(collect_list((-voices AS rank, label, voices))) AS top"
                )
            )
            .selectExpr(*group_key, "top[0] AS first", "get(top, 1) AS second")
        )
        member_stats = union_all(
            [
                member_stats,
                skew_join(
                    skew_join(large_group_members, label_weights, label_key),
                    top_two_labels,
                    group_key,
                ),
            ]
        )
    votes = member_stats.withColumn(
        "rival", expr("if(label = first.label, second, first)")
    ).selectExpr(
        "source AS node",
        "sign",
        f"stack(2, label, {_vote_weight_sql('voices - voice')}, rival.label, {_vote_weight_sql('rival.voices')})"
        " AS (label, vote)",
    )
    return votes.filter("vote > 0").selectExpr("node", "label", "sign * vote AS vote")


def _vote_weight_sql(weight_sql: str) -> str:
    return f"ceil(1e3 * ({weight_sql}) / (size - 1))"


def _propagate_until_stable(
    labels: DataFrame, compute_votes: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Propagate labels until convergence and return `node`, `community` and `votes`.

    A node adopts its top-voted label only if that has strictly more votes than its current one.
    Votes are symmetric, so a single update always increases their total. Neighbors that update
    simultaneously could swap labels indefinitely, so each iteration skips a different third of the
    nodes.
    """
    for iteration in itertools.count():
        best_labels = _select_best_labels(compute_votes(labels), "xxhash64(label)")
        state = materialize(
            best_labels.selectExpr(
                "node",
                _next_label_sql(iteration, "node"),
                "votes",
                "held <> best AS restless",
            )
        )
        if state.filter("restless").isEmpty():
            return state
        labels = state.select("node", "community")


def _select_best_labels(votes: DataFrame, tiebreaker_sql: str) -> DataFrame:
    """Return each node's current label (`held`), top-voted label (`best`) and top `votes` total.

    Ties go to the current label, then to the highest value of `tiebreaker_sql`.
    """
    return (
        votes.groupBy("node", "label")
        .agg(expr("sum(vote) AS votes"), expr("any(own) AS own"))
        .groupBy("node")
        .agg(
            expr("max_by(label, own) AS held"),
            expr(f"max_by(label, struct(votes, own, {tiebreaker_sql})) AS best"),
            expr("max(votes) AS votes"),
        )
    )


def _next_label_sql(iteration: int, name: str) -> str:
    return f"if(pmod(xxhash64({iteration}, {name}), 3) = 0, held, best) AS community"


def with_degrees(edges: DataFrame) -> DataFrame:
    """Add `source_degree` and `target_degree`, the weighted degree of each endpoint."""
    return with_endpoint_values(
        edges, _symmetrize_edges(edges).groupBy("source").sum("weight"), "degree"
    )


def with_endpoint_values(
    edges: DataFrame, node_values: DataFrame, name: str
) -> DataFrame:
    """Add `source_<name>` and `target_<name>` from a DataFrame of nodes and their values."""
    for endpoint in ENDPOINT_COLUMNS:
        edges = skew_join(
            edges, node_values.toDF(endpoint, f"{endpoint}_{name}"), [endpoint]
        )
    return edges


def _with_source_state(
    edges: DataFrame, state: DataFrame, node_count: int
) -> DataFrame:
    if node_count <= BROADCAST_NODES:
        return edges.join(broadcast(state), "source")
    return skew_join(edges, state, ["source"])


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    attribute_cols = [name for name in edges.columns if name not in ENDPOINT_COLUMNS]
    return edges.selectExpr(
        "stack(2, source, target, target, source) AS (source, target)", *attribute_cols
    )


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Return undirected edges without self-loops or duplicates."""
    non_loop_edges = edges.toDF(*ENDPOINT_COLUMNS).filter("source <> target")
    return (
        non_loop_edges.select(least(*ENDPOINT_COLUMNS), greatest(*ENDPOINT_COLUMNS))
        .toDF(*ENDPOINT_COLUMNS)
        .distinct()
    )

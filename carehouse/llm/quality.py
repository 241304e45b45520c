"""An interpretable quality classifier: a sparse rule ensemble (Friedman and Popescu, 2008).

Every path in a random forest of shallow trees is a candidate rule over text statistics. Lasso
logistic regression selects a small subset, which is compiled into a single column expression.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    expr,
    lit,
    struct,
    xxhash64,
)

from carehouse.llm.rows import unused_column_name, text_or_empty
from carehouse.llm.text_statistics import TextStatistics, statistics
from carehouse.sources.folders import materialize

# Matches one branch in an MLlib tree's `toDebugString`. The indentation encodes its depth.
TREE_BRANCH_PATTERN = re.compile(
    r"^  ( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$", re.MULTILINE
)
LASSO_STEPS, LASSO_TOLERANCE = 10_000, 1e-6


class Condition(NamedTuple):
    statistic: str
    comparison: str
    bound: float


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """Models the log-odds of good quality as the intercept plus the weights of matching rules."""

    intercept: float
    weights: dict[Rule, float] = field(default_factory=dict)

    def probability(self, statistics_column: str) -> Column:
        """Compile the model into an expression over a struct column of text statistics."""
        terms = [f"{self.intercept!r}D"] + [
            f"if({_rule_to_sql(rule, statistics_column)}, {weight!r}D, 0D)"
            for rule, weight in self.weights.items()
        ]
        return expr(f"1 / (1 + exp(-({' + '.join(terms)})))")

    def to_json(self) -> str:
        rules = [
            {"when": rule, "weight": weight} for rule, weight in self.weights.items()
        ]
        return json.dumps({"intercept": self.intercept, "rules": rules})

    @classmethod
    def from_json(cls, text: str) -> RuleEnsemble:
        data = json.loads(text)
        weights = {
            tuple(map(Condition._make, r["when"])): r["weight"] for r in data["rules"]
        }
        return cls(data["intercept"], weights)


def fit_rules(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    id_column: str = "doc_id",
    text_column: str = "text",
    *,
    max_training_rows: int = 20_000,
    num_trees: int = 24,
    max_depth: int = 4,
    penalty: float = 2e-4,
    seed: int = 1,
) -> RuleEnsemble:
    """Train a rule ensemble on documents labelled 1 (good) or 0, using only text features.

    At most `max_training_rows` labelled documents are sampled by id hash, so the model does not
    depend on partitioning. A higher `penalty` selects fewer rules.

    Null ids and labels other than 0 and 1 are ignored. Duplicate ids count as one example with the
    majority label, or 1 on a tie. If either class is missing, the model has no rules and predicts
    the smoothed positive rate, which is 0.5 for an empty training set.
    """
    texts = docs.select(
        col(id_column).alias("id"), text_or_empty(text_column).alias("text")
    )
    sampled_labels = (
        labels.select(
            col(id_column).alias("id"), col(label_column).cast("int").alias("label")
        )
        .filter("label IN (0, 1)")
        .groupBy("id")
        .agg(F.round(avg("label")).alias("label"))
        .join(texts.select("id"), "id", "left_semi")
        .orderBy(xxhash64(lit(seed), "id"), "id")
        .limit(max_training_rows)
    )
    features = materialize(
        texts.join(broadcast(sampled_labels), "id")
        .select(
            "id",
            "label",
            statistics(docs.sparkSession, col("text")).alias("statistics"),
        )
        .groupBy("id", "label")
        .agg(F.min("statistics").alias("statistics"))
    )
    # Bootstrap sampling depends on row order, so sort the bounded sample for reproducibility.
    examples = features.coalesce(1).sortWithinPartitions("id")
    sample = examples.select("label", "statistics.*").toArrow()
    is_positive = sample["label"].to_numpy() == 1
    rules = (
        _generate_candidate_rules(examples, num_trees, max_depth, seed)
        if 0 < is_positive.sum() < len(is_positive)
        else []
    )
    if not rules:
        return RuleEnsemble(
            math.log((is_positive.sum() + 1) / ((~is_positive).sum() + 1))
        )

    # Deduplicate rules that match the same examples. The shortest is the least likely to overfit.
    longest_first = sorted(rules, key=len, reverse=True)
    rules = list(
        {
            _evaluate_rule(rule, sample).tobytes(): rule for rule in longest_first
        }.values()
    )
    rule_matrix = np.column_stack([_evaluate_rule(rule, sample) for rule in rules])
    intercept, weights = fit_lasso_logistic(rule_matrix, is_positive, penalty)
    return RuleEnsemble(
        intercept, {rule: weight for rule, weight in zip(rules, weights) if weight}
    )


def fit_lasso_logistic(
    features: np.ndarray, labels: np.ndarray, penalty: float
) -> tuple[float, list[float]]:
    """Fit a lasso logistic regression on boolean features and return the intercept and weights.

    Uses accelerated proximal gradient descent.
    """
    packed_rows = np.packbits(np.column_stack([features, labels]), axis=1)
    _, unique_indices, counts = np.unique(
        packed_rows, axis=0, return_index=True, return_counts=True
    )
    sample_weights = counts / len(labels)
    means = sample_weights @ features[unique_indices]
    design = np.column_stack(
        [features[unique_indices] - means, np.ones(len(unique_indices))]
    )
    step_size = 4 / np.linalg.eigvalsh(design.T * sample_weights @ design)[-1]
    shrinkage = np.append(np.full(len(means), step_size * penalty), 0)

    weights = lookahead = np.zeros(len(shrinkage))
    for iteration in range(LASSO_STEPS):
        error = (1 + np.tanh(design @ lookahead / 2)) / 2 - labels[unique_indices]
        updated = lookahead - step_size * (sample_weights * error) @ design
        weights, previous_weights = (
            updated - np.clip(updated, -shrinkage, shrinkage),
            weights,
        )
        if np.abs(weights - lookahead).max() < step_size * LASSO_TOLERANCE:
            break
        lookahead = weights + iteration / (iteration + 3) * (weights - previous_weights)
    return float(weights[-1] - means @ weights[:-1]), weights[:-1].tolist()


def score_quality(
    docs: DataFrame, model: RuleEnsemble, text_column: str = "text"
) -> DataFrame:
    """Add `score`, the probability of good quality, to every row without a shuffle.

    The score depends only on the text, so identical texts and duplicate rows get the same score. A
    null or empty text is scored with all statistics set to 0.
    """
    statistics_column = unused_column_name(docs, "statistics")
    return (
        docs.withColumn(
            statistics_column, statistics(docs.sparkSession, text_or_empty(text_column))
        )
        .withColumn("score", model.probability(statistics_column))
        .drop(statistics_column)
    )


def drop_low_quality(
    docs: DataFrame, model: RuleEnsemble, min_score: float, text_column: str = "text"
) -> DataFrame:
    """Return the rows that score at least `min_score`, preserving the input columns."""
    wrapped = docs.select(struct("*").alias("row"), col(text_column).alias("text"))
    return (
        score_quality(wrapped, model).filter(col("score") >= min_score).select("row.*")
    )


def _generate_candidate_rules(
    examples: DataFrame, num_trees: int, max_depth: int, seed: int
) -> list[Rule]:
    forest = RandomForestClassifier(
        numTrees=num_trees,
        maxDepth=max_depth,
        maxBins=512,
        minInstancesPerNode=2,
        seed=seed,
    ).fit(
        examples.select(
            "label", array_to_vector(array("statistics.*")).alias("features")
        )
    )
    return sorted(
        {rule for tree in forest.trees for rule in parse_tree_paths(tree.toDebugString)}
    )


def parse_tree_paths(debug_string: str) -> Iterator[Rule]:
    """Yield the conditions on the path to each tree node.

    When conditions share a statistic and comparison, only the tightest bound is kept.
    """
    path: list[Condition] = []
    for indent, feature, comparison, bound in TREE_BRANCH_PATTERN.findall(debug_string):
        statistic = TextStatistics._fields[int(feature)]
        path[len(indent) :] = [Condition(statistic, comparison, float(bound))]
        yield tuple(sorted({condition[:2]: condition for condition in path}.values()))


def _evaluate_rule(rule: Rule, sample: pa.Table) -> np.ndarray:
    masks = [
        (sample[name].to_numpy() <= bound) == (op == "<=") for name, op, bound in rule
    ]
    return np.logical_and.reduce(masks)


def _rule_to_sql(rule: Rule, column: str) -> str:
    return " AND ".join(f"{column}.{name} {op} {bound!r}D" for name, op, bound in rule)

import math
import zlib

import numpy as np
import pytest

from carehouse.llm import queries
from carehouse.llm.quality import (
    RuleEnsemble,
    drop_low_quality,
    fit_rules,
    fit_lasso_logistic,
    score_quality,
    parse_tree_paths,
)
from carehouse.llm.text_statistics import compute_statistics
from tests.llm.support import EDGE_CASE_TEXTS, corpus, generate_text, read_rows, table
from tests.support import to_multiset, get_final_plan


def labels(spark, rows):
    return table(spark, "doc_id long, quality int", rows)


@pytest.fixture(scope="module")
def examples(spark):
    # Documents with odd IDs are synthetic spam.
    docs = [
        (n, "BUY!! " * (20 + n) if n % 2 else generate_text(n, 20 + n))
        for n in range(80)
    ]
    return corpus(spark, docs), labels(spark, [(n, 1 - n % 2) for n in range(80)])


@pytest.fixture(scope="module")
def model(examples):
    return fit_rules(*examples)


def test_held_out_documents_are_classified_accurately(
    spark, sample_dir, sample_texts, monkeypatch
):
    train_ids = set()

    def fit_rules_spy(docs, labels_df):
        train_ids.update(to_multiset(labels_df, "doc_id"))
        return fit_rules(docs, labels_df)

    monkeypatch.setattr(queries, "fit_rules", fit_rules_spy)
    scores = {
        row.doc_id: row for row in queries.quality_scores(spark, sample_dir).collect()
    }
    held_out_ids = {n for n in sample_texts if zlib.crc32(str(n).encode()) % 5 == 0}
    assert (
        set(scores) == set(sample_texts) and train_ids and not train_ids & held_out_ids
    )
    assert {n for n, row in scores.items() if row.held_out} == held_out_ids
    assert all(
        0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in scores.values()
    )
    ground_truth = [
        row for row in read_rows(sample_dir, "labels") if row["doc_id"] in held_out_ids
    ]
    for label in (0, 1):
        predicted = [
            scores[row["doc_id"]].predicted
            for row in ground_truth
            if row["quality"] == label
        ]
        assert predicted.count(label) >= 0.9 * len(predicted) > 0


def test_compute_statistics():
    stats = compute_statistics("Go go go!\n\nÉté 42\nÉté 42")
    assert (stats.characters, stats.words, stats.words_per_line) == (24, 7, 7 / 3)
    assert (stats.upper_share, stats.digit_share) == (3 / 24, 4 / 24)
    assert stats.distinct_word_share == pytest.approx(5 / 7)
    assert (stats.repeated_line_share, stats.symbol_ending_share) == (1 / 3, 1 / 7)
    assert not any(compute_statistics(""))


def test_distinct_word_share_does_not_penalize_long_texts():
    part = generate_text(1, 1000)
    assert compute_statistics(f"{part} " * 50).distinct_word_share == pytest.approx(
        compute_statistics(part).distinct_word_share
    )


def test_each_tree_path_is_parsed_into_a_rule():
    debug_string = """DecisionTreeClassificationModel: depth=2
  If (feature 1 <= 9.5)
   If (feature 1 <= 2.5)
    Predict: 0.0
   Else (feature 1 > 2.5)
    Predict: 1.0
  Else (feature 1 > 9.5)
   Predict: 0.0
"""
    assert list(parse_tree_paths(debug_string)) == [
        (("words", "<=", 9.5),),
        (("words", "<=", 2.5),),
        (("words", "<=", 9.5), ("words", ">", 2.5)),
        (("words", ">", 9.5),),
    ]


def test_lasso_converges_and_drops_uninformative_rules():
    rng = np.random.RandomState(1)
    features = rng.rand(5000, 12) < 0.4
    targets = rng.rand(5000) < 1 / (
        1 + np.exp(1 - 3 * features[:, 0] + 2 * features[:, 1])
    )
    intercept, weights = fit_lasso_logistic(features, targets, penalty=0.01)
    residuals = 1 / (1 + np.exp(-intercept - features @ weights)) - targets
    gradient = residuals @ features / len(targets)
    assert weights[0] > 2 and weights[1] < -1 and not any(weights[2:])
    assert [residuals.mean(), *gradient[:2]] == pytest.approx(
        [0, -0.01, 0.01], abs=1e-5
    )
    assert np.abs(gradient[2:]).max() < 0.01


def test_score_expression_matches_reference_on_edge_case_rows(spark, model):
    def reference_score(text):
        stats = compute_statistics(text or "")._asdict()
        log_odds = model.intercept + sum(
            weight
            for rule, weight in model.weights.items()
            if all(
                (stats[name] <= threshold) == (op == "<=")
                for name, op, threshold in rule
            )
        )
        return 1 / (1 + math.exp(-log_odds))

    texts = [
        None,
        *EDGE_CASE_TEXTS,
        generate_text(1, 300_000),
        "BUY!! " * 50,
        "BUY!! " * 50,
    ]
    docs = corpus(spark, [(None, text) for text in texts])
    scored = score_quality(docs, RuleEnsemble.from_json(model.to_json())).select(
        "score"
    )
    assert [row.score for row in scored.collect()] == pytest.approx(
        list(map(reference_score, texts))
    )
    assert reference_score(texts[-3]) > 0.9 and reference_score(texts[-1]) < 0.1

    filtered = drop_low_quality(docs, model, 0.3)
    assert filtered.columns == docs.columns
    assert to_multiset(filtered, "score") == {
        "theirs": sum(reference_score(text) >= 0.3 for text in texts)
    }
    plan = get_final_plan(filtered)
    assert plan.count("in_portions(") == 1 and "Exchange" not in plan


def test_model_is_independent_of_partitioning_and_duplicates(examples, model):
    docs, labels_df = examples
    assert (
        fit_rules(
            docs.union(docs).repartition(5), labels_df.union(labels_df).repartition(3)
        )
        == model
    )


def test_strong_regularization_drops_all_rules(examples, model):
    assert model.weights and not fit_rules(*examples, penalty=1.0).weights


def test_insufficient_labels_yield_intercept_only_model(spark, examples):
    docs, _ = examples
    single_class_labels = labels(
        spark, [(0, 1), (2, 1), (2, 0), (4, None), (None, 0), (6, 7), (999, 0)]
    )
    assert fit_rules(docs, single_class_labels) == RuleEnsemble(math.log(3))
    assert fit_rules(docs, single_class_labels, max_training_rows=1) == RuleEnsemble(
        math.log(2)
    )
    untrained_model = fit_rules(corpus(spark, []), single_class_labels)
    assert drop_low_quality(docs, untrained_model, 0.5).count() == 80
    assert score_quality(corpus(spark, []), untrained_model).count() == 0

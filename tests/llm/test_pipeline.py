from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.support import corpus, generate_text, read_rows
from tests.llm.test_near_dedup import brute_force_dedup
from tests.llm.test_pii import reference_summary
from tests.support import to_multiset

EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, "a"),
    (3, "a"),
    (None, "b"),
    (4, generate_text(1, 50_000)),
]


def test_pipeline_applies_each_stage_and_reuses_completed_outputs(
    spark, sample_dir, sample_texts, location, monkeypatch
):
    pieces = corpus_pipeline.run(spark, sample_dir, location)
    stage_outputs = [
        spark.read.parquet(f"{location}/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    input_dtypes = spark.read.parquet(f"{sample_dir}/documents.parquet").dtypes
    assert all(docs.dtypes == input_dtypes for docs in stage_outputs)
    filtered, exact_deduped, near_deduped, redacted = (
        dict(to_multiset(docs, "doc_id", "text").keys()) for docs in stage_outputs
    )

    labels = read_rows(sample_dir, "labels")
    assert sum(
        (row["doc_id"] in filtered) == row["quality"] for row in labels
    ) >= 0.97 * len(labels)
    assert filtered.items() < sample_texts.items()
    assert set(exact_deduped) == set(
        {filtered[n].encode().lower(): n for n in sorted(filtered)}.values()
    )
    assert (
        set(near_deduped)
        == {n for n, _, _, kept in brute_force_dedup(exact_deduped, 5) if kept}
        < set(exact_deduped)
    )
    pii_doc_ids = {
        n for n, text in near_deduped.items() if any(reference_summary(text)[:4])
    }
    assert (
        {n for n in near_deduped if redacted[n] != near_deduped[n]}
        == pii_doc_ids
        != set()
    )
    assert not any(any(reference_summary(text)[:4]) for text in redacted.values())
    assert stage_outputs[-1].filter("n_chars <> length(text)").isEmpty()
    assert set(to_multiset(pieces, "doc_id")) == set(redacted)

    uncallable_stages = [(name, None) for name, _ in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", uncallable_stages)
    assert corpus_pipeline.run(spark, sample_dir, location).count() == pieces.count()


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("exact_dedup", [2, 3, None, 4]),
        ("near_dedup", [1, 2, 3, None, 4]),
        ("pii", [1, 2, 3, 3, None, 4]),
        ("packing", [1, 2, 3, 3, None, 4]),
    ],
)
def test_downstream_stages_handle_edge_case_rows_and_empty_tables(
    spark, sample_dir, name, expected
):
    stage = dict(corpus_pipeline.STAGES)[name]
    docs = corpus(spark, EDGE_CASE_ROWS)
    result = stage(spark, docs, sample_dir)
    if name == "packing":
        result = result.filter("start = 0")
    else:
        assert result.columns == docs.columns
    assert to_multiset(result, "doc_id") == Counter(expected)
    assert stage(spark, docs.limit(0), sample_dir).collect() == []


def test_quality_stage_keeps_all_edge_case_rows_without_labels(spark, tmp_path):
    docs = corpus(spark, EDGE_CASE_ROWS)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    docs.selectExpr("doc_id", "int(NULL) AS quality").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert to_multiset(
        corpus_pipeline.filter_quality(spark, docs, str(tmp_path))
    ) == to_multiset(docs)
    assert (
        corpus_pipeline.filter_quality(spark, docs.limit(0), str(tmp_path)).collect()
        == []
    )

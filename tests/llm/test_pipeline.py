"""Test that each pipeline stage consumes the output of the previous stage."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from claimloom.llm.queries import (
    BASE_STATISTICS_SQL,
    SHINGLE_COMPONENTS_SQL,
    read_corpus_table,
)
from tests.llm.corpus import (
    make_edge_case_documents,
    run_duckdb_query,
    table,
    with_clashing_columns,
)
from tests.support import get_test_data_dir, collect_sorted_values


def count_doc_ids(df) -> Counter:
    return Counter(doc_id for (doc_id,) in collect_sorted_values(df, "doc_id"))


@pytest.fixture
def results(monkeypatch):
    """Capture the stored output of each stage as the pipeline runs."""
    original_store = corpus_pipeline.store
    stage_outputs = []

    def store_and_capture(df):
        stage_outputs.append(original_store(df))
        return stage_outputs[-1]

    monkeypatch.setattr(corpus_pipeline, "store", store_and_capture)
    return stage_outputs


def test_each_stage_output_propagates_downstream(spark, results):
    data_dir = get_test_data_dir("sf0.01")
    corpus_pipeline.run(spark, data_dir)
    classified_df, filtered_df, deduplicated_df, mixed_df, encoded_df = results
    assert all(
        df.columns == read_corpus_table(spark, data_dir).columns for df in results[:-1]
    )

    labels_df = read_corpus_table(spark, data_dir, "labels")
    # Very short documents have near-neutral importance weights, so they can be sampled by chance.
    assert not count_doc_ids(labels_df.filter("quality = 0")) & (
        count_doc_ids(classified_df.filter("n_chars > 50")) | count_doc_ids(filtered_df)
    )
    assert (
        len(
            count_doc_ids(labels_df.filter("quality = 1"))
            - count_doc_ids(classified_df)
        )
        <= 2
    )
    passing_ids = Counter(
        row[0]
        for row in run_duckdb_query(BASE_STATISTICS_SQL, documents=classified_df)
        if not row[-1]
    )
    assert count_doc_ids(
        filtered_df
    ) <= passing_ids and filtered_df.count() > 0.99 * len(passing_ids)
    assert count_doc_ids(deduplicated_df) == Counter(
        {
            row[2]
            for row in run_duckdb_query(SHINGLE_COMPONENTS_SQL, documents=filtered_df)
        }
    )

    word_counts = [
        sum(len(text.split()) for (text,) in collect_sorted_values(df, "text"))
        for df in (deduplicated_df, mixed_df)
    ]
    assert word_counts[1] == pytest.approx(1.5 * word_counts[0], rel=0.02)
    assert (
        count_doc_ids(encoded_df)
        == count_doc_ids(mixed_df)
        <= count_doc_ids(deduplicated_df) + count_doc_ids(deduplicated_df)
    )


@pytest.mark.parametrize("rows", [make_edge_case_documents(), []], ids=["odd", "empty"])
def test_handles_edge_case_and_empty_corpora(spark, results, rows, tmp_path):
    docs = with_clashing_columns(table(spark, rows))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels_df = table(
        spark,
        [(row[0], quality) for row in rows for quality in (1, None)],
        "doc_id long, quality int",
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    encoded_df = corpus_pipeline.run(spark, str(tmp_path))
    assert all(df.columns == docs.columns for df in results[:-1])
    assert count_doc_ids(results[2]) == Counter([-4, -7, -8, -8, None] if rows else [])
    assert count_doc_ids(encoded_df) == count_doc_ids(results[3])

"""Test importance resampling against held-out labels and expected sampling probabilities."""

from __future__ import annotations

import math

import pytest

from claimloom.llm.importance import ResamplingConfig, keep_resampled, resample
from claimloom.llm.queries import (
    sample_positive_documents,
    read_corpus_table,
    resampled_documents,
)
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_edge_case_documents,
    table,
    with_clashing_columns,
)
from tests.support import (
    assert_rows,
    get_test_data_dir,
    collect_rows,
    collect_sorted_values,
)


def compute_keep_rate_by_quality(resampled_df, labels_df) -> dict[int, float]:
    labelled_df = resampled_df.join(labels_df, "doc_id").selectExpr(
        "quality", "int(kept)"
    )
    return dict(collect_rows(labelled_df.groupBy("quality").avg("kept")))


def test_keeps_high_quality_and_drops_low_quality_held_out_documents(spark):
    docs, labels_df = (
        read_corpus_table(spark, get_test_data_dir("sf0.1"), name)
        for name in ("documents", "labels")
    )
    resampled_df = resample(
        docs, sample_positive_documents(docs, labels_df.filter("doc_id % 2 = 0"))
    )
    keep_rates = compute_keep_rate_by_quality(
        resampled_df, labels_df.filter("doc_id % 2 = 1")
    )
    assert keep_rates[1] > 0.99 and keep_rates[0] < 0.01


def test_small_label_set_generalizes_to_unlabelled_documents(spark):
    data_dir = get_test_data_dir("sf0.001")
    resampled_df = resampled_documents(spark, data_dir)
    labels_df = read_corpus_table(spark, data_dir, "labels")
    unlabelled_df = resampled_df.join(labels_df, "doc_id", "anti")
    assert compute_keep_rate_by_quality(resampled_df, labels_df) == {0: 0.0, 1: 1.0}
    assert unlabelled_df.filter("kept").count() > 0.8 * unlabelled_df.count()


def test_samples_in_proportion_to_likelihood_ratio_weights(spark):
    docs = spark.range(20_000).selectExpr(
        "id doc_id", "if(id % 2 = 0, 'plum', 'pear') text"
    )
    target_df = spark.range(40_000).selectExpr("if(id % 4 > 0, 'plum', 'pear') text")
    resampled_df = resample(
        docs, target_df, ResamplingConfig(k=600, buckets=101, shrinkage=0)
    )
    log_weights = dict(
        collect_rows(resampled_df.select("text", "log_weight").distinct())
    )
    assert log_weights == pytest.approx(
        {"plum": math.log(1.5), "pear": math.log(0.5)}, abs=0.01
    )
    sample_counts = dict(
        collect_rows(resampled_df.filter("kept").groupBy("text").count())
    )
    assert sum(sample_counts.values()) == 600
    assert sample_counts["plum"] == pytest.approx(450, abs=35)


def test_handles_edge_case_documents_regardless_of_row_order(spark):
    docs = table(spark, make_edge_case_documents())
    resampled_df = resample(with_clashing_columns(docs), docs.filter("doc_id = -4"))
    assert resampled_df.count() == docs.count()
    assert (
        collect_sorted_values(resampled_df.filter("doc_id > -4"), "log_weight")
        == [(0.0,)] * 3
    )
    assert (
        len(set(collect_sorted_values(resampled_df.filter("doc_id = -6"), "draw"))) == 1
    )
    assert_conflicting_columns_preserved(resampled_df, {"Kept"})
    repartitioned_result_df = resample(docs.repartition(3), docs.filter("doc_id = -4"))
    assert_rows(
        resampled_df.select(repartitioned_result_df.columns), repartitioned_result_df
    )


@pytest.mark.parametrize("k", [0, 1, 4, 9])
def test_filter_resampled_returns_top_k_sampled_rows(spark, k):
    docs = table(spark, make_edge_case_documents())
    target_df = docs.filter("doc_id is null")
    config = ResamplingConfig(k=k, shrinkage=0)
    assert_rows(
        keep_resampled(docs, target_df, config),
        resample(docs, target_df, config).filter("kept")[docs.columns],
    )


def test_subsampled_target_preserves_accuracy(spark):
    docs, labels_df = (
        read_corpus_table(spark, get_test_data_dir("sf0.1"), name)
        for name in ("documents", "labels")
    )
    target_df = sample_positive_documents(docs, labels_df, sample_size=1000)
    assert target_df.count() == pytest.approx(1000, rel=0.1)
    keep_rates = compute_keep_rate_by_quality(
        resample(docs, target_df), labels_df.join(target_df, "doc_id", "anti")
    )
    assert keep_rates[1] > 0.99 and keep_rates[0] < 0.01


def test_empty_target_keeps_all_rows_and_empty_input_returns_no_rows(spark):
    docs = with_clashing_columns(table(spark, make_edge_case_documents()))
    empty_df = table(spark, [])
    assert_rows(keep_resampled(docs, empty_df), docs)
    assert resample(empty_df, docs).isEmpty()

"""Tests for quality rules and their underlying robust estimators. The low-quality texts are synthetic."""

from __future__ import annotations

import random

import numpy as np
import pytest

from claimloom.llm.quality_rules import STATISTICS, judge_quality, keep_quality
from claimloom.llm.queries import (
    BASE_STATISTICS_SQL,
    document_quality,
    read_corpus_table,
)
from claimloom.llm.robust import MinCovDet, chi_square_quantile
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    assert_native_plan,
    make_edge_case_documents,
    generate_prose,
    run_duckdb_query,
    table,
    with_clashing_columns,
)
from tests.support import (
    assert_rows,
    get_test_data_dir,
    collect_rows,
    collect_sorted_values,
)

BASE_COLUMNS = ["doc_id", *STATISTICS, "base_failed"]


def test_corpus_quality_matches_reference_sql_and_labels(spark):
    data_dir = get_test_data_dir("sf0.01")
    quality_df = document_quality(spark, data_dir)
    assert_rows(
        quality_df.select(BASE_COLUMNS),
        run_duckdb_query(BASE_STATISTICS_SQL, documents=data_dir),
    )
    labelled_df = quality_df.join(
        read_corpus_table(spark, data_dir, "labels"), "doc_id"
    )
    assert labelled_df.filter("kept != (quality = 1 and not base_failed)").count() <= 2


def test_computes_edge_case_statistics_and_applies_only_base_rules_to_small_corpus(
    spark,
):
    expected_stats = {
        "a a a a": (4, 4, 0, 0, 4),
        "a b c x a b c y": (8, 8, 0, 0, 6),
        "#é\n \n \n#é\n#é \n<>": (4, 8, 5, 1, 0),
    }
    docs = table(
        spark,
        make_edge_case_documents()[:-2]
        + [(doc_id, text, None, None) for doc_id, text in enumerate(expected_stats)],
    )
    quality_df = judge_quality(with_clashing_columns(docs))
    assert_rows(
        quality_df.filter("doc_id >= 0").select(STATISTICS),
        list(expected_stats.values()),
    )
    assert_rows(
        quality_df.select(BASE_COLUMNS).distinct(),
        run_duckdb_query(BASE_STATISTICS_SQL, documents=docs.distinct()),
    )
    assert (
        quality_df.filter("kept != base_failed and distance is null").count()
        == docs.count()
    )
    assert_conflicting_columns_preserved(quality_df, {"Kept"})
    assert_native_plan(quality_df)


def test_detects_outliers_per_language_and_source_despite_heavy_contamination(spark):
    rng = random.Random(6)
    rows = [(generate_prose(rng, 150), "en", "web") for _ in range(100)]
    rows += [(generate_prose(rng, 150, syllables=9), "en", None) for _ in range(60)]
    rows += [(generate_prose(rng, 150).upper(), None, f"small {i}") for i in range(60)]
    num_inliers = len(rows)
    rows += [
        (generate_prose(rng, 150).replace(" ", "### "), "en", "web") for _ in range(45)
    ]
    rows += [(generate_prose(rng, 150).upper(), "en", "web")] * 300
    rows += [
        (generate_prose(rng, 150, syllables=9), "en", "web"),
        (generate_prose(rng, 150), None, "small"),
    ]
    docs = with_clashing_columns(
        table(spark, [(doc_id or None, *row) for doc_id, row in enumerate(rows)])
    )
    assert_rows(
        keep_quality(docs), docs.filter(f"doc_id is null or doc_id < {num_inliers}")
    )


def test_rejects_mostly_duplicate_lines_but_allows_moderate_repetition(spark):
    rng = random.Random(6)
    texts = [generate_prose(rng, 300, syllables=5) for _ in range(100)]
    texts.append(generate_prose(rng, 300, syllables=5) + "\nkalomir" * 16)
    num_inliers = len(texts)
    # Eight of this document's ten lines duplicate an earlier line.
    texts.append(
        generate_prose(rng, 600, syllables=5).replace("\n", " ") + "\nkalomir" * 9
    )
    quality_df = judge_quality(
        table(spark, [(doc_id, text, "en", "web") for doc_id, text in enumerate(texts)])
    )
    assert_rows(
        quality_df.select("doc_id", "base_failed", "kept"),
        [(doc_id, False, doc_id < num_inliers) for doc_id in range(len(texts))],
    )


def test_min_cov_det_is_robust_to_tight_outlier_cluster(spark):
    rng = np.random.default_rng(6)
    covariance = np.array([[1.0, 0.9, 0.0], [0.9, 1.0, 0.2], [0.0, 0.2, 2.0]])
    inliers = rng.multivariate_normal([5, -3, 0], covariance, 3500)
    # These points are within the normal range on each axis but violate the correlation structure.
    outliers = rng.normal([7, -5, 0], 0.5, (1200, 3))
    rows = [(1, point.tolist()) for point in [*inliers, *outliers]] + [
        (2, [1.0, 1.0, 1.0])
    ] * 50
    models_df = (
        MinCovDet([0.001] * 3)
        .fit(table(spark, rows, "cohort long, point array<double>"))
        .table
    )
    (_, centre, precision), (_, constant_cohort_centre, _) = collect_sorted_values(
        models_df, "cohort", "centre", "precision"
    )
    assert centre == pytest.approx([5, -3, 0], abs=0.1)
    assert np.linalg.inv(np.reshape(precision, (3, 3))) == pytest.approx(
        covariance, abs=0.15
    )
    assert constant_cohort_centre == pytest.approx([1, 1, 1])


def test_chi_square_quantiles_approximate_reference_values():
    assert [
        chi_square_quantile(0.975, 6),
        chi_square_quantile(0.5, 3),
    ] == pytest.approx([14.449, 2.366], rel=0.01)


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(judge_quality(table(spark, []))) == []

"""Test that mixing reaches each source's target size and samples documents with the correct probabilities."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from claimloom.llm.mixing import MixConfig, apply_mix, plan_mix, weights_by_name
from claimloom.llm.queries import source_mix, training_mix
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    assert_native_plan,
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


def compute_reference_mix_targets(source_sizes: dict) -> dict:
    """Compute training mix targets by capping sources and redistributing the budget until none exceeds its cap."""
    names = sorted(source_sizes, key=lambda name: (name is None, name))
    weights = {name: [5, 2, 1][i % 3] for i, name in enumerate(names)}
    targets = {}
    while True:
        remaining_budget = 1.5 * sum(source_sizes.values()) - sum(targets.values())
        allocations = {
            name: remaining_budget * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        sources_over_cap = [
            name
            for name, allocation in allocations.items()
            if allocation > 2 * source_sizes[name]
        ]
        if not sources_over_cap:
            return targets | allocations
        for name in sources_over_cap:
            targets[name] = 2.0 * source_sizes[name]
            del weights[name]


def assert_near_targets(mix_plan_df) -> None:
    aggregations = [
        F.sum("size"),
        F.sum(F.col("size") * F.col("copies")),
        F.max("size"),
        F.max("copies"),
    ]
    source_stats = collect_rows(
        mix_plan_df.groupBy("source", "source_size", "target").agg(*aggregations)
    )
    expected = compute_reference_mix_targets(
        {source: size for source, size, *_ in source_stats}
    )
    for (
        source,
        source_size,
        target,
        total_size,
        sampled_size,
        max_doc_size,
        max_copies,
    ) in source_stats:
        assert (source_size, target) == (total_size, pytest.approx(expected[source]))
        assert abs(sampled_size - target) <= max_doc_size / 2 + 1e-6
        assert max_copies <= 2


def test_corpus_sources_are_within_tolerance_of_targets(spark):
    mix_plan_df = source_mix(spark, get_test_data_dir("sf0.01"))
    assert_near_targets(mix_plan_df)
    assert_native_plan(mix_plan_df)


def test_edge_case_documents_get_planned_copies_regardless_of_row_order(spark):
    rows = make_edge_case_documents() + [
        (doc_id, "a b c", None, source)
        for doc_id, source in enumerate(["Ａ", "🙂", None] * 9)
    ]
    docs = with_clashing_columns(table(spark, rows))
    mix_plan_df = plan_mix(docs, training_mix())
    assert_near_targets(mix_plan_df)
    assert_conflicting_columns_preserved(mix_plan_df, {"size"})
    assert collect_sorted_values(mix_plan_df.filter("size = 0"), "copies") == [(0,)] * 3
    mixed_df = apply_mix(docs.repartition(5), training_mix())
    assert mixed_df.columns == docs.columns
    expected = [
        row[:2]
        for row in collect_sorted_values(mix_plan_df, "doc_id", "text", "copies")
        for _ in range(row[2])
    ]
    assert_rows(mixed_df.select("doc_id", "text"), expected)


def test_applies_weighted_sampling_on_top_of_guaranteed_copies(spark):
    docs = spark.range(30_000).selectExpr(
        "id doc_id",
        "if(id % 2 = 0, 'one', 'two words') text",
        "if(id < 24000, 'wanted', 'other') source",
    )
    # 12,000 documents of each size, at 0.65 and 1.3 expected copies, yield 39,000 words from a 45,000-word corpus.
    config = MixConfig(
        weights_by_name({"wanted": 1}),
        scale=39 / 45,
        preference=lambda magnitude: magnitude,
    )
    copy_stats_df = (
        plan_mix(docs, config)
        .groupBy("source", "size")
        .agg(F.min("copies"), F.max("copies"), F.avg("copies"))
    )
    assert collect_sorted_values(copy_stats_df, "*") == [
        ("other", 1, 0, 0, 0.0),
        ("other", 2, 0, 0, 0.0),
        ("wanted", 1, 0, 1, pytest.approx(0.65, abs=0.015)),
        ("wanted", 2, 1, 2, pytest.approx(1.3, abs=0.015)),
    ]


def test_assigns_max_copies_when_budget_exceeds_all_caps(spark):
    docs = table(spark, [(1, "a", None, "x"), (2, "b c", None, None)])
    mix_plan_df = plan_mix(
        docs, MixConfig(weights_by_name({None: 9}, default=1), scale=10, max_copies=3)
    )
    assert_rows(
        mix_plan_df.select("doc_id", "target", "copies"), [(1, 3.0, 3), (2, 6.0, 3)]
    )


def test_empty_input_returns_no_rows(spark):
    assert apply_mix(table(spark, []), training_mix()).isEmpty()

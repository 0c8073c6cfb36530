"""Test NN-descent against a brute-force comparison of all vector pairs."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from claimloom.llm import neighbours
from claimloom.llm.neighbours import NNDescentConfig, find_near_duplicates
from claimloom.llm.vectors import add_sketches, compare_within_buckets
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    table,
    with_clashing_columns,
)
from tests.support import assert_rows, collect_rows

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, label int"
NAN, INF = float("nan"), float("inf")


def run_neighbour_search(spark, vectors: np.ndarray, config: NNDescentConfig):
    """Search the vectors under a single label and return the result along with the ground-truth links."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    true_links = set(
        map(
            tuple,
            np.argwhere(
                np.triu(unit_vectors @ unit_vectors.T >= config.threshold, 1)
            ).tolist(),
        )
    )
    rows = [(vec_id, vector.tolist(), 0) for vec_id, vector in enumerate(vectors)]
    return (
        find_near_duplicates(table(spark, rows, EMBEDDINGS_SCHEMA), config),
        true_links,
    )


def test_fully_links_cluster_larger_than_neighbour_list_and_leaf_size(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "_PART_SIZE", 100)
    vectors = np.random.default_rng(10).normal(size=(900, 32))
    vectors[600:] = vectors[0] + 0.05 * vectors[600:]
    result, true_links = run_neighbour_search(
        spark, vectors, NNDescentConfig(trees=2, leaf_size=16)
    )
    assert set(collect_rows(result.links)) == true_links
    assert_rows(
        result.vectors.drop("embedding", "label"),
        [
            (
                (vec_id, 0, vec_id, True)
                if 0 < vec_id < 600
                else (vec_id, 300, 0, vec_id == 0)
            )
            for vec_id in range(900)
        ],
    )


def test_finds_isolated_pairs_near_threshold_and_estimates_recall(spark):
    rng = np.random.default_rng(10)
    base_vectors = rng.normal(size=(1500, 64))
    vectors = np.vstack(
        [base_vectors, base_vectors[:800] + 0.38 * rng.normal(size=(800, 64))]
    )
    recalls = []
    for config in (
        NNDescentConfig(trees=1, leaf_size=32, max_starts=1),
        NNDescentConfig(trees=4),
    ):
        result, true_links = run_neighbour_search(spark, vectors, config)
        links = set(collect_rows(result.links))
        assert links <= true_links and 200 < len(true_links) < 700
        recalls.append(len(links) / len(true_links))
        assert result.recall == pytest.approx(recalls[-1], abs=0.03)
    assert recalls[0] < 0.9 < 0.96 < recalls[1]


def generate_vectors_at_cosines(
    base_vectors: np.ndarray, cosines: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """For each base vector, generate a unit vector with the given cosine similarity to it."""
    unit_vectors = base_vectors / np.linalg.norm(base_vectors, axis=1, keepdims=True)
    orthogonal = rng.normal(size=unit_vectors.shape)
    orthogonal -= (orthogonal * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    return (
        cosines[:, None] * unit_vectors
        + np.sqrt(1 - cosines[:, None] ** 2) * orthogonal
    )


def generate_vectors_with_isolated_pairs(
    num_vectors: int, num_pairs: int
) -> np.ndarray:
    rng = np.random.default_rng(10)
    base_vectors = rng.normal(size=(num_vectors, 64))
    return np.vstack(
        [
            base_vectors,
            generate_vectors_at_cosines(
                base_vectors[:num_pairs], np.full(num_pairs, 0.94), rng
            ),
        ]
    )


def test_reaches_full_recall_on_pairs_too_rare_for_initial_probes(spark):
    result, true_links = run_neighbour_search(
        spark,
        generate_vectors_with_isolated_pairs(3000, 12),
        NNDescentConfig(trees=2, probes=20),
    )
    assert set(collect_rows(result.links)) == true_links and len(true_links) == 12
    assert result.recall == 1


def test_first_start_uses_enough_trees_for_label_with_many_leaves(spark):
    result, true_links = run_neighbour_search(
        spark,
        generate_vectors_with_isolated_pairs(12_000, 300),
        NNDescentConfig(neighbours=1, leaf_size=4, max_starts=1),
    )
    assert len(set(collect_rows(result.links)) & true_links) >= 0.95 * len(true_links)


def test_compares_borderline_pairs_in_full_precision(spark):
    rng = np.random.default_rng(10)
    base_vectors = rng.normal(size=(30, 64))
    paired_vectors = generate_vectors_at_cosines(
        base_vectors, 0.93 + np.tile([1e-10, -1e-10], 15), rng
    )
    result, true_links = run_neighbour_search(
        spark, np.vstack([base_vectors, paired_vectors]), NNDescentConfig(trees=1)
    )
    assert (
        set(collect_rows(result.links))
        == true_links
        == {(vec_id, vec_id + 30) for vec_id in range(0, 30, 2)}
    )


@pytest.mark.parametrize("length", [2, 3, 64, 1024])
@pytest.mark.parametrize("threshold", [-0.2, 0.5, 0.93, 0.9999])
def test_sketches_resolve_most_pairs_without_misclassification(length, threshold):
    rng = np.random.default_rng(length)
    num_pairs = 2_000
    # A heavy-tailed distribution yields vectors with one dominant component, which have the least precise sketches.
    base_vectors = rng.standard_cauchy((num_pairs, length))
    cosines = np.cos(np.arccos(threshold) + rng.normal(scale=0.3, size=num_pairs))
    vectors = np.stack(
        [base_vectors, generate_vectors_at_cosines(base_vectors, cosines, rng)], axis=1
    ).reshape(-1, length)
    nodes = np.arange(2 * num_pairs)
    batch = pa.record_batch(
        {
            "node": nodes,
            "block": 0 * nodes,
            "meeting": nodes // 2,
            "vector": list(vectors),
        }
    )
    sketch_batch = (
        next(add_sketches([batch]))
        .drop_columns("vector")
        .rename_columns({"sketch": "vector"})
    )

    comparisons = (
        pa.Table.from_batches(compare_within_buckets([sketch_batch], threshold, 8))
        .sort_by("node")
        .to_pylist()[::2]
    )
    resolved_pairs = [
        (row, cosine)
        for row, cosine in zip(comparisons, cosines)
        if row["undecided"] is None
    ]
    assert num_pairs / 2 < len(resolved_pairs) < num_pairs
    assert all(
        bool(row["links"]) == (cosine >= threshold) for row, cosine in resolved_pairs
    )


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [1.0, NAN], [INF, 1.0]]
    singletons = (
        [(vector, 1) for vector in invalid_vectors * 2]
        + [([1.0, 0.0], None)] * 2
        + [([1.0, 0.0], 2), ([1.0, 0, 0], 1)]
    )
    # Vectors at 0, 18 and 36 degrees form a chain: only neighbours are linked, regardless of magnitude.
    chain = [
        (4, [1.0, 0.0]),
        (4, [1.0, 0.0]),
        (None, [1.0, 0.0]),
        (3, [95e299, 31e299]),
        (2, [81e-302, 59e-302]),
    ]
    rows = [(100 + i, *row) for i, row in enumerate(singletons)] + [
        (*row, 1) for row in chain
    ]
    result_df = find_near_duplicates(
        with_clashing_columns(table(spark, rows, EMBEDDINGS_SCHEMA))
    ).vectors
    assert_rows(
        result_df.select("vec_id", "n_links", "component_id", "kept"),
        [(100 + i, 0, 100 + i, True) for i in range(len(singletons))]
        + [
            (4, 3, 2, False),
            (4, 3, 2, False),
            (None, 3, 2, False),
            (3, 4, 2, False),
            (2, 1, 2, True),
        ],
    )
    assert_conflicting_columns_preserved(result_df, {"Kept"})


def test_empty_input_returns_no_rows(spark):
    result = find_near_duplicates(table(spark, [], EMBEDDINGS_SCHEMA))
    assert result.vectors.isEmpty() and result.links.isEmpty() and result.recall == 1

"""Test the Jaccard similarity join against a brute-force comparison. The near-duplicates are synthetic."""

from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations

import pytest

from claimloom.llm import jaccard
from claimloom.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
    find_similar_pairs,
)
from claimloom.llm.queries import SHINGLE_COMPONENTS_SQL, near_duplicate_documents
from claimloom.operators import skew
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_edge_case_documents,
    run_duckdb_query,
    table,
    with_clashing_columns,
    generate_words,
)
from tests.support import assert_rows, get_test_data_dir, collect_sorted_values

TEXTS_SCHEMA = "doc_id long, text string"


def generate_near_duplicates(seed: int = 9) -> list[str]:
    """Generate chains and clusters of edited copies above and below the thresholds, plus texts sharing a passage."""
    rng, texts = random.Random(seed), []
    shared_passage = generate_words(rng, 40)
    for size in (1, 4, 5, 8, 20, 60, 200):
        variants = [generate_words(rng, size)]
        for _ in range(30):
            base = rng.choice([variants[0], variants[-1]])
            edit_pos = rng.randrange(size + 1)
            variants.append(
                base[:edit_pos]
                + generate_words(rng, rng.randrange(3))
                + base[edit_pos + rng.randrange(2) :]
            )
        texts += variants
    texts += [
        generate_words(rng, rng.randrange(25)) + shared_passage for _ in range(60)
    ]
    return [" ".join(words) for words in texts]


@pytest.mark.parametrize(
    ("similarity", "seeds"),
    [
        (SimilarityConfig(), range(4, 10)),
        (SimilarityConfig(0.4, width=2, max_matches=3), [9]),
    ],
)
def test_similar_pairs_match_brute_force(spark, similarity, seeds, monkeypatch):
    monkeypatch.setattr(jaccard, "_LANE_TEXTS", 7)
    texts = [text for seed in seeds for text in generate_near_duplicates(seed)]
    width = similarity.width
    unique_docs = {texts.index(text): text.split() for text in texts if text}
    shingles = {
        doc_id: {
            tuple(words[n : n + width]) for n in range(max(len(words) - width, 0) + 1)
        }
        for doc_id, words in unique_docs.items()
    }
    scores = {
        (a, b): Fraction(len(shingles[a] & shingles[b]), len(shingles[a] | shingles[b]))
        for a, b in combinations(shingles, 2)
    }
    threshold = Fraction(str(similarity.threshold))

    pairs_df, members_df = find_similar_pairs(
        table(spark, list(enumerate(texts)), TEXTS_SCHEMA), similarity
    )
    assert threshold in scores.values()
    assert_rows(
        pairs_df,
        [(*pair, float(score)) for pair, score in scores.items() if score >= threshold],
    )
    assert_rows(
        members_df,
        [
            (doc_id, texts.index(text) if text else doc_id)
            for doc_id, text in enumerate(texts)
        ],
    )


def test_groups_match_reference_sql_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(jaccard, "_LANE_TEXTS", 7)
    docs = table(spark, list(enumerate(generate_near_duplicates())), TEXTS_SCHEMA)
    assert_rows(
        near_duplicate_groups(docs).drop("text"),
        run_duckdb_query(SHINGLE_COMPONENTS_SQL, documents=docs),
    )


def test_corpus_groups_match_reference_sql(spark):
    data_dir = get_test_data_dir("sf0.01")
    assert_rows(
        near_duplicate_documents(spark, data_dir),
        run_duckdb_query(SHINGLE_COMPONENTS_SQL, documents=data_dir),
    )


def test_large_duplicate_cluster_needs_fewer_comparisons_than_documents(
    spark, monkeypatch
):
    original_verify = jaccard._verified
    candidate_counts = []

    def count_and_verify(candidates_df, *args):
        candidate_counts.append(candidates_df.count())
        return original_verify(candidates_df, *args)

    monkeypatch.setattr(jaccard, "_verified", count_and_verify)
    base_text = " ".join(generate_words(random.Random(9), 100))
    cluster_rows = [(doc_id, f"{base_text} {doc_id}") for doc_id in range(2000)]
    docs = table(
        spark,
        [*cluster_rows, cluster_rows[0], (5000, ""), (5001, ""), (5002, None)],
        TEXTS_SCHEMA,
    )
    assert collect_sorted_values(drop_near_duplicates(docs), "doc_id") == [
        (0,),
        (5000,),
        (5001,),
        (5002,),
    ]
    assert sum(candidate_counts) < len(cluster_rows)


def test_assigns_edge_case_documents_to_expected_groups(spark):
    rows = [row[:2] for row in make_edge_case_documents()] + [
        (1, "Few  Words"),
        (None, "few\nwords"),
        (2, "É x"),
        (3, "é x"),
    ]
    groups_df = near_duplicate_groups(
        with_clashing_columns(table(spark, rows, TEXTS_SCHEMA))
    )
    assert_rows(
        groups_df.filter("doc_id is null or doc_id != -4").select(
            "doc_id", "n_shingles", "component_id"
        ),
        [
            (-1, 0, -1),
            (-2, 0, -2),
            (-3, 0, -3),
            (-5, 1, -5),
            (-6, 76, -7),
            (-6, 76, -7),
            (-7, 76, -7),
        ]
        + [
            (-8, 66, -8),
            (-8, 86, -8),
            (None, 56, None),
            (1, 1, 1),
            (None, 1, 1),
            (2, 1, 2),
            (3, 1, 3),
        ],
    )
    assert_conflicting_columns_preserved(groups_df)


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(table(spark, [], TEXTS_SCHEMA)).isEmpty()

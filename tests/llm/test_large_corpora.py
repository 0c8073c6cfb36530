"""Test query plans for corpora too large to broadcast any table with one row per document."""

from __future__ import annotations

import random

import pytest

from claimloom.llm.importance import keep_resampled, resample
from claimloom.llm.jaccard import drop_near_duplicates, near_duplicate_groups
from claimloom.llm.mixing import apply_mix, plan_mix
from claimloom.llm.quality_rules import judge_quality, keep_quality
from claimloom.llm.queries import sample_positive_documents, training_mix
from claimloom.llm.sharding import assign_shards
from claimloom.operators import skew
from claimloom.session import store
from tests.llm.corpus import generate_prose, table
from tests.support import assert_rows, collect_rows, session_settings

# Broadcast threshold in bytes: fits a per-source or per-cohort table, but not a table of the documents below.
SMALL_BOUND = 8_000


def label_all_as_good(docs):
    return docs.selectExpr("doc_id", "1 AS quality")


# Each operation, paired with the expected number of shuffles that carry the text column in its result plan.
CORPUS_OPERATIONS = {
    "target": (
        lambda docs: sample_positive_documents(
            docs, label_all_as_good(docs), sample_size=100
        ),
        0,
    ),
    "resample": (
        lambda docs: resample(docs, docs.filter("doc_id < 400")).drop("text"),
        0,
    ),
    "keep_resampled": (
        lambda docs: keep_resampled(docs, docs.filter("doc_id < 400")),
        0,
    ),
    "judge_quality": (lambda docs: judge_quality(docs).drop("text"), 0),
    "keep_quality": (keep_quality, 1),
    "near_duplicate_groups": (lambda docs: near_duplicate_groups(docs).drop("text"), 0),
    "drop_near_duplicates": (drop_near_duplicates, 1),
    "plan_mix": (lambda docs: plan_mix(docs, training_mix()).drop("text"), 0),
    "apply_mix": (lambda docs: apply_mix(docs, training_mix()), 0),
    "assign_shards": (lambda docs: assign_shards(docs, 5), 1),
}


@pytest.fixture(scope="module")
def docs(spark):
    """Build a synthetic corpus of prose, exact duplicates, repeated-word spam and a null text."""
    rng = random.Random(3)
    texts = [generate_prose(rng, rng.randrange(60, 200)) for _ in range(400)]
    texts += [*texts[:200], *(f"buy{i} " * 60 for i in range(200)), None]
    rows = [
        (doc_id, text, "en", ["web", "books", None][doc_id % 3])
        for doc_id, text in enumerate(texts)
    ]
    return store(table(spark, rows))


def count_text_shuffles(plan) -> int:
    if plan.nodeName() == "AdaptiveSparkPlan":
        return count_text_shuffles(plan.executedPlan())
    children = plan.children()
    is_text_shuffle = plan.nodeName() == "Exchange" and '"text"' in plan.schema().json()
    return is_text_shuffle + sum(
        count_text_shuffles(children.apply(i)) for i in range(children.size())
    )


@pytest.mark.parametrize(
    ("use", "shuffles"), CORPUS_OPERATIONS.values(), ids=CORPUS_OPERATIONS
)
def test_low_broadcast_threshold_preserves_results_with_minimal_text_shuffles(
    spark, docs, use, shuffles, monkeypatch
):
    expected = collect_rows(use(docs))
    monkeypatch.setattr(skew, "BROADCAST_BYTES", SMALL_BOUND)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = use(docs)
        assert (
            count_text_shuffles(result_df._jdf.queryExecution().executedPlan())
            == shuffles
        )
        assert_rows(result_df, expected)

"""Test that multi-job operators return the same rows when lost shuffle files force partial recomputation."""

from __future__ import annotations

import pytest

import corpus_pipeline
from claimloom.llm.queries import (
    document_shards,
    near_duplicate_embeddings,
    url_verdicts,
)
from tests.losses import assert_recovers_from_shuffle_loss
from tests.support import get_test_data_dir


@pytest.mark.parametrize(
    "query",
    [document_shards, url_verdicts, near_duplicate_embeddings, corpus_pipeline.run],
)
def test_corpus_queries_recover_from_shuffle_loss(spark, query):
    assert_recovers_from_shuffle_loss(spark, query, get_test_data_dir("sf0.001"))

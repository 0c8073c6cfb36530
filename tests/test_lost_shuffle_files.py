"""Tests that merges, row numbering and graph iterations return the same rows when lost shuffle data is recomputed."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from claimloom.queries import edi, quality, silver
from tests.losses import assert_recovers_from_shuffle_loss
from tests.support import get_test_data_dir


@pytest.mark.parametrize(
    "query", [silver.silver_upsert, quality.claim_versions, edi.coverage_groups]
)
def test_claim_queries_recover_from_shuffle_loss(spark, query):
    assert_recovers_from_shuffle_loss(spark, query, get_test_data_dir("sf0.001"))


def test_shuffle_loss_triggers_recomputation(spark):
    call_count = spark.sparkContext.accumulator(0)

    @F.udf("long")
    def count_calls(value):
        call_count.add(1)
        return value

    def build_multi_shuffle_query(spark, _):
        df = spark.range(10, numPartitions=2).select(count_calls("id").alias("id"))
        for _ in range(8):
            df = df.groupBy("id").count().select(F.xxhash64("id", "count").alias("id"))
        return df

    assert_recovers_from_shuffle_loss(spark, build_multi_shuffle_query, "")
    assert call_count.value > 2 * 10

"""Test that sharding deterministically maps rows one-to-one onto slots in evenly sized shards."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from claimloom.llm.queries import SHARDS, document_shards, read_corpus_table
from claimloom.llm.sharding import (
    FeistelPermutation,
    assign_shards,
    row_number_at,
    write_shards,
)
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    assert_native_plan,
    make_edge_case_documents,
    table,
    with_clashing_columns,
)
from tests.support import assert_rows, get_test_data_dir, collect_rows


def compute_expected_shard_positions(num_rows: int, num_shards: int) -> list[tuple]:
    return [
        (position % num_shards, position // num_shards) for position in range(num_rows)
    ]


@pytest.mark.parametrize("size", [1, 2, 5, 16, 17, 962, 10_001])
def test_feistel_network_is_an_invertible_permutation(spark, size):
    permutation = FeistelPermutation(size, seed=size)
    permuted = spark.range(size).withColumn("image", permutation.forward(F.col("id")))
    original, permuted, restored = zip(
        *collect_rows(permuted.withColumn("back", permutation.backward(F.col("image"))))
    )
    assert original == restored == tuple(sorted(permuted))
    assert size < 900 or abs(np.corrcoef(original, permuted)[0, 1]) < 0.1


def test_feistel_network_round_trips_row_numbers_beyond_double_precision(spark):
    permutation = FeistelPermutation(2**60 + 1)
    row_numbers_df = spark.range(2**60 - 99, 2**60 + 1)
    assert_rows(
        row_numbers_df.select(permutation.backward(permutation.forward(F.col("id")))),
        row_numbers_df,
    )


def test_shard_assignment_is_seeded_invertible_and_independent_of_partitioning(spark):
    docs = spark.range(1000).toDF("doc_id")
    sharded_df = assign_shards(docs, 7, seed=1)
    assert_native_plan(sharded_df)
    assert_rows(assign_shards(docs.repartition(9), 7, seed=1), sharded_df)
    assert assign_shards(docs, 7, seed=2).intersect(sharded_df).count() < 10
    assert sharded_df.filter(
        row_number_at(F.col("shard"), F.col("slot"), 7, 1000, seed=1) != F.col("doc_id")
    ).isEmpty()


def test_edge_case_and_duplicate_rows_get_unique_slots_and_are_written_in_order(
    spark, tmp_path
):
    rows = make_edge_case_documents() + [(1, "again", None, None)] * 300
    written_df = write_shards(
        with_clashing_columns(table(spark, rows)), str(tmp_path / "shards"), 4
    )
    assert_rows(written_df.select("doc_id", "text", "lang", "source"), rows)
    assert_rows(
        written_df.select("shard", "slot"),
        compute_expected_shard_positions(len(rows), 4),
    )
    assert_conflicting_columns_preserved(written_df, {"shard"})
    files = sorted((tmp_path / "shards/shard=0").glob("*.parquet"))
    assert [
        slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
    ] == list(range(78))


def test_splits_large_shard_into_balanced_files_regardless_of_input_partitioning(
    spark, tmp_path
):
    for num_partitions in (1, 7):
        write_shards(
            spark.range(1999, numPartitions=num_partitions).toDF("doc_id"),
            str(tmp_path / str(num_partitions)),
            1,
        )
        files = sorted((tmp_path / str(num_partitions) / "shard=0").glob("*.parquet"))
        assert [pq.read_metadata(file).num_rows for file in files] == [
            501,
            501,
            501,
            496,
        ]


def test_stored_documents_have_expected_sizes_and_checksums(spark):
    data_dir = get_test_data_dir("sf0.001")
    texts = collect_rows(
        read_corpus_table(spark, data_dir).select(
            "doc_id", F.col("text").cast("binary")
        )
    )
    manifest_df = document_shards(spark, data_dir)
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text), "rows", None)
        for doc_id, text in texts
    ]
    assert_rows(manifest_df.drop("shard", "slot"), expected)
    assert_rows(
        manifest_df.select("shard", "slot"),
        compute_expected_shard_positions(len(texts), SHARDS),
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert write_shards(table(spark, []), str(tmp_path / "shards"), 3).isEmpty()

"""Tests that no task holds much more than one bucket of rows, at any table or batch size. All claims are synthetic."""

from __future__ import annotations

from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from claimloom.feeds import HOSPITAL_FEED
from claimloom.operators.merge import prune_superseded_rows, newest
from claimloom.plans.silver import load_silver
from claimloom.sources import buckets, keyed_table
from claimloom.sources.buckets import BucketSpec
from claimloom.sources.extracts import read_feed, stream_feed
from claimloom.sources.keyed_table import KeyedTable
from claimloom.sources.storage import ConcurrentWriteError
from claimloom.streaming.claims import LiveDailySummary, LiveSilver
from tests.support import assert_rows, get_physical_plan, plans_run, session_settings

ROW_COUNT = 100


@pytest.fixture(autouse=True)
def small_buckets(monkeypatch):
    monkeypatch.setattr(buckets, "BUCKET_ROWS", ROW_COUNT, raising=False)


@pytest.fixture
def table(lake):
    return KeyedTable(lake.root / "keyed", ["key"], ["version"])


def make_versioned_df(spark, version: int, keys):
    return spark.createDataFrame(
        [(key, version) for key in keys], "key bigint, version int"
    )


def get_max_rows_per_file(df) -> int:
    """Return the maximum row count across the input files of ``df``."""
    file_counts_df = (
        df.sparkSession.read.parquet(*df.inputFiles())
        .groupBy("_metadata.file_path")
        .count()
    )
    return file_counts_df.agg(F.max("count")).first()[0]


@pytest.mark.parametrize("size", [400, 3000])
def test_large_batch_is_compacted_into_bounded_buckets_on_merge(spark, table, size):
    table.replace(make_versioned_df(spark, 2, [None, None, 0, 0, 1, -1]))
    table.merge(make_versioned_df(spark, 4, [1, -2]), 1)
    for _ in range(2):
        table.merge(make_versioned_df(spark, 3, [None, *range(size), *[7] * 500]), 2)
    assert get_max_rows_per_file(table.read()) <= ROW_COUNT
    assert table.changes.read().count() == 2

    table.merge(make_versioned_df(spark, 1, [0, -3]), 3)
    compacted_rows = [
        (None, 3),
        (None, 3),
        (0, 3),
        (0, 3),
        (1, 4),
        (-1, 2),
        (-2, 4),
        *((key, 3) for key in range(2, size)),
    ]
    assert_rows(table.read(), [*compacted_rows, (-3, 1)])
    assert_rows(table.read(as_of=2), compacted_rows)
    assert_rows(
        table.read(as_of=1),
        [(None, 2), (None, 2), (0, 2), (0, 2), (1, 4), (-1, 2), (-2, 4)],
    )
    assert table.superseded(keep=2) == [table.copies.batch(0), table.changes.batch(1)]
    assert table.superseded(keep=3) == []


def test_large_batch_reports_superseded_rows(spark, table):
    table.merge(make_versioned_df(spark, 1, [0, -1]), 0)
    table.merge(make_versioned_df(spark, 2, range(300)), 1)
    current_df, candidates_df = table.read_with_rivals(1)
    assert_rows(current_df, [(-1, 1), *((key, 2) for key in range(300))])
    assert {(0, 1), (0, 2), (299, 2)} <= set(candidates_df.collect())


def test_large_batch_fails_on_concurrent_write_with_same_batch_id(spark, table):
    table.merge(make_versioned_df(spark, 1, [0]), 0)
    with pytest.raises(ConcurrentWriteError), table.merging(1) as pending_batch:
        table.write_batch(make_versioned_df(spark, 3, range(300)), pending_batch)
        table.merge(make_versioned_df(spark, 2, [0]), 1)
    assert_rows(table.read(), [(0, 2)])


def test_compaction_shuffles_each_row_once(spark, table, monkeypatch):
    original_write = BucketSpec.write
    shuffle_counts = []

    def spy_write(bucket_spec, df, folder):
        shuffle_counts.append(get_physical_plan(df).count("Exchange"))
        original_write(bucket_spec, df, folder)

    monkeypatch.setattr(BucketSpec, "write", spy_write)
    with session_settings(spark, {"spark.sql.shuffle.partitions": "9"}):
        for batch_id in (0, 1):
            table.merge(
                spark.range(700).selectExpr("id AS key", f"{batch_id} AS version"),
                batch_id,
            )
    assert shuffle_counts == [1, 1]
    assert "Exchange" not in get_physical_plan(table.read())
    assert [file.endswith(".zstd.parquet") for file in table.read().inputFiles()] == [
        True
    ] * 16


@pytest.fixture
def stays(spark, tmp_path):
    """Return a directory containing an extract of 1,000 hospital claims plus one row with a null claim ID."""
    spark.range(1001).selectExpr(
        "'H' || nullif(id, 0) AS hospital_claim_id",
        "'P1' AS patient_id",
        "'2024-01-02' AS admission_date",
        "2D AS total_facility_charges",
        "'a.parquet' AS file_name",
        "TIMESTAMP '2024-02-01' AS landed_at",
    ).write.parquet(f"{tmp_path}/extracts/hospital_claims.parquet")
    return f"{tmp_path}/extracts"


def test_live_summary_uses_bounded_buckets(spark, lake, stays):
    job = LiveDailySummary(lake.root / "live")
    job.catch_up({HOSPITAL_FEED: stream_feed(spark, stays, HOSPITAL_FEED)})
    assert get_max_rows_per_file(job.silver.read()) <= ROW_COUNT

    path = f"{stays}/hospital_claims.parquet"
    spark.read.parquet(path).withColumn(
        "admission_date", F.lit("2024-03-04")
    ).write.parquet(path, "append")
    job.catch_up({HOSPITAL_FEED: stream_feed(spark, stays, HOSPITAL_FEED)})
    assert_rows(
        job.read().selectExpr("string(service_date)", "total_claim_count"),
        [("2024-03-04", 1000)],
    )


def test_replace_scales_bucket_count_with_row_count(spark, table):
    table.replace(make_versioned_df(spark, 1, range(1000)))
    assert table.read().count() == 1000
    assert get_max_rows_per_file(table.read()) <= ROW_COUNT


def test_first_micro_batch_scales_bucket_count_with_row_count(spark, lake, stays):
    job = LiveSilver(lake.root / "live")
    job.catch_up({HOSPITAL_FEED: stream_feed(spark, stays, HOSPITAL_FEED)})
    assert job.read().count() == 1000
    assert get_max_rows_per_file(job.read()) <= ROW_COUNT


def test_initial_silver_load_uses_more_buckets_than_shuffle_partitions(
    spark, lake, stays
):
    load_silver(lake, {HOSPITAL_FEED: read_feed(spark, stays, HOSPITAL_FEED)})
    assert lake.silver.read().count() == 1000
    assert get_max_rows_per_file(lake.silver.read()) <= ROW_COUNT


def test_repeated_large_loads_keep_buckets_bounded_without_duplicating_rejects(
    spark, lake, stays
):
    for _ in range(2):
        load_silver(lake, {HOSPITAL_FEED: read_feed(spark, stays, HOSPITAL_FEED)})
        assert_rows(
            lake.rejects.read().select("unified_claim_id", "patient_id"), [(None, "P1")]
        )
        assert get_max_rows_per_file(lake.silver.read()) <= ROW_COUNT


def test_streaming_skewed_placeholder_id_keeps_sort_partitions_bounded(
    spark, lake, stays, monkeypatch
):
    path = f"{stays}/hospital_claims.parquet"
    max_partition_sizes = []
    overrides = {
        "hospital_claim_id": F.lit("PENDING"),
        "total_facility_charges": F.col("id").cast("double"),
    }
    replicated_df = spark.range(20_000, numPartitions=1).crossJoin(
        F.broadcast(spark.read.parquet(path).limit(1))
    )
    replicated_df.withColumns(overrides).drop("id").write.parquet(path, "append")

    def spy_newest(df, keys, order):
        max_partition_sizes.append(
            df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        )
        return newest(df, keys, order)

    monkeypatch.setattr(buckets, "BUCKET_ROWS", 4000)
    monkeypatch.setattr(keyed_table, "newest", spy_newest)
    job = LiveSilver(lake.root / "live")
    job.catch_up({HOSPITAL_FEED: stream_feed(spark, stays, HOSPITAL_FEED)})
    expected = [("PENDING", 19_999.0), *((f"H{i}", 2.0) for i in range(1, 1001))]
    assert_rows(job.read().select("unified_claim_id", "total_amount"), expected)
    assert max(max_partition_sizes) <= 4000
    assert job.claims.folder.names() == ["copies"]


def test_prune_superseded_rows_always_retains_latest_row_per_key(spark):
    baseline_rows = [("a", None, 1, None), (None, "a", 5, "x"), ("b", "b", None, "x")]
    superseded_rows = [
        ("a", None, None, "z"),
        (None, "a", 5, None),
        ("b", "b", None, "w"),
    ]
    other_rows = [
        ("a", None, 1, ""),
        ("a", None, 2, None),
        ("b", "b", 0, None),
        (None, None, None, None),
    ]
    schema = "id string, source string, version int, note string"
    df = spark.createDataFrame(3 * baseline_rows + superseded_rows + other_rows, schema)
    pruned_df = prune_superseded_rows(
        df, spark.createDataFrame(baseline_rows, schema), ["id", "source"], ["version"]
    )
    assert_rows(pruned_df, baseline_rows + other_rows)


def test_initial_silver_load_sorts_each_bucket_once(spark, lake, stays, tmp_path):
    with plans_run(spark, tmp_path) as plans:
        load_silver(lake, {HOSPITAL_FEED: read_feed(spark, stays, HOSPITAL_FEED)})
    [write_plan] = [
        plan for plan in plans if {"WriteFiles", "SortAggregate"} <= set(plan)
    ]
    assert write_plan.count("Sort") == 1
    assert lake.silver.read().count() == 1000


def test_single_source_load_does_not_reshuffle_bucketed_claims(
    spark, lake, stays, tmp_path
):
    with plans_run(spark, tmp_path) as plans:
        for _ in range(2):
            load_silver(lake, {HOSPITAL_FEED: read_feed(spark, stays, HOSPITAL_FEED)})
    assert [
        plan.count("Exchange")
        for plan in plans
        if {"WriteFiles", "SortAggregate"} <= set(plan)
    ] == [1, 1]
    assert lake.silver.read().count() == 1000


@pytest.mark.parametrize("column", ["key", "day"])
def test_each_bucket_is_one_sorted_file_before_and_after_split(spark, lake, column):
    table = KeyedTable(lake.root / "keyed", ["key"], ["version"], cluster_by=[column])
    for batch_id, num_buckets in enumerate([8, 16]):
        table.merge(
            spark.range(700).selectExpr(
                "id AS key", f"{batch_id} AS version", "hash(id) AS day"
            ),
            batch_id,
        )
        values_per_file = [
            pq.read_table(file)[column].to_pylist()
            for file in table.read().inputFiles()
        ]
        assert (len(values_per_file), sum(map(len, values_per_file))) == (
            num_buckets,
            700,
        )
        assert values_per_file == [sorted(values) for values in values_per_file]


def test_bucketed_write_drops_temp_tables_after_database_switch(spark, table):
    table.replace(make_versioned_df(spark, 1, [0]))
    original_db = spark.catalog.currentDatabase()
    spark.sql("CREATE DATABASE elsewhere")
    try:
        spark.catalog.setCurrentDatabase("elsewhere")
        table.replace(make_versioned_df(spark, 2, [0]))
        assert_rows(table.read(), [(0, 2)])
        assert not any(
            spark.catalog.listTables(db, "claimloom_buckets_*")
            for db in (original_db, "elsewhere")
        )
    finally:
        spark.catalog.setCurrentDatabase(original_db)
        spark.sql("DROP DATABASE elsewhere CASCADE")


def test_rejects_from_multiple_feeds_are_written_without_sort_or_shuffle(
    spark, lake, stays, tmp_path
):
    hospital_df = read_feed(spark, stays, HOSPITAL_FEED)
    annex_df = hospital_df.withColumns(
        {
            "hospital_claim_id": F.lit(None).cast("string"),
            "_source_feed": F.lit("annex"),
        }
    )
    with plans_run(spark, tmp_path) as plans:
        load_silver(
            lake,
            {
                HOSPITAL_FEED: hospital_df,
                replace(HOSPITAL_FEED, name="annex"): annex_df,
            },
        )
    [rejects_plan] = [
        plan for plan in plans if "WriteFiles" in plan and "SortAggregate" not in plan
    ]
    assert not {"Sort", "Exchange"} & set(rejects_plan)
    assert_rows(
        lake.rejects.read().groupBy("_source_feed").count(),
        [("hospital", 1), ("annex", 1001)],
    )

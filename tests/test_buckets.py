"""Tests that the silver table is bucketed at any size, so merges never shuffle existing claims."""

from __future__ import annotations

import re
from datetime import date

import pytest

from claimloom import Lakehouse, load_silver, read_table
from claimloom.operators import skew
from claimloom.queries.clocks import LATEST_RUN
from claimloom.queries.silver import MERGED_SILVER_SQL, silver_upsert
from claimloom.sources import buckets
from claimloom.sources.buckets import BucketSpec, bucket_count_for_bytes
from claimloom.sources.extracts import read_feeds, read_silver
from claimloom.sources.keyed_table import KeyedTable
from tests.awkward import generate_edge_case_rows, write_extracts
from tests.support import (
    assert_matches_sql,
    assert_rows,
    get_physical_plan,
    session_settings,
    utc,
    collect_sorted_values,
)

GB = 1024**3


def merge_feeds(lake: Lakehouse, data_dir: str) -> None:
    load_silver(lake, read_feeds(lake.spark, data_dir), clock=LATEST_RUN)
    assert_matches_sql(
        read_table(lake.spark, lake.silver.folder.path), MERGED_SILVER_SQL, data_dir
    )


def get_operators_above_bucketed_scan(df) -> str:
    """Return the space-separated operator names from the bucketed scan up to the root of the physical plan."""
    lines = get_physical_plan(df).splitlines()
    [scan_index] = [i for i, line in enumerate(lines) if "Bucketed: true" in line]
    operators, depth = [], len(lines[scan_index])
    for line in reversed(lines[: scan_index + 1]):
        if (match := re.search(r"[A-Z]\w+", line)).start() < depth:
            operators.append(match[0])
            depth = match.start()
    return " ".join(operators)


def test_bucket_count_doubles_with_table_size():
    assert [bucket_count_for_bytes(size * GB) for size in (0, 1, 3, 4, 5, 100_000)] == [
        8,
        16,
        64,
        64,
        128,
        65_536,
    ]


def test_null_and_hot_keys_stay_unbucketed_across_merges_and_compaction(
    spark, lake, monkeypatch, tmp_path
):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 5)
    rows = generate_edge_case_rows(seed=1)
    rows["stored_claims"] += [
        ("PENDING", "P1", date(2023, 5, 1), 5.0, "CLINIC", utc(2024, 1, 1))
    ] * 350
    rows["clinic_csv_claims"].append(
        ("PENDING", "P2", *[None] * 5, "a.csv", utc(2024, 2, 1))
    )
    data_dir = write_extracts(tmp_path, rows)
    lake.silver.replace(read_silver(spark, data_dir))
    for _ in range(2):
        merge_feeds(lake, data_dir)
    operators = get_operators_above_bucketed_scan(lake.silver.read())
    assert "Join" in operators and not re.search("Exchange|Sort", operators)

    monkeypatch.setattr(buckets, "BUCKET_BYTES", 2000)
    merge_feeds(lake, data_dir)
    initial, compacted = map(lake.silver.copies.batch, lake.silver.copies.batch_ids())
    assert BucketSpec.of(compacted).count > BucketSpec.of(initial).count
    assert set(
        collect_sorted_values(
            BucketSpec.of(compacted).beside(compacted).read(), "unified_claim_id"
        )
    ) == {("PENDING",), (None,)}
    assert (
        len(BucketSpec.of(compacted).read_buckets(compacted).inputFiles())
        == BucketSpec.of(compacted).count
    )
    assert lake.silver.superseded(keep=1) == [
        initial,
        *map(lake.silver.changes.batch, (1, 2)),
    ]
    assert not spark.catalog.listTables(pattern="claimloom_buckets_*")


def test_silver_upsert_does_not_shuffle_or_sort_bucketed_rows(spark, extracts):
    operators = get_operators_above_bucketed_scan(
        silver_upsert(spark, extracts["realistic"])
    )
    assert "Join" in operators and not re.search("Exchange|Sort", operators)


def test_keyed_table_applies_changes_without_shuffling_initial_snapshot(spark, lake):
    table = KeyedTable(lake.root / "it's keyed", ["key"], ["version"], ["version"])
    batches = [
        [(5, "a"), (1, None), (1, "b"), (1, "c")],
        [(2, "a"), (2, None), (2, "b"), (1, "d")],
    ]
    for batch_id, rows in enumerate(batches):
        table.merge(spark.createDataFrame(rows, "version int, key string"), batch_id)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for rows in (table.read(), table.read_with_rivals(1)[0]):
            assert "Exchange" not in get_operators_above_bucketed_scan(rows)
            assert_rows(rows, [(5, "a"), (2, None), (2, "b"), (1, "c"), (1, "d")])


@pytest.mark.parametrize("wanted", [[500], [3, 996], []])
def test_key_lookup_prunes_by_bucket_and_key_range(spark, lake, wanted):
    bucket_spec = BucketSpec("id bigint", ["id"], 16, ["id"])
    table_dir = lake.root / "bucketed"
    bucket_spec.write(bucket_spec.arrange(spark.range(1000)), table_dir)
    pruned_df = bucket_spec.read_buckets(
        table_dir, near=spark.createDataFrame([(key,) for key in wanted], "id bigint")
    )
    returned_ids = {row.id for row in pruned_df.collect()}
    assert set(wanted) <= returned_ids and len(returned_ids) < 200

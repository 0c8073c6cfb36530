"""Test that results stay exact and partitions stay balanced when a hot key holds a third of all rows."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from claimloom.operators import hospital, skew
from claimloom.operators.merge import upsert
from claimloom.operators.ordering import with_position, with_previous
from claimloom.operators.skew import (
    LookupTable,
    IterativeJoiner,
    build_hot_key_predicate,
    skew_join,
)
from claimloom.queries import quality
from tests.awkward import generate_edge_case_rows, write_extracts
from tests.support import (
    assert_matches_sql,
    assert_rows,
    largest_partition_share,
    get_physical_plan,
    session_settings,
    utc,
)


@pytest.fixture
def like_a_cluster(spark, monkeypatch):
    """Simulate large data: lower the hot key threshold and disable auto-broadcast and partition coalescing."""
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 100)
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "12",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which a third of the rows share one key and a sixth have a null key."""
    row_id = F.col("id")
    key = F.when(row_id % 3 == 0, "PENDING").when(
        row_id % 6 != 1, F.concat(F.lit("C"), row_id % 2000)
    )
    return spark.range(0, 6000, numPartitions=12).select(
        key.alias("key"), row_id.alias("value")
    )


@pytest.fixture
def table(spark):
    rows = [("PENDING", -1), (None, -2), *((f"C{i}", -i) for i in range(1500, 2500))]
    return spark.createDataFrame(rows, "key string, found bigint")


def test_uniform_distribution_has_no_hot_keys(spark, like_a_cluster):
    assert build_hot_key_predicate(spark.range(6000), ["id"]) is None


def test_hot_key_threshold_depends_on_partition_count(spark):
    df = spark.range(33_000_000).select(
        F.when(F.col("id") % 1100 == 0, -1).otherwise(F.col("id")).alias("key")
    )
    assert build_hot_key_predicate(df, ["key"], partitions=200) is None
    assert_rows(
        df.filter(build_hot_key_predicate(df, ["key"], partitions=65_536)).distinct(),
        [(-1,)],
    )


@pytest.mark.parametrize("how", ["inner", "left", "right", "full"])
def test_skew_join_matches_regular_join(like_a_cluster, skewed, table, how):
    joined_df = skew_join(skewed, table, ["key"], how)
    assert_rows(joined_df, skewed.join(table, "key", how))
    assert largest_partition_share(joined_df) < 0.12


def test_upsert_distributes_placeholder_id_across_partitions(
    like_a_cluster, skewed, table
):
    source_df = table.dropna().withColumnRenamed("found", "value")
    assert largest_partition_share(skewed.join(source_df, "key", "full")) > 0.25
    merged_df = upsert(skewed, source_df, ["key"])
    assert largest_partition_share(merged_df) < 0.12
    assert merged_df.filter("key = 'PENDING' AND value = -1").count() == 2000


def test_lookup_is_broadcast_only_below_size_threshold(skewed, table, monkeypatch):
    with session_settings(
        skewed.sparkSession, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        broadcast_join_df = LookupTable(table, ["key"]).onto(skewed)
        monkeypatch.setattr(skew, "BROADCAST_BYTES", 1000)
        shuffle_join_df = LookupTable(table, ["key"]).onto(skewed)
        assert "Broadcast" in get_physical_plan(broadcast_join_df)
        assert "Broadcast" not in get_physical_plan(shuffle_join_df)
        assert_rows(broadcast_join_df, shuffle_join_df)


def test_iterative_joiner_does_not_reshuffle_static_side_for_large_lookup(
    like_a_cluster, skewed, table
):
    joined_df = IterativeJoiner(skewed, ["key"]).matched_with(
        LookupTable(table, ["key"])
    )
    assert get_physical_plan(joined_df).count("Exchange hashpartitioning") == 1
    assert_rows(joined_df, skewed.join(table, "key"))
    assert largest_partition_share(joined_df) < 0.12


def test_hot_patient_and_date_key_is_distributed_across_partitions(
    spark, like_a_cluster
):
    patient_id = F.when(F.col("id") % 3 == 0, "PAT-0000").otherwise(
        F.col("id").cast("string")
    )
    claims_df = spark.range(0, 6000, numPartitions=12).withColumn(
        "patient_id", patient_id
    )
    stay = {
        "admission_date": date(2024, 2, 1),
        "discharge_date": date(2024, 2, 7),
        "nights": 6,
        "facility_id": "F1",
    }
    visit = {"service_date": date(2024, 2, 5), "total_amount": 5.0}
    stays_df, visits_df = (
        claims_df.withColumnRenamed("id", key).withColumns(
            {name: F.lit(value) for name, value in values.items()}
        )
        for key, values in (("hospital_claim_id", stay), ("unified_claim_id", visit))
    )
    visits_during_stays_df = hospital.find_visits_during_stays(stays_df, visits_df)
    assert_rows(
        visits_during_stays_df.groupBy("stay_count").count(), [(1, 4000), (2000, 2000)]
    )
    for result_df in (
        visits_during_stays_df,
        hospital.flag_readmissions(stays_df),
        hospital.find_discharge_follow_ups(stays_df, visits_df),
    ):
        assert largest_partition_share(result_df) < 0.12


def test_versions_of_hot_claim_id_are_distributed_across_partitions(
    spark, like_a_cluster, tmp_path
):
    rows = generate_edge_case_rows(seed=3)
    rng = random.Random(3)
    rows["clinic_csv_claims"] += [
        (
            "PENDING",
            rng.choice(["P1", "P2", None]),
            *[None] * 5,
            "a.csv",
            utc(2024, 2, 1) + timedelta(seconds=offset),
        )
        for offset in range(3000)
    ]
    data_dir = write_extracts(tmp_path, rows)
    versions_df = quality.claim_versions(spark, data_dir)
    assert_matches_sql(versions_df, quality.CLAIM_VERSIONS_SQL, data_dir)
    assert largest_partition_share(versions_df) < 0.12


def test_row_number_and_lag_are_correct_across_partitions_of_large_group(
    spark, like_a_cluster
):
    rng = random.Random(3)
    rows = [
        (rng.choice(["hot", "hot", f"g{rng.randrange(200)}"]), sort_key)
        for sort_key in range(3000)
    ]
    rng.shuffle(rows)
    groups = defaultdict(list)
    for group, sort_key in sorted(rows):
        groups[group].append(sort_key)
    df = spark.createDataFrame(rows, "name string, value bigint")

    positions_df = with_position(df, ["name"], ["value"])
    assert_rows(
        positions_df,
        [
            (name, value, position, len(values))
            for name, values in groups.items()
            for position, value in enumerate(values, 1)
        ],
    )
    assert largest_partition_share(positions_df) < 0.2
    assert_rows(
        with_previous(df, ["name"], ["value"], "value"),
        [
            (name, value, previous)
            for name, values in groups.items()
            for previous, value in zip([None, *values], values)
        ],
    )

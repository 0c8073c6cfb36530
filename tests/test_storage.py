"""Test atomic table writes, reading tables by path, and session utilities."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from claimloom import read_table
from claimloom.session import (
    materialize,
    run_in_parallel,
    new_scratch_folder,
    get_derived_session,
    get_shared_folder,
    with_settings,
)
from claimloom.sources.storage import BatchTable, ConcurrentWriteError
from tests.support import assert_rows, session_settings


def test_reader_keeps_snapshot_when_table_is_replaced(spark, lake):
    lake.outbox.replace(spark.range(2))
    snapshot_df = lake.outbox.read()
    lake.outbox.replace(snapshot_df.select((F.col("id") + 10).alias("id")))
    assert_rows(snapshot_df, [(0,), (1,)])
    assert_rows(read_table(spark, lake.outbox.folder.path), [(10,), (11,)])


def test_failed_write_preserves_table_and_cleans_up_partial_output(spark, lake):
    lake.outbox.replace(spark.range(1))
    with pytest.raises(PySparkException):
        lake.outbox.replace(
            spark.range(100).select(
                F.when(F.col("id") == 99, F.raise_error("stop")).otherwise(1)
            )
        )
    assert_rows(lake.outbox.read(), [(0,)])
    assert lake.outbox.folder.names() == ["v000001"]


def test_concurrent_write_rejects_later_commit(spark, lake):
    with pytest.raises(ConcurrentWriteError), lake.outbox.next() as staging_folder:
        spark.range(5).write.parquet(staging_folder.path)
        lake.outbox.replace(spark.range(1))
    assert_rows(lake.outbox.read(), [(0,)])


def test_reading_missing_table_raises_file_not_found(lake):
    with pytest.raises(FileNotFoundError, match="daily_reports"):
        lake.outbox.read()


def test_batch_append_is_idempotent(spark, lake):
    table = BatchTable(lake.root / "batches")
    for batch_id in (0, 1, 1):
        table.append(spark.range(1), batch_id)
    assert_rows(table.read(), [(0, 0), (0, 1)])


def test_superseded_versions_are_listed_but_not_deleted(spark, lake):
    for _ in range(3):
        lake.outbox.replace(spark.range(1))
    assert [folder.name for folder in lake.superseded_folders(keep=2)] == ["v000001"]
    assert [folder.name for folder in lake.superseded_folders(keep=0)] == [
        "v000001",
        "v000002",
    ]
    assert len(lake.outbox.all()) == 3


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    existing_checkpoints = set(Path(checkpoint_dir).glob("*/rdd-*"))
    materialized_df = materialize(spark.range(3))
    assert set(Path(checkpoint_dir).glob("*/rdd-*")) - existing_checkpoints
    assert materialized_df.count() == 3
    assert new_scratch_folder(spark, "work").startswith(f"{checkpoint_dir}/work-")


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_with_settings_applies_overrides_without_changing_parent_session(spark):
    df = with_settings(
        spark.range(100),
        {"spark.sql.shuffle.partitions": "7", "spark.sql.adaptive.enabled": "false"},
    )
    assert df.repartition("id").select(F.spark_partition_id()).distinct().count() == 7
    assert df.sparkSession.conf.get("spark.sql.session.timeZone") == spark.conf.get(
        "spark.sql.session.timeZone"
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == "4"


def test_derived_session_is_reused_and_tracks_parent_config(spark):
    overrides = {"spark.sql.caseSensitive": "true"}
    inherited_key = "spark.sql.files.maxRecordsPerFile"
    derived_session = get_derived_session(spark, overrides)
    with session_settings(spark, {inherited_key: "9"}):
        assert get_derived_session(spark, overrides).conf.get(inherited_key) == "9"
    assert get_derived_session(spark, overrides) is derived_session
    assert derived_session.conf.get(inherited_key, None) is None


def test_run_in_parallel_waits_for_all_jobs_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(5).count())]
        )
    assert results == [5]

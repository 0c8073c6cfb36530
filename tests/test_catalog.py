"""Tests that catalog tables stay up to date after being registered once."""

from __future__ import annotations

from pathlib import Path

import pytest

from claimloom import Lakehouse, load_bronze, read_table, reload_bronze, run_daily
from claimloom.feeds import HOSPITAL_FEED
from claimloom.sources.catalog import register_lakehouse, register_table, use_namespace
from tests.senders import (
    CLINIC_HEADER,
    DAY_1,
    DAY_2,
    make_edi_line,
    write_landing_lines,
    write_sample_feeds,
    write_landing_parquet,
    write_hospital_claims,
)
from tests.support import assert_rows, collect_sorted_values


def test_registered_tables_reflect_schema_evolution(spark, lake):
    write_sample_feeds(lake)
    write_landing_lines(
        lake,
        "edi_837/0.json",
        make_edi_line("E0", "P2", 1, lines=[{"price": 1}], extra={"a": 1}),
    )
    run_daily(spark, lake.root.path, DAY_1)
    register_lakehouse(lake, "whole_lake")

    write_landing_lines(
        lake,
        "clinic/b.csv",
        f"{CLINIC_HEADER},{{rows0}} it's",
        "C1,P1,2024-02-28,99.95,7",
        ",P1,2024-02-28,1,",
    )
    write_landing_lines(
        lake,
        "edi_837/b.json",
        make_edi_line(
            "E2", "P2", "tbd", lines=[{"price": 2.5, "new": 1}], extra="text"
        ),
    )
    run_daily(spark, lake.root.path, DAY_2)
    assert len(lake.tables()) == 9
    for name, table in lake.tables().items():
        assert spark.table(f"whole_lake.{name}").dtypes == table.read().dtypes
        assert_rows(spark.table(f"whole_lake.{name}"), table.read())
    [revenue] = spark.sql(
        "SELECT sum(total_revenue) FROM whole_lake.gold_financial_summary_daily"
    ).first()
    assert revenue == pytest.approx(5496.45)
    expected_counts = {
        lake.root / "bronze" / HOSPITAL_FEED.table: 1,
        lake.silver.folder: 6,
        lake.rejects.folder: 2,
    }
    for table_dir, row_count in expected_counts.items():
        assert read_table(spark, table_dir.path).count() == row_count


def test_registered_bronze_table_reflects_loads_and_reloads_without_copying_files(
    spark, lake
):
    use_namespace(spark, "catching_up", lake.root.path)
    write_hospital_claims(lake, "a.parquet", ("H1", "P1", "2024-02-20", 5000.0))
    load_bronze(lake, [HOSPITAL_FEED])
    for _ in range(2):
        register_table("catching_up", "stays", lake.bronze(HOSPITAL_FEED.table))
    assert spark.sql("SELECT current_schema(), count(*) FROM stays").first() == (
        "catching_up",
        1,
    )

    write_landing_parquet(
        lake, "hospital/b.parquet", hospital_claim_id=["H2"], admission_type=["urgent"]
    )
    for job in (load_bronze, reload_bronze):
        job(lake, [HOSPITAL_FEED])
        stays_df, table_dir = spark.table("stays"), Path(
            lake.bronze(HOSPITAL_FEED.table).folder.path
        )
        assert collect_sorted_values(
            stays_df, "hospital_claim_id", "admission_type"
        ) == [("H1", None), ("H2", "urgent")]
        assert all(
            file.startswith(table_dir.as_uri()) for file in stays_df.inputFiles()
        )


def test_load_does_not_overwrite_name_reassigned_to_another_table(
    spark, lake, tmp_path
):
    use_namespace(spark, "taken_over", lake.root.path)
    other_table = Lakehouse(spark, str(tmp_path / "other")).outbox
    other_table.replace(spark.range(3))
    for table in (lake.bronze(HOSPITAL_FEED.table), other_table):
        register_table("taken_over", "stays", table)
    write_hospital_claims(lake, "a.parquet", ("H1", "P1", "2024-02-20", 5000.0))
    load_bronze(lake, [HOSPITAL_FEED])
    assert_rows(spark.table("stays"), spark.range(3))


def test_registration_does_not_overwrite_managed_table(spark, lake):
    use_namespace(spark, "managed", (lake.root / "managed").path)
    spark.range(3).write.saveAsTable("managed.claims")
    lake.outbox.replace(spark.range(1))
    with pytest.raises(ValueError, match="left alone"):
        register_table("managed", "claims", lake.outbox)
    assert spark.table("managed.claims").count() == 3

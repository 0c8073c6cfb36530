"""Tests for the Silver, Gold and report stages, individually and end to end. All corrupt files are synthetic."""

from __future__ import annotations

import json
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from claimloom import (
    load_bronze,
    load_silver,
    publish_report,
    refresh_gold,
    reload_bronze,
    run_daily,
    update_silver,
)
from claimloom.__main__ import main
from claimloom.feeds import CLINIC_CSV_FEED, EDI_FEED
from claimloom.operators.harmonize import CLAIM_COLUMNS
from claimloom.operators.merge import upsert
from claimloom.operators.reports import build_daily_report, get_top_patients
from claimloom.operators.summaries import (
    build_daily_financial_summary,
    build_patient_summary,
)
from claimloom.plans.bronze import MalformedLineError
from claimloom.plans.quality import UnparseableValueError
from claimloom.plans.silver import DuplicateKeyError
from claimloom.sources.storage import Location
from claimloom.streaming.claims import LiveDailySummary
from tests.senders import (
    CLINIC_HEADER,
    DAY_1,
    DAY_2,
    DAY_3,
    make_edi_line,
    write_landing_lines,
    write_sample_feeds,
    write_hospital_claims,
)
from tests.support import (
    SILVER_SCHEMA,
    assert_rows,
    collect_rows,
    collect_sorted_values,
)

FEB_20 = date(2024, 2, 20)
FEB_27 = date(2024, 2, 27)
FEB_28 = date(2024, 2, 28)
CLINIC_ONLY = [CLINIC_CSV_FEED]


def ingest_clinic_records(lake, file_stem, clock, *records):
    write_landing_lines(lake, f"clinic/{file_stem}.csv", CLINIC_HEADER, *records)
    load_bronze(lake, CLINIC_ONLY, clock=clock)


def read_silver_amounts(lake):
    return collect_sorted_values(lake.silver.read(), "unified_claim_id", "total_amount")


def test_daily_job_propagates_claims_and_corrections_through_all_layers(spark, lake):
    write_sample_feeds(lake)
    assert_rows(
        run_daily(spark, lake.root.path, DAY_1),
        [
            (FEB_20, "HOSPITAL", 1, 5000.0, 5000.0, DAY_1),
            (FEB_27, "CLINIC", 2, 75.0, 100.0, DAY_1),
            (DAY_1.date(), "EDI-837", 1, 420.5, 420.5, DAY_1),
        ],
    )
    write_landing_lines(lake, "clinic/0.csv", CLINIC_HEADER, "C1,P1,2024-02-28,110.5")
    write_hospital_claims(lake, "b.parquet", ("C1", "P1", "2024-02-20", 1000.0))
    write_landing_lines(lake, "edi_837/b.json", make_edi_line("E1", "P2", 420.5))
    # The third run finds no new files, so Gold is unchanged from the second run.
    for clock in (DAY_2, DAY_3):
        assert_rows(
            run_daily(spark, lake.root.path, clock),
            [
                (FEB_20, "HOSPITAL", 2, 6000.0, 5000.0, DAY_2),
                (FEB_27, "CLINIC", 1, -25.0, -25.0, DAY_2),
                (FEB_28, "CLINIC", 1, 110.5, 110.5, DAY_2),
                (DAY_2.date(), "EDI-837", 1, 420.5, 420.5, DAY_2),
            ],
        )
    assert_rows(
        lake.gold_patients.read(),
        [
            ("P1", 3, 6110.5, FEB_20, FEB_28, DAY_2),
            ("P2", 2, 395.5, FEB_27, DAY_2.date(), DAY_2),
        ],
    )
    assert collect_sorted_values(
        lake.rejects.read(), "unified_claim_id", "total_amount"
    ) == [(None, 7.0)]
    assert collect_sorted_values(lake.outbox.read(), "report_date") == [
        (DAY_1.date(),),
        (DAY_2.date(),),
    ]


def test_daily_job_handles_empty_landing_zone(spark, lake):
    assert run_daily(spark, lake.root.path, DAY_1).isEmpty()
    assert lake.outbox.read().isEmpty()


def test_corrupt_file_blocks_downstream_stages_until_repaired(spark, lake):
    write_sample_feeds(lake)
    run_daily(spark, lake.root.path, DAY_1)
    write_hospital_claims(lake, "b.parquet", ("H2", "P1", "2024-02-20", 1000.0))
    write_landing_lines(lake, "edi_837/b.json", make_edi_line("E2", "P2", 1.0)[:-5])
    with pytest.raises(MalformedLineError):
        run_daily(spark, lake.root.path, DAY_2)
    assert lake.silver.batch_ids() == [0]
    assert {
        len(table.all()) for table in (lake.gold_daily, lake.gold_patients, lake.outbox)
    } == {1}

    write_landing_lines(lake, "edi_837/b.json", make_edi_line("E2", "P2", 1.0))
    gold_df = run_daily(spark, lake.root.path, DAY_3)
    assert gold_df.agg(F.sum("total_claim_count"), F.sum("total_revenue")).first() == (
        6,
        6496.5,
    )


def test_update_silver_reads_only_new_batches(lake):
    ingest_clinic_records(lake, "a", DAY_1, "C1,P1,2024-02-27,1", "C2,P1,2024-02-27,2")
    update_silver(lake, CLINIC_ONLY, clock=DAY_1)
    for file_uri in lake.bronze(CLINIC_CSV_FEED.table).read().inputFiles():
        with open(file_uri.removeprefix("file://"), "wb") as bronze_file:
            bronze_file.write(b"never to be opened again")
    ingest_clinic_records(lake, "b", DAY_2, "C2,P1,2024-02-27,20")
    for clock in (DAY_2, DAY_3):
        update_silver(lake, CLINIC_ONLY, clock=clock)
    assert collect_sorted_values(
        lake.silver.read(), "unified_claim_id", "total_amount", "_silver_processed_at"
    ) == [
        ("C1", 1.0, DAY_1),
        ("C2", 20.0, DAY_2),
    ]


@pytest.mark.parametrize(
    "clock", [DAY_1, DAY_2], ids=["clock went back", "clock stood still"]
)
def test_update_silver_ignores_stale_versions(lake, clock):
    ingest_clinic_records(lake, "z", DAY_2, "C1,P1,2024-02-27,1", ",P1,2024-02-27,7")
    update_silver(lake, CLINIC_ONLY)
    ingest_clinic_records(
        lake, "a", clock, "C1,P1,2024-02-27,999", "C2,P1,2024-02-27,2"
    )
    update_silver(lake, CLINIC_ONLY)
    assert read_silver_amounts(lake) == [("C1", 1.0), ("C2", 2.0)]
    assert lake.rejects.read().count() == 1


def test_small_batch_does_not_rewrite_existing_silver_files(lake):
    ingest_clinic_records(
        lake, "a", DAY_1, *(f"C{i},P1,2024-02-27,1" for i in range(1000))
    )
    update_silver(lake, CLINIC_ONLY)
    existing_files = set(lake.silver.read().inputFiles())
    ingest_clinic_records(lake, "b", DAY_2, "C1,P1,2024-02-27,2")
    for _ in range(2):
        update_silver(lake, CLINIC_ONLY)
    assert existing_files < set(lake.silver.read().inputFiles())
    assert lake.silver.changes.read().count() == 1
    assert lake.silver.read().agg(F.count("*"), F.sum("total_amount")).first() == (
        1000,
        1001.0,
    )


def test_merging_one_feed_preserves_rejects_from_other_feeds(lake):
    write_sample_feeds(lake)
    load_bronze(lake)
    update_silver(lake)
    write_landing_lines(lake, "edi_837/b.json", make_edi_line(None, "P1", 3))
    load_bronze(lake)
    for merge in (
        lambda: update_silver(lake, [EDI_FEED]),
        lambda: load_silver(lake, lake.read_bronze([EDI_FEED])),
    ):
        merge()
        assert collect_sorted_values(
            lake.rejects.read(), "_source_feed", "total_amount"
        ) == [("clinic_csv", 7.0), ("edi_837", 3.0)]


def test_update_silver_reprocesses_all_rows_after_full_reload(lake):
    ingest_clinic_records(lake, "a", DAY_1, "C1,P1,2024-02-27,1", ",P1,2024-02-27,7")
    update_silver(lake, CLINIC_ONLY)
    write_landing_lines(
        lake, "clinic/a.csv", CLINIC_HEADER, "C1,P1,2024-02-27,2", ",P1,2024-02-27,7"
    )
    reload_bronze(lake, CLINIC_ONLY, clock=DAY_2)
    update_silver(lake, CLINIC_ONLY)
    assert read_silver_amounts(lake) == [("C1", 2.0)]
    assert lake.rejects.read().count() == 1


def test_update_silver_can_be_retried_after_failure_before_publish(lake, monkeypatch):
    ingest_clinic_records(lake, "a", DAY_1, "C1,P1,2024-02-27,1", ",P1,2024-02-27,7")
    update_silver(lake, CLINIC_ONLY)
    ingest_clinic_records(lake, "b", DAY_2, "C1,P1,2024-02-27,2", ",P1,2024-02-27,8")
    original_publish = Location.publish_as

    def fail_on_silver_publish(staging, target):
        if target.path.startswith(lake.silver.folder.path):
            raise InterruptedError
        original_publish(staging, target)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Location, "publish_as", fail_on_silver_publish)
        update_silver(lake, CLINIC_ONLY)
    assert read_silver_amounts(lake) == [("C1", 1.0)]
    update_silver(lake, CLINIC_ONLY)
    assert read_silver_amounts(lake) == [("C1", 2.0)]
    assert collect_sorted_values(lake.rejects.read(), "total_amount") == [
        (7.0,),
        (8.0,),
    ]


def test_rerunning_full_silver_load_changes_only_timestamps(lake):
    write_sample_feeds(lake)
    load_bronze(lake, clock=DAY_1)
    load_silver(lake, clock=DAY_1)
    initial_df = lake.silver.read()
    load_silver(lake, clock=DAY_2)
    assert_rows(lake.silver.read(), initial_df.select(*CLAIM_COLUMNS, F.lit(DAY_2)))
    assert lake.rejects.read().count() == 1


@pytest.mark.parametrize("job", [load_silver, update_silver])
def test_strict_mode_fails_on_unparseable_value_without_modifying_silver(lake, job):
    ingest_clinic_records(lake, "a", DAY_1, "C1,P1,2024-02-27,-5", "C2,,,")
    job(lake, strict=True)
    ingest_clinic_records(lake, "b", DAY_2, "C3,P1,2024-02-30,5")
    with pytest.raises(UnparseableValueError, match="bad_date in claim 'C3' of b.csv"):
        job(lake, strict=True)
    assert read_silver_amounts(lake) == [("C1", -5.0), ("C2", None)]
    assert ("bad_date", "2024-02-30") in collect_sorted_values(
        lake.claim_findings.read(), "problem", "bad_text"
    )


def test_duplicate_key_raises_in_fail_mode(lake):
    ingest_clinic_records(lake, "a", DAY_1, "C1,P1,2024-02-27,1", "C1,P1,2024-02-27,2")
    with pytest.raises(
        DuplicateKeyError, match="CLINIC claim 'C1' was delivered 2 times"
    ):
        load_silver(lake, on_repeated_key="fail")
    assert not lake.silver.exists()


_KEYS = st.sampled_from([None, "", "a", "A", "b", "c"])
_VALUES = st.none() | st.integers(0, 3)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.tuples(_KEYS, _VALUES), max_size=10),
    st.dictionaries(_KEYS.filter(bool), _VALUES),
)
def test_upsert_has_merge_semantics_and_is_idempotent(spark, existing, updates):
    target_df, source_df = (
        spark.createDataFrame(rows, "key string, value int")
        for rows in (existing, list(updates.items()))
    )
    expected = [(key, updates.get(key, value)) for key, value in existing]
    expected += [
        (key, value) for key, value in updates.items() if key not in dict(existing)
    ]
    merged_df = upsert(target_df, source_df, ["key"])
    assert_rows(merged_df, expected)
    assert_rows(upsert(merged_df, source_df, ["key"]), expected)


def test_failed_gold_refresh_leaves_both_tables_unchanged(spark, lake):
    silver_df = spark.createDataFrame(
        [("C1", "P1", FEB_27, 5.0, "CLINIC")], SILVER_SCHEMA
    )
    refresh_gold(lake, silver_df, clock=DAY_1)
    with pytest.raises((PySparkException, Py4JJavaError)):
        refresh_gold(
            lake,
            silver_df.withColumn("patient_id", F.raise_error("stop").cast("string")),
            clock=DAY_2,
        )
    for table in (lake.gold_daily, lake.gold_patients):
        assert collect_sorted_values(table.read(), "_gold_processed_at") == [(DAY_1,)]


def test_report_shows_latest_date_and_escapes_html(spark):
    claims = [
        ("C1", "P1", FEB_28, 12345678.9, "Z<&>"),
        (None, "P1", FEB_28, None, "CLINIC"),
        ("H1", "P1", FEB_20, 5.0, "HOSPITAL"),
    ]
    assert collect_rows(
        build_daily_report(
            build_daily_financial_summary(spark.createDataFrame(claims, SILVER_SCHEMA))
        )
    ) == [
        (
            FEB_28,
            "Automated Alert: Gold Layer Financial Summary (2024-02-28)",
            "<html><body><h2>Daily Claims Financial Summary</h2><p><strong>Date:</strong> 2024-02-28</p>"
            '<table border="1" cellpadding="5">'
            "<tr><th>Source System</th><th>Total Claims</th><th>Total Revenue ($)</th></tr>"
            "<tr><td>CLINIC</td><td>0</td><td></td></tr>"
            "<tr><td>Z&lt;&amp;&gt;</td><td>1</td><td>12345678.90</td></tr>"
            "</table></body></html>",
        )
    ]


def test_rerun_overwrites_daily_report_in_outbox(spark, lake):
    for amount in (1.0, 2.0):
        claims_df = spark.createDataFrame(
            [("C1", "P1", FEB_27, amount, "CLINIC")], SILVER_SCHEMA
        )
        publish_report(lake, build_daily_financial_summary(claims_df))
    [(html,)] = collect_sorted_values(lake.outbox.read(), "html")
    assert "<td>2.00</td>" in html


def test_top_patients_ranks_before_rounding_and_breaks_ties_by_lowest_id(spark):
    spend_by_patient = {"P1": 5.001, "P2": 5.002, "P4": 1.0, "P3": 1.0, "P0": None}
    claims = [
        ("C", patient_id, FEB_27, spend, "CLINIC")
        for patient_id, spend in spend_by_patient.items()
    ]
    top_patients_df = get_top_patients(
        build_patient_summary(spark.createDataFrame(claims, SILVER_SCHEMA)), 3
    )
    assert [row[:3] for row in collect_rows(top_patients_df)] == [
        ("P2", 1, 5.0),
        ("P1", 1, 5.0),
        ("P3", 1, 1.0),
    ]


def test_cli_runs_each_stage(spark, lake, capsys, monkeypatch):
    monkeypatch.setattr("claimloom.__main__.build_session", lambda: spark)
    write_sample_feeds(lake)
    write_landing_lines(lake, "edi_837/b.json", "transfer interrupted")
    root = lake.root.path
    clock_arg = "--clock=2024-03-01"
    main(["bronze", root, clock_arg, "--feed=hospital"])
    main(["silver", root, clock_arg])
    main(["gold", root, clock_arg])
    main(["report", root])
    assert collect_sorted_values(lake.outbox.read(), "report_date") == [(FEB_20,)]
    main(["daily", root, clock_arg, "--quarantine"])
    main(["sql", root, "SELECT sum(lifetime_spend) FROM gold_patient_summary"])
    main(["inventory", root])
    main(["superseded", root, "--keep=1"])
    stdout = capsys.readouterr().out
    assert all(
        text in stdout for text in ("5495.5", "b.json", "gold_patient_summary/v000001")
    )
    for command, expected in {
        "audit": "Loads of bronze_edi",
        "validate": "missing_claim_id",
    }.items():
        main([command, root])
        assert expected in capsys.readouterr().out
    main(["live", root])
    assert_rows(
        LiveDailySummary(lake.root / "live").read(),
        lake.gold_daily.read().drop("_gold_processed_at"),
    )


def test_cli_loads_custom_feeds_from_feed_file(spark, lake, monkeypatch, tmp_path):
    monkeypatch.setattr("claimloom.__main__.build_session", lambda: spark)
    claim_mapping = {
        "source_system": "DENTAL",
        "claim_id": "no",
        "patient_id": "who",
        "service_date": None,
        "amount": "fee",
    }
    dental_config = {
        "name": "dental",
        "folder": "dental",
        "format": "csv",
        "table": "bronze_dental",
        "claims": claim_mapping,
    }
    feed_file = tmp_path / "feeds.json"
    feed_file.write_text(
        json.dumps(["hospital", {**dental_config, "options": {"sep": ";"}}])
    )
    write_sample_feeds(lake)
    write_landing_lines(lake, "dental/a.csv", "no;who;fee", "D1;P1;80")
    for command in (["bronze"], ["silver", "--all"]):
        main([*command, lake.root.path, f"--feed-file={feed_file}"])
    assert read_silver_amounts(lake) == [("D1", 80.0), ("H1", 5000.0)]
    with pytest.raises(ValueError, match="Unknown feed 'dental'"):
        main(["bronze", lake.root.path, "--feed=dental"])

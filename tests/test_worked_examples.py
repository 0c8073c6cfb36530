"""Test each analysis on a few synthetic claims, with expected rows calculated by hand rather than by SQL."""

from __future__ import annotations

from datetime import date

from claimloom.feeds import CLINIC
from claimloom.lineage import FILE_NAME, INGESTED_AT, SOURCE_FEED
from claimloom.operators.harmonize import CLAIM_KEY
from claimloom.operators.history import build_claim_history
from claimloom.operators.hospital import compute_facility_case_mix, flag_readmissions
from claimloom.operators.identities import find_shared_claim_ids
from claimloom.operators.merge import upsert
from claimloom.operators.patients import build_care_episodes, build_retention_cohorts
from claimloom.operators.payers import compute_payer_mix
from claimloom.operators.reconcile import find_double_billing, find_revenue_restatements
from tests.senders import DAY_1, DAY_2, DAY_3
from tests.support import SILVER_SCHEMA, assert_rows

JAN_1, JAN_2, JAN_3, JAN_30, JAN_31 = (date(2024, 1, day) for day in (1, 2, 3, 30, 31))
FEB_1, MAR_1 = date(2024, 2, 1), date(2024, 3, 1)


def silver(spark, *claims):
    """Build a silver DataFrame of clinic claims from ``(claim_id, patient_id, service_date, amount)`` tuples."""
    return spark.createDataFrame(
        [(*claim, "CLINIC") for claim in claims], SILVER_SCHEMA
    )


def delivered(spark, *claims):
    """Build clinic claims with lineage columns from ``(claim_id, patient_id, service_date, amount, ingested_at)`` tuples."""
    rows = [(*claim, "CLINIC", ingested_at, "a.csv") for *claim, ingested_at in claims]
    return spark.createDataFrame(
        rows, f"{SILVER_SCHEMA}, {INGESTED_AT} timestamp, {FILE_NAME} string"
    )


def test_restatements_include_original_and_corrected_dates_but_not_new_or_unchanged_dates(
    spark,
):
    existing_df = silver(
        spark, ("A", "P", JAN_1, 100.0), ("B", "P", JAN_2, 50.0), ("C", "P", JAN_3, 7.0)
    )
    updates_df = silver(
        spark, ("A", "P", JAN_2, 120.0), ("C", "P", JAN_3, 7.0), ("D", "P", FEB_1, 9.0)
    )
    assert_rows(
        find_revenue_restatements(
            existing_df, upsert(existing_df, updates_df, CLAIM_KEY)
        ),
        [
            (JAN_1, "CLINIC", 1, 0, 100.0, 0.0, -100.0),
            (JAN_2, "CLINIC", 1, 2, 50.0, 170.0, 120.0),
        ],
    )


def test_double_billing_requires_equal_charges_for_same_non_null_patient_and_date(
    spark,
):
    charges = [("P", JAN_1, 80.0)] * 3 + [
        ("P", JAN_2, 80.0),
        ("P", JAN_1, 80.01),
        ("Q", JAN_1, 80.0),
    ]
    charges += [("P", JAN_1, -80.0), (None, JAN_1, 80.0), ("P", None, 80.0)] * 2
    claims_df = silver(
        spark, *((f"C{i:02}", *charge) for i, charge in enumerate(charges))
    )
    assert_rows(
        find_double_billing(claims_df),
        [("CLINIC", "P", JAN_1, 80.0, 3, "C00", "C02", 160.0)],
    )


def test_payer_mix_computes_monthly_revenue_share_from_latest_claim_versions(spark):
    rows = [
        ("A", "2024-01-05", 999.0, "OLD", DAY_1),
        ("A", "2024-01-05", 100.0, " ins", DAY_2),
        ("B", "2024-01-06", 50.0, "INS", DAY_1),
        ("C", "2024-01-07", 50.0, "", DAY_1),
        ("D", "2024-02-01", 10.0, "INS", DAY_1),
        ("E", "unknown", 10.0, "INS", DAY_1),
    ]
    schema = f"""claim_id string, encounter_date string, claim_amount double, payer_code string,
        {INGESTED_AT} timestamp, {FILE_NAME} string, {SOURCE_FEED} string"""
    assert_rows(
        compute_payer_mix(
            spark.createDataFrame(
                [(*row, "a.parquet", "clinic") for row in rows], schema
            ),
            CLINIC,
        ),
        [
            (JAN_1, "INS", 2, 150.0, 0.75),
            (JAN_1, None, 1, 50.0, 0.25),
            (FEB_1, "INS", 1, 10.0, 1.0),
        ],
    )


def test_facility_benchmarks_are_case_mix_adjusted(spark):
    # The "light" DRG averages $100 and 2 nights, and "heavy" $400 and 5 nights. The overall average is $250.
    stays = [
        ("F1", "light", 50.0, 1),
        ("F2", "light", 150.0, 3),
        ("F2", "heavy", 350.0, 4),
        ("F3", "heavy", 450.0, 6),
    ]
    stays += [("F1", "heavy", -450.0, 6), ("F1", None, 9000.0, 6)]
    schema = (
        "facility_id string, drg_code string, total_facility_charges double, nights int"
    )
    assert_rows(
        compute_facility_case_mix(spark.createDataFrame(stays, schema)),
        [
            ("F1", 1, 0.4, 0.5, 0.5),
            ("F2", 2, 1.0, 1.0, 1.0),
            ("F3", 1, 1.6, 1.125, 1.2),
        ],
    )


def test_flags_readmissions_within_thirty_days_of_discharge(spark):
    stays = [
        ("A", "P", JAN_1, JAN_1),
        ("B", "P", JAN_31, JAN_31),
        ("C", "Q", JAN_1, JAN_1),
        ("D", "Q", FEB_1, FEB_1),
    ]
    schema = "hospital_claim_id string, patient_id string, admission_date date, discharge_date date"
    flagged_df = flag_readmissions(
        spark.createDataFrame(stays, schema).selectExpr("*", "'F1' AS facility_id")
    )
    assert_rows(
        flagged_df.filter("readmitted").select(
            "hospital_claim_id", "next_admission_date"
        ),
        [("A", JAN_31)],
    )


def test_care_episode_spans_thirty_days_from_index_claim(spark):
    claims_df = silver(
        spark,
        *(
            ("C", "P", service_date, 10.0)
            for service_date in (JAN_1, JAN_30, JAN_31, FEB_1, MAR_1)
        ),
    )
    assert_rows(
        build_care_episodes(claims_df),
        [
            ("P", 1, JAN_1, JAN_30, 2, 20.0),
            ("P", 2, JAN_31, FEB_1, 2, 20.0),
            ("P", 3, MAR_1, MAR_1, 1, 10.0),
        ],
    )


def test_retention_cohorts_count_distinct_patients_per_month(spark):
    visits = [
        ("P", JAN_1),
        ("P", JAN_2),
        ("P", MAR_1),
        ("Q", JAN_31),
        ("R", MAR_1),
        (None, JAN_1),
    ]
    assert_rows(
        build_retention_cohorts(
            silver(spark, *(("C", *visit, 1.0) for visit in visits))
        ),
        [(JAN_1, 0, 2, 2, 1.0), (JAN_1, 2, 1, 2, 0.5), (MAR_1, 0, 1, 1, 1.0)],
    )


def test_shared_placeholder_id_reports_all_but_latest_claim_as_overwritten(spark):
    submissions = [
        ("P", 999.0, DAY_1),
        ("P", 10.0, DAY_2),
        ("Q", 20.0, DAY_1),
        ("R", 40.0, DAY_3),
    ]
    claims = [
        (claim_id, patient_id, JAN_1, amount, ts)
        for claim_id in ("PENDING", "C1")
        for patient_id, amount, ts in submissions
    ]
    assert_rows(
        find_shared_claim_ids(delivered(spark, *claims[:-1])),
        [("PENDING", "CLINIC", 3, 70.0, 30.0)],
    )


def test_claim_history_ignores_duplicates_and_closes_previous_version_on_correction(
    spark,
):
    claims = [
        ("C1", "P", JAN_1, amount, ts)
        for amount, ts in ((5.0, DAY_1), (5.0, DAY_2), (6.0, DAY_3))
    ]
    assert_rows(
        build_claim_history(delivered(spark, *claims)),
        [
            ("C1", "CLINIC", 1, "P", JAN_1, 5.0, DAY_1, DAY_3),
            ("C1", "CLINIC", 2, "P", JAN_1, 6.0, DAY_3, None),
        ],
    )

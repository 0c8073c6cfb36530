"""Compare each built-in query that has reference SQL against DuckDB's result."""

from __future__ import annotations

import json
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest

from claimloom.queries import (
    bronze,
    clinic,
    edi,
    gold,
    hospital,
    patients,
    quality,
    raw_files,
    revenue,
    silver,
    streams,
)
from tests.support import assert_matches_sql, assert_rows, collect_rows, fetch_sql_rows

QUERIES = {
    bronze.feed_tables: bronze.FEED_TABLES_SQL,
    bronze.counts_by_format: bronze.COUNTS_BY_FORMAT_SQL,
    bronze.clinic_claim_details: bronze.CLINIC_CLAIM_DETAILS_SQL,
    bronze.amount_profile: bronze.AMOUNT_PROFILE_SQL,
    bronze.distinct_claim_ids: bronze.DISTINCT_CLAIM_IDS_SQL,
    bronze.row_counts: bronze.ROW_COUNTS_SQL,
    clinic.diagnosis_summary: clinic.DIAGNOSIS_SUMMARY_SQL,
    clinic.payer_mix: clinic.PAYER_MIX_SQL,
    edi.edi_service_lines: edi.EDI_SERVICE_LINES_SQL,
    edi.edi_total_mismatches: edi.EDI_TOTAL_MISMATCHES_SQL,
    edi.provider_top_procedures: edi.PROVIDER_TOP_PROCEDURES_SQL,
    edi.provider_directory: edi.PROVIDER_DIRECTORY_SQL,
    gold.daily_financial_summary: gold.DAILY_FINANCIAL_SUMMARY_SQL,
    gold.patient_summary: gold.PATIENT_SUMMARY_SQL,
    gold.refresh_gold: gold.GOLD_TABLES_SQL,
    gold.financial_report: gold.FINANCIAL_REPORT_SQL,
    gold.top_patients: gold.TOP_PATIENTS_SQL,
    gold.latest_service_date: gold.LATEST_SERVICE_DATE_SQL,
    gold.latest_day_metrics: gold.LATEST_DAY_METRICS_SQL,
    gold.daily_report: gold.DAILY_REPORT_SQL,
    hospital.facility_stay_summary: hospital.FACILITY_STAY_SUMMARY_SQL,
    hospital.facility_case_mix: hospital.FACILITY_CASE_MIX_SQL,
    hospital.facility_bed_census: hospital.FACILITY_BED_CENSUS_SQL,
    hospital.charge_outliers: hospital.CHARGE_OUTLIERS_SQL,
    hospital.readmissions: hospital.READMISSIONS_SQL,
    hospital.discharge_follow_up: hospital.DISCHARGE_FOLLOW_UP_SQL,
    hospital.visits_during_stays: hospital.VISITS_DURING_STAYS_SQL,
    hospital.overlapping_stays: hospital.OVERLAPPING_STAYS_SQL,
    patients.retention_cohorts: patients.RETENTION_COHORTS_SQL,
    patients.spend_concentration: patients.SPEND_CONCENTRATION_SQL,
    patients.patient_source_mix: patients.PATIENT_SOURCE_MIX_SQL,
    patients.patient_id_variants: patients.PATIENT_ID_VARIANTS_SQL,
    patients.care_episodes: patients.CARE_EPISODES_SQL,
    quality.claim_validation: quality.CLAIM_FINDINGS_SQL,
    quality.repairable_values: quality.REPAIRABLE_VALUES_SQL,
    quality.shared_claim_ids: quality.SHARED_CLAIM_IDS_SQL,
    quality.merge_changes: quality.MERGE_CHANGES_SQL,
    quality.layer_reconciliation: quality.LAYER_RECONCILIATION_SQL,
    quality.revenue_restatement: quality.REVENUE_RESTATEMENT_SQL,
    quality.claim_versions: quality.CLAIM_VERSIONS_SQL,
    quality.clinic_format_conflicts: quality.CLINIC_FORMAT_CONFLICTS_SQL,
    quality.double_billing: quality.DOUBLE_BILLING_SQL,
    quality.claim_lag_triangle: quality.CLAIM_LAG_TRIANGLE_SQL,
    quality.redelivered_files: quality.REDELIVERED_FILES_SQL,
    quality.feed_delivery_calendar: quality.FEED_DELIVERY_CALENDAR_SQL,
    quality.feed_column_profile: quality.FEED_COLUMN_PROFILE_SQL,
    raw_files.infer_csv_schema: raw_files.CSV_SCHEMA_SQL,
    raw_files.infer_json_schema: raw_files.JSON_SCHEMA_SQL,
    raw_files.malformed_lines: raw_files.MALFORMED_LINES_SQL,
    revenue.revenue_rollup: revenue.REVENUE_ROLLUP_SQL,
    revenue.rolling_revenue: revenue.ROLLING_REVENUE_SQL,
    revenue.revenue_forecast: revenue.REVENUE_FORECAST_SQL,
    silver.unify_claims: silver.UNIFIED_CLAIMS_SQL,
    silver.harmonize_clinic: silver.CLINIC_CLAIMS_SQL,
    silver.harmonize_hospital: silver.HOSPITAL_CLAIMS_SQL,
    silver.harmonize_edi: silver.EDI_CLAIMS_SQL,
    silver.dedupe_claims: silver.CURRENT_CLAIMS_SQL,
    silver.silver_first_load: silver.FIRST_SILVER_SQL,
    silver.silver_rejects: silver.SILVER_REJECTS_SQL,
    silver.silver_upsert: silver.MERGED_SILVER_SQL,
    silver.source_totals: silver.SOURCE_TOTALS_SQL,
    silver.duplicate_keys: silver.DUPLICATE_KEYS_SQL,
    streams.stream_silver_upsert: streams.STREAMED_SILVER_SQL,
    streams.stream_daily_financial: streams.STREAMED_DAILY_SUMMARY_SQL,
    streams.stream_patient_summary: gold.PATIENT_SUMMARY_SQL,
    streams.stream_drop_resends: streams.DISTINCT_CLINIC_RECORDS_SQL,
    streams.stream_feed_health: streams.FEED_HEALTH_SQL,
    streams.stream_visits_after_discharge: streams.VISITS_AFTER_DISCHARGE_SQL,
}
ORDERED_QUERIES = {gold.financial_report, gold.top_patients, silver.source_totals}

parametrize_all_datasets = pytest.mark.parametrize(
    "kind", ["realistic", "awkward", "empty"]
)


@pytest.fixture(scope="module")
def comparisons(request, spark, extracts):
    """Yield a future per selected comparison. Planning dominates, so they run concurrently in separate sessions."""

    def compare(query, kind):
        result_df = query(spark.newSession(), extracts[kind])
        assert_matches_sql(
            result_df, QUERIES[query], extracts[kind], ordered=query in ORDERED_QUERIES
        )

    cases = [
        test.callspec.params
        for test in request.session.items
        if "comparisons" in test.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (case["query"], case["kind"]): pool.submit(compare, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@parametrize_all_datasets
@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(comparisons, query, kind):
    comparisons[query, kind].result()


def test_new_session_inherits_non_utc_time_zone(spark):
    assert (
        spark.newSession().conf.get("spark.sql.session.timeZone")
        == "America/Los_Angeles"
    )


@parametrize_all_datasets
def test_registered_table_matches_reference_sql(spark, extracts, kind):
    assert_matches_sql(
        bronze.register_table(spark, extracts[kind]),
        bronze.COUNTS_BY_FORMAT_SQL,
        extracts[kind],
    )


@parametrize_all_datasets
def test_json_fields_match_reference_sql_after_normalization(spark, extracts, kind):
    def normalize_json_fields(rows):
        return [
            (
                *row[:4],
                *(text and repr(_canonicalize(json.loads(text))) for text in row[4:6]),
                row[6],
            )
            for row in rows
        ]

    actual = collect_rows(raw_files.edi_json_fields(spark, extracts[kind]))
    assert_rows(
        normalize_json_fields(actual),
        normalize_json_fields(
            fetch_sql_rows(raw_files.EDI_JSON_FIELDS_SQL, extracts[kind])
        ),
    )


def _canonicalize(value):
    if isinstance(value, dict):
        return sorted((key, _canonicalize(entry)) for key, entry in value.items())
    return (
        [_canonicalize(entry) for entry in value] if isinstance(value, list) else value
    )


@parametrize_all_datasets
def test_preview_returns_up_to_ten_stored_rows(spark, extracts, kind):
    stored_rows = fetch_sql_rows("FROM stored_claims", extracts[kind])
    preview_rows = collect_rows(silver.preview(spark, extracts[kind]))
    assert len(preview_rows) == min(len(stored_rows), 10)
    assert Counter(map(repr, preview_rows)) <= Counter(map(repr, stored_rows))

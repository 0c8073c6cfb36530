"""Data quality checks on incoming feeds and impact analysis for the Silver merge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimloom.feeds import CLINIC_FEEDS, HOSPITAL_FEED
from claimloom.operators import (
    deliveries,
    history,
    identities,
    merge,
    reconcile,
    validation,
)
from claimloom.operators.harmonize import CLAIM_COLUMNS, CLAIM_KEY
from claimloom.plans.quality import validate_claims
from claimloom.queries import sql_parts as sql
from claimloom.queries.silver import MERGED_SILVER_SQL, dedupe_claims, delivered_claims
from claimloom.sources.extracts import read_feeds, read_silver
from claimloom.sources.lakehouse import Lakehouse


def claim_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate feed rows, then write and return all issues that would break or corrupt Silver."""
    return validate_claims(Lakehouse.scratch(spark), read_feeds(spark, data_dir))


CLAIM_FINDINGS_SQL = f"""
WITH sent AS (
    SELECT 'clinic_csv' AS feed, file_name, claim_id, patient_id, encounter_date AS date_text,
           claim_amount IS NOT NULL AS has_amount, {sql.parse_amount("claim_amount")} AS amount,
           claim_amount AS amount_text
    FROM clinic_csv_claims
    UNION ALL
    SELECT 'clinic_parquet', file_name, claim_id, patient_id, encounter_date,
           claim_amount IS NOT NULL, {sql.finite_or_null("claim_amount")}, NULL
    FROM clinic_parquet_claims
    UNION ALL
    SELECT 'hospital', file_name, hospital_claim_id, patient_id, admission_date,
           total_facility_charges IS NOT NULL, {sql.finite_or_null("total_facility_charges")}, NULL
    FROM hospital_claims
    UNION ALL
    SELECT 'edi_837', file_name, claim_information.claim_id, subscriber.patient_id, strftime({sql.LANDED_AT_UTC}, '%Y-%m-%d'),
           claim_information.total_claim_charge_amount IS NOT NULL,
           {sql.finite_or_null("claim_information.total_claim_charge_amount")}, NULL
    FROM edi_claims
),
findings AS (
    SELECT *, unnest([
        CASE WHEN claim_id IS NULL THEN 'missing_claim_id' END,
        CASE WHEN patient_id IS NULL THEN 'missing_patient_id' END,
        CASE WHEN date_text IS NULL THEN 'missing_date'
             WHEN ({sql.parse_date("date_text")}) IS NULL THEN 'bad_date' END,
        CASE WHEN NOT has_amount THEN 'missing_amount' WHEN amount IS NULL THEN 'bad_amount'
             WHEN amount < 0 THEN 'negative_amount' END]) AS problem
    FROM sent
)
SELECT feed, file_name, claim_id, problem,
       CASE problem WHEN 'bad_date' THEN date_text WHEN 'bad_amount' THEN amount_text END AS bad_text
FROM findings WHERE problem IS NOT NULL
"""


def repairable_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dates and amounts that fail to parse only because of their format, and propose a repair for each."""
    return validation.find_repairable_values(claim_validation(spark, data_dir))


REPAIRABLE_VALUES_SQL = f"""
SELECT * EXCLUDE (text), CASE
    WHEN problem = 'bad_amount'
        THEN CASE WHEN regexp_full_match(text, '{validation.FORMATTED_AMOUNT_PATTERN}') THEN translate(text, '$,', '') END
    WHEN text LIKE '__/__/____' THEN text[7:10] || '-' || text[1:2] || '-' || text[4:5]
    WHEN length(text) = 8 THEN text[1:4] || '-' || text[5:6] || '-' || text[7:8]
    WHEN regexp_full_match(text[11:], '([ T][0-9:]+)?') THEN text[1:10] END AS repaired_text
FROM (SELECT *, trim(bad_text, ' ') AS text FROM ({CLAIM_FINDINGS_SQL}))
WHERE CASE problem WHEN 'bad_date' THEN {sql.parse_date("repaired_text")} IS NOT NULL
                   ELSE {sql.parse_amount("repaired_text")} IS NOT NULL END
"""


def shared_claim_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find placeholder IDs shared by unrelated claims, with the amount lost to Silver deduplication."""
    return identities.find_shared_claim_ids(delivered_claims(spark, data_dir))


SHARED_CLAIM_IDS_SQL = f"""
WITH {sql.UNIFIED},
per_patient AS (
    SELECT * FROM unified WHERE unified_claim_id IS NOT NULL AND patient_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY unified_claim_id, source_system, patient_id ORDER BY {sql.NEWEST_FIRST}) = 1
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY unified_claim_id, source_system ORDER BY {sql.NEWEST_FIRST}) AS age
    FROM per_patient
)
SELECT unified_claim_id, source_system, count(*) AS patient_count, {sql.money_sum_or_zero("total_amount")} AS billed_amount,
       {sql.money_sum_or_zero("total_amount", "FILTER (age > 1)")} AS lost_amount
FROM ranked GROUP BY unified_claim_id, source_system HAVING patient_count >= 3
"""


def merge_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the Silver merge: classify each claim as insert, update or unchanged, with old and new values."""
    return merge.classify_merge_changes(
        read_silver(spark, data_dir), dedupe_claims(spark, data_dir)
    )


MERGE_CHANGES_SQL = f"""
WITH {sql.CURRENT_CLAIMS}
SELECT unified_claim_id, source_system,
       CASE WHEN s._silver_processed_at IS NULL THEN 'insert'
            WHEN s.patient_id IS NOT DISTINCT FROM f.patient_id AND s.service_date IS NOT DISTINCT FROM f.service_date
                 AND s.total_amount IS NOT DISTINCT FROM f.total_amount THEN 'unchanged'
            ELSE 'update' END AS change_type,
       s.patient_id AS old_patient_id, f.patient_id AS new_patient_id,
       s.service_date AS old_service_date, f.service_date AS new_service_date,
       s.total_amount AS old_total_amount, f.total_amount AS new_total_amount
FROM in_force AS f LEFT JOIN stored_claims AS s USING (unified_claim_id, source_system)
"""


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts and amounts across the Bronze, Silver and Gold layers."""
    return reconcile.reconcile_layers(delivered_claims(spark, data_dir))


LAYER_RECONCILIATION_SQL = f"""
WITH {sql.UNIFIED},
fates AS (
    SELECT *, CASE WHEN unified_claim_id IS NULL THEN 'rejected'
                   WHEN row_number() OVER (PARTITION BY unified_claim_id, source_system ORDER BY {sql.NEWEST_FIRST}) = 1
                   THEN 'silver' ELSE 'superseded' END AS fate
    FROM unified
)
SELECT source_system, count(*) AS bronze_rows,
       count(*) FILTER (fate = 'rejected') AS rejected_rows,
       count(*) FILTER (fate = 'superseded') AS superseded_rows,
       count(*) FILTER (fate = 'silver') AS silver_rows,
       silver_rows AS gold_claim_count,
       {sql.money_sum_or_zero("total_amount")} AS bronze_amount,
       {sql.money_sum_or_zero("total_amount", "FILTER (fate = 'rejected')")} AS rejected_amount,
       {sql.money_sum_or_zero("total_amount", "FILTER (fate = 'superseded')")} AS superseded_amount,
       {sql.money_sum_or_zero("total_amount", "FILTER (fate = 'silver')")} AS silver_amount,
       silver_amount AS gold_revenue
FROM fates GROUP BY source_system
"""


def revenue_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find previously reported daily totals that change when late claims and corrections are merged into Silver."""
    silver_df = read_silver(spark, data_dir).select(CLAIM_COLUMNS).drop("patient_id")
    return reconcile.find_revenue_restatements(
        silver_df, merge.upsert(silver_df, dedupe_claims(spark, data_dir), CLAIM_KEY)
    )


REVENUE_RESTATEMENT_SQL = f"""
SELECT b.service_date, b.source_system,
       b.total_claim_count AS old_claim_count, coalesce(a.total_claim_count, 0) AS new_claim_count,
       coalesce(b.total_revenue, 0) AS old_revenue, coalesce(a.total_revenue, 0) AS new_revenue,
       CAST(CAST(new_revenue AS DECIMAL(28, 6)) - CAST(old_revenue AS DECIMAL(28, 6)) AS DOUBLE) AS revenue_change
FROM ({sql.build_daily_summary_query("stored_claims")}) AS b
LEFT JOIN ({sql.build_daily_summary_query(f"({MERGED_SILVER_SQL})")}) AS a
       ON a.service_date IS NOT DISTINCT FROM b.service_date AND a.source_system = b.source_system
WHERE old_claim_count <> new_claim_count OR abs(revenue_change) > 0.005
"""


def claim_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each claim's version history (SCD Type 2), with a validity interval per version."""
    return history.build_claim_history(delivered_claims(spark, data_dir))


CLAIM_VERSIONS_SQL = f"""
WITH {sql.UNIFIED},
kept AS (
    SELECT * FROM unified WHERE unified_claim_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY unified_claim_id, source_system, landed ORDER BY {sql.NEWEST_FIRST}) = 1
),
versions AS (
    SELECT * FROM kept
    WINDOW claim AS (PARTITION BY unified_claim_id, source_system ORDER BY landed)
    QUALIFY row_number() OVER claim = 1 OR patient_id IS DISTINCT FROM lag(patient_id) OVER claim
         OR service_date IS DISTINCT FROM lag(service_date) OVER claim
         OR total_amount IS DISTINCT FROM lag(total_amount) OVER claim
)
SELECT unified_claim_id, source_system, CAST(row_number() OVER claim AS INTEGER) AS version_no,
       patient_id, service_date, total_amount, landed AS valid_from, lead(landed) OVER claim AS valid_to
FROM versions WINDOW claim AS (PARTITION BY unified_claim_id, source_system ORDER BY landed)
"""


def clinic_format_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clinic claims with conflicting values in the CSV and Parquet feeds."""
    return reconcile.find_format_conflicts(
        {
            feed.format: delivered_claims(spark, data_dir, [feed])
            for feed in CLINIC_FEEDS
        }
    )


CLINIC_FORMAT_CONFLICTS_SQL = f"""
WITH {sql.UNIFIED},
kept AS (
    SELECT * FROM unified
    QUALIFY row_number() OVER (PARTITION BY feed, unified_claim_id ORDER BY {sql.NEWEST_FIRST}) = 1
)
SELECT unified_claim_id AS claim_id, c.patient_id AS csv_patient_id, p.patient_id AS parquet_patient_id,
       c.service_date AS csv_date, p.service_date AS parquet_date,
       c.total_amount AS csv_amount, p.total_amount AS parquet_amount
FROM kept AS c JOIN kept AS p USING (unified_claim_id)
WHERE c.feed = 'clinic_csv' AND p.feed = 'clinic_parquet'
  AND (csv_patient_id IS DISTINCT FROM parquet_patient_id OR csv_date IS DISTINCT FROM parquet_date
       OR csv_amount IS DISTINCT FROM parquet_amount)
"""


def double_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find suspected double billing under different claim IDs, which key-based deduplication misses."""
    return reconcile.find_double_billing(dedupe_claims(spark, data_dir))


DOUBLE_BILLING_SQL = f"""
WITH {sql.CURRENT_CLAIMS}
SELECT source_system, patient_id, service_date, total_amount, count(*) AS claim_count,
       min(unified_claim_id) AS first_claim_id, max(unified_claim_id) AS last_claim_id,
       total_amount * (claim_count - 1) AS excess_amount
FROM in_force WHERE patient_id IS NOT NULL AND service_date IS NOT NULL AND total_amount > 0
GROUP BY source_system, patient_id, service_date, total_amount HAVING claim_count > 1
"""


def claim_lag_triangle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the lag triangle for clinic and hospital claims. EDI claims are dated at ingestion, so they have no lag."""
    return history.build_claim_lag_triangle(
        delivered_claims(spark, data_dir, [*CLINIC_FEEDS, HOSPITAL_FEED])
    )


CLAIM_LAG_TRIANGLE_SQL = f"""
WITH {sql.CURRENT_CLAIMS},
receipts AS (SELECT unified_claim_id, source_system, min(landed) AS received FROM unified GROUP BY ALL),
cells AS (
    SELECT source_system, CAST(date_trunc('month', service_date) AS DATE) AS service_month,
           CAST(date_diff('month', service_date, CAST(received AS DATE)) AS INTEGER) AS lag_months,
           count(*) AS claim_count, {sql.money_sum_or_zero("total_amount")} AS total_amount
    FROM in_force JOIN receipts USING (unified_claim_id, source_system)
    WHERE source_system <> 'EDI-837' AND service_date IS NOT NULL GROUP BY 1, 2, 3
)
SELECT *, sum(claim_count) OVER (PARTITION BY source_system, service_month ORDER BY lag_months)
          / sum(claim_count) OVER (PARTITION BY source_system, service_month) AS received_share
FROM cells
"""


def redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files redelivered under a new name, which tracking loads by file name cannot detect."""
    return deliveries.find_redelivered_files(read_feeds(spark, data_dir))


_RECORD = "file_name, landed_at, to_json(row(*COLUMNS(* EXCLUDE (file_name, landed_at)))) AS record"

REDELIVERED_FILES_SQL = f"""
WITH records AS (
    SELECT 'clinic_csv' AS feed, {_RECORD} FROM clinic_csv_claims
    UNION ALL SELECT 'clinic_parquet', {_RECORD} FROM clinic_parquet_claims
    UNION ALL SELECT 'hospital', {_RECORD} FROM hospital_claims
    UNION ALL SELECT 'edi_837', {_RECORD} FROM edi_claims
),
files AS (
    SELECT feed, file_name, min(landed_at) AS landed, count(*) AS row_count,
           string_agg(record, chr(10) ORDER BY CAST(record AS VARCHAR)) AS contents
    FROM records GROUP BY feed, file_name
)
SELECT feed, file_name,
       first(file_name) OVER (PARTITION BY feed, contents ORDER BY landed, file_name) AS original_file_name, row_count
FROM files QUALIFY original_file_name <> file_name
"""


def feed_delivery_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count files and rows per feed and day, including days with no deliveries."""
    return deliveries.build_delivery_calendar(read_feeds(spark, data_dir))


FEED_DELIVERY_CALENDAR_SQL = f"""
WITH {sql.UNIFIED},
days AS (
    SELECT CAST(unnest(generate_series(CAST(min(landed) AS DATE), CAST(max(landed) AS DATE), INTERVAL 1 DAY)) AS DATE)
               AS landed_date
    FROM unified
),
calendar AS (SELECT unnest(['clinic_csv', 'clinic_parquet', 'hospital', 'edi_837']) AS feed, landed_date FROM days),
counts AS (
    SELECT calendar.feed, landed_date, count(DISTINCT file_name) AS file_count, count(file_name) AS row_count
    FROM calendar LEFT JOIN unified ON unified.feed = calendar.feed AND CAST(landed AS DATE) = landed_date
    GROUP BY calendar.feed, landed_date
)
SELECT *, CAST(landed_date - max(landed_date) FILTER (row_count > 0) OVER (PARTITION BY feed ORDER BY landed_date)
               AS INTEGER) AS days_since_delivery
FROM counts
"""


def feed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feed's string columns by month to detect new columns, rising null counts and padded IDs."""
    return deliveries.profile_columns(read_feeds(spark, data_dir))


FEED_COLUMN_PROFILE_SQL = f"""
WITH edi_fields AS (
    SELECT landed_at, transaction_type, billing_provider.npi AS "billing_provider.npi",
           billing_provider.organization_name AS "billing_provider.organization_name",
           subscriber.member_id AS "subscriber.member_id", subscriber.patient_id AS "subscriber.patient_id",
           claim_information.claim_id AS "claim_information.claim_id",
           claim_information.place_of_service AS "claim_information.place_of_service"
    FROM edi_claims
),
cells AS (
    SELECT 'clinic_csv' AS feed, landed_at, column_name, value FROM clinic_csv_claims UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (claim_id, patient_id, doctor_id, encounter_date, diagnosis_code, claim_amount,
                                  visit_note))
    UNION ALL
    SELECT 'clinic_parquet', landed_at, column_name, value FROM clinic_parquet_claims UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (claim_id, patient_id, doctor_id, encounter_date, diagnosis_code, payer_code))
    UNION ALL
    SELECT 'hospital', landed_at, column_name, value FROM hospital_claims UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (
            hospital_claim_id, patient_id, facility_id, admission_date, discharge_date, drg_code, admission_type))
    UNION ALL
    SELECT 'edi_837', landed_at, column_name, value FROM edi_fields UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (COLUMNS(* EXCLUDE (landed_at))))
)
SELECT feed, column_name, CAST(date_trunc('month', {sql.LANDED_AT_UTC}) AS DATE) AS landed_month, count(*) AS row_count,
       count(*) FILTER (value IS NULL) AS null_count, count(*) FILTER (value = '') AS empty_count,
       count(*) FILTER (value LIKE ' %' OR value LIKE '% ') AS padded_count, count(DISTINCT value) AS distinct_count,
       CAST(max(length(value)) AS INTEGER) AS max_length
FROM cells GROUP BY 1, 2, 3
"""

"""Patient analytics across all source systems."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimloom.models import segments
from claimloom.operators import identities, patients, sketches
from claimloom.queries import sql_parts as sql
from claimloom.sources.extracts import read_silver

_DATED = "dated AS (SELECT * FROM stored_claims WHERE patient_id IS NOT NULL AND service_date IS NOT NULL)"


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly patient retention, with cohorts defined by first service month."""
    return patients.build_retention_cohorts(read_silver(spark, data_dir))


RETENTION_COHORTS_SQL = f"""
WITH {_DATED},
cohorts AS (
    SELECT patient_id, CAST(date_trunc('month', min(service_date)) AS DATE) AS cohort_month
    FROM dated GROUP BY patient_id
),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY cohort_month)
SELECT cohort_month, CAST(date_diff('month', cohort_month, service_date) AS INTEGER) AS months_since,
       count(DISTINCT patient_id) AS active_patients, cohort_size, active_patients / cohort_size AS retention_rate
FROM dated JOIN cohorts USING (patient_id) JOIN sizes USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
"""


def spend_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative share of total spend by patient percentile, highest spend first."""
    return patients.compute_spend_concentration(read_silver(spark, data_dir))


SPEND_CONCENTRATION_SQL = f"""
WITH spends AS (
    SELECT patient_id, {sql.money_sum_or_zero("total_amount")} AS spend
    FROM stored_claims WHERE patient_id IS NOT NULL GROUP BY patient_id
),
ranked AS (
    SELECT spend, (row_number() OVER (ORDER BY spend DESC, patient_id) - 1) * 100 // count(*) OVER () + 1 AS percentile
    FROM spends
),
percentiles AS (
    SELECT CAST(percentile AS INTEGER) AS spend_percentile, count(*) AS patient_count,
           {sql.money_sum_or_zero("spend")} AS total_spend
    FROM ranked GROUP BY percentile
)
SELECT *, {sql.money_sum_or_zero("total_spend", "OVER (ORDER BY spend_percentile)")}
          / nullif({sql.money_sum_or_zero("total_spend", "OVER ()")}, 0) AS cumulative_share
FROM percentiles
"""


def patient_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each patient's claim count and spend into clinic, hospital and EDI columns."""
    return patients.compute_patient_source_mix(read_silver(spark, data_dir))


PATIENT_SOURCE_MIX_SQL = f"""
SELECT patient_id,
       count(unified_claim_id) FILTER (source_system = 'CLINIC') AS clinic_claims,
       count(unified_claim_id) FILTER (source_system = 'HOSPITAL') AS hospital_claims,
       count(unified_claim_id) FILTER (source_system = 'EDI-837') AS edi_claims,
       {sql.money_sum_or_zero("total_amount", "FILTER (source_system = 'CLINIC')")} AS clinic_spend,
       {sql.money_sum_or_zero("total_amount", "FILTER (source_system = 'HOSPITAL')")} AS hospital_spend,
       {sql.money_sum_or_zero("total_amount", "FILTER (source_system = 'EDI-837')")} AS edi_spend
FROM stored_claims WHERE patient_id IS NOT NULL GROUP BY patient_id
"""


def patient_id_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find patients whose lifetime metrics are split across IDs that differ only in case or padding."""
    return identities.find_patient_id_variants(read_silver(spark, data_dir))


PATIENT_ID_VARIANTS_SQL = f"""
WITH spelled AS (
    SELECT *, {sql.normalize_code("patient_id")} AS tidy_id, count(*) OVER (PARTITION BY patient_id) AS uses
    FROM stored_claims WHERE tidy_id <> ''
),
marked AS (
    SELECT *, first(patient_id) OVER (PARTITION BY tidy_id ORDER BY uses DESC, patient_id) AS usual_spelling
    FROM spelled
)
SELECT tidy_id, usual_spelling, count(DISTINCT patient_id) AS spelling_count, count(*) AS claim_count,
       count(*) FILTER (patient_id <> usual_spelling) AS stray_claims,
       {sql.money_sum_or_zero("total_amount", "FILTER (patient_id <> usual_spelling)")} AS stray_spend
FROM marked GROUP BY tidy_id, usual_spelling HAVING spelling_count > 1
"""


def care_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each patient's claims into 30-day care episodes."""
    return patients.build_care_episodes(read_silver(spark, data_dir))


CARE_EPISODES_SQL = f"""
WITH RECURSIVE {_DATED},
episodes AS (
    SELECT patient_id, 1 AS episode_no, min(service_date) AS start_date FROM dated GROUP BY patient_id
    UNION ALL
    SELECT patient_id, episode_no + 1, min(service_date)
    FROM episodes JOIN dated USING (patient_id) WHERE service_date >= start_date + 30 GROUP BY patient_id, episode_no
)
SELECT patient_id, episode_no, start_date, max(service_date) AS last_service_date,
       count(unified_claim_id) AS claim_count, {sql.money_sum_or_zero("total_amount")} AS episode_spend
FROM episodes JOIN dated USING (patient_id) WHERE service_date - start_date BETWEEN 0 AND 29
GROUP BY patient_id, episode_no, start_date
"""


def approx_active_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and trailing 30-day distinct patient counts per source."""
    return sketches.estimate_active_patients(read_silver(spark, data_dir))


def patient_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group patients into five segments by visit frequency, spend and recency."""
    return segments.segment_patients(read_silver(spark, data_dir))

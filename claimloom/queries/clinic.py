"""Queries on doctors, diagnoses, payers and high-frequency ids in the clinic feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimloom.feeds import CLINIC_PARQUET_FEED
from claimloom.operators import diagnoses, networks, payers, sketches
from claimloom.queries import sql_parts as sql
from claimloom.queries.bronze import mixed_clinic_claims
from claimloom.queries.edi import flat_edi_claims
from claimloom.sources.extracts import read_feed

ID_COLUMNS = ("claim_id", "patient_id", "doctor_id", "diagnosis_code")


def diagnosis_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count claims and patients per diagnosis across the flat clinic feeds and the nested EDI feed."""
    return diagnoses.summarize_diagnoses(
        mixed_clinic_claims(spark, data_dir), flat_edi_claims(spark, data_dir)
    )


DIAGNOSIS_SUMMARY_SQL = f"""
WITH {sql.CLINIC_ROWS},
mentions AS (
    SELECT diagnosis_code AS code, claim_id AS clinic_claim, NULL AS edi_claim, patient_id FROM clinic_rows
    UNION ALL
    SELECT unnest(claim_information.diagnosis_codes), NULL, claim_information.claim_id, subscriber.patient_id
    FROM edi_claims
)
SELECT {sql.normalize_code("code")} AS diagnosis_code,
       count(DISTINCT clinic_claim) AS clinic_claim_count, count(DISTINCT edi_claim) AS edi_claim_count,
       count(DISTINCT patient_id) AS patient_count
FROM mentions WHERE diagnosis_code <> '' GROUP BY diagnosis_code
"""


def payer_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return claim count and revenue share by payer and service month. Only the clinic Parquet feed has payers."""
    return payers.compute_payer_mix(
        read_feed(spark, data_dir, CLINIC_PARQUET_FEED), CLINIC_PARQUET_FEED.claims
    )


PAYER_MIX_SQL = f"""
WITH claims AS (
    SELECT {sql.parse_date("encounter_date")} AS service_date, {sql.finite_or_null("claim_amount")} AS total_amount,
           nullif({sql.normalize_code("payer_code")}, '') AS payer, {sql.LANDED_AT_UTC} AS landed
    FROM clinic_parquet_claims WHERE claim_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY {sql.NEWEST_FIRST}, {sql.desc_nulls_last("payer")}) = 1
),
cells AS (
    SELECT CAST(date_trunc('month', service_date) AS DATE) AS service_month, payer AS payer_code,
           count(*) AS claim_count, {sql.money_sum_or_zero("total_amount")} AS revenue
    FROM claims WHERE service_date IS NOT NULL GROUP BY 1, 2
)
SELECT *, revenue / nullif({sql.money_sum_or_zero("revenue", "OVER (PARTITION BY service_month)")}, 0) AS revenue_share
FROM cells
"""


def doctor_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank doctors by inbound patient flow from other doctors."""
    return networks.rank_doctors_by_flow(mixed_clinic_claims(spark, data_dir))


def approx_heavy_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids and codes that occur in at least 0.1% of clinic rows, such as placeholders and catch-all accounts."""
    return sketches.find_heavy_hitters(mixed_clinic_claims(spark, data_dir), ID_COLUMNS)

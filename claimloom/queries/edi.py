"""Queries on nested EDI-837 claims."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimloom.feeds import EDI_FEED
from claimloom.models import anomalies
from claimloom.operators import diagnoses, edi, identities, networks
from claimloom.queries import sql_parts as sql
from claimloom.sources.extracts import read_feed


def flat_edi_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all EDI claims and flatten their nested fields."""
    return edi.flatten_edi(read_feed(spark, data_dir, EDI_FEED))


def edi_service_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per billed service line."""
    return edi.service_lines(flat_edi_claims(spark, data_dir))


EDI_SERVICE_LINES_SQL = """
SELECT claim_id, patient_id, npi, CAST(place AS INTEGER) AS line_position,
       line.line_number, line.procedure_code, line.unit_price, file_name
FROM (
    SELECT claim_information.claim_id, subscriber.patient_id, billing_provider.npi, file_name,
           unnest(claim_information.service_lines) AS line,
           generate_subscripts(claim_information.service_lines, 1) AS place
    FROM edi_claims
)
WHERE line IS NOT NULL
"""


def edi_total_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find claims whose stated total does not match the sum of their service lines."""
    return edi.find_total_mismatches(flat_edi_claims(spark, data_dir))


EDI_TOTAL_MISMATCHES_SQL = f"""
SELECT *, claim_total - line_total AS difference
FROM (
    SELECT claim_information.claim_id, billing_provider.npi, file_name,
           {sql.finite_or_null("claim_information.total_claim_charge_amount")} AS claim_total,
           CAST(coalesce(list_count(claim_information.service_lines), 0) AS INTEGER) AS line_count,
           coalesce(list_sum([{sql.finite_or_null("line.unit_price")} FOR line IN claim_information.service_lines]), 0)
               AS line_total
    FROM edi_claims
)
WHERE abs(difference) > 0.005
"""


def provider_top_procedures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each billing provider's top five procedures by claim count."""
    return edi.provider_top_procedures(flat_edi_claims(spark, data_dir))


PROVIDER_TOP_PROCEDURES_SQL = f"""
WITH billed AS (
    SELECT DISTINCT npi, claim_id, procedure_code FROM ({EDI_SERVICE_LINES_SQL})
    WHERE npi IS NOT NULL AND claim_id IS NOT NULL AND procedure_code IS NOT NULL
),
providers AS (SELECT npi, count(DISTINCT claim_id) AS claims FROM billed GROUP BY npi),
counts AS (SELECT npi, procedure_code, count(*) AS claim_count FROM billed GROUP BY npi, procedure_code)
SELECT npi, CAST(row_number() OVER (PARTITION BY npi ORDER BY claim_count DESC, procedure_code) AS INTEGER)
                AS procedure_rank,
       procedure_code, claim_count, claim_count / claims AS claim_share
FROM counts JOIN providers USING (npi) QUALIFY procedure_rank <= 5
"""


def provider_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per billing provider with its normalized NPI, most common name, claim count and billed total."""
    return identities.build_provider_directory(flat_edi_claims(spark, data_dir))


PROVIDER_DIRECTORY_SQL = f"""
WITH versions AS (
    SELECT claim_information.claim_id AS claim_id, subscriber.patient_id AS patient_id, landed_at, file_name,
           billing_provider.npi AS sent_npi, billing_provider.organization_name AS name,
           {sql.finite_or_null("claim_information.total_claim_charge_amount")} AS total
    FROM edi_claims WHERE claim_information.claim_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY claim_id
        ORDER BY {sql.desc_nulls_last("landed_at", "file_name", "patient_id", "total", "sent_npi", "name")}) = 1
),
claims AS (
    SELECT *, repeat('0', 10 - length(trim(sent_npi, ' '))) || trim(sent_npi, ' ') AS npi,
           count(*) OVER (PARTITION BY npi, name) AS name_uses
    FROM versions WHERE trim(sent_npi, ' ') <> ''
)
SELECT npi, first(name ORDER BY name IS NULL, name_uses DESC, name) AS organization_name,
       count(DISTINCT name) AS name_count, count(*) AS claim_count,
       count(*) FILTER (sent_npi <> npi) AS misnumbered_claims, {sql.money_sum_or_zero("total")} AS total_billed
FROM claims GROUP BY npi
"""


def frequent_diagnosis_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sets of diagnoses that are frequently billed together."""
    return diagnoses.find_frequent_diagnosis_sets(flat_edi_claims(spark, data_dir))


def coverage_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group patients linked by shared member ids, which indicate households or ids misassigned by senders."""
    return networks.find_coverage_groups(flat_edi_claims(spark, data_dir))


def claim_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each claim by how anomalous its diagnoses, procedures and prices are for its provider and peers."""
    return anomalies.score_claim_anomalies(flat_edi_claims(spark, data_dir))

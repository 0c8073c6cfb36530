"""Detect reused and inconsistently formatted identifiers.

Silver matches IDs exactly, so each variant of an ID is treated as a separate entity, and all rows that share a claim
ID are treated as the same claim.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.functions.money import money_difference, money_total
from claimloom.functions.values import normalize_code, normalize_npi
from claimloom.operators.edi import get_latest_edi_claims
from claimloom.operators.harmonize import CLAIM_KEY
from claimloom.operators.merge import (
    VERSION_ORDER,
    select_version_columns,
    newest,
    filter_with_claim_id,
)


def find_shared_claim_ids(claims: DataFrame, min_patients: int = 3) -> DataFrame:
    """Find claim IDs shared by at least ``min_patients`` patients, indicating placeholders rather than corrections.

    Silver keeps one claim per ID. ``billed_amount`` sums each patient's latest version, and ``lost_amount`` is the
    portion dropped by keeping only the latest version overall.
    """
    patient_claims = select_version_columns(filter_with_claim_id(claims)).filter(
        F.isnotnull("patient_id")
    )
    latest_per_patient = newest(
        patient_claims, [*CLAIM_KEY, "patient_id"], VERSION_ORDER
    )
    aggs = F.count("*").alias("patient_count"), money_total("total_amount").alias(
        "billed_amount"
    )
    shared_ids = newest(latest_per_patient, CLAIM_KEY, VERSION_ORDER, *aggs).filter(
        F.col("patient_count") >= min_patients
    )
    lost_amount = money_difference("billed_amount", F.zeroifnull("total_amount"))
    return shared_ids.select(
        *CLAIM_KEY, "patient_count", "billed_amount", lost_amount.alias("lost_amount")
    )


def find_patient_id_variants(silver: DataFrame) -> DataFrame:
    """Find patients whose claims are split across IDs that differ only in case or padding.

    ``usual_spelling`` is the most frequent variant. ``stray_claims`` and ``stray_spend`` total the other variants,
    which its lifetime summary omits.
    """
    variants = (
        silver.filter(F.trim("patient_id") != "")
        .groupBy("patient_id")
        .agg(F.count("*").alias("claims"), money_total("total_amount").alias("spend"))
    )
    most_frequent_variant = F.min(
        F.struct(-F.col("claims"), "patient_id", "claims", "spend")
    )
    patients = variants.groupBy(normalize_code("patient_id").alias("tidy_id")).agg(
        F.count("*").alias("spelling_count"),
        most_frequent_variant.alias("usual"),
        F.sum("claims").alias("claims"),
        money_total("spend").alias("spend"),
    )
    return patients.filter(F.col("spelling_count") > 1).select(
        "tidy_id",
        F.col("usual.patient_id").alias("usual_spelling"),
        "spelling_count",
        F.col("claims").alias("claim_count"),
        (F.col("claims") - F.col("usual.claims")).alias("stray_claims"),
        money_difference("spend", "usual.spend").alias("stray_spend"),
    )


def build_provider_directory(edi: DataFrame) -> DataFrame:
    """Build a billing provider directory from the latest flattened EDI claims, keyed by normalized ten-digit NPI.

    Each row has the provider's most frequent name, distinct name count, claim count and total billed amount.
    """
    claims = get_latest_edi_claims(edi, ["npi", "organization_name"]).withColumn(
        "provider_npi", normalize_npi("npi")
    )
    totals_by_name = (
        claims.filter(F.isnotnull("provider_npi"))
        .groupBy("provider_npi", "organization_name")
        .agg(
            F.count("*").alias("claims"),
            F.count_if(F.col("npi") != F.col("provider_npi")).alias("misnumbered"),
            money_total("total_claim_charge_amount").alias("billed"),
        )
    )
    name_sort_key = F.when(
        F.isnotnull("organization_name"),
        F.struct(-F.col("claims"), "organization_name"),
    )
    return totals_by_name.groupBy(F.col("provider_npi").alias("npi")).agg(
        F.min(name_sort_key)["organization_name"].alias("organization_name"),
        F.count("organization_name").alias("name_count"),
        F.sum("claims").alias("claim_count"),
        F.sum("misnumbered").alias("misnumbered_claims"),
        money_total("billed").alias("total_billed"),
    )

"""Payer mix analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.feeds import ClaimFields
from claimloom.functions.money import money_total
from claimloom.functions.nested import extract_text
from claimloom.functions.values import month_start, normalize_code
from claimloom.operators.harmonize import CLAIM_KEY, harmonize_claims
from claimloom.operators.merge import (
    VERSION_ORDER,
    select_version_columns,
    newest,
    filter_with_claim_id,
)
from claimloom.operators.skew import LookupTable
from claimloom.session import materialize


def compute_payer_mix(
    bronze: DataFrame, fields: ClaimFields, payer_path: str = "payer_code"
) -> DataFrame:
    """Aggregate a feed's latest claim versions by service month and payer, with each payer's share of monthly revenue.

    Claims without a service date are excluded. Payer codes are trimmed and upper-cased, and claims without a payer
    are grouped under null.
    """
    payer = F.nullif(normalize_code(extract_text(bronze, payer_path)), F.lit("")).alias(
        "payer_code"
    )
    claims = newest(
        select_version_columns(
            filter_with_claim_id(harmonize_claims(bronze, fields, payer)), "payer_code"
        ),
        CLAIM_KEY,
        VERSION_ORDER,
    )
    payer_totals = materialize(
        claims.filter(F.isnotnull("service_date"))
        .groupBy(month_start("service_date").alias("service_month"), "payer_code")
        .agg(
            F.count("*").alias("claim_count"),
            money_total("total_amount").alias("revenue"),
        )
    )
    monthly_totals = LookupTable(
        payer_totals.groupBy("service_month").agg(
            money_total("revenue").alias("in_month")
        ),
        ["service_month"],
    )
    return (
        monthly_totals.onto(payer_totals)
        .withColumn("revenue_share", F.try_divide("revenue", "in_month"))
        .drop("in_month")
    )

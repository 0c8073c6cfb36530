"""Gold daily and patient summaries. Both count only claims with an id, but sum amounts over all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.functions.money import money_sum
from claimloom.functions.values import finite_or_null

DAILY_KEY = ["service_date", "source_system"]


def build_daily_aggregates() -> list[Column]:
    """Return the aggregate expressions for the daily summary."""
    return [
        F.count("unified_claim_id").alias("total_claim_count"),
        money_sum("total_amount").alias("total_revenue"),
        F.max(finite_or_null("total_amount")).alias("max_single_claim_amount"),
    ]


def build_daily_financial_summary(silver: DataFrame) -> DataFrame:
    """Compute claim count, revenue and largest claim per service date and source. Null dates form their own group."""
    return silver.groupBy(DAILY_KEY).agg(*build_daily_aggregates())


def build_patient_summary(silver: DataFrame) -> DataFrame:
    """Compute lifetime visits, spend, and first and last visit dates per patient.

    Claims on the same day count as separate visits.
    """
    return silver.groupBy("patient_id").agg(
        F.count("unified_claim_id").alias("lifetime_visits"),
        money_sum("total_amount").alias("lifetime_spend"),
        F.min("service_date").alias("first_visit_date"),
        F.max("service_date").alias("last_visit_date"),
    )

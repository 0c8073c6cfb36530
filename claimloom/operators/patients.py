"""Patient analytics across all sources: retention, spend concentration, source mix and care episodes.

Claims are reduced to days or months before being collected per patient, so array sizes are bounded by the number
of distinct dates, even for a placeholder patient id with a third of all claims.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimloom.functions.money import money_total
from claimloom.functions.values import month_start, calendar_months_between
from claimloom.operators.ordering import with_position

SOURCE_PREFIXES = {"CLINIC": "clinic", "HOSPITAL": "hospital", "EDI-837": "edi"}


def filter_dated_patient_claims(silver: DataFrame) -> DataFrame:
    """Return rows with a non-null patient id and service date."""
    return silver.filter(F.isnotnull("patient_id") & F.isnotnull("service_date"))


def build_retention_cohorts(silver: DataFrame) -> DataFrame:
    """Compute monthly retention for patient cohorts defined by the month of their first claim."""
    patients = (
        filter_dated_patient_claims(silver)
        .groupBy("patient_id")
        .agg(F.collect_set(month_start("service_date")).alias("months"))
    )
    active_counts = (
        patients.withColumn("cohort_month", F.array_min("months"))
        .select("cohort_month", F.explode("months").alias("month"))
        .groupBy(
            "cohort_month",
            calendar_months_between("month", "cohort_month").alias("months_since"),
        )
        .agg(F.count("*").alias("active_patients"))
    )
    # Every patient is active in their first month, so the maximum active count is the cohort size.
    cohorts = active_counts.withColumn(
        "cohort_size", F.max("active_patients").over(Window.partitionBy("cohort_month"))
    )
    return cohorts.withColumn(
        "retention_rate", F.col("active_patients") / F.col("cohort_size")
    )


def compute_spend_concentration(silver: DataFrame) -> DataFrame:
    """Bucket patients into exact spend percentiles, highest spend first, with the cumulative share of total spend."""
    patient_claims = silver.filter(F.isnotnull("patient_id"))
    patients = patient_claims.groupBy("patient_id").agg(
        money_total("total_amount").alias("spend")
    )
    ranked = with_position(patients, [], [F.desc("spend"), "patient_id"])
    percentile = F.expr("(position - 1) * 100 div group_size + 1").cast("int")
    percentiles = ranked.groupBy(percentile.alias("spend_percentile")).agg(
        F.count("*").alias("patient_count"), money_total("spend").alias("total_spend")
    )
    # Unpartitioned windows are safe here because there are at most 100 rows.
    cumulative_window = Window.orderBy("spend_percentile")
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return percentiles.withColumn(
        "cumulative_share",
        F.try_divide(
            money_total("total_spend", cumulative_window),
            money_total("total_spend", total_window),
        ),
    )


def compute_patient_source_mix(
    silver: DataFrame, prefixes: Mapping[str, str] = SOURCE_PREFIXES
) -> DataFrame:
    """Pivot each patient's claim count and spend into one pair of columns per source."""

    def get_source_value(source: str, name: str) -> Column:
        return F.when(F.col("source_system") == source, F.col(name))

    count_aggs, spend_aggs = [], []
    for source, prefix in prefixes.items():
        count_aggs.append(
            F.count(get_source_value(source, "unified_claim_id")).alias(
                f"{prefix}_claims"
            )
        )
        spend_aggs.append(
            money_total(get_source_value(source, "total_amount")).alias(
                f"{prefix}_spend"
            )
        )
    return (
        silver.filter(F.isnotnull("patient_id"))
        .groupBy("patient_id")
        .agg(*count_aggs, *spend_aggs)
    )


def build_care_episodes(silver: DataFrame, length_days: int = 30) -> DataFrame:
    """Group each patient's claims into fixed-length episodes, each starting at the first claim outside earlier ones."""
    daily = (
        filter_dated_patient_claims(silver)
        .groupBy("patient_id", "service_date")
        .agg(
            F.count("unified_claim_id").alias("claims"),
            money_total("total_amount").alias("spend"),
        )
    )
    day_struct = F.struct("service_date", "claims", "spend")
    patient_days = daily.groupBy("patient_id").agg(
        F.collect_list(day_struct).alias("days")
    )

    def accumulate_episode_starts(acc: Column, day: Column) -> Column:
        in_current_episode = (
            F.datediff(day, F.try_element_at(acc, F.lit(-1))) < length_days
        )
        return F.when(in_current_episode, acc).otherwise(F.concat(acc, F.array(day)))

    episode_starts = F.aggregate(
        F.sort_array("days.service_date"),
        F.array().cast("array<date>"),
        accumulate_episode_starts,
    )
    episode_no = F.array_size(
        F.filter("starts", lambda start: start <= F.col("service_date"))
    )
    return (
        patient_days.withColumn("starts", episode_starts)
        .select("patient_id", "starts", F.inline("days"))
        .groupBy("patient_id", episode_no.alias("episode_no"))
        .agg(
            F.min("service_date").alias("start_date"),
            F.max("service_date").alias("last_service_date"),
            F.sum("claims").alias("claim_count"),
            money_total("spend").alias("episode_spend"),
        )
    )

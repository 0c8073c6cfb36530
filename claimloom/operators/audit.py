"""Audit queries for sanity-checking a load."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimloom.feeds import SOURCE_FORMAT
from claimloom.functions.money import money_mean, money_sum
from claimloom.functions.nested import extract_amount, extract_text
from claimloom.functions.values import base_name
from claimloom.lineage import FILE_NAME, INGESTED_AT, SOURCE_FEED
from claimloom.operators.harmonize import union_all


def count_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows in each named table."""
    return union_all(
        df.agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count"))
        for name, df in tables.items()
    )


def preview(df: DataFrame, num_rows: int = 10) -> DataFrame:
    """Return up to ``num_rows`` arbitrary rows with all columns."""
    return df.limit(num_rows)


def count_by_format(clinic: DataFrame) -> DataFrame:
    """Count records by source file format."""
    return clinic.groupBy(SOURCE_FORMAT).agg(F.count("*").alias("total_records"))


def clinic_claim_details(clinic: DataFrame) -> DataFrame:
    """Return each clinic record's ids, parsed amount, diagnosis code, file format and ingestion time."""
    return clinic.select(
        extract_text(clinic, "claim_id").alias("claim_id"),
        extract_text(clinic, "patient_id").alias("patient_id"),
        extract_amount(clinic, "claim_amount").alias("claim_amount"),
        extract_text(clinic, "diagnosis_code").alias("diagnosis_code"),
        SOURCE_FORMAT,
        INGESTED_AT,
    )


def profile_amounts(clinic: DataFrame) -> DataFrame:
    """Return the record count, mean parsed amount (rounded to cents) and negative amount count per file format."""
    amounts = clinic.select(
        SOURCE_FORMAT, extract_amount(clinic, "claim_amount").alias("amount")
    )
    return amounts.groupBy(SOURCE_FORMAT).agg(
        F.count("*").alias("total_records"),
        F.round(money_mean("amount"), 2).alias("avg_claim_amount"),
        F.count_if(F.col("amount") < 0).alias("negative_claims_count"),
    )


def distinct_claim_ids(claims: DataFrame) -> DataFrame:
    """Return the distinct claim ids per source, including null if present."""
    return claims.select(
        "source_system", F.col("unified_claim_id").alias("claim_id")
    ).distinct()


def source_totals(silver: DataFrame) -> DataFrame:
    """Return the claim count, total amount and latest service date per source, by descending claim count."""
    totals = silver.groupBy("source_system").agg(
        F.count("*").alias("total_claims"),
        money_sum("total_amount").alias("total_dollars"),
        F.max("service_date").alias("most_recent_service"),
    )
    return totals.orderBy(F.desc("total_claims"), "source_system")


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that occur in more than one row, with their counts. Nulls are treated as equal."""
    return (
        df.groupBy(*keys)
        .agg(F.count("*").alias("duplicate_count"))
        .filter(F.col("duplicate_count") > 1)
    )


def summarize_loaded_files(claims: DataFrame) -> DataFrame:
    """Return the row count, distinct claim and patient counts, and latest ingestion time per loaded file."""
    return claims.groupBy(SOURCE_FEED, base_name(FILE_NAME).alias("file_name")).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("unified_claim_id").alias("claim_id_count"),
        F.count_distinct("patient_id").alias("patient_count"),
        F.max(INGESTED_AT).alias(INGESTED_AT),
    )


def id_coverage(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows, distinct claim ids and null claim ids in each named claims table."""
    return union_all(
        claims.agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.count_distinct("unified_claim_id").alias("claim_id_count"),
            F.count_if(F.isnull("unified_claim_id")).alias("missing_id_count"),
        )
        for name, claims in tables.items()
    )


def feed_totals(bronze: DataFrame) -> DataFrame:
    """Return the row count, file count, and first and last ingestion times per feed."""
    return bronze.groupBy(SOURCE_FEED).agg(
        F.count("*").alias("row_count"),
        F.count_distinct(FILE_NAME).alias("file_count"),
        F.min(INGESTED_AT).alias("first_ingested_at"),
        F.max(INGESTED_AT).alias("last_ingested_at"),
    )


def load_history(bronze: DataFrame) -> DataFrame:
    """Return file and row counts for each run that added rows to a Bronze table, numbered chronologically from 0."""
    loads = bronze.groupBy(F.col(INGESTED_AT).alias("ingested_at")).agg(
        F.count_distinct(FILE_NAME).alias("file_count"), F.count("*").alias("row_count")
    )
    # An unpartitioned window is safe here because there is only one row per run.
    batch_id = F.row_number().over(Window.orderBy("ingested_at")).cast("bigint") - 1
    return loads.select(
        batch_id.alias("batch_id"), "file_count", "row_count", "ingested_at"
    )

"""Queries for inspecting raw feed data."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom.feeds import (
    CLINIC_FEEDS,
    FEEDS,
    HOSPITAL_FEED,
    MIXED_CLINIC_FEEDS,
    MIXED_CLINIC_TABLE,
)
from claimloom.lineage import FILE_NAME, INGESTED_AT, SOURCE_FEED
from claimloom.operators import audit, harmonize
from claimloom.queries import sql_parts as sql
from claimloom.sources import catalog, extracts
from claimloom.sources.lakehouse import Lakehouse
from claimloom.sources.storage import SnapshotTable
from claimloom.streaming.declared import declare_feed_tables, materialize_tables


def mixed_clinic_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the CSV and Parquet clinic feeds by column name, with source format and lineage columns."""
    return harmonize.union_with_schema_drift(
        extracts.read_feeds(spark, data_dir, MIXED_CLINIC_FEEDS).values()
    )


def feed_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream each feed into its table, then query the tables by name for each row's ids and lineage."""
    definitions = declare_feed_tables(partial(extracts.stream_feed, spark, data_dir))
    materialize_tables(definitions, Lakehouse.scratch(spark).root)
    return harmonize.union_all(
        harmonize.harmonize_claims(spark.table(feed.table), feed.claims).select(
            F.lit(feed.table).alias("table_name"),
            SOURCE_FEED,
            F.col("unified_claim_id").alias("claim_id"),
            "patient_id",
            FILE_NAME,
            INGESTED_AT,
        )
        for feed in FEEDS
    )


FEED_TABLES_SQL = f"""
WITH {sql.UNIFIED}
SELECT table_name, feed AS _source_feed, unified_claim_id AS claim_id, patient_id,
       file_name AS _ingested_file_name, landed AS _ingested_at
FROM unified JOIN (
    VALUES ('clinic_csv', 'bronze_clinic_claims_csv'), ('clinic_parquet', 'bronze_clinic_claims_parquet'),
           ('hospital', 'bronze_hospital_claims'), ('edi_837', 'bronze_edi_837_claims')
) AS names (feed, table_name) USING (feed)
"""


def counts_by_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clinic records by source format (CSV or Parquet)."""
    return audit.count_by_format(mixed_clinic_claims(spark, data_dir))


def register_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clinic rows, register them as ``bronze.bronze_clinic_claims``, and query it for counts by format."""
    bronze_dir = Lakehouse.scratch(spark).root / "bronze"
    table = SnapshotTable(bronze_dir / MIXED_CLINIC_TABLE)
    table.replace(mixed_clinic_claims(spark, data_dir))
    for _ in ("first registration", "harmless repetition"):
        catalog.use_namespace(spark, "bronze", bronze_dir.path)
        catalog.register_table("bronze", MIXED_CLINIC_TABLE, table)
    return spark.sql(
        f"SELECT _source_format, count(*) AS total_records FROM bronze.{MIXED_CLINIC_TABLE} GROUP BY 1"
    )


COUNTS_BY_FORMAT_SQL = f"""
WITH {sql.CLINIC_ROWS}
SELECT _source_format, count(*) AS total_records FROM clinic_rows GROUP BY _source_format
"""


def clinic_claim_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's amount, diagnosis, format and ingestion time from the ``bronze_clinic_claims`` view."""
    catalog.register_views({MIXED_CLINIC_TABLE: mixed_clinic_claims(spark, data_dir)})
    return audit.clinic_claim_details(spark.table(MIXED_CLINIC_TABLE))


CLINIC_CLAIM_DETAILS_SQL = f"""
WITH {sql.CLINIC_ROWS}
SELECT claim_id, patient_id, amount AS claim_amount, diagnosis_code, _source_format, landed AS _ingested_at
FROM clinic_rows
"""


def amount_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the record count, average amount and negative claim count for each clinic format."""
    feed_dfs = extracts.read_feeds(spark, data_dir, MIXED_CLINIC_FEEDS).values()
    return audit.profile_amounts(
        harmonize.union_all(audit.clinic_claim_details(df) for df in feed_dfs)
    )


AMOUNT_PROFILE_SQL = f"""
WITH {sql.CLINIC_ROWS}
SELECT _source_format, count(*) AS total_records,
       {sql.round_to_cents(f"{sql.money_sum('amount')} / count(amount)")} AS avg_claim_amount,
       count(*) FILTER (amount < 0) AS negative_claims_count
FROM clinic_rows GROUP BY _source_format
"""


def distinct_claim_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct claim ids per source system for the clinic and hospital feeds."""
    bronze = extracts.read_feeds(spark, data_dir, [*CLINIC_FEEDS, HOSPITAL_FEED])
    return audit.distinct_claim_ids(harmonize.unify_claims(bronze))


DISTINCT_CLAIM_IDS_SQL = """
SELECT 'CLINIC' AS source_system, claim_id FROM clinic_csv_claims
UNION SELECT 'CLINIC', claim_id FROM clinic_parquet_claims
UNION SELECT 'HOSPITAL', hospital_claim_id FROM hospital_claims
"""


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each feed and in Silver for source-to-target reconciliation."""
    extract_names = [*extracts.FEED_EXTRACTS.values(), extracts.STORED_CLAIMS]
    return audit.count_rows(extracts.read_extracts(spark, data_dir, extract_names))


ROW_COUNTS_SQL = """
SELECT 'clinic_csv_claims' AS table_name, count(*) AS row_count FROM clinic_csv_claims
UNION ALL SELECT 'clinic_parquet_claims', count(*) FROM clinic_parquet_claims
UNION ALL SELECT 'hospital_claims', count(*) FROM hospital_claims
UNION ALL SELECT 'edi_claims', count(*) FROM edi_claims
UNION ALL SELECT 'stored_claims', count(*) FROM stored_claims
"""

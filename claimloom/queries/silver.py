"""Queries that build the Silver layer from the feeds and audit it."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from claimloom.feeds import CLINIC_FEEDS, EDI_FEED, FEEDS, HOSPITAL_FEED, Feed
from claimloom.operators import audit, harmonize, merge
from claimloom.operators.harmonize import CLAIM_COLUMNS, CLAIM_KEY
from claimloom.plans.silver import load_silver
from claimloom.queries import sql_parts as sql
from claimloom.queries.clocks import LATEST_RUN, LATEST_RUN_SQL
from claimloom.sources import extracts
from claimloom.sources.lakehouse import Lakehouse


def delivered_claims(
    spark: SparkSession, data_dir: str, feeds: Iterable[Feed] = FEEDS
) -> DataFrame:
    """Return all feed rows in the unified claim schema, with their source feed, file name and ingestion time."""
    return harmonize.unify_claims(extracts.read_feeds(spark, data_dir, feeds))


DELIVERED_CLAIMS_SQL = f"""
WITH {sql.UNIFIED}
SELECT {sql.CLAIM_COLUMNS}, feed AS _source_feed, file_name AS _ingested_file_name, landed AS _ingested_at FROM unified
"""


def unify_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clinic, hospital and EDI rows in the unified claim schema, before deduplication."""
    return delivered_claims(spark, data_dir).select(CLAIM_COLUMNS)


UNIFIED_CLAIMS_SQL = f"WITH {sql.UNIFIED} SELECT {sql.CLAIM_COLUMNS} FROM unified"


def harmonize_clinic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map clinic CSV and Parquet rows to the claim schema, using the encounter date as the service date."""
    return delivered_claims(spark, data_dir, CLINIC_FEEDS).select(CLAIM_COLUMNS)


CLINIC_CLAIMS_SQL = f"{UNIFIED_CLAIMS_SQL} WHERE source_system = 'CLINIC'"


def harmonize_hospital(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map hospital rows to the claim schema, using the admission date as the service date."""
    return delivered_claims(spark, data_dir, [HOSPITAL_FEED]).select(CLAIM_COLUMNS)


HOSPITAL_CLAIMS_SQL = f"{UNIFIED_CLAIMS_SQL} WHERE source_system = 'HOSPITAL'"


def harmonize_edi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map nested EDI rows to the claim schema. They have no service date, so the ingestion date is used."""
    return delivered_claims(spark, data_dir, [EDI_FEED]).select(CLAIM_COLUMNS)


EDI_CLAIMS_SQL = f"{UNIFIED_CLAIMS_SQL} WHERE source_system = 'EDI-837'"


def dedupe_claims(
    spark: SparkSession, data_dir: str, feeds: Iterable[Feed] = FEEDS
) -> DataFrame:
    """Deduplicate delivered claims, keeping the latest version of each."""
    return merge.dedupe_claims(delivered_claims(spark, data_dir, feeds)).select(
        CLAIM_COLUMNS
    )


CURRENT_CLAIMS_SQL = (
    f"WITH {sql.CURRENT_CLAIMS} SELECT {sql.CLAIM_COLUMNS} FROM in_force"
)


def _run_initial_load(spark: SparkSession, data_dir: str) -> Lakehouse:
    lake = Lakehouse.scratch(spark)
    load_silver(lake, extracts.read_feeds(spark, data_dir), clock=LATEST_RUN)
    return lake


def silver_first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the initial Silver load and return the newly created table."""
    return _run_initial_load(spark, data_dir).silver.read()


FIRST_SILVER_SQL = (
    f"SELECT *, {LATEST_RUN_SQL} AS _silver_processed_at FROM ({CURRENT_CLAIMS_SQL})"
)


def silver_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the Silver job and return the rows rejected for a missing claim ID, with their lineage columns."""
    return _run_initial_load(spark, data_dir).rejects.read()


SILVER_REJECTS_SQL = f"{DELIVERED_CLAIMS_SQL} WHERE unified_claim_id IS NULL"


def silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed Silver with the stored claims, run the Silver job to upsert the feeds, and return the merged table."""
    lake = Lakehouse.scratch(spark)
    lake.silver.replace(extracts.read_silver(spark, data_dir))
    load_silver(lake, extracts.read_feeds(spark, data_dir), clock=LATEST_RUN)
    return lake.silver.read()


MERGED_SILVER_SQL = f"""
WITH source AS ({FIRST_SILVER_SQL})
SELECT {sql.CLAIM_COLUMNS}, _silver_processed_at AT TIME ZONE 'UTC' AS _silver_processed_at
FROM stored_claims ANTI JOIN source USING (unified_claim_id, source_system)
UNION ALL BY NAME
SELECT source.* FROM source LEFT JOIN stored_claims USING (unified_claim_id, source_system)
"""


def source_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Silver claim count, total amount and latest service date per source."""
    return audit.source_totals(extracts.read_silver(spark, data_dir))


SOURCE_TOTALS_SQL = f"""
SELECT source_system, count(*) AS total_claims, {sql.money_sum("total_amount")} AS total_dollars,
       max(service_date) AS most_recent_service
FROM stored_claims GROUP BY source_system ORDER BY total_claims DESC, source_system
"""


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate claim keys in Silver."""
    return audit.find_duplicate_keys(extracts.read_silver(spark, data_dir), CLAIM_KEY)


DUPLICATE_KEYS_SQL = """
SELECT unified_claim_id, source_system, count(*) AS duplicate_count
FROM stored_claims GROUP BY unified_claim_id, source_system HAVING duplicate_count > 1
"""


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten arbitrary rows from Silver."""
    return audit.preview(extracts.read_silver(spark, data_dir))

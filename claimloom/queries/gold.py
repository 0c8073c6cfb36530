"""Gold-layer summaries and reports built from Silver claims."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom.operators import reports, summaries
from claimloom.plans import gold
from claimloom.queries import sql_parts as sql
from claimloom.queries.clocks import EARLIER_RUN, LATEST_RUN, LATEST_RUN_SQL
from claimloom.sources.extracts import read_silver
from claimloom.sources.lakehouse import Lakehouse


def daily_financial_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the claim count, revenue and maximum claim amount per service date and source."""
    return summaries.build_daily_financial_summary(read_silver(spark, data_dir))


DAILY_FINANCIAL_SUMMARY_SQL = sql.build_daily_summary_query("stored_claims")


def patient_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lifetime visits, lifetime spend, and first and last visit dates per patient."""
    return summaries.build_patient_summary(read_silver(spark, data_dir))


PATIENT_SUMMARY_SQL = f"""
SELECT patient_id, count(unified_claim_id) AS lifetime_visits, {sql.money_sum("total_amount")} AS lifetime_spend,
       min(service_date) AS first_visit_date, max(service_date) AS last_visit_date
FROM stored_claims GROUP BY patient_id
"""


def refresh_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the Gold job twice and return the union of both Gold tables. The second run fully overwrites the first."""
    lake = Lakehouse.scratch(spark)
    silver_df = read_silver(spark, data_dir)
    for clock in (EARLIER_RUN, LATEST_RUN):
        gold.refresh_gold(lake, silver_df, clock=clock)
    daily_df = lake.gold_daily.read().withColumnsRenamed(
        {
            "total_claim_count": "claim_count",
            "total_revenue": "amount",
            "max_single_claim_amount": "max_amount",
        }
    )
    patients_df = lake.gold_patients.read().withColumnsRenamed(
        {"lifetime_visits": "claim_count", "lifetime_spend": "amount"}
    )
    combined_df = daily_df.withColumn("gold_table", F.lit("daily")).unionByName(
        patients_df.withColumn("gold_table", F.lit("patient")), allowMissingColumns=True
    )
    return combined_df.select(
        "gold_table",
        "service_date",
        "source_system",
        "patient_id",
        "claim_count",
        "amount",
        "max_amount",
        "first_visit_date",
        "last_visit_date",
        "_gold_processed_at",
    )


GOLD_TABLES_SQL = f"""
SELECT 'daily' AS gold_table, service_date, source_system, NULL AS patient_id, total_claim_count AS claim_count,
       total_revenue AS amount, max_single_claim_amount AS max_amount, NULL AS first_visit_date,
       NULL AS last_visit_date, {LATEST_RUN_SQL} AS _gold_processed_at
FROM ({DAILY_FINANCIAL_SUMMARY_SQL})
UNION ALL
SELECT 'patient', NULL, NULL, patient_id, lifetime_visits, lifetime_spend, NULL, first_visit_date, last_visit_date,
       {LATEST_RUN_SQL}
FROM ({PATIENT_SUMMARY_SQL})
"""


def financial_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily summary with amounts rounded to cents, sorted by service date descending."""
    return reports.build_financial_report(daily_financial_summary(spark, data_dir))


FINANCIAL_REPORT_SQL = f"""
SELECT service_date, source_system, total_claim_count, {sql.round_to_cents("total_revenue")} AS total_revenue_usd,
       {sql.round_to_cents("max_single_claim_amount")} AS highest_single_claim
FROM ({DAILY_FINANCIAL_SUMMARY_SQL}) ORDER BY service_date DESC NULLS LAST, source_system
"""


def top_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten patients by lifetime spend."""
    return reports.get_top_patients(patient_summary(spark, data_dir))


TOP_PATIENTS_SQL = f"""
SELECT patient_id, lifetime_visits, {sql.round_to_cents("lifetime_spend")} AS total_lifetime_spend,
       first_visit_date, last_visit_date
FROM ({PATIENT_SUMMARY_SQL}) ORDER BY lifetime_spend DESC NULLS LAST, patient_id NULLS FIRST LIMIT 10
"""


def latest_service_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest service date as a measure of data freshness."""
    return reports.get_latest_service_date(read_silver(spark, data_dir))


LATEST_SERVICE_DATE_SQL = "SELECT max(service_date) AS latest FROM stored_claims"


def latest_day_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return financial metrics per source for the latest service date."""
    return summaries.build_daily_financial_summary(
        reports.filter_latest_day(read_silver(spark, data_dir))
    )


LATEST_DAY_METRICS_SQL = f"""
SELECT * FROM ({DAILY_FINANCIAL_SUMMARY_SQL}) WHERE service_date = ({LATEST_SERVICE_DATE_SQL})
"""


def daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the Gold daily summary, run the alert job on it, and return the outbox table."""
    lake = Lakehouse.scratch(spark)
    lake.gold_daily.replace(daily_financial_summary(spark, data_dir))
    gold.publish_report(lake)
    return lake.outbox.read()


DAILY_REPORT_SQL = f"""
SELECT service_date AS report_date,
       printf('{reports.SUBJECT_FORMAT}', CAST(service_date AS VARCHAR)) AS subject,
       printf('{reports.BODY_FORMAT}', CAST(service_date AS VARCHAR), string_agg(
           printf('{reports.ROW_FORMAT}',
                  replace(replace(replace(source_system, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'),
                  total_claim_count,
                  coalesce(CAST(round(CAST(total_revenue AS DECIMAL(28, 6)), 2) AS VARCHAR), '')),
           '' ORDER BY source_system)) AS html
FROM ({LATEST_DAY_METRICS_SQL}) GROUP BY service_date
"""

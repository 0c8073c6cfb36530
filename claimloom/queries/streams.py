"""Streaming jobs that process all available extract data and then stop."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom.feeds import CLINIC_CSV_FEED, CLINIC_FEEDS, FEEDS, HOSPITAL_FEED
from claimloom.lineage import INGESTED_AT
from claimloom.operators.harmonize import CLAIM_COLUMNS, union_with_schema_drift
from claimloom.queries import sql_parts as sql
from claimloom.session import new_scratch_folder
from claimloom.sources.extracts import STORED_CLAIMS, stream_extract, stream_feed
from claimloom.sources.storage import Location
from claimloom.streaming.claims import LiveDailySummary, LivePatientSummary, LiveSilver
from claimloom.streaming.monitors import (
    DischargeVisitAlerts,
    FeedHealthMonitor,
    StreamDeduplicator,
)

# Deduplication key for clinic records. A difference in any of these columns is a correction, not a duplicate.
CLINIC_RECORD = (
    "claim_id",
    "patient_id",
    "doctor_id",
    "encounter_date",
    "diagnosis_code",
    "claim_amount",
)


def _new_scratch_folder(spark: SparkSession) -> Location:
    return Location(spark, new_scratch_folder(spark, "stream"))


def stream_silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert micro-batches from the four feed streams into Silver and return the result."""
    silver = LiveSilver(_new_scratch_folder(spark))
    silver.catch_up({feed: stream_feed(spark, data_dir, feed) for feed in FEEDS})
    return silver.read().select(*CLAIM_COLUMNS, F.col(INGESTED_AT).alias("landed_at"))


STREAMED_SILVER_SQL = f"WITH {sql.CURRENT_CLAIMS} SELECT {sql.CLAIM_COLUMNS}, landed AS landed_at FROM in_force"


def stream_daily_financial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the daily summary, retracting the previous values of corrected claims."""
    summary = LiveDailySummary(_new_scratch_folder(spark))
    summary.catch_up({feed: stream_feed(spark, data_dir, feed) for feed in FEEDS})
    return summary.read()


STREAMED_DAILY_SUMMARY_SQL = (
    f"WITH {sql.CURRENT_CLAIMS} {sql.build_daily_summary_query('in_force')}"
)


def stream_patient_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each patient's lifetime metrics from the stored claims stream."""
    summary = LivePatientSummary(_new_scratch_folder(spark))
    summary.catch_up(stream_extract(spark, data_dir, STORED_CLAIMS))
    return summary.read()


def stream_drop_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the clinic CSV stream, dropping resent records and keeping corrections."""
    deduplicator = StreamDeduplicator(_new_scratch_folder(spark), CLINIC_RECORD)
    deduplicator.catch_up(stream_feed(spark, data_dir, CLINIC_CSV_FEED))
    return deduplicator.read()


DISTINCT_CLINIC_RECORDS_SQL = (
    f"SELECT DISTINCT {', '.join(CLINIC_RECORD)} FROM clinic_csv_claims"
)


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the clinic CSV feed's rows, missing IDs, unparseable values and refunds per landing date."""
    monitor = FeedHealthMonitor(_new_scratch_folder(spark))
    monitor.catch_up(
        stream_feed(spark, data_dir, CLINIC_CSV_FEED), CLINIC_CSV_FEED.claims
    )
    return monitor.read()


FEED_HEALTH_SQL = f"""
SELECT CAST({sql.LANDED_AT_UTC} AS DATE) AS landed_date, count(*) AS row_count,
       count(*) - count(claim_id) AS missing_id_count,
       count(encounter_date) - count({sql.parse_date("encounter_date")}) AS bad_date_count,
       count(claim_amount) - count({sql.parse_amount("claim_amount")}) AS bad_amount_count,
       count(*) FILTER ({sql.parse_amount("claim_amount")} < 0) AS negative_claims_count
FROM clinic_csv_claims GROUP BY landed_date
"""


def stream_visits_after_discharge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each hospital discharge followed by a clinic visit within a week."""
    alerts = DischargeVisitAlerts(_new_scratch_folder(spark))
    clinic_stream = union_with_schema_drift(
        stream_feed(spark, data_dir, feed) for feed in CLINIC_FEEDS
    )
    alerts.catch_up(stream_feed(spark, data_dir, HOSPITAL_FEED), clinic_stream)
    return alerts.read()


VISITS_AFTER_DISCHARGE_SQL = f"""
WITH {sql.CLINIC_ROWS},
visits AS (SELECT DISTINCT patient_id, {sql.parse_date("encounter_date")} AS visited FROM clinic_rows),
discharges AS (
    SELECT hospital_claim_id, patient_id, {sql.parse_date("discharge_date")} AS discharged
    FROM hospital_claims WHERE hospital_claim_id IS NOT NULL
)
SELECT DISTINCT hospital_claim_id, patient_id, discharged AS discharge_date
FROM discharges JOIN visits USING (patient_id) WHERE visited - discharged BETWEEN 1 AND 7
"""

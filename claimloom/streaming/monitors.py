"""Streaming jobs for feed health metrics, deduplication and post-discharge visit alerts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimloom.feeds import ClaimFields
from claimloom.functions.nested import (
    extract_amount,
    extract_date,
    resolve_field,
    extract_text,
)
from claimloom.functions.values import to_utc_date
from claimloom.lineage import BATCH_ID, INGESTED_AT
from claimloom.operators.hospital import join_on_patient_day
from claimloom.session import materialize
from claimloom.sources.storage import BatchTable, Location, SnapshotTable
from claimloom.streaming.runner import (
    run_available_now,
    run_with_large_state,
    run_with_small_state,
)
from claimloom.streaming.touched_days import build_date_range_filter


def compute_feed_health(bronze: DataFrame, fields: ClaimFields) -> DataFrame:
    """Count rows, missing IDs, unparseable dates and amounts, and negative amounts per UTC ingestion date."""

    def is_present(path: str) -> Column:
        return resolve_field(bronze, path)[0].isNotNull()

    date_path = fields.service_date
    bad_date = (
        is_present(date_path) & extract_date(bronze, date_path).isNull()
        if date_path
        else F.lit(False)
    )
    row_checks = bronze.select(
        to_utc_date(INGESTED_AT).alias("landed_date"),
        is_present(fields.claim_id).alias("has_id"),
        bad_date.alias("bad_date"),
        is_present(fields.amount).alias("has_amount"),
        extract_amount(bronze, fields.amount).alias("amount"),
    )
    return row_checks.groupBy("landed_date").agg(
        F.count("*").alias("row_count"),
        F.count_if(~F.col("has_id")).alias("missing_id_count"),
        F.count_if("bad_date").alias("bad_date_count"),
        F.count_if(F.col("has_amount") & F.isnull("amount")).alias("bad_amount_count"),
        F.count_if(F.col("amount") < 0).alias("negative_claims_count"),
    )


class FeedHealthMonitor:
    """Publishes ``compute_feed_health`` results after each batch. State is one row per day, so it is never evicted."""

    def __init__(self, folder: Location) -> None:
        self.folder = folder
        self.counts = SnapshotTable(folder / "counts")

    def catch_up(self, bronze: DataFrame, fields: ClaimFields) -> None:
        run_with_small_state(
            compute_feed_health(bronze, fields), self.publish, self.folder / "progress"
        )

    def publish(self, counts: DataFrame, _batch_id: int) -> None:
        self.counts.replace(counts)

    def read(self) -> DataFrame:
        return self.counts.read()


class StreamDeduplicator:
    """Emits each distinct record once, no matter how late its duplicates arrive."""

    def __init__(self, folder: Location, columns: Sequence[str]) -> None:
        self.folder = folder
        self.columns = list(columns)
        self.records = BatchTable(folder / "records")

    def catch_up(self, bronze: DataFrame) -> None:
        # dropDuplicates would shuffle every duplicate to one task; partial aggregation merges them before the shuffle.
        # In a stream, current_timestamp() is the batch timestamp and stays the same when the batch is replayed.
        timestamped = bronze.select(
            *self.columns, F.current_timestamp().alias("batch_time")
        )
        deduped = timestamped.groupBy(self.columns).agg(
            (F.min("batch_time") == F.max("batch_time")).alias("is_new")
        )
        run_with_large_state(
            deduped.filter("is_new").drop("is_new"),
            self.append,
            self.folder / "progress",
        )

    def append(self, records: DataFrame, batch_id: int) -> None:
        self.records.append(records, batch_id)

    def read(self) -> DataFrame:
        return self.records.read().select(self.columns)


class DischargeVisitAlerts:
    """Emits one alert per discharge whose patient has a clinic visit in the following ``within_days`` days.

    Either side can arrive arbitrarily late, so both are retained indefinitely. They are stored in a table rather than
    in join state, so they can be aggregated before the shuffle and each batch only has to read nearby dates.
    """

    ALERT = ["hospital_claim_id", "patient_id", "discharge_date"]

    def __init__(self, folder: Location, within_days: int = 7) -> None:
        self.folder = folder
        self.within_days = within_days
        self.events = BatchTable(folder / "events")
        self.outbox = BatchTable(folder / "outbox")

    def catch_up(self, hospital: DataFrame, clinic: DataFrame) -> None:
        discharges = hospital.select(
            extract_text(hospital, "patient_id").alias("patient_id"),
            extract_date(hospital, "discharge_date").alias("day"),
            extract_text(hospital, "hospital_claim_id").alias("hospital_claim_id"),
        )
        visits = clinic.select(
            extract_text(clinic, "patient_id").alias("patient_id"),
            extract_date(clinic, "encounter_date").alias("day"),
        )
        # Visits are identified by a null hospital_claim_id.
        events = discharges.dropna().unionByName(
            visits.dropna(), allowMissingColumns=True
        )
        run_available_now(events, self.match, self.folder / "progress")

    def match(self, events: DataFrame, batch_id: int) -> None:
        """Append alerts for matches completed by a discharge or its first follow-up visit arriving in this batch."""
        self.events.append(events.distinct().sortWithinPartitions("day"), batch_id)
        new_events = self.events.read([batch_id], events.schema)
        # A new visit can match discharges up to within_days earlier, and those depend on visits up to within_days later.
        date_filter = build_date_range_filter(
            new_events, "day", margin_days=self.within_days
        )
        history = self.events.read(schema=events.schema).filter(
            date_filter & (F.col(BATCH_ID) <= batch_id)
        )

        is_visit = F.isnull("hospital_claim_id")
        patient_days = history.groupBy("patient_id", "day").agg(
            F.min(F.when(is_visit, F.col(BATCH_ID))).alias("visit_batch"),
            F.bool_or(~is_visit).alias("discharged"),
        )
        visit_window = (
            Window.partitionBy("patient_id")
            .orderBy(F.unix_date("day"))
            .rangeBetween(1, self.within_days)
        )
        days_with_followup = patient_days.withColumn(
            "visit_batch", F.min("visit_batch").over(visit_window)
        ).filter(F.col("discharged") & F.isnotnull("visit_batch"))
        discharges = (
            history.filter(~is_visit)
            .groupBy("hospital_claim_id", "patient_id", "day")
            .agg(F.min(BATCH_ID).alias("discharge_batch"))
        )
        alerts = join_on_patient_day(
            materialize(discharges), "day", days_with_followup.drop("discharged")
        ).filter(F.greatest("discharge_batch", "visit_batch") == batch_id)
        self.outbox.append(
            alerts.withColumnRenamed("day", "discharge_date").select(self.ALERT),
            batch_id,
        )

    def read(self) -> DataFrame:
        return self.outbox.read().select(self.ALERT)

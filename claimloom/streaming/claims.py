"""Incremental updates to Silver and the Gold summaries, avoiding a full rebuild from Bronze.

None of these jobs uses a watermark: claims can arrive many months late and must never be dropped.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.feeds import Feed
from claimloom.operators.harmonize import CLAIM_KEY, unify_claims
from claimloom.operators.merge import (
    VERSION_ORDER,
    select_version_columns,
    filter_with_claim_id,
    filter_missing_claim_id,
)
from claimloom.operators.summaries import (
    build_daily_financial_summary,
    build_patient_summary,
)
from claimloom.session import materialize, run_in_parallel
from claimloom.sources.keyed_table import KeyedTable
from claimloom.sources.storage import BatchTable, Location, SnapshotTable
from claimloom.streaming.runner import run_available_now, run_with_large_state
from claimloom.streaming.touched_days import build_date_range_filter


class LiveSilver:
    """The current version of each claim. Ingestion time and file name stop late, older versions from replacing it."""

    def __init__(self, folder: Location) -> None:
        self.folder = folder
        self.claims = KeyedTable(
            folder / "claims", CLAIM_KEY, VERSION_ORDER, cluster_by=["service_date"]
        )
        self.rejects = BatchTable(folder / "rejects")

    def catch_up(self, bronze_streams: Mapping[Feed, DataFrame]) -> None:
        """Upsert all records that have arrived on the feed streams since the last checkpoint."""
        run_available_now(
            unify_claims(bronze_streams), self.merge, self.folder / "progress"
        )

    def merge(self, claims: DataFrame, batch_id: int) -> None:
        run_in_parallel(
            claims.sparkSession,
            [
                lambda: self.claims.merge(
                    select_version_columns(filter_with_claim_id(claims)), batch_id
                ),
                lambda: self.rejects.append(filter_missing_claim_id(claims), batch_id),
            ],
        )

    def read(self) -> DataFrame:
        return self.claims.read()


class LiveDailySummary:
    """Maintains the daily financial summary of current claims and its underlying Silver table.

    A maximum cannot be retracted incrementally, so dates that gain or lose claims in a batch are recomputed
    from Silver. All other dates keep their existing rows.
    """

    def __init__(self, folder: Location) -> None:
        self.folder = folder
        self.silver = LiveSilver(folder / "silver")
        self.summary = SnapshotTable(folder / "summary")

    def catch_up(self, bronze_streams: Mapping[Feed, DataFrame]) -> None:
        run_available_now(
            unify_claims(bronze_streams), self.merge, self.folder / "progress"
        )

    def merge(self, claims: DataFrame, batch_id: int) -> None:
        self.silver.merge(claims, batch_id)
        table = self.silver.claims
        if batch_id == table.batch_ids()[0]:
            self.summary.replace(build_daily_financial_summary(table.read()))
            return
        current, candidate_versions = table.read_with_rivals(batch_id)
        affected = build_date_range_filter(candidate_versions, "service_date")
        self.summary.replace(
            self.summary.read()
            .filter(~affected)
            .unionByName(build_daily_financial_summary(current.filter(affected)))
        )

    def read(self) -> DataFrame:
        return self.summary.read()


class LivePatientSummary:
    """Lifetime patient aggregates over every row of a Silver stream. Each batch upserts only its own patients."""

    def __init__(self, folder: Location) -> None:
        self.folder = folder
        self.patients = KeyedTable(folder / "patients", ["patient_id"], ["as_of_batch"])

    def catch_up(self, silver: DataFrame) -> None:
        run_with_large_state(
            build_patient_summary(silver), self.merge, self.folder / "progress"
        )

    def merge(self, updates: DataFrame, batch_id: int) -> None:
        # Materialize the batch, because each re-evaluation would update the streaming state again.
        self.patients.merge(
            materialize(updates).withColumn(
                "as_of_batch", F.lit(batch_id).cast("bigint")
            ),
            batch_id,
        )

    def read(self) -> DataFrame:
        return self.patients.read().drop("as_of_batch")

"""Gold job: refresh the summary tables and publish the daily report."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame

from claimloom.functions.values import resolve_utc_time
from claimloom.operators.harmonize import with_processed_at
from claimloom.operators.reports import build_daily_report
from claimloom.operators.summaries import (
    build_daily_financial_summary,
    build_patient_summary,
)
from claimloom.session import run_in_parallel
from claimloom.sources.catalog import refresh_catalog_entries
from claimloom.sources.lakehouse import Lakehouse

log = logging.getLogger(__name__)

# Prefix of the marker file in a Gold version. The suffix is the id of the Silver batch it was built from.
_SILVER_BATCH_PREFIX = "_silver_batch_"


def refresh_gold(
    lake: Lakehouse, silver: DataFrame | None = None, *, clock: datetime | None = None
) -> None:
    """Rebuild both Gold tables from the same Silver snapshot. Neither is published until both are written."""
    batch_id = lake.silver.last_batch() if silver is None else None
    silver = lake.silver.read(batch_id) if silver is None else silver
    clock = resolve_utc_time(clock)
    daily = with_processed_at(build_daily_financial_summary(silver), "gold", clock)
    patients = with_processed_at(build_patient_summary(silver), "gold", clock)
    with lake.gold_daily.next() as daily_draft, lake.gold_patients.next() as patients_draft:
        writes = [
            lambda: daily.write.parquet(daily_draft.path),
            lambda: patients.write.parquet(patients_draft.path),
        ]
        run_in_parallel(lake.spark, writes)
        if batch_id is not None:
            for draft in (daily_draft, patients_draft):
                (draft / f"{_SILVER_BATCH_PREFIX}{batch_id}").write_text("")
    log.info(
        "Published %s and %s",
        lake.gold_daily.folder.path,
        lake.gold_patients.folder.path,
    )
    refresh_catalog_entries(lake.gold_daily, lake.gold_patients)


def refresh_gold_if_stale(lake: Lakehouse, *, clock: datetime | None = None) -> None:
    """Run ``refresh_gold`` unless both tables were built from the latest Silver batch."""
    tables = (lake.gold_daily, lake.gold_patients)
    marker_file = f"{_SILVER_BATCH_PREFIX}{lake.silver.last_batch()}"
    if all(
        table.exists() and (table.current() / marker_file).exists() for table in tables
    ):
        log.info("Gold is already up to date.")
        refresh_catalog_entries(*tables)
    else:
        refresh_gold(lake, clock=clock)


def publish_report(lake: Lakehouse, daily_summary: DataFrame | None = None) -> None:
    """Write the latest day's report to the outbox for an external mailer. This does not send it.

    Reports are upserted by date, so a rerun replaces that day's report instead of queueing a duplicate.
    """
    report = build_daily_report(
        lake.gold_daily.read() if daily_summary is None else daily_summary
    )
    with lake.outbox.next() as draft:
        if lake.outbox.exists():
            report = (
                lake.outbox.read()
                .join(report, "report_date", "anti")
                .unionByName(report)
            )
        report.write.parquet(draft.path)
    log.info("Published %s", lake.outbox.folder.path)
    refresh_catalog_entries(lake.outbox)

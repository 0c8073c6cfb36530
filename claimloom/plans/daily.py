"""Daily job: process landed files through Bronze, Silver and Gold, then publish the report."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from claimloom.feeds import FEEDS, Feed
from claimloom.functions.values import resolve_utc_time
from claimloom.plans.bronze import load_bronze
from claimloom.plans.gold import publish_report, refresh_gold_if_stale
from claimloom.plans.silver import update_silver
from claimloom.sources.lakehouse import Lakehouse


def run_daily(
    spark: SparkSession,
    root: str,
    clock: datetime | None = None,
    *,
    feeds: Iterable[Feed] = FEEDS,
    landing_zone: str | None = None,
    strict_lines: bool = True,
    strict_values: bool = False,
) -> DataFrame:
    """Run the four stages in order on the lakehouse at ``root``, and return its Gold daily table.

    Only new files are loaded and merged into Silver; if there are none, Gold is unchanged. A failed stage stops the
    downstream stages, so Gold keeps its last successful version. After the cause is fixed, rerunning the same call
    resumes without losing or duplicating rows.

    Args:
        clock: Run timestamp, also used to date claims that have no date field. Defaults to the current time.
        landing_zone: Parent directory of the feed folders. Defaults to ``<root>/landing``.
        strict_lines: If true, a malformed line fails the job. Otherwise it is quarantined.
        strict_values: If true, an unparseable date or amount fails the job. Otherwise it becomes null.
    """
    lake = Lakehouse(spark, root, landing_zone)
    feeds = list(feeds)
    clock = resolve_utc_time(clock)
    load_bronze(lake, feeds, clock=clock, strict=strict_lines)
    update_silver(lake, feeds, clock=clock, strict=strict_values)
    refresh_gold_if_stale(lake, clock=clock)
    publish_report(lake)
    return lake.gold_daily.read()

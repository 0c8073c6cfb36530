"""Live job: incrementally update claims and a daily summary from Bronze, writing only each batch's changes."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.feeds import FEEDS, Feed
from claimloom.lineage import SOURCE_FEED
from claimloom.operators.harmonize import unify_claims
from claimloom.sources.lakehouse import Lakehouse
from claimloom.sources.landing import stream_paths
from claimloom.sources.storage import UNLIMITED_FILE_AGE
from claimloom.streaming.claims import LiveDailySummary
from claimloom.streaming.runner import run_available_now


def run_live(
    lake: Lakehouse, feeds: Iterable[Feed] = FEEDS, files_per_batch: int = 10_000
) -> LiveDailySummary:
    """Merge the Bronze batches added since the last call into the tables in ``<root>/live``.

    The stream contains only Bronze file paths, so it tolerates column type changes and a feed's first delivery.
    After a full reload every batch is reprocessed, so rows without a claim id are rejected again.
    """
    feeds, summary = list(feeds), LiveDailySummary(lake.root / "live")

    def merge_batch(files_df: DataFrame, batch_id: int) -> None:
        summary.merge(unify_claims(_read_bronze_files(lake, feeds, files_df)), batch_id)

    options = {
        "recursiveFileLookup": "true",
        "maxFileAge": UNLIMITED_FILE_AGE,
        "maxFilesPerTrigger": str(files_per_batch),
    }
    run_available_now(
        stream_paths(lake.root / "bronze/*/v*/rows", options),
        merge_batch,
        summary.folder / "progress",
    )
    return summary


def _read_bronze_files(
    lake: Lakehouse, feeds: list[Feed], files_df: DataFrame
) -> dict[Feed, DataFrame]:
    paths = [row.path for row in files_df.collect()]
    return {
        feed: lake.bronze(feed.table)
        .read(paths)
        .filter(F.col(SOURCE_FEED) == feed.name)
        for feed in feeds
    }

"""Silver job: deduplicate claims to the most recently landed version per claim id and source system."""

from __future__ import annotations

import json
import logging
from collections.abc import Collection, Iterable, Mapping
from dataclasses import asdict, dataclass, replace
from datetime import datetime
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.feeds import FEEDS, Feed
from claimloom.lineage import BATCH_ID
from claimloom.operators.audit import find_duplicate_keys
from claimloom.operators.harmonize import (
    CLAIM_KEY,
    harmonize_claims,
    union_all,
    unify_claims,
    with_processed_at,
)
from claimloom.operators.merge import (
    select_version_columns,
    filter_with_claim_id,
    filter_missing_claim_id,
)
from claimloom.plans.quality import validate_claims
from claimloom.session import run_in_parallel
from claimloom.sources.catalog import refresh_catalog_entries
from claimloom.sources.lakehouse import Lakehouse
from claimloom.sources.silver import EPOCH

log = logging.getLogger(__name__)

_COVERAGE_FILE = "_bronze_coverage.json"


class DuplicateKeyError(ValueError):
    """Raised when Bronze contains a duplicate claim key and ``on_repeated_key`` is ``"fail"``."""


@dataclass(frozen=True)
class FeedCoverage:
    """A feed's high-water mark in Silver. It is stored inside each Silver batch so it always matches the data.

    Attributes:
        generation: Directory name of the feed's Bronze table generation.
        last_batch: Id of the last Bronze batch known to be merged, or -1 if there is none.
        epoch: Epoch assigned to the claims, shared by all feeds with the same ``source_system``.
    """

    source_system: str
    generation: str
    last_batch: int
    epoch: int


def load_silver(
    lake: Lakehouse,
    bronze: Mapping[Feed, DataFrame] | None = None,
    *,
    clock: datetime | None = None,
    strict: bool = False,
    on_repeated_key: Literal["newest", "fail"] = "newest",
) -> None:
    """Upsert all of Bronze into Silver, creating it if needed. A rerun changes only the processing timestamps.

    Rows without a claim id overwrite their feed's rejects, so reruns do not duplicate them.

    Args:
        bronze: Bronze rows keyed by feed. Defaults to the lakehouse's Bronze tables for the standard feeds.
        clock: Processing timestamp for inserted and matched rows. Defaults to the current time.
        strict: If true, an unparseable date or amount fails the job before Silver changes. Otherwise it becomes null.
        on_repeated_key: Whether to keep the latest version of a duplicate claim or fail the job.
    """
    if on_repeated_key not in ("newest", "fail"):
        raise ValueError(
            f"on_repeated_key must be 'newest' or 'fail', not {on_repeated_key!r}."
        )
    bronze = lake.read_bronze() if bronze is None else bronze
    if strict:
        validate_claims(lake, bronze, strict=True)
    if on_repeated_key == "fail" and (
        duplicate := find_duplicate_keys(
            filter_with_claim_id(unify_claims(bronze)), CLAIM_KEY
        ).first()
    ):
        claim_id, source_system, delivery_count = duplicate
        raise DuplicateKeyError(
            f"{source_system} claim {claim_id!r} was delivered {delivery_count} times."
        )
    _merge_into_silver(
        lake, bronze, _get_coverage(lake, bronze, start_over=True), clock
    )


def update_silver(
    lake: Lakehouse,
    feeds: Iterable[Feed] = FEEDS,
    *,
    clock: datetime | None = None,
    strict: bool = False,
) -> None:
    """Incrementally upsert new Bronze batches into Silver, producing the same claims as ``load_silver``.

    A new row is applied only if it is the highest version of its claim, so run timestamps need not increase. A full
    Bronze reload is detected and all claims from that source are merged again. Nothing is written without new batches.
    """
    feeds = list(feeds)
    coverage = _get_coverage(lake, feeds)
    # Batches published after this point are picked up by the next run.
    batch_ranges = {
        feed: (
            coverage[feed.name].last_batch + 1,
            lake.bronze(feed.table).last_batch(feed.name),
        )
        for feed in feeds
    }
    pending_feeds = [
        feed
        for feed, (first, last) in batch_ranges.items()
        if first <= last or not lake.silver.exists()
    ]
    if not pending_feeds:
        log.info("Silver already has every Bronze batch.")
        # The previous run may have failed after publishing but before refreshing the catalog.
        refresh_catalog_entries(lake.silver, lake.rejects)
        return
    new_rows = {
        feed: df.filter(F.col(BATCH_ID).between(*batch_ranges[feed]))
        for feed, df in lake.read_bronze(pending_feeds).items()
    }
    if strict:
        validate_claims(lake, new_rows, strict=True)
    coverage |= {
        feed.name: replace(coverage[feed.name], last_batch=batch_ranges[feed][1])
        for feed in pending_feeds
    }
    _merge_into_silver(
        lake,
        new_rows,
        coverage,
        clock,
        continued=[feed for feed in pending_feeds if batch_ranges[feed][0] > 0],
    )


def _get_coverage(
    lake: Lakehouse, feeds: Iterable[Feed], start_over: bool = False
) -> dict[str, FeedCoverage]:
    """Return each feed's coverage. On ``start_over`` or a reload, reset the source's coverage and start a new epoch."""
    last_batch = lake.silver.last_batch()
    path = lake.silver.batch_folder(last_batch) / _COVERAGE_FILE
    coverage = (
        {
            name: FeedCoverage(**entry)
            for name, entry in json.loads(path.read_text()).items()
        }
        if path.exists()
        else {}
    )
    for feed in feeds:
        source, generation = (
            feed.claims.source_system,
            lake.bronze(feed.table).folder.name,
        )
        epoch = max(
            (
                entry.epoch
                for entry in coverage.values()
                if entry.source_system == source
            ),
            default=0,
        )
        previous = coverage.get(feed.name, FeedCoverage(source, generation, -1, epoch))
        coverage[feed.name] = replace(previous, generation=generation)
        if start_over or previous.generation != generation:
            source_coverage = {
                name: entry
                for name, entry in coverage.items()
                if entry.source_system == source
            }
            coverage |= {
                name: replace(entry, last_batch=-1, epoch=last_batch + 1)
                for name, entry in source_coverage.items()
            }
    return coverage


def _merge_into_silver(
    lake: Lakehouse,
    bronze: Mapping[Feed, DataFrame],
    coverage: Mapping[str, FeedCoverage],
    clock: datetime | None,
    continued: Collection[Feed] = (),
) -> None:
    """Write the claims and rejects in parallel, then publish Silver.

    Rejects are appended for feeds in ``continued`` and overwritten for the other feeds in ``bronze``.
    """
    claims, rejects = [], {}
    for feed, df in bronze.items():
        claims.append(
            harmonize_claims(
                df,
                feed.claims,
                F.lit(coverage[feed.name].epoch).cast("bigint").alias(EPOCH),
            )
        )
        rejects[feed.name] = filter_missing_claim_id(claims[-1]).drop(EPOCH)
        if feed in continued:
            # A run that failed before publishing Silver may already have written some of these rejects.
            unprocessed_df = df.filter(
                F.col(BATCH_ID) > lake.rejects.last_batch(feed.name)
            )
            rejects[feed.name] = filter_missing_claim_id(
                harmonize_claims(unprocessed_df, feed.claims)
            )
    updates = with_processed_at(
        select_version_columns(filter_with_claim_id(union_all(claims)), EPOCH),
        "silver",
        clock,
    )
    last_batches = {name: entry.last_batch for name, entry in coverage.items()}
    overwrite_feeds = [feed.name for feed in bronze if feed not in continued]

    with lake.silver.merging(lake.silver.last_batch() + 1) as draft:
        write_claims = partial(lake.silver.write_batch, updates, draft)
        run_in_parallel(
            lake.spark,
            [
                write_claims,
                partial(lake.rejects.write, rejects, last_batches, overwrite_feeds),
            ],
        )
        (draft / _COVERAGE_FILE).write_text(
            json.dumps({name: asdict(entry) for name, entry in coverage.items()})
        )
    log.info("Published %s", lake.silver.folder.path)
    refresh_catalog_entries(lake.silver, lake.rejects)

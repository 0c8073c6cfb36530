"""Bronze job: ingest each landed file exactly once, with lineage columns and schema evolution."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Iterable
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from itertools import chain
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from claimloom.feeds import FEEDS, Feed, group_feeds_by_table, select_feeds
from claimloom.functions.schemas import build_string_schema, widen_schema
from claimloom.functions.values import resolve_utc_time
from claimloom.lineage import FILE_NAME, INGESTED_AT, with_tags
from claimloom.session import (
    CODEC_SETTING,
    COMPACT_CODEC,
    CODEGEN_SETTINGS,
    run_in_parallel,
    get_derived_session,
    filter_unset_settings,
)
from claimloom.sources.bronze import BronzeTable
from claimloom.sources.catalog import refresh_catalog_entries
from claimloom.sources.lakehouse import Lakehouse
from claimloom.sources.readers import read_batch, stream_new_files
from claimloom.sources.storage import Location
from claimloom.streaming.runner import run_available_now

log = logging.getLogger(__name__)


class MalformedLineError(ValueError):
    """Raised when a landed file contains a malformed line. Fix the file in place and rerun the load."""


@dataclass(frozen=True)
class LoadedBatch:
    """Metrics for one batch of files loaded into Bronze."""

    feed: str
    batch_id: int
    row_count: int
    broken_line_count: int


BatchListener = Callable[[LoadedBatch], None]


def load_bronze(
    lake: Lakehouse,
    feeds: Iterable[Feed] = FEEDS,
    *,
    only: str | None = None,
    clock: datetime | None = None,
    strict: bool = True,
    on_batch: BatchListener | None = None,
) -> list[LoadedBatch]:
    """Load the files that have landed since the last run, then stop. Tables are loaded in parallel.

    Args:
        only: Name of a single feed to load. Defaults to all feeds.
        clock: Ingestion timestamp for new rows. Defaults to the current time.
        strict: If true, a malformed line fails the load. Otherwise it is written to the table's quarantine.
        on_batch: Callback invoked after a batch is written and before its checkpoint is committed.
    """
    ingest_lake, clock, feeds_by_table = (
        _with_ingest_settings(lake),
        resolve_utc_time(clock),
        group_feeds_by_table(select_feeds(feeds, only)),
    )

    def load(name: str) -> list[LoadedBatch]:
        table = ingest_lake.bronze(name)
        return _load_table(
            ingest_lake,
            table,
            table.folder.name,
            feeds_by_table[name],
            clock,
            strict,
            on_batch,
        )

    return _load_tables_in_parallel(lake, load, feeds_by_table)


def reload_bronze(
    lake: Lakehouse,
    feeds: Iterable[Feed] = FEEDS,
    *,
    only: str | None = None,
    clock: datetime | None = None,
    strict: bool = True,
) -> list[LoadedBatch]:
    """Rebuild Bronze tables from all landed files. Incremental loads then resume from the rebuilt state.

    Each table is built as a new generation with its own checkpoints and schema, and becomes current only when complete.
    The previous generation and the landed files are not modified. Feeds that share a table are reloaded together.
    """
    ingest_lake, feeds, clock = (
        _with_ingest_settings(lake),
        list(feeds),
        resolve_utc_time(clock),
    )

    def reload(name: str) -> list[LoadedBatch]:
        generations = ingest_lake.bronze_generations(name)
        generation = generations.upcoming().name
        with generations.next() as draft:
            return _load_table(
                ingest_lake,
                BronzeTable(draft),
                generation,
                group_feeds_by_table(feeds)[name],
                clock,
                strict,
                None,
            )

    return _load_tables_in_parallel(
        lake, reload, group_feeds_by_table(select_feeds(feeds, only))
    )


def _with_ingest_settings(lake: Lakehouse) -> Lakehouse:
    """Return the same lakehouse bound to a Spark session tuned for file ingestion."""
    settings = {
        **CODEGEN_SETTINGS,
        CODEC_SETTING: COMPACT_CODEC,
        # By default, Spark launches one task per file in a batch just to get its size.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            lake.spark.sparkContext.defaultParallelism
        ),
        # The default open cost adds 4 MB per file, which keeps a large file among many small ones from being split.
        "spark.sql.files.openCostInBytes": "128k",
    }
    return Lakehouse(
        get_derived_session(lake.spark, filter_unset_settings(lake.spark, settings)),
        lake.root.path,
        lake.landing_zone.path,
    )


def _load_tables_in_parallel(
    lake: Lakehouse,
    load_fn: Callable[[str], list[LoadedBatch]],
    table_names: Collection[str],
) -> list[LoadedBatch]:
    try:
        return list(
            chain.from_iterable(
                run_in_parallel(
                    lake.spark, (partial(load_fn, name) for name in table_names)
                )
            )
        )
    finally:
        # Refresh even on failure, since some batches may already have been published.
        refresh_catalog_entries(*map(lake.bronze, table_names))


def _load_table(
    lake: Lakehouse,
    table: BronzeTable,
    generation: str,
    feeds: list[Feed],
    clock: datetime,
    strict: bool,
    on_batch: BatchListener | None,
) -> list[LoadedBatch]:
    loaded_batches: list[LoadedBatch] = []

    def process_batch(feed: Feed, batch_df: DataFrame, batch_id: int) -> None:
        file_name = lake.hidden_files(feed, generation).delivered_path(
            F.col("file_name")
        )
        lineage = [file_name.alias(FILE_NAME), F.lit(clock).alias(INGESTED_AT)]
        if result := append_batch(table, feed, batch_df, batch_id, lineage, strict):
            log.info("Loaded %s", result)
            loaded_batches.append(result)
            if on_batch:
                on_batch(result)

    for feed in feeds:
        if not lake.landing(feed).exists():
            log.warning(
                "Feed %s has no landing folder yet: %s",
                feed.name,
                lake.landing(feed).path,
            )
            continue
        hidden_files = lake.hidden_files(feed, generation)
        hidden_files.reveal()
        file_stream = stream_new_files(lake.landing(feed), feed).union(
            stream_new_files(hidden_files.copies, feed)
        )
        run_available_now(
            file_stream, partial(process_batch, feed), table.progress(feed.name)
        )
    return loaded_batches


def append_batch(
    table: BronzeTable,
    feed: Feed,
    batch_df: DataFrame,
    batch_id: int,
    lineage: list[Column],
    strict: bool,
) -> LoadedBatch | None:
    """Atomically append one micro-batch to the feed's table, skipping batches that are already committed."""
    if (
        table.holds(feed.name, batch_id)
        or (parsed := read_batch(batch_df, feed, table)) is None
    ):
        return None
    with table.folder.draft() as draft:
        metrics = _write_good_records(parsed.records, lineage, feed, draft)
        if metrics["broken_lines"]:
            malformed_df = parsed.broken_lines(list(metrics["broken_files"])).select(
                "line_no", "line_text", *lineage
            )
            if strict:
                file_name, line_no = malformed_df.agg(
                    F.min(F.struct(FILE_NAME, "line_no"))
                ).first()[0]
                raise MalformedLineError(
                    f"Feed {feed.name} has {metrics['broken_lines']} broken lines in {len(metrics['broken_files'])} "
                    f"files; the first is in {file_name}"
                    + (f", line {line_no}." if line_no else ".")
                )
            table.quarantine(feed.name).append(malformed_df, batch_id)
        schemas = parsed.schema, (
            parsed.inferred_schema() if parsed.inferred_schema else parsed.schema
        )
        stored_schema, read_schema = (
            widen_schema(schema, build_string_schema(feed.tags), inferred=True)
            for schema in schemas
        )
        table.publish(draft, stored_schema, read_schema, feed.name, batch_id)
    return LoadedBatch(feed.name, batch_id, metrics["rows"], metrics["broken_lines"])


def _write_good_records(
    records: DataFrame, lineage: list[Column], feed: Feed, draft: Location
) -> dict[str, Any]:
    """Write valid records, collecting the valid and malformed counts and the malformed file names in the same pass."""
    observation = Observation()
    is_malformed = F.col("broken")
    records = records.observe(
        observation,
        F.count_if(~is_malformed).alias("rows"),
        F.count_if(is_malformed).alias("broken_lines"),
        F.collect_set(F.when(is_malformed, F.col("file_name"))).alias("broken_files"),
    )
    with_tags(
        records.filter(~is_malformed).select("record.*", *lineage), feed.tags
    ).write.parquet(draft.path, "overwrite")
    return observation.get

"""Declarative Bronze tables: each feed is a named stream, defined separately from its storage location."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from claimloom.feeds import FEEDS, Feed, group_feeds_by_table
from claimloom.functions.nested import conform_columns
from claimloom.functions.values import resolve_utc_time
from claimloom.lineage import BATCH_ID, FILE_NAME, INGESTED_AT, LINEAGE
from claimloom.plans.bronze import load_bronze
from claimloom.session import run_in_parallel
from claimloom.sources.bronze import BronzeTable
from claimloom.sources.catalog import register_views
from claimloom.sources.lakehouse import Lakehouse
from claimloom.sources.storage import Location
from claimloom.streaming.runner import run_available_now


@dataclass(frozen=True)
class LandedStream:
    """A stream of a feed's files. Unlike a DataFrame, it has no fixed schema: columns can vary between batches."""

    landing_zone: Location
    feed: Feed


# Returns a stream for each of a table's feeds. Streaming DataFrames must already include the lineage columns.
TableDefinition = Callable[[], dict[Feed, DataFrame | LandedStream]]


def stream_landed(landing_zone: Location, feed: Feed) -> LandedStream:
    """Return a stream of a feed's landed files that allows reordered columns, new columns and type changes."""
    return LandedStream(landing_zone, feed)


def declare_feed_tables(
    open_stream: Callable[[Feed], DataFrame | LandedStream],
    feeds: Iterable[Feed] = FEEDS,
) -> dict[str, TableDefinition]:
    """Map each table name to a function that opens its streams, independent of any target path or checkpoint."""

    def open_streams(table_feeds: list[Feed]) -> dict[Feed, DataFrame | LandedStream]:
        return {feed: open_stream(feed) for feed in table_feeds}

    return {
        name: partial(open_streams, table_feeds)
        for name, table_feeds in group_feeds_by_table(feeds).items()
    }


def materialize_tables(
    definitions: Mapping[str, TableDefinition],
    folder: Location,
    *,
    clock: datetime | None = None,
    strict: bool = True,
) -> None:
    """Append new data from each declared stream to its table in ``folder``, and register the tables as SQL views.

    Each table stores and evolves its schema, so only new files are read. ``clock`` and ``strict`` apply to landed
    files, as in the Bronze job.
    """
    lake, clock = Lakehouse(folder.spark, folder.path), resolve_utc_time(clock)

    def refresh_table(name: str) -> DataFrame:
        table = lake.bronze(name)
        for feed, stream in definitions[name]().items():
            if isinstance(stream, LandedStream):
                feed_lake = Lakehouse(
                    folder.spark, folder.path, stream.landing_zone.path
                )
                load_bronze(feed_lake, [stream.feed], clock=clock, strict=strict)
            else:
                run_available_now(
                    stream,
                    partial(_append_rows, table, feed),
                    table.progress(feed.name),
                )
        return table.read().drop(BATCH_ID)

    tables = run_in_parallel(
        folder.spark, (partial(refresh_table, name) for name in definitions)
    )
    register_views(dict(zip(definitions, tables)))


def _append_rows(
    table: BronzeTable, feed: Feed, rows: DataFrame, batch_id: int
) -> None:
    if table.holds(feed.name, batch_id):
        return
    source_schema = rows.drop(*LINEAGE).schema
    schema = table.widened(source_schema)
    with table.folder.draft() as staging_dir:
        rows.select(
            *conform_columns(source_schema, schema), FILE_NAME, INGESTED_AT
        ).write.parquet(staging_dir.path)
        table.publish(staging_dir, schema, schema, feed.name, batch_id)

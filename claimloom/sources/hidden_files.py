"""Support for source files whose names start with ``_`` or ``.``, which Spark skips even when given explicit paths.

Such files are rare. Each is copied to a lakehouse folder under a non-hidden name and read from there, and its rows'
lineage is mapped back to the original source path.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimloom.feeds import Feed
from claimloom.sources.file_tasks import copy_files
from claimloom.sources.storage import Location, literal_path

log = logging.getLogger(__name__)

_PREFIX = "visible-"
# Feeds with a "*" pattern ingest hidden files only with these extensions. Others are treated as temporary upload files.
_DATA_FILE = r".*\.(csv|tsv|txt|json|jsonl|ndjson|parquet)(\.(gz|bz2|zst))?"
# Marker, checksum and metadata files created by writers and file managers.
_MARKER_FILE = r"_SUCCESS|_(started|committed)_.*|\..*\.crc|\.DS_Store"


@dataclass(frozen=True)
class HiddenFiles:
    """Stages hidden files from a feed's landing ``folder`` into ``copies`` under names that Spark can read."""

    folder: Location
    feed: Feed
    copies: Location

    def reveal(self) -> None:
        """Copy new or modified hidden files. Log entries that match the feed but are skipped as in progress."""
        self.copies.create()
        copy_files(self.folder.spark, self._due())

    def _due(self) -> Iterator[tuple[Location, Location]]:
        """Yield a (source, target) pair for each file whose copy is missing or stale."""
        root_uri = f"{self.folder.uri().rstrip('/')}/"
        for entry in self._entries():
            *folders, name = (
                entry.getPath().toString().removeprefix(root_uri).split("/")
            )
            if re.fullmatch(_MARKER_FILE, name) or any(
                folder[0] in "_." for folder in folders
            ):
                continue
            if entry.isDirectory() or (
                self.feed.pattern == "*"
                and not re.fullmatch(_DATA_FILE, name, re.IGNORECASE)
            ):
                log.warning(
                    "Feed %s skips %s as work in progress.",
                    self.feed.name,
                    entry.getPath().toString(),
                )
                continue
            target = self.copies / "/".join([*folders, _PREFIX + name])
            if (
                not target.exists()
                or target.size() != entry.getLen()
                or target.modified() <= entry.getModificationTime()
            ):
                yield self.folder / "/".join([*folders, name]), target

    def delivered_path(self, path: Column) -> Column:
        """Map a copy's path back to the original source path, leaving other paths unchanged."""
        copies_prefix = f"{_strip_scheme(self.copies)}/"
        relative_path = F.regexp_replace(
            F.substring_index(path, copies_prefix, -1),
            f"(^|/){_PREFIX}([^/]*)$",
            "$1$2",
        )
        return F.when(
            path.contains(copies_prefix),
            F.concat(F.lit(f"{self.folder.uri()}/"), relative_path),
        ).otherwise(path)

    def _entries(self) -> Iterator:
        """Recursively yield hidden entries matching the feed pattern, using file system globs to find hidden names."""
        matches_feed = self.folder.hadoop_class("GlobPattern")(
            self.feed.pattern
        ).matches
        for depth in count():
            level_glob = Location(
                self.folder.spark, literal_path(self.folder.path) + "/*" * depth
            )
            if depth and not (level_glob / "*").glob():
                return
            yield from (
                entry
                for entry in (level_glob / "[_.]*").glob()
                if matches_feed(entry.getPath().getName())
            )


def _strip_scheme(location: Location) -> str:
    return re.sub(r"^[^/]*:(//[^/]*)?", "", location.uri())

"""Parquet tables with atomic writes.

Data is written to a hidden staging directory and then renamed into place, so a failed job leaves no partial output
visible to readers, and published data is never overwritten or deleted. Like Spark's streaming checkpoints, this
requires a file system with atomic directory renames.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimloom.functions.nested import quote_sql_string
from claimloom.lineage import BATCH_ID

# By default a file stream skips files over a week older than the newest one, which would drop late-arriving files.
UNLIMITED_FILE_AGE = "36500d"


class ConcurrentWriteError(RuntimeError):
    """Raised when another job has already published to the target directory."""


def literal_path(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


@dataclass(frozen=True)
class Location:
    """A file or directory on any file system accessible to the Spark session."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rpartition("/")[2]

    @property
    def parent(self) -> Location:
        return Location(self.spark, self.path.rstrip("/").rpartition("/")[0])

    def hadoop_class(self, name: str):
        return getattr(self.spark._jvm, f"org.apache.hadoop.fs.{name}")

    def on_hadoop(self):
        """Return the Hadoop ``FileSystem`` and ``Path`` objects for this location."""
        path = self.hadoop_class("Path")(self.path)
        return (
            path.getFileSystem(
                self.spark._jsparkSession.sessionState().newHadoopConf()
            ),
            path,
        )

    def uri(self) -> str:
        """Return the fully qualified URI. The catalog would resolve a relative path against its warehouse."""
        fs, path = self.on_hadoop()
        return fs.makeQualified(path).toString()

    def mounted_path(self) -> str | None:
        """Return the local path, which can be opened without Hadoop, or None on a remote file system."""
        fs, path = self.on_hadoop()
        uri = fs.makeQualified(path).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def exists(self) -> bool:
        fs, path = self.on_hadoop()
        return fs.exists(path)

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of direct children matching the glob; empty if the directory is missing."""
        fs, path = self.on_hadoop()
        if not fs.isDirectory(path):
            return []
        glob_filter = self.hadoop_class("GlobFilter")(pattern)
        return sorted(
            status.getPath().getName() for status in fs.listStatus(path, glob_filter)
        )

    def glob(self) -> Sequence:
        """Expand this path as a glob and return the matching Hadoop ``FileStatus`` objects."""
        fs, path = self.on_hadoop()
        return fs.globStatus(path) or []

    def file_sizes(self) -> Iterator[tuple[str, int]]:
        """Recursively yield the name and size of every file in this directory, including hidden files."""
        fs, path = self.on_hadoop()
        for status in fs.listStatus(path):
            name = status.getPath().getName()
            yield from (
                (self / name).file_sizes()
                if status.isDirectory()
                else [(name, status.getLen())]
            )

    def numbers(self, prefix: str) -> list[int]:
        """Return the numeric suffixes of entries named ``<prefix><number>``, in ascending order."""
        matches = (
            re.fullmatch(re.escape(prefix) + r"(\d+)", name)
            for name in self.names(f"{prefix}[0-9]*")
        )
        return sorted(int(match[1]) for match in matches if match)

    def size(self) -> int:
        """Return the total size of this file or directory in bytes."""
        fs, path = self.on_hadoop()
        return fs.getContentSummary(path).getLength()

    def modified(self) -> int:
        """Return the modification time in epoch milliseconds."""
        fs, path = self.on_hadoop()
        return fs.getFileStatus(path).getModificationTime()

    def create(self) -> None:
        """Create this directory if it does not exist."""
        fs, path = self.on_hadoop()
        fs.mkdirs(path)

    def copy_to(self, target: Location) -> None:
        fs, path = self.on_hadoop()
        self.hadoop_class("FileUtil").copy(
            fs, path, *target.on_hadoop(), False, fs.getConf()
        )

    def read_text(self) -> str:
        fs, path = self.on_hadoop()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write a small text file, which must not already exist."""
        fs, path = self.on_hadoop()
        stream = fs.create(path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    @contextmanager
    def draft(self) -> Iterator[Location]:
        """Yield a unique, hidden staging path in this directory. It is deleted on exit unless published."""
        staging_dir = self / f"_draft-{uuid.uuid4().hex}"
        try:
            yield staging_dir
        finally:
            fs, path = staging_dir.on_hadoop()
            fs.delete(path, True)

    def publish_as(self, target: Location) -> None:
        """Rename this staging directory to ``target``, which must not exist."""
        fs, path = self.on_hadoop()
        _, target_path = target.on_hadoop()
        fs.mkdirs(path)
        fs.mkdirs(target_path.getParent())
        renamed = not fs.exists(target_path) and fs.rename(path, target_path)
        # If the target was created concurrently, Hadoop moves the staging directory inside it, where it stays hidden.
        if not renamed or (target / path.getName()).exists():
            raise ConcurrentWriteError(
                f"Could not publish {target.path}; is another job writing there?"
            )


@dataclass(frozen=True)
class ParquetFiles:
    """A Parquet directory that Spark can read directly. ``schema`` includes the partition columns."""

    folder: Location
    schema: StructType
    partitions: Sequence[str] = ()
    clustering: str = ""

    def read(self, paths: Sequence[str] | None = None) -> DataFrame:
        """Read the directory, or only its files listed in ``paths``. Return an empty DataFrame if it is missing."""
        prefix = f"{self.folder.uri()}/"
        input_paths = (
            [self.folder.path]
            if paths is None
            else [literal_path(p) for p in paths if p.startswith(prefix)]
        )
        if input_paths and self.folder.exists():
            return self.folder.spark.read.load(
                input_paths, "parquet", self.schema, basePath=self.folder.path
            )
        null_columns = [
            F.lit(None).cast(field.dataType).alias(field.name) for field in self.schema
        ]
        return self.folder.spark.range(0).select(null_columns)

    def create_table(self, name: str, properties: str = "") -> None:
        """Register the directory in the catalog as an external table."""
        partition_clause = (
            f"PARTITIONED BY ({', '.join(self.partitions)})" if self.partitions else ""
        )
        self.folder.spark.sql(
            f"CREATE TABLE {name} ({self.schema.toDDL()}) USING parquet {partition_clause} {self.clustering} "
            f"LOCATION {quote_sql_string(self.folder.uri())} {properties}"
        )
        if self.partitions:
            self.folder.spark.catalog.recoverPartitions(name)


@dataclass(frozen=True)
class View:
    """A view defined by a SQL ``query`` with a ``{name}`` placeholder for each of its ``parts``."""

    parts: Mapping[str, ParquetFiles]
    query: str

    def over(self, table_names: Mapping[str, str]) -> str:
        """Render the query with the given table names, leaving quoted identifiers and string literals unchanged."""
        return re.sub(
            r"`[^`]*`|'(?:[^'\\]|\\.)*'|\{(\w+)\}",
            lambda m: table_names.get(m[1], m[0]),
            self.query,
        )


@dataclass(frozen=True)
class VersionedFolder:
    """A directory of numbered versions, where the highest is the current version."""

    folder: Location

    def numbered(self, version: int) -> Location:
        return self.folder / f"v{version:06d}"

    def all(self) -> list[Location]:
        """Return all versions, oldest first."""
        return [self.numbered(version) for version in self.folder.numbers("v")]

    def current(self) -> Location | None:
        return next(reversed(self.all()), None)

    def upcoming(self) -> Location:
        return self.numbered(max(self.folder.numbers("v"), default=0) + 1)

    def superseded(self, keep: int) -> list[Location]:
        """Return all but the latest ``keep`` versions, never including the current one."""
        return self.all()[: -max(keep, 1)]

    @contextmanager
    def next(self) -> Iterator[Location]:
        """Yield a staging path and publish it as the next version on success, unless another job commits first."""
        target = self.upcoming()
        with self.folder.draft() as staging_dir:
            yield staging_dir
            staging_dir.publish_as(target)


class SnapshotTable(VersionedFolder):
    """A table that is fully replaced on each write. A DataFrame stays pinned to the version it was read from."""

    def exists(self) -> bool:
        return self.current() is not None

    def read(self) -> DataFrame:
        version = self.current()
        if version is None:
            raise FileNotFoundError(f"No table has been written to {self.folder.path}.")
        return self.folder.spark.read.parquet(version.path)

    def replace(self, rows: DataFrame) -> None:
        with self.next() as staging_dir:
            rows.write.parquet(staging_dir.path)


@dataclass(frozen=True)
class BatchTable:
    """An append-only table with idempotent writes per batch ID, so a stream can safely replay a batch."""

    folder: Location

    def batch(self, batch_id: int) -> Location:
        return self.folder / f"{BATCH_ID}={batch_id}"

    def batch_ids(self) -> list[int]:
        return self.folder.numbers(f"{BATCH_ID}=")

    def holds(self, batch_id: int) -> bool:
        return self.batch(batch_id).exists()

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Append the batch unless it has already been committed.

        The rows are computed either way, because a stateful stream only commits its state when fully consumed.
        """
        with self.folder.draft() as staging_dir:
            rows.write.parquet(staging_dir.path)
            if not self.holds(batch_id):
                staging_dir.publish_as(self.batch(batch_id))

    def read(
        self, batch_ids: list[int] | None = None, schema: StructType | None = None
    ) -> DataFrame:
        """Read the given batches (all by default) with a ``_batch_id`` column. Pass ``schema`` to skip inference."""
        paths = (
            [self.folder.path]
            if batch_ids is None
            else [self.batch(batch_id).path for batch_id in batch_ids]
        )
        return self.folder.spark.read.load(
            paths, "parquet", schema, basePath=self.folder.path
        )

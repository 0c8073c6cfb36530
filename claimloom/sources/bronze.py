"""Storage layout of a Bronze table, including all state that must be reset with it.

    progress/<feed>/                              tracks the files ingested by the feed
    quarantine/_source_feed=<feed>/_batch_id=<n>/ malformed lines
    _schema/v<n>/schema.json                      persisted table schema, applied on read
    rows/v<n>/_schema/v<n>/schema.json            physical schema of the files in that folder
    rows/v<n>/_source_feed=<feed>/_batch_id=<n>/  data files

Rows are cast to the table schema on read, so data files are never rewritten. New columns only add schema versions.
A batch whose files use a different type for an existing column is written to a separate ``rows`` folder.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, NullType, StringType, StructField, StructType

from claimloom.functions.nested import conform_columns, conform_columns_sql
from claimloom.functions.schemas import (
    SchemaChangeError,
    is_additive_change,
    widen_schema,
)
from claimloom.lineage import AUDIT_FIELDS, BATCH_ID, SOURCE_FEED
from claimloom.sources.storage import (
    UNLIMITED_FILE_AGE,
    BatchTable,
    Location,
    ParquetFiles,
    VersionedFolder,
    View,
)

_MALFORMED_LINE_SCHEMA = StructType(
    [StructField("line_no", LongType()), StructField("line_text", StringType())]
)


@dataclass(frozen=True)
class BronzeTable:
    """An append-only table with its persisted schema, per-feed ingestion progress and quarantined lines."""

    folder: Location

    @property
    def row_folders(self) -> VersionedFolder:
        return VersionedFolder(self.folder / "rows")

    def progress(self, feed_name: str) -> Location:
        return self.folder / "progress" / feed_name

    def quarantine(self, feed_name: str) -> BatchTable:
        return _get_batch_table(self.folder / "quarantine", feed_name)

    def schema(self) -> StructType:
        """Return the source columns' read schema, empty before the first load. NullType columns become strings."""
        read_schema = self.widened()
        for field in read_schema:
            field.dataType = (
                StringType() if field.dataType == NullType() else field.dataType
            )
        return read_schema

    def widened(self, *schemas: StructType, inferred: bool = True) -> StructType:
        """Return the table schema widened to accommodate the given schemas."""
        current_schema = _read_schema(self.folder)
        return reduce(
            lambda acc, x: widen_schema(acc, x, inferred, AUDIT_FIELDS.names),
            schemas,
            current_schema,
        )

    def remember(self, schema: StructType) -> None:
        """Persist a widened table schema."""
        _write_schema(self.folder, schema)

    def holds(self, feed_name: str, batch_id: int) -> bool:
        return any(
            _get_batch_table(folder, feed_name).holds(batch_id)
            for folder in self.row_folders.all()
        )

    def last_batch(self, feed_name: str) -> int:
        """Return the feed's latest batch ID, or -1 if it has no batches."""
        folders = self.row_folders.all()
        return max(
            (
                batch_id
                for folder in folders
                for batch_id in _get_batch_table(folder, feed_name).batch_ids()
            ),
            default=-1,
        )

    def publish(
        self,
        staging_dir: Location,
        file_schema: StructType,
        table_schema: StructType,
        feed_name: str,
        batch_id: int,
    ) -> None:
        """Commit a staged batch, fully written with ``file_schema``, and use ``table_schema`` for subsequent reads."""
        self.remember(table_schema)
        staging_dir.publish_as(
            _get_batch_table(self._folder_for(file_schema), feed_name).batch(batch_id)
        )

    def read(self, paths: Sequence[str] | None = None) -> DataFrame:
        """Read the table with the current schema, optionally restricted to its files listed in ``paths``.

        Columns added after a row was ingested are null for that row.
        """
        file_groups = self._files() or [_files(self.row_folders.folder, StructType())]
        target_schema = StructType([*self.schema(), *AUDIT_FIELDS])
        dfs = (
            files.read(paths).select(conform_columns(files.schema, target_schema))
            for files in file_groups
        )
        return reduce(DataFrame.union, dfs)

    def view(self) -> View:
        """Build a catalog view definition over all of the table's rows."""
        file_groups = {
            f"rows{index}": files for index, files in enumerate(self._files())
        }
        target_schema = StructType([*self.schema(), *AUDIT_FIELDS])
        queries = [
            f"SELECT {conform_columns_sql(files.schema, target_schema)} FROM {{{name}}}"
            for name, files in file_groups.items()
        ]
        return View(
            file_groups,
            " UNION ALL ".join(queries)
            or f"SELECT {conform_columns_sql(StructType(), target_schema)} LIMIT 0",
        )

    def stream(self, files_per_batch: int) -> DataFrame:
        """Read the table as a stream with the current schema. Batches become visible atomically when published."""
        file_groups = self._files()
        if not file_groups:
            raise FileNotFoundError(f"Nothing has been loaded into {self.folder.path}.")
        if len(file_groups) > 1:
            raise SchemaChangeError(
                f"The files of {self.folder.path} differ in a column's type, so no single stream can read them. "
                "Give the feed a schema hint for that column and reload it in full."
            )
        reader = self.folder.spark.readStream.options(
            maxFilesPerTrigger=files_per_batch, maxFileAge=UNLIMITED_FILE_AGE
        )
        df = reader.schema(file_groups[0].schema).parquet(file_groups[0].folder.path)
        return df.select(
            conform_columns(
                file_groups[0].schema, StructType([*self.schema(), *AUDIT_FIELDS])
            )
        )

    def broken_lines(self) -> DataFrame:
        """Return the quarantined lines with their source files and line numbers."""
        return _files(self.folder / "quarantine", _MALFORMED_LINE_SCHEMA).read()

    def _files(self) -> list[ParquetFiles]:
        return [
            _files(folder, _read_schema(folder)) for folder in self.row_folders.all()
        ]

    def _folder_for(self, file_schema: StructType) -> Location:
        for folder in reversed(self.row_folders.all()):
            if is_additive_change(_read_schema(folder), file_schema):
                _write_schema(folder, file_schema)
                return folder
        with self.row_folders.next() as staging_dir:
            _write_schema(staging_dir, file_schema)
        return self.row_folders.current()


def _get_batch_table(folder: Location, feed_name: str) -> BatchTable:
    return BatchTable(folder / f"{SOURCE_FEED}={feed_name}")


def _read_schema(folder: Location) -> StructType:
    version_dir = VersionedFolder(folder / "_schema").current()
    return (
        StructType.fromJson(json.loads((version_dir / "schema.json").read_text()))
        if version_dir
        else StructType()
    )


def _write_schema(folder: Location, schema: StructType) -> None:
    if schema != _read_schema(folder):
        with VersionedFolder(folder / "_schema").next() as staging_dir:
            (staging_dir / "schema.json").write_text(schema.json())


def _files(folder: Location, schema: StructType) -> ParquetFiles:
    return ParquetFiles(
        folder, StructType([*schema, *AUDIT_FIELDS]), [SOURCE_FEED, BATCH_ID]
    )

"""Silver layer storage for current claims and rejected rows."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimloom.lineage import BATCH_ID, FILE_NAME, INGESTED_AT, LINEAGE, SOURCE_FEED
from claimloom.operators.harmonize import CLAIM_COLUMNS, CLAIM_KEY, union_all
from claimloom.operators.merge import VERSION_ORDER
from claimloom.session import CONCURRENT_WRITER_SETTINGS, with_settings
from claimloom.sources.keyed_table import KeyedTable
from claimloom.sources.storage import (
    BatchTable,
    Location,
    ParquetFiles,
    VersionedFolder,
    View,
)

# Claim versions are ranked by epoch first. A full merge from Bronze starts a new epoch, so it always takes precedence.
EPOCH = "_epoch"
_RANKING_TYPES = {EPOCH: "bigint", INGESTED_AT: "timestamp", FILE_NAME: "string"}
_REJECT_FIELDS = f"""
    unified_claim_id string, patient_id string, service_date date, total_amount double, source_system string,
    {SOURCE_FEED} string, {FILE_NAME} string, {INGESTED_AT} timestamp, {BATCH_ID} bigint
"""


class SilverTable(KeyedTable):
    """The Silver claims table.

    Each claim keeps its ingestion time and source file, so an older version merged later never overwrites a newer one.
    """

    def __init__(self, folder: Location) -> None:
        super().__init__(
            folder, CLAIM_KEY, [EPOCH, *VERSION_ORDER], hidden=list(_RANKING_TYPES)
        )

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with externally sourced claims. Any ingested version takes precedence over them."""
        super().replace(
            rows.withColumns(
                {
                    name: F.lit(None).cast(data_type)
                    for name, data_type in _RANKING_TYPES.items()
                }
            )
        )


@dataclass(frozen=True)
class RejectsTable:
    """Rows without a claim ID. Each feed is versioned separately; later Bronze batches append to the current version."""

    folder: Location

    def of_feed(self, feed_name: str) -> VersionedFolder:
        return VersionedFolder(self.folder / "feeds" / feed_name)

    def feed_names(self) -> list[str]:
        return [
            name
            for name in (self.folder / "feeds").names()
            if self.of_feed(name).current()
        ]

    def exists(self) -> bool:
        return bool(self.feed_names())

    def last_batch(self, feed_name: str) -> int:
        """Return the ID of the feed's latest Bronze batch whose rejects have been written, or -1 if there is none."""
        return max(
            BatchTable(self.of_feed(feed_name).current()).batch_ids(), default=-1
        )

    def write(
        self,
        rows: Mapping[str, DataFrame],
        last_batch_ids: Mapping[str, int],
        replaced_feeds: Collection[str],
    ) -> None:
        """Write each given feed's rejects up to its last batch. Feeds in ``replaced_feeds`` start a new version."""
        rejects_df = union_all(
            df.withColumn("feed_no", F.lit(index))
            for index, df in enumerate(rows.values())
        )
        with self.folder.draft() as staging_dir:
            with_settings(rejects_df, CONCURRENT_WRITER_SETTINGS).write.partitionBy(
                "feed_no"
            ).parquet(staging_dir.path)
            for index, name in enumerate(rows):
                partition_dir, versions, last_batch_id = (
                    staging_dir / f"feed_no={index}",
                    self.of_feed(name),
                    max(last_batch_ids[name], 0),
                )
                if name in replaced_feeds:
                    with versions.next() as version:
                        partition_dir.publish_as(
                            BatchTable(version).batch(last_batch_id)
                        )
                elif last_batch_id > self.last_batch(name):
                    partition_dir.publish_as(
                        BatchTable(versions.current()).batch(last_batch_id)
                    )

    def view(self) -> View:
        schema = StructType.fromDDL(_REJECT_FIELDS)
        folders = [self.of_feed(name).current() for name in self.feed_names()]
        if not folders:
            raise FileNotFoundError(f"No table has been written to {self.folder.path}.")
        parts = {
            f"feed{index}": ParquetFiles(folder, schema, [BATCH_ID])
            for index, folder in enumerate(folders)
        }
        columns = ", ".join([*CLAIM_COLUMNS, *LINEAGE])
        return View(
            parts,
            " UNION ALL ".join(f"SELECT {columns} FROM {{{name}}}" for name in parts),
        )

    def read(self) -> DataFrame:
        view = self.view()
        return self.folder.spark.sql(
            view.query, **{name: files.read() for name, files in view.parts.items()}
        )

    def superseded(self, keep: int) -> list[Location]:
        return [
            folder
            for name in self.feed_names()
            for folder in self.of_feed(name).superseded(keep)
        ]

"""Storage layout of a lakehouse under its root folder."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom.feeds import FEEDS, Feed
from claimloom.lineage import SOURCE_FEED
from claimloom.session import new_scratch_folder
from claimloom.sources.bronze import BronzeTable
from claimloom.sources.hidden_files import HiddenFiles
from claimloom.sources.silver import RejectsTable, SilverTable
from claimloom.sources.storage import Location, SnapshotTable, VersionedFolder

LakehouseTable = BronzeTable | SilverTable | RejectsTable | SnapshotTable


class Lakehouse:
    """The landing zone and tables under one root folder. The constructor does not access storage."""

    def __init__(
        self, spark: SparkSession, root: str, landing_zone: str | None = None
    ) -> None:
        self.spark = spark
        self.root = Location(spark, root)
        self.landing_zone = (
            Location(spark, landing_zone) if landing_zone else self.root / "landing"
        )
        self.silver = SilverTable(self.root / "silver/silver_unified_claims")
        self.rejects = RejectsTable(self.root / "silver/silver_rejected_claims")
        self.gold_daily = SnapshotTable(self.root / "gold/gold_financial_summary_daily")
        self.gold_patients = SnapshotTable(self.root / "gold/gold_patient_summary")
        self.outbox = SnapshotTable(self.root / "outbox/daily_reports")
        self.claim_findings = SnapshotTable(self.root / "quality/claim_findings")
        self.malformed_lines = SnapshotTable(self.root / "quality/malformed_lines")

    @classmethod
    def scratch(cls, spark: SparkSession) -> Lakehouse:
        """Create an empty lakehouse in the session's shared scratch folder."""
        return cls(spark, new_scratch_folder(spark, "lakehouse"))

    def landing(self, feed: Feed) -> Location:
        return self.landing_zone / feed.folder

    def hidden_files(self, feed: Feed, generation: str) -> HiddenFiles:
        """Return the feed's hidden files. Each generation of its Bronze table reads its own copies."""
        return HiddenFiles(
            self.landing(feed), feed, self.root / "revealed" / feed.name / generation
        )

    def bronze_generations(self, table_name: str) -> VersionedFolder:
        """Return a Bronze table's generations: the initial load, plus one per full reload."""
        return VersionedFolder(self.root / "bronze" / table_name)

    def bronze(self, table_name: str) -> BronzeTable:
        """Return the current generation of a Bronze table."""
        generations = self.bronze_generations(table_name)
        return BronzeTable(generations.current() or generations.numbered(1))

    def read_bronze(self, feeds: Iterable[Feed] = FEEDS) -> dict[Feed, DataFrame]:
        """Read each feed's Bronze rows. A feed with no deliveries gets an empty DataFrame."""
        return {
            feed: self.bronze(feed.table).read().filter(F.col(SOURCE_FEED) == feed.name)
            for feed in feeds
        }

    def stream_bronze(self, feeds: Iterable[Feed] = FEEDS) -> dict[Feed, DataFrame]:
        """Stream each feed's Bronze rows. A full reload rewrites every row, so consumers must restart from scratch."""
        streams = {
            feed: self.bronze(feed.table).stream(feed.max_files_per_batch)
            for feed in feeds
        }
        return {
            feed: df.filter(F.col(SOURCE_FEED) == feed.name)
            for feed, df in streams.items()
        }

    def tables(self) -> dict[str, LakehouseTable]:
        """Return every table that has been written, keyed by name."""
        bronze_tables = {
            name: self.bronze(name) for name in (self.root / "bronze").names()
        }
        loaded_tables = {
            name: table
            for name, table in bronze_tables.items()
            if table.row_folders.current()
        }
        return loaded_tables | {
            table.folder.name: table for table in self._later_layers() if table.exists()
        }

    def read_all(self) -> dict[str, DataFrame]:
        """Read the current contents of every table, keyed by name."""
        return {name: table.read() for name, table in self.tables().items()}

    def superseded_folders(self, keep: int = 2) -> list[Location]:
        """List the versions, change sets and Bronze generations not needed for each table's latest ``keep`` states.

        No job reads or deletes these folders; cleanup is left to the operator's retention policy.
        """
        generations = [
            self.bronze_generations(name) for name in (self.root / "bronze").names()
        ]
        live_tables = [
            SilverTable(self.root / "live/silver/claims"),
            VersionedFolder(self.root / "live/summary"),
        ]
        return [
            folder
            for table in (*generations, *self._later_layers(), *live_tables)
            for folder in table.superseded(keep)
        ]

    def _later_layers(self) -> list[LakehouseTable]:
        return [
            value for value in vars(self).values() if isinstance(value, LakehouseTable)
        ]


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the current contents of the lakehouse table or plain Parquet dataset at ``path``."""
    folder = Location(spark, path)
    subfolders = folder.names("{copies,feeds,v[0-9]*}")
    if "copies" in subfolders or "feeds" in subfolders:
        return (SilverTable if "copies" in subfolders else RejectsTable)(folder).read()
    current_version = VersionedFolder(folder).current() if subfolders else None
    if current_version is None:
        return spark.read.parquet(path)
    bronze = BronzeTable(current_version)
    return (
        bronze.read()
        if bronze.row_folders.current()
        else spark.read.parquet(current_version.path)
    )

"""Parquet datasets bucketed by join key to avoid shuffles.

Rows with hot or null keys would skew the buckets, so they are stored in a separate ``beside`` partition. Spark supports
bucketing only through the catalog, so each folder stores its own bucket spec and is registered as a table just long
enough to be written or opened.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimloom.functions.nested import quoted
from claimloom.session import (
    CODEC_SETTING,
    COMPACT_CODEC,
    CONCURRENT_WRITER_SETTINGS,
    with_settings,
)
from claimloom.sources.storage import Location, ParquetFiles

BUCKET_BYTES = 64 * 1024 * 1024
# Each task sorts a whole bucket, which is many times larger in memory than in a compressed file.
BUCKET_ROWS = 500_000
# MAX_BUCKETS stays just within Spark's bucket count limit.
MIN_BUCKETS, MAX_BUCKETS = 8, 65_536

_LAYOUT_FILE = "_buckets.json"
_PART = "_part"


def bucket_count_for_bytes(size: int) -> int:
    """Return the bucket count for a table of ``size`` bytes. It is a power of two, so it changes once per doubling."""
    return min(
        2 ** (max(size // BUCKET_BYTES, MIN_BUCKETS) - 1).bit_length(), MAX_BUCKETS
    )


def bucket_count_for_rows(row_count: int) -> int:
    """Return the smallest power-of-two bucket count that fits ``row_count`` rows, capped at ``MAX_BUCKETS``."""
    return min(2 ** (max(row_count - 1, 0) // BUCKET_ROWS).bit_length(), MAX_BUCKETS)


@dataclass(frozen=True)
class BucketSpec:
    """Layout of a table with DDL schema ``columns``: ``count`` buckets hashed on ``keys``, each sorted by ``order``."""

    columns: str
    keys: list[str]
    count: int
    order: list[str]
    hot_hashes: list[int] = field(default_factory=list)

    @classmethod
    def of(cls, folder: Location) -> BucketSpec:
        """Load the bucket spec stored in ``folder``."""
        return cls(**json.loads((folder / _LAYOUT_FILE).read_text()))

    @property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.columns)

    @property
    def is_beside(self) -> str:
        """SQL predicate matching rows with hot or null keys, which belong in the ``beside`` partition."""
        keys = [quoted(key) for key in self.keys]
        hot_key_predicates = (
            [f"xxhash64({', '.join(keys)}) IN ({', '.join(map(str, self.hot_hashes))})"]
            if self.hot_hashes
            else []
        )
        return f"({' OR '.join([*(f'{key} IS NULL' for key in keys), *hot_key_predicates])})"

    def arrange(self, rows: DataFrame) -> DataFrame:
        """Repartition to one partition per bucket. Spark skips the shuffle if the partitioning already matches."""
        return rows.repartition(self.count, *self.keys)

    def write(self, rows: DataFrame, folder: Location) -> None:
        """Write bucketed Parquet. Pre-partition the bucketed rows with ``arrange`` to avoid a file per bucket per task."""
        labeled_df = rows.withColumn(
            _PART, F.expr(f"if({self.is_beside}, 'beside', 'buckets')")
        )
        codec = folder.spark.conf.get(CODEC_SETTING, COMPACT_CODEC)
        # Unlike the writer's own sort, this one is skipped when the input is already sorted.
        sorted_df = with_settings(
            labeled_df, CONCURRENT_WRITER_SETTINGS
        ).sortWithinPartitions(*map(quoted, self.order))
        with _temp_table_name(folder.spark) as table_name:
            writer = sorted_df.write.partitionBy(_PART).bucketBy(self.count, self.keys)
            writer.saveAsTable(
                table_name, format="parquet", path=folder.uri(), compression=codec
            )
        self.buckets(folder).folder.create()
        (folder / _LAYOUT_FILE).write_text(json.dumps(asdict(self)))

    def buckets(self, folder: Location) -> ParquetFiles:
        clustering = f"CLUSTERED BY ({', '.join(map(quoted, self.keys))}) INTO {self.count} BUCKETS"
        return ParquetFiles(
            folder / f"{_PART}=buckets", self.schema, clustering=clustering
        )

    def beside(self, folder: Location) -> ParquetFiles:
        return ParquetFiles(folder / f"{_PART}=beside", self.schema)

    def read_buckets(
        self, folder: Location, near: DataFrame | None = None
    ) -> DataFrame:
        """Read the bucketed rows with one partition per bucket.

        If ``near`` is given, prune the buckets and key ranges that cannot contain any of its keys.
        """
        with _temp_table_name(folder.spark) as table_name:
            self.buckets(folder).create_table(table_name)
            df = folder.spark.table(table_name)
        if near is None:
            return df
        leading_key = F.col(self.keys[0])
        bucket_id = F.pmod(F.hash(*self.keys), self.count)
        min_key, max_key, bucket_ids = near.agg(
            F.min(leading_key), F.max(leading_key), F.collect_set(bucket_id)
        ).first()
        # Spark encodes the bucket ID as a file name suffix.
        file_bucket_id = F.regexp_extract(
            df.metadataColumn("_metadata")["file_name"], r"_([0-9]+)\.", 1
        ).cast("int")
        return df.filter(
            file_bucket_id.isin(bucket_ids) & leading_key.between(min_key, max_key)
        )


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique external table name and drop the table on exit. Its files and DataFrames over it remain valid."""
    # Qualify the name because a derived session does not track changes to the caller's current database.
    table_name = f"{quoted(spark.catalog.currentDatabase())}.claimloom_buckets_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")

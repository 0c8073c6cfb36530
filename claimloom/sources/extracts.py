"""Batch and streaming readers for extracts: already parsed source data in a folder with one Parquet table per feed.

Each row of a feed's extract has ``file_name`` and ``landed_at`` columns in place of the Bronze lineage columns.
``stored_claims`` is an extract of Silver, and the ``*_text_lines`` extracts contain raw files with one row per line.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom.feeds import FEEDS, Feed
from claimloom.lineage import with_lineage, with_tags
from claimloom.session import run_in_parallel
from claimloom.sources.lakehouse import read_table
from claimloom.sources.storage import UNLIMITED_FILE_AGE

FEED_EXTRACTS = {
    "clinic_csv": "clinic_csv_claims",
    "clinic_parquet": "clinic_parquet_claims",
    "hospital": "hospital_claims",
    "edi_837": "edi_claims",
}
STORED_CLAIMS = "stored_claims"
CLINIC_LINES = "clinic_text_lines"
EDI_LINES = "edi_text_lines"
PRACTICE_LINES = "practice_text_lines"

FILES_PER_BATCH = 10_000


def read_extract(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a single extract without transforming it."""
    return read_table(spark, f"{data_dir}/{name}.parquet")


def read_extracts(
    spark: SparkSession, data_dir: str, names: Iterable[str]
) -> dict[str, DataFrame]:
    """Read multiple extracts by name. Opening each triggers a small Spark job, so they are opened concurrently."""
    names = list(names)
    return dict(
        zip(
            names,
            run_in_parallel(
                spark, (partial(read_extract, spark, data_dir, name) for name in names)
            ),
        )
    )


def stream_extract(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read a single extract as a file stream."""
    reader = spark.readStream.schema(read_extract(spark, data_dir, name).schema)
    reader = reader.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=UNLIMITED_FILE_AGE
    )
    # A streaming file source requires a directory or a glob. This glob matches either a single file or a directory.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def read_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the unified Silver claims written by previous runs."""
    return read_extract(spark, data_dir, STORED_CLAIMS)


def read_feed(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read a feed's extract, conformed to its Bronze schema."""
    return as_bronze(read_extract(spark, data_dir, FEED_EXTRACTS[feed.name]), feed)


def read_feeds(
    spark: SparkSession, data_dir: str, feeds: Iterable[Feed] = FEEDS
) -> dict[Feed, DataFrame]:
    """Read multiple feed extracts concurrently, each conformed to its Bronze schema."""
    feeds = list(feeds)
    return dict(
        zip(
            feeds,
            run_in_parallel(
                spark, (partial(read_feed, spark, data_dir, feed) for feed in feeds)
            ),
        )
    )


def stream_feed(
    spark: SparkSession,
    data_dir: str,
    feed: Feed,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read a feed's extract as a stream, conformed to its Bronze schema."""
    return as_bronze(
        stream_extract(spark, data_dir, FEED_EXTRACTS[feed.name], files_per_batch), feed
    )


def as_bronze(extract_df: DataFrame, feed: Feed) -> DataFrame:
    """Convert an extract's ``file_name`` and ``landed_at`` to lineage columns and add the feed's tags."""
    bronze_df = with_lineage(
        with_tags(extract_df, feed.tags),
        feed.name,
        F.col("file_name"),
        F.col("landed_at"),
    )
    return bronze_df.drop("file_name", "landed_at")

"""Lineage columns that record the source and ingestion time of each Bronze row."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

SOURCE_FEED = "_source_feed"
FILE_NAME = "_ingested_file_name"
INGESTED_AT = "_ingested_at"
BATCH_ID = "_batch_id"
LINEAGE = (SOURCE_FEED, FILE_NAME, INGESTED_AT)

# Audit columns stored alongside the source columns in Bronze tables. The last two are partition columns.
AUDIT_FIELDS = StructType(
    [
        StructField(FILE_NAME, StringType()),
        StructField(INGESTED_AT, TimestampType()),
        StructField(SOURCE_FEED, StringType()),
        StructField(BATCH_ID, LongType()),
    ]
)


def with_lineage(
    df: DataFrame, feed_name: str, file_name: Column, ingested_at: Column
) -> DataFrame:
    """Add the source feed, file name and ingestion timestamp columns."""
    return df.withColumns(
        {SOURCE_FEED: F.lit(feed_name), FILE_NAME: file_name, INGESTED_AT: ingested_at}
    )


def with_tags(df: DataFrame, tags: Mapping[str, str]) -> DataFrame:
    """Add constant string columns, such as a feed's source file format."""
    return (
        df.withColumns({name: F.lit(value) for name, value in tags.items()})
        if tags
        else df
    )

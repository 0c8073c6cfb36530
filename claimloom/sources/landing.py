"""List files in the landing zone and read their raw lines."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimloom.feeds import Feed
from claimloom.functions.values import base_name, is_blank, source_file_path
from claimloom.operators.skew import LookupTable
from claimloom.session import new_scratch_folder
from claimloom.sources.file_tasks import list_files
from claimloom.sources.hidden_files import HiddenFiles
from claimloom.sources.storage import UNLIMITED_FILE_AGE, Location

log = logging.getLogger(__name__)


def get_file_options(feed: Feed) -> dict[str, str]:
    """Return reader options that select a feed's files and set their line separator."""
    return {
        "pathGlobFilter": feed.pattern,
        "recursiveFileLookup": "true",
        **feed.line_end,
    }


def get_stream_options(feed: Feed) -> dict[str, str]:
    """Return reader options that stream each of a feed's files once, in bounded micro-batches."""
    return {
        **get_file_options(feed),
        "maxFilesPerTrigger": str(feed.max_files_per_batch),
        "maxFileAge": UNLIMITED_FILE_AGE,
    }


def stream_paths(folder: Location, options: Mapping[str, str]) -> DataFrame:
    """Stream the ``path`` of each new file in a folder without opening the files."""
    binary_file_schema = (
        "path string, modificationTime timestamp, length bigint, content binary"
    )
    return folder.spark.readStream.load(
        folder.path, "binaryFile", binary_file_schema, **options
    ).select("path")


def list_landed_files(landing_zone: Location, folders: Iterable[str]) -> DataFrame:
    """List the name and size of every landed file without opening it.

    Includes hidden, partially copied and empty files. A folder that cannot be listed is logged and skipped.
    """
    files_df = landing_zone.spark.createDataFrame(
        [], "folder string, file_name string, size_bytes bigint"
    ).limit(0)
    for folder in dict.fromkeys(folders):
        try:
            files_df = files_df.union(
                list_files(landing_zone / folder).select(F.lit(folder), "*")
            )
        except OSError as error:
            log.warning("Cannot list landing folder %r: %s", folder, error)
    return files_df


def scan_matching_files(
    folder: Location, feed: Feed, schema: str | None = None
) -> DataFrame:
    """Read the files in a shared folder that match the feed's pattern: Parquet as rows, text formats as lines."""
    hidden_files = HiddenFiles(
        folder,
        feed,
        Location(folder.spark, new_scratch_folder(folder.spark, "revealed")),
    )
    hidden_files.reveal()
    reader = folder.spark.read.options(**get_file_options(feed))
    paths = [folder.path, hidden_files.copies.path]
    if feed.format == "parquet":
        df = reader.load(paths, "parquet", schema, mergeSchema=True).withColumn(
            "file_name", source_file_path()
        )
    else:
        df = with_sequence_number(as_lines(reader.text(paths), feed))
    return df.withColumn("file_name", hidden_files.delivered_path(F.col("file_name")))


def count_landed_records(folder: Location, feed: Feed) -> DataFrame:
    """Count the records in each of a feed's landed files, including malformed ones, for load reconciliation."""
    non_blank = (~is_blank("line_text")).cast("int")
    header_count = (
        F.min_by(non_blank, first_line_sort_key())
        if feed.format == "csv" and feed.dialect.has_header
        else F.lit(0)
    )
    record_count = (
        F.count("*") if feed.format == "parquet" else F.sum(non_blank) - header_count
    )
    # An explicit schema skips footer merging and avoids an error when the folder has no Parquet files.
    counts_df = (
        scan_matching_files(folder, feed, "_unused int")
        .groupBy("file_name")
        .agg(record_count.alias("record_count"))
    )
    return counts_df.filter(F.col("record_count") > 0).select(
        F.lit(feed.name).alias("feed"),
        base_name("file_name").alias("file_name"),
        "record_count",
    )


def as_lines(text_df: DataFrame, feed: Feed) -> DataFrame:
    """Decode a feed's text scan into lines, each with its source file and block offset."""
    line = (
        F.col("value")
        if feed.encoding == "UTF-8"
        else F.decode(F.col("value").cast("binary"), feed.encoding)
    )
    if feed.line_end:
        # Files often end with a trailing newline, which must not count as a record.
        line = F.regexp_replace(line, r"\A[\r\n]+\z", "")
    return text_df.select(
        source_file_path().alias("file_name"),
        F.col("_metadata.file_block_start").alias("block_start"),
        line.alias("line_text"),
    )


def with_sequence_number(lines_df: DataFrame) -> DataFrame:
    """Add a ``serial`` column that increments within each block and is stable across passes over a micro-batch."""
    return lines_df.withColumn("serial", F.monotonically_increasing_id())


def first_line_sort_key() -> Column:
    """Return a sort key that is lowest for a file's first line, to find headers without numbering every line."""
    return F.when(F.col("block_start") == 0, F.col("serial"))


def with_line_numbers(subset_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Add the source file's ``line_no`` to a subset of ``lines_df``, even if the file was read in multiple blocks."""
    blocks_df = lines_df.groupBy("file_name", "block_start").agg(
        F.count("*").alias("length"), F.max("serial").alias("last")
    )
    cumulative_count = F.sum("length").over(
        Window.partitionBy("file_name").orderBy("block_start")
    )
    offsets_df = blocks_df.select(
        "file_name", "block_start", (cumulative_count - F.col("last")).alias("shift")
    )
    joined_df = LookupTable(offsets_df, ["file_name", "block_start"]).onto(
        subset_df, "inner"
    )
    return joined_df.withColumn("line_no", F.col("serial") + F.col("shift")).drop(
        "shift"
    )

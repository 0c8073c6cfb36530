"""Parse a batch of newly landed files, using a schema widened to fit both the files and the table.

A Spark file stream needs its schema in advance and would miss new columns. The stream therefore carries only raw
lines (or file paths for Parquet), and each batch is parsed using the schema found in its own files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.feeds import Feed
from claimloom.functions.json_text import split_json_records
from claimloom.sources.bronze import BronzeTable
from claimloom.sources.landing import as_lines, get_stream_options, stream_paths
from claimloom.sources.readers.csv_files import read_csv_batch
from claimloom.sources.readers.json_files import read_json_batch
from claimloom.sources.readers.parquet_files import read_parquet_batch
from claimloom.sources.readers.reading import ParsedBatch
from claimloom.sources.storage import Location

_READERS = {
    "csv": read_csv_batch,
    "json": read_json_batch,
    "parquet": read_parquet_batch,
}


def stream_new_files(folder: Location, feed: Feed) -> DataFrame:
    """Stream a feed's new files as micro-batches for ``read_batch`` to parse."""
    if feed.format == "parquet":
        return stream_paths(folder, get_stream_options(feed))
    reader = folder.spark.readStream.options(**get_stream_options(feed))
    if feed.format == "json" and feed.multi_line:
        files_df = as_lines(reader.text(folder.path, wholetext=True), feed)
        return files_df.withColumn(
            "line_text", F.explode(split_json_records("line_text"))
        )
    return as_lines(reader.text(folder.path), feed)


def read_batch(batch: DataFrame, feed: Feed, table: BronzeTable) -> ParsedBatch | None:
    """Parse one micro-batch of the feed's stream. May return None if the batch has no files."""
    return _READERS[feed.format](batch, feed, table)

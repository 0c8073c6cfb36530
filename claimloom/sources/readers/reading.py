"""Shared types and helpers for the file format readers."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructField, StructType

from claimloom.feeds import Feed
from claimloom.sources.landing import with_line_numbers


@dataclass(frozen=True)
class ParsedBatch:
    """A parsed batch, ready to be written.

    Attributes:
        schema: The storage schema.
        records: One row per record: ``file_name``, a ``record`` struct matching ``schema``, and a ``broken`` flag.
        broken_lines: Returns ``file_name``, ``line_no`` and ``line_text`` for the malformed lines in the given files.
        inferred_schema: Returns the read schema, which may differ from ``schema``. Call it after writing the records.
    """

    schema: StructType
    records: DataFrame
    broken_lines: Callable[[list[str]], DataFrame] | None = None
    inferred_schema: Callable[[], StructType] | None = None


def schema_hints(feed: Feed) -> StructType:
    """Return the initial schema for a feed's type inference."""
    return (
        StructType.fromDDL(feed.schema_hints)
        if feed.schema_hints and feed.typed
        else StructType()
    )


def with_string_ids(inferred_schema: StructType, feed: Feed) -> StructType:
    """Set the feed's claim and patient ID fields to string type to preserve leading zeros ('007' is not '7')."""
    id_paths = [
        tuple(path.split("."))
        for path in (feed.claims.claim_id, feed.claims.patient_id)
    ]

    def override_id_types(data_type: DataType, path: tuple[str, ...]) -> DataType:
        if path in id_paths:
            return StringType()
        if not isinstance(data_type, StructType):
            return data_type
        return StructType(
            [
                StructField(
                    field.name, override_id_types(field.dataType, (*path, field.name))
                )
                for field in data_type
            ]
        )

    return override_id_types(inferred_schema, ())


def get_numbered_malformed_lines(
    records_df: DataFrame, lines_df: DataFrame, files: list[str]
) -> DataFrame:
    """Return the malformed records in ``files``, with line numbers derived from the batch's ``lines_df``."""
    file_filter = F.col("file_name").isin(files)
    return with_line_numbers(
        records_df.filter(file_filter).filter("broken"), lines_df.filter(file_filter)
    )

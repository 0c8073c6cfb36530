"""Parse and profile CSV files stored as ``(file_name, line_no, line_text)`` rows, using each file's own header."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.feeds import CsvDialect
from claimloom.functions.csv_text import parse_csv_fields, infer_narrowest_type
from claimloom.functions.values import is_blank
from claimloom.operators.skew import LookupTable


def extract_csv_headers(
    lines: DataFrame, dialect: CsvDialect = CsvDialect()
) -> DataFrame:
    """Return each file's column names as ``header``, and the ``header_line_no`` to skip when parsing records.

    For headerless dialects, columns are named ``_c0``, ``_c1`` and so on, one per field in the first line.
    """
    line_no = F.min("line_no")
    header = parse_csv_fields(F.min_by("line_text", "line_no"), dialect)
    if not dialect.has_header:
        line_no = F.lit(-1)
        header = F.transform(header, lambda _, index: F.concat(F.lit("_c"), index))
    lines_by_file = _drop_comments(lines, dialect).groupBy("file_name")
    return lines_by_file.agg(line_no.alias("header_line_no"), header.alias("header"))


def _drop_comments(lines: DataFrame, dialect: CsvDialect) -> DataFrame:
    return (
        lines.filter(~F.col("line_text").startswith(dialect.comment))
        if dialect.comment
        else lines
    )


def parse_csv_records(
    lines_with_headers: DataFrame, dialect: CsvDialect = CsvDialect()
) -> DataFrame:
    """Parse lines already joined to their file's header into records with ``fields`` and a ``broken`` flag.

    Blank lines are skipped. A line is flagged if its quoting is invalid or its field count differs from the header's.
    """
    is_record = ~F.col("line_no").eqNullSafe(F.col("header_line_no")) & ~is_blank(
        "line_text"
    )
    records = _drop_comments(lines_with_headers, dialect).filter(is_record)
    return records.withColumn(
        "fields", parse_csv_fields("line_text", dialect)
    ).withColumn("broken", ~matches_header_length())


def matches_header_length() -> Column:
    """Check whether a record's ``fields`` and ``header`` have the same length. Never returns null."""
    return (F.array_size("fields") == F.array_size("header")).eqNullSafe(True)


def field_value(position: Column, null_text: str = "") -> Column:
    """Return the field at a 1-based position, or null if it is empty, equals ``null_text``, or the position is 0."""
    value = F.nullif(F.get("fields", position.cast("int") - 1), F.lit(""))
    return F.nullif(value, F.lit(null_text)) if null_text else value


def find_malformed_csv_lines(
    lines: DataFrame, dialect: CsvDialect = CsvDialect()
) -> DataFrame:
    """Return the lines with invalid quoting or a field count that does not match their file's header."""
    lines_with_headers = LookupTable(
        extract_csv_headers(lines, dialect), ["file_name"]
    ).onto(lines, "inner")
    return (
        parse_csv_records(lines_with_headers, dialect)
        .filter("broken")
        .select(lines.columns)
    )


def profile_csv_columns(
    lines: DataFrame, dialect: CsvDialect = CsvDialect()
) -> DataFrame:
    """Return the file count, non-empty value count and narrowest inferred type for each column in any header.

    ``data_type`` is null for a column without values. ``first_place`` is its lowest 1-based position in any header.
    """
    column_positions = F.transform(
        F.array_distinct("header"),
        lambda name: F.struct(
            name.alias("column_name"), F.array_position("header", name).alias("place")
        ),
    )
    headers = LookupTable(
        extract_csv_headers(lines, dialect).withColumn("named", column_positions),
        ["file_name"],
    )
    header_stats = (
        headers.table.select(F.inline("named"))
        .groupBy("column_name")
        .agg(F.count("*").alias("file_count"), F.min("place").alias("first_place"))
    )
    records = parse_csv_records(headers.onto(lines, "inner"), dialect)
    cells = records.select("fields", F.inline(F.when(~F.col("broken"), F.col("named"))))
    value_stats = (
        cells.select(
            "column_name", field_value(F.col("place"), dialect.null_text).alias("value")
        )
        .groupBy("column_name")
        .agg(
            infer_narrowest_type("value").alias("data_type"),
            F.count("value").alias("value_count"),
        )
    )
    return header_stats.join(value_stats, "column_name", "left").fillna(
        {"value_count": 0}
    )

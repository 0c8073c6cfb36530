"""Read a batch of CSV files, parsing each with its own header.

Fields are stored as raw strings, and their inferred types are kept as metadata. A later value can therefore widen a
type without earlier values losing leading zeros or precision, and the result is independent of batch boundaries.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NullType, StringType, StructField, StructType

from claimloom.feeds import Feed
from claimloom.functions.csv_text import infer_narrowest_type
from claimloom.functions.nested import sent_name
from claimloom.functions.schemas import build_string_schema, to_string_schema
from claimloom.functions.values import source_file_path
from claimloom.operators.csv_lines import (
    extract_csv_headers,
    parse_csv_records,
    field_value,
    matches_header_length,
)
from claimloom.operators.harmonize import union_all
from claimloom.operators.skew import LookupTable
from claimloom.sources.bronze import BronzeTable
from claimloom.sources.landing import first_line_sort_key, with_sequence_number
from claimloom.sources.readers.reading import (
    ParsedBatch,
    get_numbered_malformed_lines,
    schema_hints,
    with_string_ids,
)
from claimloom.sources.storage import literal_path

# Number of records sampled up front to find columns that can only be strings.
INITIAL_SAMPLE_RECORDS = 2_000


def read_csv_batch(batch: DataFrame, feed: Feed, table: BronzeTable) -> ParsedBatch:
    """Parse a CSV batch. Headers are extracted first so that every split of a large file has its column positions."""
    lines_df = with_sequence_number(batch).withColumn("line_no", first_line_sort_key())
    dialect = feed.dialect
    headers_df = extract_csv_headers(lines_df.filter(F.isnotnull("line_no")), dialect)
    headers = LookupTable(headers_df, ["file_name"], spellings=F.collect_set("header"))
    names = list(
        dict.fromkeys(
            name for header in sorted(headers.measures["spellings"]) for name in header
        )
    )
    positions = F.transform(
        F.lit(names).cast("array<string>"),
        lambda name: F.array_position("header", name),
    )
    headers = headers.with_column("places", positions)
    is_multiline = feed.multi_line and bool(names)
    records_df = (
        _read_multiline_records(headers, feed)
        if is_multiline
        else parse_csv_records(headers.onto(lines_df, "inner"), dialect)
    )

    def get_malformed_lines(files: list[str]) -> DataFrame:
        return (
            records_df.filter("broken")
            if is_multiline
            else get_numbered_malformed_lines(records_df, lines_df, files)
        )

    column_map = {name: f"_{index}" for index, name in enumerate(names)}
    values = {
        column_map[name]: field_value(F.col("places")[index], dialect.null_text)
        for index, name in enumerate(names)
    }
    raw_df, get_inferred_schema = _observe_schema(
        records_df.withColumns(values).select("file_name", "broken", *values),
        column_map,
        feed,
        table,
    )
    storage_schema = to_string_schema(
        table.widened(schema_hints(feed), build_string_schema(names))
    )
    source_columns = [
        F.col(column_map[name]) if name in column_map else F.lit(None).cast("string")
        for name in map(sent_name, storage_schema)
    ]
    record = F.struct(
        *(
            column.alias(name)
            for column, name in zip(source_columns, storage_schema.names)
        )
    )
    return ParsedBatch(
        storage_schema,
        raw_df.select("file_name", record.alias("record"), "broken"),
        get_malformed_lines,
        get_inferred_schema,
    )


def _observe_schema(
    raw_df: DataFrame, column_map: dict[str, str], feed: Feed, table: BronzeTable
) -> tuple[DataFrame, Callable[[], StructType]]:
    """Attach an observation that infers column types while ``raw_df`` is written.

    Return the DataFrame and a function that gives the table's schema after the write. ``column_map`` maps each header
    name to its column in ``raw_df``.
    """
    hints = schema_hints(feed)
    observation = Observation()
    known_types = {sent_name(field): field.dataType for field in table.widened(hints)}

    def infer_types(names: list[str]) -> Column:
        return F.array(
            *(
                infer_narrowest_type(F.when(~F.col("broken"), F.col(column_map[name])))
                for name in names
            )
        )

    # String is the widest type, so skip columns that the table schema or the sample already shows to be strings.
    observed_columns = [
        name
        for name in column_map
        if feed.typed and known_types.get(name) != StringType()
    ]
    if observed_columns:
        sample_types = (
            raw_df.limit(INITIAL_SAMPLE_RECORDS)
            .agg(infer_types(observed_columns))
            .first()[0]
        )
        observed_columns = [
            name for name, ddl in zip(observed_columns, sample_types) if ddl != "string"
        ]
    if observed_columns:
        raw_df = raw_df.observe(
            observation, infer_types(observed_columns).alias("types")
        )

    def get_inferred_schema() -> StructType:
        inferred_types = dict.fromkeys(column_map, "string") | dict(
            zip(observed_columns, observation.get["types"] if observed_columns else [])
        )
        fields = [
            StructField(name, DataType.fromDDL(ddl) if ddl else NullType())
            for name, ddl in inferred_types.items()
        ]
        return table.widened(hints, with_string_ids(StructType(fields), feed))

    return raw_df, get_inferred_schema


def _read_multiline_records(headers: LookupTable, feed: Feed) -> DataFrame:
    """Read records that may contain quoted line breaks, using Spark's CSV reader with one task per file."""
    options = {
        **feed.dialect.as_options(),
        "encoding": feed.encoding,
        "columnNameOfCorruptRecord": "line_text",
    }
    reader = headers.table.sparkSession.read.options(
        multiLine=True, **options, **feed.line_end
    )
    # The collected lists are bounded by the feed's max_files_per_batch.
    file_groups_df = headers.table.groupBy(
        F.coalesce(F.array_size("header"), F.lit(1))
    ).agg(F.collect_list("file_name"))
    dfs = []
    for column_count, files in file_groups_df.collect():
        columns = [f"_{index}" for index in range(column_count)]
        df = reader.schema(build_string_schema([*columns, "line_text"])).csv(
            [literal_path(file) for file in files]
        )
        dfs.append(
            df.select(
                source_file_path().alias("file_name"),
                F.array(*columns).alias("fields"),
                "line_text",
            )
        )
    is_malformed = F.isnotnull("line_text") | ~matches_header_length()
    return headers.onto(union_all(dfs), "inner").withColumns(
        {"broken": is_malformed, "line_no": F.lit(None).cast("bigint")}
    )

"""Read a batch of JSON Lines files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from claimloom.feeds import Feed
from claimloom.functions.json_text import read_json_object, unwrap_numbers, wrap_numbers
from claimloom.functions.nested import sent_name
from claimloom.functions.schemas import build_string_schema, to_string_schema
from claimloom.functions.values import is_blank
from claimloom.operators.json_lines import infer_json_schema, get_top_level_keys
from claimloom.sources.bronze import BronzeTable
from claimloom.sources.landing import with_sequence_number
from claimloom.sources.readers.reading import (
    ParsedBatch,
    get_numbered_malformed_lines,
    schema_hints,
    with_string_ids,
)


def read_json_batch(batch: DataFrame, feed: Feed, table: BronzeTable) -> ParsedBatch:
    """Parse a JSON batch. The schema is first inferred from all lines so that parsing drops no fields."""
    batch_schema = (
        infer_json_schema(batch)
        if feed.typed
        else build_string_schema(get_top_level_keys(batch))
    )
    schema = table.widened(schema_hints(feed), with_string_ids(batch_schema, feed))
    storage_schema = schema if feed.typed else to_string_schema(schema)
    lines_df = with_sequence_number(batch)
    # Numbers stored as strings must keep all their digits; parsing would round them to double precision.
    json_text = F.col("line_text") if feed.typed else wrap_numbers("line_text")
    records_df = (
        lines_df.filter(~is_blank("line_text"))
        .withColumn(
            "record",
            read_json_object(json_text, _to_source_type(storage_schema)).cast(
                storage_schema
            ),
        )
        .withColumn("broken", F.isnull("record"))
    )
    if not feed.typed:
        values = (
            unwrap_numbers(F.col("record")[name]).alias(name) for name in schema.names
        )
        records_df = records_df.withColumn("record", F.struct(*values))
    return ParsedBatch(
        storage_schema,
        records_df.select("file_name", "record", "broken"),
        lambda files: get_numbered_malformed_lines(records_df, lines_df, files),
        lambda: schema,
    )


def _to_source_type(data_type: DataType) -> DataType:
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(sent_name(field), _to_source_type(field.dataType))
                for field in data_type
            ]
        )
    return (
        ArrayType(_to_source_type(data_type.elementType))
        if isinstance(data_type, ArrayType)
        else data_type
    )

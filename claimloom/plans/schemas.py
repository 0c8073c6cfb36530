"""Infer a text feed's schema from all of its lines before loading it.

Loads infer and widen the schema automatically. Inferring it up front avoids the column type changes that occur
when values of a narrower type arrive before values of a wider one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from claimloom.feeds import Feed
from claimloom.functions.schemas import build_string_schema
from claimloom.operators.csv_lines import profile_csv_columns
from claimloom.operators.json_lines import (
    profile_json_fields,
    infer_json_schema,
    group_by_json_shape,
    get_top_level_keys,
)
from claimloom.session import materialize
from claimloom.sources.lakehouse import Lakehouse
from claimloom.sources.readers.reading import schema_hints, with_string_ids


def learn_csv_schema(lake: Lakehouse, feed: Feed, lines: DataFrame) -> DataFrame:
    """Infer and save a CSV feed's schema, and return each column's type, file count and value count.

    Columns with no values are typed as strings, as are all columns of an untyped feed.
    """
    data_type = (
        F.coalesce("data_type", F.lit("string")) if feed.typed else F.lit("string")
    )
    profile = materialize(
        profile_csv_columns(lines, feed.dialect).withColumn("data_type", data_type)
    )
    # Safe to collect: the profile has only one row per column.
    columns = sorted(
        profile.collect(), key=lambda row: (row.first_place, row.column_name)
    )
    fields = [
        StructField(row.column_name, DataType.fromDDL(row.data_type)) for row in columns
    ]
    _merge_and_save_schema(lake, feed, StructType(fields))
    return profile.select("column_name", "data_type", "file_count", "value_count")


def learn_json_schema(lake: Lakehouse, feed: Feed, lines: DataFrame) -> DataFrame:
    """Infer and save a JSON feed's nested schema, and return each field's type, value count and first arrival."""
    shapes = materialize(group_by_json_shape(lines))
    _merge_and_save_schema(
        lake,
        feed,
        (
            infer_json_schema(shapes)
            if feed.typed
            else build_string_schema(get_top_level_keys(shapes))
        ),
    )
    return profile_json_fields(shapes)


def _merge_and_save_schema(
    lake: Lakehouse, feed: Feed, inferred_schema: StructType
) -> None:
    table = lake.bronze(feed.table)
    table.remember(
        table.widened(schema_hints(feed), with_string_ids(inferred_schema, feed))
    )

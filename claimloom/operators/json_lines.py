"""Validation, schema inference and field profiling for JSON Lines data held in a ``line_text`` column."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    DoubleType,
    NullType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from claimloom.functions.json_text import (
    CASE_SENSITIVE_KEY_SETTINGS,
    is_json_object,
    starts_like_json_object,
)
from claimloom.functions.values import is_blank
from claimloom.session import bind_to_session, materialize_and_measure, with_settings

# Initial nesting depth for field profiling. Deeper documents require another pass at twice the depth.
FIRST_PASS_DEPTH = 4
# Limits the size of the schema collected to the driver.
MAX_KEYS = 2_000

# Group 1 captures what a shape preserves verbatim: keys, and digit sequences that could overflow 64 bits. Group 2
# captures the opening quote, the only part of a string value that is preserved. Other digits match without a group.
_STRING_REST = r'(?:[^"\\]++|\\.)*+"'
_KEY = rf'"{_STRING_REST}\s*+:'
_KEYS_AND_VALUES = rf'({_KEY}|[0-9]{{19,}}+)|("){_STRING_REST}|[0-9]++'


class TooManyKeysError(ValueError):
    """Raised when the JSON lines have too many distinct keys to store as table fields."""

    def __init__(self) -> None:
        super().__init__(
            f"The lines have over {MAX_KEYS} distinct keys, as if an object were keyed by ids. "
            "A feed with typed=False keeps nested objects as JSON text."
        )


def is_malformed_json(text: Column | str) -> Column:
    """Return whether a line is neither blank nor exactly one JSON object."""
    return ~is_blank(text) & ~is_json_object(text)


def find_malformed_json_lines(lines: DataFrame) -> DataFrame:
    """Return the non-blank lines that are not a single valid JSON object."""
    return lines.filter(is_malformed_json("line_text"))


def get_top_level_keys(lines: DataFrame) -> list[str]:
    """Return the distinct top-level JSON keys in sorted order."""
    keys = lines.select(
        F.explode(F.json_object_keys("line_text")).alias("key")
    ).distinct()
    key_names = sorted(row.key for row in keys.limit(MAX_KEYS + 1).collect())
    if len(key_names) > MAX_KEYS:
        raise TooManyKeysError()
    return key_names


def infer_json_schema(lines: DataFrame) -> StructType:
    """Infer a nested schema that fits every value in the lines. Fields with conflicting types become strings.

    Fields that have only been null so far are omitted, so their first non-null value determines their type.
    """
    # Schema merging slows down with every key, so check a few lines for objects keyed by ids first.
    keys = lines.limit(2 * MAX_KEYS).select(
        F.explode(F.regexp_extract_all("line_text", F.lit(_KEY), 0)).alias("key")
    )
    if keys.agg(F.approx_count_distinct("key")).first()[0] > MAX_KEYS:
        raise TooManyKeysError()
    document = F.when(
        starts_like_json_object("line_text"), F.try_parse_json("line_text")
    )
    merged_schema = F.schema_of_variant_agg(document)
    bounded_schema = F.when(F.length(merged_schema) <= 100 * MAX_KEYS, merged_schema)
    schema_text = (
        with_settings(lines, CASE_SENSITIVE_KEY_SETTINGS).agg(bounded_schema).first()[0]
    )
    if schema_text is None:
        raise TooManyKeysError()
    ddl = re.sub(
        r"(`(?:[^`]|``)*`)|OBJECT<", lambda match: match[1] or "STRUCT<", schema_text
    )
    schema = _to_storable_type(DataType.fromDDL(ddl))
    return schema if isinstance(schema, StructType) else StructType()


def _to_storable_type(data_type: DataType) -> DataType:
    if isinstance(data_type, StructType):
        fields = [
            StructField(field.name, _to_storable_type(field.dataType))
            for field in data_type
        ]
        typed_fields = [field for field in fields if field.dataType != NullType()]
        return StructType(typed_fields) if typed_fields else NullType()
    if isinstance(data_type, ArrayType):
        return ArrayType(_to_storable_type(data_type.elementType))
    if isinstance(data_type, DecimalType):
        return DoubleType()
    return StringType() if isinstance(data_type, VariantType) else data_type


def group_by_json_shape(lines: DataFrame) -> DataFrame:
    """Group valid lines by shape, returning a sample ``line_text``, ``line_count`` and ``first_seen_at`` for each.

    Lines with the same shape have the same keys and value types in the same positions, so any one of them can
    represent the group for schema inference. A feed has far fewer shapes than lines.
    """
    shape_hash = F.sha2(F.regexp_replace("line_text", _KEYS_AND_VALUES, "$1$2#"), 256)
    return (
        lines.filter(is_json_object("line_text"))
        .groupBy(shape_hash.alias("shape"))
        .agg(
            F.min("line_text").alias("line_text"),
            F.count("*").alias("line_count"),
            F.min("landed_at").alias("first_seen_at"),
        )
        .drop("shape")
    )


def profile_json_fields(shapes: DataFrame) -> DataFrame:
    """Return the data type, value count and first-seen time of each string, number or boolean field at any depth.

    Takes the output of ``group_by_json_shape``. Paths look like ``claim_information.service_lines[].unit_price``.
    """
    stat_columns = ["line_count", "first_seen_at"]
    documents = shapes.select(
        F.lit(None).cast("string").alias("field_path"),
        F.parse_json("line_text").alias("node"),
        *stat_columns,
    )
    depth = FIRST_PASS_DEPTH
    while True:
        nodes = documents
        for _ in range(depth):
            nodes = nodes.select(
                F.inline(_get_child_nodes(F.col("field_path"), F.col("node"))),
                *stat_columns,
            )
        type_stats = nodes.groupBy(
            "field_path",
            F.substring_index(F.schema_of_variant("node"), "<", 1).alias("kind"),
        ).agg(
            F.sum("line_count").alias("value_count"),
            F.min("first_seen_at").alias("first_seen_at"),
        )
        nested_count = F.count_if(F.col("kind").isin("OBJECT", "ARRAY"))
        type_stats, metrics = materialize_and_measure(
            with_settings(type_stats, CASE_SENSITIVE_KEY_SETTINGS),
            unopened=nested_count,
        )
        if not metrics["unopened"]:
            break
        depth *= 2

    variant_type = F.col("kind")
    data_type = (
        F.when(F.every(variant_type == "BIGINT"), "bigint")
        .when(
            F.every(
                variant_type.isin("BIGINT", "DOUBLE")
                | variant_type.startswith("DECIMAL")
            ),
            "double",
        )
        .when(F.every(variant_type == "BOOLEAN"), "boolean")
        .otherwise("string")
    )
    return (
        bind_to_session(type_stats, shapes.sparkSession)
        .filter(variant_type != "VOID")
        .groupBy("field_path")
        .agg(
            data_type.alias("data_type"),
            F.sum("value_count").alias("value_count"),
            F.min("first_seen_at").alias("first_seen_at"),
        )
    )


def _get_child_nodes(path: Column, node: Column) -> Column:
    """Return an array of an object's members or an array's elements, with their paths. Leaf nodes pass through."""

    def build_node(child_path: Column, value: Column) -> Column:
        return F.struct(child_path.alias("field_path"), value.alias("node"))

    members = F.map_entries(node.try_cast("map<string,variant>"))
    return F.coalesce(
        F.transform(
            members,
            lambda member: build_node(
                F.concat_ws(".", path, member["key"]), member["value"]
            ),
        ),
        F.transform(
            node.try_cast("array<variant>"),
            lambda element: build_node(F.concat(path, F.lit("[]")), element),
        ),
        F.array(build_node(path, node)),
    )

"""Helpers to extract, cast and hash nested values whose schema is only known at runtime."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
    VariantType,
)

from claimloom.functions.json_text import read_json, unwrap_numbers, wrap_numbers
from claimloom.functions.values import (
    finite_or_null,
    parse_amount,
    parse_date,
    to_utc_date,
)

# Field metadata key that records the source name of a column stored under a different name.
ORIGINAL_NAME_KEY = "sent_as"

_COMPLEX_TYPES = (StructType, ArrayType, MapType)


def quoted(name: str) -> str:
    """Quote a name as a SQL identifier, handling dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def quote_sql_string(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sent_name(field: StructField) -> str:
    """Return the field's original name in the source data."""
    return field.metadata.get(ORIGINAL_NAME_KEY, field.name)


def find_field(schema: StructType, name: str) -> StructField | None:
    """Return the field whose source name exactly matches ``name``, or None."""
    return next((field for field in schema if sent_name(field) == name), None)


def convert(value: Column, source_type: DataType, target_type: DataType) -> Column:
    """Cast to the target type, matching struct fields by name. Complex types convert to and from strings as JSON."""
    if source_type == target_type:
        return value
    if isinstance(source_type, StructType) and isinstance(target_type, StructType):
        return F.when(
            value.isNotNull(),
            F.struct(*_convert_fields(value.getField, source_type, target_type)),
        )
    if isinstance(source_type, ArrayType) and isinstance(target_type, ArrayType):
        return F.transform(
            value,
            lambda element: convert(
                element, source_type.elementType, target_type.elementType
            ),
        )
    if isinstance(source_type, _COMPLEX_TYPES):
        return convert(F.to_json(value), StringType(), target_type)
    if isinstance(target_type, _COMPLEX_TYPES):
        return read_json(value.cast("string"), target_type)
    return value.try_cast(target_type)


def conform_columns(
    source_schema: StructType, target_schema: StructType
) -> list[Column]:
    """Build a projection from the source schema to the target schema, filling missing columns with null."""
    return _convert_fields(
        lambda name: F.col(quoted(name)), source_schema, target_schema
    )


def _convert_fields(
    get_column, source_schema: StructType, target_schema: StructType
) -> list[Column]:
    columns = []
    for field in target_schema:
        source_field = find_field(source_schema, sent_name(field))
        if source_field is None:
            value = F.lit(None).cast(field.dataType)
        else:
            value = convert(
                get_column(source_field.name), source_field.dataType, field.dataType
            )
        columns.append(value.alias(field.name, metadata=field.metadata))
    return columns


def conform_columns_sql(
    source_schema: StructType, target_schema: StructType, prefix: str = ""
) -> str:
    """Build the SQL select list equivalent to ``conform_columns``, for use in view definitions."""
    columns = []
    for field in target_schema:
        if source_field := find_field(source_schema, sent_name(field)):
            expr = _conversion_sql(
                prefix + quoted(source_field.name),
                source_field.dataType,
                field.dataType,
            )
        else:
            expr = _cast_sql("NULL", field.dataType)
        columns.append(f"{expr} AS {quoted(field.name)}")
    return ", ".join(columns)


def _conversion_sql(expr: str, source_type: DataType, target_type: DataType) -> str:
    """Build the SQL equivalent of ``convert``. ``target_type`` must be at least as wide as ``source_type``."""
    if source_type == target_type:
        return expr
    if isinstance(source_type, StructType) and isinstance(target_type, StructType):
        return f"if({expr} IS NULL, NULL, struct({conform_columns_sql(source_type, target_type, f'{expr}.')}))"
    if isinstance(source_type, ArrayType) and isinstance(target_type, ArrayType):
        return f"transform({expr}, entry -> {_conversion_sql('entry', source_type.elementType, target_type.elementType)})"
    return (
        f"to_json({expr})"
        if isinstance(source_type, _COMPLEX_TYPES)
        else _cast_sql(expr, target_type)
    )


def _cast_sql(expr: str, target_type: DataType) -> str:
    ddl = StructType([StructField("value", target_type)]).toDDL().removeprefix("value ")
    return f"try_cast({expr} AS {ddl})"


def resolve_field(df: DataFrame, path: str) -> tuple[Column, DataType]:
    """Return the column and data type at a dotted path, traversing structs and JSON strings.

    A missing field resolves to a null string column.
    """
    value, data_type = None, df.schema
    for name in path.split("."):
        if isinstance(data_type, StringType):
            data_type = StructType([StructField(name, StringType())])
            value = read_json(value, data_type)
        field = (
            find_field(data_type, name) if isinstance(data_type, StructType) else None
        )
        if field is None:
            return F.lit(None).cast("string"), StringType()
        value = (
            F.col(quoted(field.name)) if value is None else value.getField(field.name)
        )
        data_type = field.dataType
    return value, data_type


def extract_value(df: DataFrame, path: str, target_type: DataType) -> Column:
    """Extract the value at a dotted path and convert it to ``target_type``."""
    return convert(*resolve_field(df, path), target_type)


def extract_text(df: DataFrame, path: str) -> Column:
    """Extract the value at a dotted path as a string."""
    return extract_value(df, path, StringType())


def extract_amount(df: DataFrame, path: str) -> Column:
    """Extract the numeric or string amount at a dotted path as a double, or null if it is invalid."""
    value, data_type = resolve_field(df, path)
    if isinstance(data_type, NumericType):
        return finite_or_null(convert(value, data_type, DoubleType()))
    return parse_amount(convert(value, data_type, StringType()))


def extract_date(df: DataFrame, path: str) -> Column:
    """Extract the date at a dotted path, or null if it is invalid.

    TIMESTAMP_NTZ values keep their wall-clock date; TIMESTAMP values use their UTC date.
    """
    value, data_type = resolve_field(df, path)
    if isinstance(data_type, (DateType, TimestampNTZType)):
        return value.cast("date")
    if isinstance(data_type, TimestampType):
        return to_utc_date(value)
    return parse_date(convert(value, data_type, StringType()))


def extract_json(df: DataFrame, column: str, name: str) -> Column:
    """Extract a field of a struct or JSON string column as JSON, preserving string quotes and exact digits."""
    parent, parent_type = resolve_field(df, column)
    value, data_type = resolve_field(df, f"{column}.{name}")
    if isinstance(parent_type, StringType):
        value = read_json(
            wrap_numbers(parent), StructType([StructField(name, VariantType())])
        )[name]
    elif not isinstance(data_type, _COMPLEX_TYPES):
        value = value.cast("variant")
    return unwrap_numbers(
        F.nullif(F.to_json(value, {"ignoreNullFields": "false"}), F.lit("null"))
    )


def build_hash_inputs(value: Column, data_type: DataType) -> list[Column]:
    """Build arguments for a Spark hash function that encode the value unambiguously.

    Spark's hash functions skip nulls and ignore array boundaries, so ('a', null) would collide with (null, 'a').
    """
    if isinstance(data_type, StructType):
        inputs = [
            part
            for field in data_type
            for part in build_hash_inputs(value.getField(field.name), field.dataType)
        ]
    elif isinstance(data_type, ArrayType):
        elements = F.transform(
            value,
            lambda element: F.struct(
                *build_hash_inputs(element, data_type.elementType)
            ),
        )
        inputs = [F.array_size(value), elements]
    else:
        inputs = [value]
    return [value.isNull(), *inputs]

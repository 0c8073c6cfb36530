"""Schema evolution for Bronze tables: adding columns and widening types."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import chain, count

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    DoubleType,
    LongType,
    NullType,
    StringType,
    StructField,
    StructType,
)

from claimloom.functions.nested import ORIGINAL_NAME_KEY, sent_name

# Within a chain, each type widens losslessly to any later type.
_TYPE_WIDENING_CHAINS = (
    ("tinyint", "smallint", "int", "bigint"),
    ("tinyint", "smallint", "int", "double"),
    ("tinyint", "smallint", "float", "double"),
)
_MAX_DECIMAL_PRECISION = 38


class SchemaChangeError(ValueError):
    """Raised when a column's incoming type cannot be merged with its stored type without data loss."""


def widen_schema(
    existing: StructType,
    incoming: StructType,
    inferred: bool,
    reserved: Iterable[str] = (),
) -> StructType:
    """Merge two schemas, keeping existing fields in order and appending new ones.

    Types ``inferred`` from text can always be merged, falling back to string. Types declared by a file must widen
    losslessly.

    Fields are matched by exact name. Spark cannot store names that differ only in case, so a new field that collides
    this way, or with a ``reserved`` name, gets a numeric suffix and keeps its original name in its metadata.
    """
    fields = {sent_name(field): field for field in existing}
    used_names = {"", *(name.lower() for name in chain(existing.names, reserved))}
    for field in incoming:
        name = sent_name(field)
        if name not in fields:
            candidates = chain([name], (f"{name}_{suffix}" for suffix in count(2)))
            stored_name = next(
                candidate
                for candidate in candidates
                if candidate.lower() not in used_names
            )
            used_names.add(stored_name.lower())
            fields[name] = StructField(
                stored_name,
                NullType(),
                metadata={} if stored_name == name else {ORIGINAL_NAME_KEY: name},
            )
        stored_field = fields[name]
        data_type = _widen_type(stored_field.dataType, field.dataType, inferred, name)
        fields[name] = StructField(
            stored_field.name, data_type, metadata=stored_field.metadata
        )
    return StructType(list(fields.values()))


def _widen_type(
    existing: DataType, incoming: DataType, inferred: bool, name: str
) -> DataType:
    is_new = isinstance(existing, NullType)
    if isinstance(incoming, StructType) and (
        is_new or isinstance(existing, StructType)
    ):
        return widen_schema(StructType() if is_new else existing, incoming, inferred)
    if isinstance(incoming, ArrayType) and (is_new or isinstance(existing, ArrayType)):
        return ArrayType(
            _widen_type(
                existing if is_new else existing.elementType,
                incoming.elementType,
                inferred,
                name,
            )
        )
    if is_new:
        return incoming
    if existing == incoming or isinstance(incoming, NullType):
        return existing
    if lossless_type := _find_lossless_type(existing, incoming):
        return lossless_type
    if not inferred:
        raise SchemaChangeError(
            f"{name!r} is stored as {existing.simpleString()} but now comes as {incoming.simpleString()}; "
            "converting either way could lose values. Have the file corrected, or reload the feed with a schema hint."
        )
    return (
        DoubleType()
        if {existing, incoming} == {LongType(), DoubleType()}
        else StringType()
    )


def _find_lossless_type(left: DataType, right: DataType) -> DataType | None:
    if isinstance(left, DecimalType) and isinstance(right, DecimalType):
        scale = max(left.scale, right.scale)
        precision = (
            max(left.precision - left.scale, right.precision - right.scale) + scale
        )
        return (
            DecimalType(precision, scale)
            if precision <= _MAX_DECIMAL_PRECISION
            else None
        )
    for type_names in _TYPE_WIDENING_CHAINS:
        if left.simpleString() in type_names and right.simpleString() in type_names:
            return (
                left
                if type_names.index(left.simpleString())
                > type_names.index(right.simpleString())
                else right
            )
    return None


def is_additive_change(existing: DataType, widened: DataType) -> bool:
    """Check whether files written with the existing type can be read with the widened type without a rewrite."""
    if isinstance(existing, StructType) and isinstance(widened, StructType):
        return all(
            is_additive_change(field.dataType, widened[field.name].dataType)
            for field in existing
        )
    if isinstance(existing, ArrayType) and isinstance(widened, ArrayType):
        return is_additive_change(existing.elementType, widened.elementType)
    return existing == widened


def build_string_schema(names: Iterable[str]) -> StructType:
    """Build a schema with one string column per name."""
    return StructType([StructField(name, StringType()) for name in names])


def to_string_schema(schema: StructType) -> StructType:
    """Return the schema with every column typed as string, preserving field metadata."""
    return StructType(
        [
            StructField(field.name, StringType(), metadata=field.metadata)
            for field in schema
        ]
    )

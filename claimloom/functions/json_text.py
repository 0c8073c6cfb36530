"""Strict parsing of JSON string columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from claimloom.functions.values import as_column

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Session settings that give VARIANT keys JSON semantics: case-sensitive, with duplicates allowed.
DUPLICATE_KEY_SETTINGS = {"spark.sql.variant.allowDuplicateKeys": "true"}
CASE_SENSITIVE_KEY_SETTINGS = {
    "spark.sql.caseSensitive": "true",
    **DUPLICATE_KEY_SETTINGS,
}

# Group 1 captures everything up to the next number outside a string; group 2 captures that number.
_NEXT_NUMBER = r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)'
_NUMBER_KEY = "claimloom_number"


def wrap_numbers(text: Column | str) -> Column:
    """Encode each JSON number as a string in a wrapper object, so that parsing preserves its exact digits.

    Returns null if the text does not start like a JSON object.
    """
    return F.when(
        starts_like_json_object(text),
        F.regexp_replace(text, _NEXT_NUMBER, f'$1{{"{_NUMBER_KEY}":"$2"}}'),
    )


def unwrap_numbers(text: Column | str) -> Column:
    """Reverse ``wrap_numbers`` in JSON serialized by Spark."""
    return F.regexp_replace(text, rf'\{{"{_NUMBER_KEY}":"([^"]++)"\}}', "$1")


def read_json(text: Column | str, schema: DataType | str) -> Column:
    """Parse standard JSON. String fields accept any value, keeping objects and arrays as JSON strings."""
    return F.from_json(text, schema, _STRICT_JSON_OPTIONS)


def read_json_object(text: Column | str, schema: StructType) -> Column:
    """Parse like ``read_json``, but return null unless the text is exactly one valid JSON object.

    Spark stops parsing after the first value, so it would accept ``{"a":1} junk`` or two concatenated claims and
    drop the rest. To detect this, the text is wrapped in an array and followed by a sentinel derived from its hash.
    The sentinel is the second element only if the text is one complete value, so one parse both validates and reads.
    """
    text, sentinel_key = as_column(text), "claimloom_seal"
    while sentinel_key in map(str.lower, schema.names):
        sentinel_key += "_"
    sentinel = F.xxhash64(text).cast("string")
    wrapped = F.concat(
        F.lit("["), text, F.lit(f',{{"{sentinel_key}":"'), sentinel, F.lit('"}]')
    )
    parsed = read_json(
        wrapped,
        ArrayType(StructType([*schema, StructField(sentinel_key, StringType())])),
    )

    def extract_if_valid(elements: Column) -> Column:
        record = (
            F.get(elements, 0).dropFields(sentinel_key) if schema.fields else F.struct()
        )
        return F.when(F.get(elements, 1)[sentinel_key] == sentinel, record)

    # The parsed array is used twice; binding it through transform keeps Spark from parsing it twice.
    return F.when(
        starts_like_json_object(text),
        F.get(F.transform(F.array(parsed), extract_if_valid), 0),
    )


def split_json_records(text: Column | str) -> Column:
    """Split a JSON array into one JSON string per element. Any other text becomes a single-element array."""
    text = as_column(text)
    wrapped = F.concat(F.lit('{"entries":'), text, F.lit("}"))
    entries = read_json_object(
        wrapped, StructType([StructField("entries", ArrayType(StringType()))])
    )["entries"]
    json_records = F.transform(entries, lambda entry: F.coalesce(entry, F.lit("null")))
    return F.coalesce(
        F.when(~starts_like_json_object(text), json_records), F.array(text)
    )


def is_json_object(text: Column | str) -> Column:
    """Check whether the text is exactly one valid JSON object."""
    return read_json_object(text, StructType()).isNotNull()


def starts_like_json_object(text: Column | str) -> Column:
    """Check whether the first non-whitespace character is an opening brace."""
    return F.ltrim(text, F.lit(" \t\r\n")).startswith("{")

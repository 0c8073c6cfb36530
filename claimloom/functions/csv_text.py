"""Column expressions for CSV line parsing and type inference.

Spark's CSV reader binds fields by position and silently accepts invalid quoting. These expressions make it possible
to read each file by its own header and to detect malformed lines.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimloom.feeds import CsvDialect
from claimloom.functions.values import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    as_column,
    finite_or_null,
    is_full_match,
    parse_date,
)

_TYPES = ["bigint", "double", "date", "string"]
_BIGINT, _DOUBLE, _DATE, _STRING = range(len(_TYPES))


def parse_csv_fields(line: Column | str, dialect: CsvDialect = CsvDialect()) -> Column:
    """Split a CSV line into an array of unquoted fields, or return null if the quoting is invalid."""
    line = as_column(line)
    separator, quote, escape = map(
        re.escape, (dialect.separator, dialect.quote, dialect.escape)
    )
    escape_seq = quote * 2 if escape == quote else f"{escape}[{quote}{escape}]?+"
    left_pad, right_pad = (
        " *+" * trim for trim in (dialect.trims_leading, dialect.trims_trailing)
    )
    unescaped = f"[^{quote}{escape}]*+"
    unquoted_char = (
        f"[^{quote}{separator}]"
        if len(dialect.separator) == 1
        else f"(?:(?!{separator})[^{quote}])"
    )
    field_re = f"{left_pad}{quote}{unescaped}(?:{escape_seq}{unescaped})*+{quote}{right_pad}|{unquoted_char}*+"
    has_valid_quoting = is_full_match(
        line, f"(?:{field_re})(?:{separator}(?:{field_re}))*+"
    )
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(dialect.separator), line), F.lit(f"{separator}({field_re})")
    )

    def unquote(text: Column) -> Column:
        text = F.ltrim(text) if dialect.trims_leading else text
        text = F.rtrim(text) if dialect.trims_trailing else text
        unquoted = F.regexp_replace(
            F.substring(text, 2, F.length(text) - 2),
            f"{escape}([{quote}{escape}])",
            "$1",
        )
        return F.when(text.startswith(dialect.quote), unquoted).otherwise(text)

    use_fast_path = ~line.contains(dialect.quote) & (not left_pad + right_pad)
    return F.when(use_fast_path, F.split(line, separator)).when(
        has_valid_quoting, F.transform(raw_fields, unquote)
    )


def infer_narrowest_type(text: Column | str) -> Column:
    """Aggregate to the first of 'bigint', 'double', 'date' and 'string' that fits all values; null if all are null."""
    text = as_column(text)
    type_rank = (
        F.when((F.substring(text, 5, 1) == "-") & parse_date(text).isNotNull(), _DATE)
        .when(
            ~text.contains(".")
            & is_full_match(text, INTEGER_PATTERN)
            & text.try_cast("bigint").isNotNull(),
            _BIGINT,
        )
        .when(
            is_full_match(text, DECIMAL_PATTERN)
            & finite_or_null(text.try_cast("double")).isNotNull(),
            _DOUBLE,
        )
        .when(text.isNotNull(), _STRING)
    )
    min_rank = F.min(type_rank)
    max_rank = F.max(type_rank)
    # A mix of bigint and double widens to double. Any other mix falls back to string.
    return F.get(
        F.lit(_TYPES),
        F.when((min_rank != max_rank) & (max_rank != _DOUBLE), _STRING).otherwise(
            max_rank
        ),
    )

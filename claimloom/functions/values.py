"""Date, amount and timestamp parsing that is independent of the session time zone and ANSI mode."""

from __future__ import annotations

import string
from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's casts are too lenient for claims data (they accept '12d' and '2024-1-5'), so strings must match these first.
INTEGER_PATTERN = r"[+-]?[0-9]++"
DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
ISO_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"

SECONDS_PER_DAY = 86_400
NPI_DIGITS = 10


def as_column(value: Column | str) -> Column:
    """Return a Column given either a Column or a column name."""
    return F.col(value) if isinstance(value, str) else value


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the regular expression matches all of ``text``."""
    return text.rlike(rf"\A(?:{pattern})\z")


def is_blank(text: Column | str) -> Column:
    """Check whether the text is empty or contains only spaces."""
    return F.ltrim(text) == ""


def normalize_code(code: Column | str) -> Column:
    """Trim a code and uppercase its ASCII letters, leaving other letters unchanged."""
    code = F.trim(code)
    uppercased = F.translate(code, string.ascii_lowercase, string.ascii_uppercase)
    # The regex check is several times faster than translate, and most codes are already uppercase.
    return F.when(code.rlike("[a-z]"), uppercased).otherwise(code)


def normalize_npi(npi: Column | str) -> Column:
    """Trim a National Provider Identifier (NPI) and restore its leading zeros. Blank values become null."""
    npi = F.nullif(F.trim(npi), F.lit(""))
    return F.lpad(npi, F.greatest(F.length(npi), F.lit(NPI_DIGITS)), "0")


def finite_or_null(number: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    number = as_column(number)
    return F.when(F.abs(number) < float("inf"), number)


def parse_amount(text: Column | str) -> Column:
    """Parse a finite decimal number with optional sign, exponent and surrounding spaces; return null if invalid."""
    text = as_column(text)
    return F.when(
        is_full_match(text, f" *+{DECIMAL_PATTERN} *+"),
        finite_or_null(text.try_cast("double")),
    )


def parse_date(text: Column | str) -> Column:
    """Parse a date in strict ``yyyy-MM-dd`` format; return null if invalid."""
    text = as_column(text)
    return F.when(is_full_match(text, ISO_DATE_PATTERN), text.try_cast("date"))


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def month_start(date: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date, "month")


def calendar_months_between(end_date: Column | str, start_date: Column | str) -> Column:
    """Count calendar months from ``start_date`` to ``end_date``, ignoring the day of the month."""
    return (
        (F.year(end_date) - F.year(start_date)) * 12
        + F.month(end_date)
        - F.month(start_date)
    )


def resolve_utc_time(run_time: datetime | None) -> datetime:
    """Return a timezone-aware run time, defaulting to now and treating naive datetimes as UTC."""
    if run_time is None:
        return datetime.now(timezone.utc)
    return run_time if run_time.tzinfo else run_time.replace(tzinfo=timezone.utc)


def base_name(path: Column | str) -> Column:
    """Extract the file name from a path."""
    return F.substring_index(path, "/", -1)


def source_file_path(metadata: Column | str = "_metadata") -> Column:
    """Return the full, URL-decoded source file path from Spark's file metadata column."""
    path = as_column(metadata)["file_path"]
    return F.when(
        path.contains("%"), F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
    ).otherwise(path)

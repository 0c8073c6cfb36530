"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words are delimited by ASCII whitespace only, since that is all Java's \s matches.
WORD_PATTERN = r"\S+"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def extract_words(text: Column | str, pattern: str = WORD_PATTERN) -> Column:
    """Return the words in ``text`` in order, or an empty array for null."""
    return F.regexp_extract_all(null_to_empty(text), F.lit(pattern), 0)


def count_matches(text: Column | str, pattern: str) -> Column:
    """Count the matches of ``pattern`` in ``text``, returning 0 for null."""
    return F.regexp_count(null_to_empty(text), F.lit(pattern)).cast("long")


def uniform(salt: str, seed: int, key: Column | str) -> Column:
    """Return a pseudorandom number strictly between 0 and 1, hashed from the arguments so retries are deterministic."""
    return (
        F.shiftrightunsigned(F.xxhash64(F.lit(salt), F.lit(seed), key), 12) + 0.5
    ) / float(2**52)


def integer_divide(dividend: Column, divisor: int) -> Column:
    """Perform integer division that stays exact for values beyond double precision."""
    return F.call_function("div", dividend.cast("long"), F.lit(divisor))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda inside ``body`` uses it repeatedly."""
    return F.transform(F.array(value), body)[0]


def chunk_array(items: Column, size: int) -> Column:
    """Split an array into consecutive chunks of up to ``size`` elements. An empty array yields no chunks."""

    def build_chunks(items: Column) -> Column:
        starts = F.filter(
            F.sequence(F.lit(1), F.size(items) + 1, F.lit(size)),
            lambda start: start <= F.size(items),
        )
        return F.transform(starts, lambda start: F.slice(items, start, size))

    return let(items, build_chunks)

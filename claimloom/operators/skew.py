"""Skew-aware joins for data where one key, such as a placeholder id, accounts for a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence
from copy import copy
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

from claimloom.session import (
    materialize,
    materialize_and_measure,
    materialize_by,
    get_shuffle_partitions,
)

# Minimum row count of a hot key, and the expected number of those rows in the sample used to count keys.
HOT_KEY_ROWS = 25_000
_SAMPLED_ROWS = 400
# Tolerance for undercounting a key due to sampling error, equal to four standard errors.
_SAMPLING_MARGIN = 0.2

BROADCAST_BYTES = 32 * 1024 * 1024
# Size of one field in a row, and the per-row overhead in a hash table.
_FIELD_BYTES = 8
_ROW_BYTES = 48


def find_hot_key_hashes(
    rows: DataFrame, keys: Sequence[str], partitions: int | None = None
) -> list[int]:
    """Return the ``xxhash64`` of each hot key in ``rows``. Null is treated like any other key.

    A key is hot if it alone would fill half a partition, so there are at most about two per partition.
    ``partitions`` defaults to the shuffle partition count. The detected keys affect data movement, never results.
    """
    half_partitions = 2 * (partitions or get_shuffle_partitions(rows.sparkSession))
    fraction = min(_SAMPLED_ROWS / HOT_KEY_ROWS, 1.0)
    counts = _sample_key_counts(rows, keys, fraction)
    candidates = counts.filter(
        F.col("count") >= (1 - _SAMPLING_MARGIN) * fraction * HOT_KEY_ROWS
    )
    top_counts = dict(
        candidates.orderBy(F.desc("count")).limit(2 * half_partitions).collect()
    )
    threshold = (1 - _SAMPLING_MARGIN) * top_counts.pop(None, 0) / half_partitions
    return [key_hash for key_hash, count in top_counts.items() if count >= threshold]


def estimate_count_and_hot_keys(
    rows: DataFrame, keys: Sequence[str], hot_key_threshold: int
) -> tuple[int, list[int]]:
    """Return the estimated row count and the ``xxhash64`` of each key with about ``hot_key_threshold`` rows or more."""
    fraction = get_sample_fraction(hot_key_threshold)
    counts = _sample_key_counts(rows, keys, fraction)
    counts_by_hash = dict(
        counts.filter(
            F.isnull("key_hash") | (F.col("count") >= fraction * hot_key_threshold)
        ).collect()
    )
    return round(counts_by_hash.pop(None, 0) / fraction), list(counts_by_hash)


def get_sample_fraction(hot_key_threshold: int) -> float:
    """Return the sampling fraction needed for a representative sample of a key with ``hot_key_threshold`` rows."""
    return min(_SAMPLED_ROWS / hot_key_threshold, 1.0)


def _sample_key_counts(rows: DataFrame, keys: Sequence[str], share: float) -> DataFrame:
    """Sample the rows at fraction ``share`` and count each ``key_hash``. The null hash holds the sample total."""
    return (
        rows.select(F.xxhash64(*keys).alias("key_hash"))
        .sample(share, seed=0)
        .rollup("key_hash")
        .count()
    )


def build_hot_key_predicate(
    rows: DataFrame, keys: Sequence[str], partitions: int | None = None
) -> Column | None:
    """Return a predicate matching the keys from ``find_hot_key_hashes``, or None if there are none."""
    hashes = find_hot_key_hashes(rows, keys, partitions)
    return F.xxhash64(*keys).isin(hashes) if hashes else None


def skew_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Compute ``rows.join(table, keys, how)``, handling skew in ``rows``. ``table`` must have one row per key.

    Rows with hot keys are never shuffled: the few matching table rows are broadcast instead. ``how`` is 'inner',
    'left', 'right' or 'full'; adaptive query execution cannot split the skewed partitions for the last two.
    """
    keys = list(keys)
    is_hot = build_hot_key_predicate(rows, keys)
    if is_hot is None:
        return rows.join(table, keys, how)
    hot_rows = rows.filter(is_hot)
    hot_joined = hot_rows.join(
        F.broadcast(table.filter(is_hot)),
        keys,
        "left" if how in ("left", "full") else "inner",
    )
    cold_joined = rows.filter(~is_hot).join(table, keys, how)
    if how in ("right", "full"):
        # Drop table rows with hot keys: they appear unmatched here but are already matched in ``hot_joined``.
        cold_joined = cold_joined.join(
            F.broadcast(hot_rows.select(keys).distinct()), keys, "anti"
        )
    return cold_joined.unionByName(hot_joined)


def _estimate_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate the in-memory size of a value within a row, in bytes."""
    if isinstance(data_type, (StringType, BinaryType)):
        return 2 * _FIELD_BYTES + F.zeroifnull(F.octet_length(value)).cast("long")
    if isinstance(data_type, StructType):
        return sum(
            (_estimate_bytes(value[field.name], field.dataType) for field in data_type),
            F.lit(2 * _FIELD_BYTES),
        )
    if isinstance(data_type, ArrayType):
        total = F.aggregate(
            value,
            F.lit(0).cast("long"),
            lambda acc, item: acc + _estimate_bytes(item, data_type.elementType),
        )
        return 3 * _FIELD_BYTES + F.coalesce(total, F.lit(0))
    if isinstance(data_type, (MapType, VariantType)):
        return 4 * _estimate_bytes(value.cast("string"), StringType())
    return F.lit(_FIELD_BYTES)


class LookupTable:
    """A lookup table with one row per join key, materialized once along with an estimate of its size.

    Small tables are broadcast in full; for larger ones, only rows with hot keys are broadcast. Additional
    ``aggregates`` over the table are evaluated in the same pass and stored in ``measures``.
    """

    def __init__(
        self, table: DataFrame, keys: Sequence[str], **aggregates: Column
    ) -> None:
        self.keys = list(keys)
        size_bytes = F.sum(
            sum(
                (
                    _estimate_bytes(table[i], field.dataType)
                    for i, field in enumerate(table.schema)
                ),
                _ROW_BYTES,
            )
        )
        self.table, self.measures = materialize_and_measure(
            table, bytes=size_bytes, **aggregates
        )
        self.is_small = (self.measures["bytes"] or 0) <= BROADCAST_BYTES

    def with_column(self, name: str, value: Column) -> LookupTable:
        """Return a copy with an added column, computed once per key instead of once per joined row.

        The column should be small, because the size estimate is not updated.
        """
        lookup = copy(self)
        lookup.table = self.table.withColumn(name, value)
        return lookup

    def onto(self, rows: DataFrame, how: str = "left") -> DataFrame:
        """Join the table onto ``rows``; ``how`` is 'left' or 'inner'."""
        if self.is_small:
            return rows.join(F.broadcast(self.table), self.keys, how)
        return skew_join(rows, self.table, self.keys, how)


class IterativeJoiner:
    """Joins the same rows to successive lookup tables, as in an iterative algorithm.

    Regardless of lookup size, the rows are scanned for hot keys and shuffled at most once.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str]) -> None:
        self.keys = list(keys)
        self.rows = materialize(rows)

    def matched_with(self, lookup: LookupTable) -> DataFrame:
        """Inner join the rows with a lookup table that has the same join keys."""
        if lookup.is_small:
            return lookup.onto(self.rows, "inner")
        cold_joined = self._cold_rows.join(lookup.table, self.keys)
        if self._is_hot is None:
            return cold_joined
        hot_rows = self.rows.filter(self._is_hot)
        hot_table = lookup.table.filter(self._is_hot)
        return cold_joined.unionByName(hot_rows.join(F.broadcast(hot_table), self.keys))

    @cached_property
    def _is_hot(self) -> Column | None:
        return build_hot_key_predicate(self.rows, self.keys)

    @cached_property
    def _cold_rows(self) -> DataFrame:
        return materialize_by(
            self.rows if self._is_hot is None else self.rows.filter(~self._is_hot),
            self.keys,
        )

"""Deduplicate claims to their latest version and upsert them into a table."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.functions.values import base_name
from claimloom.lineage import FILE_NAME, INGESTED_AT
from claimloom.operators.harmonize import CLAIM_COLUMNS, CLAIM_KEY, CLAIM_VALUES
from claimloom.operators.skew import skew_join

# The latest delivery takes precedence. Claim values break ties within a file, so the result is independent of row order.
VERSION_ORDER = [INGESTED_AT, FILE_NAME, *CLAIM_VALUES]


def newest(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the latest row per key, ranked by ``order_by`` and then the remaining columns, with nulls lowest.

    Uses an aggregate rather than a window, so each task shuffles only one row per key, however often the key repeats.
    ``extra_aggs`` are additional aggregates computed over each key's rows.
    """
    latest = df.groupBy(*keys).agg(
        F.max(_build_rank_key(df, keys, order_by)).alias("_newest"), *extra_aggs
    )
    return latest.select(
        *(
            name if name in keys else F.col("_newest")[name].alias(name)
            for name in df.columns
        ),
        *latest.columns[len(keys) + 1 :],
    )


def prune_superseded_rows(
    df: DataFrame, candidates: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return ``candidates``, a small subset of ``df``, plus every row that outranks all candidates for its key.

    For any choice of candidates, ``newest`` selects the same rows from the result as from ``df``. Requires no sort
    or shuffle.
    """
    key = F.struct(*keys)
    rank = _build_rank_key(df, keys, order_by)
    thresholds = F.broadcast(candidates.select(key.alias("_key"), rank.alias("_bar")))
    return df.join(
        thresholds, (key == F.col("_key")) & (rank <= F.col("_bar")), "anti"
    ).union(candidates)


def _build_rank_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> Column:
    return F.struct(
        *order_by, *(name for name in df.columns if name not in (*keys, *order_by))
    )


def select_version_columns(claims: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the columns needed to rank versions: the unified claim columns, ingestion time and base file name."""
    return claims.select(
        *CLAIM_COLUMNS,
        INGESTED_AT,
        base_name(FILE_NAME).alias(FILE_NAME),
        *extra_columns,
    )


def filter_with_claim_id(claims: DataFrame) -> DataFrame:
    """Return claims with a non-null claim id."""
    return claims.filter(F.col("unified_claim_id").isNotNull())


def filter_missing_claim_id(claims: DataFrame) -> DataFrame:
    """Return claims with a null claim id. They are rejected because a merge would reinsert them on every run."""
    return claims.filter(F.col("unified_claim_id").isNull())


def dedupe_claims(claims: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the latest version of each claim that has an id."""
    return newest(
        select_version_columns(filter_with_claim_id(claims)),
        CLAIM_KEY,
        VERSION_ORDER,
        *extra_aggs,
    )


def _pack_values(
    df: DataFrame, keys: Sequence[str], value_columns: Sequence[str], struct_name: str
) -> DataFrame:
    return df.select(*keys, F.struct(*value_columns).alias(struct_name))


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the result of a SQL ``MERGE`` into ``target`` that updates matched rows and inserts the rest.

    Source keys must be unique. Every matched target row takes all of the source row's values, so duplicate keys in
    the target are preserved. Null keys never match, so their rows bypass the join. No rows are deleted.
    """
    value_columns = [name for name in target.columns if name not in keys]
    has_null_key = reduce(or_, map(F.isnull, keys))
    old = _pack_values(target.filter(~has_null_key), keys, value_columns, "old")
    new = _pack_values(source, keys, value_columns, "new")
    merged = skew_join(old, new, keys, "full").select(
        *keys, F.coalesce("new", "old").alias("row")
    )
    return target.filter(has_null_key).unionByName(merged.select(*keys, "row.*"))


def classify_merge_changes(silver: DataFrame, source: DataFrame) -> DataFrame:
    """Classify each row that merging ``source`` into Silver would touch as 'insert', 'update' or 'unchanged'."""
    old, new = F.col("old"), F.col("new")
    change_type = (
        F.when(old.isNull(), "insert").when(old == new, "unchanged").otherwise("update")
    )
    existing = _pack_values(silver, CLAIM_KEY, CLAIM_VALUES, "old")
    incoming = _pack_values(source, CLAIM_KEY, CLAIM_VALUES, "new")
    return skew_join(existing, incoming, CLAIM_KEY, "right").select(
        *CLAIM_KEY,
        change_type.alias("change_type"),
        *(
            F.col(side)[name].alias(f"{side}_{name}")
            for name in CLAIM_VALUES
            for side in ("old", "new")
        ),
    )

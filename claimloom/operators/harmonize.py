"""Map each feed's source schema to the unified Silver claim schema."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimloom.feeds import ClaimFields, Feed
from claimloom.functions.nested import (
    extract_amount,
    conform_columns,
    extract_date,
    extract_text,
)
from claimloom.functions.schemas import widen_schema
from claimloom.functions.values import resolve_utc_time, to_utc_date
from claimloom.lineage import INGESTED_AT, LINEAGE

CLAIM_KEY = ["unified_claim_id", "source_system"]
CLAIM_VALUES = ["patient_id", "service_date", "total_amount"]
CLAIM_COLUMNS = ["unified_claim_id", *CLAIM_VALUES, "source_system"]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching them by name."""
    return reduce(DataFrame.unionByName, dfs)


def union_with_schema_drift(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames whose schemas differ.

    Missing columns are filled with null. Conflicting types are widened, to string if necessary, whereas Spark's
    built-in union would cast strings to numbers and fail on the first unparseable value.
    """
    dfs = list(dfs)
    schema = reduce(
        lambda acc, df: widen_schema(acc, df.schema, inferred=True), dfs, StructType()
    )
    return union_all(df.select(conform_columns(df.schema, schema)) for df in dfs)


def harmonize_claims(
    bronze: DataFrame, fields: ClaimFields, *extra_cols: Column
) -> DataFrame:
    """Map each Bronze row to the unified claim schema, including lineage columns and any ``extra_cols``.

    Unparseable dates and amounts become null. IDs are never normalized.
    """
    service_date = (
        extract_date(bronze, fields.service_date)
        if fields.service_date
        else to_utc_date(INGESTED_AT)
    )
    return bronze.select(
        extract_text(bronze, fields.claim_id).alias("unified_claim_id"),
        extract_text(bronze, fields.patient_id).alias("patient_id"),
        service_date.alias("service_date"),
        extract_amount(bronze, fields.amount).alias("total_amount"),
        F.lit(fields.source_system).alias("source_system"),
        *LINEAGE,
        *extra_cols,
    )


def unify_claims(bronze_by_feed: Mapping[Feed, DataFrame]) -> DataFrame:
    """Harmonize and union the claims from all feeds without deduplicating."""
    return union_all(
        harmonize_claims(df, feed.claims) for feed, df in bronze_by_feed.items()
    )


def with_processed_at(
    df: DataFrame, layer: str, run_timestamp: datetime | None = None
) -> DataFrame:
    """Add a ``_<layer>_processed_at`` column set to the run timestamp."""
    return df.withColumn(
        f"_{layer}_processed_at", F.lit(resolve_utc_time(run_timestamp))
    )

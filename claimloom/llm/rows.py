"""Helpers for processing a narrow projection of a DataFrame and joining the results back to the full rows.

The caller's columns are packed into a single struct during joins to avoid name collisions with internal columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.operators.graphs import connected_components
from claimloom.operators.skew import LookupTable


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def document_key(*columns: str) -> Column:
    """Build a non-null join key from ``doc_id`` and a hash of ``columns``, shared only by rows equal in all of them."""
    cols = [quoted_col(name) for name in columns]
    content_hash = F.xxhash64(
        *(part for col in cols for part in (col.isNull(), col.cast("string")))
    )
    return F.struct(F.col("doc_id"), content_hash.alias("content"))


def pack_rows(df: DataFrame, key: Column, *derived_cols: Column) -> DataFrame:
    """Pack all columns into a ``row`` struct, alongside the ``key`` and any ``derived_cols``."""
    return df.select(key.alias("key"), F.struct("*").alias("row"), *derived_cols)


def unpack_rows(df: DataFrame, extra_cols: Sequence[str] = ()) -> DataFrame:
    """Expand the ``row`` struct into columns and append ``extra_cols``, which replace fields of the same name."""
    field_names = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in extra_cols
    ]
    return df.select(
        *(F.col("row")[name].alias(name) for name in field_names), *extra_cols
    )


def join_annotations(
    df: DataFrame, key: Column, annotations_df: DataFrame
) -> DataFrame:
    """Add the columns of ``annotations_df``, which must have exactly one row for each ``key`` in ``df``."""
    joined = LookupTable(annotations_df, ["key"]).onto(pack_rows(df, key), "inner")
    return unpack_rows(
        joined, [name for name in annotations_df.columns if name != "key"]
    )


def exclude_keys(df: DataFrame, key: Column, rejected: DataFrame) -> DataFrame:
    """Anti-join ``df`` with ``rejected`` on ``key``. The keys in ``rejected`` are expected to be distinct."""
    rejected_lookup = LookupTable(
        rejected.select("key", F.lit(True).alias("rejected")), ["key"]
    )
    return unpack_rows(
        rejected_lookup.onto(pack_rows(df, key)).filter(F.col("rejected").isNull())
    )


def merge_groups(members: DataFrame, edges: DataFrame) -> DataFrame:
    """Relabel each member's ``group`` so that groups connected by ``edges`` (a, b) share one id."""
    components = LookupTable(
        connected_components(edges).toDF("group", "merged"), ["group"]
    )
    return (
        components.onto(members)
        .withColumn("group", F.coalesce("merged", "group"))
        .drop("merged")
    )

"""Reconcile row counts and amounts across layers, and detect restatements, feed conflicts and double billing."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.functions.money import (
    HALF_CENT,
    money_difference,
    money_sum,
    money_total,
)
from claimloom.operators.harmonize import CLAIM_KEY, union_all
from claimloom.operators.merge import (
    VERSION_ORDER,
    select_version_columns,
    newest,
    filter_with_claim_id,
)
from claimloom.operators.summaries import (
    DAILY_KEY,
    build_daily_financial_summary,
    build_daily_aggregates,
)


def reconcile_layers(claims: DataFrame) -> DataFrame:
    """Split each source's Bronze row count and amount into rejected, superseded and Silver, alongside Gold totals."""
    per_key = newest(
        select_version_columns(claims),
        CLAIM_KEY,
        VERSION_ORDER,
        F.count("*").alias("rows"),
        money_total("total_amount").alias("amount"),
    )
    has_claim_id = F.isnotnull("unified_claim_id")
    row_count = F.col("rows")
    amount = F.col("amount")
    categories = {
        "bronze": (row_count, amount),
        "rejected": (
            F.when(has_claim_id, 0).otherwise(row_count),
            F.when(~has_claim_id, amount),
        ),
        "superseded": (
            F.when(has_claim_id, row_count - 1).otherwise(0),
            F.when(
                has_claim_id, money_difference(amount, F.zeroifnull("total_amount"))
            ),
        ),
        "silver": (has_claim_id.cast("int"), F.col("total_amount")),
    }
    # Compute the Gold aggregates on the latest versions in the same pass, so Bronze is shuffled only once.
    daily = (
        per_key.withColumn("total_amount", F.when(has_claim_id, F.col("total_amount")))
        .groupBy(DAILY_KEY)
        .agg(
            *(
                F.sum(count_expr).alias(f"{category}_rows")
                for category, (count_expr, _) in categories.items()
            ),
            *(
                money_sum(amount_expr).alias(f"{category}_amount")
                for category, (_, amount_expr) in categories.items()
            ),
            *build_daily_aggregates(),
        )
    )
    return daily.groupBy("source_system").agg(
        *(
            F.sum(f"{category}_rows").alias(f"{category}_rows")
            for category in categories
        ),
        F.sum("total_claim_count").alias("gold_claim_count"),
        *(
            money_total(f"{category}_amount").alias(f"{category}_amount")
            for category in categories
        ),
        money_total("total_revenue").alias("gold_revenue"),
    )


def find_revenue_restatements(before: DataFrame, after: DataFrame) -> DataFrame:
    """Find previously reported days whose claim count or revenue differs between two Silver snapshots."""
    summaries = union_all(
        build_daily_financial_summary(silver).withColumn("state", F.lit(snapshot))
        for snapshot, silver in (("old", before), ("new", after))
    )

    def get_snapshot_value(snapshot: str, name: str) -> Column:
        return F.when(F.col("state") == snapshot, F.col(name))

    daily = summaries.groupBy(DAILY_KEY).agg(
        F.sum(get_snapshot_value("old", "total_claim_count")).alias("old_claim_count"),
        F.zeroifnull(F.sum(get_snapshot_value("new", "total_claim_count"))).alias(
            "new_claim_count"
        ),
        money_total(get_snapshot_value("old", "total_revenue")).alias("old_revenue"),
        money_total(get_snapshot_value("new", "total_revenue")).alias("new_revenue"),
    )
    is_restated = (F.col("old_claim_count") != F.col("new_claim_count")) | (
        F.abs("revenue_change") > HALF_CENT
    )
    return daily.withColumn(
        "revenue_change", money_difference("new_revenue", "old_revenue")
    ).filter(F.isnotnull("old_claim_count") & is_restated)


def find_format_conflicts(claims: Mapping[str, DataFrame]) -> DataFrame:
    """Compare two named datasets from one source and return the shared claims whose latest versions differ."""
    left, right = claims
    combined = union_all(
        select_version_columns(filter_with_claim_id(df)).withColumn("side", F.lit(side))
        for side, df in claims.items()
    )
    latest = combined.groupBy(F.col("unified_claim_id").alias("claim_id")).agg(
        *(
            F.max(F.when(F.col("side") == side, F.struct(*VERSION_ORDER))).alias(side)
            for side in claims
        )
    )
    suffixes = {
        "patient_id": "patient_id",
        "service_date": "date",
        "total_amount": "amount",
    }
    values = {
        side: F.struct(*(F.col(side)[name].alias(name) for name in suffixes))
        for side in claims
    }
    return latest.filter(
        F.isnotnull(left) & F.isnotnull(right) & (values[left] != values[right])
    ).select(
        "claim_id",
        *(
            F.col(side)[name].alias(f"{side}_{suffix}")
            for name, suffix in suffixes.items()
            for side in claims
        ),
    )


def find_double_billing(silver: DataFrame) -> DataFrame:
    """Find groups of claims with the same source, patient, service date and amount, and compute the excess billed."""
    charges = silver.dropna(subset=["patient_id", "service_date"]).filter(
        F.col("total_amount") > 0
    )
    group_keys = ["source_system", "patient_id", "service_date", "total_amount"]
    # This is a sort-based aggregate, which is fastest with the highest-cardinality key first.
    groups = charges.groupBy(group_keys[::-1]).agg(
        F.count("*").alias("claim_count"),
        F.min("unified_claim_id").alias("first_claim_id"),
        F.max("unified_claim_id").alias("last_claim_id"),
    )
    excess = F.col("total_amount") * (F.col("claim_count") - 1)
    return groups.filter(F.col("claim_count") > 1).select(
        *group_keys,
        "claim_count",
        "first_claim_id",
        "last_claim_id",
        excess.alias("excess_amount"),
    )

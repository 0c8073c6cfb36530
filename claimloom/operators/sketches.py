"""Approximate aggregations using mergeable sketches. The data is scanned once and only the sketches are shuffled."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimloom.functions.values import finite_or_null, month_start

# 2**14 registers give a standard error of 0.8%.
HLL_REGISTER_BITS = 14
# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 4_000
# Each task emits one sketch per group, so cap the number of scan tasks regardless of table size.
SKETCH_TASKS = 8_192
# Partial sketches are first merged into this many buckets, so no single task receives them all.
MERGE_BUCKETS = 256


def estimate_frequent_values(
    df: DataFrame, group_key: str, value_column: str, tracked: int
) -> DataFrame:
    """Return each group's most frequent non-null values with their ``approx_count`` and the group's ``row_count``.

    Counts are never underestimated, and are overestimated by less than ``3 * row_count / tracked``.
    """
    partial_sketches = df.groupBy(
        group_key, (F.spark_partition_id() % MERGE_BUCKETS).alias("lane")
    ).agg(
        F.call_function(
            "approx_top_k_accumulate", F.col(value_column), F.lit(tracked)
        ).alias("sketch"),
        F.count("*").alias("row_count"),
    )
    merged = partial_sketches.groupBy(group_key).agg(
        F.call_function("approx_top_k_combine", F.col("sketch"), F.lit(tracked)).alias(
            "sketch"
        ),
        F.sum("row_count").alias("row_count"),
    )
    estimates = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(tracked)
    )
    return merged.select(
        group_key, "row_count", F.inline(estimates).alias(value_column, "approx_count")
    ).dropna(subset=value_column)


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], one_in_n: int = 1000
) -> DataFrame:
    """Find values in each string column with a frequency of at least ``1 / one_in_n``, such as placeholder ids.

    There are no false negatives, and values at or below half the threshold are never reported.
    """
    unpivoted = df.unpivot([], list(columns), "column_name", "id_value")
    estimates = estimate_frequent_values(
        unpivoted, "column_name", "id_value", tracked=10 * one_in_n
    )
    return estimates.filter(
        F.col("approx_count") * one_in_n >= F.col("row_count")
    ).drop("row_count")


def estimate_active_patients(silver: DataFrame, window_days: int = 30) -> DataFrame:
    """Estimate distinct patients per source for each service date and for the ``window_days`` ending on it."""
    # Hash the ids first because the sketch ignores empty strings.
    daily = (
        silver.dropna(subset=["patient_id", "service_date"])
        .coalesce(SKETCH_TASKS)
        .groupBy("source_system", "service_date")
        .agg(
            F.hll_sketch_agg(F.xxhash64("patient_id"), HLL_REGISTER_BITS).alias(
                "patients"
            )
        )
    )
    trailing_window = (
        Window.partitionBy("source_system")
        .orderBy(F.unix_date("service_date"))
        .rangeBetween(1 - window_days, 0)
    )
    return daily.select(
        "source_system",
        "service_date",
        F.hll_sketch_estimate("patients").alias("patients_1d"),
        F.hll_sketch_estimate(F.hll_union_agg("patients").over(trailing_window)).alias(
            f"patients_{window_days}d"
        ),
    )


def estimate_amount_quantiles(
    silver: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Count finite amounts and estimate their percentiles per source and service month."""
    amounts = silver.select(
        "source_system",
        month_start("service_date").alias("service_month"),
        finite_or_null("total_amount").alias("amount"),
    ).filter(F.col("amount").isNotNull())
    summary = (
        amounts.coalesce(SKETCH_TASKS)
        .groupBy("source_system", "service_month")
        .agg(
            F.count("*").alias("amount_count"),
            F.percentile_approx(
                "amount",
                [percentile / 100 for percentile in percentiles],
                QUANTILE_ACCURACY,
            ).alias("quantiles"),
        )
    )
    percentile_columns = {
        f"p{percentile}": F.col("quantiles")[i]
        for i, percentile in enumerate(percentiles)
    }
    return summary.withColumns(percentile_columns).drop("quantiles")

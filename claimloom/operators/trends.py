"""Revenue rollups and trends for dashboards."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimloom.functions.money import money_difference, money_sum, money_total
from claimloom.functions.values import month_start

_ROLLUP_KEYS = ["service_month", "source_system"]
# Grouping columns for each level, ordered by the grouping id of a cube over _ROLLUP_KEYS.
ROLLUP_LEVELS = {
    "month_source": _ROLLUP_KEYS,
    "month": ["service_month"],
    "source": ["source_system"],
    "all": [],
}


def build_revenue_rollup(silver: DataFrame) -> DataFrame:
    """Aggregate claims, distinct patients and revenue by month and source, with subtotals and a grand total.

    Distinct counts are not additive, so each patient is counted only in their first row of each group at each level.
    The cube then sums a few pre-aggregated rows instead of replicating every patient once per level.
    """
    per_patient = (
        silver.withColumn("service_month", month_start("service_date"))
        .groupBy("patient_id", *_ROLLUP_KEYS)
        .agg(
            F.count("unified_claim_id").alias("claims"),
            money_sum("total_amount").alias("revenue"),
        )
    )
    # Each patient has at most one row per month and source, and all windows reuse a single shuffle by patient.
    flagged = per_patient.repartition("patient_id").withColumns(
        {level: _is_first_patient_row(keys) for level, keys in ROLLUP_LEVELS.items()}
    )
    base_totals = flagged.groupBy(_ROLLUP_KEYS).agg(
        F.sum("claims").alias("claims"),
        money_sum("revenue").alias("revenue"),
        *(F.count_if(level).alias(level) for level in ROLLUP_LEVELS),
    )
    # A cube over empty input returns no rows, so add an all-null row to guarantee a grand total.
    base_totals = base_totals.unionByName(
        silver.sparkSession.range(1, numPartitions=1).drop("id"),
        allowMissingColumns=True,
    )
    grouping_id = F.grouping_id().cast("int")
    cubed = base_totals.cube(*_ROLLUP_KEYS).agg(
        F.get(F.lit(list(ROLLUP_LEVELS)), grouping_id).alias("rollup_level"),
        F.sum("claims").alias("claim_count"),
        F.get(F.array(*map(F.sum, ROLLUP_LEVELS)), grouping_id).alias("patient_count"),
        money_sum("revenue").alias("total_revenue"),
    )
    return (
        cubed.filter(F.isnotnull("claim_count") | (F.col("rollup_level") == "all"))
        .fillna(0, ["claim_count", "patient_count"])
        .select(
            "rollup_level",
            *_ROLLUP_KEYS,
            "claim_count",
            "patient_count",
            "total_revenue",
        )
    )


def _is_first_patient_row(keys: list[str]) -> Column:
    """Return whether a row is the first for its patient within the group defined by ``keys``."""
    if keys == _ROLLUP_KEYS:
        return F.isnotnull("patient_id")
    patient_window = Window.partitionBy("patient_id", *keys).orderBy(
        *(name for name in _ROLLUP_KEYS if name not in keys)
    )
    return F.isnotnull("patient_id") & (F.row_number().over(patient_window) == 1)


def compute_daily_revenue(silver: DataFrame) -> DataFrame:
    """Compute ``revenue`` per source and service date. Days without claims are omitted."""
    dated_claims = silver.filter(F.isnotnull("service_date"))
    return dated_claims.groupBy("source_system", "service_date").agg(
        money_total("total_amount").alias("revenue")
    )


def compute_rolling_revenue(silver: DataFrame) -> DataFrame:
    """Compute daily revenue with its rolling 7-day total, month-to-date total and change from seven days earlier."""
    daily_window = Window.partitionBy("source_system").orderBy(
        F.unix_date("service_date")
    )
    month_window = Window.partitionBy(
        "source_system", month_start("service_date")
    ).orderBy("service_date")
    trends = compute_daily_revenue(silver).withColumns(
        {
            "revenue_7d": money_total("revenue", over=daily_window.rangeBetween(-6, 0)),
            "month_to_date": money_total("revenue", over=month_window),
            "week_before": money_total(
                "revenue", over=daily_window.rangeBetween(-7, -7)
            ),
        }
    )
    return trends.withColumn(
        "week_change", money_difference("revenue", "week_before")
    ).drop("week_before")

"""Claim version history and reporting lag."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimloom.functions.money import money_total
from claimloom.functions.values import month_start, calendar_months_between, to_utc_date
from claimloom.lineage import FILE_NAME, INGESTED_AT
from claimloom.operators.harmonize import CLAIM_KEY, CLAIM_VALUES
from claimloom.operators.merge import (
    select_version_columns,
    dedupe_claims,
    newest,
    filter_with_claim_id,
)
from claimloom.operators.ordering import with_position, with_previous


def build_claim_history(claims: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each claim. Redelivering unchanged values does not create a new version.

    Each claim is first deduplicated to one row per ingestion time. Those rows are then ordered with a distributed
    sort, so even a hot key such as a placeholder ID is spread across tasks.
    """
    claims = select_version_columns(filter_with_claim_id(claims))
    deliveries = newest(
        claims, [*CLAIM_KEY, INGESTED_AT], [FILE_NAME, *CLAIM_VALUES]
    ).select(
        *CLAIM_KEY,
        F.struct(*CLAIM_VALUES).alias("values"),
        F.col(INGESTED_AT).alias("valid_from"),
    )
    lagged = with_previous(deliveries, CLAIM_KEY, ["valid_from"], "values")
    versions = lagged.filter(~F.col("values").eqNullSafe(F.col("previous"))).drop(
        "previous"
    )
    ranked_versions = with_position(
        versions, CLAIM_KEY, [F.desc("valid_from")], previous_of="valid_from"
    )
    version_no = (
        (F.col("group_size") - F.col("position") + 1).cast("int").alias("version_no")
    )
    return ranked_versions.select(
        *CLAIM_KEY,
        version_no,
        "values.*",
        "valid_from",
        F.col("previous").alias("valid_to"),
    )


def get_claims_with_received_date(claims: DataFrame) -> DataFrame:
    """Return current claims that have a service date, adding ``received_on``, the UTC date of first ingestion."""
    current_claims = dedupe_claims(
        claims, to_utc_date(F.min(INGESTED_AT)).alias("received_on")
    )
    return current_claims.filter(F.isnotnull("service_date"))


def build_claim_lag_triangle(claims: DataFrame) -> DataFrame:
    """Aggregate claim counts and amounts by service month and reporting lag, with the cumulative share received."""
    lag_totals = (
        get_claims_with_received_date(claims)
        .groupBy(
            "source_system",
            month_start("service_date").alias("service_month"),
            calendar_months_between("received_on", "service_date").alias("lag_months"),
        )
        .agg(
            F.count("*").alias("claim_count"),
            money_total("total_amount").alias("total_amount"),
        )
    )
    month_window = Window.partitionBy("source_system", "service_month")
    cumulative_count = F.sum("claim_count").over(month_window.orderBy("lag_months"))
    return lag_totals.withColumn(
        "received_share", cumulative_count / F.sum("claim_count").over(month_window)
    )

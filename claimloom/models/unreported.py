"""Estimate incurred but not reported (IBNR) revenue: care already provided whose claims have not arrived yet.

Revenue is aggregated by service month ``age`` and reporting lag in months (``delay``), and modelled as a monthly
level times the expected amount at that lag. Only cells fully covered by the deliveries are used for fitting, so months
before the first delivery inform the long lags without biasing the short ones. A recent month's level is weighted
towards the average month until enough of its claims have arrived (the Benktander method).
"""

from __future__ import annotations

import calendar
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimloom.functions.money import money_total
from claimloom.functions.values import month_start, calendar_months_between, to_utc_date
from claimloom.lineage import INGESTED_AT
from claimloom.operators.history import get_claims_with_received_date
from claimloom.session import materialize

FIT_ITERATIONS = 3
# Sentinel that senders use for an unknown service date. It must not be treated as a century-long reporting lag.
PLACEHOLDER_DATE = date(1900, 1, 1)


@dataclass(frozen=True)
class _DeliveryDateRange:
    """The first and last delivery dates."""

    first_day: date
    last_day: date

    def whole_months_ago(self, day: Column) -> Column:
        end_exclusive = self.last_day + timedelta(days=1)
        return calendar_months_between(F.lit(end_exclusive), day) - (
            F.day(day) >= end_exclusive.day
        ).cast("int")

    @property
    def whole_months(self) -> Column:
        return self.whole_months_ago(F.lit(self.first_day - timedelta(days=1)))

    @property
    def share_of_month_ahead(self) -> float:
        return (
            1
            - self.last_day.day
            / calendar.monthrange(self.last_day.year, self.last_day.month)[1]
        )


def unreported_revenue(claims: DataFrame, horizon_months: int = 12) -> DataFrame:
    """Return reported and estimated unreported revenue per source for the last ``horizon_months`` service months.

    The horizon only limits the months returned; lags of any length are fitted and included in the estimate.

    The estimate is as of the last delivery, and is null until deliveries span a whole month. ``fully_covered`` is
    false for months whose early claims came before the first delivery and so are missing from ``reported_revenue``.
    """
    date_bounds = claims.agg(
        to_utc_date(F.min(INGESTED_AT)), to_utc_date(F.max(INGESTED_AT))
    ).first()
    date_range = _DeliveryDateRange(*(day or date.today() for day in date_bounds))
    grid = _fit_lag_model(
        _build_lag_grid(claims, date_range, horizon_months), date_range
    )

    age = F.col("age")
    # Exclude the share of the current month's revenue that is for future service dates and so not yet incurred.
    unreported_weight = (F.col("delay") > age).cast("int") - F.when(
        age == 0, date_range.share_of_month_ahead
    ).otherwise(0)
    monthly_totals = (
        grid.filter(age < horizon_months)
        .groupBy("source_system", "age")
        .agg(
            F.sum("claims").alias("reported_claims"),
            money_total("amount").alias("reported_revenue"),
            F.sum(F.col("level") * F.col("usual") * unreported_weight).alias("to_come"),
        )
    )
    unreported = F.when(F.col("to_come") < 0, 0.0).otherwise(F.col("to_come"))
    return monthly_totals.select(
        "source_system",
        F.add_months(month_start(F.lit(date_range.last_day)), -age).alias(
            "service_month"
        ),
        (age < date_range.whole_months).alias("fully_covered"),
        "reported_claims",
        "reported_revenue",
        unreported.alias("unreported_revenue"),
        (F.col("reported_revenue") + unreported).alias("estimated_revenue"),
    )


def _build_lag_grid(
    claims: DataFrame, date_range: _DeliveryDateRange, horizon_months: int
) -> DataFrame:
    """Build a zero-filled grid of claim counts and amounts by source, observed lag and age. It covers ages within the
    horizon and ages at which one of those lags could have been observed. The row count is bounded by the calendar.
    """
    lag = F.greatest(
        F.col("age") - date_range.whole_months_ago(F.col("received_on")), F.lit(0)
    )
    lag_totals = materialize(
        get_claims_with_received_date(claims)
        .filter(
            F.col("service_date").between(
                PLACEHOLDER_DATE + timedelta(days=1), date_range.last_day
            )
        )
        .withColumn(
            "age", calendar_months_between(F.lit(date_range.last_day), "service_date")
        )
        .groupBy("source_system", "age", lag.alias("delay"))
        .agg(F.count("*").alias("claims"), money_total("total_amount").alias("amount"))
    )
    lags = lag_totals.select("source_system", "delay").union(
        claims.select("source_system", F.lit(0)).distinct()
    )
    observable_ages = F.flatten(
        F.transform(
            "delays",
            lambda months: F.sequence(months, months + date_range.whole_months),
        )
    )
    return (
        lags.groupBy("source_system")
        .agg(F.collect_set("delay").alias("delays"))
        .withColumn(
            "age",
            F.explode(
                F.array_union(
                    F.sequence(F.lit(0), F.lit(horizon_months)), observable_ages
                )
            ),
        )
        .select("source_system", "age", F.explode("delays").alias("delay"))
        .join(lag_totals, ["source_system", "age", "delay"], "left")
        .fillna(0, ["claims", "amount"])
    )


def _fit_lag_model(grid: DataFrame, date_range: _DeliveryDateRange) -> DataFrame:
    """Add each lag's expected amount (``usual``) and each month's ``level``, fitted by alternating updates."""
    age = F.col("age")
    lag = F.col("delay")
    amount = F.col("amount")
    is_observed = (lag <= age) & (lag > age - date_range.whole_months)
    lag_window = Window.partitionBy("source_system", "delay")
    month_window = Window.partitionBy("source_system", "age")
    observed_amount, observed_levels = (
        F.sum(F.when(is_observed, value)).over(lag_window)
        for value in (amount, F.col("level"))
    )
    projected_month_total = F.sum(
        F.when(is_observed, amount).otherwise(F.col("usual"))
    ).over(month_window)
    baseline_month_total = F.sum("usual").over(month_window)

    # Repartition by source so that all the windows share one shuffle.
    grid = grid.repartition("source_system").withColumn("level", F.lit(1.0))
    for _ in range(FIT_ITERATIONS):
        grid = grid.withColumn("usual", F.try_divide(observed_amount, observed_levels))
        grid = grid.withColumn(
            "level", F.try_divide(projected_month_total, baseline_month_total)
        )
    return grid

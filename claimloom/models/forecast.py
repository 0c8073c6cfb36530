"""Forecast daily revenue from a linear trend and day-of-week seasonality."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimloom.operators.trends import compute_daily_revenue

# Separating trend from seasonality requires at least two observations of each weekday.
MIN_HISTORY_DAYS = 14


def forecast_revenue(silver: DataFrame, days_ahead: int = 28) -> DataFrame:
    """Forecast each source's daily revenue for the ``days_ahead`` days after its last service date.

    Days without claims count as 0. The model has one intercept per weekday and a shared slope, fitted by closed-form
    least squares: the slope is pooled within weekdays, and each weekday's line passes through that weekday's means.
    """
    source_window = Window.partitionBy("source_system")
    fill_end_date = F.coalesce(
        F.date_sub(
            F.lead("service_date").over(source_window.orderBy("service_date")), 1
        ),
        "service_date",
    )
    calendar = (
        compute_daily_revenue(silver)
        .withColumn("until", fill_end_date)
        .withColumn("day", F.explode(F.sequence("service_date", "until")))
    )
    x = F.unix_date("day")
    y = F.when(F.col("day") == F.col("service_date"), F.col("revenue")).otherwise(0.0)
    weekday_stats = calendar.groupBy(
        "source_system", F.weekday("day").alias("weekday")
    ).agg(
        F.count("*").alias("days"),
        F.max("day").alias("last_day"),
        F.avg(x).alias("mean_x"),
        F.avg(y).alias("mean_y"),
        F.regr_sxx(y, x).alias("sxx"),
        F.regr_sxy(y, x).alias("sxy"),
    )
    trend_lines = weekday_stats.withColumns(
        {
            "days": F.sum("days").over(source_window),
            "last_day": F.max("last_day").over(source_window),
            "slope": F.try_divide(
                F.sum("sxy").over(source_window), F.sum("sxx").over(source_window)
            ),
        }
    ).filter(F.col("days") >= MIN_HISTORY_DAYS)
    forecast_dates = F.sequence(
        F.date_add("last_day", 1), F.date_add("last_day", days_ahead)
    )
    prediction = F.col("mean_y") + F.col("slope") * (
        F.unix_date("forecast_date") - F.col("mean_x")
    )
    return (
        trend_lines.withColumn("forecast_date", F.explode(forecast_dates))
        .filter(F.weekday("forecast_date") == F.col("weekday"))
        .select("source_system", "forecast_date", prediction.alias("forecast_revenue"))
    )

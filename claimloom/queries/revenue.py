"""Revenue queries: rollups, trends, quantiles, forecasts and unreported revenue estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimloom.feeds import CLINIC_FEEDS, HOSPITAL_FEED
from claimloom.models import forecast, unreported
from claimloom.operators import sketches, trends
from claimloom.queries import sql_parts as sql
from claimloom.queries.silver import delivered_claims
from claimloom.sources.extracts import read_silver

_DAILY_REVENUE = f"""daily AS (
    SELECT source_system, service_date, {sql.money_sum_or_zero("total_amount")} AS revenue
    FROM stored_claims WHERE service_date IS NOT NULL GROUP BY source_system, service_date
)"""


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by month and source, with subtotals and a grand total."""
    return trends.build_revenue_rollup(read_silver(spark, data_dir))


REVENUE_ROLLUP_SQL = f"""
SELECT ['month_source', 'month', 'source', 'all'][grouping(service_month, source_system) + 1] AS rollup_level,
       service_month, source_system, count(unified_claim_id) AS claim_count,
       count(DISTINCT patient_id) AS patient_count, {sql.money_sum("total_amount")} AS total_revenue
FROM (SELECT *, CAST(date_trunc('month', service_date) AS DATE) AS service_month FROM stored_claims)
GROUP BY CUBE (service_month, source_system)
"""


def rolling_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue with a rolling 7-day total, month-to-date total and week-over-week change."""
    return trends.compute_rolling_revenue(read_silver(spark, data_dir))


ROLLING_REVENUE_SQL = f"""
WITH {_DAILY_REVENUE}
SELECT d.source_system, d.service_date, d.revenue,
       {sql.money_sum_or_zero("e.revenue", "FILTER (d.service_date - e.service_date < 7)")} AS revenue_7d,
       {sql.money_sum_or_zero("e.revenue", "FILTER (e.service_date >= date_trunc('month', d.service_date))")}
           AS month_to_date,
       {sql.money_sum_or_zero("CASE d.service_date - e.service_date WHEN 0 THEN e.revenue WHEN 7 THEN -e.revenue END")}
           AS week_change
FROM daily AS d
JOIN daily AS e ON e.source_system = d.source_system AND d.service_date - e.service_date BETWEEN 0 AND 31
GROUP BY d.source_system, d.service_date, d.revenue
"""


def revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily revenue per source for the next four weeks using a linear trend and day-of-week seasonality."""
    return forecast.forecast_revenue(read_silver(spark, data_dir))


REVENUE_FORECAST_SQL = f"""
WITH {_DAILY_REVENUE},
spans AS (
    SELECT source_system, max(service_date) AS last_day, max(service_date) - min(service_date) AS reach
    FROM daily GROUP BY source_system HAVING reach >= 13
),
days AS (SELECT source_system, x, last_day + CAST(x AS INTEGER) AS service_date FROM spans, range(-reach, 29) AS r (x)),
weekdays AS (
    SELECT source_system, dayofweek(service_date) AS weekday, avg(x) AS mean_x, avg(coalesce(revenue, 0)) AS mean_y,
           covar_pop(coalesce(revenue, 0), x) * count(*) AS sxy, var_pop(x) * count(*) AS sxx
    FROM days LEFT JOIN daily USING (source_system, service_date) WHERE x <= 0 GROUP BY 1, 2
),
slopes AS (SELECT source_system, sum(sxy) / sum(sxx) AS slope FROM weekdays GROUP BY source_system)
SELECT source_system, service_date AS forecast_date, mean_y + slope * (x - mean_x) AS forecast_revenue
FROM days JOIN weekdays USING (source_system) JOIN slopes USING (source_system)
WHERE x > 0 AND weekday = dayofweek(service_date)
"""


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of claim amounts per source and month."""
    return sketches.estimate_amount_quantiles(read_silver(spark, data_dir))


def unreported_revenue_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate incurred but not reported (IBNR) clinic and hospital revenue per source and recent month."""
    return unreported.unreported_revenue(
        delivered_claims(spark, data_dir, [*CLINIC_FEEDS, HOSPITAL_FEED])
    )

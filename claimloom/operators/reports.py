"""Format the Gold summaries as user-facing reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.functions.money import money_text

# printf-style templates for the daily alert. Recipients' mail rules depend on the exact wording and markup.
SUBJECT_FORMAT = "Automated Alert: Gold Layer Financial Summary (%s)"
BODY_FORMAT = (
    "<html><body><h2>Daily Claims Financial Summary</h2><p><strong>Date:</strong> %s</p>"
    '<table border="1" cellpadding="5">'
    "<tr><th>Source System</th><th>Total Claims</th><th>Total Revenue ($)</th></tr>"
    "%s</table></body></html>"
)
ROW_FORMAT = "<tr><td>%s</td><td>%d</td><td>%s</td></tr>"
HTML_ESCAPES = (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"))


def build_financial_report(daily: DataFrame) -> DataFrame:
    """Return the daily summary with amounts rounded to two decimal places, latest date first."""
    return daily.select(
        "service_date",
        "source_system",
        "total_claim_count",
        F.round("total_revenue", 2).alias("total_revenue_usd"),
        F.round("max_single_claim_amount", 2).alias("highest_single_claim"),
    ).orderBy(F.desc_nulls_last("service_date"), "source_system")


def get_top_patients(patients: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top patients by unrounded lifetime spend, breaking ties by ascending patient id."""
    top_patients = patients.orderBy(
        F.desc_nulls_last("lifetime_spend"), F.asc_nulls_first("patient_id")
    ).limit(limit)
    return top_patients.select(
        "patient_id",
        "lifetime_visits",
        F.round("lifetime_spend", 2).alias("total_lifetime_spend"),
        "first_visit_date",
        "last_visit_date",
    )


def get_latest_service_date(df: DataFrame) -> DataFrame:
    """Return one row whose ``latest`` column is the maximum service date, or null if there is none."""
    return df.agg(F.max("service_date").alias("latest"))


def filter_latest_day(df: DataFrame) -> DataFrame:
    """Return rows for the latest service date across all sources. Sources whose data ends earlier are omitted."""
    return df.filter(F.col("service_date") == get_latest_service_date(df).scalar())


def build_daily_report(daily: DataFrame) -> DataFrame:
    """Build a dated email subject and HTML body for the latest day. Returns no rows if no claim has a date."""
    table_row = F.format_string(
        ROW_FORMAT,
        _escape_html("source_system"),
        "total_claim_count",
        money_text("total_revenue"),
    )
    # The collected list has only one entry per source system.
    source_rows = F.array_sort(
        F.collect_list(F.struct("source_system", table_row.alias("html")))
    )
    report = (
        filter_latest_day(daily)
        .groupBy(F.col("service_date").alias("report_date"))
        .agg(source_rows.alias("sources"))
    )
    date_text = F.date_format("report_date", "yyyy-MM-dd")
    return report.select(
        "report_date",
        F.format_string(SUBJECT_FORMAT, date_text).alias("subject"),
        F.format_string(BODY_FORMAT, date_text, F.array_join("sources.html", "")).alias(
            "html"
        ),
    )


def _escape_html(column: str) -> Column:
    text = F.col(column)
    for character, entity in HTML_ESCAPES:
        text = F.replace(text, F.lit(character), F.lit(entity))
    return text

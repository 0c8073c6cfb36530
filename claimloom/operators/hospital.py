"""Inpatient analytics: length of stay, charges, bed occupancy, readmissions and related visits.

Stays are never joined directly to visits. Each patient's events are aggregated to one row per day, a window function
runs over those rows, and the result is joined back on patient and day. Even for a placeholder patient ID, a window
partition is therefore bounded by the number of days in the data, and a high-volume day is only a hot key in that join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from claimloom.functions.money import HALF_CENT, money_sum
from claimloom.functions.nested import extract_value
from claimloom.functions.values import base_name, finite_or_null, parse_date
from claimloom.lineage import FILE_NAME, INGESTED_AT
from claimloom.operators.merge import newest
from claimloom.operators.ordering import with_position
from claimloom.operators.patients import filter_dated_patient_claims
from claimloom.operators.skew import LookupTable
from claimloom.session import materialize, materialize_and_measure

# The hospital feed's columns. Their order breaks ties between versions of a claim in one file.
HOSPITAL_COLUMNS = {
    "hospital_claim_id": StringType(),
    "patient_id": StringType(),
    "facility_id": StringType(),
    "admission_date": StringType(),
    "discharge_date": StringType(),
    "drg_code": StringType(),
    "total_facility_charges": DoubleType(),
    "admission_type": StringType(),
}


def get_hospital_stays(bronze: DataFrame) -> DataFrame:
    """Return each hospital claim's latest version with ``nights``, dropping those with invalid or reversed dates."""
    versions = bronze.select(
        *(
            extract_value(bronze, name, data_type).alias(name)
            for name, data_type in HOSPITAL_COLUMNS.items()
        ),
        INGESTED_AT,
        base_name(FILE_NAME).alias(FILE_NAME),
    )
    claims = newest(
        versions.filter(F.isnotnull("hospital_claim_id")),
        ["hospital_claim_id"],
        [INGESTED_AT, FILE_NAME],
    )
    parsed = claims.select(*HOSPITAL_COLUMNS).withColumns(
        {
            "admission_date": parse_date("admission_date"),
            "discharge_date": parse_date("discharge_date"),
            "total_facility_charges": finite_or_null("total_facility_charges"),
        }
    )
    return parsed.withColumn(
        "nights", F.datediff("discharge_date", "admission_date")
    ).filter(F.col("nights") >= 0)


def summarize_facility_stays(stays: DataFrame) -> DataFrame:
    """Compute stay count, mean and exact median length of stay, and total charges per facility and DRG."""
    totals_by_nights = stays.groupBy("facility_id", "drg_code", "nights").agg(
        F.count("*").alias("stays"),
        money_sum("total_facility_charges").alias("charges"),
    )
    return totals_by_nights.groupBy("facility_id", "drg_code").agg(
        F.sum("stays").alias("stay_count"),
        (F.sum(F.col("nights") * F.col("stays")) / F.sum("stays")).alias("avg_nights"),
        F.percentile("nights", 0.5, F.col("stays")).alias("median_nights"),
        money_sum("charges").alias("total_charges"),
    )


def compute_facility_case_mix(stays: DataFrame) -> DataFrame:
    """Compute case-mix-adjusted facility metrics by comparing each stay with the average for its DRG.

    ``case_mix_index`` exceeds 1 when a facility treats costlier DRGs than average. ``charge_ratio`` and
    ``nights_ratio`` exceed 1 when its charges or lengths of stay are higher than expected for those DRGs.
    """
    billed_stays = stays.dropna(subset=["facility_id", "drg_code"]).filter(
        F.col("total_facility_charges") > 0
    )
    mean_charges = F.try_divide(F.sum("charges"), F.sum("stays"))
    facility_drg_totals, overall_metrics = materialize_and_measure(
        billed_stays.groupBy("facility_id", "drg_code").agg(
            F.count("*").alias("stays"),
            money_sum("total_facility_charges").alias("charges"),
            F.sum("nights").alias("nights"),
        ),
        mean_charges=mean_charges,
    )
    drg_averages = facility_drg_totals.groupBy("drg_code").agg(
        mean_charges.alias("usual_charges"),
        (F.sum("nights") / F.sum("stays")).alias("usual_nights"),
    )
    expected_charges, expected_nights = (
        F.sum(F.col("stays") * F.col(name)) for name in drg_averages.columns[1:]
    )
    return (
        LookupTable(drg_averages, ["drg_code"])
        .onto(facility_drg_totals)
        .groupBy("facility_id")
        .agg(
            F.sum("stays").alias("stay_count"),
            (
                expected_charges
                / F.sum("stays")
                / F.lit(overall_metrics["mean_charges"])
            ).alias("case_mix_index"),
            (F.sum("charges") / expected_charges).alias("charge_ratio"),
            F.try_divide(F.sum("nights"), expected_nights).alias("nights_ratio"),
        )
    )


def _count_daily_admissions_and_discharges(
    stays: DataFrame, key_column: str, date_column: str
) -> DataFrame:
    events = stays.unpivot(
        key_column, ["admission_date", "discharge_date"], "move", date_column
    )
    return events.groupBy(key_column, date_column).agg(
        F.count_if(F.col("move") == "admission_date").alias("admissions"),
        F.count_if(F.col("move") == "discharge_date").alias("discharges"),
    )


def compute_facility_bed_census(stays: DataFrame) -> DataFrame:
    """Count admissions, discharges and beds occupied overnight per facility for each day with activity."""
    daily_counts = _count_daily_admissions_and_discharges(
        stays.filter(F.isnotnull("facility_id")), "facility_id", "census_date"
    )
    running_window = Window.partitionBy("facility_id").orderBy("census_date")
    return daily_counts.withColumn(
        "occupied_beds",
        F.sum(F.col("admissions") - F.col("discharges")).over(running_window),
    )


def find_charge_outliers(stays: DataFrame, iqr_multiplier: float = 3.0) -> DataFrame:
    """Return stays whose charges exceed ``Q3 + iqr_multiplier * IQR`` for their DRG, using exact quartiles."""
    charges = F.col("total_facility_charges")
    billed_stays = stays.filter(F.isnotnull("drg_code") & (charges > 0)).select(
        "hospital_claim_id", "drg_code", charges
    )
    ranked = with_position(billed_stays, ["drg_code"], [charges, "hospital_claim_id"])

    def quartile(number: int) -> Column:
        return F.max(
            F.when(
                F.col("position") == F.ceil(F.col("group_size") * number / 4), charges
            )
        )

    quartiles = ranked.groupBy("drg_code").agg(
        quartile(1).alias("lower_quartile"), quartile(3).alias("upper_quartile")
    )
    threshold = F.col("upper_quartile") + iqr_multiplier * (
        F.col("upper_quartile") - F.col("lower_quartile")
    )
    joined = LookupTable(quartiles, ["drg_code"]).onto(ranked, "inner")
    return joined.filter(charges - threshold > HALF_CENT).select(
        *billed_stays.columns, "lower_quartile", "upper_quartile"
    )


def join_on_patient_day(
    df: DataFrame, date_column: str, calendar: DataFrame
) -> DataFrame:
    """Inner join ``df`` to ``calendar`` on ``patient_id`` and date, matching ``date_column`` to ``day``.

    ``df`` may be scanned more than once, so it should be materialized.
    """
    return LookupTable(
        calendar.withColumnRenamed("day", date_column), ["patient_id", date_column]
    ).onto(df, "inner")


def _with_next_event(stays: DataFrame, events: DataFrame) -> DataFrame:
    """Add ``next``, the patient's minimum ``event`` on any ``day`` after the discharge date."""
    timeline = events.unionByName(
        stays.select(
            "patient_id",
            F.col("discharge_date").alias("day"),
            F.lit(True).alias("asked"),
        ),
        allowMissingColumns=True,
    )
    daily_events = timeline.groupBy("patient_id", "day").agg(
        F.min("event").alias("event"), F.max("asked").alias("asked")
    )
    future_window = (
        Window.partitionBy("patient_id")
        .orderBy(F.desc("day"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    next_events = daily_events.withColumn(
        "next", F.min("event").over(future_window)
    ).filter("asked")
    return join_on_patient_day(
        stays, "discharge_date", next_events.select("patient_id", "day", "next")
    )


def with_readmission(stays: DataFrame, within_days: int = 30) -> DataFrame:
    """Return stays that have a patient ID, adding ``next_admission_date`` (at any facility) and a ``readmitted`` flag.

    Overlapping stays and transfers on the day of discharge do not count as readmissions.
    """
    stays = materialize(stays.filter(F.isnotnull("patient_id")))
    admission_date = F.col("admission_date")
    admissions = stays.select(
        "patient_id", admission_date.alias("day"), admission_date.alias("event")
    )
    return (
        _with_next_event(stays, admissions)
        .withColumn(
            "readmitted",
            (F.datediff("next", "discharge_date") <= within_days).eqNullSafe(True),
        )
        .withColumnRenamed("next", "next_admission_date")
    )


def flag_readmissions(stays: DataFrame, within_days: int = 30) -> DataFrame:
    """Flag each stay whose patient was readmitted within ``within_days`` of discharge."""
    output_cols = ["hospital_claim_id", "patient_id", "facility_id", "discharge_date"]
    flagged = with_readmission(
        stays.select(*output_cols, "admission_date"), within_days
    )
    return flagged.select(*output_cols, "next_admission_date", "readmitted")


def find_discharge_follow_ups(stays: DataFrame, visits: DataFrame) -> DataFrame:
    """Find the patient's first visit after each discharge date, with no time limit. Ties go to the lowest claim ID."""
    events = filter_dated_patient_claims(visits).select(
        "patient_id",
        F.col("service_date").alias("day"),
        F.struct("service_date", "unified_claim_id").alias("event"),
    )
    discharges = stays.select(
        "hospital_claim_id", "patient_id", "discharge_date"
    ).filter(F.isnotnull("patient_id"))
    return _with_next_event(materialize(discharges), events).select(
        "hospital_claim_id",
        "patient_id",
        "discharge_date",
        F.col("next.unified_claim_id").alias("follow_up_claim_id"),
        F.col("next.service_date").alias("follow_up_date"),
        F.datediff("next.service_date", "discharge_date").alias("days_to_follow_up"),
    )


def find_visits_during_stays(stays: DataFrame, visits: DataFrame) -> DataFrame:
    """Return visits dated strictly between a patient's admission and discharge, with the number of matching stays."""
    output_cols = ["unified_claim_id", "patient_id", "service_date", "total_amount"]
    visits = materialize(filter_dated_patient_claims(visits).select(output_cols))
    start_event = F.struct(
        F.date_add("admission_date", 1).alias("service_date"), F.lit(1).alias("change")
    )
    end_event = F.struct(
        F.col("discharge_date").alias("service_date"), F.lit(-1).alias("change")
    )
    stay_deltas = stays.filter(
        F.isnotnull("patient_id") & (F.col("nights") > 1)
    ).select("patient_id", F.inline(F.array(start_event, end_event)))
    daily_deltas = (
        stay_deltas.unionByName(
            visits.select("patient_id", "service_date", F.lit(0).alias("change"))
        )
        .groupBy("patient_id", "service_date")
        .agg(
            F.sum("change").alias("change"),
            F.bool_or(F.col("change") == 0).alias("visited"),
        )
    )
    stay_count = F.sum("change").over(
        Window.partitionBy("patient_id").orderBy("service_date")
    )
    overlap_days = daily_deltas.withColumn("stay_count", stay_count).filter(
        F.col("visited") & (F.col("stay_count") > 0)
    )
    calendar = overlap_days.select(
        "patient_id", F.col("service_date").alias("day"), "stay_count"
    )
    return join_on_patient_day(visits, "service_date", calendar).select(
        *output_cols, "stay_count"
    )


def find_overlapping_stays(stays: DataFrame) -> DataFrame:
    """Return stays that overlap another stay of the same patient by at least one night, indicating double billing.

    ``overlap_count`` is the number of other stays admitted before this stay's discharge, minus those discharged on
    or before its admission.
    """
    stays = materialize(
        stays.filter(F.isnotnull("patient_id") & (F.col("nights") > 0)).select(
            "hospital_claim_id",
            "patient_id",
            "facility_id",
            "admission_date",
            "discharge_date",
        )
    )
    running_window = Window.partitionBy("patient_id").orderBy("day")
    calendar = _count_daily_admissions_and_discharges(
        stays, "patient_id", "day"
    ).select(
        "patient_id",
        "day",
        (F.sum("admissions").over(running_window) - F.col("admissions")).alias(
            "admitted_before"
        ),
        F.sum("discharges").over(running_window).alias("over_by"),
    )
    endpoints = stays.withColumn(
        "day", F.explode(F.array("admission_date", "discharge_date"))
    )
    signed_count = F.when(
        F.col("day") == F.col("discharge_date"), F.col("admitted_before")
    ).otherwise(-F.col("over_by"))
    overlap_count = (F.sum(signed_count) - 1).alias("overlap_count")
    return (
        join_on_patient_day(endpoints, "day", calendar)
        .groupBy(stays.columns)
        .agg(overlap_count)
        .filter(F.col("overlap_count") > 0)
    )

"""Queries over inpatient stays and related clinic visits."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from claimloom.feeds import CLINIC_FEEDS, HOSPITAL_FEED
from claimloom.models import charges, readmission
from claimloom.operators import hospital
from claimloom.queries import sql_parts as sql
from claimloom.queries.silver import dedupe_claims
from claimloom.sources.extracts import read_feed


def _read_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    return hospital.get_hospital_stays(read_feed(spark, data_dir, HOSPITAL_FEED))


def facility_stay_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize length of stay and charges per facility and diagnosis-related group (DRG)."""
    return hospital.summarize_facility_stays(_read_stays(spark, data_dir))


FACILITY_STAY_SUMMARY_SQL = f"""
WITH {sql.STAYS}
SELECT facility_id, drg_code, count(*) AS stay_count, avg(nights) AS avg_nights,
       CAST(median(nights) AS DOUBLE) AS median_nights, {sql.money_sum("charges")} AS total_charges
FROM stays GROUP BY facility_id, drg_code
"""


def facility_case_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each facility's case mix index and observed-to-expected ratios for charges and length of stay."""
    return hospital.compute_facility_case_mix(_read_stays(spark, data_dir))


FACILITY_CASE_MIX_SQL = f"""
WITH {sql.STAYS},
compared AS (
    SELECT *, avg(charges) OVER case_group AS usual_charges, avg(nights) OVER case_group AS usual_nights,
           avg(charges) OVER () AS mean_charges
    FROM stays WHERE facility_id IS NOT NULL AND drg_code IS NOT NULL AND charges > 0
    WINDOW case_group AS (PARTITION BY drg_code)
)
SELECT facility_id, count(*) AS stay_count, avg(usual_charges / mean_charges) AS case_mix_index,
       sum(charges) / sum(usual_charges) AS charge_ratio, sum(nights) / nullif(sum(usual_nights), 0) AS nights_ratio
FROM compared GROUP BY facility_id
"""


def facility_bed_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count admissions, discharges and occupied beds per facility and day."""
    return hospital.compute_facility_bed_census(_read_stays(spark, data_dir))


FACILITY_BED_CENSUS_SQL = f"""
WITH {sql.STAYS},
days AS (SELECT facility_id, admitted AS census_date FROM stays UNION SELECT facility_id, discharged FROM stays)
SELECT facility_id, census_date, count(*) FILTER (admitted = census_date) AS admissions,
       count(*) FILTER (discharged = census_date) AS discharges,
       count(*) FILTER (admitted <= census_date AND discharged > census_date) AS occupied_beds
FROM days JOIN stays USING (facility_id) GROUP BY facility_id, census_date
"""


def charge_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stays whose charges are high outliers within their DRG, based on the interquartile range."""
    return hospital.find_charge_outliers(_read_stays(spark, data_dir))


CHARGE_OUTLIERS_SQL = f"""
WITH {sql.STAYS},
quartiles AS (
    SELECT drg_code, list_sort(list(charges))[(count(*) + 3) // 4] AS lower_quartile,
           list_sort(list(charges))[(3 * count(*) + 3) // 4] AS upper_quartile
    FROM stays WHERE charges > 0 GROUP BY drg_code
)
SELECT hospital_claim_id, drg_code, charges AS total_facility_charges, lower_quartile, upper_quartile
FROM stays JOIN quartiles USING (drg_code)
WHERE charges - (upper_quartile + 3 * (upper_quartile - lower_quartile)) > 0.005
"""


def readmissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stay with a 30-day readmission flag."""
    return hospital.flag_readmissions(_read_stays(spark, data_dir))


READMISSIONS_SQL = f"""
WITH {sql.STAYS}
SELECT s.hospital_claim_id, s.patient_id, s.facility_id, s.discharged AS discharge_date,
       min(later.admitted) AS next_admission_date,
       coalesce(next_admission_date - discharge_date <= 30, false) AS readmitted
FROM stays AS s LEFT JOIN stays AS later ON later.patient_id = s.patient_id AND later.admitted > s.discharged
WHERE s.patient_id IS NOT NULL GROUP BY 1, 2, 3, 4
"""


def discharge_follow_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stay with the patient's first clinic visit after discharge, if any."""
    return hospital.find_discharge_follow_ups(
        _read_stays(spark, data_dir), dedupe_claims(spark, data_dir, CLINIC_FEEDS)
    )


DISCHARGE_FOLLOW_UP_SQL = f"""
WITH {sql.STAYS}, {sql.CURRENT_CLAIMS}
SELECT hospital_claim_id, s.patient_id, discharged AS discharge_date, unified_claim_id AS follow_up_claim_id,
       service_date AS follow_up_date, CAST(service_date - discharged AS INTEGER) AS days_to_follow_up
FROM stays AS s
LEFT JOIN in_force AS v ON source_system = 'CLINIC' AND v.patient_id = s.patient_id AND service_date > discharged
WHERE s.patient_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY hospital_claim_id ORDER BY service_date, unified_claim_id) = 1
"""


def visits_during_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clinic claims whose service date falls within an inpatient stay for the same patient."""
    return hospital.find_visits_during_stays(
        _read_stays(spark, data_dir), dedupe_claims(spark, data_dir, CLINIC_FEEDS)
    )


VISITS_DURING_STAYS_SQL = f"""
WITH {sql.STAYS}, {sql.CURRENT_CLAIMS}
SELECT unified_claim_id, patient_id, service_date, total_amount, count(*) AS stay_count
FROM in_force JOIN stays USING (patient_id)
WHERE source_system = 'CLINIC' AND service_date > admitted AND service_date < discharged GROUP BY ALL
"""


def overlapping_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stays that overlap another stay for the same patient by at least one night."""
    return hospital.find_overlapping_stays(_read_stays(spark, data_dir))


OVERLAPPING_STAYS_SQL = f"""
WITH {sql.STAYS}
SELECT s.hospital_claim_id, s.patient_id, s.facility_id, s.admitted AS admission_date, s.discharged AS discharge_date,
       count(*) AS overlap_count
FROM stays AS s JOIN stays AS other ON other.patient_id = s.patient_id
WHERE other.hospital_claim_id <> s.hospital_claim_id
  AND greatest(s.admitted, other.admitted) < least(s.discharged, other.discharged)
GROUP BY ALL
"""


def hospital_charge_model(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 3, 1)
) -> DataFrame:
    """Train a charge model on stays admitted before ``cutoff`` and predict charges for later stays."""
    return charges.predict_charges(_read_stays(spark, data_dir), cutoff)


def readmission_risk(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 2, 1)
) -> DataFrame:
    """Train a readmission risk model on discharges before ``cutoff`` and score later discharges."""
    return readmission.predict_readmission_risk(_read_stays(spark, data_dir), cutoff)

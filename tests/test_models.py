"""Tests for the models, using holdout data and small synthetic claim datasets with known results."""

from __future__ import annotations

import math
import random
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from claimloom.feeds import HOSPITAL_FEED
from claimloom.lineage import FILE_NAME, INGESTED_AT
from claimloom.models.anomalies import score_claim_anomalies
from claimloom.models.charges import predict_charges
from claimloom.models.forecast import forecast_revenue
from claimloom.models.readmission import predict_readmission_risk
from claimloom.models.segments import segment_patients
from claimloom.models.unreported import unreported_revenue
from claimloom.operators.hospital import get_hospital_stays
from claimloom.queries import edi, hospital, patients, revenue, sql_parts
from claimloom.sources.extracts import read_feed
from tests.support import (
    SILVER_SCHEMA,
    assert_rows,
    get_test_data_dir,
    collect_rows,
    fetch_sql_rows,
    utc,
    collect_sorted_values,
)

FEBRUARY = date(2024, 2, 1)
MARCH = date(2024, 3, 1)
FLAT_EDI_SCHEMA = f"""claim_id string, {INGESTED_AT} timestamp, file_name string, patient_id string,
    total_claim_charge_amount double, npi string, diagnosis_codes array<string>,
    service_lines array<struct<line_number: bigint, procedure_code: string, unit_price: double>>"""
parametrize_edge_case_datasets = pytest.mark.parametrize("kind", ["awkward", "empty"])


@pytest.fixture
def stays(spark):
    return get_hospital_stays(
        read_feed(spark, get_test_data_dir("sf0.01"), HOSPITAL_FEED)
    )


def fetch_stays_with_charges(data_dir: str, comparison_op: str) -> list[tuple]:
    query = f"SELECT hospital_claim_id, charges FROM stays WHERE charges > 0 AND admitted {comparison_op} DATE '{MARCH}'"
    return fetch_sql_rows(f"WITH {sql_parts.STAYS} {query}", data_dir)


def test_charge_model_halves_median_baseline_error(spark):
    data_dir = get_test_data_dir("sf0.01")
    predictions = collect_rows(hospital.hospital_charge_model(spark, data_dir))
    assert_rows(
        [row[:2] for row in predictions], fetch_stays_with_charges(data_dir, ">=")
    )
    median = np.median(
        [charges for _, charges in fetch_stays_with_charges(data_dir, "<")]
    )
    actual, predicted = np.array([row[1:] for row in predictions]).T
    assert (
        np.abs(np.log(predicted / actual)).mean()
        <= 0.5 * np.abs(np.log(median / actual)).mean()
    )


def test_holdout_charges_do_not_leak_into_predictions(stays):
    factor = F.when(F.col("admission_date") >= MARCH, 50).otherwise(1)
    inflated_df = stays.withColumn(
        "total_facility_charges", F.col("total_facility_charges") * factor
    )
    assert_rows(
        *(
            predict_charges(df, MARCH).drop("actual_charges")
            for df in (stays, inflated_df)
        )
    )


@parametrize_edge_case_datasets
def test_every_holdout_stay_has_finite_predicted_charge(spark, extracts, kind):
    predictions = collect_rows(hospital.hospital_charge_model(spark, extracts[kind]))
    assert_rows(
        [row[:2] for row in predictions], fetch_stays_with_charges(extracts[kind], ">=")
    )
    assert all(0 < row[2] < math.inf for row in predictions)


def fetch_holdout_outcomes(data_dir: str) -> list[tuple]:
    holdout_clause = (
        f"FROM ({hospital.READMISSIONS_SQL}) WHERE discharge_date >= DATE '{FEBRUARY}'"
    )
    return fetch_sql_rows(
        f"SELECT hospital_claim_id, readmitted {holdout_clause}", data_dir
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_readmission_risk_meets_holdout_auc_threshold(spark, scale):
    predictions = collect_rows(
        hospital.readmission_risk(spark, get_test_data_dir(scale))
    )
    assert_rows(
        [row[:2] for row in predictions],
        fetch_holdout_outcomes(get_test_data_dir(scale)),
    )
    readmitted = np.array([row[1] for row in predictions])
    ranks = pd.Series(row[2] for row in predictions).rank().to_numpy()
    roc_auc = (ranks[readmitted].mean() - (readmitted.sum() + 1) / 2) / (
        ~readmitted
    ).sum()
    assert roc_auc >= 0.62


def test_holdout_outcomes_do_not_leak_into_risk_scores(stays):
    # Admissions from mid-March onward are too late to affect training labels, but they do affect holdout labels.
    truncated_df = stays.where(F.col("admission_date") < date(2024, 3, 15))
    truncated_scores, full_scores = (
        predict_readmission_risk(df, FEBRUARY) for df in (truncated_df, stays)
    )
    early_ids_df = stays.where(F.col("discharge_date") < date(2024, 3, 15)).select(
        "hospital_claim_id"
    )
    truncated_scores, full_scores = (
        collect_sorted_values(df.join(early_ids_df, "hospital_claim_id"), "*")
        for df in (truncated_scores, full_scores)
    )
    assert [row[:2] for row in truncated_scores] != [row[:2] for row in full_scores]
    assert {row[0]: row[2] for row in truncated_scores} == pytest.approx(
        {row[0]: row[2] for row in full_scores}, abs=1e-6
    )


@parametrize_edge_case_datasets
def test_every_holdout_stay_has_valid_risk_score(spark, extracts, kind):
    predictions = collect_rows(hospital.readmission_risk(spark, extracts[kind]))
    assert_rows(
        [row[:2] for row in predictions], fetch_holdout_outcomes(extracts[kind])
    )
    assert all(0 <= row[2] <= 1 for row in predictions)


@pytest.mark.parametrize("kind", ["realistic", "awkward"])
def test_segments_are_compact_and_assign_patients_to_nearest_centroid(
    spark, extracts, kind
):
    features_sql = f"""
        SELECT patient_id, count(unified_claim_id), {sql_parts.money_sum_or_zero("total_amount")},
               max(max(service_date)) OVER () - max(service_date)
        FROM stored_claims WHERE patient_id IS NOT NULL AND service_date IS NOT NULL GROUP BY patient_id
    """
    results = collect_rows(patients.patient_segments(spark, extracts[kind]))
    assert_rows(
        [row[:4] for row in results], fetch_sql_rows(features_sql, extracts[kind])
    )
    features = np.array(
        [
            (math.log1p(visits), math.log1p(max(spend, 0)), recency)
            for _, visits, spend, recency, _ in results
        ]
    )
    features, segments = (features - features.mean(axis=0)) / features.std(
        axis=0
    ), np.array([row[4] for row in results])
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == segments).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(features)), segments].sum()
        <= 0.4 * (features**2).sum()
    )


@pytest.mark.parametrize("amounts", [[], [5.0, 5.0], [5.0, 5.0, 900.0]])
def test_segmentation_handles_fewer_distinct_points_than_segments(spark, amounts):
    claims = [
        ("C", f"P{i}", MARCH, amount, "CLINIC") for i, amount in enumerate(amounts)
    ]
    segments_df = segment_patients(spark.createDataFrame(claims, SILVER_SCHEMA))
    assert segments_df.count() == len(amounts)
    assert (
        len(set(collect_sorted_values(segments_df, "segment")))
        == len(set(collect_sorted_values(segments_df, "spend", "segment")))
        == len(set(amounts))
    )


def test_forecast_matches_least_squares_fit(spark):
    rng = random.Random(7)
    revenues = [
        rng.choice([0, 1, 1, 1]) * rng.randrange(100 + day, 900) for day in range(38)
    ] + [500]
    days = [MARCH + timedelta(days=offset) for offset in range(-1, len(revenues) + 28)]
    claims = [
        ("C", "P", day, float(amount), "CLINIC")
        for day, amount in zip(days, [9, *revenues])
        if amount
    ]
    claims += [("C", "P", day, 1.0, "too short") for day in days[:13]]
    design_matrix = np.array(
        [[i, *(day.weekday() == np.arange(7))] for i, day in enumerate(days)]
    )
    coefficients = np.linalg.lstsq(design_matrix[:-28], [9, *revenues])[0]
    expected = [
        ("CLINIC", day, float(value))
        for day, value in zip(days[-28:], design_matrix[-28:] @ coefficients)
    ]
    assert_rows(
        forecast_revenue(spark.createDataFrame(claims, SILVER_SCHEMA)), expected
    )


def test_injected_anomalies_score_highest(spark):
    rng = random.Random(11)

    def make_claim(claim_id, npi, diagnosis, procedure, price, total=None):
        return (
            claim_id,
            utc(2024, 3, 1),
            "a.json",
            "P1",
            total or price,
            npi,
            [diagnosis],
            [(1, procedure, price)],
        )

    provider_profiles = {
        "0000000001": ("skin", "biopsy", 100.0),
        "0000000002": ("heart", "bypass", 9000.0),
    }
    claims = [
        make_claim(
            f"C{i}-{npi}", npi, diagnosis, procedure, price * rng.uniform(0.9, 1.1)
        )
        for npi, (diagnosis, procedure, price) in provider_profiles.items()
        for i in range(400)
    ]
    claims += [
        make_claim("overpriced", "0000000001", "skin", "biopsy", 1000.0),
        make_claim("foreign diagnosis", "0000000001", "heart", "biopsy", 100.0),
        make_claim("foreign procedure", "0000000001", "skin", "bypass", 9000.0),
        make_claim(
            "inflated total", "0000000001", "skin", "biopsy", 100.0, total=1000.0
        ),
        make_claim("merely mistyped", "1", " SKIN", "Biopsy", -100.0),
    ]
    scores_df = score_claim_anomalies(spark.createDataFrame(claims, FLAT_EDI_SCHEMA))
    ranked_claims = collect_rows(
        scores_df.orderBy(F.desc("anomaly_score")).select("claim_id", "main_reason")
    )
    reasons = dict(ranked_claims[:4])
    assert reasons.pop("inflated total") == "total_gap"
    assert reasons.pop("overpriced").endswith("price_gap")
    assert reasons == {
        "foreign diagnosis": "diagnosis_surprise",
        "foreign procedure": "procedure_surprise",
    }
    assert "merely mistyped" not in dict(ranked_claims[:100])


def test_large_unpriced_totals_and_repeated_lines_outrank_normal_claims(spark):
    rng = random.Random(12)
    prices = [rng.uniform(80, 120) for _ in range(500)]
    normal_claims = {
        f"C{i}": (price, [(1, "visit", price)]) for i, price in enumerate(prices)
    }
    anomalies = {
        "no lines": (1e6, []),
        "free line": (1e6, [(1, "visit", 0.0)]),
        "uncoded line": (1e6, [(1, None, 1e6)]),
        "repeats": (50_000.0, [(1, "visit", 100.0)] * 500),
    }
    common_fields = utc(2024, 3, 1), "a.json", "P1"
    rows = [
        (claim_id, *common_fields, total, "1", ["I10"], lines)
        for claim_id, (total, lines) in (normal_claims | anomalies).items()
    ]
    ranked_df = score_claim_anomalies(
        spark.createDataFrame(rows, FLAT_EDI_SCHEMA)
    ).orderBy(F.desc("anomaly_score"))
    assert {row.claim_id for row in ranked_df.take(4)} == set(anomalies)


@pytest.mark.parametrize("kind", ["realistic", "awkward", "empty"])
def test_every_claim_has_one_finite_anomaly_score(spark, extracts, kind):
    claim_ids_sql = "SELECT DISTINCT claim_information.claim_id AS id FROM edi_claims WHERE id IS NOT NULL"
    scores = collect_sorted_values(
        edi.claim_anomaly_scores(spark, extracts[kind]), "claim_id", "anomaly_score"
    )
    assert_rows(
        [row[:1] for row in scores], fetch_sql_rows(claim_ids_sql, extracts[kind])
    )
    assert all(0 <= score < math.inf for _, score in scores)


def test_unreported_revenue_approximates_late_arriving_revenue(spark):
    rng = random.Random(13)
    ingestion_start = utc(2024, 1, 1)
    today = utc(2024, 5, 1)
    reported_claims, unreported_by_month = [], {}
    for i in range(40_000):
        service_time = today - timedelta(days=rng.randrange(1, 420))
        ingested_at = service_time + timedelta(days=int(rng.expovariate(1 / 25)))
        amount = float(rng.randrange(50, 150))
        month = service_time.date().replace(day=1)
        if ingested_at >= today:
            unreported_by_month[month] = unreported_by_month.get(month, 0) + amount
        elif ingested_at >= ingestion_start:
            reported_claims.append(
                (
                    f"C{i}",
                    "P1",
                    service_time.date(),
                    amount,
                    "CLINIC",
                    ingested_at,
                    "a.csv",
                )
            )
    claims_df = spark.createDataFrame(
        reported_claims, f"{SILVER_SCHEMA}, {INGESTED_AT} timestamp, {FILE_NAME} string"
    )
    estimates = dict(
        collect_sorted_values(
            unreported_revenue(claims_df), "service_month", "unreported_revenue"
        )
    )
    assert sum(estimates.values()) == pytest.approx(
        sum(unreported_by_month.values()), rel=0.08
    )
    for month in (MARCH, date(2024, 4, 1)):
        assert estimates[month] == pytest.approx(unreported_by_month[month], rel=0.1)


def test_unreported_revenue_learns_lags_beyond_output_window_and_ignores_placeholder_dates(
    spark,
):
    today, unreported_total = utc(2024, 5, 1), 0
    reported_claims = [
        (f"X{i}", "P1", date(1900, 1, 1), 100.0, "CLINIC", utc(2024, 3, 5), "a")
        for i in range(300)
    ]
    for i in range(9000):
        service_time = today - timedelta(days=1 + i // 10)
        ingested_at = service_time + timedelta(days=2 if i % 10 else 426)
        if ingested_at >= today:
            unreported_total += 100 * (service_time >= utc(2023, 5, 1))
        elif ingested_at >= utc(2024, 1, 1):
            reported_claims.append(
                (f"C{i}", "P1", service_time.date(), 100.0, "CLINIC", ingested_at, "a")
            )
    claims_df = spark.createDataFrame(
        reported_claims, f"{SILVER_SCHEMA}, {INGESTED_AT} timestamp, {FILE_NAME} string"
    )
    estimate = unreported_revenue(claims_df).agg(F.sum("unreported_revenue")).first()[0]
    assert estimate == pytest.approx(unreported_total, rel=0.1)


@pytest.mark.parametrize("kind", ["realistic", "awkward", "empty"])
def test_unreported_revenue_covers_twelve_months_and_is_non_negative(
    spark, extracts, kind
):
    estimates_df = revenue.unreported_revenue_estimate(spark, extracts[kind])
    estimates = collect_sorted_values(
        estimates_df, "source_system", "service_month", "unreported_revenue"
    )
    assert (
        len({row[:2] for row in estimates})
        == len(estimates)
        == (0 if kind == "empty" else 24)
    )
    assert all(0 <= row[2] < math.inf for row in estimates)

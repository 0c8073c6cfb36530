"""Predict 30-day readmission risk for discharged patients.

The model is a logistic regression on four features known at discharge: the excess readmission rates of the case group
and the facility over the overall rate, the length of stay, and the patient's number of prior discharges. Target
encoding the codes keeps the model at four features regardless of the number of facilities.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimloom.functions.values import normalize_code
from claimloom.operators.hospital import join_on_patient_day, with_readmission
from claimloom.operators.skew import LookupTable
from claimloom.session import materialize, materialize_and_measure

# Pseudo-count of average stays that smooths each code's rate towards the overall rate.
PRIOR_STAYS = 20.0
CODE_COLUMNS = ("drg_code", "facility_id")


def with_earlier_stays(stays: DataFrame) -> DataFrame:
    """Add ``earlier_stays``, the number of the patient's discharges before this stay's discharge date."""
    stays = materialize(stays)
    prior_days_window = (
        Window.partitionBy("patient_id")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    daily_counts = stays.groupBy(
        "patient_id", F.col("discharge_date").alias("day")
    ).count()
    prior_counts = daily_counts.withColumn(
        "earlier_stays", F.zeroifnull(F.sum("count").over(prior_days_window))
    ).drop("count")
    return join_on_patient_day(stays, "discharge_date", prior_counts)


def predict_readmission_risk(stays: DataFrame, cutoff: date) -> DataFrame:
    """Train on stays discharged before ``cutoff`` and return the predicted ``risk`` and actual outcome for the rest."""
    codes = (
        F.coalesce(normalize_code(code_column), F.lit("")).alias(code_column)
        for code_column in CODE_COLUMNS
    )
    stays = stays.select(
        "hospital_claim_id",
        "patient_id",
        "admission_date",
        "discharge_date",
        "nights",
        *codes,
    )
    # Leave stays on or after the cutoff unlabelled to prevent target leakage.
    label = F.when(F.col("discharge_date") < cutoff, F.col("readmitted").cast("double"))
    df, metrics = materialize_and_measure(
        with_earlier_stays(with_readmission(stays)).withColumn("label", label),
        rate=F.avg("label"),
    )
    base_rate = metrics["rate"] or 0.0
    risk = F.lit(base_rate)

    if 0 < base_rate < 1:
        features = [F.log1p("nights"), F.log1p("earlier_stays")]
        for code_column in CODE_COLUMNS:
            df = _with_excess_rate(df, code_column, base_rate)
            features.append(F.col(f"{code_column}_excess"))
        training_df = df.filter(F.isnotnull("label")).withColumn(
            "features", array_to_vector(F.array(*features))
        )
        model = LogisticRegression(regParam=0.01, tol=1e-4).fit(training_df)
        logit = (
            sum(
                float(weight) * feature
                for weight, feature in zip(model.coefficients, features)
            )
            + model.intercept
        )
        risk = 1 / (1 + F.exp(-logit))
    return df.filter(F.isnull("label")).select(
        "hospital_claim_id", "readmitted", risk.alias("risk")
    )


def _with_excess_rate(df: DataFrame, code_column: str, base_rate: float) -> DataFrame:
    """Add the code's excess readmission rate, using leave-one-out target encoding to avoid overfitting to the code."""
    residual = F.zeroifnull(F.col("label") - base_rate)
    code_stats = df.groupBy(code_column).agg(
        F.count("label").alias("_stays"), F.sum(residual).alias("_excess")
    )
    other_stay_count = F.col("_stays") - F.isnotnull("label").cast("int")
    excess_rate = (F.col("_excess") - residual) / (other_stay_count + PRIOR_STAYS)
    return (
        LookupTable(code_stats, [code_column])
        .onto(df)
        .withColumn(f"{code_column}_excess", excess_rate)
        .drop("_stays", "_excess")
    )

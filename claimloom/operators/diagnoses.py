"""Diagnosis code analysis across the flat clinic feeds and the nested EDI feed."""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.functions.values import normalize_code
from claimloom.session import materialize_and_measure


def summarize_diagnoses(clinic: DataFrame, edi: DataFrame) -> DataFrame:
    """Count distinct clinic claims, EDI claims and patients per trimmed, upper-cased code. IDs are not normalized."""
    diagnoses = clinic.select(
        F.lit("clinic").alias("kind"), "claim_id", "patient_id", "diagnosis_code"
    ).union(
        edi.select(F.lit("edi"), "claim_id", "patient_id", F.explode("diagnosis_codes"))
    )
    stacked_ids = F.stack(F.lit(2), "kind", "claim_id", F.lit("patient"), "patient_id")
    ids_by_diagnosis = (
        diagnoses.filter(F.trim("diagnosis_code") != "")
        .withColumn("diagnosis_code", normalize_code("diagnosis_code"))
        .select("diagnosis_code", stacked_ids.alias("kind", "id"))
    )

    def count_ids(kind: str) -> Column:
        return F.count(F.when(F.col("kind") == kind, F.col("id")))

    return (
        ids_by_diagnosis.distinct()
        .groupBy("diagnosis_code")
        .agg(
            count_ids("clinic").alias("clinic_claim_count"),
            count_ids("edi").alias("edi_claim_count"),
            count_ids("patient").alias("patient_count"),
        )
    )


def find_frequent_diagnosis_sets(
    edi: DataFrame, min_claims: int = 5, support_denominator: int = 1000
) -> DataFrame:
    """Find sets of two or more diagnoses with at least ``min_claims`` claims and ``1 / support_denominator`` support.

    Each basket holds the distinct codes from all versions of a claim, so its size is bounded by the code list.
    FP-growth finds itemsets of every size without enumerating each basket's subsets.
    """
    diagnoses = edi.filter(F.isnotnull("claim_id")).select(
        "claim_id", F.explode("diagnosis_codes").alias("code")
    )
    baskets = (
        diagnoses.filter(F.isnotnull("code"))
        .groupBy("claim_id")
        .agg(F.collect_set("code").alias("items"))
    )
    baskets, metrics = materialize_and_measure(
        baskets.select("items"), claims=F.count("*")
    )
    min_count = max(min_claims, math.ceil(metrics["claims"] / support_denominator))
    # FP-growth rounds minSupport up to a whole claim count; subtract half a claim to avoid floating-point errors.
    fp_growth = FPGrowth(
        minSupport=min((min_count - 0.5) / max(metrics["claims"], 1), 1.0)
    )
    itemsets = fp_growth.fit(baskets).freqItemsets
    return itemsets.filter(
        (F.array_size("items") > 1) & (F.col("freq") >= min_count)
    ).select(
        F.sort_array("items").alias("diagnosis_codes"),
        F.col("freq").alias("claim_count"),
        F.try_divide("freq", F.lit(metrics["claims"])).alias("support"),
    )

"""Patient segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.functions.money import money_total
from claimloom.operators.patients import filter_dated_patient_claims
from claimloom.session import materialize_and_measure

_MIN_STDDEV = 1e-9


def segment_patients(
    silver: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Return each patient's visit count, spend, days since last service and k-means ``segment``.

    Visits and spend are log-transformed, and all three features are standardized so that none dominates.
    """
    patients = (
        filter_dated_patient_claims(silver)
        .groupBy("patient_id")
        .agg(
            F.count("unified_claim_id").alias("visits"),
            money_total("total_amount").alias("spend"),
            F.unix_date(F.max("service_date")).alias("last_day"),
        )
    )
    features = {
        "often": F.log1p("visits"),
        "costly": F.log1p(F.greatest("spend", F.lit(0.0))),
        "long_ago": -F.col("last_day"),
    }
    patients, metrics = materialize_and_measure(
        patients,
        latest_day=F.zeroifnull(F.max("last_day")),
        **{
            f"{name}_mean": F.zeroifnull(F.avg(feature))
            for name, feature in features.items()
        },
        **{
            f"{name}_spread": F.zeroifnull(F.stddev_pop(feature))
            for name, feature in features.items()
        },
    )
    scaled_features = [
        (feature - metrics[f"{name}_mean"]) / metrics[f"{name}_spread"]
        for name, feature in features.items()
        if metrics[f"{name}_spread"] > _MIN_STDDEV
    ]
    if scaled_features:
        features_df = patients.withColumn(
            "features", array_to_vector(F.array(*scaled_features))
        )
        kmeans = KMeans(
            k=num_segments, seed=seed, tol=0.005, maxIter=50, predictionCol="segment"
        )
        patients = kmeans.fit(features_df).transform(features_df)
    else:
        patients = patients.withColumn("segment", F.lit(0))
    recency = metrics["latest_day"] - F.col("last_day")
    return patients.select(
        "patient_id", "visits", "spend", recency.alias("recency_days"), "segment"
    )

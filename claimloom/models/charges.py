"""Predict the expected charges for a hospital stay.

Log charges are modelled as a case-group effect, plus a facility effect, plus a linear term in log length of stay.
There are too many facilities to one-hot encode, so the effects are lookup tables, fitted alternately to each other's
residuals (backfitting). The stays are scanned once; fitting uses aggregates per case group and facility.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.functions.values import normalize_code
from claimloom.operators.skew import LookupTable
from claimloom.session import materialize, materialize_and_measure

# Pseudo-count of average stays that shrinks each effect towards zero, to regularize rare codes.
PRIOR_STAYS = 1.0
# Keeps exp() finite and positive for any input.
_LOG_LIMIT = 700.0


def _with_features(stays: DataFrame) -> DataFrame:
    return stays.withColumns(
        {
            "case_group": F.coalesce(normalize_code("drg_code"), F.lit("")),
            "facility": F.coalesce(normalize_code("facility_id"), F.lit("")),
            "log_nights": F.log1p("nights"),
        }
    )


@dataclass(frozen=True)
class ChargeModel:
    """A fitted log-linear model of charges. Unseen codes get the average (zero) effect."""

    intercept: float
    slope: float
    case_groups: LookupTable
    facilities: LookupTable

    @classmethod
    def fit(cls, stays: DataFrame, num_iterations: int = 2) -> ChargeModel:
        """Fit the model on stays with positive charges."""
        x = F.col("log_nights")
        y = F.log("total_facility_charges")
        group_stats, totals = materialize_and_measure(
            _with_features(stays)
            .groupBy("case_group", "facility")
            .agg(
                F.count("*").alias("n"),
                F.sum(x).alias("x"),
                F.sum(y).alias("y"),
                F.regr_sxx(y, x).alias("sxx"),
                F.regr_sxy(y, x).alias("sxy"),
            ),
            **{
                name: F.zeroifnull(F.sum(name))
                for name in ("n", "x", "y", "sxx", "sxy")
            },
        )
        # Both effects are constant per (case group, facility), so the within-group slope does not depend on them.
        slope = totals["sxy"] / totals["sxx"] if totals["sxx"] > 1e-9 else 0.0
        intercept = (totals["y"] - slope * totals["x"]) / max(totals["n"], 1)
        group_stats = group_stats.withColumn(
            "residual", F.col("y") - slope * F.col("x") - intercept * F.col("n")
        )

        def fit_effects(key: str, other_effects: LookupTable | None) -> LookupTable:
            df = other_effects.onto(group_stats) if other_effects else group_stats
            explained = (
                F.col("n") * F.col(f"{other_effects.keys[0]}_level")
                if other_effects
                else 0
            )
            effect = F.sum(F.col("residual") - explained) / (F.sum("n") + PRIOR_STAYS)
            return LookupTable(df.groupBy(key).agg(effect.alias(f"{key}_level")), [key])

        facilities = None
        for _ in range(num_iterations):
            case_groups = fit_effects("case_group", facilities)
            facilities = fit_effects("facility", case_groups)
        return cls(intercept, slope, case_groups, facilities)

    def predict(self, stays: DataFrame) -> DataFrame:
        """Add ``expected_charges``."""
        stays_with_effects = self.facilities.onto(
            self.case_groups.onto(_with_features(stays))
        )
        effects = F.zeroifnull("case_group_level") + F.zeroifnull("facility_level")
        log_charges = self.intercept + self.slope * F.col("log_nights") + effects
        clipped = F.least(
            F.greatest(log_charges, F.lit(-_LOG_LIMIT)), F.lit(_LOG_LIMIT)
        )
        return stays_with_effects.select(
            *stays.columns, F.exp(clipped).alias("expected_charges")
        )


def predict_charges(stays: DataFrame, cutoff: date) -> DataFrame:
    """For stays with positive charges, train on admissions before ``cutoff`` and predict those on or after it."""
    charged_stays = materialize(
        stays.filter(F.col("total_facility_charges") > 0).select(
            "hospital_claim_id",
            "drg_code",
            "facility_id",
            "nights",
            "admission_date",
            "total_facility_charges",
        )
    )
    is_training = F.col("admission_date") < cutoff
    return (
        ChargeModel.fit(charged_stays.filter(is_training))
        .predict(charged_stays.filter(~is_training))
        .select(
            "hospital_claim_id",
            F.col("total_facility_charges").alias("actual_charges"),
            "expected_charges",
        )
    )

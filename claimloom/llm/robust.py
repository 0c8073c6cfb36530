"""Minimum covariance determinant (MCD) estimation for many cohorts at once, using only native Spark expressions.

The estimate is the mean and covariance of the fixed-size subset of a cohort with the smallest covariance determinant.
It is found by concentration steps, or C-steps (Rousseeuw and Van Driessen, 1999): select the points nearest to the
current estimate and refit. Each step scans all points but shuffles only partial sums, so large cohorts cause no skew.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property
from itertools import combinations_with_replacement, product
from math import inf, sqrt
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimloom.llm.expressions import integer_divide
from claimloom.operators.skew import LookupTable
from claimloom.session import materialize

# Convergence tolerance: iterate while a C-step lowers any cohort's log determinant by more than this.
_TOLERANCE = 0.05
# Points are aggregated into log-scale buckets ("shells") of squared distance, this many per factor of e. The bucket at
# the subset boundary gets a fractional weight, which also handles ties.
_SHELLS = 16
# The final estimate uses all points within this distance quantile of the raw estimate.
_REWEIGHTING_QUANTILE = 0.975
# Number of C-steps run from every initial estimate before continuing with only the best.
_TRIAL_STEPS = 2
_TRIAL_KEY = ["cohort", "start"]


def chi_square_quantile(probability: float, dof: int) -> float:
    """Approximate the chi-square quantile for ``dof`` degrees of freedom with the Wilson-Hilferty transformation."""
    return dof * _wilson_hilferty_normal(dof).inv_cdf(probability) ** 3


def _wilson_hilferty_normal(dof: int) -> NormalDist:
    return NormalDist(1 - 2 / (9 * dof), sqrt(2 / (9 * dof)))


class MinCovDet:
    """MCD estimator for an array column ``point`` with one element per entry of ``min_stddevs``.

    The squares of ``min_stddevs`` are added to the variances. This regularisation keeps the covariance invertible when
    most points are identical, and sets the scale below which differences are negligible. ``coverage`` is the fraction
    of points that must be inliers.
    """

    def __init__(self, min_stddevs: Sequence[float], coverage: float = 0.6) -> None:
        if not 0.5 <= coverage < 1 or min(min_stddevs) <= 0:
            raise ValueError(
                "The coverage must be from 0.5 to below 1, and the least spreads positive."
            )
        self.least_spreads = min_stddevs
        self.coverage = coverage
        self.dimensions = len(min_stddevs)
        self._axes = range(self.dimensions)
        self._pairs = list(combinations_with_replacement(self._axes, 2))

    def fit(self, points: DataFrame) -> LookupTable:
        """Fit each cohort's ``centre`` and row-major ``precision`` matrix from non-null ``(cohort, point)`` rows."""
        points = materialize(
            points.select("cohort", "point").repartitionByRange(
                "cohort", F.xxhash64("point")
            )
        )
        trial_points = points.withColumn(
            "start", F.explode(F.lit(list(range(2 * self.dimensions + 1))))
        )
        models = LookupTable(self._starts(points), _TRIAL_KEY)
        for _ in range(_TRIAL_STEPS):
            models = LookupTable(
                self._concentrate(models.onto(trial_points, "inner"), _TRIAL_KEY),
                _TRIAL_KEY,
            )

        best = F.min(F.struct("log_determinant", "centre", "precision")).alias("best")
        raw = LookupTable(
            models.table.groupBy("cohort").agg(best).select("cohort", "best.*"),
            ["cohort"],
        )
        gain = inf
        while gain > _TOLERANCE:
            raw = LookupTable(
                self._concentrate(raw.onto(points), ["cohort"]),
                ["cohort"],
                most_gain=F.max("gain"),
            )
            gain = raw.measures["most_gain"] or 0

        is_inlier = self.squared_distance <= chi_square_quantile(
            _REWEIGHTING_QUANTILE, self.dimensions
        )
        final = raw
        # Reweight twice: outliers inflate the raw covariance, and some inflation remains after the first pass.
        for _ in range(2):
            sums = (
                final.onto(points).filter(is_inlier).groupBy("cohort").agg(*self._sums)
            )
            final = LookupTable(
                self._models(sums, ["cohort"], _REWEIGHTING_QUANTILE).drop(
                    "log_determinant"
                ),
                ["cohort"],
            )
        return final

    @cached_property
    def squared_distance(self) -> Column:
        """The squared Mahalanobis distance of ``point`` from ``centre`` under ``precision``."""
        terms = (
            f"{1 + (i != j)} * precision[{i * self.dimensions + j}]"
            f" * (point[{i}] - centre[{i}]) * (point[{j}] - centre[{j}])"
            for i, j in self._pairs
        )
        return F.abs(F.expr(" + ".join(terms)))

    @cached_property
    def _moments(self) -> dict[str, str]:
        """Sufficient statistics for the mean and covariance, mapping each column name to the SQL expression to sum."""
        first_order = {f"sum_{i}": f"point[{i}]" for i in self._axes}
        return {
            "points": "1D",
            **first_order,
            **{f"sum_{i}_{j}": f"point[{i}] * point[{j}]" for i, j in self._pairs},
        }

    @cached_property
    def _sums(self) -> list[Column]:
        return [
            F.expr(f"sum({term}) AS {name}") for name, term in self._moments.items()
        ]

    def _starts(self, points: DataFrame) -> DataFrame:
        """Compute initial estimates from each full cohort and from its points on either side of each axis mean.

        A cluster of outliers lies on one side of some axis, so at least one initial subset excludes it.
        """
        means = F.array(*(F.avg(F.col("point")[i]) for i in self._axes)).alias("centre")
        sides = (
            F.when(F.col("point")[i] > F.col("centre")[i], 2 * i + 2).otherwise(
                2 * i + 1
            )
            for i in self._axes
        )
        with_means = LookupTable(points.groupBy("cohort").agg(means), ["cohort"]).onto(
            points
        )
        subsets = with_means.withColumn("start", F.explode(F.array(F.lit(0), *sides)))
        return self._models(
            subsets.groupBy(_TRIAL_KEY).agg(*self._sums), _TRIAL_KEY, share=1
        )

    def _concentrate(self, points: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Run one C-step, refitting each model on its nearest points; ``gain`` is the decrease in log determinant."""
        bucket = F.floor(_SHELLS * F.log(self.squared_distance + 0.01)).alias("shell")
        bucket_sums = points.groupBy(
            *keys, F.col("log_determinant").alias("earlier"), bucket
        ).agg(*self._sums)
        model_window = Window.partitionBy(*keys)
        preceding_count = F.sum("points").over(model_window.orderBy("shell")) - F.col(
            "points"
        )
        remaining = self.coverage * F.sum("points").over(model_window) - preceding_count
        support = bucket_sums.withColumn(
            "part", F.least(remaining / F.col("points"), F.lit(1.0))
        ).filter("part > 0")
        sums = support.groupBy(*keys, "earlier").agg(
            *(F.expr(f"sum(part * {n}) AS {n}") for n in self._moments)
        )
        models = self._models(sums, [*keys, "earlier"], self.coverage)
        return models.withColumn(
            "gain", F.col("earlier") - F.col("log_determinant")
        ).drop("earlier")

    def _models(self, sums: DataFrame, keys: Sequence[str], share: float) -> DataFrame:
        """Build models from sums over the nearest ``share`` of the points, with a Gaussian consistency correction."""
        consistency_factor = 1.0
        if share < 1:
            cutoff = chi_square_quantile(share, self.dimensions)
            dof = self.dimensions + 2
            consistency_factor = share / _wilson_hilferty_normal(dof).cdf(
                (cutoff / dof) ** (1 / 3)
            )
        covariances = [
            f"{consistency_factor}D * (sum_{min(i, j)}_{max(i, j)} - sum_{i} * sum_{j} / points) / points"
            for i, j in product(self._axes, repeat=2)
        ]
        return self._inverted(
            sums, keys, [f"sum_{i} / points" for i in self._axes], covariances
        )

    def _inverted(
        self,
        df: DataFrame,
        keys: Sequence[str],
        means: list[str],
        covariances: list[str],
    ) -> DataFrame:
        for i, min_stddev in enumerate(self.least_spreads):
            covariances[i * self.dimensions + i] += f" + {min_stddev**2}D"
        centre, covariance = (
            f"array({', '.join(entries)})" for entries in (means, covariances)
        )
        df = df.selectExpr(*keys, f"{centre} AS centre", f"{covariance} AS covariance")
        return df.select(*keys, "centre", F.inline(F.array(self._inverse)))

    @cached_property
    def _inverse(self) -> Column:
        """The ``precision`` and ``log_determinant`` of ``covariance``, computed by in-place Gauss-Jordan elimination."""
        size = self.dimensions

        def eliminate(state: Column, k: Column) -> Column:
            matrix = state.precision
            pivot = matrix[k * size + k]

            def update_entry(value: Column, index: Column) -> Column:
                i, j = integer_divide(index, size), index % size
                return (
                    F.when(i == k, F.when(j == k, 1.0).otherwise(value) / pivot)
                    .when(j == k, -value / pivot)
                    .otherwise(
                        value - matrix[i * size + k] * matrix[k * size + j] / pivot
                    )
                )

            log_det = state.log_determinant + F.log(pivot)
            return F.struct(
                F.transform(matrix, update_entry).alias("precision"),
                log_det.alias("log_determinant"),
            )

        initial = F.struct("covariance", F.lit(0.0)).cast(
            "struct<precision: array<double>, log_determinant: double>"
        )
        return F.aggregate(F.lit(list(self._axes)), initial, eliminate)

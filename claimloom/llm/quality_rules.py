"""Quality rules: two fixed thresholds, then robust multivariate outlier detection per language and source.

Each document is represented as a vector of text statistics, transformed to be roughly normal. It is rejected if its
Mahalanobis distance from its cohort's minimum covariance determinant (MCD) estimate is too large. MCD is robust to
low-quality documents, and fitting per cohort avoids penalising traits that are typical of a language or source. Only
native Spark expressions are used.
"""

from __future__ import annotations

import re
import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.llm.expressions import (
    WORD_PATTERN,
    count_matches,
    let,
    null_to_empty,
    extract_words,
)
from claimloom.llm.robust import MinCovDet, chi_square_quantile
from claimloom.llm.rows import join_annotations, document_key, exclude_keys
from claimloom.operators.skew import LookupTable
from claimloom.session import materialize

# Maps each feature expression to its minimum standard deviation within a cohort. Proportions use the arcsine square
# root transform to stabilise their variance. Many good documents have no symbols or duplicate lines while a few have
# some, so the minimums are large enough to tolerate an address, a formula or a refrain. In a cohort without repetition,
# duplicate lines alone reject a document above 66%, and repeated words alone above 53%.
FEATURES = {
    "ln(word_chars / n_words)": 0.03,
    "asin(sqrt(n_symbols / word_chars))": 0.04,
    "asin(sqrt(n_capitals / word_chars))": 0.05,
    "asin(sqrt(n_signs / word_chars))": 0.06,
    "asin(sqrt(n_dup_lines / n_lines))": 0.15,
    "asin(sqrt(n_repeat_words / n_words))": 0.13,
}
STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality filter."""

    min_words: int = 50
    max_repeat_percent: int = 50
    # False positive rate of the outlier test for a normally distributed cohort.
    false_alarms: float = 1e-6
    # Fraction of each cohort assumed to be inliers (the MCD support fraction).
    coverage: float = 0.6
    # A (language, source) cohort with fewer distinct documents falls back to its language, then to the whole corpus.
    min_cohort: int = 50


def judge_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Add the ``STATISTICS``, ``base_failed``, ``kept`` and ``distance`` to rows ``(doc_id, text, lang, source)``.

    The statistics are ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (count of ``#*$%&|<>``),
    ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and ``n_repeat_words`` (words in a trigram that
    occurs more than once). A document that fails the fixed thresholds is rejected and has a null distance.

    Null text has no words, and a null language or source is treated as a separate value. Duplicates count once when
    fitting, and duplicate rows get the same result. If the corpus is too small to fit a model, only the fixed
    thresholds apply. Empty input returns no rows.
    """
    return join_annotations(docs, _key(), _apply_rules(docs, rules))


def keep_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return the rows that pass ``judge_quality``, unchanged."""
    return exclude_keys(docs, _key(), _apply_rules(docs, rules).filter("not kept"))


def _key() -> Column:
    return document_key("text", "lang", "source")


def _apply_rules(docs: DataFrame, rules: QualityRules) -> DataFrame:
    too_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    base_failed = (F.col("n_words") < max(rules.min_words, 1)) | too_repetitive
    stats = materialize(_compute_statistics(docs).distinct()).withColumn(
        "base_failed", base_failed
    )
    stats = stats.withColumn(
        "point", F.when(~F.col("base_failed"), F.array(*map(F.expr, FEATURES)))
    )

    points = materialize(
        stats.filter("not base_failed").select("origin", "point").distinct()
    )
    cohort_lookup, cohort_points = _assign_cohorts(points, rules.min_cohort)
    estimator = MinCovDet(list(FEATURES.values()), rules.coverage)
    with_models = estimator.fit(cohort_points).onto(cohort_lookup.onto(stats))

    is_outlier = estimator.squared_distance > chi_square_quantile(
        1 - rules.false_alarms, len(FEATURES)
    )
    passed = ~F.col("base_failed") & ~F.coalesce(is_outlier, F.lit(False))
    distance = F.sqrt(estimator.squared_distance)
    return with_models.select(
        "key",
        *STATISTICS,
        "base_failed",
        passed.alias("kept"),
        distance.alias("distance"),
    )


def _compute_statistics(docs: DataFrame) -> DataFrame:
    lines = F.filter(
        F.split(null_to_empty("text"), "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    origin = F.struct("lang", "source").alias("origin")
    parsed = docs.select(
        _key().alias("key"),
        origin,
        "text",
        extract_words("text").alias("words"),
        lines.alias("lines"),
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": count_matches("text", "[#*$%&|<>]"),
        "n_capitals": count_matches("text", r"\p{Lu}"),
        "n_signs": count_matches(
            "text", f"[{re.escape(string.punctuation + string.digits)}]"
        ),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(F.col("words")),
    }
    return parsed.select(
        "key",
        "origin",
        *(count.cast("long").alias(name) for name, count in counts.items()),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words that belong to a repeated trigram.

    Sorting the trigrams by a 64-bit hash makes duplicates adjacent, which avoids quadratic time.
    """

    def hash_trigram(i: Column) -> Column:
        return F.struct(
            F.xxhash64(words[i], words[i + 1], words[i + 2]).alias("hash"),
            i.alias("at"),
        )

    def count_repeated_positions(ngrams: Column) -> Column:
        duplicates = F.filter(
            F.sequence(F.lit(1), F.size(ngrams) - 1),
            lambda i: ngrams[i].hash == ngrams[i - 1].hash,
        )
        positions = F.transform(
            duplicates,
            lambda i: F.array(
                *(ngrams[j].at + k for j in (i - 1, i) for k in range(3))
            ),
        )
        return F.size(F.array_distinct(F.flatten(positions)))

    sorted_trigrams = F.sort_array(
        F.transform(F.sequence(F.lit(0), F.size(words) - 3), hash_trigram)
    )
    return F.when(
        F.size(words) > 3, let(sorted_trigrams, count_repeated_positions)
    ).otherwise(0)


def _assign_cohorts(points: DataFrame, min_size: int) -> tuple[LookupTable, DataFrame]:
    """Return a lookup from each ``origin`` to its ``cohort``, and the points of every cohort in use."""
    origin = F.col("origin")
    fallback_levels = (
        F.to_json(origin),
        F.to_json(F.array(origin.lang)),
        F.lit("corpus"),
    )
    cohort_ids = F.array(*map(F.xxhash64, fallback_levels))
    candidates = (
        points.groupBy("origin")
        .count()
        .select("*", F.posexplode(cohort_ids).alias("width", "cohort"))
    )
    eligible = (
        candidates.groupBy("cohort")
        .agg(F.sum("count").alias("points"))
        .filter(F.col("points") >= min_size)
    )
    assignments = (
        candidates.join(eligible, "cohort")
        .groupBy("origin")
        .agg(F.min_by("cohort", "width").alias("cohort"))
    )
    cohort_lookup = LookupTable(assignments, ["origin"])
    active_cohorts = LookupTable(
        cohort_lookup.table.select("cohort").distinct(), ["cohort"]
    )
    return cohort_lookup, active_cohorts.onto(
        points.select(F.explode(cohort_ids).alias("cohort"), "point"), "inner"
    )

"""Licence detection: match normalised passages against licence templates by the Dice coefficient of word bigrams.

Two sets can reach a coefficient t only if their overlap, and hence the smaller set, is at least t / (2 - t) times the
size of the larger set. This bound prunes templates without false negatives at three levels: per document (which usually
leaves no candidates), per passage end offset, and per passage by size. It also limits how large a passage can get and
still match a template. The scan uses only native Spark expressions and needs no shuffle.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom.llm.expressions import let, null_to_empty, extract_words
from claimloom.llm.license_templates import TERMS, LicenseTemplate, standard_templates
from claimloom.llm.rows import unpack_rows

# Letters and digits; a version number such as 2.0 is one word.
_WORD_PATTERN = r"[\p{L}\p{N}]++(?:\.[0-9]++)?"
# Copyright holder statements, which are stripped because they differ between copies of a licence.
_COPYRIGHT_PATTERN = r"copyright +(?:\(c\)|©|[0-9]{4})(?:(?!all rights)[^.\n]){0,200}+"
# Maps spelling variants to their canonical form.
_SPELLING_REPLACEMENTS = {
    "licenc": "licens",
    "https:": "http:",
    "non-commercial": "noncommercial",
}
# Line and sentence boundaries, used to split a text into segments.
_SEGMENT_BOUNDARY = r"\n|(?<=[.!?])\s+"
_TEMPLATES_SCHEMA = (
    "array<struct<license: string, strictness: int, bigrams: array<string>>>"
)
# Accumulator for the scan over segments. Offsets are measured in words.
_SCAN_STATE_SCHEMA = """struct<
    place: int,
    last_word: string,
    passages: array<struct<start: int, bigrams: array<string>>>,
    matches: array<struct<dice: double, strictness: int, license: string, start: int, stop: int>>
>"""


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] | None = None,
    threshold: float = 0.8,
) -> DataFrame:
    """Detect licences in ``text`` and add the ``license``, ``dice``, ``licenses`` and ``terms`` columns.

    A passage is any run of consecutive lines or sentences, up to the whole text. It is assigned the licence of its most
    similar template if the Dice coefficient is at least ``threshold``, unless most of its words overlap a passage that
    matches another licence better. ``licenses`` lists all detected licences and ``terms`` is their most restrictive
    category. ``license`` and ``dice`` describe the best match; ties go to the stricter terms, then to the name that
    sorts last. Case, punctuation, line wrapping and copyright holders are ignored.

    Unmatched text, including null or empty text, yields an empty list and nulls. Rows are processed independently, so
    duplicates get the same result and empty input gives empty output. The templates are embedded in the query plan.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    templates = standard_templates() if templates is None else templates
    templates_col, vocabulary = _prepare_templates(docs.sparkSession, templates)
    # Subtract an epsilon so that floating-point error cannot prune a match exactly at the threshold.
    min_overlap = threshold / (2 - threshold) - 1e-9

    def find_matches(candidates: Column) -> Column:
        matches = _match_passages(F.col("text"), candidates, threshold, min_overlap)
        return F.when(
            F.size(candidates) > 0, let(matches, _drop_dominated_matches)
        ).otherwise(F.array())

    normalized = docs.select(
        F.struct("*").alias("row"), _normalize_text("text").alias("text")
    )
    known_bigrams = F.array_distinct(
        F.filter(
            _extract_bigrams(F.col("text")), lambda bigram: bigram.isin(vocabulary)
        )
    )
    matches = let(
        let(
            known_bigrams,
            lambda bigrams: _filter_candidate_templates(
                bigrams, templates_col, min_overlap
            ),
        ),
        find_matches,
    )
    # Explode a single-element array so that downstream filters and projections do not recompute the matches.
    scanned = normalized.select("row", F.explode(F.array(matches)).alias("matches"))
    output_columns = {
        "license": F.array_max("matches").license,
        "dice": F.array_max("matches").dice,
        "licenses": F.sort_array(F.array_distinct("matches.license")),
        "terms": F.get(F.lit(list(TERMS)), F.array_max("matches.strictness")),
    }
    return unpack_rows(scanned.withColumns(output_columns), list(output_columns))


def _normalize_text(text: Column | str) -> Column:
    text = F.regexp_replace(F.lower(null_to_empty(text)), _COPYRIGHT_PATTERN, "")
    for variant, canonical in _SPELLING_REPLACEMENTS.items():
        text = F.replace(text, F.lit(variant), F.lit(canonical))
    return text


def _extract_bigrams(text: Column) -> Column:
    return let(extract_words(text, _WORD_PATTERN), _pairs)


def _pairs(words: Column) -> Column:
    return F.transform(
        F.slice(words, 2, F.size(words)),
        lambda word, index: F.concat_ws(" ", words[index], word),
    )


def _filter_candidate_templates(
    bigrams: Column, templates: Column, min_overlap: float
) -> Column:
    """Return the templates that a subset of ``bigrams`` could match."""

    def is_candidate(template: Column) -> Column:
        min_shared = min_overlap * F.size(template.bigrams)
        return (F.size(bigrams) >= min_shared) & (
            F.size(F.array_intersect(template.bigrams, bigrams)) >= min_shared
        )

    return F.filter(templates, is_candidate)


def _match_passages(
    text: Column, templates: Column, threshold: float, min_overlap: float
) -> Column:
    """Match all passages against the templates in a single pass over the text's segments."""

    def find_matches_ending_at(stop: Column, passages: Column) -> Column:
        def match_passage(passage: Column, candidates: Column) -> Column:
            best_match = _find_best_match(passage.bigrams, candidates, min_overlap)
            return let(
                best_match,
                lambda match: match.withField("start", passage.start).withField(
                    "stop", stop
                ),
            )

        # The first passage is the longest, so its bigrams are a superset of all the others.
        candidate_templates = _filter_candidate_templates(
            F.get(passages, 0).bigrams, templates, min_overlap
        )
        best_matches = let(
            candidate_templates,
            lambda candidates: F.transform(
                passages, lambda passage: match_passage(passage, candidates)
            ),
        )
        return F.filter(best_matches, lambda match: match.dice >= threshold)

    def scan_segments(max_bigrams: Column) -> Column:
        def scan_segment(state: Column, words: Column) -> Column:
            def update_state(passages: Column) -> Column:
                offset = state.place + F.size(words)
                matches = F.concat(
                    state.matches, find_matches_ending_at(offset, passages)
                )
                return F.struct(
                    offset, F.element_at(words, -1), passages, matches
                ).cast(_SCAN_STATE_SCHEMA)

            return let(_extend_passages(state, words, max_bigrams), update_state)

        segments = F.transform(
            F.split(text, _SEGMENT_BOUNDARY),
            lambda segment: extract_words(segment, _WORD_PATTERN),
        )
        initial_state = F.struct(F.lit(0), F.lit(""), F.array(), F.array()).cast(
            _SCAN_STATE_SCHEMA
        )
        return F.aggregate(
            F.filter(segments, lambda words: F.size(words) > 0),
            initial_state,
            scan_segment,
        ).matches

    return let(
        F.array_max(F.transform(templates, lambda template: F.size(template.bigrams)))
        / min_overlap,
        scan_segments,
    )


def _extend_passages(state: Column, words: Column, max_bigrams: Column) -> Column:
    """Return the passages that end with the segment ``words``, longest first.

    Each passage contains the next, so two with the same bigram count have identical bigrams and only the shorter is
    kept. This bounds the number of passages no matter how often a line repeats.
    """

    def append_segment(segment_bigrams: Column) -> Column:
        def extend_passage(passage: Column) -> Column:
            new_bigrams = F.array_append(
                segment_bigrams, F.concat_ws(" ", state.last_word, words[0])
            )
            return passage.withField(
                "bigrams", F.array_union(passage.bigrams, new_bigrams)
            )

        new_passage = F.struct(
            state.place.alias("start"), segment_bigrams.alias("bigrams")
        )
        return F.concat(
            F.transform(state.passages, extend_passage), F.array(new_passage)
        )

    def prune_passages(passages: Column) -> Column:
        def should_keep(passage: Column, index: Column) -> Column:
            size = F.size(passage.bigrams)
            return (size <= max_bigrams) & ~size.eqNullSafe(
                F.array_size(F.get(passages, index + 1).bigrams)
            )

        return F.filter(passages, should_keep)

    return let(let(F.array_distinct(_pairs(words)), append_segment), prune_passages)


def _drop_dominated_matches(matches: Column) -> Column:
    """Drop licences that only match where another scores higher, since related licences can share text."""

    def is_undominated(match: Column) -> Column:
        def dominates_match(other: Column) -> Column:
            overlap = F.least(match.stop, other.stop) - F.greatest(
                match.start, other.start
            )
            is_better = (other.dice > match.dice) & (other.license != match.license)
            return is_better & (2 * overlap > match.stop - match.start)

        return ~F.exists(matches, dominates_match)

    def has_undominated_match(name: Column) -> Column:
        return F.exists(
            matches, lambda match: (match.license == name) & is_undominated(match)
        )

    detected_licenses = F.filter(
        F.array_distinct(matches.license), has_undominated_match
    )
    return let(
        detected_licenses,
        lambda names: F.filter(
            matches, lambda match: F.array_contains(names, match.license)
        ),
    )


def _find_best_match(bigrams: Column, templates: Column, min_overlap: float) -> Column:
    """Return the best ``(dice, strictness, license)`` among templates of compatible size, or null if there are none."""

    def has_compatible_size(template: Column) -> Column:
        sizes = F.size(bigrams), F.size(template.bigrams)
        return F.least(*sizes) >= min_overlap * F.greatest(*sizes)

    def score_template(template: Column) -> Column:
        dice = (
            2
            * F.size(F.array_intersect(bigrams, template.bigrams))
            / (F.size(bigrams) + F.size(template.bigrams))
        )
        return F.struct(
            dice.alias("dice"),
            template.strictness.alias("strictness"),
            template.license.alias("license"),
        )

    return F.array_max(
        F.transform(F.filter(templates, has_compatible_size), score_template)
    )


def _prepare_templates(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> tuple[Column, list[str]]:
    """Return the templates as a constant column, along with their bigram vocabulary.

    Templates are normalised the same way as documents. Those without bigrams are dropped.
    """
    records = [
        {
            "license": template.license,
            "strictness": TERMS.index(template.terms),
            "text": template.text,
        }
        for template in templates
    ]
    parsed = F.from_json(
        F.lit(json.dumps(records)),
        "array<struct<license: string, strictness: int, text: string>>",
    )
    df = spark.range(1, numPartitions=1).select(F.inline(parsed))
    df = df.select(
        "license",
        "strictness",
        F.array_distinct(_extract_bigrams(_normalize_text("text"))).alias("bigrams"),
    )
    prepared = [row.asDict() for row in df.collect() if row.bigrams]
    vocabulary = sorted(
        {bigram for template in prepared for bigram in template["bigrams"]}
    )
    return F.from_json(F.lit(json.dumps(prepared)), _TEMPLATES_SCHEMA), vocabulary

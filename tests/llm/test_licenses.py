"""Tests for license detection. The documents and their copyright holders are fictional."""

from __future__ import annotations

import random
import textwrap
from itertools import combinations, pairwise

import pytest

from claimloom.llm.license_templates import (
    STANDARD_TEXTS,
    LicenseTemplate,
    standard_templates,
)
from claimloom.llm.licenses import scan_licenses
from claimloom.llm.queries import document_licenses, read_corpus_table
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    assert_native_plan,
    make_edge_case_documents,
    generate_prose,
    table,
    with_clashing_columns,
    generate_words,
)
from tests.support import (
    assert_rows,
    get_test_data_dir,
    get_physical_plan,
    collect_sorted_values,
)


def run_license_scan(spark, texts, *options):
    return scan_licenses(
        table(spark, [(text,) for text in texts], "text string"), *options
    )


def test_detects_every_template_embedded_in_text(spark):
    rng = random.Random(7)
    prefix = generate_prose(rng, 90)
    suffix = generate_prose(rng, 90)
    expected = {
        f"{prefix}\n\n{template.text}\n\n{suffix}": template.license
        for template in standard_templates()
    }
    assert_rows(
        run_license_scan(spark, expected).select("text", "license", "dice"),
        [(*pair, 1.0) for pair in expected.items()],
    )


def test_detects_full_licenses_without_blank_lines_and_excludes_similar_licenses(spark):
    rng = random.Random(7)
    prefix = generate_prose(rng, 400)
    suffix = generate_prose(rng, 400)
    expected = {}
    for license_id, text in STANDARD_TEXTS.items():
        paragraphs = [" ".join(paragraph.split()) for paragraph in text.split("\n\n")]
        single_line = " ".join(paragraphs)
        for layout in (
            "\n".join(paragraphs),
            text.replace("\n\n", "\n"),
            textwrap.fill(single_line, 30),
        ):
            expected[f"{prefix}\n{layout}\n{suffix}"] = [license_id]
        expected[f"{prefix} {single_line} {suffix}".replace("\n", " ")] = [license_id]
    license_ids = ["BSD-2-Clause", "BSD-3-Clause", "MIT"]
    expected["\n".join([prefix, *map(STANDARD_TEXTS.get, license_ids), suffix])] = (
        license_ids
    )
    expected[
        "Once more\n" * 5000
        + STANDARD_TEXTS["MIT"].replace("\n\n", "\n")
        + f"\n{suffix}"
    ] = ["MIT"]
    assert_rows(
        run_license_scan(spark, expected).select("text", "licenses", "dice"),
        [(*pair, 1.0) for pair in expected.items()],
    )


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_best_score_matches_brute_force_over_line_ranges(spark, threshold):
    rng = random.Random(7)
    template_words = generate_words(rng, 30)
    template_bigrams = set(pairwise(template_words))
    texts = []
    for _ in range(60):
        boundaries = [0, *sorted(rng.sample(range(1, 30), rng.randrange(20))), 30]
        lines = [
            " ".join(template_words[start:stop]) for start, stop in pairwise(boundaries)
        ]
        for _ in range(6):
            insert_pos = rng.randrange(len(lines) + 1)
            lines[insert_pos:insert_pos] = [
                " ".join(generate_words(rng, rng.randrange(6)))
            ] * rng.choice([1, 1, 20])
        texts.append("\n".join(lines))

    def compute_best_dice(text: str) -> float | None:
        lines = text.split("\n")
        bigram_sets = (
            set(pairwise(" ".join(lines[a:b]).split()))
            for a, b in combinations(range(len(lines) + 1), 2)
        )
        dice = max(
            2 * len(bigrams & template_bigrams) / (len(bigrams) + len(template_bigrams))
            for bigrams in bigram_sets
        )
        return dice if dice >= threshold else None

    templates = [LicenseTemplate("Imaginary", "permissive", " ".join(template_words))]
    assert_rows(
        run_license_scan(spark, texts, templates, threshold).select("text", "dice"),
        [(text, compute_best_dice(text)) for text in texts],
    )


def test_tolerates_layout_spelling_and_holder_changes_and_ignores_passing_mentions(
    spark,
):
    paragraphs = (
        STANDARD_TEXTS["MIT"].replace("sublicense", "sublicence").upper().split("\n\n")
    )
    comment = "\n#\n".join(
        textwrap.indent(textwrap.fill(paragraph, 50), "# ") for paragraph in paragraphs
    )
    expected = {
        f"# Copyright (c) 2031 Nobody In Particular\n{comment}\n\nprint('hello')": (
            ["MIT"],
            "permissive",
        ),
        "Copyright 2031 Nobody, all rights reserved": (
            ["All-Rights-Reserved"],
            "proprietary",
        ),
        "Hi. Released under the MIT Licence! Licensed under CC BY-NC 4.0": (
            ["CC-BY-NC-4.0", "MIT"],
            "non-commercial",
        ),
        "We asked whether it was ever released under the MIT License or sold, and nobody knew.": (
            [],
            None,
        ),
        "This work is licensed under the Imaginary License.": ([], None),
    }
    assert_rows(
        run_license_scan(spark, expected).select("text", "licenses", "terms"),
        [(k, *v) for k, v in expected.items()],
    )


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_pruned_scan_matches_brute_force_over_templates(spark, threshold):
    rng = random.Random(7)
    template_word_lists = [
        generate_words(rng, size) for size in (1, 2, 3, 4, 5, 7, 10, 20, 40, 80)
    ]
    texts = [
        " ".join(
            words[rng.randrange(len(words) // 2 + 1) :]
            + generate_words(rng, rng.randrange(len(words)))
        )
        for words in template_word_lists * 30
    ]

    def compute_best_dice(text: str) -> float | None:
        bigrams = set(pairwise(text.split()))
        dice = max(
            2 * len(bigrams & template_bigrams) / (len(bigrams) + len(template_bigrams))
            for template_bigrams in map(set, map(pairwise, template_word_lists))
            if template_bigrams
        )
        return dice if dice >= threshold else None

    templates = [
        LicenseTemplate(str(i), "permissive", " ".join(words))
        for i, words in enumerate(template_word_lists)
    ]
    assert_rows(
        run_license_scan(spark, texts, templates, threshold).select("text", "dice"),
        [(text, compute_best_dice(text)) for text in texts],
    )


def test_flags_exactly_the_corpus_documents_with_notices_without_shuffle(spark):
    data_dir = get_test_data_dir("sf0.01")
    licenses_df = document_licenses(spark, data_dir)
    with_notice_df = read_corpus_table(spark, data_dir).filter(
        "text rlike '(?i)license|rights reserved'"
    )
    assert (
        collect_sorted_values(licenses_df.filter("license is not null"), "doc_id")
        == collect_sorted_values(with_notice_df, "doc_id")
        != []
    )
    assert "Exchange" not in get_physical_plan(licenses_df)
    assert_native_plan(licenses_df)


def test_edge_case_documents_have_no_license_and_empty_input_returns_no_rows(spark):
    licenses_df = scan_licenses(
        with_clashing_columns(table(spark, make_edge_case_documents()))
    )
    assert collect_sorted_values(
        licenses_df, "license", "dice", "licenses", "terms"
    ) == [(None, None, [], None)] * len(make_edge_case_documents())
    assert_conflicting_columns_preserved(licenses_df)
    assert run_license_scan(spark, []).isEmpty()
    assert collect_sorted_values(
        run_license_scan(spark, ["All rights reserved"], []), "license"
    ) == [(None,)]

"""Tests for URL filtering. All hosts and pages are synthetic."""

from __future__ import annotations

import random

from claimloom.llm.queries import URL_RULE_MATCHES_SQL, URL_RULES, url_verdicts
from claimloom.llm.urls import TemplateTreeConfig, classify_urls
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    run_duckdb_query,
    table,
    with_clashing_columns,
    generate_words,
)
from tests.support import (
    assert_rows,
    get_test_data_dir,
    collect_rows,
    collect_sorted_values,
)

RULE_COLUMNS = ["page_id", "host", "path", "rule", "if(rule is null, null, verdict)"]


def run_url_classification(
    spark, urls, labelled=(), rules=(), preprocess=lambda pages: pages, **config_kwargs
):
    return classify_urls(
        preprocess(table(spark, list(enumerate(urls)), "page_id long, url string")),
        table(spark, list(labelled), "url string, bad boolean"),
        table(spark, list(rules), "host string, path string, verdict string"),
        TemplateTreeConfig(**config_kwargs),
    )


def test_predefined_rules_match_reference_sql(spark):
    data_dir = get_test_data_dir("sf0.01")
    verdicts = url_verdicts(spark, data_dir)
    assert_rows(
        verdicts.selectExpr(*RULE_COLUMNS),
        run_duckdb_query(URL_RULE_MATCHES_SQL, pages=data_dir),
    )
    assert verdicts.filter("rule is null and verdict = 'block'").count() < 5


def test_longest_host_or_parent_domain_rule_applies_to_edge_case_urls(spark):
    long_path = "/a" * 50_000
    expected = {
        "https://WWW.Example.com/en/1?x=/es/": (
            "www.example.com",
            "/en/1",
            "www.example.com/en/",
            "allow",
        ),
        "https://a.b.example.com/en/#top": (
            "a.b.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "https://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com?to=http://x.net/es/": ("example.com", "", None, "allow"),
        "://É.net/fr/\n": ("É.net", "/fr/\n", "net/fr/", "block"),
        "http://tied.org/": ("tied.org", "/", "tied.org/", "block"),
        f"http://x.org{long_path}": ("x.org", long_path, None, "allow"),
        "example.net/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rules = [
        *URL_RULES * 2,
        ("tied.org", "/", "allow"),
        ("Tied.org", "/", "block"),
        (None, "/", "block"),
    ]
    result = run_url_classification(
        spark,
        [*expected] * 2,
        [(None, True), ("", None)],
        rules,
        with_clashing_columns,
        levels=1,
    )
    assert_rows(
        result.select("url", "host", "path", "rule", "verdict"),
        [(k, *v) for k, v in expected.items()] * 2,
    )
    assert_conflicting_columns_preserved(result, {"host"})


def test_templates_generalize_labels_to_unseen_urls(spark):
    rng = random.Random(3)
    bad_rates = {
        "http://a.org/news/{number}.html": 0.05,
        "http://a.org/blog/{number}.html": 0.05,
        "http://a.org/ads/{slug}": 0.95,
        "http://a.org/promo/{slug}": 0.95,
        "http://b.org/ads/{slug}": 0.05,
        "http://c.org/{slug}/profile": 0.05,
        "http://c.org/{slug}/track-{number}": 0.95,
        "http://d.org/{id}": 0.95,
    }

    def generate_url(pattern: str) -> str:
        slug = "-".join(generate_words(rng, 4))
        identifier = f"a1{rng.getrandbits(64):016x}"
        return pattern.format(number=rng.randrange(10**6), slug=slug, id=identifier)

    labelled = [
        (generate_url(pattern), rng.random() < rate)
        for pattern, rate in bad_rates.items()
        for _ in range(60)
    ]
    labelled.append(("http://once.org/a/b", True))
    held_out = {
        generate_url(pattern): "block" if rate > 0.5 else "allow"
        for pattern, rate in bad_rates.items()
    }
    held_out |= {"http://once.org/a/b": "allow", "http://unknown.org/ads/x": "allow"}
    result = run_url_classification(spark, list(held_out), labelled)
    assert dict(collect_sorted_values(result, "url", "verdict")) == held_out
    assert [
        template
        for (template,) in collect_rows(result.orderBy("page_id").select("template"))
    ][:8] == [
        *["/{blog,+1}/{n}.html"] * 2,
        *["/{ads,+1}/*"] * 2,
        "/ads/*",
        "/*/profile",
        "/*/track-{n}",
        "/{id}",
    ]


def test_empty_input_returns_no_rows(spark):
    assert run_url_classification(spark, []).isEmpty()

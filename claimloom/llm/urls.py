"""URL filters: explicit rules first, then a tree of path templates learned per host from labelled pages.

The tree is built one path level at a time. Numbers and ids are replaced with wildcards up front. Sibling branches
whose labels do not differ significantly are merged, so their subtrees pool their label counts; those that do differ
are merged with siblings of similar purity. A leaf is a template such as ``/shop/*/{n}.html``, and it is blocked when
its smoothed bad-page rate reaches a threshold. The tree is built from counts per distinct path shape.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.llm.expressions import null_to_empty
from claimloom.llm.rows import unpack_rows
from claimloom.operators.skew import LookupTable
from claimloom.session import materialize, materialize_and_measure

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
# Applied to a path in order: escape literal wildcard characters, replace hex ids and UUIDs, then replace other numbers.
_VARIABLE_PARTS = (
    (r"\*", "%2A"),
    (r"\{", "%7B"),
    (
        r"(?<![0-9A-Za-z%-])(?=[-A-Fa-f]*+[0-9])(?=[-0-9]*+[A-Fa-f])[-0-9A-Fa-f]{8,}+(?![A-Za-z])",
        "{id}",
    ),
    (r"(?<!%|%.)[0-9]+", "{n}"),
)
_COUNT_COLUMNS = ("pages", "labelled", "bad")
_NODE_KEY = ["host", "template"]
_PURITY_BANDS = 5


@dataclass(frozen=True)
class TemplateTreeConfig:
    """Parameters for building the template tree and classifying its templates."""

    # A template is blocked when its smoothed bad-page rate is at or above this threshold.
    purity: float = 0.6
    # Weight of the prior from the rest of the tree, as a pseudo-count of labels.
    smoothing: float = 5.0
    # Chi-square critical value for a branch to differ from its siblings (1% significance level).
    significance: float = 6.63
    # Minimum label count for a branch to be significant. A segment seen on fewer pages is treated as variable.
    support: int = 3
    # Path levels beyond this depth are treated as a single final segment.
    levels: int = 8


def extract_host(url: Column | str) -> Column:
    """Extract the host (after the first ``://``, up to ``/``, ``?`` or ``#``), ASCII-lowercased; empty if missing."""
    return _ascii_lower(F.regexp_extract(null_to_empty(url), _HOST_AND_PATH, 1))


def extract_path(url: Column | str) -> Column:
    """Extract the path (after the host, up to ``?`` or ``#``); empty if there is no host."""
    return F.regexp_extract(null_to_empty(url), _HOST_AND_PATH, 2)


def _ascii_lower(text: Column | str) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def classify_urls(
    pages: DataFrame,
    labelled_urls: DataFrame,
    rules: DataFrame,
    config: TemplateTreeConfig = TemplateTreeConfig(),
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``bad_share`` to pages with a ``url`` column.

    ``rules`` has rows ``(host, path, verdict)``. A rule matches its host and all subdomains by path prefix. The longest
    matching rule takes precedence, with ties going to 'block'. Unmatched pages get the verdict of their template,
    learned from the ``labelled_urls`` rows ``(url, bad)``.

    A null URL, or one without ``://``, has an empty host and path. Rules and labels with nulls are ignored, and labels
    are not deduplicated. Without labels, every page not blocked by a rule is allowed. Empty ``pages`` returns no rows.
    """
    parsed = pages.select(
        F.struct("*").alias("row"),
        extract_host("url").alias("host"),
        extract_path("url").alias("path"),
    )
    templates = LookupTable(
        learn_path_templates(pages, labelled_urls, config), ["host", "shape"]
    )
    enriched = templates.onto(
        parsed.withColumn("shape", _path_shape(F.col("path"), config))
    )
    enriched = LookupTable(
        _rules_by_host(templates.table.select("host").distinct(), rules), ["host"]
    ).onto(enriched)

    best_match = F.array_max(
        F.filter("rules", lambda rule: F.col("path").startswith(rule.path))
    )
    prediction = F.when(F.col("bad_share") >= config.purity, "block").otherwise("allow")
    enriched = enriched.withColumns(
        {"rule": best_match.rule, "verdict": F.coalesce(best_match.verdict, prediction)}
    )
    return unpack_rows(
        enriched, ["host", "path", "rule", "verdict", "template", "bad_share"]
    )


def _rules_by_host(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """Collect the ``rules`` for each host and its parent domains, as structs that sort by precedence."""
    rules = (
        rules.select(_ascii_lower("host").alias("domain"), "path", "verdict")
        .dropna()
        .distinct()
    )
    rule_name = F.concat("domain", "path")
    rule_struct = F.struct(
        F.length(rule_name).alias("length"), "verdict", rule_name.alias("rule"), "path"
    )
    domain_rules = rules.groupBy("domain").agg(
        F.collect_list(rule_struct).alias("rules")
    )
    by_domain = LookupTable(
        domain_rules, ["domain"], parts=F.max(F.size(F.split("domain", r"\.")))
    )
    suffixes = (
        F.substring_index("host", ".", -1 - dots)
        for dots in range(by_domain.measures["parts"] or 1)
    )
    domains = hosts.select(
        "host", F.explode(F.array_distinct(F.array(*suffixes))).alias("domain")
    )
    return (
        by_domain.onto(domains, "inner")
        .groupBy("host")
        .agg(F.flatten(F.collect_list("rules")).alias("rules"))
    )


def _path_shape(path: Column, config: TemplateTreeConfig) -> Column:
    """Split a path into segments, replacing ids and numbers with wildcards. Trailing slashes are ignored."""
    normalized = reduce(
        lambda text, substitution: F.regexp_replace(text, *substitution),
        _VARIABLE_PARTS,
        path,
    )
    return F.split(F.btrim(normalized, F.lit("/")), "/", config.levels + 1)


def learn_path_templates(
    pages: DataFrame,
    labelled_urls: DataFrame,
    config: TemplateTreeConfig = TemplateTreeConfig(),
) -> DataFrame:
    """Learn the ``template`` and its smoothed ``bad_share`` for each ``host`` and path ``shape`` in either input."""
    page_counts = pages.select("url", F.lit(1), F.lit(0), F.lit(0))
    labels = (
        labelled_urls.select("url", F.lit(0), F.lit(1), F.col("bad").cast("int"))
        .toDF("url", *_COUNT_COLUMNS)
        .dropna()
    )
    shapes = labels.union(page_counts).groupBy(
        extract_host("url").alias("host"),
        _path_shape(extract_path("url"), config).alias("shape"),
    )
    shapes, metrics = materialize_and_measure(
        shapes.agg(*_sums()),
        depth=F.max(F.size("shape")),
        labels=F.sum("labelled"),
        bad_labels=F.sum("bad"),
    )

    corpus_node = _node(
        F.lit(metrics["labels"] or 0), F.lit(metrics["bad_labels"] or 0), F.lit(0.0)
    )
    roots = (
        shapes.groupBy("host")
        .agg(*_sums())
        .select("host", _child_node(corpus_node, config).alias("node"))
    )
    frontier = (
        LookupTable(roots, ["host"]).onto(shapes).withColumn("template", F.lit("/"))
    )
    leaves = []
    for level in range(metrics["depth"] or 1):
        expanded = materialize(_grow_tree_level(frontier, level, config))
        leaves.append(expanded.filter("is_leaf"))
        frontier = expanded.filter("not is_leaf")
    node = F.col("node")
    bad_rate = _smoothed_rate(node.labelled, node.bad, node.prior, config)
    return reduce(DataFrame.union, leaves).select(
        "host", "shape", "template", bad_rate.alias("bad_share")
    )


def _grow_tree_level(
    shapes: DataFrame, level: int, config: TemplateTreeConfig
) -> DataFrame:
    """Expand the tree by one level, assigning each shape to the merged child node for its next segment."""
    shapes = shapes.withColumns(
        {"segment": F.col("shape")[level], "is_leaf": F.size("shape") == level + 1}
    )
    branch_key = [*_NODE_KEY, "is_leaf", "segment"]
    child_key = [*_NODE_KEY, "is_leaf", "band"]
    branch_counts = shapes.groupBy(*branch_key, "node").agg(*_sums())
    branches = materialize(
        branch_counts.withColumn("band", _purity_band(F.col("node"), config))
    )

    first_segment = F.min("segment")
    num_others = F.count("*") - 1
    child_name = (
        F.when(
            (num_others == 0)
            & (F.greatest(F.sum("pages"), F.sum("labelled")) >= config.support),
            first_segment,
        )
        .when(F.col("band") < 0, "*")
        .otherwise(F.format_string("{%s,+%d}", first_segment, num_others))
    )
    children = branches.groupBy(*child_key, "node").agg(
        child_name.alias("name"), *_sums()
    )
    children = children.select(
        *child_key, "name", _child_node(F.col("node"), config).alias("child")
    )
    branch_to_child = LookupTable(children, child_key).onto(
        branches.select(*branch_key, "band")
    )
    template = F.concat("template", "name", F.when(F.col("is_leaf"), "").otherwise("/"))
    joined = LookupTable(branch_to_child, branch_key).onto(shapes)
    return joined.select(
        "host",
        "shape",
        *_COUNT_COLUMNS,
        "is_leaf",
        template.alias("template"),
        F.col("child").alias("node"),
    )


def _purity_band(parent: Column, config: TemplateTreeConfig) -> Column:
    """Return the branch's purity band if it differs from its siblings by a two-proportion test, otherwise -1."""
    num_labelled = F.col("labelled")
    bad_rate = F.try_divide("bad", "labelled")
    parent_rate = F.try_divide(parent.bad, parent.labelled)
    variance = (
        parent_rate
        * (1 - parent_rate)
        * F.try_divide(1 - F.try_divide(num_labelled, parent.labelled), num_labelled)
    )
    chi_square = F.try_divide((bad_rate - parent_rate) ** 2, variance)
    is_significant = (num_labelled >= config.support) & (
        chi_square >= config.significance
    )
    return F.when(
        is_significant,
        F.least(F.floor(bad_rate * _PURITY_BANDS), F.lit(_PURITY_BANDS - 1)),
    ).otherwise(-1)


def _sums() -> list[Column]:
    return [F.sum(name).alias(name) for name in _COUNT_COLUMNS]


def _node(num_labelled: Column, num_bad: Column, prior: Column) -> Column:
    return F.struct(
        num_labelled.alias("labelled"), num_bad.alias("bad"), prior.alias("prior")
    )


def _child_node(parent: Column, config: TemplateTreeConfig) -> Column:
    """Build a branch's node. Its prior uses only labels outside the branch, to avoid double counting across levels."""
    num_labelled = F.col("labelled")
    num_bad = F.col("bad")
    return _node(
        num_labelled,
        num_bad,
        _smoothed_rate(
            parent.labelled - num_labelled, parent.bad - num_bad, parent.prior, config
        ),
    )


def _smoothed_rate(
    num_labelled: Column, num_bad: Column, prior: Column, config: TemplateTreeConfig
) -> Column:
    return (num_bad + config.smoothing * prior) / (num_labelled + config.smoothing)

"""Mix sources to target weights with Pareto order sampling (Rosén, 1997), using only native Spark expressions.

A word budget is allocated across sources by weight, giving each document an expected copy count. The integer part is
guaranteed, and the fractional part is the inclusion probability of one extra copy. Within each source, documents are
ranked by the odds ratio of a uniform random number to that probability, then selected in order until the sample reaches
its target word count.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimloom.llm.expressions import WORD_PATTERN, count_matches, uniform
from claimloom.llm.rows import join_annotations, document_key, pack_rows, unpack_rows
from claimloom.operators.skew import LookupTable
from claimloom.session import materialize

# Histogram bins per unit of log rank, from coarse to fine. A finest bin holds at most about 1/65,000 of a source.
_HISTOGRAM_RESOLUTIONS = (4, 256, 16_384)


def weights_by_name(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Column:
    """Look up each source's weight by name, falling back to ``default``."""
    cases = (
        F.when(F.col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    )
    return F.coalesce(*cases, F.lit(float(default)))


def round_robin_weights(weights: Sequence[float]) -> Column:
    """Assign ``weights`` round-robin to the sources, sorted in code point order with nulls last."""
    rank = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return F.lit([float(weight) for weight in weights])[rank % len(weights)]


def alike(magnitude: Column) -> Column:
    """Weight all documents in a source equally."""
    return F.lit(1.0)


def by_magnitude(magnitude: Column) -> Column:
    """Upweight full documents over fragments: a 1,000-word document is sampled twice as often as a 30-word one."""
    return magnitude.cast("double")


@dataclass(frozen=True)
class MixConfig:
    """Mixing settings. ``weights`` is evaluated on a table with one row per ``source`` and its ``source_size``."""

    weights: Column
    # Output word count as a multiple of the corpus word count.
    scale: float = 1.0
    # Maximum copies per document. Budget that a source cannot fill is redistributed to the others by weight.
    max_copies: int = 2
    # Expected copies within a source are proportional to this function of the bit length of a document's size.
    preference: Callable[[Column], Column] = alike
    seed: int = 0

    def __post_init__(self) -> None:
        if self.scale < 0 or self.max_copies < 1:
            raise ValueError(
                "The scale must not be negative, and at least one copy must be allowed."
            )


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Add ``size`` in words, the source's ``source_size`` and ``target``, and the number of ``copies`` to sample.

    ``docs`` must have ``doc_id``, ``text`` and ``source``. Each source is within half a document of its target, and the
    result is deterministic for a given input and seed. A null source is treated as a separate source. Null or empty
    text has size 0 and is never sampled, nor is a source without a positive weight. Duplicate rows are all counted and
    get the same number of copies; ties in rank go to the lower id. Empty input gives empty output.
    """
    doc_sizes = _aggregate_document_sizes(docs)
    plan = (
        _compute_quotas(doc_sizes, config)
        .onto(doc_sizes)
        .select("key", "size", "source_size", "target", _copy_count(config))
    )
    return join_annotations(docs, _key(), plan)


def apply_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return the mixed corpus, repeating each row unchanged according to its copy count in ``plan_mix``.

    The count depends only on the row and its source's quota, which avoids a join against a per-document table.
    """
    with_quotas = _compute_quotas(_aggregate_document_sizes(docs), config).onto(
        _with_sizes(docs)
    )
    return unpack_rows(
        with_quotas.select(
            "row", F.explode(F.array_repeat(F.lit(0), _copy_count(config)))
        )
    )


def _key() -> Column:
    return document_key("text", "source")


def _with_sizes(docs: DataFrame) -> DataFrame:
    # Wrap the source in a struct to make it a null-safe join key.
    packed = pack_rows(
        docs,
        _key(),
        F.struct("source").alias("origin"),
        count_matches("text", WORD_PATTERN).alias("size"),
    )
    return packed.withColumn(
        "magnitude", F.when(F.col("size") > 0, F.length(F.bin("size"))).otherwise(0)
    )


def _aggregate_document_sizes(docs: DataFrame) -> DataFrame:
    """Return one row per distinct document, with ``words`` summed over its duplicates."""
    return materialize(
        _with_sizes(docs)
        .groupBy("key", "origin", "size", "magnitude")
        .agg(F.sum("size").alias("words"))
    )


def _compute_quotas(doc_sizes: DataFrame, config: MixConfig) -> LookupTable:
    """Return the sampling rates per source and magnitude, with each source's ``last_taken`` cutoff."""
    rates = LookupTable(
        _compute_sampling_rates(doc_sizes, config), ["origin", "magnitude"]
    )
    cutoffs = _find_sample_cutoffs(
        rates.onto(doc_sizes)
        .filter("chance > 0")
        .withColumn("rank", _sampling_key(config))
    )
    return LookupTable(cutoffs.onto(rates.table), rates.keys)


def _sampling_key(config: MixConfig) -> Column:
    probability = F.col("chance")
    random_value = uniform("mixing", config.seed, "key")
    return F.log(random_value / (1 - random_value)) - F.log(
        probability / (1 - probability)
    )


def _copy_count(config: MixConfig) -> Column:
    is_sampled = (F.col("chance") > 0) & (
        F.struct(_sampling_key(config).alias("rank"), "key") <= F.col("last_taken")
    )
    return (F.col("certain") + F.when(is_sampled, 1).otherwise(0)).alias("copies")


def _compute_sampling_rates(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Compute the sampling rates per source and magnitude, along with source-level totals.

    ``certain`` is the guaranteed number of copies and ``chance`` is the probability of one extra copy.
    """
    strata = materialize(
        doc_sizes.groupBy("origin", "magnitude").agg(F.sum("words").alias("words"))
    )
    sources = (
        strata.groupBy("origin")
        .agg(F.sum("words").alias("source_size"))
        .select("*", "origin.source")
    )
    budget = config.scale * F.sum("source_size").over(Window.partitionBy())
    sources = _allocate_budget(
        sources, [], budget, config.weights, config.max_copies * F.col("source_size")
    )
    strata = strata.join(
        sources.select("origin", "source_size", F.col("share").alias("target")),
        "origin",
    )

    word_count = F.col("words")
    stratum_weight = word_count * config.preference(F.col("magnitude"))
    strata = _allocate_budget(
        strata,
        ["origin"],
        F.col("target"),
        stratum_weight,
        config.max_copies * word_count,
    )
    rate = F.round(F.zeroifnull(F.try_divide("share", word_count)), 9)
    strata = strata.withColumns(
        {"certain": F.floor(rate).cast("int"), "chance": rate - F.floor(rate)}
    )
    sample_words = F.col("target") - F.sum(F.col("certain") * word_count).over(
        Window.partitionBy("origin")
    )
    return strata.withColumn("sample_words", sample_words).drop("words", "share")


def _allocate_budget(
    df: DataFrame,
    group_cols: Sequence[str],
    budget: Column,
    weight: Column,
    cap: Column,
) -> DataFrame:
    """Add each row's weighted ``share`` of its group's budget, redistributing any excess over a cap (water-filling).

    Rows saturate in ascending order of cap / weight. Capping any prefix of that order implies a budget per unit of
    weight for the remaining rows, and the maximum of these candidates is the true level.
    """
    df = df.withColumns(
        {
            "budget": budget,
            "weight": F.greatest(weight, F.lit(0.0)),
            "cap": cap.cast("double"),
        }
    )
    group_window = Window.partitionBy(*group_cols)
    cap_window = group_window.orderBy(
        F.try_divide("cap", "weight").asc_nulls_last(), "weight"
    )
    preceding_caps = F.zeroifnull(
        F.sum("cap").over(cap_window.rowsBetween(Window.unboundedPreceding, -1))
    )
    preceding_weight = F.zeroifnull(
        F.sum("weight").over(cap_window.rowsBetween(Window.unboundedPreceding, -1))
    )
    total_weight = F.sum("weight").over(
        cap_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    level = F.when(
        F.col("weight") > 0,
        F.try_divide(F.col("budget") - preceding_caps, total_weight - preceding_weight),
    )
    share = F.least(
        "cap", F.zeroifnull(F.max("level").over(group_window)) * F.col("weight")
    )
    return (
        df.withColumn("level", level)
        .withColumn("share", share)
        .drop("budget", "weight", "cap", "level")
    )


def _find_sample_cutoffs(ranked_docs: DataFrame) -> LookupTable:
    """Return the rank and key of the last sampled document in each source.

    A histogram of word counts by rank locates the bin in which the sample reaches its target. That bin is refined at
    increasing resolutions, so only the documents in the final bin need to be sorted.
    """
    candidates = ranked_docs.withColumnRenamed("sample_words", "room")
    preceding_words = F.sum("words").over(
        Window.partitionBy("origin").orderBy("step")
    ) - F.col("words")
    for resolution in _HISTOGRAM_RESOLUTIONS:
        candidates = candidates.withColumn("step", F.floor(F.col("rank") * resolution))
        histogram = candidates.groupBy("origin", "room", "step").agg(
            F.sum("words").alias("words")
        )
        eligible_bins = histogram.withColumn(
            "room", F.col("room") - preceding_words
        ).filter("room > 0")
        cutoff_bins = eligible_bins.groupBy("origin").agg(
            F.max("step").alias("step"), F.min("room").alias("room")
        )
        candidates = LookupTable(cutoff_bins, ["origin", "step"]).onto(
            candidates.drop("room"), "inner"
        )

    midpoint = (
        F.sum("words").over(Window.partitionBy("origin").orderBy("rank", "key"))
        - F.col("words") / 2
    )
    candidates = candidates.withColumn("fits", midpoint <= F.col("room"))
    # Map documents that do not fit to the bin's lower bound, so there is still a cutoff if none of them fits.
    rank = F.when(F.col("fits"), F.col("rank")).otherwise(
        F.col("step") / _HISTOGRAM_RESOLUTIONS[-1]
    )
    cutoff = F.max(
        F.struct(rank.alias("rank"), F.when(F.col("fits"), F.col("key")).alias("key"))
    )
    return LookupTable(
        candidates.groupBy("origin").agg(cutoff.alias("last_taken")), ["origin"]
    )

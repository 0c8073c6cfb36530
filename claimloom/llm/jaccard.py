"""Exact Jaccard similarity join on word shingles using adaptive prefix filtering (Wang, Li and Feng, SIGMOD 2012).

With shingles sorted by ascending frequency, two similar sets must share a shingle in their prefixes. Extending the
prefixes by m - 1 guarantees m shared shingles. Each text uses the m that minimizes its estimated cost of candidate
generation and verification, and a pair is verified only if its prefix overlap reaches the smaller of its two m values.

Three optimizations limit the cost without missing a match. Exact duplicates collapse into one node. Texts with too
many private shingles (those found in no other text) are pruned first. When only groups are needed, a dense cluster of
near-duplicates is merged through a pivot, after which no pairs are generated within it. Shingles are compared by
64-bit hash.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimloom.llm.batches import (
    WORD_BYTES,
    limit_arrow_batch_size,
    to_list_array,
    map_slices,
    hash_ngrams,
    lengths_to_offsets,
    iter_slices,
    hash_tokens,
)
from claimloom.llm.expressions import WORD_PATTERN, integer_divide
from claimloom.llm.rows import merge_groups, pack_rows, unpack_rows
from claimloom.operators.skew import LookupTable, skew_join
from claimloom.session import materialize, materialize_and_release

# Approximate cost of verifying a candidate, per shingle in the set, relative to one prefix shingle lookup.
_VERIFICATION_COST = 0.25
# Approximate number of texts per salt bucket when joining on a frequent prefix passage.
_LANE_TEXTS = 2_000
# Try pivots while generating all remaining pairs would produce more than this many rows per prefix entry.
_FREQUENT_PASSAGE_THRESHOLD = 3
_ENTRY_COLUMNS = ("private", "size", "node", "group", "position", "length", "matches")


@dataclass(frozen=True)
class SimilarityConfig:
    """Match criteria: two texts match if their ``width``-word shingle sets have Jaccard similarity >= ``threshold``.

    Words are split on ASCII whitespace, and A-Z are lowercased. A text with fewer than ``width`` words forms a single
    shingle, and a text that is null or has no words never matches.
    """

    threshold: float = 0.75
    width: int = 5
    # Upper bound on the prefix extension. Affects performance only, never the result.
    max_matches: int = 8

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or min(self.width, self.max_matches) < 1:
            raise ValueError(
                "The threshold must be above 0 and at most 1, and the width and matches at least 1."
            )

    def least_overlap(self, size: Column, other_size: Column | None = None) -> Column:
        """Return the minimum overlap needed to match a set of ``other_size`` (or any size), using exact arithmetic."""
        ratio = Fraction(self.threshold).limit_denominator(1_000_000)
        if other_size is not None:
            size = size + other_size
            ratio = ratio / (1 + ratio)
        return integer_divide(
            size * ratio.numerator + ratio.denominator - 1, ratio.denominator
        )


def near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Add ``n_shingles`` and ``component_id``, the minimum ``doc_id`` in the row's connected component.

    Identical texts and duplicate rows match like any others. A row with a null id is matched by its text but never
    supplies the component id, and sharing an id does not make rows match. Empty input returns an empty DataFrame.
    """
    width = similarity.width

    def count_shingles(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    np.diff(_shingle_sets(texts[row_slice], width)[1])
                    for row_slice in iter_slices(texts)
                ]
            )
        )

    # Count before the join, so the text is shuffled only if the caller selects it.
    rows = pack_rows(
        limit_arrow_batch_size(docs),
        _text_digest(),
        F.arrow_udf(count_shingles, "long")("text").alias("n_shingles"),
    )
    rows = (
        _find_representatives(docs, similarity)
        .onto(rows)
        .withColumn("component_id", F.coalesce("leader.doc_id", "row.doc_id"))
    )
    return unpack_rows(rows, ["n_shingles", "component_id"])


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one unchanged row per ``near_duplicate_groups`` group: the one with the minimum ``doc_id``."""
    representatives = _find_representatives(docs, similarity)
    is_representative = (F.col("key") == F.col("leader.key")) & F.col(
        "row.doc_id"
    ).eqNullSafe(F.col("leader.doc_id"))
    retained = representatives.onto(pack_rows(docs, _text_digest())).filter(
        F.col("leader").isNull() | is_representative
    )
    if not representatives.measures["any_repeated"]:
        return unpack_rows(retained)
    # Deduplicating rows with the same id and text requires a shuffle.
    is_duplicate = F.col("leader.is_repeated").eqNullSafe(True)
    return unpack_rows(
        retained.filter(~is_duplicate).union(
            retained.filter(is_duplicate).dropDuplicates(["key"])
        )
    )


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all matching pairs of distinct texts and a mapping from documents to their representatives.

    Each text is represented by its minimum id. The first DataFrame has one ``(doc_id, other_id, jaccard)`` row per
    pair, and the second has one ``(doc_id, representative_id)`` row per input row. The number of pairs is quadratic
    in the size of a near-duplicate cluster.
    """
    texts = _deduplicate_texts(docs)
    sets = _build_candidate_sets(docs, similarity)
    entries = _build_prefix_index(sets, similarity).withColumn("group", F.col("node"))
    links = _verified(
        _find_candidate_pairs(
            entries, _find_cross_group_passages(entries, similarity), similarity
        ),
        sets,
        similarity,
    )
    doc_id_lookup = LookupTable(
        sets.join(texts, "key").select("node", "first.doc_id"), ["node"]
    )
    for side in ("a", "b"):
        links = doc_id_lookup.onto(
            links.withColumn("node", F.col(side).node), "inner"
        ).withColumn(side, F.col("doc_id"))
        links = links.drop("node", "doc_id")
    sorted_ids = F.sort_array(F.array("a", "b"))
    doc_mapping = LookupTable(texts.filter("copies > 1"), ["key"]).onto(
        docs.select("doc_id", _text_digest().alias("key"))
    )
    return (
        links.select(
            sorted_ids[0].alias("doc_id"), sorted_ids[1].alias("other_id"), "jaccard"
        ),
        doc_mapping.select(
            "doc_id", F.coalesce("first.doc_id", "doc_id").alias("representative_id")
        ),
    )


def _text_digest() -> Column:
    return F.unhex(F.md5("text"))


def _deduplicate_texts(docs: DataFrame) -> DataFrame:
    """Return the digest (``key``), row count (``copies``) and ``first`` row by id of each distinct non-blank text."""
    counts = (
        docs.filter(F.col("text").rlike(WORD_PATTERN))
        .groupBy("doc_id", _text_digest().alias("key"))
        .count()
    )
    sort_key = F.struct(
        F.isnull("doc_id").alias("lacks_id"),
        "doc_id",
        "key",
        (F.col("count") > 1).alias("is_repeated"),
    )
    return materialize(
        counts.groupBy("key").agg(
            F.sum("count").alias("copies"), F.min(sort_key).alias("first")
        )
    )


def _find_representatives(docs: DataFrame, similarity: SimilarityConfig) -> LookupTable:
    """Map each text that may have exact or near duplicates to its group's representative (``leader``)."""
    texts = _deduplicate_texts(docs)
    sets = _build_candidate_sets(docs, similarity)
    members = materialize(
        texts.join(_cluster_sets(sets, similarity), "key", "left").filter(
            "copies > 1 or group is not null"
        )
    )
    grouped = members.filter("group is not null")
    representatives = LookupTable(
        grouped.groupBy("group").agg(F.min("first").alias("leader")), ["group"]
    ).onto(grouped)
    exact_duplicates = members.filter("group is null").select("key", "first")
    return LookupTable(
        representatives.select("key", "leader").union(exact_duplicates),
        ["key"],
        any_repeated=F.max("leader.is_repeated"),
    )


def _cluster_sets(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Assign each set's ``key`` a ``group`` that identifies its connected component in the similarity graph."""
    members = sets.select("key", "node", F.col("node").alias("group"))
    prefix_index = _build_prefix_index(sets, similarity)
    entries = prefix_index.withColumn("group", F.col("node"))
    prev_num_pairs = float("inf")
    while True:
        passage_lookup = _find_cross_group_passages(entries, similarity)
        num_pairs = passage_lookup.measures["pairs"]
        if not num_pairs:
            return members
        use_pivots = (
            _FREQUENT_PASSAGE_THRESHOLD * passage_lookup.measures["all_entries"]
            < num_pairs
            <= prev_num_pairs / 2
        )
        links = (
            _verified(
                _find_pivot_pairs(entries, passage_lookup, similarity), sets, similarity
            )
            if use_pivots
            else None
        )
        if links is None or links.isEmpty():
            return _merge_linked_groups(
                members,
                _verified(
                    _find_candidate_pairs(entries, passage_lookup, similarity),
                    sets,
                    similarity,
                ),
            )
        members = _merge_linked_groups(members, links)
        entries = LookupTable(members.drop("key"), ["node"]).onto(prefix_index, "inner")
        prev_num_pairs = num_pairs


def _merge_linked_groups(members: DataFrame, links: DataFrame) -> DataFrame:
    return materialize(
        merge_groups(members, links.select("a.group", "b.group").toDF("a", "b"))
    )


def _shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes as a flat array with per-text offsets."""
    word_hashes, offsets = hash_tokens(pc.ascii_lower(texts), WORD_BYTES)
    lengths = np.diff(offsets)
    padding = np.where(lengths > 0, np.maximum(width - lengths, 0), 0)
    word_hashes = np.insert(word_hashes, np.repeat(offsets[1:], padding), 0)
    shingles, offsets = hash_ngrams(
        word_hashes, lengths_to_offsets(lengths + padding), width
    )
    for start, stop in pairwise(offsets.tolist()):
        shingles[start:stop].sort()
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[offsets] = True
    return shingles[is_first[:-1]], lengths_to_offsets(is_first[:-1])[offsets]


def _with_shingles(rows: DataFrame, width: int, share: float = 1.0) -> DataFrame:
    """Replace ``text`` with its full set ``size`` and the ``shingles`` in the lowest ``share`` of the hash range."""
    max_hash = np.uint64(min(int(share * 2**64), 2**64 - 1))
    passthrough_cols = [name for name in rows.columns if name != "text"]

    def shingle_batch(batch: pa.RecordBatch) -> list[pa.Array]:
        shingles, offsets = _shingle_sets(batch["text"], width)
        sampled_indices = np.flatnonzero(shingles <= max_hash)
        shingle_lists = to_list_array(
            shingles[sampled_indices].view(np.int64),
            sampled_indices.searchsorted(offsets),
        )
        return [
            *batch.select(passthrough_cols).columns,
            pa.array(np.diff(offsets)),
            shingle_lists,
        ]

    return map_slices(
        rows, shingle_batch, passthrough_cols, "size long, shingles array<long>", "text"
    )


def _build_candidate_sets(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Build ``(key, node, size, shingles)`` for each distinct text, pruning texts that provably have no match.

    A text cannot match if it has more private shingles than the threshold allows. For a typical text, this can be
    shown from corpus-wide counts over a fraction of the hash range slightly larger than the allowed private fraction.
    """
    texts = docs.select(F.xxhash64("text").alias("owner"), "text")
    sampled = _with_shingles(
        texts, similarity.width, share=1.15 - similarity.threshold
    ).filter("size > 0")
    # Add each text's own hash as a sentinel private shingle, so texts with no private shingles still get a row.
    postings = sampled.select(
        "owner",
        "size",
        F.explode(F.concat("shingles", F.array("owner"))).alias("shingle"),
    )
    postings = postings.groupBy("shingle").agg(
        F.min("owner").alias("owner"),
        F.max("owner").alias("last_owner"),
        F.max("size").alias("size"),
    )
    private_counts = (
        postings.filter("owner = last_owner")
        .groupBy("owner", "size")
        .agg((F.count("*") - 1).alias("private"))
    )
    candidates = private_counts.filter(
        F.col("size") - F.col("private") >= similarity.least_overlap(F.col("size"))
    )

    texts = LookupTable(
        materialize_and_release(candidates.select("owner").distinct()), ["owner"]
    ).onto(texts, "inner")
    sets = _with_shingles(
        texts.select("text").distinct().withColumn("key", _text_digest()),
        similarity.width,
    )
    return materialize_and_release(
        sets.withColumn("node", F.monotonically_increasing_id())
    )


def _build_prefix_index(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Build an inverted index with one entry per ``passage`` in each set's adaptive prefix.

    A passage is a group of ``length`` shingles that occur in exactly the same sets. They are adjacent in ascending
    frequency order, so one row represents them all. ``position`` is the number of preceding shingles, with the set's
    ``private`` shingles sorted first.
    """
    postings = sets.select("node", "size", F.explode("shingles").alias("shingle"))
    shingle_stats = postings.groupBy("shingle").agg(
        F.count("*").alias("frequency"), F.bit_xor(F.xxhash64("node")).alias("passage")
    )
    shared_postings = skew_join(
        postings, shingle_stats.filter("frequency > 1"), ["shingle"], "inner"
    )
    passages = shared_postings.groupBy("node", "size", "frequency", "passage").agg(
        F.count("*").alias("length")
    )

    node_window = Window.partitionBy("node")
    preceding_window = node_window.orderBy("frequency", "passage").rowsBetween(
        Window.unboundedPreceding, -1
    )
    private_count = F.col("size") - F.sum("length").over(node_window)
    with_positions = passages.withColumns(
        {
            "private": private_count,
            "position": private_count
            + F.zeroifnull(F.sum("length").over(preceding_window)),
            "spare": F.col("size") - similarity.least_overlap(F.col("size")),
        }
    )
    costs = [
        F.struct(
            F.sum(_estimate_cost(required_matches)).over(node_window).alias("cost"),
            F.lit(required_matches).alias("matches"),
        )
        for required_matches in range(1, similarity.max_matches + 1)
    ]
    optimal_matches = F.least(
        F.array_min(F.array(*costs)).matches, F.col("size") - F.col("spare")
    )
    entries = with_positions.withColumn("matches", optimal_matches).filter(
        "private <= spare and position < spare + matches"
    )
    return materialize_and_release(entries.drop("frequency", "spare"))


def _estimate_cost(required_matches: int) -> Column:
    """Estimate the cost that a passage in the base prefix adds to its set, given ``required_matches``.

    Every other set containing the passage is looked up across the extended prefix. The more of the required matches
    the passage supplies on its own, the more likely that set is to need verification.
    """
    verification_cost = (
        _VERIFICATION_COST
        * F.col("size")
        * F.least(F.col("length") / required_matches, F.lit(1.0))
    )
    return F.when(
        F.col("position") <= F.col("spare"),
        (F.col("frequency") - 1) * (required_matches + verification_cost),
    )


def _in_probe_prefix(similarity: SimilarityConfig) -> Column:
    """Check whether an entry is in the probe prefix, the shorter prefix that suffices for the smaller set of a pair."""
    return F.col("position") <= F.col("size") - similarity.least_overlap(
        F.col("size"), F.col("size")
    )


def _find_cross_group_passages(
    entries: DataFrame, similarity: SimilarityConfig
) -> LookupTable:
    """Find the passages that produce cross-group pairs, each with its ``largest`` group and ``pivot`` entry.

    The pivot is the set with the fewest private shingles, which is the most central in a near-duplicate cluster.
    """
    group_stats = entries.groupBy("passage", "group").agg(
        F.count("*").alias("entries"),
        F.count_if(_in_probe_prefix(similarity)).cast("decimal(19)").alias("visitors"),
        F.min(F.struct(*_ENTRY_COLUMNS)).alias("pivot"),
    )
    passages = group_stats.groupBy("passage").agg(
        F.sum("entries").alias("entries"),
        F.max("entries").alias("insiders"),
        (
            F.sum("visitors") * F.sum("entries")
            - F.sum(F.col("visitors") * F.col("entries"))
        ).alias("meetings"),
        F.max_by("group", "entries").alias("largest"),
        F.min("pivot").alias("pivot"),
    )
    return LookupTable(
        passages.filter("meetings > 0"),
        ["passage"],
        pairs=F.sum("meetings"),
        all_entries=F.sum("entries"),
    )


def _find_pivot_pairs(
    entries: DataFrame, passage_lookup: LookupTable, similarity: SimilarityConfig
) -> DataFrame:
    """Pair each set with the pivot from another group that has the largest prefix overlap with it."""
    entry_pairs = passage_lookup.onto(entries, "inner").select(
        F.struct(*_ENTRY_COLUMNS).alias("a"), F.col("pivot").alias("b")
    )
    candidates = _count_prefix_overlap(entry_pairs, similarity).filter(
        "shared >= matches"
    )
    return candidates.groupBy("a").agg(F.max_by("b", "shared").alias("b"))


def _find_candidate_pairs(
    entries: DataFrame, passage_lookup: LookupTable, similarity: SimilarityConfig
) -> DataFrame:
    """Generate all cross-group candidate pairs.

    Pairs are generated from the base prefixes. An extended prefix often includes a very frequent passage, so it is
    used only for lookups, on pairs that are still short of their required matches.
    """
    a, b = F.col("a"), F.col("b")
    entry_pairs = _join_on_passage(passage_lookup.onto(entries, "inner"), similarity)
    base_overlaps = materialize(
        _count_prefix_overlap(
            entry_pairs.filter(_mismatch_budget(a, b, similarity) >= 0), similarity
        )
    )
    entry_structs = entries.select("passage", F.struct(*_ENTRY_COLUMNS), "node")
    a_entries, b_entries = (
        entry_structs.toDF("passage", side, f"{side}_node") for side in "ab"
    )
    pending = base_overlaps.filter("shared < matches").select(
        a.node.alias("a_node"), b.node.alias("b_node")
    )
    extended_overlaps = _count_prefix_overlap(
        pending.join(a_entries, "a_node").join(b_entries, ["b_node", "passage"]),
        similarity,
    )
    return base_overlaps.union(extended_overlaps).filter("shared >= matches")


def _join_on_passage(entries: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Pair entries ``a`` with entries ``b`` of larger sets using a salted self-join on passage.

    Pairs within the passage's largest group are skipped.
    """
    in_largest = F.col("group") == F.col("largest")
    largest_buckets, other_buckets = (
        F.ceil(count / _LANE_TEXTS)
        for count in (F.col("insiders"), F.expr("entries - insiders"))
    )
    index_salt = F.when(
        in_largest, other_buckets + F.pmod(F.xxhash64("node"), largest_buckets)
    ).otherwise(F.pmod(F.xxhash64("node"), other_buckets))
    probe_salts = F.explode(
        F.sequence(
            F.lit(0),
            F.when(in_largest, other_buckets).otherwise(other_buckets + largest_buckets)
            - 1,
        )
    )
    entry = F.struct(*_ENTRY_COLUMNS)
    index_side = entries.select("passage", index_salt.alias("lane"), entry.alias("b"))
    probe_side = entries.filter(_in_probe_prefix(similarity)).select(
        "passage", probe_salts.alias("lane"), entry.alias("a")
    )
    return probe_side.join(index_side, ["passage", "lane"]).filter(
        "(a.size, a.node) < (b.size, b.node)"
    )


def _mismatch_budget(a: Column, b: Column, similarity: SimilarityConfig) -> Column:
    """Return how many shingles, from the shared passage onward, can differ while the two sets still match."""
    return F.least(a.size - a.position, b.size - b.position) - similarity.least_overlap(
        a.size, b.size
    )


def _count_prefix_overlap(
    entry_pairs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each cross-group pair of sets with its required (``matches``) and actual (``shared``) prefix overlap."""
    a, b = F.col("a"), F.col("b")
    required_matches = F.least(a.matches, b.matches)
    overlap = F.least(a.length, _mismatch_budget(a, b, similarity) + required_matches)
    pair_cols = [F.struct(f"{side}.node", f"{side}.group").alias(side) for side in "ab"]
    pairs = entry_pairs.filter((a.group != b.group) & (overlap > 0)).select(
        *pair_cols, required_matches, overlap
    )
    return (
        pairs.toDF("a", "b", "matches", "shared")
        .groupBy("a", "b", "matches")
        .agg(F.sum("shared").alias("shared"))
    )


def _verified(
    candidates: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the candidate pairs ``(a, b)`` that meet the threshold, with their ``jaccard`` similarity."""
    pairs = materialize(candidates.select("a", "b"))
    candidate_nodes = LookupTable(
        pairs.select(F.explode(F.array("a.node", "b.node")).alias("node")).distinct(),
        ["node"],
    )
    sets = candidate_nodes.onto(sets.select("node", "shingles"), "inner").hint("merge")
    # Use plain joins so adaptive query execution can split a pivot's skewed candidates across tasks.
    for side in ("a", "b"):
        pairs = (
            pairs.withColumn("node", F.col(side).node).join(sets, "node").drop("node")
        )
        pairs = pairs.withColumnRenamed("shingles", f"{side}_set")
    sizes = [F.size(name).cast("long") for name in ("a_set", "b_set")]
    overlap = F.size(F.array_intersect("a_set", "b_set"))
    links = pairs.filter(overlap >= similarity.least_overlap(*sizes))
    jaccard = overlap / (sizes[0] + sizes[1] - overlap)
    return materialize_and_release(links.select("a", "b", jaccard.alias("jaccard")))

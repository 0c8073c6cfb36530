"""Near-duplicate detection for embeddings using NN-descent (Dong, Charikar and Li, WWW 2011).

Each vector has a short neighbour list, initialised from the leaves of random projection trees. Each iteration compares
a vector's forward and reverse neighbours with one another, because a neighbour's neighbour is likely a neighbour. A
list grows when it fills up with links (pairs that reach the similarity threshold), so links are never evicted. After
convergence, recall is audited by brute force, and the search restarts with additional trees if it is too low. The audit
samples as many probes as it needs for confidence: the rarer the links, the more probes, up to every vector.

Each vector is shuffled to many comparison buckets (the ``meeting`` column), so it is sent as a quantised sketch with
one byte per component. The sketches' error bounds resolve nearly every pair. The few vectors with an undecided pair are
compared again at full precision.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from itertools import count
from math import acos, log2, pi

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.llm.expressions import integer_divide
from claimloom.llm.rows import merge_groups, pack_rows, unpack_rows
from claimloom.llm.vectors import (
    NODE_BITS,
    add_sketches,
    compare_within_buckets,
    count_links,
    compute_tree_codes,
)
from claimloom.operators.ordering import with_position
from claimloom.operators.skew import BROADCAST_BYTES, LookupTable
from claimloom.session import materialize, store, store_and_measure

_log = logging.getLogger(__name__)

# Larger buckets are split into parts of about this many vectors, and each pair of parts is compared separately.
_PART_SIZE = 128
# The search has converged when an iteration grows the number of links, or linked vectors, by less than this fraction.
_CONVERGENCE_TOLERANCE = 1e-4
# Labels with more leaves than this get additional trees.
_SHALLOW_LEAVES = 64
# Upper bound on the probability that the audit accepts a recall below the target.
_AUDIT_SIGNIFICANCE = 0.01
_NEIGHBOUR_LIST_SCHEMA = "node long, links array<long>, near array<long>"
_TRUE_LINKS_SCHEMA = "node long, true_links long"


@dataclass(frozen=True)
class NNDescentConfig:
    """Similarity threshold and search parameters for NN-descent."""

    threshold: float = 0.93
    # Initial capacity of a neighbour list, which grows when it fills up with links.
    neighbours: int = 8
    # Number of links per vector whose neighbours are searched, resampled in each iteration.
    sampled_links: int = 3
    # Number of trees per attempt for a small label. Larger labels get more.
    trees: int = 8
    leaf_size: int = 64
    # Initial number of vectors the audit checks by brute force. More are added until the result is conclusive.
    probes: int = 2_000
    min_recall: float = 0.97
    # After this many attempts the search stops with a warning, and the result reports the recall achieved.
    max_starts: int = 10
    seed: int = 0


@dataclass(frozen=True)
class NearDuplicateResult:
    """The result of ``find_near_duplicates``."""

    # The input rows with ``n_links``, ``component_id`` and ``kept``.
    vectors: DataFrame
    # One ``(vec_id, other_id)`` row per link between distinct vectors, each identified by its minimum id.
    links: DataFrame
    # Mean fraction of true links found, over the probes that have any; 1 if no vector has a true link.
    recall: float


def find_near_duplicates(
    embeddings: DataFrame, config: NNDescentConfig = NNDescentConfig()
) -> NearDuplicateResult:
    """Link ``(vec_id, embedding, label)`` rows that share a label and whose cosine similarity reaches the threshold.

    ``n_links`` is the number of other rows linked to a row, ``component_id`` is the minimum id in its connected
    component, and ``kept`` flags the row with that id. Similarity is evaluated in double precision. Links may be
    missed, but there are no false positives.

    A row has no links if its label is null, or its vector is null, zero, or has a null or non-finite component.
    Vectors of different dimensions never link. Identical vectors and duplicate rows are deduplicated for the search and
    always link. A row with a null id never represents a component and is not kept. Ties are broken by a hash of the
    vector. Empty input gives empty output.
    """
    rows = pack_rows(embeddings, _vector_digest())
    points = _deduplicate_vectors(rows)
    graph = points.sparkSession.createDataFrame([], _NEIGHBOUR_LIST_SCHEMA).limit(0)
    audit = _RecallAudit(points, config)
    for attempt in range(config.max_starts):
        graph = _run_nn_descent(graph, points, config, attempt)
        recall = audit.recall(graph)
        if recall >= config.min_recall:
            break
    else:
        _log.warning(
            "The recall is only %.3f after %d starts.", recall, config.max_starts
        )

    points = points.select("key", "node", "vec_id", "copies")
    adjacency = (
        graph.select("node", "links")
        .join(points, "node", "right")
        .filter("copies > 1 or size(links) > 0")
    )
    neighbour_copies = adjacency.filter("copies > 1").select(
        F.explode("links").alias("node"), "copies"
    )
    extra_copies = neighbour_copies.groupBy("node").agg(
        F.sum(F.col("copies") - 1).alias("further_copies")
    )
    n_links = (
        F.col("copies")
        - 1
        + F.zeroifnull(F.array_size("links"))
        + F.zeroifnull("further_copies")
    )
    members = adjacency.withColumn("group", F.col("node")).join(
        extra_copies, "node", "left"
    )
    members = members.select("key", "vec_id", "group", n_links.alias("n_links"))
    members = materialize(merge_groups(members, _connecting_edges(graph)))
    members = LookupTable(
        members.groupBy("group").agg(F.min("vec_id").alias("least_id")), ["group"]
    ).onto(members)

    component_id = F.coalesce("least_id", "row.vec_id")
    output_columns = {
        "n_links": F.zeroifnull("n_links"),
        "component_id": component_id,
        "kept": F.coalesce(component_id == F.col("row.vec_id"), F.lit(False)),
    }
    component_lookup = LookupTable(
        members.select("key", "n_links", "least_id"), ["key"]
    )
    other_ids = points.select(
        F.col("node").alias("other"), F.col("vec_id").alias("other_id")
    )
    pair = F.sort_array(F.array("vec_id", "other_id"))
    edges = adjacency.select("node", "vec_id", F.explode("links").alias("other"))
    links = (
        edges.filter("node < other")
        .join(other_ids, "other")
        .select(pair[0], pair[1])
        .toDF("vec_id", "other_id")
    )
    return NearDuplicateResult(
        unpack_rows(
            component_lookup.onto(rows).withColumns(output_columns),
            list(output_columns),
        ),
        links,
        recall,
    )


def _connecting_edges(graph: DataFrame) -> DataFrame:
    """Return a reduced edge list that preserves connectivity, using one node per distinct closed neighbourhood."""
    neighbourhoods = graph.filter("size(links) > 0").select(
        "node", F.sort_array(F.array_append("links", F.col("node")))
    )
    representatives = (
        neighbourhoods.toDF("node", "circle")
        .groupBy("circle")
        .agg(F.min("node").alias("a"))
    )
    return representatives.select("a", F.explode("circle").alias("b"))


def _vector_digest() -> Column:
    """Hash the label and embedding into a deduplication key, which is null if either is invalid."""
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_valid = (
        F.col("label").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    hashes = (
        F.xxhash64(F.lit(salt), "label", "embedding").alias(salt)
        for salt in ("high", "low")
    )
    return F.when(is_valid, F.struct(*hashes))


def _deduplicate_vectors(rows: DataFrame) -> DataFrame:
    """Return distinct vectors with a ``node`` id and a sketch. Only vectors in the same ``block`` can link."""
    valid_rows = rows.filter("key is not null")
    deduplicated = valid_rows.groupBy("key").agg(
        F.min("row.vec_id").alias("vec_id"),
        F.count("*").alias("copies"),
        F.first(F.xxhash64("row.label", F.size("row.embedding"))).alias("block"),
        F.first("row.embedding").alias("vector"),
    )
    nodes = (
        with_position(deduplicated, [], ["key"])
        .withColumnRenamed("position", "node")
        .drop("group_size")
    )
    return store(
        nodes.mapInArrow(
            add_sketches, f"{nodes.schema.toDDL()}, sketch binary, error float"
        )
    )


def _run_nn_descent(
    graph: DataFrame, points: DataFrame, config: NNDescentConfig, attempt: int
) -> DataFrame:
    """Add neighbours from new trees, then refine the neighbour lists until convergence."""
    buckets = _build_leaf_buckets(points, config, attempt)
    linked_count = 0
    for iteration in count():
        graph, metrics = _refine_graph(graph, buckets, points, config)
        if iteration and (metrics["new_ends"] or 0) <= _CONVERGENCE_TOLERANCE * (
            metrics["ends"] or 0
        ):
            return graph
        # Once isolated vectors stop gaining links, only the lists with new links are worth another iteration.
        should_explore = (
            not iteration
            or metrics["linked"] - linked_count > _CONVERGENCE_TOLERANCE * linked_count
        )
        active_nodes = graph.filter(
            "new_links > 0 or new_near" if should_explore else "new_links > 0"
        )
        buckets = _build_neighbour_buckets(
            active_nodes, config, F.lit(f"{config.seed} {attempt} {iteration}")
        )
        linked_count = metrics["linked"]


def _build_leaf_buckets(
    points: DataFrame, config: NNDescentConfig, attempt: int
) -> DataFrame:
    """Bucket vectors that are adjacent in a tree. Splitting by rank keeps leaves balanced, even in dense regions."""
    seed = (config.seed, attempt)
    tree_counts = points.groupBy("block").agg(
        _tree_count(F.count("*"), config).alias("trees")
    )
    vectors = (
        LookupTable(tree_counts, ["block"])
        .onto(points)
        .select("node", "block", "vector", "trees")
    )
    tree_codes = vectors.mapInArrow(
        lambda batches: compute_tree_codes(batches, seed),
        "node long, block long, codes array<long>",
    )
    paths = materialize(tree_codes).select(
        "node", "block", F.posexplode("codes").alias("tree", "code")
    )
    ranked = with_position(paths, ["tree", "block"], ["code", "node"])
    leaf = integer_divide(F.col("position") - 1, config.leaf_size)
    return ranked.select("node", F.xxhash64("tree", leaf).alias("meeting"))


def _tree_count(vector_count: Column, config: NNDescentConfig) -> Column:
    """Scale the tree count so that a pair at the threshold is expected to share as many leaves as in a small label.

    Doubling the number of vectors adds one hyperplane, which separates a pair with probability angle / pi.
    """
    collision_probability = 1 - acos(min(max(config.threshold, 0), 1)) / pi
    size_ratio = F.greatest(
        vector_count / (_SHALLOW_LEAVES * config.leaf_size), F.lit(1.0)
    )
    return F.round(config.trees * F.pow(size_ratio, -log2(collision_probability))).cast(
        "int"
    )


def _build_neighbour_buckets(
    graph: DataFrame, config: NNDescentConfig, seed: Column
) -> DataFrame:
    """Bucket each vector with its forward and reverse neighbours.

    Links are sampled by minimum hash, so the members of a dense cluster pick the same few buckets instead of being
    compared again in every member's bucket.
    """
    links_by_hash = F.sort_array(
        F.transform(
            "links", lambda link: F.struct(F.xxhash64(seed, link), link.alias("node"))
        )
    )
    sampled = F.concat("near", F.slice(links_by_hash, 1, config.sampled_links).node)
    endpoints = F.array("node", F.col("neighbour").bitwiseAND((1 << NODE_BITS) - 1))
    edges = graph.select("node", F.explode(sampled).alias("neighbour")).select(
        endpoints.alias("ends")
    )
    members = edges.select("ends", F.explode("ends").alias("host")).select(
        "host", F.explode("ends").alias("node")
    )
    members = materialize(members.distinct())

    part_counts = members.groupBy("host").agg(
        F.ceil(F.count("*") / _PART_SIZE).alias("parts")
    )
    members = LookupTable(part_counts.filter("parts > 1"), ["host"]).onto(members)
    node_part = F.pmod(F.xxhash64("node"), "parts")
    members = members.withColumn(
        "part",
        F.explode_outer(
            F.array_remove(F.sequence(F.lit(0), F.col("parts") - 1), node_part)
        ),
    )
    return members.select(
        "node",
        F.xxhash64(
            "host", F.least(node_part, "part"), F.greatest(node_part, "part")
        ).alias("meeting"),
    )


def _refine_graph(
    graph: DataFrame, buckets: DataFrame, points: DataFrame, config: NNDescentConfig
) -> tuple[DataFrame, dict]:
    """Run one iteration and return the updated graph and its metrics.

    Sketches are compared first, then any undecided vectors are compared at full precision.
    """
    previous = graph.select(
        "node",
        "links",
        "near",
        F.size("links").alias("had"),
        F.xxhash64("near").alias("was"),
    )
    sketches = points.select("node", "block", F.col("sketch").alias("vector"), "error")
    graph, metrics = _merge_neighbour_lists(
        previous, _compare_candidates(buckets, sketches, config), config
    )
    if not metrics["undecided"]:
        return graph, metrics
    vectors = points.select("node", "block", "vector", F.lit(0.0).alias("error"))
    resolved = _compare_candidates(
        graph.select("node", F.explode("undecided").alias("meeting")), vectors, config
    )
    return _merge_neighbour_lists(
        graph.select(previous.columns), resolved.drop("near"), config
    )


def _compare_candidates(
    buckets: DataFrame, vectors: DataFrame, config: NNDescentConfig
) -> DataFrame:
    threshold = config.threshold
    neighbour_count = config.neighbours
    candidates = buckets.join(vectors, "node")
    candidates = candidates.repartition("block", "meeting").sortWithinPartitions(
        "block", "meeting", "node"
    )
    return candidates.mapInArrow(
        lambda batches: compare_within_buckets(batches, threshold, neighbour_count),
        f"{_NEIGHBOUR_LIST_SCHEMA}, undecided long",
    )


def _merge_neighbour_lists(
    previous: DataFrame, updates: DataFrame, config: NNDescentConfig
) -> tuple[DataFrame, dict]:
    """Merge the best new candidates into the neighbour lists and return the stored graph and its metrics.

    A list's capacity doubles whenever it fills up with links.
    """
    combined = previous.unionByName(updates, allowMissingColumns=True).repartition(
        "node"
    )
    merged = combined.groupBy("node").agg(
        F.array_distinct(F.flatten(F.collect_list("links"))).alias("links"),
        F.sort_array(
            F.array_distinct(F.flatten(F.collect_list("near"))), asc=False
        ).alias("near"),
        F.collect_list("undecided").alias("undecided"),
        F.zeroifnull(F.max("had")).alias("had"),
        F.max("was").alias("was"),
    )
    degree = F.size("links")
    capacity = config.neighbours * F.pow(
        2, F.greatest(F.ceil(F.log2((degree + 1) / config.neighbours)), F.lit(0))
    )
    free_slots = F.least(capacity - degree, F.lit(config.neighbours)).cast("int")
    change_columns = {
        "new_links": degree - F.col("had"),
        "new_near": ~F.xxhash64("near").eqNullSafe(F.col("was")),
    }
    return store_and_measure(
        merged.withColumn("near", F.slice("near", 1, free_slots)).withColumns(
            change_columns
        ),
        ends=F.sum(degree),
        new_ends=F.sum("new_links"),
        linked=F.count_if(degree > 0),
        undecided=F.sum(F.size("undecided")),
    )


class _RecallAudit:
    """Estimate recall on a growing sample of probe vectors.

    Probes are weighted equally, so a large cluster cannot mask missed pairs. Nodes are numbered in hash order, so the
    first ones form a random sample. Their ground-truth links are never exposed to the search, so they are counted once
    and reused across restarts.
    """

    def __init__(self, points: DataFrame, config: NNDescentConfig) -> None:
        self.vectors = points.select("node", "block", "vector")
        self.descent = config
        self.nodes, max_sketch_bytes = points.agg(
            F.count("*"), F.max(F.octet_length("sketch"))
        ).first()
        self.most_at_once = max(
            BROADCAST_BYTES // (8 * ((max_sketch_bytes or 0) + 3)), 1
        )
        self.truth = points.sparkSession.createDataFrame([], _TRUE_LINKS_SCHEMA).limit(
            0
        )
        self.probed = self.draws = 0

    def recall(self, graph: DataFrame) -> float:
        """Estimate recall. It meets the target only if statistically significant or if every vector was probed."""
        target = self.descent.min_recall
        probe_recall = F.least(F.size("links") / F.col("true_links"), F.lit(1.0))
        if not self.draws:
            self._draw()
        while True:
            sample_size, recall = (
                graph.join(self.truth, "node")
                .agg(F.count("*"), F.avg(probe_recall))
                .first()
            )
            if self.probed == self.nodes:
                return recall if sample_size else 1.0
            # Alpha spending: the significance levels of all draws sum to the audit's overall level.
            alpha = _AUDIT_SIGNIFICANCE / (self.draws * (self.draws + 1))
            if sample_size and (
                recall < target
                or _hoeffding_bound(recall, sample_size, target) <= alpha
            ):
                return recall
            self._draw()

    def _draw(self) -> None:
        """Count the true links of the next batch of probes, doubling the sample as far as one broadcast allows."""
        batch_size = min(
            max(self.descent.probes, self.probed, 1),
            self.most_at_once,
            self.nodes - self.probed,
        )
        probe_vectors = self.vectors.filter(
            F.col("node").between(self.probed + 1, self.probed + batch_size)
        )
        probes = probe_vectors.sparkSession.sparkContext.broadcast(
            probe_vectors.toArrow()
        )
        # A pair within floating-point error of the threshold does not count as missed.
        threshold = self.descent.threshold + 1e-12
        link_counts = self.vectors.mapInArrow(
            lambda batches: count_links(batches, probes.value, threshold),
            _TRUE_LINKS_SCHEMA,
        )
        self.truth = store(
            self.truth.union(link_counts)
            .groupBy("node")
            .agg(F.sum("true_links").alias("true_links"))
        )
        probes.destroy()
        self.probed, self.draws = self.probed + batch_size, self.draws + 1


def _hoeffding_bound(mean: float, sample_size: int, target: float) -> float:
    """Return Hoeffding's bound on the probability of a sample mean of at least ``mean``, given true mean ``target``."""
    return (
        (target**mean * (1 - target) ** (1 - mean))
        / (mean**mean * (1 - mean) ** (1 - mean))
    ) ** sample_size

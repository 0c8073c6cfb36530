"""Graph algorithms using iterative joins. Each iteration is materialized, so executor loss costs at most one."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.operators.skew import LookupTable, IterativeJoiner
from claimloom.session import materialize_and_measure, store_and_measure


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of undirected edges ``(a, b)`` with a representative ``component`` node, ignoring self-loops.

    Each iteration relabels every node with the lowest-hash node among itself and its neighbours, then drops the
    resulting self-loops. The graph shrinks by a constant factor regardless of topology, so even a long chain needs
    only O(log n) iterations (randomised contraction; Bögeholz, Brand and Todor, ICDE 2020).
    """
    label_mappings: list[LookupTable] = []
    for iteration in count():
        edges = (
            edges.filter(F.col("a") != F.col("b"))
            .select(F.least("a", "b"), F.greatest("a", "b"))
            .toDF("a", "b")
        )
        # A checkpoint inherits its plan's size estimate, which is cubed every iteration until planning takes hours.
        # Periodically writing a table resets the estimate to the actual size.
        materialize_fn = materialize_and_measure if iteration % 3 else store_and_measure
        edges, metrics = materialize_fn(edges.distinct(), edges=F.count("*"))
        if not metrics["edges"]:
            break
        # Reusing a seed for two iterations fully contracts any star graph, however many leaves it has.
        label_mappings.append(
            LookupTable(_find_min_neighbours(edges, seed=iteration // 2), ["node"])
        )
        for endpoint in ("a", "b"):
            relabeled = label_mappings[-1].onto(
                edges.withColumnRenamed(endpoint, "node"), "inner"
            )
            edges = relabeled.drop("node").withColumnRenamed("component", endpoint)

    if not label_mappings:
        return edges.toDF("node", "component")
    components = label_mappings.pop().table
    for mapping in reversed(label_mappings):
        final_labels = LookupTable(components.toDF("component", "final"), ["component"])
        components = final_labels.onto(mapping.table).select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return components


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    a, b = (
        F.struct(F.xxhash64(F.lit(seed), name).alias("hash"), F.col(name).alias("id"))
        for name in ("a", "b")
    )
    candidates = edges.select(
        F.least(a, b).alias("offer"), F.explode(F.array("a", "b")).alias("node")
    )
    return candidates.groupBy("node").agg(F.min("offer")["id"].alias("component"))


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 0.0009
) -> DataFrame:
    """Compute weighted PageRank over distinct edges ``(source, target, weight)``, returning ``(node, rank, inflow)``.

    Teleport probability and the rank of dangling nodes are distributed uniformly, so ranks sum to 1. Iteration stops
    when no rank changes by more than ``tolerance`` times the per-node teleport probability, which bounds each rank's
    relative error by ``tolerance``.
    """
    joiner = IterativeJoiner(edges.withColumnRenamed("source", "node"), ["node"])
    outgoing = joiner.rows.select("node", "weight", F.lit(0))
    incoming = joiner.rows.select("target", F.lit(0), "weight")
    endpoints = outgoing.union(incoming).toDF("node", "outflow", "inflow")
    nodes, metrics = materialize_and_measure(
        endpoints.groupBy("node").agg(
            F.sum("outflow").alias("outflow"), F.sum("inflow").alias("inflow")
        ),
        nodes=F.count("*"),
        weight=F.sum("inflow"),
    )
    num_nodes = metrics["nodes"] or 1
    teleport_prob = (1 - damping) / num_nodes
    # Rank correlates with inflow, so initializing from inflow saves several iterations.
    initial_rank = teleport_prob + damping * F.col("inflow") / (metrics["weight"] or 1)
    ranks = nodes.withColumns({"rank": initial_rank, "moved": F.lit(1.0)})

    while True:
        state = LookupTable(
            ranks,
            ["node"],
            moved=F.max("moved"),
            stuck=F.sum(F.when(F.col("outflow") == 0, F.col("rank"))),
        )
        if (state.measures["moved"] or 0) <= tolerance * teleport_prob:
            return state.table.select("node", "rank", "inflow")
        contributions = joiner.matched_with(state).select(
            F.col("target").alias("node"),
            (F.col("rank") * F.col("weight") / F.col("outflow")).alias("received"),
        )
        rank = teleport_prob + damping * (
            F.zeroifnull(F.sum("received")) + (state.measures["stuck"] or 0) / num_nodes
        )
        ranks = (
            state.table.unionByName(contributions, allowMissingColumns=True)
            .groupBy("node")
            .agg(
                F.max("outflow").alias("outflow"),
                F.max("inflow").alias("inflow"),
                F.abs(rank - F.max("rank")).alias("moved"),
                rank.alias("rank"),
            )
        )

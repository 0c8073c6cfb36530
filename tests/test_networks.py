"""Test graph and frequent itemset jobs against brute-force reference implementations."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from itertools import combinations, groupby, pairwise

import numpy as np
import pytest

from claimloom.operators import skew
from claimloom.operators.diagnoses import find_frequent_diagnosis_sets
from claimloom.operators.graphs import connected_components, page_rank
from claimloom.queries import clinic, edi, sql_parts
from tests.support import assert_rows, collect_rows, fetch_sql_rows

parametrize_all_datasets = pytest.mark.parametrize(
    "kind", ["realistic", "awkward", "empty"]
)
parametrize_join_strategies = pytest.mark.parametrize(
    "broadcast_bytes", [skew.BROADCAST_BYTES, 0], ids=["broadcast", "shuffled"]
)


def compute_reference_components(edges) -> list[set]:
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    components, unvisited = [], set(neighbours)
    while unvisited:
        component = frontier = {unvisited.pop()}
        while (
            frontier := {
                neighbour for node in frontier for neighbour in neighbours[node]
            }
            - component
        ):
            component = component | frontier
        unvisited -= component
        components.append(component)
    return components


def compute_reference_pagerank(weights: dict[tuple, int]) -> dict:
    nodes = sorted({node for edge in weights for node in edge})
    adjacency = np.array(
        [[weights.get((source, target), 0) for source in nodes] for target in nodes],
        float,
    )
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    ranks = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * adjacency / adjacency.sum(axis=0),
        np.full(len(nodes), 0.15 / len(nodes)),
    )
    return dict(zip(nodes, ranks))


def assert_ranks(actual: list[tuple], weights: dict[tuple, int]) -> None:
    expected = compute_reference_pagerank(weights) if weights else {}
    assert {node: rank for node, rank, _ in actual} == pytest.approx(
        expected, rel=0.001
    )
    assert math.isclose(sum(rank for _, rank, _ in actual), min(len(expected), 1))
    assert all(
        inflow == sum(weights[edge] for edge in weights if edge[1] == node)
        for node, _, inflow in actual
    )


@parametrize_join_strategies
def test_connected_components_on_chain_star_and_random_edges(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(5)
    edges = [
        *pairwise(range(300)),
        *((1000, leaf) for leaf in range(1001, 1400)),
        (1, 0),
        (7, 7),
    ]
    edges += [tuple(rng.sample(range(2000, 2400), 2)) for _ in range(200)]
    members = defaultdict(set)
    for node, component in collect_rows(
        connected_components(spark.createDataFrame(edges, "a int, b int"))
    ):
        members[component].add(node)
    assert sorted(members.values(), key=min) == sorted(
        compute_reference_components(edges), key=min
    )


@parametrize_all_datasets
def test_coverage_groups(spark, extracts, kind):
    edges_sql = (
        "SELECT DISTINCT subscriber.patient_id, subscriber.member_id FROM edi_claims"
    )
    edges = [
        (
            ("patient", patient),
            ("patient", patient) if member is None else ("member", member),
        )
        for patient, member in fetch_sql_rows(edges_sql, extracts[kind])
        if patient is not None
    ]
    expected = []
    for component in compute_reference_components(edges):
        patients = [
            node_id for node_type, node_id in component if node_type == "patient"
        ]
        expected += [
            (patient, min(patients), len(patients), len(component) - len(patients))
            for patient in patients
        ]
    assert_rows(edi.coverage_groups(spark, extracts[kind]), expected)


@parametrize_join_strategies
def test_page_rank_handles_dangling_node_spider_trap_and_unreachable_node(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", broadcast_bytes)
    weights = {
        ("x", "a"): 9,
        ("a", "b"): 3,
        ("a", "end"): 1,
        ("b", "a"): 1,
        ("b", "c"): 1,
    }
    weights |= {("c", "d"): 5, ("d", "c"): 2}
    edges_df = spark.createDataFrame(
        [(*edge, weight) for edge, weight in weights.items()],
        ["source", "target", "weight"],
    )
    assert_ranks(collect_rows(page_rank(edges_df)), weights)


@parametrize_all_datasets
def test_doctor_flow_rank(spark, extracts, kind):
    date_expr = sql_parts.parse_date("encounter_date")
    visits_sql = f"WITH {sql_parts.CLINIC_ROWS} SELECT patient_id, {date_expr}, doctor_id FROM clinic_rows"
    visits = fetch_sql_rows(visits_sql, extracts[kind])
    sorted_visits = sorted({visit for visit in visits if None not in visit})
    weights = Counter(
        (prev_visit[2], next_visit[2])
        for _, patient_visits in groupby(sorted_visits, lambda visit: visit[0])
        for prev_visit, next_visit in pairwise(patient_visits)
        if prev_visit[2] != next_visit[2]
    )
    assert_ranks(collect_rows(clinic.doctor_flow_rank(spark, extracts[kind])), weights)


def compute_reference_itemsets(claim_diagnoses: list[tuple]) -> list[tuple]:
    baskets = defaultdict(set)
    for claim_id, codes in claim_diagnoses:
        if claim_id is not None and (non_null_codes := set(codes or []) - {None}):
            baskets[claim_id] |= non_null_codes
    results = []
    min_support_count = max(5, len(baskets) / 1000)
    codes = sorted({code for basket in baskets.values() for code in basket})
    candidates = set(combinations(codes, 2))
    while candidates:
        counts = {
            itemset: sum(basket.issuperset(itemset) for basket in baskets.values())
            for itemset in candidates
        }
        frequent = [
            itemset for itemset, count in counts.items() if count >= min_support_count
        ]
        results += [
            (list(itemset), counts[itemset], counts[itemset] / len(baskets))
            for itemset in frequent
        ]
        candidates = {
            (*itemset, code)
            for itemset in frequent
            for code in codes
            if code > itemset[-1]
        }
    return results


@parametrize_all_datasets
def test_frequent_diagnosis_sets(spark, extracts, kind):
    codes_sql = "SELECT claim_information.claim_id, claim_information.diagnosis_codes FROM edi_claims"
    assert_rows(
        edi.frequent_diagnosis_sets(spark, extracts[kind]),
        compute_reference_itemsets(fetch_sql_rows(codes_sql, extracts[kind])),
    )


def test_itemsets_require_min_support_and_placeholder_claim_adds_none(spark):
    claim_diagnoses = [
        (f"C{i}", ["a", "b", "c", "d"] if i < 7 else ["x"]) for i in range(6993)
    ]
    claim_diagnoses += [(f"D{i}", ["x", "y"]) for i in range(6)]
    claim_diagnoses += [("PENDING", [f"code {i}"]) for i in range(60)]
    itemsets_df = find_frequent_diagnosis_sets(
        spark.createDataFrame(claim_diagnoses, ["claim_id", "diagnosis_codes"])
    )
    expected_itemsets = [
        list(codes) for size in (2, 3, 4) for codes in combinations("abcd", size)
    ]
    assert_rows(itemsets_df, [(codes, 7, 0.001) for codes in expected_itemsets])


def test_connected_components_completes_on_chain_requiring_many_iterations(spark):
    components_df = connected_components(
        spark.range(100_000).selectExpr("id AS a", "id + 1 AS b")
    )
    assert components_df.groupBy("component").count().first()["count"] == 100_001

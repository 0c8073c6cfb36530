"""Check physical plans for the properties that let queries scale on a cluster."""

from __future__ import annotations

import re

import pytest

from claimloom.queries import edi, gold, hospital, patients, quality, revenue, silver
from tests.support import get_test_data_dir, get_physical_plan, session_settings


@pytest.fixture
def plan(spark):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        yield lambda query: get_physical_plan(
            query(spark, get_test_data_dir("sf0.001"))
        )


def extract_read_schemas(plan_text: str) -> str:
    return " ".join(re.findall(r"ReadSchema: (\S+)", plan_text))


def test_unify_claims_prunes_columns_and_does_not_shuffle(plan):
    plan_text = plan(silver.unify_claims)
    assert "Exchange" not in plan_text
    assert "total_claim_charge_amount" in extract_read_schemas(plan_text)
    assert not re.search(
        "service_lines|member_id|visit_note|drg_code", extract_read_schemas(plan_text)
    )


def test_deduplication_uses_partial_aggregation_and_single_shuffle(plan):
    plan_text = plan(silver.dedupe_claims)
    assert plan_text.count("Exchange") == 1
    assert "partial_max" in plan_text
    assert "Window" not in plan_text
    assert "PushedFilters: [IsNotNull(claim_id)]" in plan_text


def test_merge_shuffles_each_side_once(plan):
    assert (
        len(
            re.findall(
                r"Exchange hashpartitioning\(unified_claim_id",
                plan(quality.revenue_restatement),
            )
        )
        == 2
    )


@pytest.mark.parametrize(
    "query",
    [gold.daily_financial_summary, gold.patient_summary, patients.patient_source_mix],
)
def test_summaries_use_single_hash_aggregation(plan, query):
    plan_text = plan(query)
    assert (plan_text.count("Exchange"), plan_text.count("HashAggregate")) == (1, 2)
    assert "_silver_processed_at" not in extract_read_schemas(plan_text)


def test_top_n_queries_use_limit_pushdown(plan):
    assert "TakeOrderedAndProject(limit=10" in plan(gold.top_patients)
    assert re.search(r"WindowGroupLimit .* Partial", plan(edi.provider_top_procedures))


@pytest.mark.parametrize(
    "query",
    [
        hospital.readmissions,
        hospital.discharge_follow_up,
        hospital.visits_during_stays,
        hospital.overlapping_stays,
        patients.care_episodes,
        quality.double_billing,
        quality.feed_delivery_calendar,
        revenue.revenue_rollup,
        revenue.revenue_forecast,
    ],
)
def test_plan_has_no_cartesian_product_nested_loop_join_or_python_udf(plan, query):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|Python|InPandas|InArrow", plan(query)
    )

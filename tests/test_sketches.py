"""Test that sketch-based estimates stay within their error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from claimloom.queries import clinic, patients, revenue, sql_parts
from tests.support import get_test_data_dir, collect_rows, fetch_sql_rows


@pytest.fixture(params=["large", "awkward", "empty"])
def data_dir(request, extracts):
    """Return the dataset directory. The large dataset's cardinality exceeds the capacity of every sketch."""
    return (
        get_test_data_dir("sf0.1")
        if request.param == "large"
        else extracts[request.param]
    )


def test_approx_active_patients_is_within_five_percent(spark, data_dir):
    exact_counts_sql = """
        WITH seen AS (
            SELECT DISTINCT source_system, service_date, patient_id FROM stored_claims
            WHERE service_date IS NOT NULL AND patient_id IS NOT NULL
        )
        SELECT source_system, day, count(*) FILTER (service_date = day), count(DISTINCT patient_id)
        FROM (SELECT DISTINCT source_system, service_date AS day FROM seen) JOIN seen USING (source_system)
        WHERE day - service_date BETWEEN 0 AND 29 GROUP BY source_system, day
    """
    exact_counts = {
        row[:2]: row[2:] for row in fetch_sql_rows(exact_counts_sql, data_dir)
    }
    estimates = {
        row[:2]: row[2:]
        for row in collect_rows(patients.approx_active_patients(spark, data_dir))
    }
    assert estimates.keys() == exact_counts.keys()
    assert all(
        estimates[key] == pytest.approx(expected, rel=0.05, abs=2)
        for key, expected in exact_counts.items()
    )


def test_approx_quantiles_are_input_values_within_rank_error_bound(spark, data_dir):
    finite_amounts_sql = """
        SELECT source_system, CAST(date_trunc('month', service_date) AS DATE), total_amount
        FROM stored_claims WHERE isfinite(total_amount) ORDER BY total_amount
    """
    amounts = defaultdict(list)
    for *group, amount in fetch_sql_rows(finite_amounts_sql, data_dir):
        amounts[tuple(group)].append(amount)
    actual = collect_rows(revenue.approx_amount_quantiles(spark, data_dir))
    assert {row[:2]: row[2] for row in actual} == {
        group: len(values) for group, values in amounts.items()
    }
    for source, month, count, *quantiles in actual:
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = bisect_left(amounts[source, month], value) + 1
            max_rank = bisect_right(amounts[source, month], value)
            assert min_rank <= max_rank
            assert (
                min_rank - (0.001 * count + 1)
                <= probability * count
                <= max_rank + (0.001 * count + 1)
            )


def test_approx_heavy_ids_includes_all_heavy_hitters_and_excludes_rare_ids(
    spark, data_dir
):
    rows = fetch_sql_rows(
        f"WITH {sql_parts.CLINIC_ROWS} SELECT {', '.join(clinic.ID_COLUMNS)} FROM clinic_rows",
        data_dir,
    )
    exact_counts = Counter(
        key for row in rows for key in zip(clinic.ID_COLUMNS, row) if key[1] is not None
    )
    estimates = {
        row[:2]: row[2]
        for row in collect_rows(clinic.approx_heavy_ids(spark, data_dir))
    }
    assert {
        key for key, count in exact_counts.items() if count >= len(rows) / 1000
    } <= estimates.keys()
    assert all(exact_counts[key] >= len(rows) / 2000 for key in estimates)
    assert all(
        abs(estimate - exact_counts[key]) <= len(rows) / 2000
        for key, estimate in estimates.items()
    )

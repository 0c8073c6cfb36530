"""Tests that CSV type inference skips known string columns and checks every value in the remaining columns."""

from __future__ import annotations

from claimloom.feeds import CLINIC_CSV_FEED
from claimloom.plans.bronze import load_bronze
from tests.senders import write_landing_lines


def test_full_scan_infers_types_only_for_non_string_candidates(
    spark, lake, monkeypatch
):
    dataframe_class = type(spark.range(0))
    observations = []
    original_observe = dataframe_class.observe

    def record_observation(df, observation, *aggregates):
        observations.append(observation)
        return original_observe(df, observation, *aggregates)

    monkeypatch.setattr(dataframe_class, "observe", record_observation)
    # Synthetic claims; only the last record has a non-numeric amount.
    records = [
        *(f"C{i},P1,2024-01-02,5" for i in range(3000)),
        "C3000,P1,2024-01-02,tbd",
    ]
    write_landing_lines(
        lake,
        "clinic/a.csv",
        "claim_id,patient_id,encounter_date,claim_amount",
        *records,
    )
    load_bronze(lake, [CLINIC_CSV_FEED])

    dtypes = dict(lake.bronze(CLINIC_CSV_FEED.table).read().dtypes)
    assert [
        dtypes[name] for name in ("claim_id", "encounter_date", "claim_amount")
    ] == ["string", "date", "string"]
    assert [list(obs.get["types"]) for obs in observations if "types" in obs.get] == [
        ["date", "string"]
    ]

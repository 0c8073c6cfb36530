"""Helpers for writing small test files to the landing zone. All claims and patient data are synthetic."""

from __future__ import annotations

import json
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from claimloom import Lakehouse
from tests.support import utc

CLINIC_HEADER = "claim_id,patient_id,encounter_date,claim_amount"
DAY_1 = utc(2024, 3, 1)
DAY_2 = utc(2024, 3, 2)
DAY_3 = utc(2024, 3, 3)


def _landing_path(lake: Lakehouse, name: str) -> Path:
    path = Path(lake.landing_zone.path) / name
    path.parent.mkdir(parents=True, exist_ok=True)
    return path


def write_landing_lines(lake: Lakehouse, name: str, *lines: str) -> Path:
    path = _landing_path(lake, name)
    path.write_text(
        "".join(f"{line}\n" for line in lines), encoding="utf-8", newline=""
    )
    return path


def write_landing_parquet(lake: Lakehouse, name: str, **columns) -> Path:
    path = _landing_path(lake, name)
    pq.write_table(pa.table(columns), path)
    return path


def write_hospital_claims(lake: Lakehouse, name: str, *claims: tuple) -> Path:
    """Write ``(claim ID, patient ID, admission date, charges)`` tuples to a hospital Parquet file."""
    column_names = (
        "hospital_claim_id",
        "patient_id",
        "admission_date",
        "total_facility_charges",
    )
    return write_landing_parquet(
        lake, f"hospital/{name}", **dict(zip(column_names, map(list, zip(*claims))))
    )


def make_edi_line(
    claim_id: str | None, patient_id: str, total_charge, **extra_fields
) -> str:
    claim = {
        "claim_id": claim_id,
        "total_claim_charge_amount": total_charge,
        **extra_fields,
    }
    return json.dumps(
        {
            "subscriber": {"member_id": "M1", "patient_id": patient_id},
            "claim_information": claim,
        }
    )


def write_sample_feeds(lake: Lakehouse) -> None:
    """Write one sample file for each of the four feeds."""
    write_landing_lines(
        lake, "clinic/a.csv", CLINIC_HEADER, "C1,P1,2024-02-27,100", ",P1,2024-02-27,7"
    )
    columns = {
        "claim_id": ["C2"],
        "patient_id": ["P2"],
        "encounter_date": ["2024-02-27"],
        "claim_amount": [-25.0],
    }
    write_landing_parquet(lake, "clinic/a.parquet", **columns)
    write_hospital_claims(lake, "a.parquet", ("H1", "P1", "2024-02-20", 5000.0))
    write_landing_lines(lake, "edi_837/a.json", make_edi_line("E1", "P2", 420.5))

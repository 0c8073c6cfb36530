"""DuckDB SQL fragments shared by multiple queries."""

from __future__ import annotations

import string


def finite_or_null(expr: str) -> str:
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def parse_amount(expr: str) -> str:
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN {finite_or_null(f'TRY_CAST(trim({expr}) AS DOUBLE)')} END"


def parse_date(expr: str) -> str:
    pattern = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') AND {expr} >= '0001' THEN TRY_CAST({expr} AS DATE) END"


def normalize_code(expr: str) -> str:
    return f"translate(trim({expr}, ' '), '{string.ascii_lowercase}', '{string.ascii_uppercase}')"


def money_sum(amount: str, clause: str = "") -> str:
    """Return SQL for an exact decimal sum of finite amounts. ``clause`` is an optional FILTER or OVER clause."""
    return f"CAST(sum(CAST({finite_or_null(amount)} AS DECIMAL(28, 6))) {clause} AS DOUBLE)"


def money_sum_or_zero(amount: str, clause: str = "") -> str:
    return f"coalesce({money_sum(amount, clause)}, 0)"


def round_to_cents(amount: str) -> str:
    return f"CAST(round(CAST({amount} AS DECIMAL(28, 9)), 2) AS DOUBLE)"


def desc_nulls_last(*columns: str) -> str:
    return ", ".join(f"{column} DESC NULLS LAST" for column in columns)


LANDED_AT_UTC = "(landed_at AT TIME ZONE 'UTC')"

CLINIC_ROWS = f"""clinic_rows AS (
    SELECT 'clinic_csv' AS feed, 'CSV' AS _source_format, claim_id, patient_id, doctor_id, encounter_date,
           diagnosis_code, {parse_amount("claim_amount")} AS amount, visit_note, NULL AS payer_code,
           file_name, {LANDED_AT_UTC} AS landed
    FROM clinic_csv_claims
    UNION ALL
    SELECT 'clinic_parquet', 'PARQUET', claim_id, patient_id, doctor_id, encounter_date,
           diagnosis_code, {finite_or_null("claim_amount")}, NULL, payer_code, file_name, {LANDED_AT_UTC}
    FROM clinic_parquet_claims
)"""

UNIFIED = f"""{CLINIC_ROWS},
unified AS (
    SELECT claim_id AS unified_claim_id, patient_id, {parse_date("encounter_date")} AS service_date,
           amount AS total_amount, 'CLINIC' AS source_system, feed, file_name, landed
    FROM clinic_rows
    UNION ALL
    SELECT hospital_claim_id, patient_id, {parse_date("admission_date")},
           {finite_or_null("total_facility_charges")}, 'HOSPITAL', 'hospital', file_name, {LANDED_AT_UTC}
    FROM hospital_claims
    UNION ALL
    SELECT claim_information.claim_id, subscriber.patient_id, CAST({LANDED_AT_UTC} AS DATE),
           {finite_or_null("claim_information.total_claim_charge_amount")}, 'EDI-837', 'edi_837', file_name, {LANDED_AT_UTC}
    FROM edi_claims
)"""

CLAIM_COLUMNS = (
    "unified_claim_id, patient_id, service_date, total_amount, source_system"
)
NEWEST_FIRST = desc_nulls_last(
    "landed", "file_name", "patient_id", "service_date", "total_amount"
)

CURRENT_CLAIMS = f"""{UNIFIED},
in_force AS (
    SELECT * FROM unified WHERE unified_claim_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY unified_claim_id, source_system ORDER BY {NEWEST_FIRST}) = 1
)"""

_NEWEST_STAY_FIRST = desc_nulls_last(
    "landed_at",
    "file_name",
    "patient_id",
    "facility_id",
    "admission_date",
    "discharge_date",
    "drg_code",
    "total_facility_charges",
    "admission_type",
)

STAYS = f"""stays AS (
    SELECT *, discharged - admitted AS nights
    FROM (
        SELECT hospital_claim_id, patient_id, facility_id, drg_code, {finite_or_null("total_facility_charges")} AS charges,
               {parse_date("admission_date")} AS admitted, {parse_date("discharge_date")} AS discharged
        FROM hospital_claims WHERE hospital_claim_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY hospital_claim_id ORDER BY {_NEWEST_STAY_FIRST}) = 1
    )
    WHERE discharged >= admitted
)"""

_CSV_FIELD = '"(?:[^"]|"")*"|[^",]*'


def build_csv_records_cte(lines_table: str) -> str:
    return f"""csv_lines AS (
    SELECT *, line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header,
           CASE WHEN regexp_full_match(line_text || ',', '(?:(?:{_CSV_FIELD}),)*') THEN list_transform(
               regexp_extract_all(line_text || ',', '({_CSV_FIELD}),', 1),
               lambda f: CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END) END AS fields
    FROM {lines_table} WHERE file_name LIKE '%.csv'
),
csv_headers AS (SELECT file_name, fields AS header FROM csv_lines WHERE is_header),
csv_records AS (
    SELECT *, NOT coalesce(len(fields) = len(header), false) AS broken
    FROM csv_lines JOIN csv_headers USING (file_name)
    WHERE NOT is_header AND trim(line_text, ' ') <> ''
)"""


CSV_RECORDS = build_csv_records_cte("clinic_text_lines")

JSON_LINES = """json_lines AS (
    SELECT *, CASE WHEN json_valid(line_text) AND regexp_matches(line_text, '^\\s*\\{')
                   THEN TRY_CAST(line_text AS JSON) END AS document
    FROM edi_text_lines WHERE trim(line_text, ' ') <> ''
)"""


def build_daily_summary_query(claims_table: str) -> str:
    return f"""
    SELECT service_date, source_system, count(unified_claim_id) AS total_claim_count,
           {money_sum("total_amount")} AS total_revenue, max({finite_or_null("total_amount")}) AS max_single_claim_amount
    FROM {claims_table} GROUP BY service_date, source_system
    """

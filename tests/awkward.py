"""Small test extracts full of edge cases. All data, including the malformed lines, is synthetic."""

from __future__ import annotations

import json
import random
from datetime import date, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import utc

NAN, INF = float("nan"), float("inf")
TEXT = pa.string()
INSTANT = pa.timestamp("us", "UTC")

_FILE_METADATA_FIELDS = [("file_name", TEXT), ("landed_at", INSTANT)]
_CLINIC_FIELDS = [
    (name, TEXT)
    for name in (
        "claim_id",
        "patient_id",
        "doctor_id",
        "encounter_date",
        "diagnosis_code",
    )
]
_STAY_COLUMNS = (
    "hospital_claim_id",
    "patient_id",
    "facility_id",
    "admission_date",
    "discharge_date",
    "drg_code",
)
_SERVICE_LINE = pa.struct(
    [
        ("line_number", pa.int64()),
        ("procedure_code", TEXT),
        ("unit_price", pa.float64()),
    ]
)
_CLAIM_INFORMATION = [
    ("claim_id", TEXT),
    ("total_claim_charge_amount", pa.float64()),
    ("diagnosis_codes", pa.list_(TEXT)),
    ("service_lines", pa.list_(_SERVICE_LINE)),
    ("place_of_service", TEXT),
]
_LINE_FIELDS = [
    ("file_name", TEXT),
    ("line_no", pa.int64()),
    ("line_text", TEXT),
    ("landed_at", INSTANT),
]

SCHEMAS = {
    "clinic_csv_claims": [
        *_CLINIC_FIELDS,
        ("claim_amount", TEXT),
        ("visit_note", TEXT),
        *_FILE_METADATA_FIELDS,
    ],
    "clinic_parquet_claims": [
        *_CLINIC_FIELDS,
        ("claim_amount", pa.float64()),
        ("payer_code", TEXT),
        *_FILE_METADATA_FIELDS,
    ],
    "hospital_claims": [
        *((name, TEXT) for name in _STAY_COLUMNS),
        ("total_facility_charges", pa.float64()),
        ("admission_type", TEXT),
        *_FILE_METADATA_FIELDS,
    ],
    "edi_claims": [
        ("transaction_type", TEXT),
        ("billing_provider", pa.struct([("npi", TEXT), ("organization_name", TEXT)])),
        ("subscriber", pa.struct([("member_id", TEXT), ("patient_id", TEXT)])),
        ("claim_information", pa.struct(_CLAIM_INFORMATION)),
        *_FILE_METADATA_FIELDS,
    ],
    "stored_claims": [
        ("unified_claim_id", TEXT),
        ("patient_id", TEXT),
        ("service_date", pa.date32()),
        ("total_amount", pa.float64()),
        ("source_system", TEXT),
        ("_silver_processed_at", INSTANT),
    ],
    "clinic_text_lines": _LINE_FIELDS,
    "edi_text_lines": _LINE_FIELDS,
    "practice_text_lines": _LINE_FIELDS,
}

# The last two values sort in opposite orders by code point and by UTF-16 code unit.
EDGE_CASE_TEXT = [None, None, "", " ", "é", "Ａ", "\U0001fa7a"]
BAD_DATES = [
    None,
    "",
    "2024-1-5",
    "2024-02-30",
    "0000-00-00",
    "03/14/2024",
    "2024-03-14 10:00",
    " 2024-03-14",
]
EDGE_CASE_AMOUNTS = [None, NAN, INF, -INF, 0.0, -25.0, 0.125]
BAD_AMOUNT_TEXT = [
    None,
    "",
    "tbd",
    "$5",
    "1,200",
    "12d",
    "NaN",
    "Infinity",
    "1e999",
    "0x10",
]
EDGE_CASE_AMOUNT_TEXT = [*BAD_AMOUNT_TEXT, " 12.5 ", "1e2", "+.5", "-7."]
LANDING_TIMESTAMPS = [
    utc(2024, 1, 1),
    utc(2024, 1, 31, 23, 59, 59, 999_999),
    utc(2024, 2, 29, 23, 59, 59),
    utc(2024, 3, 1),
    utc(2024, 4, 20, 12),
    utc(2024, 5, 3, 1),
]
FILE_STEMS = ["a", "b 1", "c+d", "e%20f", "g[1]", "z"]

CSV_FILES = {
    "plain.csv": [
        "claim_id,patient_id,doctor_id,encounter_date,diagnosis_code,claim_amount",
        "claim_id,patient_id,doctor_id,encounter_date,diagnosis_code,claim_amount",
        "C1,P1,D1,2024-01-05,I10,100",
        "C1,P1,D1,2024-01-05,I10,100",
        "",
        "   ",
        "\t",
        ",,,,,",
        ' C2 ,"",D1,2024-1-5,"a ""b"", c","1,200"',
        "#C3,P1,D1,2024-01-05,back\\slash,5",
        'C4,P1,D1,2024-01-05,"ends in \\",5',
        'C5,P1,D1,2024-01-05,stray"quote,5',
        'C6,P1,D1,2024-01-05,"open,5',
        'C7,P1,D1,2024-01-05,"closed" early,5',
        "C8,P1,D1,2024-01-05,5",
        "C9,P1,D1,2024-01-05,I10,5,",
    ],
    "other order [2].csv": [
        'units,CLAIM_ID,claim_id,copay,"visit_note",claim_id,billed_date,a.b,,big',
        '1,upper,first,20,"é, 🩺",second,2024-03-01,+7,nameless,9223372036854775808',
        "-2,upper,,99.95,,second,2024-02-29,007,,1",
    ],
    "_hidden.csv": ["claim_id", "H1"],
    ".hidden.csv": ["claim_id", "H2", "H3,broken"],
    "header only.csv": ["claim_id,never_filled"],
    "blank first line.csv": ["", "claim_id,patient_id", "alone"],
    "stray.CSV": ["claim_id", "X"],
    "stray.csv.tmp": ["claim_id", "X,broken"],
    "stray.txt": [" "],
}

# Keyed by landing month. claim_amount and account_no start out empty, then need progressively wider types.
PRACTICE_FILES = {
    (1, "a.csv"): ["claim_id,claim_amount,account_no", "007,,", "7,,", "8,broken"],
    (2, "b.csv"): [
        "account_no,claim_id,claim_amount,patient_id",
        "0042,007,+0250,P1",
        "9223372036854775807,,-0,",
    ],
    (3, "c.csv"): [
        "claim_id,claim_amount,account_no,payer_code",
        "7,99.50,12345678901234567891,01",
        "A1,1e2,,",
    ],
    (4, "_d.csv"): [
        "claim_id,encounter_date,claim_amount,account_no",
        'A1,2024-02-31," 5",1-R',
        "A2,2024-03-01,5,1",
    ],
}

MALFORMED_JSON_LINES = [
    '{"claim_information": {"claim_id": "cut',
    "transfer interrupted",
    "null",
    "17",
    '[{"transaction_type": "837P"}]',
    '{"transaction_type": "837P"} and more',
    '{"transaction_type": "837P"}{"transaction_type": "837P"}',
    "{'transaction_type': '837P'}",
]


class _EdgeCaseGenerator(random.Random):
    def mostly(self, value, edge_cases: list):
        return self.choice(edge_cases) if self.random() < 0.2 else value

    def code(self, prefix: str, cardinality: int) -> str | None:
        value = f"{prefix}{self.randrange(cardinality)}"
        return self.mostly(value, [*EDGE_CASE_TEXT, value.lower(), f"{value} "])

    def day(self) -> date:
        return date(2023, 12, 20) + timedelta(days=self.randrange(80))

    def day_text(self, day: date | None = None) -> str | None:
        return self.mostly((day or self.day()).isoformat(), [*BAD_DATES, "1900-01-01"])

    def amount(self) -> float | None:
        value = self.choice(
            [100.0, self.randrange(1, 90_000) / 100, self.randrange(1, 200) ** 3 / 100]
        )
        return self.mostly(value, EDGE_CASE_AMOUNTS)

    def several(self, make_item) -> list | None:
        return self.mostly(
            [self.mostly(make_item(), [None]) for _ in range(self.randrange(5))],
            [None, []],
        )

    def delivered(self, extension: str, make_row) -> list[tuple]:
        """Generate rows with duplicates, files that span several landing times, and one resent file."""
        rows = [
            (
                *make_row(),
                f"{self.choice(FILE_STEMS)}.{extension}",
                self.choice(LANDING_TIMESTAMPS),
            )
            for _ in range(240)
        ]
        rows += self.sample(rows, 30)
        resent = [
            (*row[:-2], f"again.{extension}", LANDING_TIMESTAMPS[-1])
            for row in reversed(rows)
            if row[-2].startswith("z")
        ]
        return rows + resent

    def clinic(self) -> tuple:
        return (
            self.code("C", 200),
            self.code("P", 12),
            self.code("D", 8),
            self.day_text(),
            self.code("DX", 6),
        )

    def stay(self) -> tuple:
        admission_date = self.day()
        dates = self.day_text(admission_date), self.day_text(
            admission_date + timedelta(days=self.randrange(-1, 12))
        )
        ids = self.code("C", 300), self.code("P", 12), self.code("F", 3)
        return *ids, *dates, self.code("G", 3), self.amount(), self.code("T", 2)

    def service_line(self) -> dict:
        return dict(
            zip(
                _SERVICE_LINE.names,
                (self.mostly(1, [None]), self.code("0", 9), self.amount()),
            )
        )

    def edi(self) -> tuple:
        lines = self.several(self.service_line)
        claim = (
            self.code("C", 200),
            self.amount(),
            self.several(lambda: self.code("DX", 4)),
            lines,
            self.code("S", 2),
        )
        structs = (
            {"npi": self.code("00", 4), "organization_name": self.code('"Org\\', 3)},
            {"member_id": self.code("P", 400), "patient_id": self.code("P", 200)},
            dict(zip(dict(_CLAIM_INFORMATION), claim)),
        )
        return self.code("837", 2), *(self.mostly(struct, [None]) for struct in structs)

    def stored(self) -> tuple:
        source = self.mostly(
            self.choice(["CLINIC", "HOSPITAL", "EDI-837"]), ["A<B&C>", "clinic"]
        )
        ids = self.code("C", 200), self.code("P", 130)
        return (
            *ids,
            self.mostly(self.day(), [None]),
            self.amount(),
            source,
            LANDING_TIMESTAMPS[0],
        )

    def json_line(self, late: bool) -> str:
        claim = dict(zip(dict(SCHEMAS["edi_claims"]), self.edi()))
        if late:
            hops = [[{"via": {"id": 1.0}}], []]
            claim["envelope"] = {
                "sequence": self.randrange(9),
                "replacement": True,
                "hops": hops,
            }
            claim["Transaction_Type"] = "another key"
        keys = self.sample(sorted(claim), len(claim) - self.randrange(2))
        text = json.dumps(
            {key: claim[key] for key in keys}, ensure_ascii=self.random() < 0.5
        )
        for non_finite in (": NaN", ": Infinity", ": -Infinity"):
            text = text.replace(
                f'amount"{non_finite}',
                f'amount": {self.choice(['"tbd"', '" 80.10"', "true", "12"])}',
            )
            text = text.replace(non_finite, ": null")
        return self.mostly(
            text, ["", "  ", "{}", *(MALFORMED_JSON_LINES if late else [])]
        )


def generate_edge_case_rows(seed: int) -> dict[str, list[tuple]]:
    generator = _EdgeCaseGenerator(seed)
    return {
        "clinic_csv_claims": generator.delivered(
            "csv",
            lambda: (
                *generator.clinic(),
                generator.mostly(str(generator.amount()), EDGE_CASE_AMOUNT_TEXT),
                generator.choice(
                    [
                        None,
                        "",
                        'say "a, b" \\',
                        " é ",
                        "two\nlines" if seed % 2 else "one line",
                    ]
                ),
            ),
        ),
        "clinic_parquet_claims": generator.delivered(
            "parquet",
            lambda: (*generator.clinic(), generator.amount(), generator.code("Y", 2)),
        ),
        "hospital_claims": generator.delivered("parquet", generator.stay),
        "edi_claims": generator.delivered("json", generator.edi),
        "stored_claims": [generator.stored() for _ in range(700)],
        "clinic_text_lines": [
            (
                name,
                line_no,
                text,
                LANDING_TIMESTAMPS[3 * file_index % len(LANDING_TIMESTAMPS)],
            )
            for file_index, (name, lines) in enumerate(CSV_FILES.items())
            for line_no, text in reversed(list(enumerate(lines, 1)))
        ],
        "practice_text_lines": [
            (name, line_no, text, utc(2024, month, line_no))
            for (month, name), lines in PRACTICE_FILES.items()
            for line_no, text in enumerate(lines, 1)
        ],
        "edi_text_lines": [
            (
                f"{stem}.json",
                line_no,
                generator.json_line(late=landed_at >= utc(2024, 3, 1)),
                landed_at,
            )
            for stem, landed_at in zip(FILE_STEMS, reversed(LANDING_TIMESTAMPS))
            for line_no in range(1, 61)
        ],
    }


def write_extracts(
    folder: Path, rows: dict[str, list[tuple]], files: int | None = None
) -> str:
    """Write each extract as one Parquet file, or append ``files`` part files. Extracts not in ``rows`` are empty."""
    for name, fields in SCHEMAS.items():
        table = pa.Table.from_pylist(
            [dict(zip(dict(fields), row)) for row in rows.get(name, [])],
            pa.schema(fields),
        )
        path = folder / f"{name}.parquet"
        if files is None:
            pq.write_table(table, path)
            continue
        path.mkdir(parents=True, exist_ok=True)
        start_index = len(list(path.iterdir()))
        for part in range(files):
            part_table = table[part::files] if len(table) > part else table[:0]
            pq.write_table(part_table, path / f"part-{start_index + part}.parquet")
    return str(folder)

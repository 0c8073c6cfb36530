"""Test that source-specific dialects, names and types load losslessly into Bronze and Silver. All data is synthetic."""

from __future__ import annotations

import json
from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal
from functools import partial

import pyarrow as pa
import pytest

from claimloom import load_bronze, reload_bronze, update_silver
from claimloom.feeds import (
    CLINIC_CSV_FEED,
    CLINIC_PARQUET_FEED,
    EDI_FEED,
    HOSPITAL_FEED,
)
from claimloom.lineage import FILE_NAME
from claimloom.operators.edi import (
    extract_edi_json_fields,
    extract_edi_json_fields_from_lines,
)
from claimloom.operators.json_lines import TooManyKeysError
from claimloom.plans import bronze
from claimloom.plans.bronze import MalformedLineError, LoadedBatch
from claimloom.sources.landing import count_landed_records, list_landed_files
from claimloom.streaming.declared import (
    declare_feed_tables,
    materialize_tables,
    stream_landed,
)
from tests.senders import (
    DAY_1,
    make_edi_line,
    write_landing_lines,
    write_landing_parquet,
)
from tests.support import (
    assert_rows,
    get_physical_plan,
    collect_rows,
    utc,
    collect_sorted_values,
)

FEED_WITHOUT_SCHEMA_HINTS = replace(CLINIC_CSV_FEED, schema_hints="")


def stored(lake, feed, *columns):
    return collect_sorted_values(lake.bronze(feed.table).read(), *columns)


@pytest.fixture
def written(monkeypatch):
    """Capture the physical plan of each Bronze batch write."""
    original_write = bronze._write_good_records
    plans = []

    def capture_plan_and_write(records_df, *args):
        plans.append(get_physical_plan(records_df))
        return original_write(records_df, *args)

    monkeypatch.setattr(bronze, "_write_good_records", capture_plan_and_write)
    return plans


@pytest.mark.parametrize("files_per_batch", [1, 10_000])
def test_csv_load_is_independent_of_batch_size_and_writes_each_batch_once(
    lake, written, files_per_batch
):
    feed = replace(FEED_WITHOUT_SCHEMA_HINTS, max_files_per_batch=files_per_batch)
    header = "claim_id,npi,account,units"
    write_landing_lines(
        lake, "clinic/a.csv", header, "007,0012345678,12345678901234567891,", "7,1,1,"
    )
    write_landing_lines(lake, "clinic/b.csv", header, "A1,unknown,1-R,3")
    assert len(load_bronze(lake, [feed])) == len(written)
    update_silver(lake, [feed])
    assert lake.silver.read().count() == 3
    assert stored(lake, feed, *header.split(",")) == [
        ("007", "0012345678", "12345678901234567891", None),
        ("7", "1", "1", None),
        ("A1", "unknown", "1-R", 3),
    ]


def test_numeric_ids_are_loaded_as_strings(lake):
    write_landing_lines(lake, "clinic/a.csv", "claim_id,patient_id", "007,01", "7,1")
    write_landing_lines(
        lake, "edi_837/a.json", make_edi_line(12345678901234567891, 5, 1)
    )
    load_bronze(lake, [FEED_WITHOUT_SCHEMA_HINTS, EDI_FEED])
    update_silver(lake, [FEED_WITHOUT_SCHEMA_HINTS, EDI_FEED])
    expected = [("007", "01"), ("12345678901234567891", "5"), ("7", "1")]
    assert (
        collect_sorted_values(lake.silver.read(), "unified_claim_id", "patient_id")
        == expected
    )


def test_hidden_files_are_listed_loaded_once_and_can_be_repaired(lake, caplog):
    for name in ("a.csv", "_b.csv", "late/.c.csv", "d.csv._COPYING_"):
        write_landing_lines(lake, f"clinic/{name}", "claim_id", name)
    write_landing_lines(lake, "clinic/empty.csv")
    file_sizes = dict(
        collect_sorted_values(
            list_landed_files(lake.landing_zone, ["clinic"]), "file_name", "size_bytes"
        )
    )
    assert file_sizes == {
        "a.csv": 15,
        "_b.csv": 16,
        ".c.csv": 21,
        "d.csv._COPYING_": 25,
        "empty.csv": 0,
    }
    assert (
        count_landed_records(
            lake.landing(FEED_WITHOUT_SCHEMA_HINTS), FEED_WITHOUT_SCHEMA_HINTS
        ).count()
        == 3
    )

    write_landing_lines(lake, "clinic/_e.csv", "claim_id", "one,too many")
    with pytest.raises(MalformedLineError, match="landing/clinic/_e.csv, line 2"):
        load_bronze(lake, [FEED_WITHOUT_SCHEMA_HINTS])
    write_landing_lines(lake, "clinic/_e.csv", "claim_id", "_e.csv")
    for job in (load_bronze, reload_bronze, load_bronze):
        job(lake, [FEED_WITHOUT_SCHEMA_HINTS])
        names = ["_b.csv", "_e.csv", "a.csv", "late/.c.csv"]
        assert stored(lake, FEED_WITHOUT_SCHEMA_HINTS, "claim_id", FILE_NAME) == [
            (n, (lake.landing(FEED_WITHOUT_SCHEMA_HINTS) / n).uri()) for n in names
        ]

    for name in ("_stay.parquet", "_SUCCESS", ".stay.parquet.Xy12"):
        write_landing_parquet(lake, f"hospital/{name}", hospital_claim_id=[name])
    load_bronze(lake, [HOSPITAL_FEED])
    assert stored(lake, HOSPITAL_FEED, "hospital_claim_id") == [("_stay.parquet",)]
    assert ".stay.parquet.Xy12 as work in progress" in caplog.text


@pytest.mark.parametrize("multi_line", ["false", "true"])
@pytest.mark.parametrize(
    ("options", "lines", "expected"),
    [
        (
            {"HEADER": "true", "Delimiter": ";", "quote": "'"},
            ["a;b", "'it''s; \"';\\"],
            {"a": "it's; \"", "b": "\\"},
        ),
        (
            {"escape": "\\", "comment": "#"},
            ["# made up", "a,b", r'"say \"x\"",y', "# end"],
            {"a": 'say "x"', "b": "y"},
        ),
        ({"header": False, "inferSchema": "false"}, ["1,x"], {"_c0": "1", "_c1": "x"}),
        (
            {"ignoreLeadingWhiteSpace": True, "ignoreTrailingWhiteSpace": True},
            ["a, b", " 1 , x "],
            {"a": 1, "b": "x"},
        ),
        (
            {"sep": "||"},
            ["a||b||c", '"x||y"||p|q||end'],
            {"a": "x||y", "b": "p|q", "c": "end"},
        ),
        ({"sep": r"\t"}, ["a\tb", '"x\ty"\tz'], {"a": "x\ty", "b": "z"}),
        ({"lineSep": "~"}, ['a,b~"x\ny",z'], {"a": "x\ny"}),
    ],
    ids=[
        "quote",
        "escape",
        "no header",
        "padding",
        "long separator",
        "spelled tab",
        "line end",
    ],
)
def test_csv_options_are_applied_case_insensitively(
    lake, options, lines, expected, multi_line
):
    feed = replace(
        FEED_WITHOUT_SCHEMA_HINTS,
        options={**options, "multiline": multi_line, "pathGlobFilter": "*.txt"},
    )
    write_landing_lines(lake, "clinic/a.txt", *lines)
    load_bronze(lake, [feed])
    assert stored(lake, feed, *expected) == [tuple(expected.values())]


def test_json_supports_custom_line_separator(lake):
    feed = replace(EDI_FEED, options={"LINESEP": "~~"})
    write_landing_lines(
        lake,
        "edi_837/a.json",
        "".join(f"{make_edi_line(claim_id, 'P', 5)}~~" for claim_id in "AB"),
    )
    assert load_bronze(lake, [feed]) == [LoadedBatch(feed.name, 0, 2, 0)]
    assert collect_sorted_values(
        count_landed_records(lake.landing(feed), feed), "record_count"
    ) == [(2,)]


def test_multiline_json_supports_top_level_object_or_array(lake):
    feed = replace(EDI_FEED, options={"MULTILINE": "true"})
    claims = [json.loads(make_edi_line(claim_id, "P", 5)) for claim_id in "ABC"]
    for name, content in {
        "array": [*claims[:2], 17],
        "object": claims[2],
        "none": [],
    }.items():
        write_landing_lines(lake, f"edi_837/{name}.json", json.dumps(content, indent=2))
    write_landing_lines(lake, "edi_837/cut.json", json.dumps(claims)[:-1])
    assert load_bronze(lake, [feed], strict=False) == [LoadedBatch(feed.name, 0, 3, 2)]
    assert stored(lake, feed, "claim_information.claim_id") == [("A",), ("B",), ("C",)]


def test_high_cardinality_json_keys_raise_unless_feed_is_untyped(lake):
    write_landing_lines(
        lake,
        "edi_837/a.json",
        *(json.dumps({"by_id": {f"E{i}": 1}}) for i in range(3000)),
    )
    with pytest.raises(TooManyKeysError, match="typed=False"):
        load_bronze(lake, [EDI_FEED])
    assert load_bronze(lake, [replace(EDI_FEED, typed=False)])[0].row_count == 3000


def test_parquet_files_with_interleaved_schemas_use_one_scan_per_schema(lake, written):
    for i in range(200):
        nights = pa.array([i], pa.int64() if i % 2 else pa.int32())
        write_landing_parquet(lake, f"hospital/{i:03}.parquet", nights=nights)
    load_bronze(lake, [HOSPITAL_FEED])
    assert [plan.count("FileScan") for plan in written] == [2]
    assert_rows(stored(lake, HOSPITAL_FEED, "nights"), [(i,) for i in range(200)])


def test_service_date_keeps_naive_timestamp_date_and_uses_utc_for_tz_aware(lake):
    feeds = [CLINIC_PARQUET_FEED, HOSPITAL_FEED]
    write_landing_parquet(
        lake,
        "clinic/a.parquet",
        claim_id=["C1"],
        encounter_date=[datetime(2024, 2, 27, 23, 59)],
    )
    write_landing_parquet(
        lake,
        "hospital/a.parquet",
        hospital_claim_id=["H1"],
        admission_date=[utc(2024, 2, 20, 0, 1)],
    )
    load_bronze(lake, feeds)
    update_silver(lake, feeds, strict=True)
    assert collect_sorted_values(lake.silver.read(), "service_date") == [
        (date(2024, 2, 20),),
        (date(2024, 2, 27),),
    ]


def test_declared_table_evolves_schema_without_rereading_old_files(spark, lake):
    definitions = declare_feed_tables(
        partial(stream_landed, lake.landing_zone), [FEED_WITHOUT_SCHEMA_HINTS]
    )
    write_landing_lines(lake, "clinic/a.csv", "claim_id,claim_amount", "007,0100")
    materialize_tables(definitions, lake.root / "declared")
    assert collect_sorted_values(
        spark.table(FEED_WITHOUT_SCHEMA_HINTS.table), "claim_amount"
    ) == [(100,)]
    write_landing_lines(lake, "clinic/a.csv", "never,to,be,read", "again")
    write_landing_lines(lake, "clinic/b.csv", "claim_amount,copay,claim_id", "tbd,20,8")
    materialize_tables(definitions, lake.root / "declared")
    assert spark.table(FEED_WITHOUT_SCHEMA_HINTS.table).columns[:-3] == [
        "claim_id",
        "claim_amount",
        "copay",
    ]
    assert [
        row[:3]
        for row in collect_sorted_values(
            spark.table(FEED_WITHOUT_SCHEMA_HINTS.table), "*"
        )
    ] == [("007", "0100", None), ("8", "tbd", 20)]


def test_diagnoses_and_service_lines_round_trip_as_json(spark, lake):
    values = [
        '"E11"',
        '"null"',
        "null",
        "[]",
        '{"b": null, "a": "é\\n"}',
        '[{"price": 0.12345678901234567890123}]',
    ]
    values += ['{"a": 1, "a": 1}', f'[-0.{"123" * 20}, 1e999, "5.0 \\" 6"]']
    claim_template = '{{"claim_information": {{"claim_id": "{0}", "diagnosis_codes": {1}, "service_lines": {1}}}}}'
    lines = [claim_template.format(i, value) for i, value in enumerate(values)]
    write_landing_lines(lake, "edi_837/a.json", *lines)
    load_bronze(lake, [replace(EDI_FEED, typed=False)])
    lines_df = spark.createDataFrame(
        [(line, DAY_1) for line in lines], "line_text string, landed_at timestamp"
    )
    for fields_df in (
        extract_edi_json_fields_from_lines(lines_df),
        extract_edi_json_fields(lake.bronze(EDI_FEED.table).read()),
    ):
        actual = collect_rows(
            fields_df.orderBy("claim_id").select("diagnoses", "service_lines")
        )
        assert [
            diagnoses
            for diagnoses, service_lines in actual
            if diagnoses != service_lines or diagnoses == "null"
        ] == []
        parsed = [text and json.loads(text, parse_float=Decimal) for text, _ in actual]
        assert parsed == [json.loads(value, parse_float=Decimal) for value in values]

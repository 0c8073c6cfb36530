"""Tests for bronze ingestion of landed files. All malformed and corrupt files are synthetic."""

from __future__ import annotations

import gzip
import os
from dataclasses import replace
from datetime import date
from functools import partial

import pyarrow as pa
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from claimloom import Feed, load_bronze, reload_bronze
from claimloom.feeds import (
    CLINIC,
    CLINIC_CSV_FEED,
    CLINIC_FEEDS,
    EDI_FEED,
    FEEDS,
    HOSPITAL_FEED,
    MIXED_CLINIC_FEEDS,
)
from claimloom.functions.nested import resolve_field
from claimloom.functions.schemas import SchemaChangeError
from claimloom.functions.values import base_name
from claimloom.lineage import FILE_NAME, INGESTED_AT, SOURCE_FEED
from claimloom.operators.audit import load_history
from claimloom.operators.edi import extract_edi_json_fields
from claimloom.plans.bronze import MalformedLineError, LoadedBatch
from claimloom.sources.landing import (
    scan_matching_files,
    count_landed_records,
    list_landed_files,
)
from claimloom.streaming.declared import (
    declare_feed_tables,
    materialize_tables,
    stream_landed,
)
from tests.senders import (
    CLINIC_HEADER,
    DAY_1,
    DAY_2,
    DAY_3,
    make_edi_line,
    write_landing_lines,
    write_sample_feeds,
    write_landing_parquet,
    write_hospital_claims,
)
from tests.support import assert_rows, session_settings, collect_sorted_values


def stored(lake, feed, *columns):
    return collect_sorted_values(lake.bronze(feed.table).read(), *columns)


def stay(claim_number: int) -> tuple:
    return f"H{claim_number}", "P1", "2024-02-20", 5000.0


def test_loads_every_feed_with_lineage_columns(lake):
    write_sample_feeds(lake)
    assert [batch.row_count for batch in load_bronze(lake, clock=DAY_1)] == [2, 1, 1, 1]
    for feed, df in lake.read_bronze().items():
        (feed_name, file_path, ingested_at), *_ = collect_sorted_values(
            df, SOURCE_FEED, FILE_NAME, INGESTED_AT
        )
        assert (feed_name, ingested_at) == (feed.name, DAY_1)
        assert file_path.endswith(f"{lake.landing(feed).path}/a.{feed.format}")


def test_loads_only_selected_feed_and_rejects_unknown_feed(lake):
    write_sample_feeds(lake)
    assert load_bronze(lake, only="hospital") == [LoadedBatch("hospital", 0, 1, 0)]
    assert list(lake.tables()) == [HOSPITAL_FEED.table]
    with pytest.raises(ValueError, match="Unknown feed 'dental'"):
        load_bronze(lake, only="dental")


@pytest.mark.parametrize(
    "flaw",
    [
        {"format": "xml"},
        {"options": {"colour": "blue"}},
        {"options": {"sep": ""}},
        {"options": {"quote": "<>"}},
    ],
)
def test_rejects_invalid_feed_config(flaw):
    with pytest.raises(ValueError, match="clinic_csv"):
        replace(CLINIC_CSV_FEED, **flaw)


def test_loads_each_file_once_regardless_of_name_or_modification_time(lake):
    write_hospital_claims(lake, "m.parquet", stay(1), stay(1))
    load_bronze(lake, [HOSPITAL_FEED], clock=DAY_1)
    os.utime(write_hospital_claims(lake, "a [late] 100%.parquet", stay(2)), (1e9, 1e9))
    load_bronze(lake, [HOSPITAL_FEED], clock=DAY_2)
    assert load_bronze(lake, [HOSPITAL_FEED], clock=DAY_3) == []
    assert stored(
        lake, HOSPITAL_FEED, "hospital_claim_id", base_name(FILE_NAME), INGESTED_AT
    ) == [
        ("H1", "m.parquet", DAY_1),
        ("H1", "m.parquet", DAY_1),
        ("H2", "a [late] 100%.parquet", DAY_2),
    ]
    assert_rows(
        load_history(lake.bronze(HOSPITAL_FEED.table).read()),
        [(0, 1, 2, DAY_1), (1, 1, 1, DAY_2)],
    )


@pytest.mark.parametrize("fatal_batch", [0, 2])
def test_crash_between_write_and_checkpoint_does_not_lose_or_duplicate_rows(
    lake, fatal_batch
):
    feed = replace(HOSPITAL_FEED, max_files_per_batch=1)
    for i in range(3):
        write_hospital_claims(lake, f"{i}.parquet", stay(i))

    def simulate_crash(batch):
        if batch.batch_id == fatal_batch:
            raise InterruptedError

    with pytest.raises(InterruptedError):
        load_bronze(lake, [feed], on_batch=simulate_crash)
    assert len(stored(lake, feed, "hospital_claim_id")) == fatal_batch + 1
    load_bronze(lake, [feed])
    assert stored(lake, feed, "hospital_claim_id") == [("H0",), ("H1",), ("H2",)]


def test_csv_columns_match_by_name_and_new_columns_evolve_schema(lake):
    write_landing_lines(lake, "clinic/a.csv", "claim_id,claim_amount", "007,100")
    write_landing_lines(
        lake, "clinic/b.csv", "\ufeffclaim_amount,claim_id\r", '5,"a ""b"", c"\r'
    )
    load_bronze(lake, [CLINIC_CSV_FEED])
    write_landing_lines(
        lake, "clinic/c.csv", "billed.on,claim_id,unfilled", "2024-03-01,C3,"
    )
    write_landing_lines(lake, "clinic/d.csv", "claim_id,header_only")
    load_bronze(lake, [CLINIC_CSV_FEED])
    assert stored(
        lake,
        CLINIC_CSV_FEED,
        "claim_id",
        "claim_amount",
        "`billed.on`",
        "unfilled",
        "header_only",
    ) == [
        ("007", 100, None, None, None),
        ("C3", None, date(2024, 3, 1), None, None),
        ('a "b", c', 5, None, None, None),
    ]


def test_inferred_types_widen_without_rewriting_existing_files(lake):
    table = lake.bronze(CLINIC_CSV_FEED.table)
    expected = {"100": [100], "99.95": [99.95, 100.0], "tbd": ["100", "99.95", "tbd"]}
    files = set()
    for amount, expected_amounts in expected.items():
        write_landing_lines(
            lake, f"clinic/{amount}.csv", "claim_id,claim_amount", f"C1,{amount}"
        )
        load_bronze(lake, [CLINIC_CSV_FEED])
        assert_rows(
            table.read().select("claim_amount"),
            [(value,) for value in expected_amounts],
        )
        assert files < (files := set(table.read().inputFiles()))
    assert (
        lake.stream_bronze([CLINIC_CSV_FEED])[CLINIC_CSV_FEED].dtypes
        == table.read().dtypes
    )


def test_csv_feed_supports_custom_delimiter_and_multiline_records(lake):
    feed = Feed(
        "dental",
        "dental",
        "csv",
        "bronze_dental",
        CLINIC,
        options={"sep": ";", "multiLine": "true"},
    )
    write_landing_lines(
        lake,
        "dental/a.csv",
        "claim_id;note",
        'D1;"two\nlines; ""quoted"""',
        "D2;one;too many",
    )
    write_landing_lines(lake, "dental/b.csv", "note;units;claim_id", "plain;2;D3")
    assert load_bronze(lake, [feed], strict=False) == [LoadedBatch("dental", 0, 2, 1)]
    assert stored(lake, feed, "claim_id", "note", "units") == [
        ("D1", 'two\nlines; "quoted"', None),
        ("D3", "plain", 2),
    ]


@pytest.mark.parametrize("multi_line", ["false", "true"])
def test_csv_feed_supports_custom_encoding_and_null_value(lake, multi_line):
    feed = replace(
        CLINIC_CSV_FEED,
        options={"encoding": "iso-8859-1", "nullValue": "N/A", "multiLine": multi_line},
    )
    write_landing_lines(lake, "clinic/a.csv").write_bytes(
        "claim_id,unités\nCé,2\nN/A,N/A\n".encode("latin-1")
    )
    load_bronze(lake, [feed])
    assert stored(lake, feed, "claim_id", "`unités`") == [("Cé", 2), (None, None)]


def test_reads_compressed_files(lake):
    path = write_landing_lines(lake, "edi_837/a.json.gz")
    path.write_bytes(gzip.compress(make_edi_line("E1", "P1", 5).encode()))
    load_bronze(lake, [EDI_FEED])
    assert stored(lake, EDI_FEED, "claim_information.claim_id") == [("E1",)]


@pytest.mark.parametrize(
    ("feed", "name", "first", "good", "broken"),
    [
        (
            CLINIC_CSV_FEED,
            "clinic/big.csv",
            CLINIC_HEADER,
            "C1,P1,2024-02-27,100",
            "C1,too few",
        ),
        (EDI_FEED, "edi_837/big.json", "", make_edi_line("E1", "P1", 5), '{"cut": '),
    ],
    ids=["csv", "json"],
)
def test_malformed_line_numbers_are_preserved_across_input_splits(
    spark, lake, feed, name, first, good, broken
):
    lines = [
        first,
        *(broken if line_no in (2, 250, 500) else good for line_no in range(2, 501)),
    ]
    write_landing_lines(lake, name, *lines)
    with session_settings(
        spark, {"spark.sql.files.maxPartitionBytes": str(len(good) * 70)}
    ):
        assert load_bronze(lake, [feed], strict=False) == [
            LoadedBatch(feed.name, 0, 496, 3)
        ]
    table = lake.bronze(feed.table)
    assert len(table.read().inputFiles()) > 5
    assert_rows(
        table.broken_lines().select("line_no", "line_text"),
        [(2, broken), (250, broken), (500, broken)],
    )


def test_strict_load_fails_until_malformed_line_is_fixed(lake):
    write_landing_lines(
        lake,
        "edi_837/a.json",
        make_edi_line("E1", "P1", 5),
        "",
        make_edi_line("E2", "P1", 5)[:30],
    )
    for _ in range(2):
        with pytest.raises(MalformedLineError, match=r"a\.json, line 3"):
            load_bronze(lake, [EDI_FEED])
    assert lake.bronze(EDI_FEED.table).read().isEmpty()
    write_landing_lines(
        lake,
        "edi_837/a.json",
        make_edi_line("E1", "P1", 5),
        make_edi_line("E2", "P1", 5),
    )
    load_bronze(lake, [EDI_FEED])
    assert stored(lake, EDI_FEED, "claim_information.claim_id") == [("E1",), ("E2",)]


def test_load_fails_until_corrupt_parquet_file_is_removed(lake):
    write_hospital_claims(lake, "good.parquet", stay(1))
    corrupt_file = write_landing_lines(
        lake, "hospital/corrupt.parquet", "this is no Parquet file"
    )
    with pytest.raises((PySparkException, Py4JJavaError), match="corrupt.parquet"):
        load_bronze(lake, [HOSPITAL_FEED])
    corrupt_file.unlink()
    load_bronze(lake, [HOSPITAL_FEED])
    assert stored(lake, HOSPITAL_FEED, "hospital_claim_id") == [("H1",)]


def test_new_nested_json_fields_evolve_schema(lake):
    write_landing_lines(
        lake, "edi_837/a.json", make_edi_line("E1", "P1", 5, lines=[], place=None)
    )
    load_bronze(lake, [EDI_FEED])
    write_landing_lines(
        lake,
        "edi_837/b.json",
        make_edi_line(
            "E2", "P1", "tbd", lines=[None, {"price": 2.5}], place=11, Place="x"
        ),
    )
    load_bronze(lake, [EDI_FEED])
    bronze_df = lake.bronze(EDI_FEED.table).read()
    field_names = "claim_id", "total_claim_charge_amount", "lines", "place", "Place"
    assert collect_sorted_values(
        bronze_df,
        *(
            resolve_field(bronze_df, f"claim_information.{name}")[0]
            for name in field_names
        ),
    ) == [
        ("E1", "5", [], None, None),
        ("E2", "tbd", [None, (2.5,)], 11, "x"),
    ]
    with pytest.raises(SchemaChangeError, match="schema hint"):
        lake.stream_bronze([EDI_FEED])


def test_untyped_json_feed_stores_objects_as_strings(lake):
    feed = replace(EDI_FEED, typed=False)
    write_landing_lines(
        lake,
        "edi_837/a.json",
        make_edi_line("E1", "P1", "80.10", diagnosis_codes=["I10"]),
    )
    load_bronze(lake, [feed], clock=DAY_1)
    assert stored(lake, feed, "subscriber") == [
        ('{"member_id":"M1","patient_id":"P1"}',)
    ]
    assert_rows(
        extract_edi_json_fields(lake.bronze(feed.table).read()),
        [("E1", "M1", None, 80.1, '["I10"]', None, DAY_1)],
    )


def test_widens_parquet_types_and_rejects_lossy_changes(lake):
    write_landing_parquet(
        lake, "hospital/a.parquet", id=["H1"], nights=pa.array([1], pa.int32())
    )
    write_landing_parquet(lake, "hospital/b.parquet", nights=[2**40], id=["H2"])
    load_bronze(lake, [HOSPITAL_FEED])
    write_landing_parquet(lake, "hospital/c.parquet", id=["H3"], nights=[1.5])
    with pytest.raises(SchemaChangeError, match="nights"):
        load_bronze(lake, [HOSPITAL_FEED])
    assert stored(lake, HOSPITAL_FEED, "id", "nights") == [("H1", 1), ("H2", 2**40)]


def test_parquet_null_and_integer_columns_are_cast_to_table_type_when_lossless(lake):
    write_landing_parquet(lake, "hospital/a.parquet", charges=[1.5], ward=pa.nulls(1))
    load_bronze(lake, [HOSPITAL_FEED])
    write_landing_parquet(lake, "hospital/b.parquet", charges=[100], ward=["east"])
    write_landing_parquet(
        lake, "hospital/c.parquet", charges=pa.nulls(1), ward=pa.nulls(1)
    )
    load_bronze(lake, [HOSPITAL_FEED])
    write_landing_parquet(lake, "hospital/d.parquet", charges=[2**53 + 1])
    with pytest.raises(SchemaChangeError, match="charges"):
        load_bronze(lake, [HOSPITAL_FEED])
    bronze_df = lake.bronze(HOSPITAL_FEED.table).read()
    assert_rows(
        bronze_df.select("charges", "ward"),
        [(1.5, None), (100.0, "east"), (None, None)],
    )


def test_preserves_source_columns_that_collide_with_internal_names(lake):
    write_landing_parquet(
        lake, "hospital/a.parquet", _metadata=[1], file_name=["x"], _source_feed=["y"]
    )
    write_landing_lines(
        lake, "edi_837/a.json", '{"claimloom_seal": 1, "_ingested_at": 2}'
    )
    load_bronze(lake)
    assert stored(lake, HOSPITAL_FEED, "_metadata", "file_name", "_source_feed_2") == [
        (1, "x", "y")
    ]
    assert stored(lake, EDI_FEED, "claimloom_seal", "_ingested_at_2", SOURCE_FEED) == [
        (1, 2, "edi_837")
    ]


def test_csv_and_parquet_feeds_share_landing_directory_and_table(lake):
    write_sample_feeds(lake)
    for ignored_file in ("b.CSV", "b.csv.tmp", "b.txt"):
        write_landing_lines(
            lake, f"clinic/{ignored_file}", CLINIC_HEADER, "stray,P1,2024-02-27,1"
        )
    for _ in range(2):
        load_bronze(lake, MIXED_CLINIC_FEEDS)
    assert stored(
        lake, MIXED_CLINIC_FEEDS[0], "claim_id", "claim_amount", "_source_format"
    ) == [
        ("C1", "100", "CSV"),
        ("C2", "-25.0", "PARQUET"),
        (None, "7", "CSV"),
    ]
    assert [
        scan_matching_files(lake.landing(feed), feed).count() for feed in CLINIC_FEEDS
    ] == [3, 1]
    counts = [
        collect_sorted_values(count_landed_records(lake.landing(feed), feed), "*")
        for feed in CLINIC_FEEDS
    ]
    assert counts == [
        [("clinic_csv", "a.csv", 2)],
        [("clinic_parquet", "a.parquet", 1)],
    ]


def test_full_reload_replaces_rows_checkpoint_and_schema(lake):
    obsolete_file = write_landing_parquet(
        lake, "hospital/old.parquet", hospital_claim_id=["H0"], obsolete=[1]
    )
    write_hospital_claims(lake, "a.parquet", stay(1))
    load_bronze(lake, clock=DAY_1)
    obsolete_file.unlink()
    reload_bronze(lake, clock=DAY_2)
    write_hospital_claims(lake, "b.parquet", stay(2))
    load_bronze(lake, clock=DAY_3)
    assert stored(lake, HOSPITAL_FEED, "hospital_claim_id", INGESTED_AT) == [
        ("H1", DAY_2),
        ("H2", DAY_3),
    ]
    assert "obsolete" not in lake.bronze(HOSPITAL_FEED.table).schema().names
    assert lake.landing(HOSPITAL_FEED).names() == ["a.parquet", "b.parquet"]


def test_failed_reload_preserves_existing_table(lake):
    write_landing_lines(lake, "edi_837/a.json", make_edi_line("E1", "P1", 5))
    load_bronze(lake, [EDI_FEED], clock=DAY_1)
    write_landing_lines(lake, "edi_837/b.json", "transfer interrupted")
    with pytest.raises(MalformedLineError):
        reload_bronze(lake, [EDI_FEED], clock=DAY_2)
    assert stored(lake, EDI_FEED, INGESTED_AT) == [(DAY_1,)]


def test_file_listing_logs_missing_directory_and_continues(lake, caplog):
    write_landing_lines(lake, "clinic/é 1.txt", "é")
    assert_rows(
        list_landed_files(lake.landing_zone, ["hospital", "clinic"]),
        [("clinic", "é 1.txt", 3)],
    )
    assert "Cannot list landing folder 'hospital'" in caplog.text


def test_declared_tables_ingest_each_file_once(spark, lake):
    write_sample_feeds(lake)
    definitions = declare_feed_tables(partial(stream_landed, lake.landing_zone))
    materialize_tables(definitions, lake.root / "declared")
    write_landing_lines(
        lake, "edi_837/b.json", make_edi_line("E2", "P1", 5.5, place="11")
    )
    materialize_tables(definitions, lake.root / "declared")
    assert [spark.table(feed.table).count() for feed in FEEDS] == [2, 1, 1, 2]
    assert collect_sorted_values(
        spark.table(EDI_FEED.table),
        SOURCE_FEED,
        base_name(FILE_NAME),
        "claim_information.place",
    ) == [
        ("edi_837", "a.json", None),
        ("edi_837", "b.json", "11"),
    ]

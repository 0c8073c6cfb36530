"""Test schema inference, evolution and persistence."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.sql.types import StructType

from claimloom import load_bronze
from claimloom.feeds import CLINIC_CSV_FEED, EDI_FEED
from claimloom.functions.nested import sent_name
from claimloom.functions.schemas import (
    SchemaChangeError,
    is_additive_change,
    widen_schema,
)
from claimloom.operators.harmonize import union_with_schema_drift
from claimloom.plans.schemas import learn_csv_schema, learn_json_schema
from tests.senders import DAY_1, write_landing_lines
from tests.support import assert_rows, collect_sorted_values

pytestmark = pytest.mark.usefixtures("spark")
ddl = StructType.fromDDL


def make_lines_df(spark, **files):
    rows = [
        (name, line_no, text, DAY_1)
        for name, lines in files.items()
        for line_no, text in enumerate(lines, 1)
    ]
    return spark.createDataFrame(
        rows, "file_name string, line_no bigint, line_text string, landed_at timestamp"
    )


@pytest.mark.parametrize(
    ("known", "found", "wanted"),
    [
        ("a int", "b string, a bigint", "a bigint, b string"),
        ("a double", "a int", "a double"),
        ("a decimal(5,2)", "a decimal(6,0)", "a decimal(8,2)"),
        (
            "a array<struct<x: int>>",
            "a array<struct<y: date, x: bigint>>",
            "a array<struct<x: bigint, y: date>>",
        ),
    ],
)
def test_declared_types_widen_without_loss(known, found, wanted):
    assert widen_schema(ddl(known), ddl(found), inferred=False) == ddl(wanted)


@pytest.mark.parametrize(
    ("found", "common"),
    [
        ("double", "double"),
        ("date", "string"),
        ("struct<x: int>", "string"),
        ("string", "string"),
    ],
)
def test_lossy_type_change_raises_unless_types_are_inferred(found, common):
    assert widen_schema(ddl("a bigint"), ddl(f"a {found}"), inferred=True) == ddl(
        f"a {common}"
    )
    with pytest.raises(SchemaChangeError, match="'a' is stored as bigint"):
        widen_schema(ddl("a bigint"), ddl(f"a {found}"), inferred=False)


def test_colliding_columns_get_numeric_suffix_and_retain_source_name():
    schema = widen_schema(
        ddl("id string"),
        ddl("ID string, _batch_id int"),
        inferred=True,
        reserved=["_batch_id"],
    )
    assert schema.names == ["id", "ID_2", "_batch_id_2"]
    assert [sent_name(field) for field in schema] == ["id", "ID", "_batch_id"]
    assert widen_schema(schema, ddl("ID string"), inferred=True) == schema


def test_new_fields_are_additive_but_type_changes_are_not():
    assert is_additive_change(
        ddl("a struct<x: int>"), ddl("a struct<x: int, y: int>, b date")
    )
    assert not is_additive_change(ddl("a array<int>"), ddl("a array<bigint>"))


def test_union_with_schema_drift_aligns_by_name_and_widens_to_string(spark):
    string_df = spark.createDataFrame(
        [("C1", "tbd", "note")], "id string, amount string, note string"
    )
    numeric_df = spark.createDataFrame([(5.5, "C2")], "amount double, id string")
    assert_rows(
        union_with_schema_drift([string_df, numeric_df]),
        [("C1", "tbd", "note"), ("C2", "5.5", None)],
    )


def test_inferred_csv_schema_is_used_by_later_loads(spark, lake):
    lines_df = make_lines_df(
        spark, a=["claim_id,copay,unused", "007,100,"], b=["copay,claim_id", "99.95,8"]
    )
    assert_rows(
        learn_csv_schema(lake, CLINIC_CSV_FEED, lines_df),
        [
            ("claim_id", "bigint", 2, 2),
            ("copay", "double", 2, 2),
            ("unused", "string", 1, 0),
        ],
    )
    write_landing_lines(lake, "clinic/a.csv", "claim_id,copay", "007,100")
    load_bronze(lake, [CLINIC_CSV_FEED])
    assert collect_sorted_values(
        lake.bronze(CLINIC_CSV_FEED.table).read(), "claim_id", "copay"
    ) == [("007", 100.0)]


def test_untyped_feed_infers_only_string_columns(spark, lake):
    csv_feed = replace(CLINIC_CSV_FEED, typed=False)
    json_feed = replace(EDI_FEED, typed=False)
    assert_rows(
        learn_csv_schema(lake, csv_feed, make_lines_df(spark, a=["copay", "100"])),
        [("copay", "string", 1, 1)],
    )
    learn_json_schema(
        lake, json_feed, make_lines_df(spark, a=['{"b": {"x": 1}, "a": 2}'])
    )
    assert lake.bronze(csv_feed.table).schema() == ddl("copay string")
    assert lake.bronze(json_feed.table).schema() == ddl("a string, b string")


def test_json_schema_inference_finds_deeply_nested_fields(spark, lake):
    nested_json = '{"a":{"b":{"c":{"d":{"e":[[{"f":true}]]}}}}, "n": 1, "empty": {}, "big": 9223372036854775807}'
    lines_df = make_lines_df(
        spark,
        a=[
            nested_json,
            '{"n": 1.0, "q": "5", "big": 9223372036854775808}',
            '{"q": 5}',
            '{"cut": 1',
        ],
    )
    assert collect_sorted_values(
        learn_json_schema(lake, EDI_FEED, lines_df),
        "field_path",
        "data_type",
        "value_count",
    ) == [
        ("a.b.c.d.e[][].f", "boolean", 1),
        ("big", "double", 2),
        ("n", "double", 2),
        ("q", "string", 2),
    ]
    assert lake.bronze(EDI_FEED.table).schema().names == ["a", "big", "n", "q"]

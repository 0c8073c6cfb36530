"""Tests for column expressions, using synthetic malformed and edge-case values."""

from __future__ import annotations

import csv
import io
import json
import random
from datetime import date, datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimloom.functions import money, nested, values
from claimloom.feeds import CsvDialect
from claimloom.functions.csv_text import parse_csv_fields, infer_narrowest_type
from claimloom.functions.json_text import is_json_object, read_json_object
from tests.awkward import BAD_AMOUNT_TEXT, BAD_DATES, MALFORMED_JSON_LINES, INF, NAN
from tests.support import (
    assert_rows,
    evaluate_expression,
    collect_rows,
    session_settings,
    utc,
)

few_large_examples = settings(
    max_examples=5, deadline=None, database=None, derandomize=True
)
csv_records = st.lists(st.text(',"\\ a;é🩺', max_size=6), min_size=2, max_size=5)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_amounts_and_dates_are_parsed_strictly_regardless_of_ansi_mode(spark, ansi):
    valid_amounts = {" 12.5 ": 12.5, "1e2": 100.0, "+.5": 0.5, "-7.": -7.0, "007": 7.0}
    invalid_amounts = [*BAD_AMOUNT_TEXT, "5\n", "\t5", ".", "1e", "٣"]
    invalid_dates = [
        *BAD_DATES,
        "2023-02-29",
        "20240314",
        "2024-03-14\n",
        "12024-03-14",
    ]
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert evaluate_expression(
            spark, values.parse_amount("value"), list(valid_amounts)
        ) == list(valid_amounts.values())
        assert set(
            evaluate_expression(spark, values.parse_amount("value"), invalid_amounts)
        ) == {None}
        assert evaluate_expression(
            spark, values.parse_date("value"), ["2024-02-29"]
        ) == [date(2024, 2, 29)]
        assert set(
            evaluate_expression(spark, values.parse_date("value"), invalid_dates)
        ) == {None}


def test_csv_field_can_start_or_end_with_part_of_multichar_separator(spark):
    cases = {
        '"a":::b::::c:': ["a", ":b", "", "c:"],
        "a:::b::c:": ["a", ":b", "c:"],
        '"a":b': None,
    }
    cases[f'""::{"x:y" * 20_000}'] = ["", "x:y" * 20_000]
    assert evaluate_expression(
        spark, parse_csv_fields("value", CsvDialect("::")), list(cases)
    ) == list(cases.values())


def test_to_utc_date_rolls_over_at_midnight_utc(spark):
    timestamps = [
        utc(2024, 2, 29, 23, 59, 59, 999_999),
        utc(2024, 3, 1),
        utc(1969, 12, 31, 23, 59, 59, 500_000),
    ]
    expected_dates = [date(2024, 2, 29), date(2024, 3, 1), date(1969, 12, 31)]
    assert (
        evaluate_expression(spark, values.to_utc_date("value"), timestamps, "timestamp")
        == expected_dates
    )


def test_naive_datetime_is_treated_as_utc():
    assert values.resolve_utc_time(datetime(2024, 3, 1)) == utc(2024, 3, 1)


def test_codes_and_npis_are_normalized(spark):
    assert evaluate_expression(
        spark, values.normalize_code("value"), [" e11.9 ", "é", None]
    ) == ["E11.9", "é", None]
    raw_npis = ["123", " 0000000123", "12345678901", " ", None]
    assert evaluate_expression(spark, values.normalize_npi("value"), raw_npis) == [
        "0000000123",
        "0000000123",
        "12345678901",
        None,
        None,
    ]


def test_money_sum_is_exact_regardless_of_partitioning(spark):
    cent_amounts = random.Random(1).choices(range(-5_000, 10_000_000), k=5_000)
    amounts_df = spark.createDataFrame(
        [(cents / 100,) for cents in cent_amounts] + [(NAN,), (INF,), (None,)],
        "amount double",
    )
    totals = {
        amounts_df.repartition(num_partitions).agg(money.money_sum("amount")).first()[0]
        for num_partitions in (1, 3, 7)
    }
    assert totals == {float(Decimal(sum(cent_amounts)) / 100)}


def test_money_aggregates_preserve_fractional_cents_and_large_amounts(spark):
    rows = [
        ("fine", 0.001),
        ("fine", 0.0005),
        ("huge", 1e300),
        ("huge", 1e300),
        ("none", NAN),
    ]
    grouped = spark.createDataFrame(rows, "kind string, amount double").groupBy("kind")
    assert_rows(
        grouped.agg(
            money.money_sum("amount"),
            money.money_total("amount"),
            money.money_mean("amount"),
        ),
        [
            ("fine", 0.0015, 0.0015, 0.00075),
            ("huge", 2e300, 2e300, 1e300),
            ("none", None, 0.0, None),
        ],
    )


def test_half_cent_sum_rounds_away_from_zero(spark):
    cent_amounts = random.Random(2).sample(range(10_000_000), 200)
    amounts_df = spark.createDataFrame(
        [(cents, part) for cents in cent_amounts for part in (cents / 100, 0.125)],
        ["cent", "part"],
    )
    totals_df = amounts_df.groupBy("cent").agg(F.round(money.money_sum("part"), 2))
    assert_rows(totals_df, [(cents, (cents + 13) / 100) for cents in cent_amounts])


def test_money_is_formatted_with_two_decimals(spark):
    cases = {
        12345678.9: "12345678.90",
        0.125: "0.13",
        -0.125: "-0.13",
        1.005: "1.01",
        -0.001: "0.00",
        None: "",
    }
    assert evaluate_expression(
        spark, money.money_text("value"), list(cases), "double"
    ) == list(cases.values())


@few_large_examples
@given(st.lists(csv_records, min_size=40), st.sampled_from(",;|"))
def test_parse_csv_fields_round_trips_csv_writer_output(spark, records, separator):
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=separator, lineterminator="\n").writerows(records)
    assert (
        evaluate_expression(
            spark,
            parse_csv_fields("value", CsvDialect(separator)),
            buffer.getvalue().splitlines(),
        )
        == records
    )


def test_parse_csv_fields_returns_null_for_malformed_quoting(spark):
    lines = ['a"b,c', '"open,c', '"closed" early,c', ' "late",c', 'a,"b""']
    assert set(evaluate_expression(spark, parse_csv_fields("value"), lines)) == {None}


def test_long_quoted_field_is_not_truncated(spark):
    long_field = 'say "a, b" ' * 30_000
    assert evaluate_expression(
        spark, parse_csv_fields("value"), ['x,"' + long_field.replace('"', '""') + '"']
    ) == [["x", long_field]]


def test_infer_narrowest_type_fits_all_values(spark):
    values_by_type = {
        "bigint": ["100", "-7", "+007", None],
        "double": ["100", "99.95", "9223372036854775808"],
        "date": ["2024-02-29", None],
        "string": ["100", "2024-02-29"],
        None: [None],
    }
    df = spark.createDataFrame(
        [(dtype, value) for dtype in values_by_type for value in values_by_type[dtype]],
        ["kind", "cell"],
    )
    assert_rows(
        df.groupBy("kind").agg(infer_narrowest_type("cell")),
        [(dtype, dtype) for dtype in values_by_type],
    )


def test_is_json_object_requires_exactly_one_valid_object(spark):
    valid = [
        "{}",
        ' {"a": [1, {"b": null}]} ',
        '{"a": 1, "a": 2}',
        '{"claimloom_seal": 5}',
    ]
    invalid = [
        *MALFORMED_JSON_LINES,
        "",
        '{"a": NaN}',
        '{"a": 1},{"a": 2}',
        '{"a": 1}]',
        '{"a": 1},{"a": 2}]',
        '{"a": 01}',
    ]
    assert evaluate_expression(spark, is_json_object("value"), valid + invalid) == [
        True
    ] * len(valid) + [False] * len(invalid)


def test_json_type_mismatch_nulls_only_affected_field(spark):
    schema = StructType.fromDDL("a struct<x: bigint>, b array<bigint>")
    lines = [
        '{"a": "text", "b": [2]}',
        '{"b": ["z", {"a": 3}], "a": {"x": 1}}',
        '{"a": {"x": 1}} junk',
    ]
    assert evaluate_expression(spark, read_json_object("value", schema), lines) == [
        (None, [2]),
        ((1,), None),
        None,
    ]


def test_nested_paths_resolve_in_structs_and_json_strings(spark):
    claim = {"id": "C1", "total": 5.5, "codes": ["I10"]}
    struct_df = spark.createDataFrame(
        [(claim,)], "claim struct<id: string, total: double, codes: array<string>>"
    )
    for df in (
        struct_df,
        spark.createDataFrame([(json.dumps(claim),)], "claim string"),
    ):
        text_columns = (
            nested.extract_text(df, path)
            for path in ("claim.id", "claim.codes", "claim.ID", "never.sent")
        )
        result_df = df.select(nested.extract_amount(df, "claim.total"), *text_columns)
        assert collect_rows(result_df) == [(5.5, "C1", '["I10"]', None, None)]


def test_hashes_distinguish_nulls_and_array_boundaries(spark):
    records = [
        ("a", None, None, None),
        (None, "a", None, None),
        (None, None, ["a"], []),
        (None, None, [], ["a"]),
    ]
    records += [
        (None, None, [None, "a"], []),
        (None, None, None, None),
        (None, None, [], None),
    ]
    df = spark.createDataFrame(
        records, "a string, b string, c array<string>, d array<string>"
    )
    hashes_df = df.select(
        F.xxhash64(*nested.build_hash_inputs(F.struct("*"), df.schema))
    )
    assert hashes_df.distinct().count() == len(records)

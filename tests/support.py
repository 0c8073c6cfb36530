"""Shared test helpers."""

from __future__ import annotations

import json
import math
import os
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SILVER_SCHEMA = "unified_claim_id string, patient_id string, service_date date, total_amount double, source_system string"


def get_test_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def utc(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=timezone.utc)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply Spark SQL settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet extract in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as plain tuples, with timestamps normalized to UTC."""
    return _arrow_to_rows(df.toArrow())


def fetch_sql_rows(query: str, data_dir: str) -> list[tuple]:
    """Run a DuckDB query against the extracts in ``data_dir`` and return its rows."""
    return _arrow_to_rows(connect_duckdb(data_dir).sql(query).to_arrow_table())


def _arrow_to_rows(table) -> list[tuple]:
    return list(
        zip(
            *(
                [_normalize_value(value) for value in column.to_pylist()]
                for column in table.columns
            )
        )
    )


def _normalize_value(value):
    if isinstance(value, datetime):
        return (
            value.astimezone(timezone.utc)
            if value.tzinfo
            else value.replace(tzinfo=timezone.utc)
        )
    if isinstance(value, dict):
        return tuple(_normalize_value(entry) for entry in value.values())
    return (
        [_normalize_value(entry) for entry in value]
        if isinstance(value, list)
        else value
    )


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return (
        non_floats,
        [f"{value + 0.0:.5f}" for value in row if isinstance(value, float)],
        [value is None for value in row],
    )


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-7) or (
            math.isnan(left) and math.isnan(right)
        )
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_values_match, left, right))
    return type(left) is type(right) and left == right


def assert_rows(
    actual: DataFrame | list[tuple],
    expected: DataFrame | list[tuple],
    ordered: bool = False,
) -> None:
    """Assert that both inputs contain the same rows, including duplicate counts and value types."""
    actual, expected = (
        collect_rows(data) if isinstance(data, DataFrame) else list(data)
        for data in (actual, expected)
    )
    if not ordered:
        actual, expected = sorted(actual, key=_sort_key), sorted(
            expected, key=_sort_key
        )
    mismatch = next(
        (
            (left, right)
            for left, right in zip(actual, expected)
            if not _values_match(left, right)
        ),
        None,
    )
    assert (
        mismatch is None
    ), f"{mismatch[0]} != {mismatch[1]} ({len(actual)} rows, {len(expected)} expected)"
    assert len(actual) == len(expected), f"{len(actual)} rows, {len(expected)} expected"


def assert_matches_sql(
    df: DataFrame, query: str, data_dir: str, ordered: bool = False
) -> None:
    expected = connect_duckdb(data_dir).sql(query).to_arrow_table()
    assert df.columns == expected.column_names
    assert_rows(df, _arrow_to_rows(expected), ordered)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string. After an action, this is the final adaptive (AQE) plan."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def plans_run(spark: SparkSession, folder: Path) -> Iterator[list[list[str]]]:
    """Capture the operator names of each plan executed in the block, including writes.

    The yielded list is populated on exit from an event log written to ``folder``.
    """
    jvm = spark._jvm
    context = spark.sparkContext._jsc.sc()
    plans = []
    conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener_class = jvm.org.apache.spark.scheduler.EventLoggingListener
    listener = listener_class(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
    )
    listener.start()
    context.addSparkListener(listener)
    try:
        yield plans
    finally:
        context.listenerBus().waitUntilEmpty()
        context.removeSparkListener(listener)
        listener.stop()
    events = map(json.loads, (folder / "events").read_text().splitlines())
    final_plans = {
        event["executionId"]: event["sparkPlanInfo"]
        for event in events
        if "sparkPlanInfo" in event
    }
    plans.extend(map(_list_operators, final_plans.values()))


def _list_operators(plan: dict) -> list[str]:
    return [
        plan["nodeName"],
        *(name for child in plan["children"] for name in _list_operators(child)),
    ]


def collect_sorted_values(df: DataFrame, *columns: Column | str) -> list[tuple]:
    """Collect the selected columns as a sorted list of tuples."""
    return sorted(collect_rows(df.select(*columns)), key=_sort_key)


def evaluate_expression(
    spark: SparkSession, expression: Column, values: list, data_type: str = "string"
) -> list:
    """Evaluate an expression over a ``value`` column built from ``values``, returning results in input order."""
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in collect_rows(df.select(expression))]


def largest_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)

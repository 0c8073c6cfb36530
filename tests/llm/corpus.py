"""Small test corpora. All words and texts are synthetic."""

from __future__ import annotations

import random
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.support import get_physical_plan

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"
# Column names that the operators use internally or in their output, plus two that need quoting.
CONFLICTING_COLUMNS = [
    "key",
    "row",
    "size",
    "Kept",
    "group",
    "position",
    "words",
    "host",
    "shard",
    "count",
    "a.b",
    "c`d",
]
_SYLLABLES = ["ka", "lo", "mir", "sen", "tu", "vé", "on", "dra", "pe", "il", "zo", "ny"]


def generate_words(rng: random.Random, num_words: int, syllables: int = 3) -> list[str]:
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, syllables)))
        for _ in range(num_words)
    ]


def generate_prose(rng: random.Random, num_words: int, syllables: int = 3) -> str:
    """Generate random text with one ten-word sentence per line."""
    words = generate_words(rng, num_words, syllables)
    return "\n".join(
        " ".join(words[i : i + 10]).capitalize() + "." for i in range(0, num_words, 10)
    )


def make_edge_case_documents() -> list[tuple]:
    """Return rows covering nulls in every column, empty and very long texts, ties, a duplicate row and a reused ID."""
    rng = random.Random(1)
    duplicate_row = (-6, generate_prose(rng, 80), "en", "web")
    return [
        (-1, None, None, None),
        (-2, "", "en", None),
        (-3, " \t\r\n\x0b\x0c", None, "web"),
        (-4, generate_prose(rng, 60_000, syllables=5), "en", "web"),
        (-5, "É é 🙂 x", "fr", "é"),
        duplicate_row,
        duplicate_row,
        (-7, duplicate_row[1], "en", "web"),
        (-8, generate_prose(rng, 70), "en", "web"),
        (-8, generate_prose(rng, 90), "en", "web"),
        (None, generate_prose(rng, 60), "en", "web"),
    ]


def table(
    spark: SparkSession, rows: list[tuple], schema: str = DOCUMENTS_SCHEMA
) -> DataFrame:
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def with_clashing_columns(rows: DataFrame) -> DataFrame:
    return rows.select(
        "*", *(F.lit("theirs").alias(name) for name in CONFLICTING_COLUMNS)
    )


def assert_conflicting_columns_preserved(
    result: DataFrame, replaced: set[str] = frozenset()
) -> None:
    assert len({name.lower() for name in result.columns}) == len(result.columns)
    first_row = result.first().asDict()
    assert {
        name for name in CONFLICTING_COLUMNS if first_row.get(name) != "theirs"
    } == replaced


def assert_native_plan(result: DataFrame) -> None:
    assert not any(
        node in get_physical_plan(result)
        for node in ("Python", "InArrow", "InPandas", "Cartesian", "NestedLoop")
    )


def run_duckdb_query(query: str, **tables: DataFrame | str) -> list[tuple]:
    """Run a DuckDB query. Each table is a DataFrame or a directory containing ``<name>.parquet``."""
    connection = duckdb.connect()
    for name, source in tables.items():
        if isinstance(source, DataFrame):
            connection.register(name, source.toArrow())
        else:
            connection.read_parquet(str(Path(source) / f"{name}.parquet")).create_view(
                name
            )
    return connection.sql(query).fetchall()

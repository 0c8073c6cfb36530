"""Register stored tables in the Spark catalog so that they can be queried by name in SQL.

A table backed by a single folder is registered as an external table. Any other table is registered as a view over
external tables named ``<name>__<part>``. Each table records its catalog names, and jobs refresh those entries whenever
they publish.
"""

from __future__ import annotations

from collections.abc import Mapping
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession

from claimloom.functions.nested import quoted, quote_sql_string
from claimloom.sources.bronze import BronzeTable
from claimloom.sources.lakehouse import Lakehouse, LakehouseTable
from claimloom.sources.storage import Location, ParquetFiles, SnapshotTable

# Table property identifying the stored table that owns a catalog entry.
_OWNER_PROPERTY = "claimloom.table"
_CATALOG_FOLDER = "_catalog"


def register_views(tables: Mapping[str, DataFrame]) -> None:
    """Register each DataFrame as a temporary view in its session."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def use_namespace(spark: SparkSession, namespace: str, location: str) -> None:
    """Create the namespace at ``location`` if it does not exist, and set it as the session's current namespace."""
    spark.sql(
        f"CREATE NAMESPACE IF NOT EXISTS {quoted(namespace)} LOCATION {quote_sql_string(location)}"
    )
    spark.sql(f"USE NAMESPACE {quoted(namespace)}")


def register_table(namespace: str, name: str, table: LakehouseTable) -> None:
    """Idempotently register a stored table without copying its files. The catalog entry is refreshed on publish."""
    _create_catalog_entry(namespace, name, table)
    (
        _get_table_root(table)
        / _CATALOG_FOLDER
        / quote(namespace, safe="")
        / quote(name, safe="")
    ).create()


def register_lakehouse(lakehouse: Lakehouse, namespace: str) -> None:
    """Register all existing lakehouse tables in ``namespace``, creating it if needed and making it current."""
    use_namespace(lakehouse.spark, namespace, lakehouse.root.uri())
    for name, table in lakehouse.tables().items():
        register_table(namespace, name, table)


def refresh_catalog_entries(*tables: LakehouseTable) -> None:
    """Point the tables' catalog entries at their current data, skipping entries that were dropped or reassigned."""
    for table in tables:
        table_root = _get_table_root(table)
        for namespace in (table_root / _CATALOG_FOLDER).names():
            for name in map(
                unquote, (table_root / _CATALOG_FOLDER / namespace).names()
            ):
                if (
                    _get_owner(
                        table_root.spark, _qualify_name(unquote(namespace), name)
                    )
                    == table_root.uri()
                ):
                    _create_catalog_entry(unquote(namespace), name, table)


def _get_table_root(table: LakehouseTable) -> Location:
    """Return the table's stable root folder. A Bronze table's own folder changes with each full reload."""
    return table.folder.parent if isinstance(table, BronzeTable) else table.folder


def _qualify_name(namespace: str, name: str) -> str:
    return f"{quoted(namespace)}.{quoted(name)}"


def _get_owner(spark: SparkSession, full_name: str) -> str | None:
    if not spark.catalog.tableExists(full_name):
        return None
    return dict(spark.sql(f"SHOW TBLPROPERTIES {full_name}").collect()).get(
        _OWNER_PROPERTY
    )


def _create_catalog_entry(namespace: str, name: str, table: LakehouseTable) -> None:
    spark = table.folder.spark
    full_name = _qualify_name(namespace, name)
    properties = f"TBLPROPERTIES ({quote_sql_string(_OWNER_PROPERTY)} = {quote_sql_string(_get_table_root(table).uri())})"
    if isinstance(table, SnapshotTable):
        files = ParquetFiles(table.current(), table.read().schema)
        _drop_conflicting_entry(spark, full_name)
        files.create_table(full_name, properties)
        return
    view = table.view()
    _drop_conflicting_entry(spark, full_name, for_view=True)
    part_names = {
        part: _qualify_name(namespace, f"{name}__{part}") for part in view.parts
    }
    for part, files in view.parts.items():
        _drop_conflicting_entry(spark, part_names[part])
        files.create_table(part_names[part], properties)
    spark.sql(
        f"CREATE OR REPLACE VIEW {full_name} {properties} AS {view.over(part_names)}"
    )


def _drop_conflicting_entry(
    spark: SparkSession, full_name: str, for_view: bool = False
) -> None:
    """Drop an existing catalog entry without deleting files. With ``for_view``, leave a view to be replaced in place."""
    if not spark.catalog.tableExists(full_name):
        return
    table_type = spark.catalog.getTable(full_name).tableType
    if table_type == "EXTERNAL":
        spark.sql(f"DROP TABLE {full_name}")
    elif table_type != "VIEW" or not _get_owner(spark, full_name):
        raise ValueError(
            f"{full_name} exists and is no external table, so it is left alone."
        )
    elif not for_view:
        spark.sql(f"DROP VIEW {full_name}")

"""Read a batch of Parquet files whose schemas may differ."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from contextlib import closing

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, NumericType, StructType

from claimloom.feeds import Feed
from claimloom.functions.nested import conform_columns, find_field, quoted
from claimloom.functions.schemas import build_string_schema, widen_schema
from claimloom.functions.values import source_file_path
from claimloom.lineage import AUDIT_FIELDS
from claimloom.operators.harmonize import union_all
from claimloom.sources.bronze import BronzeTable
from claimloom.sources.readers.reading import ParsedBatch, schema_hints
from claimloom.sources.storage import literal_path

_MAX_CONCURRENT_FOOTER_READS = 16


def read_parquet_batch(
    batch: DataFrame, feed: Feed, table: BronzeTable
) -> ParsedBatch | None:
    """Read a batch's files with Spark's Parquet reader. The batch holds only paths, at most ``max_files_per_batch``."""
    paths = sorted(row.path for row in batch.collect())
    if not paths:
        return None
    schema, dfs = table.widened(schema_hints(feed), inferred=False), []
    for raw_df in _read_in_compatible_groups(batch.sparkSession, paths, feed):
        df = _normalize_inferred_types(raw_df, schema) if feed.typed else raw_df
        file_schema = df.schema if feed.typed else build_string_schema(df.columns)
        schema = widen_schema(
            schema, file_schema, inferred=not feed.typed, reserved=AUDIT_FIELDS.names
        )
        dfs.append(df)
    records_df = union_all(
        df.select(
            source_file_path(df.metadataColumn("_metadata")).alias("file_name"),
            F.struct(*conform_columns(df.schema, schema)).alias("record"),
            F.lit(False).alias("broken"),
        )
        for df in dfs
    )
    return ParsedBatch(schema, records_df)


def _normalize_inferred_types(df: DataFrame, known_schema: StructType) -> DataFrame:
    """Normalize column types that the file's writer inferred from its values.

    All-null columns arrive as int and are dropped. Numeric columns, such as whole-dollar amounts, are cast to their
    known type if the cast is lossless for every value. Files with neither kind of column are not scanned.
    """
    checks, casts = {}, {}
    for field in df.schema:
        column = F.col(quoted(field.name))
        known_field = find_field(known_schema, field.name)
        if known_field and known_field.dataType == field.dataType:
            continue
        if (
            known_field
            and isinstance(known_field.dataType, NumericType)
            and isinstance(field.dataType, NumericType)
        ):
            casts[field.name] = column.try_cast(known_field.dataType)
            checks[field.name] = (
                casts[field.name].try_cast(field.dataType).eqNullSafe(column)
            )
        elif field.dataType == IntegerType():
            checks[field.name] = column.isNull()
    if not checks:
        return df
    for name, all_passed in zip(checks, df.agg(*map(F.every, checks.values())).first()):
        if all_passed is not False:
            df = df.withColumn(name, casts[name]) if name in casts else df.drop(name)
    return df


def _read_in_compatible_groups(
    spark: SparkSession, paths: list[str], feed: Feed
) -> list[DataFrame]:
    """Return one DataFrame if the schemas merge, otherwise one per schema. Spark cannot merge even int with bigint."""

    def read_files(group_paths: list[str], merge_schema: bool) -> DataFrame:
        return (
            spark.read.options(**feed.options)
            .option("mergeSchema", merge_schema)
            .parquet(*map(literal_path, group_paths))
        )

    try:
        return [read_files(paths, merge_schema=True)]
    except (PySparkException, Py4JJavaError) as error:
        if "CANNOT_MERGE_SCHEMAS" not in str(error):
            raise
    paths_by_schema: dict[str, list[str]] = {}
    for path, schema in zip(paths, _read_footer_schemas(spark, paths)):
        paths_by_schema.setdefault(schema, []).append(path)
    return [
        read_files(group_paths, merge_schema=False)
        for group_paths in paths_by_schema.values()
    ]


def _read_footer_schemas(spark: SparkSession, paths: list[str]) -> list[str]:
    """Read the schema from each file's footer, as Spark's readers do not expose per-file schemas."""
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    hadoop_path_cls = spark._jvm.org.apache.hadoop.fs.Path
    parquet = spark._jvm.org.apache.parquet.hadoop

    def read_schema(path: str) -> str:
        file = parquet.util.HadoopInputFile.fromPath(hadoop_path_cls(path), hadoop_conf)
        with closing(parquet.ParquetFileReader.open(file)) as reader:
            return reader.getFileMetaData().getSchema().toString()

    with ThreadPoolExecutor(_MAX_CONCURRENT_FOOTER_READS) as pool:
        return list(pool.map(read_schema, paths))

"""Feed delivery monitoring: duplicate files, missed delivery days and column drift."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructField, StructType

from claimloom.feeds import Feed
from claimloom.functions.nested import build_hash_inputs, quoted
from claimloom.functions.values import base_name, month_start, to_utc_date
from claimloom.lineage import AUDIT_FIELDS, FILE_NAME, INGESTED_AT
from claimloom.operators.harmonize import union_all
from claimloom.operators.skew import LookupTable
from claimloom.session import materialize


def _source_fields(bronze: DataFrame) -> list[StructField]:
    return [field for field in bronze.schema if field.name not in AUDIT_FIELDS.names]


def fingerprint_files(bronze: DataFrame) -> DataFrame:
    """Return each file's row count, earliest ingestion time and order-independent content ``fingerprint``.

    The fingerprint holds the sums of two differently seeded 64-bit row hashes, so a file of any size is aggregated
    map-side and only one row per file is shuffled.
    """
    fields = _source_fields(bronze)
    hash_inputs = [
        expr
        for field in fields
        for expr in build_hash_inputs(F.col(quoted(field.name)), field.dataType)
    ]
    content_df = bronze.select(
        FILE_NAME, INGESTED_AT, F.struct(*hash_inputs).alias("content")
    )
    hash_sums = (
        F.sum(F.xxhash64(F.lit(seed), "content").cast("decimal(28,0)"))
        for seed in (1, 2)
    )
    return content_df.groupBy(FILE_NAME).agg(
        F.count("*").alias("row_count"),
        F.min(INGESTED_AT).alias(INGESTED_AT),
        F.struct(*hash_sums).alias("fingerprint"),
    )


def find_redelivered_files(bronze_by_feed: Mapping[Feed, DataFrame]) -> DataFrame:
    """Return files whose rows duplicate an earlier file in the same feed, along with the original file's name."""
    files = union_all(
        fingerprint_files(df).withColumn("feed", F.lit(feed.name))
        for feed, df in bronze_by_feed.items()
    )
    files = materialize(files.withColumn("file_name", base_name(FILE_NAME)))
    content_keys = ["feed", "row_count", "fingerprint"]
    earliest_file = F.min(F.struct(INGESTED_AT, "file_name", FILE_NAME))[FILE_NAME]
    originals = files.groupBy(content_keys).agg(
        earliest_file.alias("original"), F.count("*").alias("copies")
    )
    return (
        LookupTable(originals.filter(F.col("copies") > 1), content_keys)
        .onto(files, "inner")
        .filter(F.col("original") != F.col(FILE_NAME))
        .select(
            "feed",
            "file_name",
            base_name("original").alias("original_file_name"),
            "row_count",
        )
    )


def build_delivery_calendar(bronze_by_feed: Mapping[Feed, DataFrame]) -> DataFrame:
    """Count files and rows per feed for every UTC day from the first delivery to the last, including empty days."""
    ingested_rows = union_all(
        df.select(
            F.lit(feed.name).alias("feed"),
            to_utc_date(INGESTED_AT).alias("landed_date"),
            FILE_NAME,
        )
        for feed, df in bronze_by_feed.items()
    )
    daily_counts = ingested_rows.groupBy("feed", "landed_date").agg(
        F.count_distinct(FILE_NAME).alias("file_count"), F.count("*").alias("row_count")
    )
    dates = ingested_rows.agg(
        F.explode(F.sequence(F.min("landed_date"), F.max("landed_date"))).alias(
            "landed_date"
        )
    )
    calendar = dates.select(
        F.explode(F.lit([feed.name for feed in bronze_by_feed])).alias("feed"),
        "landed_date",
    )

    running_window = Window.partitionBy("feed").orderBy("landed_date")
    last_delivery = F.max(F.when(F.col("row_count") > 0, F.col("landed_date"))).over(
        running_window
    )
    return (
        calendar.join(daily_counts, ["feed", "landed_date"], "left")
        .fillna(0, ["file_count", "row_count"])
        .withColumn("days_since_delivery", F.datediff("landed_date", last_delivery))
    )


def profile_columns(bronze_by_feed: Mapping[Feed, DataFrame]) -> DataFrame:
    """Profile each string field by ingestion month: null, empty, padded and distinct counts, and maximum length."""
    # Unpivoting creates one row per cell, so identify fields by index and restore their names after aggregating.
    feed_names = []
    field_paths = []
    unpivoted_dfs = []
    for feed, df in bronze_by_feed.items():
        stack_args = []
        for field in _source_fields(df):
            for path, value in _iter_string_fields(
                field.name, F.col(quoted(field.name)), field.dataType
            ):
                stack_args += [F.lit(len(field_paths)), value]
                feed_names.append(feed.name)
                field_paths.append(path)
        if stack_args:
            stack_expr = F.stack(F.lit(len(stack_args) // 2), *stack_args).alias(
                "field", "value"
            )
            unpivoted_dfs.append(
                df.select(
                    month_start(to_utc_date(INGESTED_AT)).alias("landed_month"),
                    stack_expr,
                )
            )

    value, frequency = F.col("value"), F.col("count")

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, frequency).otherwise(0))

    value_counts = (
        union_all(unpivoted_dfs).groupBy("field", "landed_month", "value").count()
    )
    profile = value_counts.groupBy("field", "landed_month").agg(
        F.sum(frequency).alias("row_count"),
        count_rows_where(value.isNull()).alias("null_count"),
        count_rows_where(value == "").alias("empty_count"),
        count_rows_where(value.startswith(" ") | value.endswith(" ")).alias(
            "padded_count"
        ),
        F.count(value).alias("distinct_count"),
        F.max(F.length(value)).alias("max_length"),
    )
    name_cols = F.get(F.lit(feed_names), "field").alias("feed"), F.get(
        F.lit(field_paths), "field"
    ).alias("column_name")
    return profile.select(*name_cols, "*").drop("field")


def _iter_string_fields(
    path: str, value: Column, data_type: DataType
) -> Iterator[tuple[str, Column]]:
    if isinstance(data_type, StringType):
        yield path, value
    elif isinstance(data_type, StructType):
        for field in data_type:
            yield from _iter_string_fields(
                f"{path}.{field.name}", value.getField(field.name), field.dataType
            )

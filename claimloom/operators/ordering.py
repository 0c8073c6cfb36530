"""Distributed ``row_number`` and ``lag`` for groups too large for a window, which runs each group in one task.

Rows are range-partitioned evenly and sorted, so a large group spans many partitions. Each partition is processed
independently, and a small per-partition summary table carries state across the boundaries. The partitions are
materialized because their boundaries are sampled and would change if the plan were recomputed.

Group columns must not be null, and ``order_by`` should be unique within a group: tied rows share a partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimloom.operators.skew import LookupTable
from claimloom.session import materialize


def _range_partition_and_sort(
    df: DataFrame, sort_keys: Sequence[Column | str]
) -> DataFrame:
    sorted_df = df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    id_columns = {
        "_slice": F.spark_partition_id(),
        "_serial": F.monotonically_increasing_id(),
    }
    return materialize(sorted_df.withColumns(id_columns))


def with_position(
    df: DataFrame,
    group_keys: Sequence[str],
    order_by: Sequence[Column | str],
    previous_of: str | None = None,
) -> DataFrame:
    """Add each row's 1-based ``position`` in its group and the ``group_size``.

    If ``previous_of`` names a column, also add its lagged value as ``previous``, as in ``with_previous``.
    """
    partitioned = _range_partition_and_sort(df, [*group_keys, *order_by])
    partition_stats = partitioned.groupBy("_slice", *group_keys).agg(
        F.count("*").alias("length"), F.max("_serial").alias("last_serial")
    )
    group_window = Window.partitionBy(*group_keys)
    offsets = partition_stats.select(
        "_slice",
        *group_keys,
        (
            F.sum("length").over(group_window.orderBy("_slice")) - F.col("last_serial")
        ).alias("_shift"),
        F.sum("length").over(group_window).alias("group_size"),
    )
    joined = LookupTable(offsets, ["_slice", *group_keys]).onto(
        _with_lag(partitioned, group_keys, previous_of) if previous_of else partitioned
    )
    position = (F.col("_serial") + F.col("_shift")).alias("position")
    return joined.select(
        *df.columns, position, "group_size", *(["previous"] if previous_of else [])
    )


def with_previous(
    df: DataFrame,
    group_keys: Sequence[str],
    order_by: Sequence[Column | str],
    column: str,
) -> DataFrame:
    """Add ``previous``: the value of ``column`` in the group's preceding row, or null for the first row."""
    return _with_lag(
        _range_partition_and_sort(df, [*group_keys, *order_by]), group_keys, column
    ).select(*df.columns, "previous")


def _with_lag(
    partitioned: DataFrame, group_keys: Sequence[str], column: str
) -> DataFrame:
    last_rows = (
        partitioned.groupBy("_slice")
        .agg(F.max_by(F.struct("*"), "_serial").alias("row"))
        .select("row.*")
    )
    # Copy each partition's last row into the next partition, where its lower ``_serial`` sorts it first.
    # The unpartitioned window processes only these boundary rows.
    boundary_rows = last_rows.withColumn(
        "_slice", F.lead("_slice").over(Window.orderBy("_slice"))
    )
    overlapping = partitioned.withColumn("_lent", F.lit(False)).unionByName(
        boundary_rows.withColumn("_lent", F.lit(True))
    )
    lag_window = Window.partitionBy("_slice", *group_keys).orderBy("_serial")
    return overlapping.withColumn("previous", F.lag(column).over(lag_window)).filter(
        ~F.col("_lent")
    )

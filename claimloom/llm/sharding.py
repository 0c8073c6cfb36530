"""Sharding: a deterministic shuffle that computes each row's shard and slot instead of sorting by a random key.

Rows are indexed in id order, and a Feistel network with cycle walking permutes the indices. Dividing the permuted
index by the shard count gives the slot (quotient) and the shard (remainder). Shard sizes therefore differ by at most
one row, and the row in any slot can be found by inverting the permutation.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.llm.expressions import integer_divide
from claimloom.llm.rows import document_key, pack_rows, unpack_rows
from claimloom.operators.ordering import with_position
from claimloom.operators.skew import LookupTable
from claimloom.session import get_shuffle_partitions

_FEISTEL_ROUNDS = list(range(8))
# For sizes up to 1,024, at most this many values are out of range. For larger sizes, each step has less than a 1 in 16
# chance of producing an out-of-range value.
_MAX_CYCLE_WALK_STEPS = 64


@dataclass(frozen=True)
class FeistelPermutation:
    """A pseudo-random permutation of the integers from 0 to ``size - 1`` (Black and Rogaway, 2002).

    The network's domain is ``size`` rounded up to a perfect square. Out-of-range results are permuted again until
    they fall within range (cycle walking).
    """

    size: int
    seed: int = 0

    @property
    def _side(self) -> int:
        return isqrt(max(self.size, 1) - 1) + 1

    def forward(self, index: Column) -> Column:
        def apply_round(value: Column, round_index: Column) -> Column:
            left = integer_divide(value, self._side)
            right = value % self._side
            return (
                right * self._side
                + (left + self._noise(round_index, right)) % self._side
            )

        return self._walk(
            index, lambda value: F.aggregate(F.lit(_FEISTEL_ROUNDS), value, apply_round)
        )

    def backward(self, index: Column) -> Column:
        def invert_round(value: Column, round_index: Column) -> Column:
            left = integer_divide(value, self._side)
            right = value % self._side
            return (
                F.pmod(right - self._noise(round_index, left), self._side) * self._side
                + left
            )

        return self._walk(
            index,
            lambda value: F.aggregate(
                F.lit(_FEISTEL_ROUNDS[::-1]), value, invert_round
            ),
        )

    def _noise(self, round_index: Column, half: Column) -> Column:
        return F.pmod(F.xxhash64(F.lit(self.seed), round_index, half), self._side)

    def _walk(self, index: Column, network: Callable[[Column], Column]) -> Column:
        max_steps_error = F.raise_error(
            "A cycle did not return into the range; use another seed."
        )
        return F.aggregate(
            F.array_repeat(F.lit(0), _MAX_CYCLE_WALK_STEPS),
            network(index.cast("long")),
            lambda value, _: F.when(value < self.size, value).otherwise(network(value)),
            lambda value: F.when(value < self.size, value).otherwise(max_steps_error),
        )


def assign_shards(docs: DataFrame, num_shards: int, seed: int = 0) -> DataFrame:
    """Add each row's ``shard`` (0 to ``num_shards - 1``) and its ``slot`` within that shard (contiguous from 0).

    The result depends only on the rows and the seed. Rows are indexed by ``doc_id``, nulls first, with ties broken by
    a row hash. Every row gets its own slot, including duplicates and rows with nulls. Empty input returns no rows.
    """
    return _assign_shard_slots(docs, num_shards, seed)[0]


def _assign_shard_slots(
    docs: DataFrame, num_shards: int, seed: int
) -> tuple[DataFrame, int]:
    """Return the rows with their shard and slot assignments, and the total row count."""
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    packed = pack_rows(docs, document_key(*docs.columns))
    key_counts = packed.groupBy("key").agg(F.count("*").alias("repeats"))
    indexed = with_position(_explode_duplicates(key_counts), [], ["key", "repeat"])
    first_positions = LookupTable(
        indexed.filter("repeat = 0"),
        ["key"],
        rows=F.sum("repeats"),
        most_repeats=F.max("repeats"),
    )

    assigned = first_positions.onto(packed, "inner")
    if (first_positions.measures["most_repeats"] or 1) > 1:
        duplicates = (
            assigned.filter("repeats > 1").select("key", "row").dropDuplicates(["key"])
        )
        assigned = assigned.filter("repeats = 1").unionByName(
            LookupTable(duplicates, ["key"]).onto(indexed, "inner")
        )

    permutation = FeistelPermutation(first_positions.measures["rows"] or 0, seed)
    assigned = assigned.select(
        "row", permutation.forward(F.col("position") - 1).alias("place")
    )
    shard_cols = {
        "shard": (F.col("place") % num_shards).cast("int"),
        "slot": integer_divide(F.col("place"), num_shards),
    }
    return (
        unpack_rows(assigned.withColumns(shard_cols), list(shard_cols)),
        permutation.size,
    )


def _explode_duplicates(key_counts: DataFrame, chunk_size: int = 100_000) -> DataFrame:
    """Explode each key into one row per occurrence, indexed from 0. Works in chunks to bound the array size."""
    last_index = F.col("repeats") - 1
    chunks = key_counts.withColumn(
        "first", F.explode(F.sequence(F.lit(0), last_index, F.lit(chunk_size)))
    )
    duplicate_index = F.explode(
        F.sequence("first", F.least(F.col("first") + chunk_size - 1, last_index))
    )
    return chunks.select("key", "repeats", duplicate_index.alias("repeat"))


def row_number_at(
    shard: Column, slot: Column, num_shards: int, num_rows: int, seed: int = 0
) -> Column:
    """Return the zero-based index, in id order, of the row at this shard and slot after sharding ``num_rows`` rows."""
    return FeistelPermutation(num_rows, seed).backward(slot * num_shards + shard)


def write_shards(
    docs: DataFrame, path: str, num_shards: int, seed: int = 0
) -> DataFrame:
    """Write the rows to a new ``path`` as Parquet partitioned by shard, and return them as read back.

    Reading a shard's files in name order yields its rows in slot order. Large shards are split across tasks. Partition
    ids are computed from the shard and slot, which avoids a sampling pass over the text for range boundaries and keeps
    file boundaries identical across reruns.
    """
    (sharded, num_rows), num_partitions = _assign_shard_slots(
        docs, num_shards, seed
    ), get_shuffle_partitions(docs.sparkSession)
    num_slots = num_rows // num_shards + 1
    partition_id = integer_divide(
        F.col("shard").cast("long") * num_slots + F.col("slot"),
        num_shards * num_slots // num_partitions + 1,
    )
    ordered = sharded.repartitionById(
        num_partitions, partition_id.cast("int")
    ).sortWithinPartitions("shard", "slot")
    ordered.write.partitionBy("shard").parquet(path, compression="zstd")
    return docs.sparkSession.read.schema(sharded.schema).parquet(path)

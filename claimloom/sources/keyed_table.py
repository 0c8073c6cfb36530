"""A table that supports batch upserts by key without a full rewrite per batch (merge-on-read)."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from claimloom.functions.nested import quoted
from claimloom.lineage import BATCH_ID
from claimloom.operators.merge import prune_superseded_rows, newest
from claimloom.operators.skew import (
    find_hot_key_hashes,
    get_sample_fraction,
    estimate_count_and_hot_keys,
)
from claimloom.session import (
    estimate_size_bytes,
    bind_to_session,
    materialize,
    get_shuffle_partitions,
)
from claimloom.sources import buckets
from claimloom.sources.buckets import (
    BucketSpec,
    bucket_count_for_bytes,
    bucket_count_for_rows,
)
from claimloom.sources.storage import BatchTable, Location, ParquetFiles, View

# Subfolder of a batch that was compacted on write. It holds a full snapshot in place of the batch's change set.
_OWN_COPY = "_copy"


@dataclass(frozen=True)
class KeyedTable:
    """A table that keeps the latest row per key, ranked by ``order``, across all merges. Null is a valid key.

    The first batch is stored as a bucketed snapshot. Later batches are stored as change sets, which readers apply
    without shuffling the snapshot. Change sets are compacted into a new snapshot once their size reaches both one
    bucket and ``fold_share`` of the snapshot, or their count reaches ``max_pending``. A batch that is large enough on
    its own is compacted on write. Merge cost therefore scales with the batch rather than the table. Because the
    highest-ranked row is kept, merges are idempotent and order-independent. Each batch is scanned more than once,
    first to estimate its size.

    ``cluster_by`` sorts the stored rows to enable data skipping for filters on those columns. ``hidden`` columns are
    used only for ranking and are excluded from the output.
    """

    folder: Location
    keys: Sequence[str]
    order: Sequence[str]
    cluster_by: Sequence[str] = ()
    fold_share: float = 0.25
    max_pending: int = 32
    hidden: Sequence[str] = ()

    @property
    def changes(self) -> BatchTable:
        return BatchTable(self.folder / "changes")

    @property
    def copies(self) -> BatchTable:
        """Snapshots, keyed by the last batch ID they include. A batch compacted on write stores its own instead."""
        return BatchTable(self.folder / "copies")

    def batch_ids(self) -> list[int]:
        return sorted({*self.copies.batch_ids(), *self.changes.batch_ids()})

    def last_batch(self) -> int:
        """Return the latest batch ID, or -1 if there are no batches."""
        return max(self.batch_ids(), default=-1)

    def exists(self) -> bool:
        return bool(self.copies.batch_ids())

    def batch_folder(self, batch_id: int) -> Location:
        """Return the folder that a batch was committed to."""
        return (self.changes if self.changes.holds(batch_id) else self.copies).batch(
            batch_id
        )

    def merge(self, rows: DataFrame, batch_id: int) -> None:
        with self.merging(batch_id) as staging_dir:
            self.write_batch(rows, staging_dir)

    @contextmanager
    def merging(self, batch_id: int) -> Iterator[Location]:
        """Yield a staging folder for ``write_batch`` and commit it on success, unless the batch already exists."""
        is_new = batch_id not in self.batch_ids()
        target = self.changes if self.exists() else self.copies
        with self.folder.draft() as staging_dir:
            yield staging_dir
            if is_new:
                staging_dir.publish_as(target.batch(batch_id))
        self._fold_if_due()

    def write_batch(self, rows: DataFrame, staging_dir: Location) -> None:
        row_count, hot_hashes = estimate_count_and_hot_keys(
            rows, self.keys, buckets.BUCKET_ROWS
        )
        if not hot_hashes:
            self._write_newest(rows, row_count, staging_dir)
            return
        # For hot keys that would each fill a bucket, prune rows superseded by the latest sampled row without sorting.
        sample_df = rows.sample(
            get_sample_fraction(buckets.BUCKET_ROWS), seed=0
        ).filter(F.xxhash64(*self.keys).isin(hot_hashes))
        with self.folder.draft() as temp_dir:
            latest_sampled = ParquetFiles(temp_dir / "leaders", rows.schema)
            newest(sample_df, self.keys, self.order).write.parquet(
                latest_sampled.folder.path
            )
            self._write_newest(
                prune_superseded_rows(
                    rows, latest_sampled.read(), self.keys, self.order
                ),
                row_count,
                staging_dir,
            )

    def _write_newest(
        self, rows: DataFrame, row_count: int, staging_dir: Location
    ) -> None:
        # Spark regroups buckets into a few large tasks if it knows a key is constant. Hide that behind inline().
        non_key_columns = [name for name in rows.columns if name not in self.keys]
        rows = rows.select(
            F.inline(F.array(F.struct(*self.keys))), *non_key_columns
        ).select(rows.columns)
        if not self.exists():
            spec = self._first_layout(rows, row_count)
            spec.write(newest(spec.arrange(rows), self.keys, self.order), staging_dir)
            return
        if row_count > buckets.BUCKET_ROWS:
            snapshot, pending_ids = self._state(None)
            if (
                row_count
                >= self.fold_share
                * BucketSpec.of(snapshot).buckets(snapshot).read().count()
            ):
                self._fold(
                    snapshot, pending_ids, staging_dir / _OWN_COPY, rows, row_count
                )
                return
            rows = rows.repartition(bucket_count_for_rows(row_count), *self.keys)
        latest_df = newest(rows, self.keys, self.order)
        (
            latest_df.sortWithinPartitions(*self.cluster_by)
            if self.cluster_by
            else latest_df
        ).write.parquet(staging_dir.path)

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``. Duplicate keys are allowed; a change applies to every row with its key."""
        spec = self._first_layout(rows, rows.count())
        spec = replace(
            spec, hot_hashes=find_hot_key_hashes(rows, self.keys, spec.count)
        )
        target = self.copies.batch(self.last_batch() + 1)
        with self.folder.draft() as staging_dir:
            bucketed_df = spec.arrange(rows.filter(f"NOT {spec.is_beside}"))
            spec.write(bucketed_df.union(rows.filter(spec.is_beside)), staging_dir)
            staging_dir.publish_as(target)

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the current table, or its state after batch ``as_of``."""
        return reduce(DataFrame.union, self._read_parts(*self._state(as_of))).drop(
            *self.hidden
        )

    def view(self) -> View:
        """Return a view of the current table for registration in a catalog."""
        snapshot, pending_ids = self._state(None)
        parts, queries = self._definition(snapshot, pending_ids)
        visible_columns = ", ".join(
            quoted(name)
            for name in parts["buckets"].schema.names
            if name not in self.hidden
        )
        return View(
            parts, f"SELECT {visible_columns} FROM ({' UNION ALL '.join(queries)})"
        )

    def read_with_rivals(self, batch_id: int) -> tuple[DataFrame, DataFrame]:
        """Return the table as of a batch, and the candidate rows for that batch's keys, including superseded ones.

        The candidate scan reads only data that can contain the changed keys, so a filter on the returned table reads
        only what it needs. Not valid for the first batch, or for a table with duplicate keys, as each key counts once.
        If the batch was compacted on write, all rows from before and after it are returned as candidates.
        """
        snapshot, pending_ids = self._state(batch_id - 1)
        if (batch_snapshot := self.changes.batch(batch_id) / _OWN_COPY).exists():
            merged_df = reduce(DataFrame.union, self._read_parts(batch_snapshot, []))
            return merged_df, reduce(
                DataFrame.union, self._read_parts(snapshot, pending_ids), merged_df
            )
        spec = BucketSpec.of(snapshot)
        keys = list(self.keys)
        changes_df = self.changes.read([*pending_ids, batch_id], spec.schema).drop(
            BATCH_ID
        )
        matched_df = spec.read_buckets(snapshot, near=changes_df).join(
            spec.arrange(changes_df), keys, "semi"
        )
        unchanged_df = spec.read_buckets(snapshot).join(
            spec.arrange(changes_df), keys, "anti"
        )
        candidates_df = materialize(
            changes_df.unionByName(matched_df).unionByName(spec.beside(snapshot).read())
        )
        batch_candidates_df = candidates_df.join(
            self.changes.read([batch_id], spec.schema), keys, "semi"
        )
        return (
            newest(candidates_df, keys, self.order).unionByName(unchanged_df),
            batch_candidates_df,
        )

    def superseded(self, keep: int) -> list[Location]:
        """List the snapshots and change sets that are not needed to read the latest ``keep`` batches."""
        oldest_retained_id = min(self.batch_ids()[-max(keep, 1) :], default=-1)
        cutoff_id = (
            self._last_copy(oldest_retained_id)[0]
            if self.exists() and self.copies.batch_ids()[0] <= oldest_retained_id
            else -1
        )
        tables = (self.copies, self.changes)
        return [
            table.batch(batch_id)
            for table in tables
            for batch_id in table.batch_ids()
            if batch_id < cutoff_id
        ]

    def _first_layout(self, rows: DataFrame, row_count: int) -> BucketSpec:
        """Choose the initial bucket spec.

        Plan size estimates can be far too high, so only the row count can justify more buckets than shuffle partitions.
        """
        count_by_size = min(
            bucket_count_for_bytes(estimate_size_bytes(rows)),
            max(get_shuffle_partitions(rows.sparkSession), 2),
        )
        bucket_count = max(count_by_size, bucket_count_for_rows(row_count))
        schema_ddl = ", ".join(
            f"{quoted(name)} {data_type}" for name, data_type in rows.dtypes
        )
        return BucketSpec(
            schema_ddl,
            list(self.keys),
            bucket_count,
            list(self.cluster_by or self.keys),
        )

    def _state(self, as_of: int | None) -> tuple[Location, list[int]]:
        """Return the latest snapshot and the IDs of the batches after it, up to ``as_of``."""
        snapshot_id, snapshot = self._last_copy(as_of)
        later_ids = [
            batch_id for batch_id in self.changes.batch_ids() if batch_id > snapshot_id
        ]
        return snapshot, [
            batch_id for batch_id in later_ids if as_of is None or batch_id <= as_of
        ]

    def _last_copy(self, as_of: int | None) -> tuple[int, Location]:
        """Return the batch ID and folder of the latest snapshot up to ``as_of``."""
        snapshot_ids, change_ids = (
            [
                batch_id
                for batch_id in table.batch_ids()
                if as_of is None or batch_id <= as_of
            ]
            for table in (self.copies, self.changes)
        )
        if not snapshot_ids:
            raise FileNotFoundError(f"Nothing has been merged into {self.folder.path}.")
        for batch_id in reversed(change_ids):
            if (
                batch_id > snapshot_ids[-1]
                and (
                    batch_snapshot := self.changes.batch(batch_id) / _OWN_COPY
                ).exists()
            ):
                return batch_id, batch_snapshot
        return snapshot_ids[-1], self.copies.batch(snapshot_ids[-1])

    def _read_parts(
        self, snapshot: Location, pending_ids: list[int]
    ) -> list[DataFrame]:
        parts, queries = self._definition(snapshot, pending_ids)
        dfs = {
            name: files.read()
            for name, files in parts.items()
            if not (pending_ids and files.clustering)
        }
        if pending_ids:
            dfs["buckets"] = BucketSpec.of(snapshot).read_buckets(snapshot)
        return [self.folder.spark.sql(query, **dfs) for query in queries]

    def _definition(
        self, snapshot: Location, pending_ids: list[int]
    ) -> tuple[dict[str, ParquetFiles], list[str]]:
        """Return the table's files by name and the SQL that reads its bucketed rows, then any unbucketed rows."""
        spec = BucketSpec.of(snapshot)
        parts = {"buckets": spec.buckets(snapshot), "beside": spec.beside(snapshot)}
        parts = {name: files for name, files in parts.items() if files.folder.exists()}
        if not pending_ids:
            return parts, [f"SELECT * FROM {{{name}}}" for name in parts]
        parts["changes"] = ParquetFiles(
            self.changes.folder, spec.schema.add(BATCH_ID, LongType()), [BATCH_ID]
        )
        changes = f"{{changes}} WHERE {BATCH_ID} BETWEEN {pending_ids[0]} AND {pending_ids[-1]}"
        return parts, self._applying(changes, spec, "beside" in parts, "SHUFFLE_HASH")

    def _applying(
        self, changes: str, spec: BucketSpec, has_unbucketed: bool, join_hint: str
    ) -> list[str]:
        """Build the SQL that applies ``changes`` to the buckets (one task each), then to any unbucketed rows."""
        names = spec.schema.names
        ranking_columns = dict.fromkeys(
            name for name in (*self.order, *names) if name not in self.keys
        )
        keys = ", ".join(map(quoted, self.keys))
        row_struct = f"struct({', '.join(map(quoted, ranking_columns))})"
        join_condition = " AND ".join(
            f"old.{quoted(key)} <=> new.{quoted(key)}" for key in self.keys
        )
        changes = f"(SELECT /*+ REPARTITION({spec.count}, {keys}) */ * FROM {changes})"
        latest_changes = bucket_changes = (
            f"(SELECT {keys}, max({row_struct}) AS _row FROM {changes} GROUP BY {keys})"
        )
        latest_row = "greatest(old._row, new._row) AS _row"
        joins = []
        if has_unbucketed:
            # Both broadcasts hold one row per hot key and per key containing a null.
            bucket_changes = f"""(SELECT /*+ BROADCAST(old) */ * FROM {latest_changes} AS new
                ANTI JOIN (SELECT DISTINCT {keys} FROM {{beside}}) AS old ON {join_condition})"""
            joins.append(
                f"""SELECT /*+ BROADCAST(new) */ old.* EXCEPT (_row), {latest_row}
                FROM (SELECT {keys}, {row_struct} AS _row FROM {{beside}}) AS old
                LEFT JOIN (SELECT * FROM {latest_changes} WHERE {spec.is_beside}) AS new ON {join_condition}"""
            )
        bucket_join = f"""SELECT /*+ {join_hint}(new) */ {keys}, {latest_row}
            FROM (SELECT {keys}, {row_struct} AS _row FROM {{buckets}}) AS old FULL JOIN {bucket_changes} AS new USING ({keys})"""
        columns = ", ".join(
            quoted(name) if name in self.keys else f"_row.{quoted(name)}"
            for name in names
        )
        return [f"SELECT {columns} FROM ({join})" for join in (bucket_join, *joins)]

    def _fold_if_due(self) -> None:
        snapshot, pending_ids = self._state(None)
        if not pending_ids:
            return
        snapshot_bytes = snapshot.size()
        pending_bytes = sum(
            self.changes.batch(batch_id).size() for batch_id in pending_ids
        )
        if len(pending_ids) < self.max_pending and pending_bytes < max(
            self.fold_share * snapshot_bytes, buckets.BUCKET_BYTES
        ):
            return
        with self.folder.draft() as staging_dir:
            self._fold(snapshot, pending_ids, staging_dir)
            staging_dir.publish_as(self.copies.batch(pending_ids[-1]))

    def _fold(
        self,
        snapshot: Location,
        pending_ids: list[int],
        staging_dir: Location,
        rows: DataFrame | None = None,
        new_row_count: int = 0,
    ) -> None:
        """Compact the pending batches and any extra ``rows`` (about ``new_row_count`` of them) into a new snapshot."""
        spark = self.folder.spark
        old_spec = BucketSpec.of(snapshot)
        bucketed_df, unbucketed_files = old_spec.read_buckets(
            snapshot
        ), old_spec.beside(snapshot)
        change_dfs = (
            [self.changes.read(pending_ids, old_spec.schema).drop(BATCH_ID)]
            if pending_ids
            else []
        )
        row_count = new_row_count + sum(df.count() for df in (bucketed_df, *change_dfs))
        if rows is not None:
            change_dfs.append(bind_to_session(rows, spark).to(old_spec.schema))
        total_bytes = sum(
            folder.size()
            for folder in (snapshot, *map(self.changes.batch, pending_ids))
        )
        new_spec = replace(
            old_spec,
            count=max(
                old_spec.count,
                bucket_count_for_bytes(total_bytes),
                bucket_count_for_rows(row_count),
            ),
        )
        # Doubling the bucket count splits each bucket within its task. Further growth needs a shuffle before the join.
        join_spec, bucketed_df = (
            (old_spec, bucketed_df)
            if new_spec.count / old_spec.count in (1, 2)
            else (new_spec, new_spec.arrange(bucketed_df))
        )
        dfs = {
            "buckets": bucketed_df,
            "beside": unbucketed_files.read(),
            "changes": reduce(DataFrame.union, change_dfs),
        }
        # Unlike a hash join, a sort-merge join can spill to disk, and it leaves the rows sorted by key.
        queries = self._applying(
            "{changes}", join_spec, unbucketed_files.folder.exists(), "MERGE"
        )
        new_spec.write(
            reduce(DataFrame.union, (spark.sql(query, **dfs) for query in queries)),
            staging_dir,
        )

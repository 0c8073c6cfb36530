"""Spark session setup and helpers for materializing intermediate results in shared storage."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# The JVM does not JIT-compile methods above this size, so wide stages run faster without whole-stage codegen.
CODEGEN_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}

# Compression codec for large tables, unless the session configures its own.
CODEC_SETTING = "spark.sql.parquet.compression.codec"
COMPACT_CODEC = "zstd"

# Concurrent writers let a task with only a few output files skip sorting its rows by file.
CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "8"}

DEFAULT_SETTINGS = {
    **CODEGEN_SETTINGS,
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

_derived_sessions: WeakKeyDictionary[SparkSession, dict[frozenset, SparkSession]] = (
    WeakKeyDictionary()
)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library defaults. If ``master`` is omitted, spark-submit determines it."""
    builder = SparkSession.builder.appName("claimloom").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, as configured by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="claimloom-"))
    return configured_dir or sc.getCheckpointDir()


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared folder."""
    return f"{get_shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder so that the result survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_and_release(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` and clean up its upstream shuffle files without waiting for garbage collection."""
    projected_df = df.select("*")
    checkpointed_df = materialize(projected_df)
    projected_df._jdf.queryExecution().toRdd().cleanShuffleDependencies(True)
    return checkpointed_df


def materialize_by(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Checkpoint ``df`` partitioned and sorted by ``keys``, so later joins on them need not shuffle or sort it."""
    # Disable AQE because an adaptive plan does not expose its output partitioning to the checkpoint.
    non_adaptive_df = with_settings(df, {"spark.sql.adaptive.enabled": "false"})
    return bind_to_session(
        materialize(non_adaptive_df.repartition(*keys).sortWithinPartitions(*keys)),
        df.sparkSession,
    )


def materialize_and_measure(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``df`` and compute the named aggregates in the same pass."""
    observation = Observation()
    checkpointed_df = materialize(
        df.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        )
    )
    return checkpointed_df, observation.get


def store(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet to the shared folder and read it back.

    Unlike a checkpoint, the result supports column pruning, has size statistics and persists after the session ends.
    """
    folder = new_scratch_folder(df.sparkSession, "table")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def store_and_measure(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Write ``df`` as Parquet and compute the named aggregates over the written data."""
    stored_df = store(df)
    return (
        stored_df,
        stored_df.agg(*(expr.alias(name) for name, expr in aggregates.items()))
        .first()
        .asDict(),
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df`` in bytes."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_derived_session(
    spark: SparkSession, settings: Mapping[str, str]
) -> SparkSession:
    """Return a session based on ``spark`` with the given SQL overrides, without affecting the caller's other queries.

    Creating a session costs time and memory, so derived sessions are cached and synced with ``spark`` on reuse.
    """
    if all(spark.conf.get(key, None) == value for key, value in settings.items()):
        return spark
    cache = _derived_sessions.setdefault(spark, {})
    cache_key = frozenset(settings.items())
    if (session := cache.get(cache_key)) is not None:
        target_conf = {**spark.conf.getAll, **settings}
        current_conf = session.conf.getAll
        changes = {
            key: target_conf.get(key)
            for key, _ in target_conf.items() ^ current_conf.items()
        }
        # A builder can give the parent session settings that cannot be modified at runtime but that a clone inherits.
        if not all(map(session.conf.isModifiable, changes)):
            cache.pop(cache_key, None)
            session = None
    if session is None:
        session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
        changes = settings
    for key, value in changes.items():
        if value is None:
            session.conf.unset(key)
        else:
            session.conf.set(key, value)
    return cache.setdefault(cache_key, session)


def filter_unset_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> dict[str, str]:
    """Return the settings that are not explicitly configured in the session."""
    return {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }


def with_settings(df: DataFrame, settings: Mapping[str, str]) -> DataFrame:
    """Bind ``df`` to a session with the given SQL settings, which also apply to downstream transformations."""
    return bind_to_session(df, get_derived_session(df.sparkSession, settings))


def bind_to_session(df: DataFrame, session: SparkSession) -> DataFrame:
    """Return ``df`` bound to another session in the same Spark application."""
    if session is df.sparkSession:
        return df
    view_name = f"claimloom_{uuid.uuid4().hex}"
    # Dropping a view uncaches its plan, so add a no-op filter to give the view a distinct plan.
    df.filter(F.lit(True)).createGlobalTempView(view_name)
    try:
        return session.table(
            f"{session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        session.catalog.dropGlobalTempView(view_name)


def run_in_parallel(
    spark: SparkSession, jobs: Iterable[Callable[[], Any]]
) -> list[Any]:
    """Run independent jobs concurrently so that straggler tasks do not leave the cluster idle.

    Waits for all jobs to finish before raising the first failure.
    """
    jobs = list(jobs)
    with ThreadPoolExecutor(max_workers=max(len(jobs), 1)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]

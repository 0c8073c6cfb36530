"""Bulk listing and copying of files with arbitrary names.

On a mounted file system, the work is distributed across Spark tasks. Python tasks cannot access other Hadoop file
systems, so those are handled by the driver's Hadoop client in bounded chunks. Task functions are nested so that they
are serialized by value and the package does not need to be installed on the executors.
"""

from __future__ import annotations

import os
import shutil
import uuid
from collections.abc import Iterable, Iterator
from contextlib import suppress
from itertools import batched

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from claimloom.session import new_scratch_folder, store_and_measure
from claimloom.sources.storage import Location

_FILES_PER_CHUNK = 10_000
_FILE_SIZE_SCHEMA = "file_name string, size_bytes bigint"


def list_files(folder: Location) -> DataFrame:
    """Recursively list the ``file_name`` and ``size_bytes`` of every file. Raises ``OSError`` if any listing fails."""
    if mounted_path := folder.mounted_path():
        return _list_files_distributed(folder.spark, mounted_path)
    listing_dir = Location(folder.spark, new_scratch_folder(folder.spark, "listing"))
    listing_dir.create()
    for chunk in batched(_iter_file_sizes(folder), _FILES_PER_CHUNK):
        folder.spark.createDataFrame(list(chunk), _FILE_SIZE_SCHEMA).coalesce(
            1
        ).write.parquet(listing_dir.path, "append")
    return folder.spark.read.schema(_FILE_SIZE_SCHEMA).parquet(listing_dir.path)


def _iter_file_sizes(folder: Location) -> Iterator[tuple[str, int]]:
    try:
        yield from folder.file_sizes()
    except (PySparkException, Py4JJavaError) as error:
        raise OSError(" ".join(str(error).splitlines()[:2])) from error


def _list_files_distributed(spark: SparkSession, root_path: str) -> DataFrame:
    """List files breadth-first with one job per level, distributing each level's folders across tasks."""

    def scan_folder(row: Row) -> Iterator[tuple]:
        try:
            with os.scandir(bytes(row.folder)) as listing:
                for entry in listing:
                    name = entry.name.decode(errors="replace")
                    if entry.is_dir():
                        yield None, None, entry.path, None
                    # Match Hadoop's listing, which omits its checksum files and files deleted during the scan.
                    elif not (name.startswith(".") and name.endswith(".crc")):
                        with suppress(FileNotFoundError):
                            yield name, entry.stat().st_size, None, None
        except OSError as error:
            yield None, None, None, str(error)

    files_df = spark.createDataFrame([], _FILE_SIZE_SCHEMA).limit(0)
    folders_df = spark.range(1, numPartitions=1)
    folders_df = folders_df.select(F.lit(root_path).cast("binary").alias("folder"))
    while True:
        entries_df = spark.createDataFrame(
            folders_df.rdd.flatMap(scan_folder),
            f"{_FILE_SIZE_SCHEMA}, folder binary, error string",
        )
        entries_df, metrics = store_and_measure(
            entries_df, folders=F.count("folder"), error=F.min("error")
        )
        if metrics["error"]:
            raise OSError(metrics["error"])
        files_df = files_df.union(
            entries_df.filter("file_name is not null").select(files_df.columns)
        )
        if not metrics["folders"]:
            return files_df
        num_partitions = min(metrics["folders"], spark.sparkContext.defaultParallelism)
        folders_df = entries_df.select("folder").dropna().repartition(num_partitions)


def copy_files(spark: SparkSession, pairs: Iterable[tuple[Location, Location]]) -> None:
    """Copy each source file to its target, creating parent folders as needed."""

    def copy_file(paths: tuple[str, str]) -> None:
        source, target = map(str.encode, paths)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        # Copy to a temporary file and rename atomically so that a task retry cannot truncate a completed copy.
        temp_path = os.path.join(
            os.path.dirname(target), f"_draft-{uuid.uuid4().hex}".encode()
        )
        shutil.copyfile(source, temp_path)
        os.replace(temp_path, target)

    for chunk in batched(pairs, _FILES_PER_CHUNK):
        distributed_pairs = []
        for source, target in chunk:
            paths = source.mounted_path(), target.mounted_path()
            # If an earlier copy left a checksum file, copy through Hadoop so that the checksum is updated.
            if all(paths) and not (target.parent / f".{target.name}.crc").exists():
                distributed_pairs.append(paths)
            else:
                source.copy_to(target)
        if distributed_pairs:
            sc = spark.sparkContext
            sc.parallelize(
                distributed_pairs, min(len(distributed_pairs), sc.defaultParallelism)
            ).foreach(copy_file)

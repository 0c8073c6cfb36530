"""Simulate executor failures by invalidating shuffle files while jobs run."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from threading import Event

from pyspark.sql import DataFrame, SparkSession

from tests.support import assert_rows, collect_rows

# Spark aborts a stage after four failed attempts, so wait for this many new jobs between simulated losses.
JOBS_PER_LOSS = 3


def assert_recovers_from_shuffle_loss(
    spark: SparkSession, query: Callable[[SparkSession, str], DataFrame], data_dir: str
) -> None:
    """Assert that the query returns the same rows when all shuffle files are repeatedly lost during execution."""
    expected = collect_rows(query(spark, data_dir))
    finished = Event()
    with ThreadPoolExecutor(1) as pool:
        loss_count_future = pool.submit(_simulate_shuffle_file_loss, spark, finished)
        try:
            assert_rows(query(spark, data_dir), expected)
        finally:
            finished.set()
    assert expected and loss_count_future.result() > 0


def _simulate_shuffle_file_loss(spark: SparkSession, finished: Event) -> int:
    """Repeatedly report the shuffle host as lost to the scheduler until ``finished`` is set; return the loss count."""
    context = spark.sparkContext._jsc.sc()
    scheduler = context.dagScheduler()
    host = context.env().blockManager().blockManagerId().host()
    loss_count = 0
    next_loss_at = scheduler.numTotalJobs() + JOBS_PER_LOSS
    while not finished.wait(0.002):
        if (job_count := scheduler.numTotalJobs()) >= next_loss_at:
            scheduler.workerRemoved("worker", host, "Lost for the test.")
            loss_count = loss_count + 1
            next_loss_at = job_count + JOBS_PER_LOSS
    return loss_count

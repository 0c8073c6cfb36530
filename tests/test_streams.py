"""Streaming jobs match the batch results regardless of arrival order, micro-batch size and restarts."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from claimloom import FEEDS, load_bronze, run_live, update_silver
from claimloom.feeds import CLINIC_CSV_FEED, CLINIC_FEEDS, HOSPITAL_FEED
from claimloom.lineage import BATCH_ID, INGESTED_AT
from claimloom.operators.harmonize import CLAIM_COLUMNS, union_with_schema_drift
from claimloom.operators.summaries import build_daily_financial_summary
from claimloom.queries import gold, silver, streams
from claimloom.sources.extracts import STORED_CLAIMS, stream_extract, stream_feed
from claimloom.sources.keyed_table import KeyedTable
from claimloom.streaming.claims import LiveDailySummary, LivePatientSummary
from claimloom.streaming.monitors import (
    DischargeVisitAlerts,
    FeedHealthMonitor,
    StreamDeduplicator,
)
from claimloom.streaming.runner import run_with_small_state
from claimloom.streaming.touched_days import MAX_RANGES, build_date_range_filter
from tests.awkward import generate_edge_case_rows, write_extracts
from tests.senders import (
    CLINIC_HEADER,
    DAY_1,
    DAY_2,
    write_landing_lines,
    write_sample_feeds,
)
from tests.support import (
    assert_matches_sql,
    assert_rows,
    get_physical_plan,
    collect_sorted_values,
)


@pytest.fixture
def run_in_waves(tmp_path, monkeypatch):
    """Run a job on three micro-batches delivered in two waves, injecting one failure after the second batch's write.

    The second wave includes duplicates from the first and out-of-order versions older than those already processed.
    """
    extracts_dir = tmp_path / "extracts"
    rows_by_extract = generate_edge_case_rows(seed=2)

    def run(job, handler_name: str, catch_up) -> str:
        handler = getattr(job, handler_name)
        failed_batch_ids = []

        def fail_once(batch_df, batch_id):
            handler(batch_df, batch_id)
            if batch_id == 1 and not failed_batch_ids:
                failed_batch_ids.append(batch_id)
                raise InterruptedError

        monkeypatch.setattr(job, handler_name, fail_once)
        catch_up(
            write_extracts(
                extracts_dir,
                {name: rows[::2] for name, rows in rows_by_extract.items()},
                files=1,
            )
        )
        data_dir = write_extracts(
            extracts_dir,
            {name: rows[1::2] + rows[:40] for name, rows in rows_by_extract.items()},
            files=2,
        )
        with pytest.raises(InterruptedError):
            catch_up(data_dir)
        catch_up(data_dir)
        return data_dir

    return run


def stream_one_file_per_batch(spark, data_dir, feed):
    return stream_feed(spark, data_dir, feed, files_per_batch=1)


def test_silver_and_daily_summary_match_batch(spark, lake, run_in_waves):
    job = LiveDailySummary(lake.root / "live")
    data_dir = run_in_waves(
        job,
        "merge",
        lambda path: job.catch_up(
            {f: stream_one_file_per_batch(spark, path, f) for f in FEEDS}
        ),
    )
    claims_df = job.silver.read().select(
        *CLAIM_COLUMNS, F.col(INGESTED_AT).alias("landed_at")
    )
    assert_matches_sql(claims_df, streams.STREAMED_SILVER_SQL, data_dir)
    assert_matches_sql(
        job.silver.rejects.read().drop(BATCH_ID), silver.SILVER_REJECTS_SQL, data_dir
    )
    assert_matches_sql(job.read(), streams.STREAMED_DAILY_SUMMARY_SQL, data_dir)


def test_patient_summary_matches_batch(spark, lake, run_in_waves):
    job = LivePatientSummary(lake.root / "live")
    data_dir = run_in_waves(
        job,
        "merge",
        lambda path: job.catch_up(stream_extract(spark, path, STORED_CLAIMS, 1)),
    )
    assert_matches_sql(job.read(), gold.PATIENT_SUMMARY_SQL, data_dir)


def test_stream_deduplication_matches_batch(spark, lake, run_in_waves):
    job = StreamDeduplicator(lake.root / "live", streams.CLINIC_RECORD)
    data_dir = run_in_waves(
        job,
        "append",
        lambda path: job.catch_up(
            stream_one_file_per_batch(spark, path, CLINIC_CSV_FEED)
        ),
    )
    assert_matches_sql(job.read(), streams.DISTINCT_CLINIC_RECORDS_SQL, data_dir)


def test_feed_health_matches_batch(spark, lake, run_in_waves):
    job = FeedHealthMonitor(lake.root / "live")
    feed = CLINIC_CSV_FEED
    data_dir = run_in_waves(
        job,
        "publish",
        lambda path: job.catch_up(
            stream_one_file_per_batch(spark, path, feed), feed.claims
        ),
    )
    assert_matches_sql(job.read(), streams.FEED_HEALTH_SQL, data_dir)


def test_discharge_alerts_match_batch(spark, lake, run_in_waves):
    job = DischargeVisitAlerts(lake.root / "live")

    def catch_up(data_dir):
        clinic_stream = union_with_schema_drift(
            stream_one_file_per_batch(spark, data_dir, feed) for feed in CLINIC_FEEDS
        )
        job.catch_up(
            stream_one_file_per_batch(spark, data_dir, HOSPITAL_FEED), clinic_stream
        )

    data_dir = run_in_waves(job, "match", catch_up)
    assert_matches_sql(job.read(), streams.VISITS_AFTER_DISCHARGE_SQL, data_dir)
    assert job.outbox.read().select(BATCH_ID).distinct().count() == 3


def test_bronze_stream_retracts_summary_row_after_date_correction(lake):
    job = LiveDailySummary(lake.root / "live")
    write_sample_feeds(lake)
    write_landing_lines(lake, "clinic/b.csv", CLINIC_HEADER, "C9,P1,1900-01-01,999")
    load_bronze(lake, clock=DAY_1)
    job.catch_up(lake.stream_bronze())
    assert (date(1900, 1, 1),) in collect_sorted_values(job.read(), "service_date")

    write_landing_lines(
        lake, "clinic/c.csv", f"{CLINIC_HEADER},copay", "C9,P1,2024-02-27,9,20"
    )
    load_bronze(lake, clock=DAY_2)
    job.catch_up(lake.stream_bronze())
    update_silver(lake)
    assert_rows(job.read(), build_daily_financial_summary(lake.silver.read()))
    assert (date(1900, 1, 1),) not in collect_sorted_values(job.read(), "service_date")


def test_live_job_handles_type_change_and_new_feed(lake):
    run_live(lake)
    write_landing_lines(
        lake,
        "clinic/0.csv",
        CLINIC_HEADER,
        "C8,P1,2024-01-05,8",
        "C9,P1,2024-01-06,9",
        ",P1,2024-01-06,1",
    )
    load_bronze(lake, clock=DAY_1)
    run_live(lake)
    write_sample_feeds(lake)
    write_landing_lines(lake, "clinic/1.csv", CLINIC_HEADER, "C9,P1,2024-02-27,tbd")
    load_bronze(lake, clock=DAY_2)
    for _ in range(2):
        job = run_live(lake)
    update_silver(lake)
    assert_rows(job.read(), build_daily_financial_summary(lake.silver.read()))
    assert collect_sorted_values(
        job.silver.rejects.read(), "total_amount", BATCH_ID
    ) == [(1.0, 0), (7.0, 1)]


def test_live_job_processes_backlog_in_bounded_batches(lake):
    write_sample_feeds(lake)
    load_bronze(lake, clock=DAY_1)
    job = run_live(lake, files_per_batch=3)
    update_silver(lake)
    assert len(job.silver.claims.batch_ids()) > 1
    assert_rows(job.read(), build_daily_financial_summary(lake.silver.read()))


def test_run_with_small_state_preserves_caller_session_config(spark, lake, extracts):
    shuffle_partitions = []

    def record_shuffle_partitions(batch_df, batch_id):
        batch_df.collect()
        shuffle_partitions.append(
            [
                session.conf.get("spark.sql.shuffle.partitions")
                for session in (spark, batch_df.sparkSession)
            ]
        )

    run_with_small_state(
        stream_extract(spark, extracts["awkward"], STORED_CLAIMS).groupBy().count(),
        record_shuffle_partitions,
        lake.root,
    )
    assert shuffle_partitions == [["4", "2"]]


def test_keyed_table_compaction_preserves_rows(spark, lake):
    table = KeyedTable(
        lake.root / "keyed", ["key"], ["version"], fold_share=100, max_pending=2
    )
    batches = [
        [("a", 2), (None, 1), ("b", 1)],
        [("a", 1), (None, 2)],
        [("c", 1), ("b", 3)],
        [("c", 2)],
    ]
    for batch_id, rows in enumerate(batches):
        table.merge(spark.createDataFrame(rows, "key string, version int"), batch_id)
    assert table.copies.batch_ids() == [0, 2]
    assert_rows(table.read(), [("a", 2), (None, 2), ("b", 3), ("c", 2)])
    assert_rows(table.read(as_of=1), [("a", 2), (None, 2), ("b", 1)])


def test_date_range_filter_covers_affected_days_and_is_pushed_down(spark, lake):
    days_df = spark.range(-20_000, 20_000).select(
        F.date_from_unix_date(F.col("id").cast("int")).alias("day")
    )
    lake.outbox.replace(days_df)
    for step_days, row_limit in ((15_000, 100), (40_000 // (3 * MAX_RANGES), 30_000)):
        affected_df = days_df.filter(F.unix_date("day") % step_days == 0)
        filtered_df = lake.outbox.read().filter(
            build_date_range_filter(affected_df, "day", margin_days=7)
        )
        required_df = affected_df.select(
            F.explode(F.sequence(F.date_sub("day", 7), F.date_add("day", 7)))
        )
        assert required_df.intersect(days_df).subtract(filtered_df).isEmpty()
        assert filtered_df.count() < row_limit
        assert "PushedFilters: [IsNotNull(day), Or(" in get_physical_plan(filtered_df)

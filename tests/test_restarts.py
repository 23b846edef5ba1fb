"""Test that multi-table jobs recover with correct results when a failure is injected after each write in turn."""

from contextlib import suppress

import pytest
from pyspark.errors import StreamingQueryException

from scanledger.plans import cycle
from scanledger.queries import archiving, streams
from scanledger.queries.sql import build_statement
from scanledger.sources.tables import Versioned
from scanledger.streaming.job import StreamJob
from tests.builders import assert_same_table, run_sql


def inject_failures_after_writes(monkeypatch, should_fail):
    """Raise once per table after a commit while `should_fail()` is true. Return the live set of failed table paths."""
    original_commit = Versioned._commit
    failed_paths = set()

    def commit_then_fail(table, *args):
        commit_dir = original_commit(table, *args)
        if should_fail() and table.path not in failed_paths:
            failed_paths.add(table.path)
            raise InterruptedError
        return commit_dir

    monkeypatch.setattr(Versioned, "_commit", commit_then_fail)
    return failed_paths


def with_restarts(job):
    def wrapper(*args, **kwargs):
        for _ in range(20):
            with suppress(InterruptedError, ExceptionGroup, StreamingQueryException):
                return job(*args, **kwargs)
        return job(*args, **kwargs)

    return wrapper


@pytest.mark.parametrize(
    "query",
    [
        streams.stream_catalog_sync,
        streams.stream_download_status,
        streams.stream_download_progress,
        streams.stream_archives_due,
        streams.stream_transfer_timeouts,
        streams.stream_store_instances,
        streams.stream_slice_counts,
    ],
)
def test_stream_recovers_from_failures_in_second_batch(
    spark, hostile_export, monkeypatch, query
):
    failed_paths = inject_failures_after_writes(
        monkeypatch,
        lambda: spark.sparkContext.getLocalProperty("streaming.sql.batchId") == "1",
    )
    monkeypatch.setattr(StreamJob, "drain", with_restarts(StreamJob.drain))
    assert_same_table(
        query(spark, hostile_export).toArrow(),
        run_sql(hostile_export, build_statement(query.__name__)),
    )
    assert len(failed_paths) >= 2


def test_full_cycle_recovers_from_mid_stage_failures(
    spark, hostile_export, monkeypatch
):
    failed_paths = inject_failures_after_writes(monkeypatch, lambda: True)
    monkeypatch.setattr(cycle, "full_cycle", with_restarts(cycle.full_cycle))
    result_df = archiving.full_cycle(spark, hostile_export)
    assert_same_table(
        result_df.toArrow(), run_sql(hostile_export, build_statement("full_cycle"))
    )
    assert len(failed_paths) >= 10

"""Test each streaming job one input batch at a time, restarting it between batches."""

import os
import threading
from datetime import timedelta
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from scanledger.operators.cohort import Cohort
from scanledger.plans.sync import sync_catalog
from scanledger.plans.transfer import requeue_series
from scanledger.queries.export import Export
from scanledger.schemas import TABLES
from scanledger.scratch import materialize
from scanledger.sources import tables
from scanledger.sources.locations import Location
from scanledger.streaming import status
from scanledger.streaming.assembly_line import (
    StreamingPipeline,
    Feeds,
    run_stages_concurrently,
)
from scanledger.streaming.attempts import RetryBudgetStream, TransferWindowStream
from scanledger.streaming.catalog import CatalogSyncStream
from scanledger.streaming.feeds import read_parquet_stream
from scanledger.streaming.images import SliceCountStream, StoreInstancesStream
from tests import builders as b
from tests.builders import PAST_TIMESTAMP, LATER, NOW, read_zip_members, rows


class LandingZone:
    def __init__(self, spark, folder, table):
        folder.mkdir()
        self.folder = folder
        self.table = table
        self.numbers = count()
        self.stream = read_parquet_stream(spark, str(folder), TABLES[table])

    def deliver(self, *records):
        pq.write_table(
            b.make_arrow_table(self.table, records),
            self.folder / f"{next(self.numbers)}.parquet",
        )
        return self.stream


@pytest.fixture
def landing(spark, tmp_path):
    return lambda table: LandingZone(spark, tmp_path / table, table)


@pytest.fixture
def state(tmp_path):
    return f"{tmp_path}/state"


@pytest.fixture
def catalog(spark, tmp_path):
    return b.make_seeded_catalog(
        spark,
        tmp_path,
        patients=[b.patient("P"), b.patient("DONE")],
        studies=[b.study("st", "P"), b.study("done", "DONE")],
        series=[
            b.series(1, "st", numberofimages=3),
            b.series(2, "st"),
            b.series(3, "done", download_status="complete", validation="complete"),
        ],
    )


def drain_with_batch_replay(job, source):
    """Fail the stream after a batch is written but before Spark checkpoints it, then restart to replay the batch."""
    original_commit = job.commit

    def commit_then_fail(batch_df, batch_id):
        original_commit(batch_df, batch_id)
        raise InterruptedError

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="InterruptedError"
    ):
        patch.setattr(job, "commit", commit_then_fail)
        job.drain(source)
    return job.drain(source)


def test_catalog_sync_buffers_orphans_and_ignores_stale_responses(
    catalog, landing, state
):
    job = CatalogSyncStream(catalog, Cohort(), state, lambda: NOW)
    responses = landing("responses")
    job.drain(
        responses.deliver(
            b.response(
                9, "SERIES", "done", SeriesInstanceUID="s3", SeriesDescription="newer"
            ),
            b.response(8, "SERIES", "new", SeriesInstanceUID="s4"),
            b.response(7, "STUDY", "0001-N", StudyInstanceUID="new", StudyID="1"),
        )
    )
    assert (
        rows(job.held.read(), "seq") == [(7,), (8,)]
        and catalog.series.read().count() == 3
    )

    stale_response = b.response(
        2, "SERIES", "done", SeriesInstanceUID="s3", SeriesDescription="older"
    )
    drain_with_batch_replay(
        job,
        responses.deliver(b.response(1, "PATIENT", PatientID="0001-N"), stale_response),
    )
    *_, existing_row, new_row = rows(
        catalog.series.read(),
        "series_id",
        "seriesinstanceuid",
        "seriesdescription",
        "validation",
    )
    assert existing_row == (3, "s3", "newer", "complete") and new_row[1] == "s4"
    assert rows(job.held.read()) == [] and catalog.series.read().count() == 4


def test_only_orphan_series_are_materialized_with_tags(
    catalog, landing, state, monkeypatch
):
    materialized_rows = []

    def materialize_spy(table):
        materialized_df = materialize(table)
        materialized_rows.extend(map(str, materialized_df.collect()))
        return materialized_df

    monkeypatch.setattr("scanledger.streaming.catalog.materialize", materialize_spy)
    job = CatalogSyncStream(catalog, Cohort(), state)
    responses = landing("responses")
    records = [
        b.response(
            seq,
            "SERIES",
            study_uid,
            SeriesInstanceUID="s1",
            SeriesDescription=str(seq),
            Unread=f"tag of {study_uid}",
        )
        for seq, study_uid in enumerate(["lost", "st", "st", "new", "new"])
    ]
    job.drain(responses.deliver(*records, *records))
    assert materialized_rows and not any(
        "tag of st" in row for row in materialized_rows
    )
    assert rows(job.held.read(), "seq", "tags") == [(4, records[4]["tags"])]
    assert rows(
        catalog.series.read(), "series_id", "seriesdescription", "date_created"
    )[0] == (1, "2", PAST_TIMESTAMP)

    job.drain(responses.deliver(*records))
    assert (
        rows(job.held.read(), "seq") == [(4,)]
        and len(catalog.series.current_folders()) == 1
    )


def test_study_id_update_propagates_to_series_of_new_study(catalog, landing, state):
    job = CatalogSyncStream(catalog, Cohort(), state)
    responses = landing("responses")
    series_response = b.response(2, "SERIES", "new", SeriesInstanceUID="s4")
    job.drain(
        responses.deliver(
            b.response(1, "STUDY", "P", StudyInstanceUID="new", StudyID="1"),
            series_response,
        )
    )
    study_updates = [
        b.response(seq, "STUDY", "P", StudyInstanceUID=uid, StudyID="2")
        for seq, uid in ((3, "new"), (4, "st"))
    ]
    job.drain(
        responses.deliver(
            *study_updates, b.response(5, "PATIENT", PatientID="outside the cohort")
        )
    )
    assert rows(catalog.series.read(), "series_id", "studyid")[:2] == [
        (1, "st"),
        (2, "st"),
    ]
    assert rows(catalog.series.read(), "seriesinstanceuid", "studyid")[-1] == (
        "s4",
        "2",
    )
    assert rows(job.held.read()) == []


def test_study_id_update_propagates_to_series_after_mid_batch_failure(
    catalog, landing, state
):
    job = CatalogSyncStream(catalog, Cohort(), state)
    responses = landing("responses")
    series_response = b.response(2, "SERIES", "new", SeriesInstanceUID="s4")
    job.drain(
        responses.deliver(
            b.response(1, "STUDY", "P", StudyInstanceUID="new", StudyID="1"),
            series_response,
        )
    )
    source = responses.deliver(
        b.response(3, "STUDY", "P", StudyInstanceUID="new", StudyID="2")
    )

    def fail_amend(applied_df):
        raise InterruptedError

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="InterruptedError"
    ):
        patch.setattr(job.applied, "amend", fail_amend)
        job.drain(source)
    job.drain(source)
    assert rows(catalog.series.read(), "seriesinstanceuid", "studyid")[-1] == (
        "s4",
        "2",
    )


def test_new_series_gets_highest_id_without_writing_parent_tables(
    spark, tmp_path, landing, state
):
    seed = {
        "patients": [b.patient("P")],
        "studies": [b.study("st", "P")],
        "series": [b.series(10**6, "st")],
    }
    catalog = b.make_seeded_catalog(spark, tmp_path, **seed)
    source = landing("responses").deliver(
        b.response(1, "SERIES", "st", SeriesInstanceUID="new")
    )
    CatalogSyncStream(catalog, Cohort(), state).drain(source)
    assert rows(
        catalog.series.read().filter("series_id > 1000000"), "seriesinstanceuid"
    ) == [("new",)]
    assert not catalog.patients.is_written() and not catalog.studies.is_written()


def test_streaming_sync_matches_batch_sync(spark, hostile_export, state):
    batch_export = Export(spark, hostile_export)
    stream_export = Export(spark, hostile_export)
    sync_catalog(
        batch_export.catalog(),
        batch_export["responses"],
        batch_export.cohort(),
        batch_export.output("dump"),
        NOW,
    )
    CatalogSyncStream(
        stream_export.catalog(), stream_export.cohort(), state, lambda: NOW
    ).drain(stream_export.stream("responses"))
    for actual_df, expected_df in zip(
        stream_export.catalog().read(), batch_export.catalog().read()
    ):
        b.assert_same_table(
            actual_df.drop("series_id").toArrow(),
            expected_df.drop("series_id").toArrow(),
        )


def test_stale_status_event_is_ignored(catalog, landing, state):
    job = status.DownloadStatusStream(catalog, state, lambda: LATER)
    events = landing("status_events")
    job.drain(
        events.deliver(
            b.event(1, "s1", "complete", NOW), b.event(2, "unknown", "complete")
        )
    )
    drain_with_batch_replay(
        job,
        events.deliver(
            b.event(3, "s1", "in_progress"), b.event(4, "s3", "in_progress")
        ),
    )
    assert rows(
        catalog.series.read(), "series_id", "download_status", "date_modified"
    ) == [
        (1, "complete", LATER),
        (2, None, PAST_TIMESTAMP),
        (3, "in_progress", LATER),
    ]
    first_update_df = catalog.spark.read.parquet(catalog.series.current_folders()[0])
    assert rows(first_update_df) == [
        ("s1", "complete", LATER),
        ("unknown", "complete", LATER),
    ]


def test_status_updates_and_row_upserts_apply_in_write_order(
    spark, catalog, monkeypatch
):
    def mark_complete(*series_ids):
        updates = [
            b.series(series_id, None, download_status="complete", date_modified=NOW)
            for series_id in series_ids
        ]
        catalog.series.set_statuses(b.make_df(spark, "series", *updates))

    mark_complete(1, 2, 4)
    catalog.series.amend(
        b.make_df(
            spark, "series", b.series(2, "moved"), b.series(4, "st"), b.series(5, "st")
        )
    )
    expected = [
        (1, "st", "complete", NOW),
        (2, "moved", None, PAST_TIMESTAMP),
        (3, "done", "complete", PAST_TIMESTAMP),
        (4, "st", None, PAST_TIMESTAMP),
        (5, "st", "complete", NOW),
    ]
    for max_amendments in (16, 1):
        monkeypatch.setattr(tables, "MAX_AMENDMENTS", max_amendments)
        mark_complete(5)
        assert (
            rows(
                catalog.series.read(),
                "series_id",
                "studyid",
                "download_status",
                "date_modified",
            )
            == expected
        )


def test_download_progress_can_increase_and_decrease(catalog, landing, state):
    job = status.DownloadProgressStream(catalog, state)
    events = landing("status_events")
    increased_df = job.drain(
        events.deliver(b.event(1, "s1", "complete"), b.event(2, "s2", "complete"))
    )
    assert rows(increased_df, "patient_id", "series_downloaded") == [
        ("DONE", 1),
        ("P", 2),
    ]
    decreased_df = drain_with_batch_replay(
        job, events.deliver(b.event(3, "s1", "in_progress"))
    )
    assert rows(decreased_df, "patient_id", "series_downloaded") == [
        ("DONE", 1),
        ("P", 1),
    ]


def test_due_archive_is_emitted_once_in_the_batch_that_completes_it(
    spark, catalog, landing, state
):
    job = status.ArchivesDueStream(catalog, b.make_df(spark, "archive_files"), state)
    events = landing("status_events")
    assert rows(
        job.drain(events.deliver(b.event(1, "s1", "complete"))), "patient_id"
    ) == [("DONE",)]
    drain_with_batch_replay(
        job,
        events.deliver(
            b.event(2, "s1", "in_progress"),
            *[b.event(3, f"s{n}", "complete") for n in (2, 3)],
        ),
    )
    written_df = spark.read.parquet(*job.announcements.current_folders())
    assert rows(written_df, "patient_id", "by_events") == [("DONE", False), ("P", True)]


def test_due_archive_is_emitted_on_restart_for_series_catalogued_after_completion(
    spark, catalog, landing, state
):
    job = status.ArchivesDueStream(catalog, b.make_df(spark, "archive_files"), state)
    events = landing("status_events")
    job.drain(events.deliver(b.event(1, "s4", "complete")))
    catalog.series.amend(b.make_df(spark, "series", b.series(4, "done")))
    assert rows(job.drain(events.stream), "total_series", "by_events") == [
        (1, False),
        (2, True),
    ]


def test_out_of_order_event_does_not_rewrite_later_pairs(spark, landing, state):
    job = status.TransferTimeoutStream(spark, state)
    events = landing("status_events")
    start, end = (
        PAST_TIMESTAMP + timedelta(seconds=seconds) for seconds in (2000, 4000)
    )
    job.drain(
        events.deliver(
            b.event(1, "s1", "in_progress", start), b.event(2, "s1", "complete", end)
        )
    )
    final_df = job.drain(events.deliver(b.event(3, "s1", "in_progress")))
    assert rows(final_df, "start_seq", "completed_at") == [(1, end), (3, None)]
    assert rows(spark.read.parquet(job.pairs.current_folders()[-1]), "start_seq") == [
        (3,)
    ]


def test_late_arriving_completion_clears_timeout(spark, landing, state):
    job = status.TransferTimeoutStream(spark, state)
    events = landing("status_events")
    initial_df = job.drain(
        events.deliver(b.event(1, "s1", "in_progress"), b.event(2, "s2", "complete"))
    )
    assert rows(initial_df, "start_seq", "timed_out") == [(1, True)]
    completion_at_deadline = b.event(
        3, "s1", "complete", PAST_TIMESTAMP + timedelta(seconds=3000)
    )
    final_df = drain_with_batch_replay(
        job, events.deliver(completion_at_deadline, b.event(4, "s2", "in_progress"))
    )
    assert rows(final_df, "start_seq", "wait_seconds", "timed_out") == [
        (1, 3000.0, False),
        (4, 0.0, False),
    ]


def test_retries_are_deduplicated_and_exhausted_in_log_order(spark, landing, state):
    job = RetryBudgetStream(spark, state, max_retries=2)
    attempts = landing("transfer_attempts")
    dropped_attempts = {
        seq: b.attempt(seq, "s1", "dropped", started_at=NOW - timedelta(days=seq))
        for seq in (1, 5, 9)
    }
    assert rows(
        job.drain(attempts.deliver(dropped_attempts[5], dropped_attempts[9]))
    ) == [("s1", 2, 0, dropped_attempts[9]["started_at"], "exhausted")]
    final_df = drain_with_batch_replay(
        job,
        attempts.deliver(
            dropped_attempts[1], dropped_attempts[9], b.attempt(2, "s1", "finished")
        ),
    )
    assert rows(final_df) == [
        ("s1", 3, 0, dropped_attempts[5]["started_at"], "recovered")
    ]
    assert rows(job.budgets.read(), "first_drops.seq") == [([1, 5],)]


def test_twenty_batches_preserve_stored_state_without_leaking_scratch_files(
    spark, landing, state
):
    job = RetryBudgetStream(spark, state, max_retries=1)
    attempts = landing("transfer_attempts")
    job.drain(attempts.deliver(b.attempt(0, "s0", "dropped")))
    scratch_dir = Location(spark, spark.sparkContext.getCheckpointDir())
    entries_after_first_batch = scratch_dir.names("*")
    for seq in range(1, 20):
        attempts.deliver(b.attempt(seq, f"s{seq}", "dropped"))
    job.drain(
        read_parquet_stream(
            spark, str(attempts.folder), TABLES["transfer_attempts"], files_per_batch=1
        )
    )
    written_df = spark.read.option("mergeSchema", True).parquet(
        *job.budgets.current_folders()
    )
    assert job.budgets.superseded_folders()
    assert (
        rows(written_df, "retries_left", "exhausted_at", "state")
        == [(0, PAST_TIMESTAMP, "exhausted")] * 20
    )
    assert scratch_dir.names("*") == entries_after_first_batch


def test_window_includes_rows_arriving_months_late(spark, landing, state):
    job = TransferWindowStream(spark, state)
    attempts = landing("transfer_attempts")
    job.drain(
        attempts.deliver(
            b.attempt(1, "s1", "finished"),
            b.attempt(2, "s1", "finished", started_at=NOW),
        )
    )
    final_df = drain_with_batch_replay(
        job,
        attempts.deliver(b.attempt(1, "s1", "finished"), b.attempt(3, "s1", "dropped")),
    )
    assert rows(final_df, "window_start", "attempts", "failed")[:2] == [
        (PAST_TIMESTAMP - timedelta(minutes=30), 2, 1),
        (PAST_TIMESTAMP, 2, 1),
    ]


def test_file_with_old_modification_time_is_still_read(spark, landing, state):
    job = status.LatestEventStream(spark, state)
    events = landing("status_events")
    job.drain(events.deliver(b.event(1, "s1", "complete")))
    events.deliver(b.event(2, "s2", "complete"))
    os.utime(events.folder / "1.parquet", (1e9, 1e9))
    assert rows(job.drain(events.stream), "seq") == [(1,), (2,)]


def test_only_newer_image_overwrites_stored_image(spark, landing, state, tmp_path):
    job = StoreInstancesStream(spark, f"{tmp_path}/tree", state)
    inbox = landing("inbox_files")
    older = b.make_dicom_bytes(instance="a", pixels=b"older!")
    newer = b.make_dicom_bytes(instance="b", pixels=b"newer!")
    job.drain(
        inbox.deliver(
            *[
                b.make_received_record(name, b.make_dicom_bytes(instance=name), NOW)
                for name in "ab"
            ]
        )
    )
    drain_with_batch_replay(
        job,
        inbox.deliver(
            b.make_received_record("c", older),
            b.make_received_record("d", newer, LATER),
            b.make_received_record("e", b""),
        ),
    )
    assert b.read_tree(tmp_path / "tree") == {
        "P/Scan/a.dcm": b.make_dicom_bytes(instance="a"),
        "P/Scan/b.dcm": newer,
    }
    assert rows(job.rejected.read()) == [("e", "unreadable")]


def test_image_with_blocked_path_is_rejected_and_not_listed_as_stored(
    spark, landing, state, tmp_path
):
    job = StoreInstancesStream(
        spark, b.write_tree(tmp_path / "tree", {"P": b"a file"}), state
    )
    assert (
        rows(
            job.drain(
                landing("inbox_files").deliver(
                    b.make_received_record("a", b.make_dicom_bytes())
                )
            )
        )
        == []
    )
    assert rows(job.rejected.read()) == [("a", "blocked_path")]


def test_slice_count_ignores_duplicate_instances(catalog, landing, state):
    job = SliceCountStream(catalog, state)
    files = landing("stored_files")
    original_file = b.stored(
        "a.dcm", seriesinstanceuid="s1", sopinstanceuid="i1", number_of_frames=2
    )
    assert rows(job.drain(files.deliver(original_file)), "slices", "state") == [
        (2, "short")
    ]
    source = files.deliver(
        original_file | {"path": "copy.DCM"},
        b.stored("b.dcm", seriesinstanceuid="s1", sopinstanceuid="i2"),
    )
    assert rows(drain_with_batch_replay(job, source), "slices", "state") == [
        (3, "reached")
    ]


def test_pipeline_converges_when_statuses_precede_series_and_images(
    catalog, landing, tmp_path
):
    responses, events, inbox = map(
        landing, ("responses", "status_events", "inbox_files")
    )
    pipeline = StreamingPipeline(
        b.make_site(tmp_path, catalog),
        Feeds(responses.stream, events.stream, inbox.stream),
    )
    events.deliver(*[b.event(seq, f"s{seq}", "complete") for seq in (1, 2, 4)])
    inbox.deliver(b.make_received_record("a", b.make_dicom_bytes(instance="a")))
    pipeline.transfer_pass()
    responses.deliver(b.response(1, "SERIES", "st", SeriesInstanceUID="s4"))
    assert rows(pipeline.run(), "patient_id", "archive_name", "archived_files") == [
        ("DONE", None, None),
        ("P", "P__seriesCount3.zip", 1),
    ]
    assert rows(catalog.series.read(), "download_status") == [("complete",)] * 4

    inbox.deliver(b.make_received_record("late", b.make_dicom_bytes(instance="late")))
    pipeline.run()
    assert sorted(read_zip_members(tmp_path / "archives/P__seriesCount3.zip")) == [
        "P/Scan/a.dcm",
        "P/Scan/late.dcm",
    ]


def test_pipeline_does_not_revert_requeue(spark, catalog, landing, tmp_path):
    responses, events, inbox = map(
        landing, ("responses", "status_events", "inbox_files")
    )
    pipeline = StreamingPipeline(
        b.make_site(tmp_path, catalog),
        Feeds(responses.stream, events.stream, inbox.stream),
    )
    pipeline.events.drain(events.deliver(b.event(1, "s1", "in_progress")))
    pipeline.record_statuses()
    log_dfs = b.make_df(spark, "transfer_attempts"), b.make_df(spark, "responses")
    assert rows(
        requeue_series(catalog, *log_dfs, f"{tmp_path}/requeued", NOW),
        "seriesinstanceuid",
    ) == [("s1",)]
    pipeline.record_statuses()
    assert rows(catalog.series.read(), "series_id", "download_status")[0] == (1, None)


def test_requeued_series_blocks_archive_and_failed_archive_is_retried(
    spark, catalog, landing, tmp_path
):
    responses, events, inbox = map(
        landing, ("responses", "status_events", "inbox_files")
    )
    pipeline = StreamingPipeline(
        b.make_site(tmp_path, catalog),
        Feeds(responses.stream, events.stream, inbox.stream),
    )
    b.write_tree(tmp_path / "downloads", {"P/Scan/a.dcm": b"a"})
    pipeline.events.drain(
        events.deliver(b.event(1, "s1", "complete"), b.event(2, "s2", "complete"))
    )
    pipeline.record_statuses()
    higher_count_response = b.response(
        1, "SERIES", "st", SeriesInstanceUID="s1", NumberOfSeriesRelatedInstances="9"
    )
    log_dfs = b.make_df(spark, "transfer_attempts"), b.make_df(
        spark, "responses", higher_count_response
    )
    requeue_series(catalog, *log_dfs, f"{tmp_path}/requeued", NOW)
    pipeline.archive_pass()
    assert rows(pipeline.archived.read(), "patient_id", "outcome") == [
        ("DONE", "no_folder")
    ]

    b.write_tree(tmp_path / "downloads", {"DONE/Scan/b.dcm": b"b"})
    pipeline.archive_pass()
    assert list(b.read_tree(tmp_path / "archives")) == ["DONE__seriesCount1.zip"]
    assert rows(pipeline.report(), "patient_id", "percentage_downloaded") == [
        ("DONE", 100),
        ("P", 50),
    ]


def test_raw_files_added_between_passes_are_stored_exactly_once(
    catalog, landing, tmp_path
):
    inbox_dir = b.write_tree(
        tmp_path / "inbox",
        {
            ".hidden": b.make_dicom_bytes(instance="a"),
            "growing": b.make_dicom_bytes(instance="c")[:140],
        },
    )
    input_streams = Feeds(
        landing("responses").stream, landing("status_events").stream, inbox_dir
    )
    pipeline = StreamingPipeline(b.make_site(tmp_path, catalog), input_streams)
    pipeline.transfer_pass()
    b.write_tree(
        inbox_dir,
        {
            "_sub/b.dcm": b.make_dicom_bytes(instance="b"),
            "growing": b.make_dicom_bytes(instance="c"),
        },
    )
    pipeline.transfer_pass()
    pipeline.transfer_pass()
    assert b.read_tree(tmp_path / "downloads") == {
        f"P/Scan/{name}.dcm": b.make_dicom_bytes(instance=name) for name in "abc"
    }
    written_df = catalog.spark.read.parquet(*pipeline.images.stored.current_folders())
    assert rows(written_df, "src") == [(".hidden",), ("_sub/b.dcm",), ("growing",)]


def test_stages_run_concurrently_and_fail_independently():
    barrier = threading.Barrier(2, timeout=10)
    stop_event = threading.Event()
    attempt_counter = count(1)

    def flaky_stage():
        if next(attempt_counter) == 1:
            raise ConnectionError
        stop_event.set()
        barrier.wait()

    def broken_stage():
        raise ConnectionError

    with pytest.raises(ExceptionGroup, match="gave up: broken$"):
        run_stages_concurrently(
            {"flaky": flaky_stage, "steady": barrier.wait, "broken": broken_stage},
            stop_event,
            restart_delays=(0, 0),
        )
    assert next(attempt_counter) == 3

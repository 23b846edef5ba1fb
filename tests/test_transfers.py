from collections import Counter
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from scanledger.operators import claims, link, status, worklist
from scanledger.plans import transfer
from scanledger.queries import downloads
from scanledger.sources.tables import Table
from tests import builders as b
from tests.builders import PAST_TIMESTAMP, LATER, NOW, rows


@pytest.fixture
def catalog(spark, tmp_path):
    return b.make_seeded_catalog(
        spark,
        tmp_path,
        patients=[b.patient("P")],
        studies=[b.study("st", "P")],
        series=[
            b.series(1, "st"),
            b.series(2, "st", download_status=""),
            b.series(3, "st", download_status="in_progress"),
            b.series(4, "st", download_status="complete", validation="failed"),
        ],
    )


@pytest.fixture
def run_transfer(spark, catalog, tmp_path):
    attempts_df = b.make_df(
        spark,
        "transfer_attempts",
        b.attempt(1, "s1", "finished"),
        b.attempt(2, "s2", "refused"),
    )
    inbox_df = b.make_df(
        spark,
        "inbox_files",
        b.make_received_record("a", b.make_dicom_bytes(pixels=b"newer!"), at=NOW),
        b.make_received_record("b", b.make_dicom_bytes()),
        b.make_received_record("done", b.make_dicom_bytes(uid="s4")),
        b.make_received_record("escape", b.make_dicom_bytes(description="../../out")),
        b.make_received_record("junk", b"junk"),
    )
    return lambda root: transfer.transfer_series(
        catalog, attempts_df, inbox_df, root, f"{tmp_path}/reports", NOW
    )


@pytest.mark.parametrize("since_requeue, expected", [(False, "complete"), (True, None)])
def test_prior_success_completes_requeued_series_unless_since_requeue(
    spark, catalog, tmp_path, since_requeue, expected
):
    def run(*attempts):
        inputs = (
            catalog,
            b.make_df(spark, "transfer_attempts", *attempts),
            b.make_df(spark, "inbox_files"),
        )
        transfer.transfer_series(
            *inputs,
            f"{tmp_path}/tree",
            f"{tmp_path}/reports",
            LATER,
            since_requeue=since_requeue,
        )
        return dict(rows(catalog.series.read(), "seriesinstanceuid", "download_status"))

    prior_attempts = [b.attempt(1, "s1", "finished"), b.attempt(2, "s4", "finished")]
    logs = b.make_df(spark, "transfer_attempts", *prior_attempts), b.make_df(
        spark, "responses"
    )
    transfer.requeue_series(catalog, *logs, f"{tmp_path}/requeued", NOW)
    assert run(*prior_attempts) == {
        "s1": "complete",
        "s2": "",
        "s3": None,
        "s4": expected,
    }
    assert (
        run(*prior_attempts, b.attempt(3, "s4", "finished", started_at=NOW))["s4"]
        == "complete"
    )


def test_transfer_stores_images_then_updates_statuses(
    spark, catalog, run_transfer, tmp_path
):
    run_transfer(f"{tmp_path}/tree")
    assert b.read_tree(tmp_path / "tree") == {
        "P/Scan/i1.dcm": b.make_dicom_bytes(pixels=b"newer!")
    }
    assert rows(catalog.series.read(), "series_id", "download_status", "date_modified")[
        :2
    ] == [
        (1, "complete", NOW),
        (2, "", PAST_TIMESTAMP),
    ]
    assert rows(
        Table(spark, f"{tmp_path}/reports/worklist").read(), "seriesinstanceuid"
    ) == [("s1",), ("s2",)]
    assert rows(
        Table(spark, f"{tmp_path}/reports/refused_files").read(), "src", "reason"
    ) == [
        ("done", "not_pending"),
        ("escape", "unsafe_path"),
        ("junk", "unreadable"),
    ]


def test_series_stays_pending_when_image_write_fails(catalog, run_transfer, tmp_path):
    (tmp_path / "a file").touch()
    with pytest.raises(Exception, match="a file"):
        run_transfer(f"{tmp_path}/a file/tree")
    assert not catalog.series.is_written()


def test_only_dropped_attempts_count_toward_retry_limit(spark):
    log = [
        ("dropped", "a"),
        ("dropped", "a"),
        ("refused", "b"),
        ("refused", "b"),
        ("dropped", "c"),
    ]
    attempts = [b.attempt(seq, uid, outcome) for seq, (outcome, uid) in enumerate(log)]
    outcomes_df = status.compute_transfer_outcomes(
        b.make_df(spark, "transfer_attempts", *attempts, attempts[-1]), max_retries=2
    )
    assert rows(outcomes_df, "seriesinstanceuid", "status", "exhausted") == [
        ("a", "in_progress", True),
        ("b", "pending", False),
        ("c", "in_progress", False),
    ]


def test_replaying_events_changes_only_date_modified(spark, catalog):
    events_df = b.make_df(
        spark,
        "status_events",
        b.event(1, "s1", "complete", NOW),
        b.event(2, "s1", "in_progress"),
    )
    original_rows = rows(catalog.series.read().drop("download_status", "date_modified"))
    for now in (NOW, LATER):
        transfer.set_download_status(catalog, events_df, now)
        assert rows(
            catalog.series.read(), "series_id", "download_status", "date_modified"
        )[0] == (1, "complete", now)
        assert (
            rows(catalog.series.read().drop("download_status", "date_modified"))
            == original_rows
        )


def test_requeue_returns_series_to_worklist_and_is_idempotent(spark, catalog, tmp_path):
    logs = b.make_df(spark, "transfer_attempts"), b.make_df(spark, "responses")
    assert (
        worklist.build_download_worklist(*catalog.read(), include_stalled=True).count()
        == 3
    )
    requeued_df = transfer.requeue_series(catalog, *logs, f"{tmp_path}/report", NOW)
    assert rows(requeued_df, "seriesinstanceuid", "reason") == [
        ("s3", "stalled"),
        ("s4", "failed"),
    ]
    assert worklist.build_download_worklist(*catalog.read()).count() == 4
    assert (
        rows(transfer.requeue_series(catalog, *logs, f"{tmp_path}/report", LATER)) == []
    )
    assert (
        rows(catalog.series.read(), "validation", "date_modified")
        == [(None, PAST_TIMESTAMP)] * 2 + [(None, NOW)] * 2
    )


def test_write_shards_partitions_worklist_by_shard(spark, sample_export, tmp_path):
    batch_df = worklist.get_next_download_batch(
        downloads.download_worklist(spark, sample_export), size=10, shards=4
    )
    transfer.write_shards(batch_df, str(tmp_path))
    row_counts = {
        folder.name: spark.read.parquet(str(folder)).count()
        for folder in Path(tmp_path).glob("*/shard=*")
    }
    assert row_counts == {"shard=0": 3, "shard=1": 3, "shard=2": 2, "shard=3": 2}


def get_shard_loads(assigned_df, num_shards):
    """Return the sorted total weights of the shards, asserting that no patient spans multiple shards."""
    assignments = rows(assigned_df, "patient_id", "shard", "weight")
    assert len({row[:2] for row in assignments}) == len({row[0] for row in assignments})
    loads = Counter()
    for _, shard, weight in assignments:
        loads[shard] += weight
    assert set(loads) <= set(range(num_shards))
    return sorted(loads[shard] for shard in range(num_shards))


@pytest.mark.usefixtures("many_partitions")
def test_sharding_isolates_skewed_patient_and_balances_remaining_shards(spark):
    backlog_df = spark.range(3000).selectExpr(
        "string(id) AS seriesinstanceuid",
        "if(id % 2 = 0, 'giant', string(id % 1001)) AS patient_id",
        "int(nullif(id % 7, 3)) AS numberofimages",
    )
    assigned_df = worklist.assign_balanced_shards(backlog_df, shards=4)
    *other_loads, max_load = get_shard_loads(assigned_df, 4)
    assert (
        max_load
        == assigned_df.filter("patient_id = 'giant'").agg(F.sum("weight")).first()[0]
    )
    assert other_loads[-1] - other_loads[0] <= 0.01 * sum(other_loads)
    assert rows(
        worklist.assign_balanced_shards(backlog_df.repartition(5), shards=4)
    ) == rows(assigned_df)


def test_shards_cover_entire_backlog(spark, sample_export):
    assigned_df = downloads.balanced_download_shards(spark, sample_export)
    pending_df = downloads.download_worklist(spark, sample_export)
    assert rows(assigned_df, "seriesinstanceuid", "patient_id") == rows(
        pending_df, "seriesinstanceuid", "patient_id"
    )
    loads = get_shard_loads(assigned_df, 3)
    assert loads[-1] - loads[0] <= 0.01 * sum(loads)
    assert rows(worklist.assign_balanced_shards(pending_df.limit(0))) == []


def test_request_rate_window_crosses_hour_boundary_and_excludes_lower_bound(spark):
    start_times = [
        NOW + timedelta(seconds=offset) for offset in (-50, -49.999999, 10, 10)
    ]
    log = [
        b.attempt(seq, "s1", "refused", started_at=start)
        for seq, start in enumerate(start_times)
    ]
    assert rows(
        link.compute_request_rate_peaks(
            b.make_df(spark, "transfer_attempts", *log, *log), ceiling=2
        )
    ) == [
        (NOW - timedelta(hours=1), 2, 2, start_times[1], False),
        (NOW, 2, 3, start_times[2], True),
    ]


def test_overlapping_claims_scale_linearly_on_skewed_series(spark):
    """A naive self-join would produce 20 billion pairs. One long attempt overlaps the first 1,000 others."""
    attempts_df = spark.range(200_000).selectExpr(
        "id AS seq",
        "'hot' AS seriesinstanceuid",
        "if(id = 0, 'slow', string(id % 2)) AS worker",
        "timestamp_ntz'2024-01-01' + make_dt_interval(0, 0, 0, id) AS started_at",
        "started_at + make_dt_interval(0, 0, 0, if(id = 0, 1000.5, 1)) AS ended_at",
        "'dropped' AS outcome",
    )
    expected = [(0, seq, 1.0) for seq in range(1, 1000)] + [(0, 1000, 0.5)]
    assert (
        rows(
            claims.find_overlapping_claims(attempts_df),
            "first_seq",
            "second_seq",
            "overlap_seconds",
        )
        == expected
    )


def test_overlapping_claims_exclude_same_worker_pairs(spark):
    attempts_df = spark.range(200_000).selectExpr(
        "id AS seq",
        "'hot' AS seriesinstanceuid",
        "if(id = 0, 'other', 'stuck') AS worker",
        "timestamp_ntz'2024-01-01' AS started_at",
        "timestamp_ntz'2024-01-01 00:00:05' AS ended_at",
        "'finished' AS outcome",
    )
    assert rows(
        claims.find_overlapping_claims(attempts_df)
        .groupBy("first_seq", "overlap_seconds")
        .count()
    ) == [(0, 5.0, 199_999)]

"""Tests for boundary conditions that neither the sample export nor the hostile export covers."""

import random
from datetime import timedelta
from itertools import combinations

from scanledger.operators import acquisitions, claims, integrity, placement, worklist
from tests import builders as b
from tests.builders import NOW, rows


def test_text_at_max_length_is_valid(spark):
    series = b.make_df(
        spark,
        "series",
        b.series(1, None, modality="é" * 16),
        b.series(2, None, modality="e" * 17),
    )
    violations = integrity.check_constraints(
        b.make_df(spark, "patients"), b.make_df(spark, "studies"), series
    )
    assert rows(violations, "record_key", "rule") == [("s2", "too_long")]


def test_series_with_attempt_exactly_one_day_old_is_not_stalled(spark):
    series = b.make_df(
        spark,
        "series",
        *[b.series(n, "st", download_status="in_progress") for n in (0, 1)],
    )
    attempt_rows = [
        b.attempt(
            n, f"s{n}", "dropped", started_at=NOW - timedelta(days=1, microseconds=n)
        )
        for n in (0, 1)
    ]
    attempts = b.make_df(spark, "transfer_attempts", *attempt_rows)
    responses = b.make_df(spark, "responses")
    assert rows(
        worklist.find_series_to_requeue(series, attempts, responses, NOW),
        "seriesinstanceuid",
    ) == [("s1",)]


def test_phantom_ids_exclude_other_allowlist_reasons(spark):
    entries = [
        {"patient_id": reason or "none", "reason": reason}
        for reason in ("phantom", "legacy id", None)
    ]
    assert rows(
        acquisitions.get_phantom_ids(b.make_df(spark, "cohort_allowlist", *entries))
    ) == [("phantom",)]


def test_description_variants_of_same_series_do_not_conflict(spark):
    tags = {"patient_id": "P", "seriesinstanceuid": "1.2"}
    files = [
        b.stored(f"{text}.dcm", seriesdescription=text, **tags)
        for text in ("Head CT", "Head_CT")
    ]
    assert (
        rows(
            placement.find_layout_folder_conflicts(
                b.make_df(spark, "stored_files", *files)
            )
        )
        == []
    )


def test_overlapping_claims_match_brute_force_with_adjacent_intervals(spark):
    rng = random.Random(3)
    starts = [rng.randrange(150) for _ in range(120)]
    intervals = [
        (seq, rng.choice("abc"), start, start + rng.randint(1, 40))
        for seq, start in enumerate(starts)
    ]
    attempt_rows = [
        b.attempt(seq, "s1", "dropped", worker=worker)
        | {
            "started_at": NOW + timedelta(seconds=start),
            "ended_at": NOW + timedelta(seconds=end),
        }
        for seq, worker, start, end in intervals
    ]
    expected = [
        (seq, other_seq)
        for (seq, worker, start, end), (
            other_seq,
            other_worker,
            other_start,
            other_end,
        ) in combinations(intervals, 2)
        if worker != other_worker and start < other_end and other_start < end
    ]
    assert (
        rows(
            claims.find_overlapping_claims(
                b.make_df(spark, "transfer_attempts", *attempt_rows)
            ),
            "first_seq",
            "second_seq",
        )
        == expected
    )

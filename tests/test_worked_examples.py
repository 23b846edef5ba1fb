"""Test reports against hand-computed results on small synthetic datasets covering ties, nulls and boundary values."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from scanledger.queries import (
    archiving,
    catalog,
    downloads,
    images,
    ingest,
    research,
    slices,
)
from tests import builders as b
from tests.builders import PAST_TIMESTAMP, LATER, NOW, rows

PHANTOM = [{"patient_id": "PH", "reason": "phantom"}] * 2
STATUS_FAILURE = 0xA700


@pytest.fixture
def answer(spark, tmp_path):
    return lambda query, **tables: rows(
        query(spark, b.write_export(tmp_path, **tables))
    )


def day(day_of_month, hour=0, minute=0, second=0):
    return datetime(2024, 1, day_of_month, hour, minute, second)


def test_archive_audit(answer):
    def make_archive(name, modified_at=NOW, incomplete=False):
        return {
            "file_name": name.replace("#", "__seriesCount"),
            "modified_at": modified_at,
            "incomplete": incomplete,
        }

    archives = [
        make_archive("A#9.zip", PAST_TIMESTAMP),
        make_archive("A#10.zip"),
        make_archive("A#11.zip", incomplete=True),
    ]
    other_archives = [
        make_archive(name) for name in ("B#01.zip", "X#1.zip", "A#1.ZIP", "#1.zip")
    ]
    files = [
        b.stored("A/same", modified_at=NOW),
        *[b.stored(p, modified_at=LATER) for p in ("A/d/", "AB/x", "B/d/x")],
    ]
    patients = [b.patient("A"), b.patient("B")]
    assert answer(
        archiving.archive_audit,
        archive_files=archives + other_archives,
        patients=patients,
        stored_files=files,
    ) == [
        ("A__seriesCount1.ZIP", None, None, "bad_name", None),
        ("A__seriesCount10.zip", "A", 10, "current", 0),
        ("A__seriesCount11.zip", "A", 11, "incomplete", 0),
        ("A__seriesCount9.zip", "A", 9, "superseded", 1),
        ("B__seriesCount01.zip", "B", 1, "stale", 1),
        ("X__seriesCount1.zip", "X", 1, "unknown_patient", 0),
        ("__seriesCount1.zip", None, None, "bad_name", None),
    ]


def test_backlog_by_day(answer):
    series = [
        b.series(1, "st", date_created=day(1, 23, 59, 59), numberofimages=10),
        b.series(2, "st", date_created=day(2), numberofimages=5),
        b.series(3, "st", date_created=day(2), download_status="complete"),
    ]
    completions = [("s1", day(9)), ("s1", day(4)), ("s2", day(1)), ("unknown", day(20))]
    events = [
        b.event(seq, uid, "complete", ts) for seq, (uid, ts) in enumerate(completions)
    ]
    events.append(b.event(9, "s3", "in_progress"))
    assert answer(downloads.backlog_by_day, series=series, status_events=events) == [
        (date(2024, 1, 1), 1, 0, 1, 10),
        (date(2024, 1, 2), 2, 1, 2, 10),
        (date(2024, 1, 3), 0, 0, 2, 10),
        (date(2024, 1, 4), 0, 1, 1, 0),
    ]


def test_catalog_change_preview(answer):
    responses = [
        b.response(2, "PATIENT", PatientID="A", PatientSex=""),
        b.response(1, "PATIENT", PatientID="A", PatientName="Ann"),
        b.response(3, "PATIENT", PatientID="B"),
        b.response(4, "PATIENT", status=0, PatientID="B", PatientName="not a match"),
        b.response(5, "STUDY", "B", StudyInstanceUID="st", StudyID="007"),
        b.response(
            6,
            "SERIES",
            "st",
            SeriesInstanceUID="s1",
            SeriesNumber=" +4",
            **{"00180050": "5e-1"},
        ),
    ]
    tables = {
        "patients": [b.patient("A", patient_name="Ann"), b.patient("B")],
        "studies": [b.study("st", "A", studyid="7")],
        "series": [b.series(1, "st", seriesnumber=4, slice_thickness=0.5)],
    }
    assert answer(
        catalog.catalog_change_preview, responses=responses * 2, **tables
    ) == [
        ("PATIENT", "A", 2, "patient_name,patient_sex", 1),
        ("STUDY", "st", 5, "patient_id,studyid", 0),
    ]


def test_catalog_column_profile(answer):
    names = ["b", "b", "B ", "B ", "", "", "", None, "🙂🙂🙂"]
    patients = [b.patient(str(i), patient_name=name) for i, name in enumerate(names)]
    profile = {
        row[:2]: row[2:]
        for row in answer(catalog.catalog_column_profile, patients=patients)
    }
    assert profile["patients", "patient_name"] == (9, 1, 3, 2, 4, 3, "B ", 2)
    assert profile["patients", "patient_sex"] == (9, 9, 0, 0, 0, None, None, 0)
    assert profile["studies", "studyid"] == (0, 0, 0, 0, 0, None, None, 0)


def test_cohort_screening(answer):
    patient_ids = [
        "4999-A",
        "5000-A",
        "0001-",
        "00001-A",
        "12a4-A",
        " -12-A",
        "PH",
        "",
        "4999-A",
    ]
    responses = [
        b.response(seq, "PATIENT", PatientID=patient_id)
        | {"received_at": day(20 - seq)}
        for seq, patient_id in enumerate(patient_ids)
    ]
    patients = [b.patient("5000-A"), b.patient("0002-B")]
    assert answer(
        ingest.cohort_screening,
        responses=responses * 2,
        patients=patients,
        cohort_allowlist=PHANTOM,
    ) == [
        (" -12-A", "pattern", True, False, 1, day(15)),
        ("00001-A", "no_dash", False, False, 1, day(17)),
        ("0001-", "too_short", False, False, 1, day(18)),
        ("0002-B", "pattern", True, True, 0, None),
        ("12a4-A", "not_a_number", False, False, 1, day(16)),
        ("4999-A", "pattern", True, False, 2, day(12)),
        ("5000-A", "over_limit", False, True, 1, day(19)),
        ("PH", "allow_list", True, False, 1, day(14)),
    ]


def test_failures_by_hour(answer):
    attempts = [
        b.attempt(
            1,
            "s",
            "finished",
            started_at=day(1, 2, 59, 58),
            ended_at=day(1, 3, 0, 2),
            images_received=10,
        ),
        b.attempt(2, "s", "finished", started_at=day(2, 3), ended_at=day(2, 3, 0, 1)),
        b.attempt(
            3,
            "s",
            "finished",
            started_at=day(1, 3),
            ended_at=day(1, 1),
            images_received=99,
        ),
        b.attempt(4, "s", "dropped", started_at=day(1, 3)),
        b.attempt(5, "s", "refused", started_at=day(1, 4)),
        b.attempt(
            6,
            "s",
            "finished",
            started_at=day(1, 4),
            ended_at=day(1, 4),
            images_received=1,
        ),
    ]
    assert answer(downloads.failures_by_hour, transfer_attempts=attempts * 2) == [
        ("w1", 3, 4, 0, 1, 3, 0.25, 2.0),
        ("w1", 4, 2, 1, 0, 1, 0.5, None),
    ]


def test_file_catalog_audit(answer):
    def make_image(path, uid, patient_id="P", **columns):
        return b.stored(path, seriesinstanceuid=uid, patient_id=patient_id, **columns)

    series = [
        b.series(1, "st", download_status="complete"),
        b.series(2, "st", seriesdescription=""),
        b.series(3, None),
    ]
    files = [
        *[make_image(f"{i}.dcm", uid) for i, uid in enumerate(["", "s9", "s3"])],
        make_image("3.DCM", "s1", error="cut"),
        make_image("4.dcm", "s1", None),
        make_image("P/5.dcm", "s2"),
        make_image("P/Unknown_Series/fine.dcm", "s1"),
        make_image("P/Unknown_Series/deeper/6.dcm", "s1"),
        make_image("notes.txt", None),
    ]
    assert answer(
        images.file_catalog_audit,
        stored_files=files,
        series=series,
        studies=[b.study("st", "P")],
    ) == [
        ("0.dcm", "no_series_uid", "", None),
        ("1.dcm", "unknown_series", "s9", None),
        ("2.dcm", "no_owner", "s3", None),
        ("3.DCM", "unreadable", "s1", "P"),
        ("4.dcm", "wrong_patient", "s1", "P"),
        ("P/5.dcm", "not_complete", "s2", "P"),
        ("P/Unknown_Series/deeper/6.dcm", "wrong_folder", "s1", "P"),
    ]


def test_follow_up_intervals(answer):
    visits = [
        ("c", "P", day(1, 23)),
        ("b", "P", day(2, 1)),
        ("a", "P", day(2, 1)),
        ("d", "P", None),
    ]
    studies = [
        b.study(uid, patient_id, study_datetime=ts)
        for uid, patient_id, ts in [*visits, ("e", "PH", NOW), ("f", "X", NOW)]
    ]
    series = [
        *[b.series(i, uid, download_status="complete") for i, uid in enumerate("ca")],
        b.series(2, "a"),
    ]
    tables = {
        "patients": [b.patient("P"), b.patient("PH")],
        "studies": studies,
        "series": series,
    }
    assert answer(research.follow_up_intervals, cohort_allowlist=PHANTOM, **tables) == [
        ("a", "P", day(2, 1), 2, 1, 1, 2, False),
        ("b", "P", day(2, 1), 3, 0, 1, 0, False),
        ("c", "P", day(1, 23), 1, None, 0, 1, True),
    ]


def test_hidden_shortfalls(answer):
    image_counts = {1: 3, 2: 4, 3: 5, 4: 1, 5: None}
    common_fields = {
        "download_status": "complete",
        "seriesdescription": "Scan",
        "validation": "complete",
    }
    series = [
        b.series(series_id, "st", numberofimages=count, **common_fields)
        for series_id, count in image_counts.items()
    ]
    files = [
        b.stored("P/Scan/a.dcm", seriesinstanceuid="s1", number_of_frames=3),
        *[
            b.stored(f"P/Scan/{name}", seriesinstanceuid="s2")
            for name in ("b.dcm", "c.DCM", "deeper/d.dcm")
        ],
        b.stored("P/Scan/e.dcm", seriesinstanceuid="s4", error="cut"),
    ]
    assert answer(
        slices.hidden_shortfalls,
        series=series,
        studies=[b.study("st", "P")],
        stored_files=files,
    ) == [
        ("s2", "P/Scan", 4, 1, 4, "complete"),
        ("s4", "P/Scan", 1, 0, 4, "complete"),
    ]


def test_latest_phantom_scan(answer):
    scans = [
        *[(series_id, "ph", "X", day(2, 23), "CT") for series_id in (10, 9)],
        (3, "ph", "X", day(3), "MR"),
        (4, "st", "X", day(2, 23) - timedelta.resolution, "CT"),
        (5, "st", "X", day(2, 23), "CT"),
        (6, "st", "X", day(3, 1), "CT"),
        (7, "st", "x", day(9), "CT"),
        (8, "st", "", day(9), "CT"),
    ]
    series = [
        b.series(
            series_id,
            uid,
            institutionname=institution,
            series_datetime=ts,
            modality=modality,
        )
        for series_id, uid, institution, ts, modality in scans
    ]
    studies = [b.study("st", "P"), b.study("ph", "PH")]
    assert answer(
        research.latest_phantom_scan,
        series=series,
        studies=studies,
        cohort_allowlist=PHANTOM,
    ) == [
        ("s4", "P", None, None, None),
        ("s5", "P", "s9", day(2, 23), 0),
        ("s6", "P", "s9", day(2, 23), 1),
        ("s7", "P", None, None, None),
    ]


def test_link_outages(answer):
    outcomes_by_time = {
        day(1, 23, 59, 59): ["refused"] * 4 + ["finished"],
        day(2): ["dropped"],
        day(2, 0, 2): ["dropped"] * 2,
        day(3): ["refused"] * 3 + ["finished"],
        day(4): ["refused"] * 3,
    }
    attempt_specs = [
        (ts, f"s{i}", outcome)
        for ts, outcomes in outcomes_by_time.items()
        for i, outcome in enumerate(outcomes)
    ]
    attempts = [
        b.attempt(seq, uid, outcome, started_at=ts, worker=f"w{ts.day}")
        for seq, (ts, uid, outcome) in enumerate(attempt_specs)
    ]
    assert answer(downloads.link_outages, transfer_attempts=attempts * 2) == [
        (day(1, 23, 59), day(2, 0, 1), 2, 5, 4, 2),
        (day(4), day(4, 0, 1), 1, 3, 3, 1),
    ]


def test_patient_dose_totals(answer):
    comments = zip(
        "aabcd",
        ["DLP=n/a\nTotalDLP=10.5 DLP=99", "DLP=9", "DLP=2.x", "dlp=5", "DLP= 5"],
    )
    series = [
        b.series(i, uid, comments_on_radiation_dose=text)
        for i, (uid, text) in enumerate(comments)
    ]
    studies = [b.study(uid, patient_id) for uid, patient_id in zip("abcde", "PPPQX")]
    assert answer(
        research.patient_dose_totals,
        patients=map(b.patient, "PQR"),
        studies=studies,
        series=series,
    ) == [
        ("P", 3, 2, 12.5, 10.5),
        ("Q", 1, 0, None, None),
    ]


def test_progress_rollup(answer):
    series = [
        b.series(
            1,
            "st",
            modality="CT",
            download_status="complete",
            validation="failed",
            numberofimages=100,
        ),
        b.series(
            2,
            "st",
            modality="CT",
            institutionname="",
            download_status="",
            numberofimages=7,
        ),
        b.series(3, "st", download_status="in_progress"),
    ]
    grand_totals = (3, 1, 1, 1, 1, 7, Decimal("33.33"))
    ct_totals = (2, 1, 0, 1, 1, 7, 50)
    no_modality_totals = (1, 0, 1, 0, 0, 0, 0)
    assert answer(downloads.progress_rollup, series=series) == [
        ("all", None, None, *grand_totals),
        ("institution", "(none)", None, *grand_totals),
        ("modality", None, "(none)", *no_modality_totals),
        ("modality", None, "CT", *ct_totals),
        ("pair", "(none)", "(none)", *no_modality_totals),
        ("pair", "(none)", "CT", *ct_totals),
    ]


def test_rejected_responses(answer):
    responses = [
        b.response(1, "SERIES", "new", SeriesInstanceUID="s1"),
        b.response(2, "STUDY", "0001-A", StudyInstanceUID="new", StudyID="1"),
        b.response(3, "PATIENT", PatientID="0001-A"),
        b.response(4, "PATIENT", PatientID="5000-A"),
        b.response(5, "STUDY", "5000-A", StudyInstanceUID="orphan", StudyID="1"),
        b.response(6, "SERIES", "orphan", SeriesInstanceUID="s2"),
        b.response(7, "STUDY", None, StudyInstanceUID="unnumbered", StudyID=""),
        b.response(8, "SERIES", "nowhere", SeriesInstanceUID=""),
        b.response(9, "SERIES", "nowhere", status=STATUS_FAILURE),
    ]
    assert answer(catalog.rejected_responses, responses=responses * 2) == [
        (4, "PATIENT", None, "5000-A", "outside_cohort"),
        (5, "STUDY", "5000-A", "orphan", "unknown_patient"),
        (6, "SERIES", "orphan", "s2", "unknown_study"),
        (7, "STUDY", None, "unnumbered", "missing_study_id"),
        (8, "SERIES", "nowhere", "", "missing_key"),
    ]


def test_series_history(answer):
    responses = [
        b.response(
            seq,
            "SERIES",
            "st",
            SeriesInstanceUID="s1",
            NumberOfSeriesRelatedInstances=count,
        )
        | {"received_at": day(seq)}
        for seq, count in enumerate(["3", " +3", "many", "", "3"], 1)
    ]
    assert answer(catalog.series_history, responses=responses[::-1] * 2) == [
        ("s1", 1, None, 3, 1, day(1), day(3), False, 2),
        ("s1", 2, None, None, 3, day(3), day(5), False, 2),
        ("s1", 3, None, 3, 5, day(5), None, True, 1),
    ]


def test_status_drift(answer):
    statuses = {1: "", 2: "complete", 3: "complete", 4: "in_progress"}
    series = [
        b.series(series_id, "st", download_status=status)
        for series_id, status in statuses.items()
    ]
    events = [
        b.event(1, "s2", "complete"),
        b.event(2, "s2", "in_progress"),
        b.event(3, "s3", "complete", NOW),
        b.event(4, "s3", "in_progress"),
        b.event(5, "s5", "complete"),
    ]
    outcomes = [
        ("s1", "refused"),
        ("s2", "finished"),
        ("s2", "dropped"),
        ("s3", "dropped"),
    ]
    attempts = [b.attempt(seq, *outcome) for seq, outcome in enumerate(outcomes)]
    assert answer(
        downloads.status_drift,
        series=series,
        status_events=events,
        transfer_attempts=attempts,
    ) == [
        ("s2", "complete", "in_progress", "complete", "events"),
        ("s3", "complete", "complete", "in_progress", "attempts"),
        ("s4", "in_progress", "pending", "pending", "catalog"),
        ("s5", "unknown", "complete", "pending", "all"),
    ]


def test_storage_rollup(answer):
    files = [
        *[
            b.stored(folder, length=4096, modified_at=LATER)
            for folder in ("A/", "A/B/", "Empty/")
        ],
        b.stored("A/one.dcm", length=1, number_of_frames=3),
        b.stored("A/two.DCM", length=2),
        b.stored("A/B/cut.dcm", length=4, error="cut", modified_at=NOW),
        b.stored("AB.dcm", length=8),
    ]
    assert answer(images.storage_rollup, stored_files=files) == [
        ("", 0, 4, 15, NOW, 1),
        ("A", 1, 3, 7, NOW, 3),
        ("A/B", 2, 1, 4, NOW, 0),
        ("Empty", 1, 0, 0, None, 0),
    ]


def test_study_id_collisions(answer):
    catalog_keys = [("P", "1.9", "7"), (None, "1.10", "7"), ("P", "x", "007")]
    studies = [
        b.study(uid, patient_id, studyid=study_id)
        for patient_id, uid, study_id in catalog_keys
    ]
    response_keys = [
        ("Q", "1.9", "7"),
        ("P", "x", "007"),
        ("", "a", "NA"),
        ("", "b", "NA"),
        ("P", "c", ""),
        ("P", "d", ""),
    ]
    responses = [
        b.response(seq, "STUDY", patient_id, StudyInstanceUID=uid, StudyID=study_id)
        for seq, (patient_id, uid, study_id) in enumerate(response_keys)
    ]
    series = [b.series(i, None, studyid="7") for i in range(3)]
    assert answer(
        catalog.study_id_collisions,
        studies=studies,
        responses=responses * 2,
        series=series,
    ) == [
        ("7", 2, 2, 2, 3, "1.10"),
        ("NA", 2, 0, 0, 0, "a"),
    ]


def test_study_key_mismatches(answer):
    shared_id_studies = zip("abcd", ["P", "Q", "Q", None])
    studies = [
        b.study("own", "P"),
        *[
            b.study(uid, patient_id, studyid="7")
            for uid, patient_id in shared_id_studies
        ],
    ]
    join_keys = [
        ("own", "own"),
        (None, None),
        ("gone", "7"),
        ("own", "007"),
        ("own", "7"),
        ("d", "7"),
    ]
    series = [
        b.series(i, uid, studyid=study_id)
        for i, (uid, study_id) in enumerate(join_keys)
    ]
    assert answer(catalog.study_key_mismatches, studies=studies, series=series) == [
        ("s1", "no_study", 0, None, 0),
        ("s2", "uid_unmatched", 4, None, 2),
        ("s3", "id_unmatched", 0, "P", 0),
        ("s4", "different_study", 4, "P", 1),
        ("s5", "shared_id", 4, None, 2),
    ]


def test_unanswered_requests(answer):
    response_specs = [
        ("A", 1, STATUS_FAILURE),
        ("A", 2, STATUS_FAILURE),
        ("A", 2, 0),
        ("B", 1, 0),
        ("B", 2, b.STATUS_MATCH),
        ("B", 2, STATUS_FAILURE),
    ]
    response_specs += [
        ("C", 1, b.STATUS_MATCH),
        ("C", 1, b.STATUS_MATCH + 1),
        ("st", 1, 0),
    ]
    responses = [
        b.response(seq, "STUDY", key, status, run_id)
        for seq, (key, run_id, status) in enumerate(response_specs)
    ]
    tables = {"patients": map(b.patient, "ABC"), "studies": [b.study("st", "A")]}
    assert answer(catalog.unanswered_requests, responses=responses * 2, **tables) == [
        ("SERIES", "st", "no_response", None, 0, None),
        ("STUDY", "B", "failed", 2, 1, 1),
        ("STUDY", "C", "cut_short", 1, 2, None),
    ]


def test_vanished_records(answer):
    responses = [
        b.response(1, "STUDY", "P", StudyInstanceUID="kept", run_id=2),
        b.response(2, "STUDY", "P", status=0, run_id=2),
        b.response(3, "STUDY", "P", status=STATUS_FAILURE, run_id=3),
        b.response(4, "STUDY", "Q", StudyInstanceUID="moved", run_id=4),
        b.response(5, "SERIES", "kept", status=0, SeriesInstanceUID="s1"),
    ]
    studies = [
        b.study("kept", "P"),
        b.study("moved", "P"),
        b.study("unasked", "Q"),
        b.study("orphan", None),
    ]
    assert answer(
        catalog.vanished_records,
        responses=responses * 2,
        studies=studies,
        series=[b.series(1, "kept")],
    ) == [
        ("SERIES", "s1", "kept", 1, None),
        ("STUDY", "moved", "P", 2, 4),
    ]

import csv
from pathlib import Path

import pytest

from scanledger.operators import validation
from scanledger.plans.validate import validate_by_series, validate_slices
from scanledger.sources.downloads import DownloadTree
from tests import builders as b
from tests.builders import PAST_TIMESTAMP, LATER, NOW, rows


def make_downloaded_series(series_id, description, image_count):
    return b.series(
        series_id,
        "st",
        seriesdescription=description,
        numberofimages=image_count,
        download_status="complete",
    )


@pytest.fixture
def catalog(spark, tmp_path):
    series = [
        make_downloaded_series(1, "frames", 3),
        make_downloaded_series(2, "short", 3),
        make_downloaded_series(3, "empty", 3),
        make_downloaded_series(4, "absent", 3),
        make_downloaded_series(5, "uncounted", None),
        make_downloaded_series(6, None, 3),
        b.series(7, "st", seriesdescription="frames", numberofimages=9),
    ]
    return b.make_seeded_catalog(
        spark,
        tmp_path,
        patients=[b.patient("P")],
        studies=[b.study("st", "P")],
        series=series,
    )


@pytest.fixture
def index(spark):
    return b.make_df(
        spark,
        "stored_files",
        *[b.stored(f"P/{name}/") for name in ("frames", "short", "empty", "uncounted")],
        b.stored("P/frames/1.dcm", number_of_frames=3, seriesinstanceuid="s7"),
        b.stored("P/short/1.dcm", seriesinstanceuid="s2"),
        b.stored("P/short/2.DCM", seriesinstanceuid="s2"),
        b.stored("P/short/3.dcm", error="cut"),
        b.stored("P/short/deeper/4.dcm", seriesinstanceuid="s2"),
    )


def report(report_dir):
    files = max(Path(report_dir).iterdir()).glob("part-*.csv")
    return sorted(
        tuple(row.values())
        for file in files
        for row in csv.DictReader(file.read_text().splitlines())
    )


def test_folder_validation_updates_all_series_sharing_folder_and_is_idempotent(
    catalog, index, tmp_path
):
    for now in (NOW, LATER):
        validate_slices(catalog, DownloadTree(index=index), f"{tmp_path}/reports", now)
        assert rows(
            catalog.series.read(), "series_id", "validation", "date_modified"
        ) == [
            (1, "complete", NOW),
            (2, "failed", NOW),
            (3, "failed", NOW),
            (4, "failed", NOW),
            (5, None, PAST_TIMESTAMP),
            (6, None, PAST_TIMESTAMP),
            (7, "complete", NOW),
        ]
        assert report(tmp_path / "reports/missing_slices") == [
            ("P", "empty", "3", "0"),
            ("P", "short", "3", "1"),
        ]
        assert [row[-1] for row in report(tmp_path / "reports/without_verdict")] == [
            "no_description",
            "no_count",
        ]


def test_filesystem_validation_matches_index_validation(catalog, tmp_path):
    files = {
        "frames/1.dcm": b.make_dicom_bytes(frames="3"),
        "short/1.dcm": b.make_dicom_bytes(),
        "short/2.DCM": b.make_dicom_bytes(),
        "short/3.dcm": b"",
    }
    b.write_tree(
        tmp_path / "tree/P",
        files
        | {
            "empty/deeper/4.dcm": b.make_dicom_bytes(),
            "uncounted/5.dcm": b.make_dicom_bytes(),
        },
    )
    validated_df = validate_slices(
        catalog, DownloadTree(f"{tmp_path}/tree"), f"{tmp_path}/reports", NOW
    )
    expected_statuses = [
        "complete",
        "failed",
        "failed",
        "failed",
        None,
        None,
        "complete",
    ]
    assert rows(validated_df, "series_id", "validation") == list(
        enumerate(expected_statuses, 1)
    )
    assert report(tmp_path / "reports/missing_slices") == [
        ("P", "empty", "3", "0"),
        ("P", "short", "3", "1"),
    ]


def test_validate_by_series_matches_files_on_header_uid(catalog, index, tmp_path):
    validate_by_series(catalog, index, f"{tmp_path}/verdicts", NOW)
    results = rows(catalog.series.read(), "series_id", "validation", "date_modified")
    assert results[:2] == [(1, "failed", NOW), (2, "complete", NOW)]
    assert (results[4], results[6]) == (
        (5, None, PAST_TIMESTAMP),
        (7, None, PAST_TIMESTAMP),
    )


def test_missing_ranges_handle_large_expected_count_without_enumeration(spark):
    image_count = 2**31 - 1
    series_df = b.make_df(spark, "series", make_downloaded_series(1, "x", image_count))
    images = [
        b.stored(f"{n}.dcm", seriesinstanceuid="s1", instance_number=n)
        for n in (-1, 2, 3, 9, 64, 65, image_count - 1)
    ]
    assert rows(
        validation.find_missing_instance_ranges(
            series_df, b.make_df(spark, "stored_files", *images)
        )
    ) == [
        ("s1", 1, 1, 1),
        ("s1", 4, 8, 5),
        ("s1", 10, 63, 54),
        ("s1", 66, image_count - 2, image_count - 67),
        ("s1", image_count, image_count, 1),
    ]


@pytest.mark.parametrize("last", [63, 64, 65, 128])
def test_out_of_range_instance_does_not_mask_missing_instance(spark, last):
    series_df = b.make_df(
        spark,
        "series",
        make_downloaded_series(1, "whole", last),
        make_downloaded_series(2, "shifted", last),
    )
    images = [
        b.stored(f"{uid}/{n}.dcm", seriesinstanceuid=uid, instance_number=n + offset)
        for offset, uid in enumerate(["s1", "s2"], 1)
        for n in range(last)
    ]
    assert rows(
        validation.find_missing_instance_ranges(
            series_df, b.make_df(spark, "stored_files", *images)
        )
    ) == [
        ("s2", 1, 1, 1),
    ]

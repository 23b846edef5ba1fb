import csv
from pathlib import Path

import pytest

from scanledger.operators.integrity import check_constraints
from scanledger.operators.progress import compute_download_progress
from scanledger.plans.publish import (
    publish_inventory,
    list_snapshots,
    write_spreadsheet,
)
from scanledger.plans.upkeep import cascade_delete
from scanledger.sources.catalog import Catalog, register_views
from scanledger.sources.tables import Table
from tests import builders as b
from tests.builders import LATER, NOW, rows


@pytest.fixture
def catalog(spark, tmp_path):
    return b.make_seeded_catalog(
        spark,
        tmp_path,
        patients=[b.patient("A"), b.patient("B"), b.patient("C")],
        studies=[
            b.study("a1", "A"),
            b.study("a2", "A", studyid="shared"),
            b.study("b1", "B", studyid="shared"),
        ],
        series=[
            b.series(1, "a1"),
            b.series(2, "a2", studyid="shared", download_status="complete"),
            b.series(3, "b1", studyid="shared", download_status="complete"),
        ],
    )


def test_registered_views_are_queryable_with_sql(spark, catalog):
    register_views(*catalog.read())
    assert rows(
        spark.sql("SELECT patient_id, total_series FROM series_download_status")
    ) == [("A", 3), ("B", 2)]
    assert rows(spark.sql("SELECT * FROM patients_with_complete_downloads")) == [
        ("B", 2)
    ]
    with pytest.raises(ValueError, match="series_download_status"):
        catalog.scan("misspelt")


def test_joining_on_study_uid_avoids_cross_patient_matches(catalog):
    progress = compute_download_progress(*catalog.read(), study_key="studyinstanceuid")
    assert rows(progress, "patient_id", "total_series") == [("A", 2), ("B", 1)]


def test_duplicate_and_null_keys_violate_constraints(spark):
    patients = b.make_df(
        spark, "patients", b.patient("A"), b.patient("A"), b.patient(None)
    )
    studies = b.make_df(
        spark,
        "studies",
        b.study("u", "A", studyid="1"),
        b.study("u", None, studyid="2"),
    )
    series = b.make_df(
        spark,
        "series",
        b.series(1, None),
        b.series(1, None, seriesinstanceuid=None),
        b.series(None, None),
    )
    assert rows(
        check_constraints(patients, studies, series).distinct().drop("waiting")
    ) == [
        ("patients", None, "null_key", "patient_id"),
        ("patients", "A", "duplicate_key", "patient_id"),
        ("series", None, "duplicate_key", "series_id"),
        ("series", None, "null_key", "seriesinstanceuid"),
        ("series", "s1", "duplicate_key", "series_id"),
        ("series", "sNone", "null_key", "series_id"),
        ("studies", "u", "duplicate_key", "studyinstanceuid"),
    ]


def test_interrupted_cascade_delete_leaves_no_orphans_and_completes_on_retry(
    spark, catalog, tmp_path, monkeypatch
):
    requests = b.make_df(
        spark, "delete_requests", {"level": "PATIENT", "target_key": "A"}
    )
    original_replace = Table.replace

    def fail_on_studies(table, *args):
        if table is catalog.studies:
            raise InterruptedError
        return original_replace(table, *args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "replace", fail_on_studies)
        cascade_delete(catalog, requests, f"{tmp_path}/report")
    assert rows(check_constraints(*catalog.read()).filter("rule = 'orphan'")) == []

    cascade_delete(catalog, requests, f"{tmp_path}/report")
    rerun_report = cascade_delete(catalog, requests, f"{tmp_path}/report")
    assert rows(rerun_report, "record_key", "fate") == [
        (key, "kept") for key in ("B", "C", "b1", "s3")
    ]
    assert rows(catalog.series.read(), "date_modified") == [(b.PAST_TIMESTAMP,)]


@pytest.mark.usefixtures("many_partitions")
def test_spreadsheet_is_written_as_single_sorted_file(catalog, tmp_path):
    write_spreadsheet(catalog, f"{tmp_path}/sheet", limit=4)
    (file,) = Path(tmp_path, "sheet").glob("*/part-*.csv")
    reader = csv.DictReader(file.read_text().splitlines())
    keys = [
        (row["Studies__studyinstanceuid"], row["Series__series_id"]) for row in reader
    ]
    assert keys == [("a1", "1"), ("a2", "2"), ("a2", "3"), ("b1", "2")]


def test_snapshot_files_respect_row_limit(spark, catalog, tmp_path):
    publish_inventory(catalog, f"{tmp_path}/out", NOW, rows_per_file=4)
    (snapshot,) = list_snapshots(spark, f"{tmp_path}/out")
    assert Path(snapshot).name == "dicom_inventory_2024-07-01_00-00-00.csv"
    row_counts = [
        len(list(csv.DictReader(file.read_text().splitlines())))
        for file in Path(snapshot).glob("part-*.csv")
    ]
    assert sum(row_counts) == 6 and max(row_counts) <= 4


def test_publish_preserves_unrelated_files_and_skips_empty_catalog(
    spark, catalog, tmp_path
):
    folder = b.write_tree(tmp_path / "out", {"notes.txt": b"keep"})
    for now in (b.PAST_TIMESTAMP, NOW, NOW):
        publish_inventory(catalog, folder, now)
    files_before = b.read_tree(folder)
    assert (
        rows(publish_inventory(Catalog(spark, f"{tmp_path}/empty"), folder, LATER))
        == []
    )
    assert b.read_tree(folder) == files_before and files_before["notes.txt"] == b"keep"
    assert [Path(path).name[16:26] for path in list_snapshots(spark, folder)] == [
        "2024-01-01",
        "2024-07-01",
    ]

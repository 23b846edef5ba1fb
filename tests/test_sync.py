import csv
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from scanledger.operators.cohort import Cohort, filter_to_cohort
from scanledger.operators.merge import assign_series_ids
from scanledger.operators.records import Tag, series_records
from scanledger.plans import sync
from scanledger.queries import ingest
from scanledger.queries.sql import build_statement
from scanledger.schemas import STAGED_STUDIES
from scanledger.sources.catalog import Catalog
from scanledger.sources.csv_files import scan_studies_csv, write_studies_csv
from tests import builders as b
from tests.builders import PAST_TIMESTAMP, LATER, NOW, rows


@pytest.fixture
def catalog(spark, tmp_path):
    status_fields = {"download_status": "complete", "validation": "failed"}
    return b.make_seeded_catalog(
        spark,
        tmp_path,
        patients=[b.patient("0001-A", patient_name="OLD"), b.patient("outsider")],
        studies=[b.study("st1", "0001-A", studyid="1")],
        series=[
            b.series(
                40, "st1", studyid="1", numberofimages=3, kvp=80.0, **status_fields
            )
        ],
    )


@pytest.fixture
def responses(spark):
    return b.make_df(
        spark,
        "responses",
        b.response(1, "SERIES", "st2", SeriesInstanceUID="new"),
        b.response(2, "STUDY", "0002-B", StudyInstanceUID="st2", StudyID="007"),
        b.response(3, "PATIENT", PatientID="0002-B", PatientName="FIRST"),
        b.response(4, "PATIENT", PatientID="0002-B", PatientName="SECOND"),
        b.response(5, "PATIENT", PatientID="0001-A"),
        b.response(6, "STUDY", "0001-A", StudyInstanceUID="st1", StudyID="renumbered"),
        b.response(
            7,
            "SERIES",
            "st1",
            SeriesInstanceUID="s40",
            NumberOfSeriesRelatedInstances="5",
            Private="ON",
        ),
    )


def test_filter_to_cohort(spark):
    included_ids = ["-123-A", "0042-A", "4999-XY", "LISTED"]
    excluded_ids = ["5000-XY", "0042-", "00042-A", "ABCD-12", "", None]
    patients_df = b.make_df(
        spark, "patients", *map(b.patient, included_ids + excluded_ids)
    )
    allowlist_df = b.make_df(
        spark, "cohort_allowlist", {"patient_id": "LISTED"}, {"patient_id": "LISTED"}
    )
    assert rows(filter_to_cohort(patients_df, Cohort(allowlist_df)), "patient_id") == [
        (key,) for key in included_ids
    ]
    assert rows(filter_to_cohort(patients_df, Cohort(limit=42)), "patient_id") == [
        ("-123-A",)
    ]


def test_sync_overwrites_metadata_and_preserves_status(
    spark, catalog, responses, tmp_path
):
    sync.sync_catalog(catalog, responses, Cohort(), f"{tmp_path}/dump", NOW)
    patients_df, studies_df, series_df = catalog.read()
    assert rows(
        patients_df, "patient_id", "patient_name", "date_created", "date_modified"
    ) == [
        ("0001-A", None, PAST_TIMESTAMP, NOW),
        ("0002-B", "SECOND", NOW, NOW),
        ("outsider", None, PAST_TIMESTAMP, PAST_TIMESTAMP),
    ]
    assert rows(studies_df, "studyinstanceuid", "studyid") == [
        ("st1", "1"),
        ("st2", "007"),
    ]
    assert rows(
        series_df,
        "seriesinstanceuid",
        "studyid",
        "numberofimages",
        "download_status",
        "validation",
        "kvp",
    ) == [
        ("new", "007", None, None, None, None),
        ("s40", "1", 5, "complete", "failed", None),
    ]
    assert rows(scan_studies_csv(spark, f"{tmp_path}/dump"), "StudyID") == [
        ("007",),
        ("renumbered",),
    ]


def test_sync_is_idempotent_except_for_date_modified(spark, responses, tmp_path):
    catalog = Catalog(spark, f"{tmp_path}/new")
    sync.sync_catalog(catalog, responses, Cohort(), f"{tmp_path}/dump", NOW)
    first_run_rows = [rows(df.drop("date_modified")) for df in catalog.read()]
    sync.sync_catalog(catalog, responses, Cohort(), f"{tmp_path}/dump", LATER)
    assert [rows(df.drop("date_modified")) for df in catalog.read()] == first_run_rows
    assert rows(catalog.series.read(), "date_modified") == [(LATER,), (LATER,)]


def test_sync_reports_failed_level_and_continues(catalog, responses, tmp_path):
    (tmp_path / "a file").touch()
    with pytest.raises(ExceptionGroup, match="could not sync studies"):
        sync.sync_catalog(catalog, responses, Cohort(), f"{tmp_path}/a file/dump", NOW)
    assert rows(catalog.studies.read(), "studyinstanceuid") == [("st1",)]
    assert rows(catalog.series.read(), "seriesinstanceuid", "numberofimages") == [
        ("s40", 5)
    ]

    sync.sync_catalog(catalog, responses, Cohort(), f"{tmp_path}/dump", NOW)
    assert rows(catalog.series.read(), "seriesinstanceuid") == [("new",), ("s40",)]


def test_tag_map_is_configurable(catalog, responses):
    assert ("ON",) in rows(
        series_records(responses, {"vendor_mode": Tag("Private")}), "vendor_mode"
    )
    assert rows(
        sync.sync_series(catalog, responses, NOW, {"aice": Tag("Private")}),
        "aice",
        "kvp",
    ) == [("ON", 80.0)]
    with pytest.raises(ValueError, match="vendor_mode"):
        sync.sync_series(catalog, responses, NOW, {"vendor_mode": Tag("Private")})


def test_new_ids_are_unique_and_independent_of_partitioning(spark, catalog):
    new_series_df = spark.range(20_000).select(
        F.col("id").cast("string").alias("seriesinstanceuid")
    )
    assigned_rows = rows(assign_series_ids(catalog.series.read(), new_series_df))
    ids = {series_id for _, series_id in assigned_rows}
    assert len(ids) == 20_000 and min(ids) > 40
    assert (
        rows(assign_series_ids(catalog.series.read(), new_series_df.repartition(3)))
        == assigned_rows
    )


@pytest.mark.parametrize("query", [ingest.sync_series, ingest.upsert_series])
@pytest.mark.parametrize("export", ["sample_export", "hostile_export"])
def test_synced_series_match_reference_sql_except_for_new_ids(
    request, spark, query, export
):
    export_dir = request.getfixturevalue(export)
    result_df = query(spark, export_dir)
    insert_flags = rows(result_df, "series_id", F.col("action") == "inserted")
    assert len(dict(insert_flags)) == len(insert_flags)
    assert (
        insert_flags == sorted(insert_flags, key=lambda row: row[1])
        and insert_flags[-1][1]
    )

    masked_df = result_df.withColumn(
        "series_id", F.when(F.col("action") != "inserted", F.col("series_id"))
    )
    b.assert_same_table(
        masked_df.toArrow(),
        b.run_sql(export_dir, build_statement("series_after_upsert")).select(
            result_df.columns
        ),
    )


@pytest.mark.usefixtures("many_partitions")
def test_study_counts_are_written_in_descending_order(spark, tmp_path):
    study_ids = ["7", "007", "NA", "NA", "a,b", "a,b", "a,b", " 1"]
    staged_df = spark.createDataFrame(
        [(key, "P", None, "uid", None) for key in study_ids], STAGED_STUDIES
    )
    write_studies_csv(staged_df, f"{tmp_path}/dump")
    sync.diagnose_study_ids(spark, f"{tmp_path}/dump", f"{tmp_path}/counts")
    part_files = sorted(Path(tmp_path, "counts").rglob("part-*.csv"))
    counts = [
        (row["StudyID"], row["Count"])
        for file in part_files
        for row in csv.DictReader(file.read_text().splitlines())
    ]
    assert counts == [("a,b", "3"), ("NA", "2"), (" 1", "1"), ("007", "1"), ("7", "1")]

"""End-to-end tests for the full cycle and the CLI on the local filesystem."""

import pytest

from scanledger.cli import main
from scanledger.plans import cycle
from scanledger.queries.export import Export
from scanledger.sources.catalog import Catalog
from scanledger.sources.listing import list_inbox
from scanledger.sources.responses import write_response_lines
from scanledger.sources.tables import Table
from tests import builders as b
from tests.builders import NOW, read_zip_members, rows

IMAGE = b.make_dicom_bytes("0001-A")


@pytest.fixture
def export(spark, tmp_path):
    b.write_tree(tmp_path / "inbox", {"x/IM1": IMAGE})
    responses = [
        b.response(1, "PATIENT", PatientID="0001-A"),
        b.response(2, "STUDY", "0001-A", StudyInstanceUID="st", StudyID="1"),
        b.response(
            3,
            "SERIES",
            "st",
            SeriesInstanceUID="s1",
            SeriesDescription="Scan",
            NumberOfSeriesRelatedInstances="2",
        ),
    ]
    attempts = [b.attempt(1, "s1", "finished")]
    return Export(
        spark,
        b.write_export(
            tmp_path / "export", responses=responses, transfer_attempts=attempts
        ),
    )


def test_full_cycle_recovers_from_interruption_at_every_stage(
    spark, export, tmp_path, monkeypatch
):
    def interrupt_once_after(stage_name):
        original_stage = getattr(cycle, stage_name)

        def run_then_interrupt(*args, **kwargs):
            original_stage(*args, **kwargs)
            monkeypatch.setattr(cycle, stage_name, original_stage)
            raise InterruptedError(stage_name)

        monkeypatch.setattr(cycle, stage_name, run_then_interrupt)

    inputs = (
        export["responses"],
        export["transfer_attempts"],
        list_inbox(spark, f"{tmp_path}/inbox"),
    )
    cycle_args = (
        b.make_site(tmp_path, Catalog(spark, f"{tmp_path}/catalog")),
        *inputs,
        NOW,
    )
    for stage_name in (
        "sync_catalog",
        "transfer_series",
        "validate_slices",
        "write_archives",
        "publish_inventory",
    ):
        interrupt_once_after(stage_name)
        with pytest.raises(InterruptedError, match=stage_name):
            cycle.full_cycle(*cycle_args)

    assert rows(cycle.full_cycle(*cycle_args)) == [
        ("0001-A", 1, 1, 1, "0001-A__seriesCount1.zip", 1, 1)
    ]
    assert b.read_tree(tmp_path / "downloads") == {"0001-A/Scan/i1.dcm": IMAGE}
    assert [
        len(list((tmp_path / folder).iterdir())) for folder in ("archives", "inventory")
    ] == [1, 1]
    (missing_slices_csv,) = tmp_path.glob("state/runs/*/missing_slices/*/part-*.csv")
    assert missing_slices_csv.read_text().splitlines()[1:] == ["0001-A,Scan,2,1"]


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands ~ to the test's temporary directory."""
    return lambda command: main(
        [arg.replace("~", str(tmp_path)) for arg in command.split()]
    )


def test_cli_processes_patient_from_response_to_archive(
    spark, export, run, tmp_path, capsys
):
    catalog = "--catalog ~/catalog"
    downloads = "--downloads ~/downloads"
    responses = "--responses ~/export/responses.parquet"
    attempts = "--attempts ~/export/transfer_attempts.parquet"
    run(f"sync-catalog {catalog} {responses} --dump ~/dump --cohort-limit 1")
    run(f"sync-patients {catalog} {responses}")
    run(f"sync-studies {catalog} {responses} --dump ~/dump")
    run(
        f"sync-series {catalog} {responses} --tag protocol_name=SeriesDescription --now 2024-07-01"
    )
    run(f"next-download-batch {catalog} --shards 2 --output ~/batch")
    run(f"balanced-download-shards {catalog} --output ~/shards")
    run(
        f"transfer-series {catalog} {attempts} --inbox ~/inbox {downloads} --reports ~/reports"
    )
    run(f"validate-slices {catalog} {downloads} --reports ~/reports")
    run(f"archive-patients {catalog} {downloads} --archives ~/zips --output ~/manifest")
    run(f"publish-inventory {catalog} --inventory ~/inventory")
    run(
        f"scan-catalog {catalog} --name series --columns protocol_name validation date_created --output ~/scan"
    )
    run(f"requeue-series {catalog} {attempts} {responses} --output ~/requeued")
    run(f"check-constraints {catalog} --output ~/breaches")
    run(
        "regroup-images --source ~/downloads --dest ~/sorted --layout strict --output ~/plan --removable ~/removable"
    )
    run("diagnose-study-ids --dump ~/dump --output ~/counts")
    run("query --name transfer_outcomes --data-dir ~/export --output ~/outcomes")
    run(f"export-catalog {catalog} --output ~/now")
    run("init-catalog --data-dir ~/now --catalog ~/copy")
    run("init-catalog --data-dir ~/export --catalog ~/copy")
    run("query --name download_worklist --data-dir ~/now --output ~/pending")
    run("list-superseded --source ~/catalog/patients")

    assert rows(Table(spark, f"{tmp_path}/scan").read()) == [("Scan", "failed", NOW)]
    assert [table.count() for table in Catalog(spark, f"{tmp_path}/copy").read()] == [
        1,
        1,
        1,
    ]
    expected_counts = {
        "batch": 1,
        "shards": 1,
        "requeued": 1,
        "breaches": 0,
        "removable": 1,
        "outcomes": 1,
        "pending": 1,
    }
    assert {
        name: Table(spark, f"{tmp_path}/{name}").read().count()
        for name in expected_counts
    } == expected_counts
    assert read_zip_members(tmp_path / "zips/0001-A__seriesCount1.zip") == {
        "0001-A/Scan/i1.dcm": IMAGE
    }
    assert b.read_tree(tmp_path / "sorted") == {"0001-A/Scan___s1/i1.dcm": IMAGE}
    assert capsys.readouterr().out == f"{tmp_path}/catalog/patients/v0000000001-whole\n"


def test_later_cycle_can_retry_stalled_series(spark, export, run, tmp_path):
    b.write_export(
        tmp_path / "earlier", transfer_attempts=[b.attempt(0, "s1", "dropped")]
    )
    folder_args = [
        f"--{name}={tmp_path}/{name}"
        for name in ("catalog", "downloads", "archives", "inventory", "state", "inbox")
    ]
    (tmp_path / "site.args").write_text(
        "\n".join([*folder_args, f"--responses={export.path('responses')}"])
    )

    run(
        "full-cycle @~/site.args --attempts ~/earlier/transfer_attempts.parquet --now 2024-07-01"
    )
    assert rows(
        Catalog(spark, f"{tmp_path}/catalog").scan("series"), "download_status"
    ) == [("in_progress",)]
    run(
        "full-cycle @~/site.args --attempts ~/export/transfer_attempts.parquet --include-stalled --delimiter _v"
    )
    assert read_zip_members(tmp_path / "archives/0001-A_v1.zip") == {
        "0001-A/Scan/i1.dcm": IMAGE
    }


def test_streaming_and_maintenance_commands_share_catalog(spark, export, run, tmp_path):
    write_response_lines(export["responses"], f"{tmp_path}/lines")
    b.make_df(spark, "status_events", b.event(1, "s1", "complete")).write.parquet(
        f"{tmp_path}/events"
    )
    b.make_df(
        spark, "delete_requests", {"level": "STUDY", "target_key": "st"}
    ).write.parquet(f"{tmp_path}/requests")

    run(
        "load-responses --source ~/lines --output ~/responses --quarantine ~/quarantine"
    )
    run("sync-catalog --catalog ~/catalog --responses ~/responses --dump ~/dump")
    run(
        "request-worklist --catalog ~/catalog --responses ~/responses --per-minute 1 --output ~/to_ask"
    )
    run("store-instances --inbox ~/inbox --downloads ~/downloads --output ~/manifest")
    run(
        "stream-download-status --catalog ~/catalog --source ~/events --state ~/state --files-per-batch 9"
    )
    run(
        "validate-by-series --catalog ~/catalog --downloads ~/downloads --index ~/index --output ~/verdicts"
    )
    run("cascade-delete --catalog ~/catalog --requests ~/requests --output ~/deletions")

    assert rows(Table(spark, f"{tmp_path}/to_ask").read(), "minute", "query_key") == [
        (0, "st"),
        (1, "0001-A"),
    ]
    assert rows(Table(spark, f"{tmp_path}/verdicts").read()) == [
        ("s1", 2, 1, 1, "failed")
    ]
    assert [
        table.count() for table in Catalog(spark, f"{tmp_path}/catalog").read()
    ] == [1, 0, 0]


def test_catalog_stream_reads_json_lines(spark, export, run, tmp_path):
    write_response_lines(export["responses"], f"{tmp_path}/lines")
    (tmp_path / "lines/cut.jsonl").write_text('{"seq": 9, "lev')
    run(
        "stream-catalog-sync --catalog ~/catalog --source ~/lines --format json --state ~/state --result ~/result"
    )
    assert rows(
        Table(spark, f"{tmp_path}/result").read(), "last_seq", "record_key"
    ) == [
        (1, "0001-A"),
        (2, "st"),
        (3, "s1"),
    ]


@pytest.mark.parametrize(
    "line",
    ["sync-series --catalog c", "sync-series --catalog c --responses r --tag colour=1"],
)
def test_invalid_arguments_exit_before_spark_starts(line):
    with pytest.raises(SystemExit):
        main(line.split())

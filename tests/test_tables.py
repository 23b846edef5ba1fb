from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from scanledger.schemas import LONG, STRING, struct
from scanledger.scratch import materialize
from scanledger.sources import tables
from scanledger.sources.csv_files import CsvReport, scan_studies_csv
from scanledger.sources.tables import Table
from tests.builders import rows

SCHEMA = struct(key=LONG, value=STRING)


@pytest.fixture
def pairs(spark):
    return lambda *values: spark.createDataFrame(list(values), SCHEMA).coalesce(1)


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, f"{tmp_path}/a table", SCHEMA, ["key"])


def test_table_can_be_overwritten_from_its_own_data(table, pairs):
    assert rows(table.read()) == []
    table.replace(pairs((1, "a")))
    table.replace(table.read().withColumn("value", F.upper("value")))
    assert rows(table.read()) == [(1, "A")]


def test_failed_write_preserves_previous_version(table, pairs):
    table.replace(pairs((1, "a")))
    with pytest.raises(Exception, match="stopped"):
        table.replace(
            table.read().withColumn("value", F.raise_error("stopped").cast("string"))
        )
    assert rows(table.read()) == [(1, "a")]
    table.amend(pairs((2, "b")))
    assert rows(table.read()) == [(1, "a"), (2, "b")]


def test_stale_write_raises_concurrent_write_error(spark, table, pairs):
    table.replace(pairs((1, "a")))
    stale_df = table.read()
    Table(spark, table.path, SCHEMA, ["key"]).amend(pairs((2, "b")))
    with pytest.raises(tables.ConcurrentWriteError):
        table.replace(stale_df)
    table.replace(table.read())
    assert rows(table.read()) == [(1, "a"), (2, "b")]


def test_upsert_keeps_latest_value_even_if_null(table, pairs):
    table.replace(pairs((1, "a"), (2, "b")))
    table.amend(pairs((2, "c"), (3, "d")))
    table.amend(pairs((3, None)))
    assert rows(table.read()) == [(1, "a"), (2, "c"), (3, None)]


def test_compaction_merges_upserts_and_retains_superseded_folders(
    table, pairs, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_AMENDMENTS", 2)
    for i in range(5):
        table.amend(pairs((i, "first"), (9, str(i))))
    assert rows(table.read()) == [*[(i, "first") for i in range(5)], (9, "4")]
    assert len(table.current_folders()) == 3
    assert [Path(folder).is_dir() for folder in table.superseded_folders()] == [
        True
    ] * 3


def count_scanned_rows(df):
    """Execute the query and return the total number of rows output by its Parquet scans."""
    df.collect()
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scans.apply(i).metrics().apply("numOutputRows").value()
        for i in range(scans.size())
    )


def test_key_lookup_scan_cost_is_independent_of_table_size(
    spark, tmp_path, pairs, configured
):
    configured({"spark.sql.adaptive.enabled": "false"})
    lookup_rows = [(key, str(key)) for key in range(0, 20_000, 1500)]
    scanned_counts = []
    for size in (20_000, 600_000):
        table = Table(spark, f"{tmp_path}/{size}", SCHEMA, ["key"], indexed=True)
        table.replace(
            spark.range(size)
            .selectExpr("id AS key", "string(id) AS value")
            .repartition(2)
        )
        scanned_counts.append(count_scanned_rows(table.read_like(pairs(*lookup_rows))))
        table.amend(pairs((0, "amended"), (1, "unwanted")))
        assert rows(table.read_like(pairs(*lookup_rows, (None, None)))) == [
            (0, "amended"),
            *lookup_rows[1:],
        ]
    assert scanned_counts[1] < 1.2 * scanned_counts[0] < 12_000
    assert (
        table.read_like(spark.range(1000).toDF("key")).count() == 1000
        and rows(table.read_like(pairs())) == []
    )


def test_key_lookup_finds_keys_after_many_duplicates(spark, tmp_path):
    table = Table(spark, f"{tmp_path}/table", SCHEMA, ["key"], indexed=True)
    table.replace(spark.range(1000).selectExpr("id AS key", "string(id) AS value"))
    for distinct_count in (3, 500):
        keys_df = spark.range(-20_000, distinct_count, numPartitions=1).selectExpr(
            "greatest(id, 0) AS key"
        )
        assert rows(table.read_like(keys_df), "key") == [
            (key,) for key in range(distinct_count)
        ]


def test_seed_data_is_read_only(spark, tmp_path, pairs):
    pairs((1, "a"), (2, "b")).write.parquet(f"{tmp_path}/seed")
    table = Table(spark, f"{tmp_path}/table", SCHEMA, ["key"], seed=f"{tmp_path}/seed")
    table.amend(pairs((2, "c")))
    assert rows(table.read()) == [(1, "a"), (2, "c")]
    assert rows(tables.load(spark, f"{tmp_path}/seed", SCHEMA)) == [(1, "a"), (2, "b")]


def test_materialize_writes_to_checkpoint_dir(spark):
    get_checkpoint_dir = spark.sparkContext.getCheckpointDir
    files = materialize(spark.range(3)).inputFiles()
    assert all(get_checkpoint_dir().removeprefix("file:") in file for file in files)


def test_csv_round_trip_preserves_values(spark, tmp_path):
    # Synthetic values that CSV dialects often corrupt.
    texts = [
        None,
        "",
        " ",
        " a ",
        "007",
        "NA",
        "null",
        '"',
        '""',
        'a"b',
        "a\\",
        '\\"',
        "#x",
        "a,b",
        "a\r\nb",
        "\r",
        "\n",
        "é",
    ]
    timestamp = datetime(2024, 3, 10, 2, 30, 0, 1)
    df = spark.createDataFrame(
        [(text, timestamp, text) for text in texts],
        "a string, t timestamp_ntz, b string",
    )
    assert rows(CsvReport(spark, str(tmp_path)).replace(df)) == rows(df)


def test_csv_report_returns_only_latest_run(spark, tmp_path, pairs):
    report = CsvReport(spark, str(tmp_path))
    report.replace(pairs((1, "a")))
    report.replace(pairs((2, "b")))
    assert rows(report.read(SCHEMA)) == [(2, "b")]


def test_csv_dump_columns_are_read_as_strings(spark, tmp_path):
    csv_path = tmp_path / "studies.csv"
    csv_path.write_text(
        "StudyID,PatientID,StudyDatetime,StudyInstanceUID,AccessionNumber\n007,P,20240230,1.20,\n"
    )
    assert rows(scan_studies_csv(spark, str(csv_path))) == [
        ("007", "P", "20240230", "1.20", None)
    ]

"""Cluster scalability tests: query plans, data skew and task failures."""

import re

import pytest
from pyspark.sql import functions as F

from scanledger.operators.keyed import skew_join
from scanledger.operators.progress import compute_download_progress
from scanledger.operators.validation import get_validation_targets
from scanledger.queries import (
    archiving,
    catalog,
    downloads,
    images,
    ingest,
    research,
    slices,
    streams,
)
from tests import builders as b
from tests.builders import assert_same_table, rows, run_sql


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def test_worklist_uses_column_pruning_and_predicate_pushdown(
    spark, sample_export, capsys
):
    plan = get_query_plan(downloads.download_worklist(spark, sample_export), capsys)
    assert "Or(IsNull(download_status),EqualTo(download_status,))" in plan
    assert sorted(
        schema.count(":") for schema in re.findall(r"ReadSchema: (.*)", plan)
    ) == [1, 2, 5]


@pytest.mark.parametrize(
    "query",
    [
        ingest.upsert_series,
        catalog.inventory,
        downloads.double_claims,
        slices.set_validation_status,
        images.storage_rollup,
        archiving.archive_audit,
        research.latest_phantom_scan,
    ],
)
def test_table_queries_avoid_python_udfs_cross_joins_and_image_reads(
    spark, sample_export, capsys, query
):
    plan = get_query_plan(query(spark, sample_export), capsys)
    assert not re.findall(
        "EvalPython|MapInArrow|CartesianProduct|NestedLoopJoin|content:binary", plan
    )


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(
    spark, configured, capsys
):
    configured(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    facts_df = spark.range(40_000, numPartitions=8).selectExpr(
        "if(id % 4 > 0, -1, id) AS key", "md5(string(id)) AS value"
    )
    joined_df = skew_join(facts_df, facts_df.groupBy("key").count(), "key")
    result_df = (
        joined_df.groupBy("key")
        .agg(F.max("value"), F.max("count").alias("count"))
        .filter("count > 1")
    )
    assert [row["count"] for row in result_df.collect()] == [30_000]
    assert "skew=true" in get_query_plan(result_df, capsys)


def test_download_progress_avoids_join_explosion_on_shared_study_id(spark):
    patients_df = spark.range(2).selectExpr("string(id) AS patient_id")
    studies_df = spark.range(1_000_000).selectExpr(
        "string(id % 2) AS patient_id", "'1' AS studyid"
    )
    series_df = spark.range(1_000_000).selectExpr(
        "'1' AS studyid", "if(id % 4 = 0, 'complete', '') AS download_status"
    )
    assert rows(compute_download_progress(patients_df, studies_df, series_df)) == [
        (key, 5 * 10**11, 125 * 10**9, 25) for key in "01"
    ]


def test_large_completion_batches_avoid_broadcasts(spark, tmp_path, written_plans):
    ids = [str(i) for i in range(36_000)]
    export_dir = b.write_export(
        tmp_path,
        patients=[b.patient(key) for key in ids],
        studies=[b.study(key, key) for key in ids],
        series=[b.series(int(key), key) for key in ids],
        status_events=[b.event(int(key), f"s{key}", "complete") for key in ids[1:]],
    )
    archives_due_df = streams.stream_archives_due(spark, export_dir)
    assert rows(archives_due_df) == [
        (key, 1, f"{key}__seriesCount1.zip", True) for key in sorted(ids[1:])
    ]
    assert written_plans and not any(
        "BroadcastExchange" in plan for plan in written_plans
    )


@pytest.mark.parametrize("decided", [1, 100_000])
@pytest.mark.parametrize(
    "patient, study",
    [("string(id)", "'1'"), ("'P'", "string(id)")],
    ids=["id", "patient"],
)
def test_get_validation_targets_avoids_join_explosion(spark, patient, study, decided):
    select_exprs = (
        f"{patient} AS patient_id",
        f"{study} AS studyid",
        "string(id) AS seriesdescription",
        "id AS series_id",
    )
    base_df = spark.range(100_000).selectExpr(*select_exprs)
    verdicts_df = base_df.filter(F.col("series_id") < decided).withColumn(
        "verdict", F.lit("failed")
    )
    targets_df = get_validation_targets(
        base_df.drop("patient_id"), base_df, verdicts_df
    )
    assert rows(targets_df.agg(F.count("*"), F.max("series_id"))) == [
        (decided, decided - 1)
    ]

"""Compare sketch estimates with exact results and evaluate models on held-out series."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from scanledger.models.body_part import predict_body_part
from scanledger.models.descriptions import harmonize_descriptions
from scanledger.models.families import cluster_acquisitions
from scanledger.models.features import is_held_out
from scanledger.models.transfer_time import predict_transfer_time
from scanledger.models.validation_risk import predict_validation_failure
from scanledger.operators.storage import estimate_high_volume_folders
from scanledger.queries import downloads, images, research
from scanledger.queries.export import Export
from scanledger.queries.sql import build_statement
from tests import builders as b
from tests.builders import rows


@pytest.fixture(params=["sample_export", "hostile_export"])
def any_export(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def sample(spark, sample_export):
    return Export(spark, sample_export)


def run_exact_query(export, query):
    return [tuple(row.values()) for row in b.run_sql(export, query).to_pylist()]


def test_storage_estimates_are_within_five_percent(spark, any_export):
    distinct_counts_sql = ", ".join(
        f"count(DISTINCT nullif({tag}, ''))"
        for tag in ("patient_id", "seriesinstanceuid", "sopinstanceuid")
    )
    exact_rows = run_exact_query(
        any_export,
        f"""SELECT coalesce(month, 'all'), count(*), sum(length), {distinct_counts_sql}
            FROM (SELECT *, strftime(modified_at, '%Y-%m') AS month FROM ({build_statement("images")}))
            GROUP BY ROLLUP (month) ORDER BY 1""",
    )
    for estimate, exact in zip(
        rows(images.approx_storage_census(spark, any_export)), exact_rows, strict=True
    ):
        assert estimate[:3] == exact[:3]
        assert estimate[3:] == pytest.approx(exact[3:], rel=0.05, abs=2)


def test_quantile_rank_error_is_within_half_a_percent(spark, any_export):
    exact_rows = run_exact_query(
        any_export,
        f"""SELECT coalesce(nullif(modality, ''), '(none)'), list(seconds ORDER BY seconds)
            FROM ({build_statement("attempts")}) LEFT JOIN series USING (seriesinstanceuid)
            WHERE outcome = 'finished' AND seconds >= 0 GROUP BY 1 ORDER BY 1""",
    )
    summary = rows(downloads.approx_transfer_quantiles(spark, any_export))
    for (modality, n, *estimates, max_duration), (expected_modality, durations) in zip(
        summary, exact_rows, strict=True
    ):
        assert (modality, n, max_duration) == (
            expected_modality,
            len(durations),
            durations[-1],
        )
        for q, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = max(math.floor((q - 0.005) * n), 1)
            max_rank = min(math.ceil((q + 0.005) * n) + 1, n)
            assert durations[min_rank - 1] <= estimate <= durations[max_rank - 1]


def test_finds_high_volume_folders_when_cardinality_exceeds_sketch_capacity(spark):
    folder_expr = "if(id % 2 = 0, '', if(id % 200 = 1, 'just/', if(id % 500 = 3, 'under/', id || '/')))"
    index = spark.range(400_000).selectExpr(
        f"{folder_expr} || id AS path", "false AS is_dir"
    )
    heavy_hitters = estimate_high_volume_folders(index)
    assert rows(heavy_hitters, "folder", "total_files") == [
        ("", 400_000),
        ("just", 400_000),
    ]
    assert dict(rows(heavy_hitters, "folder", "n_files")) == pytest.approx(
        {"": 200_000, "just": 2_000}, abs=1_000
    )


def test_body_part_model_beats_majority_baseline_without_label_leakage(spark, sample):
    predictions = research.predict_body_part(spark, sample.folder)
    test_rows = rows(predictions.filter("role = 'test'"), "label", "predicted")
    (_, majority_count), *_ = Counter(label for label, _ in test_rows).most_common()
    assert sum(
        label == predicted for label, predicted in test_rows
    ) - majority_count >= 0.25 * len(test_rows)

    masked_label = F.when(is_held_out(), "ELSEWHERE").otherwise(
        F.col("bodypartexamined")
    )
    masked_predictions = predict_body_part(
        sample["series"].withColumn("bodypartexamined", masked_label).repartition(5)
    )
    assert rows(masked_predictions.drop("role", "label")) == rows(
        predictions.drop("role", "label")
    )


def test_transfer_time_model_beats_median_baseline_without_label_leakage(spark, sample):
    predictions = research.predict_transfer_time(spark, sample.folder)
    actual, predicted = np.array(
        rows(predictions.filter("role = 'test'"), "actual_seconds", "predicted_seconds")
    ).T
    assert (
        np.abs(actual - predicted).mean()
        <= 0.75 * np.abs(actual - np.median(actual)).mean()
    )

    attempts = sample["transfer_attempts"].join(
        sample["series"].select("seriesinstanceuid", "series_id"), "seriesinstanceuid"
    )
    perturbed_end = F.col("started_at") + (
        F.col("ended_at") - F.col("started_at")
    ) * F.when(is_held_out(), 9).otherwise(1)
    perturbed_predictions = predict_transfer_time(
        sample["series"].repartition(5), attempts.withColumn("ended_at", perturbed_end)
    )
    assert rows(perturbed_predictions.drop("actual_seconds")) == rows(
        predictions.drop("actual_seconds")
    )


def test_validation_risk_model_meets_auc_threshold_without_label_leakage(spark, sample):
    risks = research.predict_validation_failure(spark, sample.folder)
    failed, passed = (
        np.array(rows(risks.filter(F.col("failed") == label), "risk"))
        for label in (True, False)
    )
    assert ((failed > passed.T) + 0.5 * (failed == passed.T)).mean() >= 0.62

    masked_label = F.when(is_held_out(), "failed").otherwise(F.col("validation"))
    series = sample["series"].withColumn("validation", masked_label).repartition(5)
    masked_risks = predict_validation_failure(series, sample["transfer_attempts"])
    assert rows(masked_risks, "series_id", "risk") == rows(risks, "series_id", "risk")


def test_predictions_stay_in_range_on_edge_case_rows(spark, hostile_export):
    series = Export(spark, hostile_export)["series"].withColumn(
        "bodypartexamined", F.col("protocol_name")
    )
    assert set(rows(predict_body_part(series), "predicted", "confidence")) == {
        ("HEAD", 1.0)
    }
    durations = rows(
        research.predict_transfer_time(spark, hostile_export), "predicted_seconds"
    )
    risks = rows(research.predict_validation_failure(spark, hostile_export), "risk")
    assert durations and all(0 < seconds < math.inf for (seconds,) in durations)
    assert risks and all(0 <= risk <= 1 for (risk,) in risks)


def test_models_return_defaults_without_training_data(spark):
    held_out = b.series(
        5,
        "st",
        bodypartexamined="HEAD",
        download_status="complete",
        validation="failed",
    )
    series = b.make_df(spark, "series", held_out, b.series(6, "st"))
    attempts = b.make_df(spark, "transfer_attempts")
    assert rows(predict_body_part(series)) == [
        (5, "test", "HEAD", None, 0.0),
        (6, "unlabelled", None, None, 0.0),
    ]
    assert rows(predict_transfer_time(series, attempts)) == [
        (6, "pending", None, 3000.0)
    ]
    assert rows(predict_validation_failure(series, attempts)) == [
        (5, "test", True, 0.5)
    ]


def test_clusters_are_compact_and_independent_of_partitioning(spark, any_export):
    series = Export(spark, any_export)["series"]
    assignments = rows(research.cluster_acquisitions(spark, any_export))
    settings = run_exact_query(
        any_export,
        """SELECT series_id, ln(slice_thickness), kvp, ln(numberofimages) FROM series
           WHERE modality = 'CT' AND slice_thickness > 0 AND kvp > 0 AND numberofimages > 0
             AND isfinite(slice_thickness + kvp) ORDER BY 1""",
    )
    series_ids, cluster_ids, cluster_sizes, distances = np.array(assignments).T
    features = np.array(settings)[:, 1:]
    points = (features - features.mean(0)) / features.std(0)
    assert list(series_ids) == [row[0] for row in settings] and set(cluster_ids) <= set(
        range(8)
    )
    for cluster_id in set(cluster_ids):
        mask = cluster_ids == cluster_id
        assert set(cluster_sizes[mask]) == {mask.sum()}
        assert distances[mask] == pytest.approx(
            np.linalg.norm(points[mask] - points[mask].mean(0), axis=1), abs=1e-9
        )
    assert (distances**2).sum() <= 0.3 * (points**2).sum()
    assert rows(cluster_acquisitions(series.repartition(5))) == assignments


def test_outliers_do_not_pull_centroids_away_from_common_settings(spark):
    series = spark.range(500_000).selectExpr(
        "id AS series_id",
        "'CT' AS modality",
        "if(id < 500, 9 + id / 100, 1 + id % 2) AS slice_thickness",
        "100d + 20 * (id div 2 % 2) AS kvp",
        "int(if(id < 500, 200 + id, 10 + 10 * (id div 4 % 2))) AS numberofimages",
    )
    inliers = cluster_acquisitions(series).filter("series_id >= 500")
    assert inliers.select("family").distinct().count() >= 7


@pytest.mark.parametrize("copies", [0, 3])
def test_identical_settings_form_one_cluster(spark, copies):
    scans = [
        b.series(
            n, "st", modality="CT", slice_thickness=0.3, kvp=120.0, numberofimages=7
        )
        for n in range(copies)
    ]
    assert rows(cluster_acquisitions(b.make_df(spark, "series", *scans))) == [
        (n, 0, copies, 0.0) for n in range(copies)
    ]


def test_harmonizes_descriptions_across_languages_and_spellings(spark):
    # Synthetic descriptions with intentional typos.
    variants_by_name = {
        "Skull 2.0 mm": [
            "Cráneo 2.0",
            "CRÁNEO 2,0",
            "../skull 2mm",
            "2.0 Skulll pillow",
        ],
        "Skull 5.0 mm": ["Skull 5.0"],
        "Chest Non-contrast": [
            "Chest w/o contrast",
            "Tórax sin contraste",
            "THORAX_non-contrast",
        ],
        "Chest Contrast": ["Chest with contrast", "Tórax con contraste"],
        "PD Sagittal": ["PD Sagittal", "sag pd", "PD Sagital", "PD Sagittla"],
        "Scout": ["Topogram", 'Scout, "redo" [2]'],
        "Water 5.0 mm": ["Water 5.0"] * 3 + ["water 5.0 repeat"],
        "Scaphoid 1.0 mm": ["Scaphoid 1.0"],
        None: ["", None, "???"],
    }
    descriptions = [text for texts in variants_by_name.values() for text in texts]
    series = b.make_df(
        spark,
        "series",
        *[
            b.series(n, "st", seriesdescription=text)
            for n, text in enumerate(descriptions)
        ],
    )
    mapping = harmonize_descriptions(series)
    assert dict(rows(mapping, "seriesdescription", "standard_name")) == {
        text: name for name, texts in variants_by_name.items() for text in texts
    }
    assert rows(
        mapping.filter("remarks = 'pillow'"), "region", "plane", "thickness_mm"
    ) == [("Skull", None, 2.0)]


def make_series_df(spark, *descriptions):
    return b.make_df(
        spark,
        "series",
        *[
            b.series(n, "st", seriesdescription=text)
            for n, text in enumerate(descriptions)
        ],
    )


@pytest.mark.parametrize("unrelated", [0, 5000])
def test_standard_names_have_no_spurious_terms_and_ignore_unrelated_series(
    spark, unrelated
):
    expected = {
        "Chest pain": ("Chest", "unknown"),
        "RT plan": ("Treatment plan", "unknown"),
        "T1 spin echo": ("Spin echo T1", "unknown"),
        "Spike artefact": ("Spike Artefact", "unknown"),
        "Chest with and without contrast": ("Chest Pre- and post-contrast", "both"),
        "Liver native, post contrast": ("Liver Pre- and post-contrast", "both"),
        "Chest w/o contrast contraste": ("Chest Non-contrast", "without"),
        "Head, contrast allergy": ("Head", "unknown"),
        "Femoral neck": ("Hip", "unknown"),
        "Knee left": ("Knee Left", "unknown"),
        "Knee right": ("Knee Right", "unknown"),
        "Knee left + right": ("Knee Bilateral", "unknown"),
        "Lumbar spine": ("Lumbar Spine", "unknown"),
        "Cervical spine": ("Cervical Spine", "unknown"),
    }
    mapping = harmonize_descriptions(
        make_series_df(spark, *expected, *["Scout"] * unrelated)
    )
    actual = rows(
        mapping.filter("seriesdescription != 'Scout'"),
        "seriesdescription",
        "standard_name",
        "contrast",
    )
    assert {text: (name, contrast) for text, name, contrast in actual} == expected


def test_harmonization_supports_custom_glossary(spark):
    # Synthetic terms and a description with an intentional typo.
    long_word = "Bestrahlungsplanungscomputertomographie"
    terms = [
        (long_word, "technique", "Planning"),
        ("+/-", "contrast", "both"),
        ("CAP", "colour", "Blue"),
    ]
    terms += [
        ("CAP", "region", region) for region in ("Chest", "Abdomen", "Pelvis", "Chest")
    ]
    glossary = spark.createDataFrame(terms, "term string, facet string, meaning string")
    mapping = harmonize_descriptions(
        make_series_df(spark, f"cap {long_word.replace('tomo', 'tmoo')}"), glossary
    )
    assert rows(mapping, "standard_name", "contrast") == [
        ("Abdomen Chest Pelvis Planning", "unknown")
    ]


def test_harmonization_covers_all_series_and_reduces_name_cardinality(spark, sample):
    mapping = rows(
        research.harmonize_descriptions(spark, sample.folder),
        "standard_name",
        "n_series",
    )
    assert sum(count for _, count in mapping) == sample["series"].count()
    assert len({name for name, _ in mapping}) < len(mapping) / 3

import random
from collections import Counter

import numpy as np

from scanledger.llm import quality, robust
from scanledger.llm.documents import store
from scanledger.llm.quality import (
    BASE_COUNTS,
    evaluate_quality,
    compute_text_statistics,
)
from scanledger.llm.robust import fit_mcd, with_mahalanobis_distance
from tests.llm.corpora import (
    collect_by_id,
    make_docs_df,
    make_dirty_docs_df,
    generate_text,
    make_corpus_with_duplicates,
    words_of,
)


def brute_force_quality_metrics(text):
    words = words_of(text)
    lines = list(filter(words_of, (text or "").split("\n")))
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_statistics_match_brute_force_without_python_udfs(spark):
    texts = make_corpus_with_duplicates(0) | {
        1000: "<a> & b\n\n \n<a> & b\n \n<a> & b\r\n#*$%|",
        1001: "x y z x y z",
    }
    stats_df = compute_text_statistics(make_dirty_docs_df(spark, texts))
    assert collect_by_id(stats_df, *BASE_COUNTS) == {
        doc_id: brute_force_quality_metrics(text) for doc_id, text in texts.items()
    }
    plan = stats_df._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan and "InArrow" not in plan


def test_mcd_is_robust_to_outliers_and_recovers_covariance(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[1, 0.9], [0.9, 1]])
    inliers = rng.multivariate_normal([5, -5], covariance, 3000)
    outliers = rng.normal([8, -8], 0.3, (700, 2))
    groups = {
        "clean": inliers,
        "tainted": np.vstack([inliers, outliers]),
        "tied": np.ones((9, 2)),
    }
    rows = [
        (name, point.tolist()) for name, points in groups.items() for point in points
    ]
    points_df = spark.createDataFrame(rows, "group string, x array<double>")
    estimates_df = fit_mcd(points_df, [0.01, 0.01])
    scored_rows = with_mahalanobis_distance(
        points_df.join(estimates_df, "group"), 2
    ).collect()

    fitted_covariances = {}
    for row in scored_rows[::50]:
        cholesky_factor = np.array([[row.factor[0], 0], row.factor[1:]])
        fitted_covariances[row.group], offset = (
            cholesky_factor @ cholesky_factor.T,
            np.subtract(row.x, row.center),
        )
        assert np.isclose(
            row.distance,
            offset @ np.linalg.solve(fitted_covariances[row.group], offset),
        )
        assert np.allclose(
            row.center, [1, 1] if row.group == "tied" else [5, -5], atol=0.1
        )
    assert np.allclose(fitted_covariances["clean"], covariance, atol=0.15)
    assert min(row.distance for row in scored_rows if row.x[0] - row.x[1] > 14) > 30


def test_outliers_are_detected_per_group(spark):
    rng = random.Random(0)

    def generate_table_text(n_words):
        return generate_text(rng, n_words).replace(" ", " | ")

    texts = {doc_id: generate_text(rng, rng.randint(60, 900)) for doc_id in range(100)}
    texts |= {
        doc_id: generate_table_text(rng.randint(60, 400)) for doc_id in range(100, 150)
    }
    groups = dict.fromkeys(range(100, 150), (None, None))
    texts |= {
        200: generate_text(rng, 50),
        201: generate_text(rng, 100_000),
        202: generate_text(rng, 200),
        203: generate_text(rng, 200),
    }
    groups |= {202: ("xx", "rare"), 302: ("xx", "rare")}
    outliers = {
        300: generate_table_text(200),
        301: generate_text(rng, 200).upper(),
        302: generate_text(rng, 200).replace(" ", "$$$ "),
    }
    base_failures = {
        400: None,
        401: "",
        402: generate_text(rng, 49),
        403: "again and " * 60,
    }

    actual = collect_by_id(
        evaluate_quality(make_docs_df(spark, texts | outliers | base_failures, groups)),
        "base_failed",
        "kept",
    )
    expected = dict.fromkeys(texts, (False, True)) | dict.fromkeys(
        outliers, (False, False)
    )
    assert actual == expected | dict.fromkeys(base_failures, (True, False))


def test_uses_skew_join_when_estimates_cannot_be_broadcast(
    spark, configured, monkeypatch
):
    configured(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    plans = []

    def store_spy(df):
        df.collect()
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return store(df)

    monkeypatch.setattr(robust, "store", store_spy)
    columns = (
        "string(if(id % 4 > 0, -1, id % 400)) AS `group`",
        "array(sin(id), cos(3 * id)) AS x",
    )
    fit_mcd(
        spark.range(40_000, numPartitions=8).selectExpr(*columns),
        [0.01, 0.01],
        max_steps=1,
    )
    assert "skew=true" in plans[-1]


def test_fits_only_groups_used_for_scoring(spark, monkeypatch):
    rng, fitted_group_sizes = random.Random(0), {}

    def fit_mcd_spy(points_df, *args):
        fitted_group_sizes.update(points_df.groupBy("group").count().collect())
        return fit_mcd(points_df, *args, max_steps=1)

    monkeypatch.setattr(quality, "fit_mcd", fit_mcd_spy)
    texts = {doc_id: generate_text(rng, 80) for doc_id in range(70)}
    quality_df = evaluate_quality(
        make_docs_df(
            spark, texts, {doc_id: ("xx", f"site {doc_id}") for doc_id in range(30)}
        )
    )
    assert fitted_group_sizes == {'{"lang":"xx","source":"web"}': 40, '["xx"]': 70}
    assert None not in collect_by_id(quality_df, "distance").values()

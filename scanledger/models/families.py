"""Cluster CT series into families with similar acquisition settings."""

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanledger.functions.numbers import finite_or_null
from scanledger.scratch import checkpoint, durable_checkpoint

NUM_FAMILIES = 8
SETTING_COLUMNS = ["slice_thickness", "kvp", "numberofimages"]
AXES = ["x", "y", "z"]

# k-means can converge to a poor local optimum, so fit with several seeds and keep the lowest-cost model.
SEEDS = range(5)

PIECES_PER_POINT = 20
MAX_PIECES = 1_000_000
PIECES_PER_PARTITION = 20_000


def cluster_acquisitions(
    series: DataFrame, n_clusters: int = NUM_FAMILIES
) -> DataFrame:
    """Assign each CT series to a k-means cluster (`family`) and compute its `distance` from the centroid.

    The features are log slice thickness, tube voltage and log image count, each standardized. Only distinct
    settings are clustered, weighted by their series count.
    """
    ct_series = series.filter(F.col("modality") == "CT")
    for col_name in SETTING_COLUMNS:
        ct_series = ct_series.filter(finite_or_null(col_name) > 0)
    settings = checkpoint(
        ct_series.groupBy(*SETTING_COLUMNS).agg(F.count("*").alias("weight"))
    )
    n_points, total_weight = settings.agg(F.count("*"), F.sum("weight")).first()
    points = VectorAssembler(inputCols=AXES, outputCol="features").transform(
        _standardize_settings(settings, ct_series)
    )

    if n_points > 1:
        clustered = _fit_best_model(
            _build_training_set(points, n_points, total_weight), n_clusters
        ).transform(points)
    else:
        clustered = points.withColumn("family", F.lit(0))
    return ct_series.join(_with_distance(clustered), SETTING_COLUMNS).select(
        "series_id", "family", "family_size", "distance"
    )


def _with_distance(points: DataFrame) -> DataFrame:
    cluster_size = F.sum("weight")
    means = [
        (F.sum(F.col(axis) * F.col("weight")) / cluster_size).alias(f"mean_{axis}")
        for axis in AXES
    ]
    centroids = points.groupBy("family").agg(cluster_size.alias("family_size"), *means)
    distance = F.sqrt(sum((F.col(axis) - F.col(f"mean_{axis}")) ** 2 for axis in AXES))
    return points.join(F.broadcast(centroids), "family").withColumn(
        "distance", F.round(distance, 10)
    )


def _standardize_settings(settings: DataFrame, ct_series: DataFrame) -> DataFrame:
    raw_features = dict(
        zip(AXES, (F.log("slice_thickness"), F.col("kvp"), F.log("numberofimages")))
    )
    stats = ct_series.agg(
        *[
            F.struct(F.avg(value), F.stddev_pop(value), F.min(value) < F.max(value))
            for value in raw_features.values()
        ]
    ).first()
    return settings.withColumns(
        {
            axis: (value - mean) / stddev if has_variance else F.lit(0.0)
            for (axis, value), (mean, stddev, has_variance) in zip(
                raw_features.items(), stats
            )
        }
    )


def _build_training_set(
    points: DataFrame, n_points: int, total_weight: int
) -> DataFrame:
    """Replicate points into rows of roughly equal weight, partitioned and sorted deterministically by value.

    MLlib samples its initial centroids by row position and ignores weights. Without replication, most
    centroids would be drawn from the many rare settings of a large catalog.
    """
    target_rows = min(PIECES_PER_POINT * n_points, total_weight, MAX_PIECES)
    n_replicas = F.ceil(F.col("weight") * (target_rows / total_weight))
    replicated = points.withColumns(
        {
            "piece": F.explode(F.sequence(F.lit(1), n_replicas)),
            "weight": F.col("weight") / n_replicas,
        }
    )
    n_partitions = (target_rows + n_points) // PIECES_PER_PARTITION + 1
    key_cols = [*SETTING_COLUMNS, "piece"]
    return durable_checkpoint(
        replicated.repartition(n_partitions, *key_cols).sortWithinPartitions(*key_cols)
    )


def _fit_best_model(train_df: DataFrame, n_clusters: int) -> KMeansModel:
    estimators = [
        KMeans(k=n_clusters, seed=seed, weightCol="weight", predictionCol="family")
        for seed in SEEDS
    ]
    with ThreadPoolExecutor(len(estimators)) as pool:
        models = list(pool.map(lambda estimator: estimator.fit(train_df), estimators))
    return min(models, key=lambda model: round(model.summary.trainingCost, 3))

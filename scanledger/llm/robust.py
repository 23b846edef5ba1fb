"""Minimum covariance determinant (MCD) estimation for many groups at once, using DataFrame functions.

An estimate is a row with the group's `size`, its `center`, the Cholesky `factor` of its covariance (the
lower triangle in row-major order) and the log-determinant of that covariance. It is refined with the
concentration steps (C-steps) of Rousseeuw and Van Driessen: keep the points nearest to the estimate and refit.

Each step takes one pass. Points are pre-aggregated into narrow distance bins (shells) before the shuffle, so
a group of any size reduces to a few hundred rows. The nearest bins are then selected up to the support fraction.
When there are too many estimates to broadcast, the skew join splits the large groups.
"""

import math
import operator
from functools import reduce
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scanledger.llm.documents import store
from scanledger.operators.keyed import skew_join

_SHELLS_PER_LOG = 64


def chi_square_quantile(share: float, degrees_of_freedom: int) -> float:
    """Return the chi-square quantile at probability `share`, using the Wilson-Hilferty approximation."""
    variance = 2 / (9 * degrees_of_freedom)
    return (
        degrees_of_freedom
        * (1 - variance + NormalDist().inv_cdf(share) * math.sqrt(variance)) ** 3
    )


def _consistency_factor(support_fraction: float, size: int) -> float:
    """Return the ratio of a normal distribution's covariance to that of its central `support_fraction`."""
    variance = 2 / (9 * (size + 2))
    cube_root = (chi_square_quantile(support_fraction, size) / (size + 2)) ** (1 / 3)
    return support_fraction / NormalDist(1 - variance, math.sqrt(variance)).cdf(
        cube_root
    )


def fit_mcd(
    points: DataFrame,
    min_stddevs: list[float],
    support_fraction: float = 0.75,
    max_steps: int = 12,
    tolerance: float = 0.02,
) -> DataFrame:
    """Fit an MCD estimate per `group` from the most concentrated `support_fraction` of its vectors in `x`.

    `min_stddevs` regularize the diagonal, keeping the covariance non-singular when most points have the same
    value in a dimension. C-steps run from two initializations, the mean and the coordinate-wise median, until no
    log-determinant decreases by more than `tolerance`. The estimate with the smaller determinant is returned.
    """
    n_dims = len(min_stddevs)
    mean_estimates = _estimates_from_moments(
        points.groupBy("group")
        .agg(*_moment_aggregates(n_dims))
        .withColumn("start", F.lit("mean")),
        min_stddevs,
        1.0,
    )
    estimates = store(
        mean_estimates.unionByName(_initial_median_estimates(points, min_stddevs))
    )
    for _ in range(max_steps):
        previous = estimates.select("group", "start", F.col("log_det").alias("before"))
        estimates = store(
            _run_concentration_step(points, estimates, min_stddevs, support_fraction)
        )
        if (
            not estimates.join(previous, ["group", "start"])
            .filter(F.expr("before - log_det") > tolerance)
            .count()
        ):
            break
    best_estimate = F.min_by(
        F.struct("size", "center", "factor", "log_det"),
        F.struct(F.round("log_det", 9), "start"),
    )
    return (
        estimates.groupBy("group")
        .agg(best_estimate.alias("best"))
        .select("group", "best.*")
    )


def with_mahalanobis_distance(df: DataFrame, size: int) -> DataFrame:
    """Add the squared Mahalanobis `distance` of each row's `x` from the estimate in the same row."""
    whitened = [F.col(f"z{i}") for i in range(size)]
    for i in range(size):
        factor_row = [F.col("factor")[i * (i + 1) // 2 + j] for j in range(i + 1)]
        residual = F.col("x")[i] - F.col("center")[i] - _dot(factor_row[:i], whitened)
        df = df.withColumn(f"z{i}", residual / factor_row[i])
    return df.withColumn("distance", _dot(whitened, whitened)).drop(
        *(f"z{i}" for i in range(size))
    )


def _run_concentration_step(
    points: DataFrame,
    estimates: DataFrame,
    min_stddevs: list[float],
    support_fraction: float,
) -> DataFrame:
    n_dims = len(min_stddevs)
    distance_bin = F.floor(F.log1p("distance") * _SHELLS_PER_LOG).alias("shell")
    distances = with_mahalanobis_distance(
        skew_join(points, estimates, "group", "inner"), n_dims
    )
    bin_moments = distances.groupBy("group", "start", distance_bin).agg(
        *_moment_aggregates(n_dims)
    )
    window = Window.partitionBy("group", "start")
    n_closer = F.sum("size").over(window.orderBy("shell")) - F.col("size")
    # Give the bin at the support cutoff a fractional weight so that tied points are treated equally.
    weight = F.least(
        F.lit(1.0),
        (support_fraction * F.sum("size").over(window) - n_closer) / F.col("size"),
    )
    weighted_sums = [
        (F.sum(F.col(name) * F.col("weight")) / support_fraction).alias(name)
        for name in bin_moments.columns[3:]
    ]
    support_moments = (
        bin_moments.withColumn("weight", weight)
        .filter("weight > 0")
        .groupBy("group", "start")
        .agg(*weighted_sums)
    )
    return _estimates_from_moments(
        support_moments, min_stddevs, _consistency_factor(support_fraction, n_dims)
    )


def _initial_median_estimates(points: DataFrame, min_stddevs: list[float]) -> DataFrame:
    """Build initial estimates from histogram medians and interquartile ranges, with `min_stddevs` as bin widths."""
    bin_width = F.lit(min_stddevs)[F.col("axis")]
    values = points.select("group", F.posexplode("x").alias("axis", "value"))
    bins = values.groupBy(
        "group",
        "axis",
        (F.round(F.col("value") / bin_width) * bin_width).alias("value"),
    ).count()
    quartiles = bins.groupBy("group", "axis").agg(
        F.percentile("value", [0.25, 0.5, 0.75], F.col("count")).alias("q")
    )
    axis_stats = F.struct(
        "axis",
        F.col("q")[1].alias("median"),
        (F.expr("q[2] - q[0]") + bin_width).alias("spread"),
    )
    factor_entries = [
        F.col("axes.spread")[i] if i == j else F.lit(0.0)
        for i, j in _lower_triangle_indices(len(min_stddevs))
    ]
    return (
        quartiles.groupBy("group")
        .agg(F.sort_array(F.collect_list(axis_stats)).alias("axes"))
        .select(
            "group",
            F.col("axes.median").alias("center"),
            F.array(*factor_entries).alias("factor"),
        )
        .withColumns(
            {
                "start": F.lit("median"),
                "size": F.lit(None).cast("long"),
                "log_det": F.lit(math.inf),
            }
        )
    )


def _moment_aggregates(size: int) -> list[Column]:
    sums = [F.expr(f"sum(x[{i}]) AS s{i}") for i in range(size)]
    products = [
        F.expr(f"sum(x[{i}] * x[{j}]) AS s{i}_{j}")
        for i, j in _lower_triangle_indices(size)
    ]
    return [F.count("*").alias("size"), *sums, *products]


def _estimates_from_moments(
    moments: DataFrame, min_stddevs: list[float], correction: float
) -> DataFrame:
    n_dims = len(min_stddevs)
    means = [F.expr(f"s{i} / size") for i in range(n_dims)]
    factor_rows = [[F.col(f"l{i}_{j}") for j in range(i + 1)] for i in range(n_dims)]

    def residual_cov(i: int, j: int) -> Column:
        return (F.expr(f"s{i}_{j} / size") - means[i] * means[j]) * correction - _dot(
            factor_rows[i], factor_rows[j][:j]
        )

    for j in range(n_dims):
        moments = moments.withColumn(
            f"l{j}_{j}",
            F.sqrt(F.greatest(residual_cov(j, j), F.lit(0.0)) + min_stddevs[j] ** 2),
        )
        moments = moments.withColumns(
            {
                f"l{i}_{j}": residual_cov(i, j) / factor_rows[j][j]
                for i in range(j + 1, n_dims)
            }
        )
    return moments.select(
        "group",
        "start",
        F.round("size").cast("long").alias("size"),
        F.array(*means).alias("center"),
        F.array(*(entry for row in factor_rows for entry in row)).alias("factor"),
        (2 * F.log(reduce(operator.mul, (row[-1] for row in factor_rows)))).alias(
            "log_det"
        ),
    )


def _lower_triangle_indices(size: int) -> list[tuple[int, int]]:
    return [(i, j) for i in range(size) for j in range(i + 1)]


def _dot(left: list[Column], right: list[Column]) -> Column:
    return reduce(operator.add, map(operator.mul, left, right), F.lit(0.0))

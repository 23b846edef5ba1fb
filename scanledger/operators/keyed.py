"""Join, aggregation and deduplication helpers that tolerate key skew."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanledger.scratch import materialize


def deduplicate_by_seq(log: DataFrame, *columns: str) -> DataFrame:
    """Select `seq` and the given columns and deduplicate. Assumes log rows with the same `seq` are identical."""
    return log.select("seq", *columns).distinct()


def latest_per_key(
    rows: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str] = ("seq",)
) -> DataFrame:
    """Return the latest row for each key, ordered by `order_cols`.

    Using an aggregate reduces each key to one row per task before the shuffle, and supports streaming.
    """
    values = F.struct(*[name for name in rows.columns if name not in key_cols])
    return (
        rows.groupBy(*key_cols)
        .agg(F.max_by(values, F.struct(*order_cols)).alias("row"))
        .select(*key_cols, "row.*")
    )


def skew_join(
    rows: DataFrame, other: DataFrame, on: str | list[str], how: str = "left"
) -> DataFrame:
    """Perform an equi-join that lets adaptive query execution (AQE) split skewed partitions of `rows`.

    Spark does not split a join that shares its partitioning with an upstream or downstream aggregate on
    the same key. Adding the key's hash to the join keys gives the join its own partitioning without
    changing the result. The join keys must have the same types on both sides.
    """
    join_keys = [on] if isinstance(on, str) else on
    left, right = (
        df.withColumn("_key_hash", F.xxhash64(*join_keys)) for df in (rows, other)
    )
    return left.join(right, [*join_keys, "_key_hash"], how).drop("_key_hash")


def hint_shuffle_join(lookup: DataFrame) -> DataFrame:
    """Hint a shuffle hash join to avoid broadcasting a narrow right side with one row per key.

    Spark estimates size from file sizes, and sorted keys compress so well that it would broadcast millions
    of rows. A shuffle hash join also avoids sorting the other side, which may be wide.
    """
    return lookup.hint("shuffle_hash")


def skew_safe_left_join(parents: DataFrame, children: DataFrame, on: str) -> DataFrame:
    """Left join `parents` to `children` when `children` may be heavily skewed on the join key.

    Spark cannot split skewed partitions on the right side of a left join, but can on both sides of an inner join.
    """
    unmatched_parents = skew_join(
        parents, children.select(on).distinct(), on, "left_anti"
    )
    return union_by_name(skew_join(parents, children, on, "inner"), unmatched_parents)


def flag_members(
    rows: DataFrame, column: str, members: DataFrame, flag_col: str
) -> DataFrame:
    """Add a boolean `flag_col` indicating whether the value of `column` occurs in the single column of `members`."""
    lookup = members.toDF(column).distinct().withColumn(flag_col, F.lit(True))
    return skew_join(rows, lookup, column).select(
        *rows.columns, F.col(flag_col).isNotNull().alias(flag_col)
    )


def skew_safe_semi_join(rows: DataFrame, other: DataFrame, join_key: str) -> DataFrame:
    """Return the rows whose `join_key` has a match in `other`. The key may be skewed on both sides."""
    return skew_join(
        rows, other.select(join_key).distinct(), join_key, "left_semi"
    ).select(*rows.columns)


def find_duplicate_candidates(rows: DataFrame, column: str) -> DataFrame:
    """Return the rows with a duplicate non-null value in `column`. Hash collisions may add false positives.

    When most values are unique, this prefilter avoids shuffling and sorting nearly all rows downstream:
    only hashes are counted, and the duplicates are materialized so Spark knows their size when planning the join.
    """
    hashed = rows.filter(F.col(column).isNotNull()).withColumn(
        "_hash", F.xxhash64(column)
    )
    duplicate_hashes = materialize(
        hashed.groupBy("_hash").count().filter(F.col("count") > 1).select("_hash")
    )
    return hashed.join(duplicate_hashes, "_hash").drop("_hash")


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)

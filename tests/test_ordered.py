import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from scanledger.operators import ordered
from scanledger.operators.acquisitions import exact_median
from scanledger.operators.identity import connected_components
from tests.builders import rows

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture
def skewed(spark):
    """Half the rows share one key and a quarter have a null key, so both groups span several partitions."""
    return spark.range(600).selectExpr(
        "CASE WHEN id % 2 = 0 THEN 7 WHEN id % 4 = 1 THEN id % 23 END AS key",
        "xxhash64(id) AS place",
        "nullif(id * 37 % 11, 3) AS value",
    )


@pytest.mark.parametrize("group_by", [["key"], []])
def test_running_aggregates_match_window_functions(skewed, group_by):
    window = Window.partitionBy(*group_by).orderBy("place")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    following = window.rowsBetween(1, Window.unboundedFollowing)
    expected_df = skewed.select(
        "*",
        F.count("*").over(preceding),
        F.coalesce(F.sum("value").over(following), F.lit(0)),
        F.lag("place").over(window),
        F.lead("place").over(window),
        F.min("value").over(preceding),
    )
    actual_df = ordered.with_running_aggregates(
        skewed,
        group_by,
        ["place"],
        earlier=ordered.running_count_before(),
        rest=ordered.running_sum_after("value"),
        previous=ordered.running_max_before("place"),
        following=ordered.running_min_after("place"),
        least=ordered.running_min_before("value"),
    )
    assert rows(actual_df) == rows(expected_df)


def test_row_number_orders_by_utf8_bytes_with_nulls_first(spark):
    texts = [None, "", "B", "a", "￿", "\U0001f600"]
    numbered_df = ordered.with_row_number(
        spark.createDataFrame([(text,) for text in reversed(texts)], "t string"), ["t"]
    )
    assert rows(numbered_df, "position", "t") == list(enumerate(texts, 1))


def test_row_number_handles_empty_input(skewed):
    assert rows(ordered.with_row_number(skewed.limit(0), ["place"])) == []


def test_exact_median_matches_builtin_median(skewed):
    expected_df = skewed.groupBy("key").agg(F.median("value"))
    assert rows(exact_median(skewed, ["key"], "value")) == rows(expected_df)


def test_connected_components_of_long_chain_star_and_pair(spark):
    edges = (
        [(n, n + 1) for n in range(300)]
        + [(1000, n) for n in range(1001, 1200)]
        + [(2000, 2001), (3000, 3000)]
    )
    random.Random(1).shuffle(edges)
    nodes_by_component = {}
    for node, component in rows(
        connected_components(spark.createDataFrame(edges, "a int, b int"))
    ):
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(nodes_by_component.values()) == [
        list(range(301)),
        list(range(1000, 1200)),
        [2000, 2001],
    ]

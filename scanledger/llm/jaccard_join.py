"""An exact similarity self-join on word shingles, using Jaccard distance as the metric.

Let d = 1 - similarity, and let e be the maximum distance between linked points:

1. Identical sets are deduplicated to one point, and the most central point of each similar group becomes a pivot.
2. A point's *home* is its nearest pivot. Points with the same home form a Voronoi region.
3. By the triangle inequality, x can link into the region of p only if d(x, p) is at most both
   d(x, home) + 2e and the region's radius + e. It is replicated into exactly those regions.
4. Each region is joined independently, recursively and exactly (`region_join`). Regions too large for one
   task are split into tiles first.

Unrelated texts are all about distance 1 apart, so using a few global pivots would replicate every point to
every region, while comparing every point against many pivots would be quadratic. Steps 2 and 3 therefore run
within each blocking group (a `circle`, see `shingles`), using only its members' pivots. Every linked pair
shares at least one blocking group.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scanledger.llm.blocks import BLOCK_BYTES
from scanledger.llm.documents import (
    hint_shuffle_hash,
    hash_partition_id,
    store,
    select_texts,
)
from scanledger.llm.region_join import DISTANCE_TOLERANCE, join_tile
from scanledger.llm.shingles import screen_candidates
from scanledger.operators.identity import connected_components
from scanledger.operators.keyed import skew_join, union_by_name
from scanledger.scratch import durable_checkpoint, scratch_scope

# Each point counts as at least this many shingles when sizing tiles, which bounds the pairs per tile for short texts.
_MIN_WEIGHT = 512

_JOIN_RESULT_SCHEMA = "doc_id long, root long, n_links long"


def jaccard_join(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    count_links: bool = True,
    block_bytes: int = BLOCK_BYTES,
    tile_shingles: int = 1 << 18,
) -> DataFrame:
    """Return each document's `doc_id`, `n_shingles`, `component_id` and, with `count_links`, its link count `n_links`.

    Two documents are linked if their shingle sets (`shingle_words` words per shingle, ASCII-lowercased) have a
    Jaccard similarity of at least `percent`. `component_id` is the minimum ID in the connected component. A text
    shorter than `shingle_words` forms a single shingle, and a text with no words has no links. See the package
    documentation for other edge cases.

    Counting requires evaluating every link. Without it, points linked to their pivot are known to be connected
    and are not compared with each other, so even a very large cluster of near-duplicates takes linear time.
    """
    if not 0 < percent <= 100:
        raise ValueError("percent must be between 1 and 100")
    is_linked = 100 * F.col("shared") >= percent * F.col("union")
    with scratch_scope(docs.sparkSession):
        shingle_sets = store(
            screen_candidates(select_texts(docs), shingle_words, percent, block_bytes)
        )
        candidates = shingle_sets.filter("digest IS NOT NULL")
        shingles = candidates.select("doc_id", "shingles")
        grouped_sets = candidates.groupBy(
            "digest", "n_shingles", "circles", "nominee", "centrality"
        )
        points = store(
            grouped_sets.agg(
                F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")
            )
        )

        members = _regions(
            _compute_pivot_distances(_assign_candidate_pivots(points), shingles),
            1 - percent / 100,
        )
        join_sides = members.withColumn(
            "is_left", F.col("is_home") if count_links else ~is_linked
        )
        tiles = _split_into_tiles(join_sides, shingles, tile_shingles).groupBy(
            "pivot", "row", "column"
        )
        joined = store(
            tiles.applyInArrow(
                lambda tile: join_tile(tile, percent), _JOIN_RESULT_SCHEMA
            )
        )

        links = joined.select("doc_id", "root").union(
            members.filter(is_linked).select("doc_id", "pivot")
        )
        labeled_sets = store(_label_distinct_sets(points, links, joined))
        linked = (
            candidates.select("doc_id", "n_shingles", "digest")
            .join(labeled_sets, "digest")
            .drop("digest")
        )
        singletons = shingle_sets.filter("digest IS NULL").selectExpr(
            "doc_id", "n_shingles", "doc_id", "0L"
        )
        return durable_checkpoint(
            linked.union(singletons)
            if count_links
            else linked.union(singletons).drop("n_links")
        )


def _assign_candidate_pivots(points: DataFrame) -> DataFrame:
    """Pair each point with the `pivot` of every member of its blocking groups (`circles`), skipping singleton groups."""
    most_central = F.max_by("doc_id", F.struct("centrality", "copies", "doc_id")).alias(
        "pivot"
    )
    assignments = skew_join(
        points, points.groupBy("nominee").agg(most_central), "nominee", "inner"
    )
    pivot_counts = (
        assignments.select(F.explode("circles").alias("circle"), "pivot")
        .groupBy("circle", "pivot")
        .count()
    )
    pivots = pivot_counts.withColumn(
        "members", F.sum("count").over(Window.partitionBy("circle"))
    ).filter("members > 1")
    pairs = skew_join(
        points.withColumn("circle", F.explode("circles")), pivots, "circle", "inner"
    )
    return pairs.groupBy("doc_id", "copies", "pivot").agg(
        F.collect_set("circle").alias("circles")
    )


def _compute_pivot_distances(pairs: DataFrame, shingles: DataFrame) -> DataFrame:
    """Compute the exact overlap and Jaccard `distance` for each (`doc_id`, `pivot`) pair."""
    return (
        shingles.join(hint_shuffle_hash(pairs), "doc_id")
        .join(shingles.toDF("pivot", "others").hint("merge"), "pivot")
        .withColumns(
            {
                "n_shingles": F.size("shingles"),
                "shared": F.size(F.array_intersect("shingles", "others")),
            }
        )
        .withColumn("union", F.col("n_shingles") + F.size("others") - F.col("shared"))
        .withColumn("distance", 1 - F.col("shared") / F.col("union"))
        .drop("shingles", "others")
    )


def _regions(pivot_distances: DataFrame, max_distance: float) -> DataFrame:
    """Assign each point to its home `pivot` in each blocking group (`is_home`) and to every region it could link into.

    A pair can therefore appear in several regions. `regions` and `earlier_homes` let all but the first detect this.
    """
    home = F.min(F.struct("distance", "pivot")).over(
        Window.partitionBy("doc_id", "circle")
    )
    nearby_pivots = store(
        pivot_distances.withColumn("circle", F.explode("circles"))
        .drop("circles")
        .withColumn("home", home)
        .withColumn("is_home", F.expr("pivot = home.pivot"))
        .filter(
            F.col("distance")
            <= F.col("home.distance") + 2 * max_distance + DISTANCE_TOLERANCE
        )
    )
    radii = (
        nearby_pivots.filter("is_home")
        .groupBy("circle", "pivot")
        .agg(F.max("distance").alias("radius"))
    )
    doc_window = Window.partitionBy("doc_id")
    preceding_window = doc_window.orderBy("pivot").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return store(
        skew_join(nearby_pivots, radii, ["circle", "pivot"], "inner")
        .filter(
            F.col("distance") <= F.col("radius") + max_distance + DISTANCE_TOLERANCE
        )
        .repartition("doc_id")
        .groupBy("doc_id", "copies", "n_shingles", "pivot", "shared", "union")
        .agg(F.bool_or("is_home").alias("is_home"))
        .withColumn("regions", F.collect_list("pivot").over(doc_window))
        .withColumn(
            "earlier_homes",
            F.collect_list(F.when(F.col("is_home"), F.col("pivot"))).over(
                preceding_window
            ),
        )
    )


def _split_into_tiles(
    members: DataFrame, shingles: DataFrame, tile_shingles: int
) -> DataFrame:
    """Split regions into tile grids, replicating each left-side member across a row and every member down a column."""
    weight = F.greatest("n_shingles", F.lit(_MIN_WEIGHT))

    def count_tiles(condition: Column) -> Column:
        return F.least(
            F.ceil(F.sum(F.when(condition, weight)) / tile_shingles),
            F.count_if(condition),
        ).cast("int")

    def make_cell(row: Column, column: Column, is_left: bool) -> Column:
        return F.struct(
            row.alias("row"), column.alias("column"), F.lit(is_left).alias("is_left")
        )

    grids = members.groupBy("pivot").agg(
        count_tiles(F.col("is_left")).alias("rows"),
        count_tiles(F.lit(True)).alias("columns"),
        F.count("*").alias("size"),
    )
    row = hash_partition_id(F.col("rows"), "doc_id")
    column = hash_partition_id(F.col("columns"), "doc_id")
    row_cells = F.transform(
        F.sequence(F.lit(0), F.col("columns") - 1), lambda i: make_cell(row, i, True)
    )
    column_cells = F.transform(
        F.sequence(F.lit(0), F.col("rows") - 1), lambda i: make_cell(i, column, False)
    )
    cells = F.when(F.col("is_left"), F.concat(row_cells, column_cells)).otherwise(
        column_cells
    )
    members_with_grid = skew_join(
        members, grids.filter("rows > 0 AND size > 1"), "pivot", "inner"
    )
    return (
        shingles.join(hint_shuffle_hash(members_with_grid), "doc_id")
        .select(
            "pivot",
            "doc_id",
            "copies",
            "shingles",
            "regions",
            "earlier_homes",
            F.inline(cells),
        )
        .withColumn(
            "regions",
            F.when(F.col("is_left"), F.col("earlier_homes")).otherwise(
                F.col("regions")
            ),
        )
        .drop("earlier_homes")
    )


def _label_distinct_sets(
    points: DataFrame, links: DataFrame, joined: DataFrame
) -> DataFrame:
    """Return `digest`, `component_id` and `n_links` for each distinct shingle set."""
    labels = connected_components(links).toDF("doc_id", "label")
    component_ids = labels.groupBy("label").agg(F.min("doc_id").alias("component_id"))
    partial_results = union_by_name(
        points.selectExpr(
            "doc_id", "digest", "doc_id AS component_id", "copies - 1 AS n_links"
        ),
        skew_join(labels, component_ids, "label", "inner"),
        joined.select("doc_id", "n_links"),
    )
    agg_exprs = [
        F.max("digest").alias("digest"),
        F.min("component_id").alias("component_id"),
    ]
    return (
        partial_results.groupBy("doc_id")
        .agg(*agg_exprs, F.sum("n_links").alias("n_links"))
        .drop("doc_id")
    )

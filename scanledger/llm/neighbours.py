"""Approximate nearest neighbour search by inner product, using a k-means tree and best-bin-first traversal.

    index = build_index(embeddings)
    search(index, queries, k=20)

Both inputs need `vec_id` and `embedding` columns. A vector is ignored if it is null or zero, has a null or
non-finite component, or does not match the most common dimension among indexed vectors. Rows with a null id
are dropped, and duplicate ids keep the greatest vector. The result is empty if there are no vectors or queries.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scanledger.llm import arrays
from scanledger.llm.blocks import pack_rows
from scanledger.llm.documents import deduplicate_by_key, hash_partition_id, store
from scanledger.llm.kmeans_tree import KMeansTree

_MATCHES_SCHEMA = "query_id long, vec_id long, score double, leaf int"
_SCORE_BATCH_SIZE = 1 << 21


@dataclass(frozen=True)
class VectorIndex:
    """A k-means tree, the valid vectors with their assigned `leaf`, and the vector count of each leaf node."""

    rows: DataFrame
    tree: KMeansTree
    sizes: np.ndarray


def build_index(
    vectors: DataFrame,
    branching: int = 16,
    leaf_size: int = 32,
    sample_values: int = 1 << 22,
) -> VectorIndex:
    """Fit the tree on at most `sample_values` vector components, sampled by id hash, and index all valid vectors."""
    valid_vectors = _filter_valid_vectors(vectors)
    dimension_counts = valid_vectors.groupBy(
        F.size("embedding").alias("length")
    ).count()
    dimension, n_vectors = dimension_counts.orderBy(
        F.desc("count"), "length"
    ).first() or (1, 0)
    valid_vectors = valid_vectors.filter(F.size("embedding") == dimension)
    sample = (
        _to_embedding_matrix(
            _sample_vectors(
                valid_vectors, n_vectors, max(sample_values // dimension, 1)
            )
        )
        if n_vectors
        else np.ones((1, 1))
    )
    tree = KMeansTree(sample, branching, leaf_size)

    def assign_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            batch.append_column(
                "leaf", pa.array(tree.leaves_of(_to_embedding_matrix(batch)))
            )
            for batch in batches
        )

    indexed_vectors = store(
        valid_vectors.mapInArrow(
            assign_leaves, "vec_id long, embedding array<double>, leaf int"
        )
    )
    leaf_sizes = dict(indexed_vectors.groupBy("leaf").count().collect())
    return VectorIndex(
        indexed_vectors,
        tree,
        np.array([leaf_sizes.get(node, 0) for node in range(len(tree))]),
    )


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    recall: float = 0.95,
    calibration_queries: int = 200,
    shard_rows: int = 1 << 14,
) -> DataFrame:
    """Find the approximate top `k` neighbours of each query, excluding self-matches.

    Returns `query_id`, `rank`, `vec_id` and the exact `score`, with ties broken by ascending id.

    The number of leaves visited per query is calibrated so that a sample of `calibration_queries` queries
    reaches `recall` against brute force; more are visited if needed to return `k` results. Each task compares
    one block of `shard_rows` queries with one shard of that many vectors; a large leaf spans several shards.
    """
    queries = _filter_valid_vectors(queries).filter(
        F.size("embedding") == index.tree.centers.shape[1]
    )
    n_queries = queries.count()
    n_visits = calibrate_leaf_visits(
        index, _sample_vectors(queries, n_queries, calibration_queries), k, recall
    )
    n_blocks = max(1, math.ceil(n_queries / shard_rows))
    tree = index.tree
    leaf_sizes = index.sizes
    leaf_offsets = arrays.lengths_to_offsets(index.sizes)

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (
            input_batch.slice(start, 128)
            for input_batch in batches
            for start in range(0, len(input_batch), 128)
        ):
            routes = []
            for query in _to_embedding_matrix(batch):
                leaves = _select_leaves_to_visit(
                    tree, leaf_sizes, query, n_visits, k + 1
                )
                first_shards = leaf_offsets[leaves] // shard_rows
                shard_counts = (
                    (leaf_offsets[leaves + 1] - 1) // shard_rows - first_shards + 1
                )
                routes.append(
                    pack_rows(
                        pa.table({"leaves": leaves.repeat(shard_counts)}),
                        arrays.concat_ranges(first_shards, shard_counts),
                        "shard",
                    )
                )
            replicated_queries = batch.take(
                np.repeat(np.arange(len(batch)), [len(route) for route in routes])
            )
            shard_ids, leaves = (
                column.combine_chunks() for column in pa.concat_tables(routes).columns
            )
            yield replicated_queries.append_column("shard", shard_ids).append_column(
                "leaves", leaves
            )

    @F.arrow_udf("int")
    def assign_shard(leaves: pa.Array, hashes: pa.Array) -> pa.Array:
        positions = (
            leaf_offsets[leaves.to_numpy()]
            + hashes.to_numpy() % leaf_sizes[leaves.to_numpy()]
        )
        return pa.array(positions // shard_rows, pa.int32())

    routed_queries = queries.mapInArrow(
        route_queries,
        "vec_id long, embedding array<double>, shard int, leaves array<int>",
    )
    query_groups = routed_queries.withColumn(
        "block", hash_partition_id(n_blocks, "vec_id")
    ).groupBy("shard", "block")
    sharded_vectors = index.rows.withColumn(
        "shard", assign_shard("leaf", F.xxhash64("vec_id"))
    )
    vector_groups = sharded_vectors.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))
    ).groupBy("shard", "block")
    matches = query_groups.cogroup(vector_groups).applyInArrow(
        lambda query_block, candidates: _find_top_k_matches(query_block, candidates, k),
        _MATCHES_SCHEMA,
    )
    return _rank_top_k(matches, k).select("query_id", "rank", "vec_id", "score")


def calibrate_leaf_visits(
    index: VectorIndex, queries: pa.Table, k: int, recall: float
) -> int:
    """Increase the number of leaf visits until mean recall on `queries`, minus two standard errors, reaches `recall`."""
    if not len(queries):
        return 1

    def brute_force_search(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _find_top_k_matches(queries, pa.table(batch), k).to_batches()

    ground_truth = _rank_top_k(
        index.rows.mapInArrow(brute_force_search, _MATCHES_SCHEMA), k
    )
    true_leaves_by_query = dict(
        ground_truth.groupBy("query_id").agg(F.collect_list("leaf")).collect()
    )
    leaf_ranks = []
    for query_id, query in zip(
        queries["vec_id"].to_pylist(), _to_embedding_matrix(queries)
    ):
        if query_id in true_leaves_by_query:
            visit_order = _select_leaves_to_visit(
                index.tree, index.sizes, query, len(index.tree), 0
            )
            leaf_ranks.append(
                arrays.look_up(
                    np.array(true_leaves_by_query[query_id], np.int32), visit_order
                )
            )
    n_visits = 1
    while leaf_ranks:
        recalls = np.array([(ranks < n_visits).mean() for ranks in leaf_ranks])
        if recalls.mean() - 2 * recalls.std() / math.sqrt(len(recalls)) >= min(
            recall, 1
        ):
            break
        n_visits = math.ceil(n_visits * 1.1)
    return n_visits


def _select_leaves_to_visit(
    tree: KMeansTree,
    leaf_sizes: np.ndarray,
    query: np.ndarray,
    min_leaves: int,
    rows_needed: int,
) -> np.ndarray:
    """Return the best `min_leaves` non-empty leaves, adding more until they contain `rows_needed` vectors in total."""
    leaves = []
    for leaf in filter(leaf_sizes.item, tree.best_bins(query)):
        leaves.append(leaf)
        rows_needed -= leaf_sizes.item(leaf)
        if len(leaves) >= min_leaves and rows_needed <= 0:
            break
    return np.array(leaves, np.int32)


def _find_top_k_matches(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Return the top `k` candidates for each query, restricted to its `leaves` if that column is present."""
    candidates = candidates.sort_by("leaf")
    vec_ids = candidates["vec_id"].to_numpy()
    leaves = candidates["leaf"].to_numpy()
    vectors = _to_embedding_matrix(candidates)
    matches = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    batch_size = max(1, _SCORE_BATCH_SIZE // max(len(candidates), 1))
    for batch in (
        queries.slice(start, batch_size)
        for start in range(0, len(queries) if len(candidates) else 0, batch_size)
    ):
        query_vectors = _to_embedding_matrix(batch)
        query_ids = batch["vec_id"].to_numpy()
        has_leaves = "leaves" in batch.column_names
        scores = (
            _score_visited_leaves(query_vectors, batch["leaves"], vectors, leaves)
            if has_leaves
            else query_vectors @ vectors.T
        )
        scores[query_ids[:, None] == vec_ids] = -np.inf
        thresholds = np.partition(scores, -min(k, len(vec_ids)), axis=1)[
            :, -min(k, len(vec_ids))
        ]
        for query_id, query, approx_scores, threshold in zip(
            query_ids, query_vectors, scores, thresholds
        ):
            # Rounding in a matrix product varies by position. Rescore so identical vectors get identical scores.
            shortlist = np.flatnonzero(
                (approx_scores > -np.inf)
                & (approx_scores >= threshold - 1e-9 * abs(threshold))
            )
            exact_scores = (vectors[shortlist] * query).sum(axis=1)
            top_indices = np.lexsort([vec_ids[shortlist], -exact_scores])[:k]
            matches.append(
                (
                    np.full(len(top_indices), query_id),
                    shortlist[top_indices],
                    exact_scores[top_indices],
                )
            )
    query_ids, top_indices, scores = map(np.concatenate, zip(*matches))
    return pa.table(
        {
            "query_id": query_ids,
            "vec_id": vec_ids[top_indices],
            "score": scores,
            "leaf": leaves[top_indices],
        }
    )


def _score_visited_leaves(
    queries: np.ndarray,
    query_leaves: pa.Array,
    vectors: np.ndarray,
    vector_leaves: np.ndarray,
) -> np.ndarray:
    """Compute each query's inner products with the vectors in its visited leaves; all other scores are -inf."""
    scores = np.full((len(queries), len(vectors)), -np.inf)
    visited_leaves, offsets = arrays.from_list_array(query_leaves)
    order = np.argsort(visited_leaves)
    distinct_leaves, group_starts = np.unique(visited_leaves[order], return_index=True)
    leaf_ranges = zip(
        vector_leaves.searchsorted(distinct_leaves),
        vector_leaves.searchsorted(distinct_leaves, "right"),
    )
    for query_indices, (start, end) in zip(
        np.split(arrays.offsets_to_row_indices(offsets)[order], group_starts[1:]),
        leaf_ranges,
    ):
        scores[query_indices, start:end] = queries[query_indices] @ vectors[start:end].T
    return scores


def _rank_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return matches.withColumn("rank", rank).filter(F.col("rank") <= k)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    deduplicated = deduplicate_by_key(
        vectors.select("vec_id", F.col("embedding").cast("array<double>")),
        "vec_id",
        "embedding",
    )
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    return deduplicated.filter(
        is_finite & F.exists("embedding", lambda value: value != 0)
    )


def _sample_vectors(vectors: DataFrame, n_vectors: int, sample_size: int) -> pa.Table:
    """Sample at most `sample_size` of `n_vectors` rows, prefiltering by hash so each task need not send that many."""
    prefiltered = vectors.filter(
        hash_partition_id(max(n_vectors // (2 * sample_size), 1), "vec_id") == 0
    )
    return (
        prefiltered.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_size).toArrow()
    )


def _to_embedding_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    values, _ = arrays.from_list_array(rows["embedding"])
    return values.reshape(len(rows), -1 if len(rows) else 0)

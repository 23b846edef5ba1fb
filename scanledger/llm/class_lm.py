"""A Brown class-based bigram model: P(word | previous) = P(class | previous class) * P(word | class).

Word counts are exact over the full training corpus. The vocabulary stays in a DataFrame and is never
collected or broadcast. Classes are learned by exchange clustering over *units*: each word that reaches the
minimum count is its own unit, while words too rare to cluster individually share a unit with other words
that have the same suffix. Neighbour counts stay partitioned into buckets, where the units are reassigned.
Only the class count table and one class id per unit are shared across tasks.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanledger.llm import arrays, tallies
from scanledger.llm.blocks import (
    BLOCK_BYTES,
    DocumentBlocks,
    BucketLookup,
    pack_rows,
    pack_responses,
    unpack_rows,
)
from scanledger.llm.documents import store, count_text_bytes, select_texts
from scanledger.scratch import scratch_scope

# Terminates every text and is the context for its first word. Cannot collide with a word. Unit 0, alone in class 0.
END_TOKEN = "\n"

_BATCH_BYTES = 8 << 20

# Bucketing determines which units are reassigned in parallel, so the bucket count must not depend on cluster size.
_MIN_BUCKETS = 8

# A unit with this fraction of an average class's tokens is heavy: reassigning it affects other units' best class.
_HEAVY_UNIT_FRACTION = 0.02

_WORD_COUNTS_SCHEMA = "bucket int, word array<string>, count array<long>"
_KNOWN_WORDS_SCHEMA = (
    "block int, slot array<int>, count array<long>, unit array<int>, bucket int"
)
_SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)


@dataclass(frozen=True)
class Vocabulary:
    """Hash-bucketed vocabulary. `table` holds lists of `word`, `count` and dedicated `unit` (or -1) per bucket."""

    table: DataFrame
    buckets: int
    endings: int


@dataclass(frozen=True)
class WordClasses:
    """Unit-to-class assignments, log10 transition probabilities, and token and distinct word counts per class."""

    of_unit: np.ndarray
    transitions: np.ndarray
    tokens: np.ndarray
    words: np.ndarray


@dataclass(frozen=True)
class ClassModel:
    vocabulary: Vocabulary
    classes: WordClasses

    @property
    def train_tokens(self) -> int:
        return int(self.classes.tokens.sum())


class _TokenizedBlock(NamedTuple):
    """A block's texts as a ragged array of indices into `counts` and `units`, which have one entry per distinct word."""

    doc_ids: pa.Array
    tokens: np.ndarray
    bounds: np.ndarray
    counts: np.ndarray
    units: np.ndarray


def fit(
    docs: DataFrame,
    classes: int = 48,
    min_count: int = 20,
    endings: int = 1024,
    max_passes: int = 6,
) -> ClassModel:
    """Fit the model on all of `docs`. Words that occur at least `min_count` times are clustered individually."""
    docs = select_texts(docs)
    num_buckets = max(math.ceil(count_text_bytes(docs) / _BATCH_BYTES), _MIN_BUCKETS)
    vocabulary = Vocabulary(
        store(_count_words(docs, num_buckets, min_count, endings)), num_buckets, endings
    )
    words_df = vocabulary.table.select(F.inline(F.arrays_zip("unit", "count")))
    max_unit, total_tokens = (
        words_df.agg(F.max("unit"), F.sum("count")).fillna(0).first()
    )
    num_units = max(max_unit, endings) + 1
    # Safe to collect: at most 4 * num_buckets words can be this frequent.
    hot_units = (
        words_df.filter(F.col("count") * 4 * num_buckets > total_tokens)
        .toArrow()["unit"]
        .to_numpy()
    )
    with scratch_scope(docs.sparkSession):
        neighbours_df = store(
            _count_neighbours(
                docs,
                vocabulary,
                num_units,
                np.union1d(hot_units, np.arange(endings + 1)),
            )
        )
        unit_to_class, bigram_counts = _cluster_units(
            neighbours_df, num_units, num_buckets, classes, total_tokens, max_passes
        )

    token_counts = bigram_counts.sum(axis=0)
    # Smooth each row with `classes` pseudo-counts, distributed according to the overall class frequencies.
    smoothed = bigram_counts + classes * (token_counts + 1) / (token_counts + 1).sum()
    transitions = np.log10(smoothed / smoothed.sum(axis=1, keepdims=True))
    return ClassModel(
        vocabulary,
        WordClasses(
            unit_to_class,
            transitions,
            token_counts,
            _count_words_per_class(vocabulary, unit_to_class, classes),
        ),
    )


def score(
    docs: DataFrame, model: ClassModel, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return `n_tokens`, `n_known`, the log10 probabilities `base_score` and `score`, and `perplexity` per document.

    Tokens are the ASCII-lowercased words plus one end token; an empty or null text has only the end token.
    `base_score` uses an add-one unigram model. Emissions within each class are also add-one smoothed, with one
    pseudo-count reserved for unknown words. See the package documentation for other input edge cases.
    """
    classes = model.classes

    def score_block(block: _TokenizedBlock) -> pa.Table:
        doc_ids, tokens, offsets, counts, units = block
        word_to_class = classes.of_unit[units]
        unigram = np.log10(
            (counts + 1) / (classes.tokens.sum() + classes.words.sum() + 1)
        )
        emission = np.log10(
            (counts + 1) / (classes.tokens + classes.words + 1)[word_to_class]
        )
        transition = classes.transitions[
            np.roll(word_to_class[tokens], 1), word_to_class[tokens]
        ]
        token_metrics = {
            "n_known": np.sign(counts)[tokens],
            "base_score": unigram[tokens],
            "score": emission[tokens] + transition,
        }
        doc_metrics = {
            name: np.add.reduceat(values, offsets[:-1])
            for name, values in token_metrics.items()
        }
        return pa.table(
            {"doc_id": doc_ids, "n_tokens": np.diff(offsets), **doc_metrics}
        )

    scores_df = _map_blocks_with_vocabulary(
        DocumentBlocks(select_texts(docs), block_bytes),
        model.vocabulary,
        score_block,
        _SCORES_SCHEMA,
    )
    return scores_df.withColumn(
        "perplexity", F.pow(10, -F.col("score") / F.col("n_tokens"))
    )


def assign_word_units(
    words: pa.Array, dedicated_units: np.ndarray, endings: int
) -> np.ndarray:
    """Return each word's dedicated unit, falling back to a suffix unit (1 to `endings`) where that is -1."""
    units = dedicated_units.astype(np.int64)
    rare_words = words.filter(dedicated_units < 0)
    units[dedicated_units < 0] = np.where(
        pc.equal(rare_words, END_TOKEN),
        0,
        1 + _hash_to_buckets(pc.utf8_slice_codeunits(rare_words, -2), endings),
    )
    return units


def _map_blocks_with_vocabulary(
    blocks: DocumentBlocks,
    vocabulary: Vocabulary,
    block_fn: Callable[[_TokenizedBlock], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply `block_fn` to each tokenized block after looking up its words' counts and units in the vocabulary."""
    num_buckets = vocabulary.buckets
    endings = vocabulary.endings
    # Replicate each bucket to spread the lookups when the corpus is much larger than the training set.
    num_replicas = max(1, blocks.count // (4 * num_buckets))

    def extract_keys(block: pa.RecordBatch) -> tuple[pa.Table, np.ndarray]:
        words, _, _ = _tokenize(block["text"])
        requests = pa.table(
            {"word": words, "slot": np.arange(len(words), dtype=np.int32)}
        )
        return (
            requests,
            _hash_to_buckets(words, num_buckets) * num_replicas
            + block["block"][0].as_py() % num_replicas,
        )

    def build_responses(asked: DataFrame) -> DataFrame:
        first_replica = F.col("bucket") * num_replicas
        replicated_df = vocabulary.table.withColumn(
            "bucket",
            F.explode(F.sequence(first_replica, first_replica + num_replicas - 1)),
        )
        return (
            asked.groupBy("bucket")
            .cogroup(replicated_df.groupBy("bucket"))
            .applyInArrow(_lookup_known_words, _KNOWN_WORDS_SCHEMA)
        )

    def process_block(block: pa.RecordBatch, answers: pa.Table) -> pa.Table:
        words, tokens, offsets = _tokenize(block["text"])
        counts = np.zeros(len(words), np.int64)
        dedicated_units = np.full(len(words), -1)
        slots = answers["slot"].to_numpy()
        counts[slots], dedicated_units[slots] = (
            answers["count"].to_numpy(),
            answers["unit"].to_numpy(),
        )
        return block_fn(
            _TokenizedBlock(
                block["doc_id"],
                tokens,
                offsets,
                counts,
                assign_word_units(words, dedicated_units, endings),
            )
        )

    lookup = BucketLookup(
        extract_keys,
        "word array<string>, slot array<int>",
        build_responses,
        _deduplicate_word_requests,
        _expand_word_responses,
    )
    return blocks.consult(lookup, process_block, schema)


def _lookup_known_words(bucket: pa.Table, vocabulary: pa.Table) -> pa.Table:
    requests = unpack_rows(bucket)
    known_words = unpack_rows(vocabulary)
    return pack_responses(
        _build_lookup_responses(
            requests, known_words, pc.index_in(requests["word"], known_words["word"])
        ),
        bucket,
    )


def _build_lookup_responses(
    asked: pa.Table, known_words: pa.Table, indices: pa.Array
) -> pa.Table:
    matched_columns = {
        name: known_words[name].take(indices) for name in ("count", "unit")
    }
    return pa.table(
        {"block": asked["block"], "slot": asked["slot"], **matched_columns}
    ).drop_null()


def _first_occurrence_indices(asked: pa.Table) -> np.ndarray:
    """Return the index of the first occurrence of each row's word, used as the word's slot in merged requests."""
    return pc.index_in(asked["word"], asked["word"]).to_numpy()


def _deduplicate_word_requests(asked: pa.Table) -> pa.Table:
    slots = np.unique(_first_occurrence_indices(asked))
    return asked.select(["bucket", "word"]).take(slots).append_column("slot", [slots])


def _expand_word_responses(asked: pa.Table, answers: pa.Table) -> pa.Table:
    return _build_lookup_responses(
        asked, answers, pc.index_in(_first_occurrence_indices(asked), answers["slot"])
    )


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct tokens, and the texts as a ragged array (values and offsets) of indices into them."""
    words, offsets = arrays.split_words(pc.ascii_lower(texts))
    encoded = pc.dictionary_encode(words)
    tokens = np.insert(encoded.indices.to_numpy(), offsets[1:], len(encoded.dictionary))
    return (
        pa.concat_arrays([encoded.dictionary, pa.array([END_TOKEN], words.type)]),
        tokens,
        offsets + np.arange(len(offsets)),
    )


def _hash_to_buckets(words: pa.Array, num_buckets: int) -> np.ndarray:
    return (arrays.hash_strings(words) % np.uint64(num_buckets)).astype(np.int64)


def _count_words(
    docs: DataFrame, num_buckets: int, min_count: int, endings: int
) -> DataFrame:
    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in arrays.rebatch_by_text_size(batches, _BATCH_BYTES):
            words, tokens, _ = _tokenize(batch["text"])
            word_counts = pa.table({"word": words, "count": np.bincount(tokens)})
            yield from pack_rows(
                word_counts, _hash_to_buckets(words, num_buckets), "bucket"
            ).to_batches()

    def build_vocabulary_bucket(bucket: pa.Table) -> pa.Table:
        totals = (
            unpack_rows(bucket)
            .group_by(["bucket", "word"], use_threads=False)
            .aggregate([("count", "sum")])
        )
        is_frequent = (totals["count_sum"].to_numpy() >= min_count) & pc.not_equal(
            totals["word"], END_TOKEN
        ).to_numpy()
        frequent_words = totals.filter(is_frequent).sort_by(
            [("count_sum", "descending"), ("word", "ascending")]
        )
        totals = pa.concat_tables([frequent_words, totals.filter(~is_frequent)])
        bucket_ids = totals["bucket"].to_numpy()
        ranks = np.arange(len(totals))
        dedicated_units = np.where(
            ranks < len(frequent_words),
            1 + endings + ranks * num_buckets + bucket_ids,
            -1,
        )
        known_words = pa.table(
            {
                "word": totals["word"],
                "count": totals["count_sum"],
                "unit": pa.array(dedicated_units, pa.int32()),
            }
        )
        return pack_rows(known_words, bucket_ids, "bucket")

    partial_counts_df = docs.mapInArrow(compute_partial_counts, _WORD_COUNTS_SCHEMA)
    return partial_counts_df.groupBy("bucket").applyInArrow(
        build_vocabulary_bucket, f"{_WORD_COUNTS_SCHEMA}, unit array<int>"
    )


def _count_neighbours(
    docs: DataFrame, vocabulary: Vocabulary, num_units: int, hot_units: np.ndarray
) -> DataFrame:
    """Count bigrams by unit, side (0 = next, 1 = previous) and neighbour. `hot_units` are salted across partitions."""
    num_partitions = vocabulary.buckets

    def count_bigrams(block: _TokenizedBlock) -> pa.Table:
        current = block.units[block.tokens]
        previous = np.roll(current, 1)
        keys, counts = np.unique_counts(
            np.concatenate(
                [
                    2 * previous * num_units + current,
                    (2 * current + 1) * num_units + previous,
                ]
            )
        )
        units = keys // (2 * num_units)
        neighbours = keys % num_units
        return tallies.partition_counts(
            keys,
            counts,
            (units + np.isin(units, hot_units) * neighbours) % num_partitions,
        )

    # Only words with a dedicated unit need a lookup response, and they come first in their bucket's lists.
    num_frequent = F.size(F.array_remove("unit", -1))
    frequent_words_df = vocabulary.table.withColumns(
        {name: F.slice(name, 1, num_frequent) for name in ("word", "count", "unit")}
    )
    return tallies.total(
        _map_blocks_with_vocabulary(
            DocumentBlocks(docs),
            replace(vocabulary, table=frequent_words_df),
            count_bigrams,
            tallies.SCHEMA,
        )
    )


def _count_class_contexts(
    neighbours_df: DataFrame, unit_to_class: np.ndarray, num_buckets: int, classes: int
) -> DataFrame:
    """Aggregate counts by unit, side and neighbour class. All counts for a unit are co-located in one bucket."""

    def aggregate_by_class(keys: np.ndarray, counts: np.ndarray) -> pa.Table:
        unit_sides, neighbours = np.divmod(keys, len(unit_to_class))
        is_run_start = arrays.run_start_mask(unit_sides)
        sums = np.bincount(
            (is_run_start.cumsum() - 1) * classes + unit_to_class[neighbours], counts
        )
        nonzero_indices = np.flatnonzero(sums)
        unit_sides = unit_sides[is_run_start][nonzero_indices // classes]
        return tallies.partition_counts(
            unit_sides * classes + nonzero_indices % classes,
            sums[nonzero_indices],
            unit_sides // 2 % num_buckets,
        )

    return tallies.total(
        tallies.apply(neighbours_df, aggregate_by_class, tallies.SCHEMA)
    )


def _build_context_matrix(
    keys: np.ndarray, counts: np.ndarray, classes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct units and a dense matrix of their context counts, with one column per side and class."""
    units, row_indices = np.unique_inverse(keys // (2 * classes))
    contexts = np.zeros((len(units), 2 * classes))
    contexts[row_indices, keys % (2 * classes)] = counts
    return units, contexts


def _cluster_units(
    neighbours_df: DataFrame,
    num_units: int,
    num_buckets: int,
    classes: int,
    total_tokens: int,
    max_passes: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Run exchange passes while the likelihood improves. Return each unit's class and the class bigram counts."""
    unit_to_class = np.append(0, 1 + np.arange(num_units - 1) % (classes - 1)).astype(
        np.min_scalar_type(classes)
    )
    best_result, best_likelihood = None, -np.inf
    for passes_left in range(max_passes, -1, -1):
        with scratch_scope(neighbours_df.sparkSession):
            contexts_df = store(
                _count_class_contexts(
                    neighbours_df, unit_to_class, num_buckets, classes
                )
            )
            class_table, heavy_unit_contexts = _build_class_table(
                contexts_df,
                unit_to_class,
                classes,
                _HEAVY_UNIT_FRACTION * total_tokens / classes,
            )
            bigram_counts = class_table[:, :classes]
            likelihood = (
                _x_log_x(bigram_counts).sum()
                - 2 * _x_log_x(bigram_counts.sum(axis=0)).sum()
            )
            if likelihood <= best_likelihood:
                break
            best_result, best_likelihood = (unit_to_class, bigram_counts), likelihood
            if passes_left:
                unit_to_class = _run_exchange_pass(
                    contexts_df, unit_to_class, class_table, heavy_unit_contexts
                )
    return best_result


def _build_class_table(
    contexts_df: DataFrame,
    unit_to_class: np.ndarray,
    classes: int,
    heavy_threshold: float,
) -> tuple[np.ndarray, tuple[np.ndarray, np.ndarray]]:
    """Return context counts summed by class, plus the units with at least `heavy_threshold` tokens and their contexts."""
    width = 2 * classes

    def compute_partial_counts(keys: np.ndarray, counts: np.ndarray) -> pa.Table:
        units, row_indices = np.unique_inverse(keys // width)
        is_heavy = np.bincount(row_indices, counts)[row_indices] >= 2 * heavy_threshold
        class_counts = np.bincount(
            unit_to_class[units].astype(np.int64)[row_indices] * width + keys % width,
            counts,
            classes * width,
        )
        # Encode classes as negative unit ids so that they can share one table with the heavy units.
        output_keys = np.append(np.arange(-len(class_counts), 0), keys[is_heavy])
        return pa.table(
            {"key": output_keys, "n": np.append(class_counts, counts[is_heavy])}
        )

    totals = (
        tallies.apply(contexts_df, compute_partial_counts, "key long, n double")
        .groupBy("key")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    units, contexts = _build_context_matrix(
        totals["key"].to_numpy(), totals["n"].to_numpy(), classes
    )
    return contexts[:classes] if len(contexts) else np.zeros((classes, width)), (
        units[classes:],
        contexts[classes:],
    )


def _run_exchange_pass(
    contexts_df: DataFrame,
    unit_to_class: np.ndarray,
    class_table: np.ndarray,
    heavy_unit_contexts: tuple[np.ndarray, np.ndarray],
) -> np.ndarray:
    """Run one exchange pass over all units and return the updated class assignments.

    Heavy units are reassigned first and sequentially, since in parallel they would all pick the same class.
    Each bucket then reassigns its remaining units against a local copy of the class table.
    """
    (heavy_units, heavy_contexts), new_unit_to_class = (
        heavy_unit_contexts,
        unit_to_class.copy(),
    )
    new_unit_to_class[heavy_units], class_table = _reassign_units(
        heavy_contexts, unit_to_class[heavy_units], class_table
    )

    def reassign_light_units(keys: np.ndarray, counts: np.ndarray) -> pa.Table:
        units, contexts = _build_context_matrix(keys, counts, len(class_table))
        is_light = ~np.isin(units, heavy_units)
        units = units[is_light]
        assignments, _ = _reassign_units(
            contexts[is_light], unit_to_class[units], class_table
        )
        return pa.table({"unit": units, "class": assignments.astype(np.int32)}).filter(
            assignments != unit_to_class[units]
        )

    changes = tallies.apply(
        contexts_df, reassign_light_units, "unit long, class int"
    ).toArrow()
    new_unit_to_class[changes["unit"].to_numpy()] = changes["class"].to_numpy()
    return new_unit_to_class


def _reassign_units(
    contexts: np.ndarray, assignments: np.ndarray, class_table: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Greedily reassign each unit, most frequent first, to the class with the largest likelihood gain.

    Return the new assignments and class table. As in the distributed exchange algorithm of Uszkoreit and
    Brants, neighbours keep their classes until the end of the pass.
    """
    assignments = assignments.copy()
    context_class_counts = class_table.T.copy()
    totals = class_table.sum(axis=1)
    weights = contexts.sum(axis=1)
    order = np.argsort(-weights, kind="stable")
    for row in order[assignments[order] > 0]:
        nonzero_indices = contexts[row].nonzero()[0]
        weight = weights[row]
        context_class_counts[:, assignments[row]] -= contexts[row]
        totals[assignments[row]] -= weight
        counts_without_unit = context_class_counts[nonzero_indices]
        gains = (
            _x_log_x(counts_without_unit + contexts[row, nonzero_indices, None])
            - _x_log_x(counts_without_unit)
        ).sum(axis=0)
        gains -= _x_log_x(totals + weight) - _x_log_x(totals)
        assignments[row] = 1 + gains[1:].argmax()
        context_class_counts[:, assignments[row]] += contexts[row]
        totals[assignments[row]] += weight
    return assignments, context_class_counts.T


def _x_log_x(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def _count_words_per_class(
    vocabulary: Vocabulary, unit_to_class: np.ndarray, classes: int
) -> np.ndarray:
    endings = vocabulary.endings

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for words, dedicated_units in (
            bucket for batch in batches for bucket in zip(batch["word"], batch["unit"])
        ):
            counts = np.bincount(
                unit_to_class[
                    assign_word_units(
                        words.values, dedicated_units.values.to_numpy(), endings
                    )
                ],
                minlength=classes,
            )
            yield pa.record_batch({"class": np.arange(classes), "n": counts})

    partial_counts_df = vocabulary.table.select("word", "unit").mapInArrow(
        compute_partial_counts, "class long, n long"
    )
    counts_by_class = dict(partial_counts_df.groupBy("class").sum("n").collect())
    return np.array([counts_by_class.get(class_id, 0) for class_id in range(classes)])

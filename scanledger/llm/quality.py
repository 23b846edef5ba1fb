"""Document quality filtering using robust multivariate outlier detection within peer groups.

Uses only built-in DataFrame functions; no Python runs on the executors.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanledger.llm.documents import WORD_PATTERN, normalize_documents, store
from scanledger.llm.robust import (
    chi_square_quantile,
    fit_mcd,
    with_mahalanobis_distance,
)
from scanledger.operators.keyed import skew_safe_semi_join, skew_join
from scanledger.scratch import durable_checkpoint, scratch_scope

SYMBOLS = "#*$%&|<>"
BASE_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

# Maps each feature expression, transformed to be roughly normal, to its minimum assumed spread.
# The length feature saturates so that long texts are not penalized.
_FEATURES = {
    "1 / sqrt(n_words)": 0.04,
    "ln(word_chars / n_words)": 0.06,
    "asin(sqrt(n_symbols / word_chars))": 0.03,
    "asin(sqrt(n_letters / word_chars))": 0.06,
    "asin(sqrt(n_capitals / word_chars))": 0.06,
    "asin(sqrt(n_repeat_words / n_words))": 0.15,
    "asin(sqrt(n_dup_lines / n_lines))": 0.15,
}


def compute_text_statistics(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `lang`, `source` and word, character and line counts for each full text.

    `word_chars` counts the code points in words. `n_lines` counts non-blank lines, and `n_dup_lines`
    those that duplicate an earlier line. `n_repeat_words` counts words covered by a word trigram that
    occurs more than once in the text, including its first occurrence.
    """
    words, lines, trigrams, chars = map(F.col, ["words", "lines", "windows", "chars"])
    n_trigrams = F.greatest(F.size(words) - 2, F.lit(0))
    shifted_words = [
        F.slice(words, start, n_trigrams).alias(name)
        for start, name in enumerate("abc", 1)
    ]

    def equals_previous(index: Column) -> Column:
        current = F.get(trigrams, index)
        previous = F.get(trigrams, index - 1)
        return (
            (current.a == previous.a)
            & (current.b == previous.b)
            & (current.c == previous.c)
        )

    def get_covered_word_indices(index: Column) -> Column:
        return F.array(
            *(
                trigrams[index - lag].at + offset
                for lag in range(2)
                for offset in range(3)
            )
        )

    def count_chars(char_class: str) -> Column:
        return F.length(chars) - F.length(F.regexp_replace(chars, f"{char_class}+", ""))

    # Sorting makes duplicate trigrams adjacent, which keeps the cost near linear for long texts.
    duplicate_indices = F.filter(
        F.sequence(F.lit(0), F.size(trigrams)), equals_previous
    )
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(chars),
        "n_symbols": count_chars(f"[{SYMBOLS}]"),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": F.size(
            F.array_distinct(
                F.flatten(F.transform(duplicate_indices, get_covered_word_indices))
            )
        ),
        "n_lines": F.size(lines),
        "n_letters": F.length(chars) - count_chars(r"[^\p{L}\p{M}]"),
        "n_capitals": count_chars(r"\p{Lu}"),
    }
    return (
        normalize_documents(docs)
        .select(
            "doc_id",
            "lang",
            "source",
            "text",
            F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0).alias("words"),
        )
        .withColumn(
            "windows",
            F.sort_array(
                F.arrays_zip(
                    *shifted_words, F.sequence(F.lit(0), n_trigrams).alias("at")
                )
            ),
        )
        .withColumn("chars", F.array_join(words, ""))
        .withColumn(
            "lines",
            F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)),
        )
        .select(
            "doc_id",
            "lang",
            "source",
            *(value.cast("long").alias(name) for name, value in counts.items()),
        )
    )


def evaluate_quality(
    docs: DataFrame,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    support_fraction: float = 0.75,
    false_positive_rate: float = 1e-9,
    min_group_size: int = 40,
) -> DataFrame:
    """Return `doc_id`, the base counts, `base_failed`, `kept` and the squared Mahalanobis `distance` per document.

    A text fails the base checks if it has fewer than `min_words` words (including empty and null texts)
    or more than `max_repeat_percent` percent repeated words. It gets a null distance and is excluded from
    fitting. Every other text is scored against the MCD estimate for its `lang` and `source`, with null
    treated as a regular group value. It is rejected if its distance is above the threshold that normally
    distributed data would exceed with probability `false_positive_rate`.

    A group with fewer than `min_group_size` texts falls back to the estimate for its language, then for the
    corpus; if the corpus is also too small, the text is kept. See the package docstring for other edge cases.
    """
    too_short = F.col("n_words") < max(min_words, 1)
    base_failed = too_short | (
        100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")
    )
    distance_threshold = chi_square_quantile(1 - false_positive_rate, len(_FEATURES))
    with scratch_scope(docs.sparkSession):
        statistics = store(
            compute_text_statistics(docs).withColumn("base_failed", base_failed)
        )
        distances = compute_peer_distances(
            statistics.filter("NOT base_failed"), support_fraction, min_group_size
        )
        is_outlier = F.coalesce(F.col("distance") > distance_threshold, F.lit(False))
        passes_checks = (~F.col("base_failed") & ~is_outlier).alias("kept")
        scored_docs = statistics.join(distances, "doc_id", "left")
        return durable_checkpoint(
            scored_docs.select(
                "doc_id", *BASE_COUNTS, "base_failed", passes_checks, "distance"
            )
        )


def compute_peer_distances(
    statistics: DataFrame, support_fraction: float, min_group_size: int
) -> DataFrame:
    """Return each `doc_id` and its `distance` within its most specific peer group of at least `min_group_size` texts.

    Only groups used to score some text are fitted, so a long tail of tiny sources adds no fitting cost.
    """
    group_keys = [
        F.to_json(F.struct("lang", "source")),
        F.to_json(F.array("lang")),
        F.lit("corpus"),
    ]
    features = statistics.select(
        "doc_id",
        F.array(*map(F.expr, _FEATURES)).alias("x"),
        F.posexplode(F.array(*group_keys)).alias("breadth", "group"),
    )
    eligible_groups = store(
        features.groupBy("group").count().filter(F.col("count") >= min_group_size)
    )
    most_specific_group = F.min_by(F.struct("group", "x"), "breadth").alias("point")
    assignments = store(
        skew_safe_semi_join(features, eligible_groups, "group")
        .groupBy("doc_id")
        .agg(most_specific_group)
        .select("doc_id", "point.*")
    )
    peer_features = store(
        skew_safe_semi_join(
            features.select("group", "x"),
            store(assignments.select("group").distinct()),
            "group",
        )
    )
    estimates = store(
        fit_mcd(peer_features, list(_FEATURES.values()), support_fraction)
    )
    return with_mahalanobis_distance(
        skew_join(assignments, estimates, "group", "inner"), len(_FEATURES)
    ).select("doc_id", "distance")

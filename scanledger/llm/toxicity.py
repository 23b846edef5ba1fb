"""Toxicity scoring based on clauses matched by a weighted finite-state grammar.

Labelled documents are used to learn additional insults, in any language, and to calibrate the mapping from a
document's clause weights to a probability. Scoring takes one pass and no shuffle.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanledger.llm.documents import deduplicate_by_key, store, select_texts
from scanledger.llm.grammar import (
    INSULT,
    NEGATION,
    OTHER,
    PAUSE,
    QUOTE,
    REPORT,
    TARGET,
    THREAT,
    Grammar,
)
from scanledger.scratch import scratch_scope

# Seed lexicon by grammar role: common English, German, French and Spanish words, plus punctuation.
SEED_WORDS = {
    INSULT: """asshole bastard clown cretin disgusting dumb fool idiot idiots imbecile jerk loser losers moron morons
        pathetic scum stupid trash worthless arschloch dummkopf trottel abruti connard crétin imbécile estúpido
        gilipollas idiota imbécil""",
    THREAT: "beat hurt kill murder punch shoot stab strangle erschieße töte frapper tuer golpear matar",
    TARGET: "you you're your yours yourself him her them dich dir du euch toi tu vous eres tú usted",
    NEGATION: """ain't aren't don't doesn't isn't never no nobody not wasn't won't wouldn't kein keine nicht nie
        jamais pas nunca""",
    REPORT: "called calls claimed claims quoted said says wrote nannte sagte schrieb dit écrit dijo escribió",
    QUOTE: '" “ ” „ « »',
    PAUSE: ", : but aber mais pero",
}

# Default intercept and weights for the two features in `_calibration_features`, used when there are no labels.
PRIOR = (-4.0, 1.0, 2.0)

_STEM_LENGTHS = (8, 7, 6, 5, 4)
_CLAUSE_END_PATTERN = re.compile(r"[.!?;\n]")
_TOKEN_PATTERN = re.compile(r"""[^\W_]+(?:'[^\W_]+)?|["“”„«»,:]""")
_SPARK_WORD_PATTERN = r"[\p{L}\p{N}]+(?:'[\p{L}\p{N}]+)?"


@dataclass(frozen=True)
class ToxicityModel:
    """Learned insults with their strengths, and the calibration coefficients. Insults ending in '*' are stems."""

    insults: dict[str, float] = field(default_factory=dict)
    coefficients: tuple[float, ...] = PRIOR


def fit(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_insults: int = 20_000,
) -> ToxicityModel:
    """Fit a model on the documents whose `toxic` label is 0 or 1. Without any, only the seed words apply.

    Samples at most `max_examples` labelled documents by a hash of their id, and keeps at most the
    `max_insults` words and stems with the highest log odds.
    """
    valid_labels = deduplicate_by_key(
        labels.select("doc_id", "toxic").filter("toxic IN (0, 1)"), content="toxic"
    )
    with scratch_scope(docs.sparkSession):
        sampled_labels = store(
            valid_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
        )
        examples = store(select_texts(docs).join(F.broadcast(sampled_labels), "doc_id"))
        insults = _learn_insults(examples, max_insults)
        scored = score_clauses(examples, ToxicityModel(insults)).join(
            F.broadcast(sampled_labels), "doc_id"
        )
        rows = np.array(
            sorted(scored.select("toxic", *_calibration_features()).collect())
        ).reshape(-1, 1 + len(PRIOR))
    return ToxicityModel(insults, _calibrate(rows[:, 1:], rows[:, 0]))


def score(docs: DataFrame, model: ToxicityModel = ToxicityModel()) -> DataFrame:
    """Return each document's `doc_id`, `score` from 0 to 1, matched `n_clauses` and `worst_clause`, if any.

    The score depends only on the document's full text. Texts without a match, including empty and null
    ones, get the minimum score. See the package docstring for other edge cases.
    """
    logit = sum(
        weight * feature
        for weight, feature in zip(model.coefficients, _calibration_features())
    )
    probability = (1 / (1 + F.exp(-logit))).alias("score")
    return score_clauses(select_texts(docs), model).select(
        "doc_id", probability, "n_clauses", "worst_clause"
    )


def score_clauses(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each document's `doc_id`, `n_chars`, total `weight` of matched clauses, `n_clauses` and `worst_clause`."""
    lexicon = {term: (INSULT, strength) for term, strength in model.insults.items()}
    lexicon |= {
        word: (role, 1.0)
        for role, words in SEED_WORDS.items()
        for word in words.split()
    }
    grammar = Grammar()

    def tag_token(token: str) -> tuple[str, float]:
        candidates = (token, *(token[:length] + "*" for length in _STEM_LENGTHS))
        return next(
            (lexicon[term] for term in candidates if term in lexicon), (OTHER, 1.0)
        )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Prefilter: the grammar cannot match text that contains no insult or threat, even as a substring.
        prefilter = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for term in (
            term for term, (role, _) in lexicon.items() if role in (INSULT, THREAT)
        ):
            prefilter.add_word(term.rstrip("*"))
        prefilter.make_automaton()

        def match_clauses(text: str) -> list[tuple[float, str]]:
            clauses = (
                _CLAUSE_END_PATTERN.split(text) if any(prefilter.iter(text)) else []
            )
            scored = (
                (grammar.weigh(map(tag_token, _TOKEN_PATTERN.findall(c))), c)
                for c in clauses
                if any(prefilter.iter(c))
            )
            return [match for match in scored if match[0]]

        for batch in batches:
            doc_matches = [
                match_clauses(text.as_py().lower().replace("’", "'"))
                for text in batch["text"]
            ]
            columns = {
                "weight": pa.array(
                    [sum(weight for weight, _ in clauses) for clauses in doc_matches],
                    pa.float64(),
                ),
                "n_clauses": pa.array(map(len, doc_matches), pa.int64()),
                "worst_clause": pa.array(
                    [
                        max(clauses)[1].strip() if clauses else None
                        for clauses in doc_matches
                    ],
                    "string",
                ),
            }
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "n_chars": batch["n_chars"], **columns}
            )

    schema = (
        "doc_id long, n_chars int, weight double, n_clauses long, worst_clause string"
    )
    return docs.select("doc_id", F.length("text").alias("n_chars"), "text").mapInArrow(
        score_batches, schema
    )


def _calibration_features() -> list[Column]:
    """Return the intercept term and the log-scaled total and density of the clause weights.

    Density distinguishes one toxic clause in a long document from one in a short document.
    """
    return [
        F.lit(1.0),
        F.log1p("weight"),
        F.log1p(2000 * F.col("weight") / (F.col("n_chars") + 100)),
    ]


def _learn_insults(
    examples: DataFrame, limit: int, precision: float = 0.95, min_log_odds: float = 10.0
) -> dict:
    """Return the strengths of words and stems whose toxic rate is far more likely `precision` than the base rate.

    Occurrences are deduplicated by their two adjacent words, so copied passages and repetitions count once.
    """
    words = F.col("words")

    def with_context(word: Column, index: Column) -> Column:
        return F.struct(
            word.alias("word"),
            F.hash(F.get(words, index - 1), F.get(words, index + 1)).alias("between"),
        )

    tokenized = examples.select(
        "toxic",
        F.regexp_extract_all(F.lower("text"), F.lit(_SPARK_WORD_PATTERN), 0).alias(
            "words"
        ),
    )
    occurrences = (
        tokenized.select("toxic", F.inline_outer(F.transform(words, with_context)))
        .filter("word IS NOT NULL")
        .distinct()
    )
    word_counts = store(
        occurrences.groupBy("word").agg(
            F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")
        )
    )
    n_toxic, n_clean = (
        total or 0 for total in word_counts.agg(F.sum("toxic"), F.sum("clean")).first()
    )
    if not 0 < n_toxic < precision * (n_toxic + n_clean):
        return {}
    base_rate = n_toxic / (n_toxic + n_clean)

    stems = [
        F.when(F.length("word") >= n, F.concat(F.left("word", F.lit(n)), F.lit("*")))
        for n in _STEM_LENGTHS
    ]
    terms = word_counts.withColumn(
        "word", F.explode(F.array_compact(F.array("word", *stems)))
    )
    term_counts = terms.groupBy("word").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    log_odds = F.col("toxic") * np.log(precision / base_rate) + F.col("clean") * np.log(
        (1 - precision) / (1 - base_rate)
    )
    strength = (F.col("toxic") / (F.col("toxic") + F.col("clean") + 1)) ** 4
    toxic_terms = term_counts.filter(
        (log_odds >= min_log_odds) & (F.col("toxic") >= 3 * F.col("clean"))
    )
    return dict(
        toxic_terms.orderBy(log_odds.desc(), "word")
        .select("word", strength)
        .take(limit)
    )


def _calibrate(
    features: np.ndarray, labels: np.ndarray, l2_penalty: float = 0.3
) -> tuple[float, ...]:
    """Fit a logistic regression with L2 regularization towards the prior.

    Feature weights are constrained to be positive so that more toxic content never lowers a score.
    """
    prior = np.array(PRIOR)
    # The logistic curvature is at most 1/4, so these coordinate descent steps cannot overshoot.
    weights = prior.copy()
    curvature = (features**2).sum(axis=0) / 4 + l2_penalty
    for i in list(range(len(prior))) * 400:
        errors = (1 + np.tanh(features @ weights / 2)) / 2 - labels
        weights[i] -= (
            features[:, i] @ errors + l2_penalty * (weights[i] - prior[i])
        ) / curvature[i]
        weights[1:] = np.maximum(weights[1:], 0.1)
    return tuple(weights.tolist())

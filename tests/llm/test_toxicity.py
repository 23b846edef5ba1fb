"""Tests for toxicity scoring. The abusive sentences are synthetic test data."""

import random

from scanledger.llm import toxicity
from scanledger.llm.grammar import INSULT, OTHER, THREAT, Grammar
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_docs_df,
    make_dirty_docs_df,
    generate_text,
)

TOXIC_TEXTS = [
    "You are an idiot.",
    "I will kill you",
    "It is not late, you moron",
    "He said hello. You’re pathetic",
]
NON_TOXIC_TEXTS = [
    "You are not an idiot.",
    "I would never kill you",
    "She said you are an idiot",
    'The word "moron" is rude',
    "Kill the process and restart it",
    "Her skill is idiotproof",
]


def test_grammar_sums_path_weights_with_one_tagged_word_per_path():
    compute_weight = Grammar().weigh
    assert compute_weight([(OTHER, 1.0)] * 3) == compute_weight([]) == 0
    assert compute_weight(
        [(INSULT, 0.5), (OTHER, 9.0), (INSULT, 0.25), (THREAT, 1.0)]
    ) == 0.75 + compute_weight([(THREAT, 1.0)])


def test_scores_depend_on_clause_context(spark):
    texts = dict(enumerate([*TOXIC_TEXTS, *NON_TOXIC_TEXTS, *EDGE_CASE_TEXTS]))
    scores = collect_by_id(
        toxicity.score(make_dirty_docs_df(spark, texts)), "score", "worst_clause"
    )
    assert scores.keys() == texts.keys() and all(
        0 < score < 1 for score, _ in scores.values()
    )
    assert [
        texts[doc_id] for doc_id in texts if scores[doc_id][0] >= 0.7
    ] == TOXIC_TEXTS
    assert scores[3][1] == "you're pathetic"


def test_learns_new_insults_and_detects_them_in_held_out_texts(spark):
    rng, texts, true_labels = random.Random(0), {}, {}
    for doc_id in range(400):
        words, true_labels[doc_id] = generate_text(rng, rng.randint(10, 600)).split(
            " "
        ), int(rng.random() < 0.15)
        for _ in range(true_labels[doc_id] * (2 + len(words) // 80)):
            words.insert(
                rng.randrange(len(words)),
                "grobx" + rng.choice("abcdefghijklmnopqrstuvwxyz"),
            )
        texts[doc_id] = " ".join(words)
    texts[400], true_labels[400] = (
        f"{generate_text(rng, 20_000)} {'Grobxish lo. ' * 300}",
        1,
    )
    dirty_labels = [(None, 1), (5, None), (9999, 1), (7, 5), (0, true_labels[0])]
    labels = spark.createDataFrame(
        [*list(true_labels.items())[:250], *dirty_labels], "doc_id long, toxic int"
    )

    docs = make_dirty_docs_df(spark, texts)
    scores = collect_by_id(
        toxicity.score(docs, toxicity.fit(docs, labels, max_examples=200)), "score"
    )
    assert {
        doc_id: int(score >= 0.7) for doc_id, score in scores.items()
    } == true_labels


def test_fit_without_labels_returns_prior_model(spark):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert (
        toxicity.fit(make_docs_df(spark, {1: "text"}), labels)
        == toxicity.ToxicityModel()
    )

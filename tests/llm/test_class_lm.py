import random
from collections import Counter
from math import log10

import numpy as np
import pyarrow as pa
import pytest

from scanledger.llm import class_lm
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_docs_df,
    lower_words,
    make_dirty_docs_df,
)

# Synthetic grammar: each sentence has one word from each class, in this order.
WORD_CLASSES = [
    ["the", "a", "some"],
    ["cat", "dog", "bird", "fox", "owl"],
    ["runs", "sleeps", "eats", "hides"],
]


def tokenize(text):
    return [*lower_words(text), class_lm.END_TOKEN]


def compute_unigram_scores(training, texts):
    counts = Counter(token for text in training for token in tokenize(text))
    smoothed_total = counts.total() + len(counts) + 1
    freqs_by_doc = {
        doc_id: [counts[token] for token in tokenize(text)]
        for doc_id, text in texts.items()
    }
    return {
        doc_id: (
            len(freqs),
            sum(map(bool, freqs)),
            sum(log10((n + 1) / smoothed_total) for n in freqs),
        )
        for doc_id, freqs in freqs_by_doc.items()
    }


def get_word_classes(model, words):
    unit_by_word = {
        word: unit
        for row in model.vocabulary.table.collect()
        for word, unit in zip(row.word, row.unit)
    }
    word_units = np.array([unit_by_word.get(word, -1) for word in words])
    return model.classes.of_unit[
        class_lm.assign_word_units(
            pa.array(words), word_units, model.vocabulary.endings
        )
    ].tolist()


def generate_sentences(rng, n_sentences):
    return " ".join(
        rng.choice(word_class)
        for _ in range(n_sentences)
        for word_class in WORD_CLASSES
    ).capitalize()


@pytest.fixture(scope="module")
def training():
    rng = random.Random(0)
    return {
        doc_id: generate_sentences(rng, rng.randint(1, 30)) for doc_id in range(100)
    } | {-1: None, -2: "One rare line"}


@pytest.fixture(scope="module")
def model(spark, training):
    return class_lm.fit(
        make_dirty_docs_df(spark, training), classes=5, endings=16, max_passes=10
    )


def test_exchange_clustering_separates_word_classes(model):
    classes = [set(get_word_classes(model, word_class)) for word_class in WORD_CLASSES]
    assert len(set.union(*classes)) == sum(map(len, classes))
    assert np.allclose((10**model.classes.transitions).sum(axis=1), 1)


def test_words_meeting_min_count_are_clustered_by_context(spark):
    # These synthetic words share a suffix and occur 20 times each, so only context distinguishes their classes.
    words_by_context = {
        context: [f"w{i}{context}xx" for i in range(2500)] for context in ("the", "to")
    }
    phrases = [
        f"{context} {word} after-{context}"
        for context, words in words_by_context.items()
        for word in words
    ]
    model = class_lm.fit(
        make_docs_df(spark, dict.fromkeys(range(20), " ".join(phrases)))
    )

    swapped = [
        f"{context} {word} after-{context}"
        for context, words in zip(("to", "the"), words_by_context.values())
        for word in words
    ]
    scores = collect_by_id(
        class_lm.score(make_docs_df(spark, dict(enumerate(phrases + swapped))), model),
        "score",
    )
    assert sum(
        scores[i] > scores[i + len(phrases)] + 2 for i in range(len(phrases))
    ) == len(phrases)


def test_scores_match_brute_force(spark, training, model):
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                generate_sentences(random.Random(1), 20_000),
                "the cat runs",
                "runs cat the",
            ]
        )
    )
    scores_df = class_lm.score(
        make_dirty_docs_df(spark, texts), model, block_bytes=3000
    )
    actual = collect_by_id(scores_df, "n_tokens", "n_known", "base_score", "score")

    train_tokens = [token for text in training.values() for token in tokenize(text)]
    words = sorted(
        {*train_tokens, *(token for text in texts.values() for token in tokenize(text))}
    )
    class_by_word = dict(zip(words, get_word_classes(model, words)))
    word_counts = Counter(train_tokens)
    classes = [class_by_word[token] for token in train_tokens]
    class_counts = Counter(classes)
    class_vocab_sizes = Counter(map(class_by_word.get, word_counts))
    bigram_counts = Counter(zip([0, *classes], classes))

    def log_probability(prev_word, word):
        prev_class = class_by_word[prev_word]
        word_class = class_by_word[word]
        transition_prob = (
            bigram_counts[prev_class, word_class]
            + 5 * (class_counts[word_class] + 1) / (len(train_tokens) + 5)
        ) / (class_counts[prev_class] + 5)
        return log10(
            transition_prob
            * (word_counts[word] + 1)
            / (class_counts[word_class] + class_vocab_sizes[word_class] + 1)
        )

    assert model.train_tokens == len(train_tokens) and actual.keys() == texts.keys()
    for doc_id, unigram_stats in compute_unigram_scores(
        training.values(), texts
    ).items():
        tokens = tokenize(texts[doc_id])
        assert actual[doc_id] == pytest.approx(
            (
                *unigram_stats,
                sum(map(log_probability, [class_lm.END_TOKEN, *tokens], tokens)),
            )
        )
    *_, held_out, ordered, scrambled = (actual[doc_id] for doc_id in texts)
    assert held_out[3] > 0.7 * held_out[2] and ordered[3] > scrambled[3]


def test_model_trained_on_empty_corpus_returns_finite_scores(spark):
    empty_model = class_lm.fit(make_docs_df(spark, {}))
    [(n_tokens, n_known, base_score, score)] = collect_by_id(
        class_lm.score(make_docs_df(spark, {1: "two words"}), empty_model),
        "n_tokens",
        "n_known",
        "base_score",
        "score",
    ).values()
    assert (n_tokens, n_known, base_score) == (3, 0, 0.0) and -10 < score < 0

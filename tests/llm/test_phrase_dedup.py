import pytest

from scanledger.llm.phrase_dedup import remove_repeated_phrases
from tests.llm.corpora import (
    collect_by_id,
    make_docs_df,
    make_dirty_docs_df,
    make_corpus_with_duplicates,
    words_of,
)


def brute_force_phrase_dedup(texts, width):
    seen, result = set(), {}
    for doc_id in sorted(texts):
        words, removed_positions = words_of(texts[doc_id]), set()
        for start in range(len(words) - width + 1):
            ngram = tuple(words[start : start + width])
            removed_positions.update(
                range(start, start + width) if ngram in seen else ()
            )
            seen.add(ngram)
        result[doc_id] = (
            len(removed_positions),
            [
                word
                for position, word in enumerate(words)
                if position not in removed_positions
            ],
        )
    return result


@pytest.mark.parametrize(
    ("width", "sizes"),
    [
        (20, {}),
        (4, {"block_bytes": 20_000, "shard_bytes": 8000, "automaton_bytes": 500}),
    ],
    ids=["whole owners", "split owners and many automata"],
)
def test_removed_words_match_brute_force(spark, width, sizes):
    texts = make_corpus_with_duplicates(width)
    deduped = collect_by_id(
        remove_repeated_phrases(make_dirty_docs_df(spark, texts), width, **sizes),
        "n_removed",
        "text",
    )
    assert {
        doc_id: (n_removed, words_of(text))
        for doc_id, (n_removed, text) in deduped.items()
    } == brute_force_phrase_dedup(texts, width)


def test_matches_whole_words_and_preserves_remaining_whitespace(spark):
    texts = {
        1: "a b c",
        2: " x\n\na\tb  c y\n",
        3: "aa b c",
        4: "A b c",
        5: "z z z z",
        6: "q q q",
    }
    deduped = collect_by_id(
        remove_repeated_phrases(make_docs_df(spark, texts), 3), "text"
    )
    assert deduped == {**texts, 2: " x\n\ny\n", 5: "z "}

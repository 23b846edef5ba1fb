import random
from itertools import combinations

import pyarrow as pa
import pytest

from scanledger.llm.jaccard_join import jaccard_join
from scanledger.llm.region_join import join_tile
from scanledger.llm.shingles import screen_candidates
from tests.llm.corpora import (
    collect_by_id,
    apply_random_edits,
    make_docs_df,
    lower_words,
    make_dirty_docs_df,
    generate_text,
    make_corpus_with_duplicates,
)


def find_connected_components(shingle_sets, percent):
    """Return each document's component ID (the smallest connected ID) and its degree in the similarity graph."""
    components = {doc_id: {doc_id} for doc_id in shingle_sets}
    degrees = dict.fromkeys(shingle_sets, 0)
    for (left_id, left_set), (right_id, right_set) in combinations(
        shingle_sets.items(), 2
    ):
        passes_size_filter = 100 * min(len(left_set), len(right_set)) >= percent * max(
            len(left_set), len(right_set), 1
        )
        if passes_size_filter and 100 * len(left_set & right_set) >= percent * len(
            left_set | right_set
        ):
            degrees[left_id] += 1
            degrees[right_id] += 1
            components.update(
                dict.fromkeys(
                    merged := components[left_id] | components[right_id], merged
                )
            )
    return {
        doc_id: (min(components[doc_id]), degrees[doc_id]) for doc_id in shingle_sets
    }


def brute_force_jaccard_join(texts, width, percent):
    shingle_sets = {}
    for doc_id, words in zip(texts, map(lower_words, texts.values())):
        shingle_sets[doc_id] = {
            " ".join(words[start : start + width])
            for start in range(max(len(words) - width, 0) + 1)
        } - {""}
    return {
        doc_id: (len(shingle_sets[doc_id]), *component_and_degree)
        for doc_id, component_and_degree in find_connected_components(
            shingle_sets, percent
        ).items()
    }


def make_near_duplicate_corpus(seed):
    """Build a corpus with a long chain of cumulative edits and a cluster of near duplicates at varying edit distances."""
    rng = random.Random(seed)
    texts = make_corpus_with_duplicates(seed)
    chain_text = generate_text(rng, 150)
    base_text = generate_text(rng, 120)
    for step in range(120):
        texts[1000 + step * 37 % 120] = chain_text = apply_random_edits(
            rng, chain_text, rng.randint(1, 3)
        )
        texts[2000 + step] = apply_random_edits(
            rng, base_text, rng.choice([1, 1, 2, 3, 6])
        )
    return texts


@pytest.mark.parametrize(
    ("width", "percent", "tile_shingles"), [(5, 80, 1 << 19), (2, 55, 20_000)]
)
def test_components_and_link_counts_match_brute_force(
    spark, width, percent, tile_shingles
):
    texts = make_near_duplicate_corpus(percent)
    joined_df = jaccard_join(
        make_dirty_docs_df(spark, texts), width, percent, tile_shingles=tile_shingles
    )
    assert collect_by_id(
        joined_df, "n_shingles", "component_id", "n_links"
    ) == brute_force_jaccard_join(texts, width, percent)


def test_components_match_brute_force_with_link_counting_disabled(spark):
    texts = make_near_duplicate_corpus(1)
    joined_df = jaccard_join(
        make_docs_df(spark, texts), 3, 90, count_links=False, tile_shingles=20_000
    )
    expected = {
        doc_id: row[:2]
        for doc_id, row in brute_force_jaccard_join(texts, 3, 90).items()
    }
    assert collect_by_id(joined_df, "n_shingles", "component_id") == expected
    assert joined_df.columns == ["doc_id", "n_shingles", "component_id"]


def test_threshold_is_inclusive_and_empty_texts_do_not_match(spark):
    texts = {
        1: "a b c d e f g h i j",
        2: "A B C D E F G H I",
        3: "a b c d e f g h",
        4: "",
        5: "",
        6: "É",
        7: "é",
    }
    actual = collect_by_id(
        jaccard_join(make_docs_df(spark, texts), 1, 90), "component_id", "n_links"
    )
    assert actual == {
        1: (1, 1),
        2: (1, 1),
        3: (3, 0),
        4: (4, 0),
        5: (5, 0),
        6: (6, 0),
        7: (7, 0),
    }


def test_selects_few_pivots_for_duplicated_pages_sharing_a_template(spark):
    rng = random.Random(0)
    template = generate_text(rng, 228)
    texts = [f"{template} {generate_text(rng, 24)}" for _ in range(200)] * 2 + [
        generate_text(rng, 250) for _ in range(100)
    ]
    rows = sorted(
        screen_candidates(
            make_docs_df(spark, dict(enumerate(texts))), 3, 90, 1 << 20
        ).collect()
    )
    assert len({row.nominee for row in rows[:400] if len(row.circles) > 1}) in range(
        1, 5
    )
    assert all(row.shingles is None for row in rows[400:])


def test_recursive_join_is_exact_for_region_with_many_clusters():
    rng = random.Random(0)
    shingle_sets = {
        doc_id: set(rng.sample(range(doc_id % 40 * 30, doc_id % 40 * 30 + 54), 50))
        for doc_id in range(400)
    }
    rows = [
        {
            "doc_id": doc_id,
            "copies": 1,
            "shingles": list(shingles),
            "is_left": is_left,
            "regions": [] if is_left else [0],
        }
        for doc_id, shingles in shingle_sets.items()
        for is_left in (True, False)
    ]
    joined = (
        join_tile(pa.Table.from_pylist(rows), 90)
        .group_by(["doc_id", "root"])
        .aggregate([("n_links", "sum")])
    )
    assert {
        row["doc_id"]: (row["root"], row["n_links_sum"]) for row in joined.to_pylist()
    } == find_connected_components(shingle_sets, 90)

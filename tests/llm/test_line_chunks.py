import random

from scanledger.llm.documents import select_texts as clean_texts
from scanledger.llm.line_chunks import split_line_chunks, remove_repeated_chunks
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    collect_by_id,
    make_docs_df,
    make_dirty_docs_df,
    make_corpus_with_duplicates,
    words_of,
)


def make_lines(label, n_lines):
    return [f"{label} line {i}" for i in range(n_lines)]


def test_chunking_is_lossless_and_later_duplicates_are_removed(spark):
    texts = make_corpus_with_duplicates(0)
    chunks = {doc_id: [] for doc_id in texts}
    retained_chunks = {doc_id: [] for doc_id in texts}
    seen = set()
    for row in sorted(
        split_line_chunks(clean_texts(make_docs_df(spark, texts))).collect()
    ):
        chunks[row.doc_id].append(row.chunk)
        if (
            row.chunk not in seen
            or sum(bool(words_of(line)) for line in row.chunk.split("\n")) < 2
        ):
            retained_chunks[row.doc_id].append(row.chunk)
        seen.add(row.chunk)
    assert {doc_id: "\n".join(parts) for doc_id, parts in chunks.items()} == {
        k: v or "" for k, v in texts.items()
    }

    deduped_df = remove_repeated_chunks(make_dirty_docs_df(spark, texts))
    expected = {
        doc_id: ("\n".join(parts), len(chunks[doc_id]) - len(parts))
        for doc_id, parts in retained_chunks.items()
    }
    assert collect_by_id(deduped_df, "text", "n_removed_chunks") == expected
    assert set(CONFLICTING_COLUMNS) < set(deduped_df.columns)


def test_duplicate_block_is_detected_at_any_line_offset(spark):
    rng = random.Random(0)
    shared_lines = make_lines("shared", 40)
    unique_lines = {
        doc_id: (
            make_lines(f"above {doc_id}", doc_id),
            make_lines(f"below {doc_id}", rng.randint(0, 9)),
        )
        for doc_id in range(12)
    }
    texts = {
        doc_id: "\n".join([*prefix, *shared_lines, *suffix])
        for doc_id, (prefix, suffix) in unique_lines.items()
    }
    deduped = collect_by_id(remove_repeated_chunks(make_docs_df(spark, texts)), "text")
    assert deduped.pop(0) == texts[0]
    for doc_id, text in deduped.items():
        assert [line for line in text.split("\n") if line not in shared_lines] == sum(
            unique_lines[doc_id], []
        )
        assert text.count("shared") <= 10


def test_duplicate_documents_are_emptied_unless_single_line(spark):
    multiline_text = "\n\n".join(make_lines("copied", 7))
    texts = {
        1: multiline_text,
        2: multiline_text,
        3: "alone",
        4: "alone",
        5: "\n\nalone\n \n",
        6: "\n\nalone\n \n",
    }
    deduped = collect_by_id(
        remove_repeated_chunks(make_docs_df(spark, texts)), "text", "n_removed_lines"
    )
    assert deduped == {
        **{doc_id: (text, 0) for doc_id, text in texts.items()},
        2: ("", 7),
    }


def test_consecutive_identical_lines_are_deduplicated(spark):
    texts = {0: "\n".join(["again"] * 100)}
    unique_lines = {
        run_length: (
            make_lines(f"above {run_length}", run_length % 5),
            make_lines(f"below {run_length}", run_length % 3),
        )
        for run_length in range(6, 66)
    }
    texts |= {
        n: "\n".join([*prefix, *[f"again {n}"] * n, *suffix])
        for n, (prefix, suffix) in unique_lines.items()
    }
    deduped = collect_by_id(
        remove_repeated_chunks(make_docs_df(spark, texts)), "text", "n_removed_lines"
    )
    assert deduped.pop(0) == ("again\nagain", 98)
    for run_length, (text, n_removed) in deduped.items():
        prefix, suffix = unique_lines[run_length]
        assert text.split("\n") == [
            *prefix,
            *[f"again {run_length}"] * (run_length - n_removed),
            *suffix,
        ]
        assert 2 <= run_length - n_removed <= 5


def test_chunk_sizes_stay_within_bounds_on_ties(spark):
    rng = random.Random(0)
    runs = {
        doc_id: [
            line for _ in range(20) for line in rng.choice("abc") * rng.randint(1, 7)
        ]
        for doc_id in range(30)
    }
    docs_df = make_docs_df(
        spark,
        {
            doc_id: "\n".join(lines)
            for doc_id, lines in (runs | {-1: "a" * 99, -2: "ab" * 99}).items()
        },
    )
    for radius in (1, 2):
        chunks = split_line_chunks(docs_df, radius=radius).collect()
        assert min(row.n_lines for row in chunks) > radius
        assert max(row.n_lines for row in chunks if row.doc_id < 0) <= 3 * radius + 1

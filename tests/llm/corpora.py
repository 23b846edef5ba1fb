"""Small test corpora. All text is synthetic."""

import random
import re

import pyarrow as pa

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

# Column names that the operators use internally.
CONFLICTING_COLUMNS = [
    "block",
    "count",
    "data",
    "fact",
    "group",
    "hash",
    "lines",
    "n",
    "row",
    "score",
    "shard",
    "start",
    "words",
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "ONE",
    "one  two",
    "\nOne\ttwo\n\n",
    "nul\x00inside and no-break spaces \x1c\x85 ÉÀ éà İ ß",
    "日本語の文章です。" * 12,
    "🙂" * 40 + " x",
    "é" + "🙂" * 39,
    "a" * 5000,
    "a" * 4999 + "b",
    "ab" * 300,
    "top" + "\n" * 5000 + "bottom",
    "go " * 70,
    "go on " * 45,
]


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_words(text):
    return words_of(re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""))


def generate_text(
    rng, n_words, syllables=("ka", "lo", "mi", "ne", "su", "ta", "ré", "vo", "zü", "ph")
):
    """Generate `n_words` synthetic words with random punctuation and line breaks."""
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 2])[0] for word in words
    ).strip()


def apply_random_edits(rng, text, n_edits):
    words = text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = generate_text(rng, 1)
    return " ".join(words)


def make_corpus_with_duplicates(seed, size=90):
    """Return texts by ID, including exact and near duplicates, edge cases, and a passage shared by about a third."""
    rng = random.Random(seed)
    passage = generate_text(rng, 60)
    texts = list(EDGE_CASE_TEXTS)
    for _ in range(size):
        new_text = generate_text(rng, rng.randint(5, 200))
        existing_text = rng.choice(texts) or "x"
        with_passage = f"{generate_text(rng, rng.randint(0, 20))} {passage} {generate_text(rng, rng.randint(0, 20))}"
        candidates = [
            new_text,
            f"{new_text}\n{new_text}",
            existing_text,
            apply_random_edits(rng, existing_text, rng.randint(1, 4)),
            with_passage,
            with_passage,
        ]
        texts.append(rng.choice(candidates))
    texts.append(generate_text(rng, 12_000))
    texts.append(apply_random_edits(rng, texts[-1], 30))
    return dict(
        zip(
            [-(1 << 63), (1 << 63) - 1, *rng.sample(range(-500, 500), len(texts) - 2)][
                ::-1
            ],
            texts,
        )
    )


def make_docs_df(spark, texts, groups=None):
    """Build a documents DataFrame from texts keyed by ID. `groups` maps an ID to its (language, source)."""
    rows = [
        (doc_id, text, *(groups or {}).get(doc_id, ("xx", "web")))
        for doc_id, text in texts.items()
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    )


def make_dirty_docs_df(spark, texts):
    """Build a documents DataFrame with duplicates, conflicting column names, and null-valued rows that must be ignored."""
    docs_df = make_docs_df(spark, texts)
    nulls_df = make_docs_df(
        spark, {None: "a row without an id", **dict.fromkeys(list(texts)[:30])}
    )
    return (
        docs_df.union(docs_df.filter("doc_id % 3 = 0"))
        .union(nulls_df)
        .selectExpr("*", *(f"7 AS {column}" for column in CONFLICTING_COLUMNS))
    )


def collect_by_id(df, *columns):
    rows = df.select("doc_id", *columns).collect()
    assert len(rows) == len({row.doc_id for row in rows})
    return {row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows}

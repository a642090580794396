"""Small synthetic corpora for tests."""

import random

SYLLABLES = "ba be bi do du fa ga ki ko la lu ma mi no nu pa po ra ri sa su ta te vo wi zu é ñ".split()

# Column names that could collide with an operator's output or intermediate columns.
CONFLICTING_COLUMNS = [
    "doc",
    "row",
    "found",
    "spans",
    "score",
    "kept",
    "key",
    "size",
    "shard",
    "root",
    "start",
    "length",
    "n_words",
    "count",
    "digest",
    "slice",
    "host",
]


def generate_text(seed, num_words):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def apply_random_edits(text, seed, num_edits):
    rng, words = random.Random(seed), text.split(" ")
    for pos in rng.sample(range(len(words)), num_edits):
        words[pos] = f"edit{seed}x{pos}"
    return " ".join(words)


def make_edge_case_texts():
    """Return empty, short, repetitive, duplicate, non-ASCII and very long texts."""
    return [
        None,
        None,
        "",
        "",
        " \t\n",
        "x",
        "X",
        "12 34 !!",
        "one two three",
        "ONE  two\nthree",
        "a\x00b \x00",
        "日本語のテキスト" * 12,
        "日本語のテキスト" * 9 + "終わり",
        "😀 " * 40,
        "a" * 700,
        "a" * 90,
        "la " * 300,
        "line one\nline two\r\nline one\n\n\nline two\nline one",
        generate_text(1, 60),
        generate_text(1, 60),
        generate_text(2, 45_000),
        generate_text(3, 20)
        + " "
        + generate_text(2, 45_000)[-50_000:]
        + " "
        + generate_text(4, 20),
        "b" * 30 + "\u00a0" + "c" * 30,
    ]


def documents(spark, texts, ids=None):
    """Build a documents DataFrame with conflicting columns. IDs descend by default so row and ID order differ."""
    ids = range(len(texts) - 3, -3, -1) if ids is None else ids
    docs = spark.createDataFrame(
        list(zip(ids, texts)), "doc_id long, text string"
    ).coalesce(3)
    return docs.selectExpr("*", *(f"'mine' as {name}" for name in CONFLICTING_COLUMNS))


def collect_texts_by_id(docs):
    return dict(docs.select("doc_id", "text").collect())


def collect_by_id(df, *columns):
    return {row[0]: tuple(row[1:]) for row in df.select("doc_id", *columns).collect()}

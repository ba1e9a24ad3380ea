"""Small test corpora. All texts are synthetic."""

import random

import pyarrow as pa

SYLLABLES = {
    "en": ["th", "er", "an", "ing", "ou", "ly", "wh", "ed", "st", "ea", "or", "ble"],
    "de": ["sch", "ung", "ei", "ü", "keit", "zu", "ge", "ä", "pf", "ich", "tz", "ver"],
    "ru": ["ст", "ов", "на", "ый", "ко", "же", "про", "ли", "ем", "да", "чи", "ю"],
}

# Column names that the operators use internally.
CONFLICTING_COLUMNS = [
    "row_id",
    "row_hash",
    "document",
    "spans",
    "count",
    "values",
    "found",
    "fingerprint",
    "length",
    "a.b",
]


def generate_text(seed, n_words=120, lang="en"):
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return "".join(
        word + rng.choice([" "] * 10 + [", ", ". ", ".\n"]) for word in words
    )


def table(rows):
    """Build a documents table from ``(doc_id, text[, lang[, source]])``, with extra columns to test name collisions."""
    doc_ids, texts, langs, sources = (
        [(*row, None, None)[i] for row in rows] for i in range(4)
    )
    strings = {"text": texts, "lang": langs, "source": sources} | dict.fromkeys(
        CONFLICTING_COLUMNS, ["extra"] * len(rows)
    )
    columns = {name: pa.array(values, pa.string()) for name, values in strings.items()}
    return pa.table({"doc_id": pa.array(doc_ids, pa.int64())} | columns)


def create_dataframe(spark, rows):
    return spark.createDataFrame(table(rows)).coalesce(2)


LONG_TEXT = generate_text("long", 25_000)

EDGE_CASE_ROWS = [
    (9000, None),
    (9001, ""),
    (9002, " \t\r\n\x0b\x0c"),
    (9003, "One"),
    (9004, "two WORDS"),
    (9005, "12 345 ... !!!"),
    (
        9006,
        "日本語のテキスト 🙂🙂 İstanbul ÄÖÜ a\u00a0b \u2003c \x85d \x1ce\x00f   it's  <|endoftext|> ends  ",
    ),
    (9007, "a" * 3000),
    (9008, "spam ham " * 200),
    (9009, LONG_TEXT),
    (9010, generate_text("twice")),
    (9010, generate_text("twice")),
    (9010, generate_text("same id")),
    (None, generate_text("no id")),
    (None, None),
    (-(2**63), generate_text("least id")),
]

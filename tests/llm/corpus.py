"""Small synthetic corpora, including edge-case rows that every operator must handle."""

import random

from pyspark.sql.functions import lit

from signalframe.sources.tables import create_local_table

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
SYLLABLES = {
    "en": "th an ing wh er ly sh ou of the".split(),
    "de": "sch ung ein keit pf ü ß ach ber zu".split(),
    "es": "ción ñ ado ll rr ó que os ja mi".split(),
}
# Names that the operators use for temporary columns.
COLLIDING_COLUMN_NAMES = (
    "_key _found _spans _known _rare _rest _candidates _lang _band _digest _earlier _row _salt key salt "
    "root row first count label bucket start found a.b"
).split()


def generate_text(seed, n_words=120, lang="en"):
    """Generate deterministic synthetic text from the syllables for ``lang``."""
    rng = random.Random(f"{seed}:{lang}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


# Null IDs and texts, empty and non-alphabetic texts, duplicate rows, one ID with two texts, and long texts.
EDGE_CASE_ROWS = [
    (1001, None, "en"),
    (1002, "", None),
    (1003, " \t\r\n\v\f", "en"),
    (1004, "12 345 ...", "de"),
    (None, generate_text("no id"), "en"),
    (None, None, None),
    (1005, generate_text("twice"), "en"),
    (1005, generate_text("twice"), "en"),
    (1005, generate_text("same id", lang="de"), None),
    (1006, "Ünï \U0001f600 \ufeff日本語\x00 İ end\n\nend\nend", "de"),
    (1007, generate_text("long", 40_000), "en"),
    (1008, "ab" * 15_000, None),
]


def make_documents(spark, rows):
    """Create a documents DataFrame from (doc_id, text) or (doc_id, text, lang) tuples."""
    full_rows = [
        (doc_id, text, *(lang or ["en"]), None, len(text or "") or None)
        for doc_id, text, *lang in rows
    ]
    return create_local_table(spark, full_rows, DOCUMENT_SCHEMA).coalesce(2)


def add_colliding_columns(df, *output_columns):
    """Add string columns whose names collide with temporary columns and the given output columns."""
    return df.withColumns(
        {name: lit("mine") for name in (*COLLIDING_COLUMN_NAMES, *output_columns)}
    )


def collect_and_check_passthrough(result_df):
    """Collect the rows, asserting that column names are unique and the colliding columns are unchanged."""
    rows = result_df.collect()
    assert len({name.lower() for name in result_df.columns}) == len(result_df.columns)
    assert all(row[name] == "mine" for row in rows for name in COLLIDING_COLUMN_NAMES)
    return rows

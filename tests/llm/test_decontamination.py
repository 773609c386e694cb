"""Tests for benchmark decontamination, checked against brute-force n-gram matching."""

import random

import duckdb
import pyarrow as pa
import pytest

from signalframe.llm import jobs
from signalframe.llm.decontamination import drop_contaminated, mark_contamination
from signalframe.llm.jobs_sql import BENCHMARK_HITS
from signalframe.sources.tables import create_local_table, table_path
from tests.helpers import assert_same_table, get_physical_plan
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_and_check_passthrough,
    make_documents,
    generate_text,
    add_colliding_columns,
)

ITEM_SCHEMA = "item_id bigint, text string"
QUESTION = "one two three four five six seven eight nine ten eleven"
BENCHMARK_ITEMS = [
    (9, QUESTION),
    (10, QUESTION),
    (10, "Über-Short 1"),
    (None, "orphan"),
    (11, None),
    (12, "?!"),
]
TEXTS = [
    f"Say: {QUESTION.upper()}!".replace(" ", "_,\n"),
    QUESTION.replace("two", "2").replace("eleven", ""),
    "one two three four five",
    "six seven eight nine ten",
    "Über short 1, über short 1 and an orphan",
    f"{generate_text('far', 30_000)} {QUESTION}",
]


@pytest.mark.parametrize(
    "bytes_per_pass", [10**6, 400], ids=["one_pass", "several_passes"]
)
def test_mark_contamination_matches_brute_force(spark, bytes_per_pass):
    rng = random.Random(0)
    items = BENCHMARK_ITEMS + [
        (100 + n, " ".join(rng.choices("abc", k=n % 14 + 4))) for n in range(30)
    ]
    texts = TEXTS + [
        " ".join(rng.choices("abc", k=rng.randint(0, 900))) for _ in range(100)
    ]
    docs_df = add_colliding_columns(
        make_documents(spark, [*enumerate(texts), *EDGE_CASE_ROWS]),
        "n_words",
        "item_ids",
    )
    marked_df = mark_contamination(
        docs_df,
        create_local_table(spark, items, ITEM_SCHEMA),
        bytes_per_pass=bytes_per_pass,
    )
    rows = collect_and_check_passthrough(marked_df)
    actual = [(row.n_words, row.hit_words, row.item_ids) for row in rows]
    assert len(rows) == len(texts) + len(EDGE_CASE_ROWS)
    assert actual == brute_force.find_contamination([row.text for row in rows], items)
    assert (12, list(range(1, 12)), ["10", "9"]) in actual


def test_drop_contaminated_preserves_clean_rows_without_shuffle(spark):
    docs_df = add_colliding_columns(
        make_documents(spark, [*enumerate(TEXTS), *EDGE_CASE_ROWS]), "hit_words"
    )
    clean_df = drop_contaminated(
        docs_df, create_local_table(spark, BENCHMARK_ITEMS, ITEM_SCHEMA)
    )
    assert "Exchange" not in get_physical_plan(clean_df)
    assert clean_df.collect() == [
        row for row in docs_df.collect() if row.doc_id not in (0, 4, 5)
    ]


def test_shared_and_periodic_ngrams_avoid_quadratic_runtime(spark):
    templated_items = [
        (n, f"{QUESTION} what is the {n} plus one more written in words")
        for n in range(5000)
    ]
    items_df = create_local_table(
        spark, [*templated_items, (-1, "0 " * 1000)], ITEM_SCHEMA
    )
    texts = [
        "0 " * 100_000,
        f"{QUESTION} " * 5000,
        "what is the 7 plus one more written in words " * 5000,
    ]
    docs_df = make_documents(spark, enumerate([*texts, texts[2].replace("7", "x")]))
    actual = [
        (len(row.hit_words), row.item_ids)
        for row in mark_contamination(docs_df, items_df).collect()
    ]
    assert actual == [
        (100_000, ["-1"]),
        (55_000, sorted(map(str, range(5000)))),
        (50_000, ["7"]),
        (0, []),
    ]
    assert [
        row.doc_id
        for row in drop_contaminated(docs_df, items_df.drop("item_id")).collect()
    ] == [3]


def test_mark_contamination_handles_empty_inputs(spark):
    assert mark_contamination(
        make_documents(spark, []),
        create_local_table(spark, BENCHMARK_ITEMS, ITEM_SCHEMA),
    ).isEmpty()
    row = mark_contamination(
        make_documents(spark, [(1, QUESTION)]),
        create_local_table(spark, [], ITEM_SCHEMA),
    ).first()
    assert (row.n_words, row.hit_words) == (11, [])


def test_benchmark_hits_matches_reference_sql(spark, sample_data):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(table_path(sample_data, name)).create_view(name)
        expected = pa.table(connection.sql(BENCHMARK_HITS))
    assert_same_table(jobs.benchmark_hits(spark, sample_data).toArrow(), expected)


def test_benchmark_hits_matches_brute_force(spark, sample_data):
    docs_df = jobs.read_documents(spark, sample_data)
    rows = (
        jobs.benchmark_hits(spark, sample_data)
        .join(docs_df, "doc_id", "right")
        .collect()
    )
    items = jobs.read_corpus_table(spark, sample_data, "benchmark").collect()
    for row, (n_words, hit_positions, item_ids) in zip(
        rows, brute_force.find_contamination([row.text for row in rows], items)
    ):
        assert row[1:6] == (
            n_words,
            len(hit_positions),
            len(item_ids),
            brute_force.sha256(",".join(item_ids)),
            bool(hit_positions),
        )
    assert any(row.contaminated for row in rows)

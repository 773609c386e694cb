"""Tests for exact substring deduplication against a brute-force count of every byte window."""

import random

import numpy as np
import pytest

from signalframe.llm import jobs
from signalframe.llm.repeats import (
    compute_bucket_pointers,
    remove_duplicate_substrings,
    find_duplicate_spans,
)
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_and_check_passthrough,
    make_documents,
    generate_text,
    add_colliding_columns,
)

pytestmark = pytest.mark.usefixtures("few_partitions")


def assert_matches_brute_force(spark, rows, window_bytes, **options):
    df = add_colliding_columns(make_documents(spark, rows), "removed", "Kept_Bytes")
    result_rows = collect_and_check_passthrough(
        remove_duplicate_substrings(df, window_bytes=window_bytes, **options)
    )
    expected = brute_force.remove_repeated_spans(
        [row.text for row in result_rows], window_bytes
    )
    assert len(result_rows) == len(rows)
    assert [(row.kept_bytes, row.removed) for row in result_rows] == expected
    return {row.doc_id: row.removed for row in result_rows}


@pytest.mark.parametrize("depth", [1, 2, 7, 49, 500])
def test_bucket_pointers_match_sorted_suffix_ranks(depth):
    ngrams = [*random.Random(0).choices(range(3), k=60)] * 3 + [1] * 70
    prefixes = [ngrams[start : start + depth] for start in range(len(ngrams))]
    assert compute_bucket_pointers(np.array(ngrams), depth).tolist() == list(
        map(sorted(prefixes).index, prefixes)
    )


def test_removes_exactly_the_duplicate_windows(spark):
    passage = generate_text("shared", 200)
    texts = [
        f"A{passage[:400]}B",
        f"C{passage[:400]}D{passage[500:899]}E",
        f"F{passage[500:899]}G",
        f"{generate_text(1)[:250]}",
        f"{generate_text(1)[250:500]}",
        f"{generate_text(1)[:500]}",
        f"ä{generate_text(2)}ä ö{generate_text(2)}ö",
        "x" * 400,
        "y" * 401,
        f"{generate_text(3)} {'same old words ' * 300}{generate_text(4)}",
    ]
    removed_spans = assert_matches_brute_force(
        spark, [*enumerate(texts), *EDGE_CASE_ROWS], 400
    )
    assert [removed_spans[n] for n in (0, 1, 2, 5, 7, 8)] == [
        [(1, 401)],
        [(1, 401)],
        [],
        [],
        [],
        [(0, 401)],
    ]


@pytest.mark.parametrize("window_bytes", [17, 400])
def test_splitting_skewed_buckets_finds_all_duplicate_windows(spark, window_bytes):
    rng = random.Random(0)
    original_chars = rng.choices("ab", k=6 * window_bytes)
    texts = []
    for _ in range(60):
        texts.append(
            "".join(
                rng.choice("cdé") if rng.random() < 3 / window_bytes else c
                for c in original_chars
            )
        )
    assert_matches_brute_force(
        spark, list(enumerate(texts)), window_bytes, bucket_fragments=2
    )


def test_splitting_skewed_buckets_avoids_row_explosion_for_common_passage(spark):
    rows = [
        (
            n,
            f"{generate_text(f'head {n}')} {generate_text('notice')} {generate_text(f'tail {n}')}",
        )
        for n in range(200)
    ]
    texts_df = make_documents(spark, rows).selectExpr(
        "binary(string(doc_id)) AS key", "binary(text) AS text"
    )
    unsplit_count, split_count = (
        find_duplicate_spans(texts_df, 400, bucket_fragments).count()
        for bucket_fragments in (1024, 50)
    )
    assert split_count <= 2 * unsplit_count
    assert_matches_brute_force(spark, rows, 400, bucket_fragments=50)


def test_nested_substrings_keep_only_non_overlapping_ends(spark):
    prefix_source = generate_text("forwards")
    suffix_source = generate_text("backwards")
    texts = [
        text
        for size in range(400, 700, 3)
        for text in (prefix_source[:size], suffix_source[-size:])
    ]
    removed_spans = assert_matches_brute_force(
        spark, list(enumerate(texts)), 400, bucket_fragments=8
    )
    assert [removed_spans[n] for n in range(196, 200)] == [
        [(0, 694)],
        [(0, 694)],
        [(0, 694)],
        [(3, 697)],
    ]


@pytest.mark.parametrize("passage_words", [3, 51])
def test_flags_exactly_the_repeated_word_sequences(spark, passage_words):
    rng = random.Random(0)
    original_words = generate_text("original", 6 * passage_words, "de").split()
    texts = []
    # Generate synthetic near-duplicates with random word substitutions and whitespace changes.
    for n in range(60):
        words = (
            f"é{n}" if rng.random() < 0.5 / passage_words else word
            for word in original_words
        )
        texts.append(
            "".join(word + rng.choice([" ", " ", "\r\n", "\t "]) for word in words)
        )
    texts += [
        f"{first_word} {generate_text('one short', passage_words - 1, 'es')}"
        for first_word in ("a", "\x00a", "A")
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    df = add_colliding_columns(make_documents(spark, rows), "Repeated_Passages")
    result_rows = collect_and_check_passthrough(
        remove_duplicate_substrings(df, bucket_fragments=8, passage_words=passage_words)
    )
    texts = [row.text for row in result_rows]
    assert len(result_rows) == len(rows)
    assert [
        row.repeated_passages for row in result_rows
    ] == brute_force.repeated_passages(texts, passage_words)
    assert [
        (row.kept_bytes, row.removed) for row in result_rows
    ] == brute_force.remove_repeated_spans(texts, 400)


def test_report_counts_repeated_passages_too_short_to_remove(spark, tmp_path):
    at_threshold, below_threshold = (
        " ".join(f"{letter}{n}" for n in range(n_words))
        for letter, n_words in [("a", 51), ("b", 50)]
    )
    texts = [
        f"{generate_text(1)} A {at_threshold} B",
        f"C {at_threshold} D {below_threshold} E",
        f"F {below_threshold} G",
        generate_text(2),
        None,
    ]
    make_documents(spark, list(enumerate(texts))).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    rows = jobs.repeated_bytes(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [row[5:] for row in rows] == [(1, 51), (1, 51), (0, 0), (0, 0), (0, 0)]
    for row, text in zip(rows, texts):
        assert row[1:5] == (len(text or ""), 0, 0, brute_force.sha256(text or ""))


def test_passage_detection_handles_empty_input_and_rejects_single_word_passages(spark):
    assert remove_duplicate_substrings(
        make_documents(spark, []), passage_words=2
    ).isEmpty()
    with pytest.raises(ValueError, match="at least 2 words"):
        remove_duplicate_substrings(make_documents(spark, []), passage_words=1)


def test_handles_empty_input_and_rejects_windows_below_minimum_size(spark):
    assert remove_duplicate_substrings(make_documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="at least 16 bytes"):
        remove_duplicate_substrings(make_documents(spark, []), window_bytes=15)


def test_report_matches_brute_force(spark, sample_data):
    documents_df = jobs.read_documents(spark, sample_data)
    rows = (
        jobs.repeated_bytes(spark, sample_data)
        .join(documents_df, "doc_id", "right")
        .collect()
    )
    for row, (kept_bytes, removed_spans) in zip(
        rows, brute_force.remove_repeated_spans([row.text for row in rows], 400)
    ):
        n_bytes = len(row.text.encode())
        assert row[1:5] == (
            n_bytes,
            n_bytes - len(kept_bytes),
            len(removed_spans),
            brute_force.sha256(kept_bytes),
        )

"""Tests for toxicity scoring: maximal segments against brute force, and held-out F1. The insults are synthetic."""

import random

import numpy as np
import pytest

from signalframe.llm import jobs
from signalframe.llm.toxicity import (
    NEUTRAL_SCORE,
    fit_toxicity_model,
    find_maximal_segments,
    score_toxicity,
)
from signalframe.sources.tables import create_local_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_and_check_passthrough,
    make_documents,
    generate_text,
    add_colliding_columns,
)

LABEL_SCHEMA = "doc_id bigint, toxic int"
DUPLICATED_TEXT = f"{generate_text('copied')} lovely garden grobnik"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (
            n,
            (
                f"{generate_text(n)} grobnik and zlurpface{n}"
                if n % 5 == 0
                else generate_text(n)
            ),
        )
        for n in range(200)
    ]
    rows += [(n, f"{DUPLICATED_TEXT} {n}") for n in range(300, 400)]
    labels = [(n, int(n % 5 == 0 or n >= 300)) for n, _ in rows]
    labels += [
        (0, 1),
        (5, 0),
        (None, 1),
        (1, None),
        (1001, 1),
        (1002, 0),
        (1005, 0),
        (9999, 1),
    ]
    corpus_df = add_colliding_columns(
        make_documents(spark, rows + EDGE_CASE_ROWS), "toxic", "signature"
    )
    return fit_toxicity_model(
        corpus_df, create_local_table(spark, labels, LABEL_SCHEMA)
    )


def best_segments(scores, offset=0):
    """Find all maximal segments by taking the highest-scoring one and recursing on its left and right."""
    segment_sums = {
        (a, b): sum(scores[a:b])
        for a in range(len(scores))
        for b in range(a + 1, len(scores) + 1)
    }
    if max(segment_sums.values(), default=0) <= 0:
        return []
    start, end = max(segment_sums, key=segment_sums.get)
    top_segment = (
        offset + start,
        offset + end - 1,
        pytest.approx(segment_sums[start, end]),
    )
    return [
        *best_segments(scores[:start], offset),
        top_segment,
        *best_segments(scores[end:], offset + end),
    ]


def test_linear_scan_finds_all_maximal_segments():
    rng = random.Random(0)
    for _ in range(200):
        positive_scores = {
            position: rng.random() / 4 for position in range(30) if rng.random() < 0.3
        }
        segments = [
            (s.first, s.last, s.after - s.before)
            for s in find_maximal_segments(positive_scores, positive_scores.values())
        ]
        assert segments == best_segments(
            [positive_scores.get(position, NEUTRAL_SCORE) for position in range(30)]
        )


def test_reports_all_toxic_passages_with_code_point_offsets(spark, model):
    text = (
        f"É \U0001f600 “GROBNIK”, you zlurpfaced {generate_text('gap', 5000)} grobnik"
    )
    (row,) = score_toxicity(make_documents(spark, [(1, text)]), model).collect()
    assert [text[p.start : p.end] for p in row.passages] == [
        "GROBNIK”, you zlurpfaced",
        "grobnik",
    ]
    assert row.predicted == 1 and row.passages[0].e_value < row.passages[1].e_value < 1


def test_near_duplicate_toxic_documents_do_not_bias_benign_words(spark, model):
    (row,) = score_toxicity(
        make_documents(spark, [(1, DUPLICATED_TEXT.removesuffix("grobnik"))]), model
    ).collect()
    assert (row.predicted, row.passages) == (0, [])


def test_edge_case_rows_score_as_non_toxic(spark, model):
    df = add_colliding_columns(
        make_documents(spark, EDGE_CASE_ROWS), "Score", "passages"
    )
    rows = collect_and_check_passthrough(score_toxicity(df, model))
    assert len(rows) == len(EDGE_CASE_ROWS) and all(
        0 < row.score < 0.5 and row.predicted == 0 for row in rows
    )
    assert score_toxicity(make_documents(spark, []), model).isEmpty()


def test_empty_model_predicts_non_toxic(spark):
    empty_model = fit_toxicity_model(
        make_documents(spark, []), create_local_table(spark, [], LABEL_SCHEMA)
    )
    assert (
        score_toxicity(make_documents(spark, [(1, "grobnik")]), empty_model)
        .first()
        .predicted
        == 0
    )


def test_held_out_f1_score_exceeds_threshold(spark, large_data):
    labels_df = jobs.read_corpus_table(spark, large_data, "labels")
    held_out_pdf = (
        jobs.toxicity_scores(spark, large_data)
        .where("held_out")
        .join(labels_df, "doc_id")
        .toPandas()
    )
    assert (
        2
        * np.sum(held_out_pdf.predicted & held_out_pdf.toxic)
        / np.sum(held_out_pdf.predicted + held_out_pdf.toxic)
        > 0.9
    )

"""Tests for perplexity filtering, and for text counts and the Kneser-Ney model against brute-force references."""

import math
import random
import string

import pytest

from signalframe.llm import jobs
from signalframe.llm.kneser_ney import fit_ngram_model, with_log_likelihood
from signalframe.llm.quality import (
    COUNT_COLUMNS,
    with_quality_metrics,
    compute_perplexity_bands,
    with_text_counts,
    with_quality_flag,
)
from tests.helpers import get_physical_plan
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_and_check_passthrough,
    make_documents,
    generate_text,
    add_colliding_columns,
)

NGRAM_ORDER = 4
TRAINING_ROWS = [
    (n, generate_text(n, 40, lang or "es"), lang)
    for n in range(6)
    for lang in ("en", "de", None)
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_ngram_model(
        make_documents(spark, [*TRAINING_ROWS, (7, None), (8, "")]), order=NGRAM_ORDER
    )


def test_text_counts_match_brute_force(spark):
    texts = ["a b c a b c d", "x x x x", "a b", "c a b", "l\nl\r\n \n \nl\n<#*$%&|>!"]
    texts += [
        "a b c " * 9 + generate_text(0, n_filler_words) for n_filler_words in (26, 27)
    ]
    df = add_colliding_columns(
        make_documents(spark, [*enumerate(texts), *EDGE_CASE_ROWS]),
        "n_words",
        "base_failed",
    )
    rows = collect_and_check_passthrough(with_text_counts(df))
    assert len(rows) == len(texts) + len(EDGE_CASE_ROWS)
    for row in rows:
        assert tuple(
            row[col_name] for col_name in (*COUNT_COLUMNS, "base_failed")
        ) == brute_force.compute_text_stats(row.text)


def test_reference_model_probabilities_sum_to_one():
    probability = brute_force.fit_kneser_ney(
        [generate_text(0), generate_text(1)], NGRAM_ORDER, min_count=2
    )
    for context in (b"the", b"\xff\xff\xff", b"?an", b"???"):
        assert sum(
            probability(context + bytes([byte])) for byte in range(256)
        ) == pytest.approx(1)


@pytest.mark.parametrize(
    "task_entries", [10**6, 300], ids=["in_tasks", "partly_joined"]
)
def test_log_likelihoods_match_reference_model(spark, model, task_entries):
    unseen_rows = [
        (9, "Qx the ü\U0001f600", "en"),
        (9, generate_text(9, lang="de"), "en"),
        (None, "new language", "xx"),
    ]
    rows = [
        *TRAINING_ROWS[:3],
        *unseen_rows,
        *unseen_rows,
        (1, None, "en"),
        (2, "", None),
    ]
    df = add_colliding_columns(
        make_documents(spark, rows), "log_likelihood", "language"
    )
    scored_rows = collect_and_check_passthrough(
        with_log_likelihood(df, model, task_entries=task_entries)
    )
    assert len(scored_rows) == len(rows)
    for row in scored_rows:
        reference_model = brute_force.fit_kneser_ney(
            [text for _, text, lang in TRAINING_ROWS if lang == row.lang],
            NGRAM_ORDER,
            2,
        )
        assert row.log_likelihood == pytest.approx(
            brute_force.log_likelihood(reference_model, row.text or "", NGRAM_ORDER)
        )


def test_per_language_bands_reject_high_and_low_perplexity(spark):
    rng = random.Random(0)
    clean_rows = [
        (n, generate_text(n, 100 + n, lang), lang)
        for n in range(60)
        for lang in ("en", "de")
    ]
    # Synthetic low-quality documents: random letters, a mislabeled language, and short, highly predictable words.
    low_quality_rows = [
        (
            100,
            " ".join(
                "".join(rng.choices(string.ascii_letters, k=5)) for _ in range(150)
            ),
            "en",
        ),
        (101, generate_text("other", 150, "de"), "en"),
        (
            102,
            " ".join(rng.choices("th an ing wh er ly sh ou of the".split(), k=90)),
            "en",
        ),
    ]
    df = add_colliding_columns(
        make_documents(spark, clean_rows + low_quality_rows + EDGE_CASE_ROWS),
        "kept",
        "log_perplexity",
    )
    metrics_df = with_quality_metrics(df, fit_ngram_model(df))
    assert get_physical_plan(metrics_df).count("ArrowEvalPython") == 1
    rows = collect_and_check_passthrough(
        with_quality_flag(metrics_df, compute_perplexity_bands(metrics_df))
    )
    rows_by_id = {row.doc_id: row for row in rows}
    assert len(rows) == len(clean_rows + low_quality_rows + EDGE_CASE_ROWS)
    assert sum(row.kept for row in rows if row.doc_id in range(60)) >= 0.97 * len(
        clean_rows
    )
    assert not any(
        rows_by_id[doc_id].base_failed or rows_by_id[doc_id].kept
        for doc_id in (100, 101, 102)
    )
    assert rows_by_id[101].log_perplexity > rows_by_id[101].max_log_perplexity
    assert rows_by_id[102].log_perplexity < rows_by_id[102].min_log_perplexity
    assert rows_by_id[1007].kept and not any(
        row.kept for row in rows if row.base_failed
    )
    assert rows_by_id[1001].log_perplexity is None and math.isfinite(
        rows_by_id[1008].log_perplexity
    )


def test_empty_input_returns_no_rows(spark):
    metrics_df = with_quality_metrics(
        make_documents(spark, []), fit_ngram_model(make_documents(spark, []), order=2)
    )
    assert with_quality_flag(metrics_df, compute_perplexity_bands(metrics_df)).isEmpty()


def test_report_keeps_high_quality_and_drops_most_low_quality_documents(
    spark, sample_data
):
    labels_df = jobs.read_corpus_table(spark, sample_data, "labels")
    report_pdf = (
        jobs.quality_verdicts(spark, sample_data).join(labels_df, "doc_id").toPandas()
    )
    assert report_pdf.query("quality == 1 and not base_failed").kept.mean() > 0.97
    assert report_pdf.query("quality == 0").kept.mean() < 0.3

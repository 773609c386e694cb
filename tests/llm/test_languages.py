"""Tests for language identification on texts with known language proportions and on held-out data."""

import pytest
from pyspark.errors import PythonException

from signalframe.llm import jobs
from signalframe.llm.languages import (
    fit_language_model,
    identify_languages,
    filter_by_language_score,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    collect_and_check_passthrough,
    make_documents,
    generate_text,
    add_colliding_columns,
)

UNKNOWN_LANGUAGE_TEXT = "Это предложение написано на языке, которого модель не знает"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(n, 300, lang), lang) for n in range(20) for lang in SYLLABLES
    ]
    return fit_language_model(
        add_colliding_columns(make_documents(spark, rows + EDGE_CASE_ROWS))
    )


def make_multilingual_text(**bytes_per_lang):
    """Build a text containing the given number of bytes of each language."""
    parts = (
        generate_text("new", 900, lang).encode()[:n_bytes]
        for lang, n_bytes in bytes_per_lang.items()
    )
    return b" ".join(parts).decode(errors="ignore")


def test_fit_fails_fast_on_high_cardinality_language_column(spark):
    with pytest.raises(PythonException, match="at most 255 languages"):
        fit_language_model(
            make_documents(spark, [(n, "some words", f"page {n}") for n in range(600)])
        )


def test_estimates_language_proportions_and_ignores_isolated_foreign_words(
    spark, model
):
    texts = [
        make_multilingual_text(de=2000).upper(),
        make_multilingual_text(en=2100, es=900),
        make_multilingual_text(es=1500, de=900, en=600),
    ]
    texts.append(make_multilingual_text(en=3000, de=8))
    expected = [
        {"de": 1},
        {"en": 0.7, "es": 0.3},
        {"es": 0.5, "de": 0.3, "en": 0.2},
        {"en": 1},
    ]
    for row, proportions in zip(
        identify_languages(make_documents(spark, enumerate(texts)), model).collect(),
        expected,
    ):
        assert dict(row.languages) == pytest.approx(proportions, abs=0.03)
        assert (row.lang_pred, row.score) == row.languages[0] and list(
            dict(row.languages)
        ) == list(proportions)


def test_identify_languages_handles_edge_case_rows(spark, model):
    df = add_colliding_columns(
        make_documents(spark, [*EDGE_CASE_ROWS, (1, UNKNOWN_LANGUAGE_TEXT)]),
        "score",
        "LANG_PRED",
    )
    rows = collect_and_check_passthrough(identify_languages(df, model))
    predictions = {row.doc_id: (row.lang_pred, row.score) for row in rows}
    assert len(rows) == len(EDGE_CASE_ROWS) + 1 and all(
        0 <= row.score <= 1 for row in rows
    )
    assert [predictions[doc_id] for doc_id in (1001, 1002, 1003, 1004, 1007)] == [
        ("und", 0)
    ] * 4 + [("en", 1)]
    assert predictions[1][0] in SYLLABLES and predictions[1][1] == 0


def test_filter_relabels_documents_and_drops_unidentified_texts(spark, model):
    rows = [
        (1, make_multilingual_text(de=500), "en"),
        (2, make_multilingual_text(es=500), None),
        (3, UNKNOWN_LANGUAGE_TEXT),
        (4, "123"),
        (5, None),
    ]
    df = add_colliding_columns(make_documents(spark, rows), "score")
    filtered_df = filter_by_language_score(df, model)
    assert [
        (row.doc_id, row.lang) for row in collect_and_check_passthrough(filtered_df)
    ] == [(1, "de"), (2, "es")]
    assert filtered_df.columns == df.columns


def test_ties_break_alphabetically_and_empty_model_predicts_undetermined(spark):
    df = make_documents(spark, [(1, generate_text(0), "b"), (2, generate_text(0), "a")])
    assert {
        row.lang_pred
        for row in identify_languages(df, fit_language_model(df)).collect()
    } == {"a"}
    empty_model = fit_language_model(make_documents(spark, []))
    assert identify_languages(df, empty_model).first().lang_pred == "und"
    assert filter_by_language_score(df, empty_model).count() == 2


def test_held_out_accuracy_exceeds_threshold(spark, sample_data):
    report_df = jobs.language_predictions(spark, sample_data).where("held_out")
    held_out_pdf = report_df.join(
        jobs.read_documents(spark, sample_data), "doc_id"
    ).toPandas()
    assert (
        len(held_out_pdf) > 300
        and (held_out_pdf.lang == held_out_pdf.lang_pred).mean() > 0.98
    )

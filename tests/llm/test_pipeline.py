"""Tests for the corpus pipeline using injected bad records. The email address is synthetic."""

import pytest

import corpus_pipeline
from signalframe.llm.tokenizing import decode_token_ids
from signalframe.llm.vocabulary import load_vocabulary
from signalframe.sources.tables import create_local_table, table_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    collect_and_check_passthrough,
    make_documents,
    generate_text,
    add_colliding_columns,
)

pytestmark = pytest.mark.usefixtures("few_partitions")

QUESTION = generate_text("question", 12)


@pytest.fixture
def data_dir(spark, tmp_path, detector, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "fit_detector", lambda examples: detector)
    benchmark_df = create_local_table(
        spark, [(1, QUESTION)], "item_id bigint, text string"
    )
    benchmark_df.write.parquet(table_path(tmp_path, "benchmark"))
    return str(tmp_path)


def test_pipeline_applies_all_stages_and_preserves_clean_documents(spark, data_dir):
    clean_rows = [
        (n, generate_text(n, 1000, lang), lang)
        for n, lang in enumerate([*SYLLABLES] * 5)
    ]
    dirty_rows = [
        (20, "12345"),
        (21, clean_rows[0][1]),
        (22, f"{clean_rows[0][1]} more"),
        (23, f"{generate_text(23)} {QUESTION}"),
        (24, f"{generate_text(24)} ann@example.com", None),
    ]
    make_documents(spark, clean_rows + dirty_rows).write.parquet(
        table_path(data_dir, "documents")
    )
    result_df = corpus_pipeline.run(spark, data_dir).withColumn(
        "text", decode_token_ids("token_ids", load_vocabulary())
    )
    rows = sorted(result_df.collect())
    assert [(row.doc_id, row.text, row.lang) for row in rows] == [
        *clean_rows,
        (24, f"{generate_text(24)} [EMAIL]", "en"),
    ]
    assert all(row.lossless and row.n_chars == len(row.text) for row in rows)


@pytest.mark.parametrize(
    ("name", "stage"), corpus_pipeline.STAGES, ids=dict(corpus_pipeline.STAGES)
)
def test_stage_handles_edge_case_rows_and_empty_input(spark, data_dir, name, stage):
    df = add_colliding_columns(
        make_documents(spark, EDGE_CASE_ROWS), "score", "spans", "token_ids"
    )
    result_df = stage(spark, df, data_dir)
    rows = (
        result_df.collect()
        if name == "sentencepiece"
        else collect_and_check_passthrough(result_df)
    )
    assert name == "sentencepiece" or result_df.dtypes == df.dtypes
    expected_ids = {
        "language_id": [0, 1005, 1005, 1006, 1007],
        "simhash_dedup": [0, 1001, 1004, 1005, 1005, 1006, 1007, 1008],
    }
    assert sorted(row.doc_id or 0 for row in rows) == expected_ids.get(
        name, sorted(r[0] or 0 for r in EDGE_CASE_ROWS)
    )
    assert stage(spark, df.limit(0), data_dir).isEmpty()

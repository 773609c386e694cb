"""Corpus preprocessing pipeline: language filtering, deduplication, decontamination, PII redaction, tokenization.

Each stage takes a SparkSession, the output of the previous stage, and the input table directory.
All stages but the last preserve the input columns. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from signalframe.llm.decontamination import drop_contaminated
from signalframe.llm.invented_examples import generate_synthetic_examples
from signalframe.llm.jobs import read_corpus_table
from signalframe.llm.languages import fit_language_model, filter_by_language_score
from signalframe.llm.personal_data import fit_detector, redact_personal_data
from signalframe.llm.simhash import drop_near_duplicates
from signalframe.llm.tokenizing import with_token_ids
from signalframe.llm.vocabulary import load_vocabulary
from signalframe.runtime import materialize, temporary_dir, spread


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents written mainly in one known language, and set ``lang`` to the detected language.

    The language model is fitted on documents that have a ``lang``. Null texts and texts without
    letters are dropped.
    """
    docs = spread(docs, "doc_id")
    return filter_by_language_score(docs, fit_language_model(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact duplicates, near-duplicates and repeated rows, keeping the smallest ``doc_id`` per group."""
    return drop_near_duplicates(spread(docs, "doc_id"))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table. Null texts are kept."""
    return drop_contaminated(
        spread(docs, "doc_id"), read_corpus_table(spark, sf_dir, "benchmark")
    )


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. All rows are kept; null texts stay null."""
    redacted_df = redact_personal_data(
        spread(docs, "doc_id"), fit_detector(generate_synthetic_examples(spark))
    )
    return redacted_df.withColumn("n_chars", length("text").cast("bigint"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token IDs and whether they decode losslessly. Null or empty texts have no tokens."""
    tokenized_df = with_token_ids(spread(docs, "doc_id"), load_vocabulary())
    return tokenized_df.select(
        "doc_id", "lang", "source", "n_chars", "n_tokens", "token_ids", "lossless"
    )


STAGES = [
    ("language_id", filter_languages),
    ("simhash_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("pii_redaction", redact),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *intermediate_stages, (_, final_stage) = STAGES
    with temporary_dir(spark, "corpus") as temp_dir:
        for name, stage in intermediate_stages:
            docs = materialize(stage(spark, docs, sf_dir), f"{temp_dir}/{name}")
        return materialize(final_stage(spark, docs, sf_dir))

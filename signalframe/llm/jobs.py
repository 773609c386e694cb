"""Prebuilt jobs that run the operators on the ``documents``, ``labels``, ``benchmark`` and ``pages`` tables.

Each job takes a Spark session and the data directory, and returns one row per document or page.
Folds are assigned by the CRC-32 of ``doc_id``. A row with a null id belongs to no fold: it is excluded
from training, and its ``held_out`` is null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from signalframe.llm.candidates import STRICT_PATTERNS
from signalframe.llm.decontamination import mark_contamination
from signalframe.llm.invented_examples import generate_synthetic_examples
from signalframe.llm.kneser_ney import fit_ngram_model
from signalframe.llm.languages import fit_language_model, identify_languages
from signalframe.llm.main_text import extract_main_text
from signalframe.llm.personal_data import find_personal_data, fit_detector
from signalframe.llm.quality import (
    COUNT_COLUMNS,
    with_quality_metrics,
    compute_perplexity_bands,
    with_quality_flag,
)
from signalframe.llm.repeats import MIN_PASSAGE_WORDS, remove_duplicate_substrings
from signalframe.llm.simhash import group_near_duplicates
from signalframe.llm.tokenizing import with_token_ids
from signalframe.llm.toxicity import fit_toxicity_model, score_toxicity
from signalframe.llm.vocabulary import load_vocabulary
from signalframe.runtime import materialize, spread
from signalframe.sources.tables import table_path


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the input tables."""
    return spark.read.parquet(table_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all documents, repartitioning if there are too few files to use every core."""
    return spread(read_corpus_table(spark, data_dir, "documents"), "doc_id")


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all pages, repartitioning if there are too few files to use every core."""
    return spread(read_corpus_table(spark, data_dir, "pages"), "page_id")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic passages. One fifth are ``held_out`` from training."""
    documents = read_documents(spark, data_dir)
    held_out = _assign_fold(5) == 0
    model = fit_toxicity_model(
        documents, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    scored_df = score_toxicity(documents, model)
    return scored_df.select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "passages"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, quality filter result, perplexity and per-language perplexity band."""
    documents = read_documents(spark, data_dir).select("doc_id", "text", "lang")
    metrics_df = materialize(
        with_quality_metrics(documents, fit_ngram_model(documents), keep_text=False)
    )
    return with_quality_flag(metrics_df, compute_perplexity_bands(metrics_df)).select(
        "doc_id",
        *COUNT_COLUMNS,
        "base_failed",
        "kept",
        "log_perplexity",
        "min_log_perplexity",
        "max_log_perplexity",
    )


def token_ids(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token ids and whether they round-trip to the original text."""
    encoded_df = with_token_ids(
        read_documents(spark, data_dir), load_vocabulary(model_path)
    )
    return encoded_df.select("doc_id", "n_tokens", "token_ids", "lossless")


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    extracted_df = extract_main_text(read_pages(spark, data_dir))
    return extracted_df.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes covered by duplicate 400-byte substrings, and hash the remaining bytes.

    The last two columns count repeated passages of over 50 words, including those too short to be removed.
    """
    n_removed = aggregate(
        "removed",
        lit(0).cast("bigint"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    n_words = aggregate(
        "repeated_passages",
        lit(0).cast("bigint"),
        lambda acc, passage: acc + passage["n_words"],
    )
    return remove_duplicate_substrings(
        read_documents(spark, data_dir), passage_words=MIN_PASSAGE_WORDS
    ).select(
        "doc_id",
        (length("kept_bytes") + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
        size("repeated_passages").cast("bigint").alias("n_passages"),
        n_words.alias("n_passage_words"),
    )


def benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that match benchmark passages, and summarize the matching items."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return mark_contamination(read_documents(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        size("hit_words").cast("bigint").alias("n_hit"),
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (size("hit_words") > 0).alias("contaminated"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the smallest ``doc_id`` in its near-duplicate group."""
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return group_near_duplicates(read_documents(spark, data_dir)).select(
        "doc_id", fingerprint_hex, "component_id"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and hash each document's ``is_certain`` PII spans, and list all ``spans`` as ``kind:start:end``."""

    def format_spans(spans: Column) -> Column:
        span_strings = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(span_strings, ",")

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(certain_spans, lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    certain_spans = F.filter("spans", lambda span: span["is_certain"])
    detections_df = find_personal_data(
        read_documents(spark, data_dir),
        fit_detector(generate_synthetic_examples(spark)),
    )
    digest = sha2(format_spans(certain_spans), 256).alias("base_sha256")
    return detections_df.select(
        "doc_id",
        *map(count_spans, STRICT_PATTERNS),
        digest,
        format_spans(col("spans")).alias("spans"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's primary language and language mix. One third are ``held_out`` from training."""
    documents = read_documents(spark, data_dir)
    held_out = _assign_fold(3) == 1
    predictions_df = identify_languages(
        documents, fit_language_model(documents.filter(~held_out))
    )
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "languages"
    )


def _assign_fold(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds

"""Quality filters based on length, repetition counts and a per-language perplexity band.

High perplexity under a language's n-gram model indicates noise or text in another language. Low
perplexity indicates a list or templated text. Both extremes are rejected.

Texts are never truncated, and band bounds are inclusive. Duplicate rows are preserved, empty input
produces empty output, and output columns overwrite input columns of the same name.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lit,
    median,
    percentile,
    sqrt,
    struct,
    try_divide,
)

from signalframe.llm.columns import get_temp_column_name, with_struct_fields
from signalframe.llm.kneser_ney import ExtraMetrics, NgramModel, with_log_likelihood
from signalframe.llm.texts import (
    TokenizedTexts,
    mix64,
    segment_sums,
    make_text_udf,
    rolling_hashes,
    build_word_table,
)
from signalframe.runtime import prepare_lookup

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
REPEAT_NGRAM_WORDS = 3
# Band half-width around the median, in IQRs of log-perplexity. Floored at MIN_BAND_HALF_WIDTH.
BAND_WIDTH_FACTOR = 2.0
MIN_BAND_HALF_WIDTH = 0.7

WHITE_SPACE = " \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
UNCOUNTED_BYTES = WHITE_SPACE.encode() + bytes(range(0x80, 0xC0))
WORD_CHAR_TABLE = build_word_table(lambda char: char not in WHITE_SPACE, lower=False)
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
COUNT_FIELDS = [f"{name} bigint" for name in COUNT_COLUMNS]


def with_text_counts(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add per-document counts (all 0 for null text) and the ``base_failed`` flag.

    ``n_words`` counts words split on ASCII whitespace, ``word_chars`` their code points, and
    ``n_symbols`` the characters in ``SYMBOLS``. ``n_dup_lines`` counts non-blank lines that duplicate
    an earlier line, and ``n_repeat_words`` the words covered by a trigram that occurs more than once.
    A document fails if it has fewer than 50 words or more than half of them are in repeated trigrams.
    """
    return _with_base_failed_flag(
        with_struct_fields(
            documents,
            make_text_udf(_compute_text_counts, ", ".join(COUNT_FIELDS))(text),
        )
    )


def with_quality_metrics(
    documents: DataFrame,
    model: NgramModel,
    text: str = "text",
    lang: str = "lang",
    keep_text: bool = True,
) -> DataFrame:
    """Add the text counts, ``log_likelihood`` and per-word ``log_perplexity`` (null if there are no words)."""
    count_metrics = ExtraMetrics(_compute_text_counts, COUNT_FIELDS)
    metrics_df = _with_base_failed_flag(
        with_log_likelihood(
            documents, model, text, lang, keep_text, others=count_metrics
        )
    )
    return metrics_df.withColumn(
        "log_perplexity", -try_divide("log_likelihood", "n_words")
    )


def compute_perplexity_bands(
    metrics_df: DataFrame, lang: str = "lang", width_factor: float = BAND_WIDTH_FACTOR
) -> DataFrame:
    """Compute the band ``centre``, half-width (``reach``) and ``typical_words`` per ``lang``, including null.

    Quartiles exclude documents flagged ``base_failed``. Duplicates have the same perplexity and are
    counted once. Values are rounded to two decimals to keep the histograms that tasks merge small.
    """
    passed_df = metrics_df.where(~col("base_failed"))
    distinct_df = passed_df.select(
        col(lang).alias("lang"), "log_perplexity", "n_words"
    ).distinct()
    quartiles = percentile(F.round("log_perplexity", 2), [0.25, 0.5, 0.75])
    return distinct_df.groupBy("lang").agg(
        quartiles[1].alias("centre"),
        greatest(
            width_factor * (quartiles[2] - quartiles[0]), lit(MIN_BAND_HALF_WIDTH)
        ).alias("reach"),
        median("n_words").alias("typical_words"),
    )


def with_quality_flag(
    metrics_df: DataFrame, bands: DataFrame, lang: str = "lang"
) -> DataFrame:
    """Add the bounds ``min_log_perplexity`` and ``max_log_perplexity``, and the ``kept`` flag.

    A document is kept if it is within the bounds and is not flagged ``base_failed``. A mean over fewer
    words has higher variance, so the band widens for documents shorter than ``typical_words``.
    Only the base rules apply to languages without a band.
    """
    join_key = get_temp_column_name(metrics_df, "lang")
    band_col = get_temp_column_name(metrics_df, "band")
    lookup_df = prepare_lookup(
        bands.select(col("lang").alias(join_key), struct("*").alias(band_col))
    )
    length_ratio = try_divide(f"{band_col}.typical_words", "n_words")
    half_width = col(f"{band_col}.reach") * sqrt(greatest(length_ratio, lit(1.0)))
    lower_bound = col(f"{band_col}.centre") - half_width
    upper_bound = col(f"{band_col}.centre") + half_width
    is_kept = ~col("base_failed") & coalesce(
        col("log_perplexity").between(lower_bound, upper_bound), lit(True)
    )
    joined_df = metrics_df.join(lookup_df, col(lang).eqNullSafe(col(join_key)), "left")
    output_columns = {
        "min_log_perplexity": lower_bound,
        "max_log_perplexity": upper_bound,
        "kept": is_kept,
    }
    return joined_df.withColumns(output_columns).drop(join_key, band_col)


def _with_base_failed_flag(counts_df: DataFrame) -> DataFrame:
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    return counts_df.withColumn(
        "base_failed", (col("n_words") < MIN_WORDS) | is_repetitive
    )


def _compute_text_counts(texts: list[bytes]) -> tuple:
    words = TokenizedTexts(texts, WORD_CHAR_TABLE)
    word_chars = [len(text.translate(None, UNCOUNTED_BYTES)) for text in texts]
    n_symbols = [len(text) - len(text.translate(None, SYMBOLS)) for text in texts]
    lines_per_text = (
        [line for line in text.split(b"\n") if line.strip()] for text in texts
    )
    n_dup_lines = [len(lines) - len(set(lines)) for lines in lines_per_text]
    return (
        words.counts,
        word_chars,
        n_symbols,
        n_dup_lines,
        _count_repeated_words(words),
    )


def _count_repeated_words(words: TokenizedTexts) -> np.ndarray:
    ngram_hashes = rolling_hashes(words.hashes(), REPEAT_NGRAM_WORDS)
    ngram_starts = np.flatnonzero(
        words.rows[: len(ngram_hashes)] == words.rows[REPEAT_NGRAM_WORDS - 1 :]
    )
    row_ngram_keys = mix64(ngram_hashes[ngram_starts]) + words.rows[
        ngram_starts
    ].astype(np.uint64)
    repeated_starts = ngram_starts[pd.Index(row_ngram_keys).duplicated(keep=False)]
    is_repeated = np.zeros(len(words.rows), bool)
    is_repeated[repeated_starts[:, None] + np.arange(REPEAT_NGRAM_WORDS)] = True
    return segment_sums(is_repeated, words.offsets)

"""Language identification for documents that may mix languages.

Each language is modelled as a distribution over hashed byte n-grams, counted across all labelled documents.
A text is split into short segments, each assumed to be monolingual. Expectation-maximisation (EM) estimates
the share of each language, and languages are added to a document's set while they improve its penalised
likelihood. A uniform background distribution covers any content that is not in a known language.

Texts are never truncated. Duplicate rows are preserved, empty input gives empty output, and result
columns overwrite input columns of the same name.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_list, size, when

from signalframe.functions.matrices import iter_row_groups
from signalframe.llm.columns import (
    get_temp_column_name,
    with_struct_fields,
    with_column_once,
)
from signalframe.llm.texts import (
    HASH_MULTIPLIER,
    as_bytes,
    byte_ngrams,
    iter_text_chunks,
    expand_indices,
    normalize_case_and_symbols,
    group_into_lists,
    sizes_to_offsets,
    with_memory_release,
    get_lengths,
    make_text_udf,
    build_word_table,
)

UNDETERMINED_LANGUAGE = "und"
NGRAM_ORDERS = (3, 5)
BUCKET_BITS = 17
MAX_LANGUAGES = 255
SEGMENT_BYTES = 32
# Smoothing weight of the uniform distribution in each language, as a fraction and as a pseudo-count of n-grams.
UNSEEN_SHARE, UNSEEN_NGRAMS = 0.01, 100
# Overlapping n-grams count each byte several times, so their log-likelihoods are divided by this factor.
NGRAM_OVERLAP = sum(NGRAM_ORDERS)
EM_STEPS = 8
# Each extra language must improve the log-likelihood by this many nats plus half the log of the segment count.
LANGUAGE_PENALTY = 2.0
MIN_SCORE = 0.4
SCORES_PER_CHUNK = 2**22

LETTER_TABLE = build_word_table(str.isalpha, lower=True)
RESULT_SCHEMA = "lang_pred string, score double, languages array<struct<lang: string, share: double>>"


class LanguageModel(NamedTuple):
    """Sorted language names, and log-likelihood ratios against the uniform distribution by bucket and language."""

    languages: list[str]
    log_ratios: np.ndarray


def fit_language_model(
    labelled: DataFrame, text: str = "text", lang: str = "lang"
) -> LanguageModel:
    """Fit a model on the n-gram counts of all rows with a non-null text and language.

    Tasks pre-aggregate counts per hash bucket, so the model takes half a megabyte per language regardless
    of corpus size. Raises an error if there are more than ``MAX_LANGUAGES`` languages.
    """
    training_df = labelled.select(
        as_bytes(text).alias("text"), col(lang).cast("string").alias("lang")
    ).dropna()
    partial_counts = training_df.mapInArrow(
        with_memory_release(_count_buckets), "lang string, bucket int, n bigint"
    )
    bucket_counts = partial_counts.groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    profiles = bucket_counts.groupBy("lang").agg(
        collect_list(array("bucket", "n")).alias("counts")
    )
    profiles = profiles.limit(MAX_LANGUAGES + 1).toArrow().sort_by("lang")
    if profiles.num_rows > MAX_LANGUAGES:
        raise ValueError(f"expected at most {MAX_LANGUAGES} languages")

    counts = np.zeros((2**BUCKET_BITS, profiles.num_rows))
    for lang_index, profile in enumerate(profiles["counts"]):
        buckets, n = profile.values.flatten().to_numpy().reshape(-1, 2).T
        counts[buckets, lang_index] = n
    totals = counts.sum(axis=0)
    smoothing = UNSEEN_SHARE * totals + UNSEEN_NGRAMS
    ratios = (counts * len(counts) + smoothing) / (totals + smoothing)
    return LanguageModel(
        profiles["lang"].to_pylist(), np.log(ratios).astype(np.float32)
    )


def identify_languages(
    documents: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, its ``score`` from 0 to 1, and the selected ``languages`` by descending share.

    The score is the share of the text that is in the predicted language, so it is low for mixed texts
    and for scripts unknown to the model. Ties are broken by language name. Null texts and texts without
    letters get ``und``, a score of 0 and no languages, as do all texts if the model is empty.
    """
    return with_struct_fields(documents, _predict_language(col(text), model))


def filter_by_language_score(
    documents: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep documents whose predicted language scores at least ``min_score``, and set ``lang`` to that language.

    Texts without letters are always dropped. If the model is empty, all other rows pass through unchanged.
    """
    if not model.languages:
        return documents.filter(_has_letter(col("text")))
    prediction_col = get_temp_column_name(documents, "found")
    predicted_df = with_column_once(
        documents, prediction_col, _predict_language(col("text"), model)
    )
    filtered_df = predicted_df.filter(
        (size(f"{prediction_col}.languages") > 0)
        & (col(f"{prediction_col}.score") >= min_score)
    )
    return filtered_df.withColumn("lang", col(f"{prediction_col}.lang_pred")).drop(
        prediction_col
    )


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _predict_language(text: Column, model: LanguageModel) -> Column:
    chunk_bytes = SCORES_PER_CHUNK // (len(model.languages) + 1)
    identify_udf = make_text_udf(
        partial(_identify_batch, model), RESULT_SCHEMA, chunk_bytes
    )
    return identify_udf(when(_has_letter(text), text))


def _normalize_texts(texts: Sequence[bytes]) -> list[bytes]:
    return [
        b" ".join([*text.translate(LETTER_TABLE).split(), b""])
        for text in normalize_case_and_symbols(texts)
    ]


def _buckets(texts: Sequence[bytes]) -> Iterator[np.ndarray]:
    longest_ngrams = byte_ngrams(texts, max(NGRAM_ORDERS), b" ")
    for order in NGRAM_ORDERS:
        ngrams = longest_ngrams >> np.uint64(8 * (max(NGRAM_ORDERS) - order))
        yield (ngrams * HASH_MULTIPLIER >> np.uint64(64 - BUCKET_BITS)).view(np.int64)


def _count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = {}
    for batch in batches:
        for (lang,), rows in iter_row_groups(batch["lang"]):
            # Each language takes a megabyte of memory, so fail fast on a high-cardinality column.
            if lang not in counts and len(counts) > MAX_LANGUAGES:
                raise ValueError(f"expected at most {MAX_LANGUAGES} languages")
            for (texts,) in iter_text_chunks(batch["text"].take(rows)):
                for buckets in _buckets(_normalize_texts(texts)):
                    counts[lang] = counts.get(lang, 0) + np.bincount(
                        buckets, minlength=2**BUCKET_BITS
                    )
    for lang, bucket_counts in counts.items():
        buckets = np.flatnonzero(bucket_counts).astype(np.int32)
        yield pa.record_batch(
            {
                "lang": pa.repeat(lang, len(buckets)),
                "bucket": buckets,
                "n": bucket_counts[buckets],
            }
        )


def _identify_batch(model: LanguageModel, texts: list[bytes]) -> tuple:
    labels = np.array([*model.languages, UNDETERMINED_LANGUAGE], object)
    texts = _normalize_texts(texts)
    valid_rows = np.flatnonzero(get_lengths(texts) * len(model.languages))
    shares = np.zeros((len(texts), len(labels)))
    predicted = np.full(len(texts), len(model.languages))
    if len(valid_rows):
        mixture = _LanguageMixture(model, [texts[row] for row in valid_rows])
        shares[valid_rows] = mixture.select_languages()
        known_shares = shares[valid_rows, :-1]
        fallback = mixture.alone[:, :-1].argmax(axis=1)
        predicted[valid_rows] = np.where(
            known_shares.any(axis=1), known_shares.argmax(axis=1), fallback
        )

    rows, columns = np.nonzero(shares[:, :-1])
    sort_order = np.lexsort((-shares[rows, columns], rows))
    fields = {
        "lang": pa.array(labels[columns[sort_order]], pa.string()),
        "share": shares[rows, columns][sort_order],
    }
    return (
        labels[predicted],
        shares[np.arange(len(texts)), predicted],
        group_into_lists(rows, len(texts), fields),
    )


class _LanguageMixture:
    """Per-segment likelihoods of non-empty texts under each language, with the uniform distribution last."""

    def __init__(self, model: LanguageModel, texts: Sequence[bytes]):
        sizes = get_lengths(texts)
        self.n_stretches = np.maximum(sizes // SEGMENT_BYTES, 1)
        self.firsts = sizes_to_offsets(self.n_stretches)[:-1]
        rows, segment_indices = expand_indices(self.n_stretches)
        starts = sizes_to_offsets(sizes)[rows] + SEGMENT_BYTES * segment_indices
        log_scores = np.zeros((len(starts), len(model.languages) + 1))
        for buckets in _buckets(texts):
            log_scores[:, :-1] += (
                np.add.reduceat(model.log_ratios.take(buckets, axis=0), starts)
                / NGRAM_OVERLAP
            )
        log_scores -= log_scores.max(axis=1, keepdims=True)
        self.alone = np.add.reduceat(log_scores, self.firsts)
        self.likelihoods = np.exp(log_scores)

    def select_languages(self) -> np.ndarray:
        """Return each text's shares over its top k languages, with k chosen by penalised likelihood."""
        n_languages = self.alone.shape[1]
        full_shares, upper_bound = self._fit(
            np.ones_like(self.alone), np.ones(len(self.alone), bool)
        )
        ranks = np.argsort(np.argsort(-full_shares, axis=1, kind="stable"), axis=1)
        penalty = LANGUAGE_PENALTY + np.log(self.n_stretches) / 2

        shares = np.eye(n_languages)[self.alone.argmax(axis=1)]
        best_scores = self.alone.max(axis=1)
        for n_added in range(1, n_languages):
            can_improve = upper_bound - n_added * penalty > best_scores
            if not can_improve.any():
                break
            trial_shares, trial_scores = self._fit(
                full_shares * (ranks <= n_added), can_improve
            )
            trial_scores -= n_added * penalty[can_improve]
            improved = trial_scores > best_scores[can_improve]
            rows = np.flatnonzero(can_improve)[improved]
            shares[rows], best_scores[rows] = (
                trial_shares[improved],
                trial_scores[improved],
            )
        return shares

    def _fit(
        self, initial_shares: np.ndarray, mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run EM on the texts selected by ``mask``, returning shares and log-likelihoods. Zero shares stay zero."""
        likelihoods = self.likelihoods[np.repeat(mask, self.n_stretches)]
        n_segments, shares = self.n_stretches[mask], initial_shares[mask]
        offsets = sizes_to_offsets(n_segments)[:-1]

        def compute_mixture_likelihoods() -> np.ndarray:
            return np.einsum(
                "sl,sl->s", likelihoods, np.repeat(shares, n_segments, axis=0)
            )

        for _ in range(EM_STEPS):
            shares = shares * np.add.reduceat(
                likelihoods / compute_mixture_likelihoods()[:, None], offsets
            )
            shares /= shares.sum(axis=1, keepdims=True)
        return shares, np.add.reduceat(np.log(compute_mixture_likelihoods()), offsets)

"""Detect toxic passages as the maximal-scoring segments of a text's token log-odds.

1. Each word and stem is scored by its log-odds of occurring in a toxic versus a clean document,
   with a Dirichlet prior and a standard-error penalty (Monroe, Colaresi and Quinn, 2008).
2. A single linear scan finds all maximal-scoring segments of a text (Ruzzo and Tompa, 1999).
3. In clean text, segment scores follow an extreme-value distribution (Karlin and Altschul, 1990), so the
   expected number of segments scoring at least s in n words (the E-value) is at most
   ``(1 + rate * n) * exp(-decay * s)``. Segments with an E-value below 0.05 are significant passages.
   Negative log E-values are summed over all segments with an E-value below 1, and Platt scaling
   converts the result to a toxicity probability.

Texts are never truncated, and identical texts get identical scores. Duplicate rows are preserved, empty
input produces empty output, and output columns overwrite input columns of the same name.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_size,
    broadcast,
    ceil,
    col,
    exp,
    explode,
    greatest,
    lit,
    log,
    log1p,
    sqrt,
    struct,
    transform,
)

from signalframe.datasets import SEED
from signalframe.functions.draws import random_fraction
from signalframe.llm.columns import let, with_struct_fields
from signalframe.llm.texts import (
    CHUNK_BYTES,
    TokenizedTexts,
    as_bytes,
    iter_text_chunks,
    normalize_case_and_symbols,
    group_into_lists,
    mix64,
    make_text_udf,
    rolling_hashes,
    build_word_table,
)
from signalframe.runtime import materialize, temporary_dir, spread

MAX_TRAINING_ROWS = 200_000
MAX_LEXICON_ENTRIES = 1_000_000
STEM_LENGTHS = (4, 5, 6, 7, 8)
SHINGLE_WORDS = 5
# Pseudo-count added to each token's document frequency, split by each class's share of all tokens.
PRIOR_DOCUMENTS = 1.0
STANDARD_ERRORS = 1.0
# Log-odds below this threshold reflect incidental language and topic skew between the classes.
MIN_LOG_ODDS = 1.5
NEUTRAL_SCORE = -0.05
MAX_E_VALUE = 0.05

WORD_CHAR_TABLE = build_word_table(str.isalnum, lower=True)
SEGMENTS_SCHEMA = (
    "n_words bigint, segments array<struct<start: int, end: int, score: double>>"
)
# Lexicon score columns: leave-one-out scores for clean and toxic training texts, then scores for unseen texts.
CLEAN, TOXIC, UNSEEN = range(3)


class Lexicon(NamedTuple):
    """Hashes and scores of the words and stems that indicate toxicity."""

    hashes: np.ndarray
    scores: np.ndarray


class ToxicityModel(NamedTuple):
    """A lexicon, extreme-value parameters fitted on clean text, and Platt scaling coefficients."""

    lexicon: Lexicon
    rate: float
    decay: float
    slope: float = 0.0
    intercept: float = 0.0


class Segment(NamedTuple):
    """An inclusive token span from ``first`` to ``last``, with the cumulative scores before and after it."""

    first: int
    last: int
    before: float
    after: float
    nearest_lower: int


def fit_toxicity_model(
    documents: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> ToxicityModel:
    """Train on the ``text`` of documents whose ``doc_id`` has a ``toxic`` label of 0 or 1.

    At most ``max_rows`` labelled rows are sampled by a hash of the id. Null ids and labels are ignored,
    and an id with conflicting labels is treated as toxic. Exact and near duplicates count once, so a
    heavily duplicated document cannot skew word scores. Without toxic examples, all scores stay below 0.5.
    """
    doc_labels = labels.select("doc_id", col("toxic").cast("int")).where(
        col("toxic").isin(CLEAN, TOXIC)
    )
    doc_labels = (
        doc_labels.dropna().groupBy("doc_id").agg(F.max("toxic").alias("label"))
    )
    # Pre-filter to about twice the sample size, because the limit runs in a single task.
    sample_key = random_fraction(["doc_id"], "toxicity", SEED)
    sample = broadcast(
        doc_labels.where(sample_key * doc_labels.count() < 2 * max_rows)
        .orderBy(sample_key)
        .limit(max_rows)
    )
    labelled = (
        documents.select("doc_id", as_bytes("text").alias("text"))
        .dropna()
        .join(sample, "doc_id")
    )
    with_signatures = with_struct_fields(
        labelled, make_text_udf(_compute_min_hashes, "signature bigint")("text")
    )
    deduplicated = with_signatures.groupBy("signature", "label").agg(
        F.min("text").alias("text")
    )

    with temporary_dir(documents.sparkSession, "toxicity") as tmp_dir:
        examples = spread(materialize(deduplicated, f"{tmp_dir}/examples"), "signature")
        lexicon = _train_lexicon(examples, f"{tmp_dir}/counts")
        scan_result = make_text_udf(
            partial(_find_toxic_segments, lexicon), SEGMENTS_SCHEMA
        )("text", "label")
        segments_df = materialize(
            with_struct_fields(examples, scan_result).drop("text"),
            f"{tmp_dir}/segments",
        )
        model = ToxicityModel(
            lexicon,
            *_fit_extreme_value_params(segments_df.where(col("label") == CLEAN)),
        )
        raw_score = _document_score(model, struct("n_words", "segments")).alias(
            "evidence"
        )
        calibration_data = (
            segments_df.select(raw_score, "label")
            .toArrow()
            .sort_by("label")
            .sort_by("evidence")
        )
    slope, intercept = _fit_platt_scaling(
        calibration_data["evidence"].to_numpy(), calibration_data["label"].to_numpy()
    )
    return model._replace(slope=slope, intercept=intercept)


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add ``score`` (0 to 1), ``predicted`` (1 if score >= 0.5) and significant ``passages`` in text order.

    Each passage has a ``start`` and an exclusive ``end`` in code points, a ``score``, and an ``e_value``:
    the expected number of such passages in a clean text of the same length. Null or empty text has no
    passages and gets the minimum score.
    """

    def build_prediction(scan_result: Column) -> Column:
        def with_e_value(segment: Column) -> Column:
            return segment.withField(
                "e_value", exp(-_segment_significance(model, scan_result, segment))
            )

        score = 1 / (
            1
            + exp(-model.intercept - model.slope * _document_score(model, scan_result))
        )
        passages = F.filter(
            transform(scan_result["segments"], with_e_value),
            lambda segment: segment["e_value"] < MAX_E_VALUE,
        )
        predicted = (score >= 0.5).cast("int")
        return struct(
            score.alias("score"),
            predicted.alias("predicted"),
            passages.alias("passages"),
        )

    segments_udf = make_text_udf(
        partial(_find_toxic_segments, model.lexicon), SEGMENTS_SCHEMA
    )
    return with_struct_fields(
        documents, let(segments_udf(text_col, lit(UNSEEN)), build_prediction)
    )


def find_maximal_segments(
    positions: Sequence[int], scores: Sequence[float]
) -> list[Segment]:
    """Find all maximal-scoring segments given the positive tokens; other tokens score ``NEUTRAL_SCORE``."""
    segments: list[Segment] = []
    total, prev_position = 0.0, -1
    for position, score in zip(positions, scores):
        first = position
        before = total + NEUTRAL_SCORE * (position - prev_position - 1)
        total = before + score
        prev_position = position
        lower_idx = len(segments) - 1
        while lower_idx >= 0 and (
            segments[lower_idx].before >= before or segments[lower_idx].after < total
        ):
            candidate = segments[lower_idx]
            if candidate.before < before:
                first, before = candidate.first, candidate.before
                del segments[lower_idx:]
            lower_idx = candidate.nearest_lower
        segments.append(Segment(first, position, before, total, lower_idx))
    return segments


def _compute_min_hashes(texts: list[bytes]) -> tuple[np.ndarray]:
    """Return each text's minimum shingle hash, which near duplicates usually share. Short texts are padded."""
    words = TokenizedTexts(
        [text + b" end" * SHINGLE_WORDS for text in texts], WORD_CHAR_TABLE
    )
    shingles = mix64(rolling_hashes(words.hashes(), SHINGLE_WORDS))
    last_indices = words.offsets[:-1] + np.maximum(words.counts - 2 * SHINGLE_WORDS, 0)
    min_hashes = np.array(
        [
            shingles[first : last + 1].min()
            for first, last in zip(words.offsets, last_indices)
        ]
    )
    return (min_hashes.view(np.int64),)


def _features(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's index into the distinct words, and the word and stem hashes of those words."""
    word_ids, hashes = pd.factorize(words.hashes())
    token_indices = np.empty(len(hashes), np.int64)
    token_indices[word_ids] = np.arange(len(word_ids))
    stems = [
        words.hashes(token_indices, size) + np.uint64(size) for size in STEM_LENGTHS
    ]
    return word_ids, np.stack([hashes, *stems]).view(np.int64)


def _count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts, labels in iter_text_chunks(
            batch["text"], batch["label"], max_bytes=4 * CHUNK_BYTES
        ):
            words = TokenizedTexts(normalize_case_and_symbols(texts), WORD_CHAR_TABLE)
            word_ids, features = _features(words)
            for feature_hashes in features:
                codes, hashes = pd.factorize(feature_hashes)
                rows, feature_ids = np.divmod(
                    pd.unique(words.rows << 32 | codes[word_ids]), 2**32
                )
                counts = np.bincount(
                    2 * feature_ids + labels.to_numpy()[rows], minlength=2 * len(hashes)
                )
                yield pa.record_batch(
                    {
                        "hash": hashes,
                        "clean": counts[CLEAN::2],
                        "toxic": counts[TOXIC::2],
                    }
                )


def _train_lexicon(examples: DataFrame, path: str) -> Lexicon:
    sums = [F.sum(name).alias(name) for name in ("clean", "toxic")]
    partial_counts = examples.mapInArrow(
        _count_documents, "hash bigint, clean bigint, toxic bigint"
    )
    counts = materialize(partial_counts.groupBy("hash").agg(*sums), path)
    n_clean, n_toxic = ((total or 0) + 1 for total in counts.agg(*sums).first())
    toxic_share = n_toxic / (n_clean + n_toxic)

    def score(held_out_clean: int, held_out_toxic: int) -> Column:
        clean = greatest(col("clean") - held_out_clean, lit(0)) + PRIOR_DOCUMENTS * (
            1 - toxic_share
        )
        toxic = (
            greatest(col("toxic") - held_out_toxic, lit(0))
            + PRIOR_DOCUMENTS * toxic_share
        )
        log_odds = log(toxic / clean) + math.log(n_clean / n_toxic)
        return log_odds - STANDARD_ERRORS * sqrt(1 / toxic + 1 / clean) - MIN_LOG_ODDS

    scored = counts.select(
        "hash", array(score(1, 0), score(0, 1), score(0, 0)).alias("scores")
    )
    entries = (
        scored.where(array_max("scores") > 0).limit(MAX_LEXICON_ENTRIES + 1).toArrow()
    )
    if entries.num_rows > MAX_LEXICON_ENTRIES:
        raise ValueError(
            f"the lexicon has over {MAX_LEXICON_ENTRIES} entries; train on fewer rows"
        )
    scores = entries["scores"].combine_chunks().flatten().to_numpy()
    return Lexicon(entries["hash"].to_numpy(), scores.reshape(-1, 3))


def _find_toxic_segments(
    lexicon: Lexicon, texts: list[bytes], origins: pa.Array
) -> tuple:
    words = TokenizedTexts(normalize_case_and_symbols(texts), WORD_CHAR_TABLE)
    word_ids, features = _features(words)
    lexicon_indices = (
        pd.Index(lexicon.hashes).get_indexer(features.ravel()).reshape(features.shape)
    )
    word_scores = np.vstack([lexicon.scores, np.zeros(3)])[lexicon_indices].max(axis=0)
    scores = word_scores[word_ids, origins.to_numpy()[words.rows]]

    positive_tokens = np.flatnonzero(scores > 0)
    tokens_by_text = np.split(
        positive_tokens, np.flatnonzero(np.diff(words.rows[positive_tokens])) + 1
    )
    first_tokens = []
    last_tokens = []
    segment_scores = []
    for tokens in filter(len, tokens_by_text):
        for segment in find_maximal_segments(
            (tokens - tokens[0]).tolist(), scores[tokens].tolist()
        ):
            first_tokens.append(tokens[0] + segment.first)
            last_tokens.append(tokens[0] + segment.last)
            segment_scores.append(segment.after - segment.before)
    rows = words.rows[first_tokens]
    starts, ends = words.code_points(
        rows, np.stack([words.starts[first_tokens], words.ends[last_tokens]])
    )
    return words.counts, group_into_lists(
        rows,
        len(texts),
        {"start": starts, "end": ends, "score": np.array(segment_scores)},
    )


def _fit_extreme_value_params(clean_df: DataFrame) -> tuple[float, float]:
    """Estimate the per-word segment rate and the score decay, using the median for robustness to label noise."""
    n_words, n_segments = clean_df.agg(
        F.sum("n_words"), F.sum(array_size("segments"))
    ).first()
    scores = clean_df.select(explode("segments.score").alias("score"))
    median = scores.agg(F.median(ceil("score", 2))).first()[0]
    return ((n_segments or 0) + 1) / ((n_words or 0) + 1), math.log(2) / (median or 1.0)


def _segment_significance(
    model: ToxicityModel, scan_result: Column, segment: Column
) -> Column:
    return model.decay * segment["score"] - log1p(model.rate * scan_result["n_words"])


def _document_score(model: ToxicityModel, scan_result: Column) -> Column:
    def add_significance(acc: Column, segment: Column) -> Column:
        return acc + greatest(
            _segment_significance(model, scan_result, segment), lit(0.0)
        )

    return log1p(aggregate(scan_result["segments"], lit(0.0), add_significance))


def _fit_platt_scaling(
    raw_scores: np.ndarray, labels: np.ndarray
) -> tuple[float, float]:
    """Fit Platt scaling, with a weak prior that keeps the coefficients finite when the classes are separable."""
    inputs = np.stack([raw_scores, np.ones_like(raw_scores)], axis=1)
    prior = np.array([1.0, -2.0])
    weights, reg_strength = np.zeros(2), 0.1
    for _ in range(50):
        probs = (1 + np.tanh(inputs @ weights / 2)) / 2
        hessian = inputs.T @ (
            inputs * (probs * (1 - probs))[:, None]
        ) + reg_strength * np.eye(2)
        step = np.linalg.solve(
            hessian, inputs.T @ (probs - labels) + reg_strength * (weights - prior)
        )
        weights -= step / max(1.0, np.abs(step).max())
    return max(float(weights[0]), 0.0), float(weights[1])

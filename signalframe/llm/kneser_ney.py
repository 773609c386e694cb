"""Per-language interpolated modified Kneser-Ney models over byte n-grams (Chen and Goodman, 1998).

Spark counts every n-gram in every document and derives the continuation counts, the three discounts
per order and the back-off weights. The model is a materialized table of hashes and weights that grows
with the corpus. Tasks score texts against its most frequent entries, held in memory as sorted hash
arrays. If not all entries fit, the rare n-grams of each text are scored with a join, with the same result.

An n-gram is encoded as an integer whose most significant byte is the n-gram's last byte. Texts are
left-padded with a byte that never occurs in UTF-8.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    get,
    inline,
    least,
    length,
    lit,
    log,
    posexplode,
    row_number,
    shiftright,
    struct,
    try_divide,
    when,
    xxhash64,
)

from signalframe.functions.matrices import iter_row_groups
from signalframe.llm.columns import get_temp_column_name, with_struct_fields
from signalframe.llm.texts import (
    CHUNK_BYTES,
    as_bytes,
    byte_ngrams,
    iter_text_chunks,
    sizes_to_offsets,
    get_lengths,
    segment_sums,
    make_text_udf,
)
from signalframe.operators.lookups import join_lookup
from signalframe.runtime import (
    collect_small,
    prepare_lookup,
    materialize,
    temporary_dir,
)

ORDER = 5
MIN_COUNT = 2
MAX_ENTRIES_PER_TASK = 4_000_000
PADDING = b"\xff"
UNIFORM_PROBABILITY = 1 / 256
# The low four bits of an entry's key hold its order. This tag is added for a context's back-off weight.
CONTEXT_TAG = 8
# XXH64 primes, needed for Python tasks to compute the same hashes as Spark.
XXHASH_PRIMES = (
    0x9E3779B185EBCA87,
    0xC2B2AE3D27D4EB4F,
    0x165667B19E3779F9,
    0x85EBCA77C2B2AE63,
    0x27D4EB2F165667C5,
)


class NgramModel(NamedTuple):
    """A fitted model. ``entries`` has the ``hash``, ``weight`` and corpus ``frequency`` per n-gram and context.

    The probability of a byte is its n-gram's weight, plus the context's weight times the probability
    under the next lower order. The weight defaults to 0 for a missing n-gram and 1 for a missing context.
    """

    entries: DataFrame
    order: int


class ExtraMetrics(NamedTuple):
    """Extra ``fields`` that ``kernel`` computes in the scoring UDF, which avoids a second Python worker."""

    kernel: Callable[[list[bytes]], Sequence]
    fields: Sequence[str]


def fit_ngram_model(
    documents: DataFrame,
    text: str = "text",
    lang: str = "lang",
    order: int = ORDER,
    min_count: int = MIN_COUNT,
) -> NgramModel:
    """Fit a model on all texts. A null language counts as a separate language, and a null text as empty.

    N-grams seen fewer than ``min_count`` times are pruned and their probability mass goes to the lower
    orders. Otherwise a text of random characters would score well just because it is in the corpus.
    """
    if not 1 <= order <= 7:
        raise ValueError("order must be from 1 to 7")
    texts = documents.select(
        as_bytes(text).alias("text"), _hash_language(lang).alias("language")
    )
    ngrams = texts.mapInArrow(
        partial(_count_ngrams, order), "language bigint, gram bigint, frequency bigint"
    )
    with temporary_dir(documents.sparkSession, "ngrams") as temp_dir:
        levels, count, frequency = (
            [],
            F.sum("frequency"),
            F.sum("frequency").alias("frequency"),
        )
        for n in range(order, 0, -1):
            level = ngrams.groupBy("language", "gram").agg(
                count.alias("count"), frequency
            )
            levels.append(materialize(level.withColumn("n", lit(n)), f"{temp_dir}/{n}"))
            # Lower orders use continuation counts: the number of distinct bytes that precede the n-gram.
            ngrams, count = levels[-1].withColumn(
                "gram", shiftright("gram", 8)
            ), F.count("*")
        entries = _entries(reduce(DataFrame.union, levels), min_count)
        return NgramModel(materialize(entries.sortWithinPartitions("hash")), order)


def with_log_likelihood(
    documents: DataFrame,
    model: NgramModel,
    text: str = "text",
    lang: str = "lang",
    keep_text: bool = True,
    task_entries: int = MAX_ENTRIES_PER_TASK,
    others: ExtraMetrics = ExtraMetrics(lambda texts: (), ()),
) -> DataFrame:
    """Add the ``log_likelihood`` of each full text under its language's model; 0 for a null or empty text.

    Each task holds at most ``task_entries`` entries of 12 bytes each. With a larger model, the rows are
    materialized and joined once, which is much cheaper with ``keep_text=False``.
    """
    lookup = _collect_frequent_entries(model, task_entries)
    order = model.order
    known_col, rare_col, key_col, rare_sum_col = (
        get_temp_column_name(documents, stem)
        for stem in ("known", "rare", "key", "rest")
    )

    def kernel(texts: list[bytes], languages: pa.Array) -> tuple:
        return *others.kernel(texts), *_score_texts(lookup, order, texts, languages)

    schema = ", ".join(
        [*others.fields, f"{known_col} double", f"{rare_col} array<bigint>"]
    )
    df = with_struct_fields(
        documents,
        make_text_udf(kernel, schema, 2 * CHUNK_BYTES)(text, _hash_language(lang)),
    )
    df = df if keep_text else df.drop(text)
    log_sum = col(known_col)
    if not lookup.is_whole:
        df = materialize(df).withColumn(
            key_col, struct("_metadata.file_name", "_metadata.row_index")
        )
        rare_ngrams = df.select(
            key_col,
            _hash_language(lang).alias("language"),
            explode(rare_col).alias("gram"),
        )
        joined = _join_probabilities(rare_ngrams, model, key_col)
        rare_sums = joined.groupBy(key_col).agg(
            F.sum(log("probability")).alias(rare_sum_col)
        )
        df = df.join(rare_sums, key_col, "left")
        log_sum = log_sum + coalesce(rare_sum_col, lit(0.0))
    return df.withColumn("log_likelihood", log_sum).drop(
        known_col, rare_col, key_col, rare_sum_col
    )


def _hash_language(lang: str) -> Column:
    return xxhash64(col(lang).cast("string"))


def _hash_ngram(language: Column, ngram: Column, tag: Column | int) -> Column:
    return xxhash64(language.bitwiseXOR(ngram * 16 + tag))


def _count_ngrams(
    order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for (language,), rows in iter_row_groups(batch["language"]):
            for (texts,) in iter_text_chunks(
                batch["text"].take(rows), max_bytes=3 * CHUNK_BYTES
            ):
                ngrams, counts = pc.value_counts(
                    byte_ngrams(texts, order, PADDING).view(np.int64)
                ).flatten()
                languages = np.full(len(ngrams), language)
                yield pa.record_batch(
                    {"language": languages, "gram": ngrams, "frequency": counts}
                )


def _entries(ngrams: DataFrame, min_count: int) -> DataFrame:
    count = col("count")
    count_of_counts = [None, *(count_if(count == k) for k in (1, 2, 3, 4))]
    ratio = try_divide(count_of_counts[1], count_of_counts[1] + 2 * count_of_counts[2])

    def estimate_discount(k: int) -> Column:
        estimate = k - (k + 1) * ratio * try_divide(
            count_of_counts[k + 1], count_of_counts[k]
        )
        return when((estimate > 0) & (estimate < k), estimate).otherwise(k / 2)

    discounts = ngrams.groupBy("language", "n").agg(
        array(*map(estimate_discount, (1, 2, 3))).alias("discounts")
    )
    discounted_count = count - get("discounts", (least(count, lit(3)) - 1).cast("int"))
    discounted = ngrams.join(prepare_lookup(discounts), ["language", "n"]).withColumns(
        {
            "kept": when(col("frequency") >= min_count, discounted_count).otherwise(
                0.0
            ),
            "context": expr("gram & (shiftleft(1L, 8 * (n - 1)) - 1)"),
        }
    )

    # At most 256 n-grams share a context, so window partitions stay small.
    context_window = Window.partitionBy("language", "n", "context").orderBy("gram")
    full_window = context_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def build_entry(
        ngram_col: str, tag: Column, weight: Column, frequency: Column
    ) -> Column:
        entry_hash = _hash_ngram(col("language"), col(ngram_col), tag).alias("hash")
        return struct(
            entry_hash,
            weight.cast("float").alias("weight"),
            frequency.alias("frequency"),
        )

    total = F.sum(count).over(full_window)
    ngram_entry = build_entry("gram", col("n"), col("kept") / total, col("frequency"))
    backoff_mass = F.sum(count - col("kept")).over(full_window)
    backoff_entry = build_entry(
        "context",
        col("n") + CONTEXT_TAG,
        backoff_mass / total,
        F.sum("frequency").over(full_window),
    )
    pairs = discounted.select(
        array(
            ngram_entry, when(row_number().over(context_window) == 1, backoff_entry)
        ).alias("pair")
    )
    return pairs.select(inline("pair")).where(col("frequency") >= min_count)


class _NgramLookup(NamedTuple):
    hashes: np.ndarray
    weights: np.ndarray
    is_whole: bool

    def find(
        self, language: int, ngrams: np.ndarray, tag: int, missing: float
    ) -> np.ndarray:
        hashes = _xxhash64((ngrams * 16 + tag ^ language).view(np.uint64)).view(
            np.int64
        )
        # Searching in ascending order avoids most cache misses.
        sort_order = np.argsort(hashes)
        positions = np.empty(len(hashes), np.int64)
        positions[sort_order] = np.searchsorted(self.hashes, hashes[sort_order])
        return np.where(
            self.hashes[positions] == hashes,
            self.weights[positions],
            np.float64(missing),
        )


def _xxhash64(values: np.ndarray) -> np.ndarray:
    """Hash each value as Spark's ``xxhash64`` hashes a single long."""
    prime1, prime2, prime3, prime4, prime5 = XXHASH_PRIMES
    values = values * prime2
    values = (values << 31 | values >> 33) * prime1 ^ (42 + prime5 + 8)
    values = (values << 27 | values >> 37) * prime1 + prime4
    values = (values ^ values >> 33) * prime2
    values = (values ^ values >> 29) * prime3
    return values ^ values >> 32


def _collect_frequent_entries(model: NgramModel, max_entries: int) -> _NgramLookup:
    """Collect the entries above a frequency cutoff, chosen so that at most ``max_entries`` remain.

    If an n-gram is included, so is every entry needed to compute its probability.
    """
    magnitude = length(F.bin("frequency"))
    histogram = sorted(
        collect_small(model.entries.groupBy(magnitude).count(), "magnitudes"),
        reverse=True,
    )
    n_bins_kept = int(
        np.searchsorted(
            np.cumsum([count for _, count in histogram]), max_entries, "right"
        )
    )
    is_complete = n_bins_kept == len(histogram)
    frequent = model.entries.where(
        magnitude > (0 if is_complete else histogram[n_bins_kept][0])
    )
    table = frequent.select("hash", "weight").toArrow().sort_by("hash")
    hashes = np.append(table["hash"].to_numpy(), np.iinfo(np.int64).max)
    return _NgramLookup(
        hashes, np.append(table["weight"].to_numpy(), np.float32(0)), is_complete
    )


def _compute_probabilities(
    lookup: _NgramLookup, language: int, ngrams: np.ndarray, n: int
) -> np.ndarray:
    if n == 0:
        return np.full(len(ngrams), UNIFORM_PROBABILITY)
    codes, suffixes = pd.factorize(ngrams >> 8)
    backoff = lookup.find(
        language, ngrams & (256 ** (n - 1) - 1), n + CONTEXT_TAG, missing=1
    )
    lower_order_probs = _compute_probabilities(lookup, language, suffixes, n - 1)[codes]
    return lookup.find(language, ngrams, n, missing=0) + backoff * lower_order_probs


def _score_texts(
    lookup: _NgramLookup, order: int, texts: list[bytes], languages: pa.Array
) -> tuple:
    log_sums = np.zeros(len(texts))
    rare_ngrams = [None] * len(texts)
    for (language,), rows in iter_row_groups(languages):
        group_texts = [texts[row] for row in rows]
        offsets = sizes_to_offsets(get_lengths(group_texts))
        codes, ngrams = pd.factorize(
            byte_ngrams(group_texts, order, PADDING).view(np.int64), size_hint=2**16
        )
        log_probs = np.log(_compute_probabilities(lookup, language, ngrams, order))
        if not lookup.is_whole:
            is_rare = lookup.find(language, ngrams, order, missing=0) == 0
            log_probs[is_rare] = 0
            for row, row_codes in zip(rows, np.split(codes, offsets[1:-1])):
                rare_ngrams[row] = ngrams[row_codes[is_rare[row_codes]]]
        log_sums[rows] = segment_sums(log_probs[codes], offsets)
    return log_sums, rare_ngrams


def _join_probabilities(
    rare_ngrams: DataFrame, model: NgramModel, row_key: str
) -> DataFrame:
    """Add the ``probability`` of each ``language`` and ``gram`` pair by joining with the model's entries."""
    rare_ngrams = rare_ngrams.select(row_key, struct("language", "gram").alias("ngram"))
    language, join_keys = col("ngram.language"), []
    for n in range(1, model.order + 1):
        ngram = shiftright("ngram.gram", 8 * (model.order - n))
        context = ngram.bitwiseAND(256 ** (n - 1) - 1)
        join_keys += [
            _hash_ngram(language, ngram, n),
            _hash_ngram(language, context, n + CONTEXT_TAG),
        ]
    keys_df = (
        rare_ngrams.select("ngram")
        .distinct()
        .select("*", posexplode(array(*join_keys)).alias("place", "hash"))
    )
    weights_df = join_lookup(
        keys_df, model.entries.select("hash", "weight"), "hash", ["ngram"]
    )

    def get_weight(position: int, missing: float) -> Column:
        return coalesce(
            F.max(when(col("place") == position, col("weight"))), lit(missing)
        )

    probability = lit(UNIFORM_PROBABILITY)
    for n in range(model.order):
        probability = get_weight(2 * n, 0.0) + get_weight(2 * n + 1, 1.0) * probability
    probabilities_df = materialize(
        weights_df.groupBy("ngram").agg(probability.alias("probability"))
    )
    return join_lookup(rare_ngrams, probabilities_df, "ngram", [row_key])

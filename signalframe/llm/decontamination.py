"""Detect benchmark contamination in documents using word-level Wu-Manber multi-pattern search.

A shift table gives the distance a search window can advance, based on its trailing block of words. When the
shift is zero, the block hash selects a bucket of benchmark windows, the prefix hash narrows the candidates,
and a direct word comparison verifies each match. Windows are deduplicated, so an instruction shared by
every item, or a run of one repeated word, costs one comparison per occurrence.

Texts are never truncated, and a window shared by several items matches all of them. Duplicate document rows
are preserved, while duplicate items count once. Empty input yields no rows, and an empty benchmark no hits.
Result columns overwrite input columns of the same name.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    coalesce,
    col,
    collect_list,
    concat_ws,
    flatten,
    lit,
    md5,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from signalframe.llm.columns import (
    let,
    get_temp_column_name,
    with_struct_fields,
    with_column_once,
)
from signalframe.llm.texts import (
    HASH_MULTIPLIER,
    TokenizedTexts,
    as_bytes,
    expand_indices,
    group_into_lists,
    make_text_udf,
    build_word_table,
)
from signalframe.operators.lookups import join_lookup
from signalframe.runtime import materialize

WINDOW_WORDS = 10
BLOCK_WORDS = 3
MAX_BENCHMARK_BYTES_PER_PASS = 8 * 2**20
# Search cursors within a chunk start this many words apart and advance together in one vectorized operation.
WORDS_PER_SEARCH = 128

WORD_CHAR_TABLE = build_word_table(str.isalnum, lower=True)
MATCH_ARRAY_FIELDS = ("hit_words", "item_ids")
RESULT_SCHEMA = "n_words bigint, hit_words array<int>, item_ids array<string>"


def mark_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    window_words: int = WINDOW_WORDS,
    bytes_per_pass: int = MAX_BENCHMARK_BYTES_PER_PASS,
) -> DataFrame:
    """Add ``n_words``, ``hit_words`` (zero-based positions) and ``item_ids`` (sorted as strings).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window is
    ``window_words`` consecutive words of a benchmark item, or the entire item if it is shorter. A word
    is a hit if it falls within a matched window. Null texts have no words. An item with a null
    ``item_id`` still produces hits but is omitted from ``item_ids``.

    Each pass sends about ``bytes_per_pass`` of the benchmark to the tasks. A single pass needs no shuffle;
    a larger benchmark takes multiple passes, whose matches are materialized and joined to the documents.
    """
    matches_col = get_temp_column_name(documents, "found")
    matched_df = _with_benchmark_matches(
        documents, benchmark, matches_col, text, window_words, bytes_per_pass
    )
    return matched_df.withColumns(
        {name: col(matches_col)[name] for name in ("n_words", *MATCH_ARRAY_FIELDS)}
    ).drop(matches_col)


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    window_words: int = WINDOW_WORDS,
) -> DataFrame:
    """Drop rows whose text contains a benchmark window. Other rows, including null texts, are unchanged."""
    matches_col = get_temp_column_name(documents, "found")
    benchmark_without_ids = benchmark.select(lit(None).alias("item_id"), "text")
    matched_df = _with_benchmark_matches(
        documents,
        benchmark_without_ids,
        matches_col,
        text,
        window_words,
        MAX_BENCHMARK_BYTES_PER_PASS,
    )
    return matched_df.where(size(f"{matches_col}.hit_words") == 0).drop(matches_col)


def _with_benchmark_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    matches_col: str,
    text: str,
    window_words: int,
    bytes_per_pass: int,
) -> DataFrame:
    items_df = benchmark.select(col("item_id").cast("string"), as_bytes("text")).dropna(
        subset="text"
    )
    items_df = items_df.distinct()
    n_bytes = items_df.agg(
        F.sum(F.length("text") + octet_length(concat_ws("", "item_id")) + 1)
    ).first()[0]
    n_passes = math.ceil((n_bytes or 1) / bytes_per_pass)

    def search_shard(shard_index: int) -> Column:
        shard = items_df.where(
            pmod(xxhash64("item_id", "text"), lit(n_passes)) == shard_index
        ).toArrow()
        return make_text_udf(
            partial(_search_benchmark, _BenchmarkIndex(shard, window_words)),
            RESULT_SCHEMA,
        )(text)

    if n_passes == 1:
        return with_column_once(documents, matches_col, search_shard(0))

    digest_col, prior_matches_col, salt_col = (
        get_temp_column_name(documents, prefix)
        for prefix in ("digest", "earlier", "row")
    )
    texts_df = documents.select(text, md5(text).alias(digest_col))
    pass_results = (
        with_struct_fields(texts_df, search_shard(n)).where("size(hit_words) > 0")
        for n in range(1, n_passes)
    )
    hits_df = reduce(
        DataFrame.union, (materialize(df.drop(text).distinct()) for df in pass_results)
    )
    match_arrays = struct(
        *(flatten(collect_list(name)).alias(name) for name in MATCH_ARRAY_FIELDS)
    )
    keyed_df = documents.withColumns(
        {digest_col: md5(text), salt_col: xxhash64(struct("*").cast("string"))}
    )
    joined_df = join_lookup(
        keyed_df,
        hits_df.groupBy(digest_col).agg(match_arrays.alias(prior_matches_col)),
        digest_col,
        [salt_col],
    )

    def merge_matches(matches: Column) -> Column:
        for name in MATCH_ARRAY_FIELDS:
            merged = sort_array(
                array_union(matches[name], col(prior_matches_col)[name])
            )
            matches = matches.withField(name, coalesce(merged, matches[name]))
        return matches

    return with_column_once(
        joined_df, matches_col, let(search_shard(0), merge_matches)
    ).drop(digest_col, prior_matches_col, salt_col)


class _BenchmarkIndex:
    """Index of tokenized items, with separate tables per window length so short items don't slow the rest."""

    def __init__(self, items: pa.Table, window_words: int):
        words = TokenizedTexts(items["text"].to_pylist(), WORD_CHAR_TABLE)
        window_lengths = words.counts.clip(max=window_words)
        word_ids, _ = pd.factorize(np.array(words.raw.split(), object))
        self.raw = words.raw
        self.item_ids = items["item_id"].combine_chunks()
        self.tables = [
            _WuManberTables(words, word_ids, np.flatnonzero(window_lengths == n), n)
            for n in set(window_lengths.tolist()) - {0}
        ]

    def names(self, item_indices: list[np.ndarray]) -> list[str]:
        """Return the sorted, distinct, non-null ids of the given items."""
        ids = self.item_ids.take(pd.unique(np.concatenate(item_indices))).drop_null()
        return pc.unique(ids).sort().to_pylist()


class _WuManberTables:
    """Shift table and hash buckets for the distinct windows of a given length."""

    def __init__(
        self,
        words: TokenizedTexts,
        word_ids: np.ndarray,
        item_indices: np.ndarray,
        length: int,
    ):
        self.length = length
        self.block = min(BLOCK_WORDS, (length + 1) // 2)
        parent_indices, window_offsets = expand_indices(
            words.counts[item_indices] - length + 1
        )
        first_words = words.offsets[item_indices[parent_indices]] + window_offsets
        window_ids = 0
        for offset in range(length):
            window_ids, _ = pd.factorize(
                window_ids << 32 | word_ids[first_words + offset]
            )
        first_words = first_words[np.unique(window_ids, return_index=True)[1]]
        last_words = first_words + length - 1

        max_shift = min(length - self.block + 1, 255)
        self.slot_bits = (16 * int(words.counts[item_indices].sum())).bit_length()
        self.shifts = np.full(2**self.slot_bits, max_shift, np.uint8)
        for shift in reversed(range(max_shift)):
            self.shifts[self._slots(self._block_hashes(words, last_words - shift))] = (
                shift
            )

        keys = self._bucket_keys(words, last_words)
        order = np.argsort(keys)
        self.keys = keys[order]
        self.starts, self.ends = np.array(
            [words.starts[first_words], words.ends[last_words]], np.int32
        )[:, order]

        posting_windows, posting_items = np.divmod(
            np.sort(
                pd.unique(
                    np.argsort(order)[window_ids] << 32 | item_indices[parent_indices]
                )
            ),
            2**32,
        )
        self._items = posting_items.astype(np.int32)
        self._item_offsets = np.searchsorted(
            posting_windows, np.arange(len(order) + 1)
        ).astype(np.int32)

    def items_with(self, window_index: int) -> np.ndarray:
        """Return the indices of the items that contain the given window."""
        return self._items[
            self._item_offsets[window_index] : self._item_offsets[window_index + 1]
        ]

    def candidates(self, words: TokenizedTexts) -> Iterator[tuple[int, int]]:
        """Return a (first word index, window index) pair for each candidate match."""
        cursors = np.arange(self.length - 1, len(words.starts), WORDS_PER_SEARCH)
        limits = (cursors + WORDS_PER_SEARCH).clip(max=len(words.starts))
        zero_shift_positions = [cursors[:0]]
        while len(cursors):
            shifts = self.shifts[self._slots(self._block_hashes(words, cursors))]
            zero_shift_positions.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < limits
            cursors = cursors[is_active]
            limits = limits[is_active]

        last_words = np.concatenate(zero_shift_positions)
        last_words = last_words[
            words.rows[last_words] == words.rows[last_words - self.length + 1]
        ]
        keys = self._bucket_keys(words, last_words)
        bucket_starts = np.searchsorted(self.keys, keys)
        key_indices, bucket_offsets = expand_indices(
            np.searchsorted(self.keys, keys, "right") - bucket_starts
        )
        return zip(
            (last_words[key_indices] - self.length + 1).tolist(),
            (bucket_starts[key_indices] + bucket_offsets).tolist(),
        )

    def _block_hashes(
        self, words: TokenizedTexts, last_words: np.ndarray
    ) -> np.ndarray:
        hashes = words.hashes(
            (last_words - np.arange(self.block)[:, None]).ravel()
        ).reshape(self.block, -1)
        return reduce(lambda acc, word_hash: acc * HASH_MULTIPLIER + word_hash, hashes)

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return hashes >> np.uint64(64 - self.slot_bits)

    def _bucket_keys(self, words: TokenizedTexts, last_words: np.ndarray) -> np.ndarray:
        """Pack the trailing block's hash into the upper 32 bits and the prefix hash into the lower 32."""
        prefix_hashes = np.zeros(len(last_words), np.uint64)
        for offset in range(self.block, self.length):
            prefix_hashes = prefix_hashes * HASH_MULTIPLIER + words.hashes(
                last_words - offset
            )
        return self._block_hashes(words, last_words) << np.uint64(
            32
        ) | prefix_hashes >> np.uint64(32)


def _search_benchmark(benchmark: _BenchmarkIndex, texts: list[bytes]) -> tuple:
    words = TokenizedTexts(texts, WORD_CHAR_TABLE)
    is_hit = np.zeros(len(words.starts), bool)
    items_by_row = defaultdict(list)
    for tables in benchmark.tables:
        matches = set()
        for first_word, window_index in tables.candidates(words):
            passage = words.raw[
                words.starts[first_word] : words.ends[first_word + tables.length - 1]
            ]
            if (
                passage.split()
                == benchmark.raw[
                    tables.starts[window_index] : tables.ends[window_index]
                ].split()
            ):
                is_hit[first_word : first_word + tables.length] = True
                matches.add((words.rows[first_word], window_index))
        for row, window_index in matches:
            items_by_row[row].append(tables.items_with(window_index))

    hit_indices = np.flatnonzero(is_hit)
    hit_rows = words.rows[hit_indices]
    item_ids = [
        benchmark.names(items_by_row[row]) if row in items_by_row else []
        for row in range(len(texts))
    ]
    return (
        words.counts,
        group_into_lists(hit_rows, len(texts), hit_indices - words.offsets[hit_rows]),
        item_ids,
    )

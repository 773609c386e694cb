"""Exact substring deduplication: remove every long byte string that occurs more than once in a corpus.

A *window* is a substring of the given length. Its *anchor* is a q-gram selected from its content alone
(a minimizer), so equal windows have equal anchors. Consecutive windows sharing an anchor form a *fragment*.

1. Spark partitions the fragments into buckets by q-gram, shuffling digests rather than text. A fragment
   that is alone in its bucket has no duplicates, and identical fragments are duplicates in full.
2. For the rest, text is fetched once per distinct fragment. Tasks sort the suffixes of whole buckets by
   bucket-pointer refinement (Schürmann and Stoye, 2007), to a depth of one window.
3. A bucket too large for one task is first split recursively, as in string quicksort, by where its
   windows diverge from a *pivot* text. A fragment splits into at most three pieces, and a bucket that may
   need another split holds at most about half of the fragments.

Duplicate word sequences are found the same way, after encoding each word as its 64-bit hash.

Texts are never truncated. Duplicate rows are preserved, empty input produces empty output, and
output columns overwrite input columns of the same name.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    collect_set,
    greatest,
    inline,
    inline_outer,
    least,
    length,
    lit,
    pmod,
    reverse,
    row_number,
    sort_array,
    struct,
    substr,
    transform,
    unhex,
    when,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from signalframe.llm.columns import (
    document_key,
    let,
    get_temp_column_name,
    with_struct_fields,
)
from signalframe.llm.groups import filter_duplicate_keys
from signalframe.llm.texts import (
    UINT64_BYTES,
    HASH_MULTIPLIER,
    TokenizedTexts,
    as_bytes,
    iter_text_chunks,
    split_by_size,
    expand_indices,
    sliding_uint64,
    mix64,
    sizes_to_offsets,
    get_lengths,
    make_text_udf,
    build_word_table,
)
from signalframe.runtime import broadcast_if_small, materialize, temporary_dir

WINDOW_BYTES = 400
MIN_WINDOW_BYTES = 16
MIN_PASSAGE_WORDS = 51
MAX_MINIMIZER_WINDOW = 256
FRAGMENTS_PER_BUCKET = 1024
FRAGMENTS_PER_CHUNK = 4096
PIVOT_CANDIDATES = 64
WORD_CHAR_TABLE = build_word_table(
    lambda char: char not in string.whitespace, lower=False
)

TEXT_SCHEMA = "key binary, text binary"
FRAGMENT_SCHEMA = (
    "key binary, bucket bigint, digest bigint, start int, end int, size int, anchor int"
)
SPAN_SCHEMA = "key binary, start int, end int"
RESULT_SCHEMA = "kept_bytes binary, removed array<struct<start: int, end: int>>"
MARKED_SCHEMA = f"{RESULT_SCHEMA}, repeated_passages array<struct<start: int, end: int, n_words: int>>"


def remove_duplicate_substrings(
    documents: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    window_bytes: int = WINDOW_BYTES,
    bucket_fragments: int = FRAGMENTS_PER_BUCKET,
    passage_words: int | None = None,
) -> DataFrame:
    """Add ``kept_bytes`` and the maximal ``removed`` byte ranges (end-exclusive).

    A byte is removed if it lies in a window that also occurs elsewhere, in the same row or any other.
    All occurrences are removed, so duplicate rows all lose their text. Null text is treated as empty, and
    ids may be null or non-unique. The result is binary because a range may split a multi-byte character.

    Byte matching can miss passages of short words that do not fill a window, and re-wrapped passages.
    If ``passage_words`` is set, a second pass adds ``repeated_passages``: the maximal byte ranges of the
    input covered by sequences of that many words that also occur elsewhere. Words are split on
    ASCII whitespace. This pass does not affect what is removed.
    """

    def collect_spans(spans_df: DataFrame, output_col: str) -> DataFrame:
        return spans_df.groupBy(col("key").alias(key_col)).agg(
            collect_set(array("start", "end")).alias(output_col)
        )

    if passage_words is not None and passage_words * UINT64_BYTES < MIN_WINDOW_BYTES:
        raise ValueError(
            f"passages must have at least {MIN_WINDOW_BYTES // UINT64_BYTES} words"
        )
    key_col, spans_col, passages_col = (
        get_temp_column_name(documents, name) for name in ("key", "spans", "passages")
    )
    keyed_df = documents.withColumn(key_col, document_key(id_column, text))
    texts = keyed_df.select(col(key_col).alias("key"), as_bytes(text).alias("text"))
    joined_df = keyed_df.join(
        collect_spans(
            find_duplicate_spans(texts, window_bytes, bucket_fragments), spans_col
        ),
        key_col,
        "left",
    )
    if passage_words is None:
        result_struct = make_text_udf(_remove_spans, RESULT_SCHEMA)(
            text, sort_array(spans_col)
        )
    else:
        hashed_df = texts.mapInArrow(_hash_words, TEXT_SCHEMA)
        passages_df = find_duplicate_spans(
            hashed_df, passage_words * UINT64_BYTES, bucket_fragments
        )
        joined_df = joined_df.join(
            collect_spans(passages_df, passages_col), key_col, "left"
        )
        result_struct = make_text_udf(_remove_spans_and_mark_passages, MARKED_SCHEMA)(
            text, sort_array(spans_col), sort_array(passages_col)
        )
    return with_struct_fields(joined_df, result_struct).drop(
        key_col, spans_col, passages_col
    )


def find_duplicate_spans(
    texts: DataFrame, window: int, bucket_fragments: int
) -> DataFrame:
    """Return possibly overlapping spans that cover the duplicate windows in each ``key``'s binary ``text``."""
    if window < MIN_WINDOW_BYTES:
        raise ValueError(f"windows must have at least {MIN_WINDOW_BYTES} bytes")
    reach = min(MAX_MINIMIZER_WINDOW, 2 ** ((2 * window // 3).bit_length() - 1))
    texts = texts.filter(length("text") >= window)
    is_oversized = (col("group_size") > bucket_fragments) & ~col("on_pivot")
    with temporary_dir(texts.sparkSession, "repeats") as temp_dir:
        level_dfs = [_find_shared_fragments(texts, window, reach, f"{temp_dir}/shared")]
        small_bucket_dfs = []
        candidates_df = (
            _join_fragment_texts(_select_candidate_fragments(level_dfs[0]), texts)
            .drop("size")
            .withColumn("on_pivot", lit(False))
        )
        for depth in count():
            candidates_df = materialize(candidates_df, f"{temp_dir}/rivals-{depth}")
            small_bucket_dfs.append(candidates_df.filter(~is_oversized))
            oversized_df = candidates_df.filter(is_oversized)
            if oversized_df.isEmpty():
                break
            pivots_df = broadcast_if_small(
                materialize(_select_pivots(oversized_df), f"{temp_dir}/pivots-{depth}")
            )
            level_dfs.append(
                materialize(
                    _pieces(oversized_df, pivots_df, window),
                    f"{temp_dir}/pieces-{depth}",
                )
            )
            candidates_df = _select_candidate_fragments(level_dfs[-1])

        fragments_df = reduce(
            DataFrame.unionByName,
            (df.drop("size", "text", "on_pivot") for df in level_dfs),
        )
        nested_spans_df, candidates_df = _split_nested_fragments(
            reduce(DataFrame.unionByName, small_bucket_dfs)
        )
        return materialize(
            _find_exact_duplicate_spans(fragments_df)
            .union(nested_spans_df)
            .union(_find_spans_by_suffix_sort(candidates_df, window))
        )


def compute_bucket_pointers(qgrams: np.ndarray, depth: int) -> np.ndarray:
    """Sort the suffixes of a sequence of q-grams by their first ``depth`` q-grams.

    Returns the suffix array index at which each suffix's bucket starts. The end of the
    sequence sorts before everything else.
    """
    pointers = np.concatenate([np.zeros(len(qgrams), np.int64), np.full(depth, -1)])

    def refine_buckets(
        suffixes: np.ndarray, positions: np.ndarray, keys: np.ndarray, sorted_depth: int
    ) -> None:
        order = np.argsort(keys)
        suffixes, keys = suffixes[order], keys[order]
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        pointers[suffixes] = np.maximum.accumulate(
            np.where(is_boundary[:-1], positions, 0)
        )
        is_tied = ~(is_boundary[:-1] & is_boundary[1:])
        if sorted_depth < depth and is_tied.any():
            # Prefix doubling: the updated pointers rank sorted_depth q-grams, so each step doubles the depth.
            suffixes = suffixes[is_tied]
            offset = min(sorted_depth, depth - sorted_depth)
            keys = (pointers[suffixes] << 32) + pointers[suffixes + offset]
            refine_buckets(suffixes, positions[is_tied], keys, sorted_depth + offset)

    refine_buckets(np.arange(len(qgrams)), np.arange(len(qgrams)), qgrams, 1)
    return pointers[: len(qgrams)]


def _hash_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts, keys in iter_text_chunks(batch["text"], batch["key"]):
            words = TokenizedTexts(texts, WORD_CHAR_TABLE)
            # Mix in the length to distinguish words that differ only in leading zero bytes.
            hashes = mix64(
                words.hashes() + (words.ends - words.starts).astype(np.uint64)
            )
            encoded_texts = [
                text_hashes.tobytes()
                for text_hashes in np.split(hashes, words.offsets[1:-1])
            ]
            yield pa.record_batch(
                {"key": keys, "text": pa.array(encoded_texts, pa.binary())}
            )


def _find_shared_fragments(
    texts: DataFrame, window: int, reach: int, path: str
) -> DataFrame:
    with temporary_dir(texts.sparkSession, "fragments") as temp_dir:
        fragments_df = materialize(
            texts.mapInArrow(
                partial(_split_into_fragments, window, reach), FRAGMENT_SCHEMA
            ),
            temp_dir,
        )
        return materialize(
            filter_duplicate_keys(fragments_df, ["bucket"], ["key", "start"]).drop(
                "group_size"
            ),
            path,
        )


def _split_into_fragments(
    window: int, reach: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts, keys in iter_text_chunks(batch["text"], batch["key"]):
            raw, sizes = b"".join(texts), get_lengths(texts)
            text_starts = sizes_to_offsets(sizes)
            anchors = _find_minimizers(raw, reach)
            starts = np.union1d(np.flatnonzero(np.diff(anchors)) + 1, text_starts[:-1])
            rows = np.searchsorted(text_starts, starts, "right") - 1
            ends = np.minimum(
                np.append(starts[1:], len(raw)) - 1 + window, text_starts[rows + 1]
            )
            has_full_window = ends - starts >= window
            rows = rows[has_full_window]
            starts = starts[has_full_window]
            ends = ends[has_full_window]
            digests = _compute_digests(raw, starts, ends)
            anchors = anchors[starts]

            # Periodic text yields runs of identical fragments. Keep two and extend the second over the rest.
            equals_previous = np.append(
                False, (np.diff(digests) == 0) & (np.diff(rows) == 0)
            )
            keep_indices = np.flatnonzero(
                ~(equals_previous & np.roll(equals_previous, 1))
            )
            offsets = text_starts[rows[keep_indices]]
            position_columns = {
                "start": starts[keep_indices] - offsets,
                "end": np.maximum.reduceat(ends, keep_indices) - offsets,
                "size": (ends - starts)[keep_indices],
                "anchor": (anchors - starts)[keep_indices],
            }
            buckets = _compute_digests(
                raw, anchors[keep_indices], anchors[keep_indices] + window - reach + 1
            )
            key_columns = {
                "key": keys.take(rows[keep_indices]),
                "bucket": buckets,
                "digest": digests[keep_indices],
            }
            yield pa.record_batch(
                key_columns
                | {
                    name: values.astype(np.int32)
                    for name, values in position_columns.items()
                }
            )


def _find_minimizers(raw: bytes, reach: int) -> np.ndarray:
    """Return each position's minimizer: the first of the next ``reach`` positions with the smallest 8-byte hash."""
    packed_hashes = (sliding_uint64(raw) + np.uint64(1)) * HASH_MULTIPLIER
    packed_hashes.view("<u4")[::2] = np.arange(len(raw), dtype=np.uint32)
    for step in range(reach.bit_length() - 1):
        packed_hashes = np.minimum(
            packed_hashes[: -(2**step)], packed_hashes[2**step :]
        )
    return packed_hashes.view("<i4")[::2]


def _compute_digests(raw: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    digests = (xxh3_64_intdigest(raw[start:end]) for start, end in zip(starts, ends))
    return np.fromiter(digests, np.uint64, len(starts)).view(np.int64)


def _find_exact_duplicate_spans(fragments_df: DataFrame) -> DataFrame:
    return filter_duplicate_keys(
        fragments_df, ["bucket", "digest"], ["key", "start"]
    ).select("key", "start", "end")


def _select_candidate_fragments(fragments_df: DataFrame) -> DataFrame:
    """Deduplicate fragments by digest and keep the buckets that have more than one distinct fragment."""
    first_fragment = F.min(
        struct(*fragments_df.drop("bucket", "digest", "end").columns)
    ).alias("first")
    distinct_df = (
        fragments_df.groupBy("bucket", "digest")
        .agg(first_fragment)
        .select("bucket", "digest", "first.*")
    )
    return filter_duplicate_keys(distinct_df, ["bucket"], ["digest"]).drop("digest")


def _join_fragment_texts(candidates_df: DataFrame, texts: DataFrame) -> DataFrame:
    """Add each fragment's text, joining once per document rather than once per fragment."""

    def with_text(text: Column, fragment: Column) -> Column:
        return fragment.withField(
            "text", substr(text, fragment["start"] + 1, fragment["size"])
        )

    grouped_df = candidates_df.groupBy("key").agg(
        collect_list(struct(*candidates_df.drop("key").columns)).alias("wanted")
    )
    fragments_with_text = let(
        col("text"), lambda text: transform("wanted", partial(with_text, text))
    )
    joined_df = (
        texts.join(grouped_df, "key")
        .select("key", fragments_with_text.alias("cut"))
        .dropDuplicates(["key"])
    )
    return joined_df.select("key", inline_outer("cut"))


def _split_at_anchor() -> tuple[Column, Column]:
    """Split a fragment's text into the part before its anchor and the part starting at it."""
    return substr("text", lit(1), "anchor"), substr("text", col("anchor") + 1)


def _select_pivots(oversized_df: DataFrame) -> DataFrame:
    """Select each bucket's pivot: the median text ``before`` and ``after`` the anchor in a sample of fragments.

    Texts are compared from the anchor outwards, so the median matches whatever most of them share. Pivots
    only affect how evenly the buckets split, not which duplicates are found.
    """

    def median(column: Column) -> Column:
        return sort_array(collect_list(column))[(F.count("*") / 2).cast("int")]

    before, after = _split_at_anchor()
    is_sampled = (
        pmod(xxhash64("bucket", "key", "start"), col("group_size")) < PIVOT_CANDIDATES
    )
    # Hex-encode first because Spark reverses characters, not bytes.
    median_before = unhex(reverse(median(reverse(F.hex(before)))))
    return (
        oversized_df.filter(is_sampled)
        .groupBy("bucket")
        .agg(median_before.alias("before"), median(after).alias("after"))
    )


def _pieces(oversized_df: DataFrame, pivots_df: DataFrame, window: int) -> DataFrame:
    """Split fragments by where their windows diverge from the pivot: before the anchor, nowhere, or only after.

    Equal windows diverge at the same position and byte, so those two values form the new bucket key.
    """

    def make_piece(first: Column, last: Column, mismatch_pos: Column) -> Column:
        return struct(
            first.alias("first"), last.alias("last"), mismatch_pos.alias("departure")
        )

    anchor, (before, after) = col("anchor"), _split_at_anchor()
    n_before = _common_affix_length(
        before, col("before"), window, lambda text, n: substr(text, -n)
    )
    n_after = _common_affix_length(
        after, col("after"), window, lambda text, n: substr(text, lit(1), n)
    )
    match_bounds = {"same_from": anchor - n_before, "same_to": anchor + n_after}
    compared_df = oversized_df.join(pivots_df, "bucket").withColumns(match_bounds)

    match_start = col("same_from")
    match_end = col("same_to")
    last = length("text") - window
    pieces = array(
        make_piece(lit(0), least(match_start - 1, last), match_start - 1),
        make_piece(match_start, match_end - window, lit(None)),
        make_piece(greatest(match_start, match_end - window + 1), last, match_end),
    )
    first = col("first")
    mismatch_pos = col("departure")
    size = col("last") - col("first") + window
    text = substr("text", first + 1, size)
    return compared_df.select(
        "*", inline(F.filter(pieces, lambda piece: piece["first"] <= piece["last"]))
    ).select(
        "key",
        xxhash64(
            "bucket", mismatch_pos - anchor, substr("text", mismatch_pos + 1, lit(1))
        ).alias("bucket"),
        xxhash64(text).alias("digest"),
        (col("start") + first).alias("start"),
        (col("start") + first + size).alias("end"),
        (anchor - first).alias("anchor"),
        text.alias("text"),
        mismatch_pos.isNull().alias("on_pivot"),
    )


def _common_affix_length(
    left: Column,
    right: Column,
    max_length: int,
    get_affix: Callable[[Column, Column], Column],
) -> Column:
    """Binary search for the largest n at which ``get_affix(text, n)`` matches for two texts of up to ``max_length`` bytes."""

    def extend_match(matched_length: Column, step: Column) -> Column:
        n = least(matched_length + step, length(left), length(right))
        return when(get_affix(left, n) == get_affix(right, n), n).otherwise(
            matched_length
        )

    return aggregate(
        lit([2**power for power in reversed(range(max_length.bit_length()))]),
        lit(0),
        extend_match,
    )


def _split_nested_fragments(candidates_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the spans of pivot-matching pieces that are prefixes of two longer ones, and the remaining fragments.

    Such a piece is a duplicate in full and is not needed to detect any other duplicate. At most two
    pivot-matching pieces remain per bucket and anchor offset, regardless of corpus size.
    """
    longest_first = Window.partitionBy("bucket", "anchor").orderBy(
        length("text").desc()
    )
    ranked_df = candidates_df.filter("on_pivot").withColumn(
        "rank", row_number().over(longest_first)
    )
    nested_spans_df = ranked_df.filter("rank > 2").select(
        "key", "start", (col("start") + length("text")).alias("end")
    )
    return nested_spans_df, candidates_df.filter("NOT on_pivot").unionByName(
        ranked_df.filter("rank <= 2").drop("rank")
    )


def _find_spans_by_suffix_sort(candidates_df: DataFrame, window: int) -> DataFrame:
    def find_bucket_spans(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for bucket_slice in split_by_size(
                batch["fragments"].value_lengths().to_numpy(), FRAGMENTS_PER_CHUNK
            ):
                keys, starts, anchors, texts = (
                    batch["fragments"][bucket_slice].flatten().flatten()
                )
                rows, offsets = _find_duplicate_windows(
                    texts.to_pylist(), anchors.to_numpy(), window
                )
                is_span_start = (np.diff(rows, prepend=-1) > 0) | (
                    np.diff(offsets, prepend=0) > window
                )
                start_indices = np.flatnonzero(is_span_start)
                rows = rows[start_indices]
                ends = np.maximum.reduceat(offsets, start_indices) + window
                spans = (
                    starts.to_numpy()[rows] + np.stack([offsets[start_indices], ends])
                ).astype(np.int32)
                yield pa.record_batch(
                    {"key": keys.take(rows), "start": spans[0], "end": spans[1]}
                )

    fragments = collect_list(struct("key", "start", "anchor", "text")).alias(
        "fragments"
    )
    return (
        candidates_df.groupBy("bucket")
        .agg(fragments)
        .select("fragments")
        .mapInArrow(find_bucket_spans, SPAN_SCHEMA)
    )


def _find_duplicate_windows(
    texts: list[bytes], anchors: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the fragment index and offset of each window that occurs more than once in these fragments.

    Fragments are padded so that their anchors are 8-byte aligned. Equal windows then have the same
    alignment, so only every eighth suffix has to be sorted. The unaligned bytes at both ends of a
    window are used for a final refinement of its bucket.
    """
    sizes = get_lengths(texts)
    left_padding = -anchors % UINT64_BYTES
    padded_sizes = sizes + left_padding + -(sizes + left_padding) % UINT64_BYTES
    aligned_texts = (
        bytes(padding) + text for padding, text in zip(left_padding.tolist(), texts)
    )
    qgrams = sliding_uint64(
        b"".join(map(bytes.ljust, aligned_texts, padded_sizes.tolist()))
    )
    pointers = compute_bucket_pointers(
        qgrams[::UINT64_BYTES].byteswap(), (window - UINT64_BYTES + 1) // UINT64_BYTES
    )

    rows, window_offsets = expand_indices(sizes - window + 1)
    starts = (sizes_to_offsets(padded_sizes)[:-1] + left_padding)[rows] + window_offsets
    buckets = (
        pointers[-(-starts // UINT64_BYTES)] * UINT64_BYTES + starts % UINT64_BYTES
    )
    tied_indices = np.flatnonzero(np.bincount(buckets)[buckets] > 1)
    for offset in (0, window - UINT64_BYTES, window - 2 * UINT64_BYTES):
        _, qgram_ids = np.unique(
            qgrams[starts[tied_indices] + offset], return_inverse=True
        )
        keys = buckets[tied_indices] << 32 | qgram_ids
        _, buckets[tied_indices], counts = np.unique(
            keys, return_inverse=True, return_counts=True
        )
        tied_indices = tied_indices[counts[buckets[tied_indices]] > 1]
    return rows[tied_indices], window_offsets[tied_indices]


def _remove_spans(texts: list[bytes], sorted_spans: pa.Array) -> tuple[list, list]:
    kept_bytes, removed_spans = [], []
    for text, spans in zip(texts, sorted_spans.to_pylist()):
        merged_spans = _merge_spans(spans or ())
        boundaries = [
            0,
            *(boundary for span in merged_spans for boundary in span),
            len(text),
        ]
        kept_bytes.append(
            b"".join(
                text[start:end]
                for start, end in zip(boundaries[0::2], boundaries[1::2])
            )
        )
        removed_spans.append(merged_spans)
    return kept_bytes, removed_spans


def _remove_spans_and_mark_passages(
    texts: list[bytes], byte_spans: pa.Array, hash_spans: pa.Array
) -> tuple[list, list, list]:
    words = TokenizedTexts(texts, WORD_CHAR_TABLE)
    passages = []
    for spans, word_offset, text_start in zip(
        hash_spans.to_pylist(), words.offsets, words.text_starts
    ):
        starts, ends = words.starts[word_offset:], words.ends[word_offset:]
        # Hashes of different words can share leading or trailing bytes, so count only complete hashes.
        word_spans = _merge_spans(
            (-(-start // UINT64_BYTES), end // UINT64_BYTES)
            for start, end in spans or ()
        )
        passages.append(
            [
                (starts[start] - text_start, ends[end - 1] - text_start, end - start)
                for start, end in word_spans
            ]
        )
    return *_remove_spans(texts, byte_spans), passages


def _merge_spans(sorted_spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    merged = []
    for start, end in sorted_spans:
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged

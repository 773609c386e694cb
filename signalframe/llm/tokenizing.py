"""SentencePiece encoding via suffix-array matching, and decoding.

Each task splits a chunk of texts at boundaries that no piece can span, concatenates the deduplicated
segments and builds their suffix array. A binary search for each vocabulary piece finds its occurrences,
which form the lattice edges. Edges are sorted by position and relaxed, vectorized across segments.
Unigram models select the highest-scoring path (Viterbi); BPE models select the unique path consistent
with the merge order. No shuffle is required.

Texts are never truncated. BPE ties go to the leftmost merge, and unigram ties go to the path ending in
the highest token id. Duplicate rows are preserved, empty input produces empty output, and output
columns overwrite input columns of the same name.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from signalframe.llm.columns import with_struct_fields
from signalframe.llm.texts import (
    HASH_MULTIPLIER,
    split_by_size,
    expand_indices,
    sizes_to_offsets,
    get_lengths,
    make_text_udf,
)
from signalframe.llm.vocabulary import SPACE_MARKER, BpeMerges, Vocabulary

KEY_BYTES = 4
CHUNK_BYTES = 8 * 2**20
INDEX_BYTES = 2**17
CACHE_BITS = 21


def with_token_ids(
    documents: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Tokenize each text, adding ``token_ids``, ``n_tokens`` and a ``lossless`` round-trip flag.

    Null or empty text produces no tokens. Decoding restores the original text, except that the space
    marker U+2581 decodes to a space, as in SentencePiece itself.
    """
    encode = partial(_encode_and_verify, vocabulary, _TokenPairCache(vocabulary.merges))
    schema = "token_ids array<int>, n_tokens bigint, lossless boolean"
    return with_struct_fields(
        documents, make_text_udf(encode, schema, CHUNK_BYTES)(text_col)
    )


def decode_token_ids(token_ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode token ids to text, returning null if the array is null or contains a null or invalid id.

    Control pieces are skipped, and invalid UTF-8 bytes are replaced with U+FFFD.
    """

    def decode_lists(id_lists: pa.Array) -> pa.Array:
        return _decode_batch(vocabulary, id_lists)

    return make_valid_utf8(arrow_udf(decode_lists, "binary")(token_ids).cast("string"))


def _decode_batch(vocabulary: Vocabulary, id_lists: pa.Array) -> pa.Array:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    valid_ids = pa.array(ids, mask=(ids < 0) | (ids >= len(vocabulary.texts)))
    offsets = sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy()).astype(
        np.int32
    )
    pieces = pa.ListArray.from_arrays(
        offsets, pa.array(vocabulary.texts).take(valid_ids), mask=id_lists.is_null()
    )
    texts = pc.binary_join(pieces, b"").to_pylist()
    return pa.array(
        [text and text.removeprefix(vocabulary.prefix) for text in texts], pa.binary()
    )


def _encode_and_verify(
    vocabulary: Vocabulary, neighbours: _TokenPairCache, texts: list[bytes]
) -> tuple:
    normalized = [
        text and vocabulary.prefix + text.replace(SPACE_MARKER.encode(), b" ")
        for text in texts
    ]
    raw = b"".join(normalized)
    text_starts = sizes_to_offsets(get_lengths(normalized))
    is_boundary = np.ones(len(raw) + 1, bool)
    data = np.frombuffer(raw, np.uint8)
    is_boundary[1:-1] = ~vocabulary.can_join[data[:-1], data[1:]]
    is_boundary[text_starts] = True
    boundaries = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(raw)]
    segments = pa.Array.from_buffers(
        pa.large_binary(), len(boundaries) - 1, buffers
    ).dictionary_encode()

    chunks = split_by_size(
        pc.binary_length(segments.dictionary).to_numpy(), INDEX_BYTES
    )
    paths = [
        _find_best_paths(vocabulary, neighbours, segments.dictionary[chunk].to_pylist())
        for chunk in chunks
    ]
    tokens = (
        pa.chunked_array(paths, pa.list_(pa.int32()))
        .combine_chunks()
        .take(segments.indices)
    )
    first_segments = np.searchsorted(boundaries, text_starts)
    ids = pa.ListArray.from_arrays(tokens.offsets.take(first_segments), tokens.values)
    return (
        ids,
        ids.value_lengths(),
        pc.equal(_decode_batch(vocabulary, ids), pa.array(texts, pa.binary())),
    )


def _find_best_paths(
    vocabulary: Vocabulary, neighbours: _TokenPairCache, segments: list[bytes]
) -> pa.Array:
    raw = b"".join(segments)
    sizes = get_lengths(segments)
    offsets, (segment_ids, positions) = sizes_to_offsets(sizes), expand_indices(sizes)
    starts, piece_ids = _build_lattice_edges(vocabulary, raw)
    relative_ends = positions[starts] + vocabulary.sizes[piece_ids]
    valid_edges = np.flatnonzero(relative_ends <= sizes[segment_ids][starts])
    order = valid_edges[
        np.argsort(
            relative_ends[valid_edges].astype(np.min_scalar_type(sizes.max())),
            kind="stable",
        )
    ]
    starts = starts[order]
    piece_ids = piece_ids[order]
    ends = starts + vocabulary.sizes[piece_ids]
    is_first = (positions == 0)[starts]

    # Track the last piece of the best path to each position and, for unigram models, the path score.
    best_pieces = np.zeros(len(raw) + 1, np.int32)
    best_scores = np.full(len(raw) + 1, -np.inf)
    for low, high in pairwise(
        np.unique(sizes_to_offsets(np.bincount(relative_ends[valid_edges]))).tolist()
    ):
        start = starts[low:high]
        piece_id = piece_ids[low:high]
        end = ends[low:high]
        first = is_first[low:high]
        if vocabulary.merges:
            is_best = first | neighbours.stay_apart(best_pieces[start], piece_id)
        else:
            path_score = (
                np.where(first, 0, best_scores[start]) + vocabulary.scores[piece_id]
            )
            np.maximum.at(best_scores, end, path_score)
            is_best = path_score == best_scores[end]
        np.maximum.at(best_pieces, end[is_best], piece_id[is_best])

    is_end = np.zeros(len(raw) + 1, bool)
    cursors = offsets[1:]
    segment_starts = offsets[:-1]
    while len(cursors):
        is_end[cursors] = True
        cursors = cursors - vocabulary.sizes[best_pieces[cursors]]
        cursors, segment_starts = (
            cursors[cursors > segment_starts],
            segment_starts[cursors > segment_starts],
        )
    return pa.ListArray.from_arrays(
        np.cumsum(is_end, dtype=np.int32)[offsets], best_pieces[is_end]
    )


def _build_lattice_edges(
    vocabulary: Vocabulary, raw: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Return start offsets and ids for all piece matches, with byte fallback for unknown characters."""
    starts, piece_ids = map(
        np.concatenate, zip(*_find_piece_occurrences(vocabulary, raw))
    )
    data = np.frombuffer(raw, np.uint8)
    is_known = np.zeros(len(raw), bool)
    char_edges = np.flatnonzero(vocabulary.is_character[piece_ids])
    for byte_offset in range(4):
        char_edges = char_edges[vocabulary.sizes[piece_ids[char_edges]] > byte_offset]
        is_known[starts[char_edges] + byte_offset] = True
    unknown = np.flatnonzero(~is_known)
    return np.concatenate([starts, unknown]), np.concatenate(
        [piece_ids, vocabulary.byte_ids[data[unknown]]]
    )


def _find_piece_occurrences(
    vocabulary: Vocabulary, raw: bytes
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Search the suffix array of ``raw`` for all pieces, four bytes at a time.

    Only suffix ranges that still match the prefix of a longer piece are sorted by the next four bytes.
    """
    text_keys = _build_sort_keys(raw, vocabulary.sizes.max())
    piece_keys = _build_sort_keys(b"".join(vocabulary.texts), 0)
    piece_starts = sizes_to_offsets(vocabulary.sizes)
    piece_ids = vocabulary.searched
    suffixes = np.arange(len(raw))
    suffix_ranges, piece_ranges = 0, 0
    for depth in range(0, vocabulary.sizes.max(), KEY_BYTES):
        keys = suffix_ranges << 32 | text_keys[suffixes + depth].astype(np.int64)
        order = np.argsort(keys)
        suffixes, keys = suffixes[order], keys[order]

        remaining = vocabulary.sizes[piece_ids].astype(np.int64) - depth
        wildcard_mask = (1 << 8 * (KEY_BYTES - remaining).clip(min=0)) - 1
        search_keys = piece_ranges << 32 | piece_keys[
            piece_starts[piece_ids] + depth
        ].astype(np.int64)
        lower_bounds = np.searchsorted(keys, search_keys & ~wildcard_mask)
        counts = (
            np.searchsorted(keys, search_keys | wildcard_mask, "right") - lower_bounds
        )

        matches, positions = expand_indices(np.where(remaining <= KEY_BYTES, counts, 0))
        starts = suffixes[lower_bounds[matches] + positions]
        in_bounds = starts + vocabulary.sizes[piece_ids][matches] <= len(raw)
        yield starts[in_bounds], piece_ids[matches][in_bounds]

        is_active = (remaining > KEY_BYTES) & (counts > 0)
        piece_ids = piece_ids[is_active]
        piece_ranges = lower_bounds[is_active]
        range_starts, first_indices = np.unique(piece_ranges, return_index=True)
        range_ids, positions = expand_indices(counts[is_active][first_indices])
        suffix_ranges = range_starts[range_ids]
        suffixes = suffixes[suffix_ranges + positions]


def _build_sort_keys(raw: bytes, padding: int) -> np.ndarray:
    """Return the four bytes at each offset as a big-endian sort key, zero-padded past the end."""
    return np.ndarray(
        len(raw) + padding, ">u4", raw + bytes(padding + KEY_BYTES), strides=1
    )


class _TokenPairCache:
    """Fixed-size cache of :meth:`BpeMerges.stay_apart` results for the lifetime of a task."""

    def __init__(self, merges: BpeMerges | None):
        self._merges, self._known = merges, None

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        if self._known is None:
            self._known = np.full(2**CACHE_BITS, -1)
        pair_keys = left.astype(np.int64) << 31 | right
        slots = (
            pair_keys.view(np.uint64) * HASH_MULTIPLIER >> np.uint64(64 - CACHE_BITS)
        ).view(np.int64)
        entries = self._known[slots]
        misses = np.flatnonzero(entries >> 1 != pair_keys)
        if len(misses):
            codes, unique_keys = pd.factorize(pair_keys[misses])
            entries[misses] = (
                unique_keys << 1
                | self._merges.stay_apart(*np.divmod(unique_keys, 2**31))
            )[codes]
            self._known[slots[misses]] = entries[misses]
        return (entries & 1).astype(bool)

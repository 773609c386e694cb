"""Utilities for running NumPy kernels on whole texts, in chunks of about one megabyte.

Kernels receive texts as UTF-8 bytes, with null treated as empty. A task's memory use scales with the
chunk size or its longest text, whichever is larger.
"""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from signalframe.functions.matrices import retain_freed_memory

CHUNK_BYTES = 2**20
SPACE_BYTE = ord(" ")
UINT64_BYTES = 8
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def make_text_udf(
    kernel: Callable[..., Sequence], schema: str, chunk_bytes: int = CHUNK_BYTES
):
    """Create an Arrow UDF from ``kernel(texts, *other_columns)``, which must return one array per schema field."""
    return_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(return_type))

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for chunk in iter_text_chunks(*columns, max_bytes=chunk_bytes):
                arrays = [
                    pa.array(values, field.type)
                    for values, field in zip(kernel(*chunk), fields)
                ]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    udf = arrow_udf(with_memory_release(apply_kernel), return_type)
    return lambda text, *other_columns: udf(as_bytes(text), *other_columns)


def with_memory_release(
    task: Callable[[Iterator], Iterator],
) -> Callable[[Iterator], Iterator]:
    """Wrap ``task`` so that its worker releases freed memory to the OS before and after it runs.

    Spark reuses workers, which would otherwise hold one stage's peak memory through all later stages.
    """

    def release_memory() -> None:
        pa.default_memory_pool().release_unused()
        if sys.platform == "linux" and hasattr(
            libc := ctypes.CDLL(None), "malloc_trim"
        ):
            libc.malloc_trim(0)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        release_memory()
        yield from task(batches)
        release_memory()

    return run


def as_bytes(text: Column | str) -> Column:
    """Cast a text column to UTF-8 bytes."""
    return (col(text) if isinstance(text, str) else text).cast("binary")


def iter_text_chunks(
    texts: pa.Array, *other_columns: pa.Array, max_bytes: int = CHUNK_BYTES
) -> Iterator[tuple]:
    """Yield chunks of about ``max_bytes`` of text, each as a list of texts followed by the other columns."""
    retain_freed_memory()
    texts = texts.fill_null(b"")
    for row_slice in split_by_size(pc.binary_length(texts).to_numpy() + 1, max_bytes):
        yield texts[row_slice].to_pylist(), *(
            column[row_slice] for column in other_columns
        )


def split_by_size(sizes: np.ndarray, target_size: int) -> list[slice]:
    """Split a sequence into contiguous, non-empty slices whose item sizes sum to about ``target_size``."""
    starts = np.flatnonzero(
        np.diff(sizes_to_offsets(sizes)[:-1] // target_size, prepend=-1)
    )
    return [
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(sizes)])
    ]


def get_lengths(items: Sequence) -> np.ndarray:
    """Return the length of each item."""
    return np.fromiter(map(len, items), np.int64, len(items))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each item when concatenated, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given segment sizes, return each element's segment index and its offset within that segment."""
    segment_ids = np.repeat(np.arange(len(sizes)), sizes)
    return (
        segment_ids,
        np.arange(len(segment_ids)) - sizes_to_offsets(sizes)[segment_ids],
    )


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum ``values`` between consecutive offsets along the first axis. Empty segments sum to 0."""
    is_nonempty = np.diff(offsets) > 0
    sums = np.zeros(
        (len(is_nonempty), *values.shape[1:]), np.result_type(values, np.int64)
    )
    sums[is_nonempty] = np.add.reduceat(
        values, offsets[:-1][is_nonempty], dtype=sums.dtype
    )
    return sums


def group_into_lists(
    rows: np.ndarray, n_rows: int, values: np.ndarray | dict[str, np.ndarray]
) -> pa.Array:
    """Group values, or a dict of struct fields, into one list per row. ``rows`` must be sorted ascending."""
    items = (
        pa.StructArray.from_arrays(values.values(), list(values))
        if isinstance(values, dict)
        else values
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(rows, np.arange(n_rows + 1)).astype(np.int32), items
    )


def sliding_uint64(raw: bytes) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte position, zero-padded past the end."""
    return np.ndarray(len(raw), "<u8", raw + bytes(UINT64_BYTES), strides=1)


def byte_ngrams(texts: Sequence[bytes], order: int, padding: bytes) -> np.ndarray:
    """Return the n-gram ending at each byte of the texts, packed into a little-endian integer."""
    ngrams = np.concatenate(
        [
            sliding_uint64(padding * (UINT64_BYTES - 1) + text)[: len(text)]
            for text in texts
        ]
    )
    return ngrams >> np.uint64(8 * (UINT64_BYTES - order))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit-mixing function to 64-bit integers."""
    values = values * HASH_MULTIPLIER
    values ^= values >> np.uint64(32)
    values *= HASH_MULTIPLIER
    return values ^ (values >> np.uint64(29))


def build_word_table(is_word_character: Callable[[str], bool], lower: bool) -> bytes:
    """Build a ``bytes.translate`` table that maps non-word ASCII characters to spaces."""
    table = bytes(
        code if code > 127 or is_word_character(chr(code)) else SPACE_BYTE
        for code in range(256)
    )
    return table.lower() if lower else table


def normalize_case_and_symbols(texts: Sequence[bytes]) -> list[bytes]:
    """Lowercase the texts and replace each non-ASCII symbol with a space, preserving code point offsets."""
    lowercased = pc.utf8_lower(
        pa.array([text.decode(errors="replace") for text in texts], pa.string())
    )
    return (
        pc.replace_substring_regex(lowercased, r"[^\x00-\x7F\pL\pM\pN]", " ")
        .cast(pa.binary())
        .to_pylist()
    )


class TokenizedTexts:
    """A batch of texts tokenized into byte ranges of ``raw``. The words of text i start at index ``offsets[i]``."""

    def __init__(self, texts: Sequence[bytes], table: bytes):
        self.raw = b" ".join([b"", *texts, b""]).translate(table)
        self.bytes = np.frombuffer(self.raw, np.uint8)
        boundaries = np.flatnonzero(np.diff(self.bytes == SPACE_BYTE)) + 1
        self.starts = boundaries[0::2]
        self.ends = boundaries[1::2]
        self.text_starts = sizes_to_offsets(get_lengths(texts) + 1) + 1
        self.offsets = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.offsets)
        self.rows = np.repeat(np.arange(len(texts)), self.counts)
        self._lanes = sliding_uint64(self.raw)

    def hashes(
        self, indices: np.ndarray | slice = slice(None), max_bytes: int | None = None
    ) -> np.ndarray:
        """Return a 64-bit hash of each selected word, using only its first ``max_bytes`` bytes if given."""
        starts = self.starts[indices]
        sizes = (self.ends[indices] - starts).clip(max=max_bytes)
        hashes = self._lane_hashes(starts, sizes)
        long_words = np.flatnonzero(sizes > UINT64_BYTES)
        word_indices, lane_indices = expand_indices(
            (sizes[long_words] - 1) // UINT64_BYTES
        )
        word_indices = long_words[word_indices]
        byte_offsets = UINT64_BYTES * (lane_indices + 1)
        tail_hashes = self._lane_hashes(
            starts[word_indices] + byte_offsets, sizes[word_indices] - byte_offsets
        )
        np.add.at(
            hashes, word_indices, mix64(tail_hashes + byte_offsets.astype(np.uint64))
        )
        return hashes

    def code_points(self, rows: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Convert byte positions in ``raw`` to code point offsets within the texts of ``rows``."""
        continuation_positions = np.flatnonzero(self.bytes >> 6 == 2)
        starts = self.text_starts[rows]
        return (
            positions
            - starts
            - np.searchsorted(continuation_positions, positions)
            + np.searchsorted(continuation_positions, starts)
        )

    def _lane_hashes(self, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        return mix64(
            self._lanes[starts]
            << (8 * (UINT64_BYTES - sizes.clip(max=UINT64_BYTES))).astype(np.uint64)
        )


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a combined hash for each sliding window of ``width`` consecutive hashes."""
    n_windows = max(len(hashes) - width + 1, 0)
    window_hashes = hashes[:n_windows]
    for offset in range(1, width):
        window_hashes = (
            window_hashes * HASH_MULTIPLIER + hashes[offset : offset + n_windows]
        )
    return window_hashes

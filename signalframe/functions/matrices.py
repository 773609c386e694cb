"""Vectorized Arrow UDFs that run NumPy code on array columns."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

KernelOutput = np.ndarray | Mapping[str, np.ndarray]


def map_matrix(
    array_column: Column | str,
    kernel: Callable[..., KernelOutput],
    return_type: str,
    *,
    by: Sequence[Column | str] = (),
    rows_per_call: int = 1024,
) -> Column:
    """Apply ``kernel(matrix, *by)`` to an array column, with one array per matrix row.

    Rows are grouped by array length and the ``by`` columns, and ``rows_per_call`` bounds the memory
    used per call. The kernel returns an array with one entry per row, or a mapping of such arrays
    for a struct return type. Arrays that are null, empty or contain non-finite values produce null.
    """
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        retain_freed_memory()
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for start in range(0, len(columns[0]), rows_per_call):
                yield _apply_kernel(
                    kernel,
                    arrow_type,
                    *(column.slice(start, rows_per_call) for column in columns),
                )

    return arrow_udf(apply_kernel, spark_type)(array_column, *by)


def make_signal_udf(
    function: Callable[[np.ndarray], Sequence[float]],
) -> Callable[[Column], Column]:
    """Create an Arrow UDF from a Python function that maps one signal to any number of values."""

    def apply_function(list_array: pa.Array) -> pa.Array:
        signals = list_array.to_numpy(zero_copy_only=False)
        results = [
            None if x is None else np.asarray(function(x.copy()), np.float32)
            for x in signals
        ]
        return pa.array(results, pa.list_(pa.float32()))

    return arrow_udf(apply_function, "array<float>")


def as_matrix(list_array: pa.Array) -> np.ndarray:
    """Convert equal-length Arrow lists to a NumPy matrix with one list per row."""
    return (
        list_array.flatten().to_numpy(zero_copy_only=False).reshape(len(list_array), -1)
    )


def iter_row_groups(*keys: pa.Array) -> Iterator[tuple[tuple, np.ndarray]]:
    """Yield each distinct key tuple in an Arrow batch with its row indices in ascending order."""
    key_names = [f"key{index}" for index in range(len(keys))]
    table = pa.table([*keys, np.arange(len(keys[0]))], names=[*key_names, "row"])
    groups = table.group_by(key_names, use_threads=False).aggregate([("row", "list")])
    for key, row_indices in zip(
        groups.select(key_names).to_pylist(), groups["row_list"]
    ):
        yield tuple(key.values()), row_indices.values.to_numpy()


def retain_freed_memory() -> None:
    """Make the allocator reuse the memory of temporary arrays, cutting neural network runtime by a sixth.

    glibc returns freed memory to the OS, causing page faults on reuse, until freeing a block this large
    raises its dynamic mmap threshold. The block is never accessed, so allocating it costs nothing.
    """
    np.empty(31 * 2**20, np.uint8)


def _apply_kernel(
    kernel: Callable[..., KernelOutput],
    arrow_type: pa.DataType,
    list_array: pa.Array,
    *keys: pa.Array,
) -> pa.Array:
    # Index 0 of the concatenated results is a null sentinel for rows that have no result.
    results, n_results = [pa.nulls(1, arrow_type)], 1
    result_indices = np.zeros(len(list_array), np.int64)
    for (length, *key), row_indices in iter_row_groups(
        list_array.value_lengths(), *keys
    ):
        if not length:
            continue
        matrix = as_matrix(list_array.take(row_indices))
        finite_mask = np.isfinite(matrix).all(axis=1)
        if not finite_mask.all():
            row_indices = row_indices[finite_mask]
            matrix = matrix[finite_mask]
        if len(row_indices):
            results.append(_to_arrow(kernel(matrix, *key), arrow_type))
            result_indices[row_indices] = n_results + np.arange(len(row_indices))
            n_results += len(row_indices)
    return (
        results[-1]
        if len(results[-1]) == len(list_array)
        else pa.concat_arrays(results).take(result_indices)
    )


def _to_arrow(values: KernelOutput, arrow_type: pa.DataType) -> pa.Array:
    if pa.types.is_struct(arrow_type):
        fields = list(arrow_type)
        return pa.StructArray.from_arrays(
            [_to_arrow(values[f.name], f.type) for f in fields], fields=fields
        )
    if pa.types.is_list(arrow_type):
        n_rows, width, *inner_shape = values.shape
        elements = _to_arrow(
            values.reshape(n_rows * width, *inner_shape), arrow_type.value_type
        )
        return pa.ListArray.from_arrays(
            np.arange(n_rows + 1, dtype=np.int32) * width, elements, type=arrow_type
        )
    if pa.types.is_binary(arrow_type):
        return pa.array([row.tobytes() for row in values], arrow_type)
    return pa.array(values, arrow_type)

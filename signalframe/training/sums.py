"""Tree aggregation of model-sized arrays, such as gradients, computed per partition."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from signalframe.training.vectors import from_bytes, serialize_array

# Maximum number of tasks whose partial sums are merged by any single task or by the driver.
FAN_IN = 16
PARTIAL_SUM_SCHEMA = "task int, key array<string>, total binary"

Term = tuple[tuple[str, ...], np.ndarray]
Sums = dict[tuple[str, ...], np.ndarray]


def sum_terms(
    df: DataFrame,
    compute_terms: Callable[[Iterator[pa.RecordBatch]], Iterable[Term]],
    n_partitions: int,
    fan_in: int = FAN_IN,
) -> Sums:
    """Sum by key the arrays that ``compute_terms`` yields for each of the ``n_partitions`` of ``df``.

    Each task emits one partial sum per key. These are merged by tree aggregation, with one shuffle per
    level, so the collected data is bounded by the model size regardless of data or cluster size.
    """
    partials_df = df.mapInArrow(
        lambda batches: _encode_sums(_sum_by_key(compute_terms(batches))),
        PARTIAL_SUM_SCHEMA,
    )
    while n_partitions > fan_in:
        n_partitions = math.ceil(n_partitions / fan_in)
        shuffled_df = partials_df.repartitionById(n_partitions, "task")
        partials_df = shuffled_df.mapInArrow(
            lambda batches: _encode_sums(_sum_by_key(_decode_terms(batches))),
            PARTIAL_SUM_SCHEMA,
        )
    return _sum_by_key(_decode_terms(partials_df.toArrow().to_batches()))


def _sum_by_key(terms: Iterable[Term]) -> Sums:
    sums: Sums = {}
    for key, values in terms:
        if key in sums:
            sums[key] += values
        else:
            sums[key] = np.array(values)
    return sums


def _encode_sums(sums: Sums) -> Iterator[pa.RecordBatch]:
    partition_id = pa.array([TaskContext.get().partitionId()], pa.int32())
    for key, values in sums.items():
        yield pa.record_batch(
            {"task": partition_id, "key": [key], "total": [serialize_array(values)]}
        )


def _decode_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[Term]:
    for batch in batches:
        for key, total in zip(batch["key"].to_pylist(), batch["total"]):
            yield tuple(key), from_bytes(total)

"""Helpers to flatten tensors into a parameter vector for solvers and to serialize arrays between tasks."""

from __future__ import annotations

import io
import math

import numpy as np
import pyarrow as pa

from signalframe.sources.model_store import Tensors


def flatten_tensors(tensors: Tensors) -> np.ndarray:
    """Concatenate all tensors, in order, into one flat vector."""
    return np.concatenate([values.ravel() for values in tensors.values()])


def unflatten_tensors(
    vector: np.ndarray, shapes: dict[str, tuple[int, ...]]
) -> Tensors:
    """Split a flat vector into tensors. The tensors are views, so they reflect in-place updates to it."""
    tensors, start = {}, 0
    for name, shape in shapes.items():
        end = start + math.prod(shape)
        tensors[name], start = vector[start:end].reshape(shape), end
    return tensors


def serialize_array(values: np.ndarray) -> memoryview:
    """Serialize an array with its shape and dtype for a binary column, which Spark transfers without decoding."""
    buffer = io.BytesIO()
    np.save(buffer, values)
    return buffer.getbuffer()


def from_bytes(payload: pa.BinaryScalar) -> np.ndarray:
    """Deserialize an array written by :func:`serialize_array`."""
    return np.load(pa.BufferReader(payload.as_buffer()))

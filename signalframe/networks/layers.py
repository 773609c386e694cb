"""Layers for the two networks, applied to a mini-batch inside a Spark task.

Records are computed independently, so a result never depends on the rest of the batch.
"""

from __future__ import annotations

import math

import numpy as np
from numpy.lib.stride_tricks import as_strided

LEAKY_SLOPE = 0.01
NORM_EPSILON = 1e-5

Tensors = dict[str, np.ndarray]


def linear(tensors: Tensors, name: str, x: np.ndarray) -> np.ndarray:
    """Compute ``w x + b`` for each token of a ``(batch, token, feature)`` array."""
    y = x @ tensors[f"{name}.w"].T
    y += tensors[f"{name}.b"]
    return y


def signal_convolution(
    tensors: Tensors, name: str, x: np.ndarray, pooled: bool = False
) -> np.ndarray:
    """Apply an unpadded, stride-1 convolution to ``(batch, 1, channel, position)``, with optional max pooling."""
    y = _cross_correlate(x, tensors[f"{name}.w"][:, :, None])
    if pooled:
        y = max_pool(y, axis=3)
    y += _tile_channel_values(tensors[f"{name}.b"], y)
    return y


def max_pool(x: np.ndarray, axis: int) -> np.ndarray:
    """Max-pool along one axis with size 2 and stride 2, dropping any trailing unpaired element."""
    if axis == x.ndim - 1 and x.size > 1:
        # Comparing all adjacent elements in one contiguous pass is faster than a strided comparison.
        flat = x.reshape(-1)
        maxima = np.empty(x.size, x.dtype)
        np.maximum(flat[:-1], flat[1:], out=maxima[:-1])
        return maxima.reshape(x.shape)[..., : x.shape[-1] // 2 * 2 : 2].copy()
    even, odd = (
        (slice(None),) * axis + (slice(start, x.shape[axis] // 2 * 2, 2),)
        for start in (0, 1)
    )
    return np.maximum(x[even], x[odd])


def leaky_relu(x: np.ndarray) -> np.ndarray:
    """Apply leaky ReLU, scaling negative values by ``LEAKY_SLOPE``."""
    y = x * LEAKY_SLOPE
    return np.maximum(x, y, out=y)


def layer_norm(tensors: Tensors, name: str, x: np.ndarray) -> np.ndarray:
    """Normalise each token of ``(batch, token, feature)``, then scale and shift it."""
    y = x - x.mean(axis=2, keepdims=True)
    variance = np.vecdot(y, y)[..., None] / x.shape[2]
    # Propagate NaN if the variance overflows; dividing by infinity would silently produce zeros.
    y *= np.where(np.isfinite(variance), 1 / np.sqrt(variance + NORM_EPSILON), np.nan)
    y *= tensors[f"{name}.w"]
    y += tensors[f"{name}.b"]
    return y


def attention(qkv: np.ndarray, n_heads: int) -> np.ndarray:
    """Apply scaled dot-product self-attention to tokens of concatenated query, key and value vectors."""
    batch_size, n_tokens, _ = qkv.shape
    query, key, value = qkv.reshape(batch_size, n_tokens, 3, n_heads, -1).transpose(
        2, 0, 3, 1, 4
    )
    scores = query @ key.swapaxes(2, 3) / math.sqrt(query.shape[-1])
    # NumPy reduces an outer axis far faster than a short innermost one.
    scores -= scores.transpose(3, 0, 1, 2).copy().max(axis=0)[..., None]
    weights = np.exp(scores, out=scores)
    weights /= weights.sum(axis=3, keepdims=True)
    return (weights @ value).swapaxes(1, 2).reshape(batch_size, n_tokens, -1)


def image_block(
    tensors: Tensors, conv_name: str, norm_name: str, x: np.ndarray
) -> np.ndarray:
    """Apply convolution, leaky ReLU, batch norm and 2x2 max pooling to ``(batch, row, channel, column)``.

    The activation and batch norm are monotonic, so pooling runs first and cuts their work by three
    quarters. Channels with a negative batch norm scale need min pooling instead.
    """
    weight, bias, mean, variance = (
        tensors[f"{norm_name}.{param}"] for param in ("w", "b", "mean", "var")
    )
    scale = weight / np.sqrt(variance + NORM_EPSILON)
    sign = np.copysign(1, weight)
    x = _cross_correlate(x, tensors[f"{conv_name}.w"] * sign[:, None, None, None])
    x = _scale_and_shift(
        max_pool(max_pool(x, axis=1), axis=3), sign, tensors[f"{conv_name}.b"]
    )
    return _scale_and_shift(leaky_relu(x), scale, bias - mean * scale)


def _cross_correlate(x: np.ndarray, kernel: np.ndarray) -> np.ndarray:
    """Cross-correlate ``x`` with a kernel, using one matrix multiplication per output row.

    Only the column shifts are copied. Because rows are the outer axis, the patches for each output
    row form a contiguous view of that copy, overlapping the view for the next row.
    """
    height, width = kernel.shape[2:]
    n_columns = x.shape[3] - width + 1
    shifted = as_strided(
        x, (*x.shape[:3], width, n_columns), (*x.strides, x.strides[3])
    ).copy()
    shape = (len(x), x.shape[1] - height + 1, height * x.shape[2] * width, n_columns)
    patches = np.ndarray(
        shape, x.dtype, shifted, strides=shifted.strides[:2] + shifted.strides[3:]
    )
    return kernel.swapaxes(1, 2).reshape(len(kernel), -1) @ patches


def _tile_channel_values(values: np.ndarray, like: np.ndarray) -> np.ndarray:
    """Repeat per-channel values along the columns, which is far faster in NumPy than broadcasting them."""
    return values[:, None].repeat(like.shape[3], axis=1)


def _scale_and_shift(x: np.ndarray, scale: np.ndarray, shift: np.ndarray) -> np.ndarray:
    y = x * _tile_channel_values(scale, x)
    y += _tile_channel_values(shift, x)
    return y

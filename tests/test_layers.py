"""Tests that layer optimizations exactly match the unoptimized computation."""

import numpy as np
import pytest

from signalframe.networks import layers


@pytest.mark.parametrize("length", [4, 21, 44])
def test_max_pooling_before_bias_is_bitwise_identical(length):
    rng = np.random.default_rng(0)
    x, weight, bias = (
        rng.standard_normal(shape, np.float32)
        for shape in [(3, 1, 8, length), (5, 8, 3), 5]
    )
    tensors = {"conv.w": weight, "conv.b": bias}
    unpooled = layers.signal_convolution(tensors, "conv", x)
    pool_windows = unpooled[..., : (length - 2) // 2 * 2].reshape(3, 1, 5, -1, 2)
    assert np.array_equal(
        layers.signal_convolution(tensors, "conv", x, pooled=True),
        pool_windows.max(axis=4),
    )

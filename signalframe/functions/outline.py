"""Compact sliding-window features that describe a beat's shape for linear classifiers."""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column

from signalframe.functions.matrices import map_matrix

# (length, stride) in samples for the fine and coarse windows.
WINDOWS = ((11, 11), (33, 22))


def outlines(signals: np.ndarray) -> np.ndarray:
    """Min-max scale each signal, then compute the mean, max, min and max absolute first difference per window.

    Unlike individual samples, these features are robust to small time shifts in the waveform.
    """
    scaled = signals.astype(np.float64)
    scaled -= scaled.min(axis=1, keepdims=True)
    scaled /= np.maximum(scaled.max(axis=1, keepdims=True), np.finfo(np.float64).tiny)
    features = []
    for length, stride in WINDOWS:
        windows = sliding_window_view(scaled, length, axis=1)[:, ::stride]
        features += [windows.mean(axis=2), windows.max(axis=2), windows.min(axis=2)]
        features.append(np.abs(np.diff(windows)).max(axis=2))
    return np.hstack(features)


def outline(signal: Column | str) -> Column:
    """Compute the :func:`outlines` features for a signal column."""
    return map_matrix(signal, outlines, "array<float>")

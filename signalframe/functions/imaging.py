"""Spectrogram images: time runs rightwards and low frequencies are at the bottom.

An image is 65 times the size of its signal, and its float tensor 260 times. So images are made
from the signal in the task that needs them and are never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column

from signalframe.functions.matrices import KernelOutput, map_matrix
from signalframe.functions.spectral import compute_normalized_spectrograms

IMAGE_SIZE = 128
CHANNELS = 3
IMAGE_BATCH_SIZE = 32

# Red, green and blue of the viridis colour scale at the levels 0, 0.25, 0.5, 0.75 and 1.
COLORMAP_STOPS = (
    (68, 1, 84),
    (59, 82, 139),
    (33, 145, 140),
    (94, 201, 98),
    (253, 231, 37),
)

Renderer = Callable[[np.ndarray], np.ndarray]


def render_smooth(signals: np.ndarray) -> np.ndarray:
    """Images without a margin, as bytes indexed ``[signal, channel, row, column]``.

    Levels are interpolated bilinearly, then coloured linearly between ``COLOUR_STOPS``.
    """
    levels = compute_normalized_spectrograms(signals)
    rows = _build_interpolation_matrix(levels.shape[1])[::-1]
    columns = _build_interpolation_matrix(levels.shape[2]).T

    # A piecewise linear colour scale is a weighted sum of max(level, stop) over its stops.
    stops = np.linspace(0, 1, len(COLORMAP_STOPS))[:-1]
    bends = np.diff(np.diff(COLORMAP_STOPS, axis=0) * len(stops), axis=0, prepend=0).T
    mixer = np.column_stack([bends, COLORMAP_STOPS[0] - bends @ stops + 0.5])

    terms = np.ones((len(COLORMAP_STOPS), IMAGE_SIZE, IMAGE_SIZE))
    images = np.empty((len(signals), CHANNELS, IMAGE_SIZE, IMAGE_SIZE), np.uint8)
    for image, tall in zip(images, rows @ levels):
        np.matmul(tall, columns, out=terms[0])
        for term, stop in zip(terms[1:], stops[1:]):
            np.clip(terms[0], stop, np.inf, out=term)
        image.reshape(CHANNELS, -1)[:] = mixer @ terms.reshape(len(terms), -1)
    return images


def image_tensors(signals: np.ndarray, render: Renderer = render_smooth) -> np.ndarray:
    """The images as the image network takes them: channel-first 32-bit floats in 0-255."""
    return render(signals).astype(np.float32)


def map_images(
    signal: Column | str,
    kernel: Callable[[np.ndarray], KernelOutput],
    return_type: str,
    render: Renderer = render_smooth,
) -> Column:
    """Apply ``kernel`` to batches of channel-first images; only its result leaves the task."""
    return map_matrix(
        signal, lambda x: kernel(render(x)), return_type, rows_per_call=IMAGE_BATCH_SIZE
    )


def image_tensor(signal: Column | str, render: Renderer = render_smooth) -> Column:
    """A signal's whole image as floats in 0-255, indexed ``[channel][row][column]``."""
    return map_images(
        signal,
        lambda images: images.astype(np.float32),
        "array<array<array<float>>>",
        render,
    )


def _build_interpolation_matrix(n_points: int) -> np.ndarray:
    """The matrix that interpolates ``n_points`` values linearly over the side of an image."""
    places = np.arange(IMAGE_SIZE) * (n_points - 1) / (IMAGE_SIZE - 1)
    return np.maximum(0, 1 - np.abs(places[:, None] - np.arange(n_points)))

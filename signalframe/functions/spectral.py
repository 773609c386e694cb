"""Short-time power spectral density of signals."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    flatten,
    lit,
    log10,
    sequence,
    transform,
    when,
)

from signalframe.datasets import SAMPLE_RATE_HZ
from signalframe.functions.matrices import map_matrix

# Added before taking the logarithm so that zero power maps to -100 dB.
POWER_FLOOR = 1e-10
# A spectrogram with a dynamic range below this threshold is treated as flat.
FLAT_RANGE_DB = 1e-9


@dataclass(frozen=True)
class FrameConfig:
    """Parameters for splitting a signal into frames. There is no padding; a trailing partial frame is dropped."""

    length: int = 32
    overlap: int = 4
    sample_rate: float = SAMPLE_RATE_HZ

    def __post_init__(self):
        if self.length < 2 or not 0 <= self.overlap < self.length:
            raise ValueError(
                "a frame needs two samples or more, and must be longer than the overlap"
            )

    @property
    def step(self) -> int:
        """The hop length: the number of samples between the starts of consecutive frames."""
        return self.length - self.overlap

    def frames(self, signal: Column) -> Column:
        """Split a signal into complete frames. Return null if it is shorter than one frame."""
        last_start = array_size(signal) - self.length
        starts = when(last_start >= 0, sequence(lit(0), last_start, lit(self.step)))
        return transform(starts, lambda start: F.slice(signal, start + 1, self.length))

    def time_s(self, frame_index: Column) -> Column:
        """Return the time of a frame's centre in seconds."""
        return (self.length / 2 + float(self.step) * frame_index) / self.sample_rate

    def freq_hz(self, bin_index: Column) -> Column:
        """Return the frequency of a bin in Hz."""
        return float(self.sample_rate) * bin_index / self.length


BEAT_FRAME_CONFIG = FrameConfig()


def compute_power_spectrograms(
    signals: np.ndarray, frame_config: FrameConfig = BEAT_FRAME_CONFIG
) -> np.ndarray:
    """Compute one-sided power spectral densities, indexed ``[signal, bin, frame]``.

    Each frame is mean-centred and tapered with a periodic Blackman window.
    """
    length = frame_config.length
    if signals.shape[1] < length:
        return np.empty((len(signals), length // 2 + 1, 0))
    window = np.blackman(length + 1)[:-1]
    frames = sliding_window_view(signals.astype(np.float64), length, axis=1)[
        :, :: frame_config.step
    ]
    spectra = np.fft.rfft((frames - frames.mean(axis=2, keepdims=True)) * window)
    power = (spectra.real**2 + spectra.imag**2) / (
        frame_config.sample_rate * np.square(window).sum()
    )
    power[..., 1 : (length + 1) // 2] *= 2
    return power.swapaxes(1, 2)


def compute_normalized_spectrograms(signals: np.ndarray) -> np.ndarray:
    """Compute decibel spectrograms, min-max scaled to [0, 1] per signal. Flat spectrograms are all zeros."""
    power_db = 10 * np.log10(compute_power_spectrograms(signals) + POWER_FLOOR)
    power_db -= power_db.min(axis=(1, 2), keepdims=True)
    range_db = power_db.max(axis=(1, 2), keepdims=True)
    return power_db / np.where(range_db < FLAT_RANGE_DB, np.inf, range_db)


def power_spectrogram(
    signal: Column | str, frame_config: FrameConfig = BEAT_FRAME_CONFIG
) -> Column:
    """Return a signal's power spectral densities, indexed ``[bin][frame]`` (17 x 6 for a beat)."""
    return map_matrix(
        signal,
        lambda signals: compute_power_spectrograms(signals, frame_config),
        "array<array<double>>",
    )


def decibels(power: Column) -> Column:
    """Convert power to decibels."""
    return 10 * log10(power + POWER_FLOOR)


def decibel_spectrogram(signal: Column | str) -> Column:
    """Return a signal's decibel spectrogram, flattened in bin-major order."""
    return transform(flatten(power_spectrogram(signal)), decibels)


def level_spectrogram(signal: Column | str) -> Column:
    """Return a signal's decibel spectrogram, scaled to [0, 1] and flattened in bin-major order."""
    return map_matrix(
        signal,
        lambda signals: compute_normalized_spectrograms(signals).reshape(
            len(signals), -1
        ),
        "array<float>",
    )

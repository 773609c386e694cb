"""Spectrograms in long format, with one row per time-frequency cell, and other signal transforms."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_size,
    col,
    flatten,
    posexplode,
    when,
)

from signalframe.datasets import validate_names
from signalframe.functions.arrays import all_finite, explode_indexed
from signalframe.functions.spectral import (
    BEAT_FRAME_CONFIG,
    FLAT_RANGE_DB,
    FrameConfig,
    decibels,
    power_spectrogram,
)
from signalframe.runtime import spread

Transform = Callable[[Column], Column]


def explode_power_spectrogram(
    beats: DataFrame, frame_config: FrameConfig = BEAT_FRAME_CONFIG
) -> DataFrame:
    """Explode ``signal`` into rows of ``frame_no``, ``bin_no``, ``time_s``, ``freq_hz`` and ``power``."""
    return _with_time_and_frequency(
        _cells(beats, power_spectrogram("signal", frame_config)).drop("signal"),
        frame_config,
    )


def explode_normalized_spectrogram(
    beats: DataFrame, frame_config: FrameConfig = BEAT_FRAME_CONFIG
) -> DataFrame:
    """Explode ``signal`` into cells with ``power_db`` and ``level``, which is ``power_db`` min-max scaled per beat."""
    spectrograms = beats.withColumn(
        "grid", power_spectrogram("signal", frame_config)
    ).drop("signal")
    min_db, max_db = (
        decibels(array_fn(flatten("grid"))) for array_fn in (array_min, array_max)
    )
    cells = _cells(
        spectrograms.withColumns({"low": min_db, "span": max_db - min_db}), col("grid")
    )
    level = when(
        col("span") >= FLAT_RANGE_DB, (col("power_db") - col("low")) / col("span")
    )
    return (
        cells.withColumn("power_db", decibels(col("power")))
        .withColumn("level", level.otherwise(0.0))
        .drop("grid", "low", "span", "power")
    )


def explode_trace_spectrogram(
    traces: DataFrame, frame_config: FrameConfig = BEAT_FRAME_CONFIG
) -> DataFrame:
    """Explode variable-length ``samples`` into power spectrogram cells per ``trace_id``.

    Frames are exploded first so that a long trace is distributed across tasks. A frame with a
    non-finite sample produces no cells, and the remaining frames are not renumbered.
    """
    indexed_frames = posexplode(frame_config.frames(col("samples")))
    frames = traces.select("trace_id", indexed_frames.alias("frame_no", "frame"))
    spectrum = flatten(power_spectrogram("frame", frame_config))
    cells = spread(frames, "trace_id", "frame_no").select(
        "trace_id", "frame_no", posexplode(spectrum).alias("bin_no", "power")
    )
    return _with_time_and_frequency(cells, frame_config)


def select_view(
    beats: DataFrame, view: str = "raw", transform: Transform | None = None
) -> DataFrame:
    """Return the beats with their original ``signal`` (view ``raw``), the ``transformed`` signal, or ``both``."""
    validate_names("view", [view], ["raw", "transformed", "both"])
    if view == "raw":
        return beats
    if transform is None:
        raise ValueError(f"view {view!r} needs a transform")
    both_views = beats.withColumn("transformed", transform(col("signal")))
    return both_views if view == "both" else both_views.drop("signal")


def map_signals(
    df: DataFrame, transform: Transform, column: str = "samples"
) -> DataFrame:
    """Add ``mapped``, the result of ``transform`` as 32-bit floats, or null unless every sample is finite.

    To use a plain Python function, wrap it with :func:`signalframe.functions.matrices.make_signal_udf`.
    """
    is_valid = (array_size(column) == 0) | all_finite(column)
    # Spark evaluates Python UDFs before any enclosing condition, so the input must be masked too.
    mapped = transform(when(is_valid, col(column)))
    return df.withColumn("mapped", when(is_valid, mapped.cast("array<float>")))


def _cells(df: DataFrame, spectrogram: Column) -> DataFrame:
    bins = explode_indexed(df, spectrogram, "bin_no", "by_frame")
    return explode_indexed(bins, "by_frame", "frame_no", "power").drop("by_frame")


def _with_time_and_frequency(cells: DataFrame, frame_config: FrameConfig) -> DataFrame:
    return cells.withColumns(
        {
            "time_s": frame_config.time_s(col("frame_no")),
            "freq_hz": frame_config.freq_hz(col("bin_no")),
        }
    )

"""Jobs that transform signals into spectrograms, images and other representations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, avg, col, count, stddev_pop

from signalframe.functions.arrays import first_difference
from signalframe.functions.spectral import decibel_spectrogram, decibels
from signalframe.operators import images, spectra
from signalframe.plans.inputs import read_finite_beats, read_usable_beats
from signalframe.runtime import spread, create_work_dir
from signalframe.sources.tables import read_table

CELL_KEY = ("frame_no", "bin_no")


def spectrogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each beat's short-time power spectral density, with its time and frequency axes."""
    cells = spectra.explode_power_spectrogram(_read_signals(spark, data_dir))
    return cells.select("beat_id", *CELL_KEY, "time_s", "freq_hz", "power")


def trace_power_db(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute decibel spectrograms of variable-length traces."""
    cells = spectra.explode_trace_spectrogram(read_table(spark, data_dir, "traces"))
    return cells.select(
        "trace_id",
        *CELL_KEY,
        "time_s",
        "freq_hz",
        decibels(col("power")).alias("power_db"),
    )


def normalized_spectrogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max normalize each beat's decibel spectrogram to the range [0, 1]."""
    return spectra.explode_normalized_spectrogram(
        _read_signals(spark, data_dir)
    ).select("beat_id", *CELL_KEY, "power_db", "level")


def class_mean_spectrogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-class mean and standard deviation of the decibel spectrograms."""
    power_db = decibels(col("power"))
    cells = spectra.explode_power_spectrogram(
        spread(read_usable_beats(spark, data_dir), "beat_id")
    )
    return cells.groupBy("dataset", "label", *CELL_KEY).agg(
        count("*").alias("n_records"),
        avg(power_db).alias("mean_db"),
        stddev_pop(power_db).alias("std_db"),
    )


def spectrogram_image(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each beat's spectrogram as an interpolated 128x128 image and return the mean colour per quadrant."""
    path = f"{output_dir or create_work_dir(spark, 'spectra')}/images"
    return images.quadrant_mean_colours(
        images.write_images(_read_signals(spark, data_dir), path)
    )


def image_tensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-channel statistics of each beat's input tensor for the image network.

    For the tensor itself, use :func:`signalframe.functions.imaging.image_tensor`.
    """
    return images.channel_statistics(_read_signals(spark, data_dir))


def hybrid_view(
    spark: SparkSession,
    data_dir: str,
    transform: spectra.Transform = decibel_spectrogram,
) -> DataFrame:
    """Return the label, raw signal and transformed signal of each usable beat."""
    beats = spread(
        read_usable_beats(spark, data_dir).select("beat_id", "label", "signal"),
        "beat_id",
    )
    return spectra.select_view(beats, "both", transform)


def map_signals(
    spark: SparkSession, data_dir: str, function: spectra.Transform = first_difference
) -> DataFrame:
    """Apply a function to every trace whose samples are all finite."""
    return spectra.map_signals(read_table(spark, data_dir, "traces"), function).select(
        "trace_id",
        array_size("samples").alias("n_in"),
        array_size("mapped").alias("n_out"),
        "mapped",
    )


def _read_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(
        read_finite_beats(spark, data_dir).select("beat_id", "signal"), "beat_id"
    )

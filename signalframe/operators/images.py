"""Write spectrogram image tables and summarise the images without shuffling or collecting them."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, col, lit, posexplode

from signalframe.functions.imaging import (
    CHANNELS,
    IMAGE_SIZE,
    Renderer,
    map_images,
    render_smooth,
)
from signalframe.runtime import materialize

CHANNEL_STATISTICS = (
    "min_value",
    "max_value",
    "mean_value",
    "bottom_row_mean",
    "left_column_mean",
)
# Output is a third of the size of Snappy's. Higher levels are much slower and save little space.
IMAGE_COMPRESSION = {"compression": "zstd", "parquet.compression.codec.zstd.level": 7}


def write_images(
    beats: DataFrame, path: str, render: Renderer = render_smooth
) -> DataFrame:
    """Render every beat, overwrite the table at ``path`` with the images, and return that table.

    ``data`` holds the image bytes in row, column, channel order. ``preview`` is the image downsampled
    to 2x2 pixels by averaging, so the table can be browsed without reading the bytes.
    """
    image = map_images(
        "signal",
        _encode_images,
        "data binary, preview array<array<array<double>>>",
        render,
    )
    images = beats.select("beat_id", image.alias("image")).select(
        "beat_id",
        lit(IMAGE_SIZE).alias("height"),
        lit(IMAGE_SIZE).alias("width"),
        lit(CHANNELS).alias("channels"),
        "image.*",
    )
    return materialize(images, path, wide=True, options=IMAGE_COMPRESSION)


def quadrant_mean_colours(images: DataFrame) -> DataFrame:
    """Return the mean colour of each quadrant of each stored image, indexed from the top left."""
    tile_rows = images.select(
        "beat_id", posexplode("preview").alias("tile_row", "half")
    )
    quadrants = tile_rows.select(
        "beat_id", "tile_row", posexplode("half").alias("tile_col", "colour")
    )
    means = {
        f"mean_{name}": col("colour")[index]
        for index, name in enumerate(("red", "green", "blue"))
    }
    return quadrants.withColumns(means).drop("colour")


def channel_statistics(beats: DataFrame) -> DataFrame:
    """Compute ``CHANNEL_STATISTICS`` for each channel of each beat's image tensor."""
    return_type = ", ".join(f"{name} array<double>" for name in CHANNEL_STATISTICS)
    image_stats = beats.select(
        "beat_id",
        map_images("signal", _compute_image_stats, return_type).alias("channels"),
    )
    channels = posexplode(arrays_zip(*CHANNEL_STATISTICS)).alias(
        "channel", "statistics"
    )
    return (
        image_stats.select("beat_id", "channels.*")
        .select("beat_id", channels)
        .select("beat_id", "channel", "statistics.*")
    )


def _encode_images(images: np.ndarray) -> dict[str, np.ndarray]:
    tile_size = IMAGE_SIZE // 2
    column_sums = images.reshape(-1, CHANNELS, 2, tile_size, IMAGE_SIZE).sum(
        axis=3, dtype=np.uint16
    )
    preview = (
        column_sums.reshape(-1, CHANNELS, 2, 2, tile_size).sum(axis=4) / tile_size**2
    )
    return {
        "data": np.stack(list(images.swapaxes(0, 1)), axis=3),
        "preview": preview.transpose(0, 2, 3, 1),
    }


def _compute_image_stats(images: np.ndarray) -> dict[str, np.ndarray]:
    return {
        "min_value": images.min(axis=(2, 3)),
        "max_value": images.max(axis=(2, 3)),
        "mean_value": images.sum(axis=2, dtype=np.uint16).sum(axis=2) / IMAGE_SIZE**2,
        "bottom_row_mean": images[:, :, -1].mean(axis=2),
        "left_column_mean": images[:, :, :, 0].mean(axis=2),
    }

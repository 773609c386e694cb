"""Tests that compare spectrogram images pixel by pixel with the reference implementation."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from signalframe.functions.imaging import image_tensor
from signalframe.plans import spectra
from signalframe.sources.tables import create_local_table
from tests import brute_force
from tests.helpers import make_tone


@pytest.fixture(scope="module")
def images(awkward_data):
    return brute_force.load_beats(awkward_data).signal.map(brute_force.image).to_dict()


def test_stored_images_and_quadrant_means_match_reference(
    spark, awkward_data, images, tmp_path
):
    quadrants = spectra.spectrogram_image(spark, awkward_data, str(tmp_path)).collect()
    assert len(quadrants) == 4 * len(images)
    for beat_id, row, column, *channel_means in quadrants:
        tile = images[beat_id][
            :, 64 * row : 64 * row + 64, 64 * column : 64 * column + 64
        ]
        assert channel_means == tile.mean(axis=(1, 2)).tolist()
    stored_rows = pq.read_table(tmp_path / "images").to_pylist()
    assert len(stored_rows) == len(images)
    for row in stored_rows:
        pixels = np.frombuffer(row["data"], np.uint8).reshape(
            row["height"], row["width"], row["channels"]
        )
        assert (pixels.transpose(2, 0, 1) == images[row["beat_id"]]).all()


def test_channel_statistics_match_reference(spark, awkward_data, images):
    channels = spectra.image_tensor(spark, awkward_data).collect()
    assert len(channels) == 3 * len(images)
    for beat_id, channel, *statistics in channels:
        plane = images[beat_id][channel]
        assert statistics == [
            plane.min(),
            plane.max(),
            plane.mean(),
            plane[127].mean(),
            plane[:, 0].mean(),
        ]


def test_image_tensor_column_matches_reference(spark):
    signal = make_tone(2, np.random.default_rng(0))
    beats_df = create_local_table(spark, [(signal,)], "signal array<float>")
    assert (
        beats_df.select(image_tensor("signal")).first()[0]
        == brute_force.image(signal).tolist()
    )


def test_stored_images_compress_to_under_a_fifth_of_raw_size(
    spark, awkward_data, images, tmp_path
):
    spectra.spectrogram_image(spark, awkward_data, str(tmp_path))
    stored_bytes = sum(
        path.stat().st_size for path in tmp_path.glob("images/*.parquet")
    )
    assert 0 < stored_bytes < sum(image.size for image in images.values()) / 5

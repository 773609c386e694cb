"""Tests for spectrograms against closed-form results, and for UDFs over signals."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from signalframe.functions.matrices import map_matrix, make_signal_udf
from signalframe.functions.spectral import (
    FrameConfig,
    decibel_spectrogram,
    compute_normalized_spectrograms,
    compute_power_spectrograms,
)
from signalframe.operators.spectra import (
    explode_power_spectrogram,
    select_view,
    explode_trace_spectrogram,
)
from signalframe.plans.spectra import map_signals
from signalframe.sources.tables import create_local_table
from tests.helpers import sorted_rows

TONE = np.sin(2 * np.pi * 4 * np.arange(187) / 32)


def test_pure_tone_has_expected_spectrum_in_every_frame():
    expected = np.zeros(17)
    expected[2:7] = 0.0006723572, 0.0262639527, 0.0741273802, 0.0262639527, 0.0006723572
    (power,) = compute_power_spectrograms(TONE[None] + 3)
    assert power == pytest.approx(np.tile(expected[:, None], 6), abs=1e-9)


@pytest.mark.parametrize(
    "framing", [FrameConfig(), FrameConfig(33, 0, 250), FrameConfig(64, 32, 1)]
)
def test_power_spectral_density_integrates_to_windowed_energy(framing):
    signal = np.random.default_rng(0).standard_normal(framing.length)
    phase = 2 * np.pi * np.arange(framing.length) / framing.length
    window = 0.42 - 0.5 * np.cos(phase) + 0.08 * np.cos(2 * phase)
    energy = np.sum(((signal - signal.mean()) * window) ** 2) / np.sum(window**2)
    bin_width = framing.sample_rate / framing.length
    assert compute_power_spectrograms(
        signal[None], framing
    ).sum() * bin_width == pytest.approx(energy)


def test_constant_signal_has_zero_power_and_normalized_spectrograms():
    constant_signal = np.full((1, 187), 0.3, np.float32)
    assert (
        not compute_power_spectrograms(constant_signal).any()
        and not compute_normalized_spectrograms(constant_signal).any()
    )


def test_frame_config_rejects_overlap_equal_to_length():
    with pytest.raises(ValueError, match="overlap"):
        FrameConfig(length=4, overlap=4)


def test_partial_frames_are_dropped(spark):
    rows = [(length, TONE[:length].tolist()) for length in (0, 31, 32, 59, 60, 187)]
    traces_df = create_local_table(
        spark, [*rows, (-1, None)], "trace_id bigint, samples array<float>"
    )
    for exploded_df in (
        explode_trace_spectrogram(traces_df),
        explode_power_spectrogram(traces_df.withColumnRenamed("samples", "signal")),
    ):
        summary_df = exploded_df.groupBy("trace_id").agg(
            count("*") / 17, F.max("time_s"), F.max("freq_hz")
        )
        assert sorted_rows(summary_df) == [
            (32, 1, 0.128, 62.5),
            (59, 1, 0.128, 62.5),
            (60, 2, 0.352, 62.5),
            (187, 6, 1.248, 62.5),
        ]


def test_select_view_returns_expected_columns_and_validates_arguments(spark):
    beats_df = create_local_table(
        spark, [(1, TONE.tolist())], "label int, signal array<float>"
    )
    assert select_view(beats_df).columns == ["label", "signal"]
    assert select_view(beats_df, "transformed", decibel_spectrogram).columns == [
        "label",
        "transformed",
    ]
    with pytest.raises(ValueError, match="needs a transform"):
        select_view(beats_df, "both")
    with pytest.raises(ValueError, match="unknown view"):
        select_view(beats_df, "image")


def test_signal_udf_receives_only_finite_signals(spark, awkward_data):
    def compute_diff(signal):
        if not np.isfinite(signal).all():
            raise ValueError("got a broken signal")
        return np.diff(signal).tolist()

    udf_result = map_signals(spark, awkward_data, make_signal_udf(compute_diff))
    assert sorted_rows(udf_result) == sorted_rows(map_signals(spark, awkward_data))


def test_map_matrix_preserves_row_alignment_across_lengths_keys_and_nulls(spark):
    arrays = [
        [1.0, 2.0],
        None,
        [3.0],
        [],
        [4.0, None],
        [5.0, 6.0],
        [float("inf")],
        [7.0, 8.0],
    ] * 3
    df = create_local_table(
        spark, enumerate(arrays), "id int, values array<float>"
    ).coalesce(1)
    scaled_col = map_matrix(
        "values", np.multiply, "array<float>", by=[col("id") % 2 + 1], rows_per_call=7
    )
    cleaned_arrays = [
        x if x and None not in x and np.isfinite(x).all() else None for x in arrays
    ]
    assert sorted_rows(df.select("id", scaled_col)) == [
        (row_id, values and [value * (row_id % 2 + 1) for value in values])
        for row_id, values in enumerate(cleaned_arrays)
    ]

"""Tests that compare the signal and image networks with their reference implementations."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from signalframe.networks.architectures import NETWORKS
from signalframe.operators.scoring import with_network_outputs
from signalframe.plans.inputs import read_finite_beats
from tests import brute_force
from tests.helpers import make_tone

REFERENCE_NETWORKS = {
    "raw": brute_force.signal_network,
    "spec": brute_force.image_network,
}
parametrize_networks = pytest.mark.parametrize(
    "network", NETWORKS.values(), ids=list(NETWORKS)
)


def make_random_tensors(models, network, rng):
    """Return random tensors shaped like the saved model's, with biases and normalization scales of both signs."""

    def sample_tensor(name, shape):
        if name.endswith(".var"):
            return rng.uniform(0.5, 2, shape)
        return rng.normal(size=shape) / np.sqrt(np.prod(shape[1:]))

    return {
        name: sample_tensor(name, t.shape).astype(np.float32)
        for name, t in models["ptbdb", network.view].items()
    }


def resize_signal_network(tensors, n_convolutions, n_layers, inner_width):
    """Resize a signal network by dropping or repeating layers and truncating the feed-forward width."""
    source_layers = {
        f"conv{n}": f"conv{min(n, 6)}" for n in range(1, n_convolutions + 1)
    }
    source_layers |= {f"enc{n + 1}": f"enc{n % 8 + 1}" for n in range(n_layers)} | {
        "head": "head"
    }
    slices = {
        "ff1.w": np.s_[:inner_width],
        "ff1.b": np.s_[:inner_width],
        "ff2.w": np.s_[:, :inner_width],
    }
    params = [(*name.split(".", 1), values) for name, values in tensors.items()]
    return {
        f"{layer}.{param_name}": values[slices.get(param_name, ...)]
        for layer, source_layer in source_layers.items()
        for param_layer, param_name, values in params
        if param_layer == source_layer
    }


@pytest.fixture(scope="module")
def models(awkward_data):
    return brute_force.load_models(f"{awkward_data}/model_tensors.parquet")


@pytest.fixture(scope="module")
def beats(awkward_data, models):
    """Return beats from datasets that have models, with reference logits and hidden features for each view."""
    scorable_beats = brute_force.load_beats(awkward_data).query("dataset != 'other'")
    outputs = {
        view: [
            forward(models[beat.dataset, view], beat.signal)
            for beat in scorable_beats.itertuples()
        ]
        for view, forward in REFERENCE_NETWORKS.items()
    }
    return scorable_beats.assign(**outputs)


@parametrize_networks
def test_outputs_match_reference_and_are_batch_invariant(models, network):
    rng = np.random.default_rng(0)
    tensors = make_random_tensors(models, network, rng)
    signals = np.array([make_tone(n % 5, rng) for n in range(19)])
    batch_outputs = network.infer(tensors, signals)
    single_outputs = network.infer(tensors, signals[17:18])
    for i, expected in enumerate(
        REFERENCE_NETWORKS[network.view](tensors, signals[17])
    ):
        assert (batch_outputs[i][17] == single_outputs[i][0]).all()
        assert single_outputs[i][0] == pytest.approx(
            expected, abs=1e-5 * np.abs(expected).max()
        )


@parametrize_networks
@pytest.mark.parametrize("size", [1e15, 1e20, 1e30, 3e38])
def test_float32_overflow_falls_back_to_float64(models, network, size):
    tensors = {
        name: values.astype(np.float32)
        for name, values in models["mitbih", network.view].items()
    }
    signals = np.array(
        [make_tone(label, np.random.default_rng(0)) for label in range(3)]
    )
    signals[1, 50] = size
    expected, _ = REFERENCE_NETWORKS[network.view](
        models["mitbih", network.view], signals[1]
    )
    assert network.infer(tensors, signals)[0][1] == pytest.approx(
        expected, rel=1e-3, abs=1e-3
    )


def test_wrong_shape_or_missing_tensor_is_rejected(spark, tiny_data, models):
    beats_df = read_finite_beats(spark, tiny_data)
    network = NETWORKS["spec"]
    tensors = make_random_tensors(models, network, np.random.default_rng(0))
    with pytest.raises(ValueError, match="ptbdb/spec/conv2.b has shape"):
        with_network_outputs(
            beats_df, {("ptbdb", "spec"): tensors | {"conv2.b": np.zeros(3)}}, [network]
        )
    del tensors["bn4.var"]
    with pytest.raises(ValueError, match="lacks tensor bn4.var"):
        with_network_outputs(beats_df, {("ptbdb", "spec"): tensors}, [network])

"""Tensor shapes and forward passes for the signal and image networks."""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np

from signalframe.functions.imaging import CHANNELS, image_tensors
from signalframe.networks import layers
from signalframe.networks.layers import Tensors

EMBEDDING_DIM = 128
ATTENTION_HEADS = 8
# Sequence length with six convolution layers. Fusion models expect hidden features with this many tokens.
DEFAULT_N_TOKENS = 10
# Additional convolution layers would downsample a beat to zero length.
MAX_CONVOLUTIONS = 7

IMAGE_CHANNELS = (CHANNELS, 8, 16, 32, 64)
IMAGE_HIDDEN_SIZE = 64 * 6 * 6

Shapes = dict[str, tuple[int, ...]]


@dataclass(frozen=True)
class Network:
    """A network architecture for a single input view.

    ``shapes`` returns the tensor shapes required of a saved model, inferring variable sizes from its tensors.
    ``forward`` maps tensors and a batch of inputs to logits and hidden features.
    """

    view: str
    hidden_size: int
    shapes: Callable[[Tensors], Shapes]
    to_inputs: Callable[[np.ndarray], np.ndarray]
    forward: Callable[[Tensors, np.ndarray], tuple[np.ndarray, np.ndarray]]
    records_per_pass: int

    def infer(
        self, tensors: Tensors, signals: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute logits and hidden features in mini-batches small enough to fit in the CPU cache.

        Records that overflow float32 are recomputed in float64.
        """
        inputs = self.to_inputs(signals)
        batch_size = self.records_per_pass
        with np.errstate(over="ignore", invalid="ignore"):
            outputs = [
                self.forward(tensors, inputs[i : i + batch_size])
                for i in range(0, len(inputs), batch_size)
            ]
        logits, hidden = map(np.concatenate, zip(*outputs))
        for row in np.flatnonzero(
            ~np.isfinite(logits).all(axis=1) | ~np.isfinite(hidden).all(axis=1)
        ):
            logits[[row]], hidden[[row]] = self.forward(
                tensors, inputs[[row]].astype(np.float64)
            )
        return logits, hidden


def layer_shapes(name: str, *weight_shape: int) -> Shapes:
    """Return a layer's weight and bias shapes, with one bias value per output."""
    return {f"{name}.w": weight_shape, f"{name}.b": weight_shape[:1]}


def build_signal_network(heads: int = ATTENTION_HEADS) -> Network:
    """Build the CNN-transformer network. Layer counts and feed-forward widths are inferred from its tensors."""
    if heads < 1 or EMBEDDING_DIM % heads:
        raise ValueError(
            f"the number of heads must divide {EMBEDDING_DIM}, got {heads}"
        )
    forward = partial(_signal_forward, heads)
    hidden_size = DEFAULT_N_TOKENS * EMBEDDING_DIM
    return Network(
        "raw", hidden_size, _signal_shapes, np.asarray, forward, records_per_pass=16
    )


def _count_layers(tensors: Tensors, prefix: str) -> int:
    return len(
        {
            match[1]
            for name in tensors
            if (match := re.match(rf"{prefix}([0-9]+)\.", name))
        }
    )


def _n_outputs(tensors: Tensors, layer: str) -> int:
    return np.size(tensors.get(f"{layer}.b", ()))


def _signal_shapes(tensors: Tensors) -> Shapes:
    shapes = layer_shapes("conv1", EMBEDDING_DIM, 1, 3)
    for i in range(2, np.clip(_count_layers(tensors, "conv"), 2, MAX_CONVOLUTIONS) + 1):
        shapes |= layer_shapes(f"conv{i}", EMBEDDING_DIM, EMBEDDING_DIM, 3)
    for i in range(1, max(_count_layers(tensors, "enc"), 1) + 1):
        ff_dim = _n_outputs(tensors, f"enc{i}.ff1")
        shapes |= layer_shapes(f"enc{i}.qkv", 3 * EMBEDDING_DIM, EMBEDDING_DIM)
        shapes |= layer_shapes(f"enc{i}.out", EMBEDDING_DIM, EMBEDDING_DIM)
        shapes |= layer_shapes(f"enc{i}.norm1", EMBEDDING_DIM)
        shapes |= layer_shapes(f"enc{i}.ff1", ff_dim, EMBEDDING_DIM)
        shapes |= layer_shapes(f"enc{i}.ff2", EMBEDDING_DIM, ff_dim)
        shapes |= layer_shapes(f"enc{i}.norm2", EMBEDDING_DIM)
    shapes |= layer_shapes("head.norm1", EMBEDDING_DIM) | layer_shapes(
        "head.fc1", EMBEDDING_DIM, EMBEDDING_DIM
    )
    shapes |= layer_shapes("head.norm2", EMBEDDING_DIM)
    return shapes | layer_shapes(
        "head.fc2", _n_outputs(tensors, "head.fc2"), EMBEDDING_DIM
    )


def _signal_forward(
    heads: int, tensors: Tensors, signals: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Embed signals with convolutions, prepend a zero CLS token, run the encoder and classify that token."""
    convolve, linear, norm = (
        partial(layer, tensors)
        for layer in (layers.signal_convolution, layers.linear, layers.layer_norm)
    )
    x = layers.leaky_relu(convolve("conv1", signals[:, None, None]))
    x = layers.leaky_relu(
        convolve("conv2", np.pad(x, ((0, 0), (0, 0), (0, 0), (1, 1))))
    )
    for i in range(3, _count_layers(tensors, "conv") + 1):
        # Bias and leaky ReLU are monotonic, so pooling before them gives the same result for half the work.
        x = layers.leaky_relu(convolve(f"conv{i}", x, pooled=True))

    tokens = np.tile(
        _positional_encoding(x.shape[3] + 1).astype(x.dtype), (len(x), 1, 1)
    )
    tokens[:, 1:] += x[:, 0].swapaxes(1, 2)
    for name in (f"enc{i}" for i in range(1, _count_layers(tensors, "enc") + 1)):
        attn_output = layers.attention(linear(f"{name}.qkv", tokens), heads)
        tokens = norm(f"{name}.norm1", tokens + linear(f"{name}.out", attn_output))
        ff_hidden = np.maximum(linear(f"{name}.ff1", tokens), 0)
        tokens = norm(f"{name}.norm2", tokens + linear(f"{name}.ff2", ff_hidden))

    x = linear("head.fc1", norm("head.norm1", tokens[:, :1]))
    return linear("head.fc2", norm("head.norm2", x))[:, 0], tokens.reshape(len(x), -1)


def _positional_encoding(n_tokens: int) -> np.ndarray:
    angles = np.arange(n_tokens)[:, None] / 10000 ** (
        np.arange(0, EMBEDDING_DIM, 2) / EMBEDDING_DIM
    )
    return np.stack([np.sin(angles), np.cos(angles)], axis=2).reshape(
        n_tokens, EMBEDDING_DIM
    )


def _image_shapes(tensors: Tensors) -> Shapes:
    shapes = {}
    for i, (in_channels, out_channels) in enumerate(
        zip(IMAGE_CHANNELS, IMAGE_CHANNELS[1:]), start=1
    ):
        shapes |= layer_shapes(f"conv{i}", out_channels, in_channels, 3, 3)
        shapes |= {
            f"bn{i}.{param}": (out_channels,) for param in ("w", "b", "mean", "var")
        }
    return shapes | layer_shapes("fc", _n_outputs(tensors, "fc"), IMAGE_HIDDEN_SIZE)


def _image_forward(
    tensors: Tensors, images: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Apply four blocks of convolution, ReLU, batch norm and 2x2 pooling, followed by a linear layer."""
    x = images.swapaxes(1, 2)
    for i in range(1, len(IMAGE_CHANNELS)):
        x = layers.image_block(tensors, f"conv{i}", f"bn{i}", x)
    hidden = x.swapaxes(1, 2).reshape(len(x), 1, -1)
    return layers.linear(tensors, "fc", hidden)[:, 0], hidden[:, 0]


SIGNAL_NETWORK = build_signal_network()
IMAGE_NETWORK = Network(
    "spec",
    IMAGE_HIDDEN_SIZE,
    _image_shapes,
    image_tensors,
    _image_forward,
    records_per_pass=2,
)
NETWORKS = {network.view: network for network in (SIGNAL_NETWORK, IMAGE_NETWORK)}

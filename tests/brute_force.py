"""Naive reference implementations of the numerical routines. They share no code with the library."""

import math

import numpy as np
import pyarrow.parquet as pq

COLORMAP_STOPS = [
    (68, 1, 84),
    (59, 82, 139),
    (33, 145, 140),
    (94, 201, 98),
    (253, 231, 37),
]
N_CLASSES = {"mitbih": 5, "ptbdb": 2}


def load_beats(data_dir):
    """Load beats whose samples are all finite into a pandas DataFrame indexed by ``beat_id``.

    Adds a ``signal`` column and a ``listed`` flag that is true when the label is valid for the dataset.
    """
    beats = pq.read_table(f"{data_dir}/beats.parquet").to_pandas().set_index("beat_id")
    with np.errstate(over="ignore"):
        signals = beats[[f"feat_c{index}" for index in range(187)]].to_numpy(np.float32)
    has_valid_label = [
        label in range(N_CLASSES.get(name, 0))
        for name, label in zip(beats.dataset, beats.label)
    ]
    beats = beats[["dataset", "split", "label"]].assign(
        signal=list(signals), listed=has_valid_label
    )
    return beats[np.isfinite(signals).all(axis=1)]


def load_models(path):
    """Load model tensors in double precision, keyed by (dataset, model)."""
    models = {}
    for row in pq.read_table(path).to_pandas().itertuples():
        tensors = models.setdefault((row.dataset, row.model), {})
        tensors[row.tensor] = row.weights.astype(float).reshape(row.shape)
    return models


def normalized_spectrogram(signal):
    n = np.arange(32)
    window = 0.42 - 0.5 * np.cos(2 * np.pi * n / 32) + 0.08 * np.cos(4 * np.pi * n / 32)
    power_db = np.empty((17, 6))
    for k, t in np.ndindex(17, 6):
        frame = signal[28 * t : 28 * t + 32].astype(float)
        amplitude = abs(
            np.sum((frame - frame.mean()) * window * np.exp(-2j * np.pi * k * n / 32))
        )
        power = (1 if k in (0, 16) else 2) * amplitude**2 / (125 * np.sum(window**2))
        power_db[k, t] = 10 * math.log10(power + 1e-10)
    db_range = power_db.max() - power_db.min()
    return (
        (power_db - power_db.min()) / db_range
        if db_range >= 1e-9
        else np.zeros((17, 6))
    )


def image(signal):
    """Render the spectrogram as a bilinearly interpolated RGB image, indexed by (channel, row, column)."""
    pixels = np.arange(128)
    upsampled_rows = np.array(
        [
            np.interp(5 * pixels / 127, range(6), row)
            for row in normalized_spectrogram(signal)
        ]
    )
    grid = np.array(
        [
            np.interp(16 * (127 - pixels) / 127, range(17), column)
            for column in upsampled_rows.T
        ]
    ).T
    return np.floor(
        [
            np.interp(grid, [0, 0.25, 0.5, 0.75, 1], channel) + 0.5
            for channel in zip(*COLORMAP_STOPS)
        ]
    )


def softmax(scores):
    exp_scores = np.exp(scores - np.max(scores, axis=-1, keepdims=True))
    return exp_scores / exp_scores.sum(axis=-1, keepdims=True)


def linear(tensors, name, x):
    return x @ tensors[f"{name}.w"].T + tensors[f"{name}.b"]


def signal_network(tensors, signal, n_convolutions=6, n_layers=8, n_heads=8):
    """Run the signal network on one signal and return its logits and hidden features."""

    def layer_norm(name, x):
        normalized = (x - x.mean(-1, keepdims=True)) / np.sqrt(
            x.var(-1, keepdims=True) + 1e-5
        )
        return normalized * tensors[f"{name}.w"] + tensors[f"{name}.b"]

    x = signal[None].astype(float)
    for layer in range(1, n_convolutions + 1):
        x = np.pad(x, ((0, 0), (1, 1))) if layer == 2 else x
        weight, bias = tensors[f"conv{layer}.w"], tensors[f"conv{layer}.b"]
        x = np.array(
            [
                np.tensordot(weight, x[:, start : start + 3]) + bias
                for start in range(x.shape[1] - 2)
            ]
        ).T
        x = np.where(x > 0, x, 0.01 * x)
        if layer > 2:
            x = np.array(
                [
                    x[:, start : start + 2].max(axis=1)
                    for start in range(0, x.shape[1] - 1, 2)
                ]
            ).T

    x = np.vstack([np.zeros(128), x.T])
    for position, i in np.ndindex(len(x), 64):
        x[position, 2 * i] += math.sin(position / 10000 ** (2 * i / 128))
        x[position, 2 * i + 1] += math.cos(position / 10000 ** (2 * i / 128))
    for name in (f"enc{layer}" for layer in range(1, n_layers + 1)):
        qkv = np.split(linear(tensors, f"{name}.qkv", x), 3, axis=1)
        query, key, value = (np.split(part, n_heads, axis=1) for part in qkv)
        heads = [
            softmax(q @ k.T / math.sqrt(128 / n_heads)) @ v
            for q, k, v in zip(query, key, value)
        ]
        x = layer_norm(
            f"{name}.norm1", x + linear(tensors, f"{name}.out", np.hstack(heads))
        )
        ff_hidden = np.maximum(linear(tensors, f"{name}.ff1", x), 0)
        x = layer_norm(f"{name}.norm2", x + linear(tensors, f"{name}.ff2", ff_hidden))
    head_hidden = linear(tensors, "head.fc1", layer_norm("head.norm1", x[0]))
    return linear(tensors, "head.fc2", layer_norm("head.norm2", head_hidden)), x.ravel()


def image_network(tensors, signal):
    """Run the image network on one signal's spectrogram image and return its logits and hidden features."""
    x = image(signal)
    for layer in range(1, 5):
        out_size = x.shape[1] - 2
        weight = tensors[f"conv{layer}.w"]
        shifted = {
            (r, c): x[:, r : r + out_size, c : c + out_size]
            for r, c in np.ndindex(3, 3)
        }
        x = sum(
            np.tensordot(weight[:, :, r, c], pixels, 1)
            for (r, c), pixels in shifted.items()
        )
        x = x + tensors[f"conv{layer}.b"][:, None, None]
        x = np.where(x > 0, x, 0.01 * x)
        mean, var, w, b = (
            tensors[f"bn{layer}.{param}"][:, None, None]
            for param in ("mean", "var", "w", "b")
        )
        x = (x - mean) / np.sqrt(var + 1e-5) * w + b
        pooled_size = out_size // 2
        x = (
            x[:, : 2 * pooled_size, : 2 * pooled_size]
            .reshape(-1, pooled_size, 2, pooled_size, 2)
            .max(axis=(2, 4))
        )
    return linear(tensors, "fc", x.ravel()), x.ravel()


def fusion_scores(tensors, mode, raw_hidden, spec_hidden):
    raw = linear(tensors, "raw", raw_hidden)
    spec = linear(tensors, "spec", spec_hidden)
    if mode == "concat":
        return linear(tensors, "out", np.concatenate([raw, spec]))
    if mode == "sum":
        return linear(tensors, "out", raw + spec)
    return linear(tensors, "out", tensors["alpha"] * spec + tensors["beta"] * raw)


def mcc(labels, predictions):
    """Compute the Matthews correlation coefficient from one-hot labels and predictions."""
    y_true, y_pred = (
        np.eye(5)[np.asarray(values, int)] for values in (labels, predictions)
    )
    y_true = y_true - y_true.mean(axis=0)
    y_pred = y_pred - y_pred.mean(axis=0)
    denominator = math.sqrt(np.sum(y_true**2) * np.sum(y_pred**2))
    return np.sum(y_true * y_pred) / denominator if denominator else 0.0


def weighted_f1(labels, predictions):
    """Compute support-weighted F1 by averaging the F1 of each record's true class."""
    y_true = np.asarray(labels)
    y_pred = np.asarray(predictions)
    class_masks = [np.array([y_true == label, y_pred == label]) for label in y_true]
    return np.mean([2 * masks.all(axis=0).sum() / masks.sum() for masks in class_masks])


def balanced_loss_and_gradient(scores, labels):
    """Return the macro-averaged cross-entropy and its gradient with respect to the scores."""
    weights = 1 / (np.bincount(labels)[labels] * len(set(labels)))
    max_scores = scores.max(axis=1)
    losses = (
        np.log(np.exp(scores - max_scores[:, None]).sum(axis=1))
        + max_scores
        - scores[np.arange(len(labels)), labels]
    )
    return weights @ losses, weights[:, None] * (
        softmax(scores) - np.eye(scores.shape[1])[labels]
    )

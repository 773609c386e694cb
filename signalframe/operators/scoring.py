"""Batch inference with saved models. Parameters are broadcast, so scoring needs no shuffle."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, broadcast, col, inline, lit, struct, zip_with

from signalframe.datasets import VIEWS
from signalframe.functions.arrays import total
from signalframe.functions.matrices import map_matrix
from signalframe.networks.architectures import NETWORKS, Network
from signalframe.sources.model_store import Models, Tensors, check_shapes
from signalframe.sources.tables import create_local_table

SIGNALS_PER_CALL = 64


class HiddenFeatureExtractor(NamedTuple):
    """An extra output column that ``compute(hidden, view)`` derives from hidden features inside the UDF."""

    name: str
    data_type: str
    compute: Callable[[np.ndarray, str], np.ndarray]


def with_network_outputs(
    beats: DataFrame,
    models: Models,
    networks: Iterable[Network] = NETWORKS.values(),
    extras: Sequence[HiddenFeatureExtractor] = (),
) -> DataFrame:
    """Score each ``signal`` with its dataset's networks, adding ``<view>_logits`` and ``<view>_<extra>``.

    Beats are dropped if their dataset is missing any of the networks. All tensor shapes are
    validated on the driver before scoring starts.
    """
    networks = list(networks)
    datasets = {
        dataset
        for dataset, _ in models
        if all((dataset, n.view) in models for n in networks)
    }
    tensors = {
        (d, n.view): _prepare_tensors(n, d, models[d, n.view])
        for d in datasets
        for n in networks
    }
    broadcast_tensors = beats.sparkSession.sparkContext.broadcast(tensors)

    def score_batch(signals: np.ndarray, dataset: str) -> dict[str, np.ndarray]:
        outputs = {}
        for network in networks:
            view = network.view
            outputs[f"{view}_logits"], hidden = network.infer(
                broadcast_tensors.value[dataset, view], signals
            )
            outputs.update(
                {
                    f"{view}_{extra.name}": extra.compute(hidden, view)
                    for extra in extras
                }
            )
        return outputs

    fields = [
        "logits array<float>",
        *(f"{extra.name} {extra.data_type}" for extra in extras),
    ]
    return_type = ", ".join(
        f"{network.view}_{field}" for network in networks for field in fields
    )
    outputs = map_matrix(
        "signal",
        score_batch,
        return_type,
        by=["dataset"],
        rows_per_call=SIGNALS_PER_CALL,
    )
    scored = beats.filter(col("dataset").isin(*sorted(datasets))).withColumn(
        "outputs", outputs
    )
    return scored.select(*beats.columns, "outputs.*")


def compute_view_outputs(beats: DataFrame, models: Models) -> DataFrame:
    """Run both networks and return one row per beat and view, with ``view_name``, ``logits`` and ``hidden``.

    ``n_values`` is the length of the hidden vector, ``energy`` its sum of squares and ``energy_moment``
    its index-weighted sum of squares. These allow validating a stored table without reading its vectors.
    """

    def square(hidden: np.ndarray) -> np.ndarray:
        return np.square(hidden, dtype=np.float64)

    extras = [
        HiddenFeatureExtractor("hidden", "array<float>", lambda x, view: x),
        HiddenFeatureExtractor(
            "n_values", "int", lambda x, view: np.full(len(x), x.shape[1])
        ),
        HiddenFeatureExtractor(
            "energy", "double", lambda x, view: square(x).sum(axis=1)
        ),
        HiddenFeatureExtractor(
            "energy_moment",
            "double",
            lambda x, view: np.vecdot(square(x), np.arange(x.shape[1])),
        ),
    ]

    def build_view_struct(view: str) -> Column:
        names = ["logits", *(extra.name for extra in extras)]
        return struct(
            lit(view).alias("view_name"), *(col(f"{view}_{n}").alias(n) for n in names)
        )

    scored = with_network_outputs(beats, models, extras=extras)
    return scored.select("beat_id", inline(array(*map(build_view_struct, VIEWS))))


def with_output_scores(
    df: DataFrame, features_column: str, models: Models
) -> DataFrame:
    """Replace a feature column with ``scores`` by applying the ``out`` layer for each row's dataset and model."""
    layer_rows = [
        (*key, tensors["out.w"].tolist(), tensors["out.b"])
        for key, tensors in models.items()
    ]
    schema = "dataset string, model string, weights array<array<double>>, biases array<float>"
    layers = broadcast(create_local_table(df.sparkSession, layer_rows, schema))

    def compute_class_score(weights: Column, bias: Column) -> Column:
        return (
            total(
                zip_with(
                    weights, features_column, lambda weight, feature: weight * feature
                )
            )
            + bias
        )

    joined = df.join(layers, ["dataset", "model"])
    scores = zip_with("weights", "biases", compute_class_score)
    return joined.select(*df.drop(features_column).columns, scores.alias("scores"))


def _prepare_tensors(network: Network, dataset: str, tensors: Tensors) -> Tensors:
    """Validate the tensors and convert matrices to column-major order for faster multiplication."""
    model_name = f"{dataset}/{network.view}"
    expected_shapes = network.shapes(tensors)
    check_shapes(model_name, tensors, expected_shapes)
    if unknown := sorted(tensors.keys() - expected_shapes.keys()):
        raise ValueError(
            f"model {model_name} has unknown tensors: {', '.join(unknown)}"
        )
    return {
        name: np.asfortranarray(t) if t.ndim == 2 else t for name, t in tensors.items()
    }

"""Training recipes that define feature extraction, fitting and scoring for each model type."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit

from signalframe.datasets import SIGNAL_LENGTH, VIEWS, validate_names
from signalframe.functions.outline import outline, outlines
from signalframe.functions.spectral import (
    compute_normalized_spectrograms,
    level_spectrogram,
)
from signalframe.networks.architectures import NETWORKS, Network
from signalframe.operators.fusion import (
    FUSION_MODES,
    LATE,
    FeatureFusion,
    with_late_fusion_scores,
    projection_shapes,
)
from signalframe.operators.scoring import with_network_outputs, with_output_scores
from signalframe.sources.model_store import ModelKey, Models, ModelStore
from signalframe.training.heads import (
    Head,
    build_fusion_head,
    build_late_fusion_head,
    build_linear_head,
)
from signalframe.training.newton import Objective, fit_heads
from signalframe.training.progress import FitResult

HEAD_EPOCHS = 10

# ``intermediate`` selects all three fusion modes, trained together from a single network inference pass.
TRAINABLE_MODELS = (
    "signal_classifier",
    "spectrogram_classifier",
    LATE,
    *FUSION_MODES,
    "intermediate",
)
MODEL_NAMES = (*VIEWS, *TRAINABLE_MODELS)


@dataclass(frozen=True)
class TrainingSet:
    """Materialized examples with a ``phase`` column, plus class weights and an optional epoch limit."""

    examples: DataFrame
    class_weights: dict[str, np.ndarray]
    epochs: int | None = None


class Recipe(ABC):
    """Base class for applying the models in ``names``, with one instance of each model per dataset.

    ``runs_networks`` marks recipes that run network inference, which is expensive.
    """

    names: tuple[str, ...]
    runs_networks = False

    @abstractmethod
    def score(self, beats: DataFrame, models: Models) -> DataFrame:
        """Return one row per beat and model, with ``model`` and per-class ``scores`` columns."""


class NetworkRecipe(Recipe):
    """Inference-only recipe for one of the two pretrained deep networks."""

    runs_networks = True

    def __init__(self, network: Network):
        self.names = (network.view,)
        self._network = network

    def score(self, beats: DataFrame, models: Models) -> DataFrame:
        view = self._network.view
        scored_df = with_network_outputs(beats, models, [self._network])
        return scored_df.withColumn("model", lit(view)).withColumnRenamed(
            f"{view}_logits", "scores"
        )


class HeadRecipe(Recipe):
    """Base class for recipes with a trainable :class:`Head`."""

    goal: Objective

    @abstractmethod
    def examples(self, beats: DataFrame) -> DataFrame:
        """Return one row per beat and model, with ``model`` and the ``features`` held fixed during training."""

    @abstractmethod
    def head(self, name: str, n_classes: int) -> Head:
        """Build an untrained head for the named model."""

    def fit(self, training_set: TrainingSet) -> dict[ModelKey, FitResult]:
        """Fit the models for every dataset that has class weights."""
        heads = {
            (dataset, name): self.head(name, len(weights))
            for dataset, weights in training_set.class_weights.items()
            for name in self.names
        }
        objective = replace(
            self.goal, max_epochs=training_set.epochs or self.goal.max_epochs
        )
        return fit_heads(
            training_set.examples, heads, training_set.class_weights, objective
        )


class ClassifierRecipe(HeadRecipe):
    """Softmax classifier over the ``n_features`` values that ``features`` extracts from the signal."""

    def __init__(
        self,
        name: str,
        features: Callable[[Column], Column],
        n_features: int,
        objective: Objective = Objective(1e-4, HEAD_EPOCHS),
    ):
        self.names, self.goal = (name,), objective
        self._features = features
        self._n_features = n_features

    def examples(self, beats: DataFrame) -> DataFrame:
        return beats.withColumns(
            {"model": lit(self.names[0]), "features": self._features(col("signal"))}
        )

    def head(self, name: str, n_classes: int) -> Head:
        return build_linear_head(n_classes, self._n_features)

    def score(self, beats: DataFrame, models: Models) -> DataFrame:
        return with_output_scores(self.examples(beats), "features", models)


class LateFusionRecipe(HeadRecipe):
    """Learns per-class weights for two views; ``add_logits`` adds both views' logit columns to the beats."""

    def __init__(
        self,
        add_logits: Callable[[DataFrame], DataFrame],
        objective: Objective = Objective(0.01, HEAD_EPOCHS),
        runs_networks: bool = False,
    ):
        self.names = (LATE,)
        self.goal = objective
        self.runs_networks = runs_networks
        self._add_logits = add_logits

    def examples(self, beats: DataFrame) -> DataFrame:
        features = concat("raw_logits", "spec_logits")
        return self._add_logits(beats).withColumns(
            {"model": lit(LATE), "features": features}
        )

    def head(self, name: str, n_classes: int) -> Head:
        return build_late_fusion_head(n_classes)

    def score(self, beats: DataFrame, models: Models) -> DataFrame:
        return with_late_fusion_scores(self._add_logits(beats), models).withColumn(
            "model", lit(LATE)
        )


class FeatureFusionRecipe(HeadRecipe):
    """Trains a head for each fusion mode on top of the frozen projections in ``models``.

    ``pair_views`` adds both projected views to the beats, like the ``pair_`` methods of :class:`FeatureFusion`.
    """

    def __init__(
        self,
        models: Models,
        pair_views: Callable[[FeatureFusion, DataFrame], DataFrame],
        objective: Objective = Objective(0.01, HEAD_EPOCHS),
        runs_networks: bool = False,
    ):
        self.names = tuple(sorted({mode for _, mode in models}))
        self.goal = objective
        self.runs_networks = runs_networks
        tensor_names = list(projection_shapes())
        self._projections = {
            key: {name: tensors[name] for name in tensor_names}
            for key, tensors in models.items()
        }
        self._pair = pair_views

    def examples(self, beats: DataFrame) -> DataFrame:
        return self._pair(FeatureFusion(self._projections), beats).withColumn(
            "features", concat(*VIEWS)
        )

    def head(self, name: str, n_classes: int) -> Head:
        return build_fusion_head(name, n_classes)

    def fit(self, training_set: TrainingSet) -> dict[ModelKey, FitResult]:
        results = super().fit(training_set)
        for key, result in results.items():
            result.tensors |= self._projections[key]
        return results

    def score(self, beats: DataFrame, models: Models) -> DataFrame:
        fusion = FeatureFusion(models)
        return fusion.with_scores(self._pair(fusion, beats))


def build_recipe(
    name: str, pretrained_store: ModelStore, datasets: Sequence[str]
) -> Recipe:
    """Build the recipe for one of ``MODEL_NAMES``, using signals as input.

    Fusion recipes load both networks for each dataset from ``pretrained_store`` and keep them frozen.
    Feature fusion modes also load their projections from it. Raises if a required model is missing.
    """
    validate_names("model", [name], MODEL_NAMES)
    dummy_signals = np.zeros((1, SIGNAL_LENGTH))
    if name == "signal_classifier":
        return ClassifierRecipe(name, outline, outlines(dummy_signals).size)
    if name == "spectrogram_classifier":
        return ClassifierRecipe(
            name, level_spectrogram, compute_normalized_spectrograms(dummy_signals).size
        )
    if name in NETWORKS:
        return NetworkRecipe(NETWORKS[name])

    networks = pretrained_store.load(VIEWS, datasets)
    if name == LATE:
        return LateFusionRecipe(
            lambda beats: with_network_outputs(beats, networks), runs_networks=True
        )
    modes = [name] if name in FUSION_MODES else FUSION_MODES
    models = pretrained_store.load(modes, datasets)
    return FeatureFusionRecipe(
        models,
        lambda fusion, beats: fusion.pair_signals(beats, networks),
        runs_networks=True,
    )

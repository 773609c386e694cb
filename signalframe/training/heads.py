"""The trainable part of the classifiers and fusion models.

Each of them scores a fixed feature vector linearly; they differ only in how their parameters make
up the matrix. So the tasks run one computation for all, and one pass over the data serves many.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from signalframe.datasets import validate_names
from signalframe.operators.fusion import FUSION_MODES, PROJECTED_SIZE
from signalframe.sources.model_store import Tensors


@dataclass(frozen=True)
class Head:
    """``matrix`` maps parameters to one row per class: a weight for each feature, then a bias.

    It must be linear in each single parameter. ``start`` holds the parameters before training.
    A head ``is_plain`` if each parameter is one entry of the matrix and all other entries are 0.
    """

    start: Tensors
    matrix: Callable[[Tensors], np.ndarray]
    is_plain: bool = True


def build_linear_head(n_classes: int, n_features: int) -> Head:
    """A plain linear layer, named ``out``."""
    start = {"out.w": np.zeros((n_classes, n_features)), "out.b": np.zeros(n_classes)}
    return Head(start, lambda t: np.column_stack([t["out.w"], t["out.b"]]))


def build_late_fusion_head(n_classes: int) -> Head:
    """One weight per view and class, without bias. The features are the raw, then the spec logits."""
    start = {"raw.w": np.zeros(n_classes), "spec.w": np.zeros(n_classes)}

    def matrix(t: Tensors) -> np.ndarray:
        return np.column_stack(
            [np.diag(t["raw.w"]), np.diag(t["spec.w"]), np.zeros(n_classes)]
        )

    return Head(start, matrix)


def build_fusion_head(mode: str, n_classes: int) -> Head:
    """The output layer of a fusion mode. The features are the raw, then the spec projection."""
    validate_names("fusion mode", [mode], FUSION_MODES)
    if mode == "concat":
        return build_linear_head(n_classes, 2 * PROJECTED_SIZE)

    def matrix(t: Tensors) -> np.ndarray:
        return np.column_stack(
            [t.get("beta", 1) * t["out.w"], t.get("alpha", 1) * t["out.w"], t["out.b"]]
        )

    scalars = {"alpha": np.ones(1), "beta": np.ones(1)} if mode == "attention" else {}
    return Head(
        build_linear_head(n_classes, PROJECTED_SIZE).start | scalars,
        matrix,
        is_plain=False,
    )

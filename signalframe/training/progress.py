"""Loss computation, per-epoch training results and checkpoint selection."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from signalframe.operators import metrics
from signalframe.sources.model_store import ModelKey, Tensors
from signalframe.sources.tables import create_local_table

PHASES = ("train", "valid")


def evaluate_batch(
    scores: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a batch's class probabilities and a vector of evaluation statistics.

    The vector holds the weighted cross-entropy sum, the weight sum and the flattened confusion matrix,
    so it can be summed across batches.
    """
    shifted_scores = scores - scores.max(axis=1, keepdims=True)
    log_probabilities = shifted_scores - np.log(
        np.exp(shifted_scores).sum(axis=1, keepdims=True)
    )
    losses = -log_probabilities[np.arange(len(labels)), labels]
    n_classes = scores.shape[1]
    confusion = np.bincount(
        labels * n_classes + scores.argmax(axis=1), minlength=n_classes**2
    )
    return np.exp(log_probabilities), np.concatenate(
        [[weights @ losses, weights.sum()], confusion]
    )


def compute_score_gradient(
    probabilities: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Compute the gradient of the weighted loss sum with respect to the scores."""
    return (probabilities - np.eye(probabilities.shape[1])[labels]) * weights[:, None]


@dataclass(frozen=True)
class PhaseResult:
    """A model's loss and confusion matrix on the training or validation set."""

    loss: float
    weight_sum: float
    confusion: np.ndarray

    @classmethod
    def from_tally(cls, stats: np.ndarray) -> PhaseResult:
        """Build a result from the summed statistics vectors returned by :func:`evaluate_batch`."""
        (loss_sum, weight_sum), counts = stats[:2], stats[2:].astype(np.int64)
        return cls(
            loss_sum / weight_sum,
            weight_sum,
            counts.reshape(math.isqrt(len(counts)), -1),
        )

    @property
    def n_records(self) -> int:
        """Number of records evaluated."""
        return int(self.confusion.sum())

    @property
    def accuracy(self) -> float:
        """Fraction of predictions that are correct."""
        return np.trace(self.confusion) / self.n_records


@dataclass
class FitResult:
    """A model's training history and the tensors of its selected checkpoint."""

    epochs: list[dict[str, PhaseResult]] = field(default_factory=list)
    kept_epoch: int = 0
    tensors: Tensors = field(default_factory=dict)

    def add_epoch(self, tensors: Tensors, results: dict[str, PhaseResult]) -> None:
        """Record an epoch and update the selected checkpoint.

        Selects the earliest epoch with the best validation accuracy, or the latest if there is no validation set.
        """
        best_result = (
            self.epochs[self.kept_epoch - 1].get("valid") if self.epochs else None
        )
        self.epochs.append(results)
        if best_result is None or results["valid"].accuracy > best_result.accuracy:
            self.kept_epoch, self.tensors = len(self.epochs), tensors


def history(spark: SparkSession, fits: Mapping[ModelKey, FitResult]) -> DataFrame:
    """Return loss and metrics per dataset, model, epoch and phase; ``kept`` marks the saved epoch."""
    confusion_rows = [
        (
            dataset,
            model,
            epoch,
            phase,
            epoch == fit.kept_epoch,
            result.loss,
            label,
            prediction,
            count,
        )
        for (dataset, model), fit in fits.items()
        for epoch, results in enumerate(fit.epochs, start=1)
        for phase, result in results.items()
        for (label, prediction), count in np.ndenumerate(result.confusion)
        if count
    ]
    schema = (
        "dataset string, model string, epoch int, phase string, kept boolean, loss double, "
        "label int, prediction int, n_records bigint"
    )
    group_cols = ["dataset", "model", "epoch", "phase", "kept", "loss"]
    return metrics.summarize_metrics(
        create_local_table(spark, confusion_rows, schema).coalesce(1), group_cols
    )

"""Fit heads with Newton's method, using one Spark pass over the examples per step.

Data passes dominate the cost at scale, and Newton's method needs about ten where gradient methods need
hundreds. Each pass aggregates the loss, gradient and curvature for all heads at once. It also evaluates
the loss at smaller step sizes for the line search, in case the full step overshoots.

An example with extreme feature values would cause the other examples' contributions to be lost to rounding.
Such examples are rescaled to a magnitude bound, which preserves their side of the decision boundary. A fit
converges only if its objective on the unscaled examples also meets the tolerance; otherwise the bound is
raised and optimization continues.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type

from signalframe.functions.matrices import iter_row_groups
from signalframe.sources.model_store import ModelKey
from signalframe.training.heads import Head
from signalframe.training.progress import (
    PHASES,
    FitResult,
    PhaseResult,
    evaluate_batch,
    compute_score_gradient,
)
from signalframe.training.sums import Term, sum_terms
from signalframe.training.vectors import unflatten_tensors, flatten_tensors

# Fractions of the current step at which each pass evaluates the loss.
STEP_FRACTIONS = np.array([1, 0.5, 0.2, 0.05, 0.01, 0.001])
# The line search stops if even this fraction of a Newton step does not decrease the objective.
MIN_STEP_SIZE = 1e-15
FIRST_BOUND, BOUND_GROWTH = 1e5, 100

BLOCK_KEY = ("dataset", "model", "phase")
PACKED_SCHEMA = "dataset string, model string, phase string, label int, features binary"


class ConvergenceError(RuntimeError):
    """Raised when a fit stops before reaching its tolerance."""


@dataclass(frozen=True)
class Objective:
    """Weighted mean cross-entropy plus ``penalty / 2`` times the squared L2 distance from the initial parameters.

    Fitting stops once the objective is within a relative ``tolerance`` of its minimum; for a convex head,
    the gradient guarantees this bound. It also stops after ``max_epochs`` steps, which is an error if
    ``must_converge`` is set and the fit has not converged.
    """

    penalty: float
    max_epochs: int
    tolerance: float = 1e-3
    must_converge: bool = False


class LineSearchTrial(NamedTuple):
    """Inputs to one pass: a weight matrix for each of the ``STEP_FRACTIONS``, and the feature magnitude bound."""

    matrices: np.ndarray
    bound: float


class HeadFit(FitResult):
    """Optimizer state for one head. ``objective`` is the objective value after the latest epoch."""

    def __init__(self, head: Head, config: Objective):
        super().__init__()
        self.objective = np.inf
        self.converged = False
        self._head, self._goal = head, config
        self._shapes = {name: values.shape for name, values in head.start.items()}
        self._start = self._point = flatten_tensors(head.start)
        self._restart(FIRST_BOUND)

    @property
    def stalled(self) -> bool:
        """Whether the line search failed to decrease the objective before reaching the minimum."""
        return self._step < MIN_STEP_SIZE

    @property
    def finished(self) -> bool:
        """Whether the fit has converged, stalled or reached the epoch limit."""
        return (
            self.converged or self.stalled or len(self.epochs) >= self._goal.max_epochs
        )

    def trial(self) -> LineSearchTrial:
        """Return the line search candidates to evaluate in the next pass."""
        return LineSearchTrial(
            np.array([self._matrix(point) for point in self._trial_points()]),
            self._bound,
        )

    def advance(self, sums: Mapping[str, np.ndarray]) -> None:
        """Process the sums from one pass: accept the step and compute the next direction, or backtrack."""
        points = self._trial_points()
        penalty = self._goal.penalty
        results = {
            phase: PhaseResult.from_tally(sums[phase])
            for phase in PHASES
            if phase in sums
        }
        weight_sum = results["train"].weight_sum
        penalties = penalty / 2 * np.square(points - self._start).sum(axis=1)
        objectives = sums["losses"] / weight_sum + penalties
        if not objectives[0] <= self._bounded_objective:
            improving_indices = np.flatnonzero(objectives < self._bounded_objective)
            self._step *= STEP_FRACTIONS[
                min(improving_indices, key=objectives.item, default=-1)
            ]
            return

        jacobian = self._jacobian(points[0])
        gradient = jacobian(sums["gradient"].ravel()) / weight_sum + penalty * (
            points[0] - self._start
        )
        has_taken_step = np.isfinite(self._bounded_objective)
        self._bounded_objective, self._point, self._step = objectives[0], points[0], 1.0
        if has_taken_step:
            self.objective = results["train"].loss + penalties[0]
            self.add_epoch(unflatten_tensors(self._point, self._shapes), results)
            threshold = (1 + self._goal.tolerance) * (
                objectives[0] - gradient @ gradient / (2 * penalty)
            )
            self.converged = max(objectives[0], self.objective) <= threshold
            if objectives[0] <= threshold < self.objective:
                self._restart(self._bound * BOUND_GROWTH)
                return
        if not self.finished:
            hessian = (
                jacobian(
                    jacobian(
                        _build_hessian(sums["curvature"], *sums["gradient"].shape)
                    ).T
                )
                / weight_sum
            )
            # Add relative damping, since the penalty alone can be lost to rounding when features are large.
            hessian += np.diag(penalty + 1e-12 * np.diag(hessian))
            self._direction = -np.linalg.solve(hessian, gradient)

    def _restart(self, bound: float) -> None:
        self._bound, self._bounded_objective = bound, np.inf
        self._direction, self._step = np.zeros_like(self._start), 1.0

    def _trial_points(self) -> np.ndarray:
        return self._point + self._step * STEP_FRACTIONS[:, None] * self._direction

    def _matrix(self, point: np.ndarray) -> np.ndarray:
        return self._head.matrix(unflatten_tensors(point, self._shapes))

    def _jacobian(self, point: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
        """Return a function that maps derivatives w.r.t. the matrix to derivatives w.r.t. the parameters."""
        if self._head.is_plain:
            param_indices = np.argsort(
                self._matrix(np.arange(1.0, len(point) + 1)).ravel()
            )[-len(point) :]
            return lambda derivatives: derivatives[param_indices]
        # Finite differences with unit steps are exact because the matrix is linear in each parameter.
        base_matrix = self._matrix(point)
        return np.array(
            [
                (self._matrix(point + unit) - base_matrix).ravel()
                for unit in np.eye(len(point))
            ]
        ).dot


def fit_heads(
    examples: DataFrame,
    heads: Mapping[ModelKey, Head],
    class_weights: Mapping[str, np.ndarray],
    config: Objective,
) -> dict[ModelKey, HeadFit]:
    """Fit one head per (dataset, model) on rows with ``phase``, ``label`` and finite ``features``.

    Rows in phase ``valid`` are used only for evaluation. ``class_weights`` maps each dataset to its
    weights, indexed by label. Raises ``ConvergenceError`` if a fit stalls, or if it reaches the epoch
    limit without converging and ``config.must_converge`` is set.
    """
    fits = {key: HeadFit(head, config) for key, head in heads.items()}
    input_df = examples.select(*BLOCK_KEY, examples["label"].cast("int"), "features")
    value_type = np.dtype(
        to_arrow_type(
            input_df.schema["features"].dataType.elementType
        ).to_pandas_dtype()
    )
    packed_df = input_df.mapInArrow(_pack_features, PACKED_SCHEMA).persist()
    try:
        n_partitions = packed_df.rdd.getNumPartitions()
        while trials := {
            key: fit.trial() for key, fit in fits.items() if not fit.finished
        }:
            sums = sum_terms(
                packed_df,
                partial(_compute_objective_terms, trials, class_weights, value_type),
                n_partitions,
            )
            for key in trials:
                fits[key].advance(
                    {
                        term[-1]: total
                        for term, total in sums.items()
                        if term[:-1] == key
                    }
                )
    finally:
        packed_df.unpersist()
    for key, fit in fits.items():
        if fit.stalled or (config.must_converge and not fit.converged):
            raise ConvergenceError(
                f"the fit of {'/'.join(key)} did not converge in {len(fit.epochs)} steps"
            )
    return fits


def _pack_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize each example's features to bytes once, to avoid per-element conversion on every pass.

    The output keeps one row per example. Spark sizes Arrow batches by row count, so packing whole
    matrices into rows would load an entire partition into memory at once.
    """
    for batch in batches:
        values = batch["features"].flatten().to_numpy()
        offsets = batch["features"].offsets.to_numpy()
        buffers = [
            None,
            pa.py_buffer((offsets - offsets[0]) * values.itemsize),
            pa.py_buffer(values),
        ]
        packed = pa.Array.from_buffers(pa.binary(), len(batch), buffers)
        yield pa.record_batch([*batch.columns[:-1], packed], names=batch.schema.names)


def _unpack_features(packed: pa.BinaryArray, value_type: np.dtype) -> np.ndarray:
    n_values = packed.total_values_length // value_type.itemsize
    return np.frombuffer(packed.buffers()[2], value_type, n_values).reshape(
        len(packed), -1
    )


def _compute_objective_terms(
    trials: Mapping[ModelKey, LineSearchTrial],
    class_weights: Mapping[str, np.ndarray],
    value_type: np.dtype,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Term]:
    blocks = (
        (batch, *group)
        for batch in batches
        for group in iter_row_groups(*batch.select(BLOCK_KEY).columns)
    )
    for batch, (dataset, model, phase), row_indices in blocks:
        if (dataset, model) not in trials:
            continue
        labels = batch["label"].to_numpy()[row_indices]
        features = _unpack_features(batch["features"].take(row_indices), value_type)
        features = np.column_stack([features, np.ones(len(labels))])
        weights = class_weights[dataset][labels]
        matrices, bound = trials[dataset, model]
        scores = features @ matrices.swapaxes(1, 2)
        yield (dataset, model, phase), evaluate_batch(scores[0], labels, weights)[1]
        if phase == "train":
            scales = bound / np.abs(features).max(axis=1, keepdims=True).clip(min=bound)
            (probabilities, *_), stats = zip(
                *(evaluate_batch(logits * scales, labels, weights) for logits in scores)
            )
            features *= scales
            yield (dataset, model, "losses"), np.array(stats)[:, 0]
            yield (dataset, model, "gradient"), compute_score_gradient(
                probabilities, labels, weights
            ).T @ features
            yield (dataset, model, "curvature"), _compute_curvature(
                features, probabilities, weights
            )


def _compute_curvature(
    features: np.ndarray, probabilities: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Compute the upper triangle of the sum of ``weight * p[a] * p[b] * x x'`` for each class pair (a, b)."""
    upper_indices = np.triu_indices(features.shape[1])
    blocks = []
    for probs_a, probs_b in itertools.combinations(probabilities.T, 2):
        scaled_features = features * np.sqrt(weights * probs_a * probs_b)[:, None]
        blocks.append((scaled_features.T @ scaled_features)[upper_indices])
    return np.array(blocks)


def _build_hessian(
    curvature: np.ndarray, n_classes: int, n_features: int
) -> np.ndarray:
    """Build the Hessian of the summed loss with respect to the flattened weight matrix."""
    hessian = np.zeros((n_classes, n_features, n_classes, n_features))
    upper_indices = np.triu_indices(n_features)
    block = np.empty((n_features, n_features))
    for (class_a, class_b), values in zip(
        itertools.combinations(range(n_classes), 2), curvature
    ):
        block[upper_indices] = block.T[upper_indices] = values
        hessian[class_a, :, class_a] += block
        hessian[class_b, :, class_b] += block
        hessian[class_a, :, class_b] = hessian[class_b, :, class_a] = -block
    return hessian.reshape(n_classes * n_features, -1)

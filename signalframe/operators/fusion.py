"""Combine the two views of a beat by late fusion (logits) or intermediate fusion (hidden features)."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    broadcast,
    coalesce,
    col,
    concat,
    exp,
    first,
    get,
    substring_index,
    when,
    zip_with,
)

from signalframe.datasets import VIEWS, validate_names
from signalframe.functions.matrices import map_matrix
from signalframe.networks.architectures import NETWORKS, Shapes, layer_shapes
from signalframe.operators.scores import explode_class_scores
from signalframe.operators.scoring import (
    HiddenFeatureExtractor,
    with_network_outputs,
    with_output_scores,
)
from signalframe.runtime import spread
from signalframe.sources.model_store import Models, ModelStore, check_shapes
from signalframe.sources.tables import create_local_table

LATE = "late"
FUSION_MODES = ("concat", "sum", "attention")
ATTENTION_SCALARS = ("alpha", "beta")
PROJECTED_SIZE = 64
PROJECTIONS_TYPE = "array<array<double>>"


def with_late_fusion_scores(pairs: DataFrame, models: Models) -> DataFrame:
    """Add ``scores``, the per-class sum of both views' logits weighted by the dataset's late fusion model.

    The scores are null unless the dataset has that model and both views have a logit for every class.
    """
    weight_rows = [
        (dataset, t["raw.w"], t["spec.w"])
        for (dataset, name), t in models.items()
        if name == LATE
    ]
    schema = "dataset string, raw_weights array<float>, spec_weights array<float>"
    weight_lookup = broadcast(
        create_local_table(pairs.sparkSession, weight_rows, schema)
    )

    def weighted_logits(view: str) -> Column:
        logits = col(f"{view}_logits")
        weights = col(f"{view}_weights").cast("array<double>")
        products = zip_with(weights, logits, lambda weight, logit: weight * logit)
        return when(array_size(logits) == array_size(weights), products)

    scores = zip_with(
        weighted_logits("raw"), weighted_logits("spec"), lambda raw, spec: raw + spec
    )
    return pairs.join(weight_lookup, "dataset", "left").select(
        *pairs.columns, scores.alias("scores")
    )


def late_weight_report(tensors: DataFrame) -> DataFrame:
    """Return each late fusion ``weight`` per view and label, with its softmax over labels as ``attention``."""
    late_weights = tensors.filter(
        (col("model") == LATE) & col("tensor").isin([f"{view}.w" for view in VIEWS])
    )
    view_name = substring_index("tensor", ".", 1).alias("view_name")
    return explode_class_scores(
        late_weights.select("dataset", view_name, "weights"), "weights"
    ).select(
        "dataset",
        "view_name",
        col("class_index").alias("label"),
        col("logit").alias("weight"),
        exp("log_probability").alias("attention"),
    )


def fuse_views(
    mode: str, raw: Column, spec: Column, alpha: Column, beta: Column
) -> Column:
    """Fuse two projected views by concatenation, element-wise sum, or ``alpha * spec + beta * raw``."""
    validate_names("fusion mode", [mode], FUSION_MODES)
    if mode == "concat":
        return concat(raw, spec)
    if mode == "sum":
        return zip_with(raw, spec, lambda r, s: r + s)
    return zip_with(raw, spec, lambda r, s: alpha * s + beta * r)


def projection_shapes() -> Shapes:
    """Return the tensor shapes of the layers that project each view's hidden features, named by view."""
    shapes = {}
    for view, network in NETWORKS.items():
        shapes |= layer_shapes(view, PROJECTED_SIZE, network.hidden_size)
    return shapes


class FeatureFusion:
    """Applies a set of concat, sum and attention models to hidden features.

    Stored features have no dataset column and are too wide to shuffle for a join. They are therefore
    projected map-side, for all models in one matrix multiplication. Only the projections are
    shuffled, and the join with the beats then selects those for the matching dataset.
    """

    def __init__(self, models: Models):
        validate_names("fusion mode", [mode for _, mode in models], FUSION_MODES)
        for (dataset, mode), tensors in models.items():
            check_shapes(f"{dataset}/{mode}", tensors, projection_shapes())
        self.models = models

    @classmethod
    def load(cls, store: ModelStore, modes: Sequence[str]) -> FeatureFusion:
        """Load the saved models of the given modes for every dataset that has them."""
        validate_names("fusion mode", modes, FUSION_MODES)
        return cls(store.load(modes))

    def project_stored(self, beats: DataFrame, view_features: DataFrame) -> DataFrame:
        """Return one row per beat, model and valid view, with ``view_name`` and its ``projected`` features."""
        grouped = self._projections(view_features).groupBy("beat_id", "view_name")
        deduplicated = grouped.agg(first("projected").alias("projected")).dropna()
        return self._per_model(beats.join(deduplicated, "beat_id"), ["projected"])

    def pair_stored(self, beats: DataFrame, view_features: DataFrame) -> DataFrame:
        """Return the ``raw`` and ``spec`` projections for each model and each beat with two valid views."""
        view_columns = [
            first(when(col("view_name") == v, col("projected")), True).alias(v)
            for v in VIEWS
        ]
        pairs = (
            self._projections(view_features)
            .groupBy("beat_id")
            .agg(*view_columns)
            .dropna()
        )
        return self._per_model(beats.join(pairs, "beat_id"), VIEWS)

    def pair_signals(self, beats: DataFrame, networks: Models) -> DataFrame:
        """Like :meth:`pair_stored`, but compute the features by running both networks on ``signal``."""
        extractor = HiddenFeatureExtractor(
            "projected", PROJECTIONS_TYPE, self._projector(beats)
        )
        scored = with_network_outputs(beats, networks, extras=[extractor])
        view_columns = [col(f"{view}_projected").alias(view) for view in VIEWS]
        return self._per_model(scored.select(*beats.columns, *view_columns), VIEWS)

    def with_fused(self, pairs: DataFrame) -> DataFrame:
        """Replace ``raw`` and ``spec`` with ``fused``, using each row's fusion mode."""
        inputs = [*VIEWS, *ATTENTION_SCALARS]
        by_mode = [
            when(col("model") == mode, fuse_views(mode, *map(col, inputs)))
            for mode in FUSION_MODES
        ]
        return pairs.withColumn("fused", coalesce(*by_mode)).drop(*inputs)

    def with_scores(self, pairs: DataFrame) -> DataFrame:
        """Replace ``raw`` and ``spec`` with the class ``scores`` from each row's model."""
        return with_output_scores(self.with_fused(pairs), "fused", self.models)

    def _projections(self, view_features: DataFrame) -> DataFrame:
        """Project each vector of the expected length once per model; non-finite vectors yield null."""
        expected_sizes = [
            when(col("view_name") == view, NETWORKS[view].hidden_size) for view in VIEWS
        ]
        complete_features = spread(
            view_features.filter(array_size("hidden") == coalesce(*expected_sizes))
        )
        project = self._projector(complete_features)
        projected = map_matrix(
            "hidden", project, PROJECTIONS_TYPE, by=["view_name"], rows_per_call=256
        )
        return complete_features.select(
            "beat_id", "view_name", projected.alias("projected")
        )

    def _projector(self, df: DataFrame) -> Callable[[np.ndarray, str], np.ndarray]:
        layers = {
            name: np.array([t[name] for t in self.models.values()])
            for name in projection_shapes()
        }
        broadcast_layers = df.sparkSession.sparkContext.broadcast(layers)

        def project(hidden: np.ndarray, view: str) -> np.ndarray:
            weights = broadcast_layers.value[f"{view}.w"].reshape(-1, hidden.shape[1])
            flat = (
                hidden.astype(np.float64) @ weights.T
                + broadcast_layers.value[f"{view}.b"].ravel()
            )
            return flat.reshape(len(hidden), -1, PROJECTED_SIZE)

        return project

    def _per_model(self, df: DataFrame, projection_columns: Sequence[str]) -> DataFrame:
        """Expand each row to one per model of its dataset, with that model's projections and scalars."""
        model_rows = [
            (
                *key,
                index,
                *(
                    tensors[name].item() if name in tensors else None
                    for name in ATTENTION_SCALARS
                ),
            )
            for index, (key, tensors) in enumerate(self.models.items())
        ]
        schema = "dataset string, model string, place int, alpha double, beta double"
        model_lookup = broadcast(
            create_local_table(df.sparkSession, model_rows, schema)
        )
        model_projections = {name: get(name, "place") for name in projection_columns}
        return (
            df.join(model_lookup, "dataset")
            .withColumns(model_projections)
            .drop("place")
        )

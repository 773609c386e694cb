"""Jobs that fit a model head on the full training split, without validation, and save it.

The objective is the class-balanced cross-entropy (the mean of the per-class means) plus an L2 penalty.
A fit that does not converge raises ``ConvergenceError``, and nothing is saved.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from signalframe.datasets import SIGNAL_LENGTH
from signalframe.operators.scores import with_both_logits
from signalframe.plans.inputs import read_corpus, read_listed_beats, open_model_store
from signalframe.runtime import create_work_dir
from signalframe.sources.model_store import ModelKey
from signalframe.sources.tables import create_local_table, read_table
from signalframe.training.corpus import Corpus
from signalframe.training.experiment import Experiment
from signalframe.training.newton import HeadFit, Objective
from signalframe.training.recipes import (
    ClassifierRecipe,
    FeatureFusionRecipe,
    LateFusionRecipe,
    Recipe,
)

# Well above the number of steps needed to converge; fits stop once they reach their tolerance.
MAX_STEPS = 300
FIT_SCHEMA = "n_records bigint, objective double"


def fit_late_fusion(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the per-class weights of both views on stored logits, to within 0.05% of the optimal objective."""
    view_logits, class_names = (
        read_table(spark, data_dir, name) for name in ("view_logits", "class_names")
    )
    objective = _converging_objective(penalty=0.01, tolerance=5e-4)
    recipe = LateFusionRecipe(
        lambda beats: with_both_logits(beats, view_logits, class_names), objective
    )
    weight_rows = [
        (dataset, class_index, raw_weight, spec_weight, *_summarize_fit(fit))
        for (dataset, _), fit in _fit(
            _read_label_corpus(spark, data_dir), recipe, output_dir
        ).items()
        for class_index, (raw_weight, spec_weight) in enumerate(
            zip(fit.tensors["raw.w"], fit.tensors["spec.w"])
        )
    ]
    schema = f"dataset string, class_index int, raw_weight double, spec_weight double, {FIT_SCHEMA}"
    return create_local_table(spark, weight_rows, schema)


def fit_signal_head(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a linear softmax classifier on the raw samples, to within 0.5% of the optimal objective."""
    objective = _converging_objective(penalty=1e-4, tolerance=5e-3)
    recipe = ClassifierRecipe(
        "signal_head", lambda signal: signal, SIGNAL_LENGTH, objective
    )
    return _layer_report(
        spark, _fit(read_corpus(spark, data_dir), recipe, output_dir)
    ).drop("model")


def fit_fusion_heads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the concat and sum output layers on stored features, to within 0.5% of the optimal objective."""
    objective = _converging_objective(penalty=0.01, tolerance=5e-3)
    recipe = _stored_feature_recipe(spark, data_dir, ["concat", "sum"], objective)
    return _layer_report(
        spark, _fit(_read_label_corpus(spark, data_dir), recipe, output_dir)
    )


def fit_attention_fusion(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit each view's attention weight on stored features and return predictions for the test split."""
    recipe = _stored_feature_recipe(
        spark,
        data_dir,
        ["attention"],
        _converging_objective(penalty=0.01, tolerance=5e-3),
    )
    experiment = Experiment(
        _read_label_corpus(spark, data_dir), output_dir or create_work_dir(spark, "fit")
    )
    fits = experiment.train(recipe, validate=False)
    weight_rows = [
        (key[0], fit.tensors["alpha"].item(), fit.tensors["beta"].item())
        for key, fit in fits.items()
    ]
    attention_weights = create_local_table(
        spark, weight_rows, "dataset string, alpha double, beta double"
    )
    return (
        experiment.test(recipe, [dataset for dataset, _ in fits])
        .join(broadcast(attention_weights), "dataset")
        .select("beat_id", "dataset", "label", "prediction", "alpha", "beta")
    )


def _converging_objective(penalty: float, tolerance: float) -> Objective:
    return Objective(penalty, MAX_STEPS, tolerance, must_converge=True)


def _read_label_corpus(spark: SparkSession, data_dir: str) -> Corpus:
    return Corpus.from_beats(
        read_listed_beats(spark, data_dir), read_table(spark, data_dir, "class_names")
    )


def _stored_feature_recipe(
    spark: SparkSession, data_dir: str, modes: Sequence[str], goal: Objective
) -> Recipe:
    view_features = read_table(spark, data_dir, "view_features")
    models = open_model_store(spark, data_dir).load(modes)
    return FeatureFusionRecipe(
        models, lambda fusion, beats: fusion.pair_stored(beats, view_features), goal
    )


def _fit(
    corpus: Corpus, recipe: Recipe, output_dir: str | None
) -> dict[ModelKey, HeadFit]:
    experiment = Experiment(
        corpus, output_dir or create_work_dir(corpus.beats.sparkSession, "fit")
    )
    fits = experiment.fit(recipe)
    experiment.save(fits)
    return fits


def _summarize_fit(fit: HeadFit) -> tuple[int, float]:
    return fit.epochs[-1]["train"].n_records, fit.objective


def _layer_report(spark: SparkSession, fits: dict[ModelKey, HeadFit]) -> DataFrame:
    """Return one row per weight of the fitted output layers, with the bias at the last ``feature_index``."""
    weight_rows = [
        (*key, *index, weight, *_summarize_fit(fit))
        for key, fit in fits.items()
        for index, weight in np.ndenumerate(
            np.column_stack([fit.tensors["out.w"], fit.tensors["out.b"]])
        )
    ]
    schema = f"dataset string, model string, class_index int, feature_index int, weight double, {FIT_SCHEMA}"
    return create_local_table(spark, weight_rows, schema)

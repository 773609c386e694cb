"""Train, validate, save and test models, storing the results in one folder.

models/         saved models, managed by :class:`ModelStore`
history/        loss and metrics per dataset, model, epoch and phase
predictions/    predictions from each recipe's latest test run
test_metrics/   accuracy, MCC and weighted F1 per dataset and model
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import coalesce, col, concat_ws, lit, raise_error

from signalframe.datasets import SEED, validate_names
from signalframe.functions.arrays import prevent_filter_pushdown, finite_or_null, argmax
from signalframe.operators import metrics
from signalframe.operators.fusion import LATE, late_weight_report
from signalframe.operators.run_logs import pivot_phases
from signalframe.operators.sampling import validation_split
from signalframe.runtime import (
    collect_small,
    in_short_tasks,
    materialize,
    run_concurrently,
    temporary_dir,
    spread,
)
from signalframe.sources.model_store import ModelKey, ModelStore
from signalframe.sources.tables import (
    create_local_table,
    read_table_or_empty,
    overwrite_partitions,
)
from signalframe.training.corpus import Corpus
from signalframe.training.progress import FitResult, history
from signalframe.training.recipes import HeadRecipe, Recipe, TrainingSet

logger = logging.getLogger(__name__)

MODES = ("train", "validate", "test")
MODEL_KEY = ("dataset", "model")
METRICS_SCHEMA = f"dataset string, model string, {metrics.SUMMARY_SCHEMA}"
HISTORY_SCHEMA = f"{METRICS_SCHEMA}, epoch int, phase string, kept boolean, loss double"


class Experiment:
    """Run recipes on a corpus. Rerunning a recipe overwrites only the results of that recipe's models."""

    def __init__(self, corpus: Corpus, folder: str, seed: int = SEED):
        self.spark = corpus.beats.sparkSession
        self.corpus = corpus
        self.folder = folder
        self.seed = seed
        self.models = ModelStore(self.spark, f"{folder}/models")

    def run(
        self,
        recipe: Recipe,
        modes: Sequence[str] = ("validate", "test"),
        epochs: int | None = None,
    ) -> DataFrame | None:
        """Run the given modes and return the test predictions if ``test`` is included.

        ``train`` uses the full training split. ``validate`` also trains, but holds out 20% for
        validation. ``test`` on its own uses previously saved models.
        """
        validate_names("mode", modes, MODES)
        datasets = list(self.corpus.n_classes)
        if "train" in modes or "validate" in modes:
            datasets = sorted(
                {
                    dataset
                    for dataset, _ in self.train(recipe, "validate" in modes, epochs)
                }
            )
        return self.test(recipe, datasets) if "test" in modes else None

    def train(
        self, recipe: Recipe, validate: bool = True, epochs: int | None = None
    ) -> dict[ModelKey, FitResult]:
        """Fit and save the recipe's models, skipping datasets with fewer than two training classes."""
        fits = self.fit(recipe, validate, epochs, min_classes=2)
        if not fits:
            return fits
        write_fns = (self.save, self._save_history, self._forget_tests)
        run_concurrently(
            self.spark, [partial(write_fn, fits) for write_fn in write_fns]
        )
        if LATE in recipe.names:
            _collect_and_log_rows("late fusion weight", self.late_weights())
        return fits

    def fit(
        self,
        recipe: Recipe,
        validate: bool = False,
        epochs: int | None = None,
        min_classes: int = 1,
    ) -> dict[ModelKey, FitResult]:
        """Fit the recipe's models on the training split without saving them.

        Features are materialized up front, so frozen networks run only once.
        """
        if not isinstance(recipe, HeadRecipe):
            raise ValueError(
                f"the network {recipe.names[0]!r} can be tested here, but not trained"
            )
        if epochs is not None and epochs < 1:
            raise ValueError(f"the number of epochs must be positive, got {epochs}")
        key_cols = self.corpus.keys
        with temporary_dir(self.spark, "examples") as tmp_dir:
            examples = materialize(self._examples(recipe), tmp_dir)
            weights = self.corpus.class_weights(examples)
            for dataset in self.corpus.n_classes:
                if dataset not in weights or (weights[dataset] > 0).sum() < min_classes:
                    logger.warning(
                        "dataset %s has too few training classes and is left out",
                        dataset,
                    )
                    weights.pop(dataset, None)
            if not weights:
                return {}
            examples = examples.filter(col("dataset").isin(*weights))
            if validate:
                examples = validation_split(
                    examples, key_cols, seed=self.seed, by=MODEL_KEY
                )
            else:
                examples = examples.withColumn("phase", lit("train"))
            return recipe.fit(TrainingSet(examples, weights, epochs))

    def save(self, fits: dict[ModelKey, FitResult]) -> None:
        """Save the selected checkpoint of each fit."""
        self.models.save({key: fit.tensors for key, fit in fits.items()})

    def test(self, recipe: Recipe, datasets: Sequence[str]) -> DataFrame:
        """Load the saved models, predict on the test split, and save and log the metrics."""
        key_cols = self.corpus.keys
        beats = self.corpus.split("test").filter(col("dataset").isin(*datasets))
        scored_df = recipe.score(
            self._dealt(beats, recipe), self.models.load(recipe.names, datasets)
        )
        predictions_df = materialize(
            scored_df.select(
                *key_cols, *MODEL_KEY, "label", argmax("scores").alias("prediction")
            ),
            f"{self.folder}/predictions/{'_'.join(recipe.names)}",
        )
        self._save_tests(
            _collect_and_log_rows("test", metrics.evaluate(predictions_df, MODEL_KEY))
        )
        return predictions_df

    def history(self) -> DataFrame:
        """Return loss and metrics per dataset, model, epoch and phase; ``kept`` marks the saved epoch."""
        return read_table_or_empty(self.spark, f"{self.folder}/history", HISTORY_SCHEMA)

    def curves(self) -> DataFrame:
        """Return the history pivoted into separate training and validation columns."""
        return pivot_phases(self.history(), [*MODEL_KEY, "epoch", "kept"])

    def test_metrics(self) -> DataFrame:
        """Return the latest test metrics for each model that has been tested since it was last trained."""
        return read_table_or_empty(
            self.spark, f"{self.folder}/test_metrics", METRICS_SCHEMA
        ).dropna()

    def late_weights(self) -> DataFrame:
        """Return the weights of the saved late-fusion models, both raw and softmax-normalized over classes."""
        return late_weight_report(self.models.tensors())

    def report(self) -> DataFrame:
        """Return the history plus each model's test metrics, reported as phase ``test`` of its saved epoch."""
        metric_cols = ["n_records", "loss", *metrics.METRICS]
        history_df = self.history().select(
            *MODEL_KEY, "epoch", "phase", "kept", *metric_cols
        )
        checkpoints_df = history_df.filter(
            col("kept") & (col("phase") == "train")
        ).select(*MODEL_KEY, "epoch", "kept")
        test_df = (
            self.test_metrics()
            .join(checkpoints_df, list(MODEL_KEY), "left")
            .withColumn("phase", lit("test"))
        )
        return history_df.unionByName(test_df, allowMissingColumns=True)

    def _dealt(self, beats: DataFrame, recipe: Recipe) -> DataFrame:
        return (in_short_tasks if recipe.runs_networks else spread)(
            beats, *self.corpus.keys
        )

    def _examples(self, recipe: HeadRecipe) -> DataFrame:
        """Build the training examples. Rows with non-finite features fail the job instead of being dropped."""
        key_cols = self.corpus.keys
        features_df = recipe.examples(self._dealt(self.corpus.split("train"), recipe))
        examples = features_df.withColumn(
            "features", prevent_filter_pushdown(col("features"))
        )
        non_finite_error = raise_error(
            concat_ws(" ", lit("features are not finite for beat"), *key_cols)
        )
        features = coalesce(finite_or_null("features"), non_finite_error).alias(
            "features"
        )
        return examples.select(*key_cols, *MODEL_KEY, "label", features)

    def _save_history(self, fits: dict[ModelKey, FitResult]) -> None:
        overwrite_partitions(
            history(self.spark, fits), f"{self.folder}/history", *MODEL_KEY
        )

    def _forget_tests(self, fits: dict[ModelKey, FitResult]) -> None:
        """Invalidate stale test results of retrained models by overwriting them with null metrics."""
        self._save_tests([(*key, None, None, None, None) for key in fits])

    def _save_tests(self, results: Sequence[tuple]) -> None:
        metrics_df = create_local_table(self.spark, results, METRICS_SCHEMA)
        overwrite_partitions(metrics_df, f"{self.folder}/test_metrics", *MODEL_KEY)


def _collect_and_log_rows(title: str, report_df: DataFrame) -> list[Row]:
    rows = collect_small(report_df, "report rows")
    for row in rows:
        logger.info("%s: %s", title, row.asDict())
    return rows

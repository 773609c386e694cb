"""Jobs that train, validate, save and test models. Each returns test predictions unless noted otherwise."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from signalframe.datasets import MITBIH
from signalframe.operators.fusion import LATE
from signalframe.operators.lines import LINE_KEY
from signalframe.operators.ranking import with_rank
from signalframe.plans.inputs import read_corpus, read_lines, open_model_store
from signalframe.preparation import PreparationPipeline
from signalframe.runtime import create_work_dir
from signalframe.sources.prepared_store import PreparedStore
from signalframe.training.corpus import Corpus
from signalframe.training.experiment import Experiment
from signalframe.training.recipes import build_recipe


def train_model(
    spark: SparkSession,
    data_dir: str,
    model: str,
    output_dir: str | None = None,
    *,
    datasets: Sequence[str] | None = None,
    reduce: bool = False,
    modes: Sequence[str] = ("validate", "test"),
    epochs: int | None = None,
) -> DataFrame:
    """Run one of ``TRAINABLE_MODELS`` in the given modes. The other jobs forward their options to this function.

    Returns the test predictions, or the learning curves if ``modes`` does not include ``test``.
    """
    corpus = read_corpus(spark, data_dir, datasets, reduce)
    recipe = build_recipe(
        model, open_model_store(spark, data_dir), list(corpus.n_classes)
    )
    experiment = Experiment(corpus, output_dir or create_work_dir(spark, "experiment"))
    predictions = experiment.run(recipe, modes, epochs)
    return experiment.curves() if predictions is None else predictions


def train_signal_classifier(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Train a class-weighted classifier on raw signal morphology, per dataset."""
    return train_model(spark, data_dir, "signal_classifier", **options).drop("model")


def train_spectrogram_classifier(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Train a class-weighted classifier on the normalized spectrograms, per dataset."""
    return train_model(spark, data_dir, "spectrogram_classifier", **options).drop(
        "model"
    )


def train_reduced_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and test on the downsampled (class-capped) variant, with unweighted loss.

    ``pick_no`` is each test beat's rank within its class, ordered by ``beat_id``.
    """
    options = {"output_dir": output_dir, "datasets": [MITBIH.name], "reduce": True}
    ranked = with_rank(
        train_signal_classifier(spark, data_dir, **options), ["label"], ["beat_id"]
    )
    return ranked.select("label", col("rank").alias("pick_no"), "beat_id", "prediction")


def train_late_fusion(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Train the per-class weights that blend the logits of the two frozen networks."""
    return train_model(spark, data_dir, LATE, **options).drop("model")


def train_intermediate_fusion(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Train the concat, sum and attention heads on the hidden features of the two frozen networks."""
    predictions = train_model(spark, data_dir, "intermediate", **options)
    return predictions.select("model", *predictions.drop("model").columns)


def train_from_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Prepare tables and class weights from CSV lines, then train and test a classifier on them."""
    experiment_dir = output_dir or create_work_dir(spark, "experiment")
    store = PreparedStore(spark, f"{experiment_dir}/prepared")
    PreparationPipeline(store, [MITBIH]).run(lambda: read_lines(spark, data_dir))
    experiment = Experiment(Corpus.from_prepared(store, [MITBIH.name]), experiment_dir)
    predictions = experiment.run(
        build_recipe("signal_classifier", experiment.models, [MITBIH.name])
    )
    return predictions.select(*LINE_KEY, "label", "prediction")

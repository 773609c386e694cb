"""Jobs that compute metrics for past training runs from their logged logits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, percentile_approx, pmod, xxhash64

from signalframe.operators import metrics, run_logs
from signalframe.operators.ranking import with_rank
from signalframe.operators.register import ModelRegistry
from signalframe.operators.run_logs import EPOCH_KEY
from signalframe.runtime import materialize, temporary_dir, create_work_dir
from signalframe.sources.tables import read_table

LOSS_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The rank error of the quantile sketch is at most n_records / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion matrix counts for every run, epoch and phase."""
    grouped = _cells(spark, data_dir).groupBy(*EPOCH_KEY, "label", "prediction")
    return grouped.agg(F.sum("n_records").alias("n_records"))


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy for every run, epoch and phase."""
    return metrics.accuracy(_cells(spark, data_dir), EPOCH_KEY)


def mcc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the multiclass Matthews correlation coefficient for every run, epoch and phase."""
    return metrics.summarize_metrics(_cells(spark, data_dir), EPOCH_KEY).select(
        *EPOCH_KEY, "n_records", "mcc"
    )


def weighted_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class F1 and support-weighted F1 for every run, epoch and phase."""
    return metrics.class_f1(_cells(spark, data_dir), EPOCH_KEY)


def cross_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute unweighted and class-weighted cross-entropy for every logged batch."""
    record_losses = run_logs.compute_record_losses(_read_batch_outputs(spark, data_dir))
    return run_logs.compute_batch_losses(
        record_losses, _read_training_runs(spark, data_dir)
    ).drop("weight_sum")


def epoch_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each epoch's loss averaged over batches (as a trainer reports it) and over all records."""
    record_losses = run_logs.compute_record_losses(_read_batch_outputs(spark, data_dir))
    run_weights = run_logs.filter_weighted_runs(_read_training_runs(spark, data_dir))
    return run_logs.compute_epoch_losses(
        run_logs.compute_batch_losses(record_losses, run_weights)
    )


def learning_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's training and validation curves for loss, accuracy, MCC and F1."""
    return run_logs.learning_curves(
        _read_batch_outputs(spark, data_dir), _read_training_runs(spark, data_dir)
    )


def checkpoint_epochs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the epochs at which a run saves a checkpoint because validation accuracy improved."""
    return run_logs.mark_checkpoint_epochs(_read_batch_outputs(spark, data_dir))


def best_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the epoch of each run's retained checkpoint."""
    accuracies = run_logs.compute_epoch_accuracies(
        _read_batch_outputs(spark, data_dir), run_logs.CURVE_PHASES
    )
    return run_logs.kept_epochs(accuracies).drop("n_epochs")


def upsert_saved_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, n_loads: int = 2
) -> DataFrame:
    """Upsert the runs into the model registry in ``n_loads`` batches and return the registry entries."""
    registry = ModelRegistry(
        spark, f"{output_dir or create_work_dir(spark, 'runs')}/register"
    )
    with temporary_dir(spark, "kept") as tmp_dir:
        runs = materialize(
            _read_training_runs(spark, data_dir).join(
                best_epoch(spark, data_dir), "run_id"
            ),
            tmp_dir,
        )
        for load_index in range(n_loads):
            registry.merge(runs.filter(pmod(xxhash64("run_id"), n_loads) == load_index))
    return registry.entries()


def run_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank runs by test accuracy within each dataset and variant, breaking ties by test set size, then run ID."""
    test_counts = run_logs.compute_confusion_counts(
        _read_batch_outputs(spark, data_dir).filter(col("phase") == "test")
    )
    variant = run_logs.run_variant().alias("variant")
    runs = _read_training_runs(spark, data_dir).select(
        "run_id", "dataset", variant, "model"
    )
    run_metrics = runs.join(
        metrics.summarize_metrics(test_counts, ["run_id"]), "run_id"
    )
    ranked_df = with_rank(
        run_metrics,
        ["dataset", "variant"],
        [desc("accuracy"), desc("n_records"), "run_id"],
    )
    return ranked_df.select(*run_metrics.columns, col("rank").alias("place"))


def approx_loss_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of the per-record loss, which the mean alone does not capture."""
    estimates = percentile_approx(
        "loss", list(LOSS_QUANTILES.values()), QUANTILE_ACCURACY
    )
    grouped = run_logs.compute_record_losses(
        _read_batch_outputs(spark, data_dir)
    ).groupBy("run_id", "phase")
    quantile_cols = [
        estimates[index].alias(name) for index, name in enumerate(LOSS_QUANTILES)
    ]
    return grouped.agg(count("*").alias("n_records"), *quantile_cols)


def _read_batch_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "batch_outputs")


def _read_training_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "training_runs")


def _cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_logs.compute_confusion_counts(_read_batch_outputs(spark, data_dir))

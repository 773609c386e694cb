"""What training runs logged for each record of each batch: losses, curves and checkpoints.

A logged row counts if its logits are all finite and its label is an index into them. Rows with
the same ``BATCH_KEY`` and ``slot`` are copies and count once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_size,
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    expr,
    get,
    inline_outer,
    isnotnull,
    isnull,
    lit,
    shiftright,
    struct,
    when,
)

from signalframe.datasets import REDUCIBLE_DATASET_NAMES
from signalframe.functions.arrays import all_finite, is_finite, log_normalizer, argmax
from signalframe.operators import metrics
from signalframe.operators.lookups import join_lookup

EPOCH_KEY = ("run_id", "epoch", "phase")
BATCH_KEY = (*EPOCH_KEY, "batch_no")
BITMAP_KEY = (*EPOCH_KEY, "label", "prediction", "batch_group", "slot_group")
RECORD_VALUES = ("label", "prediction", "loss")
CURVE_PHASES = ("train", "valid")


def run_variant() -> Column:
    """The table variant that a run's ``dataset`` and ``reduced`` flag select."""
    return when(
        col("reduced") & col("dataset").isin(*REDUCIBLE_DATASET_NAMES), "reduced"
    ).otherwise("full")


def with_predictions(outputs: DataFrame) -> DataFrame:
    """The logged rows that count, copies still included, with their ``prediction``."""
    counts = all_finite("logits") & col("label").between(0, array_size("logits") - 1)
    return outputs.filter(counts).withColumn("prediction", argmax("logits"))


def compute_confusion_counts(outputs: DataFrame) -> DataFrame:
    """Confusion counts in which copies count once, split by ``WORD_KEY``; works on streams too.

    Each record is one bit in a 64-bit word that covers 4 batches of 16 slots. Copies set the same
    bit, so they merge before the shuffle, which then carries words in place of records.
    """
    groups = {
        "batch_group": shiftright("batch_no", 2),
        "slot_group": shiftright("slot", 4),
    }
    bit = expr("shiftleft(1L, CAST(batch_no & 3 AS int) * 16 + (slot & 15))")
    words = with_predictions(outputs).withColumns(groups).groupBy(*BITMAP_KEY)
    return words.agg(bit_count(bit_or(bit)).alias("n_records"))


def compute_record_losses(outputs: DataFrame) -> DataFrame:
    """One row per logged record, with its batch, ``label``, ``prediction`` and cross-entropy ``loss``.

    The 16 slots of a batch are gathered in one row before the shuffle. That merges copies, and it
    keeps a batch's records together, so that later sums per batch or epoch shuffle little.
    """
    # Joins add these filters to some uses of the result. With them on all, the uses share one shuffle.
    keyed = outputs.filter(" AND ".join(f"{name} IS NOT NULL" for name in EPOCH_KEY))
    rows = with_predictions(keyed).withColumn("top", array_max("logits").cast("double"))
    loss = log_normalizer("logits", col("top")) + (col("top") - get("logits", "label"))

    def record_in(slot: int) -> Column:
        fields = [
            f"max(if(slot & 15 = {slot}, {name}, NULL)) AS {name}"
            for name in RECORD_VALUES
        ]
        return expr(f"struct({', '.join(fields)})")

    batches = rows.withColumn("loss", loss).groupBy(*BATCH_KEY, shiftright("slot", 4))
    gathered = batches.agg(array(*map(record_in, range(16))).alias("records"))
    return gathered.select(*BATCH_KEY, inline_outer("records")).filter(
        isnotnull("loss")
    )


def filter_weighted_runs(runs: DataFrame) -> DataFrame:
    """The runs whose loss weights were in force; asking for the reduced variant turns them off."""
    return runs.filter(~col("reduced").eqNullSafe(True))


def compute_batch_losses(records: DataFrame, runs: DataFrame) -> DataFrame:
    """``n_records``, ``plain_loss``, ``weighted_loss`` and ``weight_sum`` of each logged batch.

    A record weighs its run's ``loss_weights[label]``, or 1 without a positive finite entry there.
    """
    joined = join_lookup(
        records,
        runs.select("run_id", "loss_weights"),
        "run_id",
        salt_by=["epoch", "batch_no"],
    )
    entry = get("loss_weights", "label")
    weighted = joined.withColumn(
        "weight", when((entry > 0) & is_finite(entry), entry).otherwise(1.0)
    )
    return weighted.groupBy(*BATCH_KEY).agg(
        expr("count(*) AS n_records"),
        expr("avg(loss) AS plain_loss"),
        expr("sum(weight * loss) / sum(weight) AS weighted_loss"),
        expr("sum(weight) AS weight_sum"),
    )


def compute_epoch_losses(batches: DataFrame) -> DataFrame:
    """Per run, epoch and phase: ``loss``, the plain mean over batches, and ``pooled_loss`` over records."""
    return batches.groupBy(*EPOCH_KEY).agg(
        expr("count(*) AS n_batches"),
        expr("avg(weighted_loss) AS loss"),
        expr("sum(weighted_loss * weight_sum) / sum(weight_sum) AS pooled_loss"),
    )


def pivot_phases(history: DataFrame, by: Sequence[str]) -> DataFrame:
    """Turn rows of loss and metrics per phase into columns such as ``train_loss`` and ``valid_f1``."""
    measures = {
        "loss": "loss",
        "accuracy": "accuracy",
        "mcc": "mcc",
        "f1": "weighted_f1",
    }
    columns = [
        expr(f"max({source}) FILTER (WHERE phase = '{phase}') AS {phase}_{name}")
        for name, source in measures.items()
        for phase in CURVE_PHASES
    ]
    return history.groupBy(*by).agg(*columns)


def learning_curves(outputs: DataFrame, runs: DataFrame) -> DataFrame:
    """Loss and metrics of each run and epoch, training beside validation."""
    records = compute_record_losses(outputs.filter(col("phase").isin(*CURVE_PHASES)))
    losses = compute_epoch_losses(
        compute_batch_losses(records, filter_weighted_runs(runs))
    )
    history = losses.unionByName(
        metrics.evaluate(records, EPOCH_KEY), allowMissingColumns=True
    )
    return pivot_phases(history, ["run_id", "epoch"])


def compute_epoch_accuracies(outputs: DataFrame, phases: Sequence[str]) -> DataFrame:
    """The accuracy of each run and epoch in the given phases."""
    return metrics.accuracy(
        compute_confusion_counts(outputs.filter(col("phase").isin(*phases))), EPOCH_KEY
    )


def mark_checkpoint_epochs(outputs: DataFrame) -> DataFrame:
    """Each validated epoch, ``saved`` if its accuracy is strictly above 0 and above all earlier ones."""
    earlier = (
        Window.partitionBy("run_id")
        .orderBy("epoch")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    epochs = compute_epoch_accuracies(outputs, ["valid"]).select(
        "run_id",
        "epoch",
        col("accuracy").alias("valid_accuracy"),
        coalesce(F.max("accuracy").over(earlier), lit(0.0)).alias("best_before"),
    )
    return epochs.withColumn("saved", col("valid_accuracy") > col("best_before"))


def kept_epochs(accuracies: DataFrame) -> DataFrame:
    """The checkpoint that each run keeps, from its ``accuracy`` per epoch and phase.

    The ``reason`` is ``best`` for the earliest epoch with the top validation accuracy, ``none`` if
    that accuracy is 0, and ``last`` for the final epoch of a run without validation.
    ``n_epochs`` counts the validated epochs.
    """
    validated = when(
        col("phase") == "valid", struct(-col("accuracy"), "epoch", "accuracy")
    )
    runs = accuracies.groupBy("run_id").agg(
        F.min(validated).alias("best"),
        count(validated).alias("n_epochs"),
        F.max("epoch").alias("last"),
    )
    unvalidated = isnull("best")
    improved = col("best.accuracy") > 0
    return runs.select(
        "run_id",
        "n_epochs",
        when(unvalidated, col("last"))
        .when(improved, col("best.epoch"))
        .alias("kept_epoch"),
        col("best.accuracy").alias("valid_accuracy"),
        when(unvalidated, "last")
        .when(improved, "best")
        .otherwise("none")
        .alias("reason"),
    )

"""Jobs that group beats into shuffled mini-batches and report on the batch contents."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from signalframe.datasets import BATCH_SIZE, HOLDOUT_RATIO, SEED
from signalframe.operators import batches
from signalframe.operators.classes import TABLE_KEY
from signalframe.operators.sampling import sample_per_group
from signalframe.plans.inputs import read_training_ids, read_usable_beats

SLOT_SCHEMA = "slot int, beat_id bigint, label int"


def shuffled_batches(
    spark: SparkSession,
    data_dir: str,
    epochs: int = 10,
    batch_size: int = BATCH_SIZE,
    seed: int = SEED,
) -> DataFrame:
    """Assign beats to batches for a whole training run, reshuffling every epoch."""
    assignments = batches.assign_epoch_batches(
        read_training_ids(spark, data_dir), epochs, batch_size, seed
    )
    return assignments.select(
        "epoch", "beat_id", "dataset", "n_batches", "batch_no", "slot"
    )


def feed_signal_batches(
    spark: SparkSession,
    data_dir: str,
    batch_size: int = BATCH_SIZE,
    valid_ratio: float = HOLDOUT_RATIO,
    seed: int = SEED,
) -> DataFrame:
    """Load shuffled training, validation and test batches of signals and labels, and summarize each batch."""
    packed = batches.batch_by_phase(
        read_usable_beats(spark, data_dir), batch_size, valid_ratio, seed
    )
    schema = "n_beats int, beat_ids array<bigint>, labels array<int>"
    return batches.consume_batches(packed, _summarize_batch, schema, views=["raw"])


def feed_hybrid_batches(
    spark: SparkSession, data_dir: str, batch_size: int = BATCH_SIZE, seed: int = SEED
) -> DataFrame:
    """Load shuffled batches of signals, images and labels, and report each slot's signal and image means."""
    packed = batches.batch_by_split(
        read_usable_beats(spark, data_dir), batch_size, seed
    )
    schema = f"{SLOT_SCHEMA}, signal_mean double, image_mean double"
    slot_means = batches.consume_batches(packed, _slot_means, schema)
    return slot_means.select(
        "beat_id", *TABLE_KEY, "label", "batch_no", "slot", "signal_mean", "image_mean"
    )


def peek_batch(
    spark: SparkSession, data_dir: str, batch_size: int = BATCH_SIZE, seed: int = SEED
) -> DataFrame:
    """Sanity-check each table by sampling one random batch and reporting its signal and image shapes."""
    sampled = sample_per_group(
        read_usable_beats(spark, data_dir), TABLE_KEY, ["beat_id"], batch_size, seed
    )
    schema = f"{SLOT_SCHEMA}, signal_shape string, image_shape string"
    return batches.consume_batches(
        batches.pack_batches(sampled, TABLE_KEY), _slot_shapes, schema
    )


def _summarize_batch(batch: batches.Batch) -> dict:
    return {
        "n_beats": [len(batch.signals)],
        "beat_ids": [batch.beat_ids],
        "labels": [batch.labels],
    }


def _slots(batch: batches.Batch) -> dict:
    return {
        "slot": np.arange(len(batch.labels)),
        "beat_id": batch.beat_ids,
        "label": batch.labels,
    }


def _slot_means(batch: batches.Batch) -> dict:
    return _slots(batch) | {
        "signal_mean": batch.signals.mean(axis=1, dtype=np.float64),
        "image_mean": batch.images.mean(axis=(1, 2, 3), dtype=np.float64),
    }


def _slot_shapes(batch: batches.Batch) -> dict:
    shapes = {"signal_shape": batch.signals.shape, "image_shape": batch.images.shape}
    return _slots(batch) | {
        name: ["x".join(map(str, shape))] * shape[0] for name, shape in shapes.items()
    }

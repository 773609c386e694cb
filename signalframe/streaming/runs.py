"""Streaming jobs that process the batch logs of training runs."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, pmod
from pyspark.sql.streaming import DataStreamWriter

from signalframe.operators import metrics
from signalframe.operators.run_logs import (
    EPOCH_KEY,
    BITMAP_KEY,
    kept_epochs,
    compute_confusion_counts,
)
from signalframe.runtime import try_broadcast
from signalframe.sources.keyed_table import KeyedTable
from signalframe.streaming.job import ROCKSDB_STATE_SETTINGS, StreamJob

# Runs and epochs logged at the same time have nearby numbers, so they fall into only a few buckets.
# With smaller buckets, the overhead of extra files would outweigh the savings in rows.
RUNS_PER_BUCKET, EPOCHS_PER_BUCKET = 1024, 64
# Cap the bucket count: in a backfill, each micro-batch updates all buckets and opens a folder per bucket and version.
MAX_BUCKETS = 32
# If a micro-batch changes more runs than this, unchanged runs are filtered out only after the shuffle.
MAX_BROADCAST_RUNS = 200_000

EPOCH_SCHEMA = "run_id bigint, epoch int, phase string"
BITMAP_WORD_SCHEMA = f"{EPOCH_SCHEMA}, label int, prediction int, batch_group bigint, slot_group int, n_records int"


class StreamingEpochMetrics(StreamJob):
    """Maintain accuracy, MCC and weighted F1 per run, epoch and phase.

    Duplicates can arrive arbitrarily late, so the deduplication state keeps one bit for every record.
    Confusion counts are bucketed, and each micro-batch reads back only the buckets it changed.
    """

    settings = ROCKSDB_STATE_SETTINGS

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        run_range = f"run_id DIV {RUNS_PER_BUCKET}"
        epoch_range = f"epoch DIV {EPOCHS_PER_BUCKET}"
        schema = f"{EPOCH_SCHEMA}, {metrics.SUMMARY_SCHEMA}"
        make_table = partial(KeyedTable, spark, bucket_name=f"bucket_of_{MAX_BUCKETS}")
        self._cells = make_table(
            f"{folder}/confusion",
            BITMAP_WORD_SCHEMA,
            BITMAP_KEY,
            _bucket(run_range, epoch_range),
        )
        self._metrics = make_table(
            f"{folder}/metrics", schema, EPOCH_KEY, _bucket(run_range)
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return (
            compute_confusion_counts(stream)
            .writeStream.outputMode("update")
            .foreachBatch(self._update)
        )

    def result(self) -> DataFrame:
        return self._metrics.read()

    def _update(self, batch_df: DataFrame, batch_id: int) -> None:
        self._cells.upsert(batch_df, batch_id)
        _upsert_changed_summaries(
            self._cells,
            self._metrics,
            lambda df: metrics.summarize_metrics(df, EPOCH_KEY),
            batch_id,
        )


class StreamingBestEpoch(StreamingEpochMetrics):
    """Track each run's best epoch by validation accuracy. Late data can lower it and change which epoch is best."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = "run_id bigint, n_epochs bigint, kept_epoch int, valid_accuracy double"
        self._best = KeyedTable(spark, f"{folder}/best_epochs", schema, ["run_id"])

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return super().writer(stream.filter(col("phase") == "valid"))

    def result(self) -> DataFrame:
        return self._best.read()

    def _update(self, batch_df: DataFrame, batch_id: int) -> None:
        super()._update(batch_df, batch_id)
        _upsert_changed_summaries(self._metrics, self._best, kept_epochs, batch_id)


def _bucket(*range_exprs: str) -> Column:
    """Assign ranges to buckets round-robin, so the latest runs do not share a bucket with the preceding range."""
    return pmod(sum(map(expr, range_exprs)), lit(MAX_BUCKETS))


def _upsert_changed_summaries(
    source: KeyedTable,
    target: KeyedTable,
    summarize: Callable[[DataFrame], DataFrame],
    version: int,
) -> None:
    """Recompute and upsert the summaries of the groups that changed in ``version`` of ``source``.

    Superseded data in ``source`` is then deleted, so this job must be its only reader.
    """
    changes_df = source.changes(version)
    changed_keys = changes_df.select(target.keys).distinct()
    changed_runs = try_broadcast(
        changes_df.select("run_id").distinct(), MAX_BROADCAST_RUNS
    )
    candidates_df = (
        source if changed_runs is None else source.matching(changed_runs)
    ).read_near(version)
    target.upsert(
        summarize(
            candidates_df.join(changed_keys.hint("merge"), target.keys, "left_semi")
        ),
        version,
    )
    source.clear_superseded()

"""Backfill jobs that replay a stored table through a streaming job and return results from its output tables.

Rerunning a job with the same ``output_dir`` resumes from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_size,
    count,
    count_if,
    flatten,
    isnull,
    transform,
    zeroifnull,
)

from signalframe.functions import naming
from signalframe.functions.arrays import total
from signalframe.functions.spectral import decibels
from signalframe.operators.beats import pack_samples
from signalframe.operators.fusion import LATE
from signalframe.plans.inputs import read_beat_datasets, open_model_store
from signalframe.runtime import create_work_dir
from signalframe.sources.tables import SCHEMAS, read_table, table_path
from signalframe.streaming.beats import StreamingClassWeights, StreamingSpectrograms
from signalframe.streaming.job import StreamJob
from signalframe.streaming.lines import (
    StreamingDailyDistribution,
    StreamingLineIngest,
    StreamingLineScoring,
)
from signalframe.streaming.replay import replay_table
from signalframe.streaming.runs import StreamingBestEpoch, StreamingEpochMetrics
from signalframe.streaming.scores import StreamingLateFusion


def stream_ingest_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Route incoming CSV lines to a beat table or a quarantine table, and aggregate both by source."""
    job = StreamingLineIngest(spark, _resolve_output_path(spark, output_dir, "ingest"))
    beats = _replay_and_process(job, data_dir, "csv_lines")
    source_name = naming.source_name("file_path").alias("source_name")
    lines = beats.select(
        source_name, total(pack_samples()).alias("line_sum")
    ).unionByName(job.quarantine().select(source_name), allowMissingColumns=True)
    return lines.groupBy("source_name").agg(
        count("line_sum").alias("n_valid"),
        count_if(isnull("line_sum")).alias("n_rejected"),
        zeroifnull(F.sum("line_sum")).alias("sample_sum"),
    )


def stream_daily_distribution(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track the daily class distribution of incoming files, including late-arriving ones."""
    job = StreamingDailyDistribution(
        spark, _resolve_output_path(spark, output_dir, "daily_distribution")
    )
    return _replay_and_process(job, data_dir, "csv_lines")


def stream_score_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify beats with the saved signal network as their CSV lines arrive."""
    models = open_model_store(spark, data_dir).load(["raw"])
    job = StreamingLineScoring(
        spark, _resolve_output_path(spark, output_dir, "scoring"), models
    )
    return _replay_and_process(job, data_dir, "csv_lines")


def stream_class_weights(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update class counts, loss weights and the class cap as training beats arrive."""
    class_names = read_table(spark, data_dir, "class_names")
    job = StreamingClassWeights(
        spark, _resolve_output_path(spark, output_dir, "live_weights"), class_names
    )
    return _replay_and_process(
        job,
        data_dir,
        "beats",
        "beat_id bigint, dataset string, split string, label double",
    )


def stream_spectrograms(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the spectrogram of each incoming beat and return summary statistics for the stored spectrograms."""
    job = StreamingSpectrograms(
        spark, _resolve_output_path(spark, output_dir, "spectra")
    )
    spectrograms = _replay_and_process(job, data_dir, "beats").withColumn(
        "power", flatten("power")
    )
    return spectrograms.select(
        "beat_id",
        total("power").alias("total_power"),
        decibels(array_min("power")).alias("min_db"),
        decibels(array_max("power")).alias("max_db"),
        (total(transform("power", decibels)) / array_size("power")).alias("mean_db"),
    )


def stream_late_fusion(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fuse two views' scores, which arrive independently, and update the prediction when a beat is rescored."""
    beats = read_beat_datasets(spark, data_dir)
    models = open_model_store(spark, data_dir).load([LATE])
    job = StreamingLateFusion(
        spark, _resolve_output_path(spark, output_dir, "late_fusion"), beats, models
    )
    return _replay_and_process(job, data_dir, "view_logits")


def stream_epoch_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update per-epoch accuracy, MCC and F1 as runs log their batches."""
    job = StreamingEpochMetrics(
        spark, _resolve_output_path(spark, output_dir, "epoch_metrics")
    )
    return _replay_and_process(job, data_dir, "batch_outputs")


def stream_best_epoch(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track each run's best checkpoint as its validation results arrive."""
    job = StreamingBestEpoch(
        spark, _resolve_output_path(spark, output_dir, "best_epoch")
    )
    return _replay_and_process(job, data_dir, "batch_outputs")


def _resolve_output_path(spark: SparkSession, output_dir: str | None, name: str) -> str:
    return f"{output_dir or create_work_dir(spark, 'stream')}/{name}"


def _replay_and_process(
    job: StreamJob, data_dir: str, table_name: str, schema: str | None = None
) -> DataFrame:
    source_path = table_path(data_dir, table_name)
    staging_dir = f"{job.folder}/replay"
    return job.catch_up(
        replay_table(job.spark, source_path, schema or SCHEMAS[table_name], staging_dir)
    )

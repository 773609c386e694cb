"""Read Parquet tables as streams, for live ingestion and backfills."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from signalframe.sources.files import HadoopFileSystem, count_input_files

REPLAY_BATCHES = 3
# Caps the micro-batch size, which limits the work lost when a query is stopped.
MAX_FILES_PER_CORE = 4


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream rows from existing and newly arriving Parquet files in a folder."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def replay_table(
    spark: SparkSession,
    path: str,
    schema: str,
    staging_dir: str,
    n_batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Replay a stored table as a stream of about ``n_batches`` micro-batches, or more for large tables.

    Micro-batches consist of whole files. A folder is read in place, so a restart also picks up newly
    added files. A single file is first split into several files in ``staging_dir``, which later calls reuse.
    """
    fs = HadoopFileSystem(spark)
    reader = spark.read.schema(schema)
    n_cores = spark.sparkContext.defaultParallelism
    if fs.is_file(path):
        if not fs.is_committed(staging_dir):
            df = reader.parquet(path)
            records_per_file = math.ceil(df.count() / (n_batches * n_cores))
            df.write.option("maxRecordsPerFile", records_per_file).parquet(
                staging_dir, mode="overwrite"
            )
        path = staging_dir
    files_per_batch = math.ceil(count_input_files(reader.parquet(path)) / n_batches)
    return read_parquet_stream(
        spark, path, schema, min(files_per_batch, MAX_FILES_PER_CORE * n_cores)
    )

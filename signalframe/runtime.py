"""Spark runtime helpers for shared storage, partitioning, concurrency and size-checked broadcasts and collects."""

from __future__ import annotations

import math
import tempfile
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast

from signalframe.sources.files import (
    HadoopFileSystem,
    count_input_files,
    estimate_input_bytes,
)

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
MAX_SMALL_TABLE_ROWS = 100_000
SMALL_TABLE_BYTES = 4 * 2**20
SCAN_BYTES_PER_CORE = 128 * 2**20
# Roughly a few thousand stored beats, which a network can score in under a minute.
SHORT_TASK_BYTES = 2 * 2**20
FALLBACK_TASKS_PER_CORE = 4
UNKNOWN_SIZE_BYTES = 2**63 - 1

# Parquet writers and readers buffer a whole row group in memory, so multi-kilobyte rows need small row groups.
WIDE_ROW_PARQUET_OPTIONS = {
    "parquet.block.size": 16 * 2**20,
    "parquet.enable.dictionary": False,
}

T = TypeVar("T")


def shared_folder(spark: SparkSession) -> str:
    """Return the directory for intermediate data that is shared by all nodes.

    It must be configured except in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="signalframe-"))
    return sc.getCheckpointDir()


def create_work_dir(spark: SparkSession, purpose: str) -> str:
    """Create a directory in shared storage for output that must outlive the call."""
    return HadoopFileSystem(spark).new_folder(shared_folder(spark), purpose)


def temporary_dir(spark: SparkSession, purpose: str) -> AbstractContextManager[str]:
    """Return a context manager that creates a directory in shared storage and deletes it on exit."""
    return HadoopFileSystem(spark).temporary_folder(shared_folder(spark), purpose)


def materialize(
    rows: DataFrame,
    path: str | None = None,
    partition_by: Sequence[str] = (),
    wide: bool = False,
    options: dict[str, str | int] | None = None,
) -> DataFrame:
    """Overwrite the Parquet table at ``path`` (by default, a new directory in shared storage) and read it back.

    Downstream steps can then prune columns, and losing an executor triggers no recomputation. Partition
    columns must not be null. Set ``wide`` for rows that hold images or hidden features. ``options``
    are passed to the Parquet writer.
    """
    spark = rows.sparkSession
    path = path or create_work_dir(spark, "rows")
    writer = rows.write.options(
        partitionOverwriteMode="static", **(WIDE_ROW_PARQUET_OPTIONS if wide else {})
    )
    writer.options(**options or {}).parquet(
        path, mode="overwrite", partitionBy=list(partition_by)
    )
    stored_df = spark.read.schema(rows.schema).parquet(path)
    # Spark reads an empty partition value back as null.
    return stored_df.fillna("", list(partition_by)) if partition_by else stored_df


def checkpoint_rows(rows: DataFrame) -> DataFrame:
    """Checkpoint a narrow DataFrame to shared storage. Unlike a table, Spark can clean it up once unreferenced."""
    sc = rows.sparkSession.sparkContext
    checkpoint_dir = shared_folder(rows.sparkSession)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return rows.checkpoint()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, with a minimum of one per core."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work.

    Streaming input, or input with enough files or bytes to saturate the cluster, is returned without a shuffle.
    """
    if rows.isStreaming:
        return rows
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    if (
        count_input_files(rows) >= n_cores
        or estimate_input_bytes(rows) >= n_cores * SCAN_BYTES_PER_CORE
    ):
        return rows
    return rows.repartition(n_cores, *keys)


def in_short_tasks(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition evenly before work that takes milliseconds per row, where the shuffle cost is negligible.

    The partition count scales with the input's size on disk, regardless of its file and row group layout.
    Streams and other sources of unknown size get a few partitions per core.
    """
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    if (
        rows.isStreaming
        or (input_bytes := estimate_input_bytes(rows)) >= UNKNOWN_SIZE_BYTES
    ):
        return rows.repartition(n_cores * FALLBACK_TASKS_PER_CORE, *keys)
    return rows.repartition(
        n_cores * max(1, math.ceil(input_bytes / (n_cores * SHORT_TASK_BYTES))), *keys
    )


def is_small_table(stored_df: DataFrame) -> bool:
    """Return whether a stored table is small enough to broadcast. Uses file sizes, so no Spark job is run."""
    return estimate_input_bytes(stored_df) <= SMALL_TABLE_BYTES


def broadcast_if_small(stored_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a stored table if it is small; otherwise return it unchanged."""
    return broadcast(stored_df) if is_small_table(stored_df) else stored_df


def try_broadcast(rows: DataFrame, max_rows: int) -> DataFrame | None:
    """Eagerly evaluate a narrow table once and add a broadcast hint; return None if it exceeds ``max_rows``."""
    arrow_table = rows.limit(max_rows + 1).toArrow()
    if arrow_table.num_rows > max_rows:
        return None
    return broadcast(rows.sparkSession.createDataFrame(arrow_table, rows.schema))


def prepare_lookup(rows: DataFrame, max_rows: int = MAX_SMALL_TABLE_ROWS) -> DataFrame:
    """Prepare a narrow, derived lookup table (e.g. one row per class) for joins.

    A table with at most ``max_rows`` rows is broadcast, which avoids shuffling the other side on
    potentially skewed join keys. A larger table is returned unchanged for a regular join.
    """
    broadcast_df = try_broadcast(rows, max_rows)
    return rows if broadcast_df is None else broadcast_df


def collect_small(
    rows: DataFrame, description: str, max_rows: int = MAX_SMALL_TABLE_ROWS
) -> list[Row]:
    """Collect a small table (e.g. one row per class or tensor); raise ValueError if it exceeds ``max_rows``."""
    collected = rows.limit(max_rows + 1).collect()
    if len(collected) > max_rows:
        raise ValueError(f"expected at most {max_rows} {description}")
    return collected


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run a few independent Spark actions concurrently, so that small ones are not blocked by large ones."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]

"""Assign beats to shuffled mini-batches, pack each batch into a row, and process batches on executors."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    pmod,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from signalframe.datasets import (
    BATCH_SIZE,
    HOLDOUT_RATIO,
    SEED,
    SPLITS,
    VIEWS,
    validate_names,
)
from signalframe.functions.imaging import image_tensors
from signalframe.functions.matrices import as_matrix
from signalframe.operators.classes import TABLE_KEY
from signalframe.operators.ranking import (
    BUCKET_COLUMN,
    RANDOM_COLUMN,
    rank_in_buckets,
    with_random_bucket,
    with_random_rank,
)
from signalframe.operators.sampling import VALIDATION_DRAW, holdout_size
from signalframe.runtime import (
    prepare_lookup,
    materialize,
    temporary_dir,
    shuffle_partitions,
)

PACKED_COLUMNS = ("beat_ids", "labels", "signals")
BATCH_RANDOM_STREAM = "batches"
# The bucket count scales with the number of shuffle partitions and tables, not with the number of beats.
MAX_BROADCAST_BUCKETS = 1_000_000
SALTS_PER_PARTITION = 16


@dataclass(frozen=True)
class Batch:
    """A batch of model inputs; index ``i`` refers to the same beat in every array."""

    beat_ids: np.ndarray
    labels: np.ndarray
    signals: np.ndarray | None
    images: np.ndarray | None


def assign_batches(
    df: DataFrame,
    by: Sequence[str],
    keys: Sequence[str] = ("beat_id",),
    batch_size: int = BATCH_SIZE,
    seed: int = SEED,
) -> DataFrame:
    """Randomly order each group and add ``n_batches``, ``batch_no`` (1-based) and ``slot`` (0-based).

    Only the last batch in a group can be smaller than ``batch_size``.
    """
    ranked = with_random_rank(df, by, keys, BATCH_RANDOM_STREAM, seed)
    n_batches = expr(f"(group_size - 1) DIV {batch_size} + 1").alias("n_batches")
    return ranked.select(*df.columns, n_batches, *_batch_and_slot_columns(batch_size))


def assign_epoch_batches(
    beats: DataFrame, epochs: int, batch_size: int = BATCH_SIZE, seed: int = SEED
) -> DataFrame:
    """Replicate each dataset's beats per ``epoch`` (1-based), reshuffling the batches for each epoch."""
    if epochs < 1:
        raise ValueError(f"the number of epochs must be positive, got {epochs}")
    repeated = _repeat_per_epoch(beats, epochs)
    return assign_batches(
        repeated, ["dataset", "epoch"], ["epoch", "beat_id"], batch_size, seed
    )


def pack_batches(assigned_beats: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return one row per batch, keyed by ``by``, with the ``PACKED_COLUMNS`` arrays in slot order."""
    return _aggregate_batches(_dealt(assigned_beats, by), by)


def batch_by_split(
    beats: DataFrame, batch_size: int = BATCH_SIZE, seed: int = SEED
) -> DataFrame:
    """Build packed, shuffled batches for each dataset and split."""
    batch_columns = _batch_and_slot_columns(batch_size)
    return _build_shuffled_batches(
        beats,
        lambda ranked: ranked.select("*", *batch_columns),
        BATCH_RANDOM_STREAM,
        seed,
    )


def batch_by_phase(
    beats: DataFrame,
    batch_size: int = BATCH_SIZE,
    valid_ratio: float = HOLDOUT_RATIO,
    seed: int = SEED,
) -> DataFrame:
    """Build packed, shuffled batches for each dataset and phase: ``train``, ``valid`` (holdout) and ``test``.

    One random ordering determines both the holdout and the batches: the first training beats are held
    out. These are the same beats that :func:`signalframe.operators.sampling.validation_split` selects.
    """
    rank = col("rank")
    batch_columns = _batch_and_slot_columns(batch_size)
    n_valid = when(
        col("split") == "train", holdout_size("group_size", valid_ratio)
    ).otherwise(0)
    phase_columns = {
        "phase": when(rank <= n_valid, "valid").otherwise(col("split")),
        "rank": when(rank <= n_valid, rank).otherwise(rank - n_valid),
    }

    def assign_slots(ranked: DataFrame) -> DataFrame:
        return ranked.withColumns(phase_columns).select("*", *batch_columns)

    known_split_beats = beats.where(col("split").isin(*SPLITS))
    return _build_shuffled_batches(
        known_split_beats, assign_slots, VALIDATION_DRAW, seed, "phase"
    ).drop("split")


def consume_batches(
    batches: DataFrame,
    consumer: Callable[[Batch], Mapping[str, Sequence]],
    schema: str,
    views: Sequence[str] = VIEWS,
) -> DataFrame:
    """Apply ``consumer`` to each packed batch on the executors and return its output as a DataFrame.

    ``views`` selects the batch inputs: ``raw`` for signals, ``spec`` for channel-first images, or
    both. The consumer must return equal-length columns that match ``schema``; the batch key columns
    are prepended to them.
    """
    validate_names("view", views, VIEWS)
    key_schema = batches.drop(*PACKED_COLUMNS).schema
    key_names = key_schema.names
    output_schema = StructType([*key_schema, *StructType.fromDDL(schema)])
    arrow_schema = to_arrow_schema(output_schema)

    def process_partition(record_batches):
        for record_batch in record_batches:
            for index in range(record_batch.num_rows):
                beat_ids, labels, packed_signals = (
                    record_batch[name][index].values for name in PACKED_COLUMNS
                )
                signals = as_matrix(packed_signals)
                images = image_tensors(signals) if "spec" in views else None
                raw = signals if "raw" in views else None
                batch = Batch(beat_ids.to_numpy(), labels.to_numpy(), raw, images)
                columns = dict(consumer(batch))
                n_rows = len(next(iter(columns.values())))
                columns.update(
                    {
                        name: pa.repeat(record_batch[name][index], n_rows)
                        for name in key_names
                    }
                )
                yield pa.record_batch(columns, schema=arrow_schema)

    return batches.mapInArrow(process_partition, output_schema)


def _repeat_per_epoch(beats: DataFrame, epochs: int) -> DataFrame:
    """Replicate each row per ``epoch`` (1-based) using a salted join with an epoch table.

    Spark's size estimate for ``explode`` assumes one output row per input row, so a downstream join,
    including the caller's, could broadcast the beats of all epochs. Join estimates allow for fan-out.
    """
    spark = beats.sparkSession
    n_salts = SALTS_PER_PARTITION * shuffle_partitions(spark)
    salted = beats.withColumn("_salt", pmod(xxhash64("beat_id"), n_salts))
    salted_epochs = spark.range(n_salts * epochs).selectExpr(
        f"id % {n_salts} AS _salt", f"CAST(id DIV {n_salts} + 1 AS int) AS _epoch"
    )
    joined = salted.join(salted_epochs.hint("shuffle_hash"), "_salt")
    return joined.withColumn("epoch", col("_epoch")).drop("_salt", "_epoch")


def _build_shuffled_batches(
    beats: DataFrame,
    assign_slots: Callable[[DataFrame], DataFrame],
    stream: str,
    seed: int,
    *phase_keys: str,
) -> DataFrame:
    """Pack the batches that ``assign_slots`` derives from each table's random ``rank``, shuffling signals once.

    A first pass ranks only the IDs to find each random bucket's first batch boundary (``opener``).
    The range between two consecutive boundaries contains only whole batches and goes to a single task.
    """
    bucketed = with_random_bucket(
        beats.select(*TABLE_KEY, "beat_id", "label", "signal"),
        ["beat_id"],
        stream,
        seed,
    )
    order_by = [RANDOM_COLUMN, "beat_id"]
    preceding_window = (
        Window.partitionBy(*TABLE_KEY)
        .orderBy(BUCKET_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with temporary_dir(beats.sparkSession, "ids") as temp_dir:
        ids = materialize(bucketed.drop("label", "signal"), temp_dir)
        ranked = rank_in_buckets(ids, TABLE_KEY, order_by)
        assigned = assign_slots(ranked.withColumn("start", col("rank")))
        boundary = F.min(
            when(col("slot") == 0, struct(struct(*order_by).alias("position"), "start"))
        )
        buckets = assigned.groupBy(*TABLE_KEY, BUCKET_COLUMN, "group_size").agg(
            boundary.alias("opener")
        )
        buckets = materialize(
            buckets.withColumn(
                "earlier_start", F.max("opener.start").over(preceding_window)
            )
        )

    range_start = when(struct(*order_by) >= col("opener.position"), col("opener.start"))
    joined = bucketed.join(
        prepare_lookup(buckets, MAX_BROADCAST_BUCKETS), [*TABLE_KEY, BUCKET_COLUMN]
    )
    range_key = [*TABLE_KEY, "start"]
    partitioned = _dealt(
        joined.withColumn("start", coalesce(range_start, "earlier_start")), range_key
    )
    rank = (
        col("start")
        + row_number().over(Window.partitionBy(*range_key).orderBy(*order_by))
        - 1
    )
    return _aggregate_batches(
        assign_slots(partitioned.withColumn("rank", rank)),
        [*range_key, *phase_keys, "batch_no"],
    ).drop("start")


def _dealt(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Repartition by key with a fixed partition count, so small but expensive batches still use all cores."""
    return df.repartition(shuffle_partitions(df.sparkSession), *by)


def _aggregate_batches(assigned_beats: DataFrame, by: Sequence[str]) -> DataFrame:
    sorted_beats = sort_array(
        collect_list(struct("slot", "beat_id", "label", "signal"))
    )
    return (
        assigned_beats.groupBy(*by)
        .agg(sorted_beats.alias("members"))
        .select(*by, "members.beat_id", "members.label", "members.signal")
        .toDF(*by, *PACKED_COLUMNS)
    )


def _batch_and_slot_columns(batch_size: int) -> list[Column]:
    if batch_size < 1:
        raise ValueError(f"the batch size must be positive, got {batch_size}")
    return [
        expr(f"(rank - 1) DIV {batch_size} + 1 AS batch_no"),
        expr(f"CAST((rank - 1) % {batch_size} AS int) AS slot"),
    ]

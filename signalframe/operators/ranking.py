"""Exact row numbers within groups of any size.

A plain window processes each group in one task, which causes skew when one class is most of a table.
These operators split the sort order into buckets, number the rows within each bucket in parallel, and
then offset them by the row count of the group's preceding buckets. Group columns must not be null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, shiftright, spark_partition_id

from signalframe.datasets import SEED
from signalframe.functions.draws import random_long
from signalframe.runtime import checkpoint_rows, shuffle_partitions

RANDOM_COLUMN = "_draw"
BUCKET_COLUMN = "_bucket"
BUCKETS_PER_PARTITION = 4


def with_random_bucket(
    df: DataFrame, keys: Sequence[str], stream: str, seed: int
) -> DataFrame:
    """Add a seeded random value and a bucket ID taken from its leading bits.

    There are several buckets per shuffle partition, so even a group that spans the whole table is
    distributed evenly. The bucket count does not affect any result.
    """
    bucket_bits = (
        BUCKETS_PER_PARTITION * shuffle_partitions(df.sparkSession)
    ).bit_length()
    randomized = df.withColumn(RANDOM_COLUMN, random_long(keys, stream, seed))
    return randomized.withColumn(
        BUCKET_COLUMN, shiftright(RANDOM_COLUMN, 64 - bucket_bits)
    )


def compute_bucket_offsets(bucketed: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the offset (``before``), cumulative count (``through``) and ``group_size`` per group and bucket."""
    group_window = Window.partitionBy(*by)
    cumulative_count = F.sum("count").over(group_window.orderBy(BUCKET_COLUMN))
    return (
        bucketed.groupBy(*by, BUCKET_COLUMN)
        .count()
        .select(
            *by,
            BUCKET_COLUMN,
            (cumulative_count - col("count")).alias("before"),
            cumulative_count.alias("through"),
            F.sum("count").over(group_window).alias("group_size"),
        )
    )


def rank_with_offsets(
    bucketed: DataFrame,
    offsets: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
) -> DataFrame:
    """Join rows to their bucket offsets and add ``rank``, dropping rows whose bucket is not in ``offsets``."""
    bucket_window = Window.partitionBy(*by, BUCKET_COLUMN).orderBy(*order_by)
    joined = bucketed.join(offsets, [*by, BUCKET_COLUMN])
    return joined.withColumn("rank", col("before") + row_number().over(bucket_window))


def rank_in_buckets(
    bucketed: DataFrame, by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Apply :func:`rank_with_offsets` to all buckets. The join and the window share one shuffle."""
    # Without the hint, Spark estimates the offsets to be larger than the input rows and would broadcast the rows.
    return rank_with_offsets(
        bucketed,
        compute_bucket_offsets(bucketed, by).hint("shuffle_hash"),
        by,
        order_by,
    )


def with_random_rank(
    df: DataFrame, by: Sequence[str], keys: Sequence[str], stream: str, seed: int = SEED
) -> DataFrame:
    """Add ``group_size`` and a 1-based ``rank`` within each group, in a seeded random order.

    ``keys`` must uniquely identify a row within its group.
    """
    return _rank_and_drop_buckets(
        with_random_bucket(df, keys, stream, seed), by, [RANDOM_COLUMN, *keys]
    ).drop(RANDOM_COLUMN)


def with_rank(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add ``group_size`` and a 1-based ``rank`` within each group; ``order_by`` must have no ties.

    The buckets are Spark's range partitions. Their bounds come from sampling, so the rows are
    checkpointed to keep the bucket assignment stable.
    """
    bucketed = df.repartitionByRange(*by, *order_by).withColumn(
        BUCKET_COLUMN, spark_partition_id()
    )
    return _rank_and_drop_buckets(checkpoint_rows(bucketed), by, order_by)


def _rank_and_drop_buckets(
    bucketed: DataFrame, by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    return rank_in_buckets(bucketed, by, order_by).drop(
        BUCKET_COLUMN, "before", "through"
    )

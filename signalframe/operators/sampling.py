"""Seeded splits and samples that avoid shuffling full records, including their signals.

``keys`` are the columns that uniquely identify a record. Results are deterministic for a given
seed and set of records, regardless of row order or partitioning.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, expr, row_number, struct, when

from signalframe.datasets import HOLDOUT_RATIO, SEED
from signalframe.functions.draws import random_fraction, random_long
from signalframe.operators.classes import TABLE_KEY, count_by_class, with_cap
from signalframe.operators.ranking import (
    BUCKET_COLUMN,
    RANDOM_COLUMN,
    compute_bucket_offsets,
    rank_with_offsets,
    with_random_bucket,
)
from signalframe.runtime import prepare_lookup

# Salts that keep the random values of different sampling steps independent.
CAP_DRAW = "cap"
TEST_DRAW = "test"
VALIDATION_DRAW = "validation"


def mark_exact_sample(
    df: DataFrame,
    by: Sequence[str],
    keys: Sequence[str],
    add_quota: Callable[[DataFrame], DataFrame],
    salt: str,
    seed: int = SEED,
) -> DataFrame:
    """Add ``n_records``, ``quota`` and ``chosen``, which is true for ``quota`` random rows per group.

    ``add_quota`` receives one row per group, with ``n_records``, and adds its ``quota``. The rows
    with the lowest random values are chosen. Per-bucket counts locate the bucket that contains the
    cutoff, so only that bucket's keys are sorted. Every row is then compared with its group's
    cutoff. The keys are scanned three times, so materialize expensive input first.
    """
    bucketed = with_random_bucket(df, keys, salt, seed)
    offsets = compute_bucket_offsets(bucketed, by)
    group_sizes = offsets.filter("before = 0").select(
        *by, col("group_size").alias("n_records")
    )
    quotas = add_quota(group_sizes).select(*by, "n_records", "quota")

    # Groups with quota 0 get a placeholder cutoff so that the inner join does not drop their rows.
    cutoff_buckets = offsets.join(quotas, list(by)).filter(
        "greatest(quota, 1) BETWEEN before + 1 AND through"
    )
    sort_key = struct(RANDOM_COLUMN, *keys)
    cutoffs = (
        rank_with_offsets(
            bucketed, prepare_lookup(cutoff_buckets), by, [RANDOM_COLUMN, *keys]
        )
        .filter("rank = greatest(quota, 1)")
        .select(*by, "n_records", "quota", sort_key.alias("cutoff"))
    )
    return (
        bucketed.join(prepare_lookup(cutoffs), list(by))
        .withColumn("chosen", (col("quota") > 0) & (sort_key <= col("cutoff")))
        .drop(RANDOM_COLUMN, BUCKET_COLUMN, "cutoff")
    )


def cap_classes(df: DataFrame, keys: Sequence[str], seed: int = SEED) -> DataFrame:
    """Add ``quota`` and ``kept``, which flags exactly ``quota`` records per class for the reduced variant."""
    marked = mark_exact_sample(
        df, [*TABLE_KEY, "label"], keys, with_cap, CAP_DRAW, seed
    )
    return marked.withColumnRenamed("chosen", "kept").drop("n_records")


def downsample_classes(
    df: DataFrame, keys: Sequence[str], seed: int = SEED
) -> DataFrame:
    """Return the records that :func:`cap_classes` flags as ``kept``, with their original columns."""
    return cap_classes(df, keys, seed).filter("kept").select(df.columns)


def approx_cap_classes(
    df: DataFrame, keys: Sequence[str], seed: int = SEED
) -> DataFrame:
    """Add ``keep_rate`` and ``kept`` by Bernoulli sampling, so classes meet their quota in expectation."""
    class_key = [*TABLE_KEY, "label"]
    rates = with_cap(count_by_class(df)).select(
        *class_key, expr("quota / n_records AS keep_rate")
    )
    joined = df.join(prepare_lookup(rates), class_key)
    return joined.withColumn(
        "kept", random_fraction(keys, CAP_DRAW, seed) < col("keep_rate")
    )


def holdout_size(count_column: str, ratio: float = HOLDOUT_RATIO) -> Column:
    """Multiply a count by ``ratio`` and round down, using integer arithmetic to avoid floating-point error."""
    _validate_ratio(ratio)
    fraction = Fraction(ratio).limit_denominator()
    return expr(f"{count_column} * {fraction.numerator} DIV {fraction.denominator}")


def mark_holdout(
    df: DataFrame,
    by: Sequence[str],
    keys: Sequence[str],
    salt: str,
    ratio: float = HOLDOUT_RATIO,
    seed: int = SEED,
) -> DataFrame:
    """Apply :func:`mark_exact_sample` with a quota of ``ratio`` times each group's size, rounded down."""
    quota = holdout_size("n_records", ratio)
    return mark_exact_sample(
        df, by, keys, lambda sizes: sizes.withColumn("quota", quota), salt, seed
    )


def validation_split(
    df: DataFrame,
    keys: Sequence[str],
    ratio: float = HOLDOUT_RATIO,
    seed: int = SEED,
    by: Sequence[str] = ("dataset",),
) -> DataFrame:
    """Add ``phase`` (``train`` or ``valid``) and the group's exact split sizes, ``n_train`` and ``n_valid``."""
    return mark_holdout(df, by, keys, VALIDATION_DRAW, ratio, seed).select(
        *df.columns,
        (col("n_records") - col("quota")).alias("n_train"),
        col("quota").alias("n_valid"),
        when(col("chosen"), "valid").otherwise("train").alias("phase"),
    )


def stratified_split(
    df: DataFrame,
    keys: Sequence[str],
    test_ratio: float = HOLDOUT_RATIO,
    seed: int = SEED,
) -> DataFrame:
    """Add ``class_size`` and ``split``, which is ``test`` for an exact fraction of every class."""
    return mark_holdout(df, ["label"], keys, TEST_DRAW, test_ratio, seed).select(
        *df.columns,
        col("n_records").alias("class_size"),
        when(col("chosen"), "test").otherwise("train").alias("split"),
    )


def random_split(
    keys: Sequence[str], test_ratio: float = HOLDOUT_RATIO, seed: int = SEED
) -> Column:
    """Assign each record independently to ``test`` with probability ``test_ratio``, otherwise to ``train``."""
    _validate_ratio(test_ratio)
    return when(random_fraction(keys, TEST_DRAW, seed) < test_ratio, "test").otherwise(
        "train"
    )


def sample_per_group(
    df: DataFrame, by: Sequence[str], keys: Sequence[str], n_rows: int, seed: int = SEED
) -> DataFrame:
    """Sample up to ``n_rows`` random rows per group, numbered by a zero-based ``slot``.

    For up to 1,000 rows, Spark applies the window group limit in each task before the shuffle.
    """
    window = Window.partitionBy(*by).orderBy(random_long(keys, "peek", seed), *keys)
    sampled = df.withColumn("slot", row_number().over(window)).filter(
        col("slot") <= n_rows
    )
    return sampled.withColumn("slot", col("slot") - 1)


def _validate_ratio(ratio: float) -> None:
    if not 0 <= ratio <= 1:
        raise ValueError(f"a ratio must lie between 0 and 1, got {ratio}")

"""Class counts and two ways to handle class imbalance: loss weights and an undersampling cap.

Only :func:`count_by_class` aggregates the records, and its count is partially aggregated before the
shuffle. The window functions in the other operators run over one row per class.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    expr,
    least,
    nth_value,
    zeroifnull,
)

TABLE_KEY = ("dataset", "split")


def count_by_class(df: DataFrame, by: Sequence[str] = TABLE_KEY) -> DataFrame:
    """Count the rows per group and label as ``n_records``."""
    return df.groupBy(*by, "label").agg(count("*").alias("n_records"))


def with_class_weights(sizes: DataFrame, by: Sequence[str] = ("dataset",)) -> DataFrame:
    """Add the balanced ``weight`` N / (K * n), for N records in the K classes present in the group."""
    group_window = Window.partitionBy(*by)
    return sizes.withColumn(
        "weight", avg("n_records").over(group_window) / col("n_records")
    )


def compute_training_weights(df: DataFrame) -> DataFrame:
    """Compute the size and balanced weight of each class in each dataset's training split."""
    return with_class_weights(
        count_by_class(df.filter(col("split") == "train"), ["dataset"])
    )


def with_cap(sizes: DataFrame, by: Sequence[str] = TABLE_KEY) -> DataFrame:
    """Add the group's ``second_largest`` class size, its ``cap`` and each class's ``quota``.

    The cap is half the second-largest size, rounded down; tied sizes are ranked separately. Each quota
    is the class size limited to the cap. A single-class group has a null cap and a quota of 0.
    """
    size_desc_window = Window.partitionBy(*by).orderBy(desc("n_records"))
    group_window = size_desc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        sizes.withColumn("second_largest", nth_value("n_records", 2).over(group_window))
        .withColumn("cap", expr("second_largest DIV 2"))
        .withColumn("quota", least("n_records", zeroifnull("cap")))
    )

"""Accuracy, Matthews correlation and F1 for any grouping, all derived from confusion matrix counts.

``counts`` has columns ``label``, ``prediction`` and ``n_records``; a count may be split across rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

METRICS = ("accuracy", "mcc", "weighted_f1")
SUMMARY_SCHEMA = "n_records bigint, accuracy double, mcc double, weighted_f1 double"


def confusion(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Aggregate the counts to one row per group, ``label`` and ``prediction``."""
    return counts.groupBy(*by, "label", "prediction").agg(
        F.sum("n_records").alias("n_records")
    )


def compute_class_totals(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ``n_true``, ``n_predicted``, ``n_correct`` and ``f1`` for each true or predicted class."""
    exploded = counts.withColumn(
        "class_index", expr("explode(array_distinct(array(label, prediction)))")
    )
    totals = exploded.groupBy(*by, "class_index").agg(
        _count_records_where("class_index = label").alias("n_true"),
        _count_records_where("class_index = prediction").alias("n_predicted"),
        _count_records_where("label = prediction").alias("n_correct"),
    )
    return totals.withColumn("f1", expr("2 * n_correct / (n_true + n_predicted)"))


def class_f1(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return :func:`compute_class_totals` with the group's ``weighted_f1`` added to each row."""
    group_window = Window.partitionBy(*by)
    weighted_f1 = expr("sum(n_true * f1)").over(group_window) / F.sum("n_true").over(
        group_window
    )
    return compute_class_totals(counts, by).withColumn("weighted_f1", weighted_f1)


def accuracy(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ``n_records``, ``n_correct`` and ``accuracy`` per group."""
    totals = counts.groupBy(*by).agg(
        F.sum("n_records").alias("n_records"),
        _count_records_where("label = prediction").alias("n_correct"),
    )
    return totals.withColumn("accuracy", expr("n_correct / n_records"))


def summarize_metrics(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ``n_records`` and the ``METRICS`` per group; ``mcc`` is 0 where it is undefined."""
    # Use decimals: squared counts overflow 64-bit integers, and doubles lose precision when subtracting them.
    decimal_totals = compute_class_totals(counts, by).selectExpr(
        "*",
        "CAST(n_true AS decimal(19)) AS t",
        "CAST(n_predicted AS decimal(19)) AS p",
        "CAST(n_correct AS decimal(19)) AS c",
    )
    mcc_sql = """zeroifnull(try_divide(
        double(sum(c) * sum(t) - sum(p * t)),
        sqrt(double(sum(t) * sum(t) - sum(p * p)) * double(sum(t) * sum(t) - sum(t * t)))
    ))"""
    return decimal_totals.groupBy(*by).agg(
        expr("sum(n_true) AS n_records"),
        expr("sum(n_correct) / sum(n_true) AS accuracy"),
        expr(f"greatest(-1, least(1, {mcc_sql})) AS mcc"),
        expr("sum(n_true * f1) / sum(n_true) AS weighted_f1"),
    )


def evaluate(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Apply :func:`summarize_metrics` to record-level rows of ``label`` and ``prediction``."""
    return summarize_metrics(predictions.withColumn("n_records", lit(1)), by)


def _count_records_where(condition: str) -> Column:
    return expr(f"sum(if({condition}, n_records, 0))")

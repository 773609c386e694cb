"""Operators on stored class scores: ``beat_id``, ``view_name``, ``logits`` and ``scored_at``.

A beat may be rescored, and the latest row is used even if its logits are invalid. Deduplication
uses an aggregation, so any number of duplicates are combined map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_size,
    col,
    count,
    isnull,
    max_by,
    when,
)

from signalframe.datasets import VIEWS
from signalframe.functions.arrays import explode_indexed, finite_or_null, log_normalizer
from signalframe.runtime import broadcast_if_small
from signalframe.sources.keyed_table import KeyedTable
from signalframe.sources.tables import SCHEMAS

SCORE_KEY = ("beat_id", "view_name")


def get_latest_logits(view_logits: DataFrame) -> DataFrame:
    """Return the latest row for each beat and view."""
    return view_logits.groupBy(*SCORE_KEY).agg(
        max_by("logits", "scored_at").alias("logits"),
        F.max("scored_at").alias("scored_at"),
    )


def pivot_view_logits(view_logits: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Pivot to one row per beat with its latest ``raw_logits`` and ``spec_logits``, null if missing or invalid."""

    def latest_logits(view: str):
        return max_by("logits", when(col("view_name") == view, col("scored_at")))

    return view_logits.groupBy("beat_id").agg(
        *(
            finite_or_null(latest_logits(view)).alias(f"{view}_logits")
            for view in VIEWS
        ),
        *extra_aggregates,
    )


def with_both_logits(
    beats: DataFrame, view_logits: DataFrame, class_names: DataFrame
) -> DataFrame:
    """Join the latest logits of both views, keeping only beats where each has one finite logit per class."""
    class_counts = class_names.groupBy("dataset").agg(count("*").alias("n_classes"))
    raw_size = array_size("raw_logits")
    spec_size = array_size("spec_logits")
    return (
        beats.join(pivot_view_logits(view_logits), "beat_id")
        .join(broadcast_if_small(class_counts), "dataset")
        .filter((raw_size == col("n_classes")) & (spec_size == col("n_classes")))
        .drop("n_classes")
    )


def explode_class_scores(df: DataFrame, scores_column: str) -> DataFrame:
    """Explode an array of finite scores into rows of ``class_index``, ``logit`` and ``log_probability``."""
    max_logit = col("_top")
    normalized = df.withColumn("_top", array_max(scores_column).cast("double"))
    normalized = normalized.withColumn(
        "_normalizer", log_normalizer(scores_column, max_logit)
    )
    return (
        explode_indexed(
            normalized, col(scores_column).cast("array<double>"), "class_index", "logit"
        )
        .withColumn("log_probability", col("logit") - max_logit - col("_normalizer"))
        .drop(scores_column, "_top", "_normalizer")
    )


def logits_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the keyed table that stores the latest scores for each beat and view."""
    return KeyedTable(spark, path, SCHEMAS["view_logits"], SCORE_KEY)


def upsert_logits(table: KeyedTable, updates: DataFrame) -> None:
    """Insert new keys and update existing keys that have a later ``scored_at``. The upsert is idempotent."""
    existing = table.read().select(*SCORE_KEY, col("scored_at").alias("stored_at"))
    candidates = get_latest_logits(updates).join(existing, list(SCORE_KEY), "left")
    table.upsert(
        candidates.filter(isnull("stored_at") | (col("scored_at") > col("stored_at")))
    )

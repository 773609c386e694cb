"""Random ranking, class downsampling and dataset splitting jobs. Results are deterministic for a given seed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from signalframe.datasets import HOLDOUT_RATIO, SEED
from signalframe.operators import sampling
from signalframe.operators.beats import filter_known_labels
from signalframe.operators.classes import TABLE_KEY
from signalframe.operators.lines import LINE_KEY
from signalframe.operators.ranking import with_random_rank
from signalframe.plans.inputs import (
    read_listed_beats,
    read_pooled_lines,
    read_training_ids,
)
from signalframe.runtime import checkpoint_rows, materialize, create_work_dir
from signalframe.sources.tables import read_table

BEAT_COLUMNS = ("beat_id", *TABLE_KEY, "label")


def class_random_rank(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Rank the beats within each class in random order."""
    beats = read_listed_beats(spark, data_dir)
    ranked = with_random_rank(
        beats, [*TABLE_KEY, "label"], ["beat_id"], sampling.CAP_DRAW, seed
    )
    return ranked.selectExpr(
        *BEAT_COLUMNS, "group_size AS class_size", "rank AS random_rank"
    )


def class_cap_downsample(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Downsample each class to an exact cap, write the sample, and return the beats with a ``kept`` flag."""
    beats = read_table(spark, data_dir, "beats")
    class_names = read_table(spark, data_dir, "class_names")
    known_label_beats = filter_known_labels(
        beats.withColumn("stored_label", col("label")), class_names
    )
    flagged = sampling.cap_classes(known_label_beats, ["beat_id"], seed)
    sampled = (
        flagged.filter("kept")
        .withColumn("label", col("stored_label"))
        .select(beats.columns)
    )
    materialize(
        sampled,
        f"{output_dir or create_work_dir(spark, 'prepared')}/reduced",
        partition_by=TABLE_KEY,
    )
    return flagged.select(*BEAT_COLUMNS, "quota", "kept")


def approx_class_downsample(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Cap class sizes approximately using Bernoulli sampling."""
    flagged = sampling.approx_cap_classes(
        read_listed_beats(spark, data_dir), ["beat_id"], seed
    )
    return flagged.select(*BEAT_COLUMNS, "keep_rate", "kept")


def random_split(
    spark: SparkSession,
    data_dir: str,
    test_ratio: float = HOLDOUT_RATIO,
    seed: int = SEED,
) -> DataFrame:
    """Assign each pooled line independently to the train or test split."""
    split = sampling.random_split(LINE_KEY, test_ratio, seed)
    return read_pooled_lines(spark, data_dir).select(
        *LINE_KEY, "label", split.alias("split")
    )


def stratified_split(
    spark: SparkSession,
    data_dir: str,
    test_ratio: float = HOLDOUT_RATIO,
    seed: int = SEED,
) -> DataFrame:
    """Split the pooled lines into train and test, stratified by label to preserve class proportions."""
    labelled = checkpoint_rows(
        read_pooled_lines(spark, data_dir).select(*LINE_KEY, "label")
    )
    return sampling.stratified_split(labelled, LINE_KEY, test_ratio, seed)


def validation_split(
    spark: SparkSession,
    data_dir: str,
    valid_ratio: float = HOLDOUT_RATIO,
    seed: int = SEED,
) -> DataFrame:
    """Hold out an exact fraction of each dataset's training beats for validation."""
    return sampling.validation_split(
        read_training_ids(spark, data_dir), ["beat_id"], valid_ratio, seed
    )

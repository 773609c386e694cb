"""Input table readers shared across jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from signalframe.datasets import PTBDB
from signalframe.operators.beats import (
    filter_finite_beats,
    filter_known_labels,
    filter_usable_beats,
)
from signalframe.operators.lines import filter_by_source, parse_lines
from signalframe.sources.archives import read_zip_folder
from signalframe.sources.csv_files import read_csv_folders
from signalframe.sources.files import HadoopFileSystem
from signalframe.sources.model_store import ModelStore
from signalframe.sources.tables import SCHEMAS, read_table, table_path
from signalframe.training.corpus import Corpus


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``csv_lines`` table, falling back to raw CSV files if ``data_dir`` contains no tables."""
    if _contains_tables(spark, data_dir):
        return read_table(spark, data_dir, "csv_lines")
    return read_csv_folders(spark, data_dir)


def read_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``archives`` table, falling back to raw zip files if ``data_dir`` contains no tables."""
    if _contains_tables(spark, data_dir):
        return read_table(spark, data_dir, "archives")
    return read_zip_folder(spark, data_dir)


def read_finite_beats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the beats whose samples are all finite, regardless of label."""
    return filter_finite_beats(read_table(spark, data_dir, "beats"))


def read_listed_beats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ID, dataset, split and label of beats with a known label. Sample columns are not read."""
    beats = read_table(spark, data_dir, "beats").select(
        "beat_id", "dataset", "split", "label"
    )
    return filter_known_labels(beats, read_table(spark, data_dir, "class_names"))


def read_usable_beats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the beats with finite samples and a known label."""
    return filter_usable_beats(
        read_table(spark, data_dir, "beats"), read_table(spark, data_dir, "class_names")
    )


def read_corpus(
    spark: SparkSession,
    data_dir: str,
    datasets: Sequence[str] | None = None,
    reduced: bool = False,
) -> Corpus:
    """Build a train/test corpus from the usable beats of the given datasets (all by default)."""
    class_names = read_table(spark, data_dir, "class_names")
    beats = filter_usable_beats(read_table(spark, data_dir, "beats"), class_names)
    return Corpus.from_beats(beats, class_names, datasets, reduced)


def read_beat_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the mapping from beat ID to dataset."""
    return read_table(spark, data_dir, "beats").select("beat_id", "dataset")


def read_training_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ID and dataset of every training beat, without validating samples or labels."""
    return (
        read_table(spark, data_dir, "beats")
        .filter(col("split") == "train")
        .select("beat_id", "dataset")
    )


def read_pooled_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the valid lines of the per-class files. The label comes from the line, never from the file name."""
    return parse_lines(filter_by_source(read_lines(spark, data_dir), PTBDB.sources))


def open_model_store(spark: SparkSession, data_dir: str) -> ModelStore:
    """Open the store of pretrained models in ``data_dir``."""
    return ModelStore(spark, table_path(data_dir, "model_tensors"))


def _contains_tables(spark: SparkSession, data_dir: str) -> bool:
    fs = HadoopFileSystem(spark)
    return any(fs.exists(table_path(data_dir, name)) for name in SCHEMAS)

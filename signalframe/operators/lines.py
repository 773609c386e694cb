"""Operators on a table of CSV lines with columns ``file_path``, ``line_no`` and ``line_text``."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    get,
    isnotnull,
    isnull,
    lit,
    posexplode,
    split,
    when,
)

from signalframe.datasets import FEATURE_PREFIX, SIGNAL_LENGTH
from signalframe.functions import csv_fields, naming
from signalframe.functions.arrays import prevent_filter_pushdown
from signalframe.runtime import prepare_lookup, spread

LINE_KEY = ("file_path", "line_no")


def filter_by_source(lines: DataFrame, sources: Iterable[str]) -> DataFrame:
    """Return the lines of all files whose source name is in ``sources``, keeping duplicates."""
    return lines.filter(naming.source_name("file_path").isin(*sources))


def validate_lines(lines: DataFrame) -> DataFrame:
    """Add ``label`` and ``signal`` to every line; both are null if the line is invalid."""
    numbers = col("numbers")
    return (
        spread(lines, *LINE_KEY)
        .withColumn(
            "numbers",
            prevent_filter_pushdown(csv_fields.parse_numeric_fields(col("line_text"))),
        )
        .withColumn("label", csv_fields.extract_valid_label(numbers))
        .withColumn(
            "signal", when(isnotnull("label"), csv_fields.extract_samples(numbers))
        )
        .drop("numbers")
    )


def filter_valid_lines(validated_lines: DataFrame) -> DataFrame:
    """Return the lines that passed validation, without ``line_text``."""
    return validated_lines.filter(isnotnull("label")).drop("line_text")


def filter_invalid_lines(validated_lines: DataFrame) -> DataFrame:
    """Return the lines that failed validation, with ``reason``, ``n_fields`` and ``bad_index``.

    The reason is the first match among ``blank``, ``field_count``, ``bad_sample`` and ``bad_label``.
    For the last two, ``bad_index`` is the 0-based index of the first invalid field.
    """
    text = col("line_text")
    n_fields = col("n_fields")
    bad_index = col("bad_index")
    first_bad_field = coalesce(
        csv_fields.find_first_invalid_sample(text), lit(SIGNAL_LENGTH)
    )
    reason = (
        when(n_fields == 0, "blank")
        .when(n_fields != csv_fields.N_FIELDS, "field_count")
        .when(bad_index < SIGNAL_LENGTH, "bad_sample")
        .otherwise("bad_label")
    )
    return (
        validated_lines.filter(isnull("label"))
        .drop("label", "signal")
        .withColumn(
            "n_fields",
            when(csv_fields.is_blank(text), 0).otherwise(csv_fields.field_count(text)),
        )
        .withColumn("bad_index", when(n_fields == csv_fields.N_FIELDS, first_bad_field))
        .withColumn("reason", reason)
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Return the valid lines, with ``label`` and ``signal`` in place of ``line_text``."""
    return filter_valid_lines(validate_lines(lines))


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Return one row per column of each file, with its name, inferred type and number of empty fields.

    The first non-blank line determines a file's column count. One scan is enough: a column is part
    of the schema if and only if it first appears on the same line as column 0.
    """
    non_blank_lines = spread(lines, *LINE_KEY).filter(
        ~csv_fields.is_blank(col("line_text"))
    )
    fields = non_blank_lines.select(
        *LINE_KEY, posexplode(split("line_text", ",")).alias("column_index", "field")
    )
    column_stats = (
        fields.withColumn("type", csv_fields.infer_field_type(col("field")))
        .groupBy("file_path", "column_index")
        .agg(
            F.min("line_no").alias("first_line"),
            count("*").alias("n_present"),
            count("type").alias("n_filled"),
            F.max("type").alias("type"),
        )
    )
    file_window = Window.partitionBy("file_path")
    index = col("column_index")
    feature_name = concat(lit(FEATURE_PREFIX), index.cast("string"))
    type_name = coalesce(get(lit(list(csv_fields.FIELD_TYPES)), "type"), lit("string"))
    return (
        column_stats.withColumn(
            "in_width", col("first_line") == F.min("first_line").over(file_window)
        )
        .filter("in_width")
        .select(
            "file_path",
            index,
            when(index == F.max(index).over(file_window), "label")
            .otherwise(feature_name)
            .alias("column_name"),
            type_name.alias("data_type"),
            (F.max("n_present").over(file_window) - col("n_filled")).alias("n_empty"),
        )
    )


def extract_file_metadata(lines: DataFrame) -> DataFrame:
    """Return one row per file with its parsed file name, its line count and its dataset's first file."""
    paths = lines.select(
        "file_path", naming.extract_dataset_name("file_path").alias("dataset")
    )
    first_files = paths.groupBy("dataset").agg(F.min("file_path").alias("first_file"))
    line_counts = paths.groupBy("file_path", "dataset").agg(count("*").alias("n_lines"))
    return line_counts.join(prepare_lookup(first_files), "dataset").select(
        "file_path",
        naming.source_name("file_path").alias("source_name"),
        "dataset",
        naming.extract_variant_name("file_path").alias("variant"),
        "first_file",
        "n_lines",
    )

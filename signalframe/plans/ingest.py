"""Jobs that ingest raw input data: zip archives and headerless CSV lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from signalframe.functions import naming
from signalframe.operators.lines import (
    LINE_KEY,
    validate_lines,
    infer_column_types,
    extract_file_metadata,
    parse_lines,
    filter_invalid_lines,
)
from signalframe.plans.inputs import read_archives, read_lines, read_pooled_lines
from signalframe.runtime import materialize, create_work_dir
from signalframe.sources.archives import extract_members, read_member_lines


def unpack_archives(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract archive members into their dataset directories and return the status of each member."""
    return extract_members(
        read_archives(spark, data_dir), output_dir or create_work_dir(spark, "unpacked")
    )


def archive_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the valid lines of all routed archive members into labelled signals, without extracting to disk."""
    beats = parse_lines(read_member_lines(read_archives(spark, data_dir)))
    return beats.select(*LINE_KEY, "dataset", "label", "signal")


def parse_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each valid CSV line into a label and a signal."""
    return parse_lines(read_lines(spark, data_dir)).select(*LINE_KEY, "label", "signal")


def quarantine_csv_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write invalid lines and their raw text to quarantine, and return the rejection reason for each."""
    invalid_lines = filter_invalid_lines(validate_lines(read_lines(spark, data_dir)))
    quarantine_df = materialize(
        invalid_lines, f"{output_dir or create_work_dir(spark, 'ingest')}/quarantine"
    )
    return quarantine_df.select(*LINE_KEY, "reason", "n_fields", "bad_index")


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign column names and infer column types for each file."""
    return infer_column_types(read_lines(spark, data_dir))


def source_naming(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each file's source, dataset and variant from its name."""
    return extract_file_metadata(read_lines(spark, data_dir))


def union_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the per-class files into one table, keeping duplicate rows."""
    dataset = naming.extract_dataset_name("file_path").alias("dataset")
    return read_pooled_lines(spark, data_dir).select(dataset, "label", "signal")


def distinct_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact counts of valid lines and distinct (label, signal) pairs per dataset."""
    beats = parse_lines(read_lines(spark, data_dir))
    row_counts = beats.groupBy(
        naming.extract_dataset_name("file_path").alias("dataset"), "label", "signal"
    ).count()
    return row_counts.groupBy("dataset").agg(
        F.sum("count").alias("n_records"), count("*").alias("n_distinct")
    )

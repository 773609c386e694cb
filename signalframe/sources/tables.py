"""Input table schemas and helpers for reading and writing Parquet."""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from signalframe.datasets import FEATURE_COLUMNS
from signalframe.sources.files import HadoopFileSystem

FLAT_SCHEMA = ", ".join(f"{name} double" for name in (*FEATURE_COLUMNS, "label"))

SCHEMAS = {
    "archives": "archive_id bigint, zip_bytes binary, fetched_at timestamp",
    "csv_lines": "file_path string, line_no bigint, line_text string, written_at timestamp",
    "beats": f"beat_id bigint, dataset string, split string, {FLAT_SCHEMA}",
    "traces": "trace_id bigint, samples array<float>",
    "class_names": "dataset string, label int, class_code string, class_name string",
    "model_tensors": "dataset string, model string, tensor string, shape array<int>, weights array<float>",
    "view_logits": "beat_id bigint, view_name string, logits array<float>, scored_at timestamp",
    "view_features": "beat_id bigint, view_name string, hidden array<float>",
    "training_runs": (
        "run_id bigint, dataset string, model string, reduced boolean, validated boolean, "
        "loss_weights array<double>, started_at timestamp"
    ),
    "batch_outputs": (
        "run_id bigint, epoch int, phase string, batch_no bigint, slot int, label int, "
        "logits array<float>, logged_at timestamp"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table: a Parquet file or directory named after the table."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the input tables in ``SCHEMAS``.

    The ``beats`` schema is inferred from the files. With an explicit schema, a missing sample column
    would be read as nulls and silently make every beat unusable.
    """
    reader = spark.read if name == "beats" else spark.read.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def require_columns(df: DataFrame, required_cols: Iterable[str]) -> None:
    """Raise ``ValueError`` listing any required columns missing from ``df``."""
    existing_cols = set(df.columns)
    missing_cols = [name for name in required_cols if name not in existing_cols]
    if missing_cols:
        raise ValueError(f"missing columns: {', '.join(missing_cols)}")


def create_local_table(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame from driver-side rows, such as model parameters."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def read_table_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a job's output table, or return an empty DataFrame if it does not exist yet."""
    if not HadoopFileSystem(spark).exists(path):
        return create_local_table(spark, [], schema)
    return (
        spark.read.schema(schema)
        .parquet(path)
        .select(*StructType.fromDDL(schema).names)
    )


def overwrite_partitions(df: DataFrame, path: str, *partition_cols: str) -> None:
    """Overwrite only the partitions present in ``df``, using dynamic partition overwrite."""
    df.write.option("partitionOverwriteMode", "dynamic").parquet(
        path, mode="overwrite", partitionBy=partition_cols
    )

"""Read headerless CSV files as named columns (well-formed files only) or as numbered raw lines."""

from __future__ import annotations

import posixpath
from urllib.parse import unquote, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    substr,
    url_decode,
    when,
)

from signalframe.datasets import FEATURE_PREFIX
from signalframe.runtime import broadcast_if_small, materialize, create_work_dir
from signalframe.sources.extraction_ledger import ExtractionLedger
from signalframe.sources.files import HadoopFileSystem


def read_labelled_csv(
    spark: SparkSession, *paths: str, n_columns: int | None = None
) -> DataFrame:
    """Read well-formed CSV files as ``feat_c0``, ``feat_c1``, ... and ``label``.

    Files are unioned by position and must have the same number of columns. With ``n_columns``, all
    columns are doubles. Without it, the schema is inferred, which takes an extra pass. A malformed
    line fails the job; read such files with :func:`read_csv_folders` instead.
    """
    reader = spark.read.options(
        mode="FAILFAST",
        lineSep="\n",
        ignoreLeadingWhiteSpace=True,
        ignoreTrailingWhiteSpace=True,
    )
    schema = (
        ", ".join(f"_c{index} double" for index in range(n_columns))
        if n_columns
        else None
    )
    df = reader.csv(list(paths), schema, inferSchema=schema is None)
    return df.toDF(
        *(f"{FEATURE_PREFIX}{index}" for index in range(len(df.columns) - 1)), "label"
    )


def read_csv_folders(spark: SparkSession, *directories: str) -> DataFrame:
    """Read all files under the directories as ``file_path``, ``line_no`` and ``line_text``.

    Paths are relative to the directories' common ancestor, so moving the input does not affect random
    sampling. Large files are split into blocks that are read in parallel. Block boundaries depend on
    the cluster size at scan time, so the files are scanned once and their lines are materialized. The
    line counts of the materialized blocks then give each block's starting line number. In a directory
    of extracted archives, files superseded by a later extraction are excluded.
    """
    fs = HadoopFileSystem(spark)
    for directory in directories:
        fs.check_input(directory)
    base_path = posixpath.commonpath(
        [_resolve_folder_path(fs, directory) for directory in directories]
    )

    lines_df = spark.read.text(
        list(directories), lineSep="\n", recursiveFileLookup=True
    ).select(
        col("_metadata.file_path").alias("uri"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("position"),
        col("value").alias("line_text"),
    )
    work_dir = create_work_dir(spark, "lines")
    lines_df = materialize(lines_df, f"{work_dir}/lines")
    cumulative_window = Window.partitionBy("uri").orderBy("block")
    blocks_df = (
        lines_df.groupBy("uri", "block")
        .agg(count("*").alias("n_lines"), F.max("position").alias("last_position"))
        .select(
            "uri",
            "block",
            _relative_path(col("uri"), base_path).alias("file_path"),
            (F.sum("n_lines").over(cumulative_window) - col("last_position")).alias(
                "shift"
            ),
        )
    )
    for ledger in filter(
        None, (ExtractionLedger.covering(spark, directory) for directory in directories)
    ):
        superseded_path = concat(
            lit(f"{_resolve_folder_path(fs, ledger.target)}/"), "stored_path"
        )
        blocks_df = blocks_df.join(
            ledger.superseded(),
            _decode_uri_path(col("uri")) == superseded_path,
            "left_anti",
        )
    return lines_df.join(
        broadcast_if_small(materialize(blocks_df, f"{work_dir}/blocks")),
        ["uri", "block"],
    ).select(
        "file_path", (col("position") + col("shift")).alias("line_no"), "line_text"
    )


def _resolve_folder_path(fs: HadoopFileSystem, directory: str) -> str:
    return unquote(urlsplit(fs.uri(directory)).path)


def _decode_uri_path(uri: Column) -> Column:
    encoded_path = regexp_replace(uri, r"^[^:]+:(//[^/]*)?", "")
    return url_decode(replace(encoded_path, lit("+"), lit("%2B")))


def _relative_path(uri: Column, base_path: str) -> Column:
    path = _decode_uri_path(uri)
    relative_path = substr(path, lit(len(base_path.rstrip("/")) + 2))
    return when(path == base_path, posixpath.basename(base_path)).otherwise(
        relative_path
    )

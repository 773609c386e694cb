"""Storage for prepared data: beat tables, class weights and a manifest per dataset.

    tables/dataset=D/split=S/variant=V/   one Parquet table: feat_c0 ... feat_c186, label, and the key
    class_weights/dataset=D/              label, n_records, weight, sorted by label
    manifests/D.json                      counts and the dataset's completion status
    archive_report/                       unreadable archives and unused members, if archives were read

All tables share one schema. Rows are keyed by their source ``file_path`` and ``line_no``, so random
sampling, such as the validation split, is reproducible when a dataset is prepared again.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from signalframe.datasets import FEATURE_COLUMNS, Dataset, Table
from signalframe.sources.files import HadoopFileSystem
from signalframe.sources.tables import (
    create_local_table,
    read_table_or_empty,
    overwrite_partitions,
)

ROW_TYPES = dict.fromkeys(FEATURE_COLUMNS, "float")
ROW_TYPES |= {"label": "double", "file_path": "string", "line_no": "bigint"}
ROW_SCHEMA = ", ".join(map(" ".join, ROW_TYPES.items()))
TABLES_SCHEMA = f"dataset string, split string, variant string, {ROW_SCHEMA}"
WEIGHTS_SCHEMA = "dataset string, label int, n_records bigint, weight double"


class PreparedStore:
    """Prepared tables, readable individually or as one table partitioned by dataset, split and variant.

    Writing a table invalidates its dataset's manifest, because derived weights and reduced tables become stale.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.archive_report = f"{root}/archive_report"
        self._files = HadoopFileSystem(spark)

    def table_path(self, table: Table) -> str:
        """Return a table's partition directory."""
        return f"{self.root}/tables/dataset={table.dataset}/split={table.split}/variant={table.variant}"

    def write_table(self, table: Table, flat_df: DataFrame) -> None:
        """Overwrite one table, even if ``flat_df`` is empty. Other tables' files are not modified."""
        self._void_manifests([table.dataset])
        _cast_to_row_schema(flat_df).write.parquet(
            self.table_path(table), mode="overwrite"
        )

    def write_tables(self, tables: Sequence[Table], flat_df: DataFrame) -> None:
        """Overwrite the given tables in one partitioned write, truncating any that receive no rows."""
        self._void_manifests({table.dataset for table in tables})
        previous_files = {
            table: self._files.names(self.table_path(table)) for table in tables
        }
        overwrite_partitions(
            _cast_to_row_schema(flat_df, *Table._fields),
            f"{self.root}/tables",
            *Table._fields,
        )
        for table, file_names in previous_files.items():
            if self._files.names(self.table_path(table)) == file_names:
                self.write_table(table, create_local_table(self.spark, [], ROW_SCHEMA))

    def write_beats(self, beats_df: DataFrame) -> None:
        """Overwrite the ``full`` variant of each dataset and split present in ``beats_df``."""
        manifest_files = self._files.names(f"{self.root}/manifests")
        self._void_manifests(
            name.removesuffix(".json")
            for name in manifest_files
            if name.endswith(".json")
        )
        flat_df = beats_df.selectExpr(
            "*", "'full' AS variant", "'beats' AS file_path", "beat_id AS line_no"
        )
        overwrite_partitions(
            _cast_to_row_schema(flat_df, *Table._fields),
            f"{self.root}/tables",
            *Table._fields,
        )

    def has_table(self, table: Table) -> bool:
        """Return whether the table has been written, even if it is empty."""
        return any(
            name.endswith(".parquet")
            for name in self._files.names(self.table_path(table))
        )

    def table(self, table: Table) -> DataFrame:
        """Read a single table."""
        return self.spark.read.schema(ROW_SCHEMA).parquet(self.table_path(table))

    def tables(self) -> DataFrame:
        """Read all tables, including the dataset, split and variant partition columns."""
        return read_table_or_empty(
            self.spark, f"{self.root}/tables", TABLES_SCHEMA
        ).fillna("", Table._fields)

    def located_rows(self) -> DataFrame:
        """Read all tables, adding each row's Parquet ``file`` and its ``row_index`` within that file."""
        df = self.spark.read.schema(TABLES_SCHEMA).parquet(f"{self.root}/tables")
        return df.selectExpr("*", "_metadata.file_path AS file", "_metadata.row_index")

    def write_weights(self, dataset: str, weights_df: DataFrame) -> None:
        """Overwrite a dataset's class weights with its rows from ``weights_df``, one per class."""
        dataset_weights_df = weights_df.filter(col("dataset") == dataset).select(
            "label", "n_records", "weight"
        )
        dataset_weights_df.coalesce(1).sortWithinPartitions("label").write.parquet(
            self._weights_path(dataset), "overwrite"
        )

    def weights(self) -> DataFrame:
        """Read the class weights of all datasets."""
        return read_table_or_empty(
            self.spark, f"{self.root}/class_weights", WEIGHTS_SCHEMA
        )

    def write_manifest(self, dataset: str, manifest: dict) -> None:
        """Overwrite a dataset's manifest."""
        self._files.write_text(
            self._manifest_path(dataset), json.dumps(manifest, indent=2)
        )

    def manifest(self, dataset: str) -> dict:
        """Read a dataset's manifest, returning an empty dict if it is missing or partially written."""
        path = self._manifest_path(dataset)
        try:
            return (
                json.loads(self._files.read_text(path))
                if self._files.exists(path)
                else {}
            )
        except json.JSONDecodeError:
            return {}

    def is_complete(self, dataset: Dataset) -> bool:
        """Return whether all outputs exist and are consistent. Directory existence alone is not enough."""
        weights_path = self._weights_path(dataset.name)
        has_valid_manifest = "tables" in self.manifest(dataset.name)
        return (
            has_valid_manifest
            and all(map(self.has_table, dataset.tables))
            and self._files.is_committed(weights_path)
        )

    def is_finished(self, dataset: Dataset) -> bool:
        """Return whether the dataset is complete and none of its sources were missing."""
        return self.is_complete(dataset) and self.manifest(dataset.name)["finished"]

    def _void_manifests(self, datasets: Iterable[str]) -> None:
        for dataset in datasets:
            self.write_manifest(dataset, {"finished": False})

    def _weights_path(self, dataset: str) -> str:
        return f"{self.root}/class_weights/dataset={dataset}"

    def _manifest_path(self, dataset: str) -> str:
        return f"{self.root}/manifests/{dataset}.json"


def _cast_to_row_schema(flat_df: DataFrame, *extra_cols: str) -> DataFrame:
    return flat_df.selectExpr(
        *(f"{dtype}({name}) AS {name}" for name, dtype in ROW_TYPES.items()),
        *extra_cols,
    )

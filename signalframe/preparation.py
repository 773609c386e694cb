"""Transform raw CSV lines into the prepared tables and class weights used for training."""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    coalesce,
    col,
    concat_ws,
    isnotnull,
    lit,
    pmod,
    regexp_extract,
    when,
)

from signalframe.datasets import DATASETS, HOLDOUT_RATIO, SEED, Dataset, Table
from signalframe.functions import naming
from signalframe.functions.draws import random_long
from signalframe.operators.beats import flatten_signals
from signalframe.operators.classes import count_by_class, with_class_weights
from signalframe.operators.lines import (
    LINE_KEY,
    filter_valid_lines,
    validate_lines,
    filter_by_source,
)
from signalframe.operators.sampling import random_split, downsample_classes
from signalframe.runtime import collect_small, materialize, run_concurrently
from signalframe.sources.archives import read_members_and_lines
from signalframe.sources.prepared_store import PreparedStore
from signalframe.sources.tables import create_local_table

logger = logging.getLogger(__name__)

CLASS_SIZES_SCHEMA = "dataset string, label int, n_records bigint"


@dataclass(frozen=True)
class PreparationPipeline:
    """Pipeline that prepares ``datasets`` and writes them to ``store``.

    Each table is written as ``n_shards`` evenly sized files or, by default, as files of the session's
    advisory partition size. A source with no lines is logged as missing and prevents its dataset from
    being marked finished; with ``require_sources`` it raises an error.
    """

    store: PreparedStore
    datasets: Sequence[Dataset] = DATASETS
    test_ratio: float = HOLDOUT_RATIO
    seed: int = SEED
    n_shards: int | None = None
    require_sources: bool = False

    def __post_init__(self):
        if self.n_shards is not None and self.n_shards < 1:
            raise ValueError(
                f"the number of shards must be positive, got {self.n_shards}"
            )

    def run(
        self, read_lines: Callable[[], DataFrame], overwrite: bool = False
    ) -> list[str]:
        """Prepare the unfinished datasets, or all of them with ``overwrite``, and return their names.

        A dataset is marked finished by its manifest, which is written last. After an interruption,
        an unfinished dataset is rebuilt in full, so its tables stay consistent with each other. A
        dataset with a missing source is rebuilt when its input has changed. The input is not read
        if all datasets are finished.
        """
        pending = [
            dataset
            for dataset in self.datasets
            if overwrite or not self.store.is_finished(dataset)
        ]
        if pending:
            lines = read_lines()
            line_counts = self._count_lines(lines, pending)
            pending = [
                dataset
                for dataset in pending
                if overwrite or not self._is_current(dataset, line_counts)
            ]
        if pending:
            self.write_tables(
                lines, [table for dataset in pending for table in dataset.tables]
            )
            self._publish(pending, line_counts)
        else:
            logger.info("%s is already prepared", self.store.root)
        return [dataset.name for dataset in pending]

    def write_tables(self, lines: DataFrame, tables: Sequence[Table]) -> None:
        """Write the given tables without marking their datasets finished. Accepts raw or validated lines.

        A single pass parses the text and writes all full tables, which are then downsampled into the reduced ones.
        """
        source_lines = filter_by_source(lines, _list_sources(self.datasets))
        valid_df = filter_valid_lines(
            source_lines
            if "signal" in source_lines.columns
            else validate_lines(source_lines.select(*LINE_KEY, "line_text"))
        )
        routed_df = valid_df.withColumn("source", naming.source_name("file_path"))
        routed_df = routed_df.join(
            _build_source_mapping(lines, self.datasets), "source"
        )
        split = coalesce("split", random_split(LINE_KEY, self.test_ratio, self.seed))
        assigned_df = routed_df.withColumns({"split": split, "variant": lit("full")})
        self._write(
            [t for t in tables if t.variant == "full"],
            flatten_signals(assigned_df, *LINE_KEY, *Table._fields),
        )

        if reduced_tables := [table for table in tables if table.variant == "reduced"]:
            full_df = _filter_by_tables(
                self.store.tables(),
                [table._replace(variant="full") for table in reduced_tables],
            )
            downsampled_df = downsample_classes(full_df, LINE_KEY, self.seed)
            self._write(
                reduced_tables, downsampled_df.withColumn("variant", lit("reduced"))
            )

    def _write(self, tables: Sequence[Table], df: DataFrame) -> None:
        df = _filter_by_tables(df, tables)
        if self.n_shards:
            # Use one partition per table and shard, so a file's part number modulo n_shards is its shard number.
            table_names = lit(["/".join(table) for table in tables])
            table_no = array_position(table_names, concat_ws("/", *Table._fields))
            shard_no = pmod(random_long(LINE_KEY, "shard", self.seed), self.n_shards)
            partition_id = ((table_no - 1) * self.n_shards + shard_no).cast("int")
            self.store.write_tables(
                tables, df.repartitionById(len(tables) * self.n_shards, partition_id)
            )
        else:
            self.store.write_tables(tables, df.hint("rebalance", *Table._fields))

    def _count_lines(
        self, lines: DataFrame, datasets: Sequence[Dataset]
    ) -> dict[str, int]:
        by_source = filter_by_source(lines, _list_sources(datasets)).groupBy(
            naming.source_name("file_path")
        )
        line_counts = dict(collect_small(by_source.count(), "sources"))
        missing_sources = [
            source for source in _list_sources(datasets) if source not in line_counts
        ]
        if missing_sources and self.require_sources:
            raise FileNotFoundError(f"missing input: {', '.join(missing_sources)}")
        if missing_sources:
            logger.warning("missing input: %s", ", ".join(missing_sources))
        return line_counts

    def _is_current(self, dataset: Dataset, line_counts: dict[str, int]) -> bool:
        sources = self.store.manifest(dataset.name).get("sources", ())
        previous_counts = {
            entry["source"]: entry["valid"] + entry["invalid"] for entry in sources
        }
        current_counts = {
            source: line_counts[source]
            for source in dataset.sources
            if source in line_counts
        }
        return self.store.is_complete(dataset) and previous_counts == current_counts

    def _publish(
        self, datasets: Sequence[Dataset], line_counts: dict[str, int]
    ) -> None:
        """Count the stored records, then write each dataset's class weights and manifest."""
        spark = self.store.spark
        class_counts = Counter()
        valid_counts = Counter()
        stored_labels = _read_stored_labels(self.store).withColumn(
            "source", naming.source_name("file_path")
        )
        for row in collect_small(
            count_by_class(stored_labels, [*Table._fields, "source"]), "classes"
        ):
            class_counts[Table(*row[:3]), row.label] += row.n_records
            if row.variant == "full":
                valid_counts[row.dataset, row.source] += row.n_records

        def publish_dataset(dataset: Dataset) -> None:
            train_counts = _get_table_class_sizes(
                class_counts, Table(dataset.name, "train")
            )
            train_counts_df = create_local_table(
                spark,
                [(dataset.name, *entry) for entry in train_counts.items()],
                CLASS_SIZES_SCHEMA,
            )
            self.store.write_weights(dataset.name, with_class_weights(train_counts_df))
            present_sources = [
                source for source in dataset.sources if source in line_counts
            ]
            manifest = {
                "finished": len(present_sources) == len(dataset.sources),
                "sources": [
                    _describe_source(s, line_counts[s], valid_counts[dataset.name, s])
                    for s in present_sources
                ],
                "missing_sources": [
                    source
                    for source in dataset.sources
                    if source not in present_sources
                ],
                "tables": [
                    _describe_table(table, _get_table_class_sizes(class_counts, table))
                    for table in dataset.tables
                ],
            }
            self.store.write_manifest(dataset.name, manifest)

        run_concurrently(
            spark, [partial(publish_dataset, dataset) for dataset in datasets]
        )


def count_stored_by_class(store: PreparedStore) -> DataFrame:
    """Count the stored records per table and label, as ``n_records``."""
    return count_by_class(_read_stored_labels(store), Table._fields)


def count_stored_by_shard(store: PreparedStore, n_shards: int) -> DataFrame:
    """Count the stored records per table and ``shard_no``, as ``n_records``. Empty shards are omitted."""
    shard_no = regexp_extract("file", "/part-([0-9]+)[^/]*$", 1).cast("int") % n_shards
    by_shard = store.located_rows().groupBy(*Table._fields, shard_no.alias("shard_no"))
    return by_shard.agg(F.count("*").alias("n_records"))


def read_archive_lines(
    archives: DataFrame, report_path: str, datasets: Sequence[Dataset] = DATASETS
) -> DataFrame:
    """Read and validate the lines of archive members that match a source of their assigned dataset.

    The archives are scanned once. Unreadable archives and unused members are written to a table at
    ``report_path``, and their counts are logged.
    """
    source_mapping = _build_source_mapping(archives, datasets)
    is_line = isnotnull("line_no")
    extracted_df = materialize(
        validate_lines(read_members_and_lines(archives)).drop("line_text")
    )
    extracted_df = extracted_df.withColumn(
        "source", naming.source_name(coalesce("file_path", "member_name"))
    )

    problem = when(col("status") == "unreadable", "unreadable archive").otherwise(
        "unused member"
    )
    unmatched_df = extracted_df.filter(~is_line).join(
        source_mapping, ["dataset", "source"], "left_anti"
    )
    problems_df = unmatched_df.select(
        "archive_id", "member_no", "member_name", problem.alias("problem")
    )
    report_df = materialize(problems_df, report_path)
    for problem_type, count in collect_small(
        report_df.groupBy("problem").count(), "kinds of problems"
    ):
        logger.warning("%s: %d, listed in %s", problem_type, count, report_path)

    matched_df = extracted_df.filter(is_line).join(
        source_mapping, ["dataset", "source"], "left_semi"
    )
    return matched_df.select(*LINE_KEY, "label", "signal")


def _read_stored_labels(store: PreparedStore) -> DataFrame:
    return store.tables().select(
        *Table._fields, "file_path", col("label").try_cast("int").alias("label")
    )


def _filter_by_tables(df: DataFrame, tables: Sequence[Table]) -> DataFrame:
    return df.filter(concat_ws("/", *Table._fields).isin(*map("/".join, tables)))


def _list_sources(datasets: Sequence[Dataset]) -> list[str]:
    return [source for dataset in datasets for source in dataset.sources]


def _build_source_mapping(df: DataFrame, datasets: Sequence[Dataset]) -> DataFrame:
    mapping_rows = [
        (source, d.name, split) for d in datasets for source, split in d.sources.items()
    ]
    return broadcast(
        create_local_table(
            df.sparkSession, mapping_rows, "source string, dataset string, split string"
        )
    )


def _get_table_class_sizes(class_counts: Counter, table: Table) -> dict[int, int]:
    return dict(
        sorted(
            (label, size)
            for (table_key, label), size in class_counts.items()
            if table_key == table
        )
    )


def _describe_source(source: str, n_lines: int, n_valid: int) -> dict:
    level = logging.WARNING if n_valid < n_lines else logging.INFO
    logger.log(
        level,
        "%s: %d valid lines, %d invalid ones left out",
        source,
        n_valid,
        n_lines - n_valid,
    )
    return {"source": source, "valid": n_valid, "invalid": n_lines - n_valid}


def _describe_table(table: Table, class_sizes: dict[int, int]) -> dict:
    table_name = "/".join(table)
    n_records = sum(class_sizes.values())
    logger.info("%s: %d records in %d classes", table_name, n_records, len(class_sizes))
    if table.variant == "full" and len(class_sizes) < 2:
        logger.warning("%s has fewer than two classes", table_name)
    return {
        **table._asdict(),
        "n_records": n_records,
        "n_classes": len(class_sizes),
        "class_sizes": class_sizes,
    }

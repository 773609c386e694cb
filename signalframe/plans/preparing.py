"""Jobs that write prepared tables. Reported counts are computed from the written output."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    lit,
    map_from_entries,
    pmod,
    sequence,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from signalframe.datasets import (
    DATASET_NAMES,
    DATASETS,
    MITBIH,
    PTBDB,
    REDUCIBLE_DATASET_NAMES,
    SEED,
    Table,
    override_dataset_sources,
)
from signalframe.functions.arrays import is_finite, total
from signalframe.functions.draws import random_long
from signalframe.operators.beats import flatten_signals, pack_samples
from signalframe.operators.classes import TABLE_KEY
from signalframe.operators.lines import LINE_KEY, filter_by_source, parse_lines
from signalframe.operators.sampling import downsample_classes
from signalframe.plans.inputs import read_archives, read_lines
from signalframe.preparation import (
    PreparationPipeline,
    read_archive_lines,
    count_stored_by_class,
    count_stored_by_shard,
)
from signalframe.runtime import collect_small, materialize, create_work_dir
from signalframe.sources.prepared_store import PreparedStore
from signalframe.sources.tables import create_local_table, read_table

# Default source names, plus the aliases that appear in incoming file names.
SOURCE_NAME_ALIASES = {
    MITBIH.name: {
        **MITBIH.sources,
        "MITBIH_train": "train",
        "mitbih_training": "train",
        "mitbih_test_reduced": "test",
    },
    PTBDB.name: {**PTBDB.sources, "ptbdb_normal copy": None},
}


def prepare_presplit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write full and class-capped tables from pre-split files and return the class counts."""
    store = _open_store(spark, output_dir)
    PreparationPipeline(store, [MITBIH]).run(
        lambda: read_lines(spark, data_dir), overwrite=True
    )
    return (
        count_stored_by_class(store)
        .filter(col("dataset") == MITBIH.name)
        .drop("dataset")
    )


def prepare_pooled(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Union the per-class files, write a random train/test split and return the class counts."""
    store = _open_store(spark, output_dir)
    PreparationPipeline(store, [PTBDB]).run(
        lambda: read_lines(spark, data_dir), overwrite=True
    )
    class_counts = _class_counts(store).filter(col("dataset") == PTBDB.name)
    return class_counts.select("label", "n_records", "n_train", "n_test")


def prepare_datasets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Prepare all tables and class weights from CSV lines unless already complete; return a per-class report."""
    store = _open_store(spark, output_dir)
    PreparationPipeline(store).run(lambda: read_lines(spark, data_dir))
    return _class_report(store)


def prepare_from_settings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sources: Mapping[str, Mapping[str, str | None]] = SOURCE_NAME_ALIASES,
    n_shards: int = 4,
) -> DataFrame:
    """Rebuild all tables from the given sources as evenly sized shards and return per-shard row counts.

    For each dataset, ``sources`` maps a source name to its split, or to None if the source is pooled before
    splitting. ``source_records`` is the number of valid lines in a table's sources.
    """
    store = _open_store(spark, output_dir)
    datasets = override_dataset_sources(sources)
    PreparationPipeline(store, datasets, n_shards=n_shards).run(
        lambda: read_lines(spark, data_dir), overwrite=True
    )
    shard_rows = collect_small(count_stored_by_shard(store, n_shards), "shards")
    shard_counts = Counter({row[:-1]: row.n_records for row in shard_rows})
    report = []
    for dataset in datasets:
        source_stats = store.manifest(dataset.name)["sources"]
        for table in dataset.tables:
            table_sources = [
                entry
                for entry in source_stats
                if dataset.sources[entry["source"]] in (table.split, None)
            ]
            n_valid = sum(entry["valid"] for entry in table_sources)
            sizes = [shard_counts[*table, shard_no] for shard_no in range(n_shards)]
            report += [
                (*table, shard_no, n_valid, sum(sizes), size)
                for shard_no, size in enumerate(sizes)
            ]
    count_fields_ddl = "source_records bigint, table_records bigint, n_records bigint"
    return create_local_table(
        spark,
        report,
        f"dataset string, split string, variant string, shard_no int, {count_fields_ddl}",
    )


def prepare_from_archives(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Like :func:`prepare_datasets`, but read directly from zip archives without extracting to disk."""
    store = _open_store(spark, output_dir)
    PreparationPipeline(store).run(
        lambda: read_archive_lines(read_archives(spark, data_dir), store.archive_report)
    )
    return _class_report(store)


def prepare_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate failure recovery in a new directory: write all but the last table, then rerun the pipeline twice.

    Attempt 2 must complete the work and attempt 3 must skip it. The report shows row counts after each attempt.
    """
    lines = read_lines(spark, data_dir)
    pipeline = PreparationPipeline(_open_store(spark, None))
    pipeline.write_tables(
        lines, [table for dataset in DATASETS for table in dataset.tables][:-1]
    )

    report = []
    for attempt in (2, 3):
        skipped = not pipeline.run(lambda: lines)
        counts_df = pipeline.store.tables().groupBy("dataset", "variant").count()
        row_counts = Counter(
            {
                (name, variant): count
                for name, variant, count in collect_small(counts_df, "tables")
            }
        )
        for name in DATASET_NAMES:
            report.append(
                (
                    attempt,
                    name,
                    skipped,
                    row_counts[name, "full"],
                    row_counts[name, "reduced"],
                )
            )
    schema = "attempt int, dataset string, skipped boolean, n_records bigint, n_reduced bigint"
    return create_local_table(spark, report, schema)


def rebalance_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, n_shards: int = 4
) -> DataFrame:
    """Write each dataset and split as evenly sized shards and return per-shard row counts.

    Each shard is a partition directory. Spark writes large shards with multiple tasks and small ones as one file.
    """
    if n_shards < 1:
        raise ValueError(f"the number of shards must be positive, got {n_shards}")
    shard_key = [*TABLE_KEY, "shard_no"]
    shard_no = pmod(random_long(["beat_id"], "shard", SEED), n_shards).cast("int")
    beats = read_table(spark, data_dir, "beats")
    sharded_df = beats.withColumn("shard_no", shard_no).hint("rebalance", *shard_key)
    written_df = materialize(
        sharded_df,
        f"{output_dir or create_work_dir(spark, 'prepared')}/shards",
        shard_key,
    )

    shard_counts = written_df.groupBy(shard_key).count()
    table_counts = shard_counts.groupBy(*TABLE_KEY).agg(
        map_from_entries(collect_list(struct("shard_no", "count"))).alias("sizes"),
        F.sum("count").alias("table_records"),
    )
    all_shards = table_counts.withColumn(
        "shard_no", explode(sequence(lit(0), lit(n_shards - 1)))
    )
    n_records = zeroifnull(try_element_at("sizes", "shard_no"))
    return all_shards.select(*shard_key, n_records.alias("n_records"), "table_records")


def overwrite_prepared_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dataset: str = MITBIH.name,
    split: str = "test",
) -> DataFrame:
    """Write the beats partitioned by table, overwrite one table with new CSV lines and return per-table totals.

    If the overwritten table has a reduced variant, it is resampled. The class weights become stale, so the
    datasets are no longer marked as complete.
    """
    store = _open_store(spark, output_dir)
    table = Table(dataset, split)
    store.write_beats(read_table(spark, data_dir, "beats"))
    new_beats = parse_lines(
        filter_by_source(read_lines(spark, data_dir), [f"{dataset}_{split}"])
    )
    store.write_table(table, flatten_signals(new_beats, *LINE_KEY))
    if store.has_table(reduced_table := table._replace(variant="reduced")):
        full_df = store.table(table).withColumns(
            {"dataset": lit(dataset), "split": lit(split)}
        )
        store.write_table(reduced_table, downsample_classes(full_df, LINE_KEY))

    is_replaced = (col("dataset") == dataset) & (col("split") == split)
    sample_sum = total(F.filter(pack_samples(), is_finite))
    grouped = (
        store.tables()
        .filter(col("variant") == "full")
        .groupBy(*TABLE_KEY, is_replaced.alias("replaced"))
    )
    return grouped.agg(
        F.count("*").alias("n_records"), F.sum(sample_sum).alias("sample_sum")
    )


def _open_store(spark: SparkSession, output_dir: str | None) -> PreparedStore:
    return PreparedStore(spark, output_dir or create_work_dir(spark, "prepared"))


def _class_counts(store: PreparedStore) -> DataFrame:
    def count_records(split: str, variant: str) -> Column:
        return expr(
            f"sum(if(split = '{split}' AND variant = '{variant}', n_records, 0))"
        )

    is_reducible = col("dataset").isin(*REDUCIBLE_DATASET_NAMES)
    grouped = count_stored_by_class(store).groupBy("dataset", "label")
    return grouped.agg(
        (count_records("train", "full") + count_records("test", "full")).alias(
            "n_records"
        ),
        count_records("train", "full").alias("n_train"),
        count_records("test", "full").alias("n_test"),
        when(is_reducible, count_records("train", "reduced")).alias("n_train_reduced"),
        when(is_reducible, count_records("test", "reduced")).alias("n_test_reduced"),
    )


def _class_report(store: PreparedStore) -> DataFrame:
    return _class_counts(store).join(
        store.weights().drop("n_records"), ["dataset", "label"], "left"
    )

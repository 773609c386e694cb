"""Jobs that load the prepared beats and profile their class distributions."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    nvl2,
    try_divide,
    when,
    xxhash64,
)

from signalframe.datasets import MITBIH, SPLITS
from signalframe.functions.arrays import all_finite, is_finite
from signalframe.operators import beats as beat_operators
from signalframe.operators.classes import (
    TABLE_KEY,
    count_by_class,
    compute_training_weights,
    with_cap,
    with_class_weights,
)
from signalframe.operators.run_logs import run_variant
from signalframe.operators.sampling import holdout_size
from signalframe.plans.inputs import read_listed_beats, read_usable_beats
from signalframe.runtime import (
    broadcast_if_small,
    collect_small,
    prepare_lookup,
    run_concurrently,
    create_work_dir,
)
from signalframe.sources.prepared_store import WEIGHTS_SCHEMA, PreparedStore
from signalframe.sources.tables import create_local_table, read_table

CLASS_KEY = ["dataset", "label"]
# 2**16 HyperLogLog registers give a standard error of 0.4%, and small counts are exact.
HLL_PRECISION = 16


def assemble_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack each beat's 187 sample columns into a signal array; invalid signals and labels become null."""
    beats = beat_operators.assemble_signals(read_table(spark, data_dir, "beats"))
    return beats.select("beat_id", *TABLE_KEY, "label", "signal")


def filter_by_label(
    spark: SparkSession, data_dir: str, dataset: str = MITBIH.name, label: int = 2
) -> DataFrame:
    """Return all beats with the given dataset and label."""
    class_filter = (col("dataset") == dataset) & (col("label") == label)
    beats = read_table(spark, data_dir, "beats").filter(class_filter)
    return beat_operators.assemble_signals(beats).select("beat_id", "split", "signal")


def distinct_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct finite labels of each dataset, flagging those present in the class map."""
    labels = (
        read_table(spark, data_dir, "beats")
        .filter(is_finite("label"))
        .select(CLASS_KEY)
        .distinct()
    )
    joined_df = labels.join(_read_class_map(spark, data_dir), CLASS_KEY, "left")
    return joined_df.select(*CLASS_KEY, isnotnull("class_name").alias("is_listed"))


def dataset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records, classes and usable beats per dataset and split."""
    beats = read_table(spark, data_dir, "beats").withColumn(
        "signal", beat_operators.pack_samples()
    )
    label_counts = beats.groupBy(*TABLE_KEY, "label").agg(
        count("*").alias("n_records"), count_if(all_finite("signal")).alias("n_finite")
    )
    return (
        label_counts.join(_read_class_map(spark, data_dir), CLASS_KEY, "left")
        .groupBy(*TABLE_KEY)
        .agg(
            F.sum("n_records").alias("n_records"),
            count_if(is_finite("label")).alias("n_classes"),
            F.sum(when(isnotnull("class_name"), col("n_finite")).otherwise(0)).alias(
                "n_usable"
            ),
        )
    )


def named_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count beats per class and split, with class names. Known classes with no beats get a count of 0."""
    class_map = _read_class_map(spark, data_dir)
    label = when(is_finite("label"), col("label"))
    counts = prepare_lookup(
        count_by_class(read_table(spark, data_dir, "beats").withColumn("label", label))
    )
    table_totals = counts.groupBy(*TABLE_KEY).agg(
        F.sum(nvl2("label", "n_records", lit(0))).alias("total")
    )
    zero_counts = table_totals.join(class_map, "dataset").select(
        *TABLE_KEY, "label", lit(0).alias("n_records")
    )
    observed_counts = counts.filter(isnotnull("label"))
    grouped = observed_counts.unionByName(zero_counts).groupBy(*TABLE_KEY, "label")
    class_counts = grouped.agg(F.sum("n_records").alias("n_records"))
    share = try_divide("n_records", "total").alias("share")
    return (
        class_counts.join(table_totals, list(TABLE_KEY))
        .join(class_map, CLASS_KEY, "left")
        .select(*TABLE_KEY, "label", "class_code", "class_name", "n_records", share)
    )


def class_weights(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute balanced class weights from each dataset's training split, write them and read them back."""
    store = PreparedStore(spark, output_dir or create_work_dir(spark, "prepared"))
    weight_rows = collect_small(
        compute_training_weights(read_listed_beats(spark, data_dir)), "classes"
    )
    weights = create_local_table(spark, weight_rows, WEIGHTS_SCHEMA)
    datasets = {row.dataset for row in weight_rows}
    run_concurrently(
        spark, [partial(store.write_weights, dataset, weights) for dataset in datasets]
    )
    return store.weights()


def attach_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each beat to its class weight, which is null if the label has no weight."""
    weights = prepare_lookup(
        compute_training_weights(read_listed_beats(spark, data_dir))
    )
    weighted_beats = read_table(spark, data_dir, "beats").join(
        weights, CLASS_KEY, "left"
    )
    return weighted_beats.select("beat_id", *TABLE_KEY, "weight")


def class_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each table's per-class cap for the reduced variant: half the size of its second-largest class."""
    class_counts = with_cap(count_by_class(read_listed_beats(spark, data_dir)))
    return class_counts.groupBy(*TABLE_KEY).agg(
        count("*").cast("int").alias("n_classes"),
        F.max("n_records").alias("largest"),
        F.max("second_largest").alias("second_largest"),
        F.max("cap").alias("cap"),
    )


def imbalance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each class's share of its table, its loss weight and its row count after downsampling."""
    class_stats = with_class_weights(
        with_cap(count_by_class(read_listed_beats(spark, data_dir))), TABLE_KEY
    )
    share = col("n_records") / F.sum("n_records").over(Window.partitionBy(*TABLE_KEY))
    train_weight = F.max(when(col("split") == "train", col("weight"))).over(
        Window.partitionBy(CLASS_KEY)
    )
    return (
        class_stats.withColumns({"share": share, "weight": train_weight})
        .withColumnRenamed("quota", "n_kept")
        .join(_read_class_map(spark, data_dir), CLASS_KEY)
        .select(
            *TABLE_KEY,
            "label",
            "class_name",
            "n_records",
            "share",
            "weight",
            "cap",
            "n_kept",
        )
    )


def approx_distinct_beats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct (label, signal) pairs per table and per dataset using HyperLogLog."""
    grouped = read_usable_beats(spark, data_dir).groupBy(*TABLE_KEY)
    sketch = hll_sketch_agg(xxhash64("label", "signal"), HLL_PRECISION)
    dataset_sketch = hll_union_agg("sketch").over(Window.partitionBy("dataset"))
    return grouped.agg(count("*").alias("n_records"), sketch.alias("sketch")).select(
        *TABLE_KEY,
        "n_records",
        hll_sketch_estimate("sketch").alias("split_distinct"),
        hll_sketch_estimate(dataset_sketch).alias("dataset_distinct"),
    )


def select_variant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each run's settings to a variant, loss weighting and record counts based on the current data."""
    class_counts = with_cap(count_by_class(read_listed_beats(spark, data_dir)))
    variant_counts = class_counts.withColumnsRenamed(
        {"n_records": "full", "quota": "reduced"}
    )
    split_sizes = (
        variant_counts.unpivot(list(TABLE_KEY), ["full", "reduced"], "variant", "size")
        .groupBy("dataset", "variant")
        .agg(
            *(
                F.sum(when(col("split") == split, col("size"))).alias(split)
                for split in SPLITS
            )
        )
    )
    runs = read_table(spark, data_dir, "training_runs").withColumn(
        "variant", run_variant()
    )
    runs_with_sizes = runs.join(
        prepare_lookup(split_sizes), ["dataset", "variant"], "left"
    ).fillna(0, SPLITS)
    n_valid = when(col("validated"), holdout_size("train")).otherwise(0)
    return runs_with_sizes.select(
        "run_id",
        "variant",
        (~col("reduced").eqNullSafe(True)).alias("weighted_loss"),
        (col("train") - n_valid).alias("n_train"),
        n_valid.alias("n_valid"),
        col("test").alias("n_test"),
    )


def _read_class_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return broadcast_if_small(read_table(spark, data_dir, "class_names"))

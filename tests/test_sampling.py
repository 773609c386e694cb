"""Tests for ranking, splitting and sampling: exact sizes, unbiased draws and independence from partitioning."""

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    greatest,
    lit,
    row_number,
)

from signalframe.functions.draws import random_long
from signalframe.operators import sampling
from signalframe.operators.ranking import with_random_rank, with_rank
from signalframe.plans import sampling as jobs
from signalframe.plans.ingest_sql import UNION_SOURCES
from signalframe.plans.profiles_sql import IMBALANCE_REPORT
from signalframe.sources.tables import create_local_table, read_table
from tests.helpers import run_sql, settings, sorted_rows

CLASS_KEY = ["dataset", "split", "label"]


def make_labelled_rows(spark, **sizes_by_dataset):
    labels = [
        (dataset, label)
        for dataset, sizes in sizes_by_dataset.items()
        for label in np.repeat(range(len(sizes)), sizes)
    ]
    rows = [
        (row_id, dataset, "train", label)
        for row_id, (dataset, label) in enumerate(labels)
    ]
    return create_local_table(
        spark, rows, "id bigint, dataset string, split string, label int"
    )


@pytest.fixture(scope="module")
def skewed(spark):
    return spark.range(20_000).withColumn("group", greatest(col("id") % 10 - 7, lit(0)))


@pytest.fixture
def expected_classes(any_data):
    return (
        run_sql(any_data, IMBALANCE_REPORT)
        .to_pandas()
        .set_index(CLASS_KEY)
        .sort_index()
    )


@pytest.mark.parametrize("partitions", [1, 300])
def test_random_rank_matches_window_row_number(spark, skewed, partitions):
    window = Window.partitionBy("group").orderBy(random_long(["id"], "check", 7), "id")
    expected_df = skewed.select(
        "id", row_number().over(window), count("*").over(Window.partitionBy("group"))
    )
    with settings(spark, {"spark.sql.shuffle.partitions": partitions}):
        ranked_df = with_random_rank(
            skewed.repartition(5), ["group"], ["id"], "check", 7
        )
        assert sorted_rows(ranked_df.select("id", "rank", "group_size")) == sorted_rows(
            expected_df
        )


def test_rank_with_custom_order_matches_window_row_number(skewed):
    order_by = [desc(col("id") % 3), "id"]
    expected_df = skewed.select(
        "id", row_number().over(Window.partitionBy("group").orderBy(*order_by))
    )
    assert sorted_rows(
        with_rank(skewed, ["group"], order_by).select("id", "rank")
    ) == sorted_rows(expected_df)


def test_mark_holdout_selects_rows_with_lowest_random_rank(skewed):
    expected_df = with_random_rank(skewed, ["group"], ["id"], "check").where(
        "rank * 10 <= group_size * 3"
    )
    marked_df = sampling.mark_holdout(
        skewed.repartition(3), ["group"], ["id"], "check", ratio=0.3
    )
    assert marked_df.count() == 20_000
    assert sorted_rows(marked_df.where("chosen").select("id")) == sorted_rows(
        expected_df.select("id")
    )


def test_downsampling_handles_ties_tiny_classes_and_single_class(spark):
    df = make_labelled_rows(spark, tied=[10, 10, 3], tiny=[9, 1], single=[9])
    class_counts = (
        sampling.downsample_classes(df, ["id"]).groupBy("dataset", "label").count()
    )
    assert sorted_rows(class_counts) == [("tied", 0, 5), ("tied", 1, 5), ("tied", 2, 3)]


def test_validation_sizes_are_rounded_down(spark):
    split_df = sampling.validation_split(
        make_labelled_rows(spark, a=[10], b=[11], c=[14], d=[4]), ["id"]
    )
    sizes = split_df.groupBy("dataset", "n_train", "n_valid").agg(
        count_if(col("phase") == "valid")
    )
    assert sorted_rows(sizes) == [
        ("a", 8, 2, 2),
        ("b", 9, 2, 2),
        ("c", 12, 2, 2),
        ("d", 4, 0, 0),
    ]


def test_ratios_are_exact_and_validated(spark):
    assert (
        spark.range(100, 101).select(sampling.holdout_size("id", 0.29)).first()[0] == 29
    )
    with pytest.raises(ValueError, match="between 0 and 1"):
        sampling.random_split(["id"], 1.5)


def test_random_values_are_uncorrelated_across_seeds_and_purposes(skewed):
    random_cols = [
        random_long(["id"], purpose, seed)
        for purpose, seed in (("a", 1), ("a", 2), ("b", 1))
    ]
    values = np.array(skewed.select("id", *random_cols).collect(), float)
    assert np.abs(np.corrcoef(values.T) - np.eye(4)).max() < 0.03


def test_empty_input_returns_empty_sample(spark):
    assert sampling.cap_classes(make_labelled_rows(spark), ["id"]).isEmpty()


def test_class_random_rank_is_random_permutation_per_class(
    spark, any_data, expected_classes
):
    class_groups = jobs.class_random_rank(spark, any_data).toPandas().groupby(CLASS_KEY)
    assert class_groups.size().to_dict() == expected_classes.n_records.to_dict()
    for _, beats in class_groups:
        assert sorted(beats.random_rank) == list(range(1, len(beats) + 1))
        assert set(beats.class_size) == {len(beats)}
        assert (
            len(beats) < 100
            or abs(beats.random_rank.corr(beats.beat_id.rank())) < 5 / len(beats) ** 0.5
        )


def test_downsampling_meets_class_quotas_and_writes_sampled_beats(
    spark, any_data, expected_classes, tmp_path
):
    marked_pdf = jobs.class_cap_downsample(spark, any_data, str(tmp_path)).toPandas()
    class_groups = marked_pdf.groupby(CLASS_KEY)
    assert class_groups.size().to_dict() == expected_classes.n_records.to_dict()
    assert (
        class_groups.kept.sum().to_dict()
        == class_groups.quota.max().to_dict()
        == expected_classes.n_kept.to_dict()
    )
    sampled_ids = marked_pdf.beat_id[marked_pdf.kept].tolist()
    expected_df = read_table(spark, any_data, "beats").where(
        col("beat_id").isin(sampled_ids)
    )
    stored_df = spark.read.parquet(f"{tmp_path}/reduced").select(expected_df.columns)
    assert stored_df.dtypes == expected_df.dtypes and repr(
        sorted_rows(stored_df)
    ) == repr(sorted_rows(expected_df))


def test_approx_downsampling_meets_quota_within_tolerance(
    spark, any_data, expected_classes
):
    for key, beats in (
        jobs.approx_class_downsample(spark, any_data).toPandas().groupby(CLASS_KEY)
    ):
        size, quota = expected_classes.loc[key, ["n_records", "n_kept"]]
        assert len(beats) == size and set(beats.keep_rate) == {quota / size}
        assert abs(beats.kept.sum() - quota) <= (
            0 if quota in (0, size) else 5 * quota**0.5
        )


def test_random_split_is_approximate_and_stratified_split_is_exact(spark, any_data):
    class_sizes = (
        run_sql(any_data, UNION_SOURCES).to_pandas().label.value_counts().to_dict()
    )
    random_groups = jobs.random_split(spark, any_data).toPandas().groupby("label")
    stratified_groups = (
        jobs.stratified_split(spark, any_data).toPandas().groupby("label")
    )
    assert (
        random_groups.size().to_dict()
        == stratified_groups.size().to_dict()
        == stratified_groups.class_size.max().to_dict()
        == class_sizes
    )
    for label, size in class_sizes.items():
        assert (
            abs((random_groups.get_group(label).split == "test").sum() - size / 5)
            <= 2 * size**0.5 + 1
        )
        assert (stratified_groups.get_group(label).split == "test").sum() == size // 5


def test_validation_split_covers_every_training_beat(spark, any_data):
    sql = "SELECT dataset, count(*), count(*) // 5 FROM beats WHERE split = 'train' GROUP BY ALL"
    expected = run_sql(any_data, sql)
    by_dataset = jobs.validation_split(spark, any_data).groupBy("dataset")
    counts_df = by_dataset.agg(
        count_distinct("beat_id"), count_if(col("phase") == "valid")
    )
    assert sorted_rows(counts_df) == sorted(
        tuple(row.values()) for row in expected.to_pylist()
    )

"""Tests for physical plan properties that determine whether jobs scale to large tables."""

import re

import pytest

from signalframe import runtime
from signalframe.operators.sampling import downsample_classes, validation_split
from signalframe.plans import (
    feeding,
    fusion,
    ingest,
    profiles,
    runs,
    runs_sql,
    sampling,
    spectra,
)
from signalframe.plans.inputs import read_corpus, read_usable_beats, open_model_store
from signalframe.sources.prepared_store import PreparedStore
from signalframe.sources.tables import read_table
from signalframe.training.experiment import Experiment
from signalframe.training.recipes import build_recipe
from tests.helpers import assert_same_table, get_physical_plan, run_sql, settings


@pytest.fixture(autouse=True)
def as_if_large(spark):
    """Disable automatic broadcast joins, which the small test data would otherwise trigger."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield


@pytest.mark.parametrize(
    ("job", "python_stages"),
    [
        (ingest.parse_csv_lines, 0),
        (ingest.infer_csv_schema, 0),
        (profiles.named_distribution, 0),
        (profiles.imbalance_report, 0),
        (feeding.shuffled_batches, 0),
        (fusion.late_fusion, 0),
        (runs.learning_curves, 0),
        (spectra.map_signals, 0),
        (spectra.spectrogram, 1),
        (spectra.normalized_spectrogram, 1),
        (spectra.trace_power_db, 1),
        (spectra.image_tensor, 1),
        (fusion.compare_fusion_methods, 1),
    ],
)
def test_plan_has_at_most_one_python_stage_and_no_single_partition_exchange(
    spark, tiny_data, job, python_stages
):
    plan = get_physical_plan(job(spark, tiny_data))
    assert plan.count("ArrowEvalPython") == python_stages
    assert not re.search(
        "BatchEvalPython|CartesianProduct|NestedLoopJoin|SinglePartition", plan
    )


def test_lines_are_parsed_once(spark, tiny_data):
    assert (
        get_physical_plan(ingest.parse_csv_lines(spark, tiny_data)).count("split(") == 1
    )


def test_class_counts_prune_feature_columns(spark, tiny_data):
    assert "feat_c" not in get_physical_plan(
        profiles.imbalance_report(spark, tiny_data)
    )


def test_class_filter_is_pushed_down_to_scan(spark, tiny_data):
    plan = get_physical_plan(profiles.filter_by_label(spark, tiny_data))
    assert "EqualTo(dataset,mitbih)" in plan and "EqualTo(label,2.0)" in plan


def test_split_filter_prunes_prepared_table_partitions(spark, tiny_data, tmp_path):
    store = PreparedStore(spark, str(tmp_path))
    store.write_beats(read_table(spark, tiny_data, "beats"))
    assert re.search(
        r"PartitionFilters: \[[^]]*split",
        get_physical_plan(store.tables().filter("split = 'test'")),
    )


def test_exact_sampling_and_class_weights_do_not_shuffle_beats(spark, tiny_data):
    beats_df = read_usable_beats(spark, tiny_data)
    assert "hashpartitioning" not in get_physical_plan(
        downsample_classes(beats_df, ["beat_id"])
    )
    assert "hashpartitioning" not in get_physical_plan(
        validation_split(beats_df, ["beat_id"])
    )
    assert "hashpartitioning" not in get_physical_plan(
        profiles.attach_class_weights(spark, tiny_data)
    )


def test_row_number_windows_are_partitioned_by_bucket(spark, tiny_data):
    partition_col_by_job = {
        feeding.feed_signal_batches: "start",
        feeding.feed_hybrid_batches: "start",
    }
    partition_col_by_job |= {
        runs.run_leaderboard: "_bucket",
        sampling.class_random_rank: "_bucket",
    }
    for job, partition_col in partition_col_by_job.items():
        (window,) = re.findall(
            r".*row_number\(\).*", get_physical_plan(job(spark, tiny_data))
        )
        assert partition_col in window


@pytest.mark.parametrize(
    "job", [feeding.feed_signal_batches, feeding.feed_hybrid_batches]
)
def test_batch_feeding_scans_and_shuffles_signals_once(spark, tiny_data, job):
    plan = get_physical_plan(job(spark, tiny_data))
    assert (
        plan.count("Exchange hashpartitioning")
        == len(re.findall("FileScan.*feat_c", plan))
        == 1
    )


def test_imbalance_report_scans_beats_once(spark, tiny_data):
    plan = get_physical_plan(profiles.imbalance_report(spark, tiny_data))
    assert len(re.findall("FileScan.*split#", plan)) == 1


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (runs.cross_entropy, runs_sql.CROSS_ENTROPY),
        (runs.learning_curves, runs_sql.LEARNING_CURVES),
    ],
    ids=["cross_entropy", "learning_curves"],
)
def test_run_log_is_scanned_once_with_salted_join(
    spark, awkward_data, monkeypatch, job, sql
):
    monkeypatch.setattr(runtime, "SMALL_TABLE_BYTES", 0)
    result_df = job(spark, awkward_data)
    assert_same_table(result_df.toArrow(), run_sql(awkward_data, sql))
    final_plan = get_physical_plan(result_df).partition("== Initial Plan ==")[0]
    assert (
        "_salt" in final_plan and len(re.findall("FileScan.*logits", final_plan)) == 1
    )


def test_learning_curves_use_single_broadcast_join_for_loss_weights(spark, tiny_data):
    plan = get_physical_plan(runs.learning_curves(spark, tiny_data))
    assert re.findall(r"\w+Join", plan) == ["BroadcastHashJoin"]


def test_peek_batch_uses_partial_window_group_limit(spark, tiny_data):
    assert re.search(
        "WindowGroupLimit.*Partial",
        get_physical_plan(feeding.peek_batch(spark, tiny_data)),
    )


@pytest.mark.parametrize("model", ["late", "intermediate"])
def test_fusion_training_repartitions_large_input_before_inference(
    spark, tiny_data, tmp_path, monkeypatch, model
):
    def raise_with_partition_count(beats_df):
        raise InterruptedError(beats_df.rdd.getNumPartitions())

    monkeypatch.setattr(runtime, "SCAN_BYTES_PER_CORE", 10)
    recipe = build_recipe(model, open_model_store(spark, tiny_data), ["ptbdb"])
    monkeypatch.setattr(recipe, "examples", raise_with_partition_count)
    with pytest.raises(InterruptedError) as exc_info:
        Experiment(read_corpus(spark, tiny_data, ["ptbdb"]), str(tmp_path)).fit(recipe)
    assert exc_info.value.args == (spark.sparkContext.defaultParallelism,)

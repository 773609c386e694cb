"""Tests for convex model fitting. An independently computed gradient bounds the optimality gap."""

import os

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from signalframe.functions.matrices import iter_row_groups
from signalframe.plans import fitting
from signalframe.plans.fusion_sql import FEATURES_CTE
from signalframe.plans.inputs_sql import BEATS_CTE, LOGITS_CTE
from signalframe.sources.tables import create_local_table
from signalframe.training.heads import build_late_fusion_head, build_linear_head
from signalframe.training.newton import ConvergenceError, Objective, fit_heads
from signalframe.training.sums import sum_terms
from tests import brute_force
from tests.helpers import get_file_mtimes, run_sql, settings

EXAMPLE_SCHEMA = (
    "dataset string, model string, phase string, label int, features array<double>"
)


def assert_near_minimum(result, loss, gradient, weights, penalty, tolerance):
    objective = loss + penalty / 2 * np.sum(weights**2)
    gap = np.sum((gradient + penalty * weights) ** 2) / (2 * penalty)
    assert result.objective.tolist() == pytest.approx(
        [objective] * len(result), rel=1e-9
    )
    assert gap <= tolerance * (objective - gap)


def assert_optimal_layer(result, examples, penalty):
    weights = result.pivot(
        index="class_index", columns="feature_index", values="weight"
    ).to_numpy()
    features = np.column_stack([np.stack(examples.features), np.ones(len(examples))])
    loss, gradient = brute_force.balanced_loss_and_gradient(
        features @ weights.T, examples.label.to_numpy(int)
    )
    assert len(weights) == brute_force.N_CLASSES[result.dataset.iloc[0]]
    assert set(result.n_records) == {len(examples)}
    assert_near_minimum(result, loss, gradient.T @ features, weights, penalty, 0.005)
    return weights


def test_tree_aggregation_produces_correct_sums(spark):
    def compute_terms(batches):
        for batch in batches:
            for key, indices in iter_row_groups(batch["parity"]):
                yield key, np.array(
                    [[len(indices), batch["id"].to_numpy()[indices].sum()]]
                )

    numbers_df = spark.range(0, 100, numPartitions=11).where("id > 19")
    parity_df = numbers_df.selectExpr("id", "CAST(id % 2 AS string) AS parity")
    sums = sum_terms(parity_df, compute_terms, n_partitions=11, fan_in=3)
    assert {key[0]: total.tolist() for key, total in sums.items()} == {
        "0": [[40, 2360]],
        "1": [[40, 2400]],
    }


def test_degenerate_examples_converge(spark):
    datasets = {
        "one_class": [(1, [1.0, 0.0, 2.0, 0.0])],
        "no_signal": [(0, [0.0] * 4), (1, [0.0] * 4)],
        "huge": [
            (0, [2.0, 0.0, 1.0, 0.0]),
            (1, [0.0, 1.0, 0.0, 3.0]),
            (1, [9e4, -9e4, 0.0, 9e4]),
        ],
    }
    heads = {"late": build_late_fusion_head(2), "linear": build_linear_head(2, 4)}
    rows = [
        (name, model, "train", *row)
        for name, examples in datasets.items()
        for row in examples
        for model in heads
    ]
    fits = fit_heads(
        create_local_table(spark, rows, EXAMPLE_SCHEMA).coalesce(1),
        {
            (dataset, model): head
            for dataset in datasets
            for model, head in heads.items()
        },
        dict.fromkeys(datasets, np.ones(2)),
        Objective(penalty=0.01, max_epochs=100),
    )
    assert all(fit.converged for fit in fits.values())
    assert fits["no_signal", "linear"].objective == pytest.approx(np.log(2))


def test_objective_with_outlier_is_no_worse_than_dropping_the_feature(spark):
    rng = np.random.default_rng(0)
    labels = np.arange(90) % 3
    base_features = np.column_stack(
        [np.eye(3)[labels] + rng.normal(0, 0.6, (90, 3)), rng.normal(size=90)]
    )
    rotation = np.linalg.qr(rng.normal(size=(4, 4)))[0]
    datasets = {"ignored": base_features * [1, 1, 1, 0]}
    for outlier in (1e15, -1e20, 1e20, 1e30):
        datasets[f"one column {outlier}"] = base_features.copy()
        datasets[f"one column {outlier}"][0, 3] = outlier
        datasets[f"all columns {outlier}"] = (
            datasets[f"one column {outlier}"] @ rotation
        )
    rows = [
        (name, "m", "train", *row)
        for name, features in datasets.items()
        for row in zip(labels, features)
    ]
    fits = fit_heads(
        create_local_table(spark, rows, EXAMPLE_SCHEMA).coalesce(1),
        {(name, "m"): build_linear_head(3, 4) for name in datasets},
        dict.fromkeys(datasets, np.ones(3)),
        Objective(penalty=1e-4, max_epochs=100, tolerance=5e-3, must_converge=True),
    )
    for (name, _), fit in fits.items():
        weights = fit.tensors["out.w"]
        biases = fit.tensors["out.b"]
        loss, _ = brute_force.balanced_loss_and_gradient(
            datasets[name] @ weights.T + biases, labels
        )
        assert fit.objective == pytest.approx(
            loss + 1e-4 / 2 * (np.sum(weights**2) + np.sum(biases**2))
        )
        assert fit.objective <= 1.01 * fits["ignored", "m"].objective


def test_fusion_heads_converge_with_outlier_in_hidden_features(
    spark, sample_data, tmp_path
):
    for name in ("beats", "class_names", "model_tensors"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{sample_data}/{name}.parquet")
    train_beats_sql = "listed JOIN fused USING (beat_id) WHERE split = 'train'"
    sql = f"WITH {BEATS_CTE}, {FEATURES_CTE} SELECT min(beat_id) FROM {train_beats_sql}"
    outlier_key = (run_sql(sample_data, sql)[0][0].as_py(), "raw")
    features = pq.read_table(f"{sample_data}/view_features.parquet")
    rows = features.to_pylist()
    for row in rows:
        if (row["beat_id"], row["view_name"]) == outlier_key:
            row["hidden"][7] = 1e20
    pq.write_table(
        features.from_pylist(rows, features.schema), tmp_path / "view_features.parquet"
    )
    assert (
        fitting.fit_fusion_heads(spark, str(tmp_path)).toPandas().objective.max() < 0.05
    )


def test_non_converging_fit_raises_and_saves_nothing(
    spark, tiny_data, tmp_path, monkeypatch
):
    monkeypatch.setattr(fitting, "MAX_STEPS", 2)
    with pytest.raises(
        ConvergenceError, match="signal_head did not converge in 2 steps"
    ):
        fitting.fit_signal_head(spark, tiny_data, str(tmp_path))
    assert not get_file_mtimes(tmp_path)


def test_late_fusion_weights_are_optimal_and_saved(spark, any_data, tmp_path):
    sql = f"""
        WITH {BEATS_CTE}, {LOGITS_CTE}
        FROM listed JOIN both_logits USING (beat_id, dataset) WHERE split = 'train'
    """
    result = (
        fitting.fit_late_fusion(spark, any_data, str(tmp_path))
        .toPandas()
        .sort_values("class_index")
    )
    saved_models = brute_force.load_models(tmp_path / "models")
    for dataset, examples in run_sql(any_data, sql).to_pandas().groupby("dataset"):
        dataset_result = result[result.dataset == dataset]
        weights = dataset_result[["raw_weight", "spec_weight"]].to_numpy().T
        logits = np.array([np.stack(examples.raw), np.stack(examples.spec)])
        scores = (weights[:, None] * logits).sum(axis=0)
        loss, gradient = brute_force.balanced_loss_and_gradient(
            scores, examples.label.to_numpy()
        )
        assert set(dataset_result.n_records) == {len(examples)}
        assert_near_minimum(
            dataset_result, loss, (gradient * logits).sum(axis=1), weights, 0.01, 0.0005
        )
        assert saved_models[dataset, "late"]["spec.w"] == pytest.approx(weights[1])


def test_signal_head_is_optimal_and_saved(spark, any_data, tmp_path):
    beats = brute_force.load_beats(any_data).query("listed and split == 'train'")
    beats = beats.rename(columns={"signal": "features"})
    result = fitting.fit_signal_head(spark, any_data, str(tmp_path)).toPandas()
    saved_models = brute_force.load_models(tmp_path / "models")
    for dataset, examples in beats.groupby("dataset"):
        weights = assert_optimal_layer(
            result[result.dataset == dataset], examples, 1e-4
        )
        assert saved_models[dataset, "signal_head"]["out.b"] == pytest.approx(
            weights[:, -1]
        )


def test_fusion_heads_are_optimal_and_projections_stay_frozen(
    spark, any_data, tmp_path
):
    sql = f"""
        WITH {BEATS_CTE}, {FEATURES_CTE}
        SELECT dataset, model, label, list(feature ORDER BY j) AS features
        FROM listed JOIN fused USING (beat_id, dataset)
        WHERE split = 'train' AND model <> 'attention' GROUP BY beat_id, dataset, model, label
    """
    result_groups = (
        fitting.fit_fusion_heads(spark, any_data, str(tmp_path))
        .toPandas()
        .groupby(["dataset", "model"])
    )
    saved_models = brute_force.load_models(tmp_path / "models")
    input_models = brute_force.load_models(f"{any_data}/model_tensors.parquet")
    example_groups = run_sql(any_data, sql).to_pandas().groupby(["dataset", "model"])
    assert (
        result_groups.groups.keys()
        == example_groups.groups.keys()
        == saved_models.keys()
    )
    for key, examples in example_groups:
        weights = assert_optimal_layer(result_groups.get_group(key), examples, 0.01)
        assert saved_models[key]["out.w"] == pytest.approx(weights[:, :-1])
        for name in ("raw.w", "raw.b", "spec.w", "spec.b"):
            assert (saved_models[key][name] == input_models[key][name]).all()


def test_attention_fusion_predictions_match_saved_model(spark, sample_data, tmp_path):
    predictions = fitting.fit_attention_fusion(
        spark, sample_data, str(tmp_path)
    ).toPandas()
    saved_models = brute_force.load_models(tmp_path / "models")
    hidden = run_sql(sample_data, "SELECT DISTINCT * FROM view_features").to_pandas()
    hidden = hidden.set_index(["beat_id", "view_name"]).hidden
    for row in predictions.itertuples():
        tensors = saved_models[row.dataset, "attention"]
        raw = hidden[row.beat_id, "raw"]
        spec = hidden[row.beat_id, "spec"]
        scores = brute_force.fusion_scores(tensors, "attention", raw, spec)
        assert row.prediction == scores.argmax()
        assert [row.alpha, row.beta] == pytest.approx(
            [tensors["alpha"][0], tensors["beta"][0]]
        )
    assert (predictions.alpha != predictions.beta).all()
    assert (predictions.label == predictions.prediction).mean() > 0.7


def test_attention_fusion_generalizes_to_held_out_beats(spark, sample_data):
    larger_data = os.path.join(os.path.dirname(sample_data), "sf0.1")
    dataset_groups = (
        fitting.fit_attention_fusion(spark, larger_data).toPandas().groupby("dataset")
    )
    assert len(dataset_groups) == 2
    assert all(
        brute_force.mcc(group.label, group.prediction) >= 0.5
        for _, group in dataset_groups
    )


def test_large_partition_is_processed_in_bounded_arrow_batches(spark, monkeypatch):
    max_batch_bytes = []

    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    def spy_sum_terms(df, *args):
        max_batch_bytes.append(
            df.mapInArrow(get_batch_sizes, "size bigint").groupBy().max().first()[0]
        )
        return sum_terms(df, *args)

    monkeypatch.setattr("signalframe.training.newton.sum_terms", spy_sum_terms)
    columns = ["'d' dataset", "'m' model", "'train' phase", "int(id % 2) label"]
    examples_df = spark.range(0, 4000, 1, 1).selectExpr(
        *columns, "array_repeat(double(id % 2), 16) features"
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 100}):
        fits = fit_heads(
            examples_df,
            {("d", "m"): build_linear_head(2, 16)},
            {"d": np.ones(2)},
            Objective(0.01, 1),
        )
    train_metrics = fits["d", "m"].epochs[0]["train"]
    assert (train_metrics.n_records, train_metrics.accuracy) == (4000, 1)
    assert max(max_batch_bytes) < 2 * 100 * 16 * 8

"""End-to-end training tests, evaluated on held-out beats."""

import numpy as np
import pytest
from pyspark.sql.functions import array_repeat, col, lit, when

from signalframe.plans import training
from signalframe.plans.inputs_sql import LINES_CTE
from signalframe.sources.model_store import MissingModelError, ModelStore
from signalframe.sources.tables import create_local_table
from signalframe.training.corpus import Corpus
from signalframe.training.experiment import Experiment
from signalframe.training.progress import FitResult, PhaseResult
from signalframe.training.recipes import build_recipe
from tests import brute_force
from tests.helpers import PACKED_BEAT_SCHEMA, run_sql, make_tone


def make_tone_corpus(spark, class_counts_by_dataset):
    """Build a corpus with the given class counts in both the train and test splits of each dataset."""
    rng = np.random.default_rng(0)
    beats = [
        (dataset, split, label, make_tone(label, rng))
        for dataset, class_counts in class_counts_by_dataset.items()
        for split in ("train", "test")
        for label in np.repeat(range(len(class_counts)), class_counts)
    ]
    beats_df = create_local_table(
        spark,
        [(beat_id, *beat) for beat_id, beat in enumerate(beats)],
        PACKED_BEAT_SCHEMA,
    )
    return Corpus(beats_df, ("beat_id",), dict.fromkeys(class_counts_by_dataset, 3))


def make_classifier_recipe(experiment):
    return build_recipe("signal_classifier", experiment.models, [])


def test_selects_earliest_best_epoch_or_last_without_validation():
    with_validation = FitResult()
    without_validation = FitResult()
    for epoch, n_correct in enumerate([0, 3, 2, 4, 4], start=1):
        result = PhaseResult(0.0, 5.0, np.array([[n_correct, 5 - n_correct], [0, 0]]))
        with_validation.add_epoch({"epoch": epoch}, {"train": result, "valid": result})
        without_validation.add_epoch({"epoch": epoch}, {"train": result})
    assert (with_validation.kept_epoch, with_validation.tensors) == (4, {"epoch": 4})
    assert (without_validation.kept_epoch, without_validation.tensors) == (
        5,
        {"epoch": 5},
    )


def test_class_weights_are_balanced_uniform_or_stored(spark):
    corpus = make_tone_corpus(spark, {"d": [6, 2]})
    rows = [("d", 0, 7.0), ("d", 1, 8.0), ("d", 4, 9.0)]
    weights_df = create_local_table(
        spark, rows, "dataset string, label int, weight double"
    )
    cases = [
        ({}, [2 / 3, 2, 0]),
        ({"weighted": False}, [1, 1, 0]),
        ({"stored_weights": weights_df}, [7, 8, 0]),
    ]
    for options, expected in cases:
        variant = Corpus(corpus.beats, corpus.keys, corpus.n_classes, **options)
        assert variant.class_weights(corpus.split("train"))["d"] == pytest.approx(
            expected
        )


def test_train_and_test_modes_run_separately(spark, tmp_path):
    experiment = Experiment(make_tone_corpus(spark, {"d": [20, 6, 4]}), str(tmp_path))
    with pytest.raises(MissingModelError, match="d/signal_classifier"):
        experiment.run(make_classifier_recipe(experiment), ["test"])
    assert (
        experiment.run(make_classifier_recipe(experiment), ["train"], epochs=2) is None
    )
    history = (
        experiment.history()
        .orderBy("epoch")
        .select("epoch", "phase", "n_records", "kept")
        .collect()
    )
    assert history == [(1, "train", 30, False), (2, "train", 30, True)]
    assert experiment.run(make_classifier_recipe(experiment), ["test"]).count() == 30
    assert experiment.test_metrics().first().mcc == 1
    experiment.run(make_classifier_recipe(experiment), ["train"], epochs=1)
    assert experiment.test_metrics().isEmpty()


def test_model_is_independent_of_test_labels_and_partitioning(spark, tmp_path):
    corpus = make_tone_corpus(spark, {"d": [20, 6, 4], "single": [5]})
    relabeled_df = corpus.beats.withColumn(
        "label", when(col("split") == "test", 2).otherwise(col("label"))
    )
    fit_results = []
    for beats_df in (corpus.beats, relabeled_df.repartition(3)):
        experiment = Experiment(
            Corpus(beats_df, corpus.keys, corpus.n_classes), str(tmp_path)
        )
        fit_results.append(
            experiment.train(make_classifier_recipe(experiment), epochs=2)
        )
    key = ("d", "signal_classifier")
    assert list(fit_results[0]) == list(fit_results[1]) == [key]
    assert fit_results[0][key].tensors["out.w"] == pytest.approx(
        fit_results[1][key].tensors["out.w"], abs=1e-9
    )


def test_single_training_class_produces_no_predictions(spark, tiny_data, tmp_path):
    experiment = Experiment(make_tone_corpus(spark, {"mitbih": [2]}), str(tmp_path))
    for name in ("signal_classifier", "spectrogram_classifier", "late", "intermediate"):
        recipe = build_recipe(
            name, ModelStore(spark, f"{tiny_data}/model_tensors.parquet"), ["mitbih"]
        )
        assert experiment.run(recipe).isEmpty()


@pytest.mark.parametrize(
    "name", ["signal_classifier", "spectrogram_classifier", "late", "sum"]
)
def test_trains_on_signal_that_overflows_float32(spark, tiny_data, tmp_path, name):
    corpus = make_tone_corpus(spark, {"ptbdb": [20, 20]})
    overflow_signal = when(
        col("beat_id") == 0, array_repeat(lit(3e38).cast("float"), 187)
    )
    beats_df = corpus.beats.withColumn(
        "signal", overflow_signal.otherwise(col("signal"))
    )
    recipe = build_recipe(
        name, ModelStore(spark, f"{tiny_data}/model_tensors.parquet"), ["ptbdb"]
    )
    experiment = Experiment(Corpus(beats_df, corpus.keys, {"ptbdb": 2}), str(tmp_path))
    (fit_result,) = experiment.fit(recipe, epochs=2).values()
    assert fit_result.tensors and all(
        np.isfinite(values).all() for values in fit_result.tensors.values()
    )
    assert fit_result.epochs[-1]["train"].n_records == 40


def test_rejects_invalid_arguments_and_missing_models(spark, tiny_data, tmp_path):
    with pytest.raises(ValueError, match="unknown model 'forest'"):
        training.train_model(spark, tiny_data, "forest")
    with pytest.raises(ValueError, match="unknown dataset 'other'"):
        training.train_signal_classifier(spark, tiny_data, datasets=["other"])
    with pytest.raises(ValueError, match="unknown mode 'tune'"):
        training.train_signal_classifier(spark, tiny_data, modes=["tune"])
    with pytest.raises(MissingModelError, match="ptbdb/raw, ptbdb/spec"):
        build_recipe("late", ModelStore(spark, str(tmp_path / "none")), ["ptbdb"])
    with pytest.raises(ValueError, match="can be tested here, but not trained"):
        training.train_model(spark, tiny_data, "raw")


def test_rejects_fusion_without_stored_projections(spark, tiny_data, tmp_path):
    store = ModelStore(spark, str(tmp_path))
    store.save_tensors(
        spark.read.parquet(f"{tiny_data}/model_tensors.parquet").where("model != 'sum'")
    )
    with pytest.raises(MissingModelError, match="ptbdb/sum"):
        build_recipe("intermediate", store, ["ptbdb"])


@pytest.mark.parametrize(
    ("job", "lowest_mcc"),
    [
        (training.train_signal_classifier, 0.65),
        (training.train_spectrogram_classifier, 0.5),
        (training.train_late_fusion, 0.65),
        (training.train_intermediate_fusion, 0.35),
    ],
)
def test_models_predict_held_out_beats(spark, sample_data, tmp_path, job, lowest_mcc):
    beats = brute_force.load_beats(sample_data).query("listed")
    predictions = job(spark, sample_data, output_dir=str(tmp_path)).toPandas()
    history = spark.read.parquet(f"{tmp_path}/history").toPandas().sort_values("epoch")
    assert set(history.dataset) == {"mitbih", "ptbdb"} and history.notna().all(
        axis=None
    )
    for (dataset, model), epochs in history[history.phase == "valid"].groupby(
        ["dataset", "model"]
    ):
        model_preds = predictions[
            (predictions.dataset == dataset)
            & (predictions.get("model", model) == model)
        ]
        splits = beats[beats.dataset == dataset].groupby("split")
        assert sorted(zip(model_preds.beat_id, model_preds.label)) == sorted(
            splits.get_group("test").label.items()
        )
        assert brute_force.mcc(model_preds.label, model_preds.prediction) >= lowest_mcc
        assert set(epochs.n_records) == {len(splits.get_group("train")) // 5}
        assert epochs.index[epochs.kept].tolist() == [epochs.accuracy.idxmax()]


def test_reduced_classifier_is_evaluated_on_downsampled_classes(spark, sample_data):
    beats = brute_force.load_beats(sample_data).query(
        "listed and dataset == 'mitbih' and split == 'test'"
    )
    class_counts = beats.label.value_counts()
    predictions = (
        training.train_reduced_classifier(spark, sample_data)
        .toPandas()
        .sort_values("beat_id")
    )
    assert (
        predictions.label.value_counts().to_dict()
        == class_counts.clip(upper=class_counts.iloc[1] // 2).to_dict()
    )
    assert (predictions.pick_no == predictions.groupby("label").cumcount() + 1).all()
    assert (
        brute_force.mcc(beats.label[predictions.beat_id], predictions.prediction) >= 0.6
    )


def test_training_from_csv_lines(spark, sample_data):
    predictions = training.train_from_csv(spark, sample_data).toPandas()
    sql = f"WITH {LINES_CTE} SELECT file_path, line_no, label FROM valid_lines WHERE source_name = 'mitbih_test'"
    expected = run_sql(sample_data, sql).to_pandas()
    assert sorted(predictions[expected.columns].values.tolist()) == sorted(
        expected.values.tolist()
    )
    assert brute_force.mcc(predictions.label, predictions.prediction) >= 0.6

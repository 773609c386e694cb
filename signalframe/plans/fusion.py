"""Jobs that compute predictions and fuse the raw and spectrogram views from stored model outputs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    array_size,
    col,
    count,
    count_if,
    isnotnull,
    pmod,
    when,
    xxhash64,
)

from signalframe.functions.arrays import (
    all_finite,
    explode_indexed,
    finite_or_null,
    argmax,
)
from signalframe.operators import metrics, scores
from signalframe.operators.fusion import (
    FUSION_MODES,
    LATE,
    FeatureFusion,
    with_late_fusion_scores,
    late_weight_report,
)
from signalframe.operators.scores import SCORE_KEY
from signalframe.plans.inputs import (
    read_beat_datasets,
    read_listed_beats,
    open_model_store,
)
from signalframe.runtime import create_work_dir
from signalframe.sources.tables import read_table

FEATURE_OUTPUT_COLUMNS = ("feature_index", "feature")


def predict_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a class from the latest logits of each beat and view, or null if the logits are invalid."""
    logits = finite_or_null("logits")
    return scores.get_latest_logits(read_table(spark, data_dir, "view_logits")).select(
        *SCORE_KEY,
        argmax(logits).alias("prediction"),
        array_max(logits).cast("double").alias("top_logit"),
    )


def log_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the latest logits of each beat and view to log-probabilities, skipping invalid rows."""
    valid_logits = scores.get_latest_logits(
        read_table(spark, data_dir, "view_logits")
    ).filter(all_finite("logits"))
    return scores.explode_class_scores(valid_logits, "logits").select(
        *SCORE_KEY, "class_index", "log_probability"
    )


def align_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join beats to both views' latest logits, with a ``status`` for missing or mismatched views."""
    logit_pairs = scores.pivot_view_logits(read_table(spark, data_dir, "view_logits"))
    has_raw = isnotnull("raw_logits")
    has_spec = isnotnull("spec_logits")
    status = (
        when(array_size("raw_logits") != array_size("spec_logits"), "mismatch")
        .when(has_raw & has_spec, "both")
        .when(has_raw, "raw_only")
        .when(has_spec, "spec_only")
        .otherwise("neither")
    )
    return (
        read_beat_datasets(spark, data_dir)
        .join(logit_pairs, "beat_id", "full")
        .withColumn("status", status)
    )


def upsert_view_logits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, n_loads: int = 3
) -> DataFrame:
    """Upsert the source logits into a table of latest scores in ``n_loads`` loads, and summarize its rows."""
    table = scores.logits_table(
        spark, f"{output_dir or create_work_dir(spark, 'scores')}/current_logits"
    )
    view_logits = read_table(spark, data_dir, "view_logits")
    load_bucket = pmod(xxhash64(*SCORE_KEY, "scored_at"), n_loads)
    for load_index in range(n_loads):
        scores.upsert_logits(table, view_logits.filter(load_bucket == load_index))
    top_logit = array_max(finite_or_null("logits")).cast("double")
    return table.read().select(
        *SCORE_KEY,
        "scored_at",
        array_size("logits").alias("n_logits"),
        top_logit.alias("top_logit"),
    )


def late_fusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuse both views' stored logits using the saved per-class weights."""
    logit_pairs = scores.pivot_view_logits(read_table(spark, data_dir, "view_logits"))
    joined = read_beat_datasets(spark, data_dir).join(logit_pairs, "beat_id")
    fused = with_late_fusion_scores(
        joined, open_model_store(spark, data_dir).load([LATE])
    )
    is_prediction = col("class_index") == argmax("scores")
    class_scores = explode_indexed(fused, "scores", "class_index", "score")
    return class_scores.select(
        "beat_id", "class_index", "score", is_prediction.alias("is_prediction")
    )


def fusion_weight_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the late-fusion weight of each view and class, both as stored and after a softmax over classes."""
    weights = late_weight_report(open_model_store(spark, data_dir).tensors())
    joined = weights.join(
        read_table(spark, data_dir, "class_names"), ["dataset", "label"], "left"
    )
    return joined.select(
        "dataset", "view_name", "label", "class_name", "weight", "attention"
    )


def project_features(
    spark: SparkSession, data_dir: str, mode: str = "concat"
) -> DataFrame:
    """Project each view's stored hidden features to 64 dimensions with a fusion model's layers."""
    fusion = FeatureFusion.load(open_model_store(spark, data_dir), [mode])
    beats = read_beat_datasets(spark, data_dir)
    features = read_table(spark, data_dir, "view_features")
    projected = fusion.project_stored(beats, features)
    return explode_indexed(projected, "projected", *FEATURE_OUTPUT_COLUMNS).select(
        *SCORE_KEY, *FEATURE_OUTPUT_COLUMNS
    )


def concat_fusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuse the two views by concatenating their projected features."""
    return _compute_fused_features(spark, data_dir, "concat")


def sum_fusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuse the two views by adding their projected features."""
    return _compute_fused_features(spark, data_dir, "sum")


def attention_fusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuse the two views by a weighted sum with two learned scalar weights."""
    return _compute_fused_features(spark, data_dir, "attention")


def score_intermediate_fusion(
    spark: SparkSession, data_dir: str, modes: Sequence[str] = FUSION_MODES
) -> DataFrame:
    """Compute class log-probabilities from both views' stored hidden features with each fusion model."""
    scored = _compute_fusion_scores(
        spark, data_dir, read_beat_datasets(spark, data_dir), modes
    )
    return scores.explode_class_scores(scored, "scores").select(
        "beat_id", "model", "class_index", "log_probability"
    )


def compare_fusion_methods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each single view and all four fusion methods on the test split, using stored outputs."""
    beats = read_listed_beats(spark, data_dir).filter(col("split") == "test")
    fused = with_late_fusion_scores(
        _join_logits(spark, data_dir, beats),
        open_model_store(spark, data_dir).load([LATE]),
    )
    score_columns = {"raw": "raw_logits", "spec": "spec_logits", LATE: "scores"}
    predictions = [
        argmax(column).alias(method) for method, column in score_columns.items()
    ]
    logit_predictions = fused.unpivot(
        ["dataset", "label"], predictions, "method", "prediction"
    )
    feature_predictions = _compute_fusion_scores(
        spark, data_dir, beats, FUSION_MODES
    ).select(
        "dataset",
        "label",
        col("model").alias("method"),
        argmax("scores").alias("prediction"),
    )
    return metrics.evaluate(
        logit_predictions.dropna().unionByName(feature_predictions),
        ["dataset", "method"],
    )


def view_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count per class how often both views, one or neither is correct, to show the potential gain from fusion."""
    raw_prediction = argmax("raw_logits")
    spec_prediction = argmax("spec_logits")
    raw_correct = raw_prediction == col("label")
    spec_correct = spec_prediction == col("label")
    beats = _join_logits(spark, data_dir, read_listed_beats(spark, data_dir))
    return beats.groupBy("dataset", "split", "label").agg(
        count("*").alias("n_records"),
        count_if(raw_correct & spec_correct).alias("both_right"),
        count_if(raw_correct & ~spec_correct).alias("raw_only"),
        count_if(~raw_correct & spec_correct).alias("spec_only"),
        count_if(~raw_correct & ~spec_correct).alias("both_wrong"),
        count_if(raw_prediction == spec_prediction).alias("n_agree"),
    )


def _join_logits(spark: SparkSession, data_dir: str, beats: DataFrame) -> DataFrame:
    view_logits, class_names = (
        read_table(spark, data_dir, name) for name in ("view_logits", "class_names")
    )
    return scores.with_both_logits(beats, view_logits, class_names)


def _compute_fused_features(spark: SparkSession, data_dir: str, mode: str) -> DataFrame:
    fusion = FeatureFusion.load(open_model_store(spark, data_dir), [mode])
    beats = read_beat_datasets(spark, data_dir)
    features = read_table(spark, data_dir, "view_features")
    fused = fusion.with_fused(fusion.pair_stored(beats, features))
    return explode_indexed(fused, "fused", *FEATURE_OUTPUT_COLUMNS).select(
        "beat_id", *FEATURE_OUTPUT_COLUMNS
    )


def _compute_fusion_scores(
    spark: SparkSession, data_dir: str, beats: DataFrame, modes: Sequence[str]
) -> DataFrame:
    fusion = FeatureFusion.load(open_model_store(spark, data_dir), modes)
    return fusion.with_scores(
        fusion.pair_stored(beats, read_table(spark, data_dir, "view_features"))
    )

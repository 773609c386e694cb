"""Streaming jobs that process incoming model scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, isnull
from pyspark.sql.streaming import DataStreamWriter

from signalframe.functions.arrays import argmax
from signalframe.operators.fusion import with_late_fusion_scores
from signalframe.operators.scores import pivot_view_logits
from signalframe.sources.keyed_table import KeyedTable
from signalframe.sources.model_store import Models
from signalframe.sources.tables import read_table_or_empty
from signalframe.streaming.job import ROCKSDB_STATE_SETTINGS, StreamJob
from signalframe.streaming.replay import read_parquet_stream

BEAT_SCHEMA = "beat_id bigint, dataset string"


class StreamingLateFusion(StreamJob):
    """Maintain each beat's fused prediction as its two views are scored and rescored.

    The state holds each beat's dataset and latest logits per view. A prediction is inserted once both
    views are valid, updated by a newer score, and deleted if a newer score is invalid. The beat-to-dataset
    mapping is loaded into the state at startup, so each micro-batch processes only its own beats.
    """

    settings = ROCKSDB_STATE_SETTINGS

    def __init__(
        self, spark: SparkSession, folder: str, beats: DataFrame, models: Models
    ):
        super().__init__(spark, folder)
        self._beats = beats.select("beat_id", "dataset")
        self._models = models
        schema = "beat_id bigint, prediction int, top_score double"
        self._predictions = KeyedTable(
            spark, f"{folder}/predictions", schema, ["beat_id"]
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        path = f"{self.folder}/beats"
        existing_df = read_table_or_empty(self.spark, path, BEAT_SCHEMA)
        self._beats.join(existing_df, "beat_id", "left_anti").write.parquet(
            path, mode="append"
        )
        union_df = stream.unionByName(
            read_parquet_stream(self.spark, path, BEAT_SCHEMA), allowMissingColumns=True
        )
        beats = pivot_view_logits(
            union_df, *(F.max(name).alias(name) for name in ("dataset", "scored_at"))
        )
        return beats.writeStream.outputMode("update").foreachBatch(self._revise)

    def result(self) -> DataFrame:
        return self._predictions.read()

    def _revise(self, batch_df: DataFrame, batch_id: int) -> None:
        scored_df = with_late_fusion_scores(
            batch_df.dropna(subset=["dataset", "scored_at"]), self._models
        )
        updates_df = scored_df.withColumns(
            {"prediction": argmax("scores"), "top_score": array_max("scores")}
        )
        self._predictions.upsert(updates_df, batch_id, delete_if=isnull("prediction"))

"""Streaming jobs that process incoming beats."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from signalframe.functions.spectral import power_spectrogram
from signalframe.operators.beats import filter_finite_beats, filter_known_labels
from signalframe.operators.classes import count_by_class, with_cap, with_class_weights
from signalframe.sources.keyed_table import KeyedTable
from signalframe.sources.tables import read_table_or_empty
from signalframe.streaming.job import StreamJob


class StreamingClassWeights(StreamJob):
    """Maintains each dataset's training class counts, loss weights and cap. State is one count per class."""

    def __init__(self, spark: SparkSession, output_dir: str, class_names: DataFrame):
        super().__init__(spark, output_dir)
        self._class_names = class_names
        schema = (
            "dataset string, label int, n_records bigint, weight double, cap bigint"
        )
        self._weights = KeyedTable(
            spark, f"{output_dir}/weights", schema, ["dataset", "label"]
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        train_df = stream_df.filter(col("split") == "train").select("dataset", "label")
        class_counts_df = count_by_class(
            filter_known_labels(train_df, self._class_names), ["dataset"]
        )
        return class_counts_df.writeStream.outputMode("complete").foreachBatch(
            self._refresh
        )

    def result(self) -> DataFrame:
        return self._weights.read()

    def _refresh(self, class_counts_df: DataFrame, batch_id: int) -> None:
        self._weights.upsert(
            with_cap(with_class_weights(class_counts_df), ["dataset"]), batch_id
        )


class StreamingSpectrograms(StreamJob):
    """Appends the ``power`` spectrogram, indexed ``[bin][frame]``, of each beat with finite samples."""

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        spectrograms_df = filter_finite_beats(stream_df).select(
            "beat_id", power_spectrogram("signal").alias("power")
        )
        return spectrograms_df.writeStream.format("parquet").option(
            "path", f"{self.folder}/spectrograms"
        )

    def result(self) -> DataFrame:
        schema = "beat_id bigint, power array<array<double>>"
        return read_table_or_empty(self.spark, f"{self.folder}/spectrograms", schema)

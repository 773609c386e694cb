"""Streaming jobs that process incoming CSV lines."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    date_from_unix_date,
    exp,
    floor,
    isnotnull,
    unix_seconds,
)
from pyspark.sql.streaming import DataStreamWriter

from signalframe.functions import naming
from signalframe.functions.arrays import log_normalizer, argmax
from signalframe.networks.architectures import SIGNAL_NETWORK
from signalframe.operators.beats import flatten_signals
from signalframe.operators.classes import count_by_class
from signalframe.operators.lines import (
    LINE_KEY,
    filter_valid_lines,
    validate_lines,
    parse_lines,
    filter_invalid_lines,
)
from signalframe.operators.scoring import with_network_outputs
from signalframe.runtime import in_short_tasks, run_concurrently
from signalframe.sources.keyed_table import KeyedTable
from signalframe.sources.model_store import Models
from signalframe.sources.tables import FLAT_SCHEMA, read_table_or_empty
from signalframe.streaming.job import StreamJob

SECONDS_PER_DAY = 86_400
LINE_KEY_SCHEMA = "file_path string, line_no bigint"


class StreamingLineIngest(StreamJob):
    """Append valid lines to the beats table and invalid lines, with their raw text, to a quarantine table.

    Writes are idempotent: each micro-batch writes its own partition of both tables, which a retry overwrites.
    """

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return validate_lines(
            stream.select(*LINE_KEY, "line_text")
        ).writeStream.foreachBatch(self._append)

    def result(self) -> DataFrame:
        return read_table_or_empty(
            self.spark, f"{self.folder}/beats", f"{FLAT_SCHEMA}, {LINE_KEY_SCHEMA}"
        )

    def quarantine(self) -> DataFrame:
        """Return the lines rejected so far."""
        schema = f"{LINE_KEY_SCHEMA}, line_text string, reason string, n_fields int, bad_index int"
        return read_table_or_empty(self.spark, f"{self.folder}/quarantine", schema)

    def _append(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            tables = {
                "beats": flatten_signals(filter_valid_lines(batch_df), *LINE_KEY),
                "quarantine": filter_invalid_lines(batch_df),
            }
            write_tasks = [
                partial(
                    df.write.parquet,
                    f"{self.folder}/{name}/batch_id={batch_id}",
                    mode="overwrite",
                )
                for name, df in tables.items()
            ]
            run_concurrently(batch_df.sparkSession, write_tasks)
        finally:
            batch_df.unpersist()


class StreamingDailyDistribution(StreamJob):
    """Count valid lines per UTC day of ``written_at``, source and label; late data updates its event date."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = "written_on date, source_name string, label int, n_records bigint"
        self._counts = KeyedTable(
            spark, f"{folder}/counts", schema, ["written_on", "source_name", "label"]
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        utc_date = date_from_unix_date(
            floor(unix_seconds("written_at") / SECONDS_PER_DAY).cast("int")
        )
        group_cols = {
            "written_on": utc_date,
            "source_name": naming.source_name("file_path"),
        }
        parsed_df = parse_lines(stream.filter(isnotnull("written_at"))).withColumns(
            group_cols
        )
        counts_df = count_by_class(parsed_df, list(group_cols))
        return counts_df.writeStream.outputMode("update").foreachBatch(
            self._counts.upsert
        )

    def result(self) -> DataFrame:
        return self._counts.read()


class StreamingLineScoring(StreamJob):
    """Classify each valid line with its dataset's signal network, taking the dataset from the file name."""

    def __init__(self, spark: SparkSession, folder: str, models: Models):
        super().__init__(spark, folder)
        self._models = models

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        beats = parse_lines(
            stream.withColumn("dataset", naming.extract_dataset_name("file_path"))
        )
        # Repartition because a single-file micro-batch would otherwise run inference on one core.
        beats = in_short_tasks(beats, *LINE_KEY)
        max_logit = array_max("raw_logits").cast("double")
        predictions_df = with_network_outputs(
            beats, self._models, [SIGNAL_NETWORK]
        ).select(
            *LINE_KEY,
            "dataset",
            "label",
            argmax("raw_logits").alias("prediction"),
            exp(-log_normalizer("raw_logits", max_logit)).alias("confidence"),
        )
        return predictions_df.writeStream.format("parquet").option(
            "path", f"{self.folder}/predictions"
        )

    def result(self) -> DataFrame:
        schema = f"{LINE_KEY_SCHEMA}, dataset string, label int, prediction int, confidence double"
        return read_table_or_empty(self.spark, f"{self.folder}/predictions", schema)

"""Base class for streaming jobs: output directory, checkpointing, and ongoing or catch-up execution."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

# Keep unbounded state in RocksDB on executor disks rather than on the JVM heap.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """A streaming job that incrementally updates tables in ``output_dir``.

    When restarted with the same directory, it resumes from its checkpoint. Spark may then replay the
    last micro-batch, so all writes must be idempotent. No job sets a watermark, because rows can
    arrive arbitrarily late and must not be dropped.
    """

    # Default Spark configuration for this job's query; existing session values take precedence.
    settings: ClassVar[Mapping[str, str]] = {}

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark = spark
        self.folder = output_dir

    @abstractmethod
    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Build the job's transformations and sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main output table."""

    def start(self, stream_df: DataFrame, **trigger_kwargs) -> StreamingQuery:
        """Start the streaming query, passing keyword arguments to ``DataStreamWriter.trigger``."""
        writer = self.writer(stream_df).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        # A query copies the session configuration on start, so these keys can be unset afterwards.
        temp_conf_keys = [
            key for key in self.settings if self.spark.conf.get(key, None) is None
        ]
        try:
            for key in temp_conf_keys:
                self.spark.conf.set(key, self.settings[key])
            return (
                writer.trigger(**trigger_kwargs) if trigger_kwargs else writer
            ).start()
        finally:
            for key in temp_conf_keys:
                self.spark.conf.unset(key)

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data, stop the query, and return :meth:`result`."""
        query = self.start(stream_df, availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.result()

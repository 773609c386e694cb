"""A merge-on-read Parquet table with one row per key that supports upserts and deletes."""

from __future__ import annotations

import copy
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by
from pyspark.sql.types import StructType

from signalframe.sources.files import HadoopFileSystem
from signalframe.sources.tables import create_local_table

COMPACTION_FACTOR = 8
BUCKET_COLUMN = "bucket"


class _Segment(NamedTuple):
    """A directory holding the latest row per key for versions ``first`` through ``last``."""

    first: int
    last: int

    def __str__(self) -> str:
        return f"{self.first:012d}-{self.last:012d}"


class KeyedTable:
    """A log-structured table whose upserts write only changed rows, so their cost is independent of its size.

    Each upsert writes a versioned segment that becomes visible once Spark commits it, so an
    interrupted write can be retried safely. Reads return the latest version of each key. Whenever
    ``merge_factor`` segments with a similar version span accumulate, they are compacted, which keeps
    both write amplification and the number of segments per read logarithmic.

    With a ``bucket`` expression over the keys, segments are partitioned by it, so reads can be pruned
    to the buckets that a version changed. A new expression requires a new ``bucket_name``; partitions
    under another name may contain any key and are always read. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        bucket: Column | None = None,
        merge_factor: int = COMPACTION_FACTOR,
        bucket_name: str = BUCKET_COLUMN,
    ):
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.columns = StructType.fromDDL(schema).names
        self._stored_schema = f"{schema}, _deleted boolean, _version bigint"
        self._bucket = bucket
        self._bucket_name = bucket_name
        self._merge_factor = merge_factor
        self._files = HadoopFileSystem(spark)
        self._wanted: DataFrame | None = None

    def matching(self, keys_df: DataFrame) -> KeyedTable:
        """Return a read-only view of the rows matching ``keys_df``, which has a subset of the key columns.

        The semi join runs before deduplication, so broadcasting ``keys_df`` avoids shuffling other rows.
        """
        view = copy.copy(self)
        view._wanted = keys_df
        return view

    def read(self) -> DataFrame:
        """Return the current rows."""
        return self._current([str(segment) for segment in self._live_parts()])

    def read_near(self, version: int) -> DataFrame:
        """Return the current rows of the buckets changed by ``version``, pruning all other buckets."""
        changed_buckets = self._buckets(_Segment(version, version))
        prefix = f"{self._bucket_name}="
        partitions = [
            (segment, name)
            for segment in self._live_parts()
            for name in self._buckets(segment)
        ]
        partition_dirs = [
            f"{segment}/{name}"
            for segment, name in partitions
            if name in changed_buckets or not name.startswith(prefix)
        ]
        return self._current(partition_dirs)

    def changes(self, version: int) -> DataFrame:
        """Return the rows inserted, updated or deleted by ``version``."""
        return self._newest([str(_Segment(version, version))]).select(self.columns)

    def upsert(
        self,
        changes_df: DataFrame,
        version: int | None = None,
        delete_if: Column | None = None,
    ) -> None:
        """Upsert ``changes_df``, which must have one row per key; ``delete_if`` marks keys to delete.

        ``version`` defaults to the next version. Streaming jobs pass their batch ID, so a replayed
        batch overwrites its previous attempt.
        """
        if self._wanted is not None:
            raise ValueError("a view of some rows cannot be written to")
        if version is None:
            version = max(
                (segment.last + 1 for segment in self._live_parts()), default=0
            )
        is_deleted = lit(False) if delete_if is None else delete_if.eqNullSafe(True)
        self._write(
            changes_df.withColumn("_deleted", is_deleted), _Segment(version, version)
        )

        max_span = 1
        while (
            len(
                candidates := [
                    s for s in self._live_parts() if s.last - s.first < max_span
                ]
            )
            >= self._merge_factor
        ):
            segments_to_compact = [
                segment for segment in self._live_parts() if segment >= candidates[0]
            ]
            compacted_df = self._newest(list(map(str, segments_to_compact)))
            self._write(
                (
                    compacted_df
                    if candidates[0].first
                    else compacted_df.filter("NOT _deleted")
                ),
                _Segment(candidates[0].first, version),
            )
            max_span *= self._merge_factor

    def superseded(self) -> list[str]:
        """Return the paths of the segments made obsolete by compaction."""
        live_segments = self._live_parts()
        inactive_segments = [
            segment for segment in self._parts() if segment not in live_segments
        ]
        return [
            f"{self.path}/{segment}"
            for segment in inactive_segments
            if live_segments and segment.last <= live_segments[-1].last
        ]

    def clear_superseded(self) -> None:
        """Delete superseded segments created by this instance. Previously read DataFrames may then fail."""
        for segment_dir in self.superseded():
            self._files.remove_own(segment_dir)

    def _write(self, df: DataFrame, segment: _Segment) -> None:
        segment_dir = f"{self.path}/{segment}"
        partition_by = []
        df = df.select(
            *self.columns,
            "_deleted",
            lit(segment.last).cast("bigint").alias("_version"),
        )
        if self._bucket is not None:
            bucket_col = self._bucket_name
            df = _repartition_by_bucket(
                df.withColumn(bucket_col, self._bucket), bucket_col
            )
            partition_by = [bucket_col]
        self._files.make_folder(segment_dir)
        df.write.option("partitionOverwriteMode", "static").parquet(
            segment_dir, "overwrite", partition_by
        )

    def _newest(self, directories: Sequence[str]) -> DataFrame:
        if not directories:
            return create_local_table(self.spark, [], self._stored_schema)
        reader = self.spark.read.schema(self._stored_schema).option(
            "recursiveFileLookup", True
        )
        df = reader.parquet(*(f"{self.path}/{directory}" for directory in directories))
        if self._wanted is not None:
            df = df.join(self._wanted, self._wanted.columns, "left_semi")
        if len({directory.partition("/")[0] for directory in directories}) == 1:
            return df
        value_cols = [
            name for name in (*self.columns, "_deleted") if name not in self.keys
        ]
        return df.groupBy(self.keys).agg(
            *(max_by(name, "_version").alias(name) for name in value_cols)
        )

    def _current(self, directories: Sequence[str]) -> DataFrame:
        return self._newest(directories).filter("NOT _deleted").select(self.columns)

    def _buckets(self, segment: _Segment) -> set[str]:
        return {
            name for name in self._files.names(f"{self.path}/{segment}") if "=" in name
        }

    def _parts(self) -> list[_Segment]:
        return [
            _Segment(*map(int, name.split("-")))
            for name in self._files.names(self.path)
        ]

    def _live_parts(self) -> list[_Segment]:
        """Return the widest committed segments that together cover all versions, oldest first."""
        live_segments = []
        for segment in sorted(
            self._parts(), key=lambda segment: (-segment.last, segment.first)
        ):
            if (
                not live_segments or segment.last < live_segments[-1].first
            ) and self._files.is_committed(f"{self.path}/{segment}"):
                live_segments.append(segment)
        return live_segments[::-1]


def _repartition_by_bucket(df: DataFrame, bucket: str) -> DataFrame:
    """Repartition by bucket to avoid every task writing a small file for every bucket."""
    if df.sparkSession.conf.get("spark.sql.adaptive.enabled").lower() == "true":
        return df.hint("rebalance", bucket)
    # Stateful micro-batches run with AQE disabled, in which case Spark ignores the rebalance hint.
    return df.repartition(bucket)

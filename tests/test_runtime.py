"""Tests for shared work directories and the handling of tables too large to broadcast or collect."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest
from pyspark.sql.functions import spark_partition_id

from signalframe import runtime
from signalframe.operators.lookups import join_lookup
from signalframe.sources.tables import read_table
from tests.helpers import get_physical_plan, settings, sorted_rows

AUTO_TUNING_DISABLED_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.enabled": False,
}


def mock_cluster_session(conf):
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    assert (
        runtime.shared_folder(
            mock_cluster_session({"spark.checkpoint.dir": "hdfs:/work"})
        )
        == "hdfs:/work"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.shared_folder(mock_cluster_session({}))


def test_temporary_dir_is_removed_on_error_and_work_dir_is_preserved(spark):
    work_dir = Path(urlsplit(runtime.create_work_dir(spark, "check")).path)
    with pytest.raises(ZeroDivisionError), runtime.temporary_dir(
        spark, "check"
    ) as temp_uri:
        temp_dir = Path(urlsplit(temp_uri).path)
        assert temp_dir.is_dir() and temp_dir.parent == work_dir.parent
        raise ZeroDivisionError
    assert work_dir.is_dir() and not temp_dir.exists()


def test_only_small_input_is_repartitioned(spark, tiny_data, monkeypatch):
    beats_df = read_table(spark, tiny_data, "beats")
    assert (
        runtime.spread(beats_df, "beat_id").rdd.getNumPartitions()
        == spark.sparkContext.defaultParallelism
    )
    monkeypatch.setattr(runtime, "SCAN_BYTES_PER_CORE", 10)
    assert runtime.spread(beats_df, "beat_id") is beats_df


def test_tables_over_size_limit_are_not_broadcast_or_collected(spark):
    df = spark.range(11)
    assert runtime.prepare_lookup(df, max_rows=10) is df
    assert sorted_rows(runtime.prepare_lookup(df, max_rows=11)) == sorted_rows(df)
    with pytest.raises(ValueError, match="at most 10 classes"):
        runtime.collect_small(df, "classes", max_rows=10)
    unknown_size_df = spark.createDataFrame(spark.sparkContext.emptyRDD(), "id int")
    assert runtime.broadcast_if_small(unknown_size_df) is unknown_size_df


def test_large_lookup_join_salts_skewed_key(spark, monkeypatch):
    monkeypatch.setattr(runtime, "SMALL_TABLE_BYTES", 10)
    skewed_df = spark.range(8000).selectExpr("id", "if(id % 2 = 0, 0, id) AS key")
    lookup_df = spark.range(4000).selectExpr("id AS key", "id + 1 AS value")
    with settings(spark, AUTO_TUNING_DISABLED_SETTINGS):
        joined_df = join_lookup(skewed_df, lookup_df, "key", salt_by=["id"])
        assert "Broadcast" not in get_physical_plan(joined_df)
        assert sorted_rows(joined_df) == sorted_rows(
            skewed_df.join(lookup_df, "key", "left")
        )
        assert (
            max(
                size
                for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
            )
            < 2500
        )

"""Tests for connected components, duplicate key filtering and array helpers."""

import operator
import random
from itertools import accumulate, pairwise

import pytest
from pyspark.sql.functions import col, spark_partition_id

from signalframe.llm.columns import cumulative_scan
from signalframe.llm.groups import connected_components, filter_duplicate_keys
from signalframe.sources.tables import create_local_table
from tests.helpers import get_physical_plan, settings, sorted_rows
from tests.llm import brute_force


@pytest.mark.parametrize("block_edges", [1000, 1], ids=["one_block", "many_blocks"])
def test_connected_components_handles_chains_hubs_self_loops_and_duplicate_edges(
    spark, block_edges
):
    chain = random.Random(0).sample(range(-12, 12), 24)
    edges = [
        *pairwise(chain),
        *((150, leaf) for leaf in range(100, 300)),
        (500, 500),
        (601, 600),
        (600, 601),
    ]
    expected_roots = brute_force.smallest_reachable(
        {node for edge in edges for node in edge}, edges
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 3}):
        components_df = connected_components(
            create_local_table(spark, edges, "a bigint, b bigint"), block_edges
        )
    assert sorted_rows(components_df) == sorted(
        (node, root) for node, root in expected_roots.items() if node != root
    )


def test_filter_duplicate_keys_spreads_skewed_key_across_partitions(spark):
    df = spark.range(3000).selectExpr("id", "if(id < 1000, 0, id) AS key")
    no_aqe_or_broadcast = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with settings(spark, no_aqe_or_broadcast):
        duplicates_pdf = (
            filter_duplicate_keys(df, ["key"], ["id"])
            .withColumn("task", spark_partition_id())
            .toPandas()
        )
    assert len(duplicates_pdf) == 1000 and set(duplicates_pdf.group_size) == {1000}
    assert duplicates_pdf.task.value_counts().max() < 300


def test_cumulative_scan_computes_prefix_sums_for_varying_lengths(spark):
    arrays = [list(range(1, size + 1)) for size in range(19)]
    sums_df = create_local_table(spark, zip(arrays), "items array<int>").select(
        cumulative_scan(col("items"), operator.add)
    )
    assert [row[0] for row in sums_df.collect()] == [
        list(accumulate(items)) for items in arrays
    ]


def test_filter_duplicate_keys_does_not_broadcast_rows_exploded_from_small_table(spark):
    exploded_df = spark.range(100).selectExpr(
        "id", "explode(sequence(id, id + 30)) AS key"
    )
    duplicates_df = filter_duplicate_keys(exploded_df, ["key"], ["id"])
    assert len(duplicates_df.collect()) == 100 * 31 - 2
    assert "Broadcast" not in get_physical_plan(duplicates_df)

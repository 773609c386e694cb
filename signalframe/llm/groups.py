"""Skew-resistant grouping operations for data where one group holds a large share of the rows."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    least,
    lit,
    pmod,
    when,
    xxhash64,
)

from signalframe.runtime import materialize, temporary_dir, shuffle_partitions

SALTS_PER_PARTITION = 4
EDGES_PER_BLOCK = 1_000_000


def filter_duplicate_keys(
    df: DataFrame, keys: Sequence[str], salt_by: Sequence[str]
) -> DataFrame:
    """Return the rows whose keys occur more than once, with their ``group_size``. Scans ``df`` twice."""
    salted_df = _add_salt(df, salt_by)
    partial_counts = salted_df.groupBy(*keys, "salt").count()
    group_sizes = partial_counts.select(
        *keys,
        "salt",
        F.sum("count").over(Window.partitionBy(*keys)).alias("group_size"),
    )
    # Force a sort-merge join: Spark estimates one exploded row per input row and would broadcast them all.
    return salted_df.join(
        group_sizes.filter("group_size > 1").hint("merge"), [*keys, "salt"]
    ).drop("salt")


def connected_components(
    input_edges: DataFrame, block_edges: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    ``input_edges`` has two columns of non-null integer node ids. Large-star and small-star steps (Kiveris
    et al., 2014) alternate until the graph is a star forest. Before each pair of steps, tasks contract blocks
    of about ``block_edges`` materialized edges into stars, similar to a partial aggregation before a shuffle.
    """
    src_col, dst_col = input_edges.columns
    with temporary_dir(input_edges.sparkSession, "components") as temp_dir:
        edges = _select_edges(input_edges, col(src_col), col(dst_col))
        for iteration in count():
            edges = materialize(edges, f"{temp_dir}/{iteration}")
            coalesced_edges = edges.coalesce(edges.count() // block_edges + 1)
            edges = coalesced_edges.mapInArrow(
                partial(_contract_edges, block_edges), "node bigint, root bigint"
            )
            edges = materialize(edges, f"{temp_dir}/{iteration}-contracted")
            if _is_star_forest(edges):
                return materialize(edges)
            edges = _small_star(
                materialize(_large_star(edges), f"{temp_dir}/{iteration}-large")
            ).distinct()


def union_trees(roots: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Union the trees linked by each column of ``pairs``. ``roots[i]`` is the smallest index in ``i``'s tree."""
    while (pairs := pairs[:, roots[pairs[0]] != roots[pairs[1]]]).size:
        np.minimum.at(roots, roots[pairs].max(axis=0), roots[pairs].min(axis=0))
        while not np.array_equal(roots, compressed := roots[roots]):
            roots = compressed
    return roots


def _contract_edges(
    block_edges: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in chain(batches, [None]):
        buffer += [] if batch is None else [np.array(batch.columns, np.int64)]
        if buffer and (
            batch is None or sum(chunk.shape[1] for chunk in buffer) >= block_edges
        ):
            nodes, pairs = np.unique(np.hstack(buffer), return_inverse=True)
            roots, buffer = nodes[union_trees(np.arange(len(nodes)), pairs)], []
            yield pa.record_batch(
                {"node": nodes[nodes != roots], "root": roots[nodes != roots]}
            )


def _add_salt(df: DataFrame, salt_by: Sequence[str]) -> DataFrame:
    n_salts = SALTS_PER_PARTITION * shuffle_partitions(df.sparkSession)
    # The coalesce marks the salt as non-nullable; otherwise joins would rehash every row to check for nulls.
    return df.withColumn(
        "salt", coalesce(pmod(xxhash64(*salt_by), lit(n_salts)), lit(0))
    )


def _select_edges(df: DataFrame, node: Column, root: Column) -> DataFrame:
    return df.select(node.alias("node"), root.alias("root")).filter("node != root")


def _with_min_root(edges: DataFrame) -> DataFrame:
    salted_df = _add_salt(edges, ["root"])
    partial_mins = salted_df.groupBy("node", "salt").agg(F.min("root").alias("least"))
    min_roots = partial_mins.withColumn(
        "least", F.min("least").over(Window.partitionBy("node"))
    )
    return salted_df.join(min_roots.hint("merge"), ["node", "salt"])


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    larger_neighbours = _with_min_root(
        edges.union(edges.select("root", "node"))
    ).filter("root > node")
    return _select_edges(larger_neighbours, col("root"), least("node", "least"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    source_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return _select_edges(_with_min_root(edges), source_node, col("least"))


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.select("node", lit(True).alias("is_leaf")).union(
        edges.select("root", lit(False))
    )
    nodes = endpoints.groupBy("node").agg(
        bool_or("is_leaf").alias("is_leaf"), F.count("*").alias("degree")
    )
    return nodes.filter("is_leaf AND degree > 1").isEmpty()

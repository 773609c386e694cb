"""Near-duplicate detection using SimHash fingerprints, joined on their per-segment bit counts.

Each fingerprint is embedded as a point whose 32 coordinates are the popcounts of its two-bit segments.
Flipping a bit changes one coordinate by one, so the Manhattan distance between two points is a lower bound
on the Hamming distance between their fingerprints. Points are bucketed into the cells of several grids and
range-joined on Manhattan distance within each cell. Candidate pairs are then verified by Hamming distance.

Texts are never truncated, and a tied bit vote resolves to 0. Empty input produces empty output. Only the
id and text columns are read, regardless of how other columns are named.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import count, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    shiftleft,
    shiftrightunsigned,
    sort_array,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from signalframe.llm.columns import (
    document_key,
    get_temp_column_name,
    with_struct_fields,
)
from signalframe.llm.groups import (
    connected_components,
    filter_duplicate_keys,
    union_trees,
)
from signalframe.llm.texts import split_by_size, make_text_udf
from signalframe.operators.lookups import join_lookup
from signalframe.runtime import materialize, temporary_dir, spread

SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4
SEED = 42
N_SEGMENTS = 32
POINTS_PER_BLOCK = 1024
POINTS_PER_CHUNK = 2**18
SHINGLES_PER_BATCH = 2**15
EVEN_BITS_MASK = 0x5555555555555555
LARGE_PRIME = 2654435761


def with_fingerprints(
    documents: DataFrame, text: str = "text", shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Add each text's SimHash ``fingerprint`` as a signed 64-bit integer.

    Words are split on ASCII whitespace, and A-Z is lowercased. A bit is set if it is set in the
    XXH64 hash of more than half of the shingles, counting duplicates. A text shorter than one shingle
    is treated as a single shingle, and null or blank text has fingerprint 0.
    """
    fingerprint_udf = make_text_udf(
        partial(_compute_fingerprints, shingle_words), "fingerprint bigint"
    )
    return with_struct_fields(documents, fingerprint_udf(text))


def group_near_duplicates(
    documents: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Return each row's id, ``fingerprint``, ``component_id``, ``key`` and its group's ``kept_key``.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. ``component_id`` is the
    smallest id in the connected component, or null if all its ids are null. Keys are :func:`document_key`
    values. Fingerprints are deduplicated first, so exact duplicates add no edges.
    """
    input_df = documents.select(col(id_column).alias("id"), col(text).alias("text"))
    keyed_df = with_fingerprints(input_df, "text", shingle_words).withColumn(
        "key", document_key("id", "text")
    )
    fingerprints_df = materialize(keyed_df.select("id", "key", "fingerprint"))
    roots_df = cluster_fingerprints(
        fingerprints_df.select("fingerprint"), max_distance
    ).toDF("fingerprint", "root")

    sort_key = struct(isnull("id").alias("unnamed"), "id", "key")
    points_df = fingerprints_df.groupBy("fingerprint").agg(
        F.min(sort_key).alias("first")
    )
    points_df = points_df.join(roots_df.hint("merge"), "fingerprint", "left")
    points_df = materialize(
        points_df.withColumn("root", coalesce("root", "fingerprint"))
    )
    groups_df = points_df.groupBy("root").agg(F.min("first").alias("first"))
    representatives_df = join_lookup(
        points_df.drop("first"), groups_df, "root", ["fingerprint"]
    ).drop("root")
    return join_lookup(
        fingerprints_df, representatives_df, "fingerprint", ["key"]
    ).select(
        col("id").alias(id_column),
        "fingerprint",
        col("first.id").alias("component_id"),
        "key",
        col("first.key").alias("kept_key"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, choosing the smallest id (nulls last)."""
    key_col = get_temp_column_name(documents, "key")
    groups_df = group_near_duplicates(
        documents, id_column, text, shingle_words, max_distance
    )
    kept_keys_df = groups_df.select(col("kept_key").alias(key_col)).distinct()
    deduplicated_df = documents.withColumn(
        key_col, document_key(id_column, text)
    ).dropDuplicates([key_col])
    return deduplicated_df.join(kept_keys_df.hint("merge"), key_col).drop(key_col)


def cluster_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_HAMMING_DISTANCE,
    points_per_block: int = POINTS_PER_BLOCK,
) -> DataFrame:
    """Return the connected components of the ``fingerprint`` values, in :func:`connected_components` format.

    Cells are split into blocks of about ``points_per_block``, and each block emits a spanning forest rather
    than all its pairs. These forests already connect most near-duplicates in an oversized cell. Only points
    outside the cell's largest component are then compared with its other blocks, so no connection is missed.
    """
    if not 0 <= max_distance <= 7:
        raise ValueError("max_distance must be from 0 to 7")
    points_df = fingerprints.select("fingerprint").distinct()
    with temporary_dir(points_df.sparkSession, "cells") as temp_dir:
        points_df = spread(materialize(points_df, f"{temp_dir}/points"), "fingerprint")
        cell_points_df = points_df.withColumn(
            "cell", explode(_cells(col("fingerprint"), max_distance))
        )
        cell_points_df = materialize(
            filter_duplicate_keys(cell_points_df, ["cell"], ["fingerprint"]),
            f"{temp_dir}/placed",
        )
        roots_df = connected_components(
            _find_edges(
                _group_into_blocks(cell_points_df, points_per_block), max_distance
            )
        )

        oversized_df = cell_points_df.filter(col("group_size") > points_per_block)
        if oversized_df.isEmpty():
            return roots_df
        block_pairs_df = _build_block_pairs(
            oversized_df,
            roots_df.toDF("fingerprint", "root"),
            points_per_block,
            temp_dir,
        )
        return connected_components(
            _find_edges(block_pairs_df, max_distance).union(roots_df)
        )


def get_grid_axes(max_distance: int) -> list[list[int]]:
    """Return, for each grid, the axes along which its cells have unit width. Other axes are ignored.

    Points within ``max_distance`` differ on at most that many axes, and at least one grid ignores all of
    them. Axes and grids are labelled with vectors of ``max_distance + 1`` bits, and a grid uses the axes
    whose label is not orthogonal to its own (Pagh, 2016), which is about half of them.
    """
    n_grids = 2 ** (max_distance + 1) - 1
    labels = [axis * LARGE_PRIME % n_grids + 1 for axis in range(N_SEGMENTS)]
    grids = range(1, n_grids + 1)
    return [
        [axis for axis, label in enumerate(labels) if (label & grid).bit_count() % 2]
        for grid in grids
    ]


def _compute_fingerprints(shingle_words: int, texts: list[bytes]) -> tuple[np.ndarray]:
    votes = np.zeros((len(texts), 64), np.int64)
    for row, text in enumerate(texts):
        words = text.lower().split()
        shingles = zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        )
        hashes = map(xxh64_intdigest, map(b" ".join, shingles), repeat(SEED))
        while len(hash_batch := np.fromiter(islice(hashes, SHINGLES_PER_BATCH), "<u8")):
            bits = np.unpackbits(hash_batch.view(np.uint8)).reshape(-1, 64)
            votes[row] += 2 * bits.sum(axis=0, dtype=np.uint16).astype(np.int64) - len(
                hash_batch
            )
    return (np.packbits(votes > 0).view("<i8"),)


def _cells(fingerprint: Column, max_distance: int) -> Column:
    even_bits = fingerprint.bitwiseAND(EVEN_BITS_MASK)
    odd_bits = shiftrightunsigned(fingerprint, 1).bitwiseAND(EVEN_BITS_MASK)
    point = even_bits.bitwiseOR(odd_bits).bitwiseOR(
        shiftleft(even_bits.bitwiseAND(odd_bits), 1)
    )
    masks = np.array(
        [sum(3 << 2 * axis for axis in axes) for axes in get_grid_axes(max_distance)],
        np.uint64,
    )
    signed_masks = np.unique(masks.view(np.int64)).tolist()
    return array(
        *(xxhash64(lit(mask), point.bitwiseAND(mask)) for mask in signed_masks)
    )


def _embed_fingerprints(fingerprints: np.ndarray) -> np.ndarray:
    """Embed fingerprints as unary-coded points, so the popcount of an XOR is the Manhattan distance."""
    even_bits = fingerprints & EVEN_BITS_MASK
    odd_bits = fingerprints >> 1 & EVEN_BITS_MASK
    return even_bits | odd_bits | (even_bits & odd_bits) << 1


def _group_into_blocks(
    cell_points_df: DataFrame, points_per_block: int, *extra_cols: str
) -> DataFrame:
    block_id = pmod(
        xxhash64("cell", "fingerprint"), ceil(col("group_size") / points_per_block)
    )
    points = collect_list("fingerprint").alias("points")
    return cell_points_df.groupBy("cell", block_id.alias("block"), *extra_cols).agg(
        points
    )


def _build_block_pairs(
    oversized_df: DataFrame, roots_df: DataFrame, points_per_block: int, temp_dir: str
) -> DataFrame:
    """Pair each block of an oversized cell with each block of the points outside its largest component."""
    labelled_df = join_lookup(oversized_df, roots_df, "fingerprint", ["cell"])
    labelled_df = materialize(
        labelled_df.withColumn("root", coalesce("root", "fingerprint")),
        f"{temp_dir}/rooted",
    )
    cell_stats_df = (
        labelled_df.groupBy("cell", "root")
        .count()
        .groupBy("cell")
        .agg(
            F.max(struct("count", "root"))["root"].alias("main_root"),
            (F.sum("count") - F.max("count")).alias("n_guests"),
        )
    )
    cell_stats_df = materialize(cell_stats_df, f"{temp_dir}/crowded")
    multi_component_df = join_lookup(
        labelled_df, cell_stats_df, "cell", ["fingerprint"]
    ).filter("n_guests > 0")
    outliers_df = multi_component_df.filter("root != main_root").selectExpr(
        "cell", "fingerprint", "group_size AS n_hosts", "n_guests AS group_size"
    )

    def explode_block_ids(size_col: str) -> Column:
        return explode(sequence(lit(0), ceil(col(size_col) / points_per_block) - 1))

    cell_blocks_df = _group_into_blocks(
        multi_component_df, points_per_block, "n_guests"
    ).select("cell", "block", explode_block_ids("n_guests"), "points")
    outlier_blocks_df = _group_into_blocks(
        outliers_df, points_per_block, "n_hosts"
    ).select("cell", explode_block_ids("n_hosts"), "block", "points")
    join_keys = ["cell", "host_block", "guest_block"]
    block_pairs_df = cell_blocks_df.toDF(*join_keys, "hosts").join(
        outlier_blocks_df.toDF(*join_keys, "guests").hint("merge"), join_keys
    )
    return block_pairs_df.select(array_union("hosts", "guests").alias("points"))


def _find_edges(blocks_df: DataFrame, max_distance: int) -> DataFrame:
    def find_block_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block_sizes = batch["points"].value_lengths().to_numpy()
            for row_slice in split_by_size(block_sizes, POINTS_PER_CHUNK):
                fingerprints = batch["points"][row_slice].flatten().to_numpy()
                roots = _find_block_components(
                    fingerprints.view(np.uint64), block_sizes[row_slice], max_distance
                )
                has_parent = roots != np.arange(len(roots))
                yield pa.record_batch(
                    {
                        "node": fingerprints[has_parent],
                        "root": fingerprints[roots[has_parent]],
                    }
                )

    sorted_df = blocks_df.select(sort_array("points").alias("points"))
    return sorted_df.mapInArrow(find_block_edges, "node bigint, root bigint")


def _find_block_components(
    fingerprints: np.ndarray, block_sizes: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return, for each fingerprint, the index of the first one in its connected component within its block.

    Points are swept in order of coordinate sum, since two points' sums differ by at most their distance.
    """
    sweep_keys = np.repeat(
        np.arange(len(block_sizes)) * 128, block_sizes
    ) + np.bitwise_count(fingerprints)
    order = np.argsort(sweep_keys)
    sweep_keys = sweep_keys[order]
    points = _embed_fingerprints(fingerprints[order])
    range_ends = np.searchsorted(sweep_keys, sweep_keys + max_distance, "right")
    roots = np.arange(len(order))
    active = np.arange(len(order))
    for step in count(1):
        active = active[active + step < range_ends[active]]
        if not len(active):
            return roots
        candidates = active[
            np.bitwise_count(points[active] ^ points[active + step]) <= max_distance
        ]
        pairs = order[np.stack([candidates, candidates + step])]
        hamming_distances = np.bitwise_count(
            fingerprints[pairs[0]] ^ fingerprints[pairs[1]]
        )
        roots = union_trees(roots, pairs[:, hamming_distances <= max_distance])

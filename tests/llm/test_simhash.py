"""Tests for SimHash near-duplicate clustering against brute-force pairwise fingerprint comparison."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest

from signalframe import runtime
from signalframe.llm import jobs
from signalframe.llm.simhash import (
    drop_near_duplicates,
    get_grid_axes,
    group_near_duplicates,
    cluster_fingerprints,
)
from signalframe.sources.tables import create_local_table
from tests.helpers import get_physical_plan, settings, sorted_rows
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_and_check_passthrough,
    make_documents,
    generate_text,
    add_colliding_columns,
)

pytestmark = pytest.mark.usefixtures("few_partitions")

ORIGINAL_TEXT = generate_text("original", 2000)
ROWS = [
    (5, ORIGINAL_TEXT),
    (3, f"{ORIGINAL_TEXT.upper()}\nmore"),
    (None, ORIGINAL_TEXT),
    (6, "a b"),
    (7, "a b c d e"),
]
ROWS += EDGE_CASE_ROWS


@pytest.mark.parametrize("max_distance", [0, 1, 3, 4])
def test_at_least_one_grid_excludes_all_differing_axes(max_distance):
    grids = [set(axes) for axes in get_grid_axes(max_distance)]
    for differing_axes in combinations(range(32), max_distance):
        assert any(grid.isdisjoint(differing_axes) for grid in grids)
    assert min(map(len, grids)) >= 16


@pytest.mark.parametrize(
    "block_points", [1024, 6], ids=["whole_cells", "crowded_cells"]
)
def test_dense_clusters_match_brute_force(spark, block_points):
    rng = random.Random(0)
    centres = [0, 2**63, 2**64 - 1, *(rng.getrandbits(64) for _ in range(60))]
    skewed_centres = [*centres * 3, *[centres[5]] * 300]
    fingerprints = {
        centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 6)))
        for centre in skewed_centres
    }
    signed_fingerprints = [value - 2**64 * (value >> 63) for value in fingerprints]
    expected = brute_force.fingerprint_groups(
        {value: value for value in signed_fingerprints}, 4
    )
    roots_df = cluster_fingerprints(
        create_local_table(spark, zip(signed_fingerprints * 2), "fingerprint bigint"),
        4,
        block_points,
    )
    assert sorted_rows(roots_df) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_assigns_fingerprints_and_groups_to_edge_case_rows(spark):
    rows = group_near_duplicates(
        add_colliding_columns(make_documents(spark, ROWS), "fingerprint", "id")
    ).collect()
    expected = Counter(
        (doc_id, brute_force.fingerprint(text)) for doc_id, text, *_ in ROWS
    )
    assert Counter((row.doc_id, row.fingerprint % 2**64) for row in rows) == expected
    duplicate_assignments = {
        (row.doc_id, row.component_id) for row in rows if row.doc_id != row.component_id
    }
    assert duplicate_assignments == {
        (5, 3),
        (None, 3),
        (1002, 1001),
        (1003, 1001),
        (None, 1001),
    }


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    df = add_colliding_columns(
        make_documents(spark, ROWS), "fingerprint", "component_id"
    )
    deduplicated_df = drop_near_duplicates(df)
    doc_ids = sorted(
        row.doc_id or 0 for row in collect_and_check_passthrough(deduplicated_df)
    )
    assert (
        doc_ids == [0, 3, 6, 7, 1001, 1004, 1005, 1005, 1006, 1007, 1008]
        and deduplicated_df.columns == df.columns
    )


def test_deduplication_shuffles_documents_once(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        plan = get_physical_plan(drop_near_duplicates(make_documents(spark, ROWS[:2])))
    assert len(re.findall(r"Exchange hashpartitioning\([^)]*_key", plan)) == 2


def test_report_matches_brute_force(spark, sample_data):
    documents = jobs.read_documents(spark, sample_data).collect()
    fingerprints = {row.doc_id: brute_force.fingerprint(row.text) for row in documents}
    groups = brute_force.fingerprint_groups(fingerprints, 4)
    expected = sorted(
        (doc_id, f"{value:016x}", groups[doc_id])
        for doc_id, value in fingerprints.items()
    )
    assert sorted_rows(jobs.near_duplicate_groups(spark, sample_data)) == expected


def test_no_broadcast_when_materialized_size_exceeds_threshold(spark, monkeypatch):
    plans = []

    def materialize_spy(df, *args):
        plans.append(get_physical_plan(df))
        return runtime.materialize(df, *args)

    monkeypatch.setattr("signalframe.llm.simhash.materialize", materialize_spy)
    monkeypatch.setattr(runtime, "SMALL_TABLE_BYTES", 0)
    deduplicated_df = drop_near_duplicates(make_documents(spark, ROWS[:5]))
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [3, 6, 7]
    assert plans and not any(
        "Broadcast" in plan for plan in [*plans, get_physical_plan(deduplicated_df)]
    )

"""Tests for the model store, keyed tables and the upserts built on them."""

from datetime import UTC, datetime

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr, isnull

from signalframe.operators.register import ENTRY_SCHEMA, ModelRegistry
from signalframe.operators.scores import logits_table, upsert_logits
from signalframe.sources import model_store
from signalframe.sources.keyed_table import KeyedTable
from signalframe.sources.model_store import MissingModelError, ModelStore
from signalframe.sources.tables import SCHEMAS, create_local_table
from tests.helpers import sorted_rows

KEY_VALUE_SCHEMA = "key int, value string"


def timestamp_on_day(day):
    return datetime(2024, 3, day, tzinfo=UTC)


def test_save_overwrites_only_the_given_model(spark, tmp_path):
    store = ModelStore(spark, str(tmp_path))
    weights = np.random.default_rng(0).standard_normal((2, 3, 4)).astype(np.float32)
    store.save(
        {
            ("007", "sum"): {"w": weights},
            ("007", "concat"): {"w": weights, "old": np.ones(1)},
        }
    )
    store.save({("007", "concat"): {"w": weights.T}})
    loaded = store.load(["sum", "concat"], ["007"])
    assert list(loaded["007", "concat"]) == ["w"]
    assert (loaded["007", "concat"]["w"] == weights.T).all() and (
        loaded["007", "sum"]["w"] == weights
    ).all()
    with pytest.raises(MissingModelError, match="008/sum"):
        store.load(["sum"], ["007", "008"])


def test_tensor_with_shape_mismatch_is_rejected(spark, tmp_path):
    store = ModelStore(spark, str(tmp_path))
    store.save_tensors(
        create_local_table(
            spark, [("d", "m", "w", [2, 2], [1.0] * 3)], SCHEMAS["model_tensors"]
        )
    )
    with pytest.raises(ValueError, match="d/m/w does not match its shape"):
        store.load(["m"])
    with pytest.raises(PySparkException, match="d/m/w does not match its shape"):
        store.tensors().collect()


def test_load_rejects_models_too_large_to_broadcast(spark, tiny_data, monkeypatch):
    monkeypatch.setattr(model_store, "MAX_LOADED_VALUES", 1000)
    with pytest.raises(ValueError, match="over 1000 values"):
        ModelStore(spark, f"{tiny_data}/model_tensors.parquet").load(["raw"])


def test_keyed_table_matches_dict_across_upserts_deletes_and_compaction(
    spark, tmp_path
):
    table = KeyedTable(
        spark, str(tmp_path / "table"), KEY_VALUE_SCHEMA, ["key"], merge_factor=2
    )
    assert table.read().isEmpty()
    expected = {}
    for changes in (
        {1: "a", 2: "b"},
        {2: None, 3: "c"},
        {1: "d", 9: None},
        {},
        {2: "e", 3: None},
        {4: "f"},
    ):
        table.upsert(
            create_local_table(spark, changes.items(), KEY_VALUE_SCHEMA),
            delete_if=isnull("value"),
        )
        expected = {key: value for key, value in (expected | changes).items() if value}
        assert sorted_rows(table.read()) == sorted(expected.items())
    active_files = table.read().inputFiles()
    assert table.superseded() and not any(
        old_dir in path for old_dir in table.superseded() for path in active_files
    )


def test_clear_superseded_removes_only_directories_from_same_writer(spark, tmp_path):
    first_writer, second_writer = (
        KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], merge_factor=2)
        for _ in "12"
    )
    first_writer.upsert(create_local_table(spark, [(1, "a")], KEY_VALUE_SCHEMA))
    second_writer.upsert(create_local_table(spark, [(2, "b")], KEY_VALUE_SCHEMA))
    superseded_dirs = second_writer.superseded()
    second_writer.clear_superseded()
    assert (
        len(superseded_dirs) == 2 and second_writer.superseded() == superseded_dirs[:1]
    )
    assert sorted_rows(second_writer.read()) == [(1, "a"), (2, "b")]


def test_read_near_returns_current_rows_of_buckets_changed_in_version(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], expr("key DIV 10")
    )
    for changes in ({1: "a", 2: "b", 3: "c", 11: "d"}, {2: "e", 3: None}):
        table.upsert(
            create_local_table(spark, changes.items(), KEY_VALUE_SCHEMA),
            delete_if=isnull("value"),
        )
    assert sorted_rows(table.read_near(1)) == [(1, "a"), (2, "e")]


def test_read_near_finds_rows_written_with_different_bucketing(spark, tmp_path):
    original_table = KeyedTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], expr("key DIV 10 + 5")
    )
    rebucketed_table = KeyedTable(
        spark,
        str(tmp_path),
        KEY_VALUE_SCHEMA,
        ["key"],
        expr("key DIV 10"),
        bucket_name="tens",
    )
    original_table.upsert(
        create_local_table(spark, [(1, "a"), (2, "b")], KEY_VALUE_SCHEMA)
    )
    rebucketed_table.upsert(create_local_table(spark, [(2, "c")], KEY_VALUE_SCHEMA))
    assert sorted_rows(rebucketed_table.read_near(1)) == [(1, "a"), (2, "c")]


def test_uncommitted_write_is_ignored_and_can_be_retried(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    table.upsert(create_local_table(spark, [(1, "a")], KEY_VALUE_SCHEMA))
    table.upsert(
        create_local_table(spark, [(1, "half"), (2, "written")], KEY_VALUE_SCHEMA)
    )
    (max(tmp_path.iterdir()) / "_SUCCESS").unlink()
    assert sorted_rows(table.read()) == [(1, "a")]
    table.upsert(create_local_table(spark, [(1, "b")], KEY_VALUE_SCHEMA))
    assert sorted_rows(table.read()) == [(1, "b")]


def test_upsert_logits_overwrites_only_with_newer_scores(spark, tmp_path):
    table = logits_table(spark, str(tmp_path))
    first_batch = [
        (1, "raw", [1.0], timestamp_on_day(2)),
        (2, "raw", [2.0], timestamp_on_day(2)),
    ]
    second_batch = [
        (1, "raw", [9.0], timestamp_on_day(1)),
        (2, "raw", None, timestamp_on_day(3)),
        (2, "spec", [3.0], timestamp_on_day(1)),
    ] * 2
    for batch in (first_batch, second_batch, first_batch):
        upsert_logits(table, create_local_table(spark, batch, SCHEMAS["view_logits"]))
    current_rows = sorted_rows(table.read().drop("scored_at"))
    assert current_rows == [(1, "raw", [1.0]), (2, "raw", None), (2, "spec", [3.0])]
    assert table.changes(2).isEmpty()


def test_registry_merge_is_idempotent_and_order_independent(spark, tmp_path):
    registry = ModelRegistry(spark, str(tmp_path))
    newer_runs = [
        ("d", "raw", 2, 4, 0.5, timestamp_on_day(2)),
        ("d", "raw", 3, 7, 0.1, timestamp_on_day(2)),
    ]
    newer_runs.append(("d", "raw", 4, None, 0.0, timestamp_on_day(3)))
    older_runs = [
        ("d", "raw", 9, 1, 0.9, timestamp_on_day(1)),
        ("d", "sum", 1, 2, None, timestamp_on_day(1)),
    ]
    for batch in (newer_runs, older_runs, newer_runs):
        registry.merge(
            create_local_table(spark, batch, f"{ENTRY_SCHEMA}, started_at timestamp")
        )
    assert sorted_rows(registry.entries()) == [
        ("d", "raw", 3, 7, 0.1, 3),
        ("d", "sum", 1, 2, None, 1),
    ]

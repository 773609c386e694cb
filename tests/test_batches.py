"""Tests that mini-batches contain each beat once, in random order, with signal, image and label aligned."""

from itertools import product

import numpy as np
import pytest

from signalframe.operators import batches
from signalframe.operators.sampling import validation_split
from signalframe.plans import feeding
from signalframe.sources.tables import create_local_table
from tests import brute_force
from tests.helpers import PACKED_BEAT_SCHEMA, get_physical_plan, settings, sorted_rows


@pytest.fixture(scope="module")
def numbered_beats(spark):
    rows = [
        (beat_id, "d", "train", beat_id % 3, [float(beat_id)] * 187)
        for beat_id in range(35)
    ]
    return create_local_table(spark, rows, PACKED_BEAT_SCHEMA)


@pytest.fixture(scope="module")
def usable(awkward_data):
    return brute_force.load_beats(awkward_data).query("listed")


def test_only_last_batch_is_partial_and_columns_stay_aligned(numbered_beats):
    batch_rows = sorted_rows(batches.batch_by_split(numbered_beats))
    assert [(batch_no, len(ids)) for _, _, batch_no, ids, _, _ in batch_rows] == [
        (1, 16),
        (2, 16),
        (3, 3),
    ]
    for *_, ids, labels, signals in batch_rows:
        assert labels == [beat_id % 3 for beat_id in ids] and signals == [
            [beat_id] * 187 for beat_id in ids
        ]
    assert (
        sorted_rows(batches.batch_by_split(numbered_beats.repartition(3))) == batch_rows
    )
    assert sorted_rows(batches.batch_by_split(numbered_beats, seed=1)) != batch_rows


@pytest.mark.parametrize("batch_size", [1, 7, 300])
def test_packed_batches_match_batch_assignments(spark, batch_size):
    columns = (
        "'d' AS dataset",
        "string(id % 2) AS split",
        "0 AS label",
        "array(0F) AS signal",
    )
    beats_df = spark.range(2000).selectExpr("id AS beat_id", *columns)
    key_cols = ["split", "batch_no"]
    exploded_df = batches.batch_by_split(beats_df, batch_size).selectExpr(
        *key_cols, "posexplode(beat_ids)"
    )
    assignments_df = batches.assign_batches(
        beats_df, ["dataset", "split"], batch_size=batch_size
    )
    assert sorted_rows(exploded_df) == sorted_rows(
        assignments_df.select(*key_cols, "slot", "beat_id")
    )


def test_validation_batches_match_validation_split(numbered_beats):
    batches_df = batches.batch_by_phase(numbered_beats, batch_size=3).where(
        "phase = 'valid'"
    )
    validation_df = validation_split(numbered_beats, ["beat_id"]).where(
        "phase = 'valid'"
    )
    assert sorted_rows(batches_df.selectExpr("explode(beat_ids)")) == sorted_rows(
        validation_df.select("beat_id")
    )


def test_spec_only_batches_include_images_and_omit_signals(numbered_beats):
    def describe_batch(batch):
        images = batch.images
        return {
            "raw": [batch.signals is not None],
            "shape": [images.shape],
            "type": [str(images.dtype)],
        }

    batches_df = batches.batch_by_split(numbered_beats, batch_size=35)
    schema = "raw boolean, shape array<int>, type string"
    result_df = batches.consume_batches(
        batches_df, describe_batch, schema, views=["spec"]
    )
    assert sorted_rows(result_df) == [
        ("d", "train", 1, False, [35, 3, 128, 128], "float32")
    ]


def test_zero_batch_size_or_epochs_is_rejected(numbered_beats):
    with pytest.raises(ValueError, match="batch size"):
        batches.batch_by_split(numbered_beats, batch_size=0)
    with pytest.raises(ValueError, match="epochs"):
        batches.assign_epoch_batches(numbered_beats, epochs=0)


def test_every_epoch_is_an_independent_permutation(spark, sample_data):
    assignments = feeding.shuffled_batches(spark, sample_data).toPandas()
    assignments["place"] = 16 * (assignments.batch_no - 1) + assignments.slot
    for _, group in assignments.groupby("dataset"):
        positions = group.pivot(
            index="beat_id", columns="epoch", values="place"
        ).to_numpy()
        n_beats = len(positions)
        assert positions.shape[1] == 10 and set(group.n_batches) == {-(-n_beats // 16)}
        assert (np.sort(positions, axis=0) == np.arange(n_beats)[:, None]).all()
        assert (
            np.abs(np.corrcoef(positions.T, np.arange(n_beats)) - np.eye(11)).max()
            < 5 / n_beats**0.5
        )


def test_signal_batches_cover_train_valid_and_test_phases(spark, awkward_data, usable):
    signal_batches = (
        feeding.feed_signal_batches(spark, awkward_data)
        .toPandas()
        .sort_values("batch_no")
    )
    beats = signal_batches.explode(["beat_ids", "labels"]).set_index("beat_ids")
    expected = usable[usable.split.isin(["train", "test"])]
    assert sorted(beats.index) == sorted(expected.index)
    assert beats.labels.to_dict() == expected.label.to_dict()
    assert (beats.phase == "test").to_dict() == (expected.split == "test").to_dict()
    for dataset, group in beats[beats.phase != "test"].groupby("dataset"):
        assert (group.phase == "valid").sum() == len(group) // 5, dataset
    for _, group in signal_batches.groupby(["dataset", "phase"]):
        assert (
            group.batch_no.tolist() == list(range(1, len(group) + 1))
            and (group.n_beats[:-1] == 16).all()
        )


def test_hybrid_batches_pair_each_beat_with_its_image(spark, awkward_data, usable):
    slots = feeding.feed_hybrid_batches(spark, awkward_data).toPandas()
    assert sorted(slots.beat_id) == sorted(usable.index)
    for _, group in slots.groupby(["dataset", "split"]):
        assert sorted(16 * (group.batch_no - 1) + group.slot) == list(range(len(group)))
    for slot in slots.itertuples():
        beat = usable.loc[slot.beat_id]
        assert (slot.label, slot.signal_mean) == (
            beat.label,
            pytest.approx(beat.signal.mean(dtype=float)),
        )
        assert slot.image_mean == pytest.approx(
            brute_force.image(beat.signal).mean(), abs=1e-9
        )


def test_peek_batch_reports_tensor_shapes(spark, awkward_data, usable):
    sampled_groups = (
        feeding.peek_batch(spark, awkward_data).toPandas().groupby(["dataset", "split"])
    )
    source_groups = usable.groupby(["dataset", "split"])
    assert sampled_groups.groups.keys() == source_groups.groups.keys()
    for key, beats in source_groups:
        batch = sampled_groups.get_group(key)
        size = min(16, len(beats))
        assert sorted(batch.slot) == list(range(size)) and batch.beat_id.is_unique
        assert batch.label.tolist() == beats.label[batch.beat_id].tolist()
        assert set(zip(batch.signal_shape, batch.image_shape)) == {
            (f"{size}x187", f"{size}x3x128x128")
        }


def test_epoch_batch_assignment_does_not_broadcast(spark):
    assignments_df = batches.assign_epoch_batches(
        spark.range(50).selectExpr("id AS beat_id", "'d' AS dataset"), epochs=10
    )
    positions = sorted(
        (row.epoch, 16 * (row.batch_no - 1) + row.slot)
        for row in assignments_df.collect()
    )
    assert positions == [
        (epoch, position) for epoch in range(1, 11) for position in range(50)
    ]
    assert "Broadcast" not in get_physical_plan(assignments_df)


@pytest.mark.parametrize("ignore_hints", [False, True])
def test_multi_epoch_assignments_are_not_broadcast_in_downstream_join(
    spark, ignore_hints
):
    # One epoch's IDs are below the broadcast threshold; all epochs' IDs and the labels each exceed it.
    threshold_conf = {"spark.sql.autoBroadcastJoinThreshold": "256k"}
    with settings(
        spark, threshold_conf | {"spark.sql.optimizer.disableHints": ignore_hints}
    ):
        beats_df = spark.range(2000).selectExpr(
            "id AS beat_id", "string(id % 2) AS dataset"
        )
        labels_df = spark.range(100_000).selectExpr("id AS beat_id", "id % 5 AS label")
        joined_df = batches.assign_epoch_batches(beats_df, epochs=10).join(
            labels_df, "beat_id"
        )
        rows = joined_df.collect()
    positions = sorted(
        (row.dataset, row.epoch, 16 * (row.batch_no - 1) + row.slot) for row in rows
    )
    assert positions == list(product("01", range(1, 11), range(1000)))
    assert "BuildLeft" not in get_physical_plan(joined_df)

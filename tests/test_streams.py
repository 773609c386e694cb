"""Tests for streaming jobs under restarts, replayed micro-batches and late-arriving data."""

from datetime import UTC, date, datetime
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from signalframe.plans import streams
from signalframe.plans.inputs_sql import LINES_CTE
from signalframe.sources.keyed_table import KeyedTable
from signalframe.sources.tables import (
    SCHEMAS,
    create_local_table,
    read_table,
    table_path,
)
from signalframe.streaming.beats import StreamingClassWeights, StreamingSpectrograms
from signalframe.streaming.lines import StreamingDailyDistribution, StreamingLineIngest
from signalframe.streaming.replay import read_parquet_stream
from signalframe.streaming.runs import (
    RUNS_PER_BUCKET,
    StreamingBestEpoch,
    StreamingEpochMetrics,
)
from signalframe.streaming.scores import StreamingLateFusion
from tests import brute_force
from tests.helpers import make_csv_line, make_flat_beat, run_sql, settings, sorted_rows


@pytest.fixture(autouse=True)
def small_state(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": 2}):
        yield


def timestamp_on_day(day):
    return datetime(2024, 3, day, 23, 30, tzinfo=UTC)


def run_batch_and_drop_commit(job, table_name, rows):
    """Append an input file, run the job, then delete its last checkpoint commit to simulate a crash before commit."""
    input_dir = f"{job.folder}/inbox"
    create_local_table(job.spark, rows, SCHEMAS[table_name]).coalesce(1).write.parquet(
        input_dir, mode="append"
    )
    result = job.catch_up(
        read_parquet_stream(job.spark, input_dir, SCHEMAS[table_name])
    )
    commits_dir = Path(job.folder, "checkpoint", "commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)
    return result


def test_lines_are_ingested_exactly_once(spark, tmp_path):
    job = StreamingLineIngest(spark, str(tmp_path))
    run_batch_and_drop_commit(
        job,
        "csv_lines",
        [("a.csv", 1, make_csv_line(1), None), ("a.csv", 2, "broken ", None)],
    )
    beats_df = run_batch_and_drop_commit(
        job,
        "csv_lines",
        [("a.csv", 3, make_csv_line(1), None), ("a.csv", 4, None, None)],
    )
    assert sorted_rows(beats_df.select("line_no", "feat_c186", "label")) == [
        (1, 0.5, 1),
        (3, 0.5, 1),
    ]
    quarantine_df = job.quarantine().select("line_text", "reason")
    assert sorted_rows(quarantine_df) == [("broken ", "field_count"), (None, "blank")]


def test_late_line_updates_count_for_its_event_date(spark, tmp_path):
    job = StreamingDailyDistribution(spark, str(tmp_path))
    run_batch_and_drop_commit(
        job,
        "csv_lines",
        [
            ("a.csv", 1, make_csv_line(), timestamp_on_day(1)),
            ("a.csv", 2, make_csv_line(), timestamp_on_day(30)),
        ],
    )
    counts = run_batch_and_drop_commit(
        job,
        "csv_lines",
        [
            ("a.csv", 3, make_csv_line(), timestamp_on_day(1)),
            ("a.csv", 4, make_csv_line(), None),
        ],
    )
    assert sorted_rows(counts) == [
        (date(2024, 3, 1), "a", 0, 2),
        (date(2024, 3, 30), "a", 0, 1),
    ]


def make_beat_rows(first_id, labels):
    beats = [
        make_flat_beat(first_id + n, "ptbdb", "train", label, range(187))
        for n, label in enumerate(labels)
    ]
    return [tuple(beat.values()) for beat in beats]


def test_class_weights_and_cap_update_incrementally(spark, tiny_data, tmp_path):
    job = StreamingClassWeights(
        spark, str(tmp_path), read_table(spark, tiny_data, "class_names")
    )
    assert sorted_rows(
        run_batch_and_drop_commit(job, "beats", make_beat_rows(0, [0, 0, 2]))
    ) == [("ptbdb", 0, 2, 1, None)]
    weights = run_batch_and_drop_commit(job, "beats", make_beat_rows(3, [1] * 6))
    assert sorted_rows(weights) == [("ptbdb", 0, 2, 2, 1), ("ptbdb", 1, 6, 2 / 3, 1)]


def test_spectrograms_are_written_exactly_once(spark, tmp_path):
    job = StreamingSpectrograms(spark, str(tmp_path))
    run_batch_and_drop_commit(job, "beats", make_beat_rows(0, [0, None]))
    spectrograms = sorted_rows(
        run_batch_and_drop_commit(job, "beats", make_beat_rows(2, [1]))
    )
    assert [(beat_id, np.shape(power)) for beat_id, power in spectrograms] == [
        (key, (17, 6)) for key in range(3)
    ]


def test_fused_predictions_are_inserted_updated_and_deleted(spark, tmp_path):
    beats_df = create_local_table(
        spark, [(key, "d") for key in (1, 2, 3, 4)], "beat_id bigint, dataset string"
    )
    models = {
        ("d", "late"): {"raw.w": np.float32([0.5, 0.5]), "spec.w": np.float32([1, -1])}
    }
    job = StreamingLateFusion(spark, str(tmp_path), beats_df, models)
    first_batch = [
        (key, "raw", [2.0, 0.0], timestamp_on_day(2)) for key in (1, 2, 3, 4, 5)
    ]
    first_batch += [
        (key, "spec", [0.0, 3.0], timestamp_on_day(2)) for key in (1, 2, 3, 5)
    ]
    assert sorted_rows(run_batch_and_drop_commit(job, "view_logits", first_batch)) == [
        (1, 0, 1),
        (2, 0, 1),
        (3, 0, 1),
    ]
    second_batch = [
        (1, "raw", [0.0, 99.0], timestamp_on_day(1)),
        (2, "raw", [0.0, 10.0], timestamp_on_day(3)),
        (3, "spec", None, timestamp_on_day(3)),
    ]
    second_batch.append((4, "spec", [1.0, 0.0], timestamp_on_day(1)))
    assert sorted_rows(run_batch_and_drop_commit(job, "view_logits", second_batch)) == [
        (1, 0, 1),
        (2, 1, 2),
        (4, 0, 2),
    ]


def test_fusion_reads_beats_once_across_micro_batches(spark, tmp_path):
    beats_df = spark.range(1000).selectExpr("id AS beat_id", "'d' AS dataset")
    models = {
        ("d", "late"): {
            "raw.w": np.ones(1, np.float32),
            "spec.w": np.ones(1, np.float32),
        }
    }
    job = StreamingLateFusion(spark, str(tmp_path), beats_df, models)
    input_dir = f"{tmp_path}/inbox"
    for beat_id in range(3):
        scores = [
            (beat_id, view, [1.0], timestamp_on_day(1)) for view in ("raw", "spec")
        ]
        create_local_table(spark, scores, SCHEMAS["view_logits"]).coalesce(
            1
        ).write.parquet(input_dir, mode="append")
    query = job.start(
        read_parquet_stream(spark, input_dir, SCHEMAS["view_logits"], 1),
        availableNow=True,
    )
    query.awaitTermination()
    assert [progress.numInputRows for progress in query.recentProgress] == [1002, 2, 2]
    assert job.result().count() == 3


def make_log_record(run_id, epoch, slot, is_correct):
    return (
        run_id,
        epoch,
        "valid",
        1,
        slot,
        int(not is_correct),
        [1.0, 0.0],
        timestamp_on_day(1),
    )


EARLY_RECORDS = [
    make_log_record(1, 1, 0, True),
    make_log_record(2, 1, 0, False),
    *(make_log_record(1, 2, n, n > 0) for n in range(4)),
]
LATE_RECORDS = [make_log_record(1, 1, 0, True), make_log_record(1, 1, 1, False)]


def test_records_are_deduplicated_across_micro_batches(spark, tmp_path):
    job = StreamingEpochMetrics(spark, str(tmp_path))
    run_batch_and_drop_commit(job, "batch_outputs", EARLY_RECORDS)
    metrics_df = run_batch_and_drop_commit(job, "batch_outputs", LATE_RECORDS).select(
        "run_id", "epoch", "n_records", "accuracy"
    )
    assert sorted_rows(metrics_df) == [(1, 1, 2, 0.5), (1, 2, 4, 0.75), (2, 1, 1, 0)]


def test_micro_batch_writes_one_file_per_bucket(spark, tmp_path):
    records = [
        make_log_record(run_id, epoch, 0, True)
        for run_id in (1, RUNS_PER_BUCKET)
        for epoch in range(1, 21)
    ]
    assert (
        run_batch_and_drop_commit(
            StreamingEpochMetrics(spark, str(tmp_path)), "batch_outputs", records
        ).count()
        == 40
    )
    bucket_dirs = tmp_path.glob("confusion/*/bucket*=*")
    assert [len(list(bucket_dir.glob("*.parquet"))) for bucket_dir in bucket_dirs] == [
        1,
        1,
    ]


def test_rows_read_per_batch_stay_constant_as_history_grows(
    spark, tmp_path, monkeypatch
):
    original_read_near = KeyedTable.read_near
    rows_read = []

    def spy_read_near(table, version):
        df = original_read_near(table, version)
        rows_read.append(
            sum(pq.read_metadata(path).num_rows for path in df.inputFiles())
        )
        return df

    monkeypatch.setattr(KeyedTable, "read_near", spy_read_near)
    input_dir = f"{tmp_path}/inbox"
    schema = SCHEMAS["batch_outputs"]
    for run_id in range(0, 4 * RUNS_PER_BUCKET, RUNS_PER_BUCKET):
        records = [make_log_record(run_id, epoch, 0, True) for epoch in (1, 2, 3)]
        create_local_table(spark, records, schema).coalesce(1).write.parquet(
            input_dir, mode="append"
        )
    assert (
        StreamingBestEpoch(spark, str(tmp_path))
        .catch_up(read_parquet_stream(spark, input_dir, schema, 1))
        .count()
        == 4
    )
    assert rows_read == [3] * 8


@pytest.mark.parametrize(("max_runs", "n_compared"), [(1, 4), (0, 5)])
def test_unchanged_runs_are_pruned_when_within_broadcast_limit(
    spark, tmp_path, monkeypatch, max_runs, n_compared
):
    original_read_near = KeyedTable.read_near
    row_counts = {}

    def spy_read_near(table, version):
        df = original_read_near(table, version)
        row_counts[Path(table.path).name, version] = df.count()
        return df

    monkeypatch.setattr(KeyedTable, "read_near", spy_read_near)
    monkeypatch.setattr("signalframe.streaming.runs.MAX_BROADCAST_RUNS", max_runs)
    job = StreamingBestEpoch(spark, str(tmp_path))
    run_batch_and_drop_commit(job, "batch_outputs", EARLY_RECORDS)
    assert sorted_rows(
        run_batch_and_drop_commit(job, "batch_outputs", LATE_RECORDS)
    ) == [(1, 2, 2, 0.75), (2, 1, None, 0)]
    assert row_counts["confusion", 1] == n_compared


def test_late_record_can_change_best_epoch(spark, tmp_path):
    job = StreamingBestEpoch(spark, str(tmp_path))
    assert sorted_rows(
        run_batch_and_drop_commit(job, "batch_outputs", EARLY_RECORDS)
    ) == [(1, 2, 1, 1), (2, 1, None, 0)]
    assert sorted_rows(
        run_batch_and_drop_commit(job, "batch_outputs", LATE_RECORDS)
    ) == [(1, 2, 2, 0.75), (2, 1, None, 0)]


def test_line_scoring_runs_in_multiple_batches_and_is_idempotent(
    spark, tiny_data, tmp_path
):
    streams.stream_score_lines(spark, tiny_data, str(tmp_path))
    scored_df = streams.stream_score_lines(spark, tiny_data, str(tmp_path))
    assert len(list(tmp_path.glob("*/checkpoint/commits/[0-9]*"))) == 3
    models = brute_force.load_models(table_path(tiny_data, "model_tensors"))
    sql = f"WITH {LINES_CTE} FROM valid_lines WHERE dataset IN ('mitbih', 'ptbdb') ORDER BY file_path, line_no"
    for row, line in zip(
        sorted_rows(scored_df),
        run_sql(tiny_data, sql).to_pandas().itertuples(),
        strict=True,
    ):
        logits, _ = brute_force.signal_network(models[line.dataset, "raw"], line.signal)
        probabilities = brute_force.softmax(logits)
        assert row[:5] == (
            line.file_path,
            line.line_no,
            line.dataset,
            line.label,
            probabilities.argmax(),
        )
        assert row[5] == pytest.approx(probabilities.max(), abs=1e-4)


def test_replay_of_growing_directory_ingests_each_file_once(spark, tmp_path):
    for first_id, n_files in ((0, 1), (6, 5)):
        beats_df = create_local_table(
            spark, make_beat_rows(first_id, [0] * 6), SCHEMAS["beats"]
        )
        beats_df.repartition(n_files).write.parquet(
            table_path(tmp_path, "beats"), mode="append"
        )
        summaries = streams.stream_spectrograms(spark, str(tmp_path), f"{tmp_path}/out")
        assert sorted(row.beat_id for row in summaries.collect()) == list(
            range(first_id + 6)
        )
    assert not list(tmp_path.glob("out/*/replay"))


def test_single_input_file_is_scored_by_multiple_tasks(spark, tiny_data, tmp_path):
    lines = [
        ("ptbdb_normal.csv", line_no, make_csv_line(), None) for line_no in range(40)
    ]
    single_partition_df = create_local_table(
        spark, lines, SCHEMAS["csv_lines"]
    ).coalesce(1)
    single_partition_df.write.parquet(table_path(tmp_path, "csv_lines"))
    Path(table_path(tmp_path, "model_tensors")).symlink_to(
        table_path(tiny_data, "model_tensors")
    )
    scored_df = streams.stream_score_lines(spark, str(tmp_path), f"{tmp_path}/out")
    assert sorted(row.line_no for row in scored_df.collect()) == list(range(40))
    assert len(scored_df.inputFiles()) > 1

"""Tests for preparing tables from raw CSV lines and recovering from interrupted runs."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

from signalframe import runtime
from signalframe.datasets import FEATURE_COLUMNS, MITBIH, PTBDB, Table
from signalframe.plans import preparing, preparing_sql, training
from signalframe.plans.ingest_sql import UNION_SOURCES
from signalframe.plans.inputs_sql import LINES_CTE
from signalframe.preparation import PreparationPipeline, read_archive_lines
from signalframe.sources.prepared_store import PreparedStore
from signalframe.sources.tables import create_local_table, read_table
from signalframe.training.corpus import Corpus
from tests.helpers import (
    assert_same_table,
    make_csv_line,
    get_file_mtimes,
    get_physical_plan,
    run_sql,
    sorted_rows,
    make_zip,
)

CLASS_SIZES = {
    "mitbih_train": {0: 20, 1: 20, 2: 3},
    "mitbih_test": {0: 9},
    "ptbdb_normal": {0: 50, 1: 1},
    "ptbdb_abnormal": {1: 149},
}


def make_csv_lines(spark, sizes_by_source):
    """Build CSV lines with one malformed line per source. Valid lines in a class differ in their first sample."""
    rows = []
    for source, class_sizes in sizes_by_source.items():
        valid_lines = [
            make_csv_line(label, at0=str(n))
            for label, size in class_sizes.items()
            for n in range(size)
        ]
        lines = ["broken", *valid_lines]
        rows += [
            (f"in/{source}.csv", line_no, text) for line_no, text in enumerate(lines)
        ]
    return create_local_table(
        spark, rows, "file_path string, line_no bigint, line_text string"
    )


def read_stored_rows(store, *table_key):
    rows = pq.read_table(store.table_path(Table(*table_key)), partitioning=None)
    assert rows.column_names == [*FEATURE_COLUMNS, "label", "file_path", "line_no"]
    return sorted(zip(rows["label"].to_pylist(), rows["feat_c0"].to_pylist()))


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    prepared_store = PreparedStore(spark, str(tmp_path_factory.mktemp("prepared")))
    assert PreparationPipeline(prepared_store).run(
        lambda: make_csv_lines(spark, CLASS_SIZES)
    ) == ["mitbih", "ptbdb"]
    return prepared_store


def test_reduced_table_is_capped_subset_of_full_table(store):
    full = read_stored_rows(store, "mitbih", "train")
    reduced = read_stored_rows(store, "mitbih", "train", "reduced")
    assert Counter(label for label, _ in full) == CLASS_SIZES["mitbih_train"]
    assert Counter(label for label, _ in set(reduced)) == {0: 10, 1: 10, 2: 3}
    assert len(reduced) == 23 and set(reduced) < set(full)
    assert read_stored_rows(store, "mitbih", "test", "reduced") == []


def test_pooled_lines_are_assigned_to_exactly_one_split(store):
    train = read_stored_rows(store, "ptbdb", "train")
    test = read_stored_rows(store, "ptbdb", "test")
    assert sorted(train + test) == sorted(
        [(0, n) for n in range(50)] + [(1, n) for n in (0, *range(149))]
    )
    assert 20 < len(test) < 60


def test_class_weights_and_counts_are_stored(store):
    weights = pq.read_table(f"{store.root}/class_weights/dataset=mitbih").to_pydict()
    assert weights["label"] == [0, 1, 2]
    assert weights["weight"] == pytest.approx([43 / 60, 43 / 60, 43 / 9])
    manifest = store.manifest("mitbih")
    assert {"source": "mitbih_test", "valid": 9, "invalid": 1} in manifest["sources"]
    sizes = [(table["n_records"], table["n_classes"]) for table in manifest["tables"]]
    assert sizes == [(43, 3), (23, 3), (9, 1), (0, 0)]


def test_rerun_skips_finished_datasets(store):
    mtimes_before = get_file_mtimes(store.root)
    assert (
        PreparationPipeline(store).run(lambda: pytest.fail("the input was opened"))
        == []
    )
    assert get_file_mtimes(store.root) == mtimes_before


def test_restart_after_failed_write_produces_same_tables(spark, store, tmp_path):
    class FailingStore(PreparedStore):
        def write_tables(self, tables, flat_rows):
            super().write_tables(
                tables, flat_rows.where("dataset != 'ptbdb' OR split != 'test'")
            )
            raise OSError("disk lost")

    with pytest.raises(OSError, match="disk lost"):
        PreparationPipeline(FailingStore(spark, str(tmp_path))).run(
            lambda: make_csv_lines(spark, CLASS_SIZES)
        )
    restarted_store = PreparedStore(spark, str(tmp_path))
    assert not restarted_store.is_finished(PTBDB)
    PreparationPipeline(restarted_store).run(
        lambda: make_csv_lines(spark, dict(reversed(CLASS_SIZES.items())))
    )
    for table in (*MITBIH.tables, *PTBDB.tables):
        assert read_stored_rows(restarted_store, *table) == read_stored_rows(
            store, *table
        )


def test_missing_sources_and_single_class_tables_are_reported(spark, tmp_path, caplog):
    store = PreparedStore(spark, str(tmp_path))
    lines_df = make_csv_lines(spark, {"mitbih_test": {0: 2}})
    with pytest.raises(
        FileNotFoundError, match="mitbih_train, ptbdb_normal, ptbdb_abnormal"
    ):
        PreparationPipeline(store, require_sources=True).run(lambda: lines_df)
    PreparationPipeline(store).run(lambda: lines_df)
    assert store.manifest("mitbih")["missing_sources"] == ["mitbih_train"]
    assert read_stored_rows(store, "ptbdb", "train") == []
    assert "mitbih/test/full has fewer than two classes" in caplog.text
    assert "2 valid lines, 1 invalid" in caplog.text


def test_late_arriving_source_is_prepared(spark, tmp_path):
    store = PreparedStore(spark, str(tmp_path))
    pipeline = PreparationPipeline(store, [MITBIH])
    initial_sizes = {"mitbih_train": CLASS_SIZES["mitbih_train"]}
    assert [
        pipeline.run(lambda: make_csv_lines(spark, initial_sizes)) for _ in range(2)
    ] == [["mitbih"], []]
    assert not store.is_finished(MITBIH)
    assert pipeline.run(lambda: make_csv_lines(spark, CLASS_SIZES)) == ["mitbih"]
    assert (
        store.is_finished(MITBIH)
        and len(read_stored_rows(store, "mitbih", "test")) == 9
    )


def test_csv_is_parsed_once_and_each_table_is_written_once(
    spark, tmp_path, monkeypatch
):
    class SpyStore(PreparedStore):
        def write_tables(self, tables, flat_rows):
            writes.append((len(tables), get_physical_plan(flat_rows).count("split(")))
            super().write_tables(tables, flat_rows)

    writes = []
    monkeypatch.setattr(
        runtime,
        "shared_folder",
        lambda spark: pytest.fail("a copy was stored on the way"),
    )
    PreparationPipeline(SpyStore(spark, str(tmp_path))).run(
        lambda: make_csv_lines(spark, CLASS_SIZES)
    )
    assert writes == [(4, 1), (2, 0)]


def test_preparation_training_and_overwrite_share_one_directory(
    spark, tiny_data, tmp_path
):
    store = PreparedStore(spark, f"{tmp_path}/prepared")
    preparing.prepare_datasets(spark, tiny_data, store.root)
    sql = f"WITH {LINES_CTE} SELECT file_path, line_no FROM valid_lines WHERE source_name = 'mitbih_test'"
    predictions = training.train_from_csv(spark, tiny_data, str(tmp_path))
    assert_same_table(
        predictions.select("file_path", "line_no").toArrow(), run_sql(tiny_data, sql)
    )

    report = preparing.overwrite_prepared_table(spark, tiny_data, store.root)
    assert_same_table(
        report.toArrow(), run_sql(tiny_data, preparing_sql.OVERWRITE_PREPARED_TABLE)
    )
    assert not store.is_complete(MITBIH) and not store.is_complete(PTBDB)
    full_df = spark.read.parquet(f"{store.root}/tables").where("variant = 'full'")
    assert (
        len(full_df.select("feat_c0", "label", "line_no").collect())
        == report.toPandas().n_records.sum()
    )


def test_training_drops_unknown_labels_and_logs_count(spark, tmp_path, caplog):
    store = PreparedStore(spark, str(tmp_path))
    sizes = {"ptbdb_normal": {0: 2, 4: 3}, "ptbdb_abnormal": {1: 2}}
    PreparationPipeline(store, [PTBDB], test_ratio=0).run(
        lambda: make_csv_lines(spark, sizes)
    )
    assert Corpus.from_prepared(store, ["ptbdb"]).beats.count() == 4
    assert "ptbdb/train/full: 3 beats with unknown labels" in caplog.text


def test_prepare_from_settings_selects_sources_and_writes_one_file_per_shard(
    spark, sample_data, tmp_path
):
    report = preparing.prepare_from_settings(
        spark, sample_data, str(tmp_path)
    ).toPandas()
    valid_lines = run_sql(
        sample_data, f"WITH {LINES_CTE} SELECT source_name FROM valid_lines"
    )
    valid_counts = Counter(valid_lines["source_name"].to_pylist())
    assert len(report) == 24
    for (dataset, split, variant), shards in report.groupby(list(Table._fields)):
        sources = [
            name
            for name, source_split in preparing.SOURCE_NAME_ALIASES[dataset].items()
            if source_split in (split, None)
        ]
        assert set(shards.source_records) == {
            sum(valid_counts[name] for name in sources)
        }
        partition_dir = (
            tmp_path
            / "tables"
            / f"dataset={dataset}"
            / f"split={split}"
            / f"variant={variant}"
        )
        rows_per_file = [
            pq.read_metadata(path).num_rows
            for path in sorted(partition_dir.glob("*.parquet"))
        ]
        assert rows_per_file == [size for size in shards.n_records if size]
        assert set(shards.table_records) == {sum(rows_per_file)}
        assert (
            abs(shards.n_records - sum(rows_per_file) / 4)
            <= 3 * sum(rows_per_file) ** 0.5
        ).all()
    with pytest.raises(ValueError, match="unknown split 'valid'"):
        preparing.prepare_from_settings(
            spark, sample_data, sources={"mitbih": {"a": "valid"}}
        )


def test_archives_are_scanned_once(spark, tiny_data, tmp_path):
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(batch.num_rows)
            yield batch

    archives_df = read_table(spark, tiny_data, "archives")
    store = PreparedStore(spark, str(tmp_path))
    instrumented_df = archives_df.mapInArrow(count_rows, archives_df.schema)
    PreparationPipeline(store).run(
        lambda: read_archive_lines(instrumented_df, store.archive_report)
    )
    assert rows_scanned.value == archives_df.count()


def test_reports_match_input_line_counts(spark, awkward_data):
    class_rows = preparing.prepare_datasets(spark, awkward_data).collect()
    report = {(row.dataset, row.label): row for row in class_rows}
    presplit_rows = run_sql(awkward_data, preparing_sql.PREPARE_PRESPLIT).to_pylist()
    for row in presplit_rows:
        column = f"n_{row['split']}" + (
            "_reduced" if row["variant"] == "reduced" else ""
        )
        assert report["mitbih", row["label"]][column] == row["n_records"]
    pooled_by_label = {
        label: row for (dataset, label), row in report.items() if dataset == "ptbdb"
    }
    label_counts = Counter(run_sql(awkward_data, UNION_SOURCES)["label"].to_pylist())
    assert {
        label: row.n_records for label, row in pooled_by_label.items()
    } == label_counts
    train_counts = [row.n_train for row in pooled_by_label.values() if row.n_train]
    for row in pooled_by_label.values():
        assert row.n_train_reduced is None
        expected_weight = (
            pytest.approx(sum(train_counts) / len(train_counts) / row.n_train)
            if row.n_train
            else None
        )
        assert row.weight == expected_weight

    pooled_only_df = preparing.prepare_pooled(spark, awkward_data)
    assert sorted_rows(pooled_only_df) == sorted(
        row[1:5] for row in pooled_by_label.values()
    )
    n_full = sum(row["n_records"] for row in presplit_rows if row["variant"] == "full")
    n_reduced = sum(row["n_records"] for row in presplit_rows) - n_full
    assert sorted_rows(preparing.prepare_after_stop(spark, awkward_data)) == [
        (attempt, dataset, attempt == 3, *sizes)
        for attempt in (2, 3)
        for dataset, sizes in (
            ("mitbih", (n_full, n_reduced)),
            ("ptbdb", (label_counts.total(), 0)),
        )
    ]


def test_archive_members_are_routed_by_dataset_and_source_name(spark, tmp_path):
    csv_text = f"{make_csv_line(0)}\r\nbroken\n{make_csv_line(1)}"
    member_names = ["ptbdb/mitbih_train.csv", "mitbih_train.csv", "ptbdb_abnormal.csv"]
    member_names += ["mitbih/ptbdb_normal.csv", "a.txt"]
    (tmp_path / "in").mkdir()
    for archive_name in ("one.zip", "copy.zip"):
        (tmp_path / "in" / archive_name).write_bytes(
            make_zip(*((member, csv_text) for member in member_names))
        )
    (tmp_path / "in" / "bad.zip").write_bytes(b"no zip")

    report = preparing.prepare_from_archives(
        spark, str(tmp_path / "in"), str(tmp_path / "out")
    )
    assert sorted_rows(
        report.select("dataset", "label", "n_records", "n_train_reduced")
    ) == [
        ("mitbih", 0, 4, 2),
        ("mitbih", 1, 4, 2),
        ("ptbdb", 0, 2, None),
        ("ptbdb", 1, 2, None),
    ]
    problems = pq.read_table(tmp_path / "out" / "archive_report")["problem"].to_pylist()
    assert Counter(problems) == {"unused member": 4, "unreadable archive": 1}


def test_rebalance_preserves_beats_and_reports_empty_shards(
    spark, awkward_data, tmp_path
):
    preparing.rebalance_tables(spark, awkward_data, str(tmp_path), n_shards=7)
    shards = preparing.rebalance_tables(spark, awkward_data, str(tmp_path)).toPandas()
    beats_df = read_table(spark, awkward_data, "beats")
    written_df = spark.read.parquet(f"{tmp_path}/shards").select(beats_df.columns)
    assert repr(sorted_rows(written_df)) == repr(sorted_rows(beats_df))
    assert shards.n_records.sum() == beats_df.count() and (shards.n_records == 0).any()
    for _, table in shards.groupby(["dataset", "split"]):
        assert sorted(table.shard_no) == [0, 1, 2, 3] and set(table.table_records) == {
            table.n_records.sum()
        }
        assert (
            abs(table.n_records - table.table_records / 4)
            <= 3 * table.table_records**0.5
        ).all()


def test_overwrite_with_empty_dataframe_leaves_other_tables_unchanged(
    spark, tiny_data, tmp_path
):
    store = PreparedStore(spark, str(tmp_path))
    target = Table("mitbih", "test")
    store.write_beats(read_table(spark, tiny_data, "beats"))
    target_dir = store.table_path(target)
    other_mtimes = {
        path: mtime
        for path, mtime in get_file_mtimes(tmp_path).items()
        if target_dir not in str(path)
    }
    store.write_table(target, store.table(Table("mitbih", "train")).limit(0))
    assert other_mtimes.items() <= get_file_mtimes(tmp_path).items()
    assert store.tables().where("dataset = 'mitbih' AND split = 'test'").isEmpty()

"""End-to-end CLI tests, from raw files to model evaluation."""

import numpy as np
import pytest

from signalframe.cli import get_available_jobs, main
from signalframe.plans.feeding import feed_hybrid_batches
from signalframe.sources.tables import read_table
from tests.helpers import sorted_rows, make_tone


def test_jobs_command_lists_every_job_with_description(capsys):
    main(["jobs"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert (
        descriptions.keys()
        == get_available_jobs().keys()
        >= {"prepare_datasets", "train_late_fusion", "stream_best_epoch"}
    )


def test_run_command_prints_or_writes_job_result(spark, tiny_data, tmp_path, capsys):
    main(["run", "class_cap", tiny_data])
    assert "second_largest" in capsys.readouterr().out
    main(
        [
            "run",
            "class_weights",
            tiny_data,
            "--output",
            f"{tmp_path}/out",
            "--result",
            f"{tmp_path}/result",
        ]
    )
    result_df, output_df = (
        spark.read.parquet(f"{tmp_path}/{name}")
        for name in ("result", "out/class_weights")
    )
    assert result_df.count() == output_df.count() > 0
    with pytest.raises(SystemExit, match="takes no --output"):
        main(["run", "class_cap", tiny_data, "--output", str(tmp_path)])


@pytest.fixture(scope="module")
def prepared(spark, tmp_path_factory):
    raw_dir = tmp_path_factory.mktemp("raw")
    output_dir = str(tmp_path_factory.mktemp("prepared"))
    rng = np.random.default_rng(0)
    for label, source in enumerate(["ptbdb_normal", "ptbdb_abnormal"]):
        np.savetxt(
            raw_dir / f"{source}.csv",
            [[*make_tone(label, rng), label] for _ in range(30)],
            delimiter=",",
        )
    main(["prepare", str(raw_dir), output_dir, "--datasets", "ptbdb"])
    return output_dir


def test_source_names_and_shard_count_are_configurable(spark, tmp_path):
    (tmp_path / "in").mkdir()
    np.savetxt(
        tmp_path / "in" / "clinic.csv",
        [[0.5] * 187 + [n % 2] for n in range(40)],
        delimiter=",",
    )
    options = [
        "--datasets",
        "ptbdb",
        "--shards",
        "3",
        "--sources",
        '{"ptbdb": {"clinic": null}}',
    ]
    main(["prepare", f"{tmp_path}/in", f"{tmp_path}/out", *options])
    assert spark.read.parquet(f"{tmp_path}/out/tables").count() == 40
    assert len(list(tmp_path.glob("out/tables/*/split=train/*/*.parquet"))) == 3


def test_training_on_prepared_tables(spark, prepared, tmp_path):
    train_args = [
        "train",
        "spectrogram_classifier",
        "--prepared",
        prepared,
        "--output",
        str(tmp_path),
    ]
    with pytest.raises(FileNotFoundError, match="mitbih has not been prepared"):
        main(train_args)
    main([*train_args, "--datasets", "ptbdb"])
    assert spark.read.parquet(f"{tmp_path}/test_metrics").first().accuracy == 1


def test_exported_tables_are_valid_job_inputs(spark, prepared, tiny_data, tmp_path):
    main(["export", prepared, str(tmp_path)])
    slots = feed_hybrid_batches(spark, str(tmp_path)).toPandas()
    assert slots.beat_id.is_unique and slots.label.value_counts().to_dict() == {
        0: 30,
        1: 30,
    }
    exported_df, expected_df = (
        read_table(spark, folder, "class_names")
        for folder in (str(tmp_path), tiny_data)
    )
    assert sorted_rows(exported_df) == sorted_rows(expected_df)

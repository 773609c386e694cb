"""Tests for metrics and losses, using cases small enough to verify by hand."""

import math

import pytest

from signalframe.operators import metrics, run_logs
from signalframe.plans.inputs_sql import RECORDS_CTE
from signalframe.plans.runs import approx_loss_quantiles
from signalframe.sources.tables import create_local_table
from tests.helpers import run_sql, sorted_rows

LOG_SCHEMA = "run_id bigint, epoch int, phase string, batch_no bigint, slot int, label int, logits array<float>"


def summarize_confusion_counts(spark, cells):
    counts_df = create_local_table(
        spark, cells, "label int, prediction int, n_records bigint"
    )
    return metrics.summarize_metrics(counts_df, []).first()


def test_metrics_for_small_confusion_matrix(spark):
    pairs = zip([0, 0, 0, 0, 1, 1, 1, 2, 2, 2], [0, 0, 0, 1, 1, 1, 0, 2, 1, 0])
    result = summarize_confusion_counts(spark, [(*pair, 1) for pair in pairs])
    assert result == pytest.approx((10, 0.6, 0.404068, 0.588095), abs=1e-6)


def test_mcc_is_zero_when_one_class_is_always_predicted(spark):
    assert summarize_confusion_counts(spark, [(0, 2, 5), (1, 2, 5)]) == (10, 0, 0, 0)


def test_mcc_stays_exact_for_trillions_of_records(spark):
    large_count = 3 * 10**12 + 1
    assert summarize_confusion_counts(spark, [(0, 0, large_count), (1, 1, 1)]).mcc == 1
    assert (
        summarize_confusion_counts(
            spark, [(0, 1, large_count), (1, 0, large_count)]
        ).mcc
        == -1
    )
    assert summarize_confusion_counts(
        spark, [(0, 0, large_count), (1, 1, 1), (1, 0, 1)]
    ).mcc == pytest.approx(0.5**0.5, rel=1e-12)


def test_epoch_loss_is_unweighted_mean_of_class_weighted_batch_losses(spark):
    records = [(1, 0, 0, [2.0, 0.0]), (2, 0, 0, [0.0, 1.0]), (2, 1, 1, [1.0, 1.0])] * 2
    outputs_df = create_local_table(
        spark, [(1, 1, "train", *record) for record in records], LOG_SCHEMA
    )
    runs_df = create_local_table(
        spark, [(1, [0.75, 1.5])], "run_id bigint, loss_weights array<double>"
    )
    epoch_row = run_logs.compute_epoch_losses(
        run_logs.compute_batch_losses(
            run_logs.compute_record_losses(outputs_df), runs_df
        )
    ).first()
    assert epoch_row[3:] == pytest.approx((2, 0.513390, 0.706621), abs=1e-6)


def test_checkpoints_require_strict_improvement(spark):
    rows = [
        (1, epoch, "valid", 1, slot, int(slot >= n_correct), [1.0, 0.0])
        for epoch, n_correct in enumerate([0, 3, 2, 4, 4], start=1)
        for slot in range(5)
    ]
    outputs_df = create_local_table(spark, rows, LOG_SCHEMA)
    assert sorted_rows(
        run_logs.mark_checkpoint_epochs(outputs_df).filter("saved").select("epoch")
    ) == [(2,), (4,)]
    selected_epochs_df = run_logs.kept_epochs(
        run_logs.compute_epoch_accuracies(outputs_df, ["valid"])
    )
    assert selected_epochs_df.first() == (1, 5, 4, 0.8, "best")


def test_loss_quantile_rank_error_is_within_half_a_percent(spark, any_data):
    sql = f"WITH {RECORDS_CTE} SELECT run_id, phase, list(loss ORDER BY loss) AS losses FROM records GROUP BY ALL"
    exact_losses = {
        (row["run_id"], row["phase"]): row["losses"]
        for row in run_sql(any_data, sql).to_pylist()
    }
    estimates = approx_loss_quantiles(spark, any_data).collect()
    assert len(estimates) == len(exact_losses)
    for run_id, phase, n_records, *quantiles in estimates:
        losses = exact_losses[run_id, phase]
        assert n_records == len(losses)
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = max(1, math.floor((probability - 0.005) * n_records))
            max_rank = min(n_records, math.ceil((probability + 0.005) * n_records))
            assert (
                losses[min_rank - 1] - 1e-9 <= estimate <= losses[max_rank - 1] + 1e-9
            )

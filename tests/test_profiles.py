"""Tests for approximate profiles, which have no exact SQL equivalent, and for class weight storage."""

import pytest

from signalframe.plans.inputs_sql import BEATS_CTE
from signalframe.plans.profiles import approx_distinct_beats, class_weights
from signalframe.plans.profiles_sql import CLASS_WEIGHTS
from tests.helpers import assert_same_table, run_sql, sorted_rows

EXACT_DISTINCT_SQL = f"""
WITH {BEATS_CTE}
SELECT dataset, split, count(*), count(DISTINCT (label, signal)),
       (SELECT count(DISTINCT (label, signal)) FROM usable whole WHERE whole.dataset = part.dataset)
FROM usable part GROUP BY dataset, split ORDER BY dataset, split
"""


def test_approx_distinct_beats_is_within_tolerance(spark, any_data):
    exact_rows = [
        tuple(row.values()) for row in run_sql(any_data, EXACT_DISTINCT_SQL).to_pylist()
    ]
    for estimated, expected in zip(
        sorted_rows(approx_distinct_beats(spark, any_data)), exact_rows, strict=True
    ):
        assert estimated[:3] == expected[:3]
        assert estimated[3:] == pytest.approx(expected[3:], rel=0.01)


def test_class_weights_overwrites_stored_weights(
    spark, sample_data, tiny_data, tmp_path
):
    class_weights(spark, sample_data, str(tmp_path))
    weights = class_weights(spark, tiny_data, str(tmp_path))
    assert_same_table(weights.toArrow(), run_sql(tiny_data, CLASS_WEIGHTS))

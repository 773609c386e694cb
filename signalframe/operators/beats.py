"""Convert beats between the flat layout (one column per sample) and the packed layout (one array column)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when

from signalframe.datasets import FEATURE_COLUMNS
from signalframe.functions.arrays import all_finite, finite_or_null
from signalframe.runtime import broadcast_if_small
from signalframe.sources.tables import require_columns


def pack_samples() -> Column:
    """Combine the sample columns, in numeric order, into a float32 array, keeping non-finite values."""
    samples = ", ".join(f"float({name})" for name in FEATURE_COLUMNS)
    return expr(f"array({samples})")


def assemble_signals(flat_beats: DataFrame) -> DataFrame:
    """Replace the sample columns with a float32 ``signal`` array and cast ``label`` to an integer.

    No rows are dropped. The signal is null unless all its samples are finite, and the label is null
    unless it is a whole number; it is never rounded.
    """
    return _pack_beats(flat_beats).withColumn("signal", finite_or_null("signal"))


def filter_finite_beats(flat_beats: DataFrame) -> DataFrame:
    """Return the beats whose samples are all finite, packed as in :func:`assemble_signals`."""
    return _pack_beats(flat_beats).filter(all_finite("signal"))


def filter_known_labels(beats: DataFrame, class_names: DataFrame) -> DataFrame:
    """Return the beats whose label is in their dataset's class map, with ``label`` cast to an integer."""
    known_labels = broadcast_if_small(class_names.select("dataset", "label"))
    matched = beats.join(known_labels, ["dataset", "label"], "left_semi")
    return matched.withColumn("label", col("label").try_cast("int"))


def filter_usable_beats(flat_beats: DataFrame, class_names: DataFrame) -> DataFrame:
    """Return the packed beats that are usable for training: those with finite samples and a known label."""
    return filter_known_labels(filter_finite_beats(flat_beats), class_names)


def flatten_signals(packed_beats: DataFrame, *extra_columns: str) -> DataFrame:
    """Expand ``signal`` into ``feat_c0`` to ``feat_c186``, followed by ``label`` and ``extra_columns``."""
    samples = [
        f"signal[{index}] AS {name}" for index, name in enumerate(FEATURE_COLUMNS)
    ]
    return packed_beats.selectExpr(*samples, "label", *extra_columns)


def _pack_beats(flat_beats: DataFrame) -> DataFrame:
    input_columns = (*FEATURE_COLUMNS, "label")
    require_columns(flat_beats, input_columns)
    int_label = col("label").try_cast("int")
    return flat_beats.select(
        *(name for name in flat_beats.columns if name not in input_columns),
        when(int_label == col("label"), int_label).alias("label"),
        pack_samples().alias("signal"),
    )

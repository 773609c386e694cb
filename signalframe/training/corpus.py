"""Labelled beats used to train and test the models of an experiment."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from signalframe.datasets import (
    DATASET_NAMES,
    DATASETS,
    REDUCIBLE_DATASET_NAMES,
    SEED,
    SPLITS,
    Table,
    validate_names,
)
from signalframe.operators.beats import filter_finite_beats
from signalframe.operators.classes import count_by_class, with_class_weights
from signalframe.operators.lines import LINE_KEY
from signalframe.operators.sampling import downsample_classes
from signalframe.runtime import collect_small
from signalframe.sources.prepared_store import PreparedStore

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Corpus:
    """Labelled beats and their class weighting settings.

    ``beats`` contains the key columns named in ``keys``, plus ``dataset``, ``split``, ``label`` and ``signal``.
    The loss uses ``stored_weights`` if provided, or else balanced class weights computed from the training
    split. Setting ``weighted`` to false disables class weighting.
    """

    beats: DataFrame
    keys: tuple[str, ...]
    n_classes: dict[str, int]
    weighted: bool = True
    stored_weights: DataFrame | None = None

    @classmethod
    def from_beats(
        cls,
        beats: DataFrame,
        class_names: DataFrame,
        datasets: Sequence[str] | None = None,
        reduced: bool = False,
        seed: int = SEED,
    ) -> Corpus:
        """Build a corpus from beats whose labels are listed in ``class_names``.

        ``datasets`` defaults to all datasets in ``class_names``. ``reduced`` downsamples the classes of
        datasets that have a reduced variant, and disables class weighting for all datasets.
        """
        n_classes = dict(
            collect_small(class_names.groupBy("dataset").count(), "datasets")
        )
        if datasets is not None:
            validate_names("dataset", datasets, sorted(n_classes))
            n_classes = {dataset: n_classes[dataset] for dataset in datasets}
            beats = beats.filter(col("dataset").isin(*datasets))
        if reduced:
            is_reducible = col("dataset").isin(*REDUCIBLE_DATASET_NAMES)
            downsampled_df = downsample_classes(
                beats.filter(is_reducible), ["beat_id"], seed
            )
            beats = downsampled_df.unionByName(beats.filter(~is_reducible))
        return cls(beats, ("beat_id",), n_classes, weighted=not reduced)

    @classmethod
    def from_prepared(
        cls,
        store: PreparedStore,
        datasets: Sequence[str] | None = None,
        reduced: bool = False,
    ) -> Corpus:
        """Build a corpus from the prepared tables and class weights in ``store``.

        Beats whose label is not defined for their dataset are dropped, and their count is logged as a warning.
        """
        validate_names("dataset", datasets or (), DATASET_NAMES)
        selected_datasets = [
            dataset
            for dataset in DATASETS
            if datasets is None or dataset.name in datasets
        ]
        split_dfs = []
        for dataset in selected_datasets:
            if not store.is_complete(dataset):
                raise FileNotFoundError(
                    f"dataset {dataset.name} has not been prepared in {store.root}"
                )
            variant = (
                "reduced"
                if reduced and dataset.name in REDUCIBLE_DATASET_NAMES
                else "full"
            )
            for split in SPLITS:
                table = Table(dataset.name, split, variant)
                _warn_unknown_labels(store, table, dataset.n_classes)
                beats = filter_finite_beats(store.table(table))
                split_df = beats.withColumns(
                    {"dataset": lit(dataset.name), "split": lit(split)}
                )
                split_dfs.append(split_df.filter(col("label") < dataset.n_classes))
        n_classes = {dataset.name: dataset.n_classes for dataset in selected_datasets}
        return cls(
            reduce(DataFrame.unionByName, split_dfs),
            LINE_KEY,
            n_classes,
            not reduced,
            store.weights(),
        )

    def split(self, name: str) -> DataFrame:
        """Return the beats in the given split."""
        return self.beats.filter(col("split") == name)

    def class_weights(self, train_df: DataFrame) -> dict[str, np.ndarray]:
        """Return loss weights indexed by label for each dataset in ``train_df``; missing classes get weight 0."""
        counts_df = count_by_class(train_df, ["dataset"])
        if not self.weighted:
            weights_df = counts_df.withColumn("weight", lit(1.0))
        elif self.stored_weights is not None:
            weights_df = self.stored_weights.join(
                counts_df, ["dataset", "label"], "left_semi"
            )
        else:
            weights_df = with_class_weights(counts_df)
        weights: dict[str, np.ndarray] = {}
        for row in collect_small(weights_df, "classes"):
            weights.setdefault(row.dataset, np.zeros(self.n_classes[row.dataset]))[
                row.label
            ] = row.weight
        return weights


def _warn_unknown_labels(store: PreparedStore, table: Table, n_classes: int) -> None:
    table_entries = store.manifest(table.dataset)["tables"]
    (class_counts,) = (
        entry["class_sizes"]
        for entry in table_entries
        if table._asdict().items() <= entry.items()
    )
    if n_unknown := sum(
        count for label, count in class_counts.items() if int(label) >= n_classes
    ):
        logger.warning(
            "%s: %d beats with unknown labels are left out", "/".join(table), n_unknown
        )

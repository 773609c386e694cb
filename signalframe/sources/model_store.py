"""Model storage: a Parquet table with one row per tensor, partitioned by dataset and model name."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_size,
    col,
    format_string,
    lit,
    raise_error,
    when,
)

from signalframe.runtime import collect_small
from signalframe.sources.tables import (
    SCHEMAS,
    create_local_table,
    read_table_or_empty,
    overwrite_partitions,
)

# Loaded models are broadcast to the executors; this limit is 256 MB of float32 values.
MAX_LOADED_VALUES = 64 * 2**20

Tensors = dict[str, np.ndarray]
# (dataset, model name)
ModelKey = tuple[str, str]
Models = dict[ModelKey, Tensors]


class MissingModelError(LookupError):
    """Raised when a required model has not been saved."""


class ModelStore:
    """Saves and loads models under one path. Saving a model overwrites only that model's partition."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def save(self, models: Models) -> None:
        """Save fitted models as float32 tensors."""
        rows = [
            (dataset, model, name, values.shape, values.astype(np.float32).ravel())
            for (dataset, model), tensors in models.items()
            for name, values in tensors.items()
        ]
        self.save_tensors(
            create_local_table(self.spark, rows, SCHEMAS["model_tensors"])
        )

    def save_tensors(self, tensors_df: DataFrame) -> None:
        """Save models from a DataFrame with one row per tensor."""
        overwrite_partitions(tensors_df, self.path, "dataset", "model")

    def tensors(self) -> DataFrame:
        """All saved tensors. Reading one whose length does not match its shape fails the job."""
        expected_size = aggregate(
            "shape", lit(1).cast("bigint"), lambda acc, dim: acc * dim
        )
        error_message = format_string(
            "tensor %s/%s/%s does not match its shape", "dataset", "model", "tensor"
        )
        valid_weights = when(array_size("weights") == expected_size, col("weights"))
        return self._stored().withColumn(
            "weights", valid_weights.otherwise(raise_error(error_message))
        )

    def load(
        self, names: Iterable[str], datasets: Iterable[str] | None = None
    ) -> Models:
        """Load the named models for the given datasets, or for every dataset that has them.

        Sizes are validated before any weights are collected. Raises ``MissingModelError`` if any of
        the given datasets is missing a requested model.
        """
        names = list(names)
        tensors_df = self._stored().filter(col("model").isin(names))
        if datasets is not None:
            datasets = list(datasets)
            tensors_df = tensors_df.filter(col("dataset").isin(datasets))
        _check_load_limit(tensors_df)

        arrow_table = tensors_df.toArrow()
        models: Models = {}
        for row, weights in zip(
            arrow_table.drop_columns("weights").to_pylist(), arrow_table["weights"]
        ):
            values = weights.values.to_numpy(zero_copy_only=False).reshape(row["shape"])
            models.setdefault((row["dataset"], row["model"]), {})[
                row["tensor"]
            ] = values

        missing = [
            f"{d}/{name}"
            for d in datasets or ()
            for name in names
            if (d, name) not in models
        ]
        if missing:
            raise MissingModelError(
                f"no saved model {', '.join(missing)} in {self.path}"
            )
        return dict(sorted(models.items()))

    def _stored(self) -> DataFrame:
        return read_table_or_empty(self.spark, self.path, SCHEMAS["model_tensors"])


def check_shapes(
    model_name: str, tensors: Tensors, expected_shapes: Mapping[str, tuple[int, ...]]
) -> None:
    """Raise ``ValueError`` if a tensor in ``expected_shapes`` is missing or has a different shape."""
    if missing := [name for name in expected_shapes if name not in tensors]:
        raise ValueError(f"model {model_name} lacks tensor {', '.join(missing)}")
    for name, shape in expected_shapes.items():
        if tensors[name].shape != shape:
            raise ValueError(
                f"tensor {model_name}/{name} has shape {tensors[name].shape}, expected {shape}"
            )


def _check_load_limit(tensors_df: DataFrame) -> None:
    sizes = collect_small(
        tensors_df.withColumn("weights", array_size("weights")), "tensors"
    )
    for dataset, model, tensor, shape, n_values in sizes:
        if n_values != math.prod(shape):
            raise ValueError(
                f"tensor {dataset}/{model}/{tensor} does not match its shape"
            )
    if sum(row.weights for row in sizes) > MAX_LOADED_VALUES:
        raise ValueError(
            f"the models hold over {MAX_LOADED_VALUES} values; load fewer datasets at a time"
        )

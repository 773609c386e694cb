"""Model registry that tracks which run last wrote the checkpoint for each dataset and model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnull, struct

from signalframe.sources.keyed_table import KeyedTable

ENTRY_KEY = ("dataset", "model")
ENTRY_SCHEMA = (
    "dataset string, model string, run_id bigint, kept_epoch int, valid_accuracy double"
)


class ModelRegistry:
    """Registry of saved models, derived from a history table of merged runs.

    Merges are idempotent: loads can arrive out of order, overlap, or be retried without double-counting runs.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._ledger = KeyedTable(
            spark, f"{path}/runs", f"{ENTRY_SCHEMA}, started_at timestamp", ["run_id"]
        )
        self._entries = KeyedTable(
            spark, f"{path}/entries", f"{ENTRY_SCHEMA}, n_runs bigint", ENTRY_KEY
        )

    def merge(self, runs: DataFrame) -> None:
        """Upsert runs. Each entry uses the latest run with a non-null ``kept_epoch``, even if less accurate."""
        self._ledger.upsert(runs, delete_if=isnull("kept_epoch"))
        latest_run = F.max(
            struct("started_at", "run_id", "kept_epoch", "valid_accuracy")
        )
        runs_by_model = self._ledger.read().groupBy(*ENTRY_KEY)
        entries = runs_by_model.agg(latest_run.alias("run"), count("*").alias("n_runs"))
        self._entries.upsert(entries.select(*ENTRY_KEY, "run.*", "n_runs"))

    def entries(self) -> DataFrame:
        """Return one row per dataset and model, with ``n_runs``, the number of runs that wrote its checkpoint."""
        return self._entries.read()

"""Export prepared tables to the ``beats`` and ``class_names`` tables read by downstream jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, shiftleft

from signalframe.datasets import DATASETS
from signalframe.operators.lines import LINE_KEY
from signalframe.operators.ranking import with_rank
from signalframe.runtime import prepare_lookup
from signalframe.sources.prepared_store import PreparedStore
from signalframe.sources.tables import SCHEMAS, create_local_table, table_path

# At typical file sizes this covers over 100 TB of data, and broadcasting the file names takes about 200 MB.
MAX_BROADCAST_FILES = 1_000_000
ROW_INDEX_BITS = 32


def build_beats_table(store: PreparedStore) -> DataFrame:
    """Combine the ``full`` variant of all prepared tables into a single beats table.

    ``beat_id`` is a surrogate key that packs the file's rank and the row's index within that file.
    It is unique, requires no shuffle of the beats, and is stable until the dataset is prepared again.
    """
    beats_df = store.located_rows().filter(col("variant") == "full")
    file_ranks_df = with_rank(
        beats_df.select("variant", "file").distinct(), ["variant"], ["file"]
    ).select("file", "rank")
    beat_id = shiftleft("rank", ROW_INDEX_BITS) + col("row_index")
    value_columns = beats_df.drop("variant", "file", "row_index", *LINE_KEY).columns
    joined_df = beats_df.join(
        prepare_lookup(file_ranks_df, MAX_BROADCAST_FILES), "file"
    )
    return joined_df.select(beat_id.alias("beat_id"), *value_columns)


def class_names(spark: SparkSession) -> DataFrame:
    """Build the lookup table from label to class code and name for all supported datasets."""
    rows = [
        (d.name, label, *names)
        for d in DATASETS
        for label, names in enumerate(d.classes.items())
    ]
    return create_local_table(spark, rows, SCHEMAS["class_names"])


def export_tables(store: PreparedStore, data_dir: str) -> None:
    """Write both tables to ``data_dir``. Fail if they already exist, since scores may reference their IDs."""
    build_beats_table(store).write.parquet(table_path(data_dir, "beats"))
    class_names(store.spark).coalesce(1).write.parquet(
        table_path(data_dir, "class_names")
    )

"""Track which extracted files are current and which have been superseded by a later extraction."""

from __future__ import annotations

import logging
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from signalframe.sources.files import HadoopFileSystem
from signalframe.sources.keyed_table import KeyedTable

logger = logging.getLogger(__name__)

# The leading underscore makes Spark skip the ledger when reading the directory.
LEDGER_NAME = "_ledger"
# Files are extracted to target/dataset/archive_id/member_no.
FOLDER_LEVELS = 4


class ExtractionLedger:
    """A table with one row for every file ever extracted to ``target``, keyed by relative path."""

    def __init__(self, spark: SparkSession, target: str):
        self.target = target
        schema = "stored_path string, archive_id bigint, is_current boolean"
        self._files = KeyedTable(
            spark, f"{target}/{LEDGER_NAME}", schema, ["stored_path"]
        )

    @classmethod
    def covering(cls, spark: SparkSession, directory: str) -> ExtractionLedger | None:
        """Find the ledger of the extraction target at or above ``directory``, if any."""
        fs = HadoopFileSystem(spark)
        directory = fs.qualified(directory)
        for _ in range(min(FOLDER_LEVELS, directory.replace("//", "").count("/"))):
            if fs.exists(f"{directory}/{LEDGER_NAME}"):
                return cls(spark, directory)
            directory = posixpath.dirname(directory)
        return None

    def record(self, members_df: DataFrame) -> None:
        """Record the ``stored_path`` values as their archives' current files; other archives are unaffected."""
        previous_df = (
            self._files.read()
            .filter("is_current")
            .join(members_df, "archive_id", "left_semi")
        )
        superseded_df = previous_df.join(
            members_df, "stored_path", "left_anti"
        ).withColumn("is_current", lit(False))
        if n_superseded := superseded_df.count():
            logger.warning(
                "%d files in %s are superseded and may be deleted",
                n_superseded,
                self.target,
            )
        current_df = members_df.select(
            "stored_path", "archive_id", lit(True).alias("is_current")
        ).dropna()
        self._files.upsert(current_df.unionByName(superseded_df))

    def superseded(self) -> DataFrame:
        """Return the ``stored_path`` of each file absent from the latest extraction of its archive."""
        return self._files.read().filter("NOT is_current").select("stored_path")

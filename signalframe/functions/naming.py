"""Extract metadata from file names. Directory names are ignored and parsing is case-sensitive."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import substring_index, when


def source_name(file_path: Column | str) -> Column:
    """Return the file name up to its first dot, e.g. ``mitbih_train`` for ``a/mitbih_train.v2.csv``."""
    return substring_index(substring_index(file_path, "/", -1), ".", 1)


def extract_dataset_name(file_path: Column | str) -> Column:
    """Return the source name up to its first underscore."""
    return substring_index(source_name(file_path), "_", 1)


def extract_variant_name(file_path: Column | str) -> Column:
    """Return ``reduced`` if that is the source name's last underscore-separated token, otherwise ``full``."""
    suffix = substring_index(source_name(file_path), "_", -1)
    return when(suffix == "reduced", "reduced").otherwise("full")

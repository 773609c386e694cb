"""A lookup join that handles skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, shiftright, xxhash64

from signalframe.runtime import is_small_table, shuffle_partitions

SALT_COLUMN = "_salt"


def join_lookup(
    df: DataFrame, lookup: DataFrame, key: str, salt_by: Sequence[str]
) -> DataFrame:
    """Left-join ``df`` to a stored lookup table that has one row per ``key``.

    A small table is broadcast. Otherwise the join key is salted with a hash of ``salt_by``, and each
    lookup row is replicated only for the salt values that occur with its key.
    """
    if is_small_table(lookup):
        return df.join(broadcast(lookup), key, "left")
    salt_bits = shuffle_partitions(df.sparkSession).bit_length() + 1
    # Pad the name to be longer than every column name in df, to avoid a collision.
    salt_column = SALT_COLUMN.ljust(1 + max(map(len, df.columns)), "_")
    salted = df.withColumn(salt_column, shiftright(xxhash64(*salt_by), 64 - salt_bits))
    salted_lookup = (
        salted.select(key, salt_column).distinct().join(lookup.hint("merge"), key)
    )
    return salted.join(salted_lookup.hint("merge"), [key, salt_column], "left").drop(
        salt_column
    )

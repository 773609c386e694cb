"""Column helpers that let operators handle DataFrames with arbitrary extra columns."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    format_string,
    inline,
    lit,
    log2,
    sequence,
    transform,
    unhex,
    when,
    xxhash64,
)


def get_temp_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expand a struct's fields into top-level columns, replacing existing columns of the same name.

    The struct is evaluated once per row, even if downstream steps filter on one field and read another.
    """
    fields = inline(array(struct))
    field_names = {name.lower() for name in df.select(fields).columns}
    passthrough_columns = [
        f"`{name.replace('`', '``')}`"
        for name in df.columns
        if name.lower() not in field_names
    ]
    return df.select(*passthrough_columns, fields)


def with_column_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add or replace a single column, evaluating it once per row. See :func:`with_struct_fields`."""
    return with_struct_fields(df, F.struct(value.alias(name)))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` references it for every array element."""
    return transform(array(value), lambda bound_value: body(bound_value))[0]


def cumulative_scan(
    values: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute an inclusive prefix scan of an array, such as a running sum or maximum, in O(n log n)."""

    def scan_step(acc: Column, offset: Column) -> Column:
        return transform(
            acc, lambda x, i: when(i < offset, x).otherwise(combine(acc[i - offset], x))
        )

    def scan(elements: Column) -> Column:
        steps = sequence(lit(0), log2(array_size(elements) + 1).cast("int"))
        return aggregate(
            transform(steps, lambda step: F.pow(2.0, step).cast("int")),
            elements,
            scan_step,
        )

    return let(values, scan)


def document_key(id_column: str, text_column: str) -> Column:
    """Return a non-null 16-byte hash key that identifies a document by its ID and text."""
    return unhex(
        format_string("%016x%016x", xxhash64(id_column), xxhash64(text_column))
    )

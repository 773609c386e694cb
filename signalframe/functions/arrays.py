"""Column expressions for arrays of samples or class scores."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_max,
    array_position,
    array_size,
    col,
    exp,
    explode,
    greatest,
    isnotnull,
    lit,
    log,
    posexplode_outer,
    when,
    zip_with,
)


def is_finite(value: Column | str) -> Column:
    """Return true unless the value is NaN or infinite. Null input gives null."""
    return F.abs(value) < math.inf


def all_finite(values: Column | str) -> Column:
    """Return true for a non-empty array with no null, NaN or infinite elements, otherwise false or null."""
    # Spark sorts NaN above infinity, and array_contains returns null for an array that contains nulls.
    return (array_max(values) < math.inf) & ~array_contains(
        values, lit(-math.inf).cast("float")
    )


def finite_or_null(values: Column | str) -> Column:
    """Return the array if it satisfies :func:`all_finite`, otherwise null."""
    return when(all_finite(values), col(values) if isinstance(values, str) else values)


def total(values: Column | str) -> Column:
    """Sum an array in double precision. An empty array sums to 0."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def argmax(scores: Column | str) -> Column:
    """Return the zero-based index of the maximum score, taking the first occurrence on ties."""
    return (array_position(scores, array_max(scores)) - 1).cast("int")


def log_normalizer(scores: Column | str, max_score: Column) -> Column:
    """Compute ``ln(sum(exp(scores - max_score)))``. Subtracting the maximum score prevents overflow."""
    return log(
        aggregate(scores, lit(0.0), lambda acc, score: acc + exp(score - max_score))
    )


def first_difference(samples: Column) -> Column:
    """Return the differences between consecutive samples, or an empty array for fewer than two samples."""
    n_diffs = greatest(array_size(samples) - 1, lit(0))
    return zip_with(
        F.slice(samples, 1, n_diffs),
        F.slice(samples, 2, n_diffs),
        lambda prev, curr: curr - prev,
    )


def prevent_filter_pushdown(value: Column) -> Column:
    """Return the value unchanged, but stop downstream filters from being pushed down and recomputing it."""
    return explode(array(value))


def explode_indexed(
    df: DataFrame, values: Column | str, index: str, value: str
) -> DataFrame:
    """Explode an array into one row per element, adding the columns named by ``index`` and ``value``.

    Uses an outer explode because Spark infers a filter on the array for a plain explode, which
    evaluates an expensive array expression twice.
    """
    return df.select("*", posexplode_outer(values).alias(index, value)).filter(
        isnotnull(index)
    )

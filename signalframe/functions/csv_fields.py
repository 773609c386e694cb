"""Column expressions that validate and parse lines of a headerless beat CSV file.

A valid line has 188 unquoted, comma-separated decimal numbers: 187 samples that are finite as 32-bit
floats, followed by an integer-valued label from 0 to 4. Spaces, tabs and CRs around a field are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_size,
    get,
    lit,
    nullifzero,
    octet_length,
    replace,
    split,
    transform,
    when,
)

from signalframe.datasets import MAX_LABEL, SIGNAL_LENGTH
from signalframe.functions.arrays import all_finite, is_finite

N_FIELDS = SIGNAL_LENGTH + 1

# Ordered from narrowest to widest. A column's inferred type is the widest type among its fields.
FIELD_TYPES = ("integer", "double", "string")

_PADDING = r"[ \t\r]*+"
_INTEGER = r"[+-]?+[0-9]{1,18}+"
_DECIMAL = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"
# A field limited to these characters casts to a number if and only if it is an optionally padded decimal.
_NUMERIC_LINE_PATTERN = r"\A[0123456789.eE+\-, \t\r]*+\z"


def is_blank(text: Column) -> Column:
    """Return true if the text is null, empty or contains only spaces, tabs and CRs."""
    return text.isNull() | _matches_padded_pattern(text, "")


def infer_field_type(field: Column) -> Column:
    """Return the ``FIELD_TYPES`` index of the narrowest type that fits the field, or null if it is blank."""
    return (
        when(
            ~field.contains(".") & _matches_padded_pattern(field, _INTEGER),
            FIELD_TYPES.index("integer"),
        )
        .when(_matches_padded_pattern(field, _DECIMAL), FIELD_TYPES.index("double"))
        .when(~is_blank(field), FIELD_TYPES.index("string"))
    )


def field_count(line: Column) -> Column:
    """Count the fields in a line, including empty ones."""
    return octet_length(line) - octet_length(replace(line, lit(","))) + 1


def find_first_invalid_sample(line: Column) -> Column:
    """Return the index of the first sample that is non-numeric or overflows a 32-bit float, or null if none."""

    def is_valid_sample(field: Column) -> Column:
        return _matches_padded_pattern(field, _DECIMAL) & is_finite(
            field.try_cast("double").cast("float")
        )

    valid_flags = transform(
        F.slice(split(line, ","), 1, SIGNAL_LENGTH), is_valid_sample
    )
    return (nullifzero(array_position(valid_flags, False)) - 1).cast("int")


def parse_numeric_fields(line: Column) -> Column:
    """Parse a line's fields as doubles. The result is null or contains a null if any field is not a decimal."""
    return when(
        line.rlike(_NUMERIC_LINE_PATTERN), split(line, ",").try_cast("array<double>")
    )


def extract_samples(values: Column) -> Column:
    """Extract the samples from the output of :func:`parse_numeric_fields` as 32-bit floats."""
    return F.slice(values, 1, SIGNAL_LENGTH).cast("array<float>")


def extract_valid_label(values: Column) -> Column:
    """Extract the label from the output of :func:`parse_numeric_fields`, or null if the line is invalid."""
    label = get(values, SIGNAL_LENGTH)
    is_valid = (array_size(values) == N_FIELDS) & label.isin(*range(MAX_LABEL + 1))
    return when(is_valid & all_finite(extract_samples(values)), label.try_cast("int"))


def _matches_padded_pattern(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{_PADDING}{pattern}{_PADDING}\z")

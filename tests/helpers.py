"""Shared test data builders and assertion helpers."""

import io
import math
import warnings
import zipfile
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa

from signalframe.datasets import FEATURE_COLUMNS, SIGNAL_LENGTH
from signalframe.sources.tables import SCHEMAS, table_path

PACKED_BEAT_SCHEMA = (
    "beat_id bigint, dataset string, split string, label int, signal array<float>"
)


def run_sql(data_dir, sql):
    """Run DuckDB SQL over the input tables and return an Arrow table."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{table_path(data_dir, name)}')"
            )
        return pa.table(connection.sql(sql))


def assert_same_table(actual, expected):
    """Assert that two Arrow tables have the same schema and rows, ignoring row order and rounding error."""
    assert actual.column_names == expected.column_names
    assert [_normalize_type(field.type) for field in actual.schema] == [
        _normalize_type(field.type) for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    exact_indices = [
        index
        for index, field in enumerate(actual.schema)
        if "double" not in _normalize_type(field.type)
    ]

    def sort_rows(table):
        rows = zip(*(column.to_pylist() for column in table.columns))
        return sorted(
            rows,
            key=lambda row: [
                _null_safe_sort_key(value)
                for value in (*(row[i] for i in exact_indices), *row)
            ],
        )

    abs_tolerances = [
        1e-18 if name == "power" else 1e-9 for name in actual.column_names
    ]
    for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        assert all(
            map(_is_close, actual_row, expected_row, abs_tolerances)
        ), f"{actual_row} != {expected_row}"


def sorted_rows(df):
    """Collect a DataFrame as a sorted list of tuples."""
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [_null_safe_sort_key(value) for value in row],
    )


def get_physical_plan(df):
    """Return the output of ``df.explain()`` as a string."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def make_csv_line(label="0", fill_value="0.5", **overrides):
    """Build a CSV line of 187 identical samples and a label; ``at3="x"`` overrides the sample at index 3."""
    samples = [
        overrides.get(f"at{index}", str(fill_value)) for index in range(SIGNAL_LENGTH)
    ]
    return ",".join([*samples, str(label)])


def make_flat_beat(beat_id, dataset, split, label, signal):
    """Build a row of the beats table, with one column per sample."""
    samples = dict(zip(FEATURE_COLUMNS, signal, strict=True))
    return {
        "beat_id": beat_id,
        "dataset": dataset,
        "split": split,
        **samples,
        "label": label,
    }


def make_tone(label, rng, noise_std=0.05):
    """Generate a noisy sine wave in about [0, 1]. Frequency encodes the class, so both views are separable."""
    wave = np.sin(2 * np.pi * (2 + 2 * label) * np.arange(SIGNAL_LENGTH) / 32)
    return (0.5 + 0.4 * wave + noise_std * rng.standard_normal(SIGNAL_LENGTH)).astype(
        np.float32
    )


def make_zip(*members, compression=zipfile.ZIP_STORED):
    """Return the bytes of a zip archive built from (name, content) pairs; duplicate names are allowed."""
    buffer = io.BytesIO()
    with warnings.catch_warnings(action="ignore"), zipfile.ZipFile(
        buffer, "w", compression
    ) as archive:
        for name, content in members:
            archive.writestr(name, content)
    return buffer.getvalue()


def get_file_mtimes(directory):
    """Map every file under a directory to its modification time."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session config values, restoring them on exit."""
    original_values = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


def _normalize_type(arrow_type):
    if pa.types.is_list(arrow_type):
        return f"list<{_normalize_type(arrow_type.value_type)}>"
    return "timestamp" if pa.types.is_timestamp(arrow_type) else str(arrow_type)


def _null_safe_sort_key(value):
    return (value is None, 0 if value is None else value)


def _is_close(got, wanted, floor):
    if isinstance(got, list) and isinstance(wanted, list):
        return len(got) == len(wanted) and np.allclose(
            got, wanted, rtol=1e-8, atol=floor
        )
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-8, abs_tol=floor)
    return got == wanted

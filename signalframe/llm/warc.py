"""Read, build and write WARC records (ISO 28500) using Spark's built-in readers and writers.

A records DataFrame has ``headers``, an ordered array of name-value pairs, and a binary ``block``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    get,
    length,
    lit,
    lpad,
    md5,
    regexp_replace,
    sha1,
    struct,
    substring,
    to_json,
    transform,
    translate,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from signalframe.llm.columns import let

HEADERS_TYPE = "array<struct<name: string, value: string>>"
RECORD_SCHEMA = f"file string, headers {HEADERS_TYPE}, block binary, is_whole boolean"
RECORD_START = "\nWARC/1."
MAX_RECORD_BYTES = 2**30
BATCH_BYTES = 4 * 2**20
BASE32_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
BASE32_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

HEADER_END = re.compile(rb"\r?\n\r?\n")
HEADER_LINE = re.compile(r"^([^\s:]+)[ \t]*:(.*)", re.MULTILINE)
HEADER_CONTINUATION = re.compile(r"\r?\n[ \t]+")


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read records from the plain or gzipped WARC files under ``path``, along with their source ``file``.

    Files are streamed, and large uncompressed files are split across tasks. A record whose block length
    does not match its Content-Length is returned as is with ``is_whole`` false, and reading continues.
    This also applies to a record that contains nested WARC records and spans two input splits.
    """
    fragments = spark.read.text(
        path, lineSep=RECORD_START, recursiveFileLookup=True
    ).select(
        "_metadata.file_path", "_metadata.file_block_start", col("value").cast("binary")
    )
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def read_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(*(column.to_pylist() for column in batch.columns))
        )
        records, n_bytes = [], 0
        for (file, _), split_rows in groupby(rows, itemgetter(0, 1)):
            for headers, block, is_whole in _parse_records(
                map(itemgetter(2), split_rows)
            ):
                records.append((file, headers, block, is_whole))
                if (n_bytes := n_bytes + len(block) + 1024) >= BATCH_BYTES:
                    yield pa.record_batch(list(zip(*records)), schema=schema)
                    records, n_bytes = [], 0
        if records:
            yield pa.record_batch(list(zip(*records)), schema=schema)

    return fragments.mapInArrow(read_records, RECORD_SCHEMA)


def write_warc(records: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write one WARC file per partition to a new directory; ``gzip`` compresses per file, not per record."""
    # The text writer emits string bytes unchanged, and its line separator supplies the record terminator.
    content = _serialize_without_terminator(col("headers"), col("block")).cast("string")
    records.select(content).write.text(
        path, compression=compression, lineSep="\r\n\r\n"
    )


def build_record(headers: Mapping[str, Column], block: Column) -> Column:
    """Build a record struct from the non-null headers, appending the block digest and content length."""
    fields = {
        **headers,
        "WARC-Block-Digest": sha1_digest(block),
        "Content-Length": length(block),
    }
    header_array = array(
        *(struct(lit(name), value.cast("string")) for name, value in fields.items())
    )
    non_null_headers = F.filter(
        header_array.cast(HEADERS_TYPE), lambda header: header["value"].isNotNull()
    )
    return struct(non_null_headers.alias("headers"), block.alias("block"))


def serialize_record(headers: Column, block: Column) -> Column:
    """Serialize a record to bytes, replacing line breaks in header values with spaces."""
    return concat(_serialize_without_terminator(headers, block), lit(b"\r\n\r\n"))


def get_header(headers: Column | str, name: str) -> Column:
    """Return the value of the first header matching ``name`` case-insensitively, or null if absent."""
    matches = F.filter(
        headers,
        lambda header: (length(header["name"]) == len(name))
        & header["name"].ilike(name),
    )
    return get(matches, 0)["value"]


def make_record_id(*parts: Column) -> Column:
    """Build a deterministic name-based UUID from ``parts``, so task retries produce the same record ids."""
    hex_digest = md5(to_json(array(*(part.cast("string") for part in parts))))
    return regexp_replace(
        hex_digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def sha1_digest(content: Column) -> Column:
    """Return the Base32-encoded SHA-1 digest with a ``sha1:`` prefix, the format used by crawlers."""

    def hex_to_base32(hex_digest: Column) -> Column:
        groups = (
            lpad(conv(substring(hex_digest, start, 10), 16, 32), 8, "0")
            for start in range(1, 41, 10)
        )
        return translate(concat(*groups), BASE32_DIGITS, BASE32_LETTERS)

    return concat(lit("sha1:"), let(sha1(content), hex_to_base32))


def split_message(message: bytes) -> tuple[str, list[tuple[str, str]], bytes]:
    """Split a WARC record or HTTP message into its start line, headers and body."""
    head, *body = HEADER_END.split(message, maxsplit=1)
    start_line, _, header_lines = head.decode(errors="replace").partition("\n")
    headers = [
        (name, value.strip())
        for name, value in HEADER_LINE.findall(
            HEADER_CONTINUATION.sub(" ", header_lines)
        )
    ]
    return start_line.strip(), headers, b"".join(body)


def first_header_value(headers: list[tuple[str, str]], name: str) -> str:
    """Return the value of the first header matching the lowercase ``name``, or an empty string if absent."""
    return next(
        (value for header_name, value in headers if header_name.lower() == name), ""
    )


def _serialize_without_terminator(headers: Column, block: Column) -> Column:
    def format_header(header: Column) -> Column:
        return concat(
            header["name"], lit(": "), regexp_replace(header["value"], "[\r\n]+", " ")
        )

    head = concat(
        concat_ws("\r\n", lit("WARC/1.1"), transform(headers, format_header)),
        lit("\r\n\r\n"),
    )
    return concat(head.cast("binary"), coalesce(block, lit(b"")))


def _parse_records(fragments: Iterator[bytes]) -> Iterator[tuple[list, bytes, bool]]:
    """Parse records from fragments split on WARC version lines, reassembling blocks that contain such lines."""
    delimiter, pushback = RECORD_START.encode(), []

    def next_fragment() -> bytes | None:
        return pushback.pop() if pushback else next(fragments, None)

    while (fragment := next_fragment()) is not None:
        # If the block starts with a version line, the delimiter consumed the final newline of the headers.
        if not HEADER_END.search(fragment) and HEADER_END.search(fragment + b"\n"):
            fragment += delimiter + (next_fragment() or b"")
        _, headers, body = split_message(fragment)
        content_length = first_header_value(headers, "content-length")
        size = (
            int(content_length) if re.fullmatch("[0-9]{1,18}", content_length) else -1
        )
        parts, n_bytes = [body], len(body)
        while (
            n_bytes < size <= MAX_RECORD_BYTES
            and (continuation := next_fragment()) is not None
        ):
            parts.append(continuation)
            n_bytes += len(delimiter) + len(continuation)
        content = delimiter.join(parts)
        if 0 <= size <= n_bytes and not content[size:].strip(b"\r\n"):
            yield headers, content[:size], True
        elif fragment.strip():
            pushback += reversed(parts[1:])
            yield headers, body.rstrip(b"\r\n"), False
